"""Feature engineering as MLlib pipeline stages, fitted on training data and applied unchanged to other data."""
