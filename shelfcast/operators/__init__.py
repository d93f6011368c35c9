"""DataFrame transformations. Most take a ``Series`` and work on any DataFrame with key, time and value columns."""
