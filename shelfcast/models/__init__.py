"""Forecasting models as MLlib estimators: ``fit`` takes panel data and ``transform`` adds a ``prediction`` column."""
