"""Demand forecasting on Spark: from raw order lines to ranked models, accuracy reports and forecasts."""

from shelfcast.series import Series

__all__ = ["Series"]
