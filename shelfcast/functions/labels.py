"""Labels and captions for reports and charts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, format_string, when


def recode(code: Column, labels: Mapping[object, str]) -> Column:
    """Map codes to their labels; unmapped codes are cast to string and nulls stay null."""
    return coalesce(
        *(when(code == key, label) for key, label in labels.items()),
        code.cast("string"),
    )


def period_caption(start_date: Column, end_date: Column) -> Column:
    """Format the date range of an accuracy report as its subtitle."""
    return format_string(
        "Forecasting from %s to %s", start_date.cast("string"), end_date.cast("string")
    )


def legend(model_id: Column, model_desc: Column) -> Column:
    """Build a legend label such as ``1_GBM``, or just the description if ``model_id`` is null."""
    return concat_ws("_", model_id, model_desc)
