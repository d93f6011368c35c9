"""Pipeline stages that derive features from the time column, and column role assignment for models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, dayofweek, lit, month
from pyspark.sql.types import BooleanType, NumericType

from shelfcast.features.stage import Stage
from shelfcast.functions.dates import (
    DAYS_PER_YEAR,
    MONTHS,
    WEEKDAYS,
    fourier_terms,
    indicators,
    calendar_features,
)
from shelfcast.series import Series

# Name substrings of the time signature features that are constant or redundant in daily data.
REDUNDANT_DAILY_FEATURES = ("am_pm", "hour", "minute", "second", "xts")
# Column metadata that marks a numeric column as an identifier, so it is not inferred to be a predictor.
UNUSED_ROLE_METADATA = {"role": "unused"}


@dataclass(eq=False)
class TimeSignature(Stage, Transformer):
    """Add the 27 calendar features of a date or timestamp column."""

    time: str

    @cached_property
    def _columns(self) -> dict[str, Column]:
        return calendar_features(col(self.time))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._columns)


@dataclass(eq=False)
class DropFeatures(Stage, Transformer):
    """Drop columns by exact name (``names``) or by substring (``containing``).

    Columns listed in ``spare`` are exempt from substring matching.
    """

    names: Sequence[str] = ()
    containing: Sequence[str] = ()
    spare: Sequence[str] = ()

    def _transform(self, df: DataFrame) -> DataFrame:
        matches = (
            name
            for name in df.columns
            if any(substring in name for substring in self.containing)
        )
        return df.drop(
            *self.names, *(name for name in matches if name not in self.spare)
        )


@dataclass(eq=False)
class FourierTerms(Stage, Transformer):
    """Add ``pairs`` pairs of sine and cosine terms for a seasonal period of ``period`` days."""

    time: str
    period: float = DAYS_PER_YEAR
    pairs: int = 5

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(fourier_terms(col(self.time), self.period, self.pairs))


@dataclass(eq=False)
class CalendarIndicators(Stage, Estimator):
    """Learn which months and weekdays occur in the training data, to one-hot encode their labels."""

    time: str

    def _fit(self, train_df: DataFrame) -> CalendarIndicatorsModel:
        level_aggs = collect_set(month(self.time)), collect_set(dayofweek(self.time))
        months, weekdays = train_df.agg(*level_aggs).first()
        return CalendarIndicatorsModel(self.time, sorted(months), sorted(weekdays))


@dataclass(eq=False)
class CalendarIndicatorsModel(Stage, Model):
    """Add ``month_2`` to ``month_12`` and ``wday_2`` to ``wday_7``; levels unseen in training are always 0."""

    time: str
    months: Sequence[int]
    weekdays: Sequence[int]

    @property
    def knows_row(self) -> Column:
        """Whether a row's month and weekday were both seen in training."""
        return month(self.time).isin(list(self.months)) & dayofweek(self.time).isin(
            list(self.weekdays)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        columns = {}
        for prefix, value, levels, seen_levels in (
            ("month", month(self.time), MONTHS, self.months),
            ("wday", dayofweek(self.time), WEEKDAYS, self.weekdays),
        ):
            columns |= {f"{prefix}_{level}": lit(0) for level in levels[1:]}
            columns |= indicators(
                prefix, value, (level for level in levels[1:] if level in seen_levels)
            )
        return df.drop("month_lbl", "wday_lbl").withColumns(columns)


def keeps_layout(step: Transformer) -> bool:
    """Return whether a fitted step is known to be row-wise, and so preserves partitioning and row order."""
    return isinstance(
        step, (TimeSignature, DropFeatures, FourierTerms, CalendarIndicatorsModel)
    )


def depends_only_on_time(step: Transformer, time_col: str) -> bool:
    """Return whether every column a fitted step adds is known to be derived from ``time_col`` alone."""
    return keeps_layout(step) and (
        isinstance(step, DropFeatures) or step.time == time_col
    )


def get_column_roles(
    df: DataFrame, series: Series, predictors: Sequence[str] | None = None
) -> dict[str, str]:
    """Map each column to its role: ``key``, ``time``, ``target``, ``predictor`` or ``unused``.

    The target is the series' value column. ``predictors`` defaults to all other numeric, boolean and vector columns
    not marked as unused. String columns must be encoded to be used as predictors.
    """
    fields = (field for field in df.schema if field.metadata != UNUSED_ROLE_METADATA)
    numeric = [
        field.name
        for field in fields
        if isinstance(field.dataType, (NumericType, BooleanType, VectorUDT))
    ]
    return {
        **dict.fromkeys(df.columns, "unused"),
        **dict.fromkeys(numeric if predictors is None else predictors, "predictor"),
        **dict.fromkeys(series.keys, "key"),
        series.time: "time",
        series.value: "target",
    }


def build_calendar_steps(series: Series) -> list[Stage]:
    """Build the stages that add calendar features to daily panel data."""
    series_cols = (*series.point, series.value)
    return [
        TimeSignature(series.time),
        DropFeatures(containing=REDUNDANT_DAILY_FEATURES, spare=series_cols),
    ]


def build_seasonal_steps(series: Series) -> list[Stage]:
    """Build the stages for calendar features, five yearly Fourier pairs, and one-hot encoded months and weekdays."""
    return [
        *build_calendar_steps(series),
        FourierTerms(series.time),
        CalendarIndicators(series.time),
    ]
