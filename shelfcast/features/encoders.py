"""Encode series keys and categorical columns. Fitted state is stored in DataFrames to support any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    dayofmonth,
    dayofweek,
    explode,
    expm1,
    get,
    greatest,
    hour,
    least,
    lit,
    log10,
    log1p,
    month,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DateType, IntegerType, MapType, StructType

from shelfcast.features.stage import Stage
from shelfcast.features.steps import UNUSED_ROLE_METADATA
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.joins import salted_join
from shelfcast.operators.ranking import level_codes
from shelfcast.series import Series
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

BASELINE_COLUMN = "series_baseline"
# Fallback scale and sign for an empty training set.
ZERO_TOTALS = (0.0, 0.0)

# Scale of an all-zero series; any positive value avoids division by zero.
MIN_SCALE = 1e-9
# Day-of-month bucket size; a single day has too few rows to distinguish a peak from noise.
DAYS_PER_PART = 4
# Exclusive upper bound on the value of every calendar period except the year.
PERIOD_BASE = 32
# Series per batch: large enough to benefit from vectorization, small enough to keep memory use low.
SERIES_AT_ONCE = 64
PROFILE_SCHEMA = (
    "scale double, sign double, weekdays map<int, struct<size: double, sign: double>>, hours map<int, double>, "
    "months map<int, double>, years map<int, double>, parts map<int, struct<factor: double, shift: double>>, "
    "last_year int"
)


@dataclass(eq=False)
class DummyEncoder(Stage, Estimator):
    """One-hot encode string columns, dropping each column's first level in code-point order."""

    columns: Sequence[str]

    def _fit(self, train_df: DataFrame) -> DummyModel:
        levels_df = materialize(level_codes(train_df, self.columns), "levels")
        widths = dict(levels_df.groupBy("column_name").agg(F.max("code")).collect())
        widths = [widths.get(column, 0) for column in self.columns]
        # MLlib only learns each vector's size, from the index after the last indicator, which encodes as all zeros.
        sentinels = {
            f"_{column}_place": max(width, 1)
            for column, width in zip(self.columns, widths)
        }
        encoder = OneHotEncoder(
            inputCols=list(sentinels),
            outputCols=[f"{column}_indicators" for column in self.columns],
        )
        sentinel_df = train_df.sparkSession.range(1, numPartitions=1).select(
            *alias_columns(sentinels)
        )
        return DummyModel(self.columns, widths, levels_df, encoder.fit(sentinel_df))


@dataclass(eq=False)
class DummyModel(Stage, Model):
    """Adds sparse one-hot indicators, so row size does not grow with cardinality.

    ``<column>_indicators`` is the 0/1 feature vector. For export, indicators also have a 0-based index across all
    columns, and ``width`` is their total count. ``<column>_slot`` is the index of the active indicator; it is null for
    the first level, for null input and for values unseen in training.
    """

    columns: Sequence[str]
    widths: Sequence[int]
    levels: DataFrame
    vectors: OneHotEncoderModel

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_df, slots, slot_offset = df, [], 0
        for column, width, index_col in zip(
            self.columns, self.widths, self.vectors.getInputCols()
        ):
            lookup_cols = {
                column: col("level"),
                index_col: when(col("code") > 0, col("code") - 1),
            }
            lookup_df = self.levels.where(col("column_name") == column).select(
                *alias_columns(lookup_cols), "n"
            )
            encoded_df = salted_join(encoded_df, lookup_df, [column], "n").fillna(
                {index_col: max(width, 1)}
            )
            slot = when(col(index_col) < width, col(index_col) + slot_offset).cast(
                "int"
            )
            slots.append(slot.alias(f"{column}_slot", metadata=UNUSED_ROLE_METADATA))
            slot_offset += width
        total_width = lit(slot_offset).alias("width", metadata=UNUSED_ROLE_METADATA)
        return self.vectors.transform(encoded_df).select(
            *df.columns, *slots, total_width, *self.vectors.getOutputCols()
        )


@dataclass(eq=False)
class TargetEncoder(Stage, Estimator):
    """Encode each level of the given string columns by its mean ``target``. Suitable for any cardinality.

    Null is treated as a level. Means use the asinh scale and are smoothed towards the global mean with a prior weight
    of ``prior_rows``.
    """

    columns: Sequence[str]
    target: str
    prior_rows: float = 20.0

    def _fit(self, train_df: DataFrame) -> TargetEncoderModel:
        labeled_df = train_df.where(col(self.target).isNotNull()).select(
            *self.columns, asinh(self.target).alias("_y")
        )
        levels = labeled_df.unpivot(
            "_y", list(self.columns), "column_name", "level"
        ).groupBy("column_name", "level")
        levels = materialize(
            levels.agg(count("*").alias("n"), F.sum("_y").alias("total")), "levels"
        )
        (global_mean,) = levels.agg(zeroifnull(F.sum("total") / F.sum("n"))).first()
        return TargetEncoderModel(self, levels, global_mean)


@dataclass(eq=False)
class TargetEncoderModel(Stage, Model):
    """Adds ``<column>_rows`` (training count) and ``<column>_effect`` (smoothed mean, or global mean if unseen)."""

    spec: TargetEncoder
    levels: DataFrame
    overall: float

    def _transform(self, df: DataFrame) -> DataFrame:
        prior_rows = self.spec.prior_rows
        smoothed_mean = (
            (col("total") + prior_rows * self.overall) / (col("n") + prior_rows)
        ).cast("float")
        for column in self.spec.columns:
            lookup_cols = {
                column: col("level"),
                f"{column}_rows": col("n"),
                f"{column}_effect": smoothed_mean,
            }
            lookup_df = self.levels.where(col("column_name") == column).select(
                *alias_columns(lookup_cols), "n"
            )
            df = salted_join(df, lookup_df, [column], "n")
            df = df.fillna({f"{column}_rows": 0, f"{column}_effect": self.overall})
        return df


@dataclass(eq=False)
class SeriesEncoder(Stage, Estimator):
    """Fit a scale and seasonal profile per series, so one global model can handle very different magnitudes.

    Estimates the mean absolute value per weekday, then multiplicative factors for hour, month, year and day-of-month
    bucket. Each estimate is shrunk towards no effect, weighted by ``weekday_prior_rows`` or ``factor_prior_rows``, to
    avoid overfitting series with little data.

    ``samples`` optionally names an array column of the 0-based ids of the training sets (e.g. folds) each row belongs
    to. Each set is then fitted independently, and the model outputs one row per set, with the set id in that column.
    """

    series: Series
    samples: str | None = None
    weekday_prior_rows: float = 10.0
    factor_prior_rows: float = 30.0

    @property
    def calendar(self) -> dict[str, Column]:
        """Column expressions for a row's calendar periods."""
        time_col = col(self.series.time)
        return {
            "_weekday": dayofweek(time_col),
            "_hour": hour(time_col.cast("timestamp_ntz")),
            "_month": month(time_col),
            "_year": F.year(time_col),
            "_part": (dayofmonth(time_col) / DAYS_PER_PART).cast("int"),
        }

    def per_sample(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per training set it belongs to, with the set id in ``_sample_no``."""
        return rows.withColumn(
            "_sample_no", explode(self.samples) if self.samples else lit(0)
        )

    def _fit(self, train_df: DataFrame) -> SeriesEncoderModel:
        profiles_df = materialize(self._profiles(train_df), "series-profiles")
        fallback_col = array(expm1(avg(log1p("value.scale"))), avg("value.sign"))
        fallbacks = dict(
            profiles_df.select(explode("_profiles"))
            .groupBy("key")
            .agg(fallback_col)
            .collect()
        )
        return SeriesEncoderModel(
            self,
            profiles_df,
            [
                fallbacks.get(i, ZERO_TOTALS)
                for i in range(max(fallbacks, default=0) + 1)
            ],
        )

    def _profiles(self, train_df: DataFrame) -> DataFrame:
        """Collect each series' calendar cells once, then compute the profiles of all training sets in an Arrow UDF.

        A cell is one combination of calendar periods.
        """
        register_pickle_by_value()
        keys = self.series.keys
        value = col(self.series.value).cast("double")
        profiles_type = MapType(IntegerType(), StructType.fromDDL(PROFILE_SCHEMA))
        arrow_type = to_arrow_type(profiles_type)
        is_daily = train_df.schema[self.series.time].dataType == DateType()
        periods = list(self.calendar)
        priors = (self.weekday_prior_rows, self.factor_prior_rows)

        @arrow_udf(profiles_type)
        def compute_profiles(cell_lists: pa.Array) -> pa.Array:
            batches = (
                cell_lists[start : start + SERIES_AT_ONCE]
                for start in range(0, len(cell_lists), SERIES_AT_ONCE)
            )
            return pa.concat_arrays(
                [
                    _build_profiles_by_training_set(batch, periods, is_daily, priors)
                    for batch in batches
                ]
            ).cast(arrow_type)

        cell_keys = {"_cell": _packed(self.calendar)}
        labeled_df = train_df.where(value.isNotNull())
        if self.samples:
            cell_keys = cell_keys | {"_sets": col(self.samples)}
            labeled_df = labeled_df.where(size(self.samples) > 0)
        labeled_df = self.series.spread(labeled_df)
        if is_daily:
            # Each day maps to a distinct cell, so no aggregation is needed.
            cells_df = labeled_df.select(
                *keys, *alias_columns(cell_keys), value.alias("_signed")
            )
        else:
            aggregates = {
                "_n": count(value),
                "_signed": F.sum(value),
                "_absolute": F.sum(F.abs(value)),
            }
            cells_df = labeled_df.groupBy(*keys, *alias_columns(cell_keys)).agg(
                *alias_columns(aggregates)
            )
        # Spark uses sort-based aggregation for many series, and hashes compare faster than keys with a common prefix.
        by_series = cells_df.groupBy(xxhash64(*keys), *keys)
        cell_lists_df = by_series.agg(
            collect_list(struct(*cells_df.columns[len(keys) :])).alias("_cells")
        )
        return cell_lists_df.select(
            *keys, compute_profiles("_cells").alias("_profiles")
        )


@dataclass(eq=False)
class SeriesEncoderModel(Stage, Model):
    """Adds series profile features. Series unseen in training fall back to the ``typical`` scale and no seasonality.

    ``series_baseline`` is the expected magnitude after applying all factors; future years use the factor of the
    series' last year. The other columns help a model distinguish series: the log scale, the individual factors,
    year-over-year growth and the additive effect of the day-of-month bucket. ``series_sign``, from -1 to 1, is the
    direction of the values on that weekday: always 1 for demand, but not for residuals.
    """

    spec: SeriesEncoder
    profiles: DataFrame
    typical: Sequence[Sequence[float]]

    def only(self, set_id: int) -> SeriesEncoderModel:
        """Return the model for a single training set, for use on rows without a ``samples`` column."""
        profiles_df = self.profiles.withColumn(
            "_profiles", create_map(lit(0), col("_profiles")[set_id])
        )
        return SeriesEncoderModel(
            replace(self.spec, samples=None),
            profiles_df,
            self.typical[set_id:][:1] or [ZERO_TOTALS],
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        spec, set_id = self.spec, col("_sample_no")
        # Compute the calendar periods once per row, before exploding by training set.
        periods = {f"_period{name}": period for name, period in spec.calendar.items()}
        exploded_df = spec.per_sample(
            spec.series.join(df, self.profiles).withColumns(periods)
        )
        calendar = {name.removeprefix("_period"): col(name) for name in periods}
        profile = col("_profiles")[set_id]
        fallback = get(lit([list(stats) for stats in self.typical]), set_id)
        scale = greatest(coalesce(profile["scale"], fallback[0]), lit(MIN_SCALE))
        weekday_stats = profile["weekdays"][calendar["_weekday"]]
        year = least(calendar["_year"], profile["last_year"])
        weekday_scale = coalesce(weekday_stats["size"], scale)
        hour_factor = coalesce(profile["hours"][calendar["_hour"]], lit(1.0))
        month_factor = coalesce(profile["months"][calendar["_month"]], lit(1.0))
        year_factor = coalesce(profile["years"][year], lit(1.0))
        bucket_stats = profile["parts"][calendar["_part"]]
        features = {
            "series_size": log10(1 + scale),
            "series_sign": coalesce(
                weekday_stats["sign"], profile["sign"], fallback[1], lit(0.0)
            ),
            "series_on_weekday": weekday_scale / scale,
            "series_at_time": hour_factor,
            "series_in_month": month_factor,
            "series_growth": coalesce(
                try_divide(year_factor, profile["years"][year - 1]), lit(1.0)
            ),
            "series_in_part": zeroifnull(bucket_stats["shift"]),
        }
        # Cast features to single precision so rounding noise is not mistaken for a difference between rows.
        columns = {
            BASELINE_COLUMN: weekday_scale
            * hour_factor
            * month_factor
            * year_factor
            * coalesce(bucket_stats["factor"], lit(1.0))
        }
        columns |= {name: feature.cast("float") for name, feature in features.items()}
        input_cols = (
            set_id.alias(name) if name == spec.samples else name for name in df.columns
        )
        return exploded_df.select(*input_cols, *alias_columns(columns))


def _packed(calendar: Mapping[str, Column]) -> Column:
    """Pack the calendar periods into one integer: the year, then one base-``PERIOD_BASE`` digit per other period."""
    digits = (period for name, period in calendar.items() if name != "_year")
    return reduce(
        lambda acc, digit: acc * PERIOD_BASE + digit,
        digits,
        calendar["_year"].cast("long"),
    )


def _unpack_periods(
    packed: np.ndarray, periods: Sequence[str]
) -> dict[str, np.ndarray]:
    digits = {}
    for name in reversed([name for name in periods if name != "_year"]):
        packed, digits[name] = np.divmod(packed, PERIOD_BASE)
    return digits | {"_year": packed}


def _build_profiles_by_training_set(
    cell_lists: pa.ListArray,
    periods: Sequence[str],
    is_daily: bool,
    priors: tuple[float, float],
) -> pa.MapArray:
    """For each series in a batch, map the ids of the training sets containing it to its profiles. Runs on executors."""
    cells = cell_lists.flatten()
    arrow_fields = {field.name: cells.field(field.name) for field in cells.type}
    training_sets = arrow_fields.pop("_sets", None)
    signed_sums = arrow_fields["_signed"].to_numpy()
    fields = {"_n": np.ones(len(cells), int), "_absolute": np.abs(signed_sums)}
    fields |= {name: field.to_numpy() for name, field in arrow_fields.items()}
    fields |= _unpack_periods(fields.pop("_cell"), periods)
    fields["_series"] = np.arange(len(cell_lists)).repeat(
        cell_lists.value_lengths().to_numpy()
    )

    # A deterministic summation order makes the floating-point results exactly reproducible.
    ranks = [fields[name] - fields[name].min() for name in ("_series", *periods)]
    order = np.lexsort(
        [signed_sums, np.ravel_multi_index(ranks, [rank.max() + 1 for rank in ranks])]
    )
    set_ids = np.zeros(len(order), int)
    if training_sets is not None:
        training_sets = training_sets.take(order)
        set_ids = training_sets.flatten().to_numpy()
        order = order.repeat(training_sets.value_lengths().to_numpy())

    profiles = []
    present = np.zeros((len(cell_lists), set_ids.max() + 1), bool)
    for set_id in np.flatnonzero(np.bincount(set_ids)):
        indices = order[set_ids == set_id]
        present[fields["_series"][indices], set_id] = True
        profiles.append(
            _build_profiles(
                {name: field[indices] for name, field in fields.items()},
                periods,
                is_daily,
                *priors,
            )
        )
    series_order = np.argsort(present.T.nonzero()[1], kind="stable")
    return _build_map_array(present, 0, pa.concat_arrays(profiles).take(series_order))


def _build_profiles(
    cells: Mapping[str, np.ndarray],
    periods: Sequence[str],
    is_daily: bool,
    weekday_prior: float,
    factor_prior: float,
) -> pa.StructArray:
    """Build a ``PROFILE_SCHEMA`` struct for each ``_series`` from its aggregates per combination of ``periods``."""
    counts = cells["_n"]
    signed_sums = cells["_signed"]
    abs_sums = cells["_absolute"]
    is_series_start = np.diff(cells["_series"], prepend=-1) > 0
    series_ids = is_series_start.cumsum() - 1
    bounds = list(pairwise([*np.flatnonzero(is_series_start), len(counts)]))
    row_counts, abs_totals, signed_totals = (
        np.array([[x[start:end].sum()] for start, end in bounds])
        for x in (counts, abs_sums, signed_sums)
    )
    scale = np.maximum(abs_totals / row_counts, MIN_SCALE)
    mean = signed_totals / row_counts
    widths = {period: np.ptp(cells[period]) + 1 for period in periods}
    bins = {
        period: series_ids * widths[period] + cells[period] - cells[period].min()
        for period in periods
    }

    def sum_by_level(period: str, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum ``weights``, or count cells, into a matrix with one row per series and one column per period level."""
        return np.bincount(bins[period], weights, len(bounds) * widths[period]).reshape(
            len(bounds), -1
        )

    def estimate_effect(
        residuals: np.ndarray, expected: np.ndarray, period: str
    ) -> np.ndarray:
        """Return the smoothed ratio of ``residuals`` to ``expected`` per level, which controls for its mix of days."""
        return sum_by_level(period, residuals) / (
            sum_by_level(period, expected) + factor_prior * scale
        )

    def build_level_map(period: str, **values: np.ndarray) -> pa.MapArray:
        present = sum_by_level(period) > 0
        items = pa.StructArray.from_arrays(
            [matrix[present] for matrix in values.values()], list(values)
        )
        return _build_map_array(
            present, cells[period].min(), items if len(values) > 1 else items.field(0)
        )

    smoothed_totals = sum_by_level("_weekday", abs_sums) + weekday_prior * scale
    magnitudes = smoothed_totals / (sum_by_level("_weekday", counts) + weekday_prior)
    signs = (
        sum_by_level("_weekday", signed_sums) + weekday_prior * mean
    ) / smoothed_totals
    profile = {"scale": scale.ravel(), "sign": (mean / scale).ravel()}
    profile["weekdays"], expected = build_level_map(
        "_weekday", size=magnitudes, sign=signs
    ), counts * magnitudes.take(bins["_weekday"])

    for name, period in {
        "hours": "_hour",
        "months": "_month",
        "years": "_year",
    }.items():
        is_constant = is_daily and period == "_hour"
        factors = (
            np.ones_like(scale)
            if is_constant
            else 1 + estimate_effect(abs_sums - expected, expected, period)
        )
        profile[name], expected = build_level_map(
            period, factor=factors
        ), expected * factors.take(bins[period])
    factors = 1 + estimate_effect(abs_sums - expected, expected, "_part")
    shifts = estimate_effect(
        signed_sums - expected * signs.take(bins["_weekday"]), expected, "_part"
    )
    profile["parts"] = build_level_map("_part", factor=factors, shift=shifts)
    profile["last_year"] = np.maximum.reduceat(
        cells["_year"], np.flatnonzero(is_series_start)
    ).astype(np.int32)
    return pa.StructArray.from_arrays(list(profile.values()), list(profile))


def _build_map_array(mask: np.ndarray, key_offset: int, items: pa.Array) -> pa.MapArray:
    """Build one map per ``mask`` row, pairing its true column indices plus ``key_offset`` with successive ``items``."""
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.MapArray.from_arrays(
        offsets, pa.array(mask.nonzero()[1] + key_offset, pa.int32()), items
    )
