"""A global regression model over all series in a panel, bundled with its feature pipeline."""

from __future__ import annotations

import logging
import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile, product, zip_longest

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfcast.concurrency import map_concurrently
from shelfcast.features.encoders import (
    BASELINE_COLUMN,
    TargetEncoder,
    TargetEncoderModel,
    SeriesEncoder,
)
from shelfcast.features.stage import Stage
from shelfcast.features.steps import (
    TimeSignature,
    build_calendar_steps,
    get_column_roles,
    depends_only_on_time,
    keeps_layout,
)
from shelfcast.models.bagging import fit_bagged_forest, supports_block_bagging
from shelfcast.models.bins import (
    compute_bin_edges,
    bin_rows,
    edge_sample_fraction,
    edge_sample,
)
from shelfcast.models.boosting import boost, supports_block_boosting
from shelfcast.models.draws import BootstrapCache
from shelfcast.models.forests import split_into_subforests, fit_in_groves
from shelfcast.models.memory import (
    estimate_boosting_memory_fraction,
    estimate_fit_memory_fraction,
    estimate_matrix_memory_fraction,
    fit_memory_budget,
)
from shelfcast.models.numeric import NumericModel
from shelfcast.models.ridge import fit_ridge, can_solve_in_blocks
from shelfcast.models.sheets import (
    ORDER,
    PART,
    TIME,
    VALUE,
    WEIGHT,
    ColumnarDataset,
    pack_batches,
)
from shelfcast.operators.columns import alias_columns, union_by_name
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

log = logging.getLogger(__name__)

Steps = Sequence[Estimator | Transformer]

SAMPLE, HELD_OUT = "_sample", "_held_out"
COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "_label",
    "weightCol": "_weight",
    "predictionCol": "_multiple",
}

# ROWS_PER_TASK caps the matrix rows per task. Tree training makes many short passes, so extra tasks only help on
# larger data: below the cap, concurrent fits share max(FEW_TASKS, sqrt(rows) / ROOT_ROWS_PER_TASK) tasks.
ROWS_PER_TASK = 250_000
FEW_TASKS = 4
ROOT_ROWS_PER_TASK = 40
# Persist matrices to disk when they would exceed this fraction of the training memory budget.
MATRIX_MEMORY_FRACTION = 0.5
# The calendar lookup is sent to every task, so above this many distinct times its features are stored per row instead.
MAX_DISTINCT_TIMES = 20_000


@dataclass(eq=False)
class Workflow(Stage, Estimator):
    """Apply feature ``steps`` (``default_steps`` if omitted) to a panel and fit any MLlib regressor on the result.

    ``SeriesEncoder`` encodes each series, and the target is normalized by the series' baseline. Trees therefore need
    no split per series, and a series a hundred times larger than the rest is no harder to fit. ``predictors``
    defaults to all numeric columns, including those of the input panel. Null predictor values are filled with 0.
    """

    series: Series
    regressor: Estimator
    steps: Steps | None = None
    predictors: Sequence[str] | None = None

    def _fit(self, train_df: DataFrame) -> WorkflowModel:
        ((model,),) = DesignMatrix(
            train_df, self.series, self.steps, self.predictors
        ).fit([self.regressor])
        return model


@dataclass(eq=False)
class WorkflowModel(Stage, Model):
    """Fitted feature steps and regressor. Scoring needs no target value and supports unseen series."""

    series: Series
    steps: Sequence[Transformer]
    predictors: Sequence[str]
    regressor: Model | None

    def _transform(self, rows: DataFrame) -> DataFrame:
        return predict_all(rows, {"prediction": self})


Fits = Mapping[str, Sequence[WorkflowModel]]


class DesignMatrix:
    """Training matrices for one or more ``samples`` of a panel, shared by any number of regressors.

    A sample is a row filter, such as a fold, and its matrix has one row per matching row. ``held_out`` optionally
    gives a filter per sample that selects additional rows for evaluation. The series encoder and any estimator steps
    are fitted on each sample separately. All samples are encoded and written in one pass: as columnar batches for
    block-based fits, and as plain rows for the matrices, whose feature columns are added after repartitioning.
    Each format is materialized on first use.
    """

    def __init__(
        self,
        panel: DataFrame,
        series: Series,
        steps: Steps | None = None,
        predictors: Sequence[str] | None = None,
        samples: Sequence[Column] | None = None,
        held_out: Sequence[Column] = (),
    ) -> None:
        self.series, self.spark, samples = (
            series,
            panel.sparkSession,
            samples or [lit(True)],
        )
        self._samples = range(len(samples))
        self._cached = {}
        self._fits = {}
        self._known_edges = {}
        self._placing_edges = [threading.Lock() for _ in samples]
        self._stored = None
        self._packed = {}
        self._storing = threading.Lock()
        self._bootstraps = {}
        self._panel = panel = panel.filter(col(series.value).isNotNull())
        steps = list(default_steps(panel, series) if steps is None else steps)
        self._learned = any(isinstance(step, Estimator) for step in steps)
        if self._learned:
            pipelines = map_concurrently(
                self.spark, Pipeline(stages=steps).fit, map(panel.where, samples)
            )
            self._steps = [pipeline.stages for pipeline in pipelines]
        else:
            self._steps = [steps] * len(samples)

        train_sample_ids = _sample_ids(samples)
        sample_ids = _sample_ids(
            [
                train | valid
                for train, valid in zip_longest(samples, held_out, fillvalue=False)
            ]
        )
        self._encoder = SeriesEncoder(series, SAMPLE).fit(
            panel.withColumn(SAMPLE, train_sample_ids)
        )
        encoded_df = self._encoder.transform(
            series.spread(panel).withColumn(SAMPLE, sample_ids)
        )
        in_sample = coalesce(
            *(when(col(SAMPLE) == i, cond) for i, cond in enumerate(samples)),
            lit(False),
        )
        meta_cols = {HELD_OUT: ~in_sample, ORDER: xxhash64(*series.point)}
        self._encoded = encoded_df.withColumns(meta_cols)
        exploded_df = panel.withColumn(SAMPLE, explode(sample_ids))
        counts = (
            exploded_df.groupBy(SAMPLE)
            .agg(count_if(~meta_cols[HELD_OUT]), count_if(meta_cols[HELD_OUT]))
            .collect()
        )
        self.training_rows, self.held_out_rows = (
            Counter({row[0]: row[i] for row in counts}) for i in (1, 2)
        )

        self.predictors, self._not_numbers = {}, set()
        for sample_group, features_df in self._featured(self._encoded):
            roles = get_column_roles(
                features_df.drop(SAMPLE, HELD_OUT, ORDER, BASELINE_COLUMN),
                series,
                predictors,
            )
            self.predictors |= dict.fromkeys(
                sample_group,
                [name for name, role in roles.items() if role == "predictor"],
            )
            ml_fields = (
                f
                for f in features_df.schema
                if f.dataType == VectorUDT() or "ml_attr" in f.metadata
            )
            self._not_numbers |= {field.name for field in ml_fields}

    def matrix(self, sample: int, fits: int | None = None) -> DataFrame:
        """Return a sample's feature matrix, including held-out rows, partitioned for ``fits`` concurrent fits.

        ``fits`` defaults to the count set by ``cached``. Partitioning depends on the data rather than the cluster,
        so seeded fits are reproducible across clusters.
        """
        if sample in self._cached:
            return self._cached[sample]
        sample_df = self._in_layout(
            sample, self._rows().filter(col(SAMPLE) == sample), fits
        )
        return _assemble_features(sample_df, self.predictors[sample]).select(
            "features", HELD_OUT, *self._targets
        )

    @contextmanager
    def cached(
        self, samples: Sequence[int], regressors: Sequence[Estimator]
    ) -> Iterator[None]:
        """Cache the matrices of ``samples`` while ``regressors`` are trained and scored on them.

        A fit reads its matrix only a few times but its internal copy on every pass, so large matrices are persisted
        to disk to free memory. No matrix is cached for a sample whose fits are all block-based.
        """
        num_fits = len(samples) * sum(
            len(split_into_subforests(regressor)) for regressor in regressors
        )
        row_counts = self.training_rows + self.held_out_rows
        memory_fraction = sum(
            estimate_matrix_memory_fraction(
                self.spark, row_counts[sample], len(self.predictors[sample])
            )
            for sample in samples
        )
        level = (
            StorageLevel.DISK_ONLY
            if memory_fraction > MATRIX_MEMORY_FRACTION
            else StorageLevel.MEMORY_AND_DISK_DESER
        )
        bootstrap_cache = BootstrapCache()

        def cache_sample(sample: int) -> None:
            self._fits[sample], self._bootstraps[sample] = num_fits, (
                bootstrap_cache if len(samples) > 1 else None
            )
            if any(self._block_fit(regressor, sample) for regressor in regressors):
                self._sheets(sample)
            if not all(self._block_fit(regressor, sample) for regressor in regressors):
                self._cached[sample] = self.matrix(sample, num_fits).persist(level)
                self._cached[sample].count()

        try:
            map_concurrently(self.spark, cache_sample, samples)
            yield
        finally:
            bootstrap_cache.close()
            for sample in self._fits.keys() & samples:
                del self._fits[sample], self._bootstraps[sample]
            for sample in self._cached.keys() & samples:
                self._cached.pop(sample).unpersist()

    def train(
        self, regressor: Estimator, sample: int, predictors: Sequence[str] | None = None
    ) -> WorkflowModel:
        """Fit a regressor on a sample, optionally using a subset of its numeric ``predictors``.

        Rows are weighted by their baseline. Only a regressor with ``HELD_OUT`` as its ``validationIndicatorCol``
        receives the held-out rows. The fit blocks until enough of the memory budget, which is shared by all
        ``DesignMatrix`` instances, is available.
        """
        model = None
        predictors = predictors or self.predictors[sample]
        if self.training_rows[sample]:
            params = {
                regressor.getParam(name): column
                for name, column in COLUMN_PARAMS.items()
                if regressor.hasParam(name)
            }
            fit_fn = self._block_fit(regressor, sample) or self._fit_on_matrix
            model = fit_fn(regressor.copy(params), sample, predictors)
        else:
            log.warning("no training rows; the model will predict zero")
        steps = [self._encoder.only(sample), *self._steps[sample]]
        return WorkflowModel(self.series, steps, predictors, model)

    def fit(
        self, regressors: Sequence[Estimator], samples: Sequence[int] | None = None
    ) -> list[list[WorkflowModel]]:
        """Train every regressor on each of ``samples`` (all by default) concurrently."""
        samples = self._samples if samples is None else samples
        with self.cached(samples, regressors):
            models = iter(
                map_concurrently(
                    self.spark,
                    lambda pair: self.train(*pair),
                    product(regressors, samples),
                )
            )
        return [[next(models) for _ in samples] for _ in regressors]

    def score(self, model: WorkflowModel, sample: int) -> DataFrame:
        """Return ``actual`` and ``prediction`` for each held-out row of the sample the model was trained on."""
        if isinstance(model.regressor, NumericModel):
            kernel = model.regressor.kernel()
            dataset = self._sheets(sample, model.predictors, held_out=True)
            df = dataset.rows(["_multiple"], lambda features: [kernel(features.T)])
        else:
            df = self._narrowed(sample, model.predictors).filter(HELD_OUT)
            df = (
                model.regressor.transform(df)
                if model.regressor
                else df.withColumn("_multiple", lit(0.0))
            )
        return df.selectExpr(
            "_label * _weight AS actual", "_multiple * _weight AS prediction"
        )

    def held_out_numbers(self, sample: int) -> DataFrame:
        """Return ``_label``, ``_weight`` and the numeric predictors for a sample's held-out rows."""
        return self._sheets(sample, held_out=True).rows(self.predictors[sample], list)

    def predict(self, rows: DataFrame, sample: Column, models: Fits) -> DataFrame:
        """Add one prediction column per entry in ``models``, in a single pass.

        ``models`` maps each column name to its models, indexed by sample ID. ``sample`` selects the model for each row.
        """
        scored_dfs = []
        for sample_ids, features_df in self._featured(
            self._encoder.transform(_nest_input_columns(rows, array(sample)))
        ):
            group_models = {
                name: {i: fits[i] for i in sample_ids if i < len(fits)}
                for name, fits in models.items()
            }
            scored_dfs.append(
                _predict(features_df, self.predictors[sample_ids[0]], group_models)
            )
        return union_by_name(scored_dfs)

    @property
    def _targets(self) -> list[Column]:
        return alias_columns(
            {
                "_label": col(self.series.value) / col(BASELINE_COLUMN),
                "_weight": col(BASELINE_COLUMN),
            }
        )

    def _rows(self) -> DataFrame:
        with self._storing:
            if self._stored is None:
                self._stored = materialize(
                    self._encoded.sortWithinPartitions(SAMPLE), "samples"
                )
        return self._stored

    def _sheets(
        self,
        sample: int,
        predictors: Sequence[str] | None = None,
        held_out: bool = False,
    ) -> ColumnarDataset:
        """Return a sample's training or ``held_out`` rows in columnar form, optionally limited to ``predictors``."""
        with self._storing:
            if (sample, held_out) not in self._packed:
                self._pack(
                    *next(
                        group
                        for group in self._featured(self._encoded)
                        if sample in group[0]
                    )
                )
        table, calendar = self._packed[sample, held_out]
        num_rows = (self.held_out_rows if held_out else self.training_rows)[sample]
        # Samples that are ``cached`` together are fitted concurrently, so divide the cores among them.
        cores = math.ceil(
            self.spark.sparkContext.defaultParallelism / max(len(self._fits), 1)
        )
        return ColumnarDataset(
            table, num_rows, predictors or self.predictors[sample], calendar, cores
        )

    def _pack(self, samples: Sequence[int], features_df: DataFrame) -> None:
        """Write columnar batches for samples with shared steps. Spark prunes features held in the calendar lookup."""
        names, (times, calendar) = self.predictors[samples[0]], self._calendar(
            samples[0], features_df.columns
        )
        base_cols = {
            PART: 2 * col(SAMPLE) + col(HELD_OUT).cast("int"),
            TIME: col(self.series.time) if calendar else lit(0),
            VALUE: col(self.series.value).cast("double"),
            WEIGHT: col(BASELINE_COLUMN),
        }
        df = _cast_predictors_to_double(
            features_df,
            [name for name in names if name not in calendar],
            ORDER,
            *alias_columns(base_cols),
        )
        partition_keys = list(product(samples, (False, True)))
        tables = pack_batches(
            df, [2 * sample + held_out for sample, held_out in partition_keys], times
        )
        self._packed |= {
            key: (table, calendar) for key, table in zip(partition_keys, tables)
        }

    def _calendar(
        self, sample: int, columns: Sequence[str]
    ) -> tuple[pa.Array, dict[str, np.ndarray]]:
        """Return the distinct times and a lookup of time-only predictors, falling back to ``[0]`` and an empty one."""
        time_col = self.series.time
        steps = list(
            dropwhile(
                lambda step: isinstance(step, TargetEncoderModel), self._steps[sample]
            )
        )
        if time_col in columns and all(
            depends_only_on_time(step, time_col) for step in steps
        ):
            times_df = (
                self._panel.select(time_col).distinct().limit(MAX_DISTINCT_TIMES + 1)
            )
            features_df = PipelineModel(steps).transform(times_df)
            names = [
                name for name in self.predictors[sample] if name in features_df.columns
            ]
            # A feature such as "day" or "hour" may have overwritten a time column of the same name.
            if (
                names
                and features_df.schema[time_col].dataType
                == times_df.schema[time_col].dataType
            ):
                lookup = _cast_predictors_to_double(
                    features_df, names, time_col
                ).toArrow()
                if len(lookup) <= MAX_DISTINCT_TIMES:
                    return lookup[time_col].combine_chunks(), {
                        name: lookup[name].to_numpy() for name in names
                    }
        return pa.array([0]), {}

    def _in_layout(
        self, sample: int, rows: DataFrame, fits: int | None = None
    ) -> DataFrame:
        """Apply a sample's feature steps to ``rows``, matching the partitioning and sort order of its matrix."""
        pipeline = PipelineModel(self._steps[sample])
        repartition = partial(
            _repartition_for_fit,
            size=self.training_rows[sample],
            fits=fits or self._fits.get(sample, 1),
        )
        # A fitted step may perform a join, which would lose the partitioning and sort order.
        may_join = self._learned and not all(map(keeps_layout, pipeline.stages))
        return (
            repartition(pipeline.transform(rows))
            if may_join
            else pipeline.transform(repartition(rows))
        )

    def _block_fit(
        self, regressor: Estimator, sample: int
    ) -> Callable[..., Model] | None:
        """Return the block-based fit method for a regressor and sample, or ``None`` if the matrix is required."""
        num_rows = self.training_rows[sample]
        predictors = self.predictors[sample]
        if not self._not_numbers.isdisjoint(predictors):
            return None
        if supports_block_boosting(regressor, num_rows):
            return self._boost
        if can_solve_in_blocks(regressor, num_rows, len(predictors)):
            return self._solve
        return (
            self._bag
            if supports_block_bagging(regressor, num_rows, len(predictors))
            else None
        )

    def _fit_on_matrix(
        self, regressor: Estimator, sample: int, predictors: Sequence[str]
    ) -> Model:
        matrix, num_rows = (
            self._narrowed(sample, predictors),
            self.training_rows[sample],
        )
        if not _has_validation_col(regressor):
            matrix = matrix.filter(~col(HELD_OUT))
        with fit_memory_budget.take(
            sum(
                estimate_fit_memory_fraction(subforest, matrix, num_rows)
                for subforest in split_into_subforests(regressor)
            )
        ):
            return fit_in_groves(regressor, matrix)

    def _boost(
        self, regressor: GBTRegressor, sample: int, predictors: Sequence[str]
    ) -> Model:
        """Fit boosted trees in blocks. Rows are not subsampled, so they are binned without a shuffle."""
        datasets, (edges,) = [self._sheets(sample, predictors)], self._edges(
            regressor, sample, predictors
        )
        if _has_validation_col(regressor) and self.held_out_rows[sample]:
            datasets.append(self._sheets(sample, predictors, held_out=True))
        with fit_memory_budget.take(
            estimate_boosting_memory_fraction(
                self.spark, sum(dataset.size for dataset in datasets), len(predictors)
            )
        ):
            return boost(
                regressor, edges, *(bin_rows(dataset, edges) for dataset in datasets)
            )

    def _bag(
        self, regressor: RandomForestRegressor, sample: int, predictors: Sequence[str]
    ) -> Model:
        dataset = self._sheets(sample, predictors)
        edges = self._edges(regressor, sample, predictors)
        num_tasks = _choose_num_tasks(dataset.size, self._fits.get(sample, 1))
        return fit_bagged_forest(
            regressor, edges, dataset, num_tasks, self._bootstraps.get(sample)
        )

    def _solve(
        self, regressor: LinearRegression, sample: int, predictors: Sequence[str]
    ) -> Model:
        return fit_ridge(regressor, self._sheets(sample, predictors))

    def _edges(
        self, regressor: Estimator, sample: int, predictors: Sequence[str]
    ) -> list[list[np.ndarray]]:
        """Return the bin edges for each subforest, cached across fits that would sample the same rows."""
        seeds = tuple(
            subforest.getSeed() for subforest in split_into_subforests(regressor)
        )
        cache_key = sample, self._fits.get(sample, 1), regressor.getMaxBins(), seeds
        with self._placing_edges[sample]:
            if cache_key not in self._known_edges:
                self._known_edges[cache_key] = self._place_edges(*cache_key)
        return [
            [edges_by_name[name] for name in predictors]
            for edges_by_name in self._known_edges[cache_key]
        ]

    def _place_edges(
        self, sample: int, fits: int, max_bins: int, seeds: Sequence[int]
    ) -> list[dict[str, np.ndarray]]:
        """Compute each predictor's bin edges per seed, using the same rows that sampling the matrix would select."""
        dataset = self._sheets(sample)
        num_tasks = _choose_num_tasks(dataset.size, fits)
        fraction = edge_sample_fraction(dataset.size, max_bins)
        draw_sample = partial(
            edge_sample,
            self.spark,
            num_tasks,
            dataset.largest_partition(num_tasks),
            fraction,
        )
        rows_by_seed, weight = dataset.at(
            num_tasks, map_concurrently(self.spark, draw_sample, seeds)
        )
        return [
            dict(
                zip(
                    dataset.predictors,
                    compute_bin_edges(rows, fraction * weight, max_bins),
                )
            )
            for rows in rows_by_seed
        ]

    def _narrowed(self, sample: int, predictors: Sequence[str] | None) -> DataFrame:
        if predictors is None or predictors == self.predictors[sample]:
            return self.matrix(sample)
        indices = [self.predictors[sample].index(name) for name in predictors]
        slicer = VectorSlicer(inputCol="_all", outputCol="features", indices=indices)
        return slicer.transform(
            self.matrix(sample).withColumnRenamed("features", "_all")
        )

    def _featured(self, encoded_df: DataFrame) -> list[tuple[Sequence[int], DataFrame]]:
        """Return the sample IDs and transformed rows for each group of samples that share feature steps."""
        if not self._learned:
            return [
                (self._samples, PipelineModel(self._steps[0]).transform(encoded_df))
            ]
        sample_dfs = (
            encoded_df.filter(col(SAMPLE) == sample) for sample in self._samples
        )
        return [
            ([sample], PipelineModel(self._steps[sample]).transform(df))
            for sample, df in enumerate(sample_dfs)
        ]


def default_steps(panel: DataFrame, series: Series) -> Steps:
    """Build calendar steps (with time of day for timestamps) and a target encoder for non-key string columns."""
    dtypes = dict(panel.dtypes)
    string_cols = [
        name
        for name, dtype in dtypes.items()
        if dtype == "string" and name not in series.keys
    ]
    calendar_steps = (
        build_calendar_steps(series)
        if dtypes[series.time] == "date"
        else [TimeSignature(series.time)]
    )
    return (
        [TargetEncoder(string_cols, series.value), *calendar_steps]
        if string_cols
        else calendar_steps
    )


def predict_all(rows: DataFrame, models: Mapping[str, WorkflowModel]) -> DataFrame:
    """Add one prediction column per named model. Models must share the same ``DesignMatrix`` sample and features."""
    first_model = next(iter(models.values()))
    features_df = PipelineModel(list(first_model.steps)).transform(
        _nest_input_columns(rows, lit(0))
    )
    return _predict(
        features_df,
        first_model.predictors,
        {name: {0: model} for name, model in models.items()},
    )


def _has_validation_col(regressor: Estimator) -> bool:
    return regressor.hasParam("validationIndicatorCol") and regressor.isSet(
        "validationIndicatorCol"
    )


def _choose_num_tasks(size: int, fits: int) -> int:
    """Return the task count per fit for ``fits`` concurrent fits of ``size`` training rows each."""
    return math.ceil(
        max(
            size / ROWS_PER_TASK,
            max(math.sqrt(size) / ROOT_ROWS_PER_TASK, FEW_TASKS) / fits,
            2,
        )
    )


def _repartition_for_fit(rows: DataFrame, size: int, fits: int) -> DataFrame:
    return rows.repartition(_choose_num_tasks(size, fits), ORDER).sortWithinPartitions(
        ORDER
    )


def _sample_ids(samples: Sequence[Column]) -> Column:
    """Return an array column with the IDs of the samples each row belongs to."""
    return array_remove(
        array(*(when(cond, i).otherwise(-1) for i, cond in enumerate(samples))), -1
    )


def _nest_input_columns(rows: DataFrame, sample: Column) -> DataFrame:
    """Preserve the input columns in a struct, because feature steps may overwrite or drop them."""
    return rows.withColumns({"_row": struct(*rows.columns), SAMPLE: sample})


def _predict(
    features_df: DataFrame,
    predictors: Sequence[str],
    models: Mapping[str, Mapping[int, WorkflowModel]],
) -> DataFrame:
    input_cols = ["features"]
    if any(
        isinstance(model.regressor, NumericModel)
        for fits in models.values()
        for model in fits.values()
    ):
        input_cols.append(
            struct(
                *(col(name).cast("double").alias(name) for name in predictors)
            ).alias("_numbers")
        )
    scored_df = _assemble_features(features_df, predictors).select(
        "_row", SAMPLE, *input_cols, BASELINE_COLUMN
    )
    predictions = {}
    for name, fits in models.items():
        multipliers = []
        for sample, model in fits.items():
            if model.regressor:
                output_col = f"_multiple_{len(predictions)}_{sample}"
                if isinstance(model.regressor, NumericModel):
                    scored_df = scored_df.withColumn(
                        output_col, model.regressor.prediction(col("_numbers"))
                    )
                else:
                    scored_df = model.regressor.transform(scored_df).withColumnRenamed(
                        "_multiple", output_col
                    )
                multipliers.append(when(col(SAMPLE) == sample, col(output_col)))
        predictions[name] = coalesce(*multipliers, lit(0.0)) * col(BASELINE_COLUMN)
    return scored_df.select("_row.*", *alias_columns(predictions))


def _fill_null_predictors(rows: DataFrame, predictors: Sequence[str]) -> DataFrame:
    return rows.fillna(0, list(predictors)).fillna(False, list(predictors))


def _cast_predictors_to_double(
    rows: DataFrame, predictors: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    return _fill_null_predictors(rows, predictors).select(
        *extra_cols, *(col(name).cast("double") for name in predictors)
    )


def _assemble_features(rows: DataFrame, predictors: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(predictors), outputCol="features").transform(
        _fill_null_predictors(rows, predictors)
    )
