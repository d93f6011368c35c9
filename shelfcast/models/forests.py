"""Train a large random forest as several smaller subforests in parallel.

MLlib stores a bootstrap count for every row and tree, and each task sends a histogram for every node that is split in a
pass. Both costs scale with the number of trees, so capping the subforest size bounds them. Because the trees are
independent, averaging the subforests is equivalent to an ordinary random forest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.concurrency import map_concurrently
from shelfcast.features.stage import Stage
from shelfcast.models.memory import estimate_fit_memory_fraction

TREES_PER_GROVE = 64
# MLlib adds the partition index to the seed, so the gap between subforest seeds must exceed any partition count.
SEED_STRIDE = 1 << 32


def split_into_subforests(regressor: Estimator) -> list[Estimator]:
    """Split a random forest into near-equal subforests with distinct seeds. Other regressors are left unchanged."""
    if not isinstance(regressor, RandomForestRegressor):
        return [regressor]
    num_trees = regressor.getNumTrees()
    seed = regressor.getSeed()
    num_subforests = math.ceil(num_trees / TREES_PER_GROVE)
    sizes_by_seed = {
        seed ^ index * SEED_STRIDE: (num_trees + index) // num_subforests
        for index in range(num_subforests)
    }
    return [
        regressor.copy({regressor.seed: subforest_seed, regressor.numTrees: size})
        for subforest_seed, size in sizes_by_seed.items()
    ]


def fit_in_groves(regressor: Estimator, training_df: DataFrame) -> Model:
    """Fit ``regressor`` on an already cached DataFrame, training as many subforests concurrently as memory allows."""
    subforests = split_into_subforests(regressor)
    if len(subforests) == 1:
        return regressor.fit(training_df)
    max_concurrency = max(
        int(
            1
            / estimate_fit_memory_fraction(
                subforests[-1], training_df, max(training_df.count(), 1)
            )
        ),
        1,
    )
    return SubforestEnsemble(
        map_concurrently(
            training_df.sparkSession,
            lambda subforest: subforest.fit(training_df),
            subforests,
            at_once=max_concurrency,
        )
    )


@dataclass(eq=False)
class SubforestEnsemble(Stage, Model):
    """Averages the predictions of all trees across the subforests in ``groves``."""

    groves: Sequence[RandomForestRegressionModel]

    @property
    def getNumTrees(self) -> int:
        """The total number of trees, named to match MLlib's model API."""
        return sum(subforest.getNumTrees for subforest in self.groves)

    def _transform(self, rows: DataFrame) -> DataFrame:
        scored_df = rows
        prediction_col = self.groves[0].getPredictionCol()
        weighted_sum = lit(0.0)
        for index, subforest in enumerate(self.groves):
            scored_df = subforest.transform(scored_df).withColumnRenamed(
                prediction_col, f"_grove_{index}"
            )
            weighted_sum += col(f"_grove_{index}") * subforest.getNumTrees
        return scored_df.select(
            *rows.columns, (weighted_sum / self.getNumTrees).alias(prediction_col)
        )
