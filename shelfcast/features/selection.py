"""Univariate and forward stepwise feature selection, based on explained target variance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regr_r2, regr_syy, when

from shelfcast.features.stage import Stage
from shelfcast.features.steps import DropFeatures
from shelfcast.operators.columns import create_literal_df
from shelfcast.operators.histories import as_matrices, sum_over_series
from shelfcast.series import Series

# Scores that are equal when rounded to this many decimal places are tied.
SCORE_DECIMALS = 13
# Gains within this tolerance are tied.
GAIN_TIE_TOLERANCE = 1e-9
# A feature is collinear with the selected ones if they leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10


@dataclass(eq=False)
class SelectFeatures(Stage, Estimator):
    """Score ``candidates`` by their squared correlation with ``target``, and drop all but the top ``keep``."""

    target: str
    candidates: Sequence[str]
    keep: int = 5

    def ranking(self, train_df: DataFrame) -> DataFrame:
        """Return one row per ``feature`` with its ``score``, ``rank`` and ``selected`` flag.

        The score is null if the feature or the target is constant. Such features rank last and are never selected.
        """
        schema = "feature string, score double, rank int, selected boolean"
        return create_literal_df(train_df.sparkSession, self._rank(train_df), schema)

    def _fit(self, train_df: DataFrame) -> DropFeatures:
        return DropFeatures(
            names=[
                feature
                for feature, _, _, selected in self._rank(train_df)
                if not selected
            ]
        )

    def _rank(self, train_df: DataFrame) -> list[tuple[str, float | None, int, bool]]:
        numeric_df = train_df.select(
            self.target, *(col(name).cast("double") for name in self.candidates)
        )
        unpivoted_df = numeric_df.unpivot(
            self.target, list(self.candidates), "_feature", "_value"
        )
        score = when(
            regr_syy(self.target, "_value") > 0, regr_r2(self.target, "_value")
        )
        scores = dict(unpivoted_df.groupBy("_feature").agg(score).collect())

        def sort_key(feature: str) -> tuple[float, str]:
            return (
                (
                    1.0
                    if scores.get(feature) is None
                    else -round(scores[feature], SCORE_DECIMALS)
                ),
                feature,
            )

        return [
            (
                feature,
                scores.get(feature),
                rank,
                rank <= self.keep and scores.get(feature) is not None,
            )
            for rank, feature in enumerate(
                sorted(self.candidates, key=sort_key), start=1
            )
        ]


@dataclass(eq=False)
class ForwardSelection(Stage, Estimator):
    """Select up to ``keep`` of the ``candidates`` by forward stepwise regression, and drop the rest.

    The model is a least-squares fit of the series' value, with one intercept per series. A candidate's gain is the
    reduction in squared error from adding it, as a fraction of the intercept-only error. Each step adds the candidate
    with the largest gain, breaking ties by name, until no gain exceeds ``min_gain``. Duplicates and linear
    combinations of selected features have zero gain and are never selected.

    The cross-products of all candidates are computed in a single pass. Each step then applies the sweep operator
    (Goodnight, 1979) to that small matrix, which is equivalent to refitting. Null features are treated as 0. Partition
    by series before adding the candidate columns so that only the narrow panel is shuffled.
    """

    series: Series
    candidates: Sequence[str]
    keep: int = 10
    min_gain: float = 1e-6

    def gains(self, train_df: DataFrame) -> dict[str, float]:
        """Return the gain of each selected feature, in selection order."""
        names = sorted(self.candidates)
        value = col(self.series.value)
        matrices = as_matrices(
            train_df.filter(value.isNotNull()), self.series, [*map(col, names), value]
        )
        scatter = sum_over_series(
            matrices, self.series, _compute_scatter_matrix, (len(names) + 1,) * 2
        )
        feature_ss = np.diag(scatter)[:-1]
        target_ss = scatter[-1, -1]
        selected = {}
        while len(selected) < self.keep and target_ss > 0:
            residual_ss = np.diag(scatter)[:-1]
            gains = (
                scatter[:-1, -1] ** 2
                / np.where(
                    residual_ss > COLLINEARITY_TOLERANCE * feature_ss,
                    residual_ss,
                    np.inf,
                )
                / target_ss
            )
            if gains.max(initial=0) <= self.min_gain:
                break
            best_index = np.argmax(
                (gains >= gains.max() - GAIN_TIE_TOLERANCE) & (gains > 0)
            )
            selected[names[best_index]] = float(gains[best_index])
            scatter = scatter - np.outer(
                scatter[best_index],
                scatter[best_index] / scatter[best_index, best_index],
            )
        return selected

    def steps(self, train_df: DataFrame) -> DataFrame:
        """Return one row per 1-based ``step`` with its ``feature``, ``gain`` and cumulative ``explained`` fraction."""
        gains = self.gains(train_df)
        rows = list(
            zip(
                range(1, len(gains) + 1),
                gains,
                gains.values(),
                accumulate(gains.values()),
            )
        )
        return create_literal_df(
            train_df.sparkSession,
            rows,
            "step int, feature string, gain double, explained double",
        )

    def _fit(self, train_df: DataFrame) -> DropFeatures:
        selected = self.gains(train_df)
        return DropFeatures(
            names=[name for name in self.candidates if name not in selected]
        )


def _compute_scatter_matrix(matrix: np.ndarray) -> np.ndarray:
    # Subtract the first row before centring so that constant columns become exactly zero.
    centred = matrix - matrix[0]
    centred -= centred.mean(axis=0)
    return centred.T @ centred
