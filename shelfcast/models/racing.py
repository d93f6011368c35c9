"""Jointly search features, hyperparameters and model families by successive halving (Jamieson and Talwalkar, 2016)."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.param import Param
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.concurrency import map_concurrently, run_concurrently
from shelfcast.features.selection import ForwardSelection
from shelfcast.features.stage import Stage
from shelfcast.features.steps import get_column_roles, build_seasonal_steps
from shelfcast.functions.errors import error_metrics, missing_to_inf
from shelfcast.models.regressors import SEED, boosted_trees, linear, random_forest
from shelfcast.models.workflow import (
    HELD_OUT,
    DesignMatrix,
    Steps,
    Workflow,
    WorkflowModel,
)
from shelfcast.operators.columns import create_literal_df
from shelfcast.operators.splits import TESTING, TRAINING, Split, time_split
from shelfcast.series import Series

# Early stopping: boosting ends at the first tree whose relative improvement in validation error is below this value.
MIN_IMPROVEMENT = 1e-9
LEADERBOARD_SCHEMA = (
    "round_no int, candidate_id int, model_desc string, n_features int, tree_budget int, n_trees int, n_fit bigint, "
    "n_valid bigint, valid_rmse double, survives boolean, settings string, features array<string>"
)


@dataclass(eq=False)
class HalvingCandidate(Stage):
    """A regressor from a model ``family`` using the top ``n_features`` features. The search sets its tree count."""

    family: str
    regressor: Estimator
    n_features: int

    @property
    def trees(self) -> Param | None:
        """The param that controls the number of trees, or None if the regressor is not a tree ensemble."""
        if isinstance(self.regressor, GBTRegressor):
            return self.regressor.maxIter
        return (
            self.regressor.numTrees
            if isinstance(self.regressor, RandomForestRegressor)
            else None
        )

    @property
    def settings(self) -> str:
        """The regressor's explicitly set params as JSON, excluding the tree count."""
        params = (
            param
            for param in self.regressor.params
            if self.regressor.isSet(param) and param != self.trees
        )
        return json.dumps(
            {param.name: self.regressor.getOrDefault(param) for param in params}
        )

    def with_trees(self, n_trees: int) -> Estimator:
        """Return a copy of the regressor, with ``n_trees`` trees (at least one) if it is a tree ensemble."""
        return self.regressor.copy(
            {self.trees: max(n_trees, 1)} if self.trees else None
        )


def default_halving_candidates(seed: int = SEED) -> list[HalvingCandidate]:
    """Return eight candidates covering every model family with varied hyperparameters and feature counts."""
    return [
        HalvingCandidate("GLM", linear(0.001), 4),
        HalvingCandidate("GLM", linear(0.1), 12),
        HalvingCandidate("RF", random_forest(depth=4, seed=seed), 4),
        HalvingCandidate("RF", random_forest(depth=6, seed=seed), 8),
        HalvingCandidate("RF", random_forest(depth=8, min_rows=200, seed=seed), 12),
        HalvingCandidate("GBM", boosted_trees(depth=2, step=0.3, seed=seed), 4),
        HalvingCandidate("GBM", boosted_trees(depth=3, step=0.2, seed=seed), 8),
        HalvingCandidate("GBM", boosted_trees(depth=4, step=0.1, seed=seed), 12),
    ]


@dataclass(frozen=True)
class CandidateScore:
    """A candidate's validation score for a given tree budget.

    ``number`` is the 1-based candidate ID. ``settled`` is true if more trees would not improve the score.
    """

    number: int
    entrant: HalvingCandidate
    features: Sequence[str]
    budget: int = 0
    n_trees: int = 0
    rmse: float | None = None
    settled: bool = False


@dataclass(frozen=True)
class HalvingResult:
    """The scores from all ``rounds``, each sorted best first, and the ``winner`` as an unfitted workflow."""

    rounds: Sequence[Sequence[CandidateScore]]
    winner: Workflow
    n_fit: int
    n_valid: int

    @property
    def best(self) -> CandidateScore:
        """The best candidate's score in the final round."""
        return self.rounds[-1][0]

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        """Return one row per round and candidate with its RMSE, ``survives`` flag, hyperparameters and features."""
        rows = []
        for round_no, scores in enumerate(self.rounds, start=1):
            for score in scores:
                model_fields = (
                    score.number,
                    score.entrant.family,
                    len(score.features),
                    score.budget,
                    score.n_trees,
                )
                result_fields = (
                    self.n_fit,
                    self.n_valid,
                    score.rmse,
                    score in _keep_top_half(scores),
                )
                rows.append(
                    (
                        round_no,
                        *model_fields,
                        *result_fields,
                        score.entrant.settings,
                        list(score.features),
                    )
                )
        return create_literal_df(spark, rows, LEADERBOARD_SCHEMA)


@dataclass(eq=False)
class SuccessiveHalving(Stage, Estimator):
    """Select one candidate from ``entrants`` by dropping the worse half and doubling the tree budget each round.

    The budget limits trees only: every fit uses all training rows, and every score uses all validation rows. Boosting
    stops early once its validation error stops improving. Early-stopped and linear candidates are not retrained. The
    features produced by ``steps`` (seasonal features by default) are ranked by forward selection on the training
    rows. The series encoding is always included as well.

    ``fit`` holds out the most recent ``validation`` period for scoring, then refits the best candidate on all rows.
    """

    series: Series
    entrants: Sequence[HalvingCandidate] | None = None
    first_budget: int = 5
    validation: str = "6 months"
    steps: Steps | None = None

    def race(self, panel_df: DataFrame, split: Split) -> HalvingResult:
        """Run all rounds on a train/validation split. Ties, e.g. with no validation rows, go to the earlier candidate."""
        candidates = (
            default_halving_candidates() if self.entrants is None else self.entrants
        )
        if not candidates or self.first_budget < 1:
            raise ValueError(
                "a race needs at least one entrant and a first budget of at least one tree"
            )
        steps = build_seasonal_steps(self.series) if self.steps is None else self.steps
        context = HalvingContext(
            panel_df, split, self.series, steps, max(c.n_features for c in candidates)
        )
        rounds = []
        remaining = [
            CandidateScore(i, c, context.features[: c.n_features])
            for i, c in enumerate(candidates, start=1)
        ]
        with context.design.cached(
            [0], [c.with_trees(self.first_budget) for c in candidates]
        ):
            while not rounds or len(remaining) > 1:
                remaining = [
                    replace(score, budget=self.first_budget << len(rounds))
                    for score in remaining
                ]
                scores = map_concurrently(panel_df.sparkSession, context.run, remaining)
                rounds.append(
                    sorted(
                        scores,
                        key=lambda score: (missing_to_inf(score.rmse), score.number),
                    )
                )
                remaining = _keep_top_half(rounds[-1])
        (best,) = remaining
        workflow = Workflow(
            self.series,
            best.entrant.with_trees(best.n_trees),
            steps,
            [*context.encoding, *best.features],
        )
        return HalvingResult(
            rounds,
            workflow,
            context.design.training_rows[0],
            context.design.held_out_rows[0],
        )

    def _fit(self, train_df: DataFrame) -> WorkflowModel:
        return self.race(
            train_df, time_split(train_df, self.series.time, self.validation)
        ).winner.fit(train_df)


class HalvingContext:
    """State shared by all candidates: the ``design`` matrix, series ``encoding`` and ``features`` ranked best first."""

    def __init__(
        self,
        panel_df: DataFrame,
        split: Split,
        series: Series,
        steps: Steps,
        max_features: int,
    ) -> None:
        pipeline_model = Pipeline(stages=list(steps)).fit(split.training(panel_df))
        features_df = pipeline_model.transform(series.spread(split.training(panel_df)))
        predictor_cols = [
            name
            for name, role in get_column_roles(features_df, series).items()
            if role == "predictor"
        ]
        selected, self.design = run_concurrently(
            panel_df.sparkSession,
            lambda: ForwardSelection(series, predictor_cols, max_features).gains(
                features_df
            ),
            lambda: DesignMatrix(
                panel_df,
                series,
                steps,
                samples=[split.side == TRAINING],
                held_out=[split.side == TESTING],
            ),
        )
        # Features that don't improve a linear model may still help tree models, so rank them after the selected ones.
        self.features = list(dict.fromkeys([*selected, *predictor_cols]))
        self.encoding = [
            name for name in self.design.predictors[0] if name not in predictor_cols
        ]

    def run(self, score: CandidateScore) -> CandidateScore:
        """Train and evaluate a candidate with its current tree budget, unless more trees would not improve it."""
        if score.settled:
            return score
        regressor = score.entrant.with_trees(score.budget)
        if isinstance(regressor, GBTRegressor) and self.design.held_out_rows[0]:
            regressor.setParams(
                validationIndicatorCol=HELD_OUT, validationTol=MIN_IMPROVEMENT
            )
        model = self.design.train(regressor, 0, [*self.encoding, *score.features])
        n_trees = (
            model.regressor.getNumTrees
            if score.entrant.trees and model.regressor
            else 0
        )
        (rmse,) = (
            self.design.score(model, 0)
            .agg(*error_metrics(col("actual"), col("prediction"), "rmse"))
            .first()
        )
        return replace(
            score, n_trees=n_trees, rmse=rmse, settled=n_trees < score.budget
        )


def _keep_top_half(scores: Sequence[CandidateScore]) -> Sequence[CandidateScore]:
    return scores[: math.ceil(len(scores) / 2)]
