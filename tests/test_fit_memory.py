"""Test that concurrent tree model fits are throttled under memory pressure without changing the models."""

import threading
import time
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from shelfcast.concurrency import WeightedSemaphore, map_concurrently
from shelfcast.models.regressors import boosted_trees, linear, random_forest
from shelfcast.models.workflow import DesignMatrix
from tests.support import SERIES, panel, rows


class ConcurrencyTracker:
    """Track the peak number of concurrent operations in ``most``."""

    def __init__(self):
        self.most = 0
        self._now = 0
        self._lock = threading.Lock()

    @contextmanager
    def running(self):
        with self._lock:
            self._now += 1
            self.most = max(self.most, self._now)
        yield
        with self._lock:
            self._now -= 1


@pytest.fixture(scope="module")
def design(spark):
    return DesignMatrix(
        panel(spark, {"a": np.random.default_rng(3).integers(1, 99, 300)}), SERIES
    )


def test_low_memory_runs_tree_fits_sequentially_with_same_predictions(
    design, monkeypatch
):
    def fit_and_predict():
        models = design.fit(
            [
                boosted_trees(2),
                boosted_trees(1, depth=2),
                random_forest(trees=6, depth=2),
            ]
        )
        return [
            rows(model.regressor.transform(design.matrix(0)), "_label", "_multiple")
            for (model,) in models
        ]

    tracker = ConcurrencyTracker()
    for regressor_cls in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(
            regressor_cls, "_fit", tracker.running()(regressor_cls._fit)
        )
    monkeypatch.setattr("shelfcast.models.forests.TREES_PER_GROVE", 2)
    concurrent_predictions = fit_and_predict()
    assert tracker.most > 1

    tracker.most = 0
    monkeypatch.setattr("shelfcast.models.memory.FITS_PART", 1e-9)
    assert fit_and_predict() == concurrent_predictions and tracker.most == 1


@pytest.mark.parametrize("part, in_memory", [(0.5, True), (1e-9, False)])
def test_large_matrices_are_not_cached_in_memory(design, monkeypatch, part, in_memory):
    monkeypatch.setattr("shelfcast.models.memory.FITS_PART", part)
    with design.cached([0], [linear()]):
        assert (
            design.matrix(0).storageLevel.useMemory == in_memory
            and design.matrix(0).count() == 300
        )


@pytest.mark.parametrize(
    "shares, most", [([0.4] * 5, 2), ([3.0, 0.1], 1), ([3.0, 0.0, 0.0], 3)]
)
def test_weighted_semaphore_limits_concurrency_and_releases_on_error(
    spark, shares, most
):
    semaphore = WeightedSemaphore()
    tracker = ConcurrencyTracker()
    with pytest.raises(KeyError), semaphore.take(1.0):
        raise KeyError

    def hold_semaphore(weight):
        with semaphore.take(weight), tracker.running():
            time.sleep(0.5)

    map_concurrently(spark, hold_semaphore, shares)
    assert tracker.most == most
