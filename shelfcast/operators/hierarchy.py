"""Hierarchical forecast reconciliation, e.g. across company, warehouse and category (Hyndman, Lee and Wang, 2016)."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnotnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from shelfcast.operators.columns import alias_columns, explode_variants, union_by_name
from shelfcast.operators.joins import salted_join
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

DEPTH = "depth"
# Variance floor: forecasts with a lower variance are weighted equally during reconciliation.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class Hierarchy:
    """The aggregation hierarchy of a panel whose keys are ordered from coarsest to finest.

    A node is identified by its ``depth`` and its first ``depth`` keys; the remaining keys are null. Depth 0 is the
    grand total. The depth distinguishes an aggregate from a series whose key is actually null.
    """

    series: Series

    @property
    def nodes(self) -> Series:
        """The ``Series`` definition for a panel with one series per node."""
        return replace(self.series, keys=(DEPTH, *self.series.keys), null_keys=True)

    def totals(self, panel: DataFrame) -> DataFrame:
        """Roll the panel up to every node in one shuffle, with map-side partial aggregation."""
        time, value = self.series.time, self.series.value
        exploded = panel.select(
            explode_variants(map(self._node, self._depths)), time, value
        )
        return exploded.groupBy(*self.nodes.point).agg(F.sum(value).alias(value))

    def reconcile(self, forecasts: DataFrame) -> DataFrame:
        """Add ``reconciled`` to a panel of nodes with a ``prediction`` and its error ``variance``.

        Minimizes the inverse-variance weighted squared adjustments, subject to each node equalling the sum of its
        children at each time, so low-variance forecasts change little. Values are not clipped at zero. A node
        without a prediction or variance gets the sum of its children, or 0, and rows are added for missing ancestors.

        No matrix is built. A bottom-up pass combines each node's forecast with the sum of its children's, and a
        top-down pass distributes the remaining discrepancy in proportion to variance. Each level takes one
        aggregation and one salted join, so a node may have any number of children.
        """
        forecasts = materialize(forecasts, "base-forecasts")
        merged = {}
        for depth in reversed(self._depths):
            merged[depth] = materialize(
                self._merged(forecasts, depth, merged.get(depth + 1)),
                "merged-forecasts",
            )

        levels = [merged[0].withColumn("reconciled", col("_estimate"))]
        for depth in self._depths[1:]:
            join_keys = self._point(depth - 1)
            factor = (col("reconciled") - col("_sum")) / col("_sum_variance")
            adjustments = levels[-1].select(
                *join_keys, *alias_columns({"_pull": factor, "_rows": col("_children")})
            )
            joined = salted_join(
                merged[depth], materialize(adjustments, "pulls"), join_keys, "_rows"
            )
            levels.append(
                joined.withColumn(
                    "reconciled", col("_estimate") + col("_pull") * col("_variance")
                )
            )
        return union_by_name(levels).select(
            *forecasts.drop("reconciled").columns, "reconciled"
        )

    def _merged(
        self, forecasts: DataFrame, depth: int, children: DataFrame | None
    ) -> DataFrame:
        """Return the nodes at ``depth``, each with the optimal ``_estimate`` from its subtree and its ``_variance``."""
        group_keys = self._point(depth)
        null_double = lit(None).cast("double")
        df = forecasts.filter(col(DEPTH) == depth).drop(
            DEPTH, "reconciled", *self.series.keys[depth:]
        )
        node_aggs = {
            name: first(name, ignorenulls=True)
            for name in df.columns
            if name not in group_keys
        }
        df = df.withColumns({"_estimate": null_double, "_variance": null_double})
        if children is not None:
            df = union_by_name(
                [df, children.select(*group_keys, "_estimate", "_variance")]
            )
        sums = {
            "_sum": F.sum("_estimate"),
            "_sum_variance": F.sum("_variance"),
            "_children": count("_estimate"),
        }
        nodes = df.groupBy(*group_keys).agg(*alias_columns(node_aggs | sums))

        is_valid = isnotnull("prediction") & isnotnull("variance")
        child_sum = zeroifnull("_sum")
        variance = when(is_valid, greatest("variance", lit(MIN_VARIANCE)))
        weight = when(
            is_valid,
            coalesce(
                col("_sum_variance") / (variance + col("_sum_variance")), lit(1.0)
            ),
        )
        columns = {
            DEPTH: lit(depth),
            "_estimate": child_sum
            + zeroifnull(weight * (col("prediction") - child_sum)),
            "_variance": coalesce(
                weight * variance, col("_sum_variance"), lit(MIN_VARIANCE)
            ),
        }
        return nodes.withColumns(columns)

    @property
    def _depths(self) -> range:
        return range(len(self.series.keys) + 1)

    def _point(self, depth: int) -> list[str]:
        return [*self.series.keys[:depth], self.series.time]

    def _node(self, depth: int) -> dict[str, Column]:
        keys = {
            key: when(lit(index < depth), col(key))
            for index, key in enumerate(self.series.keys)
        }
        return {DEPTH: lit(depth), **keys}


def change_variances(panel: DataFrame, series: Series) -> DataFrame:
    """Estimate the naive forecast's error ``variance`` per series, using 0 as the forecast for the first row."""
    value = col(series.value)
    naive_error = value - lag(value, default=0).over(series.in_time_order())
    squared_errors = panel.filter(value.isNotNull()).withColumn(
        "variance", naive_error**2
    )
    return squared_errors.groupBy(*series.keys).agg(avg("variance").alias("variance"))
