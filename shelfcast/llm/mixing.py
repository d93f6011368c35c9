"""Mix sources by target weight, sampling whole documents so that each source meets its token target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.expressions import (
    restore_input_columns,
    positions,
    make_struct,
    pack_input_columns,
)
from shelfcast.operators.columns import alias_columns, union_by_name
from shelfcast.operators.joins import null_safe_join, salted_join
from shelfcast.operators.ranking import RangePartitionedValues
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

LENGTH_GROUP_KEYS = ["source", "size"]
# Estimated broadcast size of one (source, length) row, excluding the source name.
BYTES_PER_LENGTH = 128


@dataclass(frozen=True)
class SourceMixer:
    """Allocate ``budget`` times the corpus token count across sources, with at most ``max_copies`` of each document.

    Targets are proportional to the weights and capped at ``max_copies`` times the source size; any excess is
    redistributed. Each source first contributes as many full passes as fit. The remainder is stratified by exact
    document length: all lengths are sampled at the same rate until ``reserve`` tokens remain, then a bounded knapsack
    gets as close to the target as whole documents allow. Within a length, documents are sampled by a seeded id hash.

    Only the hashes are sorted, producing one cutoff per source and length. If the cutoffs fit in ``broadcast_bytes``,
    they are broadcast to avoid shuffling the documents. Otherwise a single salted join is used.

    ``size`` names a column of token counts from any tokenizer; null and negative counts are treated as 0. Zero-token
    documents are only included in full passes. Null is a valid source, and duplicate rows count as separate documents.
    Results are deterministic regardless of row order and partitioning, except that ties between rows with the same id,
    source and size are broken arbitrarily. Empty input produces empty output.
    """

    budget: float = 1.0
    max_copies: int = 1
    seed: int = 0
    reserve: int = 1 << 16
    broadcast_bytes: int = 128 << 20
    id: str = "doc_id"
    source: str = "source"
    size: str = "size"

    def plan(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Add each row's ``source_size``, its source's ``target``, its ``copies`` in the mix and the tokens ``taken``.

        Existing columns with those names are overwritten. ``weights`` must have the source column and a ``weight``.
        Weights are summed per source, and sources without a positive weight get no copies.
        """
        columns = {name: col(name) for name in ("source_size", "target", "copies")}
        return restore_input_columns(
            self._planned(documents, weights),
            {**columns, "taken": col("copies") * col("size")},
        )

    def mix(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Explode each row into its planned copies, adding or overwriting a zero-based ``copy_no`` column."""
        exploded = self._planned(documents, weights).withColumn(
            "copy_no", explode(positions(0, col("copies")))
        )
        return restore_input_columns(exploded, {"copy_no": col("copy_no")})

    def _planned(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        size = greatest(col(self.size).cast("long"), lit(0))
        id_hash = xxhash64(lit(self.seed), self.id)
        rows = pack_input_columns(
            documents, {"source": col(self.source), "size": size, "draw": id_hash}
        )
        cutoffs = self._cutoffs(
            materialize(rows.groupBy(*LENGTH_GROUP_KEYS, "draw").count(), "draws"),
            weights,
        )

        row_bytes = BYTES_PER_LENGTH + zeroifnull(
            octet_length(col("source").cast("string"))
        )
        total_bytes, max_tied = cutoffs.agg(
            zeroifnull(F.sum(row_bytes)), F.max("tied")
        ).first()
        if total_bytes <= self.broadcast_bytes:
            rows = null_safe_join(rows, broadcast(cutoffs), LENGTH_GROUP_KEYS, "left")
        else:
            rows = salted_join(rows, cutoffs, LENGTH_GROUP_KEYS, "n")

        is_sampled = coalesce(col("draw") < col("cutoff"), col("quota") > 0)
        if max_tied:
            rows = _with_tie_positions(rows)
            is_sampled = coalesce(col("position") < col("tied"), is_sampled)
        return rows.withColumn("copies", col("passes") + is_sampled.cast("int"))

    def _cutoffs(self, hash_counts: DataFrame, weights: DataFrame) -> DataFrame:
        """Return quotas with the hash ``cutoff`` below which rows are sampled, or null if a quota is all or nothing.

        Duplicate ids share a hash, so a quota can end within a tie. ``tied`` counts the rows to sample at the cutoff.
        """
        length_counts = materialize(
            hash_counts.groupBy(*LENGTH_GROUP_KEYS).agg(F.sum("count").alias("n")),
            "lengths",
        )
        quotas = materialize(
            self._quotas(
                null_safe_join(
                    length_counts, self._targets(length_counts, weights), ["source"]
                )
            ),
            "quotas",
        )
        partial_quotas = quotas.filter(col("quota").between(1, col("n") - 1)).select(
            *LENGTH_GROUP_KEYS, "quota"
        )
        cutoffs = RangePartitionedValues(
            hash_counts, LENGTH_GROUP_KEYS, "draw", "count"
        ).at(partial_quotas, "quota")
        cutoffs = cutoffs.select(
            *LENGTH_GROUP_KEYS,
            *alias_columns(
                {"cutoff": col("draw"), "tied": col("quota") - col("position")}
            ),
        )
        return materialize(
            null_safe_join(quotas, cutoffs, LENGTH_GROUP_KEYS, "left"), "cutoffs"
        )

    def _targets(self, length_counts: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute token targets by weight, iteratively redistributing the excess from capped to uncapped sources."""
        weight = col("weight")
        size = col("source_size")
        weights = weights.select(
            col(self.source).alias("source"), weight.cast("double")
        )
        weights = (
            weights.filter((weight > 0) & (weight < np.inf))
            .groupBy("source")
            .agg(F.sum(weight).alias("weight"))
        )
        sources = length_counts.groupBy("source").agg(
            F.sum(col("size") * col("n")).alias("source_size")
        )
        sources = materialize(
            null_safe_join(sources, weights, ["source"], "left").fillna(
                {"weight": 0.0}
            ),
            "sources",
        )

        tokens_per_weight = 0.0
        prev_num_capped = -1
        cap = self.max_copies * size
        while True:
            is_capped = cap <= tokens_per_weight * weight
            totals = (
                count_if(is_capped),
                F.sum(size),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, weight)),
            )
            num_capped, total_tokens, capped_tokens, uncapped_weight = sources.agg(
                *totals
            ).first()
            if num_capped == prev_num_capped or not uncapped_weight:
                return sources.select(
                    "source",
                    size,
                    least(cap, tokens_per_weight * weight).alias("target"),
                )
            tokens_per_weight = max(
                tokens_per_weight,
                (self.budget * total_tokens - (capped_tokens or 0)) / uncapped_weight,
            )
            prev_num_capped = num_capped

    def _quotas(self, length_counts: DataFrame) -> DataFrame:
        """Compute the full ``passes`` and the ``quota`` of documents that get an extra copy, per source and length.

        Each task holds one source's distinct lengths in memory: at most 1.5 million for a trillion tokens.
        """
        register_pickle_by_value()
        reserve, seed = self.reserve, self.seed

        def allocate_quotas(group: pa.Table) -> pa.Table:
            group = group.sort_by("size")
            sizes = group["size"].to_numpy()
            counts = group["n"].to_numpy()
            remainder = group["rest"][0].as_py()
            quota = fit_budget(
                sizes, counts, remainder, reserve, np.random.default_rng(seed)
            )
            return group.append_column("quota", pa.array(quota))

        passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remainder = bround(col("target") - passes * col("source_size")).cast("long")
        length_counts = length_counts.withColumns(
            {"passes": passes.cast("int"), "rest": greatest(remainder, lit(0))}
        )
        schema = length_counts.withColumn("quota", lit(None).cast("long")).schema
        return (
            length_counts.groupBy("source")
            .applyInArrow(allocate_quotas, schema)
            .drop("rest")
        )


def _with_tie_positions(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` to rows in a tie of any size that a quota splits. Other rows get null."""
    needs_tiebreak = (col("tied") > 0) & col("draw").eqNullSafe(col("cutoff"))
    tied_rows = materialize(
        rows.filter(needs_tiebreak).withColumn("repeat", monotonically_increasing_id()),
        "repeats",
    )
    return union_by_name(
        [
            rows.filter(~needs_tiebreak),
            RangePartitionedValues(tied_rows, LENGTH_GROUP_KEYS, "repeat").positions(),
        ]
    )


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted in code-point order, nulls last."""
    sources = documents.select(
        lit(0).alias("all"),
        make_struct(last=isnull(source_col), name=col(source_col)).alias("key"),
    )
    ranked = RangePartitionedValues(sources.distinct(), ["all"], "key").positions()
    weight = lit([float(value) for value in pattern])[
        (col("position") % len(pattern)).cast("int")
    ]
    return ranked.select(col("key.name").alias(source_col), weight.alias("weight"))


def fit_budget(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    reserve: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return per-size sample counts, capped at ``counts``, that best match ``budget``. ``sizes`` must be ascending."""
    tokens = sizes * counts
    quotas = np.zeros_like(counts)
    deficit = 0.0
    sample_rate = max(budget - reserve, 0) / max(tokens.sum(), 1)
    # Process the longest first so that rounding remainders carry over to shorter documents.
    for i in np.flatnonzero(sizes)[::-1]:
        deficit += sample_rate * tokens[i]
        quotas[i] = min(deficit // sizes[i], counts[i])
        deficit -= quotas[i] * sizes[i]
    return quotas + solve_bounded_knapsack(
        sizes, counts - quotas, max(budget - int(quotas @ sizes), 0), rng
    )


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the item counts whose total size is closest to ``budget``, preferring the smaller total on ties.

    Binary splitting divides each count into bundles of 1, 2, 4 and so on, which can sum to any number up to that count.
    Bundles are processed in random order, and the backpointer table records which one first reached each total.
    """
    limit = budget + min(budget, int(sizes.max(initial=0)))
    bundles = []
    for size_idx in np.flatnonzero(sizes):
        remaining = min(counts[size_idx], limit // sizes[size_idx])
        quantity = 1
        while remaining:
            bundles.append((size_idx, min(quantity, remaining)))
            remaining = remaining - bundles[-1][1]
            quantity = 2 * quantity

    reachable = np.arange(limit + 1) == 0
    backpointers = np.zeros(limit + 1, np.int32)
    for bundle_idx in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        size_idx, quantity = bundles[bundle_idx]
        bundle_size = sizes[size_idx] * quantity
        new_totals = bundle_size + np.flatnonzero(
            reachable[:-bundle_size] & ~reachable[bundle_size:]
        )
        reachable[new_totals], backpointers[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    selected_counts = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        size_idx, quantity = bundles[backpointers[total]]
        selected_counts[size_idx] += quantity
        total -= sizes[size_idx] * quantity
    return selected_counts
