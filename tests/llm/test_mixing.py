"""Test source targets against a reference budget allocation, and the knapsack solver against brute force."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when, xxhash64

from shelfcast.llm import jobs
from shelfcast.llm.mixing import SourceMixer, solve_bounded_knapsack, fit_budget
from tests.llm.support import LARGE_TABLE_CONFIG, count_shuffles_with_column
from tests.support import rows, table, to_pandas

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    shares = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source, share in shares.items()
        if share > 2 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | reference_targets(sizes, uncapped_weights, budget - sum(capped.values()))
        if capped
        else shares
    )


@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 250),
)
def test_knapsack_matches_brute_force_optimum(counts_by_size, budget):
    sizes = np.array(list(counts_by_size), int)
    counts = np.array(list(counts_by_size.values()), int)
    selected_counts = solve_bounded_knapsack(
        sizes, counts, budget, np.random.default_rng(0)
    )
    totals = (
        int(np.dot(choice, sizes))
        for choice in itertools.product(*(range(count + 1) for count in counts))
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ sizes == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_trillion_token_budget_is_met_exactly_with_proportional_sampling_by_length():
    sizes = np.arange(1, 3001)
    counts = np.full(3000, 1_000_000)
    selected_counts = fit_budget(
        sizes, counts, 10**12 + 7, 1 << 16, np.random.default_rng(0)
    )
    assert (
        selected_counts @ sizes == 10**12 + 7
        and np.ptp(selected_counts[50:] / counts[50:]) < 0.01
    )


def test_job_redistributes_excess_budget_and_meets_targets(spark, tmp_path):
    rng = random.Random(0)
    sources = {"B": 5, "a": 300, "b": 120, "c": 40, "é": 200, None: 90}
    input_rows = [
        (source, "w\t" * rng.randint(1, 60))
        for source, count in sources.items()
        for _ in range(count)
    ]
    input_rows += [
        ("a", None),
        ("a", ""),
        ("b", "long " * 30_000),
        *[("é", "seven words in each of these copies")] * 600,
    ]
    documents = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(input_rows)],
        "doc_id long, source string, text string",
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    plan = to_pandas(jobs.source_mix(spark, str(tmp_path)), "doc_id")

    assert list(plan["size"]) == [len((text or "").split()) for _, text in input_rows]
    sizes = {
        source: sum(
            len((text or "").split())
            for doc_source, text in input_rows
            if doc_source == source
        )
        for source in sources
    }
    targets = reference_targets(
        sizes, dict(zip(sources, itertools.cycle([5, 2, 1]))), 1.5 * sum(sizes.values())
    )
    assert list(plan.source_size) == [sizes[source] for source, _ in input_rows]
    assert list(plan.target) == pytest.approx(
        [targets[source] for source, _ in input_rows]
    )
    assert (
        plan.copies.between(0, 2).all()
        and (plan.taken == plan.copies * plan["size"]).all()
    )
    for source, group in plan.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= (
            15_000 if source == "b" else 0.5
        )


def test_sampling_depends_on_seed_not_partitioning(spark):
    documents = spark.range(900).select(
        col("id").alias("doc_id"), lit("a").alias("source"), lit(7).alias("size")
    )
    weights = table(spark, [("a", 1.0)], WEIGHTS)
    baseline, repartitioned, reseeded = (
        rows(SourceMixer(budget=1 / 3, seed=seed).mix(df, weights), "doc_id")
        for seed, df in ((0, documents), (0, documents.repartition(7)), (1, documents))
    )
    assert (
        len(baseline) == len(reseeded) == 300 and baseline == repartitioned != reseeded
    )


def test_large_length_group_selects_documents_with_smallest_hashes(spark):
    documents = spark.range(3000).withColumns(
        {"doc_id": col("id"), "source": lit("a"), "size": lit(7)}
    )
    mixed = SourceMixer(budget=1 / 3, seed=5).mix(
        documents, table(spark, [("a", 1.0)], WEIGHTS)
    )
    assert rows(mixed, "doc_id") == rows(
        documents.orderBy(xxhash64(lit(5), "doc_id")).limit(1000), "doc_id"
    )


def test_edge_case_rows_and_weights(spark):
    input_rows = [
        *[(1, "a", 10)] * 3,
        (None, "a", 10),
        (2, "a", None),
        (3, "unweighted", 20),
        (4, "nothing", -5),
    ]
    documents = table(spark, input_rows, SIZED).withColumns(
        {"cell": lit("x"), "copy_no": lit(9)}
    )
    weights = table(
        spark,
        [
            ("a", 1.0),
            ("a", 2.0),
            ("nothing", 1.0),
            ("absent", 5.0),
            ("unweighted", None),
        ],
        WEIGHTS,
    )
    mixed = SourceMixer(budget=1.0, max_copies=2).mix(documents, weights)
    assert mixed.columns == documents.columns
    assert rows(mixed, "source", "size", "copy_no") == [
        ("a", None, 0),
        *[("a", 10, 0)] * 4,
        *[("a", 10, 1)] * 2,
    ]


def test_documents_are_shuffled_only_if_cutoffs_are_too_large_to_broadcast(
    spark, settings
):
    settings(LARGE_TABLE_CONFIG)
    input_rows = [
        (doc_id, "a" if doc_id % 3 else None, 1 + doc_id % 2, "words")
        for doc_id in range(60)
    ]
    documents = table(spark, input_rows, f"{SIZED}, text string")
    weights = table(spark, [("a", 2.0), (None, 1.0)], WEIGHTS)
    broadcast_df = SourceMixer(budget=0.5).mix(documents, weights)
    shuffled_df = SourceMixer(budget=0.5, broadcast_bytes=0).mix(documents, weights)
    assert (
        count_shuffles_with_column(broadcast_df, "text"),
        count_shuffles_with_column(shuffled_df, "text"),
    ) == (0, 1)
    mixed = rows(broadcast_df, "doc_id", "size")
    assert (
        mixed == rows(shuffled_df, "doc_id", "size")
        and sum(size for _, size in mixed) == 45
    )


def test_quota_is_met_exactly_when_cutoff_falls_among_duplicates(spark):
    doc_id = when(col("id") % 10 == 0, col("id"))
    documents = spark.range(1000).select(
        doc_id.alias("doc_id"), lit("a").alias("source"), lit(7).alias("size")
    )
    plan = SourceMixer(budget=0.5).plan(documents, table(spark, [("a", 1.0)], WEIGHTS))
    assert rows(plan.groupBy("copies").count()) == [(0, 500), (1, 500)]
    expected_df = documents.orderBy(xxhash64(lit(0), "doc_id")).limit(500)
    assert rows(plan.where("copies = 1"), "doc_id") == rows(expected_df, "doc_id")


def test_empty_tables(spark):
    assert (
        SourceMixer().plan(table(spark, [], SIZED), table(spark, [], WEIGHTS)).collect()
        == []
    )
