"""Tests for text normalisation, running totals and connected components."""

import itertools
import random
from functools import partial

import numpy as np
from pyspark.sql.functions import col, greatest, spark_partition_id

from shelfcast.llm import components
from shelfcast.llm.characters import TextNormaliser, decode_code_points
from shelfcast.llm.expressions import restore_input_columns, running, pack_input_columns
from tests.llm.support import find_connected_components
from tests.support import rows, table


def test_normalisation_preserves_words_and_offsets_in_any_script():
    texts = ["  ÄRGER, no.7!", "", "😀 हिंदी ǅ"]
    normalised = TextNormaliser(digits=True)(texts)
    assert [
        decode_code_points(normalised.codes[start:end])
        for start, end in itertools.pairwise(normalised.bounds)
    ] == [
        " ärger no 7 ",
        " ",
        " हिंदी ǆ ",
    ]
    assert (
        normalised.original_offset(0, 1) == 2
        and normalised.original_offset(2, normalised.bounds[2] + 1) == 2
    )


def test_running_totals_across_block_boundaries(spark):
    arrays = [
        [random.Random(size + n).randrange(1000) for n in range(size)]
        for size in (0, 1, 256, 257, 700)
    ]
    df = table(spark, [(array,) for array in arrays], "numbers array<int>")
    result_df = df.select("numbers", running(df.numbers), running(df.numbers, greatest))
    for numbers, sums, maxima in result_df.collect():
        assert sums == list(itertools.accumulate(numbers)) and maxima == list(
            itertools.accumulate(numbers, max)
        )


def test_pack_and_restore_handles_arbitrary_column_names(spark):
    df = table(spark, [(1, 2, 3)], "row int, `a.b` int, Score int")
    result_df = restore_input_columns(
        pack_input_columns(df, {"x": col("row") + 8}), {"score": col("x")}
    )
    assert result_df.columns == ["row", "a.b", "score"] and tuple(
        result_df.first()
    ) == (1, 2, 9)


def test_connected_components_of_chains_and_stars_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(0).sample(range(-5000, 5000), 900)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], leaf) for leaf in nodes[301:700]),
        (nodes[-1], nodes[-1]),
    ]
    edges += list(zip(nodes[700:800], nodes[750:850]))
    adjacency_df = table(
        spark, [(src, [dst]) for src, dst in edges], "node long, neighbours array<long>"
    ).repartition(5)
    expected = sorted(
        item
        for item in find_connected_components(nodes, edges).items()
        if item[0] != item[1]
    )
    assert rows(components.connected_components(adjacency_df)) == expected


def test_children_of_skewed_root_are_split_across_partitions(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(
        components, "salted_join", partial(components.salted_join, rows_per_task=50)
    )
    star_df = spark.range(1, 2001).selectExpr(
        "id AS node", "if(id = 1, 0L, 1L) AS parent"
    )
    edges_df = components._connect_and_shortcut(star_df)
    assert rows(edges_df, "node", "parent") == [(node, 0) for node in range(1, 2001)]
    assert (
        max(
            size for _, size in edges_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_reduce_to_stars_preserves_connectivity_across_multiple_merges(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_MERGE", 16)
    edge_batches = np.random.default_rng(0).integers(200, size=(15, 2, 10))
    reduced_edges = [
        pair
        for endpoints in components.reduce_to_stars(map(tuple, edge_batches))
        for pair in zip(*endpoints)
    ]
    input_edges = [pair for endpoints in edge_batches for pair in zip(*endpoints)]
    assert find_connected_components(
        range(200), reduced_edges
    ) == find_connected_components(range(200), input_edges)
