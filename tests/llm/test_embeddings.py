"""Test quantised search against brute-force cosine similarity in double precision."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import jobs
from shelfcast.llm.cells import build_cell_index
from shelfcast.llm.embeddings import (
    EmbeddingDeduplicator,
    find_candidate_pairs,
    quantise,
)
from tests.llm.support import find_connected_components
from tests.support import rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(clusters, length: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.vstack(
        [
            rng.normal(rng.normal(size=length), stddev, (n, length))
            for n, stddev in clusters
        ]
    )


@pytest.mark.parametrize("length", [2, 64, 1100])
def test_error_bounds_keep_all_matches_and_prune_dissimilar_pairs(length):
    unit_vectors = unit(generate_clustered_vectors([(30, 0.33)] * 20, length))
    tile = quantise(np.arange(len(unit_vectors)), unit_vectors)
    candidates = {
        pair
        for endpoints in find_candidate_pairs(tile, tile, 0.9)
        for pair in zip(*endpoints)
    }
    matches, near_matches = (
        set(zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))))
        for threshold in (0.9, 0.86)
    )
    assert tile.codes.dtype == np.int8 and matches < candidates <= near_matches


def test_job_matches_brute_force_cosine_similarity(spark, tmp_path):
    # Cover clusters that straddle the threshold, one dense enough for whole blocks, singletons and exact duplicates.
    vectors = generate_clustered_vectors(
        [(25, 0.33)] * 12 + [(700, 0.05), (100, 9.0)], 16
    ).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:40], vectors[:1].repeat(300, axis=0)])
    embeddings_df = table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    adjacency = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.9
    components = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]
    assert rows(jobs.embedding_duplicates(spark, str(tmp_path))) == expected


def test_prunes_distant_clusters_without_losing_edges(spark):
    # A chain of vectors along an arc crosses several cell boundaries.
    arc = np.pad(
        np.column_stack([np.cos(np.arange(300) / 100), np.sin(np.arange(300) / 100)]),
        ((0, 0), (0, 46)),
    )
    vectors = np.vstack([generate_clustered_vectors([(30, 0.2)] * 20, 48), arc])
    input_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    components = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    actual = rows(EmbeddingDeduplicator(tile_components=48 * 20).groups(input_df))
    assert actual == [
        (vec_id, adjacency[vec_id].sum() - 1, root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]
    assert (
        build_cell_index(input_df.toDF("node", "vector"), 45, 0.9).may_link.mean()
        < 0.15
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        *[(21, [1e-310, 1e-310])] * 2,
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    input_df = table(
        spark, [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA
    ).withColumns({"kept": lit(0), "node": lit(0)})
    assert rows(EmbeddingDeduplicator(tile_components=2).groups(input_df)) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
        (22, 0, 22, True),
    ]


def test_similarity_threshold_is_inclusive(spark):
    input_df = table(
        spark, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])], VECTOR_SCHEMA
    )
    assert rows(
        EmbeddingDeduplicator(threshold=0.5).groups(input_df), "component_id"
    ) == [(1,), (1,)]


def test_empty_table(spark):
    assert (
        EmbeddingDeduplicator().groups(table(spark, [], VECTOR_SCHEMA)).collect() == []
    )
