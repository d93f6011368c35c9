"""Cluster vectors into cells by cosine similarity, so cell pairs too far apart to contain a match can be pruned."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, xxhash64

from shelfcast.sources.folders import materialize

# Size limits for the sample collected to the driver and for the broadcast centres.
MAX_CELLS = 1024
SAMPLE_PER_CELL = 4
MAX_COMPONENTS = 4096
# Margin for floating-point rounding error in angles, in radians.
ANGLE_TOLERANCE = 1e-6


class CellIndex(NamedTuple):
    """Cell assignments and candidate cell pairs for a similarity search.

    ``vectors`` has an added ``cell`` column, ``components`` is the total number of vector components per cell, and
    ``may_link`` is a boolean matrix of the cell pairs that may contain a match.
    """

    vectors: DataFrame
    components: np.ndarray
    may_link: np.ndarray


def build_cell_index(vectors: DataFrame, n_cells: int, threshold: float) -> CellIndex:
    """Assign each non-zero ``vector``, identified by ``node``, to the nearest of about ``n_cells`` centres.

    Centres are chosen from a sample, but each cell's radius is computed over all its vectors. By the triangle
    inequality, two cells contain no pair with a cosine similarity of at least ``threshold`` if the angle between their
    centres exceeds the threshold angle plus both radii. A poor sample only widens the cells and never loses a match.
    """
    centres = _select_centres(vectors, min(n_cells, MAX_CELLS))
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    @arrow_udf("struct<cell: long, cosine: double>")
    def assign_cell(batch: pa.Array) -> pa.Array:
        dims = batch.value_lengths().to_numpy()
        cells = np.zeros(len(batch), int)
        cosines = np.zeros(len(batch))
        for dim in np.unique(dims):
            mask = dims == dim
            scores = (
                to_unit_matrix(batch.filter(mask))[:, : centres_bc.value.shape[1]]
                @ centres_bc.value[:, :dim].T
            )
            cells[mask], cosines[mask] = scores.argmax(axis=1), scores.max(axis=1)
        return pa.StructArray.from_arrays([cells, cosines], ["cell", "cosine"])

    indexed = materialize(
        vectors.withColumn("near", assign_cell("vector")).select(
            *vectors.columns, "near.*"
        ),
        "cells",
    )
    components = np.zeros(len(centres), int)
    radii = np.zeros(len(centres))
    for cell, size, min_cosine in (
        indexed.groupBy("cell").agg(F.sum(F.size("vector")), F.min("cosine")).collect()
    ):
        components[cell], radii[cell] = size, _cosine_to_angle(min_cosine)
    gaps = _cosine_to_angle(centres @ centres.T) - radii - radii[:, None]
    return CellIndex(
        indexed,
        components,
        np.minimum(gaps, gaps.T) <= _cosine_to_angle(threshold) + ANGLE_TOLERANCE,
    )


def to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a matrix with L2-normalised rows."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_centres(vectors: DataFrame, k: int) -> np.ndarray:
    """Select up to ``k`` unit vectors from a sample by farthest-first traversal (Gonzalez 1985).

    Vectors with fewer dimensions are zero-padded.
    """
    sampled = (
        vectors.filter(F.size("vector") <= MAX_COMPONENTS)
        .orderBy(xxhash64("node"))
        .limit(SAMPLE_PER_CELL * k)
    )
    sampled = sampled.select("vector").toArrow()["vector"].combine_chunks()
    unit_vectors = [
        to_unit_matrix(sampled[i : i + 1])[0] for i in range(len(sampled))
    ] or [np.ones(1)]
    max_dim = max(map(len, unit_vectors))
    candidates = np.array(
        [np.pad(vector, (0, max_dim - len(vector))) for vector in unit_vectors]
    )
    centres = []
    max_similarity = np.full(len(candidates), -np.inf)
    while len(centres) < min(k, len(candidates)):
        centres.append(candidates[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, candidates @ centres[-1])
    return np.array(centres)


def _cosine_to_angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))
