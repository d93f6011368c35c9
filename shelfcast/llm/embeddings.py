"""Detect near-duplicate embeddings by exact cosine similarity, using int8 quantisation to find candidates."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from shelfcast.llm.cells import build_cell_index, to_unit_matrix
from shelfcast.llm.components import Links, add_component_min, reduce_to_stars
from shelfcast.llm.words import lengths_to_offsets
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.joins import salted_join
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

DIGEST_COLUMNS = ("digest_high", "digest_low")
INT8_MAX = 127
# Tiles are multiplied in blocks of this many vectors per side.
BLOCK_SIZE = 512
# Upper bound on the float32 rounding error from scaling an exact integer product.
ROUNDING_TOLERANCE = 1e-5
# Once this fraction of a block's pairs are candidates, one matrix multiplication is faster than per-pair dot products.
DENSITY_THRESHOLD = 1 / 16


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors whose float64 cosine similarity is at least ``threshold`` and groups them by connected component.

    Exact duplicates are collapsed first. The remaining vectors are partitioned by proximity into tiles of up to about
    ``tile_components`` values, and each sufficiently close pair of tiles is multiplied in int8. Every vector stores
    the exact norm of its quantisation error, which bounds the dot product error, so a pair is recomputed only if it
    could reach the threshold and no link is missed. Only int8 tiles are shuffled to every task; a full-precision vector
    is sent only where it has a candidate match. Tasks return counts and spanning stars, never all pairs in a group.

    The cost is quadratic in the number of vectors unless they form well-separated clusters. The work is distributed
    evenly across any number of tasks.
    """

    threshold: float = 0.9
    tile_components: int = 1 << 22
    id: str = "vec_id"
    vector: str = "embedding"

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError("threshold must be a cosine, from -1 to 1")

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return each row's id, ``n_links`` to other rows, ``component_id`` (its group's minimum id) and ``kept``.

        ``kept`` is true if the id equals ``component_id``. Vectors that are null, empty or zero, or contain a null or
        non-finite value, are never linked, nor are vectors of different dimensions. Duplicate rows link to each other
        and each produce an output row. ``component_id`` is null only if every id in the group is null. Other columns
        are ignored, and empty input produces empty output.
        """
        register_pickle_by_value()
        vector = col(self.vector).cast("array<double>")
        df = embeddings.select(
            col(self.id).alias("id"),
            when(_is_finite_nonzero(vector), vector).alias("vector"),
        )
        # Two differently seeded hashes form a 128-bit digest that replaces the vector as a grouping and join key.
        df = df.withColumns(
            {name: xxhash64(lit(name), "vector") for name in DIGEST_COLUMNS}
        )
        aggregations = {
            "vector": first("vector"),
            "first": F.min("id"),
            "copies": count("*"),
        }
        distinct = df.groupBy(*DIGEST_COLUMNS).agg(*alias_columns(aggregations))
        node_columns = {
            "node": monotonically_increasing_id(),
            "usable": isnotnull("vector"),
        }
        distinct = materialize(distinct.withColumns(node_columns), "distinct-vectors")
        is_valid = col("usable")

        links = materialize(
            self._links(distinct.filter(is_valid).select("node", "vector", "copies")),
            "links",
        )
        link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        groups = add_component_min(distinct.drop("vector"), links, "first").join(
            link_counts, "node", "left"
        )
        groups = materialize(groups.withColumn("n", col("copies")), "groups")

        component_id = when(is_valid, col("smallest")).otherwise(col("id"))
        columns = {
            self.id: col("id"),
            "n_links": when(
                is_valid, coalesce("partners", lit(0)) + col("copies") - 1
            ).otherwise(0),
            "component_id": component_id,
            "kept": col("id").eqNullSafe(component_id),
        }
        return salted_join(df.drop("vector"), groups, DIGEST_COLUMNS, "n").select(
            *alias_columns(columns)
        )

    def _links(self, vectors: DataFrame) -> DataFrame:
        """Return the linked row count and spanning-star ``neighbours`` for each ``node`` and tile pair."""
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        threshold = self.threshold
        (total_size,) = vectors.agg(F.sum(size("vector"))).first()
        target_cells = max(
            math.ceil((total_size or 0) / self.tile_components),
            math.ceil(2 * math.sqrt(parallelism)),
        )
        cells = build_cell_index(vectors, target_cells, threshold)
        tiles_per_cell = -(-cells.components // self.tile_components)
        tile = col("tile")
        other_tile = col("other")
        num_pairs = math.ceil(tiles_per_cell @ cells.may_link @ tiles_per_cell / 2)
        may_link = vectors.sparkSession.sparkContext.broadcast(cells.may_link)

        def pack_tile(rows: pa.Table) -> pa.Table:
            candidate_tiles = np.flatnonzero(
                np.repeat(may_link.value[rows["cell"][0].as_py()], tiles_per_cell)
            )
            return _pack(rows).append_column("others", [[candidate_tiles]])

        def map_tile_pairs(
            sides: DataFrame, func: Callable[[pa.Table, float], pa.Table], schema: str
        ) -> DataFrame:
            paired = sides.withColumns(
                {"low": least(tile, other_tile), "high": greatest(tile, other_tile)}
            )
            paired = paired.repartition(
                min(num_pairs + 1, 64 * parallelism), "length", "low", "high"
            )
            return paired.groupBy("length", "low", "high").applyInArrow(
                lambda pair: func(pair, threshold), schema
            )

        first_tile, num_tiles = (
            get(lit(lookup), col("cell").cast("int"))
            for lookup in (lengths_to_offsets(tiles_per_cell), tiles_per_cell)
        )
        tile_columns = {
            "length": size("vector"),
            "tile": first_tile + pmod(xxhash64("node"), num_tiles),
        }
        tiled = cells.vectors.withColumns(tile_columns)
        packed = tiled.select("length", "tile", "cell", "node", "vector").groupBy(
            "length", "tile"
        )
        packed = packed.applyInArrow(
            pack_tile, "length int, tile long, content binary, others array<long>"
        )
        sides = packed.withColumn("other", explode("others")).drop("others")
        candidates = map_tile_pairs(
            sides, _find_candidate_nodes, "node long, other long"
        )
        candidate_vectors = candidates.join(
            tiled.select("node", "vector", "copies", "length", "tile"), "node"
        )
        return map_tile_pairs(
            candidate_vectors,
            _verify_links,
            "node long, partners long, neighbours array<long>",
        )


class QuantisedTile(NamedTuple):
    """Unit vectors approximated as ``scales`` times int8 ``codes``; ``errors`` bounds each quantisation error norm."""

    nodes: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(nodes: np.ndarray, unit_vectors: np.ndarray) -> QuantisedTile:
    """Quantise unit vectors to int8 with a per-vector scale."""
    scales = (np.abs(unit_vectors).max(axis=1, keepdims=True) / INT8_MAX).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scales)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1)
    return QuantisedTile(
        nodes,
        codes.astype(np.int8),
        scales[:, 0],
        np.nextafter(errors.astype(np.float32), np.float32(np.inf)),
    )


def find_candidate_pairs(
    left: QuantisedTile, right: QuantisedTile, threshold: float
) -> Iterator[Links]:
    """Yield, block by block, the row indices of all pairs whose cosine similarity could reach the threshold.

    Pairs within a single tile are yielded once.
    With x = a + e and y = b + f for unit x and y, x.y - a.b = a.f + e.y, which is at most (1 + |e|) |f| + |e|.
    """
    # Floats represent int8 dot products exactly up to these sizes, and multiply far faster than NumPy's integers.
    exact_dtype = (
        np.float32 if left.codes.shape[1] * INT8_MAX**2 < 1 << 24 else np.float64
    )
    left_codes = left.codes.astype(exact_dtype)
    right_codes = right.codes.astype(exact_dtype)
    for row_start, col_start in product(
        range(0, len(left.nodes), BLOCK_SIZE), range(0, len(right.nodes), BLOCK_SIZE)
    ):
        if left is right and col_start < row_start:
            continue
        row_slice = slice(row_start, row_start + BLOCK_SIZE)
        col_slice = slice(col_start, col_start + BLOCK_SIZE)
        products = left_codes[row_slice] @ right_codes[col_slice].T
        products *= right.scales[col_slice]
        scales = left.scales[row_slice, None]
        left_errors = left.errors[row_slice, None]
        right_errors = right.errors[col_slice]
        cutoffs = threshold - ROUNDING_TOLERANCE - left_errors
        candidates = np.flatnonzero(
            products.max(axis=1, keepdims=True) * scales
            + (1 + left_errors) * right_errors.max()
            >= cutoffs
        )
        rows, columns = np.nonzero(
            products[candidates] * scales[candidates]
            + (1 + left_errors[candidates]) * right_errors
            >= cutoffs[candidates]
        )
        rows = row_start + candidates[rows]
        columns = col_start + columns
        yield (
            (rows[rows < columns], columns[rows < columns])
            if left is right
            else (rows, columns)
        )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~exists(vector, isnull)


def _get_unit_vectors(rows: pa.Table) -> np.ndarray:
    return to_unit_matrix(rows["vector"].combine_chunks())


def _tile_dtype(length: int) -> np.dtype:
    return np.dtype(
        [
            ("nodes", "<i8"),
            ("codes", "i1", (length,)),
            ("scales", "<f4"),
            ("errors", "<f4"),
        ]
    )


def _pack(rows: pa.Table) -> pa.Table:
    records = np.rec.fromarrays(
        quantise(rows["node"].to_numpy(), _get_unit_vectors(rows)),
        _tile_dtype(rows["length"][0].as_py()),
    )
    return (
        rows.select(["length", "tile"])
        .slice(0, 1)
        .append_column("content", [[records.tobytes()]])
    )


def _find_candidate_nodes(sides: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes in one or two packed tiles that have a candidate match in the ``other`` tile."""
    tile_records = [
        np.frombuffer(side["content"], _tile_dtype(side["length"]))
        for side in sides.to_pylist()
    ]
    tiles = [
        QuantisedTile(*(records[name].copy() for name in QuantisedTile._fields))
        for records in tile_records
    ]
    candidate_masks = [np.zeros(len(tile.nodes), bool) for tile in tiles]
    for rows, columns in find_candidate_pairs(tiles[0], tiles[-1], threshold):
        candidate_masks[0][rows] = candidate_masks[-1][columns] = True
    nodes = [tile.nodes[mask] for tile, mask in zip(tiles, candidate_masks)]
    return pa.table(
        {
            "node": np.concatenate(nodes),
            "other": np.repeat(sides["other"], list(map(len, nodes))),
        }
    )


def _verify_links(rows: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _get_unit_vectors(rows)
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    tile_ids = rows["tile"].to_numpy()
    tiles = [
        quantise(np.flatnonzero(tile_ids == tile_id), unit_vectors[tile_ids == tile_id])
        for tile_id in np.unique(tile_ids)
    ]

    def iter_verified_links() -> Iterator[Links]:
        for left, right in find_candidate_pairs(tiles[0], tiles[-1], threshold):
            left = tiles[0].nodes[left]
            right = tiles[-1].nodes[right]
            is_match = _compute_cosines(unit_vectors, left, right) >= threshold
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            yield left, right

    nodes = rows["node"].to_numpy()
    neighbours = [[] for _ in range(len(rows))]
    for children, parents in reduce_to_stars(iter_verified_links()):
        for child, parent in zip(children, nodes[parents]):
            neighbours[child].append(parent)
    return pa.table(
        {
            "node": nodes,
            "partners": link_counts,
            "neighbours": pa.array(neighbours, pa.list_(pa.int64())),
        }
    )


def _compute_cosines(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    if len(left) < DENSITY_THRESHOLD * BLOCK_SIZE**2:
        chunks = (
            slice(start, start + BLOCK_SIZE)
            for start in range(0, len(left) + 1, BLOCK_SIZE)
        )
        return np.concatenate(
            [
                np.vecdot(unit_vectors[left[chunk]], unit_vectors[right[chunk]])
                for chunk in chunks
            ]
        )
    (rows, row_inverse), (columns, col_inverse) = np.unique(
        left, return_inverse=True
    ), np.unique(right, return_inverse=True)
    return (unit_vectors[rows] @ unit_vectors[columns].T)[row_inverse, col_inverse]
