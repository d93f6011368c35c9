"""Numeric training data, packed once into columnar batches for reuse across fits.

Serializing rows to Python costs far more than a fit's arithmetic on them. A columnar batch (the ``sheet`` field) holds
thousands of rows in one binary value, which Spark stores and transfers without conversion. Each column is
dictionary-encoded, and predictors that depend only on time aren't stored: each row just holds a calendar index.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

Item = TypeVar("Item")
# Maps each column name to its dictionary encoding: (code per row, distinct values).
ColumnarBatch = dict[str, tuple[np.ndarray, np.ndarray]]
# Arrays whose last axis indexes the same rows.
Arrays = Sequence[np.ndarray]

PART = "_part"
ORDER = "_order"
TIME = "_time"
VALUE = "_value"
WEIGHT = "_weight"
FIELDS = ("sheet", "order", "hashes")

ROWS_PER_BATCH = 250_000
# Small enough for the predictor matrix to fit in the CPU cache.
ROWS_PER_MATRIX = 4096
# Task startup costs as much as reading many rows, so use few tasks while still keeping every core busy.
LEAST_ROWS_PER_TASK = 500_000
MOST_ROWS_PER_TASK = 2_000_000
# Parquet is written and read one row group at a time, and these rows are large and all distinct.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def pack_batches(
    rows: DataFrame, parts: Sequence[int], times: pa.Array
) -> list[DataFrame]:
    """Materialize ``rows`` as columnar batches in one pass and return a DataFrame for each of ``parts``.

    Each row has a ``PART``, an ``ORDER``, a ``TIME`` from ``times``, a ``VALUE``, a ``WEIGHT`` and its own predictors.
    Each part is stored in separate columns, so it can be read independently without sorting the data.
    """
    register_pickle_by_value()
    names = [f"{field}_{part}" for part in parts for field in FIELDS]

    def serialize(batch: pa.RecordBatch) -> list[bytes | None]:
        if not len(batch):
            return [None] * len(FIELDS)
        encoded = {
            name: _dictionary_encode(batch[name])
            for name in batch.schema.names
            if name not in (PART, ORDER, TIME, "_hash")
        }
        encoded[TIME] = _dictionary_encode(
            pc.index_in(batch[TIME], times.cast(batch[TIME].type))
        )
        return [
            pickle.dumps(field)
            for field in (encoded, batch[ORDER].to_numpy(), batch["_hash"].to_numpy())
        ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_by_size(batches, len, ROWS_PER_BATCH):
            for batch in pa.Table.from_batches(chunk).combine_chunks().to_batches():
                fields = (
                    field
                    for part in parts
                    for field in serialize(batch.filter(pc.equal(batch[PART], part)))
                )
                yield pa.record_batch(
                    [pa.array([field], pa.binary()) for field in fields], names
                )

    packed_df = rows.withColumn("_hash", F.hash(ORDER)).mapInArrow(
        pack_partition, ", ".join(f"{name} binary" for name in names)
    )
    stored_df = materialize(packed_df, "sheets", PARQUET_OPTIONS)
    return [
        stored_df.select(*(col(f"{field}_{part}").alias(field) for field in FIELDS))
        for part in parts
    ]


@dataclass(frozen=True)
class ColumnarDataset:
    """A dataset of ``size`` rows, backed by a ``table`` from ``pack_batches``, for a fit with ``cores`` available.

    ``calendar`` holds the time-only ``predictors`` by time index; the others are columns of the batches.
    """

    table: DataFrame
    size: int
    predictors: Sequence[str]
    calendar: Mapping[str, np.ndarray]
    cores: int

    def read(self, *fields: str) -> RDD[tuple]:
        """Deserialize the requested ``FIELDS`` of each batch: its columns, ``ORDER`` keys, or their Spark hashes."""
        stored_rdd = self._in_tasks(*fields).rdd
        return stored_rdd.filter(lambda row: row[0] is not None).map(
            lambda row: tuple(map(pickle.loads, row))
        )

    def matrices(self) -> RDD[Arrays]:
        """Return the labels, weights and a (predictors, rows) matrix for each small chunk of rows."""
        unpack = partial(_iter_matrices, self.predictors, self.calendar)
        return self.read("sheet").flatMap(lambda fields: unpack(*fields))

    def rows(
        self, names: Sequence[str], kernel: Callable[[np.ndarray], Arrays]
    ) -> DataFrame:
        """Apply ``kernel`` to each matrix and return ``_label``, ``_weight`` and its outputs as columns ``names``."""
        unpack, names = partial(_iter_matrices, self.predictors, self.calendar), [
            "_label",
            "_weight",
            *names,
        ]

        def unpack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (
                payload
                for batch in batches
                for payload in batch["sheet"]
                if payload.is_valid
            ):
                for labels, weights, matrix in unpack(
                    pickle.loads(payload.as_buffer())
                ):
                    yield pa.record_batch([labels, weights, *kernel(matrix)], names)

        return self._in_tasks("sheet").mapInArrow(
            unpack_partition, ", ".join(f"`{name}` double" for name in names)
        )

    def largest_partition(self, num_partitions: int) -> int:
        """Return the row count of the largest partition that ``repartition_and_sort`` would produce."""
        sizes = self.read("hashes").map(
            lambda fields: np.bincount(
                fields[0] % num_partitions, minlength=num_partitions
            )
        )
        return int(sizes.sum().max())

    def at(
        self, num_partitions: int, samples: Sequence[Arrays]
    ) -> tuple[list[Arrays], float]:
        """Collect a few small ``samples`` in the format of ``matrices``, along with the total weight of all rows.

        A sample identifies rows by the partition ID and offset they would have after ``repartition_and_sort``. Offsets
        past the end of a partition are ignored. Only the ``ORDER`` keys are shuffled.
        """
        unpack = partial(_build_matrix, self.predictors, self.calendar)

        def select_keys(partition: tuple[int, Arrays]) -> Arrays:
            partition_id, (keys,) = partition
            return [
                keys[offsets[(ids == partition_id) & (offsets < len(keys))]]
                for ids, offsets in samples
            ]

        chunks = self.read("hashes", "order").mapPartitions(
            lambda batches: in_pieces(batches, LEAST_ROWS_PER_TASK)
        )
        partition_keys = (
            repartition_and_sort(chunks, num_partitions, chunks.getNumPartitions())
            .map(select_keys)
            .collect()
        )
        keys_by_sample = [pa.array(keys) for keys in joined(partition_keys)]

        def select_rows(
            fields: tuple[ColumnarBatch, np.ndarray],
        ) -> tuple[list[Arrays], float]:
            batch, keys = fields
            matches = (
                pc.indices_nonzero(pc.is_in(keys, sample_keys)).to_numpy()
                for sample_keys in keys_by_sample
            )
            return [unpack(batch, rows) for rows in matches], column(
                batch, WEIGHT
            ).sum()

        samples_by_batch, weights = zip(
            *self.read("sheet", "order").map(select_rows).collect()
        )
        return [
            joined(sample_chunks) for sample_chunks in zip(*samples_by_batch)
        ], math.fsum(weights)

    def _in_tasks(self, *fields: str) -> DataFrame:
        register_pickle_by_value()
        tasks_per_core = math.ceil(self.size / (self.cores * MOST_ROWS_PER_TASK))
        num_tasks = min(
            math.ceil(self.size / LEAST_ROWS_PER_TASK), self.cores * tasks_per_core
        )
        return self.table.select(*fields).coalesce(max(num_tasks, 1))


def repartition_and_sort(
    pieces: RDD[Arrays], num_partitions: int, num_tasks: int | None = None
) -> RDD[tuple[int, Arrays]]:
    """Shuffle and sort array chunks like ``repartition(num_partitions, ORDER).sortWithinPartitions(ORDER)``.

    Each chunk starts with its hashes, which are dropped, and its sort keys. Returns the ID and rows of each non-empty
    partition. Each partition runs in its own task unless coalesced into a smaller ``num_tasks``.
    """

    def split_by_partition(chunk: Arrays) -> Iterator[tuple[int, Arrays]]:
        partition_ids = (chunk[0] % num_partitions).astype(
            np.min_scalar_type(num_partitions)
        )
        row_indices = np.split(
            np.argsort(partition_ids, kind="stable"),
            np.bincount(partition_ids).cumsum(),
        )
        return (
            (partition_id, _take_rows(chunk[1:], rows))
            for partition_id, rows in enumerate(row_indices)
            if len(rows)
        )

    def sort_partitions(
        records: Iterable[tuple[int, Arrays]],
    ) -> Iterator[tuple[int, Arrays]]:
        for partition_id, group in groupby(records, lambda record: record[0]):
            merged = joined(chunk for _, chunk in group)
            yield partition_id, _take_rows(merged, np.argsort(merged[0]))

    shuffled = pieces.flatMap(split_by_partition).partitionBy(num_partitions, int)
    return (shuffled.coalesce(num_tasks) if num_tasks else shuffled).mapPartitions(
        sort_partitions
    )


def column(
    sheet: ColumnarBatch, name: str, rows: np.ndarray | slice = np.s_[:]
) -> np.ndarray:
    """Decode a column for the given ``rows`` of a batch, or all rows by default."""
    codes, values = sheet[name]
    return values.take(codes[rows])


def get_labels_and_weights(
    sheet: ColumnarBatch, rows: np.ndarray | slice = np.s_[:]
) -> Arrays:
    """Return the labels and weights of the given ``rows``. A label is the row's value divided by its weight."""
    weights = column(sheet, WEIGHT, rows)
    return column(sheet, VALUE, rows) / weights, weights


def joined(pieces: Iterable[Arrays]) -> Arrays:
    """Concatenate the rows of all ``pieces`` in order."""
    return [np.concatenate(arrays, axis=-1) for arrays in zip(*pieces)]


def in_pieces(pieces: Iterable[Arrays], rows: int) -> Iterator[Arrays]:
    """Concatenate small ``pieces`` into chunks of roughly ``rows`` rows."""
    return map(joined, _chunk_by_size(pieces, lambda chunk: chunk[0].shape[-1], rows))


def _chunk_by_size(
    items: Iterable[Item], size: Callable[[Item], int], min_size: int
) -> Iterator[list[Item]]:
    """Group consecutive ``items``, yielding each chunk once it reaches ``min_size``. The last may be smaller."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        if (chunk_size := chunk_size + size(item)) >= min_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = values.dictionary_encode()
    return (
        encoded.indices.to_numpy().astype(np.min_scalar_type(len(encoded.dictionary))),
        encoded.dictionary.to_numpy(),
    )


def _take_rows(chunk: Arrays, rows: np.ndarray) -> Arrays:
    return [array.take(rows, axis=-1) for array in chunk]


def _build_matrix(
    names: Sequence[str],
    calendar: Mapping[str, np.ndarray],
    sheet: ColumnarBatch,
    rows: np.ndarray | slice,
) -> Arrays:
    time_indices = column(sheet, TIME, rows).astype(np.intp)
    predictors = [
        (
            calendar[name].take(time_indices)
            if name in calendar
            else column(sheet, name, rows)
        )
        for name in names
    ]
    return *get_labels_and_weights(sheet, rows), np.array(predictors)


def _iter_matrices(
    names: Sequence[str], calendar: Mapping[str, np.ndarray], sheet: ColumnarBatch
) -> Iterator[Arrays]:
    for start in range(0, len(sheet[TIME][0]), ROWS_PER_MATRIX):
        yield _build_matrix(
            names, calendar, sheet, slice(start, start + ROWS_PER_MATRIX)
        )
