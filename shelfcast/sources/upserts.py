"""A keyed Parquet table that supports batch and streaming upserts."""

from __future__ import annotations

import bisect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from shelfcast.operators.columns import union_by_name
from shelfcast.sources.folders import Folder

INDEX_FILE = "_index.json"
# Number of runs allowed before compaction starts.
FREE_RUNS = 8


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer, merge-on-read table on plain Parquet.

    Each batch writes only its changes as a new sorted run. Once there are ``FREE_RUNS`` runs, a batch compacts the
    most recent ones into its own while the next run is at most twice the accumulated size. The run count and write
    amplification therefore grow logarithmically with table size.

    Each run is committed by atomically renaming a new numbered folder, which includes an index of the active runs and
    applied batch IDs. An interrupted batch is therefore applied either fully or not at all, and replayed batches
    are skipped.

    ``merge`` maps a column to the aggregate function that combines its values per key, such as ``F.sum``. The function
    must be associative. All other columns are last-write-wins.

    ``partition_by`` optionally names a key with low cardinality per batch, such as a date. Each run is partitioned
    by it, which enables partition pruning and lets a retention job delete old partitions.
    """

    folder: Folder
    schema: StructType | str
    keys: Sequence[str]
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    partition_by: str | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot. Key filters are pushed down to the files, which are sorted by key."""
        runs = self._index(self._latest())["runs"]
        rows = self._read(runs)
        return self._combined(rows) if len(runs) > 1 else rows.drop("_commit")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones. ``updates_df`` must have one row per key."""
        latest_id = self._latest()
        index = self._index(latest_id)
        if any(first <= batch_id <= last for first, last in index["batches"]):
            return
        updates_df = updates_df.to(self._fields).persist()
        try:
            if size := updates_df.count():
                self._commit(
                    latest_id + 1,
                    updates_df,
                    size,
                    index["runs"],
                    _add_to_ranges(index["batches"], batch_id),
                )
        finally:
            updates_df.unpersist()

    def superseded(self) -> list[str]:
        """Return the paths of runs superseded by compaction, for a retention job to delete."""
        latest_id = self._latest()
        active_ids = {commit_id for commit_id, _ in self._index(latest_id)["runs"]}
        return [
            self._rows(commit_id)
            for commit_id in range(1, latest_id)
            if commit_id not in active_ids
        ]

    def _commit(
        self,
        commit_id: int,
        updates_df: DataFrame,
        size: int,
        runs: list[list[int]],
        batches: list,
    ) -> None:
        runs_to_merge = []
        while (
            runs
            and len(runs) + len(runs_to_merge) >= FREE_RUNS
            and runs[-1][1] <= 2 * size
        ):
            runs_to_merge.append(runs.pop())
            size += runs_to_merge[-1][1]
        rows = updates_df.withColumn("_commit", lit(commit_id))
        if runs_to_merge:
            rows = self._combined(
                self._read(runs_to_merge).unionByName(rows)
            ).withColumn("_commit", lit(commit_id))

        def write_commit(staging_path: str) -> None:
            sort_cols = sorted(self.keys, key=lambda key: key != self.partition_by)
            run_df = (
                rows.hint("rebalance", self.partition_by) if self.partition_by else rows
            )
            run_df.sortWithinPartitions(*sort_cols).write.parquet(
                f"{staging_path}/rows", partitionBy=self.partition_by
            )
            index = {"runs": [*runs, [commit_id, size]], "batches": batches}
            Folder(self.folder.spark, staging_path).write_text(
                INDEX_FILE, json.dumps(index)
            )

        self.folder.publish(_format_commit_name(commit_id), write_commit)

    def _combined(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in self._fields.names if name not in self.keys]
        agg_exprs = (
            self.merge[name](name) if name in self.merge else max_by(name, "_commit")
            for name in value_cols
        )
        merged_df = rows.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in zip(value_cols, agg_exprs))
        )
        return merged_df.select(*self._fields.names)

    def _latest(self) -> int:
        """Return the latest commit ID, or 0. IDs are contiguous, so exponential search avoids a directory listing."""

        def is_missing(commit_id: int) -> bool:
            return not (self.folder / _format_commit_name(commit_id)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _index(self, commit_id: int) -> dict:
        if not commit_id:
            return {"runs": [], "batches": []}
        return json.loads(
            (self.folder / _format_commit_name(commit_id)).read_text(INDEX_FILE)
        )

    def _read(self, runs: Sequence[Sequence[int]]) -> DataFrame:
        file_schema = StructType(list(self._fields)).add("_commit", "integer")
        reader = self.folder.spark.read.schema(file_schema)
        paths = [self._rows(commit_id) for commit_id, _ in runs]
        if self.partition_by and paths:
            # Partition discovery supports only one root path per read.
            return union_by_name(map(reader.parquet, paths)).select(*file_schema.names)
        return reader.parquet(*paths)

    def _rows(self, commit_id: int) -> str:
        return (self.folder / _format_commit_name(commit_id) / "rows").path

    @property
    def _fields(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        ).toNullable()


def _format_commit_name(commit_id: int) -> str:
    return f"commit-{commit_id:010d}"


def _add_to_ranges(ranges: Sequence[Sequence[int]], number: int) -> list[list[int]]:
    """Add a new number to a list of inclusive ranges, merging adjacent ranges."""
    merged = []
    for first, last in sorted([*map(list, ranges), [number, number]]):
        if merged and merged[-1][1] == first - 1:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
