"""Shared utilities for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.operators.joins import null_safe_join
from shelfcast.sources.folders import Folder
from shelfcast.sources.upserts import UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A source stream, its micro-batch handler, and a ``read`` function for the output table.

    The checkpoint is stored in ``folder`` alongside the output tables and must be kept with them. On restart, Spark
    replays the unfinished micro-batch with the same batch ID, so ``apply`` must be idempotent.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: Folder

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that updates the table until it is stopped."""
        return self._writer().trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        query = self._writer().trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._process
        )
        return writer.option("checkpointLocation", (self.folder / "checkpoint").path)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates streaming state, so materialize it fully regardless of what ``apply`` reads.
        try:
            if batch_df.persist().count():
                self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def deduplicate_batches(
    batch_fn: Callable[[DataFrame, Column, int], None],
    date_col: str,
    keys: Sequence[str],
    folder: Folder,
    by_day: bool = False,
) -> Callable[[DataFrame, int], None]:
    """Wrap ``batch_fn`` to receive only previously unseen records, along with a filter for the micro-batch's dates.

    Records are deduplicated on ``date_col`` and ``keys``. Seen keys are stored in a table in ``folder`` rather than
    in streaming state, and each batch reads only its own dates from it. Duplicates are therefore detected however
    late they arrive, and bursts of them are combined map-side. ``by_day`` partitions the table by date, which suits
    feeds whose batches contain many records for a few dates.
    """

    def process_new_records(batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = [date_col, *keys]
        schema = batch_df.select(*dedup_keys, lit(0).cast("long").alias("batch")).schema
        seen_table = UpsertTable(
            folder, schema, dedup_keys, partition_by=date_col if by_day else None
        )
        epoch_days = batch_df.select(unix_date(date_col)).distinct().collect()
        date_filter = col(date_col).isin(
            [date_from_unix_date(lit(epoch_day)) for (epoch_day,) in epoch_days]
        )
        seen_df = seen_table.read().filter(date_filter & (col("batch") < batch_id))
        new_df = null_safe_join(
            batch_df.dropDuplicates(dedup_keys), seen_df, dedup_keys, "anti"
        ).persist()
        try:
            batch_fn(new_df, date_filter, batch_id)
            seen_table.upsert(new_df.withColumn("batch", lit(batch_id)), batch_id)
        finally:
            new_df.unpersist()

    return process_new_records


def quarantine_rows(rows: DataFrame, folder: Folder, batch_id: int) -> None:
    """Idempotently write a micro-batch's rejected rows to a Parquet table partitioned by ``batch``."""
    if not rows.isEmpty():
        folder.publish_once(f"batch={batch_id}", rows.write.parquet)


def drop_local_duplicates(stream_df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow record batch, before any shuffle.

    Stateful operators do no map-side aggregation, so a record that is resent repeatedly would otherwise cause
    severe skew in the task that handles its key.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate, stream_df.schema)
