"""Restore archived records to their original file layout, so backfills can use the live ingestion jobs.

Rows are copied unchanged. The archive is assumed to be immutable: restored files are kept, so a backfill can resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.sources.folders import Folder

LANDING_DIR = "landing"


def restore_order_files(lines_df: DataFrame, folder: Folder) -> str:
    """Write archived lines as text files partitioned by ``file_id``, and return the landing folder path.

    There is no shuffle, so a very large file is written in several parts. This is safe because no record spans lines.
    """
    sorted_df = lines_df.sortWithinPartitions("file_id", "line_no").select(
        "file_id", "line_text"
    )
    return folder.publish_once(LANDING_DIR, sorted_df.write.partitionBy("file_id").text)
