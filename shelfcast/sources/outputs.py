"""Atomic publishing of job outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import map_concurrently
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.folders import Folder, make_unique_folder


class Outputs:
    """Publishes a job's tables, exports and models under one folder.

    Each output is published atomically and overwritten on rerun. Tables are read back from storage, so downstream
    steps reuse the written data instead of recomputing it. If ``path`` is omitted, outputs are written to a unique
    path under the shared folder.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            Folder(spark, str(path)) if path else make_unique_folder(spark, "outputs")
        )

    def table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Publish ``df`` as Parquet and read it back."""
        path = self.folder.publish(name, df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def read(self, name: str) -> DataFrame:
        """Read the latest complete version of a published table, even if a later run was interrupted."""
        return self.spark.read.parquet(self.folder.current(name))

    def tables(self, dfs_by_name: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Publish several named tables concurrently and read them back in input order."""
        return map_concurrently(
            self.spark, lambda name: self.table(name, dfs_by_name[name]), dfs_by_name
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as CSV with headers and read it back with its schema."""
        path = self.folder.publish(
            name, lambda staging_path: write_csv(df, staging_path)
        )
        return read_csv(self.spark, path, df.schema)

    def model(self, name: str, model: MLWritable) -> str:
        """Publish a fitted model or feature step and return the path to load it from."""
        return self.folder.publish(name, model.save)
