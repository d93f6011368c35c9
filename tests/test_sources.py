from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from shelfcast.operators.orders import ORDER_COLUMNS
from shelfcast.plans.live_tables import stream_daily_demand
from shelfcast.plans.order_intake import (
    clean_orders_export,
    daily_demand,
    ingest_order_csv,
    order_quality_report,
    union_order_history,
)
from shelfcast.sources.csv_files import ORDER_HEADER
from shelfcast.sources.folders import Folder, materialize, get_shared_folder
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.tables import read_table
from shelfcast.sources.upserts import UpsertTable
from tests.support import get_query_plan, rows, table, write_tables

# Synthetic text built from characters that CSV readers and writers often mishandle.
EDGE_CASE_TEXT = st.none() | st.text(' ,"\\\r\n\t#NAé\U0001f4e6', max_size=6)


@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=60, max_size=120))
@example(
    [
        (None, None),
        ("", ""),
        ("NA", '""'),
        ("a", "b"),
        ("\r\n", "\r"),
        (" ", "\\"),
        ("\n\n", '"'),
    ]
)
@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
def test_csv_export_round_trips(spark, pairs):
    df = table(spark, pairs, "a string, b string")
    assert rows(Outputs(spark).csv("export", df)) == rows(df)


def test_failed_write_preserves_previous_output(spark, tmp_path):
    publisher = Outputs(spark, tmp_path)
    publisher.table("numbers", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        publisher.table(
            "numbers",
            spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull()),
        )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3


def test_failure_between_renames_keeps_previous_output_readable(
    spark, tmp_path, monkeypatch
):
    publisher = Outputs(spark, tmp_path)
    original_move = Folder._move_to

    def fail_on_staging_rename(source, target):
        if "_staging" in source.path:
            raise OSError("stopped")
        original_move(source, target)

    publisher.table("numbers", spark.range(2))
    publisher.table("numbers", spark.range(3))
    monkeypatch.setattr(Folder, "_move_to", fail_on_staging_rename)
    with pytest.raises(OSError, match="stopped"):
        publisher.table("numbers", spark.range(9))
    assert publisher.read("numbers").count() == 3


def test_publishing_archives_existing_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("keep")
    assert Outputs(spark, tmp_path).table("numbers", spark.range(3)).count() == 3
    assert [
        path.read_text() for path in tmp_path.glob("_previous/numbers-*/notes.txt")
    ] == ["keep"]


@pytest.mark.parametrize("job", [daily_demand, clean_orders_export])
def test_rerun_overwrites_output(spark, small_dir, odd_dir, tmp_path, job):
    job(spark, small_dir, tmp_path)
    assert rows(job(spark, odd_dir, tmp_path)) == rows(job(spark, odd_dir))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_write_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).write_temporary(
            spark.range(1).write.mode("append").parquet
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_ingest_casts_columns_and_quarantines_malformed_lines(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic input file with a byte order mark, CRLF line endings and one malformed line.
    lines = [
        ORDER_HEADER,
        'Whse_A,NA,"Seals, 1/2""",2012/7/4,(5)',
        "",
        "too,short",
        '"",P1, x ,never,many',
    ]
    (landing_dir / "monday.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    ingest_order_csv(spark, "", tmp_path / "out", str(landing_dir))
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/ingested/kind=orders"), *ORDER_COLUMNS
    ) == [
        (None, "P1", " x ", None, None),
        ("Whse_A", None, 'Seals, 1/2"', date(2012, 7, 4), -5.0),
    ]
    ((source, line),) = rows(
        spark.read.parquet(f"{tmp_path}/out/ingested/kind=quarantine"),
        "source_file",
        "bad_line",
    )
    assert (Path(source).name, line) == ("monday.csv", "too,short")


def test_very_long_malformed_lines_do_not_fail_jobs(spark, tmp_path):
    # Synthetic malformed lines, plus a valid line with a very long quoted field.
    malformed = ["x," * 100_000, '"x",' * 100_000, '"' * 100_001]
    valid = 'Whse_A,P1,"' + '"",' * 50_000 + '",2016/1/4,3'
    data_dir = write_tables(
        tmp_path / "data",
        order_csv_lines=[(1, *line) for line in enumerate([valid, *malformed])],
    )
    bad_lines = [(line,) for line in sorted(malformed)]
    assert rows(ingest_order_csv(spark, data_dir), "bad_line") == [(None,), *bad_lines]
    assert rows(union_order_history(spark, data_dir), "order_demand") == [(3,)]
    assert rows(
        stream_daily_demand(spark, data_dir, tmp_path / "out"), "daily_demand"
    ) == [(3,)]
    assert (
        rows(spark.read.parquet(str(tmp_path / "out" / "quarantine")), "bad_line")
        == bad_lines
    )


def test_dropped_lines_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    report = order_quality_report(spark, odd_dir, tmp_path)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        quarantine.drop("outcome")
        .exceptAll(read_table(spark, odd_dir, "demand_orders"))
        .isEmpty()
    )
    assert (
        quarantine.count()
        == report.filter("outcome <> 'kept'").agg(F.sum("n")).first()[0]
    )


class TestStoredTable:
    SCHEMA = "name string, shelf int, units bigint"

    @pytest.fixture
    def stock(self, spark, tmp_path):
        return UpsertTable(
            Folder(spark, str(tmp_path)),
            self.SCHEMA,
            ("name", "shelf"),
            {"units": F.sum},
        )

    def add(self, spark, stock, changes, batch_id):
        stock.upsert(table(spark, changes, self.SCHEMA), batch_id)

    def test_starts_empty_and_ignores_empty_batches(self, spark, stock):
        self.add(spark, stock, [], 0)
        assert (
            stock.read().columns == ["name", "shelf", "units"]
            and stock.read().isEmpty()
        )

    def test_prunes_partitions_and_compacts_earlier_unpartitioned_commits(
        self, spark, stock, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("shelfcast.sources.upserts.FREE_RUNS", 2)
        self.add(spark, stock, [("a", 1, 1)], 0)
        stock = replace(stock, partition_by="shelf")
        self.add(spark, stock, [("a", 1, 2), ("b", None, 4)], 1)
        assert rows(stock.read()) == [("a", 1, 3), ("b", None, 4)]
        self.add(spark, stock, [("b", None, 8), ("c", 2, 16)], 2)
        assert (
            rows(stock.read()) == [("a", 1, 3), ("b", None, 12), ("c", 2, 16)]
            and len(stock.superseded()) == 2
        )
        assert len(list(tmp_path.glob("commit-*3/rows/shelf=*"))) == 3
        assert "PartitionFilters: [isnotnull(shelf" in get_query_plan(
            stock.read().filter("shelf = 2")
        )

    def test_upsert_replaces_rows_by_key_including_null_keys(self, spark, stock):
        stock = replace(stock, merge={})
        stock.upsert(table(spark, [(None, 1, 5), ("a", 1, 6)], self.SCHEMA), 0)
        stock.upsert(table(spark, [(None, 1, 7), ("b", 2, 8)], self.SCHEMA), 1)
        assert rows(stock.read()) == [(None, 1, 7), ("a", 1, 6), ("b", 2, 8)]

    def test_upsert_is_idempotent_for_out_of_order_batches(self, spark, stock):
        for batch_id in (11, 1, 11, 1):
            self.add(spark, stock, [("a", 1, batch_id)], batch_id)
        assert rows(stock.read()) == [("a", 1, 12)]

    def test_write_volume_scales_with_changes_not_table_size(
        self, spark, stock, tmp_path
    ):
        self.add(spark, stock, [("a", shelf, 1) for shelf in range(2000)], 0)
        for batch_id in range(1, 15):
            self.add(spark, stock, [("a", batch_id % 5, 1)], batch_id)
        assert spark.read.parquet(f"{tmp_path}/commit-*/rows").count() < 2000 + 3 * 14
        assert rows(stock.read().filter("shelf < 6"), "units") == [
            (1,),
            (3,),
            (4,),
            (4,),
            (4,),
            (4,),
        ]
        live = {
            str(Path(file.removeprefix("file://")).parent)
            for file in stock.read().inputFiles()
        }
        assert (
            len(live) <= 8
            and len(live | set(stock.superseded()))
            == len(live) + len(stock.superseded())
            == 15
        )

    def test_retry_after_failed_commit_applies_batch_exactly_once(
        self, spark, stock, monkeypatch
    ):
        def fail_write(*args):
            raise OSError("stopped")

        self.add(spark, stock, [("a", 1, 1)], 0)
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Folder, "write_text", fail_write)
            self.add(spark, stock, [("a", 1, 10)], 1)
        assert rows(stock.read()) == [("a", 1, 1)]
        self.add(spark, stock, [("a", 1, 10)], 1)
        assert rows(stock.read()) == [("a", 1, 11)]
