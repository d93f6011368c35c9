"""Test streaming jobs against their batch SQL definitions, with one failure and restart per incremental load."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import live_tables
from shelfcast.plans.definitions import load_sql_definitions
from shelfcast.sources.csv_files import stream_order_files
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import SCHEMAS
from shelfcast.streaming.daily_panel import daily_demand_job
from shelfcast.streaming.job import StreamJob, drop_local_duplicates
from shelfcast.streaming.smoothed_level import LevelState
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    get_query_plan,
    rows,
    run_sql,
    write_tables,
)

SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture
def resume(monkeypatch):
    """Return a runner that fails a job just before or after its micro-batch write, then restarts it."""
    original_catch_up = StreamJob.catch_up

    def fail_and_restart(job, fail_after_write):
        def failing_catch_up(self):
            def failing_apply(batch_df, batch_id):
                if fail_after_write:
                    self.apply(batch_df, batch_id)
                raise RuntimeError("stopped for the test")

            return original_catch_up(replace(self, apply=failing_apply))

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(StreamJob, "catch_up", failing_catch_up)
            job()
        return job()

    return fail_and_restart


def split_in_half(table):
    return table.slice(0, table.num_rows // 2), table.slice(table.num_rows // 2)


def assert_matches_reference_query(result_df, data_dir, query_name):
    assert_same_rows(
        result_df.toArrow(), run_sql(data_dir, SQL_DEFINITIONS[query_name])
    )


def test_daily_demand_matches_batch_and_quarantines_malformed_lines(
    spark, odd_dir, tmp_path, resume
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i, batch in enumerate(
        split_in_half(pq.read_table(f"{odd_dir}/order_csv_lines.parquet"))
    ):
        (landing_dir / f"{i}.csv").write_text(
            "\n".join(batch["line_text"].to_pylist()), "utf-8"
        )
        result_df = resume(
            lambda: live_tables.stream_daily_demand(
                spark, odd_dir, tmp_path / "out", str(landing_dir)
            ),
            i,
        )
    assert_matches_reference_query(result_df, odd_dir, "stream_daily_demand")
    malformed_lines = (
        run_sql(odd_dir, SQL_DEFINITIONS["ingest_order_csv"])["bad_line"]
        .drop_null()
        .to_pylist()
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")), "bad_line"
    ) == sorted((line,) for line in malformed_lines)


def test_sliding_demand_matches_batch_and_records_late_events(
    spark, odd_dir, tmp_path, resume
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    feed = pq.read_table(f"{odd_dir}/order_feed.parquet")
    # The second batch replays every event from the first.
    for i, batch in enumerate([split_in_half(feed)[0], feed]):
        pq.write_table(batch, landing_dir / f"{i}.parquet")
        result_df = resume(
            lambda: live_tables.stream_sliding_demand(
                spark, odd_dir, tmp_path / "out", str(landing_dir)
            ),
            i,
        )
    assert_matches_reference_query(result_df, odd_dir, "stream_sliding_demand")
    late_sql = "SELECT DISTINCT event_id FROM order_feed WHERE quantity > 0 AND received_at > ordered_at + INTERVAL 24 HOUR"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "too_late"))
        .select("event_id")
        .toArrow(),
        run_sql(odd_dir, late_sql),
    )


@pytest.mark.parametrize("name", ["stream_accuracy_monitor", "stream_smoothed_level"])
def test_handles_out_of_order_and_duplicate_reports(
    spark, odd_dir, tmp_path, resume, name
):
    data_dir = tmp_path / "data"
    (data_dir / "sku_demand.parquet").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{odd_dir}/demand_plans.parquet"),
        data_dir / "demand_plans.parquet",
    )
    reports = pq.read_table(f"{odd_dir}/sku_demand.parquet")
    for i, batch in enumerate([split_in_half(reports)[1], reports]):
        pq.write_table(batch, data_dir / "sku_demand.parquet" / f"{i}.parquet")
        result_df = resume(
            lambda: getattr(live_tables, name)(spark, data_dir, tmp_path / "out"), not i
        )
    assert_matches_reference_query(result_df, odd_dir, name)


def test_late_order_lines_update_alerts(spark, odd_dir, tmp_path, resume):
    data_dir = tmp_path / "data"
    (data_dir / "demand_orders.parquet").mkdir(parents=True)
    late_predicate = (
        "coalesce(order_date LIKE '2016%' AND row_number() OVER () % 2 = 0, false)"
    )
    orders_sql = f"SELECT * FROM demand_orders QUALIFY {late_predicate}"
    for i, condition in enumerate(["= false", "= true"]):
        pq.write_table(
            run_sql(odd_dir, f"{orders_sql} {condition}"),
            data_dir / "demand_orders.parquet" / f"{i}.parquet",
        )
        result_df = resume(
            lambda: live_tables.stream_spike_alerts(spark, data_dir, tmp_path / "out"),
            not i,
        )
    assert not result_df.isEmpty()
    assert_matches_reference_query(result_df, odd_dir, "stream_spike_alerts")


@pytest.mark.parametrize(
    "name", ["daily_demand_upsert", "stream_daily_demand", "stream_sliding_demand"]
)
def test_backfill_is_idempotent(spark, odd_dir, tmp_path, name):
    job = getattr(live_tables, name)
    files = sorted(job(spark, odd_dir, tmp_path).inputFiles())
    assert sorted(job(spark, odd_dir, tmp_path).inputFiles()) == files


@pytest.mark.parametrize(
    "name", [name for name in SQL_DEFINITIONS if name.startswith("stream_")]
)
def test_empty_source_returns_empty_result(spark, tmp_path, name):
    assert getattr(live_tables, name)(spark, write_tables(tmp_path)).isEmpty()


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        live_tables.stream_smoothed_level(spark, tmp_path)


def test_outlier_timestamps_do_not_drop_events(spark, tmp_path):
    epoch = datetime(1970, 1, 1)
    march = datetime(2016, 3, 1)
    september = datetime(2016, 9, 1)
    timestamps = [
        (epoch, epoch),
        (datetime(2099, 12, 31), march),
        (september, september),
    ]
    feed = [
        (event_id, "A", ordered, 1, None, received)
        for event_id, (ordered, received) in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, order_feed=feed)
    assert_matches_reference_query(
        live_tables.stream_sliding_demand(spark, data_dir),
        data_dir,
        "stream_sliding_demand",
    )


def test_delayed_events_are_counted_once_after_far_future_timestamp(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    noon = datetime(2016, 12, 5, 12)
    future = datetime(2099, 1, 1)
    landing_dir.mkdir()
    first_batch = [(1, "A", noon, 1, None, noon), (2, "A", noon, 10, None, future)]
    for i, events in enumerate(
        [first_batch, [(3, "A", noon, 100, None, noon), *first_batch]]
    ):
        pq.write_table(
            make_arrow_table(events, SCHEMAS["order_feed"]),
            landing_dir / f"{i}.parquet",
        )
        windows_df = live_tables.stream_sliding_demand(
            spark, "", tmp_path / "out", str(landing_dir)
        )
    assert rows(windows_df, "n_orders", "demand") == [(2, 101)] * 3
    assert rows(spark.read.parquet(str(tmp_path / "out" / "too_late")), "event_id") == [
        (2,)
    ]


def test_batch_writes_only_changed_rows(spark, small_dir, tmp_path):
    panel_df = live_tables.daily_demand_upsert(spark, small_dir, tmp_path)
    latest_commit_df = spark.read.parquet(
        str(max(tmp_path.glob("panel/commit-*/rows")))
    )
    assert latest_commit_df.count() == panel_df.filter("last_batch = 4").count() > 0

    reports_dir = tmp_path / "sku_demand.parquet"
    reports_dir.mkdir()
    for i, skus in enumerate([range(300), [7]]):
        new_rows = [(sku, day(i), 1.0) for sku in skus]
        pq.write_table(
            make_arrow_table(new_rows, SCHEMAS["sku_demand"]),
            reports_dir / f"{i}.parquet",
        )
        forecasts_df = live_tables.stream_smoothed_level(
            spark, tmp_path, tmp_path / "out"
        )
    assert forecasts_df.count() == 300
    assert rows(
        spark.read.parquet(str(max(tmp_path.glob("out/forecasts/commit-*/rows")))),
        "sku_id",
    ) == [(7,)]


def test_local_deduplication_reduces_rows_without_shuffle(spark):
    input_df = spark.range(100_000).selectExpr(
        "if(id < 50, id, null) AS event_id", "'A' AS warehouse"
    )
    deduped_df = drop_local_duplicates(input_df)
    assert deduped_df.count() < 100 and rows(deduped_df.distinct()) == rows(
        input_df.distinct()
    )
    assert "Exchange" not in get_query_plan(deduped_df)


def test_running_stream_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = daily_demand_job(
        stream_order_files(spark, str(landing_dir)),
        Folder(spark, str(tmp_path / "out")),
    )
    query = job.start("100 milliseconds")
    try:
        for i, expected_total in enumerate([2, 5]):
            (tmp_path / "upload").write_text("Whse_A,P1,Valves,2016/1/4,2.5")
            (tmp_path / "upload").rename(landing_dir / f"{i}.csv")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(job.read(), "daily_demand") == [(expected_total,)]
    finally:
        query.stop()


def test_level_state_deduplicates_days_across_batches():
    rng = np.random.default_rng(8)
    days = rng.integers(-50, 300, 900)
    state = LevelState(int(days[0]))
    for batch in np.array_split(days, 60):
        state = state.absorb(batch, np.sin(batch), 0.9)
    unique_days = np.unique(days)
    assert (state.n_obs, state.last_day) == (len(unique_days), days.max())
    expected = np.average(
        np.sin(unique_days), weights=0.9 ** (days.max() - unique_days)
    )
    assert state.weighted_sum / state.weight == pytest.approx(expected)
