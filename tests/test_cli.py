from datetime import date

import pandas as pd
import pytest

from shelfcast.cli import main
from shelfcast.plans.catalog import discover_jobs
from shelfcast.sources.csv_files import ORDER_HEADER
from shelfcast.sources.folders import Folder
from shelfcast.streaming.daily_panel import StoredPanel

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def landing(tmp_path):
    """Write synthetic order CSVs for two warehouses over the first half of 2024, with one malformed line."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for warehouse, scale in (("North", 100), ("South", 10)):
        days = pd.date_range("2024-01-01", "2024-06-30")
        lines = [
            f"{warehouse},P1,Valves,{day:%Y/%m/%d},{scale * (1 + day.weekday())}"
            for day in days
        ]
        (landing_dir / f"{warehouse}.csv").write_text(
            "\n".join([ORDER_HEADER, *lines, *(["junk"] if scale == 10 else [])])
        )
    return str(landing_dir)


def test_forecast_from_csv_twice_and_score_with_saved_model(landing, tmp_path):
    output_dir = tmp_path / "out"
    args = [
        "forecast",
        "--orders",
        landing,
        "--format",
        "csv",
        "--output",
        str(output_dir),
        "--years",
        "2024",
        "2024",
    ]
    args += ["--holdout", "1 month", "--max-models", "1", "--folds", "2"]
    main([*args, "--horizon", "2 weeks"])
    main([*args, "--horizon", "1 week"])
    assert pd.read_parquet(output_dir / "forecast").key.value_counts().to_dict() == {
        "actual": 2 * 182,
        "prediction": 2 * 7,
    }
    assert pd.read_parquet(output_dir / "quarantine").bad_line.tolist() == ["junk"]

    pd.DataFrame({"warehouse": ["North"], "date": [date(2024, 7, 4)]}).to_parquet(
        tmp_path / "rows.parquet"
    )
    main(
        [
            "score",
            "--model",
            str(output_dir / "model"),
            "--rows",
            str(tmp_path / "rows.parquet"),
            "--output",
            str(output_dir),
        ]
    )
    assert pd.read_parquet(output_dir / "predictions").prediction[0] == pytest.approx(
        400, rel=0.1
    )


def test_watch_processes_available_files_and_exits(spark, landing, tmp_path):
    main(
        [
            "watch",
            "--landing",
            landing,
            "--output",
            str(tmp_path / "out"),
            "--years",
            "2024",
            "2024",
        ]
    )
    assert (
        StoredPanel(Folder(spark, str(tmp_path / "out" / "panel"))).read().count()
        == 2 * 182
    )


def test_run_passes_parameters_to_job(odd_dir, tmp_path):
    args = ["run", "future_frame", "--data", odd_dir, "--output", str(tmp_path)]
    main([*args, "--set", "horizon=45 minutes", "--set", "step=15 minutes"])
    assert set(pd.read_parquet(tmp_path / "result").date.dt.minute) == {15, 30, 45}
    with pytest.raises(SystemExit, match="no parameters"):
        main([*args, "--set", "length=3"])


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
