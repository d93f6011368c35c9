"""Build train/test splits and the future rows to forecast."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators import grids
from shelfcast.operators.columns import union_by_name
from shelfcast.operators.splits import (
    TESTING,
    TRAINING,
    count_split,
    rolling_origins,
    explode_splits,
)
from shelfcast.plans.inputs import (
    HOLDOUT,
    HORIZON,
    SKU_UNITS,
    load_events,
    load_observations,
    load_split_panel,
    load_stored_panel,
)
from shelfcast.sources.outputs import Outputs


def split_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout: str = HOLDOUT,
) -> DataFrame:
    """Hold out the panel's latest period, label each row with its split, and write ``training`` and ``testing``."""
    panel, split = load_split_panel(spark, data_dir, holdout)
    labeled_df = panel.withColumns(
        {"slice_id": lit(split.slice_id), "key": split.side, "cutoff": split.cutoff}
    )
    return union_by_name(
        Outputs(spark, output).tables(
            {TRAINING: split.training(labeled_df), TESTING: split.testing(labeled_df)}
        )
    )


def split_by_count(
    spark: SparkSession, data_dir: str, test_share: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Split the order events chronologically, holding out ``test_share`` of their distinct timestamps."""
    events = load_events(spark, data_dir)
    return events.withColumn("side", count_split(events, "ordered_at", test_share).side)


def rolling_origin_splits(
    spark: SparkSession,
    data_dir: str,
    slices: int = 4,
    assess: str = "6 months",
    initial: str = "24 months",
) -> DataFrame:
    """Build rolling-origin backtest splits of the panel, with both expanding and sliding training windows."""
    panel = load_stored_panel(spark, data_dir)
    sliding_splits = rolling_origins(panel, "date", assess, slices, initial)
    splits_df = explode_splits(
        panel, [*(split.expanded() for split in sliding_splits), *sliding_splits]
    )
    return splits_df.select(
        "scheme", "slice_id", "warehouse", "date", "side", "daily_demand"
    )


def future_frame(
    spark: SparkSession, data_dir: str, horizon: str = HORIZON, step: str | None = None
) -> DataFrame:
    """Generate future dates after each SKU's last observation, at its inferred frequency or an explicit ``step``."""
    future_df = grids.future_frame(
        load_observations(spark, data_dir), SKU_UNITS, horizon, step
    )
    return future_df.select(
        "sku_id", "date", "step_no", *([] if step else ["step_days"])
    )
