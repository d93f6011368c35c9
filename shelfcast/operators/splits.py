"""Split tables along time into training and test rows. One cutoff holds for all series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from shelfcast.functions.periods import Period, shift
from shelfcast.operators.columns import explode_variants
from shelfcast.operators.ranking import RangePartitionedValues
from shelfcast.series import Series

TRAINING, TESTING = "training", "testing"


@dataclass(frozen=True)
class Split:
    """Training rows lie after ``start`` and through ``cutoff``, test rows after it and through ``end``.

    The bounds are constants, so the filters reach the scan of whichever table the split is applied to. A missing
    ``start`` or ``end`` leaves that side open.
    """

    time: str
    cutoff: Column
    start: Column | None = None
    end: Column | None = None
    slice_id: int = 1

    def training(self, frame: DataFrame) -> DataFrame:
        """The rows to learn from."""
        return frame.filter(self._between(self.start, self.cutoff))

    def testing(self, frame: DataFrame) -> DataFrame:
        """The rows held out."""
        return frame.filter(self._between(self.cutoff, self.end))

    def expanded(self) -> Split:
        """The same split with all earlier rows in training."""
        return replace(self, start=None)

    @property
    def side(self) -> Column:
        """``training``, ``testing``, or null for a row on neither side."""
        training = self._between(self.start, self.cutoff)
        testing = self._between(self.cutoff, self.end)
        return when(training, TRAINING).when(testing, TESTING)

    @property
    def scheme(self) -> str:
        """``expanding`` if training takes all earlier rows, else ``sliding``."""
        return "expanding" if self.start is None else "sliding"

    def _between(self, after: Column | None, through: Column | None) -> Column:
        time, anywhere = col(self.time), lit(True)
        return (anywhere if after is None else time > after) & (
            anywhere if through is None else time <= through
        )


def get_time_range(frame: DataFrame, time: str) -> tuple[Column, Column]:
    """Look up the first and the last time of a table, as constants; both are null if it is empty."""
    return _collect_as_literals(
        frame.agg(F.min(time).alias("first"), F.max(time).alias("last"))
    )


def time_split(
    frame: DataFrame, time: str, assess: str, initial: str | None = None
) -> Split:
    """Hold out the latest period ``assess``, and train on all earlier rows or on the period ``initial`` before it."""
    return rolling_origins(frame, time, assess, slices=1, initial=initial)[0]


def rolling_origins(
    frame: DataFrame,
    time: str,
    assess: str,
    slices: int,
    initial: str | None = None,
    reserve: str | None = None,
) -> list[Split]:
    """Backtest slices with adjoining test periods of length ``assess``, the latest first.

    Training windows expand, or slide with length ``initial``. The latest period ``reserve`` is in no slice. Every
    bound is measured from the last time in one step, so short months don't make the bounds drift.
    """
    if slices < 1:
        raise ValueError("a backtest needs at least one slice")
    _, last = get_time_range(frame, time)
    length = Period.of(assess)
    back = Period.of(reserve) if reserve else Period()
    splits = []
    for slice_id in range(1, slices + 1):
        end, back = shift(last, back, -1), back + length
        start = shift(last, back + Period.of(initial), -1) if initial else None
        splits.append(Split(time, shift(last, back, -1), start, end, slice_id))
    return splits


def count_split(frame: DataFrame, time: str, assess: int | Fraction) -> Split:
    """Hold out the latest distinct times: a number of them, or a fraction of all, rounded down.

    The count is exact, equal times share a side, and the earliest time always stays in training.
    """
    if assess < 0:
        raise ValueError("cannot hold out a negative number of times")

    def last_training_position(total: Column) -> Column:
        if isinstance(assess, int):
            held_out = lit(assess)
        else:
            share = Fraction(assess).limit_denominator()
            held_out = call_function(
                "div", total * share.numerator, lit(share.denominator)
            )
        return greatest(total - held_out - 1, lit(0))

    times = frame.select(time).filter(col(time).isNotNull()).distinct()
    picked = RangePartitionedValues(times, [], time).pick(
        {"cutoff": last_training_position}
    )
    (cutoff,) = _collect_as_literals(picked.agg(F.max("cutoff").alias("cutoff")))
    return Split(time, cutoff)


def explode_splits(frame: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Repeat each row for every split that it takes part in, with its ``scheme``, ``slice_id`` and ``side``."""
    variants = (
        {"scheme": split.scheme, "slice_id": split.slice_id, "side": split.side}
        for split in splits
    )
    return frame.select("*", explode_variants(variants)).filter(col("side").isNotNull())


def hashed_fold(series: Series, folds: int, seed: int) -> Column:
    """A fold from 0 that looks random but depends only on the row's series and time, not on the partitioning."""
    return pmod(xxhash64(lit(seed), *series.point), lit(folds)).cast("int")


def _collect_as_literals(one_row: DataFrame) -> tuple[Column, ...]:
    # Times travel as text, which no time zone on the way can change.
    texts = one_row.select(
        *(col(name).cast("string") for name in one_row.columns)
    ).first()
    return tuple(
        lit(text).cast(field.dataType) for text, field in zip(texts, one_row.schema)
    )
