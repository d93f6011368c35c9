"""Calendar periods parsed from strings such as ``"45 minutes"`` or ``"6 months"``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_interval

SECONDS_PER_DAY = 86_400
SHORTEST_MONTH_DAYS = 28

# The length of each unit in (months, days, seconds).
UNITS = {
    "second": (0, 0, 1),
    "minute": (0, 0, 60),
    "hour": (0, 0, 3600),
    "day": (0, 1, 0),
    "week": (0, 7, 0),
    "month": (1, 0, 0),
    "quarter": (3, 0, 0),
    "year": (12, 0, 0),
}


@dataclass(frozen=True)
class Period:
    """A calendar interval. Months are stored separately from days because their length varies."""

    months: int = 0
    days: int = 0
    seconds: int = 0

    @classmethod
    def of(cls, period: Period | str) -> Period:
        """Parse a positive count followed by a singular or plural unit. A ``Period`` is returned unchanged."""
        if isinstance(period, Period):
            return period
        match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", period.lower())
        if not match or match[2] not in UNITS or int(match[1]) == 0:
            raise ValueError(
                f"{period!r} is not a period; give a positive count and one of: {', '.join(UNITS)}"
            )
        return cls(*UNITS[match[2]]) * int(match[1])

    def __add__(self, other: Period) -> Period:
        return Period(
            self.months + other.months,
            self.days + other.days,
            self.seconds + other.seconds,
        )

    def __mul__(self, factor: int) -> Period:
        return Period(self.months * factor, self.days * factor, self.seconds * factor)

    @property
    def shortest_seconds(self) -> int:
        """A lower bound on the duration in seconds, counting each month as 28 days."""
        return (
            self.months * SHORTEST_MONTH_DAYS + self.days
        ) * SECONDS_PER_DAY + self.seconds

    @property
    def fixed_seconds(self) -> int:
        """The exact duration in seconds; only defined for periods without a month component."""
        if self.months:
            raise ValueError("months, quarters and years have no fixed length")
        return self.shortest_seconds


def shift(time: Column, period: Period | str, n_periods: Column | int = 1) -> Column:
    """Shift a date or timestamp by ``n_periods`` periods, clamping the day to the end of the target month."""
    period, n_periods = Period.of(period), lit(n_periods)
    parts = {"months": period.months, "days": period.days, "secs": period.seconds}
    return time + make_interval(
        **{
            unit: n_periods.cast("long") * amount
            for unit, amount in parts.items()
            if amount
        }
    )
