"""Simple linear regression (least squares) of one column on another, as aggregate or window expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    greatest,
    lit,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


@dataclass(frozen=True)
class RegressionMoments:
    """The centred moments of a simple linear regression. Undefined statistics are null."""

    n: Column
    mean_x: Column
    mean_y: Column
    sxx: Column
    sxy: Column
    syy: Column

    @classmethod
    def fit(
        cls, y: Column, x: Column, over: WindowSpec | None = None
    ) -> RegressionMoments:
        """Fit on the rows where both ``y`` and ``x`` are non-null, per group or over the window ``over``."""
        agg_funcs = (regr_count, regr_avgx, regr_avgy, regr_sxx, regr_sxy, regr_syy)
        return cls(
            *(
                func(y, x) if over is None else func(y, x).over(over)
                for func in agg_funcs
            )
        )

    @property
    def slope(self) -> Column:
        """The change in ``y`` per unit of ``x``; requires at least two distinct ``x`` values."""
        return try_divide(self.sxy, self.sxx)

    @property
    def r2(self) -> Column:
        """The fraction of the variance of ``y`` explained by the regression."""
        return try_divide(self.slope * self.sxy, self.syy)

    @property
    def slope_se(self) -> Column:
        """The standard error of the slope; requires at least three observations."""
        return sqrt(try_divide(self._residual_variance, self.sxx))

    def at(self, x: Column) -> Column:
        """Return the fitted value at ``x``."""
        return self.mean_y + self.slope * (x - self.mean_x)

    def se_at(self, x: Column) -> Column:
        """Return the standard error of the fitted value at ``x``; requires at least three observations."""
        leverage = try_divide(lit(1.0), self.n) + try_divide(
            (x - self.mean_x) ** 2, self.sxx
        )
        return sqrt(self._residual_variance * leverage)

    @property
    def _residual_variance(self) -> Column:
        return when(
            self.n > 2,
            greatest(self.syy - self.slope * self.sxy, lit(0.0)) / (self.n - 2),
        )
