"""Gap-filled daily count series per segment, with forecasting features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lead, when

from deskhouse.domain import Period
from deskhouse.operators.calendar import fill_missing_days


@dataclass(frozen=True)
class DailySeries:
    """Definition of a daily feature series that can be built from any table with a date column.

    Attributes:
        segment: the columns that identify a series; null is treated as a regular value.
        day: the date column.
        count: the name of the daily count column.
        lags: lag offsets in days, producing ``lag_<n>d``.
        averages: moving average window lengths in days, producing ``media_movel_<n>d``.
        horizons: forecast horizons in days, producing ``target_d<n>``.
    """

    segment: Sequence[str]
    day: str
    count: str
    lags: Sequence[int] = (1, 7, 14)
    averages: Sequence[int] = (7, 14)
    horizons: Sequence[int] = (1, 7)

    def build(
        self, events: DataFrame, period: Period, weight: str | None = None
    ) -> DataFrame:
        """Build the series and its features with one scan and two shuffles of aggregated rows."""
        return self.counts(events, period, weight).withColumns(self.features())

    def counts(
        self, events: DataFrame, period: Period, weight: str | None = None
    ) -> DataFrame:
        """Count events per segment and day of the period, with 0 for days without events.

        Events outside the period or with a null date are not counted, but their segment still gets
        a series. If ``weight`` names a column, each row counts as that many events.
        """
        in_period = period.contains(col(self.day))
        weighted = events.select(
            when(in_period, col(self.day)).otherwise(period.first).alias(self.day),
            *self.segment,
            when(in_period, col(weight) if weight else 1).alias(self.count),
        )
        sparse = weighted.groupBy(self.day, *self.segment).agg(
            F.sum(self.count).alias(self.count)
        )
        return fill_missing_days(sparse, self.segment, self.day, period).fillna(
            0, [self.count]
        )

    def features(self) -> dict[str, Column]:
        """Return the lag, moving average and target columns.

        Lags and targets outside the period are null; averages use partial windows at its start.
        """
        window = Window.partitionBy(*self.segment).orderBy(self.day)

        def moving_average(days: int) -> Column:
            return F.round(avg(self.count).over(window.rowsBetween(1 - days, 0)), 2)

        return {
            **{f"lag_{n}d": lag(self.count, n).over(window) for n in self.lags},
            **{f"media_movel_{n}d": moving_average(n) for n in self.averages},
            **{f"target_d{n}": lead(self.count, n).over(window) for n in self.horizons},
        }
