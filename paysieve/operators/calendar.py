"""Reporting months and gap-free daily series."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    to_date,
    trunc,
)

from paysieve.functions.times import time_literal
from paysieve.schemas import TIME


@dataclass(frozen=True)
class MonthWindow:
    """A calendar month as a half-open interval [start, end).

    Its bounds are literals, so filters are pushed down to the file scan. A month inferred from a
    table with no timestamps has no `first_day`, and neither contains nor excludes any timestamp.
    """

    first_day: date | None

    @classmethod
    def parse(cls, month: str) -> MonthWindow:
        """Parse a month in 'YYYY-MM' format."""
        return cls(datetime.strptime(month, "%Y-%m").date())

    @classmethod
    def of_earliest(cls, df: DataFrame, time_column: str) -> MonthWindow:
        """Return the month containing the earliest non-null value of `time_column`."""
        return cls(df.agg(trunc(to_date(F.min(time_column)), "month")).first()[0])

    @property
    def day_count(self) -> int:
        if self.first_day is None:
            return 0
        return calendar.monthrange(self.first_day.year, self.first_day.month)[1]

    @property
    def start(self) -> Column:
        return time_literal(self.first_day)

    @property
    def end(self) -> Column:
        return self.date_of(lit(self.day_count)).cast(TIME)

    def contains(self, timestamp: Column) -> Column:
        """Return whether `timestamp` is in the month; null if either is unknown."""
        return (timestamp >= self.start) & (timestamp < self.end)

    def excludes(self, timestamp: Column) -> Column:
        """Return whether `timestamp` is known to be outside the month; never null."""
        return coalesce(~self.contains(timestamp), lit(False))

    def day_index(self, timestamp: Column) -> Column:
        """Return the zero-based day offset of `timestamp` from the start of the month."""
        return datediff(to_date(timestamp), to_date(self.start))

    def date_of(self, day_index: Column) -> Column:
        """Convert a day offset to a date; the inverse of `day_index`."""
        return date_add(to_date(self.start), day_index.cast("int"))

    def each_day_index(self) -> Column:
        """Return a generator column that explodes a row into one per `day_index` of the month."""
        return explode(
            F.slice(sequence(lit(0), lit(self.day_count)), 1, self.day_count)
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per date of the month, in the column `day`."""
        indexes = spark.range(self.day_count, numPartitions=1)
        return indexes.select(self.date_of(col("id")).alias("day"))


def build_date_spine(
    bounds: DataFrame, start_column: str, end_column: str, date_column: str = "day"
) -> DataFrame:
    """Explode `bounds` into one row per date from `start_column` to `end_column`, inclusive."""
    return bounds.withColumn(
        date_column, explode(sequence(start_column, end_column))
    ).drop(start_column, end_column)


def fill_gaps(spine: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `series` onto `spine` with null-safe keys, filling missing measures with zero."""
    measures = [name for name in series.columns if name not in keys]
    condition = [col(f"spine.{key}").eqNullSafe(col(f"series.{key}")) for key in keys]
    joined = spine.alias("spine").join(series.alias("series"), condition, "left")
    return joined.select(
        "spine.*", *(coalesce(name, lit(0)).alias(name) for name in measures)
    )
