"""When posts are made: counts per UTC hour, date and month, and profiles.

Counts take *timed* lines (accepted by ingestion, so ``created_utc`` is a
parsed epoch) with a ``cohort`` column.  Profiles turn counts into percents
of all timed posts of the kind and cohort; their inputs are already
aggregated (at most 24 hours, or one row per date), so the group totals are
a small aggregation joined back.

Period slicing keeps whole-study percentages: a period is a filter on the
profile, never a new denominator.  Periods are a short list, so the range
join against them is a broadcast nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.time import clock_hour, local_hour, utc_date, utc_month
from cohortlens.operators.activity import count_lines
from cohortlens.operators.ranking import share_of_total

GROUP = ["kind", "cohort"]


def with_time_columns(timed: DataFrame) -> DataFrame:
    """Add ``clock_hour``, ``date`` and ``created_month`` from ``created_utc``."""
    epoch = F.col("created_utc")
    return timed.select(
        "*",
        clock_hour(epoch).alias("clock_hour"),
        utc_date(epoch).alias("date"),
        utc_month(epoch).alias("created_month"),
    )


def posts_by_hour(timed: DataFrame) -> DataFrame:
    return count_lines(with_time_columns(timed), *GROUP, "clock_hour")


def posts_by_date(timed: DataFrame) -> DataFrame:
    return count_lines(with_time_columns(timed), *GROUP, "date")


def posts_by_hour_date(timed: DataFrame) -> DataFrame:
    return count_lines(with_time_columns(timed), *GROUP, "date", "clock_hour")


def posts_by_hour_month(timed: DataFrame) -> DataFrame:
    counts = count_lines(with_time_columns(timed), *GROUP, "created_month", "clock_hour")
    return counts.withColumnRenamed("created_month", "month")


def hourly_profile(by_hour: DataFrame) -> DataFrame:
    """Percent of posts per local hour (0..23), per kind and cohort."""
    shifted = by_hour.groupBy(*GROUP, local_hour(F.col("clock_hour")).alias("hour")).agg(
        F.sum("n").alias("n")
    )
    return share_of_total(shifted, "n", GROUP).select(*GROUP, "hour", "pct")


def daily_profile(by_date: DataFrame) -> DataFrame:
    """Percent of posts per UTC date, per kind and cohort; no gap filling."""
    return share_of_total(by_date, "n", GROUP).select(*GROUP, "date", "pct")


def hour_month_profile(by_hour_month: DataFrame) -> DataFrame:
    """Percent per creation month and local hour over all months together."""
    shifted = by_hour_month.groupBy(
        *GROUP, "month", local_hour(F.col("clock_hour")).alias("hour")
    ).agg(F.sum("n").alias("n"))
    return share_of_total(shifted, "n", GROUP).select(*GROUP, "month", "hour", "pct")


def periods_of(study_periods: DataFrame, series: str) -> DataFrame:
    return study_periods.where(F.col("series") == series).select(
        "period", "start_date", "end_date"
    )


def slice_by_date(profile: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows whose ``date`` lies in a period, both ends inclusive."""
    p = periods
    cond = (profile["date"] >= p["start_date"]) & (profile["date"] <= p["end_date"])
    return profile.join(p, cond, "inner").drop("start_date", "end_date")


def slice_by_month(profile: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows whose ``month`` lies between the periods' first and last months."""
    p = (
        periods.select(
            "period",
            F.date_format("start_date", "yyyy-MM").alias("_first"),
            F.date_format("end_date", "yyyy-MM").alias("_last"),
        )
    )
    cond = (profile["month"] >= p["_first"]) & (profile["month"] <= p["_last"])
    return profile.join(p, cond, "inner").drop("_first", "_last")


def trend_months(study_periods: DataFrame, series: str = "monthly") -> DataFrame:
    """Each month (``yyyy-MM``) of each period of a series, with its period."""
    rows = periods_of(study_periods, series)
    first = F.trunc("start_date", "month")
    last = F.trunc("end_date", "month")
    months = F.sequence(first, last, F.expr("interval 1 month"))
    labels = F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))
    return rows.select("period", F.explode(labels).alias("month"))
