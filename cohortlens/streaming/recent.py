"""Activity per community and day while dumps stream in.

A line is counted if it was created in its dump's month or a few months before.  The
last dump that can still change a day is therefore known, and its month is the time that
the stream's watermark follows: once later dumps arrive, Spark drops the day's working
state.  Authors of a day are dealt into slots, so that a very busy day is held in many
small rows of state instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions.time import utc_date
from cohortlens.operators.cohorts import label_cohort
from cohortlens.sources.dumps import accepted_posts
from cohortlens.sources.parts import current, log_state, read_parts, write_parts

LATE_MONTHS = 3
SLOTS = 16
KEY = ["community", "cohort", "date"]
COUNTS = "community string, cohort string, date date, slot int, posts long, authors long"


def countable(timed: DataFrame, late_months: int = LATE_MONTHS) -> DataFrame:
    """Lines created in their dump's month or one of ``late_months`` before, with ``date`` and ``closes``, the month of
    the last dump that may hold such lines."""
    created = utc_date(F.col("created_utc"))
    dump = F.to_date(F.concat("month", F.lit("-01")))
    behind = F.months_between(dump, F.trunc(created, "month"))
    closes = F.add_months(F.trunc(created, "month"), late_months).cast("timestamp")
    return timed.where((behind >= 0) & (behind <= late_months)).select("author", "community", created.alias("date"), closes.alias("closes"))


def start_recent_activity(
    lines: DataFrame, roster_names: DataFrame, result_path: str, checkpoint: str,
    late_months: int = LATE_MONTHS, available_now: bool = True, every: str = "1 minute",
) -> StreamingQuery:
    """Keep posts and distinct authors per community, cohort and day at ``result_path`` current.

    Dumps must arrive in the order of their months; within a month lines come in any order."""
    # The first months' lines close `late_months` after their dump; the delay keeps a day open until then.
    posts = countable(accepted_posts(lines), late_months).withWatermark("closes", f"{31 * late_months + 1} days")
    slot = F.pmod(F.xxhash64("author"), F.lit(SLOTS)).cast("int").alias("slot")
    counts = label_cohort(posts, roster_names).groupBy("closes", *KEY, slot).agg(
        F.count("*").alias("posts"), F.size(F.collect_set("author")).cast("long").alias("authors")
    )

    def merge(batch: DataFrame, _: int) -> None:
        """Counts only grow, so the larger one is the later: a batch that comes twice changes nothing."""
        spark = batch.sparkSession
        new = batch.drop("closes").withColumn("part_month", F.date_format("date", "yyyy-MM")).persist()
        months = {r.part_month for r in new.select("part_month").distinct().collect()}
        if months:
            before = current(spark, result_path)
            kept = read_parts(spark, before, "days", COUNTS, months.__contains__)
            merged = kept.unionByName(new.drop("part_month")).groupBy(*KEY, "slot").agg(F.max("posts").alias("posts"), F.max("authors").alias("authors"))
            parts = write_parts(merged.withColumn("part_month", F.date_format("date", "yyyy-MM")), result_path, "days", "part_month")
            log_state(spark, result_path, before, parts)
        new.unpersist()

    return (
        counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
        .trigger(**({"availableNow": True} if available_now else {"processingTime": every})).start()
    )


def recent_activity(spark: SparkSession, result_path: str) -> DataFrame:
    """The counts as they stand: a reader never sees half a batch."""
    days = read_parts(spark, current(spark, result_path), "days", COUNTS)
    return days.groupBy(*KEY).agg(F.sum("posts").alias("posts"), F.sum("authors").alias("authors"))
