"""Sessions: an account's posts without long pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import SECONDS_PER_DAY
from cohortlens.session import saved

PAUSE = 1800


def posting_sessions(timed: DataFrame, pause: int = PAUSE) -> DataFrame:
    """``author``, start and end, posts and distinct communities of each session.

    A session goes on while no pause exceeds ``pause`` seconds, over midnight too.  Each
    day of an author is cut on its own first; then the first part of a day is joined to
    the day before if no pause lies between.  So no task gets all posts of an author,
    only one row for each part of a session."""
    moments = timed.groupBy("author", "created_utc", "community").agg(F.count("*").alias("posts"))
    day = F.floor(F.col("created_utc") / SECONDS_PER_DAY).alias("day")
    in_day = Window.partitionBy("author", "day").orderBy("created_utc")
    opens = F.when(F.col("created_utc") - F.lag("created_utc").over(in_day) > pause, F.col("created_utc"))
    part = ["author", "day", "opened"]  # opened is 0 for what may belong to the day before
    parts = saved(
        moments.select("*", day).withColumn("opens", opens)
        .withColumn("opened", F.coalesce(F.max("opens").over(in_day), F.lit(0)))
        .groupBy(*part, "community")
        .agg(F.min("created_utc").alias("first"), F.max("created_utc").alias("last"), F.sum("posts").alias("posts")), "session-parts",
    )
    in_order = Window.partitionBy("author").orderBy("first")
    whole = parts.groupBy(*part).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(in_order)
    starts = whole.withColumn("start", F.when(before.isNull() | (F.col("first") - before > pause), F.col("first"))).select(
        *part, F.max("start").over(in_order).alias("session_start")
    )
    by_community = parts.join(starts, part).groupBy("author", "session_start", "community").agg(
        F.max("last").alias("last"), F.sum("posts").alias("posts")
    )
    return by_community.groupBy("author", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("posts").alias("posts"), F.count("*").alias("communities")
    )
