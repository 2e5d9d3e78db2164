"""Stored reports that take in one dump after another without reading earlier dumps again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import utc_month
from cohortlens.operators.cohorts import label_cohort
from cohortlens.session import saved
from cohortlens.sources.parts import current, log_state, read_parts, write_parts

SHARES = "dump string, kind string, month string, author string, posts long, score long"
ACTIVITY = "kind string, cohort string, month string, posts long, authors long, score long"
CHANGES = "kind string, post_id long, month string, score int"


def dump_name(posts: DataFrame) -> Column:
    return F.concat_ws("_", posts["kind"], posts["month"])


def add_activity(
    spark: SparkSession, path: str, posts: DataFrame, roster_names: DataFrame, emptied: Sequence[str] = ()
) -> None:
    """Take whole dumps into the stored monthly activity at ``path``.

    ``posts`` are accepted lines of one or more dumps.  Of each dump the posts and
    scores of every author are kept by month of creation.  They replace what was
    kept of the same dump, and only months that either holds are counted again.
    ``emptied`` names dumps (``comment_2016-02``) that came again without any such line."""
    before = current(spark, path)
    shares = saved(
        posts.groupBy(dump_name(posts).alias("dump"), "kind", utc_month(F.col("created_utc")).alias("month"), "author").agg(
            F.count("*").alias("posts"), F.coalesce(F.sum("score"), F.lit(0)).alias("score")
        ), "dump-shares",
    )
    new = write_parts(shares.withColumn("part_name", F.concat_ws(".", "dump", "month")), path, "shares", "part_name")
    dumps = {name.split("/")[1].split(".")[0] for name in new} | set(emptied)
    old = {f"shares/{part}" for part in before.parts("shares") if part.split(".")[0] in dumps}
    touched = {name.split(".")[1] for name in {*new, *old}}

    kept = read_parts(spark, before, "shares", SHARES, lambda part: part.split(".")[0] not in dumps and part.split(".")[1] in touched)
    by_author = kept.unionByName(shares).groupBy("kind", "month", "author").agg(F.sum("posts").alias("posts"), F.sum("score").alias("score"))
    report = label_cohort(by_author, roster_names).groupBy("kind", "cohort", "month").agg(
        F.sum("posts").alias("posts"), F.count("*").alias("authors"), F.sum("score").alias("score")
    )
    new |= write_parts(report, path, "activity", "month")
    log_state(spark, path, before, new, old | {f"activity/{month}" for month in touched}, dumps)


def monthly_activity(spark: SparkSession, path: str) -> DataFrame:
    """Posts, distinct authors and total score per kind, cohort and month of creation, as stored."""
    return read_parts(spark, current(spark, path), "activity", ACTIVITY)


def add_versions(spark: SparkSession, path: str, posts: DataFrame) -> None:
    """Take dumps into the stored scores at ``path``, in the order of their months.

    ``posts`` are accepted lines of one or more dump months, later than those stored;
    months that are stored already are left out.  A row is kept only where a post's
    score differs from the one it had before."""
    before = current(spark, path)
    new = posts.where(~F.col("month").isin(sorted(before.done)))
    held = saved(new.groupBy("kind", "post_id", "month").agg(F.max("score").alias("score")), "dump-scores")
    months = [r.month for r in held.select("month").distinct().collect()]
    if not months:
        return
    if before.done and min(months) < max(before.done):
        raise ValueError(f"dumps of {min(months)} came after those of {max(before.done)}")
    key = ["kind", "post_id"]
    stored = read_parts(spark, before, "changes", CHANGES).join(held.select(key).distinct(), key, "left_semi")
    last = stored.groupBy(key).agg(F.max(F.struct("month", "score")).alias("last")).select(*key, "last.*")
    in_order = Window.partitionBy(key).orderBy("month")
    change = F.lag(F.struct("score")).over(in_order)
    changes = held.withColumn("new", F.lit(True)).unionByName(last.withColumn("new", F.lit(False))).withColumn("earlier", change).where(
        F.col("new") & (F.col("earlier").isNull() | ~F.col("earlier.score").eqNullSafe(F.col("score")))
    )
    log_state(spark, path, before, write_parts(changes.select(*key, "month", "score"), path, "changes", "month"), done=months)


def score_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every score a post had, valid from the month ``valid_from`` to the one before ``valid_to``, or until now if that is null."""
    following = F.lead("month").over(Window.partitionBy("kind", "post_id").orderBy("month"))
    return read_parts(spark, current(spark, path), "changes", CHANGES).select(
        "kind", "post_id", F.col("month").alias("valid_from"), following.alias("valid_to"), "score"
    )


def scores_as_of(versions: DataFrame, month: str) -> DataFrame:
    """The score that each post had by the dumps up to ``month`` (``yyyy-MM``)."""
    valid = (F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") > month))
    return versions.where(valid).select("kind", "post_id", "score")


def with_scores_as_of(posts: DataFrame, versions: DataFrame, month: str = "month") -> DataFrame:
    """The posts with ``score`` as known in the month that each row names."""
    known = versions.toDF("_kind", "_id", "_from", "_to", "score")
    valid = (F.col("_from") <= F.col(month)) & (F.col("_to").isNull() | (F.col("_to") > F.col(month)))
    same = (F.col("kind") == F.col("_kind")) & (F.col("post_id") == F.col("_id"))
    return posts.drop("score").join(known, same & valid, "left").drop("_kind", "_id", "_from", "_to")
