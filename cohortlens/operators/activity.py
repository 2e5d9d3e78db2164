"""Counts and score sums per author, community, cohort and month.

All operators take the *lines* table of ``sources.dumps.dump_lines`` (with a
``cohort`` column where a cohort is needed) and are single grouped
aggregations: Spark aggregates partially on the map side, so a heavy key such
as the ``[deleted]`` placeholder or a very large community reaches the
shuffle as one partial row per input partition, never as all of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.dumps import COMMENT, SUBMISSION


def _score_sum() -> F.Column:
    # Sum of the non-NULL scores in 64 bits; 0 when every score is NULL.
    return F.coalesce(F.sum(F.col("score").cast("bigint")), F.lit(0)).cast("bigint")


def score_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Signed score sum per key (``keys`` + ``score``)."""
    return lines.groupBy(*keys).agg(_score_sum().alias("score"))


def combined_author_score(lines: DataFrame) -> DataFrame:
    """Comment score, submission score and their sum per author.

    One aggregation keyed by author with conditional sums: the same result as
    joining the two per-kind score tables, without a second shuffle.
    """
    def part(kind: str) -> F.Column:
        value = F.when(F.col("kind") == kind, F.col("score").cast("bigint"))
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return (
        lines.groupBy("author")
        .agg(part(COMMENT).alias("comment_score"), part(SUBMISSION).alias("submission_score"))
        .withColumn("score", F.col("comment_score") + F.col("submission_score"))
    )


def count_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Number of lines per key (``keys`` + ``n``), repeated lines counted again."""
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def cohort_totals(posts_by_author: DataFrame) -> DataFrame:
    """Distinct authors and lines per kind and cohort, from ``posts_by_author``."""
    return posts_by_author.groupBy("kind", "cohort").agg(
        F.count(F.lit(1)).alias("authors"), F.sum("n").cast("bigint").alias("posts")
    )


def active_authors(lines: DataFrame) -> DataFrame:
    """Distinct authors of the given lines."""
    return lines.select("author").distinct()


def rank_by_score(scores: DataFrame) -> DataFrame:
    """Number rows from 1 by score descending, ties by author.

    Meant for a set bounded by the roster (active flagged accounts), so one
    ordered window over all of it is small.
    """
    w = Window.orderBy(F.col("score").desc(), F.col("author").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("bigint"))
