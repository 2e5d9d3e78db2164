"""Set comparisons between cohorts and between post kinds.

Each set operation is written as one grouped aggregation with boolean
flags instead of ``intersect``/``subtract`` (which would aggregate both
inputs and then join them): per author, did it comment, did it submit; per
community, did the flagged or the baseline cohort post there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import BASELINE, FLAGGED
from cohortlens.sources.dumps import COMMENT, SUBMISSION

SEGMENTS = ("comment_only", "submission_only", "both")


def author_kinds(cohort_lines: DataFrame) -> DataFrame:
    """Per author: cohort and whether it has comment and submission lines."""
    return cohort_lines.groupBy("cohort", "author").agg(
        F.max(F.col("kind") == COMMENT).alias("comments"),
        F.max(F.col("kind") == SUBMISSION).alias("submits"),
    )


def author_kind_overlap(cohort_lines: DataFrame) -> DataFrame:
    """Authors who only comment, only submit or do both, per cohort."""
    comments, submits = F.col("comments"), F.col("submits")
    sizes = author_kinds(cohort_lines).groupBy("cohort").agg(
        F.count("*").alias("_all"),
        F.count_if(comments & ~submits).alias("comment_only"),
        F.count_if(submits & ~comments).alias("submission_only"),
        F.count_if(comments & submits).alias("both"),
    )
    segments = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("authors")) for s in SEGMENTS])
    return sizes.select("cohort", "_all", F.inline(segments)).select(
        "cohort", "segment", "authors", (F.lit(100.0) * F.col("authors") / F.col("_all")).alias("pct")
    )


def community_cohort_use(cohort_lines: DataFrame) -> DataFrame:
    """Per kind and community: whether each cohort has a line there."""
    return cohort_lines.groupBy("kind", "community").agg(
        F.max(F.col("cohort") == FLAGGED).alias("flagged"),
        F.max(F.col("cohort") == BASELINE).alias("baseline"),
    )


def shared_communities(cohort_lines: DataFrame) -> DataFrame:
    use = community_cohort_use(cohort_lines)
    return use.where(F.col("flagged") & F.col("baseline")).select("kind", "community")


def flagged_only_communities(cohort_lines: DataFrame) -> DataFrame:
    use = community_cohort_use(cohort_lines)
    return use.where(F.col("flagged") & ~F.col("baseline")).select("kind", "community")
