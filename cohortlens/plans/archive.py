"""The monthly cohort comparison, straight from an archive of JSON-lines dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohorts, lexicon
from cohortlens.operators.cohorts import BASELINE, FLAGGED
from cohortlens.session import saved
from cohortlens.sources.dumps import COMMENT, DUMP_PREFIX, KINDS, SUBMISSION, dump_lines, dump_month
from cohortlens.sources.tables import archive_tables


def archive_study(
    spark: SparkSession,
    archive: str,
    lists_folder: str,
    rejects: str,
    kinds: Sequence[str] = KINDS,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Lines, posts and lexicon rates of both cohorts per kind and dump month.

    Malformed lines are written to ``rejects`` and only counted.  Well-formed
    ones are written as columns once, so no later step parses JSON again."""
    tables = archive_tables(spark, archive, lists_folder, kinds, months, rejects)
    posts = saved(dump_lines(tables.comments, tables.submissions), "archive-posts")
    lines = cohorts.label_cohort(posts, cohorts.clean_roster(tables.roster))
    key = ["kind", "month"]
    kind = F.when(F.col("dump").startswith(DUMP_PREFIX[COMMENT]), COMMENT).otherwise(SUBMISSION)
    malformed = (
        spark.read.schema("value string, dump string").text(rejects)
        .groupBy(kind.alias("kind"), dump_month(F.col("dump")).alias("month")).agg(F.count("*").alias("malformed"))
    )
    counts = lines.groupBy(*key).agg(
        F.count_if(F.col("cohort") == FLAGGED).alias("flagged_posts"), F.count_if(F.col("cohort") == BASELINE).alias("baseline_posts")
    )
    rates = lexicon.lexicon_rate(lines, tables.lexicon, *key, "cohort").groupBy(*key).agg(*[
        F.max(F.when(F.col("cohort") == c, F.col("rate"))).alias(f"{c}_rate") for c in (FLAGGED, BASELINE)
    ])
    numbers = ["malformed", "flagged_posts", "baseline_posts"]
    return counts.join(malformed, key, "full").join(rates, key, "left").fillna(0, numbers).select(
        *key, (F.col("malformed") + F.col("flagged_posts") + F.col("baseline_posts")).alias("lines"), *numbers,
        "flagged_rate", "baseline_rate",
    )
