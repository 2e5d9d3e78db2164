"""Texts that several accounts posted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import tokens
from cohortlens.operators.cohorts import FLAGGED, label_cohort
from cohortlens.session import saved
from cohortlens.sources.dumps import is_valid_time

LEAST_AUTHORS = 2


def plain_texts(lines: DataFrame, *keep: str) -> DataFrame:
    """The distinct texts of each line as lower-cased tokens with single spaces between (column ``text``)."""
    fields = F.transform(F.array("body", "title", "selftext"), lambda t: F.array_join(tokens(t), " "))
    texts = lines.select(*keep, F.explode_outer(F.array_distinct(F.filter(fields, lambda t: t != ""))).alias("text"))
    return texts.where(F.col("text").isNotNull())


def copied_texts(lines: DataFrame, roster_names: DataFrame, least_authors: int = LEAST_AUTHORS) -> DataFrame:
    """Texts of at least ``least_authors`` accounts: how many posted them, how often, and who was first.

    Texts are told apart by checksum, so lines are counted without moving their text.
    The few that several accounts share are then read again.  ``first_author`` and
    ``first_utc`` come from lines with a valid time, and are null if there are none."""
    raw = F.col("raw_created_utc")
    mark = F.md5("text").alias("mark")
    by_author = (
        plain_texts(lines, "author", "raw_created_utc")
        .groupBy(mark, "author")
        .agg(F.count("*").alias("posts"), F.min(F.when(is_valid_time(raw), raw.cast("bigint"))).alias("utc"))
    )
    first = F.min(F.when(F.col("utc").isNotNull(), F.struct("utc", "author")))
    shared = saved(
        label_cohort(by_author, roster_names).groupBy("mark").agg(
            F.sum("posts").alias("posts"), F.count("*").alias("authors"),
            F.count_if(F.col("cohort") == FLAGGED).alias("flagged_authors"), first.alias("first"),
        ).where(F.col("authors") >= least_authors),
        "shared-texts",
    )
    texts = plain_texts(lines).select(mark, "text").join(shared.select("mark"), "mark", "left_semi").distinct()
    return texts.join(shared, "mark").select(
        "text", F.size(F.split("text", " ")).alias("tokens"), "posts", "authors", "flagged_authors",
        F.col("first.author").alias("first_author"), F.col("first.utc").alias("first_utc"),
    )
