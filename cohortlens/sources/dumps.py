"""The monthly dump tables as one table of lines, and strict ingestion.

A *line* is one row of a dump table.  Nothing is deduplicated: a line that
appears twice in a dump counts twice, exactly as the dumps are meant to be
counted.  Comments carry one text field (``body``), submissions two
(``title`` and ``selftext``).

Ingestion accepts a line only when ``created_utc`` is 1 to 12 ASCII digits;
every other line goes to the quarantine with a reason.  Accepted and rejected
lines together are exactly the input lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMENT = "comment"
SUBMISSION = "submission"
KINDS = (COMMENT, SUBMISSION)
DUMP_PREFIX = {COMMENT: "RC", SUBMISSION: "RS"}

VALID_EPOCH_PATTERN = r"\A[0-9]{1,12}\z"

LINE_COLUMNS = [
    "kind", "post_id", "dump", "month", "author", "community",
    "raw_created_utc", "score", "body", "title", "selftext",
]

POST_COLUMNS = [
    "post_id", "kind", "month", "author", "community", "created_utc",
    "created_at", "score", "body", "title", "selftext",
]

QUARANTINE_COLUMNS = ["kind", "post_id", "dump", "raw_created_utc", "reason"]


def dump_month(dump: Column) -> Column:
    """``yyyy-MM`` of a dump name such as ``RC_2016-02``."""
    return F.regexp_extract(dump, r"(\d{4}-\d{2})$", 1)


def _common(df: DataFrame, kind: str, id_col: str) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        F.col(id_col).cast("bigint").alias("post_id"),
        F.col("dump"),
        dump_month(F.col("dump")).alias("month"),
        F.coalesce(F.col("author"), F.lit("")).alias("author"),
        F.coalesce(F.col("subreddit"), F.lit("")).alias("community"),
        F.col("created_utc").cast("string").alias("raw_created_utc"),
        F.col("score").cast("int").alias("score"),
        *_text_columns(df),
    )


def _text_columns(df: DataFrame) -> list[Column]:
    names = set(df.columns)
    return [
        (F.col(c) if c in names else F.lit(None)).cast("string").alias(c)
        for c in ("body", "title", "selftext")
    ]


def dump_lines(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """All lines of both dump tables in one shape (see ``LINE_COLUMNS``).

    ``month`` is the month of the dump that holds the line, ``community`` is
    the subreddit with NULL written as ``''``.  Only column projections and a
    union: the plan stays a narrow, pipelined scan of both tables.
    """
    return _common(comments, COMMENT, "comment_id").unionByName(
        _common(submissions, SUBMISSION, "submission_id")
    )


def is_valid_time(raw: Column) -> Column:
    return F.coalesce(raw.rlike(VALID_EPOCH_PATTERN), F.lit(False))


def accepted_posts(lines: DataFrame) -> DataFrame:
    """Lines with a valid time, typed as posts (see ``POST_COLUMNS``)."""
    epoch = F.col("raw_created_utc").cast("bigint")
    return lines.where(is_valid_time(F.col("raw_created_utc"))).select(
        "post_id", "kind", "month", "author", "community",
        epoch.alias("created_utc"),
        F.timestamp_seconds(epoch).alias("created_at"),
        "score", "body", "title", "selftext",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingestion rejects, with the reason (``QUARANTINE_COLUMNS``)."""
    raw = F.col("raw_created_utc")
    reason = F.when(raw.isNull() | (raw == ""), "missing_time").otherwise("bad_time")
    return lines.where(~is_valid_time(raw)).select(
        "kind", "post_id", "dump", "raw_created_utc", reason.alias("reason")
    )


def text_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per non-NULL text field of each line: ``field``, ``text``.

    Comments give ``body``; submissions give ``title`` and ``selftext``.  The
    columns named in ``keep`` are carried along.
    """
    fields = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(name).alias("text"))
            for name in ("body", "title", "selftext")
        ]
    )
    exploded = lines.select(*keep, F.explode(fields).alias("f"))
    return exploded.where(F.col("f.text").isNotNull()).select(
        *keep, F.col("f.field").alias("field"), F.col("f.text").alias("text")
    )
