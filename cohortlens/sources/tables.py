"""Readers for the study's input tables.

The study reads eight tables, each a Parquet dataset named after the table
inside one folder: the two monthly dump tables (``comments``,
``submissions``) and six small lists (``roster``, ``lexicon``,
``term_variants``, ``topic_members``, ``study_periods``, ``stop_words``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.dumps import DUMP_PREFIX, KINDS
from cohortlens.sources.files import read_json_dumps

TABLE_NAMES = (
    "comments",
    "submissions",
    "roster",
    "lexicon",
    "term_variants",
    "topic_members",
    "study_periods",
    "stop_words",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class StudyTables:
    """Lazy handles on the tables of one study folder.

    Tables in ``given`` stand in for those of the folder."""

    spark: SparkSession
    folder: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.given[name] if name in self.given else read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def study_tables(spark: SparkSession, source: str | StudyTables) -> StudyTables:
    """The tables of a folder; tables given as such are returned unchanged."""
    return source if isinstance(source, StudyTables) else StudyTables(spark, source)


def chosen_dumps(
    spark: SparkSession, source: str | StudyTables, kinds: Sequence[str] = KINDS, months: Sequence[str] | None = None
) -> StudyTables:
    """The same tables with only the posts of some kinds and dump months (``yyyy-MM``)."""
    tables = study_tables(spark, source)

    def part(kind: str) -> DataFrame:
        posts = getattr(tables, f"{kind}s")
        if kind not in kinds:
            return posts.limit(0)
        return posts if months is None else posts.where(F.col("dump").isin([f"{DUMP_PREFIX[kind]}_{m}" for m in months]))

    return replace(tables, given={**tables.given, **{f"{kind}s": part(kind) for kind in KINDS}})


def archive_tables(
    spark: SparkSession,
    archive: str,
    lists_folder: str,
    kinds: Sequence[str] = KINDS,
    months: Sequence[str] | None = None,
    rejects: str | None = None,
) -> StudyTables:
    """Posts from an archive of JSON dumps (see ``read_json_dumps``), lists from a folder of tables."""
    comments, submissions = read_json_dumps(spark, archive, months, kinds, rejects)
    return StudyTables(spark, lists_folder, {"comments": comments, "submissions": submissions})
