"""The streaming reports over one table folder.

Each function streams the folder's comment and submission tables as dump
files (all lines available now), runs the streaming job to completion in a
fresh folder below the session's checkpoint folder, and returns the table
the job keeps.  The same jobs run continuously on a landing folder of dump
files with ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import cohorts
from cohortlens.session import fresh_folder
from cohortlens.sources.dumps import POST_COLUMNS
from cohortlens.sources.store import POST_SCHEMA
from cohortlens.sources.tables import read_table
from cohortlens.streaming import dumps, recent


def table_files(folder: str, name: str) -> str:
    # A one-name glob: file streams need a folder or a pattern, and the
    # table is a single file.
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def folder_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    comments = dumps.dump_stream(spark, table_files(folder, "comments"), read_table(spark, folder, "comments"))
    submissions = dumps.dump_stream(
        spark, table_files(folder, "submissions"), read_table(spark, folder, "submissions")
    )
    return dumps.line_stream(comments, submissions)


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_ingest_dumps(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-ingest")
    lines = folder_line_stream(spark, folder)
    _run(dumps.start_ingest(lines, f"{root}/posts", f"{root}/quarantine", f"{root}/checkpoints"))
    return spark.read.schema(POST_SCHEMA).parquet(f"{root}/posts").select(*POST_COLUMNS)


def stream_posts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-hours")
    roster = cohorts.clean_roster(read_table(spark, folder, "roster"))
    lines = folder_line_stream(spark, folder)
    _run([dumps.start_posts_by_hour(lines, roster, f"{root}/result", f"{root}/checkpoint")])
    return dumps.hourly_posts(spark, f"{root}/result")


def stream_lexicon_rate_by_community(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-rates")
    lexicon = read_table(spark, folder, "lexicon")
    lines = folder_line_stream(spark, folder)
    _run([dumps.start_lexicon_rate(lines, lexicon, f"{root}/result", f"{root}/checkpoint")])
    return dumps.lexicon_rates(spark, f"{root}/result")


def stream_recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-recent")
    roster = cohorts.clean_roster(read_table(spark, folder, "roster"))
    _run([recent.start_recent_activity(folder_line_stream(spark, folder), roster, f"{root}/result", f"{root}/checkpoint")])
    return recent.recent_activity(spark, f"{root}/result")
