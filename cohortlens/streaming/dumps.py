"""Dump lines as streams: continuous ingestion and always-current counts.

Sources are Parquet dump files arriving in a landing location (a folder or
a path pattern); each new file is read once.  Every query keeps its progress
in its own checkpoint folder, so a stopped query restarts where it left off
without losing or repeating a line:

* ``start_ingest`` appends accepted lines to a posts table and rejected
  lines to a quarantine table (two file sinks, exactly once).  There is no
  watermark: a late line (older ``created_utc``) is accepted like any other.
* ``start_posts_by_hour`` keeps running counts in the state store (one row of
  state per key) and writes all of them after each micro-batch.
* ``start_lexicon_rate`` counts the tokens of each micro-batch, stems them once
  counted, and adds the result to the stored totals.

Results are written as new versions and then switched to, so that readers see
them before a micro-batch or after it and nothing between.  A batch that comes
again after a failure changes nothing.  Static inputs (roster, lexicon) are small
tables, joined by Spark's own size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators import cohorts, temporal
from cohortlens.operators.lexicon import lexicon_rate, with_rate
from cohortlens.sources.dumps import accepted_posts, dump_lines, rejected_lines
from cohortlens.sources.parts import current, log_state, read_parts, write_parts

OLDEST_FILE = "36500d"
HOURS = "kind string, cohort string, clock_hour int, n long"
TOTALS = "kind string, community string, hits long, tokens long"


def dump_stream(spark: SparkSession, files: str, like: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the rows of Parquet files matching ``files``.

    ``like`` is any DataFrame with the dump's schema (file streams need it
    up front).  Files are read however old they are: copied dumps often keep
    their old times.
    """
    reader = spark.readStream.schema(like.schema).option("maxFileAge", OLDEST_FILE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)


def line_stream(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """The two dump streams as one stream of lines (``dump_lines`` shape)."""
    return dump_lines(comments, submissions)


def _trigger(available_now: bool, every: str | None) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": every or "1 minute"}


def start_ingest(
    lines: DataFrame,
    posts_path: str,
    quarantine_path: str,
    checkpoints: str,
    available_now: bool = True,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append accepted lines to ``posts_path`` (partitioned by kind and dump
    month) and rejected lines to ``quarantine_path``."""
    trigger = _trigger(available_now, every)
    posts = (
        accepted_posts(lines).writeStream.format("parquet")
        .partitionBy("kind", "month")
        .option("path", posts_path)
        .option("checkpointLocation", f"{checkpoints}/posts")
        .trigger(**trigger)
        .start()
    )
    quarantine = (
        rejected_lines(lines).writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoints}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [posts, quarantine]


def start_posts_by_hour(
    lines: DataFrame,
    roster_names: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Posts per kind, cohort and UTC clock hour, kept current."""
    timed = cohorts.label_cohort(accepted_posts(lines), roster_names)
    counts = temporal.posts_by_hour(timed)

    def replace(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        log_state(spark, result_path, current(spark, result_path), write_parts(batch, result_path, "hours", "kind"))

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, every))
        .start()
    )


def hourly_posts(spark: SparkSession, result_path: str) -> DataFrame:
    """What ``start_posts_by_hour`` has counted so far."""
    return read_parts(spark, current(spark, result_path), "hours", HOURS)


def start_lexicon_rate(
    lines: DataFrame,
    lexicon: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Lexicon hits and tokens per kind and community, kept current."""
    keys = ["kind", "community"]

    def add(batch: DataFrame, batch_id: int) -> None:
        """The totals lie in one part, named for the last batch in them."""
        spark = batch.sparkSession
        before = current(spark, result_path)
        if str(batch_id) in before.parts("totals"):
            return
        both = read_parts(spark, before, "totals", TOTALS).unionByName(lexicon_rate(batch, lexicon, *keys).drop("rate"))
        totals = both.groupBy(*keys).agg(F.sum("hits").alias("hits"), F.sum("tokens").alias("tokens"))
        new = write_parts(totals.withColumn("batch", F.lit(str(batch_id))), result_path, "totals", "batch")
        log_state(spark, result_path, before, new, before.live)

    return (
        lines.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, every))
        .start()
    )


def lexicon_rates(spark: SparkSession, result_path: str) -> DataFrame:
    """What ``start_lexicon_rate`` has counted so far, with the rate."""
    return with_rate(read_parts(spark, current(spark, result_path), "totals", TOTALS))
