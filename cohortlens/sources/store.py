"""The merged posts table: one row per (kind, post_id), latest dump wins.

Posts lie in Parquet parts by ``kind`` and ``month`` (the dump month of the
winning line).  A part is never changed: each merge writes new versions of the
parts it touches, then appends one row to the log, which lists the live version
of every part with its range of post ids and the dump months merged so far.  That row is a single file, so
readers see the table before the merge or after it and nothing between.  A run
that stops leaves the last logged state; the next one goes on with the first
month not yet merged.  Earlier versions stay on disk for readers that hold them.

Merging a set of accepted lines:

1. Disputed keys: (kind, post_id) with several lines, be they new or stored.
   Only key columns are read for this, and of the stored parts only those whose range
   of post ids holds a new line's.  Ids rise over time, so most parts aren't opened.
2. Touched parts: those of the new lines' months, and those that hold a disputed key.
3. The touched parts are written anew.  Rows whose key isn't disputed go straight from
   the old files to the new ones; of all others the line of the latest dump month stays,
   by a ``max`` over a struct led by the month.  All other parts stay as they are.

Merging a dump twice, or several dumps in one step, gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from cohortlens.session import saved
from cohortlens.sources.dumps import POST_COLUMNS

KEY = ["kind", "post_id"]
PARTITIONS = ["kind", "month"]
LOG_SCHEMA = "step int, merged array<string>, live array<struct<kind string, month string, version string, low bigint, high bigint>>"

POST_SCHEMA = StructType([
    StructField("post_id", LongType()),
    StructField("author", StringType()),
    StructField("community", StringType()),
    StructField("created_utc", LongType()),
    StructField("created_at", TimestampType()),
    StructField("score", IntegerType()),
    StructField("body", StringType()),
    StructField("title", StringType()),
    StructField("selftext", StringType()),
    StructField("kind", StringType()),
    StructField("month", StringType()),
])

_VALUES = [c for c in POST_COLUMNS if c not in KEY]


def latest_per_key(posts: DataFrame) -> DataFrame:
    """One row per (kind, post_id): a line of its latest dump month."""
    best = F.max(F.struct(*[F.col(c) for c in _VALUES])).alias("_best")
    return posts.groupBy(*KEY).agg(best).select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in _VALUES])


def _disputed_keys(keys: DataFrame) -> DataFrame:
    """The keys that several lines have, with the ``months`` of these."""
    months = F.collect_set("month").alias("months")
    return keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines"), months).where("lines > 1").select(*KEY, "months")


def _one_per_key(rows: DataFrame, disputed: DataFrame) -> DataFrame:
    """``latest_per_key`` of the rows, which shuffles only those with a disputed key."""
    keys = disputed.select(F.col("kind").alias("_kind"), F.col("post_id").alias("_post"))
    same = F.col("kind").eqNullSafe(F.col("_kind")) & F.col("post_id").eqNullSafe(F.col("_post"))
    settled = rows.join(keys, same, "left_anti").select(*POST_COLUMNS)
    return settled.unionByName(latest_per_key(rows.join(keys, same, "left_semi")).select(*POST_COLUMNS))


def _state(spark: SparkSession, path: str) -> Row:
    """The last row of the log."""
    try:
        last = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log").orderBy(F.desc("step")).first()
    except AnalysisException:
        last = None
    return last or Row(step=0, merged=[], live=[])


def _log(spark: SparkSession, path: str, step: int, merged: Sequence[str], live: Sequence[tuple]) -> None:
    row = spark.createDataFrame([(step, list(merged), list(live))], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{path}/log")


def _read_parts(spark: SparkSession, path: str, parts: Iterable[Row]) -> DataFrame:
    folders = [f"{path}/posts/version={p.version}/kind={p.kind}/month={p.month}" for p in parts]
    if not folders:
        return spark.createDataFrame([], POST_SCHEMA).select(*POST_COLUMNS)
    reader = spark.read.schema(POST_SCHEMA).option("basePath", f"{path}/posts")
    return reader.parquet(*folders).select(*POST_COLUMNS)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The merged posts: a plain scan of the live parts."""
    return _read_parts(spark, path, _state(spark, path).live)


def merged_months(spark: SparkSession, path: str) -> set[str]:
    return set(_state(spark, path).merged)


def _parts_in_reach(spark: SparkSession, live: Sequence[Row], posts: DataFrame) -> list[Row]:
    """The live parts whose range of post ids holds the id of one of the posts, or isn't known."""
    ranges = spark.createDataFrame([(i, p.kind, p.low, p.high) for i, p in enumerate(live)], "part int, kind string, low long, high long")
    within = F.col("low").isNull() | F.col("post_id").between(F.col("low"), F.col("high"))
    found = posts.select(*KEY).join(F.broadcast(ranges), "kind").where(within)  # kinds x dump months
    return [live[r.part] for r in found.select("part").distinct().collect()]


def merge_into(spark: SparkSession, path: str, accepted: DataFrame, months: Sequence[str] = ()) -> None:
    """Upsert accepted posts (``POST_COLUMNS``) into the table at ``path``.

    ``months`` are the dump months that count as merged afterwards."""
    state = _state(spark, path)
    accepted = accepted.select(*POST_COLUMNS)
    keys = accepted.select(*KEY, "month")
    if state.live:
        near = _read_parts(spark, path, _parts_in_reach(spark, state.live, accepted))
        keys = keys.unionByName(near.select(*KEY, "month"))
    disputed = saved(_disputed_keys(keys), "disputed-keys")
    parts = disputed.select("kind", F.explode("months").alias("month")).unionByName(accepted.select(*PARTITIONS))
    touched = {(p.kind, p.month) for p in parts.distinct().collect()}  # kinds x dump months
    old = [p for p in state.live if (p.kind, p.month) in touched]
    rows = _read_parts(spark, path, old).unionByName(accepted) if old else accepted
    out = _one_per_key(rows, disputed)
    version = f"v{uuid.uuid4().hex[:12]}"
    written = f"{path}/posts/version={version}"
    # Rows stay in the tasks that read them; a repartition by part would send a whole dump month to one task.
    out.select(*POST_SCHEMA.names).write.partitionBy(*PARTITIONS).parquet(written)
    ids = F.min("post_id").alias("low"), F.max("post_id").alias("high")
    new = spark.read.schema(POST_SCHEMA).parquet(written).groupBy(*PARTITIONS).agg(*ids).collect()
    live = [tuple(p) for p in state.live if p not in old] + [(p.kind, p.month, version, p.low, p.high) for p in new]
    _log(spark, path, state.step + 1, sorted({*state.merged, *months}), live)


def merge_dumps(spark: SparkSession, path: str, accepted: DataFrame) -> list[str]:
    """Merge the accepted lines dump month by dump month, oldest first,
    skipping months already merged; returns the months merged now.

    Give posts that lie in parts by ``month``, so that each step reads its own."""
    done = merged_months(spark, path)
    months = sorted(r.month for r in accepted.select("month").distinct().collect())
    new = [m for m in months if m not in done]
    for month in new:
        merge_into(spark, path, accepted.where(F.col("month") == month), [month])
    return new
