"""Plain-text readers and writers of the study's file formats.

* metric files: headerless, tab-separated key column(s) and a value, no
  quoting (``read_metrics_tsv`` / ``write_tsv``)
* word lists: one entry per line (``read_word_list`` / ``write_lines``)
* the curated vocabulary: ``;``-separated with a header
  (``read_vocabulary_csv``)

Writers split output into one folder per value of ``partition_by`` (for
example one metric file per kind and cohort) and replace earlier output.  Sorted lists are written from a range-partitioned
sort, so reading the part files in name order gives the sorted list without
funnelling it through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.dumps import DUMP_PREFIX, KINDS


def read_metrics_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless TSV with quoting off, e.g. ``schema="key string, n bigint"``."""
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").csv(path)


def read_vocabulary_csv(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("sep", ";").option("header", True).option("escape", "\"").csv(path)
    return df.select("vocabulary", "variant_of")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """One UTF-8 entry per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _tsv_line(columns: Sequence[str]) -> F.Column:
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws("\t", *cells).alias("value")


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    replace: bool = True,
) -> None:
    """Write ``columns`` as headerless tab-separated lines, replacing all earlier output.

    With ``replace=False`` a folder that exists stops the job before anything is written."""
    out = df.select(*partition_by, *order_by, _tsv_line(columns))
    if order_by:
        out = out.orderBy(*order_by)
    out = out.select(*partition_by, "value")
    writer = out.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.text(path)


def write_lines(df: DataFrame, column: str, path: str, order_by: Sequence[str] = ()) -> None:
    """One entry per line, in ``order_by`` order across the part files."""
    write_tsv(df, path, [column], order_by=order_by)


def write_dumps(df: DataFrame, path: str, partition_by: Sequence[str], dumps: DataFrame) -> None:
    """Parquet by dump, replacing what was stored of every dump in ``dumps``.

    ``dumps`` has the columns ``partition_by``.  Dumps without rows in ``df`` get
    an empty part, as Spark leaves partitions alone that receive no rows."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    keys = list(partition_by)
    bare = dumps.select(keys).distinct().join(df.select(keys).distinct(), keys, "left_anti")
    for row in bare.where(" and ".join(f"{k} != ''" for k in keys)).collect():  # one row for each dump
        folder = "/".join(f"{k}={row[k]}" for k in keys)
        df.drop(*keys).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


# Raw dump lines as JSON: every field is read as text and typed afterwards
# (a quoted epoch would silently become NULL under a numeric schema).
JSON_DUMP_SCHEMA = (
    "id: string, comment_id: string, submission_id: string, author: string, subreddit: string, created_utc: string, "
    "score: string, body: string, title: string, selftext: string"
)


def json_dump_lines(
    spark: SparkSession, root: str, months: Sequence[str] | None = None, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Every line of the chosen dumps: ``dump``, ``value`` (the line as it is)
    and ``record``, its fields, or null if it isn't one JSON object.

    The dump name (``RC_yyyy-MM``, ``RS_yyyy-MM``) comes from each file's path;
    files of other dumps aren't opened."""
    names = f"(?:{'|'.join(DUMP_PREFIX[k] for k in kinds)})_(?:{'|'.join(months) if months else '[0-9]{4}-[0-9]{2}'})"
    dump = F.regexp_extract(F.col("_metadata.file_path"), names, 0)
    lines = spark.read.option("recursiveFileLookup", True).text(root).select(dump.alias("dump"), "value")
    # Read as the only element of an array, a line can't hold more after its object.
    objects = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"array<struct<{JSON_DUMP_SCHEMA}>>", {"mode": "PERMISSIVE"})
    whole = F.col("value").rlike(r"(?s)\A\s*\{.*\}\s*\z") & (F.size("objects") == 1)
    return (
        lines.where(F.col("dump") != "")
        .withColumn("objects", objects)
        .select("dump", "value", F.when(whole, F.get("objects", F.lit(0))).alias("record"))
    )


def read_json_dumps(
    spark: SparkSession,
    root: str,
    months: Sequence[str] | None = None,
    kinds: Sequence[str] = KINDS,
    rejects: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Comment and submission lines from a tree of monthly JSON-lines dumps, in
    the shape of the ``comments`` and ``submissions`` tables.

    ``months`` (``yyyy-MM``) and ``kinds`` choose dumps.  Ids are numbers
    (``comment_id``, ``submission_id``) or base-36 text (``id``).  A malformed
    line stops the job that reads it; with ``rejects``, a folder, such lines are
    written there by dump, unchanged, and left out."""
    lines = json_dump_lines(spark, root, months, kinds)
    malformed = F.col("record").isNull()
    if rejects:
        lines.where(malformed).select("dump", "value").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("dump").text(rejects)
        good = ~malformed
    else:
        says = F.concat(F.lit("malformed line in dump "), F.col("dump"), F.lit(": "), F.col("value"))
        good = F.when(malformed, F.raise_error(says)).otherwise(F.lit(True))
    raw = lines.where(good).select("dump", "record.*")
    common = ["dump", "author", "subreddit", "created_utc", F.expr("try_cast(score AS int)").alias("score")]

    def post_id(name: str) -> F.Column:
        return F.coalesce(F.expr(f"try_cast({name} AS bigint)"), F.conv("id", 36, 10).cast("bigint")).alias(name)

    comments = raw.where(F.col("dump").startswith("RC_")).select(post_id("comment_id"), *common, "body")
    submissions = raw.where(F.col("dump").startswith("RS_")).select(post_id("submission_id"), *common, "title", "selftext")
    return comments, submissions
