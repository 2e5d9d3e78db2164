"""Top-k per group and shares of a group total.

``top_k`` numbers the rows of each group with ``row_number`` and keeps the
first k; Spark plans this as a per-partition group limit before the shuffle,
so each group sends at most k rows per input partition to its final task.

``share_of_total`` divides a value by its group total.  The totals are a
separate aggregation joined back on the group keys, so a large group is never
buffered whole in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[F.Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; add ``rank`` 1..k."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return (
        df.withColumn(rank, F.row_number().over(w))
        .where(F.col(rank) <= k)
    )


def share_of_total(
    df: DataFrame, value: str, by: Sequence[str], out: str = "pct", scale: float = 100.0
) -> DataFrame:
    """Add ``out = scale * value / sum(value) over the group``."""
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    joined = df.join(totals, on=list(by), how="inner") if by else df.crossJoin(totals)
    share = F.lit(scale) * F.col(value).cast("double") / F.col("_total").cast("double")
    return joined.withColumn(out, share).drop("_total")


def top_per_kind(df: DataFrame, key: str, value: str, k: int, columns: Sequence[str]) -> DataFrame:
    """The ``k`` rows of largest ``value`` per kind, ties by ``key``, ranked."""
    top = top_k(df, ["kind"], [F.col(value).desc(), F.col(key).asc()], k)
    return top.select("kind", F.col("rank").cast("int").alias("rank"), key, *columns)
