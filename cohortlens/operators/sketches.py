"""Approximate reports with bounded memory per group.

* ``approx_distinct`` - HyperLogLog sketches (Apache DataSketches, bundled
  with Spark).  Sketches merge across partitions, start as exact coupon
  lists for small groups, and cap at 2^lg_k registers for large ones.
* ``approx_quantiles`` - Spark's ``percentile_approx`` (a mergeable
  quantile summary); the result is always a sample value.
* ``heavy_hitters`` - Spark's ``approx_top_k`` (a frequent-items sketch per
  task and group): only the sketches are shuffled, whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_CAPACITY = 50_000


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, out: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct ``value`` per group, as a double."""
    # The sketch ignores empty strings, so every value gets a character before it.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col(value)), lg_k)
    return df.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, qs: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per group and q with an approximate q-quantile ``value``."""
    arr = F.percentile_approx(F.col(value), list(qs), accuracy)
    per_group = df.groupBy(*by).agg(arr.alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return per_group.select(*by, F.inline(pairs))


def heavy_hitters(
    df: DataFrame, by: Sequence[str], item: str, capacity: int = HEAVY_HITTER_CAPACITY
) -> DataFrame:
    """Estimated counts ``n`` of the frequent ``item`` values per group."""
    top = F.expr(f"approx_top_k({item}, {capacity}, {capacity})")
    return (
        df.groupBy(*by).agg(top.alias("_top")).select(*by, F.inline("_top"))
        .select(*by, F.col("item").alias(item), F.col("count").alias("n"))
    )
