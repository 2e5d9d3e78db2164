"""Distributions and two-sample tests over per-author or per-community values.

The samples here (per-author rates, posts per author, ...) can hold tens of
millions of values in one group, and one value (a rate of 0, one post) can
hold a third of them.  None of the operators sorts a whole group in one
task:

* ``cumulative_sums`` works on one row per *distinct* value (ties are
  already summed by a map-side combined aggregation).  Each group's distinct
  values are cut into ``buckets`` ranges at approximate quantiles; a running
  sum runs inside each (group, range) window, and the totals of the earlier
  ranges (a table of groups x buckets rows) are added back.
* ``ecdf`` expands each distinct value into its tied rows in fixed-size
  chunks that are spread over tasks before the rows are generated.
* KS statistics, exact medians and histograms are aggregates over these
  distinct-value rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
ECDF_CHUNK_ROWS = 100_000


def cumulative_sums(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weights: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``cum_<w>``: the sum of ``w`` over rows of the group with a value
    less than or equal to this row's ``value``.

    ``df`` must hold one row per (``by``, ``value``).
    """
    by = list(by)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*by).agg(
        F.percentile_approx(value, fractions, 10000).alias("_bounds")
    )
    # One row per group: the groups are few (kinds x cohorts).
    keyed = df.join(F.broadcast(bounds), on=by, how="inner") if by else df.crossJoin(
        F.broadcast(bounds)
    )
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))
    keyed = keyed.withColumn("_bucket", bucket).drop("_bounds")

    per_bucket = keyed.groupBy(*by, "_bucket").agg(*[F.sum(w).alias(f"_b_{w}") for w in weights])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *by,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{w}").over(before), F.lit(0)).alias(f"_o_{w}") for w in weights],
    )
    running = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed.select(
        "*", *[F.sum(w).over(running).alias(f"_l_{w}") for w in weights]
    )
    # groups x buckets rows, bounded by the bucket count.
    out = local.join(F.broadcast(offsets), on=[*by, "_bucket"], how="inner")
    for w in weights:
        out = out.withColumn(f"cum_{w}", F.col(f"_l_{w}") + F.col(f"_o_{w}"))
    return out.drop("_bucket", *[f"_l_{w}" for w in weights], *[f"_o_{w}" for w in weights])


def value_counts(sample: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One row per (group, value) with ``c`` = number of tied rows."""
    return sample.groupBy(*by, value).agg(F.count(F.lit(1)).alias("c"))


def ranked_values(sample: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per distinct value: ``c`` ties, ``below`` rows smaller, group size ``n``."""
    by = list(by)
    vc = value_counts(sample, by, value)
    cum = cumulative_sums(vc, by, value, ["c"])
    sizes = vc.groupBy(*by).agg(F.sum("c").alias("n"))
    out = cum.join(F.broadcast(sizes), on=by, how="inner") if by else cum.crossJoin(sizes)
    return out.withColumn("below", F.col("cum_c") - F.col("c")).drop("cum_c")


def ecdf(sample: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Sorted sample with heights ``i / (n - 1)`` (0-based i); NULL when n = 1.

    Tied values get consecutive heights.  Large ties are generated in chunks
    of ``ECDF_CHUNK_ROWS`` rows that are redistributed before expansion.
    """
    by = list(by)
    ranked = ranked_values(sample, by, value)
    chunk = F.lit(ECDF_CHUNK_ROWS)
    n_chunks = F.floor((F.col("c") - 1) / chunk).cast("int")
    chunks = ranked.select(
        *by, value, "c", "below", "n", F.explode(F.sequence(F.lit(0), n_chunks)).alias("_k")
    )
    heavy = chunks.repartition(int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    start = F.col("_k") * chunk
    length = F.least(chunk, F.col("c") - start)
    rows = heavy.select(
        *by,
        value,
        "below",
        "n",
        F.explode(F.sequence(start, start + length - 1)).alias("_i"),
    )
    height = F.when(F.col("n") > 1, (F.col("below") + F.col("_i")) / (F.col("n") - 1))
    return rows.select(*by, value, height.cast("double").alias("cdf"))


def exact_median(sample: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two."""
    by = list(by)
    ranked = ranked_values(sample, by, value)
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.ceil((F.col("n") - 1) / 2)
    last = F.col("below") + F.col("c") - 1

    def covers(pos: Column) -> Column:
        return ((pos >= F.col("below")) & (pos <= last)).cast("int")

    weight = covers(lo) + covers(hi)
    return (
        ranked.where(weight > 0)
        .groupBy(*by)
        .agg((F.sum(F.col(value).cast("double") * weight) / 2).alias("median"))
    )


def ks_p_value(n1: Column, n2: Column, d: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided KS p-value (Stephens' small-sample correction)."""
    m = n1.cast("double") * n2.cast("double") / (n1 + n2).cast("double")
    lam = (F.sqrt(m) + F.lit(0.12) + F.lit(0.11) / F.sqrt(m)) * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def ks_two_sample(
    sample: DataFrame, by: Sequence[str], value: str, side: str, first: str, second: str
) -> DataFrame:
    """Two-sample two-sided KS test per group between the rows whose ``side``
    is ``first`` (size ``n1``) and ``second`` (``n2``): ``d`` and ``p``.

    Groups lacking either sample have no row.
    """
    by = list(by)
    tagged = sample.where(F.col(side).isin(first, second)).select(
        *by,
        value,
        (F.col(side) == first).cast("long").alias("_one"),
        (F.col(side) == second).cast("long").alias("_two"),
    )
    pooled = tagged.groupBy(*by, value).agg(F.sum("_one").alias("c1"), F.sum("_two").alias("c2"))
    cum = cumulative_sums(pooled, by, value, ["c1", "c2"])
    sizes = pooled.groupBy(*by).agg(F.sum("c1").alias("n1"), F.sum("c2").alias("n2"))
    sizes = sizes.where((F.col("n1") > 0) & (F.col("n2") > 0))
    joined = cum.join(F.broadcast(sizes), on=by, how="inner") if by else cum.crossJoin(sizes)
    gap = F.abs(F.col("cum_c1") / F.col("n1") - F.col("cum_c2") / F.col("n2"))
    stat = joined.groupBy(*by, "n1", "n2").agg(F.max(gap).alias("d"))
    return stat.select(
        *by,
        F.col("n1").cast("bigint").alias("n1"),
        F.col("n2").cast("bigint").alias("n2"),
        "d",
        ks_p_value(F.col("n1"), F.col("n2"), F.col("d")).alias("p"),
    )


def log_edges(lo: float, hi: float, bins: int) -> list[float]:
    """``bins + 1`` edges evenly spaced in log10 from ``lo`` to ``hi``."""
    a, b = math.log10(lo), math.log10(hi)
    step = (b - a) / bins
    edges = [10.0 ** (i * step + a) for i in range(bins)]
    return edges + [float(hi)]


def log_histogram(
    sample: DataFrame, by: Sequence[str], value: str, lo: float, hi: float, bins: int = 49
) -> DataFrame:
    """Counts in ``bins`` log-spaced bins; every bin of every group is a row.

    Bin b holds ``lower <= v < upper``; the last bin also holds ``v = hi``.
    Values that are not positive or lie outside [lo, hi] are dropped.
    """
    by = list(by)
    edges = log_edges(lo, hi, bins)
    edge_array = F.array(*[F.lit(e) for e in edges])
    v = F.col(value).cast("double")
    inside = sample.where((v > 0) & (v >= lo) & (v <= hi))
    bin_no = F.least(F.lit(bins), F.size(F.filter(edge_array, lambda e: e <= v)))
    counts = inside.groupBy(*by, bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = sample.sparkSession
    bin_rows = spark.createDataFrame(
        [(i, edges[i - 1], edges[i]) for i in range(1, bins + 1)],
        "bin int, lower double, upper double",
    )
    groups = sample.select(*by).distinct() if by else None
    grid = groups.crossJoin(F.broadcast(bin_rows)) if by else bin_rows
    out = grid.join(counts, on=[*by, "bin"], how="left")
    return out.select(
        *by, "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def chi_square_quantile(prob: float, dof: Column) -> Column:
    """The value that a chi-square variable with ``dof`` degrees of freedom stays below with probability ``prob``.

    Found by halving an interval: the upper end is Laurent and Massart's bound on the tail."""
    x = -math.log(1 - prob)
    k = dof.cast("double")

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        below = F.lit(1.0) - upper_tail(k, middle) < prob
        return F.struct(
            F.when(below, middle).otherwise(ends["low"]).alias("low"), F.when(below, ends["high"]).otherwise(middle).alias("high")
        )

    start = F.struct(F.lit(0.0).alias("low"), (k + 2 * F.sqrt(k * x) + 2 * x).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, halve, lambda ends: (ends["low"] + ends["high"]) / 2)


def upper_tail(dof: Column, statistic: Column) -> Column:
    """Probability that a chi-square variable exceeds ``statistic``, by the mathematics library that ships with Spark."""
    gamma = F.lit("org.apache.commons.math3.special.Gamma")
    return F.reflect(gamma, F.lit("regularizedGammaQ"), dof.cast("double") / 2, statistic / 2).cast("double")


def chi_square(observed: DataFrame, by: Sequence[str], row: str, col: str, prob: float = 0.95) -> DataFrame:
    """Chi-square test of independence for each contingency table, of any size.

    ``observed`` has one row per table (``by``) and cell (``row``, ``col``,
    ``observed``), empty cells included.  Each cell comes back with its expected
    count and the test of its table.  With one degree of freedom (2 x 2) Yates'
    continuity correction applies.  If an expected count is 0 there is no test: all its
    columns are null.  A table with one row or column has 0 degrees of freedom and
    nothing else.  Margins are joined, so a table's cells are never gathered in one place."""
    by = list(by)

    def total(keys: Sequence[str], name: str) -> DataFrame:
        return observed.groupBy(*by, *keys).agg(F.sum("observed").cast("double").alias(name))

    def joined(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        return left.join(right, [*by, *keys]) if [*by, *keys] else left.crossJoin(right)  # one row

    cells = joined(joined(joined(observed, total([row], "_r"), [row]), total([col], "_c"), [col]), total([], "_all"), [])
    expected = F.coalesce(F.try_divide(F.col("_r") * F.col("_c"), F.col("_all")), F.lit(0.0))
    cells = cells.select(*by, row, col, F.col("observed").cast("bigint").alias("observed"), expected.alias("expected"))

    off = F.abs(F.col("observed") - F.col("expected"))
    square = lambda x: F.try_divide(x * x, F.col("expected"))
    tables = cells.groupBy(*by).agg(
        ((F.count_distinct(row) - 1) * (F.count_distinct(col) - 1)).cast("int").alias("dof"),
        F.min("expected").alias("least"),
        F.sum(square(off)).alias("plain"),
        F.sum(square(F.greatest(off - 0.5, F.lit(0.0)))).alias("corrected"),
    )
    valid = F.col("least") > 0
    tested = tables.select(
        *by, F.when(valid, F.col("dof")).alias("dof"),
        F.when(valid & (F.col("dof") > 0), F.when(F.col("dof") == 1, F.col("corrected")).otherwise(F.col("plain"))).alias("statistic"),
    )
    known = F.col("statistic").isNotNull()
    tested = tested.select(
        *by, "statistic", "dof",
        F.when(known, upper_tail(F.col("dof"), F.col("statistic"))).alias("p_value"),
        F.when(known, chi_square_quantile(prob, F.col("dof"))).alias("critical"),
    ).withColumn("reject", F.col("statistic") >= F.col("critical"))
    return joined(cells, tested, [])
