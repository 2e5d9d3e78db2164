"""Groups of linked rows: connected components, and comparisons inside large groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import saved

#: Rows of a group that are compared with each other, or with another such block, in one task.
BLOCK = 1024


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to directly or through others.

    ``links`` has two columns of type long.  Each round every node looks for the
    smallest node within two links; then these stand for all nodes that found
    them, and links within one of them fall away.  Chains shrink by half or more
    each round, and stars at once.  Each table is written before it is joined,
    so that Spark can split the keys with very many links."""
    a, b = links.columns
    links = saved(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "near-roots")
        far = saved(
            both.join(near.withColumnRenamed("a", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("least").alias("root")),
            "far-roots",
        )
        step = far.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = far if roots is None else saved(
            roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots"
        )
        links = saved(
            links.join(far.toDF("a", "ra"), "a").join(far.toDF("b", "rb"), "b")
            .where("ra != rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(),
            "links",
        )
    return links.toDF("node", "root") if roots is None else roots


def local_roots(pairs: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest member of each member's group, for links that one task holds."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for x, y in pairs:
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in list(parent)}


def compare_in_groups(
    rows: DataFrame, group: str, key: str, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Compare every two rows of each group, whatever its size.

    Large groups are dealt into blocks by a hash of ``key``; each pair of blocks
    is one task.  ``compare`` gets two blocks, or one block twice."""
    sizes = saved(rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks")), "group-blocks")
    block = F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("_blocks") - 1)
    dealt = (
        rows.join(sizes, group)
        .withColumn("_own", block)
        .withColumn("_other", F.explode(others))
        .withColumn("_low", F.least("_own", "_other"))
        .withColumn("_high", F.greatest("_own", "_other"))
    )

    def pair(part: pd.DataFrame) -> pd.DataFrame:
        own = part["_own"].to_numpy()
        low, high = part["_low"].iloc[0], part["_high"].iloc[0]
        return compare(part[own == low], part[own == high])

    return dealt.drop("_blocks", "_other").groupBy(group, "_low", "_high").applyInPandas(pair, schema)


def stacked(values: pd.Series, kind: str) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)
