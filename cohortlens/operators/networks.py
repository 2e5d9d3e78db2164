"""Groups of accounts that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import saved


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the first name of its group, for both columns of ``links``.

    Large stars and small stars in turn (Kiveris and others): every node links its later
    neighbours to the first name it knows, then its earlier ones.  Chains shrink by
    about half each time, until each node has one link, to a name that has none.  Every
    table is written before it is joined, so that Spark can split nodes with very many
    links."""
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node != other").distinct()
    while True:
        pairs = saved(pairs, "account-links")  # node lies behind other
        roots = pairs.select(F.col("other").alias("node")).distinct()
        twice = pairs.groupBy("node").count().where("count > 1").select("node")
        if twice.unionByName(pairs.select("node").join(roots, "node", "left_semi")).isEmpty():
            return pairs.toDF("node", "root").unionByName(roots.select("node", F.col("node").alias("root")))
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = saved(_least_neighbour(both).select("node", F.least("node", "least").alias("least")), "first-neighbours")
        large = saved(
            both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct(),
            "large-stars",
        )
        least = saved(_least_neighbour(large), "first-neighbours")
        small = large.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        pairs = small.unionByName(least.toDF("node", "other")).distinct()
