"""Uniform shuffle of a table into shards of exact size.

Rows lie in blocks by a hash of their key.  How many rows go from each block to
each place in the shards is drawn first, from the law that a uniform
permutation of all rows would give (hypergeometric draws with fixed row and
column sums).  Then each block orders its rows at random and deals them out by
those counts, the rows are exchanged, and each place orders what it received at
random again.  The result is a uniform permutation cut into shards whose sizes
differ by one row at most, without a global sort.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

SHARDS = 8
#: Blocks that rows come from, and parts of each shard that rows go to.  Both are
#: tasks that can run at once; raise them for more cores or larger tables.
BLOCKS = 256
SHARD_PARTS = 16


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` from ``good + bad`` without replacement, for
    populations of any size: the cumulative probabilities are inverted within
    twelve standard deviations of the mean."""
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * (total - draws) / max(1, total - 1)) + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=float)
    ratio = np.log((good - k) / (k + 1)) + np.log((draws - k) / (bad - draws + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(ratio)])
    share = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(share, rng.random() * share[-1], side="right"))


def communication_matrix(rng: np.random.Generator, blocks: list[int], places: list[int]) -> np.ndarray:
    """Rows from each block to each place; sums over either side are exact."""
    rest = list(places)
    matrix = np.zeros((len(blocks), len(places)), dtype=np.int64)
    for i, rows in enumerate(blocks):
        beyond = sum(rest)
        for j, room in enumerate(rest):
            beyond -= room
            matrix[i, j] = hypergeometric(rng, room, beyond, rows)
            rows -= int(matrix[i, j])
        rest = [room - int(sent) for room, sent in zip(rest, matrix[i], strict=True)]
    return matrix


def near_equal(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffle_into_shards(
    rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, seed: int = 0,
    blocks: int = BLOCKS, shard_parts: int = SHARD_PARTS,
) -> DataFrame:
    """The rows with two more columns: ``shard`` from 0 and ``slot``, the row's
    place in it, gapless from 0.

    Shard sizes differ by one at most.  ``key`` should tell rows apart: with
    repeated or null keys the sizes stay exact, but which of the rows with one
    key comes first is open.  A table without rows gives none.  Columns of the
    input named ``shard`` or ``slot`` are replaced; others stay.  Only the row
    counts of the blocks, ``blocks`` numbers, reach Spark's driver."""
    random = lambda salt: F.xxhash64(F.lit(f"{seed}-{salt}"), F.col(key))
    rows = rows.drop("shard", "slot")
    block = F.pmod(random("block"), F.lit(blocks)).cast("int")
    counts = {r["block"]: r["count"] for r in rows.groupBy(block.alias("block")).count().collect()}

    per_block = [counts.get(i, 0) for i in range(blocks)]
    per_place = [n for size in near_equal(sum(per_block), shards) for n in near_equal(size, shard_parts)]
    matrix = communication_matrix(np.random.default_rng(seed), per_block, per_place)
    starts = [start for own in np.reshape(per_place, (shards, shard_parts)) for start in np.cumsum(own) - own]
    dealt = rows.sparkSession.createDataFrame(
        [(i, np.cumsum(sent).tolist()) for i, sent in enumerate(matrix)], "_block int, _ends array<bigint>"
    )

    in_block = Window.partitionBy("_block").orderBy(random("leave"), key)
    in_place = Window.partitionBy("_place").orderBy(random("arrive"), key)
    return (
        rows.withColumn("_block", block)
        .withColumn("_rank", F.row_number().over(in_block))
        .join(F.broadcast(dealt), "_block")  # one row for each block
        .withColumn("_place", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        .drop("_block", "_rank", "_ends")
        .withColumn("shard", F.floor(F.col("_place") / shard_parts).cast("int"))
        .withColumn(
            "slot", F.get(F.lit([int(s) for s in starts]), F.col("_place")) + F.row_number().over(in_place) - F.lit(1)
        )
        .withColumn("slot", F.col("slot").cast("long"))
        .drop("_place")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
