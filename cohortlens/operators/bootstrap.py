"""Confidence limits of cohort rates that allow for a few accounts writing most of the text."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import BASELINE, FLAGGED
from cohortlens.session import saved

REDRAWS = 4000
#: Authors that one task draws from.
BLOCK = 50_000


def redrawn_sums(authors: DataFrame, redraws: int = REDRAWS, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """``hits`` and ``tokens`` per kind, cohort and ``redraw``, authors being drawn with replacement.

    As many are drawn as the cohort has.  Authors lie in blocks.  How many of a redraw
    fall to each block is a multinomial draw that every task repeats alike from the
    blocks' sizes; each task then draws from its own authors.  So the whole is drawn as
    if from one list, in a single pass.  The same rows give the same sums."""
    group = ["kind", "cohort"]
    blocks = authors.groupBy(*group).agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = saved(
        authors.join(F.broadcast(blocks), group)  # one row for each kind and cohort
        .select(*group, "author", "hits", "tokens", F.pmod(F.xxhash64("author"), "blocks").cast("int").alias("block")), "author-blocks",
    )
    sizes: dict[tuple[str, str], dict[int, int]] = {}
    for row in dealt.groupBy(*group, "block").count().collect():  # one row for each block
        sizes.setdefault((row.kind, row.cohort), {})[row.block] = row["count"]

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        kind, cohort, own = rows["kind"].iloc[0], rows["cohort"].iloc[0], int(rows["block"].iloc[0])
        others = sizes[kind, cohort]
        order = sorted(others)
        share = np.array([others[b] for b in order], float)
        total = int(share.sum())
        name = crc32(f"{kind} {cohort}".encode())
        common, mine = np.random.default_rng([seed, name]), np.random.default_rng([seed, name, own + 1])
        values = rows.sort_values("author")[["hits", "tokens"]].to_numpy()
        sums = np.zeros((redraws, 2), np.int64)
        for i in range(redraws):
            drawn = common.multinomial(total, share / total)[order.index(own)]
            sums[i] = values[mine.integers(len(values), size=drawn)].sum(axis=0)
        return pd.DataFrame({"kind": kind, "cohort": cohort, "redraw": np.arange(redraws), "hits": sums[:, 0], "tokens": sums[:, 1]})

    drawn = dealt.groupBy(*group, "block").applyInPandas(draw, "kind string, cohort string, redraw int, hits long, tokens long")
    return drawn.groupBy(*group, "redraw").agg(F.sum("hits").alias("hits"), F.sum("tokens").alias("tokens"))


def rate_difference(sums: DataFrame, *keys: str) -> DataFrame:
    """Rate of the flagged cohort minus that of the baseline, where both have tokens."""
    def rate(cohort: str) -> F.Column:
        of = lambda c: F.sum(F.when(F.col("cohort") == cohort, F.col(c)))
        return F.try_divide(of("hits"), of("tokens"))

    return sums.groupBy(*keys).agg((rate(FLAGGED) - rate(BASELINE)).alias("difference"))


def rate_difference_interval(authors: DataFrame, redraws: int = REDRAWS, seed: int = 0, level: float = 0.95) -> DataFrame:
    """Difference of the cohorts' lexicon rates per kind, with its limits over redraws of the authors.

    ``authors`` has one row per kind and author with ``cohort``, ``hits`` and ``tokens``.
    Kinds without authors of both cohorts have no row."""
    count = lambda cohort: F.count_if(F.col("cohort") == cohort).alias(f"{cohort}_authors")
    sizes = authors.groupBy("kind").agg(count(FLAGGED), count(BASELINE)).where("flagged_authors > 0 and baseline_authors > 0")
    drawn = rate_difference(redrawn_sums(authors, redraws, seed), "kind", "redraw")
    tail = (1 - level) / 2
    limits = drawn.groupBy("kind").agg(
        F.percentile("difference", F.lit(tail)).alias("lower"), F.percentile("difference", F.lit(1 - tail)).alias("upper")
    )
    return sizes.join(rate_difference(authors, "kind"), "kind").join(limits, "kind").select(
        "kind", "flagged_authors", "baseline_authors", "difference", "lower", "upper"
    )
