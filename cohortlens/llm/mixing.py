"""Mixing sources to target weights by balanced sampling.

Each source gets a target in words.  A source's documents are all taken with
the same rate, its target over its size: the whole part of the rate as full
copies, the fraction by a draw.  The draws use the cube method: three undecided
documents at a time have their fractions moved so that the expected number of
documents and of words stay as they are, until one of the three is decided.
Blocks of documents do so side by side and leave two undecided each; these are
balanced again for each source, and the last two are rounded to whichever
choice comes nearest to the target.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.session import saved
from cohortlens.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix over words of all sources, and how often a document may occur.
MIX_SIZE = 1.5
MOST_COPIES = 2
#: Parts of a source that are balanced side by side.
BLOCKS = 64
#: A word ends at a space or an ASCII control character that counts as white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source.

    Sources share the mix by weight; none gets more than ``MOST_COPIES`` times
    its size, and what it can't use is shared among the rest.  So every source
    below its limit gets one common amount for each unit of weight."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_reach", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.get(F.lit(list(WEIGHTS)), (F.row_number().over(ordered) - 1) % len(WEIGHTS)))
        .withColumn("_limit", MOST_COPIES * F.col("source_size").cast("double"))
        .withColumn("_reach", F.col("_limit") / F.col("_weight"))
        .withColumn("_mix", MIX_SIZE * F.sum("source_size").over(everything))
        # What a unit of weight gets if just the sources before this one are at their limit.
        .withColumn(
            "_each",
            (F.col("_mix") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))),
        )
        .withColumn("_each", F.min(F.when(F.col("_reach") >= F.col("_each"), F.struct("_reach", "_each"))).over(everything)["_each"])
        .select("source", "source_size", F.least("_limit", F.col("_each") * F.col("_weight")).alias("target"))
    )


def move(units: list[list], rng: random.Random) -> None:
    """Move the fractions of three units, or two of equal size, until one is 0 or 1.

    A unit is [key, size, fraction].  The sum of the fractions and the sum of
    fraction times size don't change; each fraction keeps its expected value."""
    (a, b, c) = (u[1] for u in (*units, units[-1])[:3])
    way = (c - b, a - c, b - a) if len(units) == 3 and not a == b == c else (1, -1, 0)
    steps = []
    for sign in (1, -1):
        room = [((1 - u[2]) if w * sign > 0 else u[2]) / abs(w) for u, w in zip(units, way, strict=False) if w]
        steps.append(min(room))
    sign, step = (1, steps[0]) if rng.random() * (steps[0] + steps[1]) < steps[1] else (-1, steps[1])
    for u, w in zip(units, way, strict=False):
        u[2] += sign * step * w
        if w and min(u[2], 1 - u[2]) < 1e-9:
            u[2] = float(round(u[2]))


def land(units: list[list], missing: float) -> None:
    """Round the last fractions so that the words taken come nearest to ``missing``."""
    choices = itertools.product((0.0, 1.0), repeat=len(units))
    best = min(choices, key=lambda take: abs(missing - sum(t * u[1] for t, u in zip(take, units, strict=True))))
    for u, taken in zip(units, best, strict=True):
        u[2] = taken


def balance(rows: Iterator[tuple], final: bool) -> Iterator[tuple]:
    """Decide the units of one group in one pass, three in hand at any time.

    ``rows``: (key, size, fraction), the key being the group and the unit's own
    key.  Gives (unit's key, fraction) with 0 or 1, but for the last two of a
    group if this pass isn't ``final``."""
    for group, own in itertools.groupby(rows, key=lambda r: r[0]):
        rng, held = random.Random(repr(group)), []
        for _, key, size, fraction in own:
            held.append([key, size, fraction])
            while len(held) == 3 and all(0 < u[2] < 1 for u in held):
                move(held, rng)
            yield from ((u[0], u[2]) for u in held if not 0 < u[2] < 1)
            held = [u for u in held if 0 < u[2] < 1]
        if final:
            land(held, sum(u[1] * u[2] for u in held))
        yield from ((u[0], u[2]) for u in held)


def balanced(units: DataFrame, group: list[str], final: bool) -> DataFrame:
    """``units`` (doc_id, source, size, part, fraction) with fractions decided group by group."""

    columns = ["doc_id", "source", "size", "part", "fraction"]
    schema = to_arrow_schema(units.select(columns).schema)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            ((source, part if len(group) > 1 else None), (doc_id, source, size, part), size, fraction)
            for batch in batches
            for doc_id, source, size, part, fraction in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        )
        out = balance(rows, final)
        while some := list(itertools.islice(out, 10_000)):
            decided = [(*key, fraction) for key, fraction in some]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*decided), schema.types, strict=True)], schema)

    order = F.xxhash64("doc_id", "size")
    return (
        units.select(columns)
        .repartition(*group)
        .sortWithinPartitions(*group, order, "doc_id")
        .mapInArrow(decide, units.select(columns).schema)
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target`` of its source, ``copies`` (0 to ``MOST_COPIES``).

    A null text has size 0.  Rows that share doc_id and source are one unit and
    are taken together; null is a value like others in both.  A source without
    words has target 0 and none of its documents is taken.  No rows give none.
    The same rows give the same mix each time.  Other columns aren't read."""
    sizes = saved(
        docs.select("doc_id", "source", word_count("text").alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size")),
        "document-sizes",
    )
    targets = saved(source_targets(sizes), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(rate))
        .select(
            "doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int").alias("part"),
            (rate - F.col("whole")).alias("fraction"),
        )
    )
    first = saved(balanced(units, ["source", "part"], final=False), "first-draws")
    open_yet = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    drawn = first.where(~open_yet).unionByName(balanced(first.where(open_yet), ["source"], final=True))
    return (
        drawn.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.floor(rate) + F.col("fraction")).cast("int").alias("copies"),
        )
    )


def mixed_rows(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows that the mix takes, each as often as it does, by the result of ``mix_sources`` for ``docs``.

    A source at its limit has all its documents taken equally often.  Their texts
    stay where they are; only those of other sources are shuffled, to meet their draws."""
    draws = saved(
        mix.select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("copies").alias("_copies")),
        "document-copies",
    )
    sources = saved(
        draws.groupBy(F.col("_source").alias("_of")).agg(F.min("_copies").alias("_least"), F.max("_copies").alias("_most")),
        "source-copies",
    )
    known = docs.join(sources, F.col("source").eqNullSafe(F.col("_of")))
    even = known.where("_least = _most").withColumn("_copies", F.col("_least"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
    drawn = known.where("_least < _most").join(draws.where("_copies > 0"), same)
    return (
        even.select(*docs.columns, "_copies")
        .unionByName(drawn.select(*docs.columns, "_copies"))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(docs.columns)
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken for every document of the corpus."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
