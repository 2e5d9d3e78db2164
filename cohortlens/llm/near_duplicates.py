"""Near-duplicate documents by ProbMinHash.

A text is the set of its stretches of five words, weighted by how often they
occur.  Every stretch arrives at the registers of a signature like a Poisson
process with its weight as rate; a register keeps the first to arrive.  Two
texts agree in a register with a probability that is their weighted (probability)
Jaccard similarity.  Texts that agree in all registers of some band are candidates.
Candidates form clusters, chains of shared bands included; inside a cluster all texts are
verified on their whole sets of stretches.  So each text is sent to one task, whatever
the number of bands it shares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.groups import components
from cohortlens.session import saved
from cohortlens.sources.tables import read_table

WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Texts of a cluster that are verified in one task.
BLOCK = 1024
#: Texts that are signed at once.
TEXTS = 400
MIX, STEP = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
#: Whether each character of the basic plane belongs to a word; all beyond it do.
IN_WORD = np.array([chr(i).isalnum() for i in range(1 << 16)] + [True])


def scrambled(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    inside = np.concatenate([[False], IN_WORD[np.minimum(codes, 1 << 16)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(len(codes))[inside[1:-1]]
    place = at - np.repeat(starts, ends - starts)
    letters = scrambled(codes[at].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)))
    return scrambled(np.add.reduceat(letters, np.concatenate([[0], np.cumsum(ends - starts)[:-1]])))


def stretches(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct stretches of five words as hashes, and how often each occurs.

    A text with fewer words is one stretch; one without words is its characters."""
    words = word_hashes(text or "")
    if not len(words):
        words = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + STEP
    if len(words) < WORDS or words[0] == STEP:
        words = np.concatenate([words, np.full(max(0, WORDS - len(words)), STEP)])
    count = len(words) - WORDS + 1
    joined = np.zeros(count, np.uint64)
    for i in range(WORDS):
        joined = joined * STEP + words[i : i + count]
    return np.unique(scrambled(joined), return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each text, the stretch that arrives first at each register."""
    first = np.full(len(texts) * REGISTERS, np.inf)
    winner = np.zeros(len(first), np.uint64)
    own = np.concatenate([stretch for stretch, _ in texts])
    weight = 1 + np.log(np.concatenate([counts for _, counts in texts]))
    row = np.repeat(np.arange(len(texts)), [len(stretch) for stretch, _ in texts])
    state, time = own, np.zeros(len(own))
    while len(own):
        state = scrambled(state + STEP)
        time = time - np.log(((state >> np.uint64(12)).astype(float) + 0.5) / 2**52) / weight
        register = row * REGISTERS + (scrambled(state) % np.uint64(REGISTERS)).astype(np.int64)
        early = np.flatnonzero(time < first[register])
        early = early[np.argsort(-time[early], kind="stable")]  # the first to arrive is written last
        first[register[early]], winner[register[early]] = time[early], own[early]
        going = time < first.reshape(-1, REGISTERS).max(axis=1)[row]  # later ones can't be first anywhere
        own, state, weight, time, row = own[going], state[going], weight[going], time[going], row[going]
    return winner.reshape(-1, REGISTERS)


def bands(winners: np.ndarray) -> np.ndarray:
    """For each text, one key for the registers of each band."""
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(winners), 1))
    for i in range(BAND_REGISTERS):
        key = scrambled(key * STEP + winners[:, i::BAND_REGISTERS])
    return key.view(np.int64)


def packed(stretch: np.ndarray) -> np.ndarray:
    """The sorted hashes of stretches as they are verified, in half the space."""
    return np.unique(stretch >> np.uint64(32)).astype("<u4")


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, ``content`` (equal for equal stretches) and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(start, TEXTS) for start in range(0, batch.num_rows, TEXTS)):
                own = [stretches(text.as_py()) for text in some["text"]]
                content = [int(scrambled(stretch + STEP).sum().view(np.int64)) for stretch, _ in own]
                yield pa.record_batch(
                    [some["doc_id"], some["key"], pa.array(content, pa.int64()),
                     pa.array(list(bands(signatures(own))), pa.list_(pa.int64()))],
                    ["doc_id", "key", "content", "bands"],
                )

    return docs.select("doc_id", "key", "text").mapInArrow(sign, "doc_id long, key long, content long, bands array<long>")


def stretch_sets(docs: DataFrame) -> DataFrame:
    """``content`` and ``own``, the sorted hashes of all its stretches."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [stretches(t.as_py())[0] for t in batch["text"]]
            content = [int(scrambled(x + STEP).sum().view(np.int64)) for x in own]
            hashes = [packed(x).tobytes() for x in own]
            yield pa.record_batch([pa.array(content, pa.int64()), pa.array(hashes, pa.binary())], ["content", "own"])

    return docs.select("text").mapInArrow(sets, "content long, own binary")


def links_among(texts: Sequence[tuple], least: float) -> list[tuple[int, int]]:
    """Pairs of different groups with at least ``least`` of their stretches in common.

    ``texts`` are (content, group, block, set).  Once a pair links two groups, these
    count as one, so no more pairs are returned than there are texts.  Texts of equal
    blocks aren't compared, unless their block is null."""
    sets = [np.frombuffer(own, "<u4") for *_, own in texts]
    sizes = np.array([len(own) for own in sets])
    ends = np.cumsum(sizes)
    stretch = np.unique(np.concatenate(sets), return_inverse=True)[1]
    groups, blocks = np.array([t[1] for t in texts]), [t[2] for t in texts]
    apart = None if blocks[0] is None else np.array(blocks)
    pairs, held = [], np.zeros(stretch.max() + 1, np.int32)
    for i in range(len(texts) - 1):
        own = stretch[ends[i] - sizes[i] : ends[i]]
        held[own] = 1
        common = np.add.reduceat(held[stretch[ends[i] :]], ends[i:-1] - ends[i])
        held[own] = 0
        near = common >= least * (sizes[i] + sizes[i + 1 :] - common)
        if apart is not None:
            near &= apart[i + 1 :] != apart[i]
        for j in np.flatnonzero(near) + i + 1:
            if groups[i] != groups[j]:
                pairs.append((texts[i][0], texts[j][0]))
                groups[groups == groups[j]] = groups[i]
    return pairs


def verified(texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) inside each task's texts; a task is told by ``cluster``, ``low`` and ``high``."""
    task = ["cluster", "low", "high"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, own in groupby(rows, lambda row: row[:3]):
            pairs = links_among([row[3:] for row in own], least)
            if pairs:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*pairs, strict=True)], ["a", "b"])

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.select(*task, "content", "grp", "block", "own").repartition(parts, *task).sortWithinPartitions(*task)
        .mapInArrow(check, "a long, b long")
    )


def linked_contents(members: DataFrame, least: float) -> DataFrame:
    """``node`` and ``root`` of all linked texts, for ``members`` (content, cluster, own).

    A large cluster is dealt into blocks, each with the cluster's first text in it.  If
    that leaves several groups, texts of different blocks and groups are compared too,
    one task for each two blocks."""
    sizes = saved(members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "cluster-blocks")
    members = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = members.withColumn("low", F.explode(F.when(F.col("content") == F.col("cluster"), every).otherwise(F.array("block"))))
    alone = first.withColumn("high", F.col("low")).withColumn("grp", F.col("content")).withColumn("block", F.lit(None).cast("int"))
    links = saved(verified(alone, least), "near-links")
    roots = components(links)

    large = members.where("blocks > 1").join(roots.toDF("content", "root"), "content", "left").withColumn("grp", F.coalesce("root", "content"))
    mixed = saved(large.groupBy("cluster").agg(F.min("grp").alias("one"), F.max("grp").alias("other")).where("one != other"), "mixed-clusters")
    if mixed.isEmpty():
        return roots
    crossed = (
        large.join(mixed.select("cluster"), "cluster").withColumn("across", F.explode(every)).where("across != block")
        .withColumn("low", F.least("block", "across")).withColumn("high", F.greatest("block", "across"))
    )
    return components(links.unionByName(saved(verified(crossed, least), "near-links")))


def group_near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``doc_id``, ``group_id`` (the smallest doc_id of its group) and ``kept`` for each row.

    Documents are in one group if a chain of texts links them, each sharing at
    least ``least`` of its stretches of five words with the next.  Texts with
    equal stretches are compared once.

    A null text is an empty one; texts without words match only if they are
    equal.  Rows that share a doc_id are kept or not together; rows without one
    are always kept, as nothing tells them apart.  No rows give none; other
    columns aren't read."""
    doc_id = F.col("doc_id").cast("long")
    keyed = docs.select(doc_id.alias("doc_id"), "text", F.coalesce(doc_id, F.xxhash64("text")).alias("key"))
    marked = saved(signed(keyed), "signatures")
    contents = saved(
        marked.groupBy("content").agg(F.min("key").alias("key"), F.min("doc_id").alias("first_id")), "equal-documents"
    )
    in_bands = marked.select("content", F.explode("bands").alias("band"))
    hubs = saved(
        in_bands.groupBy("band").agg(F.min("content").alias("hub"), F.max("content").alias("last")).where("hub != last").select("band", "hub"),
        "band-hubs",
    )
    clusters = components(in_bands.join(hubs, "band").where("content != hub").select("hub", "content")).toDF("content", "cluster")

    in_some_band = saved(contents.join(clusters, "content").select("key"), "banded-documents")
    sets = stretch_sets(keyed.join(in_some_band, "key")).groupBy("content").agg(F.first("own").alias("own"))
    roots = linked_contents(saved(sets.join(clusters, "content"), "stretch-sets"), least)

    of_content = saved(
        contents.join(roots.withColumnRenamed("node", "content"), "content", "left")
        .select("content", "first_id", F.coalesce("root", "content").alias("root")), "content-roots",
    )
    leaders = saved(of_content.groupBy("root").agg(F.min("first_id").alias("group_id")), "group-leaders")
    told = saved(of_content.join(leaders, "root").select("content", "group_id"), "content-groups")
    return marked.select("doc_id", "content").join(told, "content").select(
        "doc_id", "group_id", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of one document of each group, by the result of ``group_near_duplicates``."""
    return docs.join(saved(groups.where("not kept").select("doc_id").distinct(), "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one that stays."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
