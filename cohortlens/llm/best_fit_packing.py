"""Packing documents into training sequences by vector best fit.

A sequence has room for tokens, for documents, and for the cost of attention (the
squares of its documents' lengths).  Documents go in from the longest to the
shortest.  Each goes where the room left, weighted over the three, comes closest to
what it takes, among the sequences with room enough of every kind.

Sequences with equal room are alike, and so are pieces of equal length.  The plan is
therefore made for numbers of pieces: it depends on how many there are of each length,
not on which ones, and stays small for any corpus.  Each piece then finds its place by
its number among those of its length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.session import saved
from cohortlens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Weights of tokens, documents and attention cost, each as a share of a sequence's room.
WEIGHTS = (1.0, 0.1, 0.1)
#: Texts whose ids are held at once in a task.
TEXTS = 100
#: How byte-level vocabularies cut a text before merging bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "piece int, start long, length long, ids binary, part int, place long"
RUNS = "length long, runs array<struct<rank: long, n: long, sequence: long, offset: long>>"

_encoders: dict = {}


def byte_level_encoder(path: str):
    """The vocabulary of a byte-level tokenizer file, in the library that merges bytes fastest."""
    if path not in _encoders:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        # Bytes that can't be printed are written as the characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in stored["model"]["vocab"].items() if t not in special}
        _encoders[path] = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[path]


def cut(docs: DataFrame, tokenizer_path: str, longest: int, end_id: int) -> DataFrame:
    """Pieces of the documents with ``place``, their number among those of equal length in their ``part``."""
    out = StructType([docs.schema["doc_id"], *StructType.fromDDL(PIECES)])
    schema = to_arrow_schema(out)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_level_encoder(tokenizer_path), TaskContext.get().partitionId()
        met = np.zeros(longest + 1, np.int64)
        for batch in batches:
            for some in (batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS)):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in some.columns), strict=True):
                    ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                    ends = range((len(ids) - 1) % longest + 1, len(ids) + 1, longest)
                    start = 0
                    for piece, end in enumerate(ends):
                        rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes(), part, met[end - start]))
                        met[end - start] += 1
                        start = end
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types, strict=True)], schema)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, out)


def plan_sequences(
    counts: Mapping[int, int], room: tuple[int, int, int], weights: tuple[float, float, float] = WEIGHTS
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Where the pieces of each length go: runs of (first piece, pieces, first sequence, offset).

    The n pieces of a run go to n sequences in a row, one to each.  ``room`` is
    what a sequence holds: tokens, documents, and squares of lengths."""
    full = np.array(room, float)
    weight = np.array(weights) / full**2
    left, first, alike = np.zeros((0, 3)), [], []  # each row stands for sequences in a row with equal room
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    sequences = 0
    for length in sorted(counts, reverse=True):
        item, placed = np.array([length, 1, length * length], float), 0
        if (item > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the room of an empty sequence")
        while placed < counts[length]:
            waiting = counts[length] - placed
            fits = (left >= item).all(axis=1)
            if not fits.any():
                new = max(1, waiting // int((full // item).min()))
                left, first, alike = np.vstack([left, full]), [*first, sequences], [*alike, new]
                sequences += new
                continue
            at = int(np.where(fits, (left - item) ** 2 @ weight, np.inf).argmin())
            n = min(waiting, alike[at])
            runs.setdefault(length, []).append((placed, n, first[at], int(full[0] - left[at, 0])))
            placed += n
            rest = left[at] - item
            if n < alike[at]:
                left, first, alike = np.vstack([left, left[at]]), [*first, first[at] + n], [*alike, alike[at] - n]
            left[at], alike[at] = rest, n
            if not rest.all():
                left = np.delete(left, at, axis=0)
                del first[at], alike[at]
    return runs


def best_fit_sequences(
    docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
    attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS, end_id: int = END_ID,
) -> DataFrame:
    """One row for each piece of a document.

    Columns: ``doc_id``; ``piece``, from 0; ``start``, the document's ids before it;
    ``length``; ``ids`` (little-endian unsigned 32-bit); ``sequence_id``; ``offset``,
    its place in that sequence.  A sequence holds at most ``tokens`` ids, ``documents``
    pieces and an ``attention`` cost, the sum of its pieces' squared lengths; None sets
    no limit beyond that of the tokens.  Only documents longer than a sequence are cut.

    A null text counts as empty: its only id is ``end_id``.  Repeated rows are packed
    once for each row.  No rows give none.  Other columns, whatever their names, are
    not read.  Spark's driver gets one number for each length."""
    pieces = saved(cut(docs, tokenizer_path, tokens, end_id), "token-pieces")
    counts = saved(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan_sequences(totals, (tokens, documents or tokens, attention or tokens * tokens), weights)
    plan = docs.sparkSession.createDataFrame(list(runs.items()), RUNS)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    own = lambda run: (run["rank"] < F.col("before") + F.col("n")) & (run["rank"] + run["n"] > F.col("before"))
    places = saved(
        counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(plan, "length")
        .select("part", "length", "before", F.filter("runs", own).alias("runs")), "piece-places",
    )
    rank = F.col("before") + F.col("place")
    run = F.get(F.filter("runs", lambda r: (r["rank"] <= rank) & (rank < r["rank"] + r["n"])), F.lit(0))
    return pieces.join(places, ["part", "length"]).withColumn("run", run).select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("run.sequence") + rank - F.col("run.rank")).alias("sequence_id"), F.col("run.offset").alias("offset"),
    )


def best_fit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus in as few sequences as best fit needs, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return best_fit_sequences(read_table(spark, folder, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
