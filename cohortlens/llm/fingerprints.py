"""Document fingerprints from closed syncmers.

A stretch of 16 characters is an anchor if the smallest hash among the 8-character
strings in it is its first or last.  Whether it is depends on these characters
alone, so a passage keeps its anchors wherever it stands, and anchors of two
texts can be matched by position.  The fingerprint of a text is a sketch of its
anchors: the smallest of their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

LENGTH, INNER = 16, 8
SKETCH = 128
#: Texts whose anchors are returned at once.
TEXTS = 64
BASE = np.uint64(0x9E3779B97F4A7C15)


def scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def joined(values: np.ndarray, length: int) -> np.ndarray:
    """Hashes of strings twice as long as those that ``values`` has hashes of."""
    with np.errstate(over="ignore"):
        return values[:-length] * BASE ** np.uint64(length) + values[length:]


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the text's anchors; a text without any is itself one anchor."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.int64), codes
    if len(codes) < LENGTH:
        codes = np.concatenate([codes, np.full(LENGTH - len(codes), 1 << 32, np.uint64)])
    values = scrambled(codes + np.uint64(1))
    for length in (1, 2, 4):
        values = joined(values, length)
    whole, inner = scrambled(joined(values, INNER)), scrambled(values)
    least = inner
    for step in (1, 2, 4, 1):  # the least of 2, 4, 8 and 9 neighbours
        least = np.minimum(least[:-step], least[step:])
    at = np.flatnonzero((inner[: len(least)] == least) | (inner[LENGTH - INNER :] == least))
    if not len(at):
        return np.zeros(1, np.int64), np.frombuffer(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "<u8")
    return at, whole[at]


def text_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` (characters before it) and ``anchor`` (its hash) of every anchor.

    A passage has the same anchors at the same distances in every text, so equal
    anchors of two texts show where the passage lies in each.  A null or empty text has
    none.  Repeated rows have theirs once for each row.  Other columns aren't read."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
            found = [anchors(text.as_py() or "") for text in some["text"]]
            rows = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
            positions, marks = (np.concatenate(column) for column in zip(*found, strict=True))
            columns = [some["doc_id"].take(pa.array(rows)), pa.array(positions), pa.array(marks.view(np.int64))]
            yield pa.record_batch(columns, ["doc_id", "position", "anchor"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, "doc_id long, position long, anchor long")


def fingerprint(text: str) -> str:
    """The smallest anchor hashes as hexadecimal digits, in order; empty for an empty text."""
    return np.unique(anchors(text)[1] >> np.uint64(32))[:SKETCH].astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of anchors that two texts have in common; 1 if both are empty."""
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (one, other))
    union = np.union1d(a, b)[:SKETCH]
    return float(np.isin(union, np.intersect1d(a, b)).mean()) if len(union) else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in ranges of doc_id, ready to be read in order.

    Each range ends with a copy of the document that begins the next one, marked
    ``borrowed``; the last range ends with the first document of all.  So every
    document meets its successor in one task, and texts are exchanged once."""
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("_key"))
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = sorted(set(rows.agg(F.percentile_approx("_key", steps, 100 * ranges)).first()[0] or []))
    place = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b <= F.col("_key")))
    rows = rows.withColumn("_range", place)
    firsts = {r["_range"]: r["first"] for r in rows.groupBy("_range").agg(F.min("_key").alias("first")).collect()}
    before = {first: at for first, at in zip(
        (firsts[r] for r in sorted(firsts)), [*sorted(firsts)[-1:], *sorted(firsts)[:-1]], strict=True
    )}
    lends = F.get(F.lit([before.get(firsts.get(r), 0) for r in range(len(bounds) + 1)]), F.col("_range"))
    at = F.struct(F.col("_range").alias("range"), F.lit(False).alias("borrowed"))
    also = F.struct(lends.cast("int").alias("range"), F.lit(True).alias("borrowed"))
    return (
        rows.withColumn("_at", F.explode(F.when(F.col("_key").isin(list(before)), F.array(at, also)).otherwise(F.array(at))))
        .select("_at.range", "_at.borrowed", "doc_id", "text", "_key")
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("range", "borrowed", "_key")
        .drop("_key")
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, and their likeness.

    The edited text has its last half replaced by the beginning of the next
    document, in the order of doc_id; the first document follows the last.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``.  A null text is an
    empty one, a null doc_id comes first, and of rows with one doc_id any may
    come first.  A single row is its own successor; no rows give none."""
    columns = (
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    names = ["doc_id", *(c.split()[0] for c in columns.split(","))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for place, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = fingerprint(text)
                if held and held[0] == place:
                    _, last_id, last, known = held
                    half = len(last) // 2
                    edited = last[: len(last) - half] + text[:half]
                    mark = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((last_id, len(last), digest, known, mark, likeness(known, mark), likeness(known, own)))
                held = None if borrowed else (place, doc_id, text, own)
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], names)

    return with_next(docs).mapInArrow(compare, f"doc_id long, {columns}")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited copy and with the next document."""
    return compare_with_next(read_table(spark, folder, "documents"))
