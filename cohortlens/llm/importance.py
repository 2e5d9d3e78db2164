"""Drawing the documents that most resemble a target corpus.

Words, or runs of words, fall into buckets by a checksum.  A bucket's gain is the
logarithm of how much more often the target uses it than the documents do.  A
document's weight is the sum of gains over its words; with Gumbel noise added, the
highest scores are a sample without replacement in proportion to the weights'
exponentials (importance resampling).

Weights are exact sums of integers.  The counts of a document are cut into planes of one
bit for each bucket, and so are the gains.  Two planes have in common what an AND leaves,
so a weight is a sum of counted bits times powers of two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.operators.distribution import ranked_values
from cohortlens.session import saved
from cohortlens.sources.tables import read_table

BUCKETS = 10_000
#: Features are runs of one to so many words.
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Gains are whole numbers of thousandths.
UNIT = 1000
#: Texts that are counted at once.
TEXTS = 64
#: Buckets kept by a task for words met before, and the longest such words in bytes.
KEPT_WORDS, KEPT_BYTES = 500_000, 40
#: What each byte becomes before words are cut: ASCII letters in lower case, digits and the
#: bytes of all other characters stay, the rest are spaces.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in (b + 32 * (65 <= b <= 90) for b in range(256)))


class Buckets(dict):
    """The bucket of each feature, looked up faster where it is short and was met before."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % self.buckets
        if len(self) < KEPT_WORDS and len(feature) <= KEPT_BYTES:
            self[feature] = bucket
        return bucket


def features(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of one to ``longest`` words, joined by a space."""
    runs = (map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1))
    return list(chain(words, *runs))


def counted(texts: pa.Array, buckets: Buckets, longest: int) -> tuple[np.ndarray, list[int]]:
    """Features of each text in each bucket, and its words."""
    words = [(t or b"").translate(WORD_BYTES).split() for t in texts.cast(pa.binary()).to_pylist()]
    found = [np.fromiter(map(buckets.__getitem__, features(w, longest)), np.int64) for w in words]
    keys = np.concatenate([own + i * buckets.buckets for i, own in enumerate(found)])
    counts = np.bincount(keys, minlength=len(found) * buckets.buckets)
    return counts.reshape(len(found), -1), [len(w) for w in words]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS))


def bucket_totals(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Features in each bucket over all rows of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for some in slices(batches):
            total += counted(some["text"], known, longest)[0].sum(axis=0)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # at most one row for each bucket
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, the logarithm of the target's smoothed share over the source's, in thousandths."""
    all_s, all_t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([
        math.floor(UNIT * math.log(float((t + 1) * (all_s + n)) / float((s + 1) * (all_t + n))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ])


def plane(bits: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 as rows of 64-bit words."""
    packed = np.packbits(bits.astype(bool), axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def gain_planes(gain: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The bits of the gains in two's complement, each with what it is worth; the sign is worth less than nothing."""
    top = int(np.abs(gain).max()).bit_length()
    return [(-(1 << top) if i == top else 1 << i, plane(gain >> i & 1)) for i in range(top + 1)]


def weights(counts: np.ndarray, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Each row's sum of count times gain."""
    most, total = counts.max(axis=1), np.zeros(len(counts), np.int64)
    for i in range(int(most.max()).bit_length()):
        rows = np.flatnonzero(most >> i)
        own = plane(counts[rows] >> i & 1)
        for worth, gain in planes:
            total[rows] += (worth << i) * np.bitwise_count(own & gain).sum(axis=1, dtype=np.int64)
    return total


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``words``, ``n_features`` and ``weight`` of each document."""
    out = StructType([docs.schema["doc_id"], *StructType.fromDDL("words long, n_features long, weight long")])
    schema = to_arrow_schema(out)

    def weigh_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, planes = Buckets(len(gain)), gain_planes(gain)
        for some in slices(batches):
            counts, words = counted(some["text"], known, longest)
            columns = [some["doc_id"], pa.array(words, pa.int64()), pa.array(counts.sum(axis=1)), pa.array(weights(counts, planes))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(weigh_batches, out)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``percent`` of the documents with ``least_words`` words or more are drawn: those
    with the highest scores, ties going to the smaller doc_id.  ``rank`` counts them
    from 1 and is null for all others.  ``target`` has a column ``text``.

    A null text has no words and weighs 0.  Repeated rows are scored alike and ranked
    one after another.  Rows without a doc_id have no score and are never drawn.  No
    documents give none; without target texts every bucket counts as used once there.
    Other columns aren't read.  Spark's driver gets one number for each bucket."""
    gain = gains(bucket_totals(docs, buckets, longest), bucket_totals(target, buckets, longest))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-float(UNIT)) * F.log(-F.log(chance)))
    # What may be drawn is one group, so that ranks run over all of it.
    eligible = F.col("score").isNotNull() & (F.col("words") >= least_words)
    scored = saved(
        weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise).withColumn("eligible", eligible), "scored-documents"
    )
    steps = saved(ranked_values(scored.where("eligible"), ["eligible"], "score"), "score-steps")
    in_step = Window.partitionBy("eligible", "score").orderBy("doc_id")
    rank = F.col("n") - F.col("below") - F.col("c") + F.row_number().over(in_step)
    drawn = rank <= F.floor(F.col("n") * percent / 100)
    return scored.join(steps, ["eligible", "score"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(drawn, rank).cast("long").alias("rank")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight, score and rank when a tenth is drawn to resemble the benchmark."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
