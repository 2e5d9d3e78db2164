"""Toxicity of a text by a factorization machine over hashed terms.

Terms are the words of a text and their beginnings.  Besides a weight, each
term has a short vector; the product of two terms' vectors is the weight of
meeting both, so an insult next to a group's name counts for more than the two
apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.sample import fold, per_label
from cohortlens.sources.tables import read_table

#: Documents of each label that are learned from.
SAMPLE = 4000
BUCKETS = 1 << 22
#: Terms with the most to say about the label, and documents that must have them.
TERMS = 1024
LEAST_DOCUMENTS = 3
#: Frequent terms whose pairs are looked at, and documents that must have both of a pair.
PAIRED, LEAST_TOGETHER = 2048, 20
#: Chi-square that a pair must have beyond its two terms; by chance, one pair of 10^11 has as much.
LEAST_SURPLUS = 45.0
FACTORS = 4
BEGINNINGS = (3, 4, 5, 6)
WORD = re.compile(r"\w+")
KEPT_WORDS = 400_000


def word_terms(word: str) -> list[int]:
    """Hash buckets of a word and of its beginnings."""
    parts = [word, *(f"^{word[:n]}" for n in BEGINNINGS if len(word) >= n)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts]


def text_terms(text: str | None) -> list[int]:
    return sorted({t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)})


def dependence(present: np.ndarray, with_label: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Chi-square of the label and what ``present`` documents have, ``with_label`` of them toxic."""
    expected = present * toxic.mean()
    return (with_label - expected) ** 2 / (expected * (1 - present / (len(toxic) + 1)) * (1 - toxic.mean()) + 1e-9)


def telling_pairs(terms: list[np.ndarray], toxic: np.ndarray, buckets: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Those of the buckets that tell more about the label together than the two apart."""
    x = np.array([np.isin(buckets, own, assume_unique=True) for own in terms], np.float32)
    together = x.T @ x
    surplus = dependence(together, x[toxic > 0].T @ x[toxic > 0], toxic) - gain[:, None] - gain
    surplus[together < LEAST_TOGETHER] = 0
    best = surplus.max(axis=1, initial=0)
    first = np.argsort(-best, kind="stable")[:TERMS]
    return buckets[first[best[first] >= LEAST_SURPLUS]]


def telling_terms(terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The buckets whose presence and the label depend most on each other, alone or in pairs."""
    every = np.concatenate([*terms, np.zeros(0, np.int64)]).astype(np.int64)
    marked = np.repeat(toxic, [len(t) for t in terms])
    buckets, at = np.unique(every, return_inverse=True)
    present = np.bincount(at, minlength=len(buckets)).astype(float)
    with_label = np.bincount(at, weights=marked, minlength=len(buckets))
    gain = dependence(present, with_label, toxic)
    gain[present < LEAST_DOCUMENTS] = 0
    best = np.argsort(-gain, kind="stable")[:TERMS]
    frequent = np.sort(np.argsort(-present, kind="stable")[:PAIRED])
    return np.union1d(buckets[best[gain[best] > 0]], telling_pairs(terms, toxic, buckets[frequent], gain[frequent]))


@dataclass
class ToxicityModel:
    """Weights and vectors of the telling terms."""

    buckets: dict[int, int]
    offset: float
    weights: np.ndarray
    factors: np.ndarray
    kept: dict[str, tuple[int, ...]] = field(default_factory=dict)

    @classmethod
    def fit(cls, terms: list[np.ndarray], toxic: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> ToxicityModel:
        if len(set(toxic.tolist())) < 2:
            share = (toxic.sum() + 0.5) / (len(toxic) + 2)  # nothing to tell apart; without rows, a quarter
            return cls({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
        chosen = telling_terms(terms, toxic)
        x = np.array([np.isin(chosen, own, assume_unique=True) for own in terms], np.float32)
        share = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum())).astype(np.float32)
        # One row for each term: its weight, then its vector; the last row holds the offset.
        start = np.random.default_rng(0).normal(0, 0.01, (len(chosen) + 1, 1 + FACTORS)).astype(np.float32)
        start[:, 0] = start[-1] = 0
        values, first, second = start, np.zeros_like(start), np.zeros_like(start)
        for step in range(1, steps + 1):
            weights, factors = values[:-1, 0], values[:-1, 1:]
            met = x @ factors
            logit = values[-1, 0] + x @ weights + 0.5 * ((met**2).sum(1) - x @ (factors**2).sum(1))
            miss = share * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic)
            slope = np.zeros_like(values)
            slope[:-1, 0], slope[-1, 0] = miss @ x, miss.sum()
            slope[:-1, 1:] = x.T @ (miss[:, None] * met) - (miss @ x)[:, None] * factors
            slope[:-1] += penalty * values[:-1]
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            values = values - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        places = {int(b): i for i, b in enumerate(chosen)}
        return cls(places, float(values[-1, 0]), values[:-1, 0].astype(float), values[:-1, 1:].astype(float))

    def _word(self, word: str) -> tuple[int, ...]:
        if (known := self.kept.get(word)) is None:
            known = tuple(self.buckets[t] for t in word_terms(word) if t in self.buckets)
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
            if len(word) <= 40:
                self.kept[word] = known
        return known

    def score(self, text: str | None) -> float:
        own = sorted({t for w in set(WORD.findall((text or "").lower())) for t in self._word(w)})
        met = self.factors[own]
        logit = self.offset + self.weights[own].sum() + 0.5 * (met.sum(0) ** 2 - (met**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn ``labels.toxic`` from the texts of about ``sample`` documents of each label.

    Only the sample's hashed terms reach Spark's driver.  Rows with a null label
    are left out; a null text counts as empty."""
    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic")).distinct()
    # Chosen by ids alone, so that no text is shuffled; what is broadcast is as small as the sample.
    chosen = per_label(marked.join(docs.select("doc_id"), "doc_id", "left_semi"), "toxic", sample, ("doc_id",))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    schema = pa.schema([("toxic", pa.float64()), ("terms", pa.list_(pa.int32()))])

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([text_terms(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.record_batch([batch["toxic"], own], schema)

    found = rows.select("toxic", "text").mapInArrow(terms, "toxic double, terms array<int>").toArrow()
    own = [np.asarray(t.values.to_numpy(zero_copy_only=False)) for t in found["terms"]]
    return ToxicityModel.fit(own, found["toxic"].to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows with ``score`` (0 to 1), from the whole text alone.

    A null text is scored as an empty one.  A column ``score`` of the input is
    replaced; all others stay as they are."""
    rows = docs.drop("score")
    out = StructType([*rows.schema, *StructType.fromDDL("score double")])
    schema = to_arrow_schema(out)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.record_batch([*batch.columns, scores], schema)

    return rows.mapInArrow(score, out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = learn_toxicity(docs.where(fold(5) != 0), read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
