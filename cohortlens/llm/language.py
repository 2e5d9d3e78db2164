"""Language of a text: its family first, then the language within the family.

Each step is a vote of linear support vector machines, one for each pair of
families or of languages within one family.  They weigh letter sequences of one
to three characters, counted over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.sample import fold, per_label
from cohortlens.sources.tables import read_table

#: Languages by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "semitic": "am ar he mt",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
    "finnic": "et fi",
}
#: Documents of each language that are learned from.
SAMPLE = 1000
FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
UNDETERMINED = "und"


def family_of(language: str) -> str:
    return next((name for name, own in FAMILIES.items() if language in own.split()), language)


def letter_sequences(text: str) -> np.ndarray:
    """Shares of the hashed sequences of one to three characters, of ten in all."""
    plain = f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace")
    one = np.frombuffer(plain, "<u4") * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[1:] >> np.uint32(5))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (one[2:] >> np.uint32(7))) * np.uint32(0xC2B2AE35)
    places = np.concatenate([one, two, three]) >> np.uint32(32 - FEATURE_BITS)
    return (np.bincount(places, minlength=FEATURES) * (10 / len(places))).astype(np.float32)


def separate(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-5, steps: int = 100) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last weight is the offset.

    Both sides weigh the same, however many rows they have."""
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    weights, first, second = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        short = np.maximum(0, 1 - sign * (x @ weights))
        slope = penalty * weights - 2 * ((share * short * sign) @ x)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


@dataclass
class LanguageModel:
    """Languages by family, and a machine for each pair that has to be told apart."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # feature x pair
    offsets: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, languages: list[str]) -> LanguageModel:
        families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            families.setdefault(family_of(language), []).append(language)
        x = np.column_stack([shares, np.ones(len(shares))]).astype(np.float32)
        own_family = np.array([family_of(v) for v in languages])
        own_language = np.array(languages)
        pairs, columns = [], []
        for names, of in [(sorted(families), own_family), *((group, own_language) for group in families.values())]:
            for a, b in combinations(names, 2):
                rows = np.flatnonzero((of == a) | (of == b))
                pairs.append((a, b))
                columns.append(separate(x[rows], np.where(of[rows] == a, 1, -1).astype(np.float32)))
        weights = np.array(columns, np.float32).T if columns else np.zeros((FEATURES + 1, 0), np.float32)
        return cls(families, pairs, weights[:FEATURES], weights[FEATURES])

    def _vote(self, names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The name that wins its pairs by most, and its mean share of them."""
        shares = dict.fromkeys(names, 0.0)
        for a, b in combinations(names, 2):
            won = 1 / (1 + np.exp(-np.clip(3 * margins[a, b], -30, 30)))
            shares[a] += won / (len(names) - 1)
            shares[b] += (1 - won) / (len(names) - 1)
        best = max(names, key=lambda n: shares[n])
        return best, shares[best] if len(names) > 1 else 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        told = dict(zip(self.pairs, (letter_sequences(text) @ self.weights + self.offsets).tolist(), strict=True))
        family, sure = self._vote(sorted(self.families), told)
        language, within = self._vote(self.families[family], told)
        return language, float(sure * within)


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample`` documents of each language.

    Only the sample's letter shares reach Spark's driver.  Rows without language
    or text are left out; without any rows the model knows no language."""
    rows = per_label(docs.where("lang is not null and text is not null").select("doc_id", "text", "lang"), "lang", sample)
    schema = pa.schema([("lang", pa.string()), ("shares", pa.binary())])

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [letter_sequences(t.as_py()).astype("<f2").tobytes() for t in batch["text"]]
            yield pa.record_batch([batch["lang"], pa.array(own, pa.binary())], schema)

    found = rows.select("lang", "text").mapInArrow(shares, "lang string, shares binary").toArrow()
    x = np.frombuffer(b"".join(found["shares"].to_pylist()), "<f2").reshape(-1, FEATURES)
    return LanguageModel.fit(x, found["lang"].to_pylist())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row, from its text alone.

    A null text, one without letters, or a model without languages gives ``und``
    with score 0."""
    out = StructType([docs.schema["doc_id"], *StructType.fromDDL("lang_pred string, score double")])
    schema = to_arrow_schema(out)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = [shared.value.predict(t.as_py()) for t in batch["text"]]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([x[0] for x in told], pa.string()), pa.array([x[1] for x in told], pa.float64())],
                schema,
            )

    return docs.select("doc_id", "text").mapInArrow(predict, out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the corpus."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(fold(4) != 2))
    return predict_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
