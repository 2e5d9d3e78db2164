"""Importance resampling against sums over single words in plain Python."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from cohortlens.llm.importance import gain_planes, resample, weights

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(docs, target, percent, least_words, buckets, longest):
    def found(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), Counter(crc32(r.encode()) % buckets for r in runs)

    own, theirs = [found(text) for _, text in docs], [found(text) for text in target]
    s, t = (sum((c for _, c in part), Counter()) for part in (own, theirs))
    all_s, all_t = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    rows = {}
    for (doc_id, _), (words, counts) in zip(docs, own, strict=True):
        weight = sum(n * gain[b] for b, n in counts.items())
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words]
    able = sorted((i for i in rows if rows[i][4] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


@pytest.mark.parametrize("settings", [(10, 20, 10_000, 1), (35, 1, 50, 2)])
def test_equal_to_plain_sums(spark, settings):
    rng = random.Random(11)
    vocabulary = ["Zebra", "étude", "Élan", "42nd", "x", "das", "Straße", "中文", "a_b", "semi;colon", "tab\tbed"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 90))) for _ in range(300)]
    texts += [None, "", "?!", "long " * 40_000, "y" * 100_000, texts[0], texts[0]]
    docs = list(enumerate(texts))
    target = [" ".join(rng.choices(vocabulary[:4], k=50)) for _ in range(20)] + [None]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' score", "1 n", "2 bucket").repartition(4)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resample(table, benchmark, *settings).collect()}
    assert got == plain(docs, target, *settings)


def test_weights_of_extreme_counts_are_exact():
    rng = np.random.default_rng(1)
    gain = rng.integers(-30_000, 30_000, 1000)
    counts = rng.integers(0, 4, (9, 1000)) * rng.choice([1, 1, 100_003], (9, 1000))
    assert weights(counts, gain_planes(gain)).tolist() == (counts @ gain).tolist()
    assert weights(counts, gain_planes(np.zeros(1000, int))).tolist() == [0] * 9


def test_odd_tables(spark):
    """No documents, no target texts, documents without an id and repeated ones."""
    docs = spark.createDataFrame([(None, "some words"), (1, "some words"), (1, "some words"), (2, "others")], "doc_id long, text string")
    none = docs.limit(0).select("text")
    assert resample(docs.limit(0), none).count() == 0
    rows = resample(docs, none, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows if r.doc_id is not None) == [1, 2, 3]
    assert [(r.score, r["rank"]) for r in rows if r.doc_id is None] == [(None, None)]
