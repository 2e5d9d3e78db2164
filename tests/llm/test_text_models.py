"""Language and toxicity: held-out accuracy on small made-up corpora, and odd rows."""

import itertools
import math
import random
from dataclasses import replace

import numpy as np
import pytest

from cohortlens.llm.language import learn_languages, predict_languages
from cohortlens.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity, text_terms

WORDS = {  # a few common words of each language, to make texts from
    "en": "the and of that with this from which have their would there people because house water",
    "de": "der und nicht auch eine werden haben zwischen straße über können schon wasser haus immer",
    "fr": "les dans pour avec être cette mais leur tout plus sans après maison toujours quelque eau",
    "es": "los para con una como pero más este porque cuando también casa siempre agua donde hacia",
}
# Made-up text with nothing to learn from: null, empty, no letters, one very long.
ODD = [(9001, None, "en"), (9002, "", "en"), (9003, "12 !? 34", "de"), (9004, "der und " * 30_000, None), (9005, "½ ² ① Ⅷ", "de")]


def texts(count, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang].split(), k=12)), lang) for i in range(count) for lang in [rng.choice([*WORDS])]]


def test_languages(spark):
    schema = "doc_id long, text string, lang string"
    model = learn_languages(spark.createDataFrame(texts(400, 1) + ODD, schema))
    rows = texts(200, 2)
    docs = spark.createDataFrame(rows + ODD, schema).selectExpr("*", "'x' lang_pred", "1 score")
    got = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) >= 196
    assert [got[i].lang_pred for i in (9001, 9002, 9003, 9004, 9005)] == ["und", "und", "und", "de", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_no_languages_to_learn(spark):
    docs = spark.createDataFrame(texts(3, 1), "doc_id long, text string, lang string")
    assert {r.lang_pred for r in predict_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}
    assert predict_languages(docs.limit(0), learn_languages(docs)).count() == 0


def toxic_texts(count, seed):
    # Made-up rule that no sum of single words can follow: "bird" or "zorgs" is toxic, but not both or neither.
    # Many other words tell a little on their own.
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words, kind = rng.choices(WORDS["en"].split(), k=15), i % 4
        toxic = int(kind in (0, 1))
        words += [["bird"], ["zorgs"], ["bird", "zorgs"], []][kind]
        words += [f"w{rng.randrange(toxic * 100, 900 + toxic * 100)}x" for _ in range(20)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_learns_pairs(spark):
    train, held = toxic_texts(1600, 1), toxic_texts(400, 2)
    docs = spark.createDataFrame([r[:2] for r in train], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in train] + [(5, None)], "doc_id long, toxic int")
    rows = [(i, t, 0) for i, t, _ in held] + [(9001, None, 1), (9002, "", 1), (0, held[0][1], 0)]
    model = learn_toxicity(docs, labels)
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    got = {r.doc_id: r.score for r in scored}
    assert len(scored) == len(rows) and len({r.score for r in scored if r.doc_id == 0}) == 1
    assert got[9001] == got[9002]
    right = lambda scores: sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in held)
    assert right(got) >= 380
    alone = replace(model, factors=model.factors * 0, kept={})  # the same model without its pairs
    assert right({i: alone.score(t) for i, t, _ in held}) < 340
    assert score_toxicity(docs.limit(0), model).count() == 0


def plain_score(model, text):
    """The logistic sum of all weights and of all pairs' products, one by one."""
    own = sorted({model.buckets[t] for t in text_terms(text) if t in model.buckets})
    total = model.offset + sum(model.weights[i] for i in own)
    total += sum(float(model.factors[i] @ model.factors[j]) for i, j in itertools.combinations(own, 2))
    return 1 / (1 + math.exp(-total))


def test_toxicity_scores_by_hand():
    rows = toxic_texts(200, 3)
    model = ToxicityModel.fit([np.array(text_terms(t)) for _, t, _ in rows], np.array([r[2] for r in rows], np.float32), steps=20)
    assert all(model.score(t) == pytest.approx(plain_score(model, t), abs=1e-9) for _, t, _ in rows[:40])


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_toxicity_without_both_labels(spark, labels):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, model).collect())
