"""Mixing: targets against step-by-step resharing, words taken against targets."""

import re
from collections import Counter, defaultdict

import pytest

from cohortlens.llm.mixing import mix_sources, mixed_rows


def step_by_step_targets(sizes: dict) -> dict:
    """Share by weight, stop sources at twice their size, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_yet, rest = dict.fromkeys(order, 0.0), set(order), 1.5 * sum(sizes.values())
    while open_yet and rest > 1e-9:
        each = rest / sum(weight[s] for s in open_yet)
        over = {s for s in open_yet if target[s] + each * weight[s] > 2 * sizes[s]}
        for s in open_yet:
            target[s] += each * weight[s]
        rest = sum(target[s] - 2 * sizes[s] for s in over)
        target.update({s: 2.0 * sizes[s] for s in over})
        open_yet -= over
    return target


@pytest.fixture(scope="module")
def rows():
    # Made-up documents: a source with most rows, a tiny one, one without words, a null source, odd texts.
    texts = ["", None, " \t\n", "a b c", "word " * 5000, "x"]
    own = [(i, "big", "w " * (i % 97)) for i in range(1500)]
    own += [(2000 + i, s, "w " * (3 * i)) for i, s in enumerate(["é", "z", None, "Z"] * 60)]
    own += [(3000 + i, "odd", t) for i, t in enumerate(texts)] + [(4000, "none", None), (4001, "none", "")]
    return own


def test_targets_and_words_taken(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "0 size", "1 target")
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(got) == len(rows)
    sizes, taken = Counter(), defaultdict(int)
    for doc_id, source, text in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert got[doc_id].size == n and 0 <= got[doc_id].copies <= 2
        sizes[source] += n
        taken[source] += n * got[doc_id].copies
    targets = step_by_step_targets(sizes)
    longest = {s: max(got[d].size for d, o, _ in rows if o == s) for s in sizes}
    for doc_id, source, _ in rows:
        assert got[doc_id].target == pytest.approx(targets[source]) and got[doc_id].source_size == sizes[source]
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= longest[source]
    assert abs(taken["big"] - targets["big"]) < 100
    assert {r.doc_id: r.copies for r in mix_sources(docs).collect()} == {d: r.copies for d, r in got.items()}


def test_shared_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a", "x y"), (None, "a", "z"), (1, "a", "q")], "doc_id long, source string, text string")
    assert sorted(r.size for r in mix_sources(docs).collect()) == [1, 3]
    assert mix_sources(docs.limit(0)).count() == 0


def test_texts_of_evenly_taken_sources_are_not_shuffled(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    mix = mix_sources(docs)
    copies = {r.doc_id: r.copies for r in mix.collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # The few sources can be broadcast, the list of documents can not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3000")
    try:
        mixed = mixed_rows(docs, mix)
        assert Counter(r.doc_id for r in mixed.collect()) == Counter(copies)
        plan = mixed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    union = next(i for i, line in enumerate(plan) if line.endswith("Union"))
    edge = plan[union + 1].index(":-")
    even = [line for line in plan[union + 1 :] if line[edge : edge + 1] == ":"]
    drawn = plan[union + 1 + len(even) :]
    assert any("FileScan" in line and "text#" in line for line in even)
    assert not any("hashpartitioning" in line for line in even)
    assert any("hashpartitioning" in line for line in drawn)
