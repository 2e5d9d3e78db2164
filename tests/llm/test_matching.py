"""Fingerprints, near-duplicates and embedding links against plain versions on made-up rows."""

import hashlib
import random
import re

import numpy as np

from cohortlens.llm.embedding_duplicates import link_embeddings
from cohortlens.llm.fingerprints import anchors, compare_with_next, fingerprint, likeness, text_anchors
from cohortlens.llm.groups import components
from cohortlens.llm import near_duplicates
from cohortlens.llm.near_duplicates import group_near_duplicates


def roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(400 + i, 401 + i) for i in range(40)] + [(500, i) for i in range(501, 600)]
    nodes = {n for link in links for n in link}
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert {n: got.get(n, n) for n in nodes} == roots(nodes, links)


def test_anchors_depend_on_their_own_text_only():
    rng = random.Random(1)
    passage = prose(rng, 60)
    one, two = (dict(zip(*map(np.ndarray.tolist, anchors(before + passage + "end")))) for before in ("", prose(rng, 20)))
    shift = len(prose(random.Random(2), 20))
    inside = {p: h for p, h in one.items() if p < len(passage) - 16}
    assert len(inside) > 40 and all(two[p + shift] == h for p, h in inside.items())


def test_anchors_show_where_a_passage_lies(spark):
    """A short passage in two long texts is found at its place in each, and nothing else matches."""
    rng = random.Random(6)
    passage = prose(rng, 30)
    texts = [prose(rng, words) + " " + passage + " " + prose(rng, 3000) for words in (4000, 100)]
    rows = [(1, texts[0]), (2, texts[1]), (3, None), (4, ""), (5, "é"), (5, "é"), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' anchor", "0 position").repartition(3)
    found = text_anchors(docs).collect()
    one, two = ({r.anchor: r.position for r in found if r.doc_id == i} for i in (1, 2))
    shared = one.keys() & two.keys()
    assert len(shared) > 20
    assert {one[a] - two[a] for a in shared} == {texts[0].index(passage) - texts[1].index(passage)}
    assert {(r.position + texts[0].index(passage), r.anchor) for r in found if r.doc_id is None} <= {(p, a) for a, p in one.items()}
    assert [r.doc_id for r in found if r.doc_id and r.doc_id > 2] == [5, 5]
    assert text_anchors(docs.limit(0)).count() == 0


def test_anchors_match_their_definition():
    """Every stretch is looked at alone: a text of its 16 characters is an anchor at 0 or only by its whole hash."""
    rng = random.Random(7)
    text = prose(rng, 80)
    found = dict(zip(*map(np.ndarray.tolist, anchors(text)), strict=True))
    for at in range(len(text) - 15):
        alone = anchors(text[at : at + 16])[1].tolist()
        assert (found[at] in alone) if at in found else alone[0] not in found.values()


def test_short_texts_differ():
    """Each has a fingerprint of its own, also where no anchor lies in it."""
    rng = random.Random(2)
    texts = ["hello", "cat", "two words", "é"] + ["".join(rng.choices("abcdefgh ", k=rng.randrange(1, 30))) for _ in range(300)]
    prints = {t: fingerprint(t) for t in texts}
    assert all(prints.values()) and len(set(prints.values())) == len(set(texts))
    assert likeness(prints["hello"], prints["cat"]) == 0 and likeness(fingerprint(""), prints["cat"]) == 0


def test_comparison_with_the_next_document(spark):
    rng = random.Random(4)
    rows = [(i * 7, prose(rng, rng.randrange(1, 90))) for i in range(60)] + [(1000, None), (1001, ""), (1002, "é😀"), (1003, "x" * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' fingerprint").repartition(5)
    got = {r.doc_id: r for r in compare_with_next(docs).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == likeness(got[i].fingerprint, got[i].edited_fingerprint)
    assert compare_with_next(docs.limit(0)).count() == 0
    assert compare_with_next(docs.where("doc_id = 7")).count() == 1


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for group in range(12):
        words = prose(rng, rng.randrange(30, 160)).split()
        for _ in range(rng.randrange(1, 7)):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                own[rng.randrange(len(own))] = "edited"
            rows.append((len(rows), " ".join(own)))
    rows += [(900, None), (901, ""), (902, "?!"), (903, "two words"), (904, "Two, words."), (905, "word " * 20_000)]
    sets = {}
    for i, text in rows:
        w = re.findall(r"\w+", (text or "").lower()) or [text or ""]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    links = [(i, j) for i in sets for j in sets if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 key", "2 content", "3 bands")
    got = {r.doc_id: r for r in group_near_duplicates(docs).collect()}
    assert {i: r.group_id for i, r in got.items()} == roots(sets, links)
    assert all(r.kept == (i == r.group_id) for i, r in got.items())
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_behind_closer_texts_that_fail(spark):
    """Two linked texts, each among a dozen that agree with it more but share less than 0.8 of its stretches."""
    rng = random.Random(23)
    often, once = prose(rng, 100).split(), prose(rng, 150).split()
    rows = []
    for passage in (often, often[:40] + prose(rng, 18).split() + often[58:]):
        rows.append(passage * 20 + once)
        for _ in range(12):
            at = rng.randrange(5, 115)
            rows.append(passage * 20 + once[:at] + prose(rng, 26).split() + once[at + 26 :])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in group_near_duplicates(docs).collect()}
    assert got == {i: 0 if i == 13 else i for i in range(26)}


def test_clusters_of_many_blocks(spark, monkeypatch):
    """Groups that lie in several blocks are still linked, through any text and not only the first."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(31)
    base = prose(rng, 300).split()
    rows, words = [], list(base)
    for step in range(60):  # each text differs a little from the one before, the last ones wholly from the first
        rows.append((step, " ".join(words)))
        words[5 * step : 5 * step + 5] = prose(rng, 5).split()
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows + [(100, "another text of its own that nothing else resembles")], "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in group_near_duplicates(docs).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100}


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = []
    for group in range(40):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), (centre + 0.1 * rng.normal(size=16)).tolist(), int(group % 3)))
    rows += [(500 + k, rows[0][1], rows[0][2]) for k in range(3)]
    odd = [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, [None] * 16, 1), (604, rows[0][1], None), (605, [], 1), (606, [1.0, 2.0], 1)]
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (v @ v.T >= 0.98) & (labels[:, None] == labels)
    links = [(rows[i][0], rows[j][0]) for i, j in zip(*np.nonzero(near), strict=True) if i < j]
    expected = roots([r[0] for r in rows + odd], links)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 copies", "2 root")
    got = {r.vec_id: r for r in link_embeddings(table).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(got[r[0]].n_links == n - 1 for r, n in zip(rows, near.sum(axis=1), strict=True))
    assert all(got[r[0]].n_links == 0 for r in odd)
    assert link_embeddings(table.limit(0)).count() == 0
