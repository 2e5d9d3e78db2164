"""Phrases, shifts, networks, intervals and stored histories against plain versions."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
import porter_check
from compare import assert_same_rows
from cohortlens.operators import bootstrap, copies, history, networks, phrases, sessions, shifts
from cohortlens.session import fresh_folder
from cohortlens.sources import parts


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


def plain_usage(entries, lines):
    """``lines``: kind, cohort and texts of each line."""
    total, n, with_entry = Counter(), Counter(), Counter()
    for kind, cohort, texts in lines:
        own = Counter()
        for text in texts:
            stems = [porter_check.stem(t) for t in brute.tokens(text)]
            total[kind, cohort] += len(stems)
            for entry in entries:
                k = entry.split(" ")
                own[entry] += sum(stems[i : i + len(k)] == k for i in range(len(stems)))
        for entry, times in own.items():
            n[kind, cohort, entry] += times
            with_entry[kind, cohort, entry] += times > 0
    rows = []
    for kind, cohort, entry in itertools.product(("comment", "submission"), ("flagged", "baseline"), entries):
        key, words = (kind, cohort, entry), total[kind, cohort]
        rows.append((*key, entry.count(" ") + 1, n[key], with_entry[key], 1e6 * n[key] / words if words else None))
    return pd.DataFrame(rows, columns=["kind", "cohort", "stem", "n_tokens", "n", "lines", "per_million"]).round({"per_million": 6})


def test_overlapping_and_nested_phrases(spark):
    """Made-up text: phrases inside phrases, across fields, with marks between, and overlapping themselves."""
    lexicon = spark.createDataFrame([("red red",), ("Red red green",), ("green",), ("green blue",), ("red",), ("never met",)], "line string")
    rows = [
        ("comment", "flagged", "red red red GREEN, blue", None, None), ("comment", "flagged", None, None, None),
        ("comment", "baseline", "a green\nblue, green red", None, None), ("submission", "baseline", None, "so green", "blue red"),
        ("submission", "baseline", None, "so green", "blue red"),
    ]
    lines = spark.createDataFrame(rows, "kind string, cohort string, body string, title string, selftext string")
    entries = ["red red", "red red green", "green", "green blue", "red", "never met"]
    expected = plain_usage(entries, [(k, c, [t for t in texts if t]) for k, c, *texts in rows])
    assert_same_rows(expected, phrases.entry_usage(lines, lexicon).toPandas().round({"per_million": 6}))


def every_cut(counts, cost):
    """Greatest sum over all ways to cut a series, every day being a possible cut."""
    total = np.concatenate([[0], np.cumsum(counts)])
    best = [0.0]
    for j in range(1, len(total)):
        held = [total[j] - total[i] for i in range(j)]
        best.append(max(best[i] + (s * math.log(s / (j - i)) if s else 0) - cost for i, s in enumerate(held)))
    return best[-1]


def test_level_runs_are_the_best_cut():
    rng = np.random.default_rng(5)
    for _ in range(60):
        counts = np.concatenate([rng.poisson(rng.choice([0, 0.1, 2, 9]), rng.integers(1, 40)) for _ in range(4)])
        days = np.flatnonzero(counts)
        runs = shifts.level_runs(days, counts[days], len(counts), 4.0)
        assert [r[0] for r in runs] == [0, *(r[1] for r in runs[:-1])] and runs[-1][1] == len(counts)
        assert all(s == counts[a:b].sum() for a, b, s in runs)
        assert sum((s * math.log(s / (b - a)) if s else 0) - 4.0 for a, b, s in runs) == pytest.approx(every_cut(counts, 4.0), abs=1e-9)


def plain_groups(links):
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_linked_groups(spark):
    rng = random.Random(7)
    links = [(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(80)]
    links += [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(70)] + [("Hub", f"s{i}") for i in range(40)] + [("b", "a"), ("a", "b")]
    links = [(a, b) for a, b in links if a != b]
    got = {r.node: r.root for r in networks.linked_groups(spark.createDataFrame(links, "x string, y string").repartition(3)).collect()}
    assert got == plain_groups(links)
    assert networks.linked_groups(spark.createDataFrame([], "x string, y string")).count() == 0


def test_sessions_across_midnight(spark):
    """Pauses of exactly 1,800 seconds go on, also over midnight; equal times and null-like names count."""
    day = 86_400
    rows = [("a", day - 900, "x"), ("a", day + 900, "y"), ("a", day + 2700, "x"), ("a", day + 4501, "x"), ("a", day + 4501, "x"),
            ("a", 3 * day, ""), ("b", day - 900, "x"), ("b", day + 901, "x")]
    got = sessions.posting_sessions(spark.createDataFrame(rows, "author string, created_utc long, community string")).collect()
    assert sorted(map(tuple, got)) == [
        ("a", day - 900, day + 2700, 3, 2), ("a", day + 4501, day + 4501, 2, 1), ("a", 3 * day, 3 * day, 1, 1),
        ("b", day - 900, day - 900, 1, 1), ("b", day + 901, day + 901, 1, 1),
    ]


def test_interval_matches_a_plain_bootstrap(spark):
    """A few accounts write most of the text; blocks are small so that each cohort lies in several."""
    rng = np.random.default_rng(12)
    groups = {"flagged": 60, "baseline": 500}
    table = {c: np.stack([rng.binomial(t := (rng.pareto(1.2, n) * 50 + 5).astype(int), 0.03), t], axis=1) for c, n in groups.items()}
    rows = [("comment", c, f"{c}{i}", int(h), int(t)) for c, own in table.items() for i, (h, t) in enumerate(own)]
    authors = spark.createDataFrame([*rows, ("submission", "flagged", "alone", 1, 2)], "kind string, cohort string, author string, hits long, tokens long")
    sums = bootstrap.redrawn_sums(authors.where("kind = 'comment'"), 4000, block=40)
    got = np.array([r.difference for r in bootstrap.rate_difference(sums, "redraw").collect()])
    drawn = []
    for own in table.values():
        total = own[rng.integers(len(own), size=(40_000, len(own)))].sum(axis=1)
        drawn.append(total[:, 0] / total[:, 1])
    expected = drawn[0] - drawn[1]
    assert len(got) == 4000
    for lower, middle, upper in ((1, 2.5, 4), (45, 50, 55), (96, 97.5, 99)):
        low, high = np.percentile(expected, [lower, upper])
        assert low <= np.percentile(got, middle) <= high
    [row] = bootstrap.rate_difference_interval(authors, 500).collect()
    rates = {c: own[:, 0].sum() / own[:, 1].sum() for c, own in table.items()}
    assert (row.kind, row.flagged_authors, row.baseline_authors) == ("comment", 60, 500)
    assert row.difference == pytest.approx(rates["flagged"] - rates["baseline"]) and row.lower < row.difference < row.upper
    assert row == bootstrap.rate_difference_interval(authors.repartition(7), 500).first()


def dump(spark, kind, month, rows):
    return spark.createDataFrame([(kind, month, *r) for r in rows], "kind string, month string, author string, created_utc long, score int")


def test_activity_replaces_a_dump_that_comes_again(spark, monkeypatch):
    path, names = fresh_folder(spark, "activity-test"), spark.createDataFrame([("eve",)], "author string")
    january, february, may = 1454284799, 1454284800, 1462060800
    first = dump(spark, "comment", "2016-02", [("ann", january, 1), ("ann", february, None), ("eve", february, 5), ("bob", february, 2)])
    later = dump(spark, "comment", "2016-03", [("ann", february, 3), ("cat", february, 4)])
    state = lambda: sorted(tuple(r) for r in history.monthly_activity(spark, path).collect())
    history.add_activity(spark, path, first, names)
    history.add_activity(spark, path, later, names)
    expected = [("comment", "baseline", "2016-01", 1, 1, 1), ("comment", "baseline", "2016-02", 4, 3, 9), ("comment", "flagged", "2016-02", 1, 1, 5)]
    assert state() == expected
    history.add_activity(spark, path, first, names)
    assert state() == expected

    # A run that stops before it is logged changes nothing, and the next one makes up for it.
    corrected = dump(spark, "comment", "2016-02", [("eve", may, 7)])
    with monkeypatch.context() as patch:
        patch.setattr(history, "log_state", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.add_activity(spark, path, corrected, names)
    assert state() == expected
    history.add_activity(spark, path, corrected, names)
    assert state() == [("comment", "baseline", "2016-02", 2, 2, 7), ("comment", "flagged", "2016-05", 1, 1, 7)]
    history.add_activity(spark, path, corrected.limit(0), names, ["comment_2016-02"])
    assert state() == [("comment", "baseline", "2016-02", 2, 2, 7)]


def test_adding_a_dump_opens_no_files_of_other_months(spark):
    path, names = fresh_folder(spark, "activity-test"), spark.createDataFrame([("eve",)], "author string")
    history.add_activity(spark, path, dump(spark, "comment", "2016-02", [("ann", 1454284800, 1)]), names)
    kept = parts.current(spark, path).parts("shares")
    for name in kept.values():
        for file in Path(name).glob("*.parquet"):
            file.write_bytes(b"unreadable")  # so that any read of it fails
    history.add_activity(spark, path, dump(spark, "comment", "2016-05", [("ann", 1462060800, 1)]), names)
    assert history.monthly_activity(spark, path).count() == 2


def test_scores_as_of_any_month(spark):
    path = fresh_folder(spark, "versions-test")
    held = {"2016-02": [(1, 5), (2, None), (3, 1)], "2016-03": [(1, 5), (1, 4), (2, None)], "2016-04": [(1, 9), (2, 0)], "2016-06": [(1, None), (3, 1)]}
    as_rows = lambda months: spark.createDataFrame([("comment", m, *r) for m in months for r in held[m]], "kind string, month string, post_id long, score int")
    for months in (["2016-02", "2016-03"], ["2016-04"], ["2016-04"], ["2016-06"]):
        history.add_versions(spark, path, as_rows(months))
    versions = history.score_versions(spark, path)
    assert sorted((r.post_id, r.valid_from, r.valid_to, r.score) for r in versions.collect()) == [
        (1, "2016-02", "2016-04", 5), (1, "2016-04", "2016-06", 9), (1, "2016-06", None, None),
        (2, "2016-02", "2016-04", None), (2, "2016-04", None, 0), (3, "2016-02", None, 1),
    ]
    assert {r.post_id: r.score for r in history.scores_as_of(versions, "2016-05").collect()} == {1: 9, 2: 0, 3: 1}
    asked = spark.createDataFrame([("comment", 1, "2016-01"), ("comment", 1, "2016-03"), ("comment", 1, "2016-09"), ("comment", 8, "2016-03")], "kind string, post_id long, month string")
    got = history.with_scores_as_of(asked.withColumn("score", F.lit(-1)), versions).collect()
    assert sorted(((r.post_id, r.month, r.score) for r in got), key=str) == [(1, "2016-01", None), (1, "2016-03", 5), (1, "2016-09", None), (8, "2016-03", None)]
    with pytest.raises(ValueError):
        history.add_versions(spark, path, as_rows(["2016-02"]).withColumn("month", F.lit("2016-05")))


def plain_copies(names, lines):
    """``lines``: author, raw time and texts of each line."""
    posted = defaultdict(list)
    for author, raw, texts in lines:
        for text in {" ".join(brute.tokens(t)) for t in texts} - {""}:
            posted[text].append((author, int(raw) if re.fullmatch("[0-9]{1,12}", raw or "") else None))
    rows = []
    for text, by in posted.items():
        authors = {a for a, _ in by}
        if len(authors) > 1:
            utc, first = min(((t, a.encode()) for a, t in by if t is not None), default=(None, None))
            rows.append((text, text.count(" ") + 1, len(by), len(authors), len(authors & names), first and first.decode(), utc))
    return pd.DataFrame(rows, columns=["text", "tokens", "posts", "authors", "flagged_authors", "first_author", "first_utc"])


def test_copies_across_fields_and_odd_times(spark):
    """Made-up lines: marks and case differ, one line has a text twice, times tie, fail or are missing."""
    rows = [
        ("Zoe", "50", "Vote NOW!", None, None), ("ann", "50", None, "vote, now", "Vote now"), ("ann", "x", "vote\nnow", None, None),
        ("bob", None, "no time", None, None), ("ann", "1e3", None, None, "No time."), ("bob", "7", "alone", "?!", ""), ("bob", "8", "alone", None, None),
        ("é", "9", None, None, None), ("z", "60", "é 1", None, None), ("é", "60", "É... 1", None, None),
    ]
    lines = spark.createDataFrame(rows, "author string, raw_created_utc string, body string, title string, selftext string")
    expected = plain_copies({"ann"}, [(a, raw, [t for t in texts if t]) for a, raw, *texts in rows])
    assert len(expected) == 3
    roster = spark.createDataFrame([("ann",)], "author string")
    assert_same_rows(expected, copies.copied_texts(lines, roster).toPandas())
    assert copies.copied_texts(lines.limit(0), roster).count() == 0
