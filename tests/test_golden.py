"""Eight hand-written posts with results worked out by hand.

All rows below are made up for the test.  They cover a post at midnight UTC
(clock hour 24), a time late on the last day of a month (stays in that month
after the +3 h shift), a December post, an author differing from a roster
name only by case, a phrase in the lexicon (never matches), and empty text.
"""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlens.plans import study
from cohortlens.session import checkpoint_root

STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then "
    "there these they this to was will with"
).split()

COMMENTS = [
    # comment_id, dump, author, subreddit, created_utc, score, body
    (1, "RC_2016-03", "alice", "news", "1456790400", 5, "The idiots are running"),
    (2, "RC_2016-03", "alice", "tech", "1459463400", -2, "bad apples"),
    (5, "RC_2016-03", "Alice", "news", "1456790400", 1, "cats cats"),
    (6, "RC_2017-12", "carol", "pets", "1512129600", -3, "a clown"),
    (8, "RC_2016-04", "dave", "pets", "1459512000", 0, ""),
]
SUBMISSIONS = [
    # submission_id, dump, author, subreddit, created_utc, score, title, selftext
    (3, "RS_2016-04", "alice", "news", "1459512000", 10, "Clowns", "cats and coins"),
    (4, "RS_2016-12", "bob", "tech", "1481803200", 4, "bad", "apples"),
    (7, "RS_2017-12", "carol", "news", "1512129600", 7, "coins !", ""),
]


def _write(folder: Path, name: str, columns: dict) -> None:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark):
    path = Path(checkpoint_root(spark)) / f"golden-{uuid.uuid4().hex[:8]}"
    path.mkdir(parents=True)
    c = list(zip(*COMMENTS))
    _write(path, "comments", {
        "comment_id": pa.array(c[0], pa.int64()), "dump": c[1], "author": c[2], "subreddit": c[3],
        "created_utc": c[4], "score": pa.array(c[5], pa.int32()), "body": c[6]})
    s = list(zip(*SUBMISSIONS))
    _write(path, "submissions", {
        "submission_id": pa.array(s[0], pa.int64()), "dump": s[1], "author": s[2], "subreddit": s[3],
        "created_utc": s[4], "score": pa.array(s[5], pa.int32()), "title": s[6], "selftext": s[7]})
    _write(path, "roster", {"line": ["u/alice", "u/bob", "u/bob", "u/ghost"]})
    _write(path, "lexicon", {"line": ["Idiots", "idiot", "clown", "bad apples"]})
    _write(path, "stop_words", {"word": STOP_WORDS})
    _write(path, "term_variants", {"vocabulary": ["Idiots"], "variant_of": ["idiot"],
                                    "category": ["insult"], "severity": pa.array([1], pa.int32())})
    _write(path, "topic_members", {"topic": ["pets"], "member_type": ["community"], "member": ["pets"]})
    _write(path, "study_periods", {"period": ["all"], "series": ["monthly"],
                                    "start_date": pa.array([0], pa.int32()).cast(pa.date32()),
                                    "end_date": pa.array([20000], pa.int32()).cast(pa.date32())})
    return str(path)


def rows(spark, name, folder, *cols):
    return {tuple(r[c] for c in cols) for r in getattr(study, name)(spark, folder).collect()}


def test_lexicon_rates(spark, folder):
    got = {(r.kind, r.community): (r.hits, r.tokens) for r in study.lexicon_rate_by_community(spark, folder).collect()}
    assert got == {("comment", "news"): (1, 6), ("comment", "tech"): (0, 2), ("comment", "pets"): (1, 2),
                   ("submission", "news"): (1, 5), ("submission", "tech"): (0, 2)}
    got = {(r.kind, r.cohort): (r.hits, r.tokens) for r in study.lexicon_rate_by_cohort(spark, folder).collect()}
    assert got == {("comment", "flagged"): (1, 6), ("submission", "flagged"): (1, 6),
                   ("comment", "baseline"): (1, 4), ("submission", "baseline"): (0, 1)}
    authors = {(r.kind, r.author): r.rate for r in study.lexicon_rate_by_author(spark, folder).collect()}
    assert authors[("comment", "Alice")] == 0.0  # a zero rate is a row
    assert ("comment", "dave") not in authors  # no tokens, no row


def test_scores(spark, folder):
    assert rows(spark, "score_by_community", folder, "community", "score") == {("news", 23), ("tech", 2), ("pets", -3)}
    assert rows(spark, "score_by_author", folder, "author", "score") == {
        ("alice", 13), ("bob", 4), ("Alice", 1), ("carol", 4), ("dave", 0)}


def test_hours_and_profiles(spark, folder):
    assert rows(spark, "posts_by_hour", folder, "kind", "cohort", "clock_hour", "n") == {
        ("comment", "flagged", 24, 1), ("comment", "flagged", 22, 1), ("submission", "flagged", 12, 2),
        ("comment", "baseline", 24, 1), ("comment", "baseline", 12, 2), ("submission", "baseline", 12, 1)}
    assert rows(spark, "hourly_profile", folder, "kind", "cohort", "hour", "pct") >= {
        ("comment", "flagged", 3, 50.0), ("comment", "flagged", 1, 50.0), ("submission", "flagged", 15, 100.0)}
    dates = rows(spark, "posts_by_date", folder, "kind", "cohort", "date", "n")
    assert {(str(d), n) for k, c, d, n in dates if c == "baseline"} == {
        ("2016-03-01", 1), ("2016-04-01", 1), ("2017-12-01", 1)}
    months = rows(spark, "posts_by_hour_month", folder, "kind", "cohort", "month", "clock_hour")
    assert ("comment", "flagged", "2016-03", 22) in months  # late on 31 March stays in March


def test_terms_and_words(spark, folder):
    flagged = {}
    for r in study.term_frequency(spark, folder).collect():
        if r.cohort == "flagged":
            flagged[r.stem] = flagged.get(r.stem, 0) + r.n
    assert flagged == {"appl": 2, "bad": 2, "cat": 1, "clown": 1, "coin": 1, "idiot": 1, "run": 1}
    words = {}
    for r in study.word_count_by_cohort(spark, folder).collect():
        words[r.cohort] = words.get(r.cohort, 0) + r.words
    assert words == {"flagged": 12, "baseline": 6}  # '!' is a word but not a token


def test_weighted_rates(spark, folder):
    got = {(r.kind, r.author): r.weighted for r in study.weighted_rate_by_author(spark, folder).collect()}
    assert got == pytest.approx({("comment", "alice"): 13 / 6, ("comment", "carol"): 2.0,
                                 ("submission", "alice"): 13 / 4})


def test_overlaps(spark, folder):
    got = rows(spark, "author_kind_overlap", folder, "cohort", "segment", "authors")
    assert got == {("flagged", "both", 1), ("flagged", "submission_only", 1), ("flagged", "comment_only", 0),
                   ("baseline", "both", 1), ("baseline", "comment_only", 2), ("baseline", "submission_only", 0)}
    for kind in ("comment", "submission"):
        assert {c for k, c in rows(spark, "shared_communities", folder, "kind", "community") if k == kind} == {"news"}
        assert {c for k, c in rows(spark, "flagged_only_communities", folder, "kind", "community") if k == kind} == {"tech"}


def test_lists(spark, folder):
    assert rows(spark, "clean_roster", folder, "author") == {("alice",), ("bob",), ("ghost",)}
    assert rows(spark, "stem_lexicon", folder, "stem", "n_tokens", "lines") == {
        ("idiot", 1, 2), ("clown", 1, 1), ("bad appl", 2, 1)}
    assert rows(spark, "active_flagged_authors", folder, "author") == {("alice",), ("bob",)}
