"""Physical plans have the shape that keeps them fast at scale."""

import re

import pytest

from cohortlens.operators import terms
from cohortlens.plans import study

TEXT_REPORTS = ["lexicon_rate_by_author", "lexicon_rate_by_cohort", "term_frequency_by_month", "topic_trend"]
# Windows without partitioning are only allowed over lists bounded by the
# inputs' small tables (roster, lexicon, vocabulary).
BOUNDED_GLOBAL_WINDOWS = {"active_flagged_scores", "normalize_lexicon", "build_vocabulary"}


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def final_plan(df) -> str:
    """The executed physical plan (the final plan of adaptive execution)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return text


@pytest.mark.parametrize("name", ["posts_by_author", "lexicon_rate_by_cohort", "posts_by_hour", "cohort_totals"])
def test_roster_join_is_broadcast(spark, folder, name):
    plan = final_plan(getattr(study, name)(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", TEXT_REPORTS + ["token_table"])
def test_corpus_path_stays_in_the_jvm(spark, folder, name):
    plan = final_plan(getattr(study, name)(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def _indent(line: str) -> int:
    m = re.search(r"[A-Za-z]", line)
    return m.start() if m else 0


@pytest.mark.parametrize("name", ["term_frequency", "lexicon_rate_by_community", "term_trend", "content_token_table", "token_table"])
def test_stems_are_computed_after_token_aggregation(spark, folder, name):
    lines = final_plan(getattr(study, name)(spark, folder)).splitlines()
    # Every operator evaluating a stemming step has a hash aggregation of
    # tokens below it.
    stemming = [i for i, l in enumerate(lines) if "regexp_replace(_stem_work" in l]
    assert stemming
    for i in stemming:
        below = []
        for l in lines[i + 1:]:
            if _indent(l) <= _indent(lines[i]):
                break
            below.append(l)
        assert any("HashAggregate" in l for l in below), lines[i][:120]


@pytest.mark.parametrize("name", sorted(n for n in dir(study) if not n.startswith("_")
                                        and callable(getattr(study, n)) and getattr(getattr(study, n), "__module__", "") == study.__name__
                                        and n not in {"Study", "merge_dump_upsert", "flagged_lookalike_scoring"}))
def test_no_unpartitioned_window_over_corpus_data(spark, folder, name):
    plan = final_plan(getattr(study, name)(spark, folder))
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if m is not None and m.group(1).strip() == "":
            assert name in BOUNDED_GLOBAL_WINDOWS, line


def test_monthly_terms_stem_each_token_once(spark):
    """Counts of many months share one list of stems; stop words are left out by token."""
    counts = spark.createDataFrame(
        [("2016-02", "running", 2), ("2016-02", "runs", 1), ("2016-03", "runs", 4), ("2016-03", "the", 9)],
        "month string, token string, n long",
    )
    stems = spark.createDataFrame([("running", "run"), ("runs", "run"), ("the", "the")], "token string, stem string")
    stop_words = spark.createDataFrame([("the",)], "word string")
    found = terms.content_stem_counts(counts, stop_words, ["month"], stems)
    assert "regexp_replace" not in final_plan(found)
    assert sorted(map(tuple, found.collect())) == [("2016-02", "run", 3), ("2016-03", "run", 4)]
