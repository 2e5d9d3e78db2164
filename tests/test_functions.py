"""Column functions and statistical building blocks on small, built inputs."""

import random

import pandas as pd
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import porter_check
from cohortlens.functions.text import porter_stem, stem_column, tokens, whitespace_words
from cohortlens.functions.time import local_hour, time_keys
from cohortlens.operators import distribution
from cohortlens.operators.cohorts import clean_roster

PORTER_VECTORS = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "feed": "feed",
    "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "hopping": "hop", "falling": "fall",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat",
    "generalizations": "gener", "oscillators": "oscil", "police": "polic",
    "hillary": "hillari", "cryptocurrency": "cryptocurr", "idiots": "idiot",
    "running": "run", "are": "ar", "the": "the", "archaeology": "archaeolog",
    "sensibility": "sensibl", "ab": "ab", "x1y": "x1y", "ça": "ça",
}


def stems_of(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "token string")
    plain = dict(df.select("token", porter_stem(F.col("token")).alias("s")).collect())
    staged = {r.token: r.stem for r in stem_column(df).collect()}
    return plain, staged


def test_porter_vectors(spark):
    plain, staged = stems_of(spark, list(PORTER_VECTORS))
    for word, expected in PORTER_VECTORS.items():
        assert plain[word] == expected, word
        assert staged[word] == expected, word


SYLLABLES = ["a", "e", "i", "o", "u", "y", "b", "c", "l", "s", "t", "n", "r", "yy", "ee"]
SUFFIXES = ["", "s", "ies", "sses", "ed", "eed", "ing", "ational", "tional", "izer", "bli", "alli",
            "logi", "ization", "ousness", "icate", "ative", "alize", "ical", "ness", "ement",
            "ment", "ent", "sion", "tion", "ion", "ate", "iti", "ous", "ive", "ize", "e", "ll", "y"]

word = st.builds(
    lambda parts, suffix: "".join(parts) + suffix,
    st.lists(st.sampled_from(SYLLABLES), min_size=1, max_size=6),
    st.sampled_from(SUFFIXES),
)


def test_porter_matches_plain_python_on_generated_words(spark):
    rnd = random.Random(7)
    words = sorted({
        "".join(rnd.choice(SYLLABLES) for _ in range(rnd.randint(1, 6))) + rnd.choice(SUFFIXES)
        for _ in range(20000)
    })
    plain, staged = stems_of(spark, words)
    bad = [w for w in words if not (plain[w] == staged[w] == porter_check.stem(w))]
    assert bad == []


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(word, min_size=1, max_size=40, unique=True))
def test_porter_matches_plain_python_property(spark, words):
    plain, staged = stems_of(spark, words)
    for w in words:
        assert plain[w] == staged[w] == porter_check.stem(w), w


def test_tokens_unicode(spark):
    # Made-up text mixing scripts, accents, a ligature and a zero-width space.
    text = "The IDIOTS, don't! ΣΟΦΟΣ 東京 été x" + "a" * 256 + " ok2 ﬁne​z"
    row = spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t")).alias("k")).first()
    # Combining accents (Mn) split tokens; a 256-letter run is dropped.
    assert row.k == ["the", "idiots", "don", "t", "σοφος", "東京", "e", "té", "ok2", "ﬁne", "z"]


def test_tokens_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",)], "t string")
    got = [r.k for r in df.select(tokens(F.col("t")).alias("k")).collect()]
    assert got == [None, [], []]


def test_whitespace_words(spark):
    df = spark.createDataFrame(
        [("a b\tc\nd\re\ff",), ("!",), ("a b",), ("",), (None,), ("  x  ",)], "t string"
    )
    got = [r.n for r in df.select(whitespace_words(F.col("t")).alias("n")).collect()]
    assert got == [6, 1, 1, 0, 0, 1]


def test_time_keys(spark):
    df = spark.createDataFrame([(1456790400,), (1539392400,), (1456792200,)], "e long")
    keys = time_keys(F.col("e"))
    rows = df.select(*[c.alias(n) for n, c in keys.items()]).collect()
    assert tuple(rows[0]) == (24, "24", "24 01 03 2016", "24 03 2016", "01 03 2016", "2016 03 01")
    assert rows[1].key_hour_date == "01 13 10 2018"
    assert rows[2].clock_hour == 24
    hours = df.select(local_hour(F.lit(24)).alias("h"), local_hour(F.lit(21)).alias("g")).first()
    assert (hours.h, hours.g) == (3, 0)


def test_clean_roster(spark):
    # Made-up account names.
    lines = ["u/ann", "u/Ann ", "ann\r", " u/bob\t", "u/", "", "U/carl", "u/u/dan", "u/ann"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(r.author for r in clean_roster(df).collect())
    assert got == ["Ann", "U/carl", "ann", "bob", "u/dan"]


def test_ecdf_with_ties(spark):
    df = spark.createDataFrame([("k", v) for v in [1.0, 2.0, 2.0, 5.0]] + [("one", 3.0)], "g string, value double")
    got = sorted((r.g, r.value, r.cdf) for r in distribution.ecdf(df, ["g"], "value").collect())
    assert got == [("k", 1.0, 0.0), ("k", 2.0, 1 / 3), ("k", 2.0, 2 / 3), ("k", 5.0, 1.0), ("one", 3.0, None)]


def test_ecdf_large_ties_are_chunked(spark, monkeypatch):
    monkeypatch.setattr(distribution, "ECDF_CHUNK_ROWS", 7)
    values = [0.0] * 50 + [float(i) for i in range(1, 31)]
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([("k", v) for v in values], "g string, value double")
    got = sorted((r.value, r.cdf) for r in distribution.ecdf(df, ["g"], "value").collect())
    expected = [(v, i / (len(values) - 1)) for i, v in enumerate(sorted(values))]
    assert [v for v, _ in got] == [v for v, _ in expected]
    assert [c for _, c in got] == pytest.approx([c for _, c in expected])


def test_cumulative_sums_across_buckets(spark):
    rows = [("a", float(i), 1) for i in range(500)] + [("b", float(i), 2) for i in range(0, 100, 3)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r.g, r.v): r.cum_w for r in distribution.cumulative_sums(df, ["g"], "v", ["w"], buckets=16).collect()}
    assert got[("a", 0.0)] == 1 and got[("a", 499.0)] == 500 and got[("a", 250.0)] == 251
    assert got[("b", 99.0)] == 2 * 34


def test_ks_vector(spark):
    rows = [("k", "x", float(v)) for v in [1, 2, 2, 3]] + [("k", "y", float(v)) for v in [2, 3, 4, 5]]
    df = spark.createDataFrame(rows, "g string, side string, v double")
    r = distribution.ks_two_sample(df, ["g"], "v", "side", "x", "y").first()
    assert (r.n1, r.n2, r.d) == (4, 4, 0.5)
    assert r.p == pytest.approx(0.534416, abs=1e-6)
    same = distribution.ks_two_sample(
        df.where("side = 'x'").unionByName(df.where("side = 'x'").withColumn("side", F.lit("y"))),
        ["g"], "v", "side", "x", "y",
    ).first()
    assert same.d == 0.0 and same.p == 1.0


def test_exact_median(spark):
    df = spark.createDataFrame([("odd", v) for v in [5.0, 1.0, 3.0]] + [("even", v) for v in [4.0, 1.0, 2.0, 2.0]],
                               "g string, v double")
    got = dict((r.g, r.median) for r in distribution.exact_median(df, ["g"], "v").collect())
    assert got == {"odd": 3.0, "even": 2.0}


def test_log_histogram_vector(spark):
    df = spark.createDataFrame([("k", v) for v in [0.0, 1e-7, 1e-6, 0.001, 0.5, 1.0]], "g string, v double")
    got = {r.bin: r.n for r in distribution.log_histogram(df, ["g"], "v", 1e-6, 1.0).collect()}
    assert len(got) == 49
    assert {b: n for b, n in got.items() if n} == {1: 1, 25: 1, 47: 1, 49: 1}


@pytest.mark.parametrize(
    "table, statistic, p",
    [([[10, 20], [30, 40]], 0.446429, 0.504036), ([[53, 123], [17200208, 16554928]], 29.764246, 4.879e-8)],
)
def test_chi_square_vectors(spark, table, statistic, p):
    rows = [(r, c, table[r][c]) for r in range(2) for c in range(2)]
    df = spark.createDataFrame(rows, "r int, c int, observed long")
    out = distribution.chi_square(df, [], "r", "c").first()
    assert out.statistic == pytest.approx(statistic, abs=1e-6)
    assert out.p_value == pytest.approx(p, rel=1e-3)
    assert out.dof == 1 and out.critical == pytest.approx(3.841459, abs=1e-6)


def test_chi_square_of_larger_tables(spark):
    """Published critical values, and tables of different sizes in one run."""
    tables = {
        "2x3": [[10, 20, 30], [20, 20, 20]], "2x24": [[5 + i % 3 for i in range(24)], [7] * 24],
        "11x11": [[1 + (i * j) % 4 for i in range(11)] for j in range(11)], "1x3": [[4, 5, 6]],
    }
    rows = [(t, r, c, n) for t, cells in tables.items() for r, line in enumerate(cells) for c, n in enumerate(line)]
    got = distribution.chi_square(spark.createDataFrame(rows, "t string, r int, c int, observed long"), ["t"], "r", "c").collect()
    assert len(got) == len(rows)
    tests = {r.t: r for r in got}
    assert (tests["2x3"].dof, tests["2x3"].reject) == (2, False)
    assert tests["2x3"].statistic == pytest.approx(16 / 3) and tests["2x3"].p_value == pytest.approx(math.exp(-8 / 3), abs=1e-12)
    for name, dof, critical in (("2x3", 2, 5.991465), ("2x24", 23, 35.172462), ("11x11", 100, 124.342113)):
        assert tests[name].dof == dof and tests[name].critical == pytest.approx(critical, abs=1e-6)
    one = tests["1x3"]
    assert (one.dof, one.statistic, one.p_value, one.critical, one.reject) == (0, None, None, None, None)


def test_parse_time_keys_round_trip(spark):
    from cohortlens.functions.time import parse_time_key, series_month_label

    df = spark.createDataFrame([(1456790400,), (1539392400,), (1517443199,)], "e long")
    keys = time_keys(F.col("e"))
    rows = df.select(
        keys["clock_hour"].alias("h"),
        parse_time_key(keys["key_hour_date"], "HH dd MM yyyy").alias("a"),
        parse_time_key(keys["key_hour_month"], "HH MM yyyy").alias("b"),
        parse_time_key(keys["key_ymd"], "yyyy MM dd").alias("c"),
        series_month_label(F.lit("2016-03")).alias("label"),
    ).collect()
    first = rows[0]
    assert (first.a.clock_hour, str(first.a.date), first.a.month) == (24, "2016-03-01", "2016-03")
    assert (first.b.clock_hour, first.b.date, first.b.month) == (24, None, "2016-03")
    assert str(first.c.date) == "2016-03-01" and first.label == "03-2016"
    assert rows[2].a.clock_hour == rows[2].h == 23
