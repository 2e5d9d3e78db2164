"""Approximate reports stay within their stated error against exact results."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import sketches
from cohortlens.plans import study


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_distinct_authors(spark, folder):
    est = {(r.kind, r.community): r.authors_est for r in study.approx_distinct_authors_by_community(spark, folder).collect()}
    lines = study.Study(spark, folder).lines
    exact = {(r.kind, r.community): r.n for r in lines.groupBy("kind", "community").agg(F.countDistinct("author").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 10:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_approx_rate_quantiles(spark, folder):
    rates = study.author_rates_by_cohort(spark, folder).toPandas()
    got = study.approx_rate_quantiles(spark, folder).collect()
    assert len(got) == 3 * rates.groupby(["kind", "cohort"]).ngroups
    for r in got:
        sample = sorted(rates[(rates.kind == r.kind) & (rates.cohort == r.cohort)].rate)
        n = len(sample)
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(sample) if v == r.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_approx_top_terms(spark, folder):
    exact = study.term_frequency(spark, folder).toPandas()
    got = study.approx_top_terms(spark, folder).toPandas()
    for (kind, cohort), g in exact.groupby(["kind", "cohort"]):
        total = g.n.sum()
        counts = dict(zip(g.stem, g.n))
        top = got[(got.kind == kind) & (got.cohort == cohort)]
        assert len(top) <= 100
        n100 = sorted(g.n, reverse=True)[min(99, len(g) - 1)]
        for stem, n_est in zip(top.stem, top.n_est):
            assert abs(n_est - counts[stem]) <= 0.001 * total
            assert counts[stem] >= n100 - 0.002 * total
        must = set(g[g.n > n100 + 0.002 * total].stem)
        assert must <= set(top.stem)


def test_heavy_hitters_bound_when_summaries_shrink(spark):
    # Made-up skewed stream of items: a few heavy ones and a long tail.
    rnd = random.Random(3)
    rows = [("g", f"heavy{i}") for i in range(5) for _ in range(400 * (i + 1))]
    rows += [("g", f"tail{rnd.randrange(3000)}") for _ in range(6000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "grp string, item string").repartition(4)
    capacity = 50
    est = {r.item: r.n for r in sketches.heavy_hitters(df, ["grp"], "item", capacity=capacity).collect()}
    truth = {}
    for _, item in rows:
        truth[item] = truth.get(item, 0) + 1
    bound = len(rows) / (capacity + 1)
    for item, n in truth.items():
        assert est.get(item, 0) <= n
        assert n - est.get(item, 0) <= bound
    assert all(f"heavy{i}" in est for i in range(5))
