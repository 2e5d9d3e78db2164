"""Closer comparisons of flagged accounts with everyone else.

Like the reports in ``cohortlens.plans.study``, each function takes a
``SparkSession`` and the folder holding the input tables, or the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import utc_date
from cohortlens.operators import cohorts, distribution, lexicon, lookalike, terms
from cohortlens.operators.cohorts import BASELINE, FLAGGED
from cohortlens.plans.study import Study, author_rates_by_cohort, lexicon_rate_by_community, posts_by_author, term_frequency
from cohortlens.session import saved
from cohortlens.sources.dumps import accepted_posts

FOLDS = 5
#: A link and the site it leads to.  Only the scheme is consumed, so that links inside links count.
LINK = r"(?i)https?://(?=([a-z0-9.-]*))"


def _sum_if(cohort: str, value: str = "n") -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("cohort") == cohort, F.col(value))), F.lit(0))


def ks_lexicon_rates_by_community(spark: SparkSession, folder: str) -> DataFrame:
    """KS test per kind: rates of communities with more flagged than other lines against all others."""
    flagged = F.count_if(F.col("cohort") == FLAGGED)
    side = F.when(flagged * 2 > F.count("*"), FLAGGED).otherwise(BASELINE).alias("side")
    sides = Study(spark, folder).cohort_lines.groupBy("kind", "community").agg(side)
    rates = lexicon_rate_by_community(spark, folder).join(sides, ["kind", "community"])
    return distribution.ks_two_sample(rates, ["kind"], "rate", "side", FLAGGED, BASELINE)


def distinctive_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How much more the flagged cohort uses each stem, with Yates' chi-square statistic."""
    counts = term_frequency(spark, folder).groupBy("kind", "stem").agg(
        _sum_if(FLAGGED).alias("flagged_n"), _sum_if(BASELINE).alias("baseline_n")
    )
    counts = saved(counts, "stem-counts")
    totals = counts.groupBy("kind").agg(F.sum("flagged_n").alias("_f"), F.sum("baseline_n").alias("_b"))
    f, b, all_f, all_b = (F.col(c).cast("double") for c in ("flagged_n", "baseline_n", "_f", "_b"))
    cells = [
        (observed, F.try_divide(row * column, all_f + all_b))
        for row, one in ((all_f, f), (all_b, b))
        for observed, column in ((one, f + b), (row - one, all_f + all_b - f - b))
    ]
    # A cell with an expected count of 0 makes its term null, and so the sum.
    parts = [F.try_divide(F.pow(F.greatest(F.abs(o - e) - 0.5, F.lit(0.0)), F.lit(2.0)), e) for o, e in cells]
    return counts.join(totals, "kind").select(
        "kind", "stem", "flagged_n", "baseline_n",
        F.try_divide(F.try_divide(f, all_f), F.try_divide(b, all_b)).alias("ratio"),
        reduce(lambda x, y: x + y, parts).alias("statistic"),
    )


def matched_rate_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Authors, mean rate and variance of both cohorts per kind and activity stratum.

    Stratum k holds the authors with 2^k to 2^(k+1) - 1 posts of the kind."""
    rates = author_rates_by_cohort(spark, folder)
    posts = posts_by_author(spark, folder).select("kind", "author", (F.length(F.bin("n")) - 1).alias("stratum"))

    def of(cohort: str) -> list[F.Column]:
        rate = F.when(F.col("cohort") == cohort, F.col("rate"))
        return [
            F.count(rate).alias(f"{cohort}_authors"),
            F.avg(rate).alias(f"{cohort}_rate"),
            F.coalesce(F.var_samp(rate), F.lit(0.0)).alias(f"{cohort}_variance"),
        ]

    return rates.join(posts, ["kind", "author"]).groupBy("kind", "stratum").agg(*of(FLAGGED), *of(BASELINE))


def matched_rate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon rates of flagged authors and of baseline authors who post about as much."""
    nf, nb = F.col("flagged_authors"), F.col("baseline_authors")
    matched = (nf > 0) & (nb > 0)
    error = nf * nf * (F.col("flagged_variance") / nf + F.try_divide(F.col("baseline_variance"), nb))
    sums = matched_rate_strata(spark, folder).groupBy("kind").agg(
        F.sum(F.when(matched, nf)).alias("flagged"),
        F.sum(F.when(matched, nb)).alias("baseline"),
        F.sum(F.when(matched, 0).otherwise(nf)).alias("unmatched_flagged"),
        F.sum(F.when(matched, nf * F.col("flagged_rate"))).alias("_f"),
        F.sum(F.when(matched, nf * F.col("baseline_rate"))).alias("_b"),
        F.sum(F.when(matched, error)).alias("_e"),
    )
    return sums.where("flagged > 0").select(
        "kind", F.col("flagged").alias("flagged_authors"), F.col("baseline").alias("baseline_authors"), "unmatched_flagged",
        (F.col("_f") / F.col("flagged")).alias("flagged_rate"),
        (F.col("_b") / F.col("flagged")).alias("baseline_rate"),
        (F.sqrt("_e") / F.col("flagged")).alias("std_error"),
    )


def linked_sites_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Sites that each cohort links to: links, posts and authors with them, percent of all posts."""
    lines = Study(spark, folder).cohort_lines
    found = F.concat(*[
        F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(LINK), F.lit(1)) for c in ("body", "title", "selftext")
    ])
    sites = F.filter(F.transform(found, lambda s: F.regexp_replace(F.lower(s), r"\.+$", "")), lambda s: s != "")
    per_line = lines.select("kind", "cohort", "author", sites.alias("sites")).select(
        "kind", "cohort", "author", "sites", F.explode(F.array_distinct("sites")).alias("site")
    )
    links = F.size(F.filter("sites", lambda s: s == F.col("site")))
    by_author = per_line.groupBy("kind", "cohort", "site", "author").agg(
        F.sum(links).alias("links"), F.count("*").alias("posts")
    )
    totals = lines.groupBy("kind", "cohort").agg(F.count("*").alias("_all"))
    by_site = by_author.groupBy("kind", "cohort", "site").agg(
        F.sum("links").alias("links"), F.sum("posts").alias("posts"), F.count("*").alias("authors")
    )
    return by_site.join(totals, ["kind", "cohort"]).select(
        "kind", "cohort", "site", "links", "posts", "authors", (F.lit(100.0) * F.col("posts") / F.col("_all")).alias("pct")
    )


def flagged_account_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of flagged accounts that posted in the same community on the same day.

    Only accounts of the roster are paired, so its length bounds the result."""
    s = Study(spark, folder)
    days = saved(
        cohorts.flagged_lines(accepted_posts(s.lines), s.roster).where("community != ''")
        .select("author", "community", utc_date(F.col("created_utc")).alias("date")).distinct(),
        "flagged-days",
    )
    sizes = days.groupBy("author").agg(F.count("*").alias("n"))
    pairs = (
        days.withColumnRenamed("author", "author_a").join(days.withColumnRenamed("author", "author_b"), ["community", "date"])
        .where("author_a < author_b").groupBy("author_a", "author_b").agg(F.count("*").alias("shared"))
    )
    return pairs.join(sizes.toDF("author_a", "_a"), "author_a").join(sizes.toDF("author_b", "_b"), "author_b").select(
        "author_a", "author_b", "shared", (F.col("shared") / (F.col("_a") + F.col("_b") - F.col("shared"))).alias("similarity")
    )


def lookalike_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the lookalike model ranks flagged accounts that it was never told about.

    Each fold of the active flagged accounts is taken off the roster before
    features are built.  ``percentile`` is the share of baseline authors with a
    lower score, ties counting half."""
    s = Study(spark, folder)
    behaviour = saved(
        lookalike.author_behaviour(s.lines, lexicon.author_lexicon_rate(s.lines, s.lexicon)), "author-behaviour"
    )
    visits = saved(lookalike.community_visits(s.lines), "community-visits")
    # Bounded by the roster, so one window numbers all of them.
    number = F.row_number().over(Window.orderBy("author")) - 1
    active = saved(
        s.roster.join(behaviour.select("author"), "author", "left_semi").select("author", (number % FOLDS).alias("fold")),
        "active-flagged",
    )
    scores = []
    for fold in range(FOLDS):
        known = active.where(F.col("fold") != fold).select("author")
        if known.isEmpty():
            continue
        features = saved(lookalike.author_features(behaviour, visits, known), "fold-features")
        scored = lookalike.score_authors(lookalike.fit_lookalike(features), features)
        judged = scored.join(active, "author", "left").where(F.col("fold").isNull() | (F.col("fold") == fold))
        scores.append(judged.select(
            F.lit(fold).alias("fold"), "author", "score", F.col("fold").isNull().cast("long").alias("baseline")
        ))
    if not scores:
        return active.select("author", "fold", F.lit(None).cast("double").alias("percentile"))
    scored = saved(reduce(DataFrame.unionByName, scores), "fold-scores")
    ranks = distribution.cumulative_sums(
        scored.groupBy("fold", "score").agg(F.sum("baseline").alias("c")), ["fold"], "score", ["c"]
    )
    totals = scored.groupBy("fold").agg(F.sum("baseline").alias("_all"))
    below = F.col("cum_c") - F.col("c") / 2
    placed = scored.where("baseline = 0").join(ranks, ["fold", "score"]).join(totals, "fold").select(
        "author", F.try_divide(below, F.col("_all")).alias("percentile")
    )
    return active.join(placed, "author", "left").select("author", "fold", "percentile")


def lookalike_fold_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean percentile of each fold of the held-out accounts, and of all of them (``fold`` 'all')."""
    judged = lookalike_holdout_evaluation(spark, folder)
    return judged.rollup("fold").agg(F.count("*").alias("accounts"), F.avg("percentile").alias("percentile")).select(
        F.coalesce(F.col("fold").cast("string"), F.lit("all")).alias("fold"), "accounts", "percentile"
    )


def term_trend_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The trends of ``term_trend_baseline`` as one series for each cohort."""
    freq = F.array(*[F.struct(F.lit(c).alias("cohort"), F.col(f"{c}_freq").alias("freq")) for c in (FLAGGED, BASELINE)])
    both = term_trend_baseline(spark, folder)
    return both.select("kind", "period", "month", "series", "name", F.inline(freq))


def term_trend_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly frequency of the chosen stems and topics in both cohorts' text, zero-filled."""
    from cohortlens.operators.temporal import trend_months

    s = Study(spark, folder)
    months = trend_months(s.tables.study_periods)
    chosen = s.tables.topic_members.where("member_type = 'stem'")
    series = chosen.select(F.lit("stem").alias("series"), F.col("member").alias("name"), F.col("member").alias("stem")).unionByName(
        chosen.select(F.lit("topic").alias("series"), F.col("topic").alias("name"), F.col("member").alias("stem"))
    ).distinct()
    counts = (
        terms.term_frequency(s.cohort_lines, s.stop_words, "kind", "cohort", "month").join(series, "stem")
        .groupBy("kind", "month", "series", "name")
        .agg(_sum_if(FLAGGED).alias("flagged_n"), _sum_if(BASELINE).alias("baseline_n"))
    )
    words = terms.words_over_months(terms.word_count(s.cohort_lines, "kind", "cohort", "month"), months).groupBy("kind").agg(
        _sum_if(FLAGGED, "words").alias("_flagged"), _sum_if(BASELINE, "words").alias("_baseline")
    )
    grid = terms.kinds_frame(spark).crossJoin(months).crossJoin(series.select("series", "name").distinct())  # three short lists
    filled = grid.join(counts, ["kind", "month", "series", "name"], "left").join(words, "kind", "left").fillna(
        0, ["flagged_n", "baseline_n"]
    )
    return filled.select(
        "kind", "period", "month", "series", "name",
        "flagged_n", F.try_divide("flagged_n", "_flagged").alias("flagged_freq"),
        "baseline_n", F.try_divide("baseline_n", "_baseline").alias("baseline_freq"),
    )
