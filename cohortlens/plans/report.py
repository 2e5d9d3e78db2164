"""Every table behind the cohort comparison, produced in one run.

The dumps are scanned only to build a handful of *base* aggregates; each is
written to the run folder and read back, which cuts the lineage (a lost
executor never sends the job back to the raw dumps) and lets every figure
table reuse it:

===============  ===========================================  ============
base             key                                          scans
===============  ===========================================  ============
authors          kind, cohort, author -> posts, score          lines
tokens           kind, cohort, month, token -> n               text
stems            token -> stem                                tokens
terms            kind, cohort, month, stem -> n                tokens
places           kind, author, community -> hits, tokens       text
author_rates     kind, author -> hits, tokens, rate            places
community_rates  kind, community -> hits, tokens, rate         places
communities      kind, cohort, month, community -> n, score    lines
times            kind, cohort, date, clock_hour -> n           timed lines
words            kind, cohort, month -> words                  text
===============  ===========================================  ============

All figure and test tables are then small aggregations, windows and joins
over these bases.  ``write_report`` writes each table as Parquet under the
output folder and returns an index of what it wrote.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import stem_column
from cohortlens.operators import activity, cohorts, distribution, lexicon, overlap, temporal, terms
from cohortlens.operators.ranking import top_k, top_per_kind
from cohortlens.plans import study
from cohortlens.session import fresh_folder
from cohortlens.sources.dumps import accepted_posts, dump_lines
from cohortlens.sources.tables import study_tables

GROUP = ["kind", "cohort"]
TABLES_AT_ONCE = 6


def _keep(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_bases(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    t = study_tables(spark, folder)
    lines = dump_lines(t.comments, t.submissions)
    roster = cohorts.clean_roster(t.roster)
    cohort_lines = cohorts.label_cohort(lines, roster)
    timed = cohorts.label_cohort(accepted_posts(lines), roster)
    bases: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        bases[name] = _keep(spark, df, f"{root}/base/{name}")
        return bases[name]

    keep("authors", cohort_lines.groupBy(*GROUP, "author").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("bigint")).alias("score")
    ))
    keep("communities", cohort_lines.groupBy(*GROUP, "month", "community").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("bigint")).alias("score")
    ))
    keep("times", temporal.posts_by_hour_date(timed))
    keep("words", terms.word_count(cohort_lines, *GROUP, "month"))
    tokens = keep("tokens", lexicon.token_counts(cohort_lines, *GROUP, "month"))
    stems = keep("stems", stem_column(tokens.select("token").distinct()))
    keep("terms", terms.content_stem_counts(tokens, t.stop_words, [*GROUP, "month"], stems))
    hits = keep("hit_tokens", lexicon.stems_in_lexicon(stems, t.lexicon))
    places = keep("places", lexicon.probed_counts(lines, hits, "kind", "author", "community"))
    for key, name in (("author", "author_rates"), ("community", "community_rates")):
        sums = places.groupBy("kind", key).agg(F.sum("hits").alias("hits"), F.sum("tokens").alias("tokens"))
        keep(name, lexicon.with_rate(sums))
    return bases


def report_tables(spark: SparkSession, folder: str, bases: dict[str, DataFrame]) -> dict[str, DataFrame]:
    t = study_tables(spark, folder)
    roster = cohorts.clean_roster(t.roster)
    periods = t.study_periods
    months = temporal.trend_months(periods)
    out: dict[str, DataFrame] = {}

    # Who posts, where and how much.
    by_author = bases["authors"].select(*GROUP, "author", "n")
    out["posts_by_author"] = by_author
    out["cohort_totals"] = activity.cohort_totals(by_author)
    out["author_kind_overlap"] = overlap.author_kind_overlap(by_author)
    kinds = overlap.author_kinds(by_author)
    counts = kinds.groupBy("cohort", (F.col("comments") & F.col("submits")).alias("uses_both")).agg(
        F.count(F.lit(1)).alias("observed")
    )
    cells = spark.createDataFrame(
        [(c, b) for c in cohorts.COHORTS for b in (False, True)], "cohort string, uses_both boolean"
    )
    observed = cells.join(counts, ["cohort", "uses_both"], "left").fillna(0, ["observed"])
    out["chi_square_kind_use"] = distribution.chi_square(observed, [], "cohort", "uses_both")
    out["ecdf_post_counts_by_cohort"] = distribution.ecdf(
        by_author.select(*GROUP, F.col("n").alias("value")), GROUP, "value"
    )
    out["log_histogram_post_counts"] = distribution.log_histogram(
        by_author, GROUP, "n", *study.POST_COUNT_RANGE, study.HISTOGRAM_BINS
    )
    out["ks_post_counts"] = distribution.ks_two_sample(
        by_author, ["kind"], "n", "cohort", cohorts.FLAGGED, cohorts.BASELINE
    )

    communities = bases["communities"]
    by_community = communities.groupBy(*GROUP, "community").agg(F.sum("n").alias("n"))
    totals = by_community.groupBy(*GROUP).agg(F.sum("n").alias("_total"))
    top = top_k(by_community, GROUP, [F.col("n").desc(), F.col("community").asc()], study.TOP_COMMUNITIES)
    out["top_communities"] = top.join(totals, GROUP).select(
        *GROUP, F.col("rank").cast("int").alias("rank"), "community", "n",
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"),
    )
    out["shared_communities"] = overlap.shared_communities(by_community)
    out["flagged_only_communities"] = overlap.flagged_only_communities(by_community)
    flagged_months = communities.where(F.col("cohort") == cohorts.FLAGGED).select(
        "kind", "month", "community", "n"
    )
    flagged_totals = flagged_months.groupBy("kind").agg(F.sum("n").alias("_total"))
    top_m = top_k(
        flagged_months, ["kind", "month"], [F.col("n").desc(), F.col("community").asc()],
        study.TOP_COMMUNITIES_BY_MONTH,
    )
    out["top_communities_by_month"] = top_m.join(F.broadcast(flagged_totals), "kind").select(
        "kind", "month", F.col("rank").cast("int").alias("rank"), "community", "n",
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"),
    )
    chosen = t.topic_members.where(F.col("member_type") == "community")
    in_trend = flagged_months.join(months.select("month").distinct(), "month", "left_semi")
    line_totals = in_trend.groupBy("kind").agg(F.sum("n").alias("total"))
    members = chosen.select(F.col("member").alias("community")).distinct()
    out["community_trend"] = terms.zero_filled_trend(
        flagged_months.join(members, "community", "left_semi"),
        members, months, line_totals, "community",
    )
    groups = chosen.select("topic", F.col("member").alias("community")).distinct()
    group_counts = flagged_months.join(groups, "community").groupBy(
        "kind", "month", "topic"
    ).agg(F.sum("n").alias("n"))
    out["community_group_trend"] = terms.zero_filled_trend(
        group_counts, chosen.select("topic"), months, line_totals, "topic"
    )

    # When they post.
    times = bases["times"]
    by_hour = times.groupBy(*GROUP, "clock_hour").agg(F.sum("n").alias("n"))
    by_date = times.groupBy(*GROUP, "date").agg(F.sum("n").alias("n"))
    by_hour_month = times.groupBy(
        *GROUP, F.date_format("date", "yyyy-MM").alias("month"), "clock_hour"
    ).agg(F.sum("n").alias("n"))
    hourly = temporal.hourly_profile(by_hour)
    daily = temporal.daily_profile(by_date)
    hour_month = temporal.hour_month_profile(by_hour_month)
    daily_periods = temporal.periods_of(periods, "daily")
    out["hourly_profile"] = hourly
    out["daily_profile"] = daily
    out["hour_month_profile"] = hour_month
    out["daily_profile_by_period"] = temporal.slice_by_date(daily, daily_periods).select(
        "period", *GROUP, "date", "pct"
    )
    out["hour_month_profile_by_period"] = temporal.slice_by_month(hour_month, daily_periods).select(
        "period", *GROUP, "month", "hour", "pct"
    )
    for name, profile in (("ks_hourly_profiles", hourly), ("ks_daily_profiles", daily)):
        out[name] = distribution.ks_two_sample(
            profile, ["kind"], "pct", "cohort", cohorts.FLAGGED, cohorts.BASELINE
        )

    # What they write.
    rates = bases["author_rates"]
    rates_by_cohort = cohorts.label_cohort(rates, roster)
    pooled = rates_by_cohort.groupBy(*GROUP).agg(
        F.sum("hits").alias("hits"), F.sum("tokens").alias("tokens")
    )
    out["lexicon_rate_by_cohort"] = pooled.withColumn("rate", F.col("hits") / F.col("tokens")).withColumn(
        "pct", F.lit(100.0) * F.col("rate")
    )
    out["ks_lexicon_rates"] = distribution.ks_two_sample(
        rates_by_cohort, ["kind"], "rate", "cohort", cohorts.FLAGGED, cohorts.BASELINE
    )
    out["ecdf_author_rates_by_cohort"] = distribution.ecdf(
        rates_by_cohort.select(*GROUP, F.col("rate").alias("value")), GROUP, "value"
    )
    nonzero = lexicon.nonzero_rates(rates)
    out["ecdf_author_rates"] = distribution.ecdf(nonzero.select("kind", F.col("rate").alias("value")), ["kind"], "value")
    out["log_histogram_author_rates"] = distribution.log_histogram(
        rates, ["kind"], "rate", *study.RATE_RANGE, study.HISTOGRAM_BINS
    )
    counts_rates = rates_by_cohort.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("authors"), F.count_if(F.col("rate") == 0).alias("zero_authors")
    )
    medians = distribution.exact_median(rates_by_cohort.where(F.col("rate") > 0), GROUP, "rate")
    out["rate_summary"] = counts_rates.join(medians, GROUP, "left").select(
        *GROUP, "authors", "zero_authors",
        (F.col("zero_authors") / F.col("authors")).alias("zero_share"),
        F.col("median").alias("median_nonzero"),
    )
    author_scores = bases["authors"].groupBy("author").agg(F.sum("score").alias("score"))
    community_scores = communities.groupBy("community").agg(F.sum("score").alias("score"))
    weighted_authors = lexicon.weighted_rates(rates, author_scores, "author")
    weighted_communities = lexicon.weighted_rates(bases["community_rates"], community_scores, "community")
    out["top_weighted_authors"] = top_per_kind(
        weighted_authors, "author", "weighted", study.TOP_WEIGHTED, ["weighted", "rate", "score"]
    )
    out["top_weighted_communities"] = top_per_kind(
        weighted_communities, "community", "weighted", study.TOP_WEIGHTED, ["weighted", "rate", "score"]
    )
    out["top_lexicon_authors"] = top_per_kind(
        rates, "author", "rate", study.TOP_RATES, ["rate", "hits", "tokens"]
    )
    out["top_lexicon_communities"] = top_per_kind(
        bases["community_rates"], "community", "rate", study.TOP_RATES, ["rate", "hits", "tokens"]
    )
    out["ecdf_weighted_rates"] = distribution.ecdf(
        weighted_communities.select("kind", F.col("weighted").alias("value")), ["kind"], "value"
    )
    out["log_histogram_weighted_rates"] = distribution.log_histogram(
        weighted_communities, ["kind"], "weighted", *study.WEIGHTED_RANGE, study.HISTOGRAM_BINS
    )

    term_counts = bases["terms"]
    out["top_terms_by_month"] = terms.top_terms(term_counts, study.TOP_TERMS)
    words = terms.words_over_months(bases["words"], months)
    word_totals = words.where(F.col("cohort") == cohorts.FLAGGED).select(
        "kind", F.col("words").alias("total")
    )
    stems = t.topic_members.where(F.col("member_type") == "stem")
    flagged_terms = term_counts.where(F.col("cohort") == cohorts.FLAGGED).select("kind", "month", "stem", "n")
    chosen_stems = stems.select(F.col("member").alias("stem")).distinct()
    out["term_trend"] = terms.zero_filled_trend(
        flagged_terms.join(chosen_stems, "stem", "left_semi"),
        chosen_stems, months, word_totals, "stem",
    )
    topic_counts = flagged_terms.join(
        stems.select("topic", F.col("member").alias("stem")).distinct(), "stem"
    ).groupBy("kind", "month", "topic").agg(F.sum("n").alias("n"))
    out["topic_trend"] = terms.zero_filled_trend(
        topic_counts, stems.select("topic"), months, word_totals, "topic"
    )
    return out


def write_report(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Build the bases once, write every report table below ``out_dir`` and
    return an index (``table``, ``rows``, ``path``)."""
    bases = build_bases(spark, folder, out_dir)

    def write(table: tuple[str, DataFrame]) -> tuple[str, int, str]:
        name, df = table
        path = f"{out_dir}/{name}"
        return name, _keep(spark, df, path).count(), path

    # Most tables are small; written one after another they would leave most cores idle.
    with ThreadPool(TABLES_AT_ONCE) as pool:
        index = pool.map(write, report_tables(spark, folder, bases).items(), chunksize=1)
    return spark.createDataFrame(index, "table string, rows long, path string")


def cohort_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    return write_report(spark, folder, fresh_folder(spark, "report"))
