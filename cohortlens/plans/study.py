"""The study's reports, one function per report.

Every function takes a ``SparkSession`` and the folder holding the input
tables, or the tables themselves: ``cohortlens.sources.tables`` gives them for
chosen kinds and months, or from an archive of JSON dumps.  It returns a
DataFrame; the caller decides whether to collect, write or chain it.  The building blocks
are the operators in ``cohortlens.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import (
    activity, cohorts, distribution, lexicon, lookalike, overlap, sketches, temporal, terms,
)
from cohortlens.operators.ranking import top_k, top_per_kind
from cohortlens.sources.dumps import accepted_posts, dump_lines, rejected_lines
from cohortlens.session import fresh_folder, saved
from cohortlens.sources import store
from cohortlens.sources.tables import study_tables
from cohortlens.functions.time import time_keys

# Sizes of the ranked reports.
TOP_RATES = 25
TOP_WEIGHTED = 10
TOP_COMMUNITIES = 10
TOP_COMMUNITIES_BY_MONTH = 25
TOP_TERMS = 25

# Ranges of the log-spaced histograms.
RATE_RANGE = (1e-6, 1.0)
WEIGHTED_RANGE = (1e-5, 1e5)
POST_COUNT_RANGE = (1.0, 1e4)
HISTOGRAM_BINS = 49


class Study:
    """Lazily built shared inputs of the reports over one table folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = study_tables(spark, folder)

    @property
    def lines(self) -> DataFrame:
        return dump_lines(self.tables.comments, self.tables.submissions)

    @property
    def roster(self) -> DataFrame:
        return cohorts.clean_roster(self.tables.roster)

    @property
    def cohort_lines(self) -> DataFrame:
        return cohorts.label_cohort(self.lines, self.roster)

    @property
    def flagged_lines(self) -> DataFrame:
        return cohorts.flagged_lines(self.lines, self.roster)

    @property
    def timed_cohort_lines(self) -> DataFrame:
        timed = accepted_posts(self.lines)
        return cohorts.label_cohort(timed, self.roster)

    @property
    def stop_words(self) -> DataFrame:
        return self.tables.stop_words

    @property
    def lexicon(self) -> DataFrame:
        return self.tables.lexicon


# ---------------------------------------------------------------- ingestion

def ingest_post_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_posts(Study(spark, folder).lines)


def quarantine_bad_posts(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_lines(Study(spark, folder).lines)


def post_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    posts = ingest_post_dumps(spark, folder)
    keys = time_keys(F.col("created_utc"))
    return posts.select(
        "kind", "post_id", "created_utc",
        *[col.alias(name) for name, col in keys.items()],
    )


# ------------------------------------------------------------------- lists

def clean_roster(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).roster


def normalize_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.normalize_lexicon(Study(spark, folder).lexicon)


def stem_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.stem_lexicon(Study(spark, folder).lexicon)


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.build_vocabulary(Study(spark, folder).tables.term_variants)


def vocabulary_diff(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return lexicon.vocabulary_diff(
        lexicon.build_vocabulary(s.tables.term_variants), lexicon.stem_lexicon(s.lexicon)
    )


# ----------------------------------------------------------------- scores

def score_by_community(spark: SparkSession, folder: str) -> DataFrame:
    return activity.score_by(Study(spark, folder).lines, "community")


def score_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return activity.score_by(Study(spark, folder).lines, "author")


def score_by_author_kind(spark: SparkSession, folder: str) -> DataFrame:
    return activity.score_by(Study(spark, folder).lines, "kind", "author")


def combined_author_score(spark: SparkSession, folder: str) -> DataFrame:
    return activity.combined_author_score(Study(spark, folder).lines)


def active_flagged_authors(spark: SparkSession, folder: str) -> DataFrame:
    return activity.active_authors(Study(spark, folder).flagged_lines)


def active_flagged_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = activity.combined_author_score(Study(spark, folder).flagged_lines)
    return activity.rank_by_score(scores).select(
        "rank", "author", "comment_score", "submission_score", "score"
    )


# ------------------------------------------------------------ post counts

def posts_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return activity.count_lines(Study(spark, folder).cohort_lines, "kind", "cohort", "author")


def posts_by_community(spark: SparkSession, folder: str) -> DataFrame:
    return activity.count_lines(Study(spark, folder).cohort_lines, "kind", "cohort", "community")


def posts_by_community_month(spark: SparkSession, folder: str) -> DataFrame:
    return activity.count_lines(
        Study(spark, folder).cohort_lines, "kind", "cohort", "month", "community"
    )


def flagged_posts_by_community(spark: SparkSession, folder: str) -> DataFrame:
    return activity.count_lines(Study(spark, folder).flagged_lines, "kind", "community")


def flagged_posts_by_community_month(spark: SparkSession, folder: str) -> DataFrame:
    return activity.count_lines(Study(spark, folder).flagged_lines, "kind", "month", "community")


def cohort_totals(spark: SparkSession, folder: str) -> DataFrame:
    return activity.cohort_totals(posts_by_author(spark, folder))


def top_communities(spark: SparkSession, folder: str) -> DataFrame:
    counts = posts_by_community(spark, folder)
    group = ["kind", "cohort"]
    totals = counts.groupBy(*group).agg(F.sum("n").alias("_total"))
    top = top_k(counts, group, [F.col("n").desc(), F.col("community").asc()], TOP_COMMUNITIES)
    return top.join(totals, on=group).select(
        *group, F.col("rank").cast("int").alias("rank"), "community", "n",
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"),
    )


def top_communities_by_month(spark: SparkSession, folder: str) -> DataFrame:
    counts = flagged_posts_by_community_month(spark, folder)
    totals = counts.groupBy("kind").agg(F.sum("n").alias("_total"))
    top = top_k(
        counts, ["kind", "month"], [F.col("n").desc(), F.col("community").asc()],
        TOP_COMMUNITIES_BY_MONTH,
    )
    return top.join(F.broadcast(totals), on="kind").select(
        "kind", "month", F.col("rank").cast("int").alias("rank"), "community", "n",
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"),
    )


# ---------------------------------------------------------------- overlap

def author_kind_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.author_kind_overlap(Study(spark, folder).cohort_lines)


def shared_communities(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.shared_communities(Study(spark, folder).cohort_lines)


def flagged_only_communities(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.flagged_only_communities(Study(spark, folder).cohort_lines)


def chi_square_kind_use(spark: SparkSession, folder: str) -> DataFrame:
    kinds = overlap.author_kinds(Study(spark, folder).cohort_lines)
    uses_both = (F.col("comments") & F.col("submits")).alias("uses_both")
    counts = kinds.groupBy("cohort", uses_both).agg(F.count(F.lit(1)).alias("observed"))
    cells = spark.createDataFrame(
        [(c, b) for c in cohorts.COHORTS for b in (False, True)], "cohort string, uses_both boolean"
    )
    observed = cells.join(counts, on=["cohort", "uses_both"], how="left").select(
        "cohort", "uses_both", F.coalesce(F.col("observed"), F.lit(0)).alias("observed")
    )
    return distribution.chi_square(observed, [], "cohort", "uses_both")


# ------------------------------------------------------------------- time

def posts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.posts_by_hour(Study(spark, folder).timed_cohort_lines)


def posts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.posts_by_date(Study(spark, folder).timed_cohort_lines)


def posts_by_hour_date(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.posts_by_hour_date(Study(spark, folder).timed_cohort_lines)


def posts_by_hour_month(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.posts_by_hour_month(Study(spark, folder).timed_cohort_lines)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.hourly_profile(posts_by_hour(spark, folder))


def daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.daily_profile(posts_by_date(spark, folder))


def hour_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.hour_month_profile(posts_by_hour_month(spark, folder))


def daily_profile_by_period(spark: SparkSession, folder: str) -> DataFrame:
    periods = temporal.periods_of(Study(spark, folder).tables.study_periods, "daily")
    sliced = temporal.slice_by_date(daily_profile(spark, folder), periods)
    return sliced.select("period", "kind", "cohort", "date", "pct")


def hour_month_profile_by_period(spark: SparkSession, folder: str) -> DataFrame:
    periods = temporal.periods_of(Study(spark, folder).tables.study_periods, "daily")
    sliced = temporal.slice_by_month(hour_month_profile(spark, folder), periods)
    return sliced.select("period", "kind", "cohort", "month", "hour", "pct")


def _profile_ks(profile: DataFrame) -> DataFrame:
    return distribution.ks_two_sample(
        profile, ["kind"], "pct", "cohort", cohorts.FLAGGED, cohorts.BASELINE
    )


def ks_hourly_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _profile_ks(hourly_profile(spark, folder))


def ks_daily_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _profile_ks(daily_profile(spark, folder))


# ------------------------------------------------------------------ terms

def token_table(spark: SparkSession, folder: str) -> DataFrame:
    return terms.token_table(Study(spark, folder).lines)


def content_token_table(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return terms.content_token_table(s.lines, s.stop_words)


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return terms.term_frequency(s.cohort_lines, s.stop_words, "kind", "cohort")


def term_frequency_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return terms.term_frequency(s.cohort_lines, s.stop_words, "kind", "cohort", "month")


def word_count_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return terms.word_count(Study(spark, folder).cohort_lines, "kind", "cohort")


def word_count_by_cohort_month(spark: SparkSession, folder: str) -> DataFrame:
    return terms.word_count(Study(spark, folder).cohort_lines, "kind", "cohort", "month")


def word_count_over_months(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    months = temporal.trend_months(s.tables.study_periods)
    return terms.words_over_months(word_count_by_cohort_month(spark, folder), months)


def top_terms_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return terms.top_terms(term_frequency_by_month(spark, folder), TOP_TERMS)


def _trend_inputs(spark: SparkSession, folder: str, member_type: str):
    s = Study(spark, folder)
    members = s.tables.topic_members.where(F.col("member_type") == member_type)
    months = temporal.trend_months(s.tables.study_periods)
    return s, members, months


def _flagged_word_totals(s: Study, months: DataFrame) -> DataFrame:
    monthly = terms.word_count(s.cohort_lines, "kind", "cohort", "month")
    words = terms.words_over_months(monthly, months)
    return words.where(F.col("cohort") == cohorts.FLAGGED).select(
        "kind", F.col("words").alias("total")
    )


def _flagged_stem_counts(s: Study, stems: DataFrame) -> DataFrame:
    """Flagged content-token counts per kind, dump month and chosen stem."""
    occ = terms.content_tokens(s.flagged_lines, s.stop_words, "kind", "month")
    per_token = occ.groupBy("kind", "month", "token").agg(F.count(F.lit(1)).alias("n"))
    per_stem = terms.stem_counts(per_token, ["kind", "month"])
    chosen = stems.select(F.col("member").alias("stem")).distinct()
    return per_stem.join(chosen, on="stem", how="left_semi")


def term_trend(spark: SparkSession, folder: str) -> DataFrame:
    s, members, months = _trend_inputs(spark, folder, "stem")
    counts = _flagged_stem_counts(s, members)
    chosen = members.select(F.col("member").alias("stem"))
    return terms.zero_filled_trend(
        counts, chosen, months, _flagged_word_totals(s, months), "stem"
    )


def topic_trend(spark: SparkSession, folder: str) -> DataFrame:
    s, members, months = _trend_inputs(spark, folder, "stem")
    stem_counts = _flagged_stem_counts(s, members)
    topics = (
        members.select("topic", F.col("member").alias("stem")).distinct()
    )
    counts = stem_counts.join(topics, on="stem").groupBy("kind", "month", "topic").agg(
        F.sum("n").alias("n")
    )
    return terms.zero_filled_trend(
        counts, members.select("topic"), months, _flagged_word_totals(s, months), "topic"
    )


def _flagged_line_totals(s: Study, months: DataFrame) -> DataFrame:
    chosen = months.select("month").distinct()
    in_trend = s.flagged_lines.join(chosen, on="month", how="left_semi")
    return in_trend.groupBy("kind").agg(F.count(F.lit(1)).alias("total"))


def community_trend(spark: SparkSession, folder: str) -> DataFrame:
    s, members, months = _trend_inputs(spark, folder, "community")
    chosen = (
        members.select(F.col("member").alias("community")).distinct()
    )
    flagged = s.flagged_lines.join(chosen, on="community", how="left_semi")
    counts = activity.count_lines(flagged, "kind", "month", "community")
    return terms.zero_filled_trend(
        counts, chosen, months, _flagged_line_totals(s, months), "community"
    )


def community_group_trend(spark: SparkSession, folder: str) -> DataFrame:
    s, members, months = _trend_inputs(spark, folder, "community")
    groups = (
        members.select("topic", F.col("member").alias("community")).distinct()
    )
    per_community = activity.count_lines(
        s.flagged_lines.join(groups.select("community").distinct(), on="community", how="left_semi"),
        "kind", "month", "community",
    )
    counts = per_community.join(groups, on="community").groupBy("kind", "month", "topic").agg(
        F.sum("n").alias("n")
    )
    return terms.zero_filled_trend(
        counts, members.select("topic"), months, _flagged_line_totals(s, months), "topic"
    )


# ---------------------------------------------------------- lexicon rates

def lexicon_rate_by_community(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return lexicon.lexicon_rate(s.lines, s.lexicon, "kind", "community")


def lexicon_rate_by_author(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return lexicon.author_lexicon_rate(s.lines, s.lexicon)


def lexicon_rate_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    rates = lexicon.lexicon_rate(s.cohort_lines, s.lexicon, "kind", "cohort")
    return rates.withColumn("pct", F.lit(100.0) * F.col("rate"))


def author_rates_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    rates = lexicon.author_lexicon_rate(s.lines, s.lexicon)
    labelled = cohorts.label_cohort(rates, s.roster)
    return labelled.select(
        "kind", "cohort", "author", "rate", (F.col("rate") > 0).alias("nonzero")
    )


def rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    rates = author_rates_by_cohort(spark, folder)
    group = ["kind", "cohort"]
    counts = rates.groupBy(*group).agg(
        F.count(F.lit(1)).alias("authors"),
        F.count_if(F.col("rate") == 0).alias("zero_authors"),
    )
    medians = distribution.exact_median(rates.where(F.col("rate") > 0), group, "rate")
    return counts.join(medians, on=group, how="left").select(
        *group,
        "authors",
        "zero_authors",
        (F.col("zero_authors") / F.col("authors")).alias("zero_share"),
        F.col("median").alias("median_nonzero"),
    )


def weighted_rate_by_author(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    rates = lexicon.author_lexicon_rate(s.lines, s.lexicon)
    return lexicon.weighted_rates(rates, lexicon.scores_or_null(s.lines, "author"), "author")


def weighted_rate_by_community(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    rates = lexicon.lexicon_rate(s.lines, s.lexicon, "kind", "community")
    return lexicon.weighted_rates(
        rates, lexicon.scores_or_null(s.lines, "community"), "community"
    )


def _top_rates(rates: DataFrame, key: str) -> DataFrame:
    return top_per_kind(rates, key, "rate", TOP_RATES, ["rate", "hits", "tokens"])


def top_lexicon_authors(spark: SparkSession, folder: str) -> DataFrame:
    return _top_rates(lexicon_rate_by_author(spark, folder), "author")


def top_lexicon_communities(spark: SparkSession, folder: str) -> DataFrame:
    return _top_rates(lexicon_rate_by_community(spark, folder), "community")


def _top_weighted(weighted: DataFrame, key: str) -> DataFrame:
    return top_per_kind(weighted, key, "weighted", TOP_WEIGHTED, ["weighted", "rate", "score"])


def top_weighted_authors(spark: SparkSession, folder: str) -> DataFrame:
    return _top_weighted(weighted_rate_by_author(spark, folder), "author")


def top_weighted_communities(spark: SparkSession, folder: str) -> DataFrame:
    return _top_weighted(weighted_rate_by_community(spark, folder), "community")


# ---------------------------------------------------------- distributions

def ecdf_author_rates(spark: SparkSession, folder: str) -> DataFrame:
    rates = lexicon.nonzero_rates(lexicon_rate_by_author(spark, folder))
    return distribution.ecdf(rates.select("kind", F.col("rate").alias("value")), ["kind"], "value")


def ecdf_weighted_rates(spark: SparkSession, folder: str) -> DataFrame:
    weighted = weighted_rate_by_community(spark, folder)
    return distribution.ecdf(
        weighted.select("kind", F.col("weighted").alias("value")), ["kind"], "value"
    )


def ecdf_post_counts_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    counts = posts_by_author(spark, folder)
    return distribution.ecdf(
        counts.select("kind", "cohort", F.col("n").alias("value")), ["kind", "cohort"], "value"
    )


def ecdf_author_rates_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    rates = author_rates_by_cohort(spark, folder)
    return distribution.ecdf(
        rates.select("kind", "cohort", F.col("rate").alias("value")), ["kind", "cohort"], "value"
    )


def log_histogram_author_rates(spark: SparkSession, folder: str) -> DataFrame:
    rates = lexicon_rate_by_author(spark, folder)
    return distribution.log_histogram(rates, ["kind"], "rate", *RATE_RANGE, HISTOGRAM_BINS)


def log_histogram_weighted_rates(spark: SparkSession, folder: str) -> DataFrame:
    weighted = weighted_rate_by_community(spark, folder)
    return distribution.log_histogram(
        weighted, ["kind"], "weighted", *WEIGHTED_RANGE, HISTOGRAM_BINS
    )


def log_histogram_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = posts_by_author(spark, folder)
    return distribution.log_histogram(
        counts, ["kind", "cohort"], "n", *POST_COUNT_RANGE, HISTOGRAM_BINS
    )


def ks_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = posts_by_author(spark, folder)
    return distribution.ks_two_sample(
        counts, ["kind"], "n", "cohort", cohorts.FLAGGED, cohorts.BASELINE
    )


def ks_lexicon_rates(spark: SparkSession, folder: str) -> DataFrame:
    rates = author_rates_by_cohort(spark, folder)
    return distribution.ks_two_sample(
        rates, ["kind"], "rate", "cohort", cohorts.FLAGGED, cohorts.BASELINE
    )


# ------------------------------------------------------------ approximate

APPROX_TOP_TERMS = 100
QUARTILES = (0.25, 0.5, 0.75)


def approx_distinct_authors_by_community(spark: SparkSession, folder: str) -> DataFrame:
    lines = Study(spark, folder).lines
    return sketches.approx_distinct(lines, ["kind", "community"], "author", "authors_est")


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    rates = author_rates_by_cohort(spark, folder)
    return sketches.approx_quantiles(rates, ["kind", "cohort"], "rate", QUARTILES)


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    occ = terms.content_tokens(s.cohort_lines, s.stop_words, "kind", "cohort")
    frequent = sketches.heavy_hitters(occ, ["kind", "cohort"], "token")
    per_stem = terms.stem_counts(frequent, ["kind", "cohort"])
    top = top_k(per_stem, ["kind", "cohort"], [F.col("n").desc(), F.col("stem").asc()], APPROX_TOP_TERMS)
    return top.select("kind", "cohort", "stem", F.col("n").cast("bigint").alias("n_est"))


# ------------------------------------------------------------------ merge

def merge_dump_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every dump, month by month, into a fresh posts table."""
    accepted, path = fresh_folder(spark, "accepted-posts"), fresh_folder(spark, "posts")
    # By month, so that the merge of a dump reads no other.
    ingest_post_dumps(spark, folder).write.partitionBy(*store.PARTITIONS).parquet(accepted)
    store.merge_dumps(spark, path, spark.read.schema(store.POST_SCHEMA).parquet(accepted))
    return store.read_posts(spark, path)


# --------------------------------------------------------------- lookalike

def lookalike_features(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    behaviour = lookalike.author_behaviour(s.lines, lexicon.author_lexicon_rate(s.lines, s.lexicon))
    visits = saved(lookalike.community_visits(s.lines), "community-visits")
    return lookalike.author_features(behaviour, visits, s.roster)


def flagged_lookalike_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Authors not on the roster, ranked by their likeness to flagged ones."""
    # Fitting makes several passes; they read the written features.
    features = saved(lookalike_features(spark, folder), "lookalike-features")
    model = lookalike.fit_lookalike(features)
    scored = lookalike.score_authors(model, features).where(~F.col("flagged"))
    # A distributed sort (range partitioning), not a window over all authors.
    return scored.select("author", "score").orderBy(F.col("score").desc(), F.col("author").asc())
