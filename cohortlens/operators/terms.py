"""Token tables, term frequencies, word counts and term trends.

Frequencies are counted per *surface token* first (map-side combined), and
only the distinct tokens of the aggregated table are stemmed before the
counts are summed per stem: the stemming chain runs once per distinct
(group, token) instead of once per occurrence.

Stop words are removed before stemming, by exact match on the lower-cased
token, with a broadcast anti join against the (short) stop list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import porter_stem, stem_column, whitespace_words
from cohortlens.operators.lexicon import explode_tokens, field_tokens
from cohortlens.operators.ranking import top_k
from cohortlens.sources.dumps import KINDS


#: A token is stemmed ahead if it is at least one in so many occurrences.
FREQUENT = 500_000

TOKEN_COLUMNS = ["kind", "post_id", "field", "pos", "token", "stem"]


def _positions(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: kind, post_id, field, pos, token."""
    fields = field_tokens(lines, "kind", "post_id")
    exploded = fields.select("kind", "post_id", "field", F.posexplode_outer("toks").alias("pos", "token"))
    return exploded.where(F.col("token").isNotNull())


def stem_occurrences(occurrences: DataFrame) -> DataFrame:
    """Add the ``stem`` of each ``token``, where every occurrence keeps its row.

    A few tokens make up most of a text.  Those that are one in ``FREQUENT``
    occurrences or more are stemmed once and looked up in a broadcast table, which
    so never has more than ``FREQUENT`` rows; all others are stemmed where they occur.
    """
    counts = occurrences.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(total), F.col("n") * FREQUENT >= F.col("total")).select("token")
    stems = stem_column(frequent, out="_known")
    # In a lambda the rules stay out of the generated code, which they would make too long to be compiled.
    own = F.transform(F.array("token"), porter_stem)[0]
    probed = occurrences.join(F.broadcast(stems), on="token", how="left")
    return probed.select(*occurrences.columns, F.coalesce("_known", own).alias("stem"))


def token_table(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: kind, post_id, field, pos, token, stem."""
    return stem_occurrences(_positions(lines)).select(*TOKEN_COLUMNS)


def _stop_list(stop_words: DataFrame) -> DataFrame:
    return stop_words.select(F.col("word").alias("token")).distinct()


def content_token_table(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``token_table`` without stop words; positions keep their gaps."""
    kept = _positions(lines).join(_stop_list(stop_words), on="token", how="left_anti")
    return stem_occurrences(kept).select(*TOKEN_COLUMNS)


def content_tokens(lines: DataFrame, stop_words: DataFrame, *keys: str) -> DataFrame:
    """Content token occurrences with the given line columns (no stems)."""
    occ = explode_tokens(lines, *keys)
    return occ.join(_stop_list(stop_words), on="token", how="left_anti")


def stem_counts(token_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum per-token counts ``n`` into per-stem counts."""
    stemmed = stem_column(token_counts)
    return stemmed.groupBy(*keys, "stem").agg(F.sum("n").cast("bigint").alias("n"))


def content_stem_counts(token_counts: DataFrame, stop_words: DataFrame, keys: Sequence[str], stems: DataFrame) -> DataFrame:
    """Per-stem counts without stop words, from counts of all tokens and the ``stem`` of each ``token``."""
    content = token_counts.join(_stop_list(stop_words), on="token", how="left_anti").join(stems, on="token")
    return content.groupBy(*keys, "stem").agg(F.sum("n").cast("bigint").alias("n"))


def term_frequency(lines: DataFrame, stop_words: DataFrame, *keys: str) -> DataFrame:
    """Occurrences of each content stem per ``keys`` (e.g. kind, cohort)."""
    occ = content_tokens(lines, stop_words, *keys)
    per_token = occ.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))
    return stem_counts(per_token, keys)


def word_count(lines: DataFrame, *keys: str) -> DataFrame:
    """Whitespace-separated words of all text fields, per ``keys``."""
    words = (
        whitespace_words(F.col("body"))
        + whitespace_words(F.col("title"))
        + whitespace_words(F.col("selftext"))
    )
    return lines.groupBy(*keys).agg(F.sum(words).cast("bigint").alias("words"))


def words_over_months(monthly: DataFrame, months: DataFrame) -> DataFrame:
    """Sum of monthly word counts over a set of months, per kind and cohort.

    Every (kind, cohort) of ``monthly`` gets a row, 0 when none of its months
    is chosen; a month listed under two periods counts once.
    """
    chosen = months.select("month").distinct().withColumn("_chosen", F.lit(True))
    words = F.coalesce(F.sum(F.when(F.col("_chosen"), F.col("words"))), F.lit(0))
    return monthly.join(chosen, "month", "left").groupBy("kind", "cohort").agg(words.cast("bigint").alias("words"))


def top_terms(freq_by_month: DataFrame, k: int = 25) -> DataFrame:
    """Top ``k`` stems per kind, cohort and month with their share of the month."""
    group = ["kind", "cohort", "month"]
    totals = freq_by_month.groupBy(*group).agg(F.sum("n").alias("_total"))
    top = top_k(freq_by_month, group, [F.col("n").desc(), F.col("stem").asc()], k)
    return top.join(totals, on=group).select(
        *group,
        F.col("rank").cast("int").alias("rank"),
        "stem",
        "n",
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"),
    )


def kinds_frame(spark) -> DataFrame:
    return spark.createDataFrame([(k,) for k in KINDS], "kind string")


def zero_filled_trend(
    counts: DataFrame,
    members: DataFrame,
    months: DataFrame,
    denominators: DataFrame,
    member: str,
) -> DataFrame:
    """Every (kind, period, month, member) cell with ``n`` and ``freq``.

    ``counts`` has kind, month, ``member``, n; ``months`` has period, month;
    ``denominators`` has kind and ``total``.  The grid is the product of
    three short lists (two kinds, the trend months, the chosen members), so
    it is built from broadcast inputs; the counts are joined onto it.
    """
    spark = counts.sparkSession
    grid = (
        kinds_frame(spark)
        .crossJoin(months)
        .crossJoin(members.select(member).distinct())
    )
    filled = grid.join(counts, on=["kind", "month", member], how="left").join(
        F.broadcast(denominators), on="kind", how="left"
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    total = F.col("total")
    freq = F.when(total.isNull() | (total == 0), F.lit(None).cast("double")).otherwise(
        n.cast("double") / total.cast("double")
    )
    return filled.select("kind", "period", "month", member, n.alias("n"), freq.alias("freq"))
