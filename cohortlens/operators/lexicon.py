"""Word lists and lexicon rates.

List preparation (``normalize_lexicon``, ``stem_lexicon``,
``build_vocabulary``, ``vocabulary_diff``) works on the short input lists.

A *lexicon rate* is ``hits / tokens`` of a key (community, author or
cohort): ``tokens`` counts every token of the key's text fields, stop words
included, and ``hits`` counts the tokens whose stem is the stem of a
one-token lexicon entry.  Rates are pooled over tokens, not averaged over
posts.

How the corpus is scanned: stemming is a long chain of regular expressions,
so it is applied to counted tokens, never to every occurrence.

* ``lexicon_rate`` counts tokens per key, stems the counted tokens and sums
  them: one scan of the text.  It suits keys that share their vocabulary, such
  as cohorts, months and communities.
* Authors are so many that such counts would be almost as long as the text.
  ``hit_tokens`` finds the tokens of the corpus whose stem is in the lexicon
  once; ``probed_counts`` then looks every token up in that short list and
  aggregates per author with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import MAX_TOKEN_LENGTH, porter_stem, stem_column, token_runs, tokens
from cohortlens.session import saved
from cohortlens.sources.dumps import text_fields

# Surrounding white space of list lines (Unicode White_Space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """Trimmed, lower-cased lexicon lines, duplicates kept, numbered by term.

    The lexicon is a short list, so one ordered window numbers all of it.
    """
    term = F.lower(F.regexp_replace(F.col("line"), _EDGE_SPACE, ""))
    w = Window.orderBy("term")
    return (
        lexicon.select(term.alias("term"))
        .withColumn("pos", F.row_number().over(w).cast("bigint"))
        .select("pos", "term")
    )


def stem_lexicon(lexicon: DataFrame) -> DataFrame:
    """Stemmed form of each lexicon entry: ``stem``, ``n_tokens``, ``lines``.

    Entries are cut and stemmed exactly like post text; only entries with
    ``n_tokens == 1`` can ever match a post token.
    """
    stems = F.transform(tokens(F.col("line")), lambda t: porter_stem(t))
    entries = lexicon.select(stems.alias("stems")).where(F.size("stems") > 0)
    return entries.groupBy(
        F.array_join("stems", " ").alias("stem"),
        F.size("stems").cast("int").alias("n_tokens"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def single_token_stems(lexicon: DataFrame) -> DataFrame:
    """The stems a post token can match (one-token lexicon entries)."""
    return stem_lexicon(lexicon).where(F.col("n_tokens") == 1).select("stem")


def build_vocabulary(term_variants: DataFrame) -> DataFrame:
    """Distinct lower-cased terms and variant targets, numbered in order."""
    terms = term_variants.select(
        F.explode(F.array("vocabulary", "variant_of")).alias("raw")
    ).where(F.col("raw").isNotNull())
    distinct = terms.select(F.lower("raw").alias("term")).distinct()
    w = Window.orderBy("term")
    return distinct.withColumn("pos", F.row_number().over(w).cast("bigint")).select(
        "pos", "term"
    )


def vocabulary_diff(vocabulary: DataFrame, stemmed: DataFrame) -> DataFrame:
    """Strings in exactly one of the two lists, with the side they are on."""
    a = vocabulary.select(F.col("term")).distinct().withColumn("_a", F.lit(True))
    b = stemmed.select(F.col("stem").alias("term")).distinct().withColumn("_b", F.lit(True))
    both = a.join(b, on="term", how="full_outer")
    return both.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        "term",
        F.when(F.col("_a").isNotNull(), "vocabulary").otherwise("stemmed").alias("side"),
    )


#: Setting with the number of tasks that texts are dealt to before they are cut
#: into tokens.  Without it each scan task cuts what it reads, which is right for
#: any input of many file blocks; set it for a few small files.
TEXT_TASKS = "cohortlens.text.tasks"


def _dealt_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Text fields of the lines, dealt to the tasks that cut them."""
    fields = text_fields(lines, *keep)
    tasks = lines.sparkSession.conf.get(TEXT_TASKS, None)
    return fields.repartition(int(tasks)) if tasks and not lines.isStreaming else fields


def field_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """Text fields of the lines with their token arrays (``toks``)."""
    return _dealt_fields(lines, *keep).select(*keep, "field", tokens(F.col("text")).alias("toks"))


def explode_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token of the lines' text (column ``token``).

    Lower-casing comes after the explode, where it is part of the generated code
    and takes a fraction of the time that it takes within an array.

    ``explode_outer`` plus a NULL filter instead of ``explode``: for a plain
    explode the optimizer infers a non-empty-array filter that would repeat
    the tokenization of every text.
    """
    runs = _dealt_fields(lines, *keep).select(*keep, F.explode_outer(token_runs(F.col("text"))).alias("_run"))
    lowered = runs.where(F.col("_run").isNotNull()).select(*keep, F.lower("_run").alias("token"))
    return lowered.where(F.length("token") <= MAX_TOKEN_LENGTH)


def distinct_tokens(lines: DataFrame) -> DataFrame:
    """Every distinct token of the lines' text (column ``token``)."""
    return explode_tokens(lines).distinct()


def hit_tokens(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct tokens of the lines whose stem is a one-token lexicon stem."""
    return stems_in_lexicon(stem_column(distinct_tokens(lines)), lexicon)


def stems_in_lexicon(stems: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Those of the distinct tokens, given with their stems, whose stem is a one-token lexicon stem."""
    return stems.join(single_token_stems(lexicon), on="stem", how="left_semi").select("token")


def with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("rate", F.col("hits") / F.col("tokens"))


def token_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Occurrences ``n`` of every token per ``keys``."""
    return explode_tokens(lines, *keys).groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))


def lexicon_rate(lines: DataFrame, lexicon: DataFrame, *keys: str) -> DataFrame:
    """``hits``, ``tokens`` and ``rate`` per ``keys`` (keys with a token only)."""
    stems = single_token_stems(lexicon).withColumn("_hit", F.lit(True))
    counts = stem_column(token_counts(lines, *keys)).groupBy(*keys, "stem").agg(F.sum("n").alias("n"))
    probed = counts.join(stems, on="stem", how="left")
    hits = F.coalesce(F.sum(F.when(F.col("_hit"), F.col("n"))), F.lit(0))
    return with_rate(probed.groupBy(*keys).agg(hits.alias("hits"), F.sum("n").alias("tokens")))


def probed_counts(lines: DataFrame, hits: DataFrame, *keys: str) -> DataFrame:
    """``hits`` and ``tokens`` per ``keys``, by the result of ``hit_tokens``.

    Give ``hits`` as a written table: Spark then knows its size and broadcasts
    it only if it is small."""
    occurrences = explode_tokens(lines, *keys)
    probed = occurrences.join(hits.withColumn("_hit", F.lit(1)), on="token", how="left")
    return probed.groupBy(*keys).agg(F.count("_hit").alias("hits"), F.count(F.lit(1)).alias("tokens"))


def author_lexicon_rate(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``hits``, ``tokens`` and ``rate`` per kind and author."""
    hits = saved(hit_tokens(lines, lexicon), "hit-tokens")
    return with_rate(probed_counts(lines, hits, "kind", "author"))


def nonzero_rates(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("rate") > 0)


def weighted_rates(rates: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """Non-zero rate times the key's score over both kinds.

    ``scores`` has one row per key with ``score`` NULL when every score of
    the key is NULL; such keys keep the bare rate.  Both sides are aggregated
    tables with one row per key, so the join is a plain shuffle join with no
    hot key.
    """
    joined = nonzero_rates(rates).select("kind", key, "rate").join(scores, on=key, how="left")
    weighted = F.when(F.col("score").isNull(), F.col("rate")).otherwise(
        F.col("rate") * F.col("score").cast("double")
    )
    return joined.select("kind", key, "rate", "score", weighted.alias("weighted"))


def scores_or_null(lines: DataFrame, key: str) -> DataFrame:
    """Score sum per key over both kinds; NULL when every score is NULL."""
    return lines.groupBy(key).agg(F.sum(F.col("score").cast("bigint")).alias("score"))
