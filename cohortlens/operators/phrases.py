"""How often lexicon entries occur in text, phrases included.

An entry is a sequence of stems.  All entries are looked for in one pass: of each
line only the tokens whose stem belongs to some entry are kept, with their places, and
every stretch of neighbours among them as long as some entry is looked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import stem_column
from cohortlens.operators.cohorts import COHORTS
from cohortlens.operators.lexicon import field_tokens, stem_lexicon, token_counts
from cohortlens.session import saved
from cohortlens.sources.dumps import KINDS


def _stretches(n: int) -> Column:
    """All runs of ``n`` neighbours in ``own`` (sorted field, pos, stem) as text; null where there is a gap."""
    own, last = F.col("own"), F.size("own") - n

    def run(i: Column) -> Column:
        first, end = F.get(own, i), F.get(own, i + (n - 1))
        near = (first["field"] == end["field"]) & (end["pos"] - first["pos"] == n - 1)
        return F.when(near, F.array_join(F.transform(F.slice(own, i + 1, F.lit(n)), lambda t: t["stem"]), " "))

    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), run)).otherwise(F.array().cast("array<string>"))


def entry_usage(cohort_lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every lexicon entry per kind and cohort, lines that have it, and its rate per million tokens.

    Occurrences may overlap or lie inside longer ones; all count.  A phrase lies in one
    text field.  Entries that never occur have a row of zeros."""
    spark, keys = cohort_lines.sparkSession, ["kind", "cohort"]
    entries = saved(stem_lexicon(lexicon).select("stem", "n_tokens"), "lexicon-entries")
    counts = saved(token_counts(cohort_lines, *keys), "cohort-tokens")
    parts = entries.select(F.explode(F.split("stem", " ")).alias("stem")).distinct()
    known = saved(stem_column(counts.select("token").distinct()).join(parts, "stem", "left_semi").select("token", "stem"), "entry-tokens")

    fields = field_tokens(cohort_lines.withColumn("line", F.monotonically_increasing_id()), *keys, "line")
    tokens = fields.select(*keys, "line", "field", F.posexplode_outer("toks").alias("pos", "token")).where("token is not null")
    by_line = tokens.join(known, "token").groupBy(*keys, "line").agg(F.sort_array(F.collect_list(F.struct("field", "pos", "stem"))).alias("own"))
    lengths = [r.n_tokens for r in entries.select("n_tokens").distinct().collect()]
    runs = reduce(F.concat, map(_stretches, lengths), F.array().cast("array<string>"))
    found = by_line.select(*keys, runs.alias("runs")).select(*keys, "runs", F.explode(F.array_distinct("runs")).alias("stem"))
    times = F.size(F.filter("runs", lambda run: run == F.col("stem")))
    usage = found.where("stem is not null").groupBy(*keys, "stem").agg(F.sum(times).alias("n"), F.count("*").alias("lines"))

    groups = spark.createDataFrame([(k, c) for k in KINDS for c in COHORTS], "kind string, cohort string")
    grid = entries.crossJoin(F.broadcast(groups))  # four rows
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("_all"))
    return grid.join(usage, [*keys, "stem"], "left").join(totals, keys, "left").fillna(0, ["n", "lines"]).select(
        *keys, "stem", "n_tokens", "n", "lines", (F.lit(1e6) * F.col("n") / F.col("_all")).alias("per_million")
    )
