"""The roster of flagged accounts and the cohort of each line.

The roster arrives as raw lines (``u/name``, sometimes without the prefix,
with stray spaces or carriage returns, sometimes repeated).  ``clean_roster``
turns it into a set of account names; ``label_cohort`` tags every line as
``flagged`` (author on the roster, case-sensitive) or ``baseline``.

The roster is a short list, so Spark broadcasts it by its own size check; a list
beyond ``spark.sql.autoBroadcastJoinThreshold`` is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAGGED = "flagged"
BASELINE = "baseline"
COHORTS = (FLAGGED, BASELINE)


def clean_roster(roster: DataFrame) -> DataFrame:
    """Distinct account names of the raw roster lines (column ``author``).

    Surrounding space, tab, CR and LF are stripped, then one leading ``u/``
    is removed; lines empty after that are dropped.  Case is kept.
    """
    stripped = F.regexp_replace(F.col("line"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    name = F.regexp_replace(stripped, r"^u/", "")
    return (
        roster.select(name.alias("author"))
        .where(F.col("author") != "")
        .distinct()
    )


def label_cohort(lines: DataFrame, roster_names: DataFrame) -> DataFrame:
    """Add ``cohort`` to every line; a name listed twice never doubles a line."""
    flags = (
        roster_names.select("author").distinct().withColumn("_on_roster", F.lit(True))
    )
    joined = lines.join(flags, on="author", how="left")
    cohort = F.when(F.col("_on_roster"), F.lit(FLAGGED)).otherwise(F.lit(BASELINE))
    return joined.withColumn("cohort", cohort).drop("_on_roster")


def flagged_lines(lines: DataFrame, roster_names: DataFrame) -> DataFrame:
    """Lines whose author is on the roster."""
    names = roster_names.select("author").distinct()
    return lines.join(names, on="author", how="left_semi")
