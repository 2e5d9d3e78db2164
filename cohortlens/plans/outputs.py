"""Write reports in the study's file formats.

``OUTPUTS`` says, per report, how its rows are laid out on disk: which
columns form the tab-separated lines, which columns split the output into
one folder per value, and the order of sorted lists.  ``write_outputs`` runs
the named reports over a table folder and writes them below an output
folder; ``ingest`` writes the posts table and its quarantine.

Run from the command line::

    python -m cohortlens.plans.outputs TABLES_FOLDER OUTPUT_FOLDER [REPORT ...]
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from cohortlens.plans import behaviour, comparison, study
from cohortlens.sources import files
from cohortlens.sources.dumps import accepted_posts, dump_lines, rejected_lines
from cohortlens.sources.tables import study_tables


@dataclass(frozen=True)
class Layout:
    columns: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = field(default=())


OUTPUTS: dict[str, Layout] = {
    "score_by_community": Layout(("community", "score")),
    "score_by_author": Layout(("author", "score")),
    "score_by_author_kind": Layout(("author", "score"), ("kind",)),
    "combined_author_score": Layout(("author", "score")),
    "active_flagged_scores": Layout(("author", "comment_score", "submission_score", "score"), order_by=("rank",)),
    "posts_by_author": Layout(("author", "n"), ("kind", "cohort")),
    "posts_by_community": Layout(("community", "n"), ("kind", "cohort")),
    "posts_by_community_month": Layout(("community", "n"), ("kind", "month", "cohort")),
    "flagged_posts_by_community": Layout(("community", "n"), ("kind",)),
    "flagged_posts_by_community_month": Layout(("community", "n"), ("kind", "month")),
    "clean_roster": Layout(("author",), order_by=("author",)),
    "normalize_lexicon": Layout(("term",), order_by=("pos",)),
    "stem_lexicon": Layout(("stem",), order_by=("stem",)),
    "build_vocabulary": Layout(("term",), order_by=("pos",)),
    "lexicon_rate_by_community": Layout(("community", "rate"), ("kind",)),
    "lexicon_rate_by_author": Layout(("author", "rate"), ("kind",)),
    "lexicon_rate_by_cohort": Layout(("cohort", "pct"), ("kind",)),
    "author_rates_by_cohort": Layout(("author", "rate"), ("cohort", "kind")),
    "weighted_rate_by_author": Layout(("author", "weighted"), ("kind",)),
    "weighted_rate_by_community": Layout(("community", "weighted"), ("kind",)),
    "term_frequency": Layout(("stem", "n"), ("kind", "cohort")),
    "term_frequency_by_month": Layout(("cohort", "stem", "n"), ("kind", "month")),
    "word_count_by_cohort": Layout(("cohort", "words"), ("kind",)),
    "word_count_by_cohort_month": Layout(("cohort", "words"), ("kind", "month")),
    "posts_by_hour": Layout(("clock_hour", "n"), ("kind", "cohort")),
    "posts_by_date": Layout(("date", "n"), ("kind", "cohort")),
    "posts_by_hour_date": Layout(("date", "clock_hour", "n"), ("kind", "cohort")),
    "posts_by_hour_month": Layout(("month", "clock_hour", "n"), ("kind", "cohort")),
    "term_trend": Layout(("month", "freq"), ("kind", "stem", "period")),
    "topic_trend": Layout(("month", "freq"), ("kind", "topic", "period")),
    "community_trend": Layout(("month", "freq"), ("kind", "community", "period")),
    "community_group_trend": Layout(("month", "freq"), ("kind", "topic", "period")),
    "matched_rate_strata": Layout(
        ("stratum", "flagged_authors", "flagged_rate", "baseline_authors", "baseline_rate"), ("kind",), ("kind", "stratum")
    ),
    "lookalike_fold_percentiles": Layout(("fold", "accounts", "percentile"), order_by=("fold",)),
    "term_trend_by_cohort": Layout(("month", "freq"), ("kind", "cohort", "series", "name", "period")),
    "audit_dumps": Layout(
        ("month", "lines", "repeated_lines", "seen_before", "rejected_lines", "late_lines", "early_lines", "empty_days"),
        ("kind",), ("kind", "month"),
    ),
}


def write_outputs(spark: SparkSession, folder: str, out_dir: str, names=None, replace: bool = True) -> list[str]:
    """Write the named reports, or all; with ``replace=False`` a report whose folder exists stops the run."""
    written = []
    for name in names or sorted(OUTPUTS):
        layout = OUTPUTS[name]
        report = next(getattr(plan, name) for plan in (study, comparison, behaviour) if hasattr(plan, name))
        files.write_tsv(report(spark, folder), f"{out_dir}/{name}", layout.columns, layout.partition_by, layout.order_by, replace)
        written.append(name)
    return written


class RejectedLines(ValueError):
    """Raised by strict ingestion when a dump line has no valid time."""


def ingest(spark: SparkSession, folder: str, posts_path: str, quarantine_path: str, strict: bool = False) -> None:
    """Write accepted lines to the posts table (partitioned by kind and dump
    month; a rewritten dump replaces its partition) and rejected lines to the
    quarantine.  In strict mode nothing is written if any line is rejected."""
    t = study_tables(spark, folder)
    lines = dump_lines(t.comments, t.submissions)
    rejected = rejected_lines(lines)
    if strict:
        first = rejected.limit(1).collect()
        if first:
            raise RejectedLines(f"rejected dump line: {first[0].asDict()}")
    files.write_dumps(accepted_posts(lines), posts_path, ("kind", "month"), lines)
    files.write_dumps(rejected, quarantine_path, ("kind", "dump"), lines)


def main(argv: list[str]) -> None:
    folder, out_dir, *names = argv
    spark = SparkSession.builder.appName("cohortlens-outputs").getOrCreate()
    write_outputs(spark, folder, out_dir, names or None)


if __name__ == "__main__":
    main(sys.argv[1:])
