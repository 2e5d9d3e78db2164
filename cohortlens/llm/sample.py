"""Bounded, repeatable samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> F.Column:
    """The document's fold: its id's checksum, so that it never moves between folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def per_label(rows: DataFrame, label: str, most: int, by: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer.

    Which ones is decided by a hash of the columns ``by``, not by their order."""
    counts = rows.groupBy(label).count().select(label, (F.lit(float(most)) / F.col("count")).alias("_share"))
    place = F.pmod(F.xxhash64(*by), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(counts), label).where(place < F.col("_share")).drop("_share")  # one row for each label
