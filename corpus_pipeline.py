"""From raw documents to training sequences, in five stages.

Toxic documents go, one document of each group of near-duplicates stays, secrets
are blacked out, sources are mixed to their target weights, and the mix is packed
into sequences.  Each stage is written to the shared work folder and read again
by the next one, so a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from cohortlens.session import saved
from cohortlens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half, by a model of the labelled ones."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    # Numbered, so that no column of the documents can share the name of the score.
    numbered = docs.toDF(*[c if c == "text" else str(i) for i, c in enumerate(docs.columns)])
    return toxicity.score_toxicity(numbered, model).where("score < 0.5").drop("score").toDF(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, near_duplicates.group_near_duplicates(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    clean = secret_scan.without_secrets(docs, secret_scan.scan_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_rows(docs, mixing.mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the documents."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    rows = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        rows = saved(stage(spark, rows, sf_dir), f"stage-{name}")
    return rows
