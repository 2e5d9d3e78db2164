"""Which posting behaviour marks flagged accounts, and who else shows it.

Per author, one row of behaviour features built from grouped aggregations:

* volume: log posts per kind, share of submissions, log distinct communities
* reception: mean score (signed log)
* timing: share of timed posts in each 4-hour block of the UTC day
* language: lexicon rate (hits / tokens over all text)
* company: for the author's posts, the average share of *other* authors'
  posts in the same community that come from flagged accounts (leave one
  out, so a flagged author's own posts never count as evidence for itself)

A logistic regression (``pyspark.ml``, standardized features) learns the
roster label, with flagged authors up-weighted to balance the classes; every
author then gets ``score`` = the model's probability of being flagged.  The
community totals are joined to the authors' visits; everything else is keyed by
author.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.time import utc_hour
from cohortlens.session import saved
from cohortlens.sources.dumps import COMMENT, SUBMISSION, is_valid_time

HOUR_BLOCKS = 6


def _signed_log(c: F.Column) -> F.Column:
    return F.signum(c) * F.log1p(F.abs(c))


FEATURES = [
    "log_comments", "log_submissions", "submission_share", "mean_score", "log_communities",
    *[f"hours_{b}" for b in range(HOUR_BLOCKS)], "lexicon_rate", "flagged_company",
]


def author_behaviour(lines: DataFrame, author_rates: DataFrame) -> DataFrame:
    """One row per author: all features that don't depend on the roster."""
    epoch = F.when(is_valid_time(F.col("raw_created_utc")), F.col("raw_created_utc").cast("bigint"))
    block = F.floor(utc_hour(epoch) / (24 // HOUR_BLOCKS))
    volume = lines.select("author", "kind", "community", "score", block.alias("block")).groupBy("author").agg(
        F.log1p(F.count_if(F.col("kind") == COMMENT)).alias("log_comments"),
        F.log1p(F.count_if(F.col("kind") == SUBMISSION)).alias("log_submissions"),
        (F.count_if(F.col("kind") == SUBMISSION) / F.count(F.lit(1))).alias("submission_share"),
        _signed_log(F.coalesce(F.avg("score"), F.lit(0.0))).alias("mean_score"),
        F.log1p(F.countDistinct("community")).alias("log_communities"),
        *[
            F.coalesce(F.avg((F.col("block") == b).cast("double")), F.lit(0.0)).alias(f"hours_{b}")
            for b in range(HOUR_BLOCKS)
        ],
    )
    language = author_rates.groupBy("author").agg(
        (F.sum("hits") / F.sum("tokens")).alias("lexicon_rate")
    )
    return volume.join(language, "author", "left").fillna(0.0, ["lexicon_rate"])


def community_visits(lines: DataFrame) -> DataFrame:
    """Lines ``n`` of each author in each community."""
    return lines.groupBy("author", "community").agg(F.count(F.lit(1)).alias("n"))


def author_features(behaviour: DataFrame, visits: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per author: ``label`` (1.0 if on the roster) and ``FEATURES``.

    Totals of communities are written first.  So Spark knows their size, and
    joins them by broadcast or splits the largest communities."""
    listed = roster.select("author").distinct().withColumn("_listed", F.lit(1))
    flag = F.coalesce(F.col("_listed"), F.lit(0))
    flagged_visits = visits.join(listed, "author", "left").select("*", (F.col("n") * flag).alias("own"))
    communities = saved(
        flagged_visits.groupBy("community").agg(F.sum("n").alias("total"), F.sum("own").alias("flagged")), "community-totals"
    )
    others = F.col("total") - F.col("n")
    share = F.when(others > 0, (F.col("flagged") - F.col("own")) / others).otherwise(F.lit(0.0))
    company = flagged_visits.join(communities, "community").groupBy("author").agg(
        (F.sum(F.col("n") * share) / F.sum("n")).alias("flagged_company")
    )
    return (
        behaviour.join(company, "author", "left").join(listed, "author", "left")
        .fillna(0.0, ["flagged_company"])
        .select("author", flag.cast("double").alias("label"), *FEATURES)
    )


def fit_lookalike(features: DataFrame, max_iter: int = 50):
    """Fit the standardized logistic regression on ``label``."""
    counts = features.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("all")).first()
    positives = max(counts["pos"] or 0.0, 1.0)
    weight = (counts["all"] - positives) / positives
    weighted = features.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(weight)).otherwise(1.0))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", weightCol="weight", maxIter=max_iter, regParam=0.01),
    ])
    return pipeline.fit(weighted)


def score_authors(model, features: DataFrame) -> DataFrame:
    """``author``, ``flagged``, ``score`` (probability of the flagged class)."""
    scored = model.transform(features)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select("author", (F.col("label") == 1.0).alias("flagged"), prob.alias("score"))
