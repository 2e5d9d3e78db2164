"""The lookalike model separates held-out flagged authors from the rest."""

from cohortlens.plans import comparison, study


def test_accounts_never_listed_rank_high(spark, data_dir):
    scored = comparison.lookalike_holdout_evaluation(spark, str(data_dir / "sf0.01")).toPandas()
    assert set(scored.fold) == set(range(5)) and scored.percentile.between(0, 1).all()
    assert scored.percentile.mean() > 0.6


def test_lookalike_report_ranks_only_unlisted_authors(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    out = study.flagged_lookalike_scoring(spark, folder).toPandas()
    features = study.lookalike_features(spark, folder).toPandas()
    assert set(out.author) == set(features[features.label == 0].author)
    assert out.score.is_monotonic_decreasing and out.score.between(0, 1).all()
