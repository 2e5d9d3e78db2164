"""File formats: round trips through fresh folders."""

import uuid
from pathlib import Path

import pytest

from compare import assert_same_rows
from cohortlens.plans import comparison, outputs, study
from cohortlens.session import checkpoint_root
from cohortlens.sources import files


@pytest.fixture()
def out(spark):
    return str(Path(checkpoint_root(spark)) / f"files-{uuid.uuid4().hex[:8]}")


def read_lines(path):
    return [line for p in sorted(Path(path).rglob("part-*")) for line in p.read_text().splitlines()]


def test_metric_tsv_round_trip(spark, data_dir, out):
    folder = str(data_dir / "odd")
    outputs.write_outputs(spark, folder, out, ["score_by_community", "posts_by_author"])
    back = files.read_metrics_tsv(spark, f"{out}/score_by_community", "key string, n bigint")
    expected = {(r.community, r.score) for r in study.score_by_community(spark, folder).collect()}
    assert {(r.key or "", r.n) for r in back.collect()} == expected
    kinds = sorted(p.name for p in Path(f"{out}/posts_by_author").iterdir() if p.is_dir())
    assert kinds == ["kind=comment", "kind=submission"]
    # Writing again replaces, never appends.
    outputs.write_outputs(spark, folder, out, ["score_by_community"])
    assert files.read_metrics_tsv(spark, f"{out}/score_by_community", "key string, n bigint").count() == len(expected)


def test_outputs_of_the_comparisons(spark, data_dir, out):
    """Every stratum, and one series for each kind, cohort, stem or topic, and period."""
    folder = str(data_dir / "odd")
    outputs.write_outputs(spark, folder, out, ["matched_rate_strata", "term_trend_by_cohort"])
    strata = comparison.matched_rate_strata(spark, folder).count()
    assert len(read_lines(f"{out}/matched_rate_strata")) == strata
    both = comparison.term_trend_baseline(spark, folder).toPandas()
    series = [p for p in Path(f"{out}/term_trend_by_cohort").rglob("period=*") if p.is_dir()]
    assert len(series) == 2 * len(both.groupby(["kind", "series", "name", "period"]))
    assert len(read_lines(f"{out}/term_trend_by_cohort")) == 2 * len(both)


def test_vocabulary_with_quoted_and_empty_fields(spark, tmp_path):
    (tmp_path / "v.csv").write_text('category;vocabulary;variant_of\na;"one; two";\n;"say ""x""";base\n;naïve;""\n')
    rows = [tuple(r) for r in files.read_vocabulary_csv(spark, str(tmp_path / "v.csv")).collect()]
    assert rows == [("one; two", None), ('say "x"', "base"), ("naïve", None)]


def test_sorted_word_lists(spark, data_dir, out):
    folder = str(data_dir / "sf0.01")
    outputs.write_outputs(spark, folder, out, ["normalize_lexicon", "build_vocabulary"])
    terms = read_lines(f"{out}/normalize_lexicon")
    assert terms == sorted(terms) and len(terms) == 50
    vocab = files.read_word_list(spark, f"{out}/build_vocabulary")
    assert [r.line for r in vocab.collect()] == [r.term for r in study.build_vocabulary(spark, folder).orderBy("pos").collect()]


def test_strict_ingest_fails_on_bad_time(spark, data_dir, out):
    folder = str(data_dir / "odd")
    with pytest.raises(outputs.RejectedLines):
        outputs.ingest(spark, folder, f"{out}/posts", f"{out}/quarantine", strict=True)
    assert not Path(f"{out}/posts").exists()
    outputs.ingest(spark, folder, f"{out}/posts", f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/posts").count() == study.ingest_post_dumps(spark, folder).count()
    outputs.ingest(spark, folder, f"{out}/posts", f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/posts").count() == study.ingest_post_dumps(spark, folder).count()


def test_json_dumps_round_trip(spark, data_dir, out):
    from pyspark.sql import functions as F

    folder = str(data_dir / "odd")
    comments = spark.read.parquet(f"{folder}/comments.parquet")
    submissions = spark.read.parquet(f"{folder}/submissions.parquet")
    for name, df, idc in (("comments", comments, "comment_id"), ("submissions", submissions, "submission_id")):
        (df.withColumn("id", F.lower(F.conv(F.col(idc).cast("string"), 10, 36)))
           .drop(idc).withColumn("folder", F.col("dump"))
           .write.partitionBy("folder").json(f"{out}/{name}"))
    back_c, back_s = files.read_json_dumps(spark, out)
    assert sorted(map(tuple, back_c.select(*comments.columns).collect()), key=repr) == sorted(
        map(tuple, comments.collect()), key=repr)
    assert back_s.count() == submissions.count()
    month = comments.first().dump[3:]
    only, _ = files.read_json_dumps(spark, out, [month])
    assert {r.dump for r in only.select("dump").distinct().collect()} == {f"RC_{month}"}


def test_reports_take_json_archives_and_chosen_dumps(spark, data_dir, out):
    from pyspark.sql import functions as F

    from cohortlens.sources import tables

    folder = str(data_dir / "odd")
    whole = tables.study_tables(spark, folder)
    for name in ("comments", "submissions"):
        posts = getattr(whole, name)
        posts.select(F.to_json(F.struct("*")), "dump").write.partitionBy("dump").text(f"{out}/archive/{name}")
    month = whole.comments.first().dump[3:]
    expected = study.lexicon_rate_by_cohort(spark, tables.chosen_dumps(spark, folder, ["comment"], [month]))
    got = study.lexicon_rate_by_cohort(spark, tables.archive_tables(spark, f"{out}/archive", folder, ["comment"], [month]))
    assert_same_rows(expected.toPandas(), got.toPandas())

    # Lines made up for this test: each is malformed in its own way.
    bad = ['{"comment_id": 1', '{"comment_id": 1} {"comment_id": 2}', "[]", "", "null", '{"comment_id": 1},{"comment_id": 2}']
    spark.createDataFrame([(b,) for b in bad], "value string").write.text(f"{out}/archive/comments/RC_{month}")
    with pytest.raises(Exception, match="malformed line in dump"):
        files.read_json_dumps(spark, f"{out}/archive", [month])[0].collect()
    comments, _ = files.read_json_dumps(spark, f"{out}/archive", [month], rejects=f"{out}/rejects")
    assert comments.count() == whole.comments.where(F.col("dump") == f"RC_{month}").count()
    assert sorted(r.value for r in spark.read.text(f"{out}/rejects").select("value").collect()) == sorted(bad)
