"""Small made-up inputs at the edges: odd times, repaired dumps, empty cells, blank names."""

import pytest

from cohortlens.operators.distribution import chi_square
from cohortlens.operators.sketches import approx_distinct
from cohortlens.plans import outputs
from cohortlens.session import fresh_folder
from cohortlens.sources import files
from cohortlens.sources.dumps import VALID_EPOCH_PATTERN
from pyspark.sql import functions as F


@pytest.mark.parametrize("raw", ["1454871693\n", "1454871693\r\n", "1454871693 ", "\n1454871693", "1454871693.0", ""])
def test_times_hold_digits_only(spark, raw):
    row = spark.createDataFrame([(raw,)], "t string").select(F.col("t").rlike(VALID_EPOCH_PATTERN).alias("ok")).first()
    assert not row.ok


def write_tables(spark, folder, times):
    rows = [(i, "RC_2016-02", "a", "c", t, 1, "x") for i, t in enumerate(times)]
    comments = "comment_id long, dump string, author string, subreddit string, created_utc string, score int, body string"
    submissions = "submission_id long, dump string, author string, subreddit string, created_utc string, score int, title string, selftext string"
    spark.createDataFrame(rows, comments).write.mode("overwrite").parquet(f"{folder}/comments.parquet")
    spark.createDataFrame([], submissions).write.mode("overwrite").parquet(f"{folder}/submissions.parquet")


def test_a_repaired_dump_replaces_its_rejected_lines(spark):
    folder = fresh_folder(spark, "repair")
    posts, rejected = f"{folder}/posts", f"{folder}/rejected"
    for times, good in ((["1454871693", "bad"], 1), (["1454871693", "1454871694"], 2), (["bad", "worse"], 0)):
        write_tables(spark, folder, times)
        outputs.ingest(spark, folder, posts, rejected)
        spark.catalog.refreshByPath(folder)
        assert (spark.read.parquet(posts).count(), spark.read.parquet(rejected).count()) == (good, 2 - good)


def test_a_rewritten_report_drops_earlier_series(spark):
    path = fresh_folder(spark, "series")
    rows = spark.createDataFrame([("a", "2016-02", 1.0), ("b", "2016-02", 2.0)], "topic string, month string, freq double")
    files.write_tsv(rows, path, ["month", "freq"], ["topic"])
    files.write_tsv(rows.where("topic = 'a'"), path, ["month", "freq"], ["topic"])
    assert [r.topic for r in spark.read.text(path).collect()] == ["a"]


@pytest.mark.parametrize("cells", [[3, 4, 0, 0], [0, 0, 0, 0]])
def test_chi_square_without_expected_counts(spark, cells):
    rows = [(r, c, n) for (r, c), n in zip([("a", 0), ("a", 1), ("b", 0), ("b", 1)], cells, strict=True)]
    for row in chi_square(spark.createDataFrame(rows, "r string, c int, observed long"), [], "r", "c").collect():
        assert (row.statistic, row.dof, row.p_value, row.critical, row.reject) == (None,) * 5


def test_a_blank_author_counts(spark):
    rows = spark.createDataFrame([("c", ""), ("c", "a"), ("c", "a")], "community string, author string")
    assert approx_distinct(rows, ["community"], "author", "n").first().n == pytest.approx(2)
