"""Streaming jobs with arriving files and restarts, and the dump merge."""

import os
import time
import uuid
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import assert_same_rows
from cohortlens.operators import cohorts
from cohortlens.plans import study
from cohortlens.session import checkpoint_root
from cohortlens.sources import parts, store
from cohortlens.sources.tables import read_table
from cohortlens.streaming import dumps, recent


@pytest.fixture()
def workdir(spark):
    path = Path(checkpoint_root(spark)) / f"t-{uuid.uuid4().hex[:8]}"
    path.mkdir(parents=True)
    return path


def land_by_month(spark, folder, landing: Path, name: str, months) -> None:
    """Write the table's lines of the given dump months as one file each.

    Files that land later carry older times, as copied dumps do."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    (landing / name).mkdir(parents=True, exist_ok=True)
    for month in months:
        part = table.filter(pc.ends_with(table["dump"], month))
        pq.write_table(part, landing / name / f"{month}.parquet")
        age = 30 * 86_400 * len(list((landing / name).iterdir()))
        os.utime(landing / name / f"{month}.parquet", (time.time() - age,) * 2)


def months_of(folder):
    c = pd.read_parquet(f"{folder}/comments.parquet")
    return sorted({d[3:] for d in c.dump})


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_ingest_stream_survives_restarts(spark, odd, workdir):
    months = months_of(odd)
    like_c, like_s = read_table(spark, odd, "comments"), read_table(spark, odd, "submissions")
    landing = workdir / "landing"
    out = workdir / "out"
    for batch in (months[:5], months[5:12], months[12:]):
        land_by_month(spark, odd, landing, "comments", batch)
        land_by_month(spark, odd, landing, "submissions", batch)
        lines = dumps.line_stream(
            dumps.dump_stream(spark, str(landing / "comments"), like_c, files_per_batch=3),
            dumps.dump_stream(spark, str(landing / "submissions"), like_s, files_per_batch=3),
        )
        for q in dumps.start_ingest(lines, str(out / "posts"), str(out / "quarantine"), str(out / "cp")):
            q.awaitTermination()
    got = spark.read.schema(store.POST_SCHEMA).parquet(str(out / "posts")).select(*study.ingest_post_dumps(spark, odd).columns)
    assert_same_rows(study.ingest_post_dumps(spark, odd).toPandas(), got.toPandas(), "posts")
    quarantine = spark.read.parquet(str(out / "quarantine")).select(*study.quarantine_bad_posts(spark, odd).columns)
    assert_same_rows(study.quarantine_bad_posts(spark, odd).toPandas(), quarantine.toPandas(), "quarantine")


def test_rate_stream_survives_restarts(spark, odd, workdir):
    months = months_of(odd)
    like_c, like_s = read_table(spark, odd, "comments"), read_table(spark, odd, "submissions")
    for batch in (months[:10], months[10:]):
        land_by_month(spark, odd, workdir / "landing", "comments", batch)
        land_by_month(spark, odd, workdir / "landing", "submissions", batch)
        lines = dumps.line_stream(
            dumps.dump_stream(spark, str(workdir / "landing" / "comments"), like_c),
            dumps.dump_stream(spark, str(workdir / "landing" / "submissions"), like_s),
        )
        dumps.start_lexicon_rate(
            lines, read_table(spark, odd, "lexicon"), str(workdir / "rates"), str(workdir / "cp")
        ).awaitTermination()
    expected = study.lexicon_rate_by_community(spark, odd)
    got = dumps.lexicon_rates(spark, str(workdir / "rates")).select(*expected.columns)
    assert_same_rows(expected.toPandas(), got.toPandas(), "rates")


def test_a_batch_that_comes_again_is_counted_once(spark, odd, workdir, monkeypatch):
    """The run stops after the totals are logged and before the stream has noted the batch as done."""
    like_c, like_s = read_table(spark, odd, "comments"), read_table(spark, odd, "submissions")
    for name in ("comments", "submissions"):
        land_by_month(spark, odd, workdir / "landing", name, months_of(odd))
    log = dumps.log_state

    def run():
        lines = dumps.line_stream(*(dumps.dump_stream(spark, str(workdir / "landing" / n), s) for n, s in (("comments", like_c), ("submissions", like_s))))
        dumps.start_lexicon_rate(lines, read_table(spark, odd, "lexicon"), str(workdir / "rates"), str(workdir / "cp")).awaitTermination()

    def stop_after(*args):
        log(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(dumps, "log_state", stop_after)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.undo()
    run()
    expected = study.lexicon_rate_by_community(spark, odd)
    assert_same_rows(expected.toPandas(), dumps.lexicon_rates(spark, str(workdir / "rates")).select(*expected.columns).toPandas())


def test_hourly_stream_survives_restarts(spark, odd, workdir):
    months = months_of(odd)
    like_c, like_s = read_table(spark, odd, "comments"), read_table(spark, odd, "submissions")
    roster = cohorts.clean_roster(read_table(spark, odd, "roster"))
    landing = workdir / "landing"
    for batch in (months[:10], months[10:]):
        land_by_month(spark, odd, landing, "comments", batch)
        land_by_month(spark, odd, landing, "submissions", batch)
        lines = dumps.line_stream(
            dumps.dump_stream(spark, str(landing / "comments"), like_c),
            dumps.dump_stream(spark, str(landing / "submissions"), like_s),
        )
        dumps.start_posts_by_hour(lines, roster, str(workdir / "result"), str(workdir / "cp")).awaitTermination()
    got = dumps.hourly_posts(spark, str(workdir / "result"))
    assert_same_rows(study.posts_by_hour(spark, odd).toPandas(), got.toPandas(), "posts_by_hour")


def test_recent_activity_closes_days_and_survives_restarts(spark, odd, workdir):
    """Dumps arrive in order, one or a few at a time; each run starts anew from its checkpoint."""
    from cohortlens.plans import streams

    months = months_of(odd)
    like_c, like_s = read_table(spark, odd, "comments"), read_table(spark, odd, "submissions")
    roster, landing = cohorts.clean_roster(read_table(spark, odd, "roster")), workdir / "landing"
    held = []
    for batch in (months[:9], *([m] for m in months[9:14]), months[14:]):
        land_by_month(spark, odd, landing, "comments", batch)
        land_by_month(spark, odd, landing, "submissions", batch)
        lines = dumps.line_stream(
            dumps.dump_stream(spark, str(landing / "comments"), like_c), dumps.dump_stream(spark, str(landing / "submissions"), like_s)
        )
        query = recent.start_recent_activity(lines, roster, str(workdir / "result"), str(workdir / "cp"))
        query.awaitTermination()
        slots = parts.read_parts(spark, parts.current(spark, str(workdir / "result")), "days", recent.COUNTS).count()
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"] / slots)
    expected = streams.stream_recent_activity(spark, odd).toPandas()
    got = recent.recent_activity(spark, str(workdir / "result")).select(*expected.columns).toPandas()
    assert_same_rows(expected, got, "recent")
    assert held[5] < 0.5  # five of fourteen months can still change


def check_merged(spark, folder, merged):
    posts = study.ingest_post_dumps(spark, folder).toPandas()
    latest = posts.groupby(["kind", "post_id"]).month.max().rename("latest").reset_index()
    got = merged.toPandas()
    assert not got.duplicated(["kind", "post_id"]).any()
    joined = got.merge(latest, on=["kind", "post_id"], how="outer", indicator=True)
    assert (joined._merge == "both").all()
    assert (joined.month == joined.latest).all()
    # Every merged row is one of the lines of its post in that dump.
    cols = ["kind", "post_id", "month", "author", "community", "created_utc", "score", "body", "title", "selftext"]
    lines = {tuple(r) for r in posts[cols].astype(object).where(posts[cols].notna(), None).itertuples(index=False)}
    rows = [tuple(r) for r in got[cols].astype(object).where(got[cols].notna(), None).itertuples(index=False)]
    assert all(r in lines for r in rows)


def test_merge_dump_upsert(spark, odd):
    check_merged(spark, odd, study.merge_dump_upsert(spark, odd))


def test_merge_is_idempotent_and_resumes(spark, odd, workdir):
    accepted = study.ingest_post_dumps(spark, odd)
    months = sorted(r.month for r in accepted.select("month").distinct().collect())
    one_step = str(workdir / "one")
    store.merge_into(spark, one_step, accepted)
    stepwise = str(workdir / "steps")
    # A run that stops half way, then resumes and re-merges a merged dump.
    store.merge_dumps(spark, stepwise, accepted.where(F.col("month") <= months[len(months) // 2]))
    assert store.merge_dumps(spark, stepwise, accepted)[0] == months[len(months) // 2 + 1]
    store.merge_into(spark, stepwise, accepted.where(F.col("month") == months[3]))
    a = store.read_posts(spark, one_step).toPandas()
    b = store.read_posts(spark, stepwise).toPandas()
    assert_same_rows(a[["kind", "post_id", "month"]], b[["kind", "post_id", "month"]])
    check_merged(spark, odd, store.read_posts(spark, stepwise))


def test_merging_later_posts_opens_no_earlier_parts(spark, workdir, monkeypatch):
    def posts(month, *ids):
        rows = [(i, "comment", month, f"{month} {i}") for i in ids]
        some = spark.createDataFrame(rows, "post_id long, kind string, month string, body string")
        return some.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in store.POST_SCHEMA if f.name not in some.columns])

    path = str(workdir / "ranges")
    store.merge_into(spark, path, posts("2016-02", 1, 2, 9))
    store.merge_into(spark, path, posts("2016-03", 20, 30))
    held = {file: file.read_bytes() for file in Path(path).glob("posts/*/*/month=2016-02/*.parquet")}
    for file in held:
        file.write_bytes(b"unreadable")  # so that any read of it fails
    with monkeypatch.context() as patch, pytest.raises(Exception, match="2016-02"):
        patch.setattr(store, "_parts_in_reach", lambda session, live, new: live)
        store.merge_into(spark, path, posts("2016-04", 30, 40))
    store.merge_into(spark, path, posts("2016-04", 30, 40))
    for file, content in held.items():
        file.write_bytes(content)
    store.merge_into(spark, path, posts("2016-05", 2, 5))
    months = {r.post_id: (r.month, r.body) for r in store.read_posts(spark, path).collect()}
    expected = {1: "2016-02", 2: "2016-05", 5: "2016-05", 9: "2016-02", 20: "2016-03", 30: "2016-04", 40: "2016-04"}
    assert months == {i: (month, f"{month} {i}") for i, month in expected.items()}


def test_merging_compares_only_lines_that_share_a_key(spark, workdir, monkeypatch):
    def posts(month, *ids):
        rows = [(i, "comment", month, f"{month} {i}") for i in ids]
        some = spark.createDataFrame(rows, "post_id long, kind string, month string, body string")
        return some.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in store.POST_SCHEMA if f.name not in some.columns])

    path, compared, latest = str(workdir / "disputed"), [], store.latest_per_key

    def noted(rows):
        compared.append(sorted((r.month, r.post_id or 0) for r in rows.select("month", "post_id").collect()))
        return latest(rows)

    monkeypatch.setattr(store, "latest_per_key", noted)
    store.merge_into(spark, path, posts("2016-02", 1, 2, 3, 3, None, None))
    store.merge_into(spark, path, posts("2016-03", 2, 4, 5))
    store.merge_into(spark, path, posts("2016-02", 2, 6))
    assert compared[1:] == [[("2016-02", 2), ("2016-03", 2)]] * 2
    merged = sorted((r.post_id or 0, r.month) for r in store.read_posts(spark, path).collect())
    feb, mar = "2016-02", "2016-03"
    assert merged == [(0, feb), (1, feb), (2, mar), (3, feb), (4, mar), (5, mar), (6, feb)]


def test_stop_between_writing_and_logging_loses_nothing(spark, odd, workdir, monkeypatch):
    accepted = study.ingest_post_dumps(spark, odd)
    months = sorted(r.month for r in accepted.select("month").distinct().collect())[:6]
    accepted = accepted.where(F.col("month").isin(months))
    path, log = str(workdir / "stopped"), store._log

    def stop_at_fourth(session, folder, step, merged, live):
        if step == 4:
            raise KeyboardInterrupt
        log(session, folder, step, merged, live)

    monkeypatch.setattr(store, "_log", stop_at_fourth)
    with pytest.raises(KeyboardInterrupt):
        store.merge_dumps(spark, path, accepted)
    monkeypatch.undo()
    before = accepted.where(F.col("month").isin(months[:3])).select("kind", "post_id").distinct()
    assert store.read_posts(spark, path).count() == before.count()
    assert store.merge_dumps(spark, path, accepted) == months[3:]
    merged = store.read_posts(spark, path)
    assert merged.count() == accepted.select("kind", "post_id").distinct().count()
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
