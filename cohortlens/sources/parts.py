"""Stored tables made of parts that are replaced one by one.

A part is never changed in place.  A job writes new versions of the parts it touches,
for one or several tables, and then logs a single row with the live version of every
part.  Readers see all tables before the job or after it and nothing between.  A job
that stops leaves the last logged state, and its next run starts from there.  Earlier
versions stay on disk for readers that hold them.  One job writes at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG = "step long, done array<string>, live map<string, string>"


@dataclass(frozen=True)
class State:
    """What is stored: the folder of each live part, by ``table/part``, and the names of the inputs taken in."""

    step: int = 0
    done: frozenset[str] = frozenset()
    live: dict[str, str] = field(default_factory=dict)

    def parts(self, table: str) -> dict[str, str]:
        return {name[len(table) + 1 :]: folder for name, folder in self.live.items() if name.startswith(f"{table}/")}


def current(spark: SparkSession, path: str) -> State:
    try:
        last = spark.read.schema(LOG).parquet(f"{path}/log").orderBy("step", ascending=False).first()
    except AnalysisException:
        last = None
    return State(last.step, frozenset(last.done), last.live) if last else State()


def read_parts(
    spark: SparkSession, state: State, table: str, schema: str, wanted: Callable[[str], bool] = lambda part: True
) -> DataFrame:
    """The rows of a table's live parts, or of the wanted ones; no other files are opened."""
    folders = [folder for part, folder in state.parts(table).items() if wanted(part)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(df: DataFrame, path: str, table: str, part: str) -> dict[str, str]:
    """New versions of the parts found in the column ``part``, by ``table/part``; not live before they are logged.

    ``part`` must hold plain names, such as months."""
    version = f"{path}/{table}/{uuid.uuid4().hex[:12]}"
    df.withColumn("part", df[part]).write.partitionBy("part").parquet(version)
    found = df.sparkSession.read.schema("part string").parquet(version).distinct().collect()  # one row for each part
    return {f"{table}/{row.part}": f"{version}/part={row.part}" for row in found}


def log_state(
    spark: SparkSession, path: str, before: State, new: dict[str, str], gone: Iterable[str] = (), done: Iterable[str] = ()
) -> State:
    """Make new parts live in place of those of the same name, and drop the parts ``gone``."""
    dropped = set(gone)
    live = {name: folder for name, folder in before.live.items() if name not in dropped} | new
    after = State(before.step + 1, before.done | set(done), live)
    row = spark.createDataFrame([(after.step, sorted(after.done), live)], LOG)
    row.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return after
