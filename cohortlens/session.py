"""Where jobs keep their state: below the session's checkpoint folder.

Tables that a job builds up over several steps (the merged posts table, the
streaming sinks and their checkpoints) live in a shared folder that every
executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory); a session
without one uses its SQL warehouse folder, which Spark shares in the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job; it goes when the session's process ends."""
    parent = f"{checkpoint_root(spark)}/cohortlens/{name}-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(parent)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{parent}/data"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from the files: a lost executor costs none of the
    work behind them, and no step runs twice."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
