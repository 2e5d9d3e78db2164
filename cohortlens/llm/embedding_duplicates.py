"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors of a label by a string of random bits, one for the
side of a random plane that the vector lies on, and compares every vector with
the next ones in that order.  Vectors that look close are joined into groups
across all passes.  Inside these groups every two vectors are then compared in
double precision, which gives the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.groups import compare_in_groups, components, local_roots, stacked
from cohortlens.session import saved
from cohortlens.sources.tables import read_table

LEAST_COSINE = 0.98
PASSES = 10
WINDOW = 48
BITS = 62


def pass_keys(vectors: np.ndarray) -> np.ndarray:
    """For each vector and pass, its sides of ``BITS`` random planes as one number."""
    planes = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], PASSES * BITS))
    sides = (vectors @ planes > 0).reshape(len(vectors), PASSES, BITS)
    return sides @ (1 << np.arange(BITS, dtype=np.int64)[::-1])


def small_codes(vectors: np.ndarray) -> np.ndarray:
    """The vectors' directions in one byte for each component."""
    return np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(np.int8)


def close_by_code(codes: np.ndarray, step: int, cosine: float) -> np.ndarray:
    """Rows whose vector may reach ``cosine`` with the one ``step`` rows on; rounding loses none."""
    values = codes.astype(np.float32)
    norms = np.sqrt((values**2).sum(axis=1))
    slack = 0.5 * math.sqrt(codes.shape[1]) / norms  # largest angle between a vector and its code
    near = np.einsum("ij,ij->i", values[:-step], values[step:]) / (norms[:-step] * norms[step:])
    widest = np.minimum(math.acos(cosine) + 1.001 * (slack[:-step] + slack[step:]) + 1e-3, math.pi)
    return np.flatnonzero(near >= np.cos(widest))


def neighbours(rows: DataFrame, cosine: float) -> DataFrame:
    """``node`` and ``root``: links between vectors that look close in some pass.

    ``rows``: vec_id, label, vector (little-endian doubles)."""

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for length, own in frame.groupby(frame["vector"].str.len()):
                vectors = stacked(own["vector"], "<f8")
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                codes = [c.tobytes() for c in small_codes(vectors)]
                for number, keys in enumerate(pass_keys(vectors).T):
                    yield pa.record_batch(
                        {"number": pa.array([number] * len(own), pa.int32()), "label": pa.array(own["label"], pa.int64()),
                         "length": pa.array([length] * len(own), pa.int32()), "key": keys,
                         "vec_id": pa.array(own["vec_id"], pa.int64()), "code": pa.array(codes, pa.binary())}
                    )

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            rest = []
            frame = pd.concat([held, batch])
            for _, own in frame.groupby(["number", "label", "length"], sort=False):
                ids, codes = own["vec_id"].to_numpy(), stacked(own["code"], np.int8)
                pairs = [
                    (int(ids[i]), int(ids[i + step]))
                    for step in range(1, min(WINDOW, len(own) - 1) + 1) for i in close_by_code(codes, step, cosine)
                ]
                yield pd.DataFrame(local_roots(pairs).items(), columns=["node", "root"], dtype="int64")
                rest = own.tail(WINDOW)
            held = rest if len(rest) else held

    order = ["number", "label", "length", "key"]
    return (
        rows.mapInArrow(passes, "number int, label long, length int, key long, vec_id long, code binary")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "vec_id")
        .mapInPandas(windows, "node long, root long")
        .where("node != root")
    )


def smallest_reachable(linked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids of the rows and of the columns, the smallest id that links lead to."""
    none = np.iinfo(np.int64).max
    while True:
        least = np.minimum(low, np.where(linked, high[None, :], none).min(axis=1))
        others = np.minimum(high, np.where(linked, least[:, None], none).min(axis=0))
        if (least == low).all() and (others == high).all():
            return low, high
        low, high = least, others


def exact_links(members: DataFrame, cosine: float) -> DataFrame:
    """Compare all vectors of each group: ``vec_id``, ``links`` (copies counted) and ``root``, the smallest they lead to."""

    def compare(low: pd.DataFrame, high: pd.DataFrame) -> pd.DataFrame:
        if not len(low) or not len(high):
            return pd.DataFrame({"vec_id": [], "links": [], "root": []}, dtype="int64")
        a, b = (stacked(x["vector"], "<f8") for x in (low, high))
        a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
        linked = a @ b.T >= cosine
        same = low["_own"].iloc[0] == high["_own"].iloc[0]
        if same:
            np.fill_diagonal(linked, False)
        reached = smallest_reachable(linked, low["vec_id"].to_numpy(), high["vec_id"].to_numpy())
        sides = ((low, high, linked, reached[0]), (high, low, linked.T, reached[1]))
        out = []
        for own, other, table, least in sides[: 1 if same else 2]:
            rows = np.flatnonzero(table.any(axis=1))
            out.append(pd.DataFrame({
                "vec_id": own["vec_id"].to_numpy()[rows],
                "links": (table[rows] @ other["copies"].to_numpy()).astype(np.int64), "root": least[rows],
            }))
        return pd.concat(out)

    return compare_in_groups(members, "grp", "vec_id", compare, "vec_id long, links long, root long")


def link_embeddings(rows: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Vectors are linked if their labels are equal and their cosine in double
    precision is at least ``cosine``.  Rows with a null label, or a vector that is
    null, empty, all zero or has null or non-finite components, have no links;
    neither have vectors of different length.  Equal vectors are compared once
    and count as links of each other.  vec_id should be unique.  No rows give
    none; other columns aren't read."""
    plain = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(plain & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    slim = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).withColumn("copy_of", F.when(usable, F.xxhash64("label", "embedding")))
    copies = saved(
        slim.where("copy_of is not null").groupBy("copy_of").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "equal-vectors",
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([v.values.to_numpy().astype("<f8").tobytes() for v in batch["embedding"]], pa.binary())
            yield pa.record_batch([batch["vec_id"], batch["label"], values, batch["copies"]], ["vec_id", "label", "vector", "copies"])

    distinct = (
        slim.join(copies, ["copy_of", "vec_id"]).select("vec_id", "label", "embedding", "copies")
        .mapInArrow(packed, "vec_id long, label long, vector binary, copies long")
    )
    groups = components(neighbours(distinct.select("vec_id", "label", "vector"), cosine))
    members = distinct.join(groups.select(F.col("node").alias("vec_id"), F.col("root").alias("grp")), "vec_id")
    links = saved(exact_links(members, cosine), "exact-links")
    roots = components(links.select("vec_id", "root"))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    told = saved(
        copies.join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
            "copy_of", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
        ),
        "vector-links",
    )
    component = F.coalesce("component_id", "vec_id")
    return slim.select("vec_id", "copy_of").join(told, "copy_of", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of every embedding."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
