"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums the covariance of all vectors.  Its eigenvectors are found in single
precision and then corrected by matrix multiplications in extended precision, each of
which doubles the correct digits (Ogita and Aishima).  Eigenvalues that lie too close
together to be told apart that way are solved once more among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.session import saved
from cohortlens.sources.tables import read_table

COMPONENTS = 8
#: Entries become whole numbers of this part, counted from ``ORIGIN`` below zero.
PARTS, ORIGIN = 1024, 100_000
#: Entries from here on, in parts, count as infinite.
TOO_LARGE = 1 << 50
CORRECTIONS = 12
ROWS = 2000


def whole_vectors(vectors: DataFrame, parts: int = PARTS, origin: int = ORIGIN) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of all complete vectors.

    Left out are vectors that are null or empty or hold a null, infinite or undefined
    entry, and those of another length than most."""
    entry = lambda e: e.cast("double") * parts
    sound = F.forall("embedding", lambda e: F.coalesce(F.abs(entry(e)) < TOO_LARGE, F.lit(False)))
    complete = vectors.where(sound & (F.size("embedding") > 0))
    usual = complete.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return complete.where(F.size("embedding") == (usual["size"] if usual else 0)).select(
        "vec_id", F.transform("embedding", lambda e: F.try_add(F.floor(entry(e)), F.lit(origin))).alias("x")
    )


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for some in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
            yield some["vec_id"], some["x"].flatten().to_numpy().reshape(some.num_rows, -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors less their mean, which is taken off in whole numbers first."""
    near = sums // n
    return (x - near) - (sums - n * near) / n


def covariance(whole: DataFrame, n: int, sums: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of all vectors after they are projected on the columns of ``onto``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1],) * 2)
        for _, x in matrices(batches):
            y = centred(x, n, sums) @ onto
            total += y.T @ y
        i, j = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "s"])

    found = np.zeros((onto.shape[1],) * 2)
    parts = whole.mapInArrow(products, "i long, j long, s double")
    for row in parts.groupBy("i", "j").agg(F.sum("s").alias("s")).collect():  # the square of the dimensions
        found[row.i, row.j] = found[row.j, row.i] = row.s / n
    return found


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors, to double precision."""
    size = float(np.abs(matrix).max()) or 1.0
    a = matrix.astype(np.longdouble) / size
    one, spread = np.eye(len(a), dtype=np.longdouble), np.linalg.norm(matrix / size)
    v = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        skew, s = one - v.T @ v, v.T @ a @ v
        s = (s + s.T) / 2  # a small gap between eigenvalues would enlarge the difference
        values = np.diag(s) / (1 - np.diag(skew))
        unsure = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + spread * np.linalg.norm(skew.astype(float)))
        unsure = max(unsure, spread * np.finfo(float).eps)  # closer ones are equal in double precision
        gap = values - values[:, None]
        apart = np.abs(gap) > unsure
        step = np.where(apart, (s + values * skew) / np.where(apart, gap, 1), skew / 2)
        v = v + v @ step
        order = np.argsort(-values, kind="stable")
        v, values = v[:, order], values[order]
        for close in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > unsure) + 1):
            if len(close) > 1:
                own = v[:, close]
                among = own.T @ (a - values[close].mean() * one) @ own
                turned = np.linalg.eigh((among + among.T).astype(float) / 2)[1][:, ::-1]
                own = own @ turned
                v[:, close] = own @ (3 * np.eye(len(close)) - own.T @ own) / 2  # at right angles in full precision
        if np.abs(step).max() < np.finfo(float).eps / 4:
            break
    v = v / np.sqrt((v * v).sum(axis=0))
    values = (v * (a @ v)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), v[:, order].astype(float)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Squared distance of each vector from the mean, times the square of ``n``, without rounding."""
    apart = n * x - sums
    most = int(np.abs(apart).max())
    exact = apart if most * most * apart.shape[1] < 1 << 63 else apart.astype(object)
    return (exact * exact).sum(axis=1).tolist()


def whiten(whole: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows of ``vec_id`` and ``component``, for vectors ``x`` of whole numbers.

    ``whitened`` is the vector less the mean, projected on the component's eigenvector
    and divided by its standard deviation; components are numbered from 1 by falling
    variance, and ``explained`` is their share of it.  ``deviation`` is the squared
    distance from the mean times the square of ``n``, the number of vectors; it is null
    where it exceeds a long.  ``identity_error`` is how far the covariance of the whitened
    components, measured over all vectors, lies from the identity at most.

    A component without variance has null as ``whitened``.  Repeated and null ids are
    vectors like any other.  No vectors give no rows.  Other columns aren't read.
    Spark's driver gets the covariance: the square of the dimensions."""
    out = StructType([whole.schema["vec_id"], *StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double"
    )])
    sums = whole.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("s")).orderBy("pos").collect()
    if not sums:
        return whole.sparkSession.createDataFrame([], out)
    n, total = sums[0].n, np.array([r.s for r in sums])
    spread = covariance(whole, n, total, np.eye(len(total)))
    values, vectors = eigenvectors(spread)
    values, vectors = values[:components], vectors[:, :components]
    varies = values > np.trace(spread) * len(total) * np.finfo(float).eps
    onto = vectors / np.sqrt(np.where(varies, values, np.inf))
    explained = values / (np.trace(spread) or 1.0)
    error = np.abs(covariance(whole, n, total, onto) - np.diag(varies)).max()
    schema = to_arrow_schema(out)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in matrices(batches):
            rows, k = np.indices((len(x), len(values))).reshape(2, -1)
            far = [d if d < 1 << 63 else None for d in deviations(x, n, total)]
            flat = pa.array((centred(x, n, total) @ onto).ravel(), mask=~varies[k])
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(rows)), pa.array(k + 1, pa.int32()), pa.array(np.full(len(rows), n)),
                pa.array(far, pa.int64()).take(pa.array(rows)), flat, pa.array(explained[k]), pa.array(np.full(len(rows), error)),
            ], schema=schema)

    return whole.select("vec_id", "x").mapInArrow(project, out)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of the corpus on their first whitened components."""
    return whiten(saved(whole_vectors(read_table(spark, folder, "embeddings")), "whole-vectors"))
