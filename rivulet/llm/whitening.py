"""Whiten embeddings with components found by spectral divide and conquer.

The covariance is summed up on the cluster and is as large as the square of the
dimension, however many rows there are. Its eigenvectors come from polar
decompositions: the orthogonal factor of the covariance less a shift is its matrix
sign, which gives the projector on all components above the shift. Splitting the
space there and going on with both parts ends at single components. The polar
factor is computed by the dynamically weighted Halley iteration with QR
decompositions, which needs at most six or seven steps and no inverse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, stored
from rivulet.llm.vectors import is_finite, scaled
from rivulet.sources.tables import read_table

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a square matrix that is not singular."""
    x = a / np.linalg.norm(a)
    least = 1 / np.linalg.norm(np.linalg.inv(x))  # never above the smallest singular value
    one = np.eye(len(a))
    while True:
        root = (4 * (1 - least**2) / least**4) ** (1 / 3)
        first = np.sqrt(1 + root)
        wa = first + np.sqrt(8 - 4 * root + 8 * (2 - least**2) / (least**2 * first)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, one]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        least = min(1.0, least * (wa + wb * least**2) / (1 + wc * least**2))
        moved, x = np.linalg.norm(new - x), new
        if moved < (10 * EPS) ** (1 / 3) and 1 - least < 1e-8:
            return x


def _shifted(a: np.ndarray) -> np.ndarray:
    """``a`` less a shift inside its spectrum that is no eigenvalue."""
    middle, spread = np.trace(a) / len(a), np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a))) / len(a)
    shifted = [a - (middle + part * spread) * np.eye(len(a)) for part in (0, 0.01, -0.01, 0.03, -0.03)]
    return max(shifted, key=lambda m: 1 / np.linalg.cond(m))


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    scale = max(np.linalg.norm(a), np.finfo(float).tiny)
    done: list[np.ndarray] = []
    parts = [np.eye(len(a))]
    while parts:
        basis = parts.pop()
        block = basis.T @ a @ basis
        block = (block + block.T) / 2
        size = len(block)
        spread = np.linalg.norm(block - np.trace(block) / size * np.eye(size))
        if size == 1 or spread <= 4 * size * EPS * scale:  # all its eigenvalues are equal
            done.append(basis)
            continue
        sign = polar_factor(_shifted(block))
        above = (np.eye(size) + (sign + sign.T) / 2) / 2
        rank = min(size - 1, max(1, round(np.trace(above))))
        # A random start, projected twice, spans all that lies above the shift; the rest is orthogonal to it.
        start = np.random.default_rng(size).standard_normal((size, rank))
        q, _ = np.linalg.qr(above @ start)
        q, _ = np.linalg.qr(above @ q, mode="complete")
        parts += [basis @ q[:, :rank], basis @ q[:, rank:]]
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _sums(rows: DataFrame, column: str) -> tuple[int, list[int]]:
    """Number of rows and the exact sum of every entry of their integer vectors."""
    entries = rows.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(
        F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()
    return (entries[0].n if entries else 0), [r["sum"] for r in entries]


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of a vector column around ``mean``, divided by ``n``.

    Every task adds up its own rows; of these sums, one row for each pair of
    dimensions is left when they reach the driver.
    """
    size = len(mean)

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for frame in frames:
            if len(frame):
                centred = np.vstack(frame[column].to_numpy()) - mean
                total += centred.T @ centred
        i, j = np.triu_indices(size)
        yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    result = np.zeros((size, size))
    for r in rows.select(column).mapInPandas(products, "i int, j int, total double") \
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        result[r.i, r.j] = result[r.j, r.i] = r.total / n
    return result


def whiten(vectors: DataFrame, components: int = 32, factor: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Project embeddings on their largest components, each scaled to variance one.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Entries
    become whole numbers ``floor(factor * entry) + shift`` first, so that counts, sums
    and ``deviation`` are exact; sums beyond 64 bits are an error.

    Returns one row for each vector and component: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``. ``deviation`` is the squared distance from
    the mean times ``n`` squared, ``explained`` the component's share of the variance,
    ``identity_error`` how far the covariance of the result is from the identity.

    Vectors that are null or empty or hold null or non-finite entries are left out, as
    are vectors of another length than most. Repeated rows count each time. Components
    without variance (fewer rows than components, constant entries) give 0. Equal
    variances leave the choice of directions open; any orthonormal ones are taken. An
    empty table gives an empty result.
    """
    prepare(vectors.sparkSession)
    rows = stored(vectors.where(is_finite(F.col("embedding")))
                  .select("vec_id", scaled(F.col("embedding"), factor, shift).alias("x")))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (sizes.size if sizes else 0))
    n, sums = _sums(rows, "x")
    mean = np.array([s / n for s in sums])
    spread = covariance(rows, "x", mean, n)
    values, directions = eigenvectors(spread) if n else (np.zeros(0), np.zeros((0, 0)))
    values, directions = values[:components], directions[:, :components]
    real = values > len(mean) * EPS * max(values, default=0)
    weights = directions * np.where(real, 1 / np.sqrt(np.where(real, values, 1)), 0)

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.vstack(x.to_numpy()) - mean) @ weights)) if len(x) else x

    white = rows.select("vec_id", "x", project("x").alias("white"))
    found = covariance(white, "white", np.zeros(len(values)), n)
    error = float(np.abs(found - np.eye(len(values))).max(initial=0))
    total = np.trace(spread)
    explained = F.array(*[F.lit(float(v / total) if total else 0.0) for v in values]).cast("array<double>")
    means = F.array(*[F.lit(int(s)).cast("long") for s in sums]).cast("array<bigint>")
    off = F.zip_with("x", means, lambda x, s: n * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    return (white.select("vec_id", deviation.alias("deviation"), F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ``embeddings`` table on its 32 largest components."""
    return whiten(read_table(spark, base, "embeddings"))
