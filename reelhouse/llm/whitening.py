"""Embedding whitening: vectors projected on the principal components of their covariance and scaled
to unit variance.

Sums over all vectors run on Spark. The covariance is as wide as a vector, whatever the number of
rows, and is split into its components on the driver by spectral divide and conquer: the polar
factor of a shifted symmetric matrix has eigenvalues of 1 and -1 only, so it yields projectors on
the components above and below the shift, and each part is split again in its own smaller space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches, stored

STEP, OFFSET = 64, 1_000_000  # an entry c counts as the whole number floor(64 * c) + 1,000,000
COMPONENTS = 32


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by the QR-based dynamically weighted Halley
    iteration: some six steps of matrix products whatever the condition number."""
    n = len(a)
    x = a / (np.linalg.norm(a) or 1.0)
    low = max(np.linalg.norm(x, -2) / 2, 1e-17)  # a bound below the smallest singular value
    for _ in range(40):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(n)]))
        new = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:n] @ q[n:].T
        low = min(low * (alpha + beta * low**2) / (1 + gamma * low**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-8 and abs(1 - low) < 1e-12:
            break
    return x


def _subspace(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns: the first ``rank`` span the projector's range, the others its complement."""
    start = np.random.default_rng(0).standard_normal((len(projector), rank))
    q, _ = np.linalg.qr(projector @ start)
    q, _ = np.linalg.qr(projector @ q)
    full, _ = np.linalg.qr(np.hstack([q, np.eye(len(projector))]))
    return full


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Splits at a shift between the eigenvalues until each space has one dimension, or holds one
    repeated eigenvalue, any basis of which will do."""
    scale = np.linalg.norm(a) or 1.0
    values, vectors, spaces = [], [], [(np.eye(len(a)), (a + a.T) / 2)]
    while spaces:
        basis, part = spaces.pop()
        n = len(part)
        off = part - np.eye(n) * np.trace(part) / n
        if n == 1 or np.linalg.norm(off) <= 4 * np.finfo(float).eps * scale:
            values.extend(np.diag(part))
            vectors.append(basis)
            continue
        for shift in _shifts(part):
            sign = polar_factor(part - shift * np.eye(n))
            rank = round((n + np.trace(sign)) / 2)
            if 0 < rank < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
                break
        else:
            raise ArithmeticError("no shift splits the spectrum")
        q = _subspace((sign + np.eye(n)) / 2, rank)
        for side in (q[:, :rank], q[:, rank:]):
            inner = side.T @ part @ side
            spaces.append((basis @ side, (inner + inner.T) / 2))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(vectors)[:, order]


def _shifts(a: np.ndarray) -> Iterator[float]:
    """Shifts that may split the spectrum: the median of the diagonal, its mean, which always lies
    within, then others between the bounds."""
    mean, spread = np.trace(a) / len(a), np.linalg.norm(a - np.eye(len(a)) * np.trace(a) / len(a))
    yield float(np.median(np.diag(a)))
    yield mean
    for step in range(1, 40):
        yield mean + spread * ((step * 0.6180339887498949) % 1 - 0.5) / (1 + step // 8)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _covariance(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Covariance around ``centre``, with the number of rows as divisor: one matrix of sums from each
    task, added up row by row on Spark."""
    width = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((width, width)), 0
        for batch in batches:
            centred = _matrix(batch.column(0), width) - centre
            total += centred.T @ centred
            n += len(centred)
        if n:
            yield pa.RecordBatch.from_pydict({"i": np.arange(width), "n": np.full(width, n), "sums": list(total)})

    parts = vectors.mapInArrow(products, "i long, n long, sums array<double>")
    rows = parts.select("i", "n", F.posexplode("sums").alias("j", "s")).groupBy("i", "j").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).toPandas()
    out = np.zeros((width, width))
    out[rows.i, rows.j] = rows.s / rows.n
    return (out + out.T) / 2


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", limit: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened values along the first ``limit`` components:
    ``<key>, component, n, deviation, whitened, explained, identity_error``.

    All vectors are fitted. Their entries count as whole numbers (``STEP``, ``OFFSET``), so the sums behind
    ``deviation`` (over all dimensions, of n times the distance to the mean, squared) are exact; a sum beyond
    the range of a long is NULL.
    ``explained`` is the component's share of the variance, ``identity_error`` how far the covariance of
    all whitened values is from the identity.

    Rows whose vector is NULL, or holds a NULL or a number that is not finite, are left out. All others
    must have one length. Repeated rows and ties count each time. Components without variance, as with
    equal vectors, can't be scaled and are left out, so an empty table, one vector, or vectors that
    are all equal give no rows. Other columns are left out.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    usable = F.col("v").isNotNull() & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    entries = F.transform("v", lambda c: F.floor(c * STEP).cast("long") + OFFSET)
    x = stored(vectors.select(F.col(key).alias("key"), vectors[vector].cast("array<double>").alias("v")).where(usable)
               .select("key", entries.alias("x")), "whole-vectors")
    sizes = x.agg(F.count("*").alias("n"), F.min(F.size("x")).alias("low"), F.max(F.size("x")).alias("high")).first()
    schema = f"`{key}` {dict(vectors.dtypes)[key]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not sizes.high:
        return spark.createDataFrame([], schema)
    if sizes.low != sizes.high:
        raise ValueError(f"vectors of {sizes.low} and of {sizes.high} entries have no common covariance")
    n, s = sizes.n, np.array(x.agg(*[F.sum(F.col("x")[i]) for i in range(sizes.high)]).first())
    centre = s // n + (s % n) / n

    covariance = _covariance(x.select("x"), centre)
    values, axes = components(covariance)
    kept = values[:limit] > 1e-12 * max(values[0], 1e-300)
    values, axes, total = values[:limit][kept], axes[:, :limit][:, kept], np.trace(covariance)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    width = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column("x"), len(s))
            white = (whole - centre) @ scaled
            # Whole numbers wrap around at 64 bits, so a sum that fits is exact whatever its parts were.
            deviation = ((n * whole - s) ** 2).sum(axis=1)
            too_large = ((whole - centre) ** 2).sum(axis=1) * float(n) ** 2 > 9.2e18
            offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(deviation, mask=too_large),
                                              pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))], ["key", "deviation", "white"])

    white = stored(x.mapInArrow(project, f"key {dict(vectors.dtypes)[key]}, deviation long, white array<double>"), "whitened")
    error = float(np.abs(_covariance(white.select("white"), np.zeros(width)) - np.eye(width)).max())
    shares = F.array(*[F.lit(float(v / total)) for v in values])
    return white.select("key", "deviation", F.posexplode("white").alias("i", "whitened")).select(
        F.col("key").alias(key), (F.col("i") + 1).cast("int").alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))
