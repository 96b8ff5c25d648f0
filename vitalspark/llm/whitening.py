"""Whitening embeddings by Chebyshev-filtered subspace iteration.

Whitened vectors have no correlated parts and equal variance along every component.
The components are the leading eigenvectors of the covariance, which is never built:
Spark multiplies it with a narrow block of directions, one pass over the centred
vectors at a time.  A Chebyshev polynomial of the covariance damps what lies outside
the wanted part of the spectrum, QR keeps the block orthonormal, and Rayleigh-Ritz
reads the eigenvectors off it.  Rounds go on until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.whole_vectors import pack, round_down, unpack
from vitalspark.session import cut_lineage
from vitalspark.tables import load

COMPONENTS = 16
#: Entries are rounded down to this fraction of one, so that equal vectors and sums are exact.
STEPS_PER_UNIT = 64
DEGREE = 10
MAX_ROUNDS = 60
#: Certified: the angle by which an eigenvector may still be off, from its residual and the nearest eigenvalue.
LARGEST_ERROR = 1e-10
#: Entries of a matrix that a task holds at once.
BLOCK_ENTRIES = 1 << 22

RESULT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


class Centre(NamedTuple):
    """The number of vectors and their sums, from which exact deviations are computed."""

    n: int
    sums: np.ndarray

    def deviations(self, values: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, in whole numbers."""
        return self.n * values - self.sums


def quantized(vectors: DataFrame) -> DataFrame:
    """(vec_id, size, packed) of every usable vector."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [round_down(v, STEPS_PER_UNIT) for v in batch["embedding"]]
            usable = [v is not None for v in values]
            kept = [v for v in values if v is not None]
            yield pd.DataFrame({"vec_id": batch["vec_id"][usable], "size": [len(v) for v in kept], "packed": [pack(v) for v in kept]})

    return vectors.select("vec_id", "embedding").mapInPandas(run, "vec_id bigint, size int, packed binary")


def matrix_blocks(fit: DataFrame, size: int) -> DataFrame:
    """The vectors as few large rows (n, matrix), which later passes read quickly."""
    limit = max(BLOCK_ENTRIES // size, 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), limit):
                values = unpack(batch["packed"][start:start + limit], size)
                yield pd.DataFrame({"n": [len(values)], "matrix": [pack(values)]})

    return fit.select("packed").mapInPandas(run, "n bigint, matrix binary")


def sum_matrices(blocks: DataFrame, size: int, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``compute(matrix)`` over all blocks.  Tasks add up their own blocks, and Spark adds up the tasks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for n, matrix in zip(batch["n"], batch["matrix"]):
                part = compute(unpack([matrix], n * size).reshape(n, size))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(total.size), "part": total.ravel()})

    cells = blocks.mapInPandas(run, f"cell int, part {kind}").groupBy("cell").agg(F.sum("part").alias("total")).toPandas()
    return cells.sort_values("cell")["total"].to_numpy()


def chebyshev(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, unwanted: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix, applied to ``block``: small on eigenvalues from 0 to ``unwanted``.

    ``product`` is the matrix times ``block``.  Every term is scaled by the growth at
    ``top``, the largest eigenvalue, which keeps the numbers near 1.
    """
    half = unwanted / 2
    first = scale = half / (top - half)
    before, now = block, (product - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (times(now) - half * now) * (2 * after / half) - scale * after * before
        scale = after
    return now


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues, falling, and their unit eigenvectors as columns."""
    width = min(size, 2 * wanted)
    basis = np.linalg.qr(np.random.default_rng(size).standard_normal((size, width)))[0]
    for _ in range(MAX_ROUNDS):
        product = times(basis)
        inner = basis.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        top = values[0]
        if top <= 0:
            return values[:0], basis[:, :0]
        residuals = np.linalg.norm(product - basis * values, axis=0)
        gaps = np.abs(np.diff(values, prepend=np.inf, append=values[-1] if width < size else -np.inf))
        nearest = np.minimum(gaps[:-1], gaps[1:])
        # Eigenvectors of equal eigenvalues are any basis of their span; there, rounding sets the limit.
        certain = (residuals <= LARGEST_ERROR * nearest) | (residuals <= 50 * np.finfo(float).eps * top)
        if certain[:wanted].all():
            break
        basis = np.linalg.qr(chebyshev(times, basis, product, max(values[-1], 1e-3 * top), top))[0]
    else:
        raise ArithmeticError("the leading eigenvectors were not certified")
    # Directions without variance cannot be scaled to variance 1.
    some = values[:wanted] > size * np.finfo(float).eps * top
    return values[:wanted][some], basis[:, :wanted][:, some]


def squared_length(deviations: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; None where it does not fit a long."""
    if float(np.abs(deviations).max(initial=0)) ** 2 * deviations.shape[1] < 2 ** 62:
        return (deviations ** 2).sum(axis=1).tolist()
    exact = [sum(int(v) ** 2 for v in row) for row in deviations]
    return [v if v < 2 ** 63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened coordinates of each vector, one row for each component.

    ``vectors`` has (vec_id, embedding) and may have further columns, which are not
    read.  The components are fitted on the distinct vectors, so copies don't weigh
    more, and are numbered from 1 by falling variance.  Columns of the result:
    ``n`` vectors were fitted; ``deviation`` is the exact squared distance of the
    rounded vector from their mean, times n^2 and in squared steps; ``whitened`` is the
    coordinate; ``explained`` is the component's share of all variance;
    ``identity_error`` is how far the covariance of all coordinates is from the identity.

    Left out are NULL and empty vectors, those with NULL or non-finite entries, and
    those whose length is not the most frequent one.  Rows that repeat an id are all
    returned.  Components without variance are left out, so an empty table and one
    whose vectors are all equal give no rows.  A ``deviation`` beyond a long is NULL.
    """
    rows = quantized(vectors)
    fit = cut_lineage(rows.select("size", "packed").distinct())
    sizes = fit.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    nothing = vectors.sparkSession.createDataFrame([], RESULT)
    if sizes is None:
        return nothing
    size, n = sizes["size"], sizes["count"]
    blocks = cut_lineage(matrix_blocks(fit.where(F.col("size") == size), size))
    # Few vectors need few tasks for each of the many passes.
    blocks = blocks.coalesce(max(n * size // BLOCK_ENTRIES, vectors.sparkSession.sparkContext.defaultParallelism))
    centre = Centre(n, sum_matrices(blocks, size, lambda values: values.sum(axis=0), "bigint"))

    def times(basis: np.ndarray) -> np.ndarray:
        def product(values: np.ndarray) -> np.ndarray:
            centred = centre.deviations(values) / n
            return centred.T @ (centred @ basis)
        return sum_matrices(blocks, size, product, "double").reshape(basis.shape) / n

    variances, basis = leading_eigenvectors(times, size, min(components, size))
    if not len(variances):
        return nothing
    trace = sum_matrices(blocks, size, lambda values: np.square(centre.deviations(values) / n).sum(keepdims=True), "double")[0] / n
    scaled = basis / np.sqrt(variances)
    identity_error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(variances))).max())
    explained = variances / trace

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = len(explained)
        for batch in batches:
            deviations = centre.deviations(unpack(batch["packed"], size))
            yield pd.DataFrame({
                "vec_id": np.repeat(batch["vec_id"].to_numpy(), count), "component": np.tile(np.arange(1, count + 1), len(batch)), "n": n,
                "deviation": np.repeat(np.array(squared_length(deviations), object), count),
                "whitened": (deviations / n @ scaled).ravel(), "explained": np.tile(explained, len(batch)),
                "identity_error": identity_error})

    return rows.where(F.col("size") == size).mapInPandas(project, RESULT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of all embeddings."""
    return whiten(load(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
