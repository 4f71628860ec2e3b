"""Whitening of embeddings: uncorrelated components of equal variance.

Three passes over the distinct vectors give their exact sums, their covariance around the exact
mean, and a check of the result. Each task adds up its own rows, and only matrices of the size
of a vector (squared) are exchanged. The leading eigenvectors are worked out from the summed
covariance and broadcast to project every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.eigen import leading
from tally.llm.vectors import matrix, quantised
from tally.sources.storage import fresh_dir, materialize

COMPONENTS = 16
SCALE = 64
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _summed(rows: DataFrame, partial, kind: str) -> np.ndarray:
    """The sum over all rows of ``partial(x)``, a small matrix for the vectors ``x`` of a batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(matrix(batch["x"])) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"line": pa.array(np.arange(len(total), dtype=np.int32)), "v": pa.array(list(total))})

    def merge(lines: pa.Table) -> pa.Table:
        return pa.table({"line": lines["line"][:1], "v": pa.array([matrix(lines["v"]).sum(axis=0)])})

    schema = f"line int, v array<{kind}>"
    lines = rows.mapInArrow(add, schema).groupBy("line").applyInArrow(merge, schema).collect()
    return np.array([line.v for line in sorted(lines, key=lambda line: line.line)])


def _exact_squares(centred: np.ndarray) -> pa.Array:
    """Sums of squares of whole numbers; null where one passes 64 bits."""
    fits = (centred.astype(float) ** 2).sum(axis=1) < 9e18
    return pa.array((np.where(fits[:, None], centred, 0) ** 2).sum(axis=1), mask=~fits)


def whiten(vectors: DataFrame, components: int = COMPONENTS, ids: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Project every vector on the leading principal components, scaled to unit variance.

    Vectors are rounded down to multiples of ``1 / scale`` and counted in that unit. Each distinct
    vector counts once for the mean and the covariance, so copies do not tilt them. Returns a row
    for each input row and component, numbered from 1 by falling variance: the id, the number ``n``
    of distinct vectors, ``deviation`` (the squared distance from the mean times ``n`` squared,
    exact; null beyond 64 bits), the ``whitened`` value, the component's part ``explained`` of the
    whole variance, and ``identity_error``, how far the covariance of the whitened values is from
    the identity matrix at most.

    Left out are vectors that are null or hold a null or a value that is not finite, and those of
    another length than most (of equally common lengths the longest stays). There are no components
    without variance, so vectors that are all equal, or an empty table, give no rows. A null id and
    repeated rows are kept. ``n`` times any entry must fit 64 bits.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(ids).alias(ids), quantised(vector, scale).alias("x")).filter("size(x) > 0")
    lengths = usable.groupBy(F.size("x").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"`{ids}` {usable.schema[ids].dataType.simpleString()}, {RESULT}"
    if common is None:
        return spark.createDataFrame([], schema)
    usable = usable.filter(F.size("x") == common.length)
    fit = materialize(usable.select("x").distinct(), fresh_dir(spark, "whitening"))

    sums = _summed(fit, lambda x: np.append(x.sum(axis=0), len(x))[None, :], "long")[0]
    total, n = sums[:-1], int(sums[-1])

    def from_mean(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    covariance = _summed(fit, lambda x: from_mean(x).T @ from_mean(x), "double") / n
    whole = np.trace(covariance)
    if not whole:
        return spark.createDataFrame([], schema)
    values, directions = leading(covariance, min(components, len(covariance)))
    some = values > 1e-10 * whole
    values, directions = values[some], directions[:, some]
    projection = spark.sparkContext.broadcast(directions / np.sqrt(values))

    def moments(x: np.ndarray) -> np.ndarray:
        z = from_mean(x) @ projection.value
        return np.vstack([z.T @ z, z.sum(axis=0)])

    *squares, means = _summed(fit, moments, "double") / n
    error = float(np.abs(squares - np.outer(means, means) - np.eye(len(values))).max())
    explained = values / whole

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            rows = batch.num_rows
            if rows:
                x = matrix(batch["x"])
                each = pa.array(np.repeat(np.arange(rows), k))
                yield pa.record_batch(
                    {
                        ids: batch[ids].take(each),
                        "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                        "n": pa.array(np.full(rows * k, n)),
                        "deviation": _exact_squares(n * x - total).take(each),
                        "whitened": pa.array((from_mean(x) @ projection.value).ravel()),
                        "explained": pa.array(np.tile(explained, rows)),
                        "identity_error": pa.array(np.full(rows * k, error)),
                    }
                )

    return usable.mapInArrow(project, schema)
