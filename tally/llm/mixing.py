"""Mixing sources to target weights.

Each source is cut into blocks of equal size, and a schedule says which source fills which
slot of the mixture. A source with weight w may put its block i no earlier than slot
floor(i / w) and must have put it before slot ceil((i + 1) / w); the slot goes to the released
block with the earliest deadline. Every source then stays within one block of its share
after any number of slots. The slots are worked out one after another for the whole mixture,
from the exact weights, and Spark places all documents by them.

No document is lost: the mixture lasts until every source has been used in full, and sources
that are short of their share start over. A very small weight can therefore make a long mixture:
the first block of its source may have to wait for about 1 / w slots.
"""

from __future__ import annotations

import heapq
from array import array
from fractions import Fraction
from math import ceil, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.frames import unused, without

BLOCK_BYTES = 65_536
TEMPER = 0.7
BUCKET_ROWS = 500


def tempered(sizes: dict[str, int], power: float = TEMPER) -> dict[str, float]:
    """Weights that even out the sources: each size to a power below 1."""
    return {source: max(size, 1) ** power for source, size in sizes.items()}


def schedule(weights: list[float], blocks: list[int]) -> np.ndarray:
    """The source of each slot, by number, until every source has had its ``blocks``.

    Release times and deadlines are exact, however small or uneven the weights are.
    """
    if not all(0 < w < float("inf") for w in weights):
        raise ValueError("weights must be positive and finite")
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    shares = [int(w * scale) for w in exact]
    total = sum(shares)
    waiting = [(0, s, 0) for s in range(len(shares))]
    ready: list[tuple[int, int, int]] = []
    order, unfinished = array("i"), len(shares)
    while unfinished:
        while waiting and waiting[0][0] <= len(order):
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        order.append(source)
        unfinished -= block + 1 == blocks[source]
        heapq.heappush(waiting, ((block + 1) * total // shares[source], source, block + 1))
    return np.array(order, np.int64)


def _uses(order: np.ndarray, blocks: np.ndarray) -> pa.Table:
    """Every use of a block: its number among the blocks of all sources, the pass and the slot."""
    slot = np.argsort(order, kind="stable")
    source, count = order[slot], np.bincount(order, minlength=len(blocks))
    turn = np.arange(len(order)) - (np.cumsum(count) - count)[source]
    number = (np.cumsum(blocks) - blocks)[source] + turn % blocks[source]
    return pa.table({"number": number, "pass": turn // blocks[source], "slot": slot})


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", size: str = "size", block: int = BLOCK_BYTES
) -> DataFrame:
    """Place every row of ``docs`` in the mixture: ``slot`` (of the block), ``at`` and ``pass``.

    Reading by ``slot``, then ``at``, gives the mixture. A row comes once for each ``pass`` over
    its source, counted from 0. ``size`` is a row's size; a block holds the rows that start
    in it. ``weights`` has a positive target for each source; a source without one is an error.
    By default it is the tempered size; a source smaller than a block then counts as one, so
    that it does not make the mixture longer. A null source counts as the source "", a null size
    as 0. The order within a source is random but fixed by the rows. Input columns of the three
    names are replaced.
    """
    docs = without(docs, "slot", "at", "pass")
    name, length, bucket, ahead, final, first = (unused(docs, c) for c in ("name", "length", "bucket", "ahead", "final", "first"))
    own = [f"`{c}`" for c in docs.columns]
    sized = docs.withColumn(name, F.coalesce(F.col(source), F.lit(""))).withColumn(length, F.coalesce(F.col(size), F.lit(0)).cast("long"))
    sizes = {r[0]: (r[1], r[2]) for r in sized.groupBy(name).agg(F.sum(length), F.count("*")).collect()}
    if not sizes:
        return docs.select(*own, F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("pass"))
    if weights is None:
        weights = tempered({s: max(n, block) for s, (n, _) in sizes.items()})
    names = sorted(sizes)
    blocks = np.array([max(1, ceil(sizes[s][0] / block)) for s in names])
    uses = _uses(schedule([weights[s] for s in names], blocks.tolist()), blocks)

    spark = docs.sparkSession
    ends = np.cumsum(blocks)
    rows = [(s, ceil(sizes[s][1] / BUCKET_ROWS), a, b - 1) for s, a, b in zip(names, (ends - blocks).tolist(), ends.tolist())]
    plan = spark.createDataFrame(rows, f"`{name}` string, buckets long, `{first}` long, `{final}` long")

    # Bytes ahead of a row in its source: those of earlier buckets, then of earlier rows in its own.
    buckets = F.broadcast(plan.select(name, F.col("buckets").alias(ahead)))
    dealt = sized.join(buckets, name).withColumn(bucket, F.pmod(F.xxhash64(*own), ahead)).drop(ahead)
    sums = dealt.groupBy(name, bucket).agg(F.sum(length).alias(ahead))
    earlier = Window.partitionBy(name).orderBy(bucket)
    sums = sums.withColumn(ahead, F.sum(ahead).over(earlier) - F.col(ahead))
    within = Window.partitionBy(name, bucket).orderBy(F.xxhash64(*own, F.lit(1))).rowsBetween(Window.unboundedPreceding, 0)
    ordered = dealt.withColumn("at", F.sum(length).over(within) - F.col(length)).join(sums, [name, bucket])
    ordered = ordered.withColumn("at", F.col("at") + F.col(ahead)).join(F.broadcast(plan.drop("buckets")), name)
    number = F.least(F.col(first) + F.floor(F.col("at") / block), F.col(final))
    placed = ordered.withColumn(ahead, number).select(*own, "at", ahead)
    uses = spark.createDataFrame(uses).withColumnRenamed("number", ahead)
    return placed.join(F.broadcast(uses), ahead).select(*own, "slot", "at", "pass")
