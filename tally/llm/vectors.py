"""Exact top-k search by inner product over a bit-sliced index.

Vectors and queries are dealt to cells of bounded size, so that every query meets every
vector in blocks. Within a cell, slice b of attribute d is a bitmap of the rows whose
quantised value has bit b set. A query adds the slices of all attributes, weighted by its
own quantised components, with bitwise adders: 64 rows a machine word. The sum is
again bit-sliced, and the best rows are selected from the most significant slice downward.
Quantising has a known largest error; the rows that it leaves open are scored exactly.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BITS = 6
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 2_048


def quantised(vector: str, scale: int = SCALE) -> Column:
    """Integer components; null if the vector is null or holds a null, NaN or infinity."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def _packed(rows: np.ndarray) -> np.ndarray:
    """Booleans (one row for each bitmap) as 64-bit words."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 64) * 64), bool)
    padded[:, : rows.shape[1]] = rows
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _rows(bitmap: np.ndarray, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), count=n, bitorder="little"))


class SlicedIndex:
    """Bit slices of the integer vectors ``values`` (a row each), known by ``ids``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.base = int(values.min())
        self.shift = max(0, (int(values.max()) - self.base).bit_length() - BITS)
        small = (values - self.base) >> self.shift
        bits = [_packed(((small >> b) & 1).T.astype(bool)) for b in range(BITS)]
        self.slices = np.stack(bits, axis=1)
        self.every = _packed(np.ones((1, len(ids)), bool))[0]
        kept = (small << self.shift) + self.base
        rest = values - kept - ((1 << self.shift) - 1) / 2
        self.longest, self.longest_rest = (float(np.sqrt((x.astype(float) ** 2).sum(axis=1).max())) for x in (kept, rest))

    def _added(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum over the attributes of weight times value.

        A negative weight adds the complement of the value, which differs by a constant.
        Bitmaps of one place are added three at a time; the carries go to the next place.
        """
        slices = np.where((weights > 0)[:, None, None], self.slices, ~self.slices)
        size = np.abs(weights)
        places: list[list[np.ndarray]] = [[] for _ in range(int(size.max()).bit_length() + BITS)]
        for place in range(int(size.max()).bit_length()):
            chosen = slices[(size >> place & 1).astype(bool)]
            for b in range(BITS):
                places[place + b].append(chosen[:, b])
        total = []
        while len(total) < len(places):
            here, carries = np.concatenate(places[len(total)] or [self.every[None, :] * 0]), []
            while len(here) > 1:
                n = max(1, len(here) // 3)
                a, b = here[:n], here[n : 2 * n]
                half = a ^ b
                if len(here) > 2:
                    c = here[2 * n : 3 * n]
                    carries.append((a & b) | (half & c))
                    half ^= c
                else:
                    carries.append(a & b)
                here = np.concatenate([half, here[3 * n :]])
            total.append(here[0] if len(here) else np.zeros_like(self.every))
            if carries:
                if len(total) == len(places):
                    places.append([])
                places[len(total)] += carries
        return total

    def _kth(self, total: list[np.ndarray], among: np.ndarray, k: int) -> int:
        """The k-th largest sum among the rows of a bitmap, found from the top slice down."""
        value, above, level = 0, 0, among
        for b in range(len(total) - 1, -1, -1):
            ones = level & total[b]
            n = int(np.bitwise_count(ones).sum())
            if above + n >= k:
                value, level = value | 1 << b, ones
            else:
                above, level = above + n, level & ~total[b]
        return value

    def _at_least(self, total: list[np.ndarray], among: np.ndarray, least: int) -> np.ndarray:
        """Rows of a bitmap whose sum is ``least`` or more."""
        if least <= 0:
            return among
        above, level = np.zeros_like(among), among
        for b in range(len(total) - 1, -1, -1):
            if least >> b & 1:
                level = level & total[b]
            else:
                above, level = above | (level & total[b]), level & ~total[b]
        return above | level

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own``, ties to the smaller id."""
        among = self.every.copy()
        for row in np.flatnonzero(self.ids == own):
            among[row // 64] &= ~np.uint64(1 << (int(row) % 64))
        shift = max(0, int(np.abs(query).max()).bit_length() - BITS)
        weights = (query + ((1 << shift) >> 1)) >> shift
        rows = int(np.bitwise_count(among).sum())
        if rows > k:
            total = self._added(weights)
            # What rounding the values and the query can change at most, in units of the sum
            # (by the Cauchy-Schwarz inequality; what it adds to all rows alike doesn't count).
            lost = np.linalg.norm(query) * self.longest_rest + np.linalg.norm(query - (weights << shift)) * self.longest
            slack = 2 * ceil(1.000001 * lost / (1 << (self.shift + shift))) + 2
            among = self._at_least(total, among, self._kth(total, among, k) - slack)
        found = _rows(among, len(self.ids))
        scores = self.values[found] @ query
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with a row for each."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _searcher(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows and len(vectors["vector"][0]):
            index = SlicedIndex(vectors["id"].to_numpy(), matrix(vectors["vector"]))
            for own, query in zip(queries["id"].to_pylist(), matrix(queries["vector"])):
                ids, scores = index.search(own, query, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, ids: str = "vec_id", vector: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query, its own row left out.

    Components are ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the
    integer ``score``; equal scores go to the smaller id, and a query with fewer candidates
    gets them all. Rows with a null id or vector, or with a component that is null or not
    finite, take no part. Vectors of different lengths do not meet. An id that stands
    in several rows is searched for once, with the smallest of its vectors. Scores must fit
    64 bits.
    """
    usable = vectors.select(F.col(ids).cast("long").alias("id"), quantised(vector, scale).alias("vector"), is_query.alias("asks"))
    usable = usable.filter("id is not null and vector is not null")
    queries = usable.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    rows, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    across, down = max(1, ceil(rows / BLOCK_ROWS)), max(1, ceil(asked / BLOCK_QUERIES))

    def cells(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return df.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own), every.alias(other))

    key = ["length", "across", "down"]
    found = (
        cells(usable, "across", across, "down", down)
        .groupBy(key)
        .cogroup(cells(queries, "down", down, "across", across).groupBy(key))
        .applyInArrow(_searcher(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
