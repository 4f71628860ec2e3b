"""K-means labels and partial sums of a batch of rows, worked out on arrays.

A batch is a matrix with a row for each profile, so a distance costs a few operations on whole
columns of numbers. The models are few enough to be sent to every task. Spark deals out the
rows and adds up what the batches return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Up to this difference, 2,048 squares add up to less than 2^63.
SAFE_DIFFERENCE = 1 << 26
# Whole numbers up to this are exact as floating point numbers, in any order of adding.
EXACT = 1 << 52
BLOCK_SCHEMA = "bytes int, values binary, filled binary, groups binary, seeds binary"


def matrix(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``width`` elements of each list, and which of them are not blank."""
    lists = pc.list_slice(lists, 0, width)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    inside = np.arange(width) < lengths[:, None]
    flat = lists.flatten()
    values, filled = np.zeros(inside.shape, np.int64), np.zeros(inside.shape, bool)
    values[inside] = pc.fill_null(flat, 0).to_numpy(zero_copy_only=False)
    filled[inside] = flat.is_valid().to_numpy(zero_copy_only=False)
    return values, filled


class Models:
    """The centroids of numbered groups, by ascending cluster id within a group."""

    def __init__(self, centroids: Sequence[tuple[int, int, list]], groups: int, width: int):
        """``centroids`` are ``(group number, cluster, vector)``."""
        centroids = sorted(centroids, key=lambda c: (c[0], c[1], str(c[2])))
        self.sizes = np.bincount(np.array([g for g, _, _ in centroids], np.int64), minlength=groups)
        shape = (groups, int(self.sizes.max()))
        self.clusters = np.zeros(shape, np.int32)
        self.values, self.filled = np.zeros((*shape, width), np.int64), np.zeros((*shape, width), bool)
        vectors = matrix(pa.array([v for _, _, v in centroids], pa.list_(pa.int64())), width)
        used = np.arange(shape[1]) < self.sizes[:, None]
        self.clusters[used] = [c for _, c, _ in centroids]
        self.values[used], self.filled[used] = vectors
        self.reach = int(np.abs(self.values).max(initial=0))

    def nearest(self, values: np.ndarray, filled: np.ndarray, group, seeds: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Each row's cluster and distance: the smallest distance but 0, ties to the lower cluster.

        ``group`` is the number of each row's group, or one number for all. ``seeds`` has the
        cluster that a seed row takes untested, and -1 for other rows.
        """
        cluster, distance = np.zeros(len(values), np.int32), np.zeros(len(values), np.int64)
        difference = self.reach + int(np.abs(values).max(initial=0))
        exact = difference > SAFE_DIFFERENCE
        products = None
        if np.ndim(group) == 0 and difference**2 * values.shape[1] <= EXACT:
            products = self._by_products(values, filled, group)
        for slot in range(self.clusters.shape[1]):
            if products is not None:
                found = products[slot]
            else:
                apart = (values - self.values[group, slot]) * (filled & self.filled[group, slot])
                if exact:
                    # Python's integers, which don't overflow; a distance past 64 bits is an error below.
                    apart = apart.astype(object)
                found = (apart * apart).sum(axis=1) if exact else np.einsum("ij,ij->i", apart, apart)
            closer = (found != 0) & ((distance == 0) | (found < distance))
            distance[closer] = found[closer]
            cluster[closer] = np.broadcast_to(self.clusters[group, slot], len(values))[closer]
        if seeds is not None:
            seed = (seeds >= 0) & (seeds < self.sizes[group])
            cluster[seed], distance[seed] = seeds[seed], 0
        return cluster, distance

    def _by_products(self, values: np.ndarray, filled: np.ndarray, group: int) -> np.ndarray:
        """Distances to all centroids of one group, a row for each: x*x - 2*x*c + c*c where neither is blank."""
        rows, centroids = values.astype(np.float64), self.values[group].astype(np.float64)
        both = centroids @ rows.T
        squares = self.filled[group].astype(np.float64) @ (rows * rows).T
        if filled.all():
            own = (centroids * centroids).sum(axis=1)[:, None]
        else:
            own = (centroids * centroids) @ filled.T.astype(np.float64)
        return squares - 2 * both + own


Batches = Iterator[pa.RecordBatch]


def _rows(batch: pa.RecordBatch, width: int, groups: Sequence[int] | None):
    """Matrix, blanks and seeds of a batch, and the group numbers to go through."""
    values, filled = matrix(batch["_values"], width)
    seeds = pc.fill_null(batch["_seed"], -1).to_numpy(zero_copy_only=False)
    return values, filled, seeds, [batch["_group"].to_numpy(zero_copy_only=False)] if groups is None else groups


def packing(width: int) -> Callable[[Batches], Batches]:
    """Each batch as one row of ``BLOCK_SCHEMA``, so that a round reads whole arrays instead of single values."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, filled, seeds, (group,) = _rows(batch, width, None)
            low, high = int(values.min(initial=0)), int(values.max(initial=0))
            kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
            columns = {
                "bytes": pa.array([np.dtype(kind).itemsize], pa.int32()),
                "values": pa.array([values.astype(kind).tobytes()], pa.binary()),
                "filled": pa.array([None if filled.all() else np.packbits(filled).tobytes()], pa.binary()),
                "groups": pa.array([group.astype(np.int32).tobytes()], pa.binary()),
                "seeds": pa.array([seeds.astype(np.int32).tobytes() if (seeds >= 0).any() else None], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _unpacked(block: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Matrix, blanks, seeds and groups of a block."""
    group = np.frombuffer(block["groups"], np.int32)
    shape = (len(group), width)
    values = np.frombuffer(block["values"], f"i{block['bytes']}").reshape(shape).astype(np.int64)
    if block["filled"] is None:
        filled = np.ones(shape, bool)
    else:
        filled = np.unpackbits(np.frombuffer(block["filled"], np.uint8), count=values.size).astype(bool).reshape(shape)
    seeds = np.full(len(group), -1, np.int32) if block["seeds"] is None else np.frombuffer(block["seeds"], np.int32)
    return values, filled, seeds, group


def _stretches(group: np.ndarray, groups: Sequence[int] | None) -> list[tuple[slice, int | np.ndarray]]:
    """Rows to label at once, with their group; many small groups are labelled together."""
    if groups is not None:
        return [(slice(None), number) for number in groups]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    if 100 * len(first) > len(group) + 100:
        return [(slice(None), group)]
    return [(slice(a, b), int(group[a])) for a, b in zip(first, [*first[1:], len(group)])]


def summing(models: Models, before: Models | None, r: int, width: int, groups: Sequence[int] | None) -> Callable[[Batches], Batches]:
    """Sums of round ``r`` for each group and cluster of a block that :func:`packing` made.

    ``models`` is what the round before left, ``before`` what the one before that left, to count
    the rows that changed their cluster. ``groups`` are given if every row is in all of them.
    """

    def sums_of(values, filled, seeds, group) -> pa.RecordBatch:
        cluster, distance = models.nearest(values, filled, group, seeds if r == 1 else None)
        moved = np.zeros(len(values), np.int64)
        if before is not None:
            moved += before.nearest(values, filled, group, seeds if r == 2 else None)[0] != cluster
        if np.ndim(group) == 0 and int(np.abs(values).max(initial=0)) * len(values) <= EXACT:
            clusters = np.unique(cluster)
            inside = cluster == clusters[:, None]
            sums = (inside.astype(np.float64) @ values.astype(np.float64)).astype(np.int64)
            columns = {
                "_group": pa.array(np.full(len(clusters), group), pa.int32()),
                "cluster": pa.array(clusters, pa.int32()),
                "members": pa.array(inside.sum(axis=1), pa.int64()),
                "hit": pa.array((inside & (distance == 0)).any(axis=1)),
                "moved": pa.array((inside & (moved > 0)).sum(axis=1), pa.int64()),
            }
            return pa.RecordBatch.from_pydict(columns | {f"s{i}": pa.array(sums[:, i]) for i in range(width)})
        number = np.broadcast_to(group, len(values))
        order = np.lexsort((cluster, number))
        number, cluster = number[order], cluster[order]
        first = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (cluster[1:] != cluster[:-1])])
        sums = np.add.reduceat(values[order], first, axis=0)
        columns = {
            "_group": pa.array(number[first], pa.int32()),
            "cluster": pa.array(cluster[first], pa.int32()),
            "members": pa.array(np.diff(np.r_[first, len(values)]), pa.int64()),
            "hit": pa.array(np.logical_or.reduceat(distance[order] == 0, first)),
            "moved": pa.array(np.add.reduceat(moved[order], first)),
        }
        return pa.RecordBatch.from_pydict(columns | {f"s{i}": pa.array(sums[:, i]) for i in range(width)})

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(batch.num_rows):
                values, filled, seeds, own = _unpacked(batch.slice(at, 1).to_pylist()[0], width)
                for rows, group in _stretches(own, groups):
                    yield sums_of(values[rows], filled[rows], seeds[rows], group)

    return run


def labelling(
    models: Models, r: int, width: int, columns: Sequence[str], groups: dict[int, int] | None
) -> Callable[[Batches], Batches]:
    """The batch's ``columns`` with the cluster and distance of round ``r``.

    With ``groups`` (number: value) every row comes once for each, with the value behind its columns.
    """

    def run(batches: Batches) -> Batches:
        for batch in batches:
            values, filled, seeds, numbers = _rows(batch, width, groups and list(groups))
            kept = [batch[c] for c in columns]
            for group in numbers:
                cluster, distance = models.nearest(values, filled, group, seeds if r == 1 else None)
                value = [pa.array([groups[group]] * len(values), pa.int32())] if groups else []
                found = [*kept, *value, pa.array(cluster), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(found, names=[str(i) for i in range(len(found))])

    return run
