"""Dealing documents to shards of nearly equal size by a histogram sort.

Rows are ordered by a 64-bit key: 39 bits from the text, so equal texts are neighbours,
then 24 bits from the id, so a large group of copies can be split. Where to cut this order
is found by counting: probes are laid between the keys, every partition counts the exact
bytes and rows below each probe, and the probes close in on each cut until it is within
tolerance. Only then do the rows move, once, and a row's place within its shard follows
from the counts.

Shards larger than a task should hold consist of several pieces, each cut the same way.
What the driver keeps grows with the number of pieces, not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.frames import checkpointed, unused, without

ROW_BYTES = 16
PIECE_BYTES = 64_000_000
TOLERANCE = 0.02
PROBES = 31
_COPIES = 1 << 24
_TOP = 1 << 63


def _below(keyed: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of ``keyed`` with a key below each of the sorted probes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            bins = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            np.add.at(total[0], bins, batch["size"].to_numpy())
            total[1] += np.bincount(bins, minlength=len(probes) + 1)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_pydict({"bin": used, "bytes": total[0][used], "rows": total[1][used]})

    counts = keyed.mapInArrow(count, "bin long, bytes long, rows long").groupBy("bin").agg(F.sum("bytes"), F.sum("rows"))
    found = np.zeros((2, len(probes) + 1), np.int64)
    for row in counts.collect():
        found[:, row[0]] = row[1:]
    return tuple(np.cumsum(found, axis=1)[:, :-1])


def splitters(keyed: DataFrame, pieces: int, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut the order into pieces of nearly equal bytes, and the rows below each.

    ``keyed`` has ``key`` (0 to 2**63 - 1) and ``size``. A cut may be off by ``tolerance`` of
    a piece if that keeps copies together; otherwise it comes as near as single keys allow.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    wanted = np.array([total * k // pieces for k in range(1, pieces)], np.int64)
    slack = tolerance * total / pieces
    low, high = np.zeros(pieces - 1, np.int64), np.full(pieces - 1, _TOP - 1, np.int64)
    best, error, rows = low.copy(), wanted.copy(), np.zeros(pieces - 1, np.int64)
    open_ = np.ones(pieces - 1, bool)
    while open_.any():
        probes = []
        for a, b in zip(low[open_].tolist(), high[open_].tolist()):
            # Probes stand between groups of copies as long as more than one group is in question.
            step = _COPIES if b - a > _COPIES else 1
            first, last = a // step, -(-b // step)
            inner = {first + (last - first) * k // (PROBES + 1) for k in range(PROBES + 2)}
            probes += [k * step for k in inner if k * step < _TOP]
        probes = np.unique(np.array(probes, np.int64))
        bytes_below, rows_below = _below(keyed, probes)
        for k in np.flatnonzero(open_):
            after = int(np.searchsorted(bytes_below, wanted[k], side="left"))
            for at in (after - 1, after):
                if 0 <= at < len(probes) and abs(bytes_below[at] - wanted[k]) < error[k]:
                    best[k], error[k], rows[k] = probes[at], abs(bytes_below[at] - wanted[k]), rows_below[at]
            if after:
                low[k] = max(low[k], probes[after - 1])
            if after < len(probes):
                high[k] = min(high[k], probes[after])
            whole = best[k] % _COPIES == 0 and error[k] <= slack
            open_[k] = not (whole or high[k] - low[k] <= 1)
    return best, rows


def shard(docs: DataFrame, shards: int, text: str = "text", ids: str = "doc_id", tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    A row's size is the UTF-8 bytes of its text, null as empty, plus ``ROW_BYTES``. Shards
    differ by little more than the tolerance or the longest text. Copies of a text share a
    shard unless the group is so large that this would upset the balance; rows equal in both
    id and text always do. Null ids are allowed. Input columns of the three names are
    replaced. Fewer rows than shards leave some shards empty.
    """
    docs = without(docs, "size", "shard", "slot")
    key, piece = unused(docs, "key"), unused(docs, "piece")
    copies = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 25), 24)
    order = copies.bitwiseOR(F.shiftrightunsigned(F.xxhash64(ids), 40))
    sized = docs.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES).withColumn(key, order)
    keyed = checkpointed(sized.select(F.col(key).alias("key"), "size"))

    total = keyed.agg(F.sum("size")).first()[0] or 0
    parts = max(1, ceil(total / shards / PIECE_BYTES))
    cuts, rows = splitters(keyed, shards * parts, tolerance)
    order_of_cuts = np.maximum.accumulate(cuts)
    before = np.concatenate([[0], np.maximum.accumulate(rows)])
    ahead = before - before[np.arange(shards * parts) // parts * parts]

    number, skipped = unused(docs, "piece_no"), unused(docs, "ahead")
    table = docs.sparkSession.createDataFrame([(k, int(n)) for k, n in enumerate(ahead)], f"{number} int, {skipped} long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(order_of_cuts, batch[key].to_numpy(), side="right")
            yield batch.append_column(piece, pa.array(found.astype(np.int32)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sized.schema)
    placed = sized.mapInArrow(place, f"{schema}, `{piece}` int").repartition(shards * parts, piece)
    rank = F.row_number().over(Window.partitionBy(piece).orderBy(key, F.xxhash64(ids), ids))
    ranked = placed.withColumn("slot", rank.cast("long") - 1)
    joined = ranked.join(F.broadcast(table), ranked[piece] == table[number])
    return joined.select(
        *[f"`{c}`" for c in docs.columns],
        "size",
        F.expr(f"`{piece}` div {parts}").cast("int").alias("shard"),
        (F.col("slot") + F.col(skipped)).alias("slot"),
    )


def shard_digests(docs: DataFrame, shards: int) -> DataFrame:
    """Where every document goes: its size, checksum, shard and slot."""
    placed = shard(docs.select("doc_id", "text"), shards)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
