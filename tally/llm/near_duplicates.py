"""Near duplicates by weighted MinHash.

A document is the set of its five-word shingles, each weighing its count times an inverse
document frequency. Improved consistent weighted sampling draws shingles such that two
documents draw the same one with a probability equal to their weighted Jaccard similarity.
Documents that agree in all draws of a band are candidates, and candidates are compared by
their exact weighted similarity.

Equal texts are one node from the start. Each bucket of candidates first compares its members
with its most central one, which joins a large group of near copies at once. Where members
are still apart, all of them are compared: a bucket is dealt to blocks, and a task takes two
blocks. It sends back only what connects its members, so neither texts nor links grow with
the number of pairs. Buckets of more than one block try a few more pivots before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm import words as W
from tally.llm.components import merged
from tally.llm.frames import CHUNK_BYTES, checkpointed, text_bytes, unused, without

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 5
COUNTERS = 1 << 16
RARE = 0.1
PART_ROWS = 250_000
# Most members and bytes of text in a block, pivots tried by larger buckets, and shingles compared at once.
BLOCK, BLOCK_BYTES = 1024, 2_000_000
PIVOTS = (1, 4, 16)
COLUMNS = 1024

_random = np.random.default_rng(5)
_DRAWS = 1 << 16
# Draws of the sampling scheme: r and c from Gamma(2, 1), b uniform; one row per shingle hash.
_R = _random.gamma(2, 1, _DRAWS)
_B = _random.random(_DRAWS)
_START = (np.log(_random.gamma(2, 1, _DRAWS)) + _R * _B - _R).astype(np.float32)
_STEPS = _random.integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _counted(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their keys, counts, and the text; ordered by text.

    A text of one to four words has one shingle, all its words.
    """
    words = W.split(texts)
    keys = words.keys()
    at, text = words.window_text(SHINGLE)
    shingles = W.window_keys(keys, SHINGLE)[at]
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    whole = [W.window_keys(keys[words.first[t] : words.first[t + 1]], int(n[t]))[0] for t in short]
    shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
    text = np.concatenate([text, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    opens = np.flatnonzero(new)
    return shingles[opens], np.diff(opens, append=len(text)), text[opens]


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def inverse_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """The weight of a shingle by its counter, from counts over all documents.

    It is 1 for shingles in at most a tenth of the documents and falls with the logarithm of
    that share to 1/2 for one in all of them, so a large group of near copies stays alike.
    Counters are shared by many shingles, which adds well under a hundredth to a share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS + 1, np.int64)
        for batch in batches:
            for part in W.slices(batch, "text"):
                shingles, _, of = _counted(part["text"])
                pairs = np.unique(of * COUNTERS + _counter(shingles))
                total[:-1] += np.bincount(pairs % COUNTERS, minlength=COUNTERS)
                total[-1] += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": used, "n": total[used]})

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n"))
    found = np.zeros(COUNTERS + 1)
    for counter, n in counts.collect():
        found[counter] = n
    share = np.maximum(found[:-1] / max(1, found[-1]), RARE)
    return 0.5 + 0.5 * np.log(share) / log(RARE)


def _bands(shingles: np.ndarray, weights: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """One key per text and band; texts without shingles get keys that are not used."""
    found = np.zeros((n, BANDS), np.uint64)
    if not len(text):
        return found
    opens = np.flatnonzero(np.diff(text, prepend=-1))
    size = np.diff(opens, append=len(text))
    heavy = np.flatnonzero(weights != 1)
    logs = np.log(weights[heavy])
    for k, step in enumerate(_STEPS):
        draw = ((shingles * step) >> np.uint64(48)).astype(np.int64)
        rank = _START[draw]
        own = draw[heavy]
        level = np.floor(logs / _R[own] + _B[own])
        rank[heavy] -= (_R[own] * level).astype(np.float32)
        lowest = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, opens), size))
        first = lowest[np.searchsorted(lowest, opens)]
        levels = np.zeros(len(text))
        levels[heavy] = level
        sample = W.mixed(shingles[first] + levels[first].astype(np.int64).astype(np.uint64))
        band = found[text[opens], k // ROWS]
        found[text[opens], k // ROWS] = W.mixed(band * np.uint64(31) + sample + np.uint64(k))
    return found


def signatures(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``weight`` and ``bands`` of every row (id, node, text); bands are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                shingles, count, text = _counted(part["text"])
                weights = count * frequencies[_counter(shingles)]
                total = np.bincount(text, weights, minlength=part.num_rows)
                bands = _bands(shingles, weights, text, part.num_rows).view(np.int64)
                lists = [b if t else None for b, t in zip(bands, total)]
                columns = {"id": part["id"], "node": part["node"], "weight": pa.array(total)}
                yield pa.RecordBatch.from_pydict(columns | {"bands": pa.array(lists, pa.list_(pa.int64()))})

    return docs.mapInArrow(sign, "id long, node long, weight double, bands array<long>")


def similarities(left: pa.Array, right: pa.Array, frequencies: np.ndarray) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts."""
    sides = [_counted(side) for side in (left, right)]
    shingles, count, pair = (np.concatenate(x) for x in zip(*sides))
    weights = count * frequencies[_counter(shingles)]
    order = np.lexsort((shingles, pair))
    shingles, weights, pair = shingles[order], weights[order], pair[order]
    same = (shingles[1:] == shingles[:-1]) & (pair[1:] == pair[:-1])
    both = np.bincount(pair[1:][same], np.minimum(weights[1:], weights[:-1])[same], minlength=len(left))
    total = np.bincount(pair, weights, minlength=len(left))
    return both / np.maximum(total - both, 1e-9)


def _verified(pairs: DataFrame, texts: DataFrame, frequencies: np.ndarray, similarity: float) -> DataFrame:
    """``pairs`` (a, b) with ``similar``: whether their texts reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text_a", 500_000):
                alike = similarities(part["text_a"], part["text_b"], frequencies) >= similarity
                yield pa.RecordBatch.from_pydict({"a": part["a"], "b": part["b"], "similar": pa.array(alike)})

    of_a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    of_b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(of_a, "a").join(of_b, "b").mapInArrow(compare, "a long, b long, similar boolean")


def connected(table: pa.Table, frequencies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the rows (text, position) of one position with those of the other, or all if there is one.

    Returns pairs of row numbers that connect all rows which similar pairs connect, less than one for each row.
    """
    shingles, count, row = _counted(table["text"])
    weights = frequencies[_counter(shingles)]
    total = np.bincount(row, count * weights, minlength=table.num_rows)
    # A shingle that comes c times is c items, so the smaller of two counts is the number of items in common.
    copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    shingles, weights, row = (np.repeat(x, count) for x in (shingles, weights, row))
    _, item, texts = np.unique(W.mixed(shingles + copy.astype(np.uint64)), return_inverse=True, return_counts=True)
    common = np.cumsum(texts > 1) - 1
    kept = texts[item] > 1
    item, weights, row = common[item[kept]], weights[kept], row[kept]
    order = np.argsort(item, kind="stable")
    item, weights, row = item[order], weights[order], row[order]

    position = table["position"].to_numpy()
    left, right = np.flatnonzero(position == position.min()), np.flatnonzero(position == position.max())
    both = np.zeros((len(left), len(right)))
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, COLUMNS):
        part = slice(*np.searchsorted(item, [low, low + COLUMNS]))
        has = np.zeros((table.num_rows, COLUMNS))
        has[row[part], item[part] - low] = np.sqrt(weights[part])
        both += has[left] @ has[right].T
    alike = both >= similarity * (total[left][:, None] + total[right] - both) - 1e-9

    group, before = np.arange(table.num_rows), None
    while before is None or (group != before).any():
        before = group.copy()
        group[left] = np.minimum(group[left], np.where(alike, group[right], table.num_rows).min(axis=1))
        group[right] = np.minimum(group[right], np.where(alike, group[left][:, None], table.num_rows).min(axis=0))
    rows = np.flatnonzero(group != np.arange(table.num_rows))
    return rows, group[rows]


def _compared_in_blocks(members: DataFrame, texts: DataFrame, frequencies: np.ndarray, similarity: float) -> DataFrame:
    """What connects members (node, bucket, label, size) of a bucket, as pairs (a, b).

    Members of the bucket's largest group are connected already. They get blocks of their own,
    which meet the blocks of all others but not each other.
    """

    def blocks(n: str, size: str) -> Column:
        return F.ceil(F.greatest(F.expr(n) / BLOCK, F.expr(size) / BLOCK_BYTES)).cast("int")

    groups = members.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    main = groups.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "size", "label")).alias("main"))
    one = blocks("n", "size") == 1
    dealt = main.select(
        "bucket",
        F.when(~one, F.col("main.label")).alias("main"),
        F.when(one, 1).otherwise(blocks("n - main.n", "size - main.size")).alias("others"),
        F.when(one, 0).otherwise(blocks("main.n", "main.size")).alias("mains"),
    )
    inside = F.col("label").eqNullSafe(F.col("main"))
    place = F.pmod(F.xxhash64("node", F.lit("block")), F.when(inside, F.col("mains")).otherwise(F.col("others"))).cast("int")
    placed = members.join(dealt, "bucket").withColumn("position", F.when(inside, F.col("others")).otherwise(0) + place)
    meets = F.sequence(F.lit(0), F.col("others") + F.when(inside, 0).otherwise(F.col("mains")) - 1)
    tasks = placed.select("node", "bucket", "position", F.explode(meets).alias("other")).select(
        "node", "bucket", "position", F.least("position", "other").alias("low"), F.greatest("position", "other").alias("high")
    )

    def compare(table: pa.Table) -> pa.Table:
        a, b = connected(table, frequencies, similarity)
        return pa.table({"a": table["node"].take(pa.array(a)), "b": table["node"].take(pa.array(b))})

    return tasks.join(texts, "node").groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", ids: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """Add ``class_id``, the smallest id among a document's near duplicates, and ``stays``.

    Documents are alike if the weighted Jaccard similarity of their five-word shingles is
    ``similarity`` or more, and likeness carries over: a copy of a copy is in the class.
    Equal texts are always alike, empty ones too. ``stays`` is true for one document of
    each class, the one with the smallest id (rows that repeat its id and text are marked too). A null text is alike to nothing and stays. Null ids count only
    if a class has no other. Input columns of the two names are replaced.
    """
    docs = without(docs, "class_id", "stays")
    named = docs.select(F.col(ids).cast("long").alias("id"), F.xxhash64(text).alias("node"), F.col(text).alias("text")).filter("text is not null")
    frequencies = inverse_frequencies(docs, text)
    signed = signatures(named, frequencies)
    # A saved table has a file for each part, empty or not, so parts follow the size of the texts.
    pieces = max(1, ceil(text_bytes(docs, text) / CHUNK_BYTES))
    nodes = checkpointed(
        signed.groupBy("node").agg(F.min("id").alias("id"), F.any_value("weight").alias("weight"), F.any_value("bands").alias("bands")), pieces
    )
    parts = max(1, ceil(nodes.count() / PART_ROWS))
    labels = nodes.select("node", F.col("node").alias("label"))

    members = nodes.select("node", "weight", F.posexplode("bands").alias("band", "value")).select(
        "node", "weight", F.xxhash64("band", "value").alias("bucket")
    )
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    crowded = members.join(shared, "bucket")
    central = crowded.groupBy("node").agg(F.sum("n").alias("central"))
    left = checkpointed(crowded.join(central, "node").withColumn("label", F.col("node")), parts)
    wanted = left.select("node").distinct()
    texts = checkpointed(named.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")), pieces)

    for number, pivots in enumerate(PIVOTS):
        trying = left.filter(F.col("n") > BLOCK) if number else left
        if trying.isEmpty():
            break
        trying = trying.withColumn("part", F.pmod(F.xxhash64("node", F.lit(number)), F.lit(pivots)))
        best = F.max(F.struct("central", "node", "weight", "label")).alias("pivot")
        chosen = trying.groupBy("bucket", "part").agg(best)
        alike = F.least("weight", "pivot.weight") >= similarity * F.greatest("weight", "pivot.weight")
        pairs = (
            trying.join(chosen, ["bucket", "part"])
            .filter((F.col("label") != F.col("pivot.label")) & alike)
            .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"))
            .distinct()
        )
        similar = _verified(pairs, texts, frequencies, similarity).filter("similar").select("a", "b")
        # All tasks compare; only the links that they find are brought into few parts.
        links = checkpointed(similar.repartition(parts))
        labels = merged(labels, links, parts)
        now = left.drop("label", "n").join(labels, "node")
        apart = now.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
        left = checkpointed(now.join(apart.filter("low < high").select("bucket", "n"), "bucket"), parts)
    sized = left.join(texts.select("node", F.octet_length("text").alias("size")), "node")
    links = _compared_in_blocks(sized.filter("n > 2"), texts, frequencies, similarity)
    labels = merged(labels, checkpointed(links.distinct(), parts), parts)

    members = nodes.join(labels, "node")
    first = F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first")
    classes = members.groupBy("label").agg(first).select("label", "first.id", F.col("first.node").alias("kept"))
    known = labels.join(classes, "label").select("node", F.col("id").alias("class_id"), (F.col("node") == F.col("kept")).alias("stays"))
    node = unused(docs, "node")
    keyed = docs.withColumn(node, F.when(F.col(text).isNotNull(), F.xxhash64(text)))
    joined = keyed.join(known.withColumnRenamed("node", node), node, "left")
    alone = F.col(text).isNull()
    return joined.select(
        *[f"`{c}`" for c in docs.columns],
        F.when(alone, F.col(ids)).otherwise(F.col("class_id")).alias("class_id"),
        (alone | F.col("stays") & F.col(ids).eqNullSafe(F.col("class_id"))).alias("stays"),
    )


def one_of_each(docs: DataFrame, text: str = "text", ids: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that stay: one for each class of near duplicates, and every null text."""
    columns = [f"`{c}`" for c in docs.columns]
    staying = near_duplicates(docs, text, ids, similarity).filter("stays")
    again, value = unused(docs, "again"), F.col(text)
    # Only rows that repeat both id and text still share a class here.
    number = F.row_number().over(Window.partitionBy(ids, F.xxhash64(text)).orderBy(F.lit(0)))
    return staying.withColumn(again, number).filter((F.col(again) == 1) | value.isNull()).select(*columns)
