"""Log-likelihood of documents under a recurrent word model.

Words fall into classes by their last two bytes. In each class, the words most frequent in
the training documents have a slot of their own, and one slot stands for all others. A gated
recurrent network predicts class and slot from all words before; a word of the shared slot
then has the share that its count gives it, with one count to spare for unseen words.

Word counts cover all training documents. Documents are dealt to chunks, which send each
distinct word once and get its total back. The network learns from every training document:
tasks train copies of it on their own documents, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import gated_network as G
from tally.llm import words as W
from tally.llm.frames import checkpointed, chunk_of, unused, without

END = np.uint64(0)
# Documents that the first and the second pass learn from, by sixteenths.
PASSES = ((0, 1), (1, 16))
_PIECES = 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CLASS = np.uint64(G.CLASSES - 1)


def tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's words in lower case and of its end, and where each text starts.

    The low bits of a key are the word's class; class 0 has only the end.
    """
    words = W.split(texts)
    words.data = _LOWER[words.data]
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    kind = np.uint64(1) + W.mixed(before << np.uint64(8) | last) % _CLASS
    keys = words.keys() & ~_CLASS | kind
    return np.insert(keys, words.first[1:], END), words.first + np.arange(len(words.first))


@dataclass
class Lexicon:
    """What is known of the training words: totals, and the words with slots of their own."""

    total: int
    distinct: int
    rest: np.ndarray  # tokens of each class without a slot of their own
    kinds: np.ndarray  # distinct words of each class without one
    keys: np.ndarray  # words with a slot, sorted
    items: np.ndarray  # the item of each

    def items_of(self, keys: np.ndarray) -> np.ndarray:
        """The network's item for each token."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        own = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        shared = (keys & _CLASS).astype(np.int64) * G.SLOTS
        return np.where(own, self.items[at], shared) if len(self.keys) else shared


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _sender(chunk: str, n: int):
    """A function that sends a chunk's distinct words with their counts in training documents."""

    def send(table: pa.Table) -> pa.Table:
        keys, first = tokens(table["text"])
        learns = np.repeat(table["learns"].to_numpy(), np.diff(first))
        distinct, of = np.unique(keys, return_inverse=True)
        counts = np.bincount(of[learns], minlength=len(distinct)).astype(np.int32)
        slots = W.slots(W.mixed(distinct), n)
        order = np.argsort(slots, kind="stable")
        opens = np.flatnonzero(np.diff(slots[order], prepend=np.uint64(n)))
        parts = np.split(order, opens[1:])
        return pa.table(
            {
                "slot": pa.array(slots[order][opens].astype(np.int64)),
                "chunk": pa.array([table[chunk][0].as_py()] * len(parts), pa.int64()),
                "keys": pa.array([distinct[p].tobytes() for p in parts], pa.binary()),
                "counts": pa.array([counts[p].tobytes() for p in parts], pa.binary()),
            }
        )

    return send


def _totaller(table: pa.Table) -> pa.Table:
    """Each chunk's words with their totals, and (as chunk -1) figures of the slot's words.

    These are, for each class, its tokens, its distinct words and its most frequent words.
    """
    keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.int32) for c in table["counts"].to_pylist()])
    distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(of, counts, minlength=len(distinct)).astype(np.int64)
    kind = (distinct & _CLASS).astype(np.int64)
    known = total > 0
    figures = [np.bincount(kind, total, G.CLASSES), np.bincount(kind[known], minlength=G.CLASSES)]
    order = np.lexsort((distinct, -total, kind))
    place = np.arange(len(order)) - np.searchsorted(kind[order], np.arange(G.CLASSES))[kind[order]]
    top = order[(place < G.SLOTS - 1) & known[order]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table(
        {
            "chunk": pa.array([*table["chunk"].to_pylist(), -1], pa.int64()),
            "slot": pa.array([*table["slot"].to_pylist(), table["slot"][0].as_py()], pa.int64()),
            "keys": pa.array([k.tobytes() for k in keys] + [distinct[top].tobytes()], pa.binary()),
            "totals": pa.array([t.tobytes() for t in np.split(total[of], ends)] + [total[top].tobytes()], pa.binary()),
            "figures": pa.array([None] * len(keys) + [np.concatenate(figures).astype(np.int64).tolist()], pa.list_(pa.int64())),
        }
    )


def _lexicon(answers: DataFrame) -> Lexicon:
    """Put the slots' figures together; Spark ranks the frequent words of all slots."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, totals in zip(batch["keys"].to_pylist(), batch["totals"].to_pylist()):
                key = np.frombuffer(keys, np.uint64)
                yield pa.RecordBatch.from_pydict(
                    {"kind": (key & _CLASS).astype(np.int64), "key": key.view(np.int64), "n": np.frombuffer(totals, np.int64)}
                )

    own = answers.filter("chunk = -1")
    sums = own.select(F.posexplode("figures").alias("place", "n")).groupBy("place").agg(F.sum("n"))
    figures = np.zeros(2 * G.CLASSES, np.int64)
    for place, n in sums.collect():
        figures[place] = n
    tokens_of, kinds = figures[: G.CLASSES], figures[G.CLASSES :]
    total, distinct = int(tokens_of.sum()), int(kinds.sum())
    # A frequent word has at least this many tokens, so there are never more than 100,000 of them.
    frequent = own.select("keys", "totals").mapInArrow(spread, "kind long, key long, n long").filter(F.col("n") >= total / 100_000)
    found = sorted((kind, -n, key) for kind, key, n in frequent.collect() if kind)
    rest, kinds, keys, items = tokens_of.copy(), kinds.copy(), [], []
    used = np.zeros(G.CLASSES, np.int64)
    for kind, n, key in found:
        if used[kind] < G.SLOTS - 1:
            used[kind] += 1
            keys.append(key)
            items.append(kind * G.SLOTS + used[kind])
            rest[kind] += n
            kinds[kind] -= 1
    order = np.argsort(np.array(keys, np.int64).view(np.uint64))
    return Lexicon(total, distinct, rest, kinds, np.array(keys, np.int64).view(np.uint64)[order], np.array(items, np.int64)[order])


def _learnt(docs: DataFrame, lexicon: Lexicon, start: np.ndarray) -> np.ndarray:
    """The network after a pass over ``docs`` (text), averaged over the tasks by their tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = G.Network(start), 0
        for batch in batches:
            for part in W.slices(batch, "text", 4_000_000):
                keys, first = tokens(part["text"])
                network.learn(lexicon.items_of(keys), first)
                seen += len(keys)
        if seen:
            pieces = [p.astype(np.float64) * seen for p in np.array_split(network.vector, _PIECES)]
            columns = {"piece": list(range(_PIECES)), "seen": [seen] * _PIECES}
            yield pa.RecordBatch.from_pydict(columns | {"sums": pa.array([p.tobytes() for p in pieces], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s) for s in table["sums"].to_pylist())
        seen = sum(table["seen"].to_pylist())
        return pa.table({"piece": table["piece"][:1], "average": pa.array([(total / seen).tobytes()], pa.binary())})

    sums = docs.mapInArrow(learn, "piece long, seen long, sums binary")
    found = sums.groupBy("piece").applyInArrow(add, "piece long, average binary").orderBy("piece").collect()
    return np.concatenate([np.frombuffer(r["average"]) for r in found]).astype(np.float32) if found else start


def _scorer(text: str, columns: list[str], lexicon: Lexicon, vector: np.ndarray):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, first = tokens(table[text])
        known = np.concatenate([np.frombuffer(k, np.uint64) for k in answers["keys"].to_pylist()])
        totals = np.concatenate([np.frombuffer(t, np.int64) for t in answers["totals"].to_pylist()])
        order = np.argsort(known)
        count = totals[order][np.searchsorted(known[order], keys)]
        items, kind = lexicon.items_of(keys), (keys & _CLASS).astype(np.int64)
        logs = G.Network(vector).log_probabilities(items, first)
        shared = (items % G.SLOTS == 0) & (kind > 0)
        spare = lexicon.rest + lexicon.kinds + 1
        logs[shared] += np.log((count[shared] + 1) / spare[kind[shared]])
        base = np.log10((count + 1) / (lexicon.total + lexicon.distinct + 1))
        sums = [np.add.reduceat(x, first[:-1]) for x in (count > 0, base, logs / np.log(10))]
        found = (np.diff(first), sums[0].astype(np.int64), np.full(len(first) - 1, lexicon.total), sums[1], sums[2])
        return pa.table({c: table[c] for c in columns} | dict(zip(RESULTS, found)))

    return score


RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_documents(docs: DataFrame, learns: str, text: str = "text", ids: str = "doc_id") -> DataFrame:
    """Add each text's log10 probability (``score``) under a model of the rows where ``learns`` is true.

    Also returns the number of tokens (words and one end), how many of them the training
    documents have, all training tokens, and ``base_score``, the same for single word counts
    with one added. Input columns of these names are replaced. A null text counts as empty
    and has only its end; a null ``learns`` as false. Without training documents, words
    get the probabilities of an untrained network.
    """
    docs = without(docs, *RESULTS)
    chunk, columns = unused(docs, "chunk"), docs.columns
    number, n = chunk_of(docs, text, ids)
    slim = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"), number.alias(chunk))
    sent = slim.groupBy(chunk).applyInArrow(_sender(chunk, n), "slot long, chunk long, keys binary, counts binary")
    answers = checkpointed(
        sent.groupBy("slot").applyInArrow(_totaller, "chunk long, slot long, keys binary, totals binary, figures array<long>")
    )
    lexicon = _lexicon(answers)
    vector = G.initial()
    part = F.pmod(F.xxhash64("text"), F.lit(16))
    for begin, end in PASSES:
        vector = _learnt(slim.filter("learns").filter((part >= begin) & (part < end)).select("text"), lexicon, vector)
    full = docs.withColumn(chunk, number)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    scored = _scorer(text, columns, lexicon, vector)
    return (
        full.groupBy(chunk)
        .cogroup(answers.filter("chunk >= 0").select("chunk", "keys", "totals").groupBy("chunk"))
        .applyInArrow(scored, f"{schema}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
