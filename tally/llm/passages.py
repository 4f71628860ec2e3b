"""Removing passages that an earlier document already has.

A passage repeats if ``window`` consecutive words of it also stand in a document with a
smaller id. Comparing all long windows at once would move one key per word of the corpus
with its document. The search therefore starts with windows of a few words and moves only half
a key for each: two that agree by chance are candidates too many, which the next level
tells apart. Windows repeated at one length are extended to twice that length, and only they
travel at the next level, until the wanted length is reached or no candidate survives. The last
level moves whole keys and also says which document comes first.

Documents are dealt to chunks of a few megabytes. A chunk sends each distinct key once,
so a passage that a third of all documents share costs one key per chunk, and it gets back
one bit per key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tally.llm import words as W
from tally.llm.frames import chunk_of, unused, without

FIRST_WINDOW = 4
_LAST = np.iinfo(np.int64).max


def lengths(window: int, first: int = FIRST_WINDOW) -> list[int]:
    """Window lengths of the levels: ``first``, doubled until ``window``."""
    sizes = [min(first, window)]
    while sizes[-1] < window:
        sizes.append(min(2 * sizes[-1], window))
    return sizes


class _Chunk:
    """The windows of a chunk's texts that are still candidates, level by level."""

    def __init__(self, table: pa.Table, text: str, ids: str, sizes: list[int]):
        self.words = W.split(table[text])
        self.ids = table[ids].fill_null(_LAST).to_numpy()
        self.sizes, self.level = sizes, 0
        self.keys = W.window_keys(self.words.keys(), sizes[0])
        self.at, self.text = self.words.window_text(sizes[0])
        self._group()

    def _group(self) -> None:
        """The distinct keys, in order, with how often each stands here and its first document."""
        keys = self.keys[self.at]
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        opens = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order
        self.distinct = ordered[opens]
        self.count = np.diff(opens, append=len(keys))
        self.of = np.empty(len(keys), np.int64)
        self.of[order] = np.repeat(np.arange(len(opens)), self.count)
        if self.level == len(self.sizes) - 1 and len(keys):
            self.earliest = np.minimum.reduceat(self.ids[self.text[order]], opens)
        else:
            self.earliest = np.zeros(0, np.int64)

    def extend(self, elsewhere: np.ndarray) -> None:
        """Keep windows found more than once and extend them to the next length.

        ``elsewhere`` says of each distinct key whether another chunk has it.
        """
        size, to = self.sizes[self.level : self.level + 2]
        found = np.zeros(len(self.keys) + 1, dtype=bool)
        found[self.at] = (elsewhere | (self.count > 1))[self.of]
        at, text = self.words.window_text(to)
        both = found[at] & found[at + to - size]
        self.at, self.text = at[both], text[both]
        self.keys = W.extended(self.keys, size, to)
        self.level += 1
        self._group()



def _answers(table: pa.Table, level: int) -> np.ndarray:
    """The bits that came back for the distinct keys of one level."""
    rows = sorted((r for r in table.to_pylist() if r["level"] == level), key=lambda r: r["slot"])
    parts = [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n"]).astype(bool) for r in rows]
    return np.concatenate([np.zeros(0, bool), *parts])


def _sender(level: int, text: str, ids: str, chunk: str, sizes: list[int], n: int):
    """A function that sends a chunk's distinct candidates of one level, grouped by slot."""

    def send(table: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        own = _Chunk(table, text, ids, sizes)
        for earlier in range(level):
            own.extend(_answers(answers, earlier))
        slots = W.slots(own.distinct, n)
        opens = np.flatnonzero(np.diff(slots, prepend=np.uint64(n)))
        ends = [*opens[1:], len(slots)]
        number = table[chunk][0].as_py()
        # A slot gets about a million keys at any size of the corpus, so half a key tells nearly all apart.
        keys = own.distinct if level == len(sizes) - 1 else own.distinct.astype(np.uint32)
        return pa.table(
            {
                "slot": pa.array(slots[opens].astype(np.int64)),
                "chunk": pa.array(np.full(len(opens), number, np.int64)),
                "keys": pa.array([keys[a:b].tobytes() for a, b in zip(opens, ends)], pa.binary()),
                "earliest": pa.array([own.earliest[a:b].tobytes() for a, b in zip(opens, ends)], pa.binary()),
            }
        )

    # Spark tells a grouped from a cogrouped function by its parameters.
    return (lambda table: send(table)) if level == 0 else (lambda table, answers: send(table, answers))


def _answerer(level: int, last: bool):
    """A function that tells each chunk which of its keys other chunks have (at the last level: earlier)."""

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64 if last else np.uint32) for k in table["keys"].to_pylist()]
        sizes = np.array([len(k) for k in keys])
        joined = np.concatenate(keys)
        order = np.argsort(joined, kind="stable")
        ordered = joined[order]
        opens = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        count = np.diff(opens, append=len(joined))
        found = np.empty(len(joined), bool)
        if last:
            earliest = np.concatenate([np.frombuffer(e, np.int64) for e in table["earliest"].to_pylist()])
            found[order] = np.repeat(np.minimum.reduceat(earliest[order], opens), count) < earliest[order]
        else:
            found[order] = np.repeat(count > 1, count)
        return pa.table(
            {
                "chunk": table["chunk"],
                "level": pa.array(np.full(len(keys), level, np.int32)),
                "slot": table["slot"],
                "n": pa.array(sizes.astype(np.int32)),
                "bits": pa.array([np.packbits(b).tobytes() for b in np.split(found, np.cumsum(sizes)[:-1])], pa.binary()),
            }
        )

    return answer


def _remover(text: str, ids: str, sizes: list[int], columns: list[str]):
    """A function that cuts the repeated words out of a chunk's texts."""

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Chunk(table, text, ids, sizes)
        for level in range(len(sizes) - 1):
            own.extend(_answers(answers, level))
        elsewhere = _answers(answers, len(sizes) - 1)
        repeats = elsewhere[own.of] | (own.ids[own.text] > own.earliest[own.of])
        words = own.words
        change = np.zeros(len(words.starts) + 1, np.int64)
        at = own.at[repeats]
        np.add.at(change, at, 1)
        np.add.at(change, at + sizes[-1], -1)
        gone = np.cumsum(change[:-1]) > 0
        removed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (np.diff(words.first) > 0)
        texts = table[text].to_pylist()
        for t in np.flatnonzero(removed):
            texts[t] = _kept(words, gone, t)
        columns_out = {c: table[c] for c in columns}
        columns_out[text] = pa.array(texts, pa.string())
        return pa.table(
            columns_out
            | {"n_words": pa.array(np.diff(words.first).astype(np.int64)), "n_removed": pa.array(removed.astype(np.int64))}
        )

    return remove


def _kept(words: W.Words, gone: np.ndarray, text: int) -> str:
    """A text without its removed words; each takes the white space after it along."""
    a, b = words.first[text], words.first[text + 1]
    turns = np.flatnonzero(np.diff(gone[a:b], prepend=not gone[a])) + a
    begin, end = words.offsets[text], words.offsets[text + 1]
    edges = [begin, *words.starts[turns[1:]], end]
    return b"".join(
        words.data[x:y].tobytes() for turn, x, y in zip(turns, edges, edges[1:]) if not gone[turn]
    ).decode()


def remove_repeated(
    docs: DataFrame, window: int = 13, text: str = "text", ids: str = "doc_id", first: int = FIRST_WINDOW
) -> DataFrame:
    """Cut out every word covered by a window that also starts in a document with a smaller id.

    Returns the rows of ``docs`` with the remaining ``text`` and the counts ``n_words``
    and ``n_removed`` (input columns of these names are replaced). Windows are judged on
    the input. Rows of the same id do not shorten each other; a null id counts as the
    largest. A null text has no words and stays null; a text shorter than the window is
    never cut; a text that repeats as a whole becomes empty. Keys are 64-bit hashes.
    """
    docs = without(docs, "n_words", "n_removed")
    sizes = lengths(window, first)
    number, n = chunk_of(docs, text, ids)
    chunk = unused(docs, "chunk")
    chunked = docs.withColumn(chunk, number)
    answers = None
    for level in range(len(sizes)):
        send = _sender(level, text, ids, chunk, sizes, n)
        own = chunked.groupBy(chunk)
        if answers is not None:
            own = own.cogroup(answers.groupBy("chunk"))
        sent = own.applyInArrow(send, "slot long, chunk long, keys binary, earliest binary")
        new = sent.groupBy("slot").applyInArrow(
            _answerer(level, level == len(sizes) - 1), "chunk long, level int, slot long, n int, bits binary"
        )
        answers = new if answers is None else answers.unionByName(new)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (
        chunked.groupBy(chunk)
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(_remover(text, ids, sizes, docs.columns), f"{schema}, n_words long, n_removed long")
    )
