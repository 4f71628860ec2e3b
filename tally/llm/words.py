"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. These bytes never occur inside a multi-byte UTF-8 character, so the
texts of an Arrow column can be split without decoding them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH = 250_000  # bytes hashed at once; each takes some 34 bytes of memory

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_GAP = re.compile(rb"[ \t-\r]")

_random = np.random.default_rng(20250101)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[SPACE] = 0
_PLACE = _random.integers(1, 2**63, 65_536, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over their range (the SplitMix64 finalizer)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def run_keys(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; ``first`` says where the runs begin."""
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(first, np.diff(first, append=len(data)))
    return mixed(np.add.reduceat(_BYTE[data] * _PLACE[place & 0xFFFF], first))


@dataclass
class Words:
    """Words of a batch of texts.

    ``data`` holds the texts' bytes one after another, ``offsets`` where each text starts
    in it; word i covers ``data[starts[i]:ends[i]]``; text t has the words
    ``first[t]`` to ``first[t + 1] - 1``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        keys = np.zeros(len(self.starts), np.uint64)
        # A word's hash is a sum over its bytes, so any stretch of text can be added on its own.
        for begin in range(int(self.starts[0]) if len(keys) else 0, int(self.ends[-1]) if len(keys) else 0, STRETCH):
            end = begin + STRETCH
            first, last = np.searchsorted(self.starts, [begin + 1, end]) - [1, 0]
            starts = self.starts[first:last]
            data = self.data[begin:end]
            opens = np.maximum(starts - begin, 0)
            place = np.arange(begin, begin + len(data)) - np.repeat(starts, np.diff(opens, append=len(data)))
            values = _BYTE[data] * _PLACE[place & 0xFFFF]
            values += (place >> 16).astype(np.uint64) * values
            keys[first:last] += np.add.reduceat(values, opens)
        return mixed(keys + (self.ends - self.starts).astype(np.uint64))

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def window_text(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text of every window of ``size`` words that lies in one text."""
        text = self.text_of()
        at = np.arange(len(text))
        inside = at + size <= self.first[1:][text]
        return at[inside], text[inside]


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(places, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array | pa.ChunkedArray) -> Words:
    """The words of every text of a string column."""
    data, offsets = flat(texts)
    inside = ~SPACE[data]
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | opens[:-1]))
    ends = np.flatnonzero(inside & (~after | opens[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def extended(keys: np.ndarray, size: int, to: int) -> np.ndarray:
    """Keys of the windows of ``to`` words, from those of ``size`` words starting at each word.

    A longer window is covered by the window at its start and the one at its end, so
    ``to`` is at most twice ``size``. Windows beyond the last word get a meaningless key.
    """
    later = np.zeros_like(keys)
    shift = to - size
    later[: len(keys) - shift] = keys[shift:] if shift < len(keys) else 0
    return mixed(keys * np.uint64(0x9E3779B97F4A7C15) + later + np.uint64(to))


def window_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each word on."""
    have, keys = 1, words
    while have < size:
        to = min(2 * have, size)
        keys, have = extended(keys, have, to), to
    return keys


def slices(batch: pa.RecordBatch | pa.Table, column: str, most: int = 1_000_000):
    """Cut a batch into runs of rows with about ``most`` bytes of text, or elements of lists; a longer one stands alone."""
    length = pc.list_value_length if pa.types.is_list(batch.schema.field(column).type) else pc.binary_length
    sizes = np.cumsum(pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)) if batch.num_rows else []
    at = 0
    while at < batch.num_rows:
        base = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, base + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def parts(batch: pa.RecordBatch, column: str, most: int = 1_000_000, end: re.Pattern = _GAP) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts with at most about ``most`` bytes of text.

    A longer text is cut into rows of its own, each up to the first match of ``end`` after ``most`` bytes.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)) if batch.num_rows else []
    place = batch.schema.get_field_index(column)
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        if ends[to - 1] - before <= most:
            yield batch.slice(at, to - at)
        else:
            row, text, begin = batch.slice(at, 1), batch[column][at].as_buffer().to_pybytes(), 0
            while begin < len(text):
                found = end.search(text, begin + most)
                stop = found.end() if found else len(text)
                yield row.set_column(place, column, pa.array([text[begin:stop]], pa.string()))
                begin = stop
        at = to


def slots(keys: np.ndarray, n: int) -> np.ndarray:
    """The slot, 0 to n - 1, of each key; it never falls from one key to a larger one."""
    return ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
