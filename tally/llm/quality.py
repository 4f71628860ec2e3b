"""Cleaning documents line by line, then judging what is left.

Each line is judged by itself. It is removed if most of it is not prose: words that are
bare separators (a navigation bar), words that end in piled-up marks, or one word said
over and over; if it is a short fragment without closing punctuation; or if boilerplate
phrases make up a good part of it. Of a longer line only the sentences are removed of which
they do, so an article written as one line may mention such a phrase. A document that loses
too many of its words this way is rejected, as is one that is very short or mostly repeats
itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tally.llm import words as W
from tally.llm.frames import without

# Phrases of licence notes, consent banners and page furniture.
BOILERPLATE = (
    r"all rights reserved|licensed under|terms of (use|service)|privacy policy|cookie policy|"
    r"uses? cookies|enable javascript|subscribe to our newsletter|click here to|lorem ipsum"
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
MAX_BAD_PERCENT = 30
MIN_BOILERPLATE_PERCENT = 10
SHORT_LINE = 5

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_PILED = np.isin(np.arange(256), np.frombuffer(b"!?#*$%&+=~^_", np.uint8))
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".!?:;\"')]}", np.uint8)) | (np.arange(256) >= 0x80)
_BARE = np.isin(np.arange(256), np.frombuffer(b"|<>/\\-+*#=~_.:", np.uint8))
_PHRASE = re.compile(BOILERPLATE, re.IGNORECASE)
_WORD = re.compile(r"[^ \t-\r]+")
_SENTENCE = re.compile(r".*?[.!?][\"')\]]*[ \t-\r]+|.+", re.DOTALL)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")
VERDICTS = ("base_failed", "kept")


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values[at[i]:at[i + 1]]``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[at])


def _repeated_words(words: W.Words, keys: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in three-word windows that the text has twice or more."""
    at, text = words.window_text(3)
    windows = W.mixed(W.window_keys(keys, 3)[at] + text.astype(np.uint64))
    _, of, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(keys) + 2, dtype=bool)
    start = at[count[of] > 1]
    for shift in range(3):
        repeated[start + shift] = True
    return _sums(repeated[: len(keys)], words.first)


def _bad_lines(words: W.Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The line (numbered through the batch) of every word, and whether the word's line fails."""
    data, starts, ends = words.data, words.starts, words.ends
    text = words.text_of()
    line = np.cumsum(data == 0x0A)[starts] + text
    new = np.concatenate([[True], line[1:] != line[:-1]]) if len(line) else np.zeros(0, bool)
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
    bare = (ends - starts == 1) & _BARE[last]
    piled = (ends - starts > 2) & _PILED[last] & _PILED[before]
    again = np.concatenate([[False], keys[1:] == keys[:-1]]) & ~new if len(keys) else new
    opens = np.append(np.flatnonzero(new), len(line))
    size = np.diff(opens)
    bad = _sums(bare | piled | again, opens)
    fails = 100 * bad > MAX_BAD_PERCENT * size
    fails |= (size < SHORT_LINE) & ~_CLOSING[last[opens[1:] - 1]]
    return line, np.repeat(fails, size)


def _is_boilerplate(text: str) -> bool:
    """Whether boilerplate phrases make up a good part of the text's characters, blanks aside."""
    phrases = sum(len(w) for m in _PHRASE.finditer(text) for w in m.group().split())
    return phrases > 0 and 100 * phrases >= MIN_BOILERPLATE_PERCENT * sum(map(len, _WORD.findall(text)))


def _judge(batch: pa.RecordBatch, text: str) -> dict[str, pa.Array]:
    words = W.split(batch[text])
    keys, data, first = words.keys(), words.data, words.first
    n = np.diff(first)
    inside = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = _sums(inside[words.ends] - inside[words.starts], first)
    repeats = _repeated_words(words, keys)

    line, fails = _bad_lines(words, keys)
    texts = batch[text].to_pylist()
    blank = "".join(map(chr, np.flatnonzero(W.SPACE)))
    duplicates = np.zeros(len(texts), np.int64)
    suspects = pc.match_substring_regex(batch[text], BOILERPLATE, ignore_case=True).fill_null(False).to_numpy(zero_copy_only=False)
    lines_before = np.concatenate([[0], np.cumsum(data == 0x0A)])[words.offsets[:-1]] + np.arange(len(texts))
    failing = np.zeros(len(texts), bool)
    failing[words.text_of()[fails]] = True
    for t, value in enumerate(texts):
        if not value or "\n" not in value and not suspects[t] and not failing[t]:
            continue
        lines = value.split("\n")
        full = [x for x in lines if x.strip(blank)]
        duplicates[t] = len(full) - len(set(full))
        if suspects[t] or failing[t]:
            a, b = first[t], first[t + 1]
            own = line[a:b] - lines_before[t]
            gone = set(own[fails[a:b]].tolist())
            found = [k for k, x in enumerate(lines) if suspects[t] and k not in gone and _PHRASE.search(x)]
            for k in found:
                at, end = a + np.searchsorted(own, [k, k + 1])
                if _is_boilerplate(lines[k]):
                    fails[at:end] = True
                    gone.add(k)
                    continue
                staying = []
                for sentence in _SENTENCE.findall(lines[k]):
                    end = at + len(_WORD.findall(sentence))
                    if _is_boilerplate(sentence):
                        fails[at:end] = True
                    else:
                        staying.append(sentence)
                    at = end
                if fails[end - 1]:
                    staying[-1] = staying[-1].rstrip(blank)
                lines[k] = "".join(staying)
            texts[t] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    lost = _sums(fails, first)
    failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n)
    found = (n, word_chars, _sums(_SYMBOL[data], words.offsets), duplicates, repeats, lost)
    return (
        {text: pa.array(texts, pa.string())}
        | {c: pa.array(v.astype(np.int64)) for c, v in zip(COUNTS, found)}
        | {"base_failed": pa.array(failed), "kept": pa.array(~failed & (100 * lost <= MAX_LOST_PERCENT * n))}
    )


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Remove the lines and sentences that fail and judge each document by what it loses.

    Returns every row of ``docs`` with the cleaned ``text``, six counts taken on the text as
    given (words, code points in words, symbols, lines equal to an earlier one, words in
    repeated three-word windows, words removed), ``base_failed`` (under 50
    words, or over half of them repeated) and ``kept``. Input columns of these names are
    replaced. A null text has no words, stays null and is not kept; blank lines never fail.
    """
    docs = without(docs, *COUNTS, *VERDICTS)
    columns = docs.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                found = {c: part[c] for c in columns} | _judge(part, text)
                yield pa.RecordBatch.from_pydict(found)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    added = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} boolean" for c in VERDICTS)])
    return docs.mapInArrow(judge, f"{schema}, {added}")
