"""Language identification with n-gram filters that answer for all languages at once.

Every language has a Bloom filter of the letter n-grams that are common in its documents.
The filters are stored bit-sliced: for every 64 languages, one machine word per filter position
holds that position's bit for each of them, so the words at an n-gram's positions, combined by
AND, name all languages that contain it. A text is scored by how many of its n-grams each language has,
less what the filter's known rate of false positives would give by chance.

Learning counts n-grams over all labelled documents, each by its own bytes. It keeps those that a
share of a language's documents have, so the filters grow with the languages and not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.frames import without
from tally.llm.words import flat, mixed, slices

GRAM = 4
# Filter positions for each n-gram of the language with the most, and hashes of an n-gram.
ROOM = 16
HASHES = 2
# Most (language, n-gram) pairs that a task counts before it hands them on.
PAIRS = 1 << 20
# Counts a language's documents among its n-grams, none of which has this number.
DOCUMENTS = 0
COMMON = 0.01
WORD_BITS = 64

# Bytes as they count in an n-gram: small ASCII letters, one blank for anything else in ASCII.
_LETTER = np.array([c if c >= 0x80 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 0x20 for c in range(256)], np.uint64)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the texts, each the number that its four bytes make, and the text it is in.

    Upper case counts as lower; n-grams with more than one blank are left out.
    """
    data, offsets = flat(texts)
    if len(data) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = _LETTER[data]
    size = len(data) - GRAM + 1
    gram, blanks = np.zeros(size, np.uint64), np.zeros(size, np.int8)
    for k in range(GRAM):
        gram = gram << np.uint64(8) | letters[k : k + size]
        blanks += letters[k : k + size] == 0x20
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    use = (blanks < 2) & (text[:size] == text[GRAM - 1 :])
    return gram[use].astype(np.int64), text[:size][use]


@dataclass
class Filters:
    """Bit-sliced Bloom filters: language l has position p if ``words[l // 64, p]`` has bit l % 64 set."""

    languages: list[str]
    words: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: list[np.ndarray]) -> Filters:
        most = max([1, *map(len, grams)])
        words = np.zeros((-(-len(languages) // WORD_BITS), 1 << (ROOM * most - 1).bit_length()), np.uint64)
        for k, own in enumerate(grams):
            for place in cls.positions(own, words.shape[1]):
                words[k // WORD_BITS, place] |= np.uint64(1 << k % WORD_BITS)
        return cls(languages, words)

    @staticmethod
    def positions(grams: np.ndarray, size: int) -> list[np.ndarray]:
        """Where an n-gram's bits are in a filter of ``size`` positions, a power of two."""
        spread = mixed(grams.astype(np.uint64) + np.uint64(1))
        return [((spread >> np.uint64(32 * k)) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]

    def false_rate(self) -> np.ndarray:
        """How often each filter holds an n-gram that was never put in."""
        places = [divmod(k, WORD_BITS) for k in range(len(self.languages))]
        return np.array([np.mean(self.words[row] >> np.uint64(bit) & np.uint64(1)) for row, bit in places]) ** HASHES

    def having(self, grams: np.ndarray) -> np.ndarray:
        """For every 64 languages, and each n-gram, a word with the bits of those that have it."""
        first, *rest = self.positions(grams, self.words.shape[1])
        found = self.words[:, first]
        for place in rest:
            found &= self.words[:, place]
        return found


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", common: float = COMMON) -> Filters:
    """Filters of the n-grams that at least a share ``common`` of a language's documents have.

    Uses every row whose text and language are not null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[str, int] = {}
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            langs = pa.DictionaryArray.from_arrays(pa.array(keys >> 32, pa.int32()), pa.array(list(codes), pa.string()))
            return pa.RecordBatch.from_pydict({"lang": langs.cast(pa.string()), "gram": keys & 0xFFFFFFFF, "n": n})

        for batch in batches:
            for part in slices(batch, "text"):
                gram, doc = _grams(part["text"])
                pairs = np.unique(doc << 32 | gram)
                of = np.array([codes.setdefault(name, len(codes)) for name in part["lang"].to_pylist()], np.int64)
                new = np.concatenate([of << 32 | DOCUMENTS, of[pairs >> 32] << 32 | pairs & 0xFFFFFFFF])
                every, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, np.ones(len(new), np.int64)])).astype(np.int64)
                keys = every
                if len(keys) > PAIRS:
                    yield counted()
                    codes, keys, n = {}, keys[:0], n[:0]
        if len(keys):
            yield counted()

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sizes = F.broadcast(counts.filter(F.col("gram") == DOCUMENTS).select("lang", F.col("n").alias("docs")))
    kept = counts.join(sizes, "lang").filter((F.col("n") >= common * F.col("docs")) & (F.col("gram") != DOCUMENTS))
    rows = kept.groupBy("lang").agg(F.collect_list("gram").alias("grams")).orderBy("lang").collect()
    return Filters.of([r["lang"] for r in rows], [np.array(r["grams"], np.int64) for r in rows])


def identify(docs: DataFrame, filters: Filters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the share of n-grams that the language explains).

    Only the text is looked at. A text that is null or has no letter is ``und`` with score 0,
    as is every text if nothing was learned. If languages tie, the first by name wins.
    Input columns of the two names are replaced.
    """
    docs = without(docs, "lang_pred", "score")
    columns, names = docs.columns, np.array([*filters.languages, "und"], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = filters.false_rate()
        for batch in batches:
            for part in slices(batch, text):
                gram, doc = _grams(part[text])
                n = np.bincount(doc, minlength=part.num_rows)
                share = np.zeros((part.num_rows, len(chance) + 1))
                having = filters.having(gram)
                for k, rate in enumerate(chance):
                    hits = np.bincount(doc[(having[k // WORD_BITS] >> np.uint64(k % WORD_BITS) & np.uint64(1)).astype(bool)], minlength=part.num_rows)
                    share[:, k] = np.clip((hits / np.maximum(n, 1) - rate) / (1 - rate), 0, 1)
                lettered = pc.match_substring_regex(part[text], r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
                best = np.where(lettered & (len(chance) > 0), share[:, : max(1, len(chance))].argmax(axis=1), len(chance))
                found = {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(share[np.arange(len(best)), best])}
                yield pa.RecordBatch.from_pydict({c: part[c] for c in columns} | found)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")
