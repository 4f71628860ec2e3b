"""Document quality by the votes of the most similar labelled documents.

A document is described by its words and by their shapes (``Abc``, ``abc$$$``, ``12``, or a
repeat of the word before), counted in hashed places. A singular value decomposition of the
labelled documents' weighted counts gives a few latent dimensions. The labelled vectors are
broadcast; every document is compared with all of them, a block at a time, and its nearest
neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import words as W
from tally.llm.frames import without

SAMPLE = 4096
PLACES = 1024  # for words, and as many for shapes
DIMENSIONS = 32
NEIGHBOURS = 15
CLOSENESS = 4  # power of the similarity that weighs a vote
THRESHOLD = 0.3

_REPEAT = np.uint64(7)
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[0x80:] = ord("a")
for _first, _last in ("az", "AZ", "09"):
    _LETTER[ord(_first) : ord(_last) + 1] = ord(_first)


def _shapes(words: W.Words, keys: np.ndarray) -> np.ndarray:
    """A hash of each word's shape: runs of small letters, capitals, digits or one sign count once."""
    kind = _LETTER[words.data]
    turns = np.diff(kind, prepend=0) != 0
    turns[words.starts] = True
    at = np.flatnonzero(turns & ~W.SPACE[words.data])
    first = np.searchsorted(at, words.starts)
    shapes = W.run_keys(kind[at], first)
    text = words.text_of()
    again = np.flatnonzero((keys[1:] == keys[:-1]) & (text[1:] == text[:-1])) + 1
    shapes[again] = _REPEAT
    return shapes


def counts(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """How often the words and the shapes of each text fall on each place."""
    total = np.zeros((len(texts), 2 * PLACES), np.float32)
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    rows = pa.record_batch({"text": column, "row": pa.array(np.arange(len(texts)))})
    for part in W.parts(rows, "text"):
        words = W.split(part["text"])
        if len(words.starts):
            keys, text, first = words.keys(), words.text_of(), part["row"][0].as_py()
            size = part.num_rows * PLACES
            for side, hashes in enumerate((keys, _shapes(words, keys))):
                place = text * PLACES + (hashes % np.uint64(PLACES)).astype(np.int64)
                found = np.bincount(place, minlength=size).reshape(-1, PLACES)
                total[first : first + part.num_rows, side * PLACES : (side + 1) * PLACES] += found
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _damped(counted: np.ndarray) -> np.ndarray:
    """Word counts by their logarithm, shape counts by their root, which keeps more of the shares."""
    return np.hstack([np.log1p(counted[:, :PLACES]), np.sqrt(counted[:, PLACES:])])


@dataclass
class Model:
    """Labelled vectors in the latent space, their labels and how to get there from counts."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counted: np.ndarray, labels: np.ndarray) -> Model:
        having = (counted > 0).sum(axis=0)
        # Places that every text has keep a small weight.
        rarity = np.log((1 + len(counted)) / (1 + having)) + 0.1
        model = cls(rarity.astype(np.float32), np.zeros((2 * PLACES, 0), np.float32), np.zeros((0, 0), np.float32), labels)
        weighted = model._weighted(counted)
        # Right singular vectors are the eigenvectors of the small product matrix.
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        model.axes = axes[:, : -DIMENSIONS - 1 : -1]
        model.vectors = model.latent(counted)
        return model

    def _weighted(self, counted: np.ndarray) -> np.ndarray:
        weighted = _damped(counted) * self.rarity
        return np.hstack([_unit(weighted[:, :PLACES]), _unit(weighted[:, PLACES:])])

    def latent(self, counted: np.ndarray) -> np.ndarray:
        return _unit(self._weighted(counted) @ self.axes)

    def votes(self, counted: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the neighbours; without any, that of all labelled texts."""
        if not len(self.labels):
            return np.full(len(counted), 0.5)
        near = self.latent(counted) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        least = np.partition(near, -k, axis=1)[:, -k, None]
        # Texts as close as the last neighbour vote too, so the order of rows doesn't matter.
        weights = np.where(near >= least, np.maximum(near, 0), 0) ** CLOSENESS
        whole = weights.sum(axis=1)
        share = weights @ self.labels / np.where(whole > 0, whole, 1)
        return np.clip(np.where(whole > 0, share, self.labels.mean()), 0, 1).astype(float)


def learn(
    docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE, text: str = "text", ids: str = "doc_id"
) -> Model:
    """Learn from up to ``sample`` labelled texts.

    ``labels`` has the ``label`` 0 or 1 of documents by their id. Copies of a text with the same
    label count as one, so a large group of copies gets no more votes. If there are more texts,
    those with the smallest hashes are taken. Rows without a text, id or label are left out.
    """
    key = F.xxhash64(text)
    # Texts stay where they are: only hashes meet the labels, and the few chosen ones come back.
    hashed = docs.filter(F.col(text).isNotNull()).select(F.col(ids).alias("id"), key.alias("key"))
    known = labels.select(F.col(ids).alias("id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    chosen = hashed.join(known, "id").groupBy("key", "label").agg(F.min("id").alias("id")).orderBy("key", "label").limit(sample)
    texts = docs.select(F.col(ids).alias("id"), key.alias("key"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(chosen), ["id", "key"]).dropDuplicates(["key", "label"]).select("key", "label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in counts(batch["text"])]
            yield pa.record_batch({"key": batch["key"], "label": batch["label"], "counts": pa.array(rows, pa.binary())})

    rows = sorted(found.mapInArrow(describe, "key long, label int, counts binary").collect())
    if not rows:
        return Model(*[np.zeros((0, 0), np.float32)] * 3, np.zeros(0, np.float32))
    counted = np.stack([np.frombuffer(r.counts, np.float32) for r in rows])
    return Model.fit(counted, np.array([r.label for r in rows], np.float32))


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1 (label 1 is likelier), and ``predicted``, 1 from ``threshold`` on.

    Columns of these names are replaced. A text that is null, empty or like no labelled one gets the
    share of label 1 among the labelled texts, or 0.5 if there are none.
    """
    docs = without(docs, "score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                found = shared.value.votes(counts(part[text]))
                kept = [part[c] for c in part.schema.names]
                yield pa.record_batch([*kept, pa.array(found), pa.array((found >= threshold).astype(np.int32))], [*part.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(vote, f"{schema}, score double, predicted int")
