"""Byte-level BPE: texts to token ids and back.

A pattern splits a text into pre-tokens, and each is encoded by itself. Long texts are cut
into overlapping chunks that Spark deals out, so that one document can keep many tasks
busy. Every chunk finds its pre-tokens from its own start. That start may lie inside a
pre-token, but within the overlap the boundaries of two neighbouring chunks soon agree;
from the first boundary that both have, the later chunk takes over. Chunks whose boundaries
never agree (a word longer than the overlap) are joined again before they are encoded.

The rank file is read once where the job is started and travels with the tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.frames import without
from tally.llm.words import slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 100_000
OVERLAP = 2_000
DECODED_AT_ONCE = 100_000  # tokens


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str) -> bytes:
    """The contents of a ``.tiktoken`` rank file (about a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def _ids(encoding: tiktoken.Encoding, texts: list[str | None]) -> pa.Array:
    found = [encoding.encode_ordinary(t or "") for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    values = np.fromiter((i for x in found for i in x), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(offsets, values)


def _encode_column(df: DataFrame, text: str, ranks: bytes) -> DataFrame:
    """Replace the column ``text`` by ``ids``."""
    rest = [c for c in df.columns if c != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = {c: part[c] for c in rest}
                yield pa.RecordBatch.from_pydict(columns | {"ids": _ids(_encoding(ranks), part[text].to_pylist())})

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema if f.name != text)
    return df.mapInArrow(encode, f"{schema}ids array<int>")


def _cut(chunk: int, overlap: int):
    """A function that cuts texts into chunks, each running on into the next by ``overlap``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
                for part, at in enumerate(range(0, len(text), chunk)):
                    piece = text[at : at + chunk + overlap]
                    yield pa.RecordBatch.from_pydict({"doc": [doc], "part": [part], "text": [piece]})

    return cut


def boundaries(text: str, begin: int, end: int, closed: bool) -> list[int]:
    """Where pre-tokens of ``text`` start, from ``begin`` up to ``end``, if no space comes before.

    After white space a boundary depends on what follows, so pieces are never cut there.
    ``closed`` tells that the text ends here and is not cut off.
    """
    found = [m.start() for m in regex.finditer(PATTERN, text)]
    last = len(text) if closed else found[-1] if found else 0
    return [i for i in found if begin <= i < min(end, last) and i and not text[i - 1].isspace()]


def _mark(chunk: int, overlap: int):
    """A function that lists the boundaries in both overlaps of each chunk."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            heads = [boundaries(t, 0, overlap, False) for t in texts]
            tails = [[i - chunk for i in boundaries(t, chunk, chunk + overlap, False)] for t in texts]
            yield pa.RecordBatch.from_pydict(
                {"doc": batch["doc"], "part": batch["part"], "head": pa.array(heads, pa.list_(pa.int32())), "tail": pa.array(tails, pa.list_(pa.int32()))}
            )

    return mark


def _encode_long(texts: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """``ids`` of each row (doc, text), encoded in pieces that many tasks share."""
    chunks = texts.mapInArrow(_cut(chunk, overlap), "doc binary, part long, text string").repartition("doc", "part")
    marks = chunks.mapInArrow(_mark(chunk, overlap), "doc binary, part long, head array<int>, tail array<int>")
    in_order = Window.partitionBy("doc").orderBy("part")
    agreed = F.array_min(F.array_intersect("tail", F.lead("head").over(in_order)))
    cuts = marks.withColumn("end", agreed).withColumn("begin", F.lag("end").over(in_order))
    cuts = cuts.withColumn("piece", F.count("begin").over(in_order))
    own = F.expr(f"substring(text, coalesce(begin, 0) + 1, coalesce(end, 0) + {chunk} - coalesce(begin, 0))")
    pieces = (
        chunks.join(cuts.select("doc", "part", "begin", "end", "piece"), ["doc", "part"])
        .groupBy("doc", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("part", own.alias("text")))).alias("parts"))
        .select("doc", "piece", F.array_join("parts.text", "").alias("text"))
    )
    encoded = _encode_column(pieces, "text", ranks).groupBy("doc")
    ordered = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    return encoded.agg(F.flatten(ordered.getField("ids")).alias("ids"))


def encode(
    docs: DataFrame, ranks: bytes, text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP, keep_text: bool = True
) -> DataFrame:
    """Add ``ids``, the token ids of the whole text, to every row of ``docs``.

    ``ranks`` is the content of a rank file (``read_ranks``). No text is taken for a
    special token. A null or empty text has no ids. An input column ``ids`` is replaced.
    Without ``keep_text`` the text is dropped, so less data passes through memory.
    """
    docs = without(docs, "ids")
    long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = docs.filter(~long).withColumn("ids", F.col(text))
    whole = docs.filter(long).withColumn("ids", F.sha2(text, 256).cast("binary"))
    texts = whole.groupBy(F.col("ids").alias("doc")).agg(F.first(text).alias("text"))
    of_long = _encode_long(texts, ranks, chunk, overlap).withColumnRenamed("ids", "found")
    columns = [f"`{c}`" for c in docs.columns if keep_text or c != text]
    joined = whole.join(of_long, whole["ids"] == of_long["doc"]).select(*columns, F.col("found").alias("ids"))
    return _encode_column(short.select(*columns, "ids"), "ids", ranks).unionByName(joined)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids`` one after another; null ids have none."""
    encoded = without(encoded, "decoded")
    columns = encoded.columns

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        sizes = np.array([len(t) for t in tokens])
        starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for part in slices(batch, "ids", DECODED_AT_ONCE):
                ids = part["ids"]
                counts = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
                flat = ids.flatten().to_numpy()
                size = sizes[flat]
                ends = np.concatenate([[0], np.cumsum(size)])
                found = data[np.repeat(starts[flat] - ends[:-1], size) + np.arange(ends[-1])]
                offsets = pa.py_buffer(ends[counts].astype(np.int32))
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, offsets, pa.py_buffer(found)])
                yield pa.RecordBatch.from_pydict({c: part[c] for c in columns} | {"decoded": decoded})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(join, f"{schema}, decoded binary")
