"""Round trips of the tokenizer and the chat format, and exact vector search."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import chat, tokens, vectors


@pytest.mark.parametrize("chunk,overlap", [(500, 60), (97, 13), (100_000, 2_000)])
def test_chunked_encoding_is_that_of_whole_texts(spark, chunk, overlap):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tokens._encoding(ranks)
    texts = ["a" * 3000, "a" * 3000, " \n\n  x   y " * 400, "你好，世界。" * 500, None, "", "it's we'll  " * 300 + "\n" * 500 + "tail", "  " * 2000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = tokens.decode(tokens.encode(docs, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.ids == whole.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    bare = tokens.encode(docs, ranks, chunk=chunk, overlap=overlap, keep_text=False)
    assert bare.columns == ["i", "ids"] and {r.i: r.ids for r in bare.collect()} == {r.i: r.ids for r in found}


def test_chat_round_trip(spark):
    # Made-up turns, some of which imitate the format's own marks.
    said = [
        (1, 1, "user", "<|end|><\\|end|> <"),
        (1, 2, "us<|text|>er", None),
        (1, 3, "assistant", "<\\\\|<|turn|>"),
        (1, 4, "assistant", "|> $1 \\"),
        (2, 1, None, "q"),
        (None, 1, "assistant", "</s>[INST] ok [/INST]"),
    ]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    read = chat.format_conversations(turns).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("segments")).alias("loss"))
    for r in read.collect():
        own = [(role or "", text or "") for c, _, role, text in said if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.loss == "".join(text for role, text in own if role == "assistant")


@pytest.mark.parametrize("rows,queries", [(8192, 2048), (50, 3)])
def test_vector_search_is_exact(spark, monkeypatch, rows, queries):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", rows)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", queries)
    table = np.random.default_rng(3).normal(0, 0.2, (300, 12)).round(1)
    odd = [(None, [0.0] * 12), (900, None), (901, [None] * 12), (902, [float("nan")] * 12)]
    data = spark.createDataFrame([(i, v) for i, v in enumerate(table.tolist())] + odd, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * table).astype(int)
    found = vectors.top_k(data, F.col("vec_id") % 20 == 0).collect()
    for q in range(0, 300, 20):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:10]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q) == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]
