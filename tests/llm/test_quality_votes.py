"""Quality votes: counts against plain Python, and accuracy on texts that were not learnt from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tally.llm import quality_votes as votes
from tally.llm import words as W


def test_counts_do_not_depend_on_how_texts_are_cut():
    # Made-up texts, one of them longer than a part.
    long = " ".join(f"w{k % 997}{'!' * (k % 3)}" for k in range(250_000))
    texts = ["one One $$$ 12", long, None, "", " \n", "same same same", "one One $$$ 12"]
    found = votes.counts(pa.array(texts))
    assert found[:, : votes.PLACES].sum(axis=1).tolist() == [len((t or "").split()) for t in texts]
    assert (found[:, : votes.PLACES].sum(axis=1) == found[:, votes.PLACES :].sum(axis=1)).all()
    assert (found[0] == found[6]).all()
    whole = W.split(pa.array([long])).keys() % np.uint64(votes.PLACES)
    assert (found[1][: votes.PLACES] == np.bincount(whole.astype(int), minlength=votes.PLACES)).all()
    assert found[5][votes.PLACES + int(votes._REPEAT)] >= 2


def made_up(k: int) -> str:
    """Prose, or for every third k junk: repeated words, bars or signs behind each word."""
    words = [f"n{k}"] + [f"{'abcdefgh'[(k * 7 + i * i) % 8]}{'xyzuvw'[(i * k) % 6]}o" for i in range(60)]
    junk = [" ".join(w for w in words[:12] for _ in range(6)), " | ".join(words), " ".join(w + "$$$" for w in words)]
    return junk[k // 3 % 3] if k % 3 == 0 else " ".join(words).capitalize() + "."


def test_votes_find_poor_texts(spark):
    rows = [(k, made_up(k), "x", 5) for k in range(400)]
    docs = spark.createDataFrame([*rows, (None, "no id", None, None), (3, None, None, None)], "doc_id long, text string, label string, score int")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] * 2 + [(None, 1), (5, None)], "doc_id long, quality int")
    model = votes.learn(docs.filter("doc_id % 5 != 0 or doc_id is null"), labels)
    assert len(model.labels) == 320
    found = votes.score(docs, model)
    assert found.columns == ["doc_id", "text", "label", "score", "predicted"]
    for r in found.filter("doc_id % 5 = 0").collect():
        assert r.predicted == int(r.doc_id % 3 > 0) and 0 <= r.score <= 1
    assert len(votes.learn(docs, labels, sample=50).labels) == 50


def test_odd_texts_get_the_usual_share(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (3, ""), (4, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id int, quality int")
    found = {r.doc_id: r.score for r in votes.score(docs, votes.learn(docs, labels)).collect()}
    assert found[3] == found[4] == 0.5
    unknown = votes.score(docs, votes.learn(docs, labels.limit(0))).collect()
    assert [r.score for r in unknown] == [0.5] * 4
    assert votes.score(docs.limit(0), votes.learn(docs.limit(0), labels)).isEmpty()
