"""Phrase mining against a count of all phrases in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tally.llm import phrases


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, count in counts.items():
        long = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {q[i : i + k] for q, b in long.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= 80 * long[q[i : i + k]]}
        ranked = []
        for p in long.keys() - inside:
            cuts = [(2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            expected.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(expected)


def made_up() -> list[tuple]:
    """Made-up texts with set phrases, repeated words, pieces, capitals beyond A to Z, nulls and copies."""
    rows = [(None, "aa"), ("", None), (" \t, .;", "aa"), ("New  York\tCity, new york. É é", None)]
    for k in range(60):
        rows.append((f"The new york city of w{k % 7} w{k % 3}! new york x{k} very very very very good\nnew\x0byork", "aa" if k % 3 else "bb"))
    return rows + rows[10:20]


@pytest.mark.parametrize("size,top", [(16_000_000, 2000), (50, 6)])
def test_collocations_match_brute_force(spark, monkeypatch, size, top):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", size)
    rows = made_up()
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, word string, number int")
    found = phrases.collocations(docs, least=5, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = brute_force(rows, 5, top)
    assert len(expected) > 10 and sorted(tuple(r) for r in found.collect()) == expected


def test_no_phrases(spark):
    docs = spark.createDataFrame([("one two", "aa")], "text string, lang string")
    assert phrases.collocations(docs).isEmpty()
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    n = 9_000_000_000_000_000
    row = spark.createDataFrame([(n, [n + 7, n], [n + 11, n])], "n long, heads array<long>, tails array<long>")
    assert row.select(phrases.weakest_cut(2).alias("c")).first().c.score == 2_000_000 * n // (2 * n + 18)
