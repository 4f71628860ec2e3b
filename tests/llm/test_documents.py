"""Operators on documents against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import frames, language_model, languages, mixing, near_duplicates, passages, quality, shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, chunk string, node int, lang string, source string"


def words(k: int, n: int) -> list[str]:
    return [f"w{(k * 7919 + i * i * 31) % 9973}" for i in range(n)]


def documents() -> list[tuple]:
    """Made-up documents: nulls, an empty and a long text, copies, near copies, shared passages."""
    shared, base = " ".join(words(1, 30)), words(2, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [None, "", " \n\t ", "one", "two words", shared, f"{shared} tail", f"head\n{shared}", " ".join(base), " ".join(near)]
    texts += [" ".join(base)] * 3 + [" ".join(words(9, 5000)), "é   x " * 40]
    texts += [" ".join(words(k, 80)) + "." for k in range(20, 40)]
    rows = [(i, t, "c", 1, "xx", f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, " ".join(base), None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.mark.parametrize("size", [4_000_000, 700])
def test_repeated_passages_match_brute_force(docs, monkeypatch, size):
    monkeypatch.setattr(frames, "CHUNK_BYTES", size)
    split = [(2**63 if r[0] is None else r[0], WORD.findall(r[1] or "")) for r in documents()]
    first: dict = {}
    for i, w in split:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), 2**63), i)
    expected = []
    for i, w in split:
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected.append((i, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    found = passages.remove_repeated(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    got = [(2**63 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found.collect()]
    assert sorted(got) == sorted(expected)


def test_near_duplicates(docs):
    found = near_duplicates.near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert {i for i, c in classes.items() if c == 8} == {8, 9, 10, 11, 12}
    assert {i for i, c in classes.items() if c == 5} == {5, 6, 7}
    assert all(classes[i] == i for i in classes if i not in range(5, 13))
    assert len(found) == docs.count()
    staying = near_duplicates.one_of_each(docs)
    assert staying.columns == docs.columns
    ids = Counter(r.doc_id for r in staying.collect())
    assert ids == Counter([i for i in classes if i not in (6, 7, 9, 10, 11, 12)] + [None])


def test_near_duplicates_save_few_files(spark, docs, monkeypatch):
    """Small tables are saved in few parts, however many partitions a shuffle has."""
    parts = []

    def saved(*args):
        found = frames.checkpointed(*args)
        parts.append(found.rdd.getNumPartitions())
        return found

    monkeypatch.setattr(near_duplicates, "checkpointed", saved)
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        near_duplicates.near_duplicates(docs)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(parts) > 3 and max(parts) == 1


@pytest.mark.parametrize("block", [1024, 6])
def test_loose_groups_lose_no_link(spark, monkeypatch, block):
    """Copies with 0 to 15 changed words each: some are alike, many are not, and no text stands for all."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base, texts = words(3, 200), []
    for k in range(60):
        changed = {(k * 37 + j * 53) % 200 for j in range(k % 16)}
        texts.append(" ".join(f"x{k}y{i}" if i in changed else w for i, w in enumerate(base)))
    shingles = [Counter(zip(*(WORD.findall(t)[i:] for i in range(5)))) for t in texts]
    weigh = near_duplicates.inverse_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    keys = [near_duplicates._counted(pa.array([t])) for t in texts]
    weights = [dict(zip(k.tolist(), weigh[near_duplicates._counter(k)] * n)) for k, n, _ in keys]
    assert [len(w) for w in weights] == [len(s) for s in shingles]
    group = list(range(60))
    for a, b in combinations(range(60), 2):
        both = sum(min(w, weights[b].get(k, 0)) for k, w in weights[a].items())
        if both >= 0.8 * (sum(weights[a].values()) + sum(weights[b].values()) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 60
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(table).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group))


def test_quality_counts_and_verdict(docs, spark):
    for r, (_, text, *_) in zip(quality.clean_lines(docs.coalesce(1)).collect(), documents()):
        w = WORD.findall(text or "")
        threes = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if threes[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w))
    # Made-up page: prose with a navigation bar and a licence note.
    prose = " ".join(words(5, 60)) + "."
    page = f"home | news | sport | contact\n{prose}\n{prose[::-1]}.\nAll rights reserved."
    kept = quality.clean_lines(spark.createDataFrame([(1, page)], "doc_id int, text string")).first()
    assert kept.kept and kept.text == f"{prose}\n{prose[::-1]}."
    bar = "home | news | sport | contact\n" * 2 + " ".join(f"w{k} |" for k in range(60))
    assert not quality.clean_lines(spark.createDataFrame([(bar,)], "text string")).first().kept


def test_long_lines_may_mention_boilerplate(spark):
    # Made-up articles of one line.
    start, end, other = (" ".join(words(k, 60)) for k in (5, 6, 8))
    mention = f"{start} and the new privacy policy {end}."
    notice = f"{start}. {end}. All rights reserved."
    middle = f"{start}.  Click here to read more! {end}."
    rows = [(0, mention), (1, notice), (2, middle), (3, f"{other}.\nRead our terms of use and privacy policy.\n{mention}")]
    found = quality.clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert all(r.kept for r in found)
    assert [r.n_lost_words for r in found] == [0, 3, 5, 8]
    assert [r.text for r in found] == [mention, f"{start}. {end}.", f"{start}.  {end}.", f"{other}.\n{mention}"]


def test_shards_are_even_and_gapless(docs, spark):
    many = spark.range(900).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same text', repeat(cast(id as string), 20)) as text")
    placed = shards.shard(many, 8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.05 * sizes.mean() + 2 * placed["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    assert shards.shard(docs, 5).count() == docs.count()
    assert shards.shard(docs.limit(0), 5).count() == 0


def test_shards_keep_columns_named_like_their_own(spark):
    names = ["ahead", "piece_no", "piece", "key", "Slot", "of"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), *[F.col("id").alias(c) for c in names])
    found = shards.shard(docs, 3)
    assert found.columns == ["doc_id", "text", "ahead", "piece_no", "piece", "key", "of", "size", "shard", "slot"]
    assert all(r.ahead == r.piece_no == r.piece == r.key == r.of == r.doc_id for r in found.collect())


@pytest.mark.parametrize(
    "weights",
    [[5.0, 3.0, 1.2, 0.01], [0.5] + [0.5 / 499] * 499, [0.9999, 0.0001], [1 / 3, *(0.1 + k / 97 for k in range(19))], [1.0] * 1500],
)
def test_schedule_stays_within_a_block_of_the_weights(weights):
    order = mixing.schedule(weights, [1 + int(20_000 * weights[0] / sum(weights)), *[1] * (len(weights) - 1)])
    assert len(order) >= 18_000
    times = np.arange(1, len(order) + 1)
    for source, weight in enumerate(weights[:40]):
        assert np.abs(np.cumsum(order == source) - times * weight / sum(weights)).max() < 1 + 1e-6


def test_mixture_follows_its_weights(spark):
    docs = spark.range(6000).selectExpr("id", "if(id < 3000, 'big', concat('s', id % 300)) as source", "10 as size")
    weights = {"big": 0.5} | {f"s{k}": 0.5 / 300 for k in range(300)}
    slots = mixing.mix(docs, weights, block=10).select("source", "slot").distinct().orderBy("slot").toPandas()
    assert slots["slot"].tolist() == list(range(len(slots))) and len(slots) >= 5990
    assert all(abs((slots["source"] == s).sum() - w * len(slots)) <= 1 for s, w in weights.items())


def test_mixture_keeps_every_document(docs):
    mixed = mixing.mix(docs.withColumn("size", F.length("text")), {"": 1, "s0": 6, "s1": 1, "s2": 1}, block=500)
    rows = mixed.collect()
    assert sum(r["pass"] == 0 for r in rows) == docs.count()
    assert all(len({r.source for r in rows if r.slot == s}) == 1 for s in {r.slot for r in rows})
    assert mixing.mix(docs.select("source", F.lit(1).alias("size")).limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    # Made-up languages: words from two sets of syllables.
    def text(syllables, k):
        return " ".join("".join(syllables[(k * i + j * j) % len(syllables)] for j in range(3)) for i in range(1, 40))

    rows = [(k, text(s, k), lang) for k in range(2, 60) for lang, s in (("aa", ["ba", "do", "mi", "ru"]), ("bb", ["xel", "ith", "orn", "quz"]))]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    filters = languages.learn(table.filter("doc_id % 4 != 2"))
    held_out = languages.identify(table.filter("doc_id % 4 = 2"), filters).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in held_out)
    none = languages.identify(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), filters)
    assert {(r.lang_pred, r.score) for r in none.collect()} == {("und", 0.0)}


def test_many_languages_are_told_apart(spark):
    # Made-up languages, each with syllables of its own.
    letters = "abcdefghijklmnopqrstuvwxyz"

    def text(lang, k):
        own = [letters[lang % 26] + letters[(lang // 26 * 7 + j * 3) % 26] + letters[(lang * 5 + j) % 26] for j in range(4)]
        return " ".join(own[(k + i) % 4] + own[(k * i + 1) % 4] for i in range(40))

    rows = [(k, text(lang, k), f"l{lang:03}") for lang in range(130) for k in range(4)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string").coalesce(2)
    filters = languages.learn(table.filter("doc_id < 3"))
    assert len(filters.languages) == 130
    assert all(r.lang == r.lang_pred for r in languages.identify(table.filter("doc_id = 3"), filters).collect())


def test_filters_hold_the_common_letter_groups_of_each_language(spark, monkeypatch):
    monkeypatch.setattr(languages, "PAIRS", 50)  # tasks hand on their counts many times
    letter = str.maketrans("0123456789", "abcdefghij")
    rows = [(" ".join(words(k * 2 + (lang == "aa"), 30)).translate(letter) + ("é ß!" if lang == "aa" else " End. "), lang) for k in range(40) for lang in ("aa", "bb")]
    filters = languages.learn(spark.createDataFrame([*rows, (None, "aa"), ("text", None)], "text string, lang string").repartition(3), common=0.1)

    def groups(text: str) -> set[int]:
        letters = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in text.encode())
        return {int.from_bytes(letters[i : i + 4], "big") for i in range(len(letters) - 3) if letters[i : i + 4].count(32) < 2}

    some = np.random.default_rng(1).integers(2**31, 2**32, 200_000)
    for k, lang in enumerate(filters.languages):
        documents_with = Counter(g for text, own in rows if own == lang for g in groups(text))
        common = np.array([g for g, n in documents_with.items() if n >= 4])
        assert len(common) and (filters.having(common)[0] >> np.uint64(k) & np.uint64(1)).all()
        every = np.array([*documents_with, *(g for text, own in rows if own != lang for g in groups(text))])
        others = np.setdiff1d(np.concatenate([every, some]), common)
        wrong = np.mean(filters.having(others)[0] >> np.uint64(k) & np.uint64(1))
        assert abs(wrong - filters.false_rate()[k]) < 0.004


def test_language_model_beats_word_counts(docs, spark):
    rows = [(k, " ".join(["a b c d" if (k + i) % 2 else "e f g h" for i in range(20)])) for k in range(1000)]
    table = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1).withColumn("learns", F.col("doc_id") % 5 > 0)
    found = language_model.score_documents(table, "learns").collect()
    assert all(r.n_tokens == 81 and r.n_known == 81 and r.train_tokens == 800 * 81 for r in found)
    assert all(r.score > r.base_score for r in found if not r.learns)
    odd = language_model.score_documents(docs.withColumn("learns", F.lit(None).cast("boolean")), "learns").collect()
    assert len(odd) == docs.count() and all(r.train_tokens == 0 and r.score <= 0 for r in odd)
