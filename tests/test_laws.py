"""Laws the jobs promise, checked on the smallest scale and the odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tally.operators import integers as ints
from tally.operators import text
from tally.plans import integers, readings, speech
from tally.sources.storage import fresh_dir
from tests.conftest import data_root


def folders():
    out = [os.path.join(data_root(), "sf0.001")]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append(os.path.join(data_root(), "odd"))
    return out


@pytest.mark.parametrize("folder", folders())
def test_counts_add_up(spark, folder):
    tokens = speech.tokenize_lines(spark, folder).count()
    counts = speech.word_count(spark, folder)
    assert counts.agg(F.sum("n")).first()[0] == tokens
    spectrum = speech.count_of_counts(spark, folder).collect()
    assert sum(r["words"] for r in spectrum) == counts.count()
    assert sum(r["n"] * r["words"] for r in spectrum) == tokens
    per_doc = speech.word_count_per_document(spark, folder).groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted(per_doc.collect()) == sorted(counts.collect())


@pytest.mark.parametrize("folder", folders())
def test_sum_or_zero_equals_sum_and_ignores_splits(spark, folder):
    s = integers.integer_sum(spark, folder).collect()
    z = integers.integer_sum_or_zero(spark, folder).first()["total"]
    if s:
        assert s[0]["total"] == z
    lines = spark.read.parquet(f"{folder}/integer_lines.parquet")
    for parts in (1, 7):
        assert ints.total_or_zero(ints.valid_values(lines.repartition(parts))).first()["total"] == z


@pytest.mark.parametrize("folder", folders())
def test_parse_and_quarantine_cover_every_line_once(spark, folder):
    data = {r["line_id"] for r in readings.reading_lines_parse(spark, folder).collect()}
    rejected = {r["line_id"] for r in readings.reading_lines_quarantine(spark, folder).collect()}
    every = {r["line_id"] for r in spark.read.parquet(f"{folder}/reading_lines.parquet").collect()}
    assert not data & rejected
    assert data | rejected == every


def test_frequency_order_is_total(spark):
    folder = folders()[0]
    ranked = speech.word_frequency_sort(spark, folder).orderBy("position").collect()
    keys = [(r["n"], r["word"]) for r in ranked]
    assert keys == sorted(keys)
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    direct = sorted((r["word"], r["n"]) for r in text.word_count(spark.read.parquet(f"{folder}/speech_lines.parquet")).collect())
    assert sorted((w, n) for n, w in keys) == direct


def test_command_line_runs_a_job(spark):
    from tally.__main__ import main, resolve

    assert resolve("speech.word_count") is speech.word_count
    with pytest.raises(SystemExit):
        resolve("nothing.here")
    out = fresh_dir(spark, "cli")
    main(["integers.integer_sum_or_zero", folders()[0], out])
    assert spark.read.parquet(out).count() == 1
