"""Plan shape: no Python UDFs, no shuffle where none is needed, filters reach the scan,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators import clustering as km
from tally.operators import readings as rd
from tally.operators import text
from tally.operators import integers as ints
from tally.plans import speech
from tally.sources.storage import fresh_dir
from tally.sources.tables import load
from tally.sources.text import write_key_values


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(p: str) -> None:
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_series_selection_and_cleaning_have_no_exchange(spark, sf001):
    r = load(spark, sf001, "hourly_readings")
    df = rd.to_profiles(rd.clean(rd.select_series(r, "Veldor", "PM2.5")))
    p = plan(df)
    no_python(p)
    assert "Exchange" not in p
    assert "StringContains(station,Veldor)" in p


def test_assignment_is_narrow(spark, sf001):
    p = load(spark, sf001, "day_profiles")
    df = km.assign(p, [(0, [1] * 24), (1, [5] * 24)])
    shown = plan(df)
    no_python(shown)
    assert "Exchange" not in shown
    assert "WholeStageCodegen" in shown or "*(" in shown


def test_word_count_aggregates_partially(spark, sf001):
    shown = plan(text.word_count(load(spark, sf001, "speech_lines")))
    no_python(shown)
    assert "partial_count" in shown
    assert "ReadSchema: struct<line:string>" in shown


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = load(spark, sf001, "speech_lines")
    one = sorted(text.word_count(lines.repartition(1)).collect())
    many = sorted(text.word_count(lines.repartition(13)).collect())
    assert one == many
    nums = load(spark, sf001, "integer_lines")
    a = ints.sort_values(ints.integer_tokens(nums.repartition(1)).where("valid"), fresh_dir(spark, "p1"))
    b = ints.sort_values(ints.integer_tokens(nums.repartition(11)).where("valid"), fresh_dir(spark, "p2"))
    assert [r["value"] for r in a.orderBy("position").collect()] == [r["value"] for r in b.orderBy("position").collect()]
    assert sorted(r["position"] for r in a.collect()) == list(range(1, a.count() + 1))


# Characters that matter to the token rule, plus ordinary letters.
ALPHABET = st.sampled_from(list("ab山 \t\n\r\f\u000b 　,"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), max_size=6))
def test_tokens_equal_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, line string")
    got = sorted((r["line_id"], r["pos"], r["word"]) for r in text.tokenize(df, "line", ("line_id",)).collect())
    want = sorted(
        (i, p, w) for i, v in enumerate(lines) if v is not None for p, w in enumerate(re.findall(r"[^ \t\n\r\f]+", v))
    )
    assert got == want


def test_odd_rows_tables_load(spark, odd):
    for name in ("speech_lines", "integer_lines", "hourly_readings", "day_profiles", "clustered_days"):
        assert os.path.exists(os.path.join(odd, f"{name}.parquet"))
        assert load(spark, odd, name).count() > 0


def test_per_group_seeds_limit_rows_before_the_shuffle(spark, sf001):
    from pyspark.sql import functions as F

    p = load(spark, sf001, "day_profiles")
    seeds = km.first_rows(p, [F.desc("day"), F.asc("profile_id")], 4, ("station",))
    shown = plan(seeds)
    assert "WindowGroupLimit" in shown and "Partial" in shown
    per = {r["station"]: sorted(x["cluster"] for x in seeds.collect() if x["station"] == r["station"]) for r in seeds.select("station").distinct().collect()}
    assert all(v == [0, 1, 2, 3] for v in per.values())


def test_positions_and_text_come_from_one_sort(spark, sf001):
    out, plans = fresh_dir(spark, "one_sort"), []

    def write(rows):
        plans.append(plan(rows))
        write_key_values(rows, f"{out}/text", "n", "word")

    counts = text.word_count(load(spark, sf001, "speech_lines"))
    ranked = text.sort_by_count(counts, f"{out}/ranked", write)
    outside, kept = plans[0].split("InMemoryRelation")
    assert "Exchange" not in outside and kept.count("Exchange rangepartitioning") == 1
    assert "rangepartitioning" not in plan(ranked)
    files = sorted(f for f in os.listdir(f"{out}/text") if f.startswith("part-"))
    lines = "".join(open(f"{out}/text/{f}", encoding="utf-8", newline="").read() for f in files).split("\n")[:-1]
    assert lines == [f"{r.n}\t{r.word}" for r in sorted(ranked.collect())]


def test_a_transcripts_lines_are_counted_together(spark):
    # Made-up lines: two short transcripts in turn, and a long one.
    data = fresh_dir(spark, "transcripts")
    rows = [(i, f"short{i % 2}", i, "a b") for i in range(100)] + [(i, "long", i, "a b") for i in range(20_000)]
    frame = spark.createDataFrame(rows, "line_id long, doc_name string, line_no long, line string")
    frame.repartition(5).write.parquet(f"{data}/speech_lines.parquet")
    tasks = speech._transcripts(spark, data).select("doc_name", F.spark_partition_id().alias("task")).distinct()
    found = {r["doc_name"]: r["count"] for r in tasks.groupBy("doc_name").count().collect()}
    assert found["short0"] == found["short1"] == 1 and found["long"] > 1
    counts = {tuple(r) for r in speech.word_count_per_document(spark, data).collect()}
    assert counts == {(d, w, n) for d, n in (("short0", 50), ("short1", 50), ("long", 20_000)) for w in "ab"}
