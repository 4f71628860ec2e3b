"""Streaming jobs: results equal the batch answer across restarts and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tally.operators import text
from tally.sources.storage import ChangeTable, VersionedTable, fresh_dir
from tally.streaming import jobs
from tally.streaming.core import UpsertSink

SCHEMA = "line_id long, doc_name string, line_no long, ingested_at timestamp, line string"


def speech_rows(lines, start=0):
    # Made-up transcript lines for the test.
    t0 = dt.datetime(2021, 1, 1, 0, 30)
    return [(start + i, "doc", start + i, t0 + dt.timedelta(hours=i % 3), v) for i, v in enumerate(lines)]


def test_word_count_survives_restart(spark):
    data = fresh_dir(spark, "stream-src")
    table = f"{data}/speech_lines.parquet"
    first = speech_rows(["a b a", "c", None])
    second = speech_rows(["a 　", "b b"], start=10)
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(table)
    out = fresh_dir(spark, "stream-out")
    r1 = {r["word"]: r["n"] for r in jobs.streaming_word_count(spark, data, out=out).collect()}
    assert r1 == {"a": 2, "b": 1, "c": 1}
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(table)
    r2 = {r["word"]: r["n"] for r in jobs.streaming_word_count(spark, data, out=out).collect()}
    full = spark.createDataFrame(first + second, SCHEMA)
    assert r2 == {r["word"]: r["n"] for r in text.word_count(full).collect()}
    # A third start finds no new file and changes nothing.
    r3 = {r["word"]: r["n"] for r in jobs.streaming_word_count(spark, data, out=out).collect()}
    assert r3 == r2


def test_replayed_batch_is_not_counted_twice(spark):
    root = fresh_dir(spark, "sink")

    def add(cur, batch):
        return cur.unionByName(batch).groupBy("word").agg(F.sum("n").alias("n"))

    sink = UpsertSink(root, add, lambda s: s.createDataFrame([], "word string, n long"))
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n long")
    sink(batch, 0)
    sink(batch, 0)
    sink(batch, 1)
    got = {r["word"]: r["n"] for r in sink.read(spark).collect()}
    assert got == {"a": 2, "b": 4}
    assert len(VersionedTable(spark, root).tags()) == 2


def test_upsert_keeps_latest_whatever_the_order(spark):
    data = fresh_dir(spark, "stream-readings")
    table = f"{data}/hourly_readings.parquet"
    schema = "reading_id long, day string, station string, measure string, cells array<string>, file_name string, received_at timestamp"
    t = dt.datetime(2022, 1, 1)
    newer = [(2, "2022/01/01", "A ", "PM2.5", ["2"], "f", t + dt.timedelta(days=1))]
    older = [(1, "2022/01/01", "A", "PM2.5", ["1"], "f", t)]
    spark.createDataFrame(newer, schema).coalesce(1).write.mode("append").parquet(table)
    out = fresh_dir(spark, "stream-upsert")
    jobs.readings_stream_upsert(spark, data, out=out)
    spark.createDataFrame(older, schema).coalesce(1).write.mode("append").parquet(table)
    got = jobs.readings_stream_upsert(spark, data, out=out).collect()
    assert [(r["station"], r["reading_id"]) for r in got] == [("A", 2)]


def test_repeated_merge_leaves_table_unchanged(spark):
    from tally.operators import readings as rd
    from tally.sources.storage import PartitionedTable

    schema = "day string, station string, measure string, reading_id bigint, cells array<string>, received_at timestamp"
    cols = ["day", "station", "measure", "reading_id", "cells", "received_at"]
    t = dt.datetime(2022, 3, 1)
    # Made-up deliveries: a re-delivery of one key and a new key in another month.
    rows = [
        ("2022/03/01", "A", "PM2.5", 1, ["1"], t),
        ("2022/03/01", " A", "PM2.5 ", 2, ["2"], t + dt.timedelta(hours=5)),
        ("2022/04/02", "B", "PM2.5", 3, ["3"], t),
    ]
    batch = spark.createDataFrame(rows, schema)
    table = PartitionedTable(spark, fresh_dir(spark, "curated"), "substring(day, 1, 7)", schema)

    def merge(cur, b):
        return rd.merge_latest(cur, b).select(*cols)

    once = sorted(table.upsert(batch, merge).collect())
    twice = sorted(table.upsert(batch, merge).collect())
    assert once == twice
    assert [(r["station"], r["reading_id"]) for r in once] == [("A", 2), ("B", 3)]


def test_repeated_count_merge_counts_once(spark):
    base = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n long")
    batch = spark.createDataFrame([("a", 1), ("c", 4)], "word string, n long")
    table = VersionedTable(spark, fresh_dir(spark, "counts"))
    table.commit(base, "base")
    first = sorted(table.apply("from-20220101", lambda saved: text.merge_counts(saved, batch)).collect())
    again = sorted(table.apply("from-20220101", lambda saved: text.merge_counts(saved, batch)).collect())
    assert first == again == sorted([("a", 3), ("b", 1), ("c", 4)])


def test_hourly_counts_keep_late_lines(spark):
    # Made-up lines: each file is years older than the one before it.
    data = fresh_dir(spark, "late-src")
    for k, year in enumerate((2024, 2023, 2022, 2021)):
        rows = [(k, "doc", k, dt.datetime(year, 5, 1, 10, 15), "a b a")]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{data}/speech_lines.parquet")
    got = jobs.hourly_word_counts_stream(spark, data).collect()
    assert sum(r["n"] for r in got) == 12
    assert len(got) == 8


def test_interrupted_writes_do_not_block_a_retry(spark):
    table = VersionedTable(spark, fresh_dir(spark, "interrupted"))
    rows = spark.createDataFrame([("a", 1)], "word string, n long")
    # Data that was written but never committed, as a job leaves it that dies in between.
    rows.write.parquet(table.log.folder())
    assert table.tags() == []
    table.commit(rows, "first")
    rows.write.parquet(table.log.folder())
    assert table.current().count() == 1
    assert table.apply("second", lambda t: t.unionAll(rows)).count() == 2


def test_day_labels_follow_corrections(spark):
    data, out = fresh_dir(spark, "stream-labels"), fresh_dir(spark, "stream-labels-out")
    model = [("valley-2021", 3, c, [v] * 24) for c, v in enumerate((0, 10, 50))] + [("valley-2021", 2, 0, [9] * 24)]
    spark.createDataFrame(model, "run_name string, round int, cluster int, centroid array<long>").write.parquet(f"{data}/centroid_sets.parquet")
    schema = "reading_id long, day string, station string, measure string, cells array<string>, file_name string, received_at timestamp"
    t = dt.datetime(2022, 1, 1)

    def labels(*deliveries):
        # Made-up deliveries: (id, day, station, value of all hours, hours after the first).
        rows = [(i, day, station, "PM2.5 ", [str(v)] * 24, "f", t + dt.timedelta(hours=h)) for i, day, station, v, h in deliveries]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{data}/hourly_readings.parquet")
        found = jobs.readings_stream_day_labels(spark, data, out=out).collect()
        return sorted((r.station, r.day, r.reading_id, r.cluster, r.distance) for r in found)

    first = labels((1, "d1", " A", 11, 5), (2, "d2", "A", 45, 0))
    assert first == [("A", "d1", 1, 1, 24), ("A", "d2", 2, 2, 600)]
    # A correction replaces a day's label, an outdated delivery doesn't; equal to a centroid is not near it.
    second = labels((3, "d2", "A\t", 1, 7), (4, "d1", "A", 50, 4), (5, "d1", "B", 10, 0))
    assert second == [("A", "d1", 1, 1, 24), ("A", "d2", 3, 0, 24), ("B", "d1", 5, 0, 2400)]


def test_changes_are_compacted_and_not_repeated(spark):
    table = ChangeTable(spark, fresh_dir(spark, "changes"), "k int, v int, at int", ["k"], ["at"], compact_after=3)
    assert table.read().isEmpty()
    for batch in [0, 1, 2, 2, 3, 4, 5, 6]:
        table.append(spark.createDataFrame([(batch % 3, batch, batch), (9, -batch, 9 - batch)], "k int, v int, at int"), f"batch{batch}")
    assert sorted(tuple(r) for r in table.read().collect()) == [(0, 6, 6), (1, 4, 4), (2, 5, 5), (9, 0, 9)]
    assert len(table._live()) <= 4 and sum(e["tag"] == "whole" for e in table.log.entries()) == 2


def test_a_batch_appends_only_what_it_brings(spark):
    # Made-up deliveries and lines: four files, each with one new day, correction or word.
    data = fresh_dir(spark, "appended")
    schema = "reading_id long, day string, station string, measure string, cells array<string>, file_name string, received_at timestamp"
    for i in range(4):
        t = dt.datetime(2022, 1, 1 + i)
        readings = [(i, f"2022/01/0{i % 3}", "A", "PM2.5", [str(i)], "f", t)]
        spark.createDataFrame(readings, schema).coalesce(1).write.mode("append").parquet(f"{data}/hourly_readings.parquet")
        spark.createDataFrame([(i, "doc", i, t, f"a w{i}")], SCHEMA).coalesce(1).write.mode("append").parquet(f"{data}/speech_lines.parquet")
    for job, appended, rows in (
        (jobs.streaming_word_count, 8, 5),
        (jobs.hourly_word_counts_stream, 8, 8),
        (jobs.readings_stream_upsert, 4, 3),
        (jobs.streaming_station_daily_stats, 4, 3),
    ):
        out = fresh_dir(spark, "appended-out")
        assert job(spark, data, out=out, files_per_batch=1).count() == rows
        assert spark.read.parquet(f"{out}/result/data/*").count() == appended


def test_a_stream_reads_its_log_once(spark, monkeypatch):
    table = ChangeTable(spark, fresh_dir(spark, "log"), "k int, n long", ["k"], compact_after=3)
    reads, entries = [], table.log.entries
    monkeypatch.setattr(table.log, "entries", lambda: reads.append(1) or entries())
    for batch in range(10):
        table.append(spark.createDataFrame([(batch % 2, 1)], "k int, n long"), f"batch{batch}")
    assert sorted(tuple(r) for r in table.read().collect()) == [(0, 5), (1, 5)]
    assert len(reads) == 1
    # Nine batches are one piece made of three. Who opens the table anew finds the same.
    again = ChangeTable(spark, table.log.root, "k int, n long", ["k"], compact_after=3)
    assert len(table._live()) == 2 and again._live() == table._live()


def test_lines_of_a_busy_hour_are_dealt_out(spark):
    # Made-up lines, all of one hour.
    data, out = fresh_dir(spark, "busy"), fresh_dir(spark, "busy-out")
    rows = [(i, "doc", i, dt.datetime(2022, 1, 1, 5, i % 60), "a b a") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{data}/speech_lines.parquet")
    got = jobs.hourly_word_counts_stream(spark, data, out=out).collect()
    assert sorted((r["word"], r["n"]) for r in got) == [("a", 400), ("b", 200)]
    assert spark.read.parquet(f"{out}/result/data/*").count() == 2 * jobs.HOUR_SHARES


def test_day_labels_of_every_delivery_are_appended(spark):
    # Made-up deliveries: one day, delivered twice in one file, beside another measure.
    data, out = fresh_dir(spark, "labels"), fresh_dir(spark, "labels-out")
    model = [("valley-2021", 3, c, [v] * 24) for c, v in enumerate((0, 10))]
    spark.createDataFrame(model, "run_name string, round int, cluster int, centroid array<long>").write.parquet(f"{data}/centroid_sets.parquet")
    schema = "reading_id long, day string, station string, measure string, cells array<string>, file_name string, received_at timestamp"
    rows = [(i, "d", "A", m, [v] * 24, "f", dt.datetime(2022, 1, i)) for i, m, v in ((1, "PM2.5", "1"), (2, " PM2.5", "9"), (3, "NOx", "1"))]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{data}/hourly_readings.parquet")
    got = jobs.readings_stream_day_labels(spark, data, out=out).collect()
    assert [(r["reading_id"], r["cluster"], r["distance"]) for r in got] == [(2, 1, 24)]
    assert spark.read.parquet(f"{out}/result/data/*").count() == 2


def test_every_delivery_is_appended_and_the_latest_counts(spark):
    # Made-up deliveries: one day, delivered three times in one file.
    data, out = fresh_dir(spark, "redelivered"), fresh_dir(spark, "redelivered-out")
    schema = "reading_id long, day string, station string, measure string, cells array<string>, file_name string, received_at timestamp"
    rows = [(i, "2022/01/01", "A ", "PM2.5", [str(i), "x", None], "f", dt.datetime(2022, 1, 5 - i % 2)) for i in range(3)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{data}/hourly_readings.parquet")
    got = jobs.streaming_station_daily_stats(spark, data, out=out).collect()
    assert [tuple(r) for r in got] == [("2022/01/01", "A", "PM2.5", 1, 2, 2, 2)]
    assert spark.read.parquet(f"{out}/result/data/*").count() == 3
