"""Comparing labelled runs, stations and transcripts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.operators import text


def test_keywords_are_cut_before_transcripts_are_brought_together(spark):
    counts = spark.range(3000).select((F.col("id") % 3).alias("doc"), F.col("id").cast("string").alias("word"), F.lit(1).alias("n"))
    plan = text.keywords(counts, "doc", 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan[plan.index("WindowGroupLimit") :]
    assert text.keywords(counts, "doc", 2).count() == 6


def test_keywords_leave_counts_in_place_for_a_small_vocabulary(spark, monkeypatch):
    counts = spark.createDataFrame([(f"d{i % 3}", f"w{i * i % 11}", i + 1) for i in range(30)], "doc string, word string, n long")
    counts = counts.groupBy("doc", "word").agg(F.sum("n").alias("n"))
    monkeypatch.setattr(text, "BROADCAST_WORDS", 11)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        few = text.keywords(counts, "doc", 2)
        assert "BroadcastHashJoin" in few._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(text, "BROADCAST_WORDS", 1)
        many = text.keywords(counts, "doc", 2)
        assert "BroadcastHashJoin" not in many._jdf.queryExecution().executedPlan().toString()
        assert sorted(few.collect()) == sorted(many.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
