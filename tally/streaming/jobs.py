"""Streaming jobs over the project tables.

Each job takes ``(spark, folder)``, processes every file of its table that is
available (``availableNow``), and returns its result table. ``out`` and
``checkpoint`` folders may be given to resume a stopped job; by default a
fresh run folder is used.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.integers import integer_value
from tally.functions.text import tokens
from tally.operators import clustering as km
from tally.operators import readings as rd
from tally.operators.text import word_count
from tally.sources.storage import ChangeTable, fresh_dir
from tally.streaming.core import UpsertSink, append_batches, run_available, stream_table


def _folders(spark: SparkSession, label: str, out: str | None) -> tuple[str, str]:
    base = out or fresh_dir(spark, label)
    return f"{base}/result", f"{base}/checkpoint"


def streaming_word_count(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Running word counts: every micro-batch adds its own counts to a saved table.

    A batch costs what its lines cost, however many words were counted before. Its counts are
    tagged with its id, so a batch replayed after a restart is not counted again.
    """
    result, checkpoint = _folders(spark, "streaming_word_count", out)
    lines = stream_table(spark, folder, "speech_lines", files_per_batch)
    return append_batches(lines, ChangeTable(spark, result, "word string, n bigint", ["word"]), word_count, checkpoint)


# Over how many tasks a batch's lines of one hour may be dealt.
HOUR_SHARES = 16


def hourly_word_counts_stream(
    spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = 1
) -> DataFrame:
    """Token counts per UTC hour of ingestion; late rows still count in their hour.

    There is no watermark: lines may arrive in any order and years late, and
    each is counted. The windows are kept in a saved table, to which every micro-batch adds
    its counts, once. A batch may have several counts of an hour's word, which readers add up:
    its lines are dealt out by hour and line, so that all tasks split lines and a busy hour
    is not left to one of them.
    """
    result, checkpoint = _folders(spark, "hourly_word_counts", out)
    lines = stream_table(spark, folder, "speech_lines", files_per_batch)
    schema = "window_start timestamp, word string, n bigint"

    def counts(batch: DataFrame) -> DataFrame:
        start, share = F.window("ingested_at", "1 hour")["start"], F.pmod(F.xxhash64("line_id"), F.lit(HOUR_SHARES))
        dealt = batch.select(start.alias("window_start"), share.alias("share"), "line").repartition("window_start", "share")
        # Grouped by what the lines are dealt by, the words need not be shuffled again.
        words = dealt.select("window_start", "share", F.explode(tokens(F.col("line"))).alias("word"))
        return words.groupBy("window_start", "share", "word").agg(F.count(F.lit(1)).alias("n")).drop("share")

    return append_batches(lines, ChangeTable(spark, result, schema, ["window_start", "word"]), counts, checkpoint)


TOTAL_SCHEMA = "valid_tokens bigint, total decimal(38,0)"


def streaming_integer_total(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Running count and 64-bit total of valid integer tokens; invalid tokens quarantined.

    Each micro-batch writes its invalid tokens to its own quarantine folder
    (overwritten on replay) and adds its partial totals to the running total
    in a version tagged with the batch id.
    """
    base = out or fresh_dir(spark, "streaming_integer_total")
    result, checkpoint, quarantine = f"{base}/result", f"{base}/checkpoint", f"{base}/quarantine"
    lines = stream_table(spark, folder, "integer_lines", files_per_batch)
    toks = lines.select("line_id", F.posexplode(tokens(F.col("line"))).alias("pos", "token")).withColumn(
        "value", integer_value(F.col("token"))
    )

    def add(current: DataFrame, batch: DataFrame) -> DataFrame:
        part = batch.agg(F.count("value").alias("valid_tokens"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
        both = current.unionByName(part.select(F.col("valid_tokens").cast("bigint"), F.coalesce("total", F.lit(0)).cast("decimal(38,0)").alias("total")))
        return both.agg(F.sum("valid_tokens").cast("bigint").alias("valid_tokens"), F.sum("total").cast("decimal(38,0)").alias("total"))

    sink = UpsertSink(result, add, lambda s: s.createDataFrame([(0, Decimal(0))], TOTAL_SCHEMA))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("value").isNull()).select("line_id", F.col("pos").cast("int"), "token").write.mode("overwrite").parquet(
            f"{quarantine}/batch={batch_id}"
        )
        sink(batch, batch_id)
        batch.unpersist()

    q = toks.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)
    return sink.read(spark).select("valid_tokens", F.col("total").cast("bigint").alias("total"))


def readings_stream_extract(
    spark: SparkSession, folder: str, station: str = "Veldor", measure: str = "PM2.5", out: str | None = None, files_per_batch: int | None = 1
) -> DataFrame:
    """One station's measure, cells cleaned, appended through the exactly-once file sink."""
    result, checkpoint = _folders(spark, "readings_stream_extract", out)
    rows = stream_table(spark, folder, "hourly_readings", files_per_batch)
    picked = rd.clean(rd.select_series(rows, station, measure)).select("reading_id", "day", "station", "cells")
    q = picked.writeStream.format("parquet").option("path", result).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)
    return spark.read.parquet(result)


LATEST_SCHEMA = "day string, station string, measure string, reading_id bigint, cells array<string>, received_at timestamp"
LATEST_COLUMNS = ["day", "station", "measure", "reading_id", "cells", "received_at"]
VERSION = ["received_at", "reading_id"]


def readings_stream_upsert(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Latest-version readings kept current by an upsert per micro-batch.

    A delivery replaces its key's row only if it is later (ties: larger
    reading id), so the result does not depend on arrival order. A batch appends the latest
    delivery of each key that it brings; a batch replayed after a restart changes nothing.
    """
    result, checkpoint = _folders(spark, "readings_stream_upsert", out)
    rows = stream_table(spark, folder, "hourly_readings", files_per_batch)
    table = ChangeTable(spark, result, LATEST_SCHEMA, list(rd.KEY), VERSION)
    return append_batches(rows, table, lambda batch: rd.latest_version(batch.select(*LATEST_COLUMNS)).select(*LATEST_COLUMNS), checkpoint)


STATS_SCHEMA = (
    "day string, station string, measure string, hours int, total bigint, mean bigint, maximum bigint, "
    "received_at timestamp, reading_id bigint"
)


def streaming_station_daily_stats(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Per-key statistics of the latest delivery, replaced when a later delivery arrives.

    The state is the statistics table itself: each row carries the version (received time,
    reading id) it was computed from. A batch appends the statistics of every delivery that it
    brings, and each key's latest version counts.
    """
    result, checkpoint = _folders(spark, "streaming_station_daily_stats", out)
    rows = stream_table(spark, folder, "hourly_readings", files_per_batch)
    # A file is read by one task; its rows are dealt out, so that all tasks search the cells.
    dealt = rows.select(*LATEST_COLUMNS).repartition("reading_id")
    stats = rd.daily_stats(rd.keyed(dealt), keep=tuple(VERSION))
    found = append_batches(stats, ChangeTable(spark, result, STATS_SCHEMA, list(rd.KEY), VERSION), lambda batch: batch, checkpoint)
    return found.drop(*VERSION)


def profile_stream_assign(
    spark: SparkSession, folder: str, run_name: str = "valley-2021", out: str | None = None, files_per_batch: int | None = 1
) -> DataFrame:
    """Label streamed profiles against a fixed saved model; labels appended exactly once."""
    from tally.plans.clustering import saved_model

    model = saved_model(spark, folder, run_name)
    result, checkpoint = _folders(spark, "profile_stream_assign", out)
    rows = stream_table(spark, folder, "day_profiles", files_per_batch)
    labelled = km.assign(rows, model).select("profile_id", "cluster", "distance")
    q = labelled.writeStream.format("parquet").option("path", result).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)
    return spark.read.parquet(result)


LABELS_SCHEMA = "station string, day string, reading_id bigint, received_at timestamp, cluster int, distance bigint"


def readings_stream_day_labels(
    spark: SparkSession,
    folder: str,
    measure: str = "PM2.5",
    run_name: str = "valley-2021",
    out: str | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Every station's days, labelled with their cluster of a saved model as readings stream in.

    A batch labels the deliveries that it brings and appends the labels to a saved table, where
    each day's latest delivery counts. A stopped stream goes on if it gets the same ``out``.
    """
    from tally.plans.clustering import saved_model

    model = saved_model(spark, folder, run_name)
    result, checkpoint = _folders(spark, "readings_stream_day_labels", out)
    rows = stream_table(spark, folder, "hourly_readings", files_per_batch)
    table = ChangeTable(spark, result, LABELS_SCHEMA, ["station", "day"], VERSION)

    picked = rd.keyed(rows.where(rd.field_is(F.col("measure"), measure))).select("station", "day", "reading_id", "received_at", "cells")
    labels = km.assign(rd.to_profiles(picked), model).drop("features")
    return append_batches(labels, table, lambda batch: batch, checkpoint).drop("received_at")
