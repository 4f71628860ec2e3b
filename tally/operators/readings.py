"""Hourly sensor readings: selection, cell cleaning, versions and statistics.

Station and measure are compared after stripping U+0000 to U+0020 at both
ends; case and U+3000 still count. A cell's value is its last run of ASCII
digits. Every per-cell loop is unrolled over the fixed hour count, so the
expressions stay inside generated code, and every grouping uses hash
aggregation with partial aggregates, so one hot station cannot flood a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.cells import cell_value, cell_values, clean_cells, last_digit_run, strip

HOURS = 24


def field_is(col: Column, value: str) -> Column:
    """The field, stripped, equals ``value``; null never matches.

    The raw field must then contain ``value``; that implied test is added so
    the Parquet scan can skip data with a pushed-down string predicate.
    """
    return col.contains(value) & (strip(col) == F.lit(value))


def matches(station_col: Column, measure_col: Column, station: str, measure: str) -> Column:
    """Stripped station and measure equal the parameters; null never matches."""
    return field_is(station_col, station) & field_is(measure_col, measure)


def select_series(df: DataFrame, station: str, measure: str) -> DataFrame:
    """Rows of one station and measure; the measure is dropped, the station kept as stored."""
    return df.where(matches(F.col("station"), F.col("measure"), station, measure)).drop("measure")


def clean(df: DataFrame, col: str = "cells") -> DataFrame:
    """Replace every cell by its cleaned form; null cells and arrays stay null."""
    return df.withColumn(col, clean_cells(F.col(col)))


def to_profiles(df: DataFrame, width: int = HOURS, fill: int = 0, col: str = "cells") -> DataFrame:
    """Replace the cells by a ``width``-long integer vector ``features``."""
    return df.withColumn("features", cell_values(F.col(col), width, fill)).drop(col)


def keyed(df: DataFrame) -> DataFrame:
    """Strip station and measure and drop rows where either is null."""
    return (
        df.where(F.col("station").isNotNull() & F.col("measure").isNotNull())
        .withColumn("station", strip(F.col("station")))
        .withColumn("measure", strip(F.col("measure")))
    )


KEY = ("day", "station", "measure")


def latest_version(df: DataFrame, measure: str | None = None) -> DataFrame:
    """Per (day, station, measure), the delivery with the latest ``received_at``.

    Ties go to the larger ``reading_id``. ``max_by`` runs with partial
    aggregation, so re-deliveries are reduced on the map side before the
    shuffle. With ``measure``, only that stripped measure is resolved; the
    filter applies before the aggregation and reaches the scan.
    """
    if measure is not None:
        df = df.where(field_is(F.col("measure"), measure))
    k = keyed(df)
    payload = [c for c in k.columns if c not in KEY]
    best = k.groupBy(*KEY).agg(
        F.max_by(F.struct(*payload), F.struct("received_at", "reading_id")).alias("_best")
    )
    return best.select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in payload])


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: a key is inserted if new, replaced by a later delivery, else kept."""
    cols = current.columns
    return latest_version(current.unionByName(incoming.select(*cols)))


def hourly_long(df: DataFrame) -> DataFrame:
    """One row per element of each non-null cell array, with its cleaned value."""
    return df.select(
        "reading_id",
        "day",
        strip(F.col("station")).alias("station"),
        strip(F.col("measure")).alias("measure"),
        F.posexplode("cells").alias("hour", "raw"),
    ).select(
        "reading_id", "day", "station", "measure", F.col("hour").cast("int"), "raw", cell_value(F.col("raw")).alias("value")
    )


def cell_quality(df: DataFrame) -> DataFrame:
    """Counts of clean, flagged, digit-free, blank and null cells per station and measure.

    ``posexplode_outer`` keeps rows with null or empty arrays, so ``records``
    counts rows from the same scan: position 0 or a null position marks one
    input row.
    """
    cells = df.select(
        strip(F.col("station")).alias("station"),
        strip(F.col("measure")).alias("measure"),
        F.posexplode_outer("cells").alias("pos", "cell"),
    )
    s = strip(F.col("cell"))
    present = F.col("pos").isNotNull()
    has_digit = s.rlike("[0-9]")
    return cells.groupBy("station", "measure").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("records"),
        F.count(F.when(present & s.rlike(r"\A[0-9]+\z"), 1)).alias("clean"),
        F.count(F.when(present & has_digit & ~s.rlike(r"\A[0-9]+\z"), 1)).alias("flagged"),
        F.count(F.when(present & (s != "") & ~has_digit, 1)).alias("no_digit"),
        F.count(F.when(present & (s == ""), 1)).alias("blank"),
        F.count(F.when(present & F.col("cell").isNull(), 1)).alias("null_cells"),
    )


def _hour_values(cells: Column, width: int) -> list[Column]:
    return [last_digit_run(F.get(cells, i)).try_cast("bigint") for i in range(width)]


def daily_stats(df: DataFrame, width: int = HOURS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: valued hours, total, truncated mean and maximum of cells ``0..width-1``.

    ``keep`` names further columns carried through unchanged.
    """
    vals = _hour_values(F.col("cells"), width)
    hours = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals[1:]), F.when(vals[0].isNotNull(), 1).otherwise(0))
    total = sum((F.coalesce(v, F.lit(0)) for v in vals[1:]), F.coalesce(vals[0], F.lit(0)))
    return df.select(
        *KEY,
        *keep,
        hours.cast("int").alias("hours"),
        total.cast("bigint").alias("total"),
        F.greatest(*vals).alias("maximum"),
    ).select(
        *KEY, "hours", "total", F.when(F.col("hours") > 0, F.expr("total div hours")).cast("bigint").alias("mean"), "maximum", *keep
    )


def hourly_mean_profile(df: DataFrame, width: int = HOURS) -> DataFrame:
    """Per station: number of days and the truncated mean of each hour over days."""
    vals = _hour_values(F.col("cells"), width)
    aggs = [F.count(F.lit(1)).alias("days")]
    for i, v in enumerate(vals):
        aggs += [F.sum(v).alias(f"s{i}"), F.count(v).alias(f"c{i}")]
    per = df.groupBy("station").agg(*aggs)
    profile = F.array(*[F.when(F.col(f"c{i}") > 0, F.expr(f"s{i} div c{i}")).cast("bigint") for i in range(width)])
    return per.select("station", "days", profile.alias("profile"))


def distinct_stations_per_day(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day, a HyperLogLog estimate of the distinct stripped stations.

    Each group holds one DataSketches HLL sketch of at most 2^lg_k buckets
    (relative standard error 0.8 % at the default), exact while small.
    """
    st = df.select("day", strip(F.col("station")).alias("station")).where(F.col("station").isNotNull())
    return st.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("station", lg_k)).cast("bigint").alias("stations"))


def coverage_gaps(latest: DataFrame) -> DataFrame:
    """Per station and measure: first and last day, days with a reading, missing days.

    ``latest`` holds one row per (day, station, measure). Days that are not
    real ``yyyy/MM/dd`` dates are left out of the span and the count.
    """
    dated = latest.select("station", "measure", F.try_to_date(F.col("day"), "yyyy/MM/dd").alias("d")).where(F.col("d").isNotNull())
    per = dated.groupBy("station", "measure").agg(F.min("d").alias("first"), F.max("d").alias("last"), F.count(F.lit(1)).alias("days"))
    return per.select(
        "station",
        "measure",
        F.date_format("first", "yyyy/MM/dd").alias("first_day"),
        F.date_format("last", "yyyy/MM/dd").alias("last_day"),
        "days",
        (F.datediff("last", "first") + 1 - F.col("days")).cast("bigint").alias("missing"),
    )
