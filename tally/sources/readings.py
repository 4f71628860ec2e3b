"""Raw hourly-reading CSV lines: ``day,station,measure,h00,...,h23``.

Lines are unquoted and unescaped. A final carriage return is removed (CR LF
ends a line), the line is split at every comma and trailing empty fields are
dropped, as Java's ``String.split`` drops them. An empty line has no field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.text import read_lines


def reading_fields(line: Column) -> Column:
    """The comma-separated fields of a raw reading line."""
    body = F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r",+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))


def split_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields``, ``day``, ``station``, ``measure`` and raw ``cells`` columns."""
    fields = reading_fields(F.col(line))
    return (
        df.withColumn("fields", fields)
        .withColumn("day", F.get("fields", 0))
        .withColumn("station", F.get("fields", 1))
        .withColumn("measure", F.get("fields", 2))
        .withColumn("cells", F.slice("fields", 4, F.greatest(F.size("fields") - 3, F.lit(0))))
    )


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV reading files into ``(day, station, measure, cells)`` rows."""
    return split_fields(read_lines(spark, path)).select("day", "station", "measure", "cells")
