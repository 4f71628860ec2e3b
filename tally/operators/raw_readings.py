"""Raw reading lines: data lines, rejected lines and station extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.cells import cell_values, clean_cells
from tally.functions.layout import terminated
from tally.operators.readings import matches
from tally.sources.readings import split_fields


def is_calendar_day(day: Column) -> Column:
    """``yyyy/MM/dd`` in ASCII digits naming a real calendar date."""
    return day.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z") & F.try_to_date(day, "yyyy/MM/dd").isNotNull()


def rejection(fields: Column) -> Column:
    """Why a line is not a data line (``header``, ``short``, ``bad_day``), or null."""
    first = F.get(fields, 0)
    return (
        F.when(F.regexp_replace(first, "\\A\ufeff", "") == "day", F.lit("header"))
        .when(F.size(fields) < 4, F.lit("short"))
        .when(~is_calendar_day(first), F.lit("bad_day"))
    )


def parse(df: DataFrame) -> DataFrame:
    """Split lines and tag each with its rejection reason (null for data lines)."""
    return split_fields(df).withColumn("reason", rejection(F.col("fields")))


def data_lines(parsed: DataFrame) -> DataFrame:
    """Data lines as ``(line_id, file_name, line_no, day, station, measure, cells)``."""
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "file_name", "line_no", "day", "station", "measure", "cells"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not data, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def extract(df: DataFrame, station: str, measure: str) -> DataFrame:
    """Lines with at least 3 fields whose stripped station and measure match; cells cleaned."""
    fields = split_fields(df)
    hit = fields.where((F.size("fields") >= 3) & matches(F.col("station"), F.col("measure"), station, measure))
    return hit.withColumn("cells", clean_cells(F.col("cells")))


def extract_text(day: Column, station: Column, cells: Column) -> Column:
    """The extract layout: a tab, day, comma, station, comma, each cell plus a comma."""
    return F.concat(F.lit("\t"), day, F.lit(","), station, F.lit(","), terminated(cells))


def extract_profiles(
    df: DataFrame, station: str, measure: str, width: int = 24, fill: int = 0, keep: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """Matching lines as fixed-width integer profiles: the ``keep`` columns, ``day`` and ``features``."""
    fields = split_fields(df)
    hit = fields.where((F.size("fields") >= 3) & matches(F.col("station"), F.col("measure"), station, measure))
    return hit.select(*keep, "day", cell_values(F.col("cells"), width, fill).alias("features"))
