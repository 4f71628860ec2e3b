"""Aggregates and sorts of integer tokens in text lines.

Tokens are split as text tokens are; a token is valid when it is an optional
sign and ASCII digits with a 32-bit value. Sums accumulate in
``decimal(38,0)`` so that no total of 32-bit values can overflow before the
final cast; the truncated mean is an exact integer division of that sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tally.functions.integers import integer_value
from tally.functions.text import tokens
from tally.operators.ordering import with_position

EXACT = "decimal(38,0)"


def integer_tokens(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos``, ``token``, ``valid``, ``value``."""
    toks = df.select(*keep, F.posexplode(tokens(F.col(col))).alias("pos", "token"))
    return toks.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        "token",
        integer_value(F.col("token")).alias("value"),
    ).select(*keep, "pos", "token", F.col("value").isNotNull().alias("valid"), "value")


def valid_values(df: DataFrame, col: str = "line") -> DataFrame:
    """``(value)`` of every valid token."""
    toks = df.select(F.explode(tokens(F.col(col))).alias("token"))
    return toks.select(integer_value(F.col("token")).alias("value")).where(F.col("value").isNotNull())


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast(EXACT))


def totals(values: DataFrame) -> DataFrame:
    """One row ``(total, tokens, maximum)`` over ``values.value``; the sum is exact."""
    return values.agg(
        _exact_sum(F.col("value")).alias("total"),
        F.count("value").alias("tokens"),
        F.max("value").alias("maximum"),
    )


def total_of(t: DataFrame) -> DataFrame:
    """``(total)`` from a ``totals`` row: the 64-bit sum; no row when there is no value."""
    return t.where(F.col("tokens") > 0).select(F.col("total").cast("bigint").alias("total"))


def total_or_zero_of(t: DataFrame) -> DataFrame:
    """``(total)`` from a ``totals`` row: always one row, 0 without values."""
    return t.select(F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))


def mean_of(t: DataFrame) -> DataFrame:
    """``(mean)`` from a ``totals`` row: sum div count, truncated toward zero."""
    return t.where(F.col("tokens") > 0).select(F.expr("total div tokens").cast("bigint").alias("mean"))


def maximum_of(t: DataFrame) -> DataFrame:
    """``(maximum)`` from a ``totals`` row; no row without values."""
    return t.where(F.col("tokens") > 0).select("maximum")


def total(values: DataFrame) -> DataFrame:
    """``(total)``: the 64-bit sum of all values; no row when there is none."""
    return total_of(totals(values))


def total_or_zero(values: DataFrame) -> DataFrame:
    """``(total)``: always one row, 0 without values; Spark sums per partition first."""
    return total_or_zero_of(totals(values))


def integer_mean(values: DataFrame) -> DataFrame:
    """``(mean)``: sum div count, truncated toward zero; no row without values."""
    return mean_of(totals(values))


def maximum(values: DataFrame) -> DataFrame:
    """``(maximum)``: the largest value; no row without values."""
    return maximum_of(totals(values))


def sort_values(
    values: DataFrame, path: str, tiebreak: Column | None = None, write: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """``(position, value)`` ascending, duplicates kept, positions from 1.

    ``tiebreak`` (for instance a hash of line id and token position) lets the
    range partitioner split a value that occurs very often. Only the value
    and the tie-break hash cross the shuffle. ``write`` gets the sorted values as well.
    """
    if tiebreak is None:
        return with_position(values.select("value"), [F.col("value")], path, write=write).select("position", "value")
    slim = values.select("value", tiebreak.alias("_tb"))
    return with_position(slim, [F.col("value")], path, F.col("_tb"), write).select("position", "value")


def stats_by(df: DataFrame, by: str, col: str = "line") -> DataFrame:
    """Per group: valid and invalid token counts, total, truncated mean, maximum.

    ``explode_outer`` keeps lines without tokens, so a group with only blank or
    null lines still has a row of zeros and nulls.
    """
    toks = df.select(by, F.explode_outer(tokens(F.col(col))).alias("token"))
    vals = toks.select(by, "token", integer_value(F.col("token")).alias("value"))
    agg = vals.groupBy(by).agg(
        F.count("value").alias("valid_tokens"),
        F.count(F.when(F.col("token").isNotNull() & F.col("value").isNull(), 1)).alias("invalid_tokens"),
        _exact_sum(F.col("value")).alias("s"),
        F.max("value").alias("maximum"),
    )
    return agg.select(
        by,
        "valid_tokens",
        "invalid_tokens",
        F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("total"),
        F.when(F.col("valid_tokens") > 0, F.expr("s div valid_tokens")).cast("bigint").alias("mean"),
        "maximum",
    )


def percentiles(values: DataFrame, ps: list[float], accuracy: int = 10000) -> DataFrame:
    """``(p, value)`` per requested p from one Greenwald-Khanna summary per task.

    The rank error is at most ``1 / accuracy`` of the value count.
    """
    summary = values.agg(
        F.percentile_approx("value", [float(p) for p in ps], accuracy).alias("q"), F.count("value").alias("c")
    ).where(F.col("c") > 0)
    return summary.select(
        F.posexplode("q").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"), F.col("value").cast("int"))


TOTALS_SCHEMA = "total decimal(38,0), tokens bigint, maximum int"


def quarantine_and_measure(toks: DataFrame, path: str) -> DataFrame:
    """Write invalid tokens to ``path`` and measure the valid ones in the same scan.

    The aggregates ride along the write as observed metrics, so the integer
    text is read and tokenized once. Returns the one-row ``totals`` frame
    ``(total, tokens, maximum)`` of the valid values.
    """
    obs = Observation("valid_integers")
    observed = toks.observe(
        obs,
        F.sum(F.col("value").cast(EXACT)).alias("total"),
        F.count("value").alias("tokens"),
        F.max("value").alias("maximum"),
    )
    observed.where(~F.col("valid")).select("line_id", "pos", "token").write.mode("errorifexists").parquet(path)
    m = obs.get
    row = (m.get("total"), int(m.get("tokens") or 0), m.get("maximum"))
    return toks.sparkSession.createDataFrame([row], TOTALS_SCHEMA)
