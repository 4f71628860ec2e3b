"""Jobs over ``integer_lines``: totals, mean, maximum, sort and validation.

Invalid tokens are never dropped silently: the jobs that aggregate write them
to a quarantine table with their line id, position and text, measured in the
same scan as the aggregate. The key ``test`` of the result lines only routed
rows to one reducer in the original jobs; it is kept in the text layout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import integers as ints
from tally.sources.storage import fresh_dir, materialize
from tally.sources.tables import load
from tally.sources.text import write_key_values

TABLE = "integer_lines"
RESULT_KEY = "test"

# DuckDB form of the token rule and of the 32-bit validity test.
TOKENS_SQL = """
SELECT line_id, source, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS token
FROM (SELECT line_id, source, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM integer_lines)
"""
VALUES_SQL = f"""
SELECT line_id, source, pos, token,
       CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS value
FROM ({TOKENS_SQL})
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, TABLE)


def _measured(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, str]:
    out = fresh_dir(spark, label)
    toks = ints.integer_tokens(_lines(spark, folder), "line", ("line_id",))
    return ints.quarantine_and_measure(toks, f"{out}/quarantine"), out


# Count and total of the valid tokens (the streamed running total's final value).
VALID_TOTAL_SQL = f"""
SELECT count(value)::BIGINT AS valid_tokens, coalesce(sum(value), 0)::BIGINT AS total FROM ({VALUES_SQL})
"""

INTEGER_TOKEN_VALIDATION_SQL = f"""
SELECT line_id, pos, token, value IS NOT NULL AS valid, value FROM ({VALUES_SQL})
"""


def integer_token_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every token with its validity and value; invalid ones go to a quarantine table."""
    out = fresh_dir(spark, "integer_token_validation")
    checked = materialize(ints.integer_tokens(_lines(spark, folder)), f"{out}/tokens")
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return checked


INTEGER_SUM_SQL = f"SELECT sum(value)::BIGINT AS total FROM ({VALUES_SQL}) HAVING count(value) > 0"


def integer_sum(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit sum of the valid tokens, saved as the line ``test<TAB>total``."""
    t, out = _measured(spark, folder, "integer_sum")
    result = ints.total_of(t)
    write_key_values(result, f"{out}/result", F.lit(RESULT_KEY), "total")
    return result


INTEGER_SUM_OR_ZERO_SQL = f"SELECT coalesce(sum(value), 0)::BIGINT AS total FROM ({VALUES_SQL})"


def integer_sum_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the valid tokens, 0 when there is none, saved as ``test<TAB>total``."""
    t, out = _measured(spark, folder, "integer_sum_or_zero")
    result = ints.total_or_zero_of(t)
    write_key_values(result, f"{out}/result", F.lit(RESULT_KEY), "total")
    return result


INTEGER_MEAN_SQL = f"""
SELECT (sum(value)::HUGEINT // count(value))::BIGINT AS mean FROM ({VALUES_SQL}) HAVING count(value) > 0
"""


def integer_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the valid tokens truncated toward zero, saved as ``test<TAB>mean``."""
    t, out = _measured(spark, folder, "integer_mean")
    result = ints.mean_of(t)
    write_key_values(result, f"{out}/result", F.lit(RESULT_KEY), "mean")
    return result


INTEGER_MAX_SQL = f"SELECT max(value) AS maximum FROM ({VALUES_SQL}) HAVING count(value) > 0"


def integer_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest valid token."""
    t, _ = _measured(spark, folder, "integer_max")
    return ints.maximum_of(t)


INTEGER_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY value)::BIGINT AS position, value
FROM ({VALUES_SQL}) WHERE value IS NOT NULL
"""


def _sorted(spark: SparkSession, folder: str, out: str, write: Callable[[DataFrame], None] | None = None) -> DataFrame:
    toks = ints.integer_tokens(_lines(spark, folder))
    valid = toks.where(F.col("valid"))
    return ints.sort_values(valid, f"{out}/sorted", F.xxhash64("line_id", "pos"), write)


def integer_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Valid tokens in ascending order with positions; one ``<TAB>value`` line each."""
    out = fresh_dir(spark, "integer_sort")
    toks = ints.integer_tokens(_lines(spark, folder))
    toks.where(~F.col("valid")).select("line_id", "pos", "token").write.parquet(f"{out}/quarantine")
    return _sorted(spark, folder, out, lambda rows: write_key_values(rows, f"{out}/text", F.lit(""), "value"))


SORTED_INTEGER_LINES_SQL = f"""
SELECT position, chr(9) || value::VARCHAR AS line FROM ({INTEGER_SORT_SQL})
"""


def sorted_integer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The exact ``<TAB>value`` lines of the integer sort, in position order."""
    ranked = _sorted(spark, folder, fresh_dir(spark, "sorted_integer_lines"))
    return ranked.select("position", F.concat(F.lit("\t"), F.col("value").cast("string")).alias("line"))


INTEGER_RESULT_LINES_SQL = f"""
WITH t AS (SELECT sum(value)::HUGEINT AS s, count(value) AS c FROM ({VALUES_SQL}))
SELECT 'sum' AS job, 'test' || chr(9) || s::BIGINT::VARCHAR AS line FROM t WHERE c > 0
UNION ALL SELECT 'sum_or_zero', 'test' || chr(9) || coalesce(s, 0)::BIGINT::VARCHAR FROM t
UNION ALL SELECT 'mean', 'test' || chr(9) || (s // c)::BIGINT::VARCHAR FROM t WHERE c > 0
"""


def integer_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``test<TAB>value`` lines of the sum, zero-default sum and mean jobs."""
    t = ints.totals(ints.valid_values(_lines(spark, folder)))
    results = [
        ("sum", ints.total_of(t).select(F.col("total").alias("v"))),
        ("sum_or_zero", ints.total_or_zero_of(t).select(F.col("total").alias("v"))),
        ("mean", ints.mean_of(t).select(F.col("mean").alias("v"))),
    ]
    frames = [r.select(F.lit(job).alias("job"), F.concat(F.lit(RESULT_KEY + "\t"), F.col("v").cast("string")).alias("line")) for job, r in results]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


INTEGER_STATS_PER_SOURCE_SQL = """
WITH t AS (
  SELECT source, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token FROM integer_lines
), v AS (
  SELECT source, token, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS value FROM t
), s AS (
  SELECT source, count(value)::BIGINT AS valid_tokens, count(*) FILTER (WHERE value IS NULL)::BIGINT AS invalid_tokens,
         sum(value)::HUGEINT AS total, max(value) AS maximum FROM v GROUP BY source
)
SELECT src.source, coalesce(valid_tokens, 0)::BIGINT AS valid_tokens, coalesce(invalid_tokens, 0)::BIGINT AS invalid_tokens,
       coalesce(total, 0)::BIGINT AS total,
       CASE WHEN valid_tokens > 0 THEN (total // valid_tokens)::BIGINT END AS mean, maximum
FROM (SELECT DISTINCT source FROM integer_lines) src LEFT JOIN s USING (source)
"""


def integer_stats_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: valid and invalid tokens, total, truncated mean, maximum."""
    return ints.stats_by(_lines(spark, folder), "source")


def approx_integer_percentiles(
    spark: SparkSession, folder: str, ps: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99)
) -> DataFrame:
    """Percentiles of the valid tokens from one bounded-memory summary per task."""
    return ints.percentiles(ints.valid_values(_lines(spark, folder)), list(ps))
