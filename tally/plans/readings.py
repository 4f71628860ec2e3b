"""Jobs over the sensor tables: ``reading_lines`` (raw CSV) and ``hourly_readings``.

Raw lines are parsed once and written as one table partitioned by kind, so
the data rows and the quarantine of rejected lines come from a single scan.
Re-delivered records are resolved to their latest version before any
statistic that must count a day once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import raw_readings as raw
from tally.operators import readings as rd
from tally.sources.storage import PartitionedTable, fresh_dir, materialize
from tally.sources.tables import load
from tally.sources.text import write_lines

LINES = "reading_lines"
READINGS = "hourly_readings"
LINE_STATION = "Velvelsorqua"
STATION = "Veldor"
MEASURE = "PM2.5"


# DuckDB forms of the shared rules, used by the SQL below.
def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _digits(x: str) -> str:
    return f"NULLIF(regexp_extract({x}, '([0-9]+)[^0-9]*$', 1), '')"


def _clean(x: str) -> str:
    return f"coalesce({_digits(x)}, {_strip(x)})"


def hour_values_sql(cells: str, width: int = 24) -> str:
    return f"list_transform(range({width}), lambda i: coalesce(TRY_CAST({_digits(f'{cells}[i + 1]')} AS INTEGER), 0))"


FIELDS_SQL = """
SELECT *, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ',') END AS fields
FROM (SELECT *, regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', '') AS body FROM reading_lines)
"""

REASON_SQL = f"""
SELECT *, CASE
  WHEN regexp_replace(fields[1], '^\ufeff', '') = 'day' THEN 'header'
  WHEN len(fields) < 4 THEN 'short'
  WHEN NOT (regexp_full_match(fields[1], '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
            AND try_strptime(fields[1], '%Y/%m/%d') IS NOT NULL) THEN 'bad_day'
END AS reason
FROM ({FIELDS_SQL})
"""


READING_LINES_PARSE_SQL = f"""
SELECT line_id, file_name, line_no, fields[1] AS day, fields[2] AS station, fields[3] AS measure,
       fields[4:] AS cells
FROM ({REASON_SQL}) WHERE reason IS NULL
"""


def reading_lines_parse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Data lines split into day, station, measure and raw cells; the rest quarantined.

    One scan writes both, to the partitions ``kind=parsed`` and ``kind=rejected`` of a table at
    ``out``. Each rejected line is kept as it came, so it can be mended and read again.
    """
    out = out or fresh_dir(spark, "reading_lines")
    parsed = raw.parse(load(spark, folder, LINES))
    good = F.col("reason").isNull()
    fields = [F.when(good, F.col(c)).alias(c) for c in ("day", "station", "measure", "cells")]
    kind = F.when(good, "parsed").otherwise("rejected").alias("kind")
    table = parsed.select("line_id", "file_name", "line_no", *fields, F.when(~good, F.col("line")).alias("line"), "reason", kind)
    table.write.partitionBy("kind").parquet(out)
    saved = spark.read.schema(table.schema).parquet(out)
    return saved.where("kind = 'parsed'").select("line_id", "file_name", "line_no", "day", "station", "measure", "cells")


READING_LINES_QUARANTINE_SQL = f"SELECT line_id, file_name, line_no, reason FROM ({REASON_SQL}) WHERE reason IS NOT NULL"


def reading_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are not data, with the first reason that applies."""
    parsed = raw.parse(load(spark, folder, LINES))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


EXTRACT_SQL = f"""
SELECT line_id, fields[1] AS day, fields[2] AS station, list_transform(fields[4:], lambda c: {_clean('c')}) AS cells
FROM ({FIELDS_SQL})
WHERE len(fields) >= 3 AND {_strip('fields[2]')} = '{LINE_STATION}' AND {_strip('fields[3]')} = '{MEASURE}'
"""
STATION_SERIES_EXTRACT_SQL = EXTRACT_SQL


def station_series_extract(
    spark: SparkSession, folder: str, station: str = LINE_STATION, measure: str = MEASURE
) -> DataFrame:
    """One station's measure from raw lines with cleaned cells, also written as text."""
    out = fresh_dir(spark, "station_series_extract")
    ext = raw.extract(load(spark, folder, LINES), station, measure).select("line_id", "day", "station", "cells")
    saved = materialize(ext, f"{out}/series")
    write_lines(saved, raw.extract_text(F.col("day"), F.col("station"), F.col("cells")), f"{out}/text")
    return saved


EXTRACT_LINES_SQL = f"""
SELECT line_id, chr(9) || day || ',' || station || ',' ||
       list_aggregate(list_transform(cells, lambda c: coalesce(c, '') || ','), 'string_agg', '') AS text
FROM ({EXTRACT_SQL})
"""


def extract_lines(spark: SparkSession, folder: str, station: str = LINE_STATION, measure: str = MEASURE) -> DataFrame:
    """The exact text lines of the station extract."""
    ext = raw.extract(load(spark, folder, LINES), station, measure)
    return ext.select("line_id", raw.extract_text(F.col("day"), F.col("station"), F.col("cells")).alias("text"))


EXTRACT_TO_PROFILES_SQL = f"""
SELECT line_id, fields[1] AS day, {hour_values_sql('fields[4:]')} AS features
FROM ({FIELDS_SQL})
WHERE len(fields) >= 3 AND {_strip('fields[2]')} = '{LINE_STATION}' AND {_strip('fields[3]')} = '{MEASURE}'
"""


def extract_to_profiles(
    spark: SparkSession, folder: str, station: str = LINE_STATION, measure: str = MEASURE
) -> DataFrame:
    """One station's raw PM2.5 lines as 24-value integer profiles for clustering."""
    return raw.extract_profiles(load(spark, folder, LINES), station, measure)


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, READINGS)


SELECT_STATION_SERIES_SQL = f"""
SELECT reading_id, day, station, cells FROM hourly_readings
WHERE {_strip('station')} = '{STATION}' AND {_strip('measure')} = '{MEASURE}'
"""


def select_station_series(spark: SparkSession, folder: str, station: str = STATION, measure: str = MEASURE) -> DataFrame:
    """Split readings of one station and measure, the measure dropped."""
    return rd.select_series(_readings(spark, folder), station, measure).select("reading_id", "day", "station", "cells")


CLEAN_READING_CELLS_SQL = f"SELECT reading_id, list_transform(cells, lambda c: {_clean('c')}) AS cells FROM hourly_readings"


def clean_reading_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell replaced by its cleaned form."""
    return rd.clean(_readings(spark, folder)).select("reading_id", "cells")


# One station's measure with cleaned cells (the streamed extract's final table).
READINGS_STREAM_EXTRACT_SQL = f"""
SELECT reading_id, day, station, list_transform(cells, lambda c: {_clean('c')}) AS cells FROM hourly_readings
WHERE {_strip('station')} = '{STATION}' AND {_strip('measure')} = '{MEASURE}'
"""

READINGS_TO_PROFILES_SQL = f"""
SELECT reading_id, day, {hour_values_sql('cells')} AS features FROM hourly_readings
WHERE {_strip('station')} = '{STATION}' AND {_strip('measure')} = '{MEASURE}'
"""


def readings_to_profiles(spark: SparkSession, folder: str, station: str = STATION, measure: str = MEASURE) -> DataFrame:
    """One station's PM2.5 readings as 24-value integer profiles."""
    sel = rd.select_series(_readings(spark, folder), station, measure)
    return rd.to_profiles(sel).select("reading_id", "day", "features")


READINGS_HOURLY_LONG_SQL = f"""
SELECT reading_id, day, {_strip('station')} AS station, {_strip('measure')} AS measure,
       (generate_subscripts(cells, 1) - 1)::INTEGER AS hour, unnest(cells) AS raw,
       TRY_CAST({_digits('unnest(cells)')} AS INTEGER) AS value
FROM hourly_readings
"""


def readings_hourly_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station, measure, day and hour with raw and cleaned value."""
    return rd.hourly_long(_readings(spark, folder))


LATEST_SQL = f"""
SELECT day, st AS station, me AS measure, reading_id, cells, received_at FROM (
  SELECT *, {_strip('station')} AS st, {_strip('measure')} AS me FROM hourly_readings
  WHERE station IS NOT NULL AND measure IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY day, st, me ORDER BY received_at DESC, reading_id DESC) = 1
"""
READINGS_LATEST_VERSION_SQL = LATEST_SQL
LATEST_COLUMNS = ("day", "station", "measure", "reading_id", "cells", "received_at")
# Curated tables are partitioned by the month of their day.
MONTH = "substring(day, 1, 7)"
LATEST_SCHEMA = "day string, station string, measure string, reading_id bigint, cells array<string>, received_at timestamp"


def readings_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery per day, station and measure, written as a table."""
    latest = rd.latest_version(_readings(spark, folder)).select(*LATEST_COLUMNS)
    return materialize(latest, fresh_dir(spark, "readings_latest"))


READINGS_INCREMENTAL_MERGE_SQL = LATEST_SQL


def readings_incremental_merge(spark: SparkSession, folder: str, cutoff: str = "2022-01-01 00:00:00") -> DataFrame:
    """Curated latest-version table built before ``cutoff`` (UTC), then later rows upserted.

    The curated table is partitioned by month and a merge rewrites only the
    months its rows touch. Keeping the latest delivery per key is idempotent,
    so repeating the merge leaves the table unchanged.
    """
    rows = _readings(spark, folder)
    cut = F.lit(f"{cutoff}+00:00").cast("timestamp")
    table = PartitionedTable(spark, fresh_dir(spark, "readings_curated"), MONTH, LATEST_SCHEMA)
    table.upsert(rows.where(F.col("received_at") < cut), lambda cur, b: rd.merge_latest(cur, b).select(*LATEST_COLUMNS))
    return table.upsert(rows.where(F.col("received_at") >= cut), lambda cur, b: rd.merge_latest(cur, b).select(*LATEST_COLUMNS))


READING_CELL_QUALITY_SQL = f"""
WITH r AS (SELECT {_strip('station')} AS station, {_strip('measure')} AS measure, cells FROM hourly_readings),
c AS (SELECT station, measure, unnest(cells) AS cell FROM r)
SELECT g.station, g.measure, g.records,
  coalesce(x.clean, 0)::BIGINT AS clean, coalesce(x.flagged, 0)::BIGINT AS flagged,
  coalesce(x.no_digit, 0)::BIGINT AS no_digit, coalesce(x.blank, 0)::BIGINT AS blank,
  coalesce(x.null_cells, 0)::BIGINT AS null_cells
FROM (SELECT station, measure, count(*)::BIGINT AS records FROM r GROUP BY ALL) g
LEFT JOIN (
  SELECT station, measure,
    count(*) FILTER (WHERE regexp_full_match({_strip('cell')}, '[0-9]+')) AS clean,
    count(*) FILTER (WHERE regexp_matches({_strip('cell')}, '[0-9]') AND NOT regexp_full_match({_strip('cell')}, '[0-9]+')) AS flagged,
    count(*) FILTER (WHERE {_strip('cell')} <> '' AND NOT regexp_matches({_strip('cell')}, '[0-9]')) AS no_digit,
    count(*) FILTER (WHERE {_strip('cell')} = '') AS blank,
    count(*) FILTER (WHERE cell IS NULL) AS null_cells
  FROM c GROUP BY ALL
) x ON g.station IS NOT DISTINCT FROM x.station AND g.measure IS NOT DISTINCT FROM x.measure
"""


def reading_cell_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, flagged, digit-free, blank and null cell counts per station and measure."""
    return rd.cell_quality(_readings(spark, folder))


def _hour_values_sql(cells: str, width: int = 24) -> str:
    return f"list_transform(range({width}), lambda i: TRY_CAST({_digits(f'{cells}[i + 1]')} AS BIGINT))"


STATION_DAILY_STATS_SQL = f"""
WITH l AS ({LATEST_SQL}), v AS (SELECT day, station, measure, {_hour_values_sql('cells')} AS vals FROM l)
SELECT day, station, measure, len(list_filter(vals, lambda x: x IS NOT NULL))::INTEGER AS hours,
  coalesce(list_sum(vals), 0)::BIGINT AS total,
  CASE WHEN len(list_filter(vals, lambda x: x IS NOT NULL)) > 0
       THEN (coalesce(list_sum(vals), 0) // len(list_filter(vals, lambda x: x IS NOT NULL)))::BIGINT END AS mean,
  list_max(vals)::BIGINT AS maximum
FROM v
"""


def station_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per resolved day, station and measure: valued hours, total, truncated mean, maximum."""
    return rd.daily_stats(rd.latest_version(_readings(spark, folder)))


ALL_STATION_PROFILES_SQL = f"""
SELECT station, day, reading_id, {hour_values_sql('cells')} AS features FROM ({LATEST_SQL}) WHERE measure = '{MEASURE}'
"""


def all_station_profiles(spark: SparkSession, folder: str, measure: str = MEASURE) -> DataFrame:
    """Daily 24-value profiles of every station from the resolved readings, saved as a table."""
    latest = rd.latest_version(_readings(spark, folder), measure)
    profiles = rd.to_profiles(latest).select("station", "day", "reading_id", "features")
    return materialize(profiles, fresh_dir(spark, "all_station_profiles"))


STATION_HOURLY_MEAN_PROFILE_SQL = f"""
WITH v AS (SELECT station, {_hour_values_sql('cells')} AS vals FROM ({LATEST_SQL}) WHERE measure = '{MEASURE}'),
h AS (SELECT station, unnest(range(24)) AS hour, unnest(vals) AS x FROM v),
m AS (SELECT station, hour, CASE WHEN count(x) > 0 THEN (sum(x) // count(x))::BIGINT END AS m FROM h GROUP BY station, hour),
d AS (SELECT station, count(*)::BIGINT AS days FROM v GROUP BY station)
SELECT d.station, d.days, list(m.m ORDER BY m.hour) AS profile FROM d JOIN m USING (station) GROUP BY d.station, d.days
"""


def station_hourly_mean_profile(spark: SparkSession, folder: str, measure: str = MEASURE) -> DataFrame:
    """Per station, the truncated mean of each hour over all resolved days."""
    latest = rd.latest_version(_readings(spark, folder), measure)
    return rd.hourly_mean_profile(latest)


def approx_stations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stations per day, in fixed memory per group."""
    return rd.distinct_stations_per_day(_readings(spark, folder))


STATION_COVERAGE_GAPS_SQL = f"""
WITH l AS (SELECT station, measure, try_strptime(day, '%Y/%m/%d')::DATE AS d FROM ({LATEST_SQL})),
p AS (SELECT station, measure, min(d) AS f, max(d) AS t, count(*)::BIGINT AS days FROM l WHERE d IS NOT NULL GROUP BY ALL)
SELECT station, measure, strftime(f, '%Y/%m/%d') AS first_day, strftime(t, '%Y/%m/%d') AS last_day, days,
       (date_diff('day', f, t) + 1 - days)::BIGINT AS missing
FROM p
"""


def station_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each station's measure is: its day span and the days missing in it.

    Re-deliveries are resolved first, so a day counts once however often it
    was delivered.
    """
    return rd.coverage_gaps(rd.latest_version(_readings(spark, folder)))
