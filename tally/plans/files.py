"""Jobs from text files to text files.

``source`` is a text file or a folder of them, ``out`` a new folder for the result. Each job
writes its lines to ``<out>/<name of the result>`` and returns that path; a folder that already
exists is refused, unless it is the same job's own unfinished run, which then goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import clustering as km
from tally.operators import integers as ints
from tally.operators import raw_readings as raw
from tally.operators import text as words
from tally.sources.outputs import RunFolder
from tally.sources.text import read_counts, read_integers, read_lines, read_profiles, report_line, write_clustered, write_key_values, write_lines

STATION = "Veldor"
MEASURE = "PM2.5"
# The key of one-line results.
TOTAL_KEY = "test"


def _key_values(spark: SparkSession, job: str, source: str, out: str, name: str, rows: Callable[[], DataFrame], key: Column, value: str) -> str:
    run = RunFolder(spark, out, f"{job} of {source}")
    path = run.once(name, lambda folder: write_key_values(rows(), folder, key, value))
    run.finish()
    return path


def word_count(spark: SparkSession, source: str, out: str) -> str:
    """How often each word occurs: lines ``word<TAB>n``."""
    return _key_values(spark, "word_count", source, out, "counts", lambda: words.word_count(read_lines(spark, source)), F.col("word"), "n")


def words_by_count(spark: SparkSession, source: str, out: str) -> str:
    """Word counts as ``word_count`` writes them, in ascending order of count, then word: lines ``n<TAB>word``."""
    ordered = read_counts(spark, source).orderBy("n", "word")
    return _key_values(spark, "words_by_count", source, out, "words", lambda: ordered, F.col("n"), "word")


def _valid(spark: SparkSession, source: str) -> DataFrame:
    return read_integers(spark, source).where("valid")


def integer_sum(spark: SparkSession, source: str, out: str) -> str:
    """The sum of all valid integers; no line without any."""
    return _key_values(spark, "integer_sum", source, out, "total", lambda: ints.total(_valid(spark, source)), F.lit(TOTAL_KEY), "total")


def integer_sum_or_zero(spark: SparkSession, source: str, out: str) -> str:
    """The sum of all valid integers, 0 without any."""
    return _key_values(spark, "integer_sum_or_zero", source, out, "total", lambda: ints.total_or_zero(_valid(spark, source)), F.lit(TOTAL_KEY), "total")


def integer_mean(spark: SparkSession, source: str, out: str) -> str:
    """The mean of all valid integers, truncated toward zero."""
    return _key_values(spark, "integer_mean", source, out, "mean", lambda: ints.integer_mean(_valid(spark, source)), F.lit(TOTAL_KEY), "mean")


def integer_max(spark: SparkSession, source: str, out: str) -> str:
    """The largest valid integer."""
    return _key_values(spark, "integer_max", source, out, "maximum", lambda: ints.maximum(_valid(spark, source)), F.lit(TOTAL_KEY), "maximum")


def integer_sort(spark: SparkSession, source: str, out: str) -> str:
    """All valid integers in ascending order, duplicates kept: lines ``<TAB>value``."""
    # The hash lets a very frequent value span several sorted partitions.
    ordered = _valid(spark, source).orderBy("value", F.xxhash64("line_id", "pos"))
    return _key_values(spark, "integer_sort", source, out, "values", lambda: ordered, F.lit(""), "value")


def station_series(spark: SparkSession, source: str, out: str, station: str = STATION, measure: str = MEASURE) -> str:
    """One station's measure from raw reading files, cells cleaned: lines ``<TAB>day,station,cells...,``."""
    run = RunFolder(spark, out, f"station_series of {source}, {station!r}, {measure!r}")
    text = raw.extract_text(F.col("day"), F.col("station"), F.col("cells"))
    path = run.once("series", lambda folder: write_lines(raw.extract(read_lines(spark, source), station, measure), text, folder))
    run.finish()
    return path


def _clustered(run: RunFolder, profiles: Callable[[], DataFrame], rounds: int) -> str:
    """Cluster ``(day, features)`` rows, save them with their model, and write the report."""

    def labelled() -> DataFrame:
        order = [F.desc("day"), F.asc("features")]
        found = km.kmeans(profiles(), f"{run.root}/models", order_by=order, rounds=rounds)
        return found.with_model().select("cluster", "day", "features", "model")

    rows = run.table("labelled", labelled)
    run.once("clustered", lambda folder: write_clustered(rows, folder))
    line = report_line(F.col("cluster"), F.col("day"), F.col("features"))
    days = rows.select("cluster", "day", "features").distinct()
    path = run.once("report", lambda folder: write_lines(days.orderBy("cluster", "day", "features"), line, folder))
    run.finish()
    return path


def cluster_profiles(spark: SparkSession, source: str, out: str, rounds: int = 30) -> str:
    """Cluster profile lines ``day,v0,v1,...,`` and report the days of each cluster."""
    run = RunFolder(spark, out, f"cluster_profiles of {source}, {rounds} rounds")
    return _clustered(run, lambda: read_profiles(spark, source).withColumnRenamed("id", "day"), rounds)


def cluster_report(spark: SparkSession, source: str, out: str, station: str = STATION, measure: str = MEASURE, rounds: int = 30) -> str:
    """From raw reading files to a membership report of one station's days.

    The station's daily profiles are clustered, starting from the latest days. ``out`` gets the
    model after every round, the labelled profiles with all centroids (``clustered``)
    and the ``report``: a line ``cluster,day,v0,v1,...,<TAB>`` for each distinct day of a cluster,
    ordered by cluster, then day.
    """
    run = RunFolder(spark, out, f"cluster_report of {source}, {station!r}, {measure!r}, {rounds} rounds")
    return _clustered(run, lambda: raw.extract_profiles(read_lines(spark, source), station, measure, keep=()), rounds)
