"""Plain-text readers and writers for the saved layouts.

Every writer uses ``write.text`` in ``errorifexists`` mode: an output folder
that already exists is refused, as the original jobs refused it. Layouts:

- key-value: ``key<TAB>value`` (word counts, sums, sorted values);
- profile: ``id,v0,v1,...,`` with each value followed by a comma;
- clustered record: per centroid ``t,c0,c1,...,;`` then ``label<TAB>`` and a
  profile line;
- report row: ``cluster,day,v0,...,<TAB>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.layout import key_value, model_text, terminated


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file or folder at ``path``: ``(line)``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row; refuse an existing folder."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def write_key_values(df: DataFrame, path: str, key: Column | str, value: Column | str) -> None:
    """Write ``key<TAB>value`` lines; either side may be the empty string."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    write_lines(df, key_value(k, v), path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>n`` lines: the word is everything before the last tab."""
    # (?s) lets '.' cross U+0085, U+2028 and U+2029, which may sit inside tokens.
    pattern = r"(?s)\A(.*)\t([0-9]+)\z"
    raw = read_lines(spark, path)
    return raw.select(
        F.regexp_extract("line", pattern, 1).alias("word"),
        F.regexp_extract("line", pattern, 2).cast("bigint").alias("n"),
    )


def profile_line(id_col: Column, features: Column) -> Column:
    """``id,`` then each value followed by a comma; a null value as nothing."""
    return F.concat(id_col.cast("string"), F.lit(","), terminated(features))


def write_profiles(df: DataFrame, path: str, id_col: str = "profile_id", features: str = "features") -> None:
    """Write profiles in the clustering input layout."""
    write_lines(df, profile_line(F.col(id_col), F.col(features)), path)


def _pieces(text: Column) -> Column:
    """Comma-separated pieces with the final empty piece after the last comma dropped."""
    parts = F.split(text, ",", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def _int_pieces(parts: Column, start: int, cast: str) -> Column:
    rest = F.slice(parts, start, F.greatest(F.size(parts) - start + 1, F.lit(0)))
    return F.transform(rest, lambda p: F.nullif(p, F.lit("")).cast(cast))


def parse_profile_line(line: Column) -> Column:
    """Struct ``(id string, features array<int>)`` of a profile line."""
    parts = _pieces(line)
    return F.struct(F.get(parts, 0).alias("id"), _int_pieces(parts, 2, "int").alias("features"))


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read profile lines back as ``(id, features)``; an empty piece is null."""
    return read_lines(spark, path).select(parse_profile_line(F.col("line")).alias("p")).select("p.*")


def clustered_line(model: Column, cluster: Column, day: Column, features: Column) -> Column:
    """All centroids in ascending cluster order, then ``label<TAB>day,values,``."""
    return F.concat(model_text(model), cluster.cast("string"), F.lit("\t"), profile_line(day, features))


def write_clustered(df: DataFrame, path: str) -> None:
    """Write ``(model, cluster, day, features)`` rows in the clustered layout."""
    write_lines(df, clustered_line(F.col("model"), F.col("cluster"), F.col("day"), F.col("features")), path)


MODEL_TYPE = T.ArrayType(
    T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("centroid", T.ArrayType(T.LongType()))])
)


def parse_clustered_line(line: Column, centroid_order: str = "ascending") -> Column:
    """Struct ``(model, cluster, day, features)`` of a clustered record line.

    The saved centroids carry no cluster id; they are numbered by position,
    ascending (``0, 1, ...``) or descending (``m-1, ..., 0``) as
    ``centroid_order`` says.
    """
    head = F.substring_index(line, "\t", 1)
    tail = line.substr(F.length(head) + 2, F.lit(1 << 30))
    label = F.substring_index(head, ";", -1)
    model_part = head.substr(F.lit(1), F.length(head) - F.length(label))
    chunks = F.filter(F.split(model_part, ";", -1), lambda c: c != "")
    m = F.size(chunks)

    def centroid(c: Column, i: Column) -> Column:
        values = F.slice(_pieces(c), 2, 1 << 30)
        cluster = i if centroid_order == "ascending" else m - 1 - i
        return F.struct(cluster.cast("int").alias("cluster"), F.transform(values, lambda v: v.cast("bigint")).alias("centroid"))

    profile = _pieces(tail)
    return F.struct(
        F.transform(chunks, centroid).alias("model"),
        label.cast("int").alias("cluster"),
        F.get(profile, 0).alias("day"),
        _int_pieces(profile, 2, "int").alias("features"),
    )


def read_clustered(spark: SparkSession, path: str, centroid_order: str = "ascending") -> DataFrame:
    """Read clustered record lines back as ``(cluster, day, features, model)``."""
    rec = read_lines(spark, path).select(parse_clustered_line(F.col("line"), centroid_order).alias("r"))
    return rec.select("r.cluster", "r.day", "r.features", "r.model")


def report_line(cluster: Column, day: Column, features: Column) -> Column:
    """``cluster,day,`` then each value followed by a comma, then a tab."""
    return F.concat(cluster.cast("string"), F.lit(","), profile_line(day, features), F.lit("\t"))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read report lines back as ``(cluster, day, features)``."""
    parts = _pieces(F.regexp_replace("line", r"\t\z", ""))
    return read_lines(spark, path).select(
        F.get(parts, 0).cast("int").alias("cluster"), F.get(parts, 1).alias("day"), _int_pieces(parts, 3, "int").alias("features")
    )


def read_integers(spark: SparkSession, path: str) -> DataFrame:
    """Integer tokens of text files: ``(line, pos, token, valid, value)``.

    Lines are numbered in file order within each file by Spark's reader;
    invalid tokens are kept with ``valid`` false so a job can set them aside.
    """
    from tally.operators.integers import integer_tokens

    lines = read_lines(spark, path).withColumn("line_id", F.monotonically_increasing_id())
    return integer_tokens(lines, "line", ("line_id",))
