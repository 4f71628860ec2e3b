"""Jobs over ``speech_lines``: word counts, frequency order and vocabulary.

Every row counts, exact copies included: a copied line is a line that was
delivered twice and the counts are of what was delivered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import tokens
from tally.operators import text
from tally.sources.storage import VersionedTable, fresh_dir, materialize
from tally.sources.tables import load
from tally.sources.text import read_counts, write_key_values, write_lines

TABLE = "speech_lines"

# DuckDB form of the token rule: maximal runs of anything but space, tab, LF, CR, FF.
TOKENS_SQL = "SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM speech_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, TABLE)


def _transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """The lines, those of a transcript together, in pieces of 1,000 line numbers.

    A task then counts the words of a few transcripts instead of a large file's, which takes less
    memory and leaves fewer counts to be brought together. A long transcript goes to several tasks.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _lines(spark, folder).repartition(parts, "doc_name", F.floor(F.col("line_no") / 1000))


WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({TOKENS_SQL}) GROUP BY word"


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every token and save ``word<TAB>n`` text in ascending word order."""
    out = fresh_dir(spark, "word_count")
    counts = materialize(text.word_count(_lines(spark, folder)), f"{out}/counts")
    write_key_values(counts.orderBy("word"), f"{out}/text", "word", "n")
    return counts


WORD_COUNT_LINES_SQL = f"SELECT word || chr(9) || n::VARCHAR AS line FROM ({WORD_COUNT_SQL})"


def word_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The exact ``word<TAB>n`` lines of the word count, written in word order."""
    out = fresh_dir(spark, "word_count_lines")
    counts = materialize(text.word_count(_lines(spark, folder)), f"{out}/counts")
    line = text.token_lines(counts, "word", "n")
    write_lines(counts.orderBy("word"), line, f"{out}/text")
    # Spark does not read text files back in name order.
    return counts.orderBy("word").select(line.alias("line"))


SAVED_COUNTS_RELOAD_SQL = WORD_COUNT_SQL


def saved_counts_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Write the counts as text, read them back and return the typed table."""
    out = fresh_dir(spark, "saved_counts")
    write_key_values(text.word_count(_lines(spark, folder)), out, "word", "n")
    return read_counts(spark, out)


WORD_FREQUENCY_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY n, word)::BIGINT AS position, n, word FROM ({WORD_COUNT_SQL})
"""


def word_frequency_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Counts saved as text, read back, ranked by ascending frequency and saved as ``n<TAB>word``."""
    out = fresh_dir(spark, "word_frequency_sort")
    write_key_values(text.word_count(_lines(spark, folder)), f"{out}/counts", "word", "n")
    counts = read_counts(spark, f"{out}/counts")
    return text.sort_by_count(counts, f"{out}/ranked", lambda rows: write_key_values(rows, f"{out}/text", "n", "word"))


TOKEN_SORT_SQL = f"SELECT word FROM ({TOKENS_SQL}) ORDER BY word"


def token_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence in code-point order, duplicates kept."""
    return text.sort_tokens(_lines(spark, folder), row_id="line_id")


TOKENIZE_LINES_SQL = """
SELECT line_id, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM speech_lines)
"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its line id and 0-based position."""
    return text.tokenize(_lines(spark, folder), "line", ("line_id",)).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word"
    )


WORD_COUNT_PER_DOCUMENT_SQL = """
SELECT doc_name, word, count(*)::BIGINT AS n
FROM (SELECT doc_name, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM speech_lines)
GROUP BY doc_name, word
"""


def word_count_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences per transcript."""
    return text.word_count_by(_transcripts(spark, folder), "doc_name")


DOCUMENT_TOKEN_TOTALS_SQL = """
WITH t AS (SELECT doc_name, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM speech_lines),
lines AS (SELECT doc_name, count(*)::BIGINT AS lines, coalesce(sum(len(toks)), 0)::BIGINT AS tokens FROM t GROUP BY doc_name),
d AS (SELECT doc_name, count(DISTINCT w)::BIGINT AS distinct_words FROM (SELECT doc_name, unnest(toks) AS w FROM t) GROUP BY doc_name)
SELECT l.doc_name, l.lines, l.tokens, coalesce(d.distinct_words, 0)::BIGINT AS distinct_words
FROM lines l LEFT JOIN d USING (doc_name)
"""


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, tokens and distinct tokens per transcript."""
    return text.document_totals(_lines(spark, folder), "doc_name")


MOST_FREQUENT_WORDS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n FROM ({WORD_COUNT_SQL})
) WHERE rank <= 100
"""


def most_frequent_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens, ranked, ties by word."""
    return text.most_frequent(text.word_count(_lines(spark, folder)), k)


COUNT_OF_COUNTS_SQL = f"SELECT n, count(*)::BIGINT AS words FROM ({WORD_COUNT_SQL}) GROUP BY n"


def count_of_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct tokens occur exactly n times."""
    return text.count_of_counts(text.word_count(_lines(spark, folder)))


VOCABULARY_SIZE_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS tokens, count(*)::BIGINT AS distinct_words,
       count(*) FILTER (WHERE n = 1)::BIGINT AS hapax
FROM ({WORD_COUNT_SQL})
"""


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Token total, distinct tokens and tokens seen once."""
    return text.vocabulary(text.word_count(_lines(spark, folder)))


def approx_vocabulary_size(spark: SparkSession, folder: str, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the distinct tokens, in fixed memory per task.

    One DataSketches HLL sketch per task (2^lg_k buckets, relative standard
    error about 1.04 / 2^(lg_k/2), 0.4 % at the default) is merged across
    tasks; the sketch is a single binary buffer.
    """
    toks = text.words(_lines(spark, folder))
    return toks.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("bigint").alias("distinct_words"))


def approx_top_words(spark: SparkSession, folder: str, phi: float = 0.005, error: float = 0.001) -> DataFrame:
    """Heavy hitters: tokens with at least ``phi`` of all tokens, counts estimated.

    A frequent-items sketch per task, merged across tasks, tracks a bounded
    number of items; its count error is far below ``error / 2`` of the token
    total at the size chosen. Tokens whose estimate is at least
    ``(phi - error / 2) * N`` are reported, which keeps every true heavy
    hitter and no token below ``(phi - error) * N``.
    """
    k = math.ceil(1.0 / (phi - error)) + 1
    tracked = 1 << 15
    toks = text.words(_lines(spark, folder))
    summary = toks.agg(
        F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    hits = summary.select(F.explode("top").alias("h"), "total")
    return hits.where(F.col("h.count") >= (phi - error / 2) * F.col("total")).select(
        F.col("h.item").alias("word"), F.col("h.count").cast("bigint").alias("est_n")
    )


INCREMENTAL_WORD_COUNT_MERGE_SQL = WORD_COUNT_SQL

# Token counts per whole UTC hour of ingestion (the streamed job's final result).
HOURLY_WORD_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS window_start, word, count(*)::BIGINT AS n
FROM (SELECT ingested_at, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM speech_lines)
GROUP BY ALL
"""


def incremental_word_count_merge(
    spark: SparkSession, folder: str, cutoff: str = "2022-01-01 00:00:00"
) -> DataFrame:
    """Save counts of lines ingested before ``cutoff`` (UTC), then merge in the later lines.

    The saved table is versioned; the merge commits a new version tagged with
    the batch, so running the same merge twice leaves the counts unchanged.
    """
    lines = _lines(spark, folder)
    cut = F.lit(f"{cutoff}+00:00").cast("timestamp")
    table = VersionedTable(spark, fresh_dir(spark, "word_counts"))
    table.commit(text.word_count(lines.where(F.col("ingested_at") < cut)), "base")
    batch = text.word_count(lines.where(F.col("ingested_at") >= cut))
    tag = "from-" + cutoff.replace(" ", "T").replace(":", "").replace("-", "")
    return table.apply(tag, lambda saved: text.merge_counts(saved, batch))


WORD_COUNT_BY_INGEST_DAY_SQL = """
SELECT doc_name, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, word, count(*)::BIGINT AS n
FROM (SELECT doc_name, ingested_at, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM speech_lines)
GROUP BY ALL
"""


def word_count_by_ingest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per transcript and UTC day of ingestion: the batch form of the hourly stream.

    The key is (transcript, day, token); partial counts before the shuffle
    keep the hot transcript from loading one reducer.
    """
    lines = _transcripts(spark, folder)
    toks = lines.select(
        "doc_name",
        F.date_format(F.to_utc_timestamp("ingested_at", spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM-dd").alias("day"),
        F.explode(tokens(F.col("line"))).alias("word"),
    )
    return toks.groupBy("doc_name", "day", "word").agg(F.count(F.lit(1)).alias("n"))


TRANSCRIPT_KEYWORDS_SQL = """
WITH c AS (
  SELECT doc_name, word, count(*)::BIGINT AS n
  FROM (SELECT doc_name, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM speech_lines) GROUP BY ALL
), w AS (
  SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS transcripts FROM c
), r AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT doc_name) FROM c) / transcripts), 9) AS weight FROM w
)
SELECT doc_name, row_number() OVER (PARTITION BY doc_name ORDER BY weight DESC, word)::INTEGER AS rank, word, n, transcripts, weight
FROM r QUALIFY rank <= 10
"""


def transcript_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each transcript that are frequent in it and rare in the others."""
    counts = materialize(text.word_count_by(_transcripts(spark, folder), "doc_name"), fresh_dir(spark, "transcript_words"))
    best = text.keywords(counts, "doc_name", k)
    return best.select("doc_name", "rank", "word", "n", F.col("groups").alias("transcripts"), "weight")
