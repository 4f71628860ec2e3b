"""Word counts, frequency order and vocabulary statistics of token text.

Counting is a hash aggregate with map-side partial counts, so at most one row
per distinct token and map task crosses the shuffle, however skewed the token
frequencies are (the most frequent tokens are each about a tenth of all
tokens). Global orders use a range exchange; top-k uses a bounded per-task
heap (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import tokens
from tally.operators.ordering import with_position
from tally.sources.storage import fresh_dir, materialize

# A vocabulary of up to this many words (some 50 MB) is sent to every task.
BROADCAST_WORDS = 500_000


def tokenize(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(tokens(F.col(col))).alias("pos", "word"))


def words(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence without its position: ``keep`` columns and ``word``."""
    return df.select(*keep, F.explode(tokens(F.col(col))).alias("word"))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every distinct token."""
    return words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(df: DataFrame, by: str, col: str = "line") -> DataFrame:
    """``(by, word, n)``: occurrences of every token within each ``by`` group.

    The key is the pair, so a transcript holding a tenth of all rows still
    spreads over many reducers; partial counts shrink it before the shuffle.
    """
    return words(df, col, (by,)).groupBy(by, "word").agg(F.count(F.lit(1)).alias("n"))


def sort_by_count(counts: DataFrame, path: str, write: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """``(position, n, word)`` by ascending count, ties by word in code-point order.

    Spark's default string collation compares UTF-8 bytes, which orders as
    code points do. The ranked table is saved under ``path``; ``write`` gets the sorted rows as well.
    """
    ranked = with_position(counts.select("n", "word"), [F.col("n"), F.col("word")], path, write=write)
    return ranked.select("position", "n", "word")


def sort_tokens(df: DataFrame, col: str = "line", row_id: str | None = None) -> DataFrame:
    """Every token occurrence, ascending in code-point order, duplicates kept.

    With ``row_id`` the sort also keys on a hash of the row id and token
    position, so the range partitioner can split a very frequent token over
    several partitions; the order of words is unchanged.
    """
    if row_id is None:
        return words(df, col).orderBy("word")
    toks = tokenize(df, col, (row_id,)).select("word", F.xxhash64(row_id, "pos").alias("_tb"))
    return toks.orderBy("word", "_tb").select("word")


def most_frequent(counts: DataFrame, k: int) -> DataFrame:
    """``(rank, word, n)`` of the k most frequent tokens, ties by word."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    # The window sees at most k rows, the output of the bounded top-k.
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).alias("rank"), "word", "n")


def count_of_counts(counts: DataFrame) -> DataFrame:
    """``(n, words)``: how many distinct tokens occur exactly n times."""
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))


def vocabulary(counts: DataFrame) -> DataFrame:
    """One row ``(tokens, distinct_words, hapax)``; zeros for an empty corpus."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("n") == 1, 1)).alias("hapax"),
    )


def document_totals(df: DataFrame, by: str = "doc_name", col: str = "line") -> DataFrame:
    """``(by, lines, tokens, distinct_words)`` per group.

    Lines and tokens are counted from per-line token counts; distinct tokens
    come from the per-group word count, so no group's tokens are ever gathered
    into one array.
    """
    per_line = df.select(by, F.size(F.coalesce(tokens(F.col(col)), F.array().cast("array<string>"))).alias("t"))
    lines = per_line.groupBy(by).agg(F.count(F.lit(1)).alias("lines"), F.sum("t").cast("bigint").alias("tokens"))
    distinct = word_count_by(df, by, col).groupBy(by).agg(F.count(F.lit(1)).alias("distinct_words"))
    return (
        lines.join(distinct, by, "left")
        .select(by, "lines", "tokens", F.coalesce("distinct_words", F.lit(0)).alias("distinct_words"))
    )


def keywords(counts: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` words that set each group apart: frequent in it, in few other groups.

    ``counts`` has a row (``by``, word, n) for each group and word; it is read several times. The
    weight is ``n * ln(groups / groups with the word)``, rounded to 9 decimals; equal weights go to
    the smaller word. Every task keeps only the best ``k`` words of a group before the groups
    are brought together, so a very long transcript doesn't land in one task.
    """
    groups = counts.select(by).distinct().agg(F.count(F.lit(1))).scalar()
    having = counts.groupBy("word").agg(F.count(F.lit(1)).alias("groups"))
    # Saved first, so that its size is known: with a vocabulary that fits into a task, the counts stay where they are.
    having = materialize(having, fresh_dir(counts.sparkSession, "groups_with_word"))
    if having.count() <= BROADCAST_WORDS:
        having = F.broadcast(having)
    weight = F.round(F.col("n") * F.log(groups / F.col("groups")), 9)
    weighed = counts.join(having, "word").select(by, "word", "n", "groups", weight.alias("weight"))
    best = Window.partitionBy(by).orderBy(F.desc("weight"), "word")
    return weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def merge_counts(saved: DataFrame, batch: DataFrame) -> DataFrame:
    """Add batch counts to saved counts; a new word is inserted."""
    return saved.unionByName(batch).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def token_lines(counts: DataFrame, first: str = "word", second: str = "n") -> Column:
    """``first<TAB>second`` text of a count row."""
    return F.concat(F.col(first).cast("string"), F.lit("\t"), F.col(second).cast("string"))
