"""The operators applied to the tables of a folder, with their usual parameters.

Each function takes a session and a folder that holds the Parquet tables, and returns one
row per document (or conversation, or search result). Texts themselves are returned as
digests, so that results can be compared without moving them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import language_model, languages, mixing, near_duplicates, passages, phrases, quality, quality_votes, shards, tokens, vectors, whitening

RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 40


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *columns)


def fold(folds: int) -> Column:
    """A fixed fold of each document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after passages of 13 words that an earlier one has are cut."""
    kept = passages.remove_repeated(_documents(spark, folder))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document is in, and whether it stands for the class."""
    return near_duplicates.near_duplicates(_documents(spark, folder)).select("doc_id", "class_id", "stays")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in a mixture of all sources with tempered weights."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixing.mix(docs.select("doc_id", "source", F.octet_length("text").cast("long").alias("size")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    judged = quality.clean_lines(_documents(spark, folder))
    counts = [c for c in quality.COUNTS if c != "n_lost_words"]
    return judged.select("doc_id", *counts, *quality.VERDICTS, "n_lost_words")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 40 equally large ones, and the place in it of each document."""
    return shards.shard_digests(_documents(spark, folder), SHARDS)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a model learnt from six sevenths of them."""
    docs = _documents(spark, folder).withColumn("held_out", fold(7) == 2)
    scored = language_model.score_documents(docs.withColumn("learns", ~F.col("held_out")), "learns")
    return scored.select("doc_id", "held_out", *language_model.RESULTS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those with a known language."""
    docs = _documents(spark, folder, "lang").withColumn("held_out", fold(4) == 2)
    filters = languages.learn(docs.filter(~F.coalesce("held_out", F.lit(False))))
    return languages.identify(docs.select("doc_id", "text", "held_out"), filters).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vectors.top_k(table, F.col("vec_id") % 100 == 0)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of each document, and of the text decoded from its tokens.

    ``tokenizers`` is the folder of the rank file, by default that in ``TOKENIZER_DIR``.
    """
    ranks = tokens.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    return token_digests(tokens.decode(tokens.encode(_documents(spark, folder), ranks, keep_text=False), ranks))


def token_digests(decoded: DataFrame) -> DataFrame:
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of up to four words of each language."""
    return phrases.collocations(_documents(spark, folder, "lang"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 16 leading components of the distinct vectors, at unit variance."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learnt from the labels of four fifths of them."""
    docs = _documents(spark, folder).withColumn("held_out", fold(5) == 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality_votes.learn(docs.filter(~F.col("held_out")), labels)
    return quality_votes.score(docs, model).select("doc_id", "held_out", "score", "predicted")
