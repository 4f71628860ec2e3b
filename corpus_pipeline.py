"""From raw documents to a tokenized training mixture, in five stages.

Quality rules drop poor lines and documents, near duplicates shrink to one document each,
passages that an earlier document has are cut, the sources are mixed to target weights, and
the result is encoded. Every stage reads what the one before it has written.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import mixing, near_duplicates, passages, quality, tokens
from tally.llm.frames import shared_folder, small_batches, unused
from tally.llm.queries import RANKS


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines.

    ``n_chars``, if there is such a column, is brought up to date here and where passages are cut.
    """
    return _measured(quality.clean_lines(docs).filter("kept"), docs)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the passages that one with a smaller id has; some may become empty."""
    return _measured(passages.remove_repeated(docs), docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order of the mixture; short sources come more than once."""
    size = unused(docs, "size")
    mixed = mixing.mix(docs.withColumn(size, F.octet_length("text")), size=size)
    return mixed.repartitionByRange("slot", "at").sortWithinPartitions("slot", "at").select(*_columns(docs))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest that proves that they decode to its text.

    The rank file is taken from the folder in ``TOKENIZER_DIR``.
    """
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    found = tokens.encode(docs.select("doc_id", "text"), ranks, keep_text=False)
    # Dealt out in between, a task either encodes or decodes. One that does both holds two Python processes,
    # which Spark keeps for later work and whose memory adds up.
    encoded = tokens.decode(found.repartition("doc_id"), ranks)
    return encoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_documents),
    ("repeated passages", repeated_passages),
    ("source mixture", source_mixture),
    ("tokens", encoded_documents),
]


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, ``n_chars`` counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*_columns(docs))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is saved under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
