"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.storage import work_dir

CHUNK_BYTES = 4_000_000
BATCH_BYTES = 4_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def without(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` less the columns that a result of the same name replaces."""
    taken = {n.lower() for n in names}
    return docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in taken])


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]


def chunk_of(docs: DataFrame, text: str, *keys: str) -> tuple[Column, int]:
    """A column that deals rows to chunks of about ``CHUNK_BYTES``, and their number.

    The chunk depends on the row's values only, so a recomputed task deals alike.
    """
    n = max(1, ceil(text_bytes(docs, text) / CHUNK_BYTES))
    return F.pmod(F.xxhash64(*keys, text), F.lit(n)), n


def checkpointed(df: DataFrame, parts: int | None = None) -> DataFrame:
    """``df`` saved in the folder that ``spark.checkpoint.dir`` names, without its lineage.

    ``parts`` is the number of files for a small table, so that later steps do not run
    many near-empty tasks.
    """
    shared_folder(df.sparkSession)
    return (df.coalesce(parts) if parts else df).checkpoint()


@contextmanager
def small_batches(spark: SparkSession, size: int = BATCH_BYTES) -> Iterator[None]:
    """Jobs started inside hand rows to Python in batches of about ``size`` bytes.

    Spark's usual batch is 10,000 rows. With whole texts, or pairs of them, that is a lot of memory
    for each running task, on both sides. The session's own setting is put back at the end.
    """
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(size))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder; the session's setting is put into effect if it is not yet."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(spark))
    return context.getCheckpointDir()
