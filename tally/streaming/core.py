"""Stream sources, upsert sinks and the run helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tally.sources.storage import ChangeTable, VersionedTable


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream with its stored schema.

    The table may be one Parquet file or a folder of them. The stream path is
    a glob on the table name, so Spark lists the containing folder and picks
    up every file that matches, including files added later.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # "[t]" turns the path into a glob that matches the file or folder itself.
    return reader.parquet(path[:-1] + "[t]")


class UpsertSink:
    """``foreachBatch`` target that merges each micro-batch into a versioned table.

    ``merge(current, batch)`` returns the new table; before the first batch
    the table is ``empty`` (a function of the session). The version written
    for a batch is tagged with its id, which makes replays no-ops.
    """

    def __init__(self, root: str, merge: Callable[[DataFrame, DataFrame], DataFrame], empty: Callable[[SparkSession], DataFrame]):
        self.root = root
        self.merge = merge
        self.empty = empty

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = VersionedTable(spark, self.root)
        tag = f"batch{batch_id:012d}"
        if table.applied(tag):
            return
        try:
            current = table.current()
        except FileNotFoundError:
            current = self.empty(spark)
        table.commit(self.merge(current, batch), tag)

    def read(self, spark: SparkSession) -> DataFrame:
        table = VersionedTable(spark, self.root)
        try:
            return table.current()
        except FileNotFoundError:
            return self.empty(spark)


def append_batches(rows: DataFrame, table: ChangeTable, changes: Callable[[DataFrame], DataFrame], checkpoint: str) -> DataFrame:
    """Add ``changes(batch)`` of every available micro-batch to ``table``, each once, and read the table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        table.append(changes(batch), f"batch{batch_id}")

    run_available(rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return table.read()


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
