"""Global order with 1-based positions, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
``with_position`` instead range-partitions and sorts the rows, tags each row
with its partition id and index within the partition, and saves that table.
A second, tiny aggregate counts rows per partition; running sums of those
counts are the partition offsets, broadcast back (one row per partition, a
bound fixed by configuration, not by the data). Position is offset plus index.

A tie-breaking column may be added to the order so that a single hot key,
such as a token that is a tenth of all tokens, is split over several range
partitions instead of landing in one.

A job that also writes the rows in order, as text for instance, takes them from the same
sorted partitions: they are kept on the executors' disks until both outputs are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.storage import materialize


def _tagged(ranged: DataFrame, path: str) -> DataFrame:
    """Sorted rows saved with their partition and their place in it."""
    pid = F.spark_partition_id().cast("bigint")
    tagged = ranged.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid, 33)).alias("_idx"),
    )
    return materialize(tagged, path)


def with_position(
    df: DataFrame,
    order: list[Column],
    path: str,
    tiebreak: Column | None = None,
    write: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """``df`` plus ``position`` (bigint, from 1) in the given order.

    The sorted and tagged rows are written to ``path`` once; positions are
    then exact and stable however often the result is read. ``write``, if given, gets
    the sorted rows to write them elsewhere too; they are sorted only once.
    """
    extra = [tiebreak.alias("_tie")] if tiebreak is not None else []
    ranged = df.select("*", *extra).orderBy(*order, *([F.col("_tie")] if extra else []))
    if write is None:
        saved = _tagged(ranged, path)
    else:
        ranged = ranged.persist(StorageLevel.DISK_ONLY)
        try:
            write(ranged)
            saved = _tagged(ranged, path)
        finally:
            ranged.unpersist()
    sizes = saved.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per shuffle partition: a window over it is small by construction.
    offsets = sizes.select(
        "_pid",
        (F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    cols = list(df.columns)
    return saved.join(F.broadcast(offsets), "_pid").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx") + 1).cast("bigint").alias("position"), *cols
    )
