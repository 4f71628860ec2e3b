"""Work folders and materialized intermediate tables.

Jobs that save intermediate results, models or round-trip text use folders
under the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir`` (or the context's checkpoint folder). The library
never picks a machine-local folder of its own: on a cluster every executor
must see the same path. Each run gets a fresh folder, so a writer that
refuses existing output never collides with an earlier run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class WorkDirUnset(RuntimeError):
    """Raised when neither spark.checkpoint.dir nor a checkpoint folder is set."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. In local mode (one machine, where
    every task sees the same disk) an unset folder is replaced by a fresh
    scratch folder, registered as the context's checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise WorkDirUnset("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the work folder."""
    return f"{work_dir(spark)}/tally/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    The read-back frame has no lineage to the inputs, so later actions do not
    recompute the plan and a lost executor does not force a rerun of it.
    """
    df.write.mode("errorifexists").parquet(path)
    # The schema is known, so reading back needs no footer scan.
    return df.sparkSession.read.schema(df.schema).parquet(path)


LOG_SCHEMA = "version bigint, tag string, part string, folder string"


class CommitLog:
    """Which folders under ``root`` hold finished data, as a small append-only table.

    Data always goes to a new folder. It counts once the log has a row for it, and the
    rows of a commit are appended as one file, so a job that dies before, during or after
    writing its data leaves the table as it was, and a retry starts with a new folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def entries(self) -> list:
        """All log rows, oldest first; none if nothing was ever committed."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/commits")
            return sorted(log.collect(), key=lambda e: e["version"])
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def folder(self) -> str:
        """A new folder for data that is not committed yet."""
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def next_version(self) -> int:
        entries = self.entries()
        return entries[-1]["version"] + 1 if entries else 0

    def record(self, version: int, tag: str, parts: list[str | None], folder: str) -> None:
        """Make the data in ``folder`` count."""
        part = F.explode(F.array(*[F.lit(p).cast("string") for p in parts]))
        row = self.spark.range(1).coalesce(1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(tag).alias("tag"), part.alias("part"), F.lit(folder).alias("folder")
        )
        row.write.mode("append").parquet(f"{self.root}/commits")


class VersionedTable:
    """A Parquet table updated by writing whole new versions.

    ``tag`` names the batch that a version applied, so applying the same batch again is
    detected and skipped. Readers see the newest committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def tags(self) -> list[str]:
        return [e["tag"] for e in self.log.entries()]

    def applied(self, tag: str) -> bool:
        return tag in self.tags()

    def current(self, tag: str | None = None) -> DataFrame:
        """The newest version, or the newest one tagged ``tag``."""
        folders = [e["folder"] for e in self.log.entries() if tag in (None, e["tag"])]
        if not folders:
            raise FileNotFoundError(f"no committed version under {self.log.root}")
        return self.spark.read.parquet(folders[-1])

    def commit(self, df: DataFrame, tag: str, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version tagged ``tag`` and return it read back.

        A caller that is the only writer may give the ``version`` and so spare reading the log.
        """
        folder = self.log.folder()
        written = materialize(df, folder)
        self.log.record(self.log.next_version() if version is None else version, tag, [None], folder)
        return written

    def apply(self, tag: str, update) -> DataFrame:
        """Commit ``update(current)`` unless batch ``tag`` was already applied."""
        if self.applied(tag):
            return self.current()
        return self.commit(update(self.current()), tag)


class PartitionedTable:
    """A Parquet table partitioned by a derived column, updated partition by partition.

    ``part`` is a SQL expression over the table's columns giving the partition (for
    instance the month of a day); it is stored as the hidden column ``_part``. ``upsert``
    reads only the partitions that a batch touches and writes their new contents to a new
    folder, which replaces them all at once when it is committed. The merge must be
    idempotent (for instance, keep the latest version per key): a batch replayed after a
    failure then leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, root: str, part: str, schema: str):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.part = part
        self.schema = schema
        self.columns = [c.strip().split(" ")[0] for c in schema.split(",")]

    def _live(self, entries: list, parts: list[str] | None = None) -> DataFrame:
        """The current rows, of the given partitions or of all."""
        latest = {e["part"]: e["folder"] for e in entries}
        folders: dict[str, list[str]] = {}
        for part, folder in latest.items():
            if parts is None or part in parts:
                folders.setdefault(folder, []).append(part)
        found = self.spark.createDataFrame([], self.schema)
        for folder, own in folders.items():
            rows = self.spark.read.schema(f"{self.schema}, _part string").parquet(folder)
            found = found.unionByName(rows.where(F.col("_part").isin(own)).select(*self.columns))
        return found

    def read(self) -> DataFrame:
        return self._live(self.log.entries())

    def upsert(self, batch: DataFrame, merge) -> DataFrame:
        """Apply ``merge(current rows of the touched partitions, batch)``; the batch is read once."""
        part = F.expr(self.part).cast("string")
        batch = batch.persist()
        try:
            # The partitions one batch touches: months of a calendar or hash buckets, a bounded set.
            touched = [r[0] for r in batch.select(part).distinct().collect()]
            entries = self.log.entries()
            if touched:
                folder = self.log.folder()
                merged = merge(self._live(entries, touched), batch).select(*self.columns)
                merged.withColumn("_part", part).write.partitionBy("_part").parquet(folder)
                self.log.record(entries[-1]["version"] + 1 if entries else 0, "upsert", touched, folder)
        finally:
            batch.unpersist()
        return self.read()


class ChangeTable:
    """A keyed table kept as a list of changes.

    A batch appends only the rows that it adds or replaces, however large the table is. Readers
    take for each key the row with the latest ``version`` (a list of columns), or without one add
    up the other columns, so the order of the batches doesn't matter. Every ``compact_after``
    batches are merged into one piece, as many such pieces into a larger one, and so on. That
    bounds what a reader has to go through, and a row is rewritten once for each size of piece.
    A table has one writer at a time, which reads the log of batches once.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: list[str], version: list[str] | None = None, compact_after: int = 50
    ):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.schema, self.keys, self.version = schema, keys, version
        self.compact_after = compact_after
        self._tags: set[str] | None = None
        self._pieces: list[tuple[str, int]] = []
        self._next = 0

    def _open(self) -> None:
        """Read the log, unless this table did so before."""
        if self._tags is None:
            self._tags = set()
            for entry in self.log.entries():
                self._add(entry["tag"], entry["part"], entry["folder"])

    def _add(self, tag: str, part: str | None, folder: str) -> None:
        """Count a logged folder in. A merged one, tagged "whole", replaces the last ``part`` pieces, or all."""
        size = 0
        if tag == "whole":
            merged = self._pieces[-int(part) :] if part else self._pieces
            size = 1 + max(s for _, s in merged)
            self._pieces = self._pieces[: len(self._pieces) - len(merged)]
        self._tags.add(tag)
        self._pieces.append((folder, size))
        self._next += 1

    def _live(self) -> list[str]:
        """Folders that hold the table."""
        self._open()
        return [folder for folder, _ in self._pieces]

    def append(self, changes: DataFrame, tag: str) -> None:
        """Add the rows of batch ``tag``; a batch that was added before is left out."""
        self._open()
        if tag in self._tags:
            return
        self._write(changes, tag, None)
        while (alike := sum(size == self._pieces[-1][1] for _, size in self._pieces)) >= max(2, self.compact_after):
            self._write(self._resolved(self._live()[-alike:]), "whole", str(alike))

    def _write(self, rows: DataFrame, tag: str, part: str | None) -> None:
        folder = self.log.folder()
        rows.write.parquet(folder)
        self.log.record(self._next, tag, [part], folder)
        self._add(tag, part, folder)

    def read(self) -> DataFrame:
        live = self._live()
        return self._resolved(live) if live else self.spark.createDataFrame([], self.schema)

    def _resolved(self, folders: list[str]) -> DataFrame:
        """One row for each key of the given folders."""
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        rest = [c for c in rows.columns if c not in self.keys]
        if self.version is None:
            return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in rest]).select(*rows.columns)
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), F.struct(*self.version)).alias("_best"))
        return best.select(*self.keys, "_best.*").select(*rows.columns)
