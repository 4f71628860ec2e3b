"""Output folders that callers name.

An output folder belongs to one run. A folder that already exists is refused, so no run ever
writes into another's results, with one exception: a run that stopped half-way may be started
again with the same folder and the same parameters, and then only writes what is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tally.sources.storage import CommitLog

FINISHED = "finished"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        return error.getCondition() != "PATH_NOT_FOUND"
    return True


class RunFolder:
    """The folder ``root`` of one run of ``job`` (its name with all parameters).

    Every output is written once, to a subfolder of its own name. A try that was cut short may
    leave files behind; the next one then writes beside them (``report-2``) instead of deleting
    anything, and ``folder`` tells where the complete output is.
    """

    def __init__(self, spark: SparkSession, root: str, job: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.root)
        # Looked at first: reading a log that isn't there costs a failed file listing.
        self.entries = [(e["tag"], e["part"], e["folder"]) for e in self.log.entries()] if exists(spark, self.root) else None
        if self.entries is None:
            self.entries = []
            self._record("job", job, self.root)
        elif ("job", job, self.root) not in self.entries:
            raise FileExistsError(f"{self.root} exists and is not an unfinished run of {job}")
        elif self.finished:
            raise FileExistsError(f"{self.root} holds a finished run")

    def _record(self, tag: str, part: str, folder: str) -> None:
        self.log.record(len(self.entries), tag, [part], folder)
        self.entries.append((tag, part, folder))

    @property
    def finished(self) -> bool:
        return any(tag == FINISHED for tag, _, _ in self.entries)

    def folder(self, name: str) -> str | None:
        """Where the complete output ``name`` is; None if it isn't written yet."""
        return next((folder for tag, part, folder in self.entries if (tag, part) == ("written", name)), None)

    def once(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` with a new folder for ``name``, unless an earlier try has completed it."""
        done = self.folder(name)
        if done is None:
            tries = sum((tag, part) == ("started", name) for tag, part, _ in self.entries)
            done = f"{self.root}/{name}" + (f"-{tries + 1}" if tries else "")
            self._record("started", name, done)
            write(done)
            self._record("written", name, done)
        return done

    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The output ``name`` as a Parquet table, made and written unless it is there."""
        return self.spark.read.parquet(self.once(name, lambda path: make().write.parquet(path)))

    def finish(self) -> None:
        """Close the folder: from now on it is refused."""
        self._record(FINISHED, "", self.root)
