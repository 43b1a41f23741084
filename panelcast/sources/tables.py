"""Stored tables: Parquet folders whose content changes in one atomic step.

A :class:`VersionedTable` is a folder of immutable Parquet data folders plus a
log of versions.  Each version lists the data folders that make up the table;
a commit writes its data first and then one small log entry with Spark's own
job commit, so readers see either the old or the new content, never a mix.
Appends add a data folder to the list; replacements and merges list only the
newly written folder.  The log also keeps the names of runs whose rows were
added, so a retried run never adds them twice, whatever happened to the table in
between.  A table has one writer at a time; readers need no coordination.

On a cluster with a transactional table format available (Delta Lake,
Iceberg), the same operations map to its ``append``, ``overwrite`` and
``MERGE``; this class keeps the library self-contained on plain Parquet.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "_versions"
_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("folder", T.StringType()),
    T.StructField("run", T.StringType()),
])


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables of jobs that are not given an explicit location live here.
    Without a checkpoint folder, the session's warehouse folder (where Spark
    keeps managed tables) is used instead.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return root or spark.conf.get("spark.sql.warehouse.dir")


def stage(df: DataFrame, label: str, root: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    Used where a plan would otherwise recompute the same expensive input in
    several branches (a join feeding an aggregate, a join and a window): every
    branch then scans the stored copy, and the lineage is cut there, so a lost
    executor recomputes from the copy rather than from the raw feeds.
    """
    spark = df.sparkSession
    path = os.path.join(root or workspace_root(spark), "panelcast", "stage", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_PART = "__part"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def _part_of(folder: str) -> str | None:
    """Partition value of a listed folder ``data-<id>/__part=<value>``, None when unpartitioned."""
    leaf = folder.rstrip("/").rsplit("/", 1)[-1]
    return leaf.split("=", 1)[1] if leaf.startswith(_PART + "=") else None


class VersionedTable:
    """A Parquet table with atomic append, replace and merge commits.

    With ``partition_by`` (a function returning a Column, e.g. the calendar
    year of a date) rows are written in one folder per partition value and a
    version lists those folders.  :meth:`rewrite_partitions` then rewrites only
    the partitions a batch touches; every other partition folder is listed
    again unchanged, so a daily merge costs the size of the recent partitions,
    not of the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 partition_by: Callable[[], Column] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    # -- versions -----------------------------------------------------------
    def _log_folders(self) -> dict[int, str]:
        """Committed version folders by number, from a file listing (no job runs)."""
        try:
            files = (self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", True)
                     .json(os.path.join(self.root, _LOG)).inputFiles())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}  # no log yet
        folders: dict[int, str] = {}
        for f in files:
            folder = f.rstrip("/").rsplit("/", 2)[-2]
            if folder.startswith("v") and folder[1:].isdigit():
                folders[int(folder[1:])] = folder
        return folders

    def current_version(self) -> tuple[int, list[str]]:
        """(version, data folders) of the latest committed version; (0, []) when empty."""
        version, folders, _ = self._current()
        return version, folders

    def _current(self) -> tuple[int, list[str], list[str]]:
        """Latest version, its data folders and the names of all runs added so far.

        Only the latest version's entry is read, so the cost does not grow with
        the number of commits.
        """
        folders = self._log_folders()
        if not folders:
            return 0, [], []
        latest = max(folders)
        entry = self.spark.read.schema(_LOG_SCHEMA).json(os.path.join(self.root, _LOG, folders[latest]))
        rows = entry.orderBy("position").select("folder", "run").collect()
        return latest, [r["folder"] for r in rows if r["folder"]], [r["run"] for r in rows if r["run"] is not None]

    def _commit(self, version: int, folders: list[str], runs: list[str]) -> None:
        entries = [(version, i, f, None) for i, f in enumerate(folders)] or [(version, 0, "", None)]
        entries += [(version, len(entries) + i, None, run) for i, run in enumerate(runs)]
        log_df = self.spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1)
        log_df.write.mode("errorifexists").json(os.path.join(self.root, _LOG, f"v{version:012d}"))

    def _write_data(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a fresh folder; returns the folders (one per partition) to list."""
        # Every write goes to a fresh folder; a folder left by an attempt that
        # died before its commit is simply never listed in any version.
        folder = f"data-{uuid.uuid4().hex}"
        path = os.path.join(self.root, folder)
        if self.partition_by is None:
            df.write.mode("errorifexists").parquet(path)
            return [folder]
        df.withColumn(_PART, self.partition_by()).write.mode("errorifexists").partitionBy(_PART).parquet(path)
        # The written partition folders, from the file listing (no job runs); none without rows.
        files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        leaves = sorted({f.rsplit("/", 1)[0].rsplit("/", 1)[-1] for f in files})
        return [f"{folder}/{leaf}" for leaf in leaves if leaf.startswith(_PART + "=")]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        paths = [os.path.join(self.root, f) for f in folders]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"table {self.root} is empty")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    # -- reads ----------------------------------------------------------------
    def exists(self) -> bool:
        return self.current_version()[0] > 0

    def read(self) -> DataFrame:
        return self._read_folders(self.current_version()[1])

    # -- writes ---------------------------------------------------------------
    def append(self, df: DataFrame, name: str | None = None) -> int:
        """Add ``df`` as a new data folder.

        With a ``name`` the append is idempotent: if a run of exactly that name
        was added before, nothing is written.  Retried jobs and resumed runs
        therefore never add their rows twice.
        """
        version, folders, runs = self._current()
        if name is not None and name in runs:
            return version
        written = self._write_data(df)
        self._commit(version + 1, [*folders, *written], runs if name is None else [*runs, name])
        return version + 1

    def has_run(self, name: str) -> bool:
        return name in self._current()[2]

    def replace(self, df: DataFrame) -> int:
        """Replace the whole content; ``df`` may be derived from :meth:`read`."""
        version, _, runs = self._current()
        written = self._write_data(df)
        self._commit(version + 1, written, runs)
        return version + 1

    def compact(self) -> int:
        """Rewrite the current content as one set of folders.

        An append-only table gains one folder per partition and run; compacting
        now and then keeps the version list and the file count small.  Readers
        of the previous version are unaffected.
        """
        return self.replace(self.read())

    def rewrite_partitions(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Replace the partitions ``rows`` touch with ``combine(old rows of them, rows)``.

        Untouched partitions are listed again unchanged.  On an unpartitioned
        table the whole content counts as touched.
        """
        version, folders, runs = self._current()
        if self.partition_by is None:
            merged = combine(self._read_folders(folders), rows)
            written = self._write_data(merged)
            self._commit(version + 1, written, runs)
            return version + 1
        # The set of partition values a batch touches is small (one per year).
        touched = {
            _NULL_PART if r[0] is None else str(r[0])
            for r in rows.select(self.partition_by().alias(_PART)).distinct().collect()
        }
        kept = [f for f in folders if _part_of(f) not in touched]
        old = [f for f in folders if _part_of(f) in touched]
        merged = combine(self._read_folders(old), rows)
        written = self._write_data(merged)
        self._commit(version + 1, [*kept, *written], runs)
        return version + 1
