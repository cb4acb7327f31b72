"""Shared folders for checkpoints, snapshots, staging and logs.

Everything a job writes goes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage. A run takes
a fresh sub-folder, so nothing it writes ever replaces a folder being read.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger import schemas


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh local folder; a cluster
    session without one is an error, as a machine-local folder would not be
    visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/feeledger/{purpose}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, on whatever file system it lies; a missing path raises."""
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a committed Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(name for name in names if not name.startswith("."))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (e.g. a commit note) on the shared storage.

    The text is written under another name first, so the marker appears whole or not at all.
    """
    fs, hpath = _fs(spark, path)
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(unfinished, hpath):
        raise OSError(f"cannot create {path}")


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a marker written by :func:`write_marker`."""
    return "".join(row[0] for row in spark.read.text(path, wholetext=True).collect())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    A lost executor then recomputes nothing upstream of this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, for loops that join their own results.

    A checkpoint keeps the planned size of its rows, and a join multiplies the sizes of both
    sides, so in such a loop that number soon has millions of digits, which fill the
    driver's memory. Rows read from files have the size of the files.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read a history snapshot written by :func:`write_history`, with the declared types."""
    return spark.read.schema(schemas.HISTORY).parquet(folder).select(*schemas.HISTORY_COLUMNS)


def write_history(history: DataFrame, folder: str) -> None:
    """Write a history snapshot to a new folder, partitioned by ``yr``.

    Rows are rebalanced by year first: adaptive execution packs small years into
    one task and splits a large one over several, so a snapshot has a few files
    per year however many steps produced it. Spark marks the folder complete
    (``_SUCCESS``) when the job commits.
    """
    (
        history.select(*schemas.HISTORY_COLUMNS)
        .hint("rebalance", "yr")
        .write.mode("errorifexists")
        .partitionBy("yr")
        .parquet(folder)
    )


YEAR_FOLDER = "part="


def write_years(history: DataFrame, folder: str) -> dict[int | None, str]:
    """Write history rows to a new folder with a sub-folder for each year; return these by year.

    Each sub-folder can be read on its own, as its files keep the ``yr`` column.
    """
    (
        history.select(*schemas.HISTORY_COLUMNS, F.col("yr").alias(YEAR_FOLDER.rstrip("=")))
        .hint("rebalance", "yr")
        .write.mode("errorifexists")
        .partitionBy(YEAR_FOLDER.rstrip("="))
        .parquet(folder)
    )
    names = [n.removeprefix(YEAR_FOLDER) for n in list_children(history.sparkSession, folder) if n.startswith(YEAR_FOLDER)]
    return {int(n) if n.isdigit() else None: f"{folder}/{YEAR_FOLDER}{n}" for n in names}


def read_years(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a folder written by :func:`write_years`."""
    return spark.read.schema(schemas.HISTORY).parquet(folder).select(*schemas.HISTORY_COLUMNS)


@dataclass(frozen=True)
class YearParts:
    """A history some of whose years were replaced, each by a folder written by :func:`write_years`.

    A merge touches the years of its releases only, so it writes these and names
    the folders that hold the others.
    """

    start: DataFrame
    folders: dict[int | None, str] = field(default_factory=dict)

    def replace(self, folders: dict[int | None, str]) -> YearParts:
        return YearParts(self.start, {**self.folders, **folders})

    def of_years(self, years: list[int]) -> DataFrame:
        """The rows of ``years``; no other year's folder is read."""
        stored = [self.folders[y] for y in years if y in self.folders]
        rest = [y for y in years if y not in self.folders]
        return self._with_stored(self.start.filter(F.col("yr").isin(rest)) if rest or not stored else None, stored)

    def whole(self) -> DataFrame:
        """All rows."""
        untouched = self.start.filter(F.col("yr").isNull() | ~F.col("yr").isin(list(self.folders))) if self.folders else self.start
        return self._with_stored(untouched, list(self.folders.values()))

    def _with_stored(self, rows: DataFrame | None, folders: list[str]) -> DataFrame:
        rows = None if rows is None else rows.select(*schemas.HISTORY_COLUMNS)
        if not folders:
            return rows
        stored = self.start.sparkSession.read.schema(schemas.HISTORY).parquet(*folders)
        return stored if rows is None else rows.unionByName(stored)


def newest_complete(spark: SparkSession, root: str, prefix: str = "snap-") -> str | None:
    """The newest complete snapshot folder (``<prefix><number>`` with ``_SUCCESS``) under ``root``."""
    names = [n for n in list_children(spark, root) if n.startswith(prefix)]
    complete = [n for n in names if is_complete(spark, f"{root}/{n}")]
    return f"{root}/{complete[-1]}" if complete else None


def publish_history(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Write ``history`` as the next snapshot under ``root`` and return the newest complete one.

    The new snapshot goes to a folder of its own (``snap-000001``, ...), never
    over the one readers use; until its write commits, readers keep seeing the
    previous complete snapshot.
    """
    names = [n for n in list_children(spark, root) if n.startswith("snap-")]
    number = 1 + max((int(n.split("-", 1)[1]) for n in names), default=0)
    write_history(history, f"{root}/snap-{number:06d}")
    return read_history(spark, newest_complete(spark, root))


# Expected-result SQL (DuckDB dialect): a published snapshot reads back as exactly its input.
PUBLISHED_HISTORY_SQL = """
SELECT yr, code, unit_value, start_date, end_date, inserted_at FROM value_history
"""
