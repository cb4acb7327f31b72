"""The landed folder: names of archives an earlier run already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.text import strip_zip


def scan_landed(landed_files: DataFrame) -> DataFrame:
    """Releases already landed, from a listing of the landed folder.

    A file counts when its name contains ``.zip`` (exact case); its release is
    the name with one final ``.zip`` removed, so ``rvu19a.html.zip`` is release
    ``rvu19a.html``. Case is kept. Columns: ``release, file_name``.
    """
    return landed_files.filter(F.col("file_name").contains(".zip")).select(
        strip_zip(F.col("file_name")).alias("release"), "file_name"
    )


def list_landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A listing of a landed folder in the ``landed_files`` layout.

    Uses Spark's binary-file source for the listing only; the bytes are never
    read because only metadata columns are selected.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


# Expected-result SQL (DuckDB dialect) stating which landed files count and their releases.
SCAN_LANDED_SQL = r"""
SELECT regexp_replace(file_name, '\.zip$', '') AS release, file_name
FROM landed_files WHERE contains(file_name, '.zip')
"""
