"""Incremental ingest: merge each newly arrived archive into the history.

The file source's checkpoint records which archives were taken, so a restart
never reprocesses finished files. Each micro-batch parses and stages its archives
and merges the years they belong to anew: the staged rows of all batches, in
code-point order of release name, into these years of the starting history. So
a release that arrives late still takes its place, and one batch writes one
snapshot. A batch counts once its marker, written last, names that snapshot; a
retried batch finds its marker and applies nothing twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.operators import history as hist
from feeledger.operators import ingest
from feeledger.operators import staging as stg
from feeledger.plans import storage
from feeledger.sources import archives as arc
from feeledger.sources.tables import table_path
from feeledger.streaming.charges import file_stream


def archive_table_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the ``release_archives`` table (one per stored file) read as a stream."""
    return file_stream(spark, table_path(data_dir, "release_archives"), schemas.RELEASE_ARCHIVES,
                       max_files_per_trigger)


def archive_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                          glob: str | None = None) -> DataFrame:
    """Archive files arriving in a landing folder, in the ``release_archives`` layout."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    return files.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def _batches(spark: SparkSession, folder: str) -> list[dict]:
    """What each finished batch wrote: its folder and the folders of the years it merged."""
    names = storage.list_children(spark, f"{folder}/batches")
    return [json.loads(storage.read_marker(spark, f"{folder}/batches/{name}")) for name in names]


def current_history(spark: SparkSession, folder: str, start_history: DataFrame) -> DataFrame:
    """The history after the last finished batch of a job's folder."""
    parts = storage.YearParts(start_history)
    for batch in _batches(spark, folder):
        parts = parts.replace({int(year): path for year, path in batch["years"].items()})
    return parts.whole()


def _processor(spark: SparkSession, codes: DataFrame, start_history: DataFrame, folder: str,
               loaded_at: str, match: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        marker = f"{folder}/batches/batch-{batch_id:09d}"
        if storage.path_exists(spark, marker):
            return
        attempt = f"{folder}/attempts/{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        parsed = storage.cut_lineage(ingest.parse_members(arc.read_data_members(batch)))
        staged = stg.stage_releases(ingest.release_rows(ingest.select_by_header(parsed)), codes, loaded_at)
        stg.type_staging(staged.rows).write.parquet(f"{attempt}/staged")
        arrived = spark.read.parquet(f"{attempt}/staged")
        years = [row["yr"] for row in arrived.select("yr").distinct().collect()]
        earlier = [done["folder"] for done in _batches(spark, folder)]
        typed = spark.read.schema(arrived.schema).parquet(*[f"{path}/staged" for path in [*earlier, attempt]])
        merged = hist.merge_in_order(storage.YearParts(start_history), typed.filter(F.col("yr").isin(years)), match)
        written = storage.write_years(merged.rows, f"{attempt}/history") if years else {}

        refused = [(release, release, "; ".join(reasons)) for release, reasons in merged.refused.items()]
        problems = parsed.filter(F.col("problem").isNotNull())
        rejects = (
            ingest.release_problems(parsed).select("release", F.col("path").alias("item"), "reason")
            .unionByName(problems.select("release", F.col("path").alias("item"), F.col("problem").alias("reason")))
            .unionByName(stg.staging_rejects(staged).select("release", F.col("code").alias("item"), "reason"))
            .unionByName(spark.createDataFrame(refused, "release string, item string, reason string"))
        )
        rejects.write.parquet(f"{attempt}/rejects")
        storage.write_marker(spark, marker, json.dumps({"folder": attempt, "years": written}))

    return process


def rejected_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the finished batches rejected, with reasons. Columns: ``release, item, reason``.

    A release refused by the merge is named by each batch that merged its year.
    """
    paths = [f"{done['folder']}/rejects" for done in _batches(spark, folder)]
    return spark.read.schema("release string, item string, reason string").parquet(*paths).distinct()


def incremental_ingest(
    spark: SparkSession,
    archives: DataFrame,
    billed_codes: DataFrame,
    start_history: DataFrame,
    folder: str,
    loaded_at: str,
    match: str = hist.ANY_VERSION,
    trigger_available_now: bool = True,
) -> DataFrame:
    """Merge every archive arriving on the ``archives`` stream into the history.

    ``billed_codes`` is computed once over the whole charge table. Runs until
    the available input is processed and returns the newest history.
    """
    codes = storage.cut_lineage(billed_codes)
    writer = (
        archives.writeStream.foreachBatch(_processor(spark, codes, start_history, folder, loaded_at, match))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    query = writer.start()
    query.awaitTermination()
    return current_history(spark, folder, start_history)
