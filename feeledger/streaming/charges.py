"""Streaming aggregates over arriving billing lines.

Both jobs keep their running aggregate in Spark's state store under a
checkpoint folder, so a stopped job resumes where it stopped and no line is
counted twice. Each micro-batch writes the complete aggregate to a folder named
after its batch id; a retried batch finds its folder complete and skips the
write. Nothing is dropped for lateness: there is no watermark, and the state
is bounded by codes (or units times days), not by lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.functions.text import day_start
from feeledger.operators.charges import selected_units
from feeledger.plans import storage
from feeledger.sources.tables import table_path

BILLED_CODES_OUT = "code string, first_posted_at timestamp_ntz"
DAILY_LINES_OUT = "accounting_unit string, posted_day timestamp_ntz, lines bigint, quantity bigint"


def charge_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Billing lines of the ``charge_detail`` table read as a stream of arriving files."""
    return file_stream(spark, table_path(data_dir, "charge_detail"), schemas.CHARGE_DETAIL, max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder of Parquet files read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not storage.is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _complete_output(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{folder}/batch-{batch_id:09d}"
        if storage.is_complete(spark, target):
            return
        batch.write.mode("overwrite").parquet(target)

    return write


def run_complete(spark: SparkSession, aggregate: DataFrame, folder: str, schema: str) -> DataFrame:
    """Run a streaming aggregate to the end of the available input; return its latest result."""
    out = f"{folder}/out"
    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(_complete_output(out))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = storage.newest_complete(spark, out, prefix="batch-")
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


def billed_codes_stream(spark: SparkSession, lines: DataFrame, units: DataFrame, folder: str) -> DataFrame:
    """Billed codes under the chosen units with the first posting time of each.

    ``lines`` is a stream of billing lines; ``units`` is static. Columns:
    ``code, first_posted_at``.
    """
    chosen = selected_units(units)
    billed = lines.join(chosen, lines["accounting_unit"] == chosen["au"], "inner").filter(
        F.col("code").isNotNull()
    )
    aggregate = billed.groupBy("code").agg(F.min("posted_at").alias("first_posted_at"))
    return run_complete(spark, aggregate, folder, BILLED_CODES_OUT)


def daily_unit_lines_stream(spark: SparkSession, lines: DataFrame, units: DataFrame, folder: str) -> DataFrame:
    """Lines and quantity per chosen unit and posting day, however late a line arrives.

    Columns: ``accounting_unit, posted_day, lines, quantity``.
    """
    chosen = selected_units(units)
    booked = lines.join(chosen, lines["accounting_unit"] == chosen["au"], "inner")
    aggregate = booked.groupBy("accounting_unit", day_start(F.col("posted_at")).alias("posted_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("long")).alias("quantity")
    )
    return run_complete(spark, aggregate, folder, DAILY_LINES_OUT)
