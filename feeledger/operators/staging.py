"""From release rows to staging rows and typed history candidates.

Staging keeps a release's billed, unmodified codes with their value text and
effective date. A row without a decimal value is rejected; a release listing a
billed code twice is refused whole, never silently deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.functions.text import date_text, is_decimal_text, to_value


@dataclass
class Staged:
    """Staging rows of every accepted release and the rejects met on the way."""

    rows: DataFrame
    rejected_rows: DataFrame
    refused_releases: DataFrame


def restrict_to_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Release rows whose code equals a billed code exactly; null codes drop out.

    ``codes`` is distinct, so a left semi join keeps each release row once.
    """
    return rows.join(codes.select("code"), "code", "left_semi").select(*rows.columns)


def stamp_release(rows: DataFrame, loaded_at: str) -> DataFrame:
    """Adds one load time, equal on every row of a run, as ``loaded_at``."""
    return rows.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))


def check_unique_key_staging(kept: DataFrame) -> DataFrame:
    """Staging keys (release, code) that repeat. Columns: ``release, code, rows``."""
    return (
        kept.groupBy("release", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def to_staging(stamped: DataFrame) -> Staged:
    """Validate stamped rows and render them in the four-text-column staging layout.

    A row whose value is null or not a decimal number is rejected; a release in
    which one code appears twice is refused whole. Output columns:
    ``release, code, raw_value, effective_date, inserted_at``.
    """
    repeated = check_unique_key_staging(stamped)
    # One row per refused release; adaptive execution broadcasts it at run time
    # once its measured size is known to be small.
    refused = repeated.select("release").distinct()
    accepted = stamped.join(refused, "release", "left_anti")
    valid = is_decimal_text(F.col("raw_value"))
    rows = accepted.filter(valid).select(
        "release",
        "code",
        "raw_value",
        date_text(F.col("effective_date")).alias("effective_date"),
        date_text(F.col("loaded_at")).alias("inserted_at"),
    )
    rejected_rows = accepted.filter(~valid).select(
        "release",
        "code",
        "raw_value",
        F.when(F.col("raw_value").isNull(), F.lit("null value"))
        .otherwise(F.lit("non-decimal value"))
        .alias("reason"),
    )
    refused_releases = repeated.select(
        "release", "code", F.lit("repeated staged code").alias("reason")
    )
    return Staged(rows, rejected_rows, refused_releases)


def stage_releases(release_rows: DataFrame, codes: DataFrame, loaded_at: str) -> Staged:
    """Staging rows of every release: billed codes with no modifier, their value text,
    effective date and load time, with the rejected rows and refused releases."""
    return to_staging(stamp_release(restrict_to_codes(release_rows, codes), loaded_at))


def type_staging(staging: DataFrame) -> DataFrame:
    """Staging rows typed as history candidates.

    ``yr`` is the effective date's year, the value is ``decimal(38,6)`` (half-up
    rounding past six places), the start is the effective date and the end is
    open. Columns: ``release, yr, code, unit_value, start_date, end_date, inserted_at``.
    """
    start = F.to_timestamp_ntz(F.col("effective_date"))
    return staging.select(
        "release",
        F.year(start).cast("int").alias("yr"),
        "code",
        to_value(F.col("raw_value")).alias("unit_value"),
        start.alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.to_timestamp_ntz(F.col("inserted_at")).alias("inserted_at"),
    )


def staging_layout(staging: DataFrame) -> DataFrame:
    """Staging rows in the declared staging column order and types."""
    return staging.select(*[F.col(f.name).cast(f.dataType) for f in schemas.STAGING.fields])


def staging_rejects(staged: Staged) -> DataFrame:
    """Rejected staging rows and refused releases as one table: ``release, code, reason``."""
    return staged.rejected_rows.select("release", "code", "reason").unionByName(staged.refused_releases)


def replace_staging(rows: DataFrame, path: str) -> None:
    """Replace the staging table at ``path`` with one release's staging rows.

    The table holds one release at a time, as the merge consumes it; ``path``
    must be a folder this job owns and no running plan reads.
    """
    staging_layout(rows).write.mode("overwrite").parquet(path)


def write_staging(rows: DataFrame, path: str) -> None:
    """Write staging rows partitioned by release, replacing only the releases present.

    Dynamic partition overwrite makes each release's staging rows replace that
    release's previous rows and leaves other releases alone.
    """
    (
        staging_layout(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("release")
        .parquet(path)
    )


def read_staging(spark, path: str) -> DataFrame:
    """Read a staging table written by :func:`write_staging`, with declared types."""
    return spark.read.schema(schemas.STAGING).parquet(path).select(*schemas.STAGING.fieldNames())
