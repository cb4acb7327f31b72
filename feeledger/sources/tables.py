"""Strictly typed readers of the stored Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feeledger import schemas


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and check it against ``schema``.

    The file footer gives the stored schema; any missing column or differing type
    raises :class:`SchemaMismatch` before a task runs. Columns come back in the
    declared order, extra stored columns are dropped (so scans stay pruned).
    """
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_source(spark: SparkSession, source: str, schema: StructType, kind: str = "parquet") -> DataFrame:
    """Read a source table as Parquet files (``kind="parquet"``) or a catalog table
    (``kind="table"``), checked against ``schema`` the same way."""
    if kind == "parquet":
        return read_table(spark, source, schema)
    if kind != "table":
        raise ValueError(f"kind must be 'parquet' or 'table', got {kind!r}")
    df = spark.read.table(source)
    stored = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f.name for f in schema.fields if stored.get(f.name) != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{source}: columns missing or of another type: {', '.join(wrong)}")
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (see :data:`schemas.TABLES`) from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])
