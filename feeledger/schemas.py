"""Declared schemas of the stored tables and of the history and staging layouts.

Every reader in the library uses these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VALUE_TYPE = DecimalType(38, 6)
AMOUNT_TYPE = DecimalType(14, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CHARGE_DETAIL = _schema(
    ("charge_id", LongType()),
    ("account_id", LongType()),
    ("service_at", TimestampNTZType()),
    ("posted_at", TimestampNTZType()),
    ("accounting_unit", StringType()),
    ("code", StringType()),
    ("modifier", StringType()),
    ("quantity", IntegerType()),
    ("amount", AMOUNT_TYPE),
    ("source_system", StringType()),
    ("note", StringType()),
)

ACCOUNTING_UNITS = _schema(
    ("au", StringType()),
    ("au_name", StringType()),
    ("department", StringType()),
    ("added_at", TimestampNTZType()),
)

RELEASE_ARCHIVES = _schema(
    ("path", StringType()),
    ("modification_time", TimestampNTZType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

FEE_PAGES = _schema(
    ("page_id", LongType()),
    ("url", StringType()),
    ("html", StringType()),
    ("fetched_at", TimestampNTZType()),
)

LANDED_FILES = _schema(
    ("file_name", StringType()),
    ("size", LongType()),
    ("modified_at", TimestampNTZType()),
)

# The effective-dated value history (type-2 slowly changing dimension).
HISTORY = _schema(
    ("yr", IntegerType()),
    ("code", StringType()),
    ("unit_value", VALUE_TYPE),
    ("start_date", TimestampNTZType()),
    ("end_date", TimestampNTZType()),
    ("inserted_at", TimestampNTZType()),
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# One release's staging rows, all text, as the loader hands them to the merge.
STAGING = _schema(
    ("release", StringType()),
    ("code", StringType()),
    ("raw_value", StringType()),
    ("effective_date", StringType()),
    ("inserted_at", StringType()),
)

TABLES: dict[str, StructType] = {
    "charge_detail": CHARGE_DETAIL,
    "accounting_units": ACCOUNTING_UNITS,
    "release_archives": RELEASE_ARCHIVES,
    "fee_pages": FEE_PAGES,
    "landed_files": LANDED_FILES,
    "value_history": HISTORY,
}

# Rows emitted by the archive reader (one per archive member).
ARCHIVE_MEMBERS = _schema(
    ("release", StringType()),
    ("path", StringType()),
    ("member_no", IntegerType()),
    ("member", StringType()),
    ("size", LongType()),
    ("readable", BooleanType()),
)

# Rows emitted by the data-member reader (one per block of records).
DATA_MEMBERS = _schema(
    ("release", StringType()),
    ("path", StringType()),
    ("member_no", IntegerType()),
    ("member", StringType()),
    ("first_row", LongType()),
    ("head", ArrayType(StringType())),
    ("records", ArrayType(StringType())),
    ("problem", StringType()),
)

CELLS = ArrayType(StringType())

REJECTS = _schema(
    ("stage", StringType()),
    ("release", StringType()),
    ("item", StringType()),
    ("reason", StringType()),
    ("severity", StringType()),
)
