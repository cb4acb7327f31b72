"""Scalar column expressions for names, titles, dates, values and CSV text.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December, compared in lower case.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
# Three-letter month abbreviations, Jan to Dec, compared in lower case.
MONTH_ABBREVIATIONS = [
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
]
# Cell texts read as missing values in release files.
NULL_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan"]

# The first run of digits, with an optional decimal part.
FIRST_NUMBER = r"\d+(?:\.\d+)?"
# A decimal number as written in a release file: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"
# One CSV record, for Python's regular expressions: fields up to the end of the line. A quote opens a quoted field, which may
# hold line breaks, only where a field starts; elsewhere it is text. Empty lines produce no
# match, so they are dropped.
CSV_RECORD = (
    r'(?=[^\r\n])(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\Z)|[^,\r\n]*+)'
    r'(?:,(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\Z)|[^,\r\n]*+))*+'
)
# One CSV field of a record, quoted or not; empty fields match as empty text.
CSV_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

DATE_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
VALUE_DECIMAL = "decimal(38,6)"


def first_number(text: Column) -> Column:
    """First integer or decimal token of ``text``; null when there is none."""
    return F.nullif(F.regexp_extract(text, FIRST_NUMBER, 0), F.lit(""))


def _month_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def month_from_title(title: Column) -> Column:
    """Month number of the first whitespace-separated word that is a full month name.

    The match ignores case and is exact otherwise: ``April,`` is not a month.
    """
    words = F.filter(F.split(title, r"\s+"), lambda w: w != F.lit(""))
    months = _month_array(MONTH_NAMES)
    hits = F.filter(
        F.transform(words, lambda w: F.array_position(months, F.lower(w))),
        lambda i: i > 0,
    )
    return F.get(hits, 0).cast("int")


def month_from_member(member: Column) -> Column:
    """Month number read from the first three letters of the second ``_`` part of a name."""
    part = F.get(F.split(member, "_"), 1)
    abbr = F.lower(F.substring(part, 1, 3))
    pos = F.array_position(_month_array(MONTH_ABBREVIATIONS), abbr)
    return F.when(pos > 0, pos.cast("int"))


def release_year(title: Column) -> Column:
    """The title's first number when it is a four-digit integer, else null."""
    token = first_number(title)
    return F.when(token.rlike(r"^\d{4}$"), token.cast("int"))


def day_one(year: Column, month: Column) -> Column:
    """Midnight of the first day of ``year``-``month`` as a zoneless timestamp."""
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def effective_date(title: Column, member: Column) -> Column:
    """Midnight on day 1 of the release's month: the year from the title (a
    four-digit first number, no fallback), the month from the title, else from
    the member name; null when either is missing."""
    year = release_year(title)
    month = F.coalesce(month_from_title(title), month_from_member(member))
    return F.when(year.isNotNull() & month.isNotNull(), day_one(year, month))


def month_start(ts: Column) -> Column:
    """Midnight of the first day of the month of a zoneless timestamp."""
    return day_one(F.year(ts), F.month(ts))


def day_start(ts: Column) -> Column:
    """Midnight of the day of a zoneless timestamp."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0), F.lit(0), F.lit(0)
    )


def is_decimal_text(value: Column) -> Column:
    """True when ``value`` is a decimal number that fits the history's value type."""
    return (
        value.isNotNull()
        & value.rlike(DECIMAL_TEXT)
        & value.try_cast(VALUE_DECIMAL).isNotNull()
    )


def to_value(value: Column) -> Column:
    """Value text as ``decimal(38,6)``, rounded half up past six places."""
    return value.cast(VALUE_DECIMAL)


def nullify_cell(cell: Column, null_tokens: list[str] = NULL_TOKENS) -> Column:
    """Null for a missing cell, an empty cell or a null token; otherwise the cell untouched."""
    return F.when(
        cell.isNull() | (cell == F.lit("")) | cell.isin(*null_tokens), F.lit(None)
    ).otherwise(cell)


def csv_cells(record: Column) -> Column:
    """Array of a record's fields, unquoted (doubled quotes undone), never trimmed."""
    raw = F.regexp_extract_all(record, F.lit(CSV_FIELD), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(x)

    return F.transform(raw, unquote)


def date_text(ts: Column) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return F.date_format(ts, DATE_TEXT_FORMAT)


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def strip_zip(name: Column) -> Column:
    """A name with one final ``.zip`` removed."""
    return F.regexp_replace(name, r"\.zip$", "")
