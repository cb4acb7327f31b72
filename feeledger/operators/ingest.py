"""From data-member records to release rows: records, title, effective date, header, cells.

Records come in blocks, each with the member's first records. Per-release facts
(title, header, column positions, effective date) are read from these before the
block is exploded, so attaching them to the data rows needs no join and no shuffle;
a release with millions of rows is never funnelled through one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.text import (
    NULL_TOKENS,
    csv_cells,
    effective_date,
    is_decimal_text,
    month_from_member,
    month_from_title,
    nullify_cell,
    release_year,
    first_number,
    to_value,
)
from feeledger.sources.archives import DATA_EXTENSION, DATA_TOKEN

TITLE_ROW = 0
TITLE_CELL = 2
HEADER_ROW = 9
CODE_HEADER = "HCPCS"
MODIFIER_HEADER = "MOD"
VALUE_HEADER = "RVU"


def pick_data_member(members: DataFrame, token: str = DATA_TOKEN, extension: str = DATA_EXTENSION) -> DataFrame:
    """Each readable archive's data member: the first whose upper-cased name holds
    ``token`` and whose name holds ``extension``. Archives with none are absent.

    ``members`` is the listing of :func:`expand_archives`. Columns:
    ``release, member_no, member`` (one row per archive path's release).
    """
    matching = members.filter(
        F.col("readable")
        & F.upper("member").contains(token.upper())
        & F.col("member").contains(extension)
    )
    first = matching.groupBy("release", "path").agg(
        F.min_by(F.struct("member_no", "member"), F.col("member_no")).alias("m")
    )
    return first.select("release", "m.member_no", "m.member")


def parse_members(members: DataFrame) -> DataFrame:
    """The blocks of each data member with the facts read from its first records.

    Input: :func:`read_data_members`; archives without a readable data member
    keep their row with ``problem`` set and null records. Output columns:
    ``release, path, member, problem, first_row, records,
    n_head, title, header, code_pos, mod_pos, value_pos, yr, month_title,
    month_member, effective_date, month_source``. Positions are 1-based and null
    when a header name is absent.
    """
    parsed = members.select(
        "release", "path", "member", "problem", "first_row", "records", "head", F.size("head").alias("n_head")
    )
    parsed = parsed.withColumn(
        "title", F.get(csv_cells(F.get("head", TITLE_ROW)), TITLE_CELL)
    ).withColumn(
        "header",
        F.when(F.col("n_head") > HEADER_ROW, csv_cells(F.get("head", HEADER_ROW))),
    ).drop("head")
    for name, label in (("code_pos", CODE_HEADER), ("mod_pos", MODIFIER_HEADER), ("value_pos", VALUE_HEADER)):
        parsed = parsed.withColumn(
            name, F.nullif(F.array_position("header", F.lit(label)), F.lit(0)).cast("int")
        )
    parsed = (
        parsed.withColumn("yr", release_year(F.col("title")))
        .withColumn("month_title", month_from_title(F.col("title")))
        .withColumn("month_member", month_from_member(F.col("member")))
    )
    return parsed.withColumn(
        "effective_date", effective_date(F.col("title"), F.col("member"))
    ).withColumn(
        "month_source",
        F.when(F.col("month_title").isNotNull(), F.lit("title"))
        .when(F.col("month_member").isNotNull(), F.lit("member")),
    )


def one_per_member(parsed: DataFrame) -> DataFrame:
    """The first block of each parsed member: one row per archive, for facts about releases."""
    return parsed.filter(F.col("first_row") == 0)


def readable(parsed: DataFrame) -> DataFrame:
    """Blocks of archives that have a readable data member."""
    return parsed.filter(F.col("problem").isNull())


def release_problems(parsed: DataFrame) -> DataFrame:
    """Why a parsed release cannot be loaded, one row per (release, reason)."""
    title_token = first_number(F.col("title"))
    reasons = F.array(
        F.when(F.col("title").isNull(), F.lit("no title")),
        F.when(
            F.col("title").isNotNull() & title_token.isNull(), F.lit("no year")
        ),
        F.when(
            title_token.isNotNull() & F.col("yr").isNull(), F.lit("year is not a four-digit integer")
        ),
        F.when(
            F.col("title").isNotNull()
            & F.col("month_title").isNull()
            & F.col("month_member").isNull(),
            F.lit("no month"),
        ),
        F.when(F.col("header").isNull(), F.lit("too short: no header record")),
        F.when(F.col("header").isNotNull() & F.col("code_pos").isNull(), F.lit("missing HCPCS header")),
        F.when(F.col("header").isNotNull() & F.col("mod_pos").isNull(), F.lit("missing MOD header")),
        F.when(F.col("header").isNotNull() & F.col("value_pos").isNull(), F.lit("missing RVU header")),
    )
    return readable(one_per_member(parsed)).select(
        "release", "path", "member", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )


def grid_rows(parsed: DataFrame) -> DataFrame:
    """The positional grid: one row per record, ``row_no`` from 0, cells unquoted.

    Columns: ``release, member, row_no, cells``.
    """
    return readable(parsed).select(
        "release", "member", "first_row", F.posexplode("records").alias("pos", "record")
    ).select(
        "release", "member", (F.col("first_row") + F.col("pos")).alias("row_no"),
        csv_cells(F.col("record")).alias("cells"),
    )


def release_titles(parsed: DataFrame) -> DataFrame:
    """Each release's title: the third cell of its first record. Columns: ``release, member, title``.

    A member without records has no first record and gives no row.
    """
    return readable(one_per_member(parsed)).filter(F.col("n_head") > 0).select("release", "member", "title")


def release_effective_dates(parsed: DataFrame) -> DataFrame:
    """Effective date of each release whose title and member name give one.

    Columns: ``release, effective_date, month_source``.
    """
    return one_per_member(parsed).filter(F.col("effective_date").isNotNull()).select(
        "release", "effective_date", "month_source"
    )


def promote_header(parsed: DataFrame) -> DataFrame:
    """Record 9 as header and the records after it as data rows.

    Columns: ``release, row_no, header, cells``.
    """
    with_header = parsed.filter(F.col("header").isNotNull())
    return _rows_with(with_header, ["header"]).select("release", "row_no", "header", "cells")


def _rows_with(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Data rows (after the header record) carrying per-release columns ``keep``."""
    exploded = parsed.select(
        "release", *keep, "first_row", F.posexplode("records").alias("pos", "record")
    ).withColumn("row_no", F.col("first_row") + F.col("pos")).filter(F.col("row_no") > HEADER_ROW)
    return exploded.select(
        "release", *keep, "row_no",
        csv_cells(F.col("record")).alias("cells"),
    )


def select_by_header(parsed: DataFrame, null_tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Code, modifier and value of each data row, picked by header name.

    The first column named ``RVU`` is the value; releases lacking ``HCPCS``,
    ``MOD`` or ``RVU`` give no rows. Empty cells and null tokens are null; a lone
    space is not. Columns: ``release, row_no, code, modifier, raw_value``
    (plus ``effective_date`` of the release, null when it has none).
    """
    usable = parsed.filter(
        F.col("code_pos").isNotNull() & F.col("mod_pos").isNotNull() & F.col("value_pos").isNotNull()
    )
    rows = _rows_with(usable, ["code_pos", "mod_pos", "value_pos", "effective_date"])

    def cell(pos: str):
        return nullify_cell(F.get(F.col("cells"), F.col(pos) - 1), null_tokens)

    return rows.select(
        "release",
        "row_no",
        cell("code_pos").alias("code"),
        cell("mod_pos").alias("modifier"),
        cell("value_pos").alias("raw_value"),
        "effective_date",
    )


#: Value columns of the full schedule and the header each stands under.
SCHEDULE_VALUES = {
    "work_value": "RVU",
    "practice_value": "PE RVU NF",
    "facility_practice_value": "PE RVU F",
    "malpractice_value": "MP RVU",
    "total_value": "TOTAL NF",
    "facility_total_value": "TOTAL F",
}


def full_fee_schedule(parsed: DataFrame) -> DataFrame:
    """All releases as one typed table, modifier rows included, whatever each one's column layout.

    Cells are picked by header name. Where ``RVU`` stands twice, the second one is the
    malpractice value. A missing column, an empty cell and a value that is no decimal
    number give null; rows without any of the six values, such as the closing line, are
    left out. Columns: ``release, row_no, effective_date, code, modifier, description``
    and the six values.
    """
    usable = parsed.filter(
        F.col("code_pos").isNotNull() & F.col("mod_pos").isNotNull() & F.col("value_pos").isNotNull()
        & F.col("effective_date").isNotNull()
    )
    places = F.sequence(F.lit(1), F.size("header"))
    second = F.get(F.filter(places, lambda i: F.get("header", i - 1) == VALUE_HEADER), 1)
    headers = {"description": "DESCRIPTION", **SCHEDULE_VALUES}
    named = usable.withColumns({f"_{c}": F.array_position("header", F.lit(name)).cast("int") for c, name in headers.items()})
    named = named.withColumn("_malpractice_value", F.coalesce(second, F.col("_malpractice_value")))
    rows = _rows_with(named, ["effective_date", "code_pos", "mod_pos", *[f"_{c}" for c in headers]])

    def cell(place: str):
        return F.get(F.col("cells"), F.col(place) - 1)

    values = {c: F.when(is_decimal_text(cell(f"_{c}")), to_value(cell(f"_{c}"))) for c in SCHEDULE_VALUES}
    table = rows.select(
        "release", "row_no", "effective_date",
        nullify_cell(cell("code_pos")).alias("code"), nullify_cell(cell("mod_pos")).alias("modifier"),
        F.nullif(cell("_description"), F.lit("")).alias("description"),
        *[value.alias(c) for c, value in values.items()],
    )
    return table.filter(F.coalesce(*SCHEDULE_VALUES).isNotNull())


def drop_modifier_rows(selected: DataFrame) -> DataFrame:
    """Rows with no modifier. Columns: ``release, row_no, code, raw_value`` (+ ``effective_date``)."""
    return selected.filter(F.col("modifier").isNull()).drop("modifier")


def release_rows(selected: DataFrame) -> DataFrame:
    """Unmodified rows of releases that have an effective date, before any code filter.

    Columns: ``release, row_no, code, raw_value, effective_date``.
    """
    return drop_modifier_rows(selected).filter(F.col("effective_date").isNotNull()).select(
        "release", "row_no", "code", "raw_value", "effective_date"
    )


def header_layout_by_release(parsed: DataFrame) -> DataFrame:
    """Each release's column layout, to see layout drift between releases.

    Columns: ``release, header, width, value_columns, code_pos, mod_pos, value_pos``.
    """
    return one_per_member(parsed).filter(F.col("header").isNotNull()).select(
        "release",
        "header",
        F.size("header").cast("int").alias("width"),
        F.size(F.filter("header", lambda h: h == F.lit(VALUE_HEADER))).cast("int").alias("value_columns"),
        "code_pos",
        "mod_pos",
        "value_pos",
    )


def release_row_counts(selected: DataFrame) -> DataFrame:
    """Per release: data, modifier and unmodified rows, distinct codes and bad values.

    Columns: ``release, data_rows, modifier_rows, unmodified_rows, distinct_codes, bad_values``.
    """
    unmodified = F.col("modifier").isNull()
    return selected.groupBy("release").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("modifier").isNotNull()).alias("modifier_rows"),
        F.count_if(unmodified).alias("unmodified_rows"),
        F.count_distinct(F.when(unmodified, F.col("code"))).alias("distinct_codes"),
        F.count_if(unmodified & ~is_decimal_text(F.col("raw_value"))).alias("bad_values"),
    )


def modifier_summary(selected: DataFrame) -> DataFrame:
    """Rows per release and modifier; the null modifier is one group. Columns: ``release, modifier, rows``."""
    return selected.groupBy("release", "modifier").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_archives(archives: DataFrame) -> DataFrame:
    """Stored archives whose bytes equal another archive's.

    Archives are grouped by length and two digests of their bytes, so only
    fixed-size keys are shuffled, never the content. Columns:
    ``path, length, group_first, copies``.
    """
    keyed = archives.select(
        "path",
        "length",
        F.sha2(F.col("content"), 256).alias("h1"),
        F.md5(F.col("content")).alias("h2"),
        F.length(F.col("content")).alias("n"),
    )
    groups = keyed.groupBy("n", "h1", "h2").agg(
        F.min("path").alias("group_first"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") > 1)
    return keyed.join(groups, ["n", "h1", "h2"]).select("path", "length", "group_first", "copies")
