"""Billing-line operators: the chosen accounting units, billed codes and charge checks.

Billing lines are the large, skewed table (one code can hold a large share of
all lines). Every aggregation here is a plain ``groupBy`` whose partial
(map-side) aggregation collapses hot codes inside each task before the shuffle,
and the only join is against the accounting-unit list, which is broadcast
after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feeledger.functions.text import month_start
from feeledger.plans.sizing import DEFAULT_MAX_ROWS, broadcast_if_small, row_count_at_most

CODE_FORMAT = r"^[A-Z0-9]{5}$"
MICROS_PER_DAY = 86_400_000_000


def selected_units(units: DataFrame) -> DataFrame:
    """Distinct non-null accounting-unit codes of the unit list (one column ``au``)."""
    return units.filter(F.col("au").isNotNull()).select("au").distinct()


def mark_selected(charges: DataFrame, units: DataFrame) -> DataFrame:
    """All billing lines plus ``au_selected``: true when the unit is a chosen one,
    false when it is not, null when the line has no unit. Repeated lines are kept."""
    chosen = broadcast_if_small(selected_units(units).withColumn("_hit", F.lit(True)))
    joined = charges.join(chosen, charges["accounting_unit"] == chosen["au"], "left")
    flag = F.when(F.col("accounting_unit").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("_hit"), F.lit(False))
    )
    return joined.select(*[charges[c] for c in charges.columns], flag.alias("au_selected"))


def charges_in_units(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Inner equi-join of billing lines to the unit list on the exact unit code.

    A unit listed twice matches twice, as an inner join gives. Columns:
    ``charge_id, code, accounting_unit, au_name`` plus any other charge columns
    the caller selects later (the join keeps all charge columns).
    """
    unit_list = broadcast_if_small(units.filter(F.col("au").isNotNull()).select("au", "au_name"))
    return charges.join(unit_list, charges["accounting_unit"] == unit_list["au"], "inner").drop("au")


def lines_in_chosen_units(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Billing lines booked to a chosen unit, each line once however often its unit is listed."""
    chosen = broadcast_if_small(selected_units(units))
    return charges.join(chosen, charges["accounting_unit"] == chosen["au"], "left_semi")


def billed_codes(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct non-null codes billed under the chosen units, exactly as stored."""
    return (
        lines_in_chosen_units(charges.select("accounting_unit", "code"), units)
        .filter(F.col("code").isNotNull())
        .select("code")
        .distinct()
    )


def duplicate_charges(charges: DataFrame) -> DataFrame:
    """Billing lines sent more than once: groups of identical rows (nulls equal).

    Copies share their ``charge_id``, which is never null, so only lines whose id repeats
    are compared as whole rows. Columns: ``charge_id, code, copies``.
    """
    repeated = charges.groupBy("charge_id").count().filter(F.col("count") > 1).select("charge_id")
    return (
        charges.join(broadcast_if_small(repeated), "charge_id", "left_semi")
        .groupBy(*charges.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("charge_id", "code", "copies")
    )


#: Without a value here a billing line cannot be priced.
NEEDED_TO_PRICE = ["code", "accounting_unit", "service_at", "quantity"]


def distinct_charges(charges: DataFrame) -> DataFrame:
    """Billing lines without resent copies (rows equal in all columns, nulls equal).

    Copies share their ``charge_id``, so only lines whose id repeats are regrouped as
    whole rows, notes included; the others stay in place. Where too many ids repeat to
    broadcast them, all lines are regrouped.
    """
    repeated = charges.groupBy("charge_id").count().filter(F.col("count") > 1).select("charge_id")
    if not row_count_at_most(repeated, DEFAULT_MAX_ROWS):
        return charges.distinct()
    repeated = F.broadcast(repeated)
    return charges.join(repeated, "charge_id", "left_anti").unionByName(
        charges.join(repeated, "charge_id", "left_semi").distinct()
    )


def clean_charges(charges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Billing lines fit for pricing, and the lines set aside with a ``reason``.

    Codes lose the spaces around them (an empty code becomes null) and resent copies
    become one line. A line without code, accounting unit, service time or quantity is
    set aside. Lines of one ``charge_id`` that differ in any column all stay, as do
    reversals and local codes. Both parts together are the distinct lines, and cleaning
    clean lines changes nothing.
    """
    trimmed = charges.withColumn("code", F.nullif(F.trim("code"), F.lit("")))
    missing = F.concat_ws("; ", *[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in NEEDED_TO_PRICE])
    usable = F.lit(True)
    for name in NEEDED_TO_PRICE:
        usable = usable & F.col(name).isNotNull()
    # Copies are equal in these columns too, so each part is made distinct on its own.
    return distinct_charges(trimmed.filter(usable)), trimmed.filter(~usable).distinct().withColumn("reason", missing)


def nonstandard_charge_codes(charges: DataFrame) -> DataFrame:
    """Code values that cannot match a schedule code, with their line counts.

    ``kind`` is ``null``, ``padded`` (differs from itself trimmed) or ``format``
    (not five characters of A-Z and 0-9), the first that applies.
    Columns: ``code, kind, lines``.
    """
    per_code = charges.groupBy("code").agg(F.count(F.lit(1)).alias("lines"))
    kind = (
        F.when(F.col("code").isNull(), F.lit("null"))
        .when(F.col("code") != F.trim(F.col("code")), F.lit("padded"))
        .when(~F.col("code").rlike(CODE_FORMAT), F.lit("format"))
    )
    return per_code.select("code", kind.alias("kind"), "lines").filter(F.col("kind").isNotNull())


def late_posted_charges(charges: DataFrame, days: int = 30) -> DataFrame:
    """Lines posted more than ``days`` after service, per service month.

    Columns: ``service_month, lines, late_lines, max_delay_days``.
    """
    delay = F.expr("timestampdiff(MICROSECOND, service_at, posted_at)")
    staged = charges.select(month_start(F.col("service_at")).alias("service_month"), delay.alias("delay"))
    return staged.groupBy("service_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > F.lit(days * MICROS_PER_DAY)).alias("late_lines"),
        F.max(F.floor(F.col("delay") / F.lit(MICROS_PER_DAY))).cast("int").alias("max_delay_days"),
    )


def top_billed_codes(charges: DataFrame, units: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` codes with most lines under the chosen units, ties by code.

    Columns: ``rank, code, lines``.
    """
    lines = (
        charges_in_units(charges.select("accounting_unit", "code"), units)
        .filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    top = lines.orderBy(F.col("lines").desc(), F.col("code").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("code").asc()))
    return top.select(rank.cast("int").alias("rank"), "code", "lines")


def approx_billed_code_count(charges: DataFrame, units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct billed codes per chosen unit (HyperLogLog++ sketch).

    Columns: ``accounting_unit, codes``.
    """
    return (
        charges_in_units(charges.select("accounting_unit", "code"), units)
        .filter(F.col("code").isNotNull())
        .groupBy("accounting_unit")
        .agg(F.approx_count_distinct("code", rsd).cast("long").alias("codes"))
    )


def frequent_codes(charges: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes holding at least ``share`` of all non-null-code lines, with their line counts.

    Counts come from a partial-aggregated ``groupBy`` (one small row per code
    and task before the shuffle), so they are exact; the total is a scalar
    subquery. Columns: ``code, lines``.
    """
    coded = charges.filter(F.col("code").isNotNull()).select("code")
    total = coded.agg(F.count(F.lit(1)).alias("n")).scalar()
    per_code = coded.groupBy("code").agg(F.count(F.lit(1)).alias("lines"))
    return per_code.filter(F.col("lines") >= total * F.lit(share))


# Expected-result SQL (DuckDB dialect) stating what the charge queries return; the
# tables are views named after the stored tables.
READ_CHARGE_SOURCE_SQL = """
SELECT c.*,
       CASE WHEN c.accounting_unit IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM accounting_units u WHERE u.au = c.accounting_unit) END AS au_selected
FROM charge_detail c
"""

CHARGES_IN_UNITS_SQL = """
SELECT c.charge_id, c.code, c.accounting_unit, u.au_name
FROM charge_detail c JOIN accounting_units u ON c.accounting_unit = u.au
"""

BILLED_CODES_SQL = """
SELECT DISTINCT c.code
FROM charge_detail c JOIN accounting_units u ON c.accounting_unit = u.au
WHERE c.code IS NOT NULL
"""

DUPLICATE_CHARGES_SQL = """
SELECT charge_id, code, count(*) AS copies
FROM charge_detail
GROUP BY charge_id, account_id, service_at, posted_at, accounting_unit, code, modifier,
         quantity, amount, source_system, note
HAVING count(*) > 1
"""

NONSTANDARD_CHARGE_CODES_SQL = """
SELECT code, kind, lines FROM (
  SELECT code,
         CASE WHEN code IS NULL THEN 'null'
              WHEN code <> trim(code) THEN 'padded'
              WHEN NOT regexp_full_match(code, '[A-Z0-9]{5}') THEN 'format' END AS kind,
         count(*) AS lines
  FROM charge_detail GROUP BY code
) WHERE kind IS NOT NULL
"""

LATE_POSTED_CHARGES_SQL = """
SELECT make_timestamp(year(service_at), month(service_at), 1, 0, 0, 0) AS service_month,
       count(*) AS lines,
       count(*) FILTER (WHERE date_diff('microsecond', service_at, posted_at) > 30 * 86400000000) AS late_lines,
       CAST(max(floor(date_diff('microsecond', service_at, posted_at) / 86400000000)) AS INTEGER) AS max_delay_days
FROM charge_detail
GROUP BY 1
"""

TOP_BILLED_CODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, code ASC) AS INTEGER) AS rank, code, lines
FROM (
  SELECT c.code, count(*) AS lines
  FROM charge_detail c JOIN accounting_units u ON c.accounting_unit = u.au
  WHERE c.code IS NOT NULL GROUP BY c.code
)
ORDER BY lines DESC, code ASC
LIMIT 20
"""

FREQUENT_CODES_SQL = """
SELECT code, count(*) AS lines
FROM charge_detail WHERE code IS NOT NULL
GROUP BY code
HAVING count(*) >= 0.01 * (SELECT count(*) FROM charge_detail WHERE code IS NOT NULL)
"""

CLEAN_CHARGES_SQL = """
SELECT DISTINCT * REPLACE (nullif(trim(code, ' '), '') AS code)
FROM charge_detail
WHERE nullif(trim(code, ' '), '') IS NOT NULL AND accounting_unit IS NOT NULL
  AND service_at IS NOT NULL AND quantity IS NOT NULL
"""
