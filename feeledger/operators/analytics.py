"""Reports over the history and the release rows: pricing of billing lines,
release-to-release differences, code lifecycles and coverage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feeledger.functions.text import VALUE_DECIMAL, is_decimal_text, month_start, to_value
from feeledger.operators.history import backfill
from feeledger.plans.sizing import row_count_at_most

# Pricing segments up to this many rows are broadcast to the billing lines;
# beyond it both sides are shuffled on (code, yr, salt), the segments copied
# once per salt bucket so a hot code spreads over that many tasks.
PRICE_BROADCAST_ROWS = 2_000_000
PRICE_SALT_BUCKETS = 32


def pricing_segments(history: DataFrame) -> DataFrame:
    """Disjoint ``[seg_start, seg_end)`` segments per (yr, code) with the value in effect.

    Inside a segment the set of versions in effect does not change; the value is
    that of the version with the latest start, then the greatest value. Versions
    with empty or inverted intervals are never in effect. In a (yr, code) whose
    versions do not overlap (found with a running maximum of ends, ordered by
    start) every version is its own segment. Only groups with overlapping
    versions are gathered into an array, one version per release of the year,
    and cut at every start and end with built-in array functions.
    Columns: ``yr, code, seg_start, seg_end, unit_value`` (``seg_end`` null: open).
    """
    spans = history.filter(
        F.col("code").isNotNull()
        & F.col("start_date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    ).select("yr", "code", "unit_value", "start_date", "end_date")
    order = Window.partitionBy("yr", "code").orderBy("start_date", F.col("end_date").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    hit = (F.max(F.col("end_date").isNull().cast("int")).over(before) == 1) | (
        F.max("end_date").over(before) > F.col("start_date")
    )
    marked = spans.withColumn("_hit", F.coalesce(hit, F.lit(False)).cast("int"))
    marked = marked.withColumn("_shared", F.max("_hit").over(Window.partitionBy("yr", "code")) == 1)
    clean = marked.filter(~F.col("_shared")).select(
        "yr", "code", F.col("start_date").alias("seg_start"), F.col("end_date").alias("seg_end"), "unit_value"
    )
    versions = marked.filter("_shared").select(
        "yr", "code", F.struct("start_date", "unit_value", "end_date").alias("v")
    )
    groups = versions.groupBy("yr", "code").agg(F.collect_list("v").alias("vs"))
    bounds = F.array_sort(F.array_distinct(F.concat(
        F.transform("vs", lambda v: v["start_date"]),
        F.filter(F.transform("vs", lambda v: v["end_date"]), lambda e: e.isNotNull()),
    )))
    with_bounds = groups.select("yr", "code", "vs", bounds.alias("b"))

    def active(at):
        return F.filter("vs", lambda v: (v["start_date"] <= at) & (v["end_date"].isNull() | (at < v["end_date"])))

    segments = F.transform(
        F.sequence(F.lit(0), F.size("b") - 1),
        lambda i: F.struct(
            F.get(F.col("b"), i).alias("seg_start"),
            F.get(F.col("b"), i + 1).alias("seg_end"),
            F.array_max(F.transform(active(F.get(F.col("b"), i)),
                                    lambda v: F.struct(v["start_date"], v["unit_value"])))["unit_value"].alias("unit_value"),
            F.size(active(F.get(F.col("b"), i))).alias("n"),
        ),
    )
    cut = with_bounds.select("yr", "code", F.explode(segments).alias("s")).filter(F.col("s.n") > 0).select(
        "yr", "code", "s.seg_start", "s.seg_end", "s.unit_value"
    )
    return clean.unionByName(cut)


def match_segments(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Each line with the columns of the segment of its code and service year that holds its service time.

    ``segments`` has ``yr, code, seg_start, seg_end`` (null: open) and further columns,
    and is disjoint per (yr, code), so each line comes back once, with nulls where no
    segment fits. A small segment table is broadcast; otherwise both sides are salted.
    """
    found = [c for c in segments.columns if c not in ("yr", "code")]
    if row_count_at_most(segments, PRICE_BROADCAST_ROWS):
        left, right, salt = lines, F.broadcast(segments), []
    else:
        left = lines.withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in lines.columns]), F.lit(PRICE_SALT_BUCKETS))
        )
        right = segments.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(PRICE_SALT_BUCKETS - 1))))
        salt = ["_salt"]
    c, s_ = left.alias("c"), right.alias("s")
    cond = (
        (F.col("c.code") == F.col("s.code"))
        & (F.year(F.col("c.service_at")) == F.col("s.yr"))
        & (F.col("s.seg_start") <= F.col("c.service_at"))
        & (F.col("s.seg_end").isNull() | (F.col("c.service_at") < F.col("s.seg_end")))
    )
    for key in salt:
        cond = cond & (F.col(f"c.{key}") == F.col(f"s.{key}"))
    return c.join(s_, cond, "left").select(
        *[F.col(f"c.{col}") for col in lines.columns], *[F.col(f"s.{col}") for col in found]
    )


def priced_charges(charges: DataFrame, history: DataFrame) -> DataFrame:
    """Each billing line with the unit value in effect on its service day.

    A line takes the version with its code and service year whose
    ``[start, end)`` holds the service time; when several do (overlapping
    versions), the latest start wins, then the greatest value. Versions are
    first turned into disjoint segments (:func:`pricing_segments`), so each line
    matches at most one and the billing lines are scanned once and never
    regrouped. Columns: the charge columns plus ``unit_value, rvu``.
    """
    priced = match_segments(charges, pricing_segments(history)).drop("seg_start", "seg_end")
    return priced.withColumn("rvu", (F.col("unit_value") * F.col("quantity")).cast(VALUE_DECIMAL))


def priced_output(priced: DataFrame) -> DataFrame:
    return priced.select("charge_id", "code", "service_at", "quantity", "unit_value", "rvu")


def _value_totals(priced: DataFrame, keys: list) -> DataFrame:
    return priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum("rvu").cast(VALUE_DECIMAL).alias("rvu"),
        F.count_if(F.col("unit_value").isNull()).alias("unpriced_lines"),
    )


def unit_rvu_by_month(priced_in_units: DataFrame) -> DataFrame:
    """Lines, quantity, relative value and unpriced lines per unit and service month."""
    keyed = priced_in_units.withColumn("service_month", month_start(F.col("service_at")))
    return _value_totals(keyed, ["accounting_unit", "service_month"])


def code_rvu_by_year(priced_in_units: DataFrame) -> DataFrame:
    """Lines, quantity, relative value and unpriced lines per code and service year."""
    keyed = priced_in_units.filter(F.col("code").isNotNull()).withColumn(
        "yr", F.year("service_at").cast("int")
    )
    return _value_totals(keyed, ["code", "yr"])


def history_as_of(history: DataFrame, day: str) -> DataFrame:
    """History rows in effect on ``day`` (its year; start on or before it; end after it or open)."""
    d = F.lit(day).cast("timestamp_ntz")
    return history.filter(
        (F.col("yr") == F.year(d))
        & (F.col("start_date") <= d)
        & (F.col("end_date").isNull() | (d < F.col("end_date")))
    ).select("code", "unit_value", "start_date", "end_date")


def history_current(history: DataFrame) -> DataFrame:
    """Open rows of each code's latest year. Columns: ``code, yr, unit_value, start_date``."""
    latest = Window.partitionBy("code")
    return (
        history.withColumn("_latest", F.max("yr").over(latest))
        .filter((F.col("yr") == F.col("_latest")) & F.col("end_date").isNull())
        .select("code", "yr", "unit_value", "start_date")
    )


def comparable_rows(release_rows: DataFrame) -> DataFrame:
    """Unmodified rows with a code and a decimal value, of releases listing no code twice.

    Columns: ``release, code, unit_value, effective_date``.
    """
    rows = release_rows.filter(F.col("code").isNotNull() & is_decimal_text(F.col("raw_value")))
    repeated = rows.groupBy("release", "code").count().filter(F.col("count") > 1).select("release").distinct()
    return rows.join(repeated, "release", "left_anti").select(
        "release", "code", to_value(F.col("raw_value")).alias("unit_value"), "effective_date"
    )


def release_sequence(rows: DataFrame) -> DataFrame:
    """Releases numbered by effective date, then name. One row per release: ``release, ord``.

    The global window sees one row per release, a list bounded by the archives.
    """
    releases = rows.select("release", "effective_date").distinct()
    return releases.withColumn(
        "ord", F.row_number().over(Window.orderBy("effective_date", "release"))
    ).select("release", "ord")


def _paired(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each code's value in every release after the first and in the one before it, and the release order.

    Every row looks back and ahead among its code's rows, so these are shuffled once:
    it pairs with the release before and, if the next release lacks the code, with that one.
    """
    seq = release_sequence(rows)
    numbered = rows.join(seq, "release")
    by_code = Window.partitionBy("code").orderBy("ord")
    around = numbered.select(
        "ord", "code", "unit_value",
        F.lag(F.struct("ord", "unit_value")).over(by_code).alias("_last"), F.lead("ord").over(by_code).alias("_next"),
    )
    before = F.when(F.col("_last.ord") == F.col("ord") - 1, F.col("_last.unit_value"))
    dropped = F.coalesce(F.col("_next") > F.col("ord") + 1, F.lit(True))
    none = F.lit(None).cast(VALUE_DECIMAL)

    def pair(order: Column, old: Column, new: Column) -> Column:
        return F.struct(order.alias("ord"), old.alias("old_value"), new.alias("new_value"))

    pairs = F.array(
        pair(F.col("ord"), before, F.col("unit_value")),
        F.when(dropped, pair(F.col("ord") + 1, F.col("unit_value"), none)),
    )
    names = seq.select("ord", "release").join(
        seq.select((F.col("ord") + 1).alias("ord"), F.col("release").alias("previous")), "ord"
    )
    return around.select("code", F.explode(pairs).alias("pair")).select("code", "pair.*").join(names, "ord"), seq


def release_diff(release_rows: DataFrame) -> DataFrame:
    """Codes added, dropped or revalued by each release against the one before it.

    Columns: ``release, previous, code, change, old_value, new_value``.
    """
    pairs, _ = _paired(comparable_rows(release_rows))
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("dropped"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("changed"))
    )
    return pairs.select(
        "release", "previous", "code", change.alias("change"), "old_value", "new_value"
    ).filter(F.col("change").isNotNull())


def release_change_counts(release_rows: DataFrame) -> DataFrame:
    """Codes added, dropped, changed and unchanged per release after the first."""
    pairs, seq = _paired(comparable_rows(release_rows))
    counts = pairs.groupBy("release").agg(
        F.count_if(F.col("old_value").isNull()).alias("added"),
        F.count_if(F.col("new_value").isNull()).alias("dropped"),
        F.count_if(F.col("old_value") != F.col("new_value")).alias("changed"),
        F.count_if(F.col("old_value") == F.col("new_value")).alias("unchanged"),
    )
    later = seq.filter(F.col("ord") >= 2).select("release")
    return later.join(counts, "release", "left").select(
        "release", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "dropped", "changed", "unchanged")]
    )


def code_version_counts(any_history: DataFrame, open_history: DataFrame) -> DataFrame:
    """Versions and open versions per (yr, code) under both merge rules."""

    def counts(h: DataFrame, suffix: str) -> DataFrame:
        return h.groupBy("yr", "code").agg(
            F.count(F.lit(1)).alias(f"versions_{suffix}"),
            F.count_if(F.col("end_date").isNull()).alias(f"open_{suffix}"),
        )

    both = counts(open_history, "open").join(counts(any_history, "any"), ["yr", "code"], "left")
    return both.select(
        "yr", "code",
        F.coalesce("versions_any", F.lit(0)).cast("long").alias("versions_any"),
        F.coalesce("open_any", F.lit(0)).cast("long").alias("open_any"),
        "versions_open", "open_open",
    )


def year_over_year_change(release_rows: DataFrame) -> DataFrame:
    """Each code's first value of a year against its first value of the year before.

    Columns: ``code, yr, old_value, new_value, change, ratio``.
    """
    rows = comparable_rows(release_rows).withColumn("yr", F.year("effective_date").cast("int"))
    first = rows.groupBy("code", "yr").agg(
        F.min_by(F.col("unit_value"), F.struct("effective_date", "release")).alias("value")
    )
    new = first.select("code", "yr", F.col("value").alias("new_value"))
    old = first.select("code", (F.col("yr") + 1).alias("yr"), F.col("value").alias("old_value"))
    both = new.join(old, ["code", "yr"])
    return both.select(
        "code", "yr", "old_value", "new_value",
        (F.col("new_value") - F.col("old_value")).cast(VALUE_DECIMAL).alias("change"),
        F.when(F.col("old_value") != 0, F.col("new_value").cast("double") / F.col("old_value").cast("double")).alias("ratio"),
    )


def top_value_changes(yoy: DataFrame, year: int = 2025, k: int = 20) -> DataFrame:
    """The ``k`` codes whose first value changed most (absolute change) into ``year``."""
    order = [F.abs(F.col("change")).desc(), F.col("code").asc()]
    top = yoy.filter(F.col("yr") == year).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "code", "old_value", "new_value", "change",
    )


def code_lifecycle(release_rows: DataFrame) -> DataFrame:
    """First and last release listing each code and the number of releases listing it."""
    rows = release_rows.filter(F.col("code").isNotNull())
    order = F.struct("effective_date", "release")
    return rows.groupBy("code").agg(
        F.min_by("release", order).alias("first_release"),
        F.max_by("release", order).alias("last_release"),
        F.min("effective_date").alias("first_date"),
        F.max("effective_date").alias("last_date"),
        F.count_distinct("release").alias("releases"),
    )


def release_billed_coverage(release_rows: DataFrame, billed: DataFrame) -> DataFrame:
    """Per release: billed codes it lists, billed codes it misses, all billed codes."""
    releases = release_rows.select("release").distinct()
    listed = (
        release_rows.select("release", "code").distinct()
        .join(billed, "code", "left_semi")
        .groupBy("release").agg(F.count(F.lit(1)).alias("listed"))
    )
    total = billed.agg(F.count(F.lit(1)).alias("n")).scalar()
    joined = releases.join(listed, "release", "left").withColumn(
        "listed", F.coalesce("listed", F.lit(0)).cast("long")
    )
    return joined.select(
        "release", "listed", (total - F.col("listed")).cast("long").alias("missing"),
        total.cast("long").alias("billed"),
    )


def unpriced_billed_codes(release_rows: DataFrame, in_units: DataFrame) -> DataFrame:
    """Billed codes no release lists without modifier, with their lines under the units."""
    listed = release_rows.filter(F.col("code").isNotNull()).select("code").distinct()
    lines = in_units.filter(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(listed, "code", "left_anti")


def approx_value_quantiles(release_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of unit values per release."""
    values = release_rows.filter(is_decimal_text(F.col("raw_value"))).select(
        "release", to_value(F.col("raw_value")).cast("double").alias("v")
    )
    q = values.groupBy("release").agg(
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("release", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def staged_history_reconcile(typed: DataFrame, final: DataFrame, refused: list[str], merged: list[str]) -> DataFrame:
    """Staged rows of merged releases that the final history does not hold as a version
    of the same year, code and value; ``reason`` is refused or missing."""
    staged = typed.filter(F.col("release").isin(merged)) if merged else typed.limit(0)
    absent = staged.join(final.select("yr", "code", "unit_value"), ["yr", "code", "unit_value"], "left_anti")
    reason = F.when(F.col("release").isin(refused), F.lit("refused")).otherwise(F.lit("missing")) if refused \
        else F.lit("missing")
    return absent.select("release", "code", "yr", "unit_value", reason.alias("reason"))


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows a load inserted or closed, matched on (code, start_date, inserted_at)."""
    b = before.select(
        F.col("code").alias("_c"), F.col("start_date").alias("_s"),
        F.col("inserted_at").alias("_i"), F.col("end_date").alias("_old_end"), F.lit(True).alias("_seen"),
    )
    cond = (
        after["code"].eqNullSafe(b["_c"])
        & after["start_date"].eqNullSafe(b["_s"])
        & after["inserted_at"].eqNullSafe(b["_i"])
    )
    joined = after.join(b, cond, "left")
    change = (
        F.when(F.col("_seen").isNull(), F.lit("inserted"))
        .when(~F.col("end_date").eqNullSafe(F.col("_old_end")), F.lit("closed"))
    )
    return joined.select(change.alias("change"), *[after[c] for c in after.columns]).filter(
        F.col("change").isNotNull()
    )


def year_stretches(history: DataFrame) -> DataFrame:
    """Each (yr, code)'s year cut into covered stretches and gaps, without holes.

    A stretch is covered while any version is in effect; a gap is a longest stretch in
    which none is. Years in which a code has no version give no rows.
    Columns: ``yr, code, seg_start, seg_end, is_gap``.
    """
    first = F.make_timestamp_ntz(F.col("yr"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    last = F.make_timestamp_ntz(F.col("yr") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    covered = pricing_segments(history).select(
        "yr", "code", F.greatest("seg_start", first).alias("from"), F.least("seg_end", last).alias("to")
    ).filter(F.col("from") < F.col("to"))
    order = Window.partitionBy("yr", "code").orderBy("from")
    around = covered.withColumns({
        "is_first": F.lag("from").over(order).isNull(), "next": F.coalesce(F.lead("from").over(order), last)
    })

    def stretch(start: Column, end: Column, is_gap: bool) -> Column:
        return F.struct(start.alias("seg_start"), end.alias("seg_end"), F.lit(is_gap).alias("is_gap"))

    stretches = F.array(
        F.when(F.col("is_first"), stretch(first, F.col("from"), True)),
        stretch(F.col("from"), F.col("to"), False),
        stretch(F.col("to"), F.col("next"), True),
    )
    return around.select("yr", "code", F.explode(stretches).alias("x")).select("yr", "code", "x.*").filter("seg_start < seg_end")


def history_gaps(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Gaps in the history that hold billing lines: no version of the line's code was in effect.

    A code without any version in a year has one gap, the whole year. Lines without code
    or service time are left out. Columns: ``code, yr, gap_start, gap_end`` (exclusive),
    ``service_days`` (distinct days of service in the gap) and ``lines``.
    """
    dated = lines.filter(F.col("code").isNotNull() & F.col("service_at").isNotNull()).select("code", "service_at")
    located = match_segments(dated, year_stretches(history)).filter(F.coalesce("is_gap", F.lit(True)))
    yr = F.year("service_at")

    def new_year(year):
        return F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    return located.groupBy(
        "code", yr.alias("yr"), F.coalesce("seg_start", new_year(yr)).alias("gap_start"),
        F.coalesce("seg_end", new_year(yr + 1)).alias("gap_end"),
    ).agg(F.count_distinct(F.to_date("service_at")).alias("service_days"), F.count(F.lit(1)).alias("lines"))


def releases_in_effect(rows: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``day``, the last release (by effective date, then name) in effect on it.

    The window has no partition key: it sees one row per release and per day asked for.
    Columns: ``day, release`` (null before the first release).
    """
    releases = rows.select(F.col("effective_date").alias("day"), "release").distinct()
    both = releases.withColumn("asked", F.lit(False)).unionByName(
        days.select("day", F.lit(None).cast("string").alias("release"), F.lit(True).alias("asked")).distinct()
    )
    so_far = Window.orderBy("day", "asked", "release").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("release", F.last("release", ignorenulls=True).over(so_far)).filter("asked").select("day", "release")


def unit_rvu_by_quarter_release(lines: DataFrame, release_rows: DataFrame) -> DataFrame:
    """Relative value billed per unit and quarter, by the release in effect and by the one before.

    A quarter is priced with the release in effect on its first day, and again with that
    of the quarter before, to show what the newer release changed. Lines are added up per
    unit, quarter and code before any value is looked up, so only these sums are joined.
    Columns: ``accounting_unit, quarter, release, lines, quantity, rvu, unpriced_lines,
    previous_release, previous_rvu``.
    """
    sums = (
        lines.filter(F.col("service_at").isNotNull())
        .groupBy("accounting_unit", F.date_trunc("quarter", "service_at").cast("timestamp_ntz").alias("quarter"), "code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("long")).alias("quantity"))
    )
    rows = comparable_rows(release_rows)
    quarters = sums.select("quarter").distinct()
    before = F.add_months("quarter", -3).cast("timestamp_ntz")
    in_effect = releases_in_effect(rows, quarters.select(F.explode(F.array("quarter", before)).alias("day")))
    current = in_effect.select(F.col("day").alias("quarter"), "release")
    previous = in_effect.select(F.col("day").alias("_before"), F.col("release").alias("previous_release"))
    named = quarters.withColumn("_before", before).join(current, "quarter").join(previous, "_before").drop("_before")
    values = rows.select("release", "code", "unit_value")
    older = values.toDF("previous_release", "code", "previous_value")
    priced = sums.join(named, "quarter").join(values, ["release", "code"], "left").join(older, ["previous_release", "code"], "left")

    def total(value: str):
        return F.sum((F.col(value) * F.col("quantity")).cast(VALUE_DECIMAL)).cast(VALUE_DECIMAL)

    return priced.groupBy("accounting_unit", "quarter", "release", "previous_release").agg(
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        total("unit_value").alias("rvu"),
        F.coalesce(F.sum(F.when(F.col("unit_value").isNull(), F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
        total("previous_value").alias("previous_rvu"),
    ).select("accounting_unit", "quarter", "release", "lines", "quantity", "rvu", "unpriced_lines",
             "previous_release", "previous_rvu")


def restated_months(lines: DataFrame, typed: DataFrame, saved: DataFrame, current: DataFrame) -> DataFrame:
    """How far each service month's relative value moved since the month closed.

    A month closes at midnight of the next month's first day. Lines posted before that
    were reported, at the prices that the releases saved by then gave; the others came
    late. ``typed`` are the staged rows, ``saved`` each release's time of saving
    (``release, saved_at``) and ``current`` the history that all releases give.

    The history as known at each month's close is rebuilt for all months at once: staged
    rows are copied to the months of their year that close after they were saved, with
    the month in front of release and code, so that months cannot meet.
    Columns: ``accounting_unit, service_month, reported_lines, reported_rvu, late_lines,
    late_rvu, revalued_rvu, current_rvu``; unpriced lines add 0.
    """
    def of_month(month, name: str):
        return F.concat(F.lpad(month.cast("string"), 2, "0"), F.lit("|"), F.col(name))

    month = F.col("_month")
    close = F.add_months(F.make_date("yr", month, F.lit(1)), 1).cast("timestamp_ntz")
    known = (
        typed.join(saved, "release").withColumn("_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .filter(F.col("saved_at") < close)
        .withColumns({"release": of_month(month, "release"), "code": of_month(month, "code")})
        .select(*typed.columns)
    )
    service = F.month("service_at")
    dated = lines.filter(F.col("service_at").isNotNull()).select("accounting_unit", "code", "service_at", "posted_at", "quantity")
    now = priced_charges(dated, current).drop("unit_value").withColumnRenamed("rvu", "_now")
    then = priced_charges(now.withColumn("code", of_month(service, "code")), backfill(known).history)
    start = month_start(F.col("service_at"))
    in_time = F.coalesce(F.col("posted_at") < F.add_months(start, 1).cast("timestamp_ntz"), F.lit(False))

    def total(value: str, which):
        return F.coalesce(F.sum(F.when(which, F.col(value))), F.lit(0)).cast(VALUE_DECIMAL)

    sums = then.withColumn("_in_time", in_time).groupBy("accounting_unit", start.alias("service_month")).agg(
        F.count_if("_in_time").alias("reported_lines"),
        total("rvu", F.col("_in_time")).alias("reported_rvu"),
        F.count_if(~F.col("_in_time")).alias("late_lines"),
        total("_now", ~F.col("_in_time")).alias("late_rvu"),
        total("_now", F.lit(True)).alias("current_rvu"),
    )
    revalued = (F.col("current_rvu") - F.col("late_rvu") - F.col("reported_rvu")).cast(VALUE_DECIMAL)
    return sums.select("accounting_unit", "service_month", "reported_lines", "reported_rvu", "late_lines", "late_rvu",
                       revalued.alias("revalued_rvu"), "current_rvu")


# Expected-result SQL (DuckDB dialect) stating what the current-value report returns.
HISTORY_CURRENT_SQL = """
SELECT code, yr, unit_value, start_date
FROM (SELECT *, max(yr) OVER (PARTITION BY code) AS latest FROM value_history)
WHERE yr = latest AND end_date IS NULL
"""


def release_value_drift(release_rows: DataFrame) -> DataFrame:
    """How much each code's value moves between the releases of one year.

    From the comparable rows (see :func:`comparable_rows`), per (yr, code):
    releases listing it, distinct values, lowest and highest value, their
    spread, and the first and last value by effective date, then name. A code
    whose first and last values are equal but whose spread is not zero changed
    and came back within the year. Columns: ``yr, code, releases,
    distinct_values, min_value, max_value, spread, first_value, last_value``.
    """
    rows = comparable_rows(release_rows).withColumn("yr", F.year("effective_date").cast("int"))
    order = F.struct("effective_date", "release")
    return rows.groupBy("yr", "code").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_distinct("unit_value").alias("distinct_values"),
        F.min("unit_value").alias("min_value"),
        F.max("unit_value").alias("max_value"),
        (F.max("unit_value") - F.min("unit_value")).cast(VALUE_DECIMAL).alias("spread"),
        F.min_by("unit_value", order).alias("first_value"),
        F.max_by("unit_value", order).alias("last_value"),
    )
