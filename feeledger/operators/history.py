"""Type-2 history of unit values: one-release merge, release-by-release fold and
one-pass backfill.

The merge applies one release's typed staging rows to a history:

* **insert** a staged ``(yr, code, value)`` unless the history already holds a
  row of that year, code and value. Under ``any_version`` any row blocks the
  insert, open or closed, so a value returning within a year is not inserted
  again; under ``open_version`` only an open row blocks it.
* **close** every open row with the year and code of a staged row whose value
  differs: its end becomes the release's effective date. Nothing else changes,
  the insert time included. Dates are never compared, so an older release can
  close a row before its start (an inverted interval, reported as a warning).
* **refuse** the release (history unchanged) when a new row would start where an
  open row of the code starts, when a row would close on its own start date, or
  when the history key ``(code, start_date, end_date)`` would repeat.

Applying releases one at a time costs a few jobs each. :func:`merge_in_order`
applies any number of them to a stored history in one window pass over (yr, code)
with the same result, and :func:`backfill` does so for an empty history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from feeledger import schemas
from feeledger.plans import storage
from feeledger.plans.sizing import broadcast_if_small

ANY_VERSION = "any_version"
OPEN_VERSION = "open_version"
MATCH_RULES = (ANY_VERSION, OPEN_VERSION)

KEY = ["code", "start_date", "end_date"]
STEP_BROADCAST_ROWS = 500_000


def _check_rule(match: str) -> None:
    if match not in MATCH_RULES:
        raise ValueError(f"match must be one of {MATCH_RULES}, got {match!r}")


def as_history(df: DataFrame) -> DataFrame:
    """Columns of ``df`` in the history layout and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.HISTORY.fields])


def check_unique_key(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Keys that repeat, nulls counted equal, with ``rows`` = group size."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def new_versions(history: DataFrame, typed: DataFrame, match: str = ANY_VERSION) -> DataFrame:
    """History rows a release would insert: staged values not yet held for the year and code."""
    _check_rule(match)
    version = ["yr", "code", "unit_value"]
    blockers = history if match == ANY_VERSION else history.filter(F.col("end_date").isNull())
    # The history may be large and the release is small: reduce the history to the release's
    # versions first, so that only these few rows are subtracted and the history stays in place.
    held = blockers.select(*version).join(typed.select(*version), version, "left_semi").distinct()
    return as_history(typed.join(held, version, "left_anti"))


def close_versions(history: DataFrame, typed: DataFrame) -> DataFrame:
    """Open history rows a release would close, with the end date it gives them."""
    staged = typed.select("yr", "code", F.col("unit_value").alias("_new"), F.col("start_date").alias("_d"))
    open_rows = history.filter(F.col("end_date").isNull())
    closed = open_rows.join(staged, ["yr", "code"]).filter(F.col("unit_value") != F.col("_new"))
    return as_history(closed.withColumn("end_date", F.col("_d")))


def merge_release(history: DataFrame, typed: DataFrame, match: str = ANY_VERSION) -> DataFrame:
    """The history after applying one release (no refusal check; see :func:`merge_refusals`)."""
    _check_rule(match)
    staged = typed.select("yr", "code", F.col("unit_value").alias("_new"), F.col("start_date").alias("_d"))
    marked = history.join(staged, ["yr", "code"], "left")
    closes = F.col("end_date").isNull() & F.col("_new").isNotNull() & (F.col("unit_value") != F.col("_new"))
    updated = marked.withColumn("end_date", F.when(closes, F.col("_d")).otherwise(F.col("end_date")))
    return as_history(updated).unionByName(new_versions(history, typed, match))


def repeated_key_codes(history: DataFrame) -> DataFrame:
    """Codes whose history rows already repeat a key (code, start_date, end_date)."""
    return check_unique_key(history).select("code").distinct()


def merge_refusals(
    history: DataFrame,
    typed: DataFrame,
    match: str = ANY_VERSION,
    blocked_codes: DataFrame | None = None,
    effective: "dt.datetime | None" = None,
) -> DataFrame:
    """Why one release must be refused, one row per (code, reason); empty when it may merge.

    The history key ``(code, start_date, end_date)`` is checked before closing
    and after. Before closing, a staged code whose history rows already repeat
    a key (``blocked_codes``, see :func:`repeated_key_codes`) or a new open row
    on the start of an open row of its code repeats a key. After closing, only
    a closed row landing on a key another row has can. With a row closing on
    its own start date these are all the refusals, and each is a join of the
    release's few rows against the history, never a regrouping of it.

    With the release's ``effective`` date known, the year's rows are read by
    partition and the other checks read only rows starting or ending on it.
    """
    if blocked_codes is None:
        blocked_codes = repeated_key_codes(history)
    year_rows = history if effective is None else history.filter(F.col("yr") == F.lit(effective.year))
    before = typed.join(blocked_codes, "code", "left_semi").select(
        "code", F.lit("history key repeats before closing").alias("reason")
    )
    inserts = new_versions(year_rows, typed, match)
    open_rows = history.filter(F.col("end_date").isNull())
    if effective is not None:
        open_rows = open_rows.filter(F.col("start_date") == F.lit(effective))
    open_starts = open_rows.select("code", "start_date")
    collide = inserts.join(open_starts, ["code", "start_date"], "left_semi").select(
        "code", F.lit("new version starts where an open row of the code starts").alias("reason")
    )
    closes = close_versions(year_rows, typed)
    own_start = closes.filter(F.col("start_date") == F.col("end_date")).select(
        "code", F.lit("closes a row on its own start date").alias("reason")
    )
    taken = history.filter(F.col("end_date").isNotNull())
    if effective is not None:
        taken = taken.filter(F.col("end_date") == F.lit(effective))
    after = closes.join(taken.select(*KEY), KEY, "left_semi").select(
        "code", F.lit("history key repeats after the merge").alias("reason")
    )
    return before.unionByName(collide).unionByName(own_start).unionByName(after)


@dataclass
class StepResult:
    """Outcome of applying one release in a fold."""

    release: str
    load_seq: int
    refused: bool
    reasons: list[str] = field(default_factory=list)
    inserted: int = 0
    closed: int = 0
    snapshot: str | None = None


def apply_release(
    spark: SparkSession,
    history: DataFrame | storage.YearParts,
    typed: DataFrame,
    release: str,
    load_seq: int,
    folder: str,
    match: str = ANY_VERSION,
    facts: "ReleaseFacts | None" = None,
    blocked_codes: DataFrame | None = None,
) -> tuple[storage.YearParts, StepResult]:
    """Apply one release to ``history``; write the years it belongs to as a new folder.

    One job counts insertions, closings and refusal reasons together; a second
    writes the release's year, normally a single one, which later steps read from
    there. All other years stay where they are, so a step costs what its year
    holds, not what the history holds. A refused release writes nothing.
    ``facts`` (see :func:`release_facts`) spares a job when known.
    """
    parts = history if isinstance(history, storage.YearParts) else storage.YearParts(history)
    t = typed.filter(F.col("release") == F.lit(release))
    facts = facts or release_facts(t).get(release)
    if facts is None:
        return parts, StepResult(release, load_seq, False)
    # One release holds at most one row per code of its schedule; broadcasting it
    # (after the size check) keeps every join of the step free of shuffles.
    if facts.rows <= STEP_BROADCAST_ROWS:
        t = F.broadcast(t)
    year_rows = parts.of_years(facts.years)
    summary = (
        new_versions(year_rows, t, match).select(F.lit("inserted").alias("kind"))
        .unionByName(close_versions(year_rows, t).select(F.lit("closed").alias("kind")))
        .unionByName(
            merge_refusals(parts.whole(), t, match, blocked_codes, facts.effective).select(F.col("reason").alias("kind"))
        )
        .groupBy("kind")
        .count()
        .collect()
    )
    counts = {row["kind"]: row["count"] for row in summary}
    inserted = counts.pop("inserted", 0)
    closed = counts.pop("closed", 0)
    if counts:
        return parts, StepResult(release, load_seq, True, sorted(counts))
    path = f"{folder}/step-{load_seq:05d}"
    replaced = storage.write_years(merge_release(year_rows, t, match), path)
    return parts.replace(replaced), StepResult(release, load_seq, False, [], inserted, closed, path)


@dataclass(frozen=True)
class ReleaseFacts:
    """What a merge step needs to know of its release beforehand."""

    rows: int
    years: list[int]
    effective: "dt.datetime | None"


def release_facts(typed: DataFrame) -> dict[str, ReleaseFacts]:
    """Per release: staged rows, the years they belong to and their effective date (None if several).

    One small row per release reaches the driver.
    """
    rows = typed.groupBy("release").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("yr").alias("years"),
        F.min("start_date").alias("lo"), F.max("start_date").alias("hi"),
    ).collect()
    return {
        r["release"]: ReleaseFacts(r["n"], sorted(r["years"]), r["lo"] if r["lo"] == r["hi"] else None) for r in rows
    }


def fold_releases(
    spark: SparkSession,
    history: DataFrame,
    typed: DataFrame,
    folder: str,
    match: str = ANY_VERSION,
    order: list[tuple[int, str]] | None = None,
) -> tuple[DataFrame, list[StepResult]]:
    """Apply releases one at a time, each step seeing the previous step's result.

    ``typed`` should be materialized (see :func:`storage.cut_lineage`) so each
    step reads it instead of re-parsing archives. Codes whose starting rows
    repeat a key are found once; a merged step never adds a repeated key.
    """
    blocked = storage.cut_lineage(repeated_key_codes(history))
    facts = release_facts(typed)
    steps = []
    parts = storage.YearParts(history)
    for load_seq, release in order if order is not None else sorted_releases(facts):
        parts, step = apply_release(
            spark, parts, typed, release, load_seq, folder, match, facts.get(release), blocked
        )
        steps.append(step)
    return parts.whole(), steps


def sorted_releases(sizes: dict) -> list[tuple[int, str]]:
    """Release names in code-point order, numbered from 1."""
    return list(enumerate(sorted(sizes), start=1))


def _runs(obs: DataFrame, match: str) -> DataFrame:
    """Run starts of each (yr, code) observation sequence, in release-name order.

    A run is a maximal stretch of equal consecutive values. ``_kept`` marks runs
    that insert a version: every run under ``open_version``, the first run of each
    value under ``any_version``.
    """
    by_code = Window.partitionBy("yr", "code").orderBy("release")
    prev = F.lag("unit_value").over(by_code)
    runs = obs.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("unit_value"))
    )
    if match == ANY_VERSION:
        # Same (yr, code) clustering, finer key: no second shuffle is needed.
        by_value = Window.partitionBy("yr", "code", "unit_value").orderBy("release")
        runs = runs.withColumn("_kept", F.row_number().over(by_value) == 1)
    else:
        runs = runs.withColumn("_kept", F.lit(True))
    return (
        runs.withColumn("_next_start", F.lead("start_date").over(by_code))
        .withColumn("_next_release", F.lead("release").over(by_code))
        .withColumn("_prev_kept", F.lag("_kept").over(by_code))
        .withColumn("_prev_start", F.lag("start_date").over(by_code))
    )


def _versions(runs: DataFrame) -> DataFrame:
    return runs.filter("_kept").withColumn("end_date", F.col("_next_start"))


def _first_refusal(runs: DataFrame) -> DataFrame:
    """The release a fold would refuse first, as at most one row."""
    collisions = runs.filter(
        F.coalesce(F.col("_prev_kept"), F.lit(False)) & (F.col("_prev_start") == F.col("start_date"))
    ).select(F.col("release").alias("culprit"))
    versions = _versions(runs).withColumn(
        "_made_by", F.coalesce(F.col("_next_release"), F.col("release"))
    )
    by_key = Window.partitionBy(*KEY).orderBy("_made_by")
    repeats = versions.withColumn("_n", F.row_number().over(by_key)).filter(F.col("_n") == 2).select(
        F.col("_made_by").alias("culprit")
    )
    return collisions.unionByName(repeats).agg(F.min("culprit").alias("culprit"))


@dataclass
class Backfill:
    """A rebuilt history and the releases the fold would have refused."""

    history: DataFrame
    refused: list[str]


def backfill(typed: DataFrame, match: str = ANY_VERSION, materialized: bool = False) -> Backfill:
    """The history that folding every release, in name order, into an empty history gives.

    Versions come from one window pass partitioned by (yr, code). Refusals are
    found exactly: the first release (in name order) whose step breaks a rule
    is dropped and the pass repeats, as the fold would leave history unchanged
    at that step. Typically no release is refused and the pass runs once; the
    loop is bounded by the number of releases. ``materialized`` says ``typed``
    already reads from checkpointed files, so it is not copied again.
    """
    _check_rule(match)
    obs = typed.select("release", "yr", "code", "unit_value", "start_date", "inserted_at")
    if not materialized:
        obs = storage.cut_lineage(obs)
    refused: list[str] = []
    while True:
        active = obs.filter(~F.col("release").isin(refused)) if refused else obs
        runs = _runs(active, match)
        culprit = _first_refusal(runs).collect()[0]["culprit"]
        if culprit is None:
            return Backfill(as_history(_versions(runs)), refused)
        refused.append(culprit)


ADDED, CLOSED = "added_by", "closed_by"
OWN_START = "closes a row on its own start date"
SAME_START = "new version starts where an open row of the code starts"
REPEATED_BEFORE = "history key repeats before closing"
REPEATED_AFTER = "history key repeats after the merge"


def _versions_with_cause(history: DataFrame, obs: DataFrame, match: str) -> DataFrame:
    """The versions that merging ``obs`` in release order into ``history`` leaves.

    History rows and observations share one window over (yr, code), history first.
    A run of equal observed values acts once, where it starts: it closes the open
    rows of other values and, unless the rule finds its value held, adds a version.
    So an open history row ends at the first run of another value, which is the
    first or the second run, and an added version at the run after its own.
    Columns: the history columns, ``added_by``, ``closed_by`` (releases, null for
    what the history held or left open) and ``_own_start``, the release of a run
    that would close a row added on the same date.
    """
    staged = F.col(ADDED).isNotNull()
    rows = history.select(*schemas.HISTORY_COLUMNS, F.lit(None).cast("string").alias(ADDED)).unionByName(
        obs.select(*schemas.HISTORY_COLUMNS, F.col("release").alias(ADDED))
    )
    group = Window.partitionBy("yr", "code")
    by_code = group.orderBy(ADDED)
    by_value = Window.partitionBy("yr", "code", "unit_value")
    before = F.lag(F.when(staged, F.col("unit_value"))).over(by_code)
    runs = rows.withColumn("_before", before).filter(
        ~staged | F.col("_before").isNull() | (F.col("_before") != F.col("unit_value"))
    )
    if match == ANY_VERSION:
        held = F.coalesce(F.max(~staged).over(by_value), F.lit(False))
        earlier = F.count_if(staged).over(by_value.orderBy(ADDED).rowsBetween(Window.unboundedPreceding, -1))
        adds = ~held & (earlier == 0)
    else:
        held = F.coalesce(F.max(~staged & F.col("end_date").isNull()).over(by_value), F.lit(False))
        adds = ~(held & F.col("_before").isNull())
    run = F.struct(F.col(ADDED).alias("release"), F.col("start_date").alias("day"), "unit_value")
    marked = runs.withColumn("_adds", F.when(staged, adds)).withColumns({
        "_next": F.lead(run).over(by_code),
        "_first": F.min(F.when(staged & F.col("_before").isNull(), run)).over(group),
        "_second": F.min(F.when(staged & F.col("_before").isNotNull(), run)).over(group),
        "_last_adds": F.lag("_adds").over(by_code),
        "_last_day": F.lag(F.when(staged, F.col("start_date"))).over(by_code),
    })
    ends_old = F.when(F.col("unit_value") != F.col("_first.unit_value"), F.col("_first")).when(
        F.col("unit_value") == F.col("_first.unit_value"), F.col("_second")
    )
    ender = F.when(F.col("end_date").isNull(), F.when(staged, F.col("_next")).otherwise(ends_old))
    clash = staged & F.col("_last_adds") & (F.col("_last_day") == F.col("start_date"))
    return marked.withColumn("_ender", ender).select(
        "yr", "code", "unit_value", "start_date",
        F.coalesce("end_date", F.col("_ender.day")).alias("end_date"), "inserted_at",
        ADDED, F.col("_ender.release").alias(CLOSED), "_adds", F.when(clash, F.col(ADDED)).alias("_own_start"),
    )


def _refusals(versions: DataFrame) -> DataFrame:
    """Releases that a merge would refuse, given that all before them were merged: ``release, reason``."""
    rows = versions.filter(F.coalesce("_adds", F.lit(True)))
    own_start = versions.filter(F.col("_own_start").isNotNull()).select(F.col("_own_start").alias("release")).unionByName(
        rows.filter(F.col(ADDED).isNull() & F.col(CLOSED).isNotNull() & (F.col("start_date") == F.col("end_date")))
        .select(F.col(CLOSED).alias("release"))
    )
    same_start = Window.partitionBy("code", "start_date")
    same_key = Window.partitionBy("code", "start_date", "end_date").orderBy("_cause")
    was_open = F.col(ADDED).isNull() & (F.col("end_date").isNull() | F.col(CLOSED).isNotNull())
    keyed = (
        rows.filter(F.col("start_date").isNotNull())
        .withColumn("_cause", F.coalesce(CLOSED, ADDED))
        # An open history row stands in the way of new rows until the release that closes it.
        .withColumn("_open_for_ever", F.max(was_open & F.col(CLOSED).isNull()).over(same_start))
        .withColumn("_open_until", F.max(F.when(was_open, F.col(CLOSED))).over(same_start))
        .withColumn("_nth", F.row_number().over(same_key))
    )
    collide = F.col(ADDED).isNotNull() & (F.col("_open_for_ever") | (F.col("_open_until") >= F.col(ADDED)))
    return (
        own_start.select("release", F.lit(OWN_START).alias("reason"))
        .unionByName(keyed.filter(collide).select(F.col(ADDED).alias("release"), F.lit(SAME_START).alias("reason")))
        .unionByName(
            keyed.filter((F.col("_nth") > 1) & F.col("_cause").isNotNull())
            .select(F.col("_cause").alias("release"), F.lit(REPEATED_AFTER).alias("reason"))
        )
    )


@dataclass
class Merged:
    """Outcome of merging releases in order.

    ``rows`` holds the merged years in the history layout plus ``added_by`` and
    ``closed_by``, the releases that added and closed each row (null where the
    history already had it so). ``refused`` maps refused releases to reasons.
    """

    rows: DataFrame
    years: list[int]
    refused: dict[str, list[str]]


def merge_in_order(history: storage.YearParts, typed: DataFrame, match: str = ANY_VERSION) -> Merged:
    """Apply every release of ``typed`` to ``history``, in name order, in one window pass.

    The result equals applying them one at a time (:func:`fold_releases`), at the cost
    of one shuffle of the years they belong to. A refused release changes nothing: the
    first one found is left out and the pass repeats, so there is one more pass than
    refusals. ``typed`` should be materialized.
    """
    _check_rule(match)
    years = sorted(r["yr"] for r in typed.select("yr").distinct().collect())
    whole, start = history.whole(), history.of_years(years)
    stray = whole.filter(F.year("start_date") != F.col("yr"))
    # Keys are unique over the whole history, but rows of two years can only share one
    # if some row starts outside its year.
    scope = start if stray.isEmpty() else whole
    blocked = typed.join(repeated_key_codes(whole), "code", "left_semi").select("release").distinct()
    refused = {r["release"]: [REPEATED_BEFORE] for r in blocked.collect()}
    while True:
        active = typed.filter(~F.col("release").isin(list(refused))) if refused else typed
        versions = _versions_with_cause(scope, active, match)
        found = _refusals(versions).groupBy("release").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
        first = found.orderBy("release").limit(1).collect()
        if not first:
            kept = versions.filter(F.coalesce("_adds", F.lit(True)) & F.col("yr").isin(years))
            return Merged(kept.select(*schemas.HISTORY_COLUMNS, ADDED, CLOSED), years, refused)
        refused[first[0]["release"]] = first[0]["reasons"]


def backfill_new_codes(history: DataFrame, typed: DataFrame, match: str = ANY_VERSION) -> DataFrame:
    """The versions that codes without history in a year missed, for a history that lacks them.

    Releases are never loaded twice, so a code first billed after a release landed has
    no versions from it. ``typed`` are the staged rows of the landed releases. Returned
    are the versions that merging these into an empty history gives, for the (yr, code)
    pairs of which ``history`` has no row at all; pairs that it has are left alone.
    """
    rebuilt = backfill(typed, match).history
    pair = ["yr", "code"]
    held = history.select(*pair).join(rebuilt.select(*pair), pair, "left_semi").distinct()
    return as_history(rebuilt.join(held, pair, "left_anti"))


def repair_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history mended so that a code has at most one value on any day, and the rows set aside.

    Rows without code, value or start are set aside, with a ``reason``. A row belongs to
    the year it starts in. Of rows of one code and start the one inserted last stays
    (then an open one, then the one ending last). An end on or before the start is void.
    A version then ends where the next one of its year and code starts, unless it ended
    earlier. A history in order comes back unchanged.
    """
    missing = F.concat_ws("; ", *[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in ("code", "unit_value", "start_date")])
    by_start = Window.partitionBy("yr", "code", "start_date").orderBy(
        F.col("inserted_at").desc_nulls_last(), F.col("end_date").desc_nulls_first(), F.col("unit_value").desc()
    )
    rows = history.withColumn("_missing", missing)
    dated = rows.filter(F.col("_missing") == "").withColumn("_stored_yr", F.col("yr")).withColumn(
        "yr", F.year("start_date").cast("int")
    )
    ranked = dated.withColumn("_nth", F.row_number().over(by_start))
    next_start = F.lead("start_date").over(Window.partitionBy("yr", "code").orderBy("start_date"))
    own_end = F.when(F.col("end_date") > F.col("start_date"), F.col("end_date"))
    kept = ranked.filter(F.col("_nth") == 1).withColumn("end_date", F.least(own_end, next_start))
    replaced = ranked.filter(F.col("_nth") > 1).withColumn("yr", F.col("_stored_yr")).withColumn(
        "reason", F.lit("another row of this code and start was kept")
    )
    unusable = rows.filter(F.col("_missing") != "").withColumnRenamed("_missing", "reason")
    columns = [*schemas.HISTORY_COLUMNS, "reason"]
    return as_history(kept), unusable.select(*columns).unionByName(replaced.select(*columns))


# Expected-result SQL (DuckDB dialect) stating what repairing the stored history returns.
REPAIR_HISTORY_SQL = """
WITH ranked AS (
  SELECT * REPLACE (CAST(year(start_date) AS INTEGER) AS yr),
         row_number() OVER (PARTITION BY code, start_date
                            ORDER BY inserted_at DESC NULLS LAST, end_date IS NULL DESC, end_date DESC) AS nth
  FROM value_history WHERE code IS NOT NULL AND unit_value IS NOT NULL AND start_date IS NOT NULL
)
SELECT yr, code, unit_value, start_date,
       least(CASE WHEN end_date > start_date THEN end_date END,
             lead(start_date) OVER (PARTITION BY yr, code ORDER BY start_date)) AS end_date,
       inserted_at
FROM ranked WHERE nth = 1
"""
