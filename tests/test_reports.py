"""Reports over lines, releases and history, compared with plain Python versions of their rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.functions.text import is_decimal_text, to_value
from feeledger.operators import analytics as ana
from feeledger.operators import charges as chg
from feeledger.operators import history as hist
from feeledger.operators import ingest
from feeledger.plans import queries as q
from feeledger.plans.pipeline import Pipeline, Sources
from feeledger.sources import archives as arc

from test_history import TYPED_SCHEMA, day, texts, typed_rows
from test_ingest import make_zip


@pytest.fixture(scope="module")
def pipeline(spark, sf0001):
    return Pipeline(Sources(spark, sf0001))


@pytest.fixture(scope="module")
def booked(pipeline):
    """Billing lines of the chosen units that have a service time."""
    return chg.lines_in_chosen_units(pipeline.src.charges, pipeline.src.units).filter("service_at is not null").collect()


def test_every_unpriced_line_lies_in_one_gap(spark, sf0001, pipeline, booked):
    gaps = defaultdict(list)
    for g in q.history_gaps(spark, sf0001).collect():
        gaps[g.code].append(g)
    history = defaultdict(list)
    for h in pipeline.backfill().history.collect():
        history[h.yr, h.code].append((h.start_date, h.end_date or dt.datetime.max))
    found = defaultdict(list)
    for line in booked:
        if line.code is None:
            continue
        at = line.service_at
        priced = any(start <= at < end for start, end in history[at.year, line.code])
        inside = [g for g in gaps[line.code] if g.gap_start <= at < g.gap_end]
        assert len(inside) == (0 if priced else 1)
        for g in inside:
            found[g].append(at)
    assert len(found) == sum(map(len, gaps.values()))
    for g, times in found.items():
        assert (g.lines, g.service_days) == (len(times), len({t.date() for t in times}))
        assert g.yr == g.gap_start.year and g.gap_end <= dt.datetime(g.yr + 1, 1, 1)


def test_gaps_are_as_long_as_they_can_be(spark):
    rows = [
        (2019, "A", Decimal(1), day(2019, 3), day(2019, 5), None),
        (2019, "A", Decimal(2), day(2019, 5), day(2019, 6), None),
        (2019, "A", Decimal(3), day(2019, 9), day(2019, 8), None),  # never in effect
        (2019, "A", Decimal(4), day(2019, 10), None, None),
        (2019, "B", Decimal(4), day(2018, 10), day(2020, 2), None),
    ]
    stretches = ana.year_stretches(spark.createDataFrame(rows, schemas.HISTORY))
    gaps = sorted((r.code, r.seg_start, r.seg_end) for r in stretches.filter("is_gap").collect())
    assert gaps == [("A", day(2019, 1), day(2019, 3)), ("A", day(2019, 6), day(2019, 10))]


def test_quarters_are_priced_with_the_release_in_effect_and_the_one_before(spark, sf0001, pipeline, booked):
    values, releases = defaultdict(dict), set()
    for r in ana.comparable_rows(pipeline.release_rows).collect():
        values[r.release][r.code] = r.unit_value
        releases.add((r.effective_date, r.release))

    def in_effect(day):
        return max(((d, name) for d, name in releases if d <= day), default=(None, None))[1]

    expected = defaultdict(lambda: [0, 0, None, 0, None])
    for line in booked:
        quarter = dt.datetime(line.service_at.year, (line.service_at.month - 1) // 3 * 3 + 1, 1)
        before = dt.datetime(quarter.year - (quarter.month == 1), (quarter.month - 4) % 12 + 1, 1)
        names = in_effect(quarter), in_effect(before)
        sums = expected[line.accounting_unit, quarter, *names]
        sums[0] += 1
        sums[1] += line.quantity or 0
        for place, name in ((2, names[0]), (4, names[1])):
            value = values[name].get(line.code)
            if value is None:
                sums[3] += place == 2
            elif line.quantity is not None:
                sums[place] = (sums[place] or 0) + value * line.quantity
    rows = q.unit_rvu_by_quarter_release(spark, sf0001).collect()
    found = {
        (r.accounting_unit, r.quarter, r.release, r.previous_release):
        [r.lines, r.quantity or 0, r.rvu, r.unpriced_lines, r.previous_rvu] for r in rows
    }
    assert len(found) == len(rows) and found == dict(expected)


def test_month_ends_are_restated_from_what_was_known(spark, sf0001, pipeline):
    rows = q.restate_month_ends(spark, sf0001).collect()
    by_month = {(r.accounting_unit, r.service_month): r.rvu or 0 for r in q.unit_rvu_by_month(spark, sf0001).collect()}
    by_month = {key: rvu for key, rvu in by_month.items() if key[1] is not None}
    assert {(r.accounting_unit, r.service_month): r.current_rvu for r in rows} == by_month
    assert all(r.current_rvu == r.reported_rvu + r.late_rvu + r.revalued_rvu for r in rows)
    assert any(r.revalued_rvu for r in rows) and any(r.late_rvu for r in rows)
    month = max(r.service_month for r in rows if r.revalued_rvu)
    close = (month + dt.timedelta(32)).replace(day=1)
    saved = arc.with_release(pipeline.src.archives).filter(F.col("modification_time") < F.lit(close)).select("release")
    known = hist.backfill(pipeline.typed.join(saved, "release", "left_semi")).history
    lines = chg.lines_in_chosen_units(pipeline.src.charges, pipeline.src.units).filter(
        (F.col("service_at") >= F.lit(month)) & (F.col("service_at") < F.lit(close)) & (F.col("posted_at") < F.lit(close))
    )
    priced = ana.priced_charges(lines, known).groupBy("accounting_unit").agg(F.count("*").alias("n"), F.sum("rvu").alias("rvu"))
    expected = {r.accounting_unit: (r.n, r.rvu or 0) for r in priced.collect()}
    found = {r.accounting_unit: (r.reported_lines, r.reported_rvu) for r in rows if r.service_month == month and r.reported_lines}
    assert found == expected


def test_full_schedule_agrees_with_release_rows(spark, sf0001, pipeline):
    schedule = q.full_fee_schedule(spark, sf0001)
    columns = ["release", "row_no", "code", "work_value"]
    found = schedule.filter("modifier is null and work_value is not null").select(*columns)
    expected = pipeline.release_rows.filter(is_decimal_text(F.col("raw_value"))).select(
        "release", "row_no", "code", to_value(F.col("raw_value")).alias("work_value")
    )
    assert texts(found.collect()) == texts(expected.collect())


def test_full_schedule_picks_columns_by_name(spark):
    """Two made-up layouts: malpractice under a second RVU, and under its own name."""
    files = {
        "a": ("HCPCS,MOD,DESCRIPTION,RVU,PE RVU NF,PE RVU F,RVU,TOTAL NF,TOTAL F", '00100,26,"Visit, short",1,2,3,4,x,'),
        "b": ("TOTAL F,MP RVU,RVU,MOD,HCPCS", "7,,5.0000005,,00100"),
    }
    archives = [
        (f"/{name}.zip", None, 1, make_zip([("RVU19_JAN.csv", "\n".join([",,2019 January", *["-"] * 8, *rows, "End of file"]).encode())]))
        for name, rows in files.items()
    ]
    parsed = ingest.parse_members(arc.read_data_members(spark.createDataFrame(archives, schemas.RELEASE_ARCHIVES)))
    rows = [tuple(r) for r in ingest.full_fee_schedule(parsed).drop("effective_date").orderBy("release").collect()]
    number = lambda x: Decimal(x).quantize(Decimal("0.000001"))
    assert rows == [
        ("a", 10, "00100", "26", "Visit, short", number(1), number(2), number(3), number(4), None, None),
        ("b", 10, "00100", None, None, Decimal("5.000001"), None, None, None, None, number(7)),
    ]


def test_only_codes_without_a_row_in_the_year_are_filled_in(spark):
    releases = [
        ("r1", day(2019, 1), {"00100": "1", "00200": "5"}),
        ("r2", day(2019, 4), {"00100": "2", "00200": "6"}),
        ("r3", day(2020, 1), {"00100": "2"}),
    ]
    held = [(2019, "00100", Decimal(9), day(2019, 1), day(2019, 2), None)]
    added = hist.backfill_new_codes(spark.createDataFrame(held, schemas.HISTORY),
                                    spark.createDataFrame(typed_rows(releases), TYPED_SCHEMA))
    assert sorted((r.yr, r.code, int(r.unit_value), r.end_date) for r in added.collect()) == [
        (2019, "00200", 5, day(2019, 4)), (2019, "00200", 6, None), (2020, "00100", 2, None)
    ]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_clean_lines_and_those_set_aside_are_all_distinct_lines(spark, request, folder):
    charges = Sources(spark, request.getfixturevalue(folder)).charges
    kept, set_aside = chg.clean_charges(charges)
    assert not set_aside.filter("reason = ''").head(1)
    trimmed = charges.withColumn("code", F.nullif(F.trim("code"), F.lit(""))).distinct()
    assert texts(kept.unionByName(set_aside.drop("reason")).collect()) == texts(trimmed.collect())
    again, none = chg.clean_charges(kept)
    assert none.isEmpty() and again.count() == kept.count() and again.exceptAll(kept).isEmpty()
