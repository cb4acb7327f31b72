"""Pricing of billing lines against the history, checked by brute force."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from feeledger import schemas
from feeledger.operators import analytics as ana
from feeledger.plans import queries as q
from feeledger.plans.pipeline import Pipeline, Sources

from helpers import rows_of_spark


def brute_force_price(charges, versions):
    out = []
    for c in charges:
        cands = [
            v for v in versions
            if v[1] == c[5] and c[2] is not None and v[0] == c[2].year and v[3] is not None
            and v[3] <= c[2] and (v[4] is None or c[2] < v[4])
        ]
        best = max(cands, key=lambda v: (v[3], v[2]), default=None)
        value = None if best is None else best[2]
        rvu = None if value is None or c[7] is None else (value * c[7]).quantize(Decimal("0.000001"))
        out.append((c[0], c[5], c[2], c[7], value, rvu))
    return out


def test_overlapping_versions_price_with_latest_start(spark):
    d = dt.datetime
    # Made-up versions with overlaps, an inverted interval, an empty one and a second open row.
    versions = [
        (2020, "00100", Decimal("1.5"), d(2020, 1, 1), d(2020, 7, 1), d(2024, 1, 1)),
        (2020, "00100", Decimal("2.0"), d(2020, 4, 1), None, d(2024, 1, 1)),
        (2020, "00100", Decimal("3.0"), d(2020, 4, 1), d(2020, 5, 1), d(2024, 1, 1)),
        (2020, "00200", Decimal("4.0"), d(2020, 6, 1), d(2020, 2, 1), d(2024, 1, 1)),
        (2020, "00200", Decimal("5.0"), d(2020, 3, 1), d(2020, 3, 1), d(2024, 1, 1)),
        (2020, "00300", Decimal("6.0"), d(2020, 1, 1), None, d(2024, 1, 1)),
        (2020, "00300", Decimal("7.0"), d(2020, 1, 1), None, d(2023, 1, 1)),
    ]
    history = spark.createDataFrame(versions, schemas.HISTORY)
    charges = [
        (i, 1, d(2020, m, 15), d(2020, m, 20), "111111", code, None, qty, Decimal("1.00"), "s", None)
        for i, (m, code, qty) in enumerate(
            [(1, "00100", 1), (4, "00100", 2), (4, "00100", 2), (6, "00100", 1), (8, "00100", -1),
             (3, "00200", 1), (7, "00200", 1), (2, "00300", 3), (2, None, 1), (2, " 00100", 1)]
        )
    ]
    df = spark.createDataFrame(charges, schemas.CHARGE_DETAIL)
    got = rows_of_spark(ana.priced_charges(df, history).select(
        "charge_id", "code", "service_at", "quantity", "unit_value", "rvu"))
    want = sorted(brute_force_price(charges, versions), key=repr)
    assert got == sorted(((a, b, c, e, None if v is None else v.normalize(), None if r is None else r.normalize())
                          for a, b, c, e, v, r in want), key=repr)


def test_priced_charges_matches_brute_force_sql(spark, sf001, scratch_dir):
    history = Pipeline(Sources(spark, sf001)).backfill().history
    history.write.parquet(f"{scratch_dir}/history")
    con = duckdb.connect()
    sql = f"""
    WITH c AS (SELECT *, row_number() OVER () AS rid FROM read_parquet('{os.path.join(sf001, "charge_detail.parquet")}')),
    h AS (SELECT * FROM read_parquet('{scratch_dir}/history/*.parquet')),
    m AS (
      SELECT c.rid, c.charge_id, c.code, c.service_at, c.quantity, h.unit_value,
             row_number() OVER (PARTITION BY c.rid ORDER BY h.start_date DESC NULLS LAST, h.unit_value DESC NULLS LAST) AS n
      FROM c LEFT JOIN h ON h.code = c.code AND h.yr = year(c.service_at) AND h.start_date <= c.service_at
                         AND (h.end_date IS NULL OR c.service_at < h.end_date)
    )
    SELECT charge_id, code, service_at, quantity, unit_value, CAST(unit_value * quantity AS DECIMAL(38,6)) AS rvu
    FROM m WHERE n = 1
    """
    from helpers import _norm

    want = sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    assert rows_of_spark(q.priced_charges(spark, sf001)) == want


def test_release_value_drift_by_brute_force(spark):
    d = dt.datetime
    rows = [
        ("r1", 10, "00100", None, "1.50", d(2020, 1, 1)),
        ("r2", 10, "00100", None, "2.00", d(2020, 4, 1)),
        ("r3", 10, "00100", None, "1.5", d(2020, 7, 1)),
        ("r3", 11, "A0001", None, "0.00", d(2020, 7, 1)),
        ("r3", 12, None, None, "9.00", d(2020, 7, 1)),
        ("r4", 10, "00100", None, "x", d(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "release string, row_no bigint, code string, modifier string, "
                                     "raw_value string, effective_date timestamp_ntz").drop("modifier")
    got = {(r.yr, r.code): r for r in ana.release_value_drift(df).collect()}
    assert set(got) == {(2020, "00100"), (2020, "A0001")}
    r = got[(2020, "00100")]
    assert (r.releases, r.distinct_values) == (3, 2)
    assert (r.min_value, r.max_value, r.spread) == (Decimal("1.5"), Decimal("2"), Decimal("0.5"))
    assert (r.first_value, r.last_value) == (Decimal("1.5"), Decimal("1.5"))
