"""Reports compared with SQL over the results they build on."""

from __future__ import annotations

import os

import duckdb
import pytest

from feeledger.operators import analytics as ana
from feeledger.operators import history as hist
from feeledger.operators import report_sql as sql
from feeledger.plans import queries as q
from feeledger.plans.pipeline import Pipeline, Sources

from helpers import TABLES, _norm, rows_of_spark


@pytest.fixture(scope="module")
def database(spark, sf0001):
    p = Pipeline(Sources(spark, sf0001))
    views = {
        "data_rows": p.selected, "release_rows": p.release_rows, "comparable": ana.comparable_rows(p.release_rows),
        "rebuilt": p.backfill(hist.ANY_VERSION).history, "rebuilt_open": p.backfill(hist.OPEN_VERSION).history,
        "links": p.links, "classified": p.classified_links, "catalog": p.catalog, "landed": p.landed, "discovered": p.discovered,
    }
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf0001, name)}.parquet')")
    for name, rows in views.items():
        con.register(f"_{name}", rows.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM _{name}")
    return con


CASES = {
    q.landed_vs_published: sql.LANDED_VS_PUBLISHED_SQL,
    q.link_inventory: sql.LINK_INVENTORY_SQL,
    q.missing_archives: sql.MISSING_ARCHIVES_SQL,
    q.release_row_counts: sql.RELEASE_ROW_COUNTS_SQL,
    q.modifier_summary: sql.MODIFIER_SUMMARY_SQL,
    q.duplicate_archives: sql.DUPLICATE_ARCHIVES_SQL,
    q.history_as_of: sql.HISTORY_AS_OF_SQL,
    q.code_rvu_by_year: sql.CODE_RVU_BY_YEAR_SQL,
    q.release_diff: sql.RELEASE_DIFF_SQL,
    q.code_version_counts: sql.CODE_VERSION_COUNTS_SQL,
    q.year_over_year_change: sql.YEAR_OVER_YEAR_CHANGE_SQL,
    q.code_lifecycle: sql.CODE_LIFECYCLE_SQL,
    q.release_billed_coverage: sql.RELEASE_BILLED_COVERAGE_SQL,
    q.unpriced_billed_codes: sql.UNPRICED_BILLED_CODES_SQL,
}


@pytest.mark.parametrize("query", CASES, ids=lambda f: f.__name__)
def test_report_equals_its_sql(spark, sf0001, database, query):
    expected = sorted((tuple(map(_norm, row)) for row in database.execute(CASES[query]).fetchall()), key=repr)
    assert rows_of_spark(query(spark, sf0001)) == expected and expected


def test_change_counts_and_top_changes_follow_from_the_lists(spark, sf0001, database):
    changes = {}
    for row in q.release_diff(spark, sf0001).collect():
        changes[row.release, row.change] = changes.get((row.release, row.change), 0) + 1
    for row in q.release_change_counts(spark, sf0001).collect():
        assert [row.added, row.dropped, row.changed] == [changes.get((row.release, c), 0) for c in ("added", "dropped", "changed")]
        listed = database.execute("SELECT count(*) FROM comparable WHERE release = ?", [row.release]).fetchone()[0]
        assert row.added + row.changed + row.unchanged == listed
    latest = [r for r in q.year_over_year_change(spark, sf0001).collect() if r.yr == 2025]
    expected = sorted((-abs(r.change), r.code) for r in latest)[:20]
    assert [(-abs(r.change), r.code) for r in q.top_value_changes(spark, sf0001).orderBy("rank").collect()] == expected


def test_estimates_are_close(spark, sf0001, database):
    exact = dict(database.execute(
        "SELECT accounting_unit, count(DISTINCT code) FROM charge_detail WHERE accounting_unit IN (SELECT au FROM accounting_units) "
        "AND code IS NOT NULL GROUP BY 1").fetchall())
    found = {r.accounting_unit: r.codes for r in q.approx_billed_code_count(spark, sf0001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[u] - n) <= max(1, 0.05 * n) for u, n in exact.items())
    for r in q.approx_value_quantiles(spark, sf0001).collect():
        values = [float(v) for v, in database.execute(
            "SELECT try_cast(raw_value AS DECIMAL(38, 6)) AS v FROM release_rows WHERE release = ? AND v IS NOT NULL ORDER BY v",
            [r.release]).fetchall()]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(v < value for v in values) <= share * len(values) + 1 <= sum(v <= value for v in values) + 2
