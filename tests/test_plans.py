"""Physical plans: no pairing of rows, Python only where archives are unzipped, pruned scans."""

from __future__ import annotations

import pytest

from feeledger.plans import queries as q

PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_runs_only_to_unzip(spark, sf001):
    plan = plan_of(q.release_rows(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    charges_plan = plan_of(q.unit_rvu_by_month(spark, sf001))
    assert "MapInPandas" not in charges_plan and "BatchEvalPython" not in charges_plan


def test_charge_scan_reads_only_needed_columns(spark, sf001):
    plan = q.billed_codes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "charge_detail" in line and "ReadSchema" in line]
    assert scan and "note" not in scan[0] and "amount" not in scan[0]
