"""The code paths taken when a side is too large to broadcast give the same results."""

from __future__ import annotations

from feeledger import schemas
from feeledger.operators import analytics as ana
from feeledger.operators import history as hist
from feeledger.plans import queries as q
from feeledger.plans import storage
from feeledger.plans.pipeline import Pipeline, Sources

from helpers import rows_of_spark


def test_salted_pricing_equals_broadcast_pricing(spark, sf001, monkeypatch):
    broadcast = rows_of_spark(q.priced_charges(spark, sf001))
    monkeypatch.setattr(ana, "PRICE_BROADCAST_ROWS", 0)
    plan = q.priced_charges(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert rows_of_spark(q.priced_charges(spark, sf001)) == broadcast


def test_unbroadcast_merge_steps_equal_broadcast_ones(spark, sf0001, monkeypatch):
    p = Pipeline(Sources(spark, sf0001))
    start = p.src.value_history
    order = hist.sorted_releases(hist.release_facts(p.typed))[:6]
    small, _ = hist.fold_releases(spark, start, p.typed, storage.run_folder(spark, "test-big"), order=order)
    monkeypatch.setattr(hist, "STEP_BROADCAST_ROWS", 0)
    large, _ = hist.fold_releases(spark, start, p.typed, storage.run_folder(spark, "test-big"), order=order)
    cols = schemas.HISTORY_COLUMNS
    assert rows_of_spark(large.select(cols)) == rows_of_spark(small.select(cols))
