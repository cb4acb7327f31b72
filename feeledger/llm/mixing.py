"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.plans.sizing import broadcast_if_small
from feeledger.plans.storage import cut_lineage

#: Sources weigh in by their size to this power; below 1, small sources gain.
EXPONENT = 0.7
SEED = 20240229


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = EXPONENT) -> DataFrame:
    """How often each source's documents are to appear on average, so that sources reach their weights.

    Returns ``source``, ``n_chars`` and ``rate``. The mixture is as large as the input in
    characters. ``weights`` gives target shares by source, in any unit, and sources it
    lacks get none; by default a source's share follows its size to the power ``exponent``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("n_chars")).where("n_chars > 0")
    if weights is None:
        share = F.pow("n_chars", F.lit(exponent))
    else:
        given = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(float(v)).alias("v")) for k, v in weights.items()])
        share = F.coalesce(F.element_at(F.map_from_entries(given), F.col("source")), F.lit(0.0))
    sizes = sizes.withColumn("share", share)
    total = sizes.agg(F.sum("n_chars").alias("all_chars"), F.sum("share").alias("all_shares"))
    rate = F.col("share") / F.col("all_shares") * F.col("all_chars") / F.col("n_chars")
    return sizes.join(F.broadcast(total)).select("source", "n_chars", rate.alias("rate"))  # total is one row


def poisson_steps(rate: str) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... until what is left is below 1e-12 or so."""
    last = f"cast({rate} + 12 * sqrt({rate}) + 20 as int)"
    return F.expr(
        f"""aggregate(sequence(1, {last}),
            named_struct('log_p', -{rate}, 'steps', array(exp(-{rate}))),
            (s, k) -> named_struct(
                'log_p', s.log_p + ln({rate}) - ln(k),
                'steps', concat(s.steps, array(element_at(s.steps, -1) + exp(s.log_p + ln({rate}) - ln(k))))),
            s -> s.steps)"""
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = EXPONENT, seed: int = SEED) -> DataFrame:
    """Repeat or drop whole documents at random so that sources reach their weights, in random order.

    A document appears as often as a Poisson variable with its source's rate says. The
    variable comes from a hash of ``doc_id`` and ``text``, so a rerun gives the same
    mixture, and rows equal in both share their fate. ``copy`` numbers a document's
    appearances from 1; a column of that name is replaced. A null source is a source of
    its own. Rows of sources without any text are dropped, as they have no size to weigh.
    """
    rates = source_rates(docs, weights, exponent).where("rate > 0")
    steps = cut_lineage(rates.select(F.col("source").alias("of_source"), poisson_steps("rate").alias("steps")))
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    # The rows travel as one column, so their own column names meet no others.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"), chance.alias("chance"))
    drawn = rows.join(broadcast_if_small(steps), F.col("row.source").eqNullSafe(F.col("of_source")))
    drawn = drawn.select("row", F.size(F.filter("steps", lambda step: step <= F.col("chance"))).alias("copies")).where("copies > 0")
    copied = drawn.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    order = F.xxhash64("row.doc_id", "copy", F.lit(seed + 1))
    mixed = copied.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    return mixed.select("row.*", "copy")
