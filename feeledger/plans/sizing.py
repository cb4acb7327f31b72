"""Size checks that guard broadcasts.

A side is broadcast only when it is proven small: counting at most
``max_rows + 1`` rows reads little even when the side turns out large, and a
large side falls back to the ordinary shuffle join that AQE may still convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is within ``max_rows``, else ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
