"""Effective-dated history of published procedure value schedules, built on Spark.

The package finds new schedule releases in stored web pages, unpacks and parses
their zipped CSV files in parallel, works out each release's effective date,
keeps the codes an organization bills and maintains a type-2 slowly changing
dimension by incremental merge, one-pass backfill or Structured Streaming.
"""

__all__ = ["schemas"]
