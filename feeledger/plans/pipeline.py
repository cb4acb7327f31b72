"""The job's building blocks wired to stored tables.

:class:`Sources` reads the stored tables of one folder with declared schemas;
:class:`Pipeline` derives the shared intermediate DataFrames from them
(links, catalog, parsed releases, billed codes, staging, typed staging and
the rebuilt histories). Everything is lazy except where a step must
materialize to cut lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators import catalog as cat
from feeledger.operators import charges as chg
from feeledger.operators import history as hist
from feeledger.operators import ingest
from feeledger.operators import staging as stg
from feeledger.plans import storage
from feeledger.sources import archives as arc
from feeledger.sources.landed import scan_landed
from feeledger.sources.pages import extract_links
from feeledger.sources.tables import read_named

DEFAULT_LOADED_AT = "2024-01-01 00:00:00"


class Sources:
    """The stored tables of one folder, read with their declared schemas.

    With ``as_of``, pages, archives and billing lines are those fetched, saved and
    posted up to that time; lines without a posting time are left out.
    """

    ARRIVAL = {"fee_pages": "fetched_at", "release_archives": "modification_time", "charge_detail": "posted_at"}

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        rows = read_named(self.spark, self.data_dir, name)
        if self.as_of is None or name not in self.ARRIVAL:
            return rows
        return rows.filter(F.col(self.ARRIVAL[name]) <= F.lit(self.as_of).cast("timestamp_ntz"))

    @property
    def charges(self) -> DataFrame:
        return self.table("charge_detail")

    @property
    def units(self) -> DataFrame:
        return self.table("accounting_units")

    @property
    def archives(self) -> DataFrame:
        return self.table("release_archives")

    @property
    def pages(self) -> DataFrame:
        return self.table("fee_pages")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def value_history(self) -> DataFrame:
        return self.table("value_history")


class Pipeline:
    """Shared intermediate results of the load, built on one :class:`Sources`."""

    def __init__(self, sources: Sources, loaded_at: str = DEFAULT_LOADED_AT, host: str = cat.DEFAULT_HOST,
                 release: str | None = None):
        """``release`` confines the archives that are opened to that release's."""
        self.src = sources
        self.spark = sources.spark
        self.loaded_at = loaded_at
        self.host = host
        self.release = release
        self._backfills: dict[str, hist.Backfill] = {}

    # Discovery -------------------------------------------------------------
    @cached_property
    def links(self) -> DataFrame:
        return extract_links(self.src.pages)

    @cached_property
    def classified_links(self) -> DataFrame:
        return cat.classify_links(self.links)

    @cached_property
    def catalog(self) -> DataFrame:
        kept = self.classified_links.filter(F.col("status") == "kept")
        return cat.release_catalog(kept)

    @cached_property
    def landed(self) -> DataFrame:
        return scan_landed(self.src.landed_files)

    @cached_property
    def pending(self) -> DataFrame:
        return cat.pending_releases(self.catalog, self.landed)

    @cached_property
    def discovered(self) -> DataFrame:
        return cat.discover_pending_releases(self.pending, self.src.pages, self.links, self.host)

    # Archives ----------------------------------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        archives = self.src.archives
        if self.release is not None:
            archives = arc.with_release(archives).filter(F.col("release") == self.release).drop("release")
        return arc.read_data_members(archives)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed data members, materialized once: the archives are unzipped a single time."""
        return storage.cut_lineage(ingest.parse_members(self.members))

    @cached_property
    def selected(self) -> DataFrame:
        return ingest.select_by_header(self.parsed)

    @cached_property
    def release_rows(self) -> DataFrame:
        return ingest.release_rows(self.selected)

    # Charges -----------------------------------------------------------------
    @cached_property
    def billed_codes(self) -> DataFrame:
        return chg.billed_codes(self.src.charges, self.src.units)

    # Staging -----------------------------------------------------------------
    def staged_of(self, release_rows: DataFrame) -> stg.Staged:
        return stg.stage_releases(release_rows, self.billed_codes, self.loaded_at)

    @cached_property
    def staged(self) -> stg.Staged:
        return self.staged_of(self.release_rows)

    @cached_property
    def typed(self) -> DataFrame:
        """Typed staging rows of every accepted release, materialized once."""
        return storage.cut_lineage(stg.type_staging(self.staged.rows))

    # Histories ---------------------------------------------------------------
    def backfill(self, match: str = hist.ANY_VERSION) -> hist.Backfill:
        """The rebuilt history under ``match``, computed once per pipeline and materialized."""
        if match not in self._backfills:
            result = hist.backfill(self.typed, match, materialized=True)
            self._backfills[match] = hist.Backfill(storage.cut_lineage(result.history), result.refused)
        return self._backfills[match]
