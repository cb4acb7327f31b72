"""Named queries over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``<name>.parquet``) and returns a DataFrame. They are the library's entry
points for reports and for the job's individual steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.operators import analytics as ana
from feeledger.operators import catalog as cat
from feeledger.operators import charges as chg
from feeledger.operators import history as hist
from feeledger.operators import ingest
from feeledger.operators import staging as stg
from feeledger.plans import storage
from feeledger.plans.pipeline import DEFAULT_LOADED_AT, Pipeline, Sources
from feeledger.sources import archives as arc
from feeledger.streaming import charges as stream_charges
from feeledger.streaming import ingest as stream_ingest

DEFAULT_RELEASE = "rvu16d"
AS_OF_DAY = "2020-08-15 00:00:00"


def _pipeline(spark: SparkSession, data_dir: str, release: str | None = None) -> Pipeline:
    return Pipeline(Sources(spark, data_dir), release=release)


# Discovery ---------------------------------------------------------------------

def scan_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases already landed, from the landed folder's file names."""
    return _pipeline(spark, data_dir).landed


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor's href of the stored pages, in document order."""
    return _pipeline(spark, data_dir).links


def release_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links naming a release from 2016 on, with the release name."""
    p = _pipeline(spark, data_dir)
    return p.classified_links.filter(F.col("status") == "kept").select(
        "page_id", "pos", "fetched_at", "href", "release"
    )


def release_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One link per published release; the last listing wins."""
    return _pipeline(spark, data_dir).catalog


def pending_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published releases not landed yet."""
    return _pipeline(spark, data_dir).pending


def resolve_archive_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pending release's page and the last zip link on it."""
    p = _pipeline(spark, data_dir)
    return cat.resolve_archive_url(p.pending, p.src.pages, p.links, p.host).select(
        "release", "page_id", "zip_href", "archive_url"
    )


def order_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending releases numbered in load (code-point name) order."""
    return cat.order_releases(_pipeline(spark, data_dir).pending).select("release", "load_seq")


def discover_pending_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending releases in load order with their archive URLs."""
    return _pipeline(spark, data_dir).discovered.select("release", "href", "load_seq", "archive_url")


def missing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending releases lacking a page, a zip link or a stored archive."""
    p = _pipeline(spark, data_dir)
    return cat.missing_archives(p.discovered, p.src.archives)


def landed_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed names never published, with a case-insensitive catalog match."""
    p = _pipeline(spark, data_dir)
    return cat.landed_vs_published(p.landed, p.catalog)


def link_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors, release links and rejected links per stored page."""
    p = _pipeline(spark, data_dir)
    return cat.link_inventory(p.src.pages, p.links, p.classified_links)


# Archives ----------------------------------------------------------------------

def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every stored archive; unreadable files flagged."""
    return arc.expand_archives(Sources(spark, data_dir).archives).select(
        "release", "member_no", "member", "size", "readable"
    )


def pick_data_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive's data member."""
    return ingest.pick_data_member(arc.expand_archives(Sources(spark, data_dir).archives))


def parse_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data member as a positional grid of text cells."""
    return ingest.grid_rows(_pipeline(spark, data_dir).parsed)


def release_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each release's title."""
    return ingest.release_titles(_pipeline(spark, data_dir).parsed)


def release_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each release's effective date and where its month came from."""
    return ingest.release_effective_dates(_pipeline(spark, data_dir).parsed)


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of each release with its header record."""
    return ingest.promote_header(_pipeline(spark, data_dir).parsed)


def select_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code, modifier and value text of each data row."""
    return _pipeline(spark, data_dir).selected.drop("effective_date")


def drop_modifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows with no modifier."""
    return ingest.drop_modifier_rows(_pipeline(spark, data_dir).selected).drop("effective_date")


def release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmodified rows of every parseable release with its effective date."""
    return _pipeline(spark, data_dir).release_rows


def full_fee_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """All releases in one typed table, with modifier rows and all their values."""
    return ingest.full_fee_schedule(_pipeline(spark, data_dir).parsed)


def header_layout_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each release's column layout."""
    return ingest.header_layout_by_release(_pipeline(spark, data_dir).parsed)


def release_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, modifier, code and bad-value counts per release."""
    return ingest.release_row_counts(_pipeline(spark, data_dir).selected)


def modifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per release and modifier."""
    return ingest.modifier_summary(_pipeline(spark, data_dir).selected)


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored archives whose bytes equal another's."""
    return ingest.duplicate_archives(Sources(spark, data_dir).archives)


# Charges -----------------------------------------------------------------------

def read_charge_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing lines with declared types, marked when booked to a chosen unit."""
    src = Sources(spark, data_dir)
    return chg.mark_selected(src.charges, src.units)


def charges_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing lines booked to the chosen units."""
    src = Sources(spark, data_dir)
    return chg.charges_in_units(src.charges, src.units).select("charge_id", "code", "accounting_unit", "au_name")


def billed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes billed under the chosen units."""
    return _pipeline(spark, data_dir).billed_codes


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing lines sent more than once."""
    return chg.duplicate_charges(Sources(spark, data_dir).charges)


def clean_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing lines fit for pricing; the lines set aside are written with their reasons."""
    kept, set_aside = chg.clean_charges(Sources(spark, data_dir).charges)
    set_aside.write.parquet(f"{storage.run_folder(spark, 'clean-charges')}/set-aside")
    return kept


def nonstandard_charge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed code values that cannot match a schedule code."""
    return chg.nonstandard_charge_codes(Sources(spark, data_dir).charges)


def late_posted_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines posted more than 30 days after service, per service month."""
    return chg.late_posted_charges(Sources(spark, data_dir).charges)


def top_billed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most billed codes under the chosen units."""
    src = Sources(spark, data_dir)
    return chg.top_billed_codes(src.charges, src.units)


def approx_billed_code_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct billed codes per chosen unit."""
    src = Sources(spark, data_dir)
    return chg.approx_billed_code_count(src.charges, src.units)


def approx_top_billed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes holding at least one percent of all billing lines."""
    return chg.frequent_codes(Sources(spark, data_dir).charges)


# Staging -----------------------------------------------------------------------

def restrict_to_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release rows whose code was billed."""
    p = _pipeline(spark, data_dir)
    return stg.restrict_to_codes(p.release_rows, p.billed_codes)


def stamp_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept release rows with the run's load time."""
    p = _pipeline(spark, data_dir)
    return stg.stamp_release(stg.restrict_to_codes(p.release_rows, p.billed_codes), p.loaded_at)


def to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows in the staging layout."""
    return _pipeline(spark, data_dir).staged.rows


def stage_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of every archive, written per release to a staging table and read back."""
    p = _pipeline(spark, data_dir)
    folder = storage.run_folder(spark, "staging")
    stg.write_staging(p.staged.rows, f"{folder}/staging")
    stg.staging_rejects(p.staged).write.parquet(f"{folder}/rejects")
    return stg.read_staging(spark, f"{folder}/staging")


def type_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows typed as history candidates."""
    return _pipeline(spark, data_dir).typed


def check_unique_key_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging keys (release, code) that repeat."""
    p = _pipeline(spark, data_dir)
    return stg.check_unique_key_staging(stg.restrict_to_codes(p.release_rows, p.billed_codes))


# History -----------------------------------------------------------------------

def _release_typed(p: Pipeline, release: str) -> DataFrame:
    return p.typed.filter(F.col("release") == release)


def scd2_new_versions(spark: SparkSession, data_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Rows one release would insert into the stored history."""
    p = _pipeline(spark, data_dir, release)
    return hist.new_versions(p.src.value_history, _release_typed(p, release))


def scd2_close_versions(spark: SparkSession, data_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Stored history rows one release would close, with their new end."""
    p = _pipeline(spark, data_dir, release)
    return hist.close_versions(p.src.value_history, _release_typed(p, release))


def _merge_one(spark: SparkSession, data_dir: str, release: str, match: str) -> DataFrame:
    p = _pipeline(spark, data_dir, release)
    folder = storage.run_folder(spark, "merge")
    start = p.src.value_history
    result, _ = hist.apply_release(spark, start, p.typed, release, 1, folder, match)
    return result.whole()


def scd2_merge_release(spark: SparkSession, data_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """The stored history after merging one release (any-version rule: any held value blocks an insert)."""
    return _merge_one(spark, data_dir, release, hist.ANY_VERSION)


def scd2_merge_release_open_version(spark: SparkSession, data_dir: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """The stored history after merging one release (open-version rule: only an open row blocks an insert)."""
    return _merge_one(spark, data_dir, release, hist.OPEN_VERSION)


def scd2_backfill_any_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rebuilt in one pass from every archive (any-version rule: any held value blocks an insert)."""
    return _pipeline(spark, data_dir).backfill(hist.ANY_VERSION).history


def scd2_backfill_open_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rebuilt in one pass from every archive (open-version rule: only an open row blocks an insert)."""
    return _pipeline(spark, data_dir).backfill(hist.OPEN_VERSION).history


def publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history written as a new snapshot and read back."""
    src = Sources(spark, data_dir)
    folder = storage.run_folder(spark, "publish")
    return storage.publish_history(spark, src.value_history, folder)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored archives read as a stream and merged into the stored history."""
    src = Sources(spark, data_dir)
    p = Pipeline(src)
    folder = storage.run_folder(spark, "stream-ingest")
    stream = stream_ingest.archive_table_stream(spark, src.data_dir)
    return stream_ingest.incremental_ingest(
        spark, stream, p.billed_codes, src.value_history, folder, p.loaded_at
    )


def backfill_new_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with the versions that codes billed only later missed, as a new snapshot."""
    p = _pipeline(spark, data_dir)
    history, landed = p.src.value_history, p.landed.select("release").distinct()
    added = hist.backfill_new_codes(history, p.typed.join(landed, "release", "left_semi"))
    return storage.publish_history(spark, history.unionByName(added), storage.run_folder(spark, "new-codes"))


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history mended and written as a new snapshot, next to the rows set aside."""
    folder = storage.run_folder(spark, "repaired-history")
    repaired, set_aside = hist.repair_history(Sources(spark, data_dir).value_history)
    set_aside.write.parquet(f"{folder}/set-aside")
    return storage.publish_history(spark, repaired, folder)


def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's open rows in its latest year."""
    return ana.history_current(Sources(spark, data_dir).value_history)


def history_as_of(spark: SparkSession, data_dir: str, day: str = AS_OF_DAY) -> DataFrame:
    """Rebuilt history rows in effect on a day."""
    # Years are independent, so only the day's year is rebuilt.
    of_year = _pipeline(spark, data_dir).typed.filter(F.col("yr") == F.year(F.lit(day).cast("timestamp_ntz")))
    return ana.history_as_of(hist.backfill(of_year, hist.ANY_VERSION, materialized=True).history, day)


# Pricing and release reports ---------------------------------------------------

def _priced(p: Pipeline, units_only: bool) -> DataFrame:
    charges = p.src.charges
    if units_only:
        charges = chg.lines_in_chosen_units(charges, p.src.units)
    return ana.priced_charges(charges, p.backfill(hist.ANY_VERSION).history)


def priced_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each billing line priced with the value in effect on its service day."""
    return ana.priced_output(_priced(_pipeline(spark, data_dir), units_only=False))


def unit_rvu_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative value billed per chosen unit and service month."""
    return ana.unit_rvu_by_month(_priced(_pipeline(spark, data_dir), units_only=True))


def code_rvu_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative value billed per code and service year under the chosen units."""
    return ana.code_rvu_by_year(_priced(_pipeline(spark, data_dir), units_only=True))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of a year in which a billed code has service days but no version in effect."""
    p = _pipeline(spark, data_dir)
    lines = chg.lines_in_chosen_units(p.src.charges, p.src.units)
    return ana.history_gaps(lines, p.backfill(hist.ANY_VERSION).history)


def unit_rvu_by_quarter_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative value per chosen unit and quarter by the release in effect and the one before."""
    p = _pipeline(spark, data_dir)
    return ana.unit_rvu_by_quarter_release(chg.lines_in_chosen_units(p.src.charges, p.src.units), p.release_rows)


def restate_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's relative value moved since its month-end report."""
    p = _pipeline(spark, data_dir)
    saved = arc.with_release(p.src.archives).select("release", F.col("modification_time").alias("saved_at"))
    lines = chg.lines_in_chosen_units(p.src.charges, p.src.units)
    return ana.restated_months(lines, p.typed, saved, p.backfill(hist.ANY_VERSION).history)


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes added, dropped and revalued by each release."""
    return ana.release_diff(_pipeline(spark, data_dir).release_rows)


def release_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, dropped, changed and unchanged code counts per release."""
    return ana.release_change_counts(_pipeline(spark, data_dir).release_rows)


def code_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per (yr, code) under both merge rules."""
    p = _pipeline(spark, data_dir)
    return ana.code_version_counts(p.backfill(hist.ANY_VERSION).history, p.backfill(hist.OPEN_VERSION).history)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's first value of a year against the year before."""
    return ana.year_over_year_change(_pipeline(spark, data_dir).release_rows)


def top_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty codes whose first value changed most from 2024 to 2025."""
    return ana.top_value_changes(ana.year_over_year_change(_pipeline(spark, data_dir).release_rows))


def code_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last release listing each code."""
    return ana.code_lifecycle(_pipeline(spark, data_dir).release_rows)


def release_billed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed codes each release prices and misses."""
    p = _pipeline(spark, data_dir)
    return ana.release_billed_coverage(p.release_rows, p.billed_codes)


def unpriced_billed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed codes no release lists without modifier."""
    p = _pipeline(spark, data_dir)
    in_units = chg.charges_in_units(p.src.charges, p.src.units)
    return ana.unpriced_billed_codes(p.release_rows, in_units)


def release_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each code's values across the releases of one year."""
    return ana.release_value_drift(_pipeline(spark, data_dir).release_rows)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate value quantiles per release."""
    return ana.approx_value_quantiles(_pipeline(spark, data_dir).release_rows)


# Streams -----------------------------------------------------------------------

def billed_codes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed codes with first posting time, kept current from a stream of billing lines."""
    src = Sources(spark, data_dir)
    folder = storage.run_folder(spark, "billed-codes-stream")
    lines = stream_charges.charge_stream(spark, src.data_dir)
    return stream_charges.billed_codes_stream(spark, lines, src.units, folder)


def daily_unit_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines and quantity per chosen unit, kept current from a stream of billing lines."""
    src = Sources(spark, data_dir)
    folder = storage.run_folder(spark, "daily-unit-lines-stream")
    lines = stream_charges.charge_stream(spark, src.data_dir)
    return stream_charges.daily_unit_lines_stream(spark, lines, src.units, folder)
