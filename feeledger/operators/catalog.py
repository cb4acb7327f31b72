"""Release discovery: release links of listing pages, the catalog, pending work.

Listing pages are few and small; the anchor table they give is joined only to
other per-release tables (one row per release), which adaptive execution
broadcasts once their measured size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feeledger.functions.text import file_name, first_number

DEFAULT_HOST = "https://fees.example.org"
LISTING_PATH = "/schedules/relative-value-files"
RELEASE_TOKEN = "RVU"
FIRST_YEAR_AFTER = 15
ZIP_TOKEN = ".zip"


def classify_links(links: DataFrame, token: str = RELEASE_TOKEN, after: int = FIRST_YEAR_AFTER,
                   listing_path: str = LISTING_PATH) -> DataFrame:
    """Listing-page links with ``status`` kept, rejected or other, and the release name.

    A link is a candidate when its upper-cased ``href`` holds ``token``. Its last
    ``/`` segment is the release name; the segment's first number must be an
    integer above ``after`` (``2005`` passes). A candidate with no number or a
    decimal one is rejected; one with a small integer is simply not a release.
    """
    listing = links.filter(F.col("url").contains(listing_path))
    segment = F.substring_index(F.col("href"), "/", -1)
    number = first_number(segment)
    integer = number.rlike(r"^\d+$")
    big = (F.length(F.regexp_replace(number, "^0+", "")) > 9) | (
        number.try_cast("long") > F.lit(after)
    )
    candidate = F.upper(F.col("href")).contains(token.upper())
    status = (
        F.when(~candidate, F.lit("other"))
        .when(number.isNull(), F.lit("rejected"))
        .when(~integer, F.lit("rejected"))
        .when(big, F.lit("kept"))
        .otherwise(F.lit("other"))
    )
    reason = (
        F.when(candidate & number.isNull(), F.lit("no number in last segment"))
        .when(candidate & ~integer, F.lit("decimal number in last segment"))
    )
    return listing.select(
        "page_id", "url", "pos", "fetched_at", "href",
        segment.alias("release"), status.alias("status"), reason.alias("reason"),
    )


def release_links(links: DataFrame, **rule) -> DataFrame:
    """Kept release links. Columns: ``page_id, pos, fetched_at, href, release``."""
    return classify_links(links, **rule).filter(F.col("status") == "kept").select(
        "page_id", "pos", "fetched_at", "href", "release"
    )


def release_catalog(kept: DataFrame) -> DataFrame:
    """One link per release name (exact case): the latest by fetch time, then URL, then position.

    ``kept`` holds kept links with their page ``url`` (see :func:`classify_links`).
    Columns: ``release, href``.
    """
    latest = F.max_by(F.col("href"), F.struct("fetched_at", "url", "pos"))
    return kept.groupBy("release").agg(latest.alias("href"))


def pending_releases(catalog: DataFrame, landed: DataFrame) -> DataFrame:
    """Catalog releases whose name equals no landed release exactly (case counts)."""
    return catalog.join(landed.select("release"), "release", "left_anti")


def order_releases(pending: DataFrame) -> DataFrame:
    """``load_seq`` 1, 2, ... in code-point order of release name.

    The window has no partition key: it sees one row per pending release,
    a list bounded by the publisher's catalog.
    """
    return pending.withColumn(
        "load_seq", F.row_number().over(Window.orderBy("release")).cast("int")
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """One stored page per URL, the latest fetched. Columns: ``url, page_id``."""
    return pages.groupBy("url").agg(
        F.max_by(F.col("page_id"), F.struct("fetched_at", "page_id")).alias("page_id")
    )


def zip_links(links: DataFrame, token: str = ZIP_TOKEN) -> DataFrame:
    """Each page's last link (document order) whose href holds ``token``. Columns: ``page_id, zip_href``."""
    return links.filter(F.col("href").contains(token)).groupBy("page_id").agg(
        F.max_by(F.col("href"), F.col("pos")).alias("zip_href")
    )


def resolve_archive_url(pending: DataFrame, pages: DataFrame, links: DataFrame,
                        host: str = DEFAULT_HOST) -> DataFrame:
    """Each pending release's page (host + href, latest fetch) and the last zip link on it.

    Columns: ``release, page_id, zip_href, archive_url`` (nulls when the page or
    its zip link is missing).
    """
    with_url = pending.withColumn("url", F.concat(F.lit(host), F.col("href")))
    paged = with_url.join(latest_pages(pages), "url", "left")
    resolved = paged.join(zip_links(links), "page_id", "left")
    return resolved.select(
        "release",
        "page_id",
        "zip_href",
        F.when(F.col("zip_href").isNotNull(), F.concat(F.lit(host), F.col("zip_href"))).alias("archive_url"),
        "href",
    )


def discover_pending_releases(pending: DataFrame, pages: DataFrame, links: DataFrame,
                              host: str = DEFAULT_HOST) -> DataFrame:
    """Pending releases in load order with their archive URLs.

    Columns: ``release, href, load_seq, archive_url, page_id``.
    """
    ordered = order_releases(pending)
    resolved = resolve_archive_url(pending, pages, links, host).drop("href")
    return ordered.join(resolved, "release", "left").select(
        "release", "href", "load_seq", "archive_url", "page_id"
    )


def archive_names(archives: DataFrame) -> DataFrame:
    """File names of stored archives. Columns: ``file_name, path``."""
    return archives.select(file_name(F.col("path")).alias("file_name"), "path")


def missing_archives(discovered: DataFrame, archives: DataFrame) -> DataFrame:
    """Pending releases that cannot load: ``no_page``, ``no_zip_link`` or ``no_archive``."""
    stored = archive_names(archives).select("file_name").distinct()
    wanted = discovered.withColumn("file_name", F.concat(F.col("release"), F.lit(ZIP_TOKEN)))
    checked = wanted.join(stored.withColumn("_stored", F.lit(True)), "file_name", "left")
    reason = (
        F.when(F.col("page_id").isNull(), F.lit("no_page"))
        .when(F.col("archive_url").isNull(), F.lit("no_zip_link"))
        .when(F.col("_stored").isNull(), F.lit("no_archive"))
    )
    return checked.select("release", reason.alias("reason")).filter(F.col("reason").isNotNull())


def loadable_archives(discovered: DataFrame, archives: DataFrame) -> DataFrame:
    """Archives of pending releases that have an archive URL, matched on
    ``release + '.zip'`` equal to the stored file name. Columns: archive columns plus ``load_seq``."""
    wanted = discovered.filter(F.col("archive_url").isNotNull()).select(
        F.concat(F.col("release"), F.lit(ZIP_TOKEN)).alias("_file"), "load_seq"
    )
    return archives.join(wanted, file_name(archives["path"]) == wanted["_file"], "inner").drop("_file")


def landed_vs_published(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed releases that equal no catalog name, with the catalog name equal
    ignoring case (``case_match``), if any. Columns: ``release, file_name, case_match``."""
    unmatched = landed.join(catalog.select("release"), "release", "left_anti")
    folded = catalog.groupBy(F.lower("release").alias("_lower")).agg(F.min("release").alias("case_match"))
    return unmatched.join(folded, F.lower(unmatched["release"]) == folded["_lower"], "left").select(
        "release", "file_name", "case_match"
    )


def link_inventory(pages: DataFrame, links: DataFrame, classified: DataFrame) -> DataFrame:
    """Per stored page: anchors, kept and rejected release links, and whether it was fetched."""
    anchors = links.groupBy("page_id").agg(F.count(F.lit(1)).alias("anchors"))
    kinds = classified.groupBy("page_id").agg(
        F.count_if(F.col("status") == "kept").alias("release_links"),
        F.count_if(F.col("status") == "rejected").alias("rejected_links"),
    )
    joined = pages.select("page_id", "url", F.col("html").isNotNull().alias("fetched")).join(
        anchors, "page_id", "left"
    ).join(kinds, "page_id", "left")
    return joined.select(
        "page_id",
        "url",
        "fetched",
        F.coalesce("anchors", F.lit(0)).cast("long").alias("anchors"),
        F.coalesce("release_links", F.lit(0)).cast("long").alias("release_links"),
        F.coalesce("rejected_links", F.lit(0)).cast("long").alias("rejected_links"),
    )
