"""Anchors of stored pages, release links, catalog and pending releases, on pages built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.operators import catalog as cat
from feeledger.sources.landed import scan_landed
from feeledger.sources.pages import extract_links

LISTING = "https://fees.example.org/schedules/relative-value-files?page=0"

# A made-up listing page with the anchor shapes the parser must handle.
LISTING_HTML = """<html><head><script>var x = "<a href='/schedules/rvu99z'>";</script></head><body>
<!-- <a href="/schedules/rvu16x">old</a> -->
<a>Menu</a>
<A HREF='/files/rvu19a'>one</A>
<a class=dl href=/files/RVU16B>two</a>
<a href="/files/rvu15d">old year</a>
<a href="/files/other19">other</a>
<a href="/files/rvu2005a">far past</a>
<a href="/rvu-files/item20">item</a>
<a href="/old/rvu19b">old copy</a>
<a href="/new/rvu19b?x=1&amp;y=2">new copy</a>
<a href="/files/rvu-archive">no number</a>
<a href="/files/rvu19.1">decimal</a>
</body></html>"""


def pages_df(spark, pages):
    rows = [(i + 1, url, html, dt.datetime(2024, 1, 1 + i)) for i, (url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.FEE_PAGES)


def test_extract_links_in_document_order(spark):
    links = extract_links(pages_df(spark, [(LISTING, LISTING_HTML), ("https://fees.example.org/x", None)]))
    hrefs = [r.href for r in links.orderBy("pos").collect()]
    assert hrefs[0] == "/files/rvu19a"
    assert "/schedules/rvu99z" not in hrefs and "/schedules/rvu16x" not in hrefs
    assert "/new/rvu19b?x=1&y=2" in hrefs
    assert [r.pos for r in links.orderBy("pos").collect()] == list(range(len(hrefs)))


def test_release_rule_keeps_rejects_and_drops(spark):
    links = extract_links(pages_df(spark, [(LISTING, LISTING_HTML)]))
    classified = {r.href: (r.status, r.release) for r in cat.classify_links(links).collect()}
    assert classified["/files/rvu19a"] == ("kept", "rvu19a")
    assert classified["/files/RVU16B"] == ("kept", "RVU16B")
    assert classified["/files/rvu15d"][0] == "other"
    assert classified["/files/other19"][0] == "other"
    assert classified["/files/rvu2005a"] == ("kept", "rvu2005a")
    assert classified["/rvu-files/item20"] == ("kept", "item20")
    assert classified["/files/rvu-archive"][0] == "rejected"
    assert classified["/files/rvu19.1"][0] == "rejected"


def test_catalog_last_listing_wins_and_pending_order(spark):
    links = extract_links(pages_df(spark, [(LISTING, LISTING_HTML)]))
    kept = cat.classify_links(links).filter(F.col("status") == "kept")
    catalog = {r.release: r.href for r in cat.release_catalog(kept).collect()}
    assert catalog["rvu19b?x=1&y=2"] == "/new/rvu19b?x=1&y=2"
    landed_files = spark.createDataFrame(
        [("rvu19a.zip", 1, dt.datetime(2024, 1, 1)), ("rvu16b.zip", 1, dt.datetime(2024, 1, 1)),
         ("item20.ZIP", 1, dt.datetime(2024, 1, 1))],
        schemas.LANDED_FILES,
    )
    pending = cat.pending_releases(cat.release_catalog(kept), scan_landed(landed_files))
    ordered = [r.release for r in cat.order_releases(pending).orderBy("load_seq").collect()]
    assert ordered == sorted(ordered) and ordered[0] == "RVU16B"
    assert "rvu19a" not in ordered and "item20" in ordered


def test_scan_landed_strips_one_final_suffix(spark):
    landed_files = spark.createDataFrame(
        [("rvu19a.html.zip", 1, dt.datetime(2024, 1, 1)), ("RVU16B.zip", 1, dt.datetime(2024, 1, 1)),
         ("rvu16d.ZIP", 1, dt.datetime(2024, 1, 1)), ("a.zip.txt", 1, dt.datetime(2024, 1, 1))],
        schemas.LANDED_FILES,
    )
    assert sorted(r.release for r in scan_landed(landed_files).collect()) == ["RVU16B", "a.zip.txt", "rvu19a.html"]


def test_archive_url_is_last_zip_link(spark):
    page = '<a href="/a.zip">a</a><a href="/schedules">back</a><a href="/b.zip">b</a>'
    pages = pages_df(spark, [("https://fees.example.org/files/rvu19a", page),
                             ("https://fees.example.org/files/rvu19c", "<a href='/none'>x</a>")])
    links = extract_links(pages)
    pending = spark.createDataFrame(
        [("rvu19a", "/files/rvu19a"), ("rvu19c", "/files/rvu19c"), ("rvu19d", "/files/rvu19d")],
        "release string, href string",
    )
    resolved = {r.release: (r.zip_href, r.archive_url) for r in cat.resolve_archive_url(pending, pages, links).collect()}
    assert resolved["rvu19a"] == ("/b.zip", "https://fees.example.org/b.zip")
    assert resolved["rvu19c"] == (None, None)
    assert resolved["rvu19d"] == (None, None)


def test_landed_folder_listing(spark, scratch_dir):
    import os

    from feeledger.sources.landed import list_landed_folder

    folder = os.path.join(scratch_dir, "landed")
    os.makedirs(folder)
    for name in ("rvu19a.zip", "RVU16B.zip", "notes.txt"):
        with open(os.path.join(folder, name), "wb") as out:
            out.write(b"x")
    listing = list_landed_folder(spark, folder)
    assert sorted(r.release for r in scan_landed(listing).collect()) == ["RVU16B", "rvu19a"]


def test_schema_mismatch_is_refused(spark, scratch_dir):
    import pytest

    from feeledger.sources.tables import SchemaMismatch, read_source

    path = f"{scratch_dir}/units"
    spark.createDataFrame([(1, "x")], "au int, au_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, path, schemas.ACCOUNTING_UNITS)


def test_hrefs_of_awkward_tags(spark):
    long = "/x" * 50_000
    html = f"""<a href={long}>long</a><a title="x href='q'" href="/z">title</a>
    <a data-href="/no" href='/a&#47;b&#x2F;c&eacute;&amp;lt;&unknown;'>references</a>"""
    links = extract_links(pages_df(spark, [(LISTING, html)])).orderBy("pos").collect()
    assert [row.href for row in links] == [long, "/z", "/a/b/cé&lt;&unknown;"]
