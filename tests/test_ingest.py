"""Archives, CSV records, effective dates, header selection and staging, on archives built here."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.functions.text import csv_cells
from feeledger.operators import ingest
from feeledger.operators import staging as stg
from feeledger.sources import archives as arc

# A made-up release file in the published layout: title in the third cell of
# row 0, notes, header on record 9 naming RVU twice, then data and a closing line.
RELEASE_CSV = "\r\n".join([
    ',,2019 Fee Schedule January Release,,',
    ',,note 1 – sample,,',
    ',,note 2,,',
    ',,note 3,,',
    ',,,,',
    ',,note 5,,',
    ',,note 6,,',
    ',,,,',
    ',,,FIRST,MP',
    'HCPCS,MOD,DESCRIPTION,RVU,RVU',
    '00100,,"Visit, short",1.50,0.10',
    '00100,26,"Visit, short",0.90,0.05',
    'A0001,,Café test,0.00,0.00',
    '00300,,Never billed,2.25,0.20',
    '00400,TC,Modifier only,3.00,0.30',
    '00500, ,Space modifier,1.00,0.10',
    '00600,NA,Null token modifier,1.25,0.10',
    '00700,,"Quoted ""name""\r\nover two lines",4.00,0.10',
    '00800,,Empty value,,0.10',
    'End of file,,,,',
    '',
])


def make_zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def archives_df(spark, files: dict[str, bytes]):
    rows = [(f"file:/landing/{name}", dt.datetime(2020, 1, 1), len(data), data) for name, data in files.items()]
    return spark.createDataFrame(rows, schemas.RELEASE_ARCHIVES)


@pytest.fixture(scope="module")
def parsed(spark):
    good = make_zip([("readme.txt", b"x"), ("RVU.CSV", b"no"), ("SCHEDRVU19_JAN.csv", RELEASE_CSV.encode("cp1252")),
                     ("rvu_b.csv", b"late")])
    files = {
        "rvu19a.zip": good,
        "rvu19b.zip": b"<html>not a zip</html>",
        "rvu19c.zip": make_zip([("notes.txt", b"nothing here")]),
        "rvu19d.zip": good[: len(good) // 2],
    }
    return ingest.parse_members(arc.read_data_members(archives_df(spark, files))).cache()


def test_member_listing_and_pick(spark):
    data = make_zip([("readme.txt", b"x"), ("RVU.CSV", b"no"), ("rvu_a.csv", b"a"), ("rvu_b.csv", b"b")])
    listing = arc.expand_archives(archives_df(spark, {"rvu19a.zip": data, "bad.zip": b"nope"}))
    rows = {(r.release, r.member_no): (r.member, r.readable) for r in listing.collect()}
    assert rows[("rvu19a", 2)] == ("rvu_a.csv", True)
    assert rows[("bad", None)] == (None, False)
    picked = ingest.pick_data_member(listing).collect()
    assert [(r.release, r.member_no, r.member) for r in picked] == [("rvu19a", 2, "rvu_a.csv")]


def test_problems_of_bad_archives(parsed):
    problems = {r.release: r.problem for r in parsed.collect()}
    assert problems["rvu19a"] is None
    assert problems["rvu19b"] == "not a zip"
    assert problems["rvu19c"] == "no data member"
    assert problems["rvu19d"] == "not a zip"


def test_records_cells_and_dates(parsed):
    good = parsed.filter(F.col("release") == "rvu19a").collect()[0]
    assert good.title == "2019 Fee Schedule January Release"
    assert good.effective_date == dt.datetime(2019, 1, 1)
    assert good.month_source == "title"
    assert (good.code_pos, good.mod_pos, good.value_pos) == (1, 2, 4)
    assert good.records[1] == ",,note 1 – sample,,"


def test_select_by_header_rules(parsed):
    rows = {r.code: r for r in ingest.select_by_header(parsed).collect()}
    assert rows["A0001"].raw_value == "0.00"
    assert rows["00500"].modifier == " "
    assert rows["00600"].modifier is None
    assert rows["00800"].raw_value is None
    kept = {r.code for r in ingest.drop_modifier_rows(ingest.select_by_header(parsed)).collect()}
    assert {"00100", "A0001", "00300", "00600", "00700", "00800"} <= kept
    assert "00400" not in kept and "00500" not in kept


def test_quoted_field_spanning_lines(spark, parsed):
    grid = ingest.grid_rows(parsed).filter(F.col("release") == "rvu19a")
    cells = {r.cells[0]: r.cells for r in grid.collect() if r.cells}
    assert cells["00700"][2] == 'Quoted "name"\r\nover two lines'
    assert cells["00100"][2] == "Visit, short"


def test_staging_of_billed_codes(spark, parsed):
    billed = spark.createDataFrame([("00100",), ("A0001",), ("00400",), ("99999",), ("00800",)], "code string")
    staged = stg.stage_releases(ingest.release_rows(ingest.select_by_header(parsed)), billed, "2024-01-01 00:00:00")
    rows = sorted((r.code, r.raw_value, r.effective_date, r.inserted_at) for r in staged.rows.collect())
    assert rows == [
        ("00100", "1.50", "2019-01-01 00:00:00.000000", "2024-01-01 00:00:00.000000"),
        ("A0001", "0.00", "2019-01-01 00:00:00.000000", "2024-01-01 00:00:00.000000"),
    ]
    assert [(r.code, r.reason) for r in staged.rejected_rows.collect()] == [("00800", "null value")]


def test_repeated_code_refuses_the_release(spark):
    csv = RELEASE_CSV.replace("00300,,Never billed", "00100,,Listed twice")
    data = make_zip([("SCHEDRVU19_JAN.csv", csv.encode("cp1252"))])
    parsed = ingest.parse_members(arc.read_data_members(archives_df(spark, {"rvu19a.zip": data})))
    billed = spark.createDataFrame([("00100",), ("A0001",)], "code string")
    staged = stg.stage_releases(ingest.release_rows(ingest.select_by_header(parsed)), billed, "2024-01-01 00:00:00")
    assert staged.rows.count() == 0
    assert [(r.release, r.code) for r in staged.refused_releases.collect()] == [("rvu19a", "00100")]


@pytest.mark.parametrize(
    "title,member,expected",
    [
        ("2019 Schedule January Release", "RVU19_JUL.csv", dt.datetime(2019, 1, 1)),
        ("2020 Schedule OCTOBER release", "RVU20.csv", dt.datetime(2020, 10, 1)),
        ("2021 Schedule", "RVU21_JUL.csv", dt.datetime(2021, 7, 1)),
        ("2021 Schedule April, Release", "RVU21_Jul.csv", dt.datetime(2021, 7, 1)),
        ("2022 April update of January", "RVU22.csv", dt.datetime(2022, 4, 1)),
        ("Schedule January Release", "RVU22_JAN.csv", None),
        ("2022 Schedule", "RVU22.csv", None),
        ("2019.5 Schedule January", "RVU19_JAN.csv", None),
    ],
)
def test_effective_dates(spark, title, member, expected):
    csv = RELEASE_CSV.replace("2019 Fee Schedule January Release", f'"{title}"')
    data = make_zip([(member, csv.encode("cp1252"))])
    parsed = ingest.parse_members(arc.read_data_members(archives_df(spark, {"rvu.zip": data})))
    assert parsed.collect()[0].effective_date == expected


def test_one_value_column_and_reordered_columns(spark):
    preamble = RELEASE_CSV.split("\r\n")[:9]
    csv = "\r\n".join(preamble + [
        "DESCRIPTION,MOD,HCPCS,RVU,MP RVU",
        "Visit,,00100,1.50,0.10",
        "Cafe,,A0001,0.00,0.00",
        "Twin,26,00100,0.90,0.05",
        "",
    ])
    data = make_zip([("SCHEDRVU19_JAN.csv", csv.encode("cp1252"))])
    parsed = ingest.parse_members(arc.read_data_members(archives_df(spark, {"rvu19a.zip": data})))
    layout = ingest.header_layout_by_release(parsed).collect()[0]
    assert (layout.code_pos, layout.mod_pos, layout.value_pos, layout.value_columns) == (3, 2, 4, 1)
    rows = {r.code: r.raw_value for r in ingest.release_rows(ingest.select_by_header(parsed)).collect()}
    assert rows == {"00100": "1.50", "A0001": "0.00"}


def test_a_quote_inside_an_unquoted_field_is_text(spark):
    # A made-up file with inch marks, a quoted line break and a blank line.
    text = '1,5" tube,a\r\n2,6" tube,b\r\n\r\n3,"x, ""y""\r\nz",c\r\n,,\r\n'
    [records] = arc.record_blocks(iter([text]), 100)
    rows = spark.createDataFrame([(record,) for record in records], "record string").coalesce(1)
    cells = [row[0] for row in rows.select(csv_cells(F.col("record"))).collect()]
    assert cells == [["1", '5" tube', "a"], ["2", '6" tube', "b"], ["3", 'x, "y"\r\nz', "c"], ["", "", ""]]


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_records_do_not_depend_on_how_a_text_is_cut(size):
    # Made-up rows: quoted line breaks, doubled quotes, inch marks, and a quote that is never closed.
    rows = ['1,"a\r\nb",2', '5" tube,x', '"q ""r"" s",""', ",,", '"x",7" y'] * 3
    for text in ("\r\n".join(rows), "\n\n".join(rows) + "\n", "\n".join([*rows, '"open,1', "2,3"]), ""):
        parts = [text[i : i + size] for i in range(0, len(text), size)]
        found = [record for block in arc.record_blocks(iter(parts), size) for record in block]
        assert found == arc.RECORD.findall(text)


def test_long_members_come_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(arc, "BLOCK_CHARS", 500)
    codes = [f"{n:05d}" for n in range(400)]
    csv = RELEASE_CSV.replace("End of file,,,,", "\r\n".join(f"{code},,More,1.25,0" for code in codes))
    members = arc.read_data_members(archives_df(spark, {"rvu19a.zip": make_zip([("SCHEDRVU19_JAN.csv", csv.encode("cp1252"))])}))
    parsed = ingest.parse_members(members).cache()
    assert parsed.count() > 10 and max(len(r.records) for r in parsed.collect()) < 60
    assert ingest.release_titles(parsed).count() == ingest.header_layout_by_release(parsed).count() == 1
    rows = ingest.select_by_header(parsed).orderBy("row_no").collect()
    assert [r.row_no for r in rows] == list(range(10, 10 + len(rows)))
    assert [r.code for r in rows][-400:] == codes and rows[-1].raw_value == "1.25"


def test_a_member_without_records_has_no_title(spark):
    parsed = ingest.parse_members(arc.read_data_members(archives_df(spark, {"rvu19a.zip": make_zip([("RVU.csv", b"\r\n")])})))
    assert ingest.release_titles(parsed).isEmpty()
    assert "too short: no header record" in [r.reason for r in ingest.release_problems(parsed).collect()]


def test_unreadable_members_are_reported(spark):
    whole = make_zip([("SCHEDRVU19_JAN.csv", RELEASE_CSV.encode("cp1252") * 20)])
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("SCHEDRVU19_JAN.csv", RELEASE_CSV.encode("cp1252") * 20)
    # Made-up damage: bytes overwritten inside the compressed member, and the encryption flag set.
    damaged = bytearray(buf.getvalue())
    damaged[60:90] = b"\xff" * 30
    encrypted = bytearray(whole)
    encrypted[6] |= 1
    encrypted[whole.rindex(b"PK\x01\x02") + 8] |= 1
    rows = [(f"/l/{name}.zip", dt.datetime(2020, 1, 1), len(data), bytes(data))
            for name, data in [("a", whole), ("b", damaged), ("c", encrypted)]]
    found = arc.read_data_members(spark.createDataFrame(rows, schemas.RELEASE_ARCHIVES)).orderBy("release").collect()
    assert [row.problem is None for row in found] == [True, False, False]
    assert all(row.problem.startswith("unreadable member") for row in found[1:])
