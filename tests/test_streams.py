"""Streaming jobs: results after a stop and restart equal one batch run; retries apply nothing twice."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.operators import charges as chg
from feeledger.operators import history as hist
from feeledger.operators import ingest
from feeledger.operators import staging as stg
from feeledger.plans import storage
from feeledger.sources import archives as arc
from feeledger.streaming import charges as stream_charges
from feeledger.streaming import ingest as stream_ingest

from test_ingest import RELEASE_CSV, make_zip


def charge_rows(start_id, n, unit="111111", code="00100", day=1):
    return [
        (start_id + i, 1, dt.datetime(2020, 1, day), dt.datetime(2020, 1, day, 5), unit if i % 3 else None,
         code if i % 4 else " 00100", None, 1, Decimal("1.00"), "sys", None)
        for i in range(n)
    ]


def test_charge_streams_resume_without_double_counting(spark, scratch_dir):
    units = spark.createDataFrame(
        [("111111", "Unit", "Dept", dt.datetime(2020, 1, 1)), ("111111", "Unit", "Dept", dt.datetime(2020, 1, 1))],
        schemas.ACCOUNTING_UNITS,
    )
    landing = f"{scratch_dir}/lines"
    batches = [charge_rows(0, 10, day=1), charge_rows(100, 7, day=2), charge_rows(200, 5, day=1)]
    spark.createDataFrame(batches[0], schemas.CHARGE_DETAIL).coalesce(1).write.parquet(landing)
    job = f"{scratch_dir}/daily"
    stream = stream_charges.file_stream(spark, landing, schemas.CHARGE_DETAIL, 1)
    stream_charges.daily_unit_lines_stream(spark, stream, units, job)
    for rows in batches[1:]:
        spark.createDataFrame(rows, schemas.CHARGE_DETAIL).coalesce(1).write.mode("append").parquet(landing)
    stream = stream_charges.file_stream(spark, landing, schemas.CHARGE_DETAIL, 1)
    resumed = stream_charges.daily_unit_lines_stream(spark, stream, units, job)

    everything = spark.createDataFrame([r for b in batches for r in b], schemas.CHARGE_DETAIL)
    booked = chg.lines_in_chosen_units(everything, units)
    expected = booked.groupBy("accounting_unit", F.to_timestamp_ntz(F.to_date("posted_at")).alias("posted_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("long")).alias("quantity")
    )
    assert sorted(resumed.collect()) == sorted(expected.collect())

    codes_job = f"{scratch_dir}/codes"
    stream = stream_charges.file_stream(spark, landing, schemas.CHARGE_DETAIL, 1)
    first = stream_charges.billed_codes_stream(spark, stream, units, codes_job)
    assert sorted(r.code for r in first.collect()) == sorted(r.code for r in chg.billed_codes(everything, units).collect())


def _typed_of(spark, folder, codes):
    archives = spark.read.format("binaryFile").load(folder).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content"
    )
    parsed = ingest.parse_members(arc.read_data_members(archives))
    staged = stg.stage_releases(ingest.release_rows(ingest.select_by_header(parsed)), codes, "2024-01-01 00:00:00")
    return storage.cut_lineage(stg.type_staging(staged.rows))


def _archive(title: str, member: str, value: str) -> bytes:
    csv = RELEASE_CSV.replace("2019 Fee Schedule January Release", title).replace("00100,,\"Visit, short\",1.50",
                                                                                  f"00100,,\"Visit, short\",{value}")
    return make_zip([(member, csv.encode("cp1252"))])


@pytest.mark.parametrize("late_first", [False, True])
def test_incremental_ingest_restart_equals_batch_fold(spark, scratch_dir, late_first):
    codes = spark.createDataFrame([("00100",), ("A0001",)], "code string")
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    files = [
        ("rvu19a.zip", _archive("2019 Schedule January", "SCHEDRVU19_JAN.csv", "1.50")),
        ("rvu19b.zip", _archive("2019 Schedule April", "SCHEDRVU19_APR.csv", "2.00")),
        ("rvu19c.zip", _archive("2019 Schedule July", "SCHEDRVU19_JUL.csv", "1.5")),
    ]
    for i, (name, data) in enumerate(reversed(files) if late_first else files):
        path = f"{landing}/{name}"
        with open(path, "wb") as out:
            out.write(data)
        os.utime(path, (1_600_000_000 + i * 100, 1_600_000_000 + i * 100))
        if i == 1:
            # Stop after the first two archives, then restart with the third present.
            start = spark.createDataFrame([], schemas.HISTORY)
            job = f"{scratch_dir}/job"
            stream = stream_ingest.archive_folder_stream(spark, landing, 1)
            stream_ingest.incremental_ingest(spark, stream, codes, start, job, "2024-01-01 00:00:00")
    stream = stream_ingest.archive_folder_stream(spark, landing, 1)
    final = stream_ingest.incremental_ingest(spark, stream, codes, start, job, "2024-01-01 00:00:00")

    typed = _typed_of(spark, landing, codes)
    folded, _ = hist.fold_releases(spark, start, typed, storage.run_folder(spark, "test-stream-fold"))
    cols = schemas.HISTORY_COLUMNS
    assert sorted(final.select(cols).collect()) == sorted(folded.select(cols).collect())
    assert final.filter(F.col("code") == "00100").count() == 2


def test_retried_batch_applies_nothing_twice(spark, scratch_dir):
    codes = spark.createDataFrame([("00100",)], "code string")
    batch = spark.createDataFrame(
        [("file:/landing/rvu19a.zip", dt.datetime(2020, 1, 1), 1, _archive("2019 Schedule January", "SCHEDRVU19_JAN.csv", "1.50")),
         ("file:/landing/rvu19b.zip", dt.datetime(2020, 1, 1), 1, _archive("2019 Schedule April", "SCHEDRVU19_APR.csv", "2"))],
        schemas.RELEASE_ARCHIVES,
    )
    start = spark.createDataFrame([], schemas.HISTORY)
    job = f"{scratch_dir}/job"
    process = stream_ingest._processor(spark, storage.cut_lineage(codes), start, job, "2024-01-01 00:00:00",
                                       hist.ANY_VERSION)
    process(batch, 0)
    once = stream_ingest.current_history(spark, job, start).collect()
    process(batch, 0)
    twice = stream_ingest.current_history(spark, job, start).collect()
    assert sorted(once) == sorted(twice)
    assert len(once) == 2
    assert len(storage.list_children(spark, f"{job}/attempts")) == 1


def test_each_batch_writes_one_snapshot_and_its_rejects(spark, scratch_dir):
    codes = spark.createDataFrame([("00100",)], "code string")
    moment = dt.datetime(2020, 1, 1)
    files = {
        "rvu19a": _archive("2019 Schedule January", "SCHEDRVU19_JAN.csv", "1.50"),
        "rvu19b": _archive("2019 Schedule January", "SCHEDRVU19_JAN.csv", "2"),  # would close a row on its own start
        "rvu19c": b"no archive",
        "rvu20a": _archive("2020 Schedule January", "SCHEDRVU20_JAN.csv", "3"),
    }
    rows = [(f"file:/landing/{name}.zip", moment, 1, content) for name, content in files.items()]
    start = spark.createDataFrame([], schemas.HISTORY)
    process = stream_ingest._processor(spark, codes, start, scratch_dir, "2024-01-01 00:00:00", hist.ANY_VERSION)
    process(spark.createDataFrame(rows, schemas.RELEASE_ARCHIVES), 0)
    [attempt] = storage.list_children(spark, f"{scratch_dir}/attempts")
    assert storage.list_children(spark, f"{scratch_dir}/attempts/{attempt}/history") == ["_SUCCESS", "part=2019", "part=2020"]
    found = {(r.release, r.reason) for r in stream_ingest.rejected_archives(spark, scratch_dir).collect()}
    assert found == {("rvu19b", hist.OWN_START), ("rvu19c", "not a zip")}
    values = [str(r.unit_value) for r in stream_ingest.current_history(spark, scratch_dir, start).orderBy("yr").collect()]
    assert values == ["1.500000", "3.000000"]


def test_a_missing_stream_source_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception, match="FileNotFound|does not exist"):
        stream_charges.file_stream(spark, f"{scratch_dir}/none.parquet", schemas.CHARGE_DETAIL)


def test_a_table_folder_is_streamed_whole(spark, scratch_dir):
    table = f"{scratch_dir}/charge_detail.parquet"
    spark.createDataFrame(charge_rows(0, 30), schemas.CHARGE_DETAIL).repartition(3).write.parquet(table)
    units = spark.createDataFrame([("111111", "Unit", "Dept", dt.datetime(2020, 1, 1))], schemas.ACCOUNTING_UNITS)
    counts = stream_charges.daily_unit_lines_stream(
        spark, stream_charges.charge_stream(spark, scratch_dir), units, f"{scratch_dir}/job"
    )
    assert [row.lines for row in counts.collect()] == [20]
