"""History merges: golden cases, a brute-force fold model and the one-pass backfill."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from feeledger import schemas
from feeledger.operators import history as hist
from feeledger.plans import storage

LOADED = dt.datetime(2024, 1, 1)
TYPED_SCHEMA = (
    "release string, yr int, code string, unit_value decimal(38,6), start_date timestamp_ntz, "
    "end_date timestamp_ntz, inserted_at timestamp_ntz"
)
MONTHS = {"Jan": 1, "Apr": 4, "Jul": 7, "Oct": 10}


def day(year: int, month: int) -> dt.datetime:
    return dt.datetime(year, month, 1)


def typed_rows(releases):
    """``releases``: list of (name, date, {code: value}) in load order."""
    return [
        (name, d.year, code, Decimal(str(v)), d, None, LOADED)
        for name, d, values in releases
        for code, v in values.items()
    ]


def model_fold(releases, match, start=()):
    """Plain-Python model of applying releases one at a time (see the history module)."""
    rows = [dict(r) for r in start]
    refused = []
    for name, d, values in releases:
        staged = [(d.year, code, Decimal(str(v))) for code, v in values.items()]
        def blocks(h, yr, code, v):
            return h["yr"] == yr and h["code"] == code and h["unit_value"] == v and (
                match == hist.ANY_VERSION or h["end_date"] is None
            )
        inserts = [
            {"yr": yr, "code": code, "unit_value": v, "start_date": d, "end_date": None, "inserted_at": LOADED}
            for yr, code, v in staged
            if not any(blocks(h, yr, code, v) for h in rows)
        ]
        closes = [
            i for i, h in enumerate(rows)
            if h["end_date"] is None
            and any(h["yr"] == yr and h["code"] == code and h["unit_value"] not in (v, None) for yr, code, v in staged)
        ]
        bad = any(
            h["end_date"] is None and h["code"] == n["code"] and h["start_date"] == n["start_date"]
            for n in inserts for h in rows
        ) or any(rows[i]["start_date"] == d for i in closes)
        new = [dict(h) for h in rows]
        for i in closes:
            new[i]["end_date"] = d
        before = [(h["code"], h["start_date"], h["end_date"]) for h in rows + inserts]
        after = [(h["code"], h["start_date"], h["end_date"]) for h in new + inserts]
        if bad or len(set(before)) < len(before) or len(set(after)) < len(after):
            refused.append(name)
            continue
        rows = new + inserts
    return rows, refused


def as_tuples(rows):
    return sorted(
        ((r["yr"], r["code"], Decimal(r["unit_value"]).normalize(), r["start_date"], r["end_date"], r["inserted_at"])
         for r in rows),
        key=repr,
    )


def spark_rows(df):
    return sorted(
        ((r.yr, r.code, r.unit_value.normalize(), r.start_date, r.end_date, r.inserted_at) for r in df.collect()),
        key=repr,
    )


def releases_of(spec, year=2019, code="00100"):
    """Releases from a compact spec like ``[("Jan", "A"), ("Apr", "B")]``; values A=1, B=2, C=3."""
    values = {"A": "1.5", "B": "2.25", "C": "3.00", "A2": "1.50"}
    out = []
    for i, (month, v) in enumerate(spec):
        y = year
        if isinstance(month, tuple):
            y, month = month
        out.append((f"r{i:02d}", day(y, MONTHS[month]), {} if v is None else {code: values[v]}))
    return out


GOLDEN = {
    # case: (releases, any_version intervals, open_version intervals); an interval is (value, start, end)
    "H1": ([("Jan", "A"), ("Apr", "A")], [("A", "Jan", None)], [("A", "Jan", None)]),
    "H2": ([("Jan", "A"), ("Apr", "B")], [("A", "Jan", "Apr"), ("B", "Apr", None)],
           [("A", "Jan", "Apr"), ("B", "Apr", None)]),
    "H3": ([("Jan", "A"), ("Apr", "B"), ("Jul", "A")], [("A", "Jan", "Apr"), ("B", "Apr", "Jul")],
           [("A", "Jan", "Apr"), ("B", "Apr", "Jul"), ("A", "Jul", None)]),
    "H4": ([("Jan", "A"), ("Apr", "B"), ("Jul", "A"), ("Oct", "C")],
           [("A", "Jan", "Apr"), ("B", "Apr", "Jul"), ("C", "Oct", None)],
           [("A", "Jan", "Apr"), ("B", "Apr", "Jul"), ("A", "Jul", "Oct"), ("C", "Oct", None)]),
    "H5": ([("Jan", "A"), ("Apr", "B"), ("Jul", "A"), ("Oct", "B")],
           [("A", "Jan", "Apr"), ("B", "Apr", "Jul")],
           [("A", "Jan", "Apr"), ("B", "Apr", "Jul"), ("A", "Jul", "Oct"), ("B", "Oct", None)]),
    "H6": ([("Jan", "A"), ("Apr", "B"), ("Apr", "B")], [("A", "Jan", "Apr"), ("B", "Apr", None)],
           [("A", "Jan", "Apr"), ("B", "Apr", None)]),
    "H7": ([("Jan", "A"), ("Apr", "B"), ("Jan", "A")], [("A", "Jan", "Apr"), ("B", "Apr", "Jan")],
           [("A", "Jan", "Apr"), ("B", "Apr", "Jan"), ("A", "Jan", None)]),
    "H8": ([("Apr", "B"), ("Jan", "A")], [("B", "Apr", "Jan"), ("A", "Jan", None)],
           [("B", "Apr", "Jan"), ("A", "Jan", None)]),
    "H10": ([("Jan", "A"), ("Apr", None)], [("A", "Jan", None)], [("A", "Jan", None)]),
    "H11": ([("Jan", None), ("Jul", "A")], [("A", "Jul", None)], [("A", "Jul", None)]),
    "H12": ([("Jan", "A"), ("Apr", "A2")], [("A", "Jan", None)], [("A", "Jan", None)]),
    "H13": ([("Jan", "A"), ("Jan", "B")], [("A", "Jan", None)], [("A", "Jan", None)]),
    "H14": ([("Jan", "A"), ("Apr", "A"), ("Apr", "B")], [("A", "Jan", "Apr"), ("B", "Apr", None)],
            [("A", "Jan", "Apr"), ("B", "Apr", None)]),
    "H15": ([("Jan", "A"), ("Apr", "B"), ("Apr", "A")], [("A", "Jan", "Apr"), ("B", "Apr", None)],
            [("A", "Jan", "Apr"), ("B", "Apr", None)]),
}
VALUES = {"A": Decimal("1.5"), "B": Decimal("2.25"), "C": Decimal("3")}


def expected_rows(intervals, year=2019, code="00100"):
    return sorted(
        ((year, code, VALUES[v].normalize(), day(year, MONTHS[s]), None if e is None else day(year, MONTHS[e]), LOADED)
         for v, s, e in intervals),
        key=repr,
    )


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_model_matches_golden_cases(case):
    spec, any_rows, open_rows = GOLDEN[case]
    releases = releases_of(spec)
    for match, want in ((hist.ANY_VERSION, any_rows), (hist.OPEN_VERSION, open_rows)):
        rows, _ = model_fold(releases, match)
        assert as_tuples(rows) == expected_rows(want), (case, match)


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_backfill_matches_golden_cases(spark, case):
    spec, any_rows, open_rows = GOLDEN[case]
    typed = spark.createDataFrame(typed_rows(releases_of(spec)), TYPED_SCHEMA)
    for match, want in ((hist.ANY_VERSION, any_rows), (hist.OPEN_VERSION, open_rows)):
        assert spark_rows(hist.backfill(typed, match).history) == expected_rows(want), (case, match)


def test_new_year_opens_new_rows_and_keeps_old_ones(spark):
    releases = releases_of([((2019, "Oct"), "A"), ((2020, "Jan"), "A")])
    typed = spark.createDataFrame(typed_rows(releases), TYPED_SCHEMA)
    rows = spark_rows(hist.backfill(typed, hist.ANY_VERSION).history)
    assert [(r[0], r[4]) for r in rows] == [(2019, None), (2020, None)]


def test_refused_release_is_reported(spark):
    typed = spark.createDataFrame(typed_rows(releases_of([("Jan", "A"), ("Jan", "B")])), TYPED_SCHEMA)
    assert hist.backfill(typed, hist.ANY_VERSION).refused == ["r01"]


def test_fold_equals_model_and_backfill(spark):
    spec = [("Jan", "A"), ("Apr", "B"), ("Jul", "A"), ("Apr", "C"), ("Oct", "B"), ("Jan", "C")]
    releases = releases_of(spec)
    typed = storage.cut_lineage(spark.createDataFrame(typed_rows(releases), TYPED_SCHEMA))
    empty = spark.createDataFrame([], schemas.HISTORY)
    for match in hist.MATCH_RULES:
        folded, steps = hist.fold_releases(spark, empty, typed, storage.run_folder(spark, "test-fold"), match)
        model, refused = model_fold(releases, match)
        assert spark_rows(folded) == as_tuples(model)
        assert [s.release for s in steps if s.refused] == refused
        assert spark_rows(hist.backfill(typed, match).history) == as_tuples(model)


def test_merge_into_existing_history_closes_and_refuses(spark):
    start = [
        {"yr": 2019, "code": "00100", "unit_value": Decimal("1.5"), "start_date": day(2019, 1), "end_date": None,
         "inserted_at": dt.datetime(2023, 5, 1)},
        {"yr": 2019, "code": "00200", "unit_value": Decimal("4"), "start_date": day(2019, 4), "end_date": None,
         "inserted_at": dt.datetime(2023, 5, 1)},
    ]
    history = spark.createDataFrame([tuple(r.values()) for r in start], schemas.HISTORY)
    ok = [("r01", day(2019, 7), {"00100": "2.0", "00200": "4.000"})]
    bad = [("r01", day(2019, 4), {"00200": "5"})]
    for releases, refused in ((ok, []), (bad, ["r01"])):
        typed = spark.createDataFrame(typed_rows(releases), TYPED_SCHEMA)
        merged, step = hist.apply_release(spark, history, typed, "r01", 1, storage.run_folder(spark, "test-merge"))
        model, model_refused = model_fold(releases, hist.ANY_VERSION, start)
        assert model_refused == refused and step.refused == bool(refused)
        assert spark_rows(merged.whole()) == as_tuples(model)


release_strategy = st.lists(
    st.tuples(
        st.sampled_from(["Jan", "Apr", "Jul", "Oct"]),
        st.dictionaries(st.sampled_from(["00100", "A0001", "99999"]), st.sampled_from(["1.5", "1.50", "2", "3.25"]),
                        max_size=3),
    ),
    min_size=1,
    max_size=7,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=release_strategy, year_split=st.booleans())
def test_backfill_equals_fold_model(spark, spec, year_split):
    releases = []
    for i, (month, values) in enumerate(spec):
        year = 2020 if (year_split and i % 2) else 2019
        releases.append((f"r{i:02d}", day(year, MONTHS[month]), values))
    typed = spark.createDataFrame(typed_rows(releases), TYPED_SCHEMA)
    for match in hist.MATCH_RULES:
        model, refused = model_fold(releases, match)
        result = hist.backfill(typed, match)
        assert spark_rows(result.history) == as_tuples(model)
        assert sorted(result.refused) == sorted(refused)


def test_backfill_does_not_depend_on_partitioning(spark):
    spec = [("Jan", "A"), ("Apr", "B"), ("Jul", "A"), ("Oct", "C"), ("Apr", "A")]
    releases = [r for code in ("00100", "A0001", "99999") for r in releases_of(spec, code=code)]
    rows = typed_rows(releases)
    one = spark.createDataFrame(rows, TYPED_SCHEMA).coalesce(1)
    many = spark.createDataFrame(rows, TYPED_SCHEMA).repartition(7)
    for match in hist.MATCH_RULES:
        assert spark_rows(hist.backfill(one, match).history) == spark_rows(hist.backfill(many, match).history)


def test_replaying_the_latest_release_changes_nothing(spark):
    releases = releases_of([("Jan", "A"), ("Apr", "B"), ("Jul", "C")])
    typed = storage.cut_lineage(spark.createDataFrame(typed_rows(releases), TYPED_SCHEMA))
    empty = spark.createDataFrame([], schemas.HISTORY)
    folded, _ = hist.fold_releases(spark, empty, typed, storage.run_folder(spark, "test-replay"))
    again, step = hist.apply_release(spark, folded, typed, "r02", 99, storage.run_folder(spark, "test-replay"))
    assert not step.refused and step.inserted == 0 and step.closed == 0
    assert spark_rows(again.whole()) == spark_rows(folded)


def test_open_rule_keeps_at_most_one_open_row(spark):
    spec = [("Jan", "A"), ("Apr", "B"), ("Jul", "A"), ("Oct", "B"), ("Oct", "B")]
    typed = spark.createDataFrame(typed_rows(releases_of(spec)), TYPED_SCHEMA)
    rows = spark_rows(hist.backfill(typed, hist.OPEN_VERSION).history)
    assert sum(1 for r in rows if r[4] is None) == 1


# Rows a history may hold before any release is merged: years overlapping the releases',
# two open rows, a row that starts outside its year and one without a value.
START = [
    (2019, "00100", "1.5", (2019, 1), None),
    (2019, "00100", "2", (2019, 4), None),
    (2019, "00100", None, (2019, 7), None),
    (2019, "A0001", "3.25", (2018, 10), None),
    (2019, "A0001", "2", (2019, 1), (2019, 4)),
    (2018, "99999", "1.5", (2019, 4), None),
    (2018, "99999", "2", (2018, 1), (2019, 7)),
    (2020, "99999", "3.25", (2020, 1), None),
]


def texts(rows):
    """Rows as sorted texts; a value's trailing zeros do not count."""
    return sorted(repr([v.normalize() if isinstance(v, Decimal) else v for v in row]) for row in rows)


@settings(max_examples=20, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=release_strategy, year_split=st.booleans(), held=st.sets(st.sampled_from(START)))
def test_merging_in_one_pass_equals_the_fold_model(spark, spec, year_split, held):
    start = [
        {"yr": yr, "code": code, "unit_value": value and Decimal(value), "start_date": day(*since),
         "end_date": until and day(*until), "inserted_at": dt.datetime(2018, 1, 1)}
        for yr, code, value, since, until in sorted(held, key=repr)
    ]
    releases = [
        (f"r{i:02d}", day(2020 if year_split and i % 2 else 2019, MONTHS[month]), values)
        for i, (month, values) in enumerate(spec)
    ]
    history = storage.YearParts(spark.createDataFrame([tuple(r.values()) for r in start], schemas.HISTORY))
    typed = spark.createDataFrame(typed_rows(releases), TYPED_SCHEMA)
    for match in hist.MATCH_RULES:
        model, refused = model_fold(releases, match, start)
        merged = hist.merge_in_order(history, typed, match)
        years = {d.year for _, d, values in releases if values}
        expected = [r for r in model if r["yr"] in years]
        assert texts(merged.rows.select(*schemas.HISTORY_COLUMNS).collect()) == texts(r.values() for r in expected)
        assert sorted(merged.refused) == sorted(refused)


def test_merged_rows_name_the_releases_that_made_and_closed_them(spark):
    releases = releases_of([("Jan", "A"), ("Apr", "A"), ("Jul", "B")])
    start = spark.createDataFrame(
        [(2019, "00100", Decimal("9"), day(2019, 1), None, LOADED), (2018, "00100", Decimal("9"), day(2018, 1), None, LOADED)],
        schemas.HISTORY,
    ).filter("start_date < timestamp_ntz'2019-01-01' or code = 'none'")
    merged = hist.merge_in_order(storage.YearParts(start), spark.createDataFrame(typed_rows(releases), TYPED_SCHEMA))
    assert sorted((str(r.unit_value), r.added_by, r.closed_by) for r in merged.rows.collect()) == [
        ("1.500000", "r00", "r02"), ("2.250000", "r02", None)
    ]
    assert merged.years == [2019]
