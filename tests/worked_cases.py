"""Per-job test cases: synthetic rows with ties, nulls and boundaries, and hand-computed results."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from math import nan, sqrt
from typing import Any

from civicdesk.schema import TEXT_COLUMNS

Row = dict[str, Any]
# Maps a job name to a function that returns its input tables and expected rows.
CASES: dict[str, Callable[[], tuple[dict[str, list[Row]], list[tuple]]]] = {}

_COLUMNS = {
    "key": "unique_key",
    "name": "agency_name",
    "kind": "complaint_type",
    "created": "created_date",
    "closed": "closed_date",
    "due": "due_date",
    "resolved": "resolution_action_updated_date",
}


def case(build: Callable) -> Callable:
    CASES[build.__name__] = build
    return build


def row(**values: Any) -> Row:
    """Build a request row, expanding column aliases. Dates without a time default to midnight."""
    record = {_COLUMNS.get(name, name): value for name, value in values.items()}
    date_only_columns = {
        name
        for name, value in record.items()
        if name.endswith("_date") and len(value) == 10
    }
    return record | {name: f"{record[name]}T00:00:00" for name in date_only_columns}


def make_row_with_duration(days: float, **values: Any) -> Row:
    closed_at = datetime(2025, 1, 1) + timedelta(days)
    return row(created="2025-01-01", closed=closed_at.isoformat(), **values)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 9, day_of_month)


def on(day_of_month: int, key: str | None, **values: Any) -> Row:
    return row(pulled_at=day(day_of_month), key=key, **values)


def stored(*rows: Row) -> dict[str, list[Row]]:
    return {
        "stored_requests": [
            {"unique_key": f"#{n}"} | record for n, record in enumerate(rows)
        ]
    }


def served(*rows: Row) -> dict[str, list[Row]]:
    return {"source_requests": [record | {"seq": n} for n, record in enumerate(rows)]}


def make_pulled_tables(*rows: Row) -> dict[str, list[Row]]:
    return {
        "pulled_requests": [record | {"seq": n} for n, record in enumerate(rows)] * 2
    }


def agencies(**names: str | None) -> dict[str, list[Row]]:
    return {
        "stored_agencies": [row(agency=code, name=name) for code, name in names.items()]
    }


@case
def agency_handoffs():
    tables = make_pulled_tables(
        on(2, "1", agency="A"),
        on(2, "1", agency="second copy"),
        on(3, "1", agency="B") | make_row_with_duration(2.5),
        on(4, "1") | make_row_with_duration(9),
        on(2, "2", agency="A") | make_row_with_duration(-1),
        on(2, "3"),
        on(3, "3", agency="A"),
        on(4, "3", agency="C"),
        on(5, "3", agency="A") | make_row_with_duration(0),
        on(2, None, agency="B"),
    )
    return tables, [("A", "B", 1, 1 / 3, 1, 2.5), ("A", "A", 2, 2 / 3, 1, 0.0)]


@case
def agency_name_history():
    tables = agencies(A="Old", B=None) | make_pulled_tables(
        on(2, "1", agency="A", name="Old"),
        on(2, "2", agency="A", name="New"),
        on(2, "3", agency="A", name="Old"),
        on(2, "3", agency="A", name="second copy"),
        on(2, "4", agency="B"),
        on(2, "5", agency="C"),
        on(2, None, agency="D", name="keyless"),
        on(3, "1", agency="A"),
        on(3, "5", agency="C"),
    )
    return tables, [
        ("A", day(2), "renamed", "Old", "New"),
        ("C", day(2), "inserted", None, None),
        ("A", day(3), "renamed", "New", None),
    ]


@case
def approx_frequent_addresses():
    tables = stored(
        *[row(incident_address="1 A St")] * 4,
        *[row(incident_address="1 A St", borough="X")] * 1996,
        *[row(incident_address=f"{n} a st", borough="X") for n in range(2000)],
        *[row(borough="X")] * 50,
    )
    return tables, [(None, "1 A St", 4, 4000), ("X", "1 A St", 1996, 4000)]


@case
def audit_overlap():
    tables = stored(
        row(status="Closed"),
        row(status="Closed", closed="?"),
        row(status="Closed", resolved="?"),
        row(status="Closed", closed="?", resolved="?", resolution_description=""),
        row(status="closed", closed="?", resolved="?"),
        row(closed="?"),
    )
    return tables, [
        (None, "Closed", 4, 1, 1, 1, 1, 1),
        (None, "closed", 1, 1, 0, 0, 0, 1),
    ]


@case
def backlog_aging():
    dates = "2025-09-01 2025-08-31 2025-08-25 2025-08-02 2025-06-03 2024-09-01"
    created_dates = [*dates.split(), "2025-09-01T00:00:01", "?"]
    open_rows = [
        row(status="Open", created=created_at, closed="2025-01-01")
        for created_at in created_dates
    ]
    return stored(
        *open_rows,
        make_row_with_duration(1, status="Closed"),
        make_row_with_duration(1),
    ), [
        (None, "0-7", 2, 0.25, 0.5),
        (None, "7-30", 1, 0.125, 7.0),
        (None, "30-90", 1, 0.125, 30.0),
        (None, "90-365", 1, 0.125, 90.0),
        (None, "365+", 1, 0.125, 365.0),
        (None, "unknown", 2, 0.25, None),
    ]


@case
def backlog_ranking():
    statuses_by_agency = {
        "A": ["Open", "Unspecified", "Closed", None],
        "B": ["closed", "Open"],
        "C": ["Closed"],
        None: ["Open"] * 3,
    }
    rows = [
        row(agency=code, status=status)
        for code, statuses in statuses_by_agency.items()
        for status in statuses
    ]
    return stored(*rows) | agencies(A="Same", B="Same"), [
        ("A", "Same", 4, 2, 1, 1, 50.0, 1),
        ("B", "Same", 2, 2, 1, 0, 100.0, 1),
        ("C", None, 1, 0, 0, 0, 0.0, 3),
    ]


@case
def board_per_capita():
    populations = [("a", 10), ("b", 20), ("c", 100), ("z", 0)]
    tables = stored(
        *[
            make_row_with_duration(1, community_board=board)
            for board in [*"abbczu", None]
        ]
    )
    tables["board_populations"] = [
        row(community_board=b, population=n) for b, n in populations
    ]
    return tables, [
        ("2025-01", "a", 1, 10, 0.1, 1),
        ("2025-01", "b", 2, 20, 0.1, 1),
        ("2025-01", "c", 1, 100, 0.01, 3),
        ("2025-01", "z", 1, 0, None, None),
        ("2025-01", "u", 1, None, None, None),
    ]


@case
def borough_chi_square():
    # With both requests in one borough, chi-square is twice the odds against the observed outcome.
    other_populations = {
        "BROOKLYN": 2646000,
        "MANHATTAN": 1628000,
        "QUEENS": 2330000,
        "STATEN ISLAND": 492734,
    }
    city_population = 8515734
    bronx_chi2 = 2 * 7096734 / 1419000
    expected = [("BRONX", 2, 2 * 1419000 / city_population, bronx_chi2, True)]
    expected += [
        (name, 0, 2 * n / city_population, 2 * n / (city_population - n), False)
        for name, n in other_populations.items()
    ]
    dated_rows = [
        make_row_with_duration(1, borough=borough)
        for borough in ("BRONX", "BRONX", "Bronx")
    ]
    tables = stored(*dated_rows, row(borough="QUEENS"))
    return tables, [
        (period, *stats, bronx_chi2)
        for period in ("2025-01", "all")
        for stats in expected
    ]


@case
def borough_service_gap():
    tables = agencies(A="Same", B="Same", C="Quick") | stored(
        make_row_with_duration(1, agency="A", borough="Queens"),
        make_row_with_duration(3, agency="B", borough="QUEENS"),
        make_row_with_duration(6, agency="A", borough="QUEENS", kind="slow"),
        make_row_with_duration(50, agency="A", borough="Unspecified"),
        make_row_with_duration(99, agency="A", borough="Queens"),
        make_row_with_duration(0, agency="C", borough="Queens"),
        make_row_with_duration(500, agency="unlisted", borough="Queens"),
    )
    return tables, [
        ("Same", "Queens", 1, 1.0, 2.0, 0.5),
        ("Same", "QUEENS", 2, 4.5, 4.0, 1.125),
        ("Quick", "Queens", 1, 0.0, 0.0, None),
    ]


@case
def calendar_window_load():
    tables = served(
        row(key="1", created="2024-09-30T23:59:59"),
        row(key="1", created="2024-10-01"),
        row(key="2", created="2025-10-01T23:59:59"),
        row(key="3", created="2025-10-01T23:59:59.5"),
        row(key="4", created="2024-09-05T23:59:59"),
        row(created="2025-01-01"),
    )
    return tables, [("2024-09", 0, 1), ("2024-10", 1, 0), ("2025-10", 1, 1)]


@case
def clipped_time_to_close():
    # Once 1000 is clipped, the mean is 2 and three sigma is 10.4, so 13 is clipped next.
    durations_by_agency = {
        "A": [1] * 11 + [13, 1000],
        "B": [5],
        "C": [0, 2, -1],
        None: [1],
    }
    rows = [
        make_row_with_duration(days, agency=code)
        for code, durations in durations_by_agency.items()
        for days in durations
    ]
    return stored(*rows), [
        ("A", 2, 11, 2, 1.0, 0.0, 1.0),
        ("B", 0, 1, 0, 5.0, None, 5.0),
        ("C", 0, 2, 0, 1.0, sqrt(2), 2.0),
    ]


@case
def closure_survival():
    rows = [
        make_row_with_duration(0.5),
        make_row_with_duration(2),
        row(created="2025-08-30"),
        row(created="2025-08-31", closed="2025-09-01T00:00:01"),
        row(created="2025-08-29", closed="2025-09-01"),
        row(created="2025-01-01", closed="?", status="Closed"),
        make_row_with_duration(-1),
        row(created="2025-09-01T00:00:01"),
    ]
    tables = stored(
        *[record | {"agency": "A"} for record in rows], make_row_with_duration(1)
    )
    return tables, [
        ("A", 0, 5, 1, 0.8),
        ("A", 2, 3, 1, 0.8 * 2 / 3),
        ("A", 3, 1, 1, 0.0),
    ]


@case
def complaint_pairs():
    baskets = [
        ("1", "2025-01-31T23:59:59", "aBB"),
        ("1", "2025-02-01", "aBc"),
        ("2", "2025-01-01", "a"),
        ("3", "2025-01-01", "c"),
        (None, "2025-01-01", "aB"),
    ]
    rows = [
        row(bbl=bbl, created=created_at, kind=complaint_type)
        for bbl, created_at, types in baskets
        for complaint_type in types
    ]
    return stored(*rows), [("B", "a", 2, 2, 3, 4 / 3)]


@case
def daily_backlog():
    tables = stored(
        row(agency="A", created="2024-01-01", closed="?", status="Closed"),
        row(agency="A", created="2024-08-05", closed="2024-08-06T23:59:59"),
        row(agency="A", created="2024-08-07", closed="1900-01-01"),
        row(agency="A", created="2025-08-31", closed="2025-09-01"),
        make_row_with_duration(1),
    )
    counts_by_offset = {0: (0, 1, 1), 1: (1, 1, 1), 390: (1, 0, 2)}
    start_date = date(2024, 8, 6)
    return tables, [
        ("A", start_date + timedelta(n), *counts_by_offset.get(n, (0, 0, 1)))
        for n in range(391)
    ]


@case
def due_date_compliance():
    rows = [
        make_row_with_duration(9),
        make_row_with_duration(10.5),
        row(closed="?"),
        row(status="Closed"),
    ]
    tables = stored(
        *[record | row(due="2025-01-10") for record in rows], row(due="2025-09-01")
    )
    return tables, [(None, "2025-01", 4, 1, 1, 2, 25.0, 1.5)]


@case
def fill_unspecified_borough():
    tables = stored(
        row(bbl="1", incident_zip="1", borough="b"),
        row(bbl="1", incident_zip="1", borough="Z"),
        row(incident_zip="1", borough="b"),
        row(key="tied", bbl="1", incident_zip="2"),
        row(key="by zip", bbl="3", incident_zip="1", borough="Unspecified"),
        row(key="alone", incident_zip="2"),
    )
    return tables, [
        ("tied", "bbl", "Z", 1, 2),
        ("by zip", "zip", "b", 2, 3),
        ("alone", "none", None, 0, 0),
    ]


@case
def hour_of_week_profile():
    # The first timestamp doesn't exist in the session time zone (DST gap).
    timestamps = ["2025-03-09T02:30:00", *["2025-03-10"] * 3, "?"]
    counts = {(weekday, hour): 0 for weekday in range(1, 8) for hour in range(24)}
    counts |= {(7, 2): 1, (1, 0): 3}
    tables = stored(*[row(created=created_at) for created_at in timestamps])
    return tables, [(None, *slot, n, n / 4) for slot, n in counts.items()]


@case
def load_run_summary():
    unchanged_row = row(
        key="2", created="2025-01-01", resolved="2025-01-07", latitude=nan
    )
    tables = stored(row(key="1", created="2025-01-05"), unchanged_row) | served(
        unchanged_row,
        row(key="1", created="2025-01-05", status=""),
        row(key="1", created="2025-01-05"),
        row(key="3", created="2025-01-06"),
        row(created="2025-01-05"),
        row(key="4", created="2025-01-04T23:59:59", resolved="2025-01-06"),
    )
    return tables, [(datetime(2025, 1, 5), datetime(2025, 1, 7), 5, 1, 1, 1, 1, 1, 3)]


@case
def lookup_dependency_check():
    pairs = [("A", "x"), ("A", "x"), ("A", None), (None, "x"), (None, "y"), ("a", "x")]
    null_column_pairs = [
        ("descriptor", "complaint_type"),
        ("incident_zip", "city"),
        ("incident_zip", "borough"),
        ("community_board", "borough"),
        ("bbl", "incident_address"),
    ]
    tables = served(*[row(agency=code, name=name) for code, name in pairs])
    return tables, [
        ("agency", "agency_name", 3, 2, 2, 2),
        *[(*p, 1, 0, 0, 1) for p in null_column_pairs],
    ]


@case
def mismatch_concentration():
    tables = stored(
        row(agency="A", status="Closed"),
        row(agency="A", closed="?"),
        row(status="Closed"),
        *[row(agency="B", status="Open", resolved="?")] * 2,
    )
    return tables, [
        ("resolution", "B", 2, 0.5, 1.25, 1, 0.5),
        ("resolution", "A", 1, 0.25, 0.625, 2, 0.75),
        ("resolution", None, 1, 0.25, 1.25, 3, 1.0),
        ("closed_date", "A", 1, 0.5, 1.25, 1, 0.5),
        ("closed_date", None, 1, 0.5, 2.5, 2, 1.0),
    ]


@case
def month_chi_square():
    # One request per day, with February's 28 requests moved to January.
    days = [date(2024, 9, 1) + timedelta(n) for n in range(365)]
    created_dates = [str(d).replace("-02-", "-01-") for d in days] + [
        "2024-08-31T23:59:59",
        "2025-09-01",
    ]
    stats_by_month = {f"{d:%Y-%m}": (d.day, float(d.day), 0.0, False) for d in days}
    stats_by_month["2025-01"] = 59, 31.0, 784 / 31 + 784 / 334, True
    stats_by_month["2025-02"] = 0, 28.0, 28 + 784 / 337, True
    tables = stored(*[row(created=created_at) for created_at in created_dates])
    return tables, [
        (month, *stats, 784 / 31 + 28) for month, stats in stats_by_month.items()
    ]


@case
def month_end_snapshots():
    cutoffs = [
        *[datetime(2025, month, 1) for month in (10, 11, 12)],
        datetime(2026, 1, 1),
    ]
    tables = stored(row(key="1", agency="A", status="Open")) | make_pulled_tables(
        row(key="1", pulled_at=cutoffs[1], status="Closed", closed="?"),
        row(key="1", pulled_at=cutoffs[1], status="second copy"),
        row(key="2", pulled_at=cutoffs[2] + timedelta(seconds=1), agency="A"),
    )
    closed_rows = [(cutoff, None, "Closed", 1, 1) for cutoff in cutoffs[1:]]
    return tables, [
        (cutoffs[0], "A", "Open", 1, 0),
        *closed_rows,
        (cutoffs[3], "A", None, 1, 0),
    ]


@case
def monthly_volume_change():
    months = ["2024-01"] * 4 + ["2024-12", "2025-01", "2025-01", "2025-03"]
    rows = [
        row(created=f"{m}-01", borough=b)
        for m in months
        for b in ("X", "Unspecified", None)
    ]
    return stored(*rows), [
        ("X", "2024-01", 4, 0, 0, None, None),
        ("X", "2024-12", 1, 0, 0, None, None),
        ("X", "2025-01", 2, 1, 4, 100.0, -50.0),
        ("X", "2025-03", 1, 0, 0, None, None),
    ]


@case
def profile_source_columns():
    tables = served(
        *[row(city=city) for city in ("b", "b", "Z", "Z", "", "🚧🚧🚧", None)]
    )
    null_column_profiles = [
        (name, 7, 7, 0, None, None, 0) for name in TEXT_COLUMNS if name != "city"
    ]
    return tables, [("city", 7, 1, 4, 3, "Z", 2), *null_column_profiles]


@case
def reconcile_store_with_source():
    unchanged_row = row(key="same", created="2025-01-05", latitude=nan)
    edited_row = row(key="edited", created="2025-01-01", status="Open")
    tables = stored(unchanged_row, edited_row, row(key="gone")) | served(
        unchanged_row,
        row(key="edited", created="2025-01-01T00:00:00.0"),
        edited_row,
        row(key="on the mark", created="2025-01-05"),
        row(key="without a mark", resolved="2025-02-01"),
    )
    return tables, [
        ("edited", "changed", "created_date,status", True),
        ("gone", "only_in_store", None, None),
        ("on the mark", "only_in_source", None, False),
        ("without a mark", "only_in_source", None, True),
    ]


@case
def repair_contradictions():
    tables = stored(
        make_row_with_duration(1, status="closed", resolved="?"),
        row(status="Closed", created="2025-01-01", resolved="2025-01-06"),
        make_row_with_duration(3, status="Open"),
        row(status="Closed"),
        make_row_with_duration(-1, resolved="?"),
        row(agency="A", status="Open", resolved="?"),
    )
    return tables, [(None, 5, 1, 1, 1, 2, 3.0), ("A", 1, 0, 0, 1, 1, None)]


@case
def repeated_key_conflicts():
    tables = served(
        *[row(key="1", latitude=nan)] * 2,
        row(key="2", resolved="?"),
        *[row(key="2", resolved="2025-01-01", city="c")] * 2,
        row(key="3", resolved="2025-01-01"),
        row(key="3", resolved="2025-01-01T00:00:00.0"),
        *[row(key="single"), row(), row()],
    )
    return tables, [
        ("1", 2, 1, 0, 1, "", False),
        ("2", 3, 2, 2, 4, "city,resolution_action_updated_date", True),
        ("3", 2, 2, 5, 6, "resolution_action_updated_date", False),
    ]


@case
def request_cube():
    tables = stored(
        make_row_with_duration(2, agency="A", status="Open", bbl="1"),
        row(created="?", agency="A", status="Closed", bbl="1"),
    )
    expected = []
    for grouping_id, agency in enumerate(["A", None, "A", None]):
        expected += [
            (grouping_id, "2025-01", None, agency, 1, 1, 1, 2.0),
            (grouping_id, None, None, agency, 1, 0, 1, None),
            (grouping_id + 4, None, None, agency, 2, 1, 1, 2.0),
        ]
    return tables, expected


@case
def status_transitions():
    tables = make_pulled_tables(
        on(2, "1", agency="A", status="Open"),
        on(3, "1", agency="A", status="Open"),
        on(4, "1", agency="A"),
        on(6, "1", status="Closed"),
        on(6, "1", status="second copy"),
        on(7, "1", agency="B", status="Open"),
        on(9, "1", status="Closed"),
        on(9, "2", status="Closed"),
    )
    return tables, [
        (None, "Open", "Closed", 2, 1, 3.0),
        ("B", "Closed", "Open", 1, 1, 1.0),
    ]


@case
def time_to_close_exclusions():
    rows_by_outcome = {
        "kept": make_row_with_duration(0),
        "tail": make_row_with_duration(10),
        "negative": make_row_with_duration(-1),
        "missing_date": row(created="?"),
        "unparsable_date": row(created="2025-02-30", closed="2025-03-01"),
    }
    named_agency_rows = [
        record | {"agency": "A"} for record in rows_by_outcome.values()
    ]
    tables = agencies(A="Named", N=None) | stored(
        *named_agency_rows, make_row_with_duration(99, agency="N"), row()
    )
    expected_unnamed = [(code, "no_agency_name", 1, 9.999) for code in ("N", None)]
    return tables, [
        *[("A", outcome, 1, 9.999) for outcome in rows_by_outcome],
        *expected_unnamed,
    ]


@case
def top_complaints():
    rows = [
        make_row_with_duration(1, kind=complaint_type, borough=b)
        for complaint_type in [*"edcBazz", None]
        for b in ("X", None)
    ]
    ties = [
        ("2025-01", "X", rank, complaint_type, 1, 1 / 7)
        for rank, complaint_type in enumerate("Bacd", 2)
    ]
    return stored(*rows), [("2025-01", "X", 1, "z", 2, 2 / 7), *ties]
