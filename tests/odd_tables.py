"""Generate small synthetic input tables that cover edge cases.

Values are drawn from small pools so that ties, duplicates and boundary values are common. The data
is skewed: one key, one lot and one agency each account for about a third of the rows.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from typing import Any

from civicdesk.schema import SOURCE_COLUMNS

Row = dict[str, Any]

UNPARSABLE_DATES = [
    "",
    " ",
    "pending",
    "2025-03-09",
    "2025-03-09 02:30:00",
    "2025-3-09T02:30:00",
    "2025-02-30T00:00:00",
    "2025-13-04T08:00:00",
    "2025-01-01T24:00:00",
    "2025-01-01T23:59:60",
    "0000-01-01T00:00:00",
    "2025-01-01T00:00:00.",
    "2025-01-01T00:00:00.1234567",
    "2025-01-01T00:00:00Z",
    "2025-01-01T00:00:00\n",
    " 2025-01-01T00:00:00",
    "２０２５-01-01T00:00:00",
]
BOUNDARY_DATES = [
    "1582-10-10T12:00:00",
    "1900-01-01T00:00:00",
    "1969-12-31T23:59:59.999999",
    "2024-09-05T23:59:59.999999",
    "2024-09-06T00:00:00",
    "2024-10-01T00:00:00.0",
    "2024-11-03T01:30:00",
    "2025-03-09T02:30:00.000",
    "2025-06-01T00:00:00",
    "2025-09-01T00:00:00",
]
LATE_DATES = ["2025-10-01T23:59:59", "2025-10-01T23:59:59.5", "2025-10-02T00:00:00"]
TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "#hash",
    'said "no", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "\n\nblank lines\n\n",
    " padded ",
    "楼下又响了 🚧",
    "A crew repaired the pipe.",
]
AGENCIES = ["AAA"] * 4 + ["BBB", "BBC", "CCC", "aaa", "NEW", "a/b=c", "", None]
STATUSES = ["Closed"] * 5 + [
    "Open",
    "Open",
    "Assigned",
    "Unspecified",
    "closed",
    "",
    None,
]
BOROUGHS = ["BRONX"] * 2 + [
    "QUEENS",
    "Queens",
    "BRONX ",
    "month",
    "a.`b",
    "Unspecified",
    "",
    None,
]
TYPES = ["Noise"] * 4 + ["Heat", "Heat", "Leak", "noise", "\uffff", "😀", "", None]
POINTS = [
    (None, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (math.nan, 1.0),
    (91.0, 1.0),
    (-0.001, -0.001),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Row]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    stored = [_generate_request(rng, str(number)) for number in range(500)]
    stored += [_generate_request(rng, key) for key in ("", " ", "😀", "\uffff", "#1")]
    base_requests = stored + [
        _generate_request(rng, str(number), is_new=True) for number in range(500, 700)
    ]
    return {
        "stored_requests": stored,
        "source_requests": [
            _mutate_request(rng, base_requests) | {"seq": seq}
            for seq in range(-50, 1050)
        ],
        "pulled_requests": _generate_pulled_requests(rng, base_requests[400:600]),
        "csv_pages": _generate_responses(rng, base_requests),
        "stored_agencies": [
            {"agency": code, "agency_name": name}
            for code, name in [
                ("AAA", "Alpha"),
                ("BBB", 'Beta, "Shared"'),
                ("BBC", 'Beta, "Shared"'),
                ("CCC", None),
                ("", ""),
                ("IDLE", "No Requests"),
            ]
        ],
        "board_populations": [
            {"community_board": board, "population": population}
            for board, population in [
                ("01", 1000),
                ("02", 1000),
                ("03", 0),
                ("04", None),
                ("", -5),
            ]
        ],
    }


def render_csv_page(
    rows: list[Row], columns: tuple[str, ...] = SOURCE_COLUMNS, **dialect: Any
) -> str:
    """Serialize rows as a CSV page with a header."""
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, **dialect)
    writer.writerows([columns, *[[row.get(name) for name in columns] for row in rows]])
    return buffer.getvalue()


def _date(rng: random.Random, timestamp: datetime, null_rate: float) -> str | None:
    draw = rng.random()
    if draw < null_rate:
        return None
    if draw < null_rate + 0.06:
        return rng.choice(UNPARSABLE_DATES)
    if draw < null_rate + 0.14:
        return rng.choice(BOUNDARY_DATES)
    return timestamp.isoformat(timespec=rng.choice(["seconds", "milliseconds"]))


def _generate_request(rng: random.Random, key: str | None, is_new: bool = False) -> Row:
    peak_period_starts = [datetime(2024, 7, 20), datetime(2025, 7, 1)]
    start = datetime(2025, 8, 25) if is_new else rng.choice(peak_period_starts)
    created = start + timedelta(hours=12 * rng.randrange(80))
    closed = created + timedelta(
        hours=rng.choice([-24, 0, 3, 12, 12, 72, 72, 240, 480])
    )
    use_max_date = rng.random() < 0.01
    lot = rng.choice(
        [0, 0, rng.randrange(40), rng.randrange(40), rng.randrange(40), None]
    )
    point = (38.5 + rng.randrange(12) / 500, -67.1 + rng.randrange(12) / 500)
    latitude, longitude = rng.choice(POINTS) if rng.random() < 0.1 else point
    agency = rng.choice(AGENCIES)
    house_number = (lot or 0) // 2 + (rng.random() < 0.03)
    address_variants = [f"{house_number} É ST", f" {house_number}  É st "]
    is_late = is_new and lot is None
    return {
        "unique_key": key,
        "created_date": (
            rng.choice(LATE_DATES) if is_late else _date(rng, created, 0.03)
        ),
        "closed_date": (
            "9999-12-31T23:59:59.999999" if use_max_date else _date(rng, closed, 0.25)
        ),
        "due_date": _date(
            rng, created + timedelta(hours=rng.choice([12, 72, 3000])), 0.2
        ),
        "resolution_action_updated_date": _date(rng, closed, 0.25),
        "agency": agency,
        "agency_name": rng.choice([f"{agency} office"] * 4 + ["Alpha", None]),
        "status": rng.choice(STATUSES),
        "complaint_type": rng.choice(TYPES),
        "descriptor": rng.choice([None, "", "Noise", "Loud", "Cold"]),
        "location_type": rng.choice([None, "Park", "Street"]),
        "incident_zip": rng.choice(
            [None, "", "00083", "00084", str(rng.randrange(200))]
        ),
        "incident_address": rng.choice(
            address_variants if lot else [*address_variants, "é", " ", None]
        ),
        "bbl": None if lot is None else str(lot),
        "borough": rng.choice(BOROUGHS),
        "community_board": rng.choice([None, "", "01", "02", "03", "04", "99"]),
        "open_data_channel_type": rng.choice([None, "APP", "PHONE"]),
        "resolution_description": rng.choice(TEXTS),
        "latitude": latitude,
        "longitude": longitude,
    }


def _mutate_request(rng: random.Random, base_requests: list[Row]) -> Row:
    """Return a random base request: unchanged, edited in one column, regenerated or null-keyed."""
    row = base_requests[0] if rng.random() < 1 / 3 else rng.choice(base_requests)
    regenerated = _generate_request(rng, row["unique_key"], is_new=rng.random() < 0.5)
    column = rng.choice(["status", "agency", "closed_date", "latitude", "agency_name"])
    variants = [
        row,
        row | {column: regenerated[column]},
        regenerated,
        row | {"unique_key": None},
    ]
    return rng.choices(variants, weights=[8, 6, 5, 1])[0]


def _generate_pulled_requests(
    rng: random.Random, base_requests: list[Row]
) -> list[Row]:
    times = [datetime(2025, 9, 2, 0, 15) + timedelta(days=9 * n) for n in range(15)]
    times += [
        datetime(2025, 10, 1),
        datetime(2025, 11, 1),
        datetime(2025, 11, 2, 1, 30),
    ]
    rows = [
        _mutate_request(rng, base_requests) | {"seq": n, "pulled_at": rng.choice(times)}
        for n in range(1200)
    ]
    rows += rng.sample(rows, 60) + [
        {"seq": -(2**63), "pulled_at": datetime(2026, 1, 9)}
    ]
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: random.Random, base_requests: list[Row]) -> list[Row]:
    attempts = []
    for fetch_id in range(50):
        num_pages = rng.randrange(4)
        for page_no in range(
            -(fetch_id % 10 == 0), num_pages + 1 + (fetch_id % 7 == 0)
        ):
            for _ in range(rng.choices([0, 1, 2], weights=[1, 16, 6])[0]):
                rows = [
                    _mutate_request(rng, base_requests)
                    for _ in range(0 if page_no == num_pages else 4)
                ]
                status = rng.choices([200, 503, None], weights=[18, 1, 1])[0]
                attempts.append(
                    (fetch_id, page_no, status, _generate_page_body(rng, rows))
                )
    rng.shuffle(attempts)
    columns = ("fetch_id", "page_no", "http_status", "body")
    return [
        dict(zip(columns, attempt, strict=True))
        | {
            "response_id": response_id,
            "page_size": 4,
            "fetched_at": datetime(2025, 10, 1),
        }
        for response_id, attempt in enumerate(attempts)
    ]


def _generate_page_body(rng: random.Random, rows: list[Row]) -> str | None:
    """Render a CSV page in a random dialect, occasionally corrupting it on purpose."""
    layouts = [
        SOURCE_COLUMNS,
        SOURCE_COLUMNS[::-1],
        ("extra", *SOURCE_COLUMNS, "agency"),
        SOURCE_COLUMNS[1:],
    ]
    body = render_csv_page(
        rows,
        rng.choices(layouts, weights=[14, 8, 8, 1])[0],
        lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    variants = [
        body,
        "\r\n" + body.rstrip("\r\n"),
        body + '"7',
        body + "7,x\n",
        "",
        None,
    ]
    return rng.choices(variants, weights=[30, 10, 1, 1, 1, 1])[0]
