"""Default job parameters. Each can be overridden at the call site."""

from datetime import date, datetime

# Lookback window for the initial load: thirteen 30-day months.
WINDOW_DAYS = 390

# Source pagination: records per page and delay in seconds between requests.
PAGE_SIZE = 50_000
PAUSE_SECONDS = 1.0

# Durations at or above this percentile are excluded from the time-to-close report.
TAIL_PERCENTILE = 0.9999

# Residents per borough.
BOROUGH_POPULATIONS = {
    "BRONX": 1419000,
    "BROOKLYN": 2646000,
    "MANHATTAN": 1628000,
    "QUEENS": 2330000,
    "STATEN ISLAND": 492734,
}

# Reporting dates are fixed rather than read from the system clock, so runs are reproducible.
RUN_DATE = date(2025, 10, 1)
SNAPSHOT_AT = datetime(2025, 9, 1)
TRAINING_END = datetime(2025, 6, 1)
CATCH_UP_BREAK = datetime(2025, 11, 1)
MONTH_ENDS = (
    datetime(2025, 10, 1),
    datetime(2025, 11, 1),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
)
