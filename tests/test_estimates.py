"""Check that approximate results stay within their stated error bounds of the exact values."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from civicdesk.plans.durations.jobs import approx_time_to_close_percentiles
from civicdesk.plans.places.jobs import approx_distinct_lots
from civicdesk.plans.places.sketches import estimate_lots_per_period
from civicdesk.storage.versions import Snapshot
from tests.support import (
    assert_same_rows,
    get_days_to_close,
    parse,
    table_rows,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a dataset with a single group large enough to force sketch compression."""
    rng = random.Random(3)
    rows = []
    for i in range(60_000):
        created = datetime(2024, 12, 1) + timedelta(minutes=i)
        closed = created + timedelta(seconds=int(rng.lognormvariate(10, 2)))
        rows.append(
            {
                "unique_key": str(i),
                "created_date": created.isoformat(),
                "closed_date": closed.isoformat(),
                "bbl": str(rng.randrange(40_000)),
                "agency": "A",
                "complaint_type": "Noise",
                "borough": "BRONX",
            }
        )
    return write_tables(tmp_path_factory.mktemp("crowded"), stored_requests=rows)


@pytest.fixture(params=["sample", "odd", "crowded"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in table_rows(data_dir, "stored_requests"):
        if None not in (
            row["agency"],
            row["complaint_type"],
            days := get_days_to_close(row),
        ):
            groups[row["agency"], row["complaint_type"]].append(days)

    estimates = to_tuples(approx_time_to_close_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for agency, complaint_type, count, *percentiles in estimates:
        ranked = sorted(groups[agency, complaint_type])
        assert count == len(ranked) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
            assert (
                ranked[min_rank - 1] * (1 - 1e-9)
                <= estimate
                <= ranked[max_rank - 1] * (1 + 1e-9)
            )


def test_distinct_lot_estimates_are_within_five_percent_and_match_stored_sketches(
    spark, data_dir, tmp_path
):
    lots = defaultdict(list)
    for row in table_rows(data_dir, "stored_requests"):
        created_date = row["created_date"]
        borough = row["borough"]
        if (
            parse(created_date)
            and row["bbl"] is not None
            and borough not in (None, "Unspecified")
        ):
            for period in (created_date[:7], created_date[:4], "all"):
                lots[borough, period].append(row["bbl"])

    estimates = to_tuples(approx_distinct_lots(spark, data_dir, output=str(tmp_path)))
    assert len(estimates) == len(lots)
    for borough, period, request_count, estimate in estimates:
        assert request_count == len(lots[borough, period])
        assert estimate == pytest.approx(len(set(lots[borough, period])), rel=0.05)

    sketches = Snapshot.latest(spark, str(tmp_path)).read("monthly_lot_sketches")
    assert_same_rows(estimate_lots_per_period(sketches), estimates)
