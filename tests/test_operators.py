import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicdesk.operators.aggregates import densify_axis, pivot_counts, pivot_values
from civicdesk.operators.components import connected_components
from civicdesk.operators.dedup import dedup_first
from civicdesk.operators.filters import trim_upper_percentile
from civicdesk.operators.joins import salted_join
from civicdesk.operators.merge import compare_rows, upsert, upsert_dimension
from civicdesk.operators.ordering import page, with_position
from civicdesk.operators.percentiles import exact_percentile, grouped_percentiles
from civicdesk.operators.projection import conform
from civicdesk.operators.skew import HotKeys
from civicdesk.operators.surrogates import SurrogateKey
from civicdesk.operators.timeline import sessionize, aggregate_later_events
from tests.support import assert_same_rows, configured, to_tuples, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

tables = st.dictionaries(st.integers(0, 9), st.none() | st.text(max_size=2))


@given(target=tables, delta=tables)
def test_upsert_replaces_whole_rows_and_is_idempotent(spark, target, delta):
    target_df, delta_df = (
        values(spark, "k int, v string", rows.items()) for rows in (target, delta)
    )
    upserted = upsert(target_df, delta_df, ["k"])
    assert_same_rows(upserted, (target | delta).items())
    assert_same_rows(upsert(upserted, delta_df, ["k"]), (target | delta).items())


def test_dedup_first_keeps_entire_first_row_regardless_of_partitioning(spark):
    rows = [
        ("a", 3, "late"),
        ("a", 1, None),
        ("b", 2, "only"),
        (None, 5, "x"),
        (None, 4, "y"),
    ]
    df = values(spark, "k string, seq int, v string", rows).repartition(3)
    assert_same_rows(dedup_first(df, ["k"], ["seq"]), [rows[1], rows[2], rows[4]])


def test_upsert_dimension_keeps_name_with_latest_first_occurrence(spark):
    stored = values(
        spark, "k string, name string", [("a", "old"), ("b", "old"), ("c", "kept")]
    )
    rows = [
        ("a", "old", 1),
        ("a", "new", 2),
        ("a", "old", 3),
        ("b", None, 4),
        (None, "x", 5),
    ]
    staged = values(spark, "k string, name string, seq int", rows)
    updated = upsert_dimension(stored, staged, "k", ["name"], ["seq"])
    expected = [("a", "new"), ("b", None), ("c", "kept")]
    assert_same_rows(updated, expected)
    assert_same_rows(
        upsert_dimension(updated, staged, "k", ["name"], ["seq"]), expected
    )


def test_compare_rows_treats_matching_nulls_nans_and_signed_zeros_as_unchanged(spark):
    stored = values(
        spark, "k int, v double", [(1, None), (2, math.nan), (3, 0.0), (4, None)]
    )
    delta = [(1, None), (2, math.nan), (3, -0.0), (4, math.nan), (5, None)]
    actions = compare_rows(values(spark, "k int, v double", delta), stored, "k", ["v"])
    expected = ["unchanged", "unchanged", "unchanged", "updated", "inserted"]
    assert [row.action for row in actions.orderBy("k").collect()] == expected


def test_conform_resolves_by_name_and_raises_on_missing_column(spark):
    df = values(
        spark, "extra int, x string, zip int", [(0, "1.5", 83), (0, "north", None)]
    )
    target_schema = StructType.fromDDL("zip string, x double")
    assert to_tuples(conform(df, target_schema)) == [("83", 1.5), (None, None)]
    with pytest.raises(ValueError, match="zip"):
        conform(df.drop("zip"), target_schema)


def generate_edge_case_samples() -> dict[str | None, list[float]]:
    rng = random.Random(1)
    return {
        "spread": [rng.lognormvariate(0, 4) * rng.choice([-1, 1]) for _ in range(3000)],
        "crowded": [
            5 + rng.random() * 10 ** -rng.choice([3, 8, 13]) for _ in range(3000)
        ],
        "tied": [0.0] * 1000 + [-0.0, 2.0, 2.0],
        "pair": [1.0, 1e300],
        None: [7.25],
    }


@pytest.mark.parametrize("name", generate_edge_case_samples())
def test_exact_percentile_matches_numpy(spark, name):
    sample = generate_edge_case_samples()[name]
    df = values(spark, "x double", [(x,) for x in [*sample, None, math.nan]])
    for fraction in (0.5, 0.9999, 1.0):
        expected = np.quantile(sample, fraction)
        assert exact_percentile(df, "x", fraction) == pytest.approx(
            expected, rel=1e-15, abs=0
        )


def test_grouped_percentiles_match_numpy(spark):
    samples = generate_edge_case_samples()
    fractions = {"least": 0.0, "low": 0.025, "mid": 0.5, "most": 1.0}
    df = values(
        spark, "k string, x double", [(k, x) for k in samples for x in samples[k]]
    )
    actual = {
        row[0]: row[1:]
        for row in to_tuples(grouped_percentiles(df, ["k"], "x", fractions))
    }
    assert actual.keys() == samples.keys()
    for name, sample in samples.items():
        expected = (len(sample), *np.quantile(sample, list(fractions.values())))
        assert actual[name] == pytest.approx(expected, rel=1e-15, abs=0)


@pytest.mark.parametrize(
    ("sample", "kept"),
    [([], []), ([3.0], []), ([3.0, 3.0], []), ([1.0, 9.0, 9.0], [1.0])],
)
def test_trim_upper_percentile_drops_maximum_and_ties(spark, sample, kept):
    df = values(spark, "x double", zip(sample))
    assert to_tuples(trim_upper_percentile(df, "x", 0.9999)) == list(zip(kept))


def test_positions_are_contiguous_across_sorted_partitions(spark):
    keys = [str(number) for number in range(2000)] + ["", "😀", "\uffff"]
    df = values(spark, "k string", zip(keys)).repartition(5)
    expected = [(key, position) for position, key in enumerate(sorted(keys))]
    with configured(spark, NO_COALESCE_CONF):
        assert_same_rows(with_position(df, ["k"]), expected)
        assert_same_rows(page(df, "k", offset=1990, limit=20), expected[1990:])


def test_hot_keys_are_detected_and_split_proportionally(spark):
    df = spark.range(9000).select(F.when(F.col("id") >= 3000, F.col("id")).alias("k"))
    hot_keys = HotKeys.measure(df, ["k"], shares=30)
    splits = dict(to_tuples(df.select("k", hot_keys.splits)))
    assert hot_keys.rows == 9000
    assert splits[None] == 11
    assert Counter(splits.values())[1] > 5800


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    join_key = F.when(F.col("id") < 3000, 7).when(F.col("id") < 5900, F.col("id") % 500)
    df = spark.range(6000).select("id", join_key.alias("k"))
    lookup = spark.range(400).selectExpr("CAST(id AS INT) AS k", "id * 2 AS v")
    with configured(spark, NO_COALESCE_CONF | NO_BROADCAST_CONF):
        joined = salted_join(df, lookup, ["k"], "id", how)
        joined_rows = to_tuples(joined.withColumn("task", F.spark_partition_id()))
    assert_same_rows([row[:-1] for row in joined_rows], df.join(lookup, "k", how))
    assert len({partition_id for k, *_, partition_id in joined_rows if k == 7}) > 4


def test_aggregate_later_events_matches_brute_force_for_hot_and_cold_keys(spark):
    rng, hour = random.Random(2), 3_600_000_000
    timestamps = [rng.randrange(-30, 30) * hour // 3 for _ in range(50)] + [
        2**32 - 1,
        2**32,
        0,
        -1,
    ]
    rows = [
        (
            rng.choice([0, rng.randrange(200)]),
            rng.choice(timestamps),
            1,
            rng.choice([None, n]),
        )
        for n in range(800)
    ]
    events = values(spark, "k int, at long, one long, x int", rows)
    aggregations = {"later": (F.sum, "one"), "least": (F.min, "x")}
    expected = []
    for row in rows:
        later_rows = [
            other for other in rows if other[0] == row[0] and other[1] > row[1]
        ]
        min_value = min((x for *_, x in later_rows if x is not None), default=None)
        expected.append((*row, len(later_rows) or None, min_value))
    hot_keys = HotKeys.measure(events, ["k"])
    assert_same_rows(
        aggregate_later_events(events, ["k"], "at", aggregations, hot_keys), expected
    )


def test_sessionize_starts_new_session_only_when_gap_is_exceeded(spark):
    gap = timedelta(hours=72)
    start = datetime(1969, 12, 27, 5)
    next_start = start + 3 * gap + timedelta(microseconds=1)
    timestamps = [start, start, start + gap, start + 2 * gap, next_start]
    events = values(
        spark, "k int, at timestamp_ntz", [(1, timestamp) for timestamp in timestamps]
    )
    sessions = sessionize(events, ["k"], "at", gap, {"events": F.lit(True)})
    assert_same_rows(
        sessions, [(1, start, start + 2 * gap, 4), (1, next_start, next_start, 1)]
    )


def test_connected_components_merges_chains_and_hubs_across_partitions(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(1500)]
    hub = [("h", f"h{n}") for n in range(800)]
    edges = values(
        spark, "a string, b string", [*chain, *hub, ("x", "y"), ("y", "x"), ("z", "z")]
    )
    components: dict[str, set[str]] = {}
    with configured(
        spark,
        NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"},
    ):
        for node, root in to_tuples(connected_components(edges, edges_in_memory=400)):
            components.setdefault(root, set()).add(node)
    expected = [{"z"}, {"x", "y"}, set(sum(hub, ())), set(sum(chain, ()))]
    assert sorted(components.values(), key=len) == expected


def test_surrogate_keys_handle_hash_collisions_and_incremental_inserts(spark):
    surrogate = SurrogateKey("id", ["a", "b"], bits=7)
    ddl = "n int, a string, b double"
    natural_keys = [
        (a, b) for a in (None, "", *"abcdefgh") for b in (None, 0.0, math.nan)
    ]
    df = values(spark, ddl, [(n, *pair) for n, pair in enumerate(natural_keys * 2)])
    df = df.unionByName(values(spark, ddl, [(99, "a", -0.0)]))

    initial_lookup = surrogate.new_entries(df.filter("n < 15"))
    lookup = initial_lookup.unionByName(surrogate.new_entries(df, initial_lookup))
    ids = [row.id for row in lookup.collect()]
    assert len(ids) == len(set(ids)) == len(natural_keys)
    decoded = surrogate.decode(surrogate.encode(df, lookup), lookup, "n")
    assert_same_rows(decoded.select(*df.columns), df)


def test_densify_axis_fills_missing_rows_with_zero(spark):
    counts = values(spark, "k string, x int, n long", [("a", 1, 5), (None, 2, 7)])
    filled = densify_axis(counts, ["k"], "x", F.sequence(F.lit(1), F.lit(2)))
    assert_same_rows(filled, [("a", 1, 5), ("a", 2, 0), (None, 1, 0), (None, 2, 7)])


def test_pivot_disambiguates_values_differing_only_in_case(spark):
    rows = [("m1", "A", 1), ("m1", "a", 2), ("m2", "a.`b", 3), ("m2", "row", 4)]
    counts = values(spark, "row string, col string, n long", rows)
    pivoted = pivot_counts(counts, "row", "col", "n", pivot_values(counts, "col"))
    assert pivoted.columns == ["row", "A", "a (2)", "a.`b", "row (2)"]
    assert_same_rows(pivoted, [("m1", 1, 2, 0, 0), ("m2", 0, 0, 3, 4)])
    with configured(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError
    ):
        pivot_values(counts, "col")
