from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from civicdesk.llm import queries
from civicdesk.llm.mixing import plan_mix
from tests.llm import corpora
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import assert_same_rows, configured, values

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets: dict[str | None, Fraction] = {}
    while True:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            s: Fraction(3 * sizes[s])
            for s, w in weights.items()
            if budget_per_weight * w > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(usage: list) -> None:
    rows_by_source = defaultdict(list)
    for row in usage:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    max_doc_size = max(row.size for row in usage)
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max_doc_size
        epochs = {row.taken / row.size for row in rows if row.size} or {0}
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1
    assert 0 <= sum(sizes.values()) - sum(row.taken for row in usage) < max_doc_size


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, sample):
    usage = queries.source_mix(spark, sample).collect()
    assert_meets_targets(usage)
    sizes = [
        (doc_id, len(text.encode().split()))
        for doc_id, text in corpora.read_stored_rows(sample)
    ]
    assert_same_rows([row[:2] for row in usage], sizes)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(queries.source_mix(spark, sample), usage)


def test_redistributes_unused_budget_from_capped_sources(spark):
    counts = {"B": 2, "a": 30, "hot": 400, "é": 60, "𝔘": 100, None: 90}
    rows = [
        (n, generate_text(n, 1 + n % 9), source)
        for source, k in counts.items()
        for n in range(k)
    ]
    rows += [(*row, "hot") for row in make_edge_case_rows()[:-1]] + [
        (0, None, "without words")
    ]
    usage = plan_mix(values(spark, DOCUMENT_SCHEMA, rows)).usage().collect()
    assert len(usage) == len(rows)
    assert_meets_targets(usage)
    assert {row.taken / row.size for row in usage if row.source == "B"} == {3}


def test_every_prefix_of_mix_matches_target_proportions(spark):
    rows = [
        (n // 2, generate_text(n // 2, 10), source)
        for source in ("a", None, "c")
        for n in range(200)
    ]
    docs = corpora.with_clashing_columns(values(spark, DOCUMENT_SCHEMA, rows))
    mix = plan_mix(docs, {"a": 3, None: 1}, budget_share=0.6).documents()
    _, _, sources, epochs, offsets = zip(*corpora.without_clashing_columns(mix))
    assert list(offsets) == list(range(0, 3600, 10))
    assert Counter(zip(sources, epochs)) == {("a", 0): 200, ("a", 1): 70, (None, 0): 90}
    running_counts = accumulate(source == "a" for source in sources)
    assert all(
        abs(count - 0.75 * pos) <= 1 for pos, count in enumerate(running_counts, 1)
    )


def test_oversized_budget_repeats_every_document_for_max_epochs(spark):
    rows = [(*row, None) for row in make_edge_case_rows()]
    usage = (
        plan_mix(values(spark, DOCUMENT_SCHEMA, rows), budget_share=10, max_epochs=2)
        .usage()
        .collect()
    )
    assert (
        all(row.taken == 2 * row.size for row in usage)
        and max(r.size for r in usage) == 60_000
    )
