import pytest
from pyspark.sql import functions as F

from civicdesk.llm import decontamination, queries
from civicdesk.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, configured, get_physical_plan, values

BENCHMARK_ITEMS = [
    (10, "One two three four"),
    (9, "two, three: FOUR five"),
    (2, "Été"),
    (None, "a b"),
    (3, "?"),
]
ROWS = [
    (1, "> zero ONE-two three_four five; six Été!"),
    (1, "> zero ONE-two three_four five; six Été!"),
    (1, "one two four été"),
    (None, "a b a b"),
    (4, None),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return values(spark, "item_id long, text string", items)


@pytest.fixture(params=[0, 2**20], ids=["sifted", "broadcast"])
def either_join(request, spark, monkeypatch):
    monkeypatch.setattr("civicdesk.operators.joins.MAX_LOOKUP_BYTES", request.param)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.usefixtures("either_join")
def test_query_matches_reference_sql(spark, sample, tmp_path):
    corpora.assert_matches_sql(queries.benchmark_contamination, spark, sample)
    rows = [(i, text) for i, (_, text) in enumerate(ROWS + make_edge_case_rows()[:-1])]
    items = [
        *BENCHMARK_ITEMS,
        (9, generate_text(1005, 25)),
        (11, generate_text(1005, 10)),
        (12, None),
    ]
    edge_case_dir = corpora.write_corpus(tmp_path, documents=rows, benchmark=items)
    corpora.assert_matches_sql(queries.benchmark_contamination, spark, edge_case_dir)


def test_benchmark_over_broadcast_limit_is_searched_in_chunks(spark):
    docs = corpora.with_clashing_columns(documents(spark, ROWS)).withColumn(
        "n_words", F.lit("old")
    )
    result = find_contamination(
        docs, benchmark(spark), window_words=3, broadcast_bytes=300
    )
    hit = (1, 8, [{"start": 1, "end": 6}, {"start": 7, "end": 8}], ["10", "2", "9"])
    assert_same_rows(
        corpora.without_clashing_columns(result.drop("text")),
        [
            hit,
            hit,
            (1, 4, [], []),
            (None, 4, [{"start": 0, "end": 4}], []),
            (4, 0, [], []),
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_removes_contaminated_documents_or_spans(spark):
    docs = corpora.with_clashing_columns(documents(spark, ROWS))
    clean_docs = drop_contaminated(docs, benchmark(spark), 3)
    assert_same_rows(corpora.without_clashing_columns(clean_docs), [ROWS[2], ROWS[4]])
    stripped_docs = remove_contaminated_spans(docs, benchmark(spark), 3)
    assert_same_rows(
        corpora.without_clashing_columns(stripped_docs),
        [(1, "> zero six "), (1, "> zero six "), ROWS[2], (None, ""), ROWS[4]],
    )


def test_finds_contamination_at_end_of_long_text(spark):
    docs = documents(
        spark,
        [(1, "a b " * 100_000 + generate_text(1, 50_000) + " one two three four")],
    )
    (row,) = find_contamination(docs, benchmark(spark)).drop("text").collect()
    assert row.hit_spans == [(0, 200_000), (250_000, 250_004)]


def test_empty_benchmark_keeps_all_documents(spark):
    assert_same_rows(
        drop_contaminated(documents(spark, ROWS), benchmark(spark, [])), ROWS
    )


def test_window_matching_uses_broadcast_join_in_single_codegen_stage(spark, sample):
    windows = decontamination._benchmark_windows(benchmark(spark), 3)
    hits = decontamination._find_window_matches(
        spark.read.parquet(f"{sample}/documents.parquet"), windows, [1, 3]
    )
    hits.collect()
    plan = get_physical_plan(hits).partition("== Initial Plan ==")[0]
    nodes = [
        line
        for line in plan.splitlines()
        if "Generate" in line or "BroadcastHashJoin" in line
    ]
    assert len(nodes) == 3 and all("*(2)" in line for line in nodes)
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
