import inspect
from functools import partial

import corpus_pipeline
from civicdesk.llm import queries
from civicdesk.llm.common.documents import read_corpus_table, settle
from civicdesk.session import run_in_parallel
from tests.llm import corpora
from tests.llm.corpora import edited, make_edge_case_rows, generate_text

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    original = generate_text(1, 3000)
    test_rows = [
        (1, original),
        (2, "12345 !!!"),
        (3, original.replace(" ", "\n")),
        (4, edited(original, 100)),
        (5, f"{generate_text(5, 40)} {generate_text(6, 10)}"),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id else None, None if doc_id == 1 else "web")
        for doc_id, text in test_rows + make_edge_case_rows()
    ]
    data_dir = corpora.write_corpus(
        tmp_path, documents=rows, benchmark=[(1, generate_text(6, 30))]
    )
    docs = corpora.with_clashing_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, data_dir))
        output_rows = corpora.without_clashing_columns(docs)
        for row in output_rows:
            rows.remove(row)
        dropped_ids.append({row[0] for row in rows})
        rows = output_rows
    assert dropped_ids == [{2, 1001, 1002, 1003, None}, {3, 1005}, {4}, {5}]

    mix = corpora.without_clashing_columns(
        corpus_pipeline.mix_sources(spark, docs, data_dir)
    )
    assert {row[:4] for row in mix} <= set(rows)
    assert [row[4] for row in mix if row[0] == 1] == [0, 1, 2]


def test_sample_mix_excludes_duplicates_and_contaminated_documents(spark, sample):
    query_fns = (
        corpus_pipeline.run,
        queries.near_duplicates,
        queries.benchmark_contamination,
    )
    mix, clusters, hits = run_in_parallel(
        spark, *[partial(query, spark, sample) for query in query_fns]
    )
    clean_ids = {
        row.doc_id for row in clusters.filter("doc_id = component_id").collect()
    }
    clean_ids -= {row.doc_id for row in hits.filter("contaminated").collect()}
    selected_ids = {row.doc_id for row in mix.select("doc_id").collect()}
    assert selected_ids <= clean_ids and len(selected_ids) > len(clean_ids) / 2


def test_empty_tables_produce_empty_results(spark, tmp_path):
    def collect_rows(query) -> list:
        return query(spark, empty_dir).collect()

    empty_dir = corpora.write_corpus(tmp_path)
    all_queries = [*QUERIES, corpus_pipeline.run]
    assert (
        run_in_parallel(spark, *[partial(collect_rows, query) for query in all_queries])
        == [[]] * 11
    )
