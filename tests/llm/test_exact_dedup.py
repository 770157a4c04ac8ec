import pytest

from civicdesk.llm import queries
from civicdesk.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, configured

ROWS = [
    (5, "a  b"),
    (3, "a\t\r\nb"),
    (3, "a b"),
    (None, "a b"),
    (4, " a b"),
    (6, "A b"),
    (7, "a b"),
    (9, None),
    (8, ""),
    (None, "c"),
    (None, "c"),
]


def test_query_matches_reference_sql(spark, sample, tmp_path):
    corpora.assert_matches_sql(queries.exact_duplicates, spark, sample)
    edge_case_dir = corpora.write_corpus(
        tmp_path, documents=make_edge_case_rows() + ROWS
    )
    corpora.assert_matches_sql(queries.exact_duplicates, spark, edge_case_dir)


@pytest.mark.parametrize("hash_bytes", [16, 0], ids=["full hash", "all hashes collide"])
def test_groups_by_normalized_text_regardless_of_hash_collisions(spark, hash_bytes):
    assert_same_rows(
        group_exact_duplicates(documents(spark, ROWS), hash_bytes).drop("text_sha256"),
        [
            (5, 3, 4, False),
            (3, 3, 4, True),
            (3, 3, 4, False),
            (None, 3, 4, False),
            (4, 4, 1, True),
            (6, 6, 1, True),
            (7, 7, 1, True),
            (9, 8, 2, False),
            (8, 8, 2, True),
            (None, None, 2, True),
            (None, None, 2, False),
        ],
    )


def test_deduplicates_skewed_text_to_one_row(spark):
    rows = [(n, "hot" if n % 3 else f"cold {n}") for n in range(600)] + [
        (1, "hot")
    ] * 50
    docs = corpora.with_clashing_columns(documents(spark, rows))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_rows = corpora.without_clashing_columns(drop_exact_duplicates(docs))
    assert_same_rows(deduped_rows, [(1, "hot"), *rows[:600:3]])
