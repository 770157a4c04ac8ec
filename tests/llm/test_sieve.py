import pytest
from pyspark.sql import functions as F

from civicdesk.llm.common import sieve
from civicdesk.llm.common.documents import document_key, settle
from civicdesk.llm.exact_dedup import drop_exact_duplicates
from civicdesk.llm.simhash import drop_near_duplicates
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, configured, get_physical_plan

ROWS = [(n, f"text {n}") for n in range(500)] + make_edge_case_rows()


def is_wanted(doc_id: int | None) -> bool:
    return doc_id is None or doc_id % 5 == 0


def split_documents(docs):
    target_keys = docs.filter("doc_id IS NULL OR doc_id % 5 = 0").select(document_key())
    return sieve.split_by_bitmap(docs, settle(target_keys))


@pytest.mark.parametrize(
    ("slots", "strays"),
    [(sieve.SLOTS, range(1)), (256, range(90, 180)), (1, range(407, 408))],
)
def test_smaller_bitmap_adds_false_positives_but_no_false_negatives(
    spark, monkeypatch, slots, strays
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    docs = corpora.with_clashing_columns(documents(spark, ROWS))
    candidates, unmatched = map(corpora.without_clashing_columns, split_documents(docs))
    assert corpora.is_same_multiset(candidates + unmatched, ROWS)
    assert not any(is_wanted(doc_id) for doc_id, _ in unmatched)
    assert sum(not is_wanted(doc_id) for doc_id, _ in candidates) in strays


def test_handles_int32_ids_and_bitmap_column_name_collisions(spark):
    docs = documents(spark, ROWS[:6]).select(
        F.col("doc_id").cast("int"),
        "text",
        F.lit("w").alias("word"),
        F.lit("b").alias("bits"),
    )
    assert_same_rows(
        split_documents(docs)[0], [(0, "text 0", "w", "b"), (5, "text 5", "w", "b")]
    )


def test_bitmap_split_does_not_shuffle(spark, sample):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for split_df in split_documents(
            spark.read.parquet(f"{sample}/documents.parquet")
        ):
            assert "Exchange hashpartitioning" not in get_physical_plan(split_df)


@pytest.mark.parametrize("slots", [sieve.SLOTS, 1], ids=["sparse", "full"])
@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_bitmap_size_does_not_affect_deduplication(spark, monkeypatch, drop, slots):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    expected = [
        (1, "copied"),
        (2, "same id"),
        (3, "repeated"),
        (4, "alone"),
        (None, "no id"),
    ]
    duplicates = [(2, "copied"), (None, "copied"), (3, "repeated"), (None, "no id")]
    assert_same_rows(drop(documents(spark, duplicates + expected)), expected)
