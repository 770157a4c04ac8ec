import re

import pytest

from civicdesk.llm.common.documents import document_key, settle, without_documents
from civicdesk.llm.mixing import plan_mix
from tests.support import configured, get_physical_plan, sample_dir


@pytest.fixture
def docs(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")


def find_document_shuffles_and_limits(plan: str) -> list[str]:
    """Return the shuffles and partial limits that follow the document scan, in execution order."""
    return re.findall(r"Exchange|Partial", plan.partition("FileScan")[0])[::-1]


def test_dropping_documents_deduplicates_before_single_text_shuffle(docs):
    keys_to_drop = settle(docs.filter("doc_id < 10").select(document_key()))
    plan = get_physical_plan(without_documents(docs, keys_to_drop, once=True))
    assert find_document_shuffles_and_limits(plan) == ["Partial", "Exchange"]


def test_mix_shuffles_text_only_for_upsampling_and_sorting(docs):
    plan = get_physical_plan(plan_mix(docs).documents())
    assert find_document_shuffles_and_limits(plan) == [
        "Partial",
        "Exchange",
        "Exchange",
    ]
