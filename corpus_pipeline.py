"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the full output of the previous one. All stages except the last only filter
rows, preserving their values and any extra columns. Empty input produces empty output, null text
is treated as an empty string, and null IDs sort last.
"""

from pyspark.sql import DataFrame, SparkSession

from civicdesk.llm.common.documents import read_corpus_table, settle
from civicdesk.llm.decontamination import drop_contaminated
from civicdesk.llm.exact_dedup import drop_exact_duplicates
from civicdesk.llm.language_id import filter_by_language, train_language_model
from civicdesk.llm.mixing import plan_mix
from civicdesk.llm.simhash import drop_near_duplicates
from civicdesk.storage.scratch import release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the input labels and keep confidently classified documents.

    Documents are dropped if they contain no letters, match no language, or tie between languages.
    Unlabelled and duplicate rows are classified like any other row. If no rows are labelled, every
    document containing a letter is kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the smallest ID even if rows are identical."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the source weights and sort them in training order.

    Adds or replaces ``epoch`` and ``word_offset``. Null is treated as its own source, duplicate
    rows are counted separately, and documents with no words are dropped.
    """
    return plan_mix(docs).documents()


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each to Parquet.

    Each intermediate table is deleted once the next is written, to limit storage usage.
    """
    docs = input_docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = settle(stage(spark, docs, sf_dir))
        if previous_docs is not input_docs:
            release(previous_docs)
    return docs
