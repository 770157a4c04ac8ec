"""Queries that run each corpus operator on a data directory's full tables and report per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.llm.common.documents import read_corpus_table, text_bytes
from civicdesk.llm.common.expressions import total_length
from civicdesk.llm.decontamination import find_contamination
from civicdesk.llm.exact_dedup import group_exact_duplicates
from civicdesk.llm.language_id import identify_languages, train_language_model
from civicdesk.llm.mixing import plan_mix
from civicdesk.llm.passage_dedup import remove_repeated_passages
from civicdesk.llm.secret_scan import BASE_RULES, find_secrets
from civicdesk.llm.simhash import group_near_duplicates
from civicdesk.llm.suffix_dedup import MIN_WORDS, remove_repeated_strings
from civicdesk.llm.surrogates import replace_personal_data
from civicdesk.llm.url_filter import UrlRule, classify_urls

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
FOLDS = 5
# This key is public, so use it for demos only.
DEMO_KEY = "not a secret"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark text, and summarise the matched items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        total_length(F.col("hit_spans")).alias("n_hit"),
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier passages removed."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        total_length(F.col("repeated_spans")).alias("n_repeated"),
        total_length(F.col("removed_spans")).alias("n_removed"),
        _array_size(F.col("removed_spans")).alias("n_spans"),
        "copied_from",
        "text",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all duplicate substrings of 400 bytes or more.

    ``n_repeated_words`` counts the words in duplicate 50-word passages, whether removed or not.
    """
    return remove_repeated_strings(
        _read_documents(spark, data_dir), min_words=MIN_WORDS
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_length(F.col("removed_spans")).alias("n_removed"),
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        total_length(F.col("repeated_word_spans")).alias("n_repeated_words"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster id."""
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def personal_data_surrogates(
    spark: SparkSession, data_dir: str, key: str = DEMO_KEY
) -> DataFrame:
    """Return each document with PII replaced by surrogate values. Pass a secret ``key``."""
    return replace_personal_data(_read_documents(spark, data_dir), key).select(
        "doc_id",
        _array_size(F.col("surrogates")).alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("surrogates.kind")), ",").alias(
            "kinds"
        ),
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document in a mix with source weights of 5, 2 and 1."""
    return plan_mix(_read_documents(spark, data_dir)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on four of five folds, and predict every document's language.

    Documents with a null id have no fold: they are excluded from training and ``held_out`` is null.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold == 0)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, and count the matches of the three base rules."""
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group."""
    return group_exact_duplicates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size(array: Column) -> Column:
    return F.size(array).cast("bigint")
