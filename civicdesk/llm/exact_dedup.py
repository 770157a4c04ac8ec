"""Exact deduplication by a 128-bit content hash, verified byte by byte.

Texts are compared after collapsing each run of ASCII whitespace to one space. Rows are first
grouped by hash alone. Only rows that share a hash are then grouped by content, so hash collisions
end up in separate groups. Both groupings use partial aggregation before the shuffle and are joined
back with a salted join to handle skew, so a text may have any number of duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.common.documents import document_key, settle, text_or_empty
from civicdesk.llm.common.expressions import collapse_whitespace
from civicdesk.llm.common.sieve import keep_representatives, split_by_bitmap
from civicdesk.operators.joins import salted_join

HASH_BYTES = 16


def group_exact_duplicates(docs: DataFrame, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Exactly one row of each group is kept, even if rows repeat or tie on the id, and ``group_size``
    counts them all. Null and empty texts form one group. ``keep_id`` is null only for a group
    without any id. The content hash is the first ``hash_bytes`` bytes of the SHA-256.
    """
    row_hashes = _hash_rows(docs)
    representative = F.col("keeper")
    return row_hashes.join(
        _find_duplicates(docs, row_hashes, hash_bytes), "doc", "left"
    ).select(
        F.col("doc.doc_id"),
        F.coalesce(representative["doc"], "doc")["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (representative.isNull() | (representative["row"] == F.col("row"))).alias(
            "kept"
        ),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """Return the rows that :func:`group_exact_duplicates` marks as kept, unchanged."""
    duplicates = _find_duplicates(docs, _hash_rows(docs), hash_bytes)
    return keep_representatives(
        docs, duplicates.select("doc", F.col("keeper.doc").alias("leader"))
    )


def _normalised_content() -> Column:
    return collapse_whitespace(text_or_empty()).cast("binary")


def _hash_rows(docs: DataFrame) -> DataFrame:
    # Row ids distinguish identical rows. Materialising them keeps them stable across retries.
    row_id = F.monotonically_increasing_id().alias("row")
    sha256 = F.unhex(F.sha2(_normalised_content(), 256)).alias("sha256")
    return settle(docs.select(document_key(), row_id, sha256))


def _find_duplicates(
    docs: DataFrame, row_hashes: DataFrame, hash_bytes: int
) -> DataFrame:
    """Return ``keeper`` and ``group_size`` for each document that shares its hash with another row."""
    hashed = row_hashes.select(
        "doc", "row", F.substring("sha256", 1, hash_bytes).alias("hash")
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter(F.col("count") > 1)
    candidates = settle(
        salted_join(hashed, duplicate_hashes, ["hash"], "row")
        .groupBy("doc", "hash")
        .agg(F.min("row").alias("row"), F.count("*").alias("rows"))
    )
    candidate_docs, _ = split_by_bitmap(docs, candidates)
    contents = settle(
        candidate_docs.select(document_key(), "text")
        .dropDuplicates(["doc"])
        .join(candidates, "doc")
        .select("doc", "row", "rows", "hash", _normalised_content().alias("content"))
    )
    groups = contents.groupBy("hash", "content").agg(
        F.min(F.struct("doc", "row")).alias("keeper"), F.sum("rows").alias("group_size")
    )
    members = salted_join(contents, groups, ["hash", "content"], "row")
    return settle(members.select("doc", "keeper", "group_size"))
