"""Bitmap pre-filtering of documents during the scan, so unmatched texts are never shuffled.

The target document ids are hashed into a fixed-size bitmap, a Bloom filter with one hash function.
It has no false negatives. The false positive rate is about 1% for a million ids and a third for
fifty million, so an exact join must follow.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.common.documents import settle, without_documents
from civicdesk.operators.joins import fits_broadcast

# Only the bitmap's non-zero 64-bit words are broadcast: at most 2 ** 21 pairs of longs.
SLOTS = 2**27


def split_by_bitmap(
    rows: DataFrame, targets: DataFrame, doc_id: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``doc`` may be in the materialised ``targets``, and the rest.

    Rows with the same ``doc_id`` end up on the same side, as do all rows with a null id.
    """
    word_index, bit_offset = _bitmap_position(F.col("doc.doc_id"))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    bitmap = F.broadcast(
        settle(
            targets.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            )
        )
    )
    word_index, bit_offset = _bitmap_position(rows[doc_id])
    is_set = (bitmap["word"] == word_index) & (
        F.bit_get(bitmap["bits"], bit_offset) == 1
    )
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row per ``leader`` in the materialised ``members``, and all rows of ungrouped documents.

    ``members`` must list every ``doc`` that isn't its own leader or that has several rows.
    """
    candidates, non_candidates = split_by_bitmap(docs, members)
    duplicates = members.filter(F.col("doc") != F.col("leader"))
    return non_candidates.union(without_documents(candidates, duplicates, once=True))


def join_sparse_findings(
    docs: DataFrame,
    findings: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``join_fn(docs, findings)``, a join on ``doc``, when few documents have findings.

    The findings are broadcast if they are small enough. Otherwise, only rows that pass the bitmap
    filter are shuffled, and the rest are joined to an empty table without a shuffle.
    """
    materialised = settle(findings)
    if fits_broadcast(materialised):
        return join_fn(docs, F.broadcast(materialised))
    candidates, non_candidates = split_by_bitmap(docs, materialised)
    return join_fn(non_candidates, materialised.limit(0)).union(
        join_fn(candidates, materialised)
    )


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return an id's word index in the bitmap and its bit offset within that word."""
    slot = F.pmod(F.xxhash64(doc_id.cast("bigint")), F.lit(SLOTS))
    return F.shiftright(slot, 6), (slot % 64).cast("int")
