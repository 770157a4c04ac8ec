"""Remove exact and near-duplicate passages using paragraph-level MinHash LSH.

The first pass shuffles only bucket ids and locations to find candidate passages that share a
bucket. Only the candidates are extracted from their texts. Identical passages are collapsed, and
distinct paragraphs that share a band are linked if their exact Jaccard similarity meets the
threshold. The first passage in each connected component is kept and the rest are removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.llm.common.batches import (
    Batches,
    split_batches_by_bytes,
    build_output_schema,
)
from civicdesk.llm.common.documents import (
    document_key,
    settle,
    text_bytes,
    with_findings,
)
from civicdesk.llm.common.expressions import (
    replace_spans,
    merge_spans,
    array_or_empty,
    span,
)
from civicdesk.llm.common.hashing import PolynomialHasher
from civicdesk.llm.common.linking import BucketLinker
from civicdesk.llm.minhash import PassageRules, TokenizedTexts, normalise_passages
from civicdesk.operators.joins import salted_join

DEFAULT_RULES = PassageRules()
BLOCK_SIZE = 512

_BATCH_BYTES = 2**20
# Each multiple of this many bytes counts as one extra paragraph towards the block size.
_BYTES_PER_WEIGHT = 4096


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Remove passages that duplicate an earlier one from ``text``, and report their spans.

    Passages are ordered by document id, then by position. ``repeated_spans`` holds the UTF-8 byte
    ranges of all matched passages, ``removed_spans`` those that were removed, and ``copied_from``
    the ids of the documents with the originals. If a duplicate is not a whole paragraph, up to
    ``sure_words - min_words`` words may remain at either end. Null, empty and blank texts are
    unchanged. Duplicate rows count as one document and don't match each other. A task compares
    about twice ``block_size`` paragraphs at once; this setting does not affect the result.
    """
    passages = _find_candidate_passages(
        docs.select(document_key(), text_bytes().alias("text")), rules
    )
    distinct_passages = settle(
        passages.groupBy("paragraph", "wording")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    matched = (
        distinct_passages.join(
            _find_representatives(
                distinct_passages.where("paragraph"), rules, block_size
            ),
            "node",
            "left",
        )
        .where(F.col("leader").isNotNull() | (F.col("copies") > 1))
        .select("paragraph", "wording", F.coalesce("leader", "first").alias("leader"))
    )
    is_duplicate = F.col("goes")
    original_doc_id = F.col("leader.doc.doc_id")
    passage_span = span(_passage_start(F.col("place")), F.col("place.end"))
    findings = (
        _flag_duplicates(
            salted_join(passages, matched, ["paragraph", "wording"], "place")
        )
        .groupBy(F.col("place.doc").alias("doc"))
        .agg(
            merge_spans(F.collect_set(passage_span)).alias("repeated_spans"),
            merge_spans(F.collect_set(F.when(is_duplicate, passage_span))).alias(
                "removed_spans"
            ),
            F.sort_array(F.collect_set(F.when(is_duplicate, original_doc_id))).alias(
                "copied_from"
            ),
        )
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        cleaned = replace_spans(text_bytes(), finding["removed_spans"])
        report_cols = {
            name: array_or_empty(finding[name]) for name in findings.columns[1:]
        }
        return {
            "text": F.when(finding.isNull(), F.col("text")).otherwise(cleaned),
            **report_cols,
        }

    return with_findings(docs, settle(findings), build_output_columns)


def _passage_location(start: Column, end: Column) -> Column:
    """Build a location in ``doc`` that sorts by end, so a multi-line passage follows its lines."""
    return F.struct(
        "doc", end.cast("int").alias("end"), (end - start).cast("int").alias("size")
    )


def _passage_start(location: Column) -> Column:
    return location["end"] - location["size"]


def _flag_duplicates(members: DataFrame) -> DataFrame:
    """Flag duplicates in ``goes``. A passage that contains its ``leader`` is not a duplicate."""
    location = F.col("place")
    representative = F.col("leader")
    is_duplicate = (location["doc"] != representative["doc"]) | (
        _passage_start(location) > _passage_start(representative)
    )
    flagged = settle(members.select("place", "leader", is_duplicate.alias("goes")))
    duplicates = flagged.where("goes")
    originals = flagged.where(~F.col("goes")).join(
        duplicates.select("leader").distinct(), "leader"
    )
    return duplicates.unionByName(originals)


def _find_candidate_passages(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the location and normalised text of each passage that shares a bucket."""
    hashed = texts.mapInArrow(
        partial(_bucket_batches, rules=rules),
        build_output_schema(
            texts, "doc", "start long, end long, paragraph boolean, bucket long, n long"
        ),
    )
    # Passages that already collided within their task have a null bucket. Salt them to avoid skew.
    salted = hashed.withColumn(
        "bucket", F.coalesce("bucket", F.xxhash64("doc", "start"))
    )
    candidates = (
        salted.withColumn("n", F.sum("n").over(Window.partitionBy("bucket")))
        .where(F.col("n") > 1)
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "end", "paragraph")).alias("passages"))
    )
    start, end = F.col("start"), F.col("end")
    passages = (
        texts.dropDuplicates(["doc"])
        .join(settle(candidates), "doc")
        .select("doc", "text", F.inline("passages"))
        .select(
            _passage_location(start, end).alias("place"),
            "paragraph",
            F.substring("text", start + 1, end - start).alias("wording"),
        )
    )
    return settle(passages.mapInArrow(_normalise_batches, passages.schema))


def _find_representatives(
    paragraphs: DataFrame, rules: PassageRules, block_size: int
) -> DataFrame:
    """Map each distinct paragraph with a near duplicate to the first location in its component."""
    payloads = paragraphs.select("node", F.col("wording").alias("payload"))
    weight = (1 + F.length("wording") / _BYTES_PER_WEIGHT).alias("weight")
    members = settle(
        paragraphs.select("node", "copies", weight, "wording").mapInArrow(
            partial(_band_batches, rules=rules),
            "node long, copies long, weight double, bucket long",
        )
    )
    # Similar paragraphs collide in most bands, so deduplicate buckets that have the same members.
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("digest"))
        .where(F.col("size") > 1)
        .groupBy("size", "digest")
        .agg(F.min("bucket").alias("bucket"))
    )
    candidates = settle(
        salted_join(members, candidate_buckets.select("bucket"), ["bucket"], "node")
    )
    return settle(
        BucketLinker(rules.similar, block_size, payloads).leaders(
            candidates, paragraphs
        )
    )


def _bucket_batches(batches: Batches, rules: PassageRules) -> Batches:
    hasher = PolynomialHasher()
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        tokens = TokenizedTexts(batch["text"], rules, hasher)
        for is_paragraph, word_starts, word_ends, buckets in _iter_passages(
            tokens, rules
        ):
            passage_idx, bucket, counts = _preaggregate_buckets(buckets)
            row, start, end = tokens.locate(
                word_starts[passage_idx], word_ends[passage_idx]
            )
            yield pa.record_batch(
                [
                    batch["doc"].take(row),
                    start,
                    end,
                    np.full(len(row), is_paragraph),
                    bucket,
                    counts,
                ],
                ["doc", "start", "end", "paragraph", "bucket", "n"],
            )


def _iter_passages(
    tokens: TokenizedTexts, rules: PassageRules
) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield groups of passages as ``(is_paragraph, word_starts, word_ends, buckets)``."""
    for word_starts, word_ends, buckets in tokens.paragraphs(), tokens.wrapped():
        # Identical shingle sets collide in every band, so one band is enough for exact matches.
        exact_only = rules.needs_equal(word_ends - word_starts)
        yield True, word_starts[exact_only], word_ends[exact_only], buckets[
            exact_only, :1
        ]
        yield True, word_starts[~exact_only], word_ends[~exact_only], buckets[
            ~exact_only
        ]
    yield False, *tokens.excerpts()


def _preaggregate_buckets(
    buckets: np.ndarray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each bucket's first passage and count, then the other passages with a null bucket."""
    codes, unique_buckets = pd.factorize(buckets.ravel())
    is_first = codes > np.maximum.accumulate(np.append(-1, codes))[:-1]
    passage_idx = np.arange(len(codes)) // buckets.shape[1]
    colliding_idx = np.unique(passage_idx[~is_first])
    return (
        np.append(passage_idx[is_first], colliding_idx),
        pa.concat_arrays(
            [pa.array(unique_buckets), pa.nulls(len(colliding_idx), pa.int64())]
        ),
        np.append(np.bincount(codes), np.full(len(colliding_idx), 2)),
    )


def _normalise_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.drop_columns("wording").append_column(
            "wording", normalise_passages(batch["wording"])
        )


def _band_batches(batches: Batches, rules: PassageRules) -> Batches:
    hasher = PolynomialHasher()
    for batch in split_batches_by_bytes(batches, "wording", _BATCH_BYTES):
        _, _, buckets = TokenizedTexts(batch["wording"], rules, hasher).paragraphs()
        members = batch.drop_columns("wording").take(
            np.arange(buckets.size) // buckets.shape[1]
        )
        yield members.append_column("bucket", pa.array(buckets.ravel()))
