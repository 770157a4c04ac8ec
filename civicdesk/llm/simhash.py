"""Detect near-duplicate documents using SimHash fingerprints and pigeonhole blocking.

The 64 bits are split into blocks. Two fingerprints that differ in at most ``d`` bits differ in at
most ``d`` blocks, so they share a bucket for at least one combination of all but ``d`` blocks.
Hamming distance is then checked within each bucket (Manku, Jain and Das Sarma, 2007). Larger
corpora use more, smaller blocks, which keeps buckets small without changing the result. Identical
fingerprints are deduplicated first, so exact duplicates add no comparisons.
"""

from functools import partial
from itertools import combinations, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.columns import array_literal
from civicdesk.llm.common.batches import Batches, build_output_schema
from civicdesk.llm.common.documents import (
    document_key,
    settle,
    text_bytes,
    with_findings,
)
from civicdesk.llm.common.linking import BucketLinker
from civicdesk.llm.common.sieve import keep_representatives
from civicdesk.operators.joins import salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

_BITS = 64
_SEED = 42
_SHINGLES_PER_CHUNK = 65_535
_MEAN_BUCKET_SIZE = 256


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text with no words has fingerprint zero and is
    clustered like any other. A bit set in exactly half the shingles resolves to 0. Duplicate rows
    get the same values. A task compares about twice ``block_size`` fingerprints at once; this
    setting does not affect the result.
    """
    return with_findings(
        docs,
        _cluster_documents(docs, shingle_words, max_distance, block_size),
        lambda finding: {
            "fingerprint": finding["node"],
            "component_id": finding["leader"]["doc_id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per :func:`group_near_duplicates` cluster, by smallest id."""
    clusters = _cluster_documents(docs, shingle_words, max_distance, BLOCK_SIZE)
    needs_dedup = (F.col("doc") != F.col("leader")) | (F.col("rows") > 1)
    return keep_representatives(
        docs, settle(clusters.filter(needs_dedup).select("doc", "leader"))
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute SimHash as the bitwise majority of XXH64 shingle hashes, including duplicates."""
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = (
        xxhash.xxh64_digest(b" ".join(shingle), _SEED) for shingle in zip(*shifted)
    )
    bit_votes = np.zeros(_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def pigeonhole_masks(fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_distance`` matches on at least one.

    Uses the fewest masks that keep buckets small for the given number of random ``fingerprints``.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"The distance must lie between 0 and {_BITS - 1}.")
    n_blocks = max_distance + 1
    while n_blocks < _BITS and fingerprints > _MEAN_BUCKET_SIZE * 2 ** (
        _BITS * (1 - max_distance / n_blocks)
    ):
        n_blocks += 1
    bounds = [_BITS * i // n_blocks for i in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each document's row count, fingerprint (``node``) and representative (``leader``)."""
    texts = docs.select(document_key(), text_bytes().alias("text"))
    schema = build_output_schema(texts, "doc", "node long")
    fingerprints = settle(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
        .groupBy("doc", "node")
        .agg(F.count("*").alias("rows"))
    )
    nodes = settle(
        fingerprints.groupBy("node").agg(
            F.min("doc").alias("first"), F.count("*").alias("copies")
        )
    )
    masks = array_literal(pigeonhole_masks(nodes.count(), max_distance), "bigint")
    members = nodes.withColumn("mask", F.explode(masks)).select(
        F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"),
        "node",
        "copies",
        F.lit(1).alias("weight"),
    )
    linker = BucketLinker(
        partial(_within_distance, max_distance=max_distance), block_size
    )
    representatives = nodes.join(linker.leaders(members, nodes), "node", "left").select(
        "node", F.coalesce("leader", "first").alias("leader")
    )
    return salted_join(fingerprints, representatives, ["node"], "doc")


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.select(["doc"]).append_column(
            "node", pa.array(fingerprints, pa.int64())
        )


def _within_distance(fingerprints: pa.Array, max_distance: int) -> np.ndarray:
    bits = fingerprints.to_numpy().view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance
