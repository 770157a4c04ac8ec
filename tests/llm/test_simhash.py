import random
import re
from itertools import combinations

import pytest
import xxhash

from civicdesk.llm import queries
from civicdesk.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    pigeonhole_masks,
)
from tests.llm import corpora
from tests.llm.corpora import documents, edited, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [column.count("1") for column in zip(*[f"{h:064b}" for h in hashes])]
    return sum(
        1 << 63 - bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = corpora.find_connected_components(len(rows), edges)
    return [
        (row[0], simhash, rows[root][0])
        for row, simhash, root in zip(rows, fingerprints, roots)
    ]


def test_query_matches_brute_force(spark, sample):
    clusters = reference_clusters(corpora.read_stored_rows(sample))
    expected = [(doc_id, f"{simhash:016x}", root) for doc_id, simhash, root in clusters]
    assert_same_rows(queries.near_duplicates(spark, sample), expected)


def test_near_duplicate_clusters_in_split_buckets_match_brute_force(spark):
    similar_rows = [
        (n, edited(generate_text(1, 220), n, 219 - n // 2)) for n in range(150)
    ]
    docs = corpora.with_clashing_columns(
        documents(spark, similar_rows + make_edge_case_rows())
    )
    actual = corpora.without_clashing_columns(
        group_near_duplicates(docs, block_size=4).drop("text")
    )
    expected = reference_clusters(similar_rows + make_edge_case_rows())
    assert 1 < len({root for _, _, root in expected[1:151]}) < 140
    assert_same_rows(
        [(doc_id, simhash % 2**64, root) for doc_id, simhash, root in actual], expected
    )


@pytest.mark.parametrize("words", [0, 1, 3, 4, 5, 70_000])
def test_fingerprint_matches_reference_for_short_long_and_tied_inputs(words):
    text = generate_text(words, words).title()
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("corpus", "tables"), [(0, 5), (10**6, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_fingerprints_within_hamming_threshold_match_under_some_mask(corpus, tables):
    masks = pigeonhole_masks(corpus, 4)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(2, 3000)
    rows = [
        (4, text),
        *[(2, edited(text, 7))] * 2,
        (3, generate_text(3, 50)),
        (6, None),
        (5, ""),
    ]
    deduped_docs = drop_near_duplicates(
        corpora.with_clashing_columns(documents(spark, rows))
    )
    assert sorted(row[0] for row in corpora.without_clashing_columns(deduped_docs)) == [
        2,
        3,
        5,
    ]
