import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicdesk.llm import queries
from civicdesk.llm.common.hashing import PolynomialHasher
from civicdesk.llm.suffix_dedup import remove_repeated_strings
from civicdesk.llm.suffix_sort import build_suffix_array
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, sample_dir


def reference_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Deduplicate by brute force, returning (doc ID, removed spans, remaining bytes) per row."""
    texts = [(text or "").encode() for _, text in rows]
    ngrams = [[t[i : i + length] for i in range(len(t) - length + 1)] for t in texts]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for (doc_id, _), text, doc_ngrams in zip(rows, texts, ngrams):
        mask = bytearray(len(text))
        for i, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [
            {"start": m.start(), "end": m.end()} for m in re.finditer(b"\1+", mask)
        ]
        results.append(
            (doc_id, spans, bytes(b for b, removed in zip(text, mask) if not removed))
        )
    return results


def find_repeated_word_spans(rows: list[tuple], length: int) -> list[list[dict]]:
    """Return each row's word spans covered by repeated n-grams of ``length`` words."""
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngrams = [[t[i : i + length] for i in range(len(t) - length + 1)] for t in texts]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for text, doc_ngrams in zip(texts, ngrams):
        mask = bytearray(len(text))
        for i, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                mask[i : i + length] = b"\1" * length
        results.append(
            [{"start": m.start(), "end": m.end()} for m in re.finditer(b"\1+", mask)]
        )
    return results


def reference_dedup_with_word_spans(
    rows: list[tuple], length: int, num_words: int
) -> list[tuple]:
    pairs = zip(
        reference_dedup(rows, length), find_repeated_word_spans(rows, num_words)
    )
    return [(*dedup_row, spans) for dedup_row, spans in pairs]


def run_suffix_dedup(spark, rows, *args) -> list[tuple]:
    docs = corpora.with_clashing_columns(documents(spark, rows))
    return corpora.without_clashing_columns(
        remove_repeated_strings(docs, *args).drop("text")
    )


def test_query_matches_reference(spark):
    rows = corpora.read_stored_rows(sample_dir("sf0.001"))
    expected = [
        (
            i,
            size := len(text.encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (_, text), (i, spans, deduped) in zip(rows, reference_dedup(rows, 400))
    ]
    expected = [
        (*row, sum(span["end"] - span["start"] for span in spans))
        for row, spans in zip(expected, find_repeated_word_spans(rows, 50))
    ]
    assert_same_rows(queries.repeated_strings(spark, sample_dir("sf0.001")), expected)


def test_repeated_words_below_byte_threshold_are_reported_but_not_removed(
    spark, tmp_path
):
    passage = " ".join(f"w{n}" for n in range(60))
    rows = [
        (n, f"{generate_text(n, 40)} {passage} {generate_text(n + 10, 40)}")
        for n in (1, 2)
    ]
    rows.append((3, generate_text(3, 140)))
    assert len(passage) < 400
    result = queries.repeated_strings(
        spark, corpora.write_corpus(tmp_path, documents=rows)
    )
    expected = [
        (
            i,
            len(text.encode()),
            0,
            0,
            sha256(text.encode()).hexdigest(),
            num_repeated_words,
        )
        for (i, text), num_repeated_words in zip(rows, [60, 60, 0])
    ]
    assert_same_rows(result, expected)


def test_boundaries_periodic_text_and_edge_cases_match_reference(spark):
    at_threshold, below_threshold, split_text = (
        generate_text(n, 200).replace("ü", "u") for n in range(3)
    )
    rows = [
        *make_edge_case_rows(),
        (1, f"<{at_threshold[:400]}>"),
        (2, at_threshold[:400]),
        (3, f"<{below_threshold[:399]}>"),
        (4, f"[{below_threshold[:399]}]"),
        (5, split_text[:300]),
        (6, split_text[300:600]),
        (7, split_text),
        (8, "x" * 400),
        (9, "y" * 401),
        (10, generate_text(10, 80) + "abc" * 2000 + generate_text(11, 80)),
        (11, generate_text(12, 90) + "|" + generate_text(12, 90)),
        (12, generate_text(1009, 60_000)[-500:]),
        (13, "\0" * 450),
    ]
    assert corpora.is_same_multiset(
        run_suffix_dedup(spark, rows), reference_dedup(rows, 400)
    )


def test_split_buckets_match_reference(spark):
    rng = random.Random(0)
    common = generate_text(0, 12)
    contexts = [generate_text(n, 9) for n in range(200)]
    rows = [
        (n, common[: rng.randint(15, 70)].join(rng.sample(contexts, 2)))
        for n in range(300)
    ]
    rows += [(n, common) for n in range(300, 500)] + [
        (500, "ab" * 3000),
        (501, "ab" * 900),
    ]
    assert corpora.is_same_multiset(
        run_suffix_dedup(spark, rows, 40, 600), reference_dedup(rows, 40)
    )


def test_repeated_word_boundaries_and_edge_cases_match_reference(spark):
    at_threshold = generate_text(0, 50)
    below_threshold = generate_text(1, 49)
    split_words = generate_text(2, 80).split()
    rows = [
        *make_edge_case_rows(),
        (1, f"< {at_threshold} >"),
        (2, at_threshold.replace(" ", "\r\n\t")),
        (3, f"< {below_threshold} >"),
        (4, f"[ {below_threshold} ]"),
        (5, " ".join(split_words[:40])),
        (6, " ".join(split_words[40:])),
        (7, " ".join(split_words)),
        (8, "x " * 50),
        (9, "y " * 51),
        (10, f"{generate_text(10, 80)} {'a b c ' * 2000}{generate_text(11, 80)}"),
        (11, f"{generate_text(12, 55)} | {generate_text(12, 55)}"),
        (12, generate_text(1009, 60_000)[-500:]),
        (13, at_threshold.upper()),
        (14, f"{at_threshold}\0"),
        (15, at_threshold.replace(" ", "\xa0", 1)),
    ]
    actual = run_suffix_dedup(spark, rows, 400, 2**20, 50)
    assert corpora.is_same_multiset(
        actual, reference_dedup_with_word_spans(rows, 400, 50)
    )
    assert run_suffix_dedup(spark, [], 400, 2**20, 50) == []


def test_repeated_words_in_split_buckets_match_reference(spark):
    rng = random.Random(0)
    common = generate_text(0, 40).split()
    contexts = [generate_text(n, 9) for n in range(1, 200)]
    passages = [" ".join(common[: rng.randint(15, 40)]) for _ in range(300)]
    rows = [
        (n, f" {passage} ".join(rng.sample(contexts, 2)))
        for n, passage in enumerate(passages)
    ]
    rows += [(n, " ".join(common)) for n in range(300, 500)] + [(500, "a b " * 3000)]
    actual = run_suffix_dedup(spark, rows, 400, 4000, 24)
    assert corpora.is_same_multiset(
        actual, reference_dedup_with_word_spans(rows, 400, 24)
    )


@pytest.mark.parametrize(
    "polynomial", [PolynomialHasher(), PolynomialHasher(1)], ids=["strong", "colliding"]
)
@settings(max_examples=60)
@given(
    st.lists(st.sampled_from([b"a" * 9, b"ab", b"ba", b"\0", b"\xc3"]), max_size=300),
    st.integers(8, 40),
)
def test_suffixes_are_sorted_regardless_of_hash_collisions(polynomial, parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    data = np.frombuffer(text, np.uint8)
    suffix_array, is_duplicate = build_suffix_array(
        data, starts, starts % 2, depth, polynomial
    )
    keys = [(start % 2, text[start : start + depth]) for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and keys == sorted(keys)
    assert list(is_duplicate) == [
        key == prev_key for key, prev_key in zip(keys, [None, *keys])
    ]
