import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from civicdesk.llm import language_id, queries
from civicdesk.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, values

LABELLED_TEXTS = [
    ("abracadabra abracadabra", "aa"),
    ("cabra", "aa"),
    ("zyzzy züzzy", "zz"),
    ("zyzzy züzzy", "zz tied"),
    ("unlabelled", None),
    (None, "no text"),
    ("", "no text"),
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""
    padded = [b"\xff" * order + example.encode() for example in training_texts]
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded: set[int] = set()
        for depth in range(order, -1, -1):
            context = data[pos - depth : pos]
            counts = Counter(
                s[i]
                for s in padded
                for i in range(order, len(s))
                if s[i - depth : i] == context
            )
            total = len(counts) + sum(
                n for byte, n in counts.items() if byte not in excluded
            )
            if counts:
                bits -= math.log2((counts[data[pos]] or len(counts)) / total)
            if counts[data[pos]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(255 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        values(spark, "text string, lang string", LABELLED_TEXTS), order=3
    )


@pytest.mark.parametrize("chunk", [5, 2**21])
def test_code_lengths_match_reference_implementation(model, monkeypatch, chunk):
    monkeypatch.setattr(language_id, "_CHUNK", chunk)
    texts = ["abracadabra", "", "zz", "brad züzzy 漢", "a" * 40]
    code_lengths = model.code_lengths(pa.array(texts, pa.binary()))
    assert model.languages == ["aa", "zz", "zz tied"]
    for column, language in zip(code_lengths.T, model.languages):
        training_texts = [text for text, label in LABELLED_TEXTS if label == language]
        assert list(column) == pytest.approx(
            [reference_code_length(training_texts, t, 3) for t in texts]
        )


def test_classifies_held_out_documents_accurately(spark, sample):
    labels = {
        doc_id: lang for doc_id, _, lang in corpora.read_stored_rows(sample, columns=3)
    }
    rows = queries.document_languages(spark, sample).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) / len(correct) >= 0.98 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(30)}
    rows = [
        (n, generate_text(n, 20), "secret" if is_held_out else "open")
        for n, is_held_out in held_out.items()
    ]
    result = queries.document_languages(
        spark, corpora.write_corpus(tmp_path, documents=rows)
    )
    assert {row.lang_pred for row in result.collect()} == {"open"}


def test_handles_edge_case_texts_and_tied_scores(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 ?!"),
        (2, "abra"),
        (3, "zyzzy züzzy"),
        (4, "abra" + "漢字" * 9),
    ]
    docs = corpora.with_clashing_columns(documents(spark, rows))
    actual = corpora.without_clashing_columns(identify_languages(docs, model))
    assert corpora.is_same_multiset([row[:2] for row in actual], rows)
    predictions = {
        text: (language, round(score, 2)) for _, text, language, score, _ in actual
    }
    assert {predictions[text] for text in (None, "", " \t\r\n", "12 ?!")} == {
        ("und", 0)
    }
    assert (predictions["abra"], predictions["zyzzy züzzy"]) == (("aa", 1), ("zz", 0.5))
    filtered_docs = filter_by_language(
        docs.filter("doc_id in (1, 2, 3, 4, 1001)"), model
    )
    assert_same_rows(corpora.without_clashing_columns(filtered_docs), [(2, "abra")])


def test_empty_model_drops_only_texts_without_letters(spark):
    model = train_language_model(
        values(spark, "text string, lang string", [("abc", None)])
    )
    docs = documents(spark, [(1, "abc"), (2, "123")])
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert_same_rows(filter_by_language(docs, model), [(1, "abc")])


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    rows = [("many", f"{n:010d}".encode()) for n in range(2000)] + [
        ("many", b"0" * 10)
    ] * 1000
    texts = values(spark, "lang string, text binary", [*rows, ("rare", b"x" * 5000)])
    languages, sample = language_id._sample_training_texts(texts, 1000)
    assert languages == ["many", "rare"]
    assert Counter(row.language for row in sample.collect()) == {0: 50, 1: 1}
