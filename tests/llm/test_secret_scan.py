"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicdesk.llm import queries
from civicdesk.llm.automaton import Automaton
from civicdesk.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretScanner,
    redact_secrets,
)
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan

# Maps each secret type to (regex, capture group to measure, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    *"token PassWord api_key apikey ſecret = : ' \" AKIA ABCD1234 abcdefg é 𝔘".split(),
    *[" ", " " * 200, "\n", "0123456789abcdef", "0123456789abcde"],
]


def plain_secrets(text: str | None) -> list[tuple]:
    secrets = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def report(doc_id: int | None, text: str | None) -> tuple:
    secrets = plain_secrets(text)
    serialized = ",".join(":".join(map(str, secret)) for secret in secrets)
    counts = [sum(secret[0] == kind for secret in secrets) for kind in REFERENCE_RULES]
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner(BASE_RULES)


def test_query_matches_reference_regexes(spark, sample, tmp_path):
    rows = corpora.read_stored_rows(sample) + make_edge_case_rows()
    rows += [
        (1, "token=token = abcdefghij"),
        (2, generate_text(1, 200_000) + " secret:" + "a" * 3000),
    ]
    result = queries.document_secrets(
        spark, corpora.write_corpus(tmp_path, documents=rows)
    )
    assert_same_rows(result, [report(*row) for row in rows])
    assert get_physical_plan(result).count(
        "scan("
    ) == 1 and "Exchange" not in get_physical_plan(result)


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), max_size=6)
)
def test_scanner_matches_reference_regexes(scanner, texts):
    actual = scanner.scan(pa.array(texts, pa.binary())).to_pylist()
    assert [[tuple(s.values()) for s in secrets] for secrets in actual] == list(
        map(plain_secrets, texts)
    )


def test_detects_known_token_formats():
    examples = {
        "github": "ghp_" + "Z" * 36,
        "gitlab": "glpat-" + "Z" * 20,
        "google": "AIza" + "Z" * 35,
        "slack": "xoxb-" + "Z" * 20,
        "stripe": "sk_live_" + "Z" * 24,
        "jwt": "eyJZ.eyJZ.ZZ",
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nZZZZ\nZZ==",
        "url_password": "://me:made-up@",
    }
    texts = pa.array([f"é {text} " for text in examples.values()] + ["ghp_" + "Z" * 35])
    assert SecretScanner(DEFAULT_RULES).scan(texts).to_pylist() == [
        *(
            [{"kind": kind, "start": 2, "end": 2 + len(text)}]
            for kind, text in examples.items()
        ),
        [],
    ]


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a{2,4}[^a]?", r"(?i:A)\d+|b.", "a(ba*)*1"]
)
def test_automaton_accepts_at_match_end_positions(pattern):
    data = np.random.default_rng(0).choice(np.frombuffer(b"aaabb1\n", np.uint8), 700)
    ends, _ = Automaton.compile([pattern], anywhere=True).matches(data)
    suffix_regex = re.compile(rf"(?:{pattern})\Z".encode())
    assert list(ends) == [
        i for i in range(700) if suffix_regex.search(data[: i + 1].tobytes())
    ]


def test_automaton_is_minimal_and_rejects_unsupported_patterns():
    assert len(Automaton.compile(["(a|b)*abb"], anywhere=True).transitions) == 4
    assert len(Automaton.compile(["ax|bx|cx"]).transitions) == 4
    for pattern in (r"(a)\1", "a(?=b)", "a*"):
        with pytest.raises(ValueError):
            Automaton.compile([pattern])


def test_overlapping_secrets_are_redacted_once(spark):
    rows = [(1, f"é token = '{'f' * 40}' and AKIA{'Z' * 16}."), (2, None), (3, "plain")]
    redacted_docs = redact_secrets(
        corpora.with_clashing_columns(documents(spark, rows))
    )
    expected = [(1, "é [SECRET]' and [SECRET]."), *rows[1:]]
    assert_same_rows(corpora.without_clashing_columns(redacted_docs), expected)
