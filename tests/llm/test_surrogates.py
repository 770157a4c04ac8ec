"""All names, addresses and numbers in these tests are synthetic."""

import ipaddress
import re

import pytest

from civicdesk.llm import queries
from civicdesk.llm.entities import GIVEN_NAMES
from civicdesk.llm.surrogates import replace_personal_data
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import configured, get_physical_plan

TEXTS = {
    "email": "Write to Jo.Doe+1@Mail3.example.com, or to jo.doe+1@mail3.example.com.",
    "phone": "+1 (803) 555-0193 203.0.113.7; 803-555-0193; +44 20 7946 0958",
    "card": "4111 1111 1111 1111 is 4111111111111111, not 4111111111111112",
    "bank": "GB82 WEST 1234 5698 7654 32 and 078-05-1120",
    "ipv6": "at 2001:db8:85a3::8a2e:370:7334 now",
    "names": "Mary Smith met Mr. Smith and John O'Neil. Then Mary left.",
    "again": "Later John Smith came from 203.0.113.7",
    "cyrillic": "Это Анна Петрова и Иван Петров.",
    "greek": "Νικόλαος Παπαδόπουλος",
    "clean": "The The. Smith got 1.2.3.4.5 or 999.1.1.1 on 2024-01-02 for 1234567 at 10:30, v4.0.",
    "long": generate_text(1, 30_000) + " a@b.example " * 5000,
}


def apply_surrogates(spark, texts, key="test key", **options) -> list[str]:
    result_df = replace_personal_data(
        documents(spark, enumerate(texts)), key, **options
    )
    return [row.text for row in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    return dict(zip(TEXTS, apply_surrogates(spark, TEXTS.values())))


def shape(text: str) -> str:
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def passes_luhn_check(digits: str) -> bool:
    return (
        sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


def test_preserves_formats(new):
    for name in ("email", "card", "bank"):
        assert new[name] != TEXTS[name] and shape(new[name]) == shape(TEXTS[name])
    phone_pattern = r"\+1 \(8\d\d\) \d{3}-\d{4} [\d.]+; [\d-]{12}; \+44 2\d \d{4} \d{4}"
    assert re.fullmatch(phone_pattern, new["phone"])
    address = new["ipv6"].split()[1]
    assert ipaddress.IPv6Address(address) and address not in TEXTS["ipv6"]


def test_check_digits_are_valid(new):
    card = new["card"][:19].replace(" ", "")
    assert passes_luhn_check(card)
    assert (
        new["card"][19:] == f" is {card}, not 4111111111111112"
        and card != "4111111111111111"
    )
    iban = new["bank"][:27].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert iban.startswith("GB") and "WEST" not in iban and "078-05" not in new["bank"]


def test_entity_variants_map_to_same_surrogate(new):
    first, second = re.findall(r"\S+@\S+\.com", new["email"])
    assert first != second == first.lower() and "example" not in first
    with_code, without_code, _ = new["phone"].split("; ")
    assert re.sub(r"\D", "", with_code[:17]) == "1" + without_code.replace("-", "")
    assert (
        str(ipaddress.IPv4Address(with_code[18:]))
        == new["again"].split()[-1]
        != "203.0.113.7"
    )


def test_names_preserve_gender_script_and_coreference(new):
    pattern = r"(\w+) (\w+) met Mr\. \2 and (\w+) [A-Z]'[A-Z]\w+\. Then \1 left\."
    mary, smith, john = re.fullmatch(pattern, new["names"]).groups()
    assert mary in GIVEN_NAMES["female, Latin"] and john in GIVEN_NAMES["male, Latin"]
    assert not {mary, smith, john} & {"Mary", "Smith", "John"}
    assert new["again"].startswith(f"Later {john} {smith} came")
    pattern = r"Это (\w+) [А-Я][а-я]{3}ова и (\w+) [А-Я][а-я]{3}ов\."
    anna, ivan = re.fullmatch(pattern, new["cyrillic"]).groups()
    assert (
        anna in GIVEN_NAMES["female, Cyrillic"]
        and ivan in GIVEN_NAMES["male, Cyrillic"]
    )
    assert (
        re.fullmatch(r"\w+ [Α-Ω][α-ω]{9}ος", new["greek"])
        and "Петров" not in new["cyrillic"]
    )


def test_clean_text_is_unchanged_and_long_text_is_fully_processed(new):
    assert new["clean"] == TEXTS["clean"]
    words = new["long"].split()
    assert words[:30_000] == generate_text(1, 30_000).split()
    assert words[30_000:] == [words[-1]] * 5000 and words[-1] != "a@b.example"


def test_surrogates_do_not_collide_with_each_other_or_originals(spark):
    originals = [f"{a}@{b}.example" for a in "aeiou" for b in "aei"]
    surrogates = apply_surrogates(spark, originals, draws_in_format=2)
    assert len(set(surrogates)) == len(originals) and set(surrogates).isdisjoint(
        originals
    )


def test_surrogates_are_deterministic_per_key(spark, new):
    assert apply_surrogates(spark, [TEXTS["email"]]) == [new["email"]]
    assert apply_surrogates(spark, [TEXTS["email"]], key="another") != [new["email"]]


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_preserves_edge_case_rows_and_other_columns(spark, monkeypatch, limit):
    monkeypatch.setattr("civicdesk.operators.joins.MAX_LOOKUP_BYTES", limit)
    rows = make_edge_case_rows() + [
        (None, "203.0.113.7"),
        (7, "203.0.113.7"),
        (7, "203.0.113.7"),
    ]
    docs = corpora.with_clashing_columns(documents(spark, rows))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = replace_personal_data(docs, "test key")
        plan = get_physical_plan(result_df)
        results = corpora.without_clashing_columns(result_df)
    strategy = "BroadcastHashJoin" if limit else "SortMergeJoin"
    assert re.findall(r"(\w+Join) .*LeftOuter", plan) == [strategy]
    assert ("LeftSemi" in plan) != bool(limit) and not re.search(
        "Python|Pandas|Arrow", plan
    )
    assert corpora.is_same_multiset(
        [row[:2] for row in results if not row[2]], make_edge_case_rows()
    )
    (text,) = {text for _, text, surrogates in results if surrogates}
    assert [row[2] for row in results if row[2]] == [
        [{"kind": "ipv4", "text": text}]
    ] * 3


def test_replaces_all_pii_in_sample(spark, sample):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d+\.\d+\.\d+\.\d+|\+1 \(\d+\) [\d-]+|\b[2-6]\d{15}\b"
    )

    def find_pii(text: str) -> list[str]:
        return [
            match
            for match in pii_pattern.findall(text)
            if not match.isdigit() or passes_luhn_check(match)
        ]

    original_texts = dict(corpora.read_stored_rows(sample))
    original_pii = {
        entity for text in original_texts.values() for entity in find_pii(text)
    }
    assert len(original_pii) > 20
    for row in queries.personal_data_surrogates(spark, sample).collect():
        assert pii_pattern.split(row.text) == pii_pattern.split(
            original_texts[row.doc_id]
        )
        assert original_pii.isdisjoint(find_pii(row.text))
        assert (
            row.n_replaced
            == len(find_pii(row.text))
            == len(find_pii(original_texts[row.doc_id]))
        )
