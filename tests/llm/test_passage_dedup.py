import random
import textwrap
from itertools import combinations

import pyarrow as pa
import pytest

from civicdesk.llm import queries
from civicdesk.llm.common.hashing import PolynomialHasher
from civicdesk.llm.minhash import PassageRules, TokenizedTexts
from civicdesk.llm.passage_dedup import remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import documents, edited, make_edge_case_rows, generate_text


def shingles(text: str, length: int = 5) -> set[tuple]:
    words = text.encode().lower().split()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def jaccard(a: str, b: str) -> float:
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_paragraph_clusters_in_split_buckets_match_brute_force(spark):
    rng = random.Random(0)
    edits = [rng.sample(range(110), rng.randint(1, 3)) for _ in range(120)]
    texts = [
        edited(generate_text(n % 3, 110), *positions)
        for n, positions in enumerate(edits)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    roots = corpora.find_connected_components(120, edges)
    assert 10 < len(set(roots)) < 100
    paragraph_only_rules = PassageRules(sure_words=1000, recall=0.99999)
    docs = documents(spark, enumerate(texts))
    result = remove_repeated_passages(docs, paragraph_only_rules, block_size=3)
    assert {row.doc_id: (row.text, row.copied_from) for row in result.collect()} == {
        n: (texts[n], []) if root == n else ("", [root]) for n, root in enumerate(roots)
    }


def test_removes_duplicates_and_keeps_first_occurrences_and_edge_cases(spark):
    paragraph = generate_text(1, 49)
    passage = generate_text(2, 51)
    short_text = generate_text(3, 29)
    rows = [
        (1, f"{paragraph}\nFoot\n{short_text}"),
        (2, f"Head\n{edited(paragraph, 20).upper().replace('Ü', 'ü')}\n{short_text}"),
        (3, f"{generate_text(4, 70)} {passage} {generate_text(5, 70)}"),
        (
            4,
            f"{generate_text(6, 70)} {passage.replace(' ', chr(10), 3)} {generate_text(7, 70)}",
        ),
        (5, f"{generate_text(8, 30)}\nü\n{generate_text(8, 30)}"),
        (None, paragraph),
    ]
    assert jaccard(paragraph, edited(paragraph, 20)) == 0.8
    docs = corpora.with_clashing_columns(documents(spark, rows + make_edge_case_rows()))
    actual = corpora.without_clashing_columns(remove_repeated_passages(docs))
    matched = {
        doc_id: (text, sources) for doc_id, text, spans, _, sources in actual if spans
    }
    deduped_text, sources = matched.pop(4)
    assert sources == [3] and len(deduped_text.split()) <= 140 + 21
    assert deduped_text.startswith(generate_text(6, 70)) and deduped_text.endswith(
        generate_text(7, 70)
    )
    assert matched == {
        1: (rows[0][1], []),
        2: ("Head\n", [1]),
        3: (rows[2][1], []),
        5: (f"{generate_text(8, 30)}\nü\n", [5]),
        None: ("", [1]),
    }
    assert corpora.is_same_multiset(
        [row[:2] for row in actual if not row[2]], make_edge_case_rows()
    )


def test_removes_later_duplicates_of_paragraphs_of_any_length(spark):
    pairs = [(generate_text(n, n), generate_text(n, n)) for n in range(1, 31)]
    pairs += [
        (generate_text(100 + n, n), f"{generate_text(100 + n, n)} more")
        for n in range(8, 31)
    ]
    pairs += [("la " * 5, "la " * 12)]
    dissimilar_pairs = [
        (generate_text(200 + n, n), f"{generate_text(200 + n, n)} more")
        for n in range(1, 8)
    ]
    texts = [text for pair in pairs + dissimilar_pairs for text in pair]
    result = remove_repeated_passages(documents(spark, enumerate(texts)))
    assert {row.doc_id: (row.text, row.copied_from) for row in result.collect()} == {
        n: ("", [n - 1]) if n % 2 and n < 2 * len(pairs) else (text, [])
        for n, text in enumerate(texts)
    }


def test_wrapped_lines_match_as_one_paragraph_without_self_matches(spark):
    line = generate_text(4, 28)
    texts = [
        generate_text(1, 45),
        textwrap.fill(edited(generate_text(1, 45), 0), 60),
        textwrap.fill(generate_text(2, 45), 40),
        f"Head\n{textwrap.fill(generate_text(2, 45), 70)}\n\nFoot",
        f"{generate_text(3, 28)}\nalone",
        f"{line}\n{line}",
        f"{generate_text(5, 28)}.",
        f"{generate_text(5, 28)}.\nOwn words.",
    ]
    actual = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert {
        row.doc_id: (row.text, row.copied_from) for row in actual if row.repeated_spans
    } == {
        0: (texts[0], []),
        1: ("", [0]),
        2: (texts[2], []),
        3: ("Head\n\nFoot", [2]),
        5: (f"{line}\n", [5]),
        6: (texts[6], []),
        7: ("Own words.", [6]),
    }
    assert [row.text for row in actual if not row.repeated_spans] == [texts[4]]


def test_no_duplicate_fifty_word_passages_remain_in_sample(spark, sample):
    original_texts = dict(corpora.read_stored_rows(sample))
    seen: set[tuple] = set()
    for row in queries.repeated_passages(spark, sample).collect():
        assert (
            len(original_texts[row.doc_id].encode()) - len(row.text.encode())
            == row.n_removed
        )
        retained_shingles = shingles(row.text, 50) & shingles(
            original_texts.pop(row.doc_id), 50
        )
        assert seen.isdisjoint(retained_shingles)
        seen |= retained_shingles
    assert not original_texts


def test_pairs_at_similarity_threshold_share_lsh_band():
    rules = PassageRules()
    texts = [generate_text(n, 49) for n in range(3000)]
    _, _, original_bands = TokenizedTexts(
        pa.array(texts), rules, PolynomialHasher()
    ).paragraphs()
    _, _, edited_bands = TokenizedTexts(
        pa.array([edited(t, 20) for t in texts]), rules, PolynomialHasher()
    ).paragraphs()
    assert (original_bands == edited_bands).any(axis=1).mean() >= 0.995
    assert not (original_bands == edited_bands[::-1]).any()


def test_lsh_banding_is_tuned_to_target_recall():
    assert PassageRules().banding() == (12, 4)
    assert PassageRules(hashes=128).banding() == (21, 6)
    with pytest.raises(ValueError, match="recall"):
        PassageRules(hashes=3)
