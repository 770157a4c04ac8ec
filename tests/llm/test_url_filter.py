"""All URLs in these tests are synthetic."""

from fnmatch import fnmatchcase

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from civicdesk.llm import queries
from civicdesk.llm.url_filter import (
    GlobAutomaton,
    UrlRule,
    filter_allowed_pages,
    classify_urls,
)
from tests.llm import corpora
from tests.support import assert_same_rows, get_physical_plan, values

URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "http://notexample.org/es/",
    "http://example.org/ES/",
    "http://example.org:80/es/",
    "http://example.org?/es/",
    "http://example.org/en/12#http://a.com/de/",
    "http://a.net/.example.org/es/",
    "http://É.com/de/\n",
    "http://a.com/fr/" + "x" * 50_000,
]


def test_query_matches_sql_definition(spark, sample, tmp_path):
    corpora.assert_matches_sql(queries.url_verdicts, spark, sample)
    pages = [(n % 3 or None, url) for n, url in enumerate(URLS * 2)]
    edge_case_dir = corpora.write_corpus(tmp_path, pages=pages)
    corpora.assert_matches_sql(queries.url_verdicts, spark, edge_case_dir)


@settings(max_examples=150)
@given(
    st.lists(
        st.tuples(st.text("ab.*?é", max_size=6), st.text("ab/*?é", max_size=5)),
        max_size=40,
    ),
    st.lists(
        st.tuples(st.text("ab.é", max_size=8), st.text("ab/.é", max_size=8)),
        max_size=20,
    ),
)
def test_automaton_agrees_with_fnmatch(globs, urls):
    def match_globs(host: str, path: str) -> list[bool]:
        return [
            fnmatchcase(f".{host}", f"*.{h}") and fnmatchcase(path, f"{p}*")
            for h, p in globs
        ]

    automaton = GlobAutomaton([UrlRule("block", *glob) for glob in globs])
    rule_indices = automaton.first_match(
        pa.array([f".{host}#{path}" for host, path in urls], pa.binary())
    )
    assert list(rule_indices) == [
        [*match_globs(*url), True].index(True) for url in urls
    ]


def test_rule_can_span_multiple_machine_words():
    rules = [UrlRule("block", f"site{n}.example", "/" + "p" * 150) for n in range(50)]
    urls = [
        f".site{n}.example#/{'p' * length}" for n in range(50) for length in (150, 149)
    ]
    rule_indices = GlobAutomaton(rules).first_match(pa.array(urls, pa.binary()))
    assert list(rule_indices[::2]) == list(range(50)) and set(rule_indices[1::2]) == {
        50
    }


def test_block_rule_wins_ties_and_unmatched_urls_use_default(spark):
    rules = [UrlRule("allow", "a.example", "/*"), UrlRule("block", "?.example", "/x")]
    urls = [
        ("http://a.example/x",),
        ("http://a.example/y",),
        ("http://bb.example/x",),
        (None,),
    ]
    pages_df = corpora.with_clashing_columns(values(spark, "url string", urls))
    classified_df = classify_urls(pages_df, rules, default="block")
    assert "Exchange" not in get_physical_plan(classified_df)
    assert [row[3:] for row in corpora.without_clashing_columns(classified_df)] == [
        ("?.example/x", "block"),
        ("a.example/*", "allow"),
        (None, "block"),
        (None, "block"),
    ]
    assert_same_rows(
        corpora.without_clashing_columns(filter_allowed_pages(pages_df, rules)),
        urls[1:],
    )
