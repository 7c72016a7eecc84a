from fnmatch import fnmatchcase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adyield.llm.queries import URL_RULES
from adyield.llm.url_filter import ALLOW, BLOCK, GlobAutomaton, UrlRule, classify_urls
from tests.llm.support import collect_multiset, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"


def matches_rule(rule, host, path):
    return fnmatchcase(f".{host}", f"*.{rule.host}") and fnmatchcase(
        path, f"{rule.path}*"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("aé.*?", max_size=4), st.text("aé/*?", max_size=4)),
        max_size=40,
    ),
    st.lists(
        st.tuples(st.text("aé.", max_size=5), st.text("aé/", max_size=5)), min_size=1
    ),
    st.integers(0, 130),
)
def test_glob_automaton_matches_fnmatch_reference(globs, urls, shift):
    # A leading rule that never matches shifts the other rules across 64-bit word boundaries.
    rules = [
        UrlRule(BLOCK, "z" + "z" * shift),
        *(UrlRule(BLOCK, *glob) for glob in globs),
    ]
    actual = GlobAutomaton(rules).first_fit(
        pa.array([f".{host}#{path}" for host, path in urls])
    )
    expected = [
        [*(matches_rule(rule, *url) for rule in rules), True].index(True)
        for url in urls
    ]
    assert actual.tolist() == expected


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    # These URLs are synthetic test data.
    long_path = "/de/" + "x" * 20_000
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://WWW.Example.ORG/es/a#b": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org/en/12?x": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://É.com/fr/\n://b.com/de/": (
            "É.com",
            "/fr/\n://b.com/de/",
            "com/fr/",
            ALLOW,
        ),
        "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, ALLOW),
        f"://com{long_path}": ("com", long_path, "com/de/", BLOCK),
    }
    pages_df = with_conflicting_columns(
        table(spark, [(None, url) for url in [*cases, *cases]], PAGE_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS verdict"), URL_RULES
    )
    actual = collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "outcome"
    )
    assert actual == {(url, *expected, "mine"): 2 for url, expected in cases.items()}


def test_block_wins_ties_and_unmatched_urls_use_default_verdict(spark):
    pages_df = table(spark, [(1, "http://a.test/x")], PAGE_SCHEMA)
    tied_rules = [UrlRule(ALLOW, "a.test", "/x"), UrlRule(BLOCK, "?.TEST", "/*")]
    assert collect_multiset(classify_urls(pages_df, tied_rules), "verdict") == {
        (BLOCK,): 1
    }
    assert collect_multiset(
        classify_urls(pages_df, [], default=BLOCK), "rule", "verdict"
    ) == {(None, BLOCK): 1}


def test_rejects_malformed_rules():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "test")
    with pytest.raises(ValueError, match="fragments"):
        UrlRule(BLOCK, "test", "/#top")
