import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, collect_rows, table
from tillwise.llm.queries import SITE_RULES
from tillwise.llm.urls import (
    BLOCKLIST_RULES,
    RuleIndex,
    classify_urls,
    make_pattern_rule,
    make_site_rule,
)

LONG_PATH = "/de/" + "x/" * 50_000
CASES = [
    ("https://example.org/", "example.org", "/", "org/", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/a?b#c",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        None,
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", None, "allow"),
    (
        "http://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        None,
        "block",
    ),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", None, "allow"),
    ("http://example.org", "example.org", "", None, None, "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, None, "allow"),
    ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, None, "allow"),
    ("http://a.net/?to=http://b.com/de/", "a.net", "/", None, None, "allow"),
    ("x://É.com/de/\n", "É.com", "/de/\n", "com/de/", None, "block"),
    (f"http://com{LONG_PATH}", "com", LONG_PATH, "com/de/", None, "block"),
    ("http://casino-win.com/fr/1", "casino-win.com", "/fr/1", "com/fr/", None, "allow"),
    ("http://a.net/x?q=CASINO", "a.net", "/x", None, "^casino^", "block"),
    ("http://alphabets.net/", "alphabets.net", "/", None, None, "allow"),
    ("example.org/es/", "", "", None, None, "allow"),
    ("", "", "", None, None, "allow"),
    *[(None, "", "", None, None, "allow")] * 2,
]


def url_text_strategy(*extra_parts: str) -> st.SearchStrategy[str]:
    return st.lists(
        st.sampled_from(["a", "b", "A", "1", ".", "/", "-", *extra_parts]),
        min_size=1,
        max_size=7,
    ).map("".join)


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        table(spark, "url string", [case[:1] for case in CASES])
    )
    classified_df = classify_urls(pages_df, SITE_RULES + BLOCKLIST_RULES)
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "pattern", "verdict"), CASES
    )


@given(
    st.lists(url_text_strategy("*", "^"), max_size=20),
    st.lists(url_text_strategy(), max_size=20),
    st.lists(url_text_strategy("?")),
)
def test_index_candidates_include_all_matching_rules(patterns, sites, urls):
    rules = [make_pattern_rule(text, "block") for text in patterns] + [
        make_site_rule(text, "allow") for text in sites
    ]
    index = RuleIndex(rules, {"a": 2, "b": 1})
    for url in [
        *urls,
        *sites,
        *(f"1{text.replace('*', 'b').replace('^', '.')}1" for text in patterns),
    ]:
        assert {rule for rule in rules if rule.compiled.search(url)} <= set(
            index.candidates(url)
        )


def test_index_looks_up_candidates_by_rare_tokens_only():
    index = RuleIndex(
        [make_site_rule(f"shop{i}.example.com/", "block") for i in range(5_000)],
        {"com": 9, "example": 9},
    )
    assert [rule.text for rule in index.candidates("www.shop77.example.com/a")] == [
        "shop77.example.com/"
    ]


@pytest.mark.parametrize("verdicts", [("allow", "block"), ("block", "allow")])
def test_block_rule_takes_precedence_on_tie(verdicts):
    assert (
        RuleIndex([make_site_rule("a.com", verdict) for verdict in verdicts], {})
        .winner("a.com")
        .verdict
        == "block"
    )


def test_handles_empty_rules_and_empty_input(spark):
    assert_rows(
        classify_urls(table(spark, "url string", [("a://b/",)]), [], "block").select(
            "verdict"
        ),
        [("block",)],
    )
    assert collect_rows(classify_urls(table(spark, "url string", []), SITE_RULES)) == []
