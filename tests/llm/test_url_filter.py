"""Test URL rule matching against a regex reference implementation. All hosts are fictional."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.llm import jobs, jobs_sql
from hazeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    WildcardAutomaton,
    apply_url_rules,
)
from hazeline.sources.small import create_local_df
from tests.helpers import assert_same_rows, executed_plan, sorted_tuples
from tests.llm.corpus import query_duckdb, save

URLS = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/10": ("example.org", "/en/10", "example.org/en/1", BLOCK),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
    "http://example.org?/es/": ("example.org", "", None, ALLOW),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
    "://com/de/\nmore": ("com", "/de/\nmore", "com/de/", BLOCK),
    "http://a.net/to/http://b.com/de/": ("a.net", "/to/http://b.com/de/", None, ALLOW),
    f"http://{'a.' * 20_000}com/de/": ("a." * 20_000 + "com", "/de/", "com/de/", BLOCK),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_handles_edge_case_urls(spark, tmp_path):
    source = save(tmp_path, "pages", [(i, url, None) for i, url in enumerate(URLS)])
    verdicts_df = jobs.url_verdicts(spark, source)
    assert [row[1:] for row in sorted_tuples(verdicts_df)] == list(URLS.values())
    assert_same_rows(verdicts_df, query_duckdb(source, jobs_sql.URL_VERDICTS))


def rule_matches(rule: UrlRule, host: str, path: str) -> bool:
    def glob_to_regex(glob: str) -> str:
        return re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".")

    return bool(
        re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host)
        and re.match(glob_to_regex(rule.path), path)
    )


def text_strategy(alphabet: str, size: int) -> st.SearchStrategy:
    return st.text(st.sampled_from(alphabet), max_size=size)


RULES = st.builds(
    UrlRule,
    st.sampled_from([ALLOW, BLOCK]),
    text_strategy("aé.*?", 4),
    text_strategy("aé/*?", 5),
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(RULES, max_size=40),
    st.lists(
        st.tuples(text_strategy("aé.", 6), text_strategy("aé/", 7)),
        min_size=1,
        max_size=20,
    ),
)
def test_automaton_returns_first_matching_rule(rules, urls):
    automaton = WildcardAutomaton(rules)
    expected = [
        next(
            (i for i, rule in enumerate(automaton.rules) if rule_matches(rule, *url)),
            None,
        )
        for url in urls
    ]
    assert (
        automaton.match(
            pa.array([f".{host}#{path}" for host, path in urls])
        ).to_pylist()
        == expected
    )


def test_automaton_handles_rules_spanning_many_bitset_words():
    automaton = WildcardAutomaton(
        UrlRule(BLOCK, f"site{i}.*", "/*.exe") for i in range(1000)
    )
    rule_indices = automaton.match(
        pa.array([f".www.site{i}.test#/get/it.exe" for i in range(1001)])
    ).to_pylist()
    assert [automaton.rules[i].host for i in rule_indices[:-1]] == [
        f"site{i}.*" for i in range(1000)
    ]
    assert rule_indices[-1] is None


def test_block_wins_ties_and_rules_apply_without_shuffle(spark):
    pages_df = create_local_df(
        spark, [("x://a.test/",), ("x://a.test/",), ("x://b/",)], "url string"
    )
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "?.TEST")]
    verdicts_df = apply_url_rules(
        pages_df.withColumns({"host": F.lit(1), "verdict": F.lit(2)}),
        rules,
        default=BLOCK,
    )
    assert sorted_tuples(verdicts_df.select("host", "rule", "verdict")) == [
        ("a.test", "?.TEST", BLOCK)
    ] * 2 + [("b", None, BLOCK)]
    plan = executed_plan(verdicts_df)
    assert "Exchange" not in plan and plan.count("apply(") == 1


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="must allow or block"):
        UrlRule("maybe", "test")
