import re
from collections import Counter
from functools import partial
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlake.llm.queries import URL_RULES
from lendlake.llm.url_filter import GlobAutomaton, Rule, judge_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_dict


def glob_to_regex(glob):
    wildcards = {"?": "[^/]", "*": "[^/]*"}
    return re.sub(r"\*+|\?", lambda match: wildcards.get(match[0], ".*"), glob)


@settings(deadline=None)
@given(
    st.integers(0, 70),
    st.lists(st.text("aé/*?", max_size=8), max_size=30),
    st.lists(st.text("aé/😀*", max_size=8)),
)
def test_automaton_finds_first_matching_glob(padding, globs, texts):
    globs = ["x" * padding, *globs]
    expected = [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            len(globs),
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected


def test_suffix_glob_matches_end_of_long_text():
    text = "a.test/" + "x" * 5000
    automaton = GlobAutomaton(["**.exe", "a.test/**"])
    assert automaton.first_matches([text + ".exe", text, "b" + text]).tolist() == [
        0,
        1,
        2,
    ]


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 20_000
    cases = [
        (
            "https://M.EXAMPLE.net/en/a?b#c",
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        (
            "http://example.net" + long_path,
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://É.org/x.net/?u=http://a.net/", "É.org", "/x.net/", None, "allow"),
        ("http://a.net?/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, "url string", [case[:1] for case in cases])
    )
    result_df = judge_urls(
        pages_df.withColumns({"Rule": F.lit(1), "verdict": F.lit(2)}), URL_RULES
    )
    assert collect_multiset(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)
    assert_conflicting_columns_preserved(result_df.collect())


def test_large_rule_set_handles_wildcards_ties_and_default(spark):
    rules = [Rule("allow", f"site{n}.test") for n in range(2000)]
    rules += [Rule("block", "ADS?.*.test", "/*/x"), Rule("block", "site7.tes?")]
    expected = {
        "http://www.site1999.test": "allow",
        "http://site1999.testing/": "block",
        "http://site7.test/": "block",
        "http://ads1.site5.test/a/xy": "block",
        "http://ads1.site5.test/a/b/x": "allow",
    }
    pages_df = table(spark, "url string", [(url,) for url in expected])
    assert (
        collect_dict(judge_urls(pages_df, rules, default="block"), "url", "verdict")
        == expected
    )
    assert collect_multiset(judge_urls(pages_df, []), "rule", "verdict") == {
        (None, "allow"): 5
    }


def test_multi_pass_verdicts_match_single_pass(spark):
    rules = [Rule("block", f"site{n}.test") for n in range(20)]
    rules += [Rule("allow", f"site{n}.test", "/open") for n in range(0, 30, 2)]
    urls = [
        f"http://site{n}.test/{path}" for n in range(40) for path in ("open", "shut")
    ]
    pages_df = with_conflicting_columns(
        table(spark, "url string", [(url,) for url in (*urls, None)])
    )
    apply_rules = partial(
        judge_urls, pages_df, rules, "block", [Rule("allow", "site2*")]
    )

    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        multi_pass_rows = apply_rules(mask_bytes=4000).collect()
    assert broadcast_spy.call_count > 2
    assert Counter(multi_pass_rows) == Counter(apply_rules().collect())
    assert (
        len(
            {
                (bool(row.rule), bool(row.fallback), row.verdict)
                for row in multi_pass_rows
            }
        )
        == 4
    )
    assert_conflicting_columns_preserved(multi_pass_rows)


def test_fallbacks_apply_only_when_no_rule_matches(spark):
    fallbacks = [Rule("block", "*casino*"), Rule("allow", "*casino*", "/history")]
    cases = [
        ("http://my-casino.org/fr/", "org/fr/", None, "allow"),
        ("http://my-casino.org/en/", None, "*casino*", "block"),
        ("http://my-casino.org/history", None, "*casino*/history", "allow"),
        ("http://a.org/casino", None, None, "allow"),
        (None, None, None, "allow"),
    ]
    pages_df = table(spark, "url string", [case[:1] for case in cases])
    result_df = judge_urls(
        pages_df.withColumn("Fallback", F.lit(1)), URL_RULES, fallbacks=fallbacks
    )
    assert collect_multiset(result_df, "url", "rule", "fallback", "verdict") == Counter(
        cases
    )


def test_url_normalization_prevents_rule_bypass(spark):
    # The username and password are dummy test credentials.
    cases = [
        ("http://user:p@ss@Example.com.:8080/de/", "example.com", "/de/", "block"),
        ("http://example.com//%64e/a+b", "example.com", "/de/a+b", "block"),
        ("http://example.com/de/100%", "example.com", "/de/100%", "block"),
        ("http://example.com/%64e/%zz%ff", "example.com", "/de/%zz\ufffd", "block"),
        ("http://example.com/en/%2e%2E/./de/x", "example.com", "/de/x", "block"),
        ("http://example.com/../../de/x/..", "example.com", "/de/", "block"),
        ("http://example.net/en/../.a/...", "example.net", "/.a/...", "block"),
        ("http://example.net/en/..", "example.net", "/", "block"),
        ("http://a.net?x", "a.net", "/", "block"),
        ("http://a.net@b.org/", "b.org", "/", "allow"),
        ("http://[::1]:80/", "[::1]", "/", "allow"),
        ("a.net/", "", "", "allow"),
        (None, "", "", "allow"),
    ]
    pages_df = table(spark, "url string", [case[:1] for case in cases])
    result_df = judge_urls(pages_df, URL_RULES, normalise=True)
    assert collect_multiset(result_df, "url", "host", "path", "verdict") == Counter(
        cases
    )


def test_rejects_malformed_rule():
    with pytest.raises(ValueError):
        Rule("block", "example.net", "en")
