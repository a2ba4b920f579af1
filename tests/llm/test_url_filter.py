"""Tests for URL filtering. All URLs and rules are synthetic."""

import random
import string
from functools import cache

import pytest

from carepanel.llm.queries import SITE_RULES, page_verdicts
from carepanel.llm.statements import PAGE_VERDICTS_SQL
from carepanel.llm.url_filter import join_candidate_rules, index_rules, classify_urls
from carepanel.llm.url_rules import default_patterns, create_rule_table
from tests.llm.support import connect_corpus, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, session_settings

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_input_tables(spark, urls, sites=(), patterns=()):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(urls, "page_id bigint, url string").coalesce(2)
    )
    site_rules_df = create_rule_table(spark, ["host", "path", "action"], sites)
    return (
        pages_df,
        site_rules_df,
        create_rule_table(spark, ["pattern", "action"], patterns),
    )


def split_host_and_path(url):
    host, slash, path = (
        (url or "").partition("://")[2].split("?")[0].split("#")[0].partition("/")
    )
    return host.translate(ASCII_LOWERCASE_TABLE), slash + path


def pattern_matches(pattern, url):
    """Match a URL against a pattern character by character, without regular expressions."""
    pattern, url, starts = (
        pattern.translate(ASCII_LOWERCASE_TABLE),
        url.translate(ASCII_LOWERCASE_TABLE),
        range(len(url) + 1),
    )
    if pattern.startswith("||"):
        label_offsets = [
            pos
            for pos, character in enumerate("." + split_host_and_path(url)[0])
            if character == "."
        ]
        pattern, starts = pattern[2:], [
            url.find("://") + 3 + pos for pos in label_offsets if "://" in url
        ]
    elif pattern.startswith("|"):
        pattern, starts = pattern[1:], [0]

    @cache
    def matches_at(remaining, pos):
        if remaining in ("", "|"):
            return remaining == "" or pos == len(url)
        if remaining[0] == "*":
            return any(
                matches_at(remaining[1:], next_pos)
                for next_pos in range(pos, len(url) + 1)
            )
        if pos == len(url):
            return remaining[0] == "^" and matches_at(remaining[1:], pos)
        is_separator = url[pos] not in string.ascii_lowercase + string.digits + "_-.%"
        return (
            is_separator if remaining[0] == "^" else remaining[0] == url[pos]
        ) and matches_at(remaining[1:], pos + 1)

    return any(matches_at(pattern, start) for start in starts)


def reference_filter_url(page_id, url, sites, patterns):
    host, path = split_host_and_path(url)
    site_matches = [
        (
            len(site + path_prefix),
            action == "allow",
            site.translate(ASCII_LOWERCASE_TABLE) + path_prefix,
            action,
        )
        for site, path_prefix, action in sites
        if f".{host}".endswith(f".{site}".translate(ASCII_LOWERCASE_TABLE))
        and path.startswith(path_prefix)
    ]
    if site_matches:
        return (
            page_id,
            url,
            host,
            path,
            max(site_matches)[2],
            None,
            max(site_matches)[3],
        )
    matched_patterns = [
        (action == "allow", len(pattern), pattern, action)
        for pattern, action in patterns
        if url is not None and pattern_matches(pattern, url)
    ]
    return (
        page_id,
        url,
        host,
        path,
        None,
        *max(matched_patterns, default=(0, 0, None, "allow"))[2:],
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_indexed_verdicts_match_brute_force(spark, broadcast_limit):
    rng = random.Random(11)
    labels, punctuation = ["a", "ab", "Abc", "abcd", "x1", "é", "K", "net"], [
        *"./..//?#-=&:+($\\",
        "://",
        "\n",
    ]

    def random_text(parts, length):
        return "".join(rng.choice(rng.choice([labels, parts])) for _ in range(length))

    def random_host():
        return ".".join(rng.choices(labels, k=rng.randint(2, 3)))

    def random_pattern():
        body = random_text([*punctuation, *"***^^^"], rng.randint(3, 4))
        return rng.choice(["", "", "|", "||"]) + body + rng.choice(["", "", "|"])

    urls = [
        (
            i,
            f"https://{random_host()}{'/' * (i % 2)}{random_text(punctuation, rng.randrange(8))}",
        )
        for i in range(900)
    ]
    urls += [
        (1, None),
        (2, ""),
        (3, "no/scheme.net/"),
        (None, "://"),
        *[(4, "http://a.net/ab")] * 300,
    ]
    sites = [
        (
            random_host(),
            rng.choice(["", "/", f"/{random_text(punctuation, 1)}"]),
            action,
        )
        for action in ["allow", "block"] * 40
    ]
    patterns = [
        (random_pattern(), action) for action in ["block"] * 200 + ["allow"] * 30
    ]
    expected = [reference_filter_url(*row, sites, patterns) for row in urls]
    assert (
        len({row[4] for row in expected}) > 10
        and len({row[5] for row in expected}) > 25
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_rows_equal(
            classify_urls(*make_input_tables(spark, urls, sites * 2, patterns)),
            expected,
        )


def test_url_parsing_and_rule_precedence_on_edge_cases(spark):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?x#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            None,
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", None, "block"),
        ("http://example.net", "example.net", "", None, None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, None, "allow"),
        ("http://anexample.net/en/", "anexample.net", "/en/", "net/", None, "block"),
        ("http://example.net:80/", "example.net:80", "/", None, None, "allow"),
        ("http://internet/?u=http://a.net/", "internet", "/", None, None, "allow"),
        ("example.net/login", "", "", None, "/login^", "block"),
        ("http://a.org/fr/login", "a.org", "/fr/login", "org/fr/", None, "allow"),
        ("http://a.org/docs/login", "a.org", "/docs/login", None, "/docs/", "allow"),
        ("http://a.org/?page=12", "a.org", "/", None, "^page=", "block"),
        (
            f"http://a.org/?{'/tag/' * 100_000}bestCASINOs",
            "a.org",
            "/",
            None,
            "casino",
            "block",
        ),
        (None, "", "", None, None, "allow"),
    ]
    invalid_rules = [(None, "/", "block"), ("", None, "block"), ("org", None, None)]
    pages_df, site_rules_df, _ = make_input_tables(
        spark, [(0, case[0]) for case in cases], [*SITE_RULES, *invalid_rules]
    )
    assert_rows_equal(
        classify_urls(pages_df, site_rules_df, default_patterns(spark)).drop("page_id"),
        cases,
    )


def test_urls_join_candidate_rules_only_on_rare_tokens(spark):
    urls = [(i, f"https://www.site{i}.example.com/news/{i % 7}") for i in range(2000)]
    sites = [(f"site{i}.example.com", "/news/", "block") for i in range(0, 6000, 2)]
    pages_df, *rule_dfs = make_input_tables(
        spark,
        urls,
        sites,
        [("||example.com/news/3|", "block"), (None, "block"), ("", "block")],
    )
    pages_df = pages_df.select("page_id", "url")
    candidates_df = join_candidate_rules(
        pages_df, index_rules(pages_df, *rule_dfs)
    ).selectExpr("left(token, 4) AS token")
    assert_rows_equal(
        candidates_df.groupBy("token").count(), [("site", 1000), ("3", 286)]
    )


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    assert classify_urls(*make_input_tables(spark, [], SITE_RULES)).isEmpty()
    assert_rows_equal(
        classify_urls(
            *make_input_tables(spark, [(1, "http://a.net/")]), otherwise="block"
        ).select("verdict"),
        [("block",)],
    )
    with pytest.raises(ValueError, match="'drop'"):
        classify_urls(*make_input_tables(spark, [], patterns=[("x", "drop")]))


def test_verdicts_match_reference_sql(spark, small_dir):
    assert_matches_sql(
        page_verdicts(spark, small_dir), PAGE_VERDICTS_SQL, connect_corpus(small_dir)
    )
