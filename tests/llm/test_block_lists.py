"""Tests for block list parsing. All lists and addresses are synthetic."""

import gzip

from carepanel.llm.block_lists import read_pattern_lists, read_site_lists
from carepanel.llm.url_filter import classify_urls
from tests.support import assert_rows_equal, write_files

HOSTS = "\ufeff# A hosts file\r\n0.0.0.0 ads.example\tspam.example # both\r\n\r\n10.0.0.1 printer.example\r\n"
DOMAINS = (
    "spam.example\n  *.Bets.example \nnews.example/promo/\nhttps://whole.example/url\n"
)
FILTERS = """[Adblock Plus 2.0]
! Title: a test
||track.example^$document
/banner/*.gif|
@@||track.example/privacy^
||cdn.example^$script,third-party
||mixed.example^$document,domain=one.example
shop.example##.advert
/ad[0-9]+/
@@$document
"""


def test_parses_hosts_files_and_domain_lists_into_site_rules(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"hosts": HOSTS, "domains.gz": gzip.compress(DOMAINS.encode()), "empty": ""},
    )
    sites = read_site_lists(spark, folder)
    expected = [
        ("ads.example", ""),
        ("spam.example", ""),
        ("Bets.example", ""),
        ("news.example", "/promo/"),
    ]
    assert_rows_equal(sites.rules, [(*site, "block") for site in expected])
    assert_rows_equal(
        sites.skipped.select("line"),
        [("10.0.0.1 printer.example",), ("https://whole.example/url",)],
    )


def test_reports_unsupported_filters_as_skipped(spark, tmp_path):
    patterns = read_pattern_lists(
        spark, write_files(tmp_path, {"filters.txt": FILTERS})
    )
    expected = [
        ("||track.example^", "block"),
        ("/banner/*.gif|", "block"),
        ("||track.example/privacy^", "allow"),
    ]
    assert_rows_equal(patterns.rules, expected)
    assert_rows_equal(
        patterns.skipped,
        [
            ("||cdn.example^$script,third-party", "has options"),
            ("||mixed.example^$document,domain=one.example", "has options"),
            ("shop.example##.advert", "about elements"),
            ("/ad[0-9]+/", "a regular expression"),
            ("@@$document", "no pattern"),
        ],
    )


def test_classifies_urls_using_site_and_pattern_lists(spark, tmp_path):
    large_domain_list = "".join(f"site{i}.example\n" for i in range(20_000))
    sites = read_site_lists(
        spark,
        write_files(
            tmp_path / "sites", {"domains": DOMAINS, "many": large_domain_list}
        ),
    )
    patterns = read_pattern_lists(
        spark, write_files(tmp_path / "patterns", {"filters.txt": FILTERS})
    )
    expected = {
        "https://www.bets.example": "block",
        "https://site19999.example/a": "block",
        "https://site20000.example/a": "allow",
        "https://news.example/promo/1": "block",
        "https://news.example/world/1": "allow",
        "https://track.example/pixel": "block",
        "https://track.example/privacy": "allow",
        "https://cdn.example/article": "allow",
    }
    pages = spark.createDataFrame(
        list(enumerate(expected)), "page_id bigint, url string"
    )
    assert_rows_equal(
        classify_urls(pages, sites.rules, patterns.rules).select("url", "verdict"),
        expected.items(),
    )
