import csv
import html
import html.entities
import io
import random
from datetime import date
from html.parser import HTMLParser

import pytest

from carepanel.functions import (
    delimited,
    documents,
    markup,
    measures,
    periods,
    sql,
    text,
)


def evaluate(spark, expression, inputs, input_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"position int, x {input_type}")
    return [
        value for _, value in sorted(df.selectExpr("position", expression).collect())
    ]


CASES = {
    "digits": (
        text.digits("x"),
        {"007": 7, "-7": None, " 7": None, "7\n": None, "": None, "9" * 12: None},
    ),
    "digits of a length": (text.digits("x", 2), {"04": 4, "4": None, "004": None}),
    "whole number": (
        text.parse_bigint("x"),
        {"-12": -12, " 3 ": 3, "1.0": None, "NA": None, "9" * 20: None},
    ),
    "decimal number": (
        text.parse_double("x"),
        {
            "1.5": 1.5,
            "\t-2e3 ": -2000,
            ".5": 0.5,
            "NaN": None,
            "Infinity": None,
            "1d": None,
            "1,000": None,
            "-": None,
        },
    ),
    "trimmed": (text.trimmed("x"), {"\u00a0 a  b\r\n": "a  b", " ": ""}),
    "squished": (text.squished("x"), {" a\r\n\tb ": "a b"}),
    "first match": (
        text.extract_first_match("x", "[0-9]+"),
        {"a12b3": "12", "ab": None},
    ),
    "contains none": (
        text.contains_none("x", ["a.c", "%20"]),
        {"abc": True, "xa.c": False, "%20": False, None: True},
    ),
    "ends with any": (
        text.ends_with_any("x", ["xls"], True),
        {"a.XLS": True, "a.xls\n": False, "a.xlsx": False},
    ),
    "extension": (text.extension("x"), {"a.b.XLS": "XLS", "name": None}),
    "last segment": (
        text.extract_last_segment("x"),
        {"a/b%20c.csv": "b%20c.csv", "a/": "", "a": "a"},
    ),
    "mapped": (
        sql.mapped("x", {"it's": "a\\b"}),
        {"it's": "a\\b", "its": None, None: None},
    ),
    "month name": (
        periods.parse_month_name("x"),
        {"March": 3, "march": None, "Mar": None},
    ),
    "month abbreviation": (
        periods.parse_month_abbreviation("x", True),
        {"SEP": 9, "Sept": None},
    ),
    "first year": (
        periods.extract_first_year("x"),
        {"LSOA11_STP201920.csv": 2019, "mid-20": None},
    ),
    "date or month": (
        periods.parse_date_or_month("x"),
        {"May 2018": date(2018, 5, 1), "2020-02-29": date(2020, 2, 29)}
        | dict.fromkeys(["2021-02-29", "2018", "May 18"]),
    ),
    "financial year": (
        periods.parse_financial_year_start("x"),
        {"2018-19": 2018, "2018/19": -999, None: -999},
    ),
    "entities": (
        markup.unescape_html("x"),
        {"&amp;lt; &#233;&#x1F600;&eacute;&apos;&#150;": "&lt; é😀é'–"}
        | {unchanged: unchanged for unchanged in ["a&b=1&nope;&", "", None]},
    ),
    "json": (
        documents.parse_json_strict("x", "a array<int>") + ".a",
        {'{"a": [1, null]}': [1, None]}
        | dict.fromkeys(
            ['{"a": [1], "b": ', '{"a": [1]} x', "{'a': [1]}", '{"A": [1]}']
        ),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_function(spark, name):
    expression, expected = CASES[name]
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


def test_unescape_html_tolerates_invalid_code_points(spark):
    texts = [
        "&#0;end",
        "&#xD800;end",
        "&#xFFFE;end",
        "&#xFEFF;end",
        "&#x;end",
        "&#x110000;end",
    ]
    assert all(
        decoded.endswith("end")
        for decoded in evaluate(spark, markup.unescape_html("x"), texts)
    )


def test_financial_quarters_start_in_april(spark):
    quarters = evaluate(
        spark, periods.financial_quarter("x"), [*range(14), None], "int"
    )
    assert quarters == [None, 4, 4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3, None, None]


@pytest.mark.parametrize(
    ("values", "lenient", "plain", "strict", "mean"),
    [
        ([1.0, 3.0], 4, 4, 4, 2),
        ([1.0, None], 1, 1, None, None),
        ([None], 0, None, None, None),
        ([], 0, None, None, None),
    ],
)
def test_aggregate_null_handling(spark, values, lenient, plain, strict, mean):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    aggregates = (
        measures.lenient_sum,
        measures.plain_sum,
        measures.strict_sum,
        measures.strict_mean,
    )
    assert df.selectExpr(*(aggregate("x") for aggregate in aggregates)).first() == (
        lenient,
        plain,
        strict,
        mean,
    )


def test_safe_divide_and_tolerance_comparison(spark):
    pairs = [(1.0, 2.0), (1.0, 0.0), (None, 1.0), (None, None), (1e12, 1e12 + 1)]
    assert evaluate(
        spark, measures.safe_divide("x[0]", "x[1]"), pairs[:4], "array<double>"
    ) == [0.5, None, None, None]
    assert evaluate(
        spark, measures.differs_beyond_tolerance("x[0]", "x[1]"), pairs, "array<double>"
    ) == [True, True, True, False, False]


def test_split_and_join_fields_match_csv_module(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\n\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(500)
    ]
    records.append(['"a",' * 50_000, "long"])
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(spark, delimited.split_fields("x"), lines) == records
    assert (
        evaluate(spark, delimited.join_fields("x"), records, "array<string>") == lines
    )


class LinkCollector(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.links, self.is_open = [], False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links.append(
                [
                    next(
                        (value or "" for name, value in attrs if name == "href"), None
                    ),
                    "",
                ]
            )
            self.is_open = True

    def handle_endtag(self, tag):
        self.is_open &= tag != "a"

    def handle_data(self, data):
        if self.is_open:
            self.links[-1][1] += data


def test_link_extraction_matches_html_parser(spark):
    # HTML fragments that are randomly combined into synthetic pages.
    fragments = [
        *(
            '<a href="/x?a=1&amp;b=2">',
            "<A HREF='it&#x27;s \"b\"'>",
            "<a href=/plain/ target=_blank>",
        ),
        *("<a>", "<a href>"),
        *(
            '<a data-href="no"\n  href = "a>b">',
            '<a title=" href=no" hreflang="en">',
            '<a href="" href="second">',
        ),
        *(
            "</a>",
            "</A >",
            '<!-- <a href="hidden"> > </a> -->',
            "<abbr>",
            "<b class='x'>",
            "</b>",
            "<br/>",
        ),
        *(
            '<img alt="<a href=no>">',
            '</a><script>"<a href=no>"</script>',
            " one\n",
            "1 < 2 ",
            "&lt;i&gt; &pound;",
        ),
    ]
    rng = random.Random(2)
    pages = ["".join(rng.choices(fragments, k=12)) for _ in range(400)]
    pages.append('<a href="long">' + "<i>word</i> &amp; " * 50_000 + "</a>")
    links_expr = f"transform({markup.extract_anchors('x')}, a -> array({markup.extract_attribute('a', 'href')}, {markup.extract_inner_text('a')}))"
    assert evaluate(spark, links_expr, pages) == [
        LinkCollector(page).links for page in pages
    ]
    assert evaluate(
        spark, links_expr, ['<a href="a">cut sho', '<a href="cut', "<!-- <a>"]
    ) == [[["a", "cut sho"]], [], []]


def test_extract_anchors_ignores_textarea_content(spark):
    assert evaluate(
        spark,
        f"size({markup.extract_anchors('x')})",
        ["<textarea><a href=no></textarea><a href=yes>"],
    ) == [1]


def test_unescape_html_matches_stdlib(spark):
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFFFD,
        0xFFFE,
        0x1F600,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    texts = [
        f"a&{name}{suffix}"
        for name in html.entities.html5
        for suffix in ("", "z;", "=")
    ]
    texts += [
        template.format(code_point)
        for code_point in code_points
        for template in ("&#{};", "&#{:012}x", "&#X{:020x};", "&#x{:X} ")
    ]
    texts += ["&", "&#", "&#x;", "&;", "&unknown;", "&amp;amp;", "&notit;"]
    assert evaluate(spark, markup.unescape_html("x"), texts) == list(
        map(html.unescape, texts)
    )


def test_extract_attribute_preserves_entity_like_query_params(spark):
    href_expr = markup.extract_attribute("x", "href")
    assert evaluate(
        spark, href_expr, ['<a href="f&period;csv?a=1&copy=2&notes&eacute">']
    ) == ["f.csv?a=1&copy=2&notesé"]
