"""Rules on URLs, each compiled to a regular expression and to literal tokens that every match must have.

A *site rule* has a ``host`` and a ``path``. It fits that host and its subdomains, if the URL's path starts
with the rule's. A *pattern rule* is written as in the filter lists of ad blockers, and ignores the case of A to Z:

======  ==========================================================================
``*``   any characters
``^``   one character that is no letter, digit, ``_``, ``-``, ``.`` or ``%``; or the end
``||``  at the start: the start of the host or of one of its labels
``|``   at the start or end: the start or end of the URL
======  ==========================================================================
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    when,
)

from carepanel.llm.corpus import lowercase_ascii

ACTIONS = ("allow", "block")

# URL patterns that rarely point to useful training text, followed by their exceptions.
DEFAULT_BLOCK_PATTERNS = (
    *(
        "/login^",
        "/signin^",
        "/signup^",
        "/wp-login.php",
        "/wp-admin/",
        "/cart^",
        "/checkout^",
    ),
    *(
        "^sessionid=",
        "^jsessionid=",
        "^phpsessid=",
        "^replytocom=",
        "/search?",
        "/tag/*/page/",
        "^page=",
    ),
    *(".exe|", ".apk|", ".torrent|", ".css|", ".js|", "||ads.", "||tracker.", "casino"),
)
DEFAULT_ALLOW_PATTERNS = ("^page=1^", "/wiki/", "/docs/")

TOKEN_REGEX = "([a-z0-9]++)"
FRAGMENT_REGEX = "(?=([a-z0-9]{3}))"

_WHOLE_TOKEN_REGEX = rf"(?<![*a-z0-9]){TOKEN_REGEX}(?!\*)"
_LABEL_START_REGEX = r"(?>.*?://)(?:[^/?#]*?\.)??"
_SEPARATOR_REGEX = r"(?:[^a-z0-9_.%-]|\z)"


def create_rule_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a rules DataFrame from in-memory rows. Prefer a Spark reader for large lists."""
    arrays = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(arrays))


def default_patterns(spark: SparkSession) -> DataFrame:
    """Return the default pattern rules, which block forms, sessions, listings, downloads and advertising."""
    rows = [(pattern, "block") for pattern in DEFAULT_BLOCK_PATTERNS] + [
        (pattern, "allow") for pattern in DEFAULT_ALLOW_PATTERNS
    ]
    return create_rule_table(spark, ["pattern", "action"], rows)


def _escape_regex(text: Column, extra_chars: str = "") -> Column:
    return regexp_replace(text, rf"[\\.+?$|(){{}}\[\]{extra_chars}]", r"\\$0")


def _compile_sites(sites: DataFrame) -> DataFrame:
    """Compile site rules. ``outline`` is the rule's literal text, with ``*`` wherever any characters may follow."""
    host = lowercase_ascii(col("host"))
    path = coalesce("path", lit(""))
    regex = format_string(
        rf"(?s)\A{_LABEL_START_REGEX}(?i:%s)(?![^/?#])%s",
        _escape_regex(host, "*^"),
        _escape_regex(path, "*^"),
    )
    return sites.filter(host.rlike(r"\A[^/?#]+\z") & ~path.rlike("[?#]")).select(
        lit(True).alias("is_site"),
        concat(host, path).alias("rule"),
        "action",
        regex.alias("regex"),
        concat(host, when(path != "", concat(path, lit("*"))).otherwise("")).alias(
            "outline"
        ),
    )


def _compile_patterns(patterns: DataFrame) -> DataFrame:
    """Compile pattern rules. Each segment between wildcards is an atomic group, which prevents catastrophic backtracking."""
    start_anchor, body, end_anchor = (
        regexp_extract("pattern", r"(?s)\A(\|{0,2})(.*?)(\|?)\z", group)
        for group in (1, 2, 3)
    )
    body_regex = replace(
        replace(_escape_regex(body), lit("*"), lit(")(?>.*?")),
        lit("^"),
        lit(_SEPARATOR_REGEX),
    )
    prefix_regex = (
        when(start_anchor == "||", _LABEL_START_REGEX)
        .when(start_anchor == "|", "")
        .otherwise(".*?")
    )
    return patterns.filter(col("pattern") != "").select(
        lit(False).alias("is_site"),
        col("pattern").alias("rule"),
        "action",
        concat(
            lit(r"(?is)\A(?>"),
            prefix_regex,
            body_regex,
            when(end_anchor == "|", r"\z)").otherwise(")"),
        ).alias("regex"),
        concat_ws(
            "", when(start_anchor == "", "*"), body, when(end_anchor == "", "*")
        ).alias("outline"),
    )


def compile_rules(sites: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its ``action``, ``regex``, ``tokens`` and ``is_site`` flag.

    Tokens are the complete alphanumeric runs that the rule requires. A rule with none is flagged ``is_partial``
    and falls back to its alphanumeric trigrams, or to the empty token if it has none of those either. Rules
    missing an action, host or pattern are dropped, as are site rules that no URL could match.
    """
    rules = (
        _compile_sites(sites)
        .unionByName(_compile_patterns(patterns))
        .filter("action IS NOT NULL")
        .distinct()
    )
    outline = lowercase_ascii(col("outline"))
    whole_tokens, trigrams = (
        regexp_extract_all(outline, lit(regex))
        for regex in (_WHOLE_TOKEN_REGEX, FRAGMENT_REGEX)
    )
    tokens = (
        when(size(whole_tokens) > 0, whole_tokens)
        .when(size(trigrams) > 0, trigrams)
        .otherwise(array(lit("")))
    )
    return rules.withColumns(
        {"tokens": array_distinct(tokens), "is_partial": size(whole_tokens) == 0}
    ).drop("outline")
