"""Read published block lists into the rule DataFrames used by ``classify_urls``.

These lists have millions of lines, some of which can't be evaluated from a page's URL. Such lines are skipped
and reported rather than approximated: a rule stripped of its conditions would block far more than intended.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

_HOST_LABEL = r"[\p{L}\p{N}_-]++"
_SITE_PATTERN = rf"\A(?:\*?\.)?({_HOST_LABEL}(?:\.{_HOST_LABEL})*+)(/[^?#\s]*+)?\z"
_SINKHOLE_PREFIX = r"\A(?:0\.0\.0\.0|127\.0\.0\.1|::1?)\s+"
_FILTER_OPTIONS = r"\$~?[\w-]++(?:[=,].*)?\z"
_DOCUMENT_OPTIONS = r"\$(?:document|doc|all)\z"


class BlockList(NamedTuple):
    """Parsed block lists: the deduplicated ``rules``, and each ``skipped`` ``line`` with its ``reason``."""

    rules: DataFrame
    skipped: DataFrame


def _read_lines(
    spark: SparkSession, paths: tuple[str, ...], comment_pattern: str
) -> DataFrame:
    line = btrim(regexp_replace("value", comment_pattern, ""), lit(" \t"))
    return spark.read.text(list(paths)).select(line.alias("line")).filter("line != ''")


def _build_block_list(
    lines_df: DataFrame, skip_reason: Column, **rule_columns: Column
) -> BlockList:
    rules_df = lines_df.filter(skip_reason.isNull()).select(
        *(column.alias(name) for name, column in rule_columns.items())
    )
    return BlockList(
        rules_df.distinct(),
        lines_df.select("line", skip_reason.alias("reason")).dropna().distinct(),
    )


def read_site_lists(
    spark: SparkSession, *paths: str, action: str = "block"
) -> BlockList:
    """Read site rules from hosts files and from lists with one ``host`` or ``host/path`` per line.

    A ``#`` at the start of a line or after whitespace begins a comment. A leading ``*.`` or ``.`` is stripped,
    since every rule also matches subdomains. Empty lists produce no rules.
    """
    line = col("line")
    hostnames = when(
        line.rlike(_SINKHOLE_PREFIX),
        split(regexp_replace(line, _SINKHOLE_PREFIX, ""), r"\s+"),
    )
    sites_df = _read_lines(spark, paths, r"(?:\A|\s)#.*").withColumn(
        "site", explode(hostnames.otherwise(array(line)))
    )
    host, url_path = (regexp_extract("site", _SITE_PATTERN, group) for group in (1, 2))
    return _build_block_list(
        sites_df,
        when(host == "", "not a host"),
        host=host,
        path=url_path,
        action=lit(action),
    )


def read_pattern_lists(spark: SparkSession, *paths: str) -> BlockList:
    """Read pattern rules from Adblock-style filter lists, where ``@@`` marks an exception and ``!`` a comment.

    Element hiding rules and regular expressions are skipped. So are rules with options other than
    ``$document`` or ``$all``, because those depend on the request's origin and resource type.
    """
    line = col("line")
    pattern = regexp_replace(line, rf"\A@@|{_DOCUMENT_OPTIONS}", "")
    skip_reason = (
        when(line.rlike("#@?[?$%]?#"), "about elements")
        .when(pattern.rlike(r"\A/.+/\z"), "a regular expression")
        .when(pattern.rlike(_FILTER_OPTIONS), "has options")
        .when(pattern == "", "no pattern")
    )
    action = when(line.startswith("@@"), "allow").otherwise("block")
    return _build_block_list(
        _read_lines(spark, paths, r"\A\s*(?:!|\[Adblock).*"),
        skip_reason,
        pattern=pattern,
        action=action,
    )
