"""URL filtering with allow and block lists of any size.

Testing every rule against every URL would be a cross join. Instead, each rule is indexed by whichever of its
literal tokens occurs in the fewest URLs. URLs are joined to candidate rules on that token, and only those
rules' regular expressions are evaluated. The rules stay in a DataFrame, and everything runs in the JVM.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    when,
)

from carepanel.llm.corpus import lowercase_ascii
from carepanel.llm.url_rules import ACTIONS, FRAGMENT_REGEX, TOKEN_REGEX, compile_rules
from carepanel.operators.relational import bloom_prefilter, union_by_name, aggregate_by
from carepanel.operators.skew import join_salted
from carepanel.workspace import materialise

_RULE_COLUMNS = ["is_site", "rule", "action", "regex"]

# Precedence: site rules over patterns, then the longest site rule, then allow over block, then the longest pattern.
_PRECEDENCE = """struct(is_site, if(is_site, length(rule), 0) AS site_length, action = 'allow' AS allows,
    length(rule) AS rule_length, rule, action)"""


class RuleIndex(NamedTuple):
    """Inverted index of ``rules`` by ``token``, with URL ``counts`` per token and whether any rule needs partial tokens."""

    rules: DataFrame
    counts: DataFrame
    has_fragments: bool


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string if absent."""
    return lowercase_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string if there is no host."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _explode_url_tokens(
    urls: DataFrame, rule_tokens: DataFrame, include_fragments: bool
) -> DataFrame:
    """Explode each URL into its distinct tokens. A Bloom filter drops nearly all those not in ``rule_tokens``."""
    regexes = (
        (TOKEN_REGEX, FRAGMENT_REGEX, r"\A()") if include_fragments else (TOKEN_REGEX,)
    )
    tokens = concat(
        *(
            regexp_extract_all(lowercase_ascii(col("url")), lit(regex))
            for regex in regexes
        )
    )
    return bloom_prefilter(
        urls.withColumn("token", explode(array_distinct(tokens))), rule_tokens, "token"
    )


def index_rules(urls: DataFrame, sites: DataFrame, patterns: DataFrame) -> RuleIndex:
    """Index each rule by its least frequent token across ``urls``.

    A rule with a token that occurs in no URL can't match, and is dropped.
    """
    rules = materialise(compile_rules(sites, patterns))
    summary_exprs = (
        f"max(action) FILTER (WHERE action NOT IN {ACTIONS})",
        "count_if(is_partial) > 0",
    )
    invalid_action, has_fragments = rules.selectExpr(*summary_exprs).first()
    if invalid_action is not None:
        raise ValueError(
            f"A rule's action must be one of {ACTIONS}, not {invalid_action!r}."
        )
    rule_tokens = rules.select(*_RULE_COLUMNS, explode("tokens").alias("token"))
    token_counts = materialise(
        aggregate_by(
            _explode_url_tokens(urls, rule_tokens, has_fragments),
            ["token"],
            n_rows="count(*)",
        )
    )
    rarest_tokens = aggregate_by(
        join_salted(rule_tokens, token_counts, ["token"]),
        _RULE_COLUMNS,
        rarest="min(struct(nvl(n_rows, 0) AS n, token))",
    )
    indexed_rules = materialise(
        rarest_tokens.filter("rarest.n > 0").select(*_RULE_COLUMNS, "rarest.token")
    )
    return RuleIndex(
        indexed_rules,
        token_counts.join(indexed_rules.select("token").distinct(), "token"),
        has_fragments,
    )


def join_candidate_rules(urls: DataFrame, index: RuleIndex) -> DataFrame:
    """Join each row to the rules indexed by any token of its URL. Frequent tokens are salted to avoid skew."""
    url_tokens = _explode_url_tokens(urls, index.rules, index.has_fragments)
    return join_salted(url_tokens, index.rules, ["token"], "inner", index.counts)


def classify_urls(
    pages: DataFrame, sites: DataFrame, patterns: DataFrame, otherwise: str = "allow"
) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    ``sites`` has ``host``, ``path`` and ``action``, and ``patterns`` has ``pattern`` and ``action``; see
    ``url_rules``. The longest matching site rule sets the verdict and is returned as ``rule``. If none matches,
    a matching ``pattern`` is used, and the verdict defaults to ``otherwise``. Ties among patterns, or among site
    rules of equal length, go to the allow rule, then the longest, then the last in code point order.

    A null URL matches nothing. A URL without ``://`` has an empty host and path, and matches no site rule. URLs
    are never truncated for matching. Every input row produces one output row, so duplicates are preserved and
    empty input produces empty output. Ids may be null, and other columns are ignored.
    """
    if otherwise not in ACTIONS:
        raise ValueError(f"otherwise must be one of {ACTIONS}, not {otherwise!r}.")
    urls = pages.select(col("page_id").cast("bigint"), col("url").cast("string"))
    matches = join_candidate_rules(urls, index_rules(urls, sites, patterns)).filter(
        "regexp_like(url, regex)"
    )
    # Union and aggregate instead of joining back to the pages, so a URL shared by many rows doesn't skew one task.
    best_matches = aggregate_by(
        union_by_name(
            [
                urls.withColumn("copies", lit(1)),
                matches.selectExpr(*urls.columns, f"{_PRECEDENCE} AS best"),
            ]
        ),
        urls.columns,
        copies="sum(copies)",
        best="max(best)",
    )
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *urls.columns,
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        when(col("best.is_site"), col("best.rule")).alias("rule"),
        when(~col("best.is_site"), col("best.rule")).alias("pattern"),
        coalesce("best.action", lit(otherwise)).alias("verdict"),
    )
