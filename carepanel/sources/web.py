"""Extract links, HTML tables and JSON from fetched responses.

Responses are deduplicated to the latest fetch per URL before any body is parsed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carepanel.functions.documents import parse_json_elements, parse_json_strict
from carepanel.functions.markup import (
    extract_anchors,
    extract_attribute,
    extract_inner_text,
    extract_table_fragments,
    extract_tag_name,
)
from carepanel.functions.sql import literal
from carepanel.functions.text import extract_first_match, trimmed
from carepanel.operators.relational import (
    with_columns_evaluated_once,
    latest_per_key,
    aggregate_by,
    with_columns,
)
from carepanel.sources.content import get_split_size
from carepanel.sources.json_splits import read_long_lists

FETCH_ORDER = ("fetched_at", "response_id")


def _get_latest_responses(responses_df: DataFrame, *columns: str) -> DataFrame:
    return latest_per_key(
        responses_df.selectExpr("url", *FETCH_ORDER, *columns), ["url"], FETCH_ORDER
    )


def read_links(responses_df: DataFrame, page_filter: str) -> DataFrame:
    """Extract all links from each URL's latest response, if that response matches the ``page_filter`` predicate.

    ``target`` is ``href``, prefixed with the page's scheme and host if it is root-relative.
    """
    latest_df = _get_latest_responses(
        responses_df, "publisher", "kind", f"if({page_filter}, body, NULL) AS body"
    )
    links_df = latest_df.selectExpr(
        "url",
        "publisher",
        "kind",
        f"posexplode({extract_anchors('body')}) AS (position, link)",
    )
    origin = extract_first_match("url", "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*")
    return with_columns_evaluated_once(
        links_df, href=extract_attribute("link", "href")
    ).selectExpr(
        "url AS page_url",
        "publisher",
        "kind",
        "position + 1 AS link_no",
        "href",
        f"if(startswith(href, '/') AND NOT startswith(href, '//'), concat_ws('', {origin}, href), href) AS target",
        f"{extract_inner_text('link')} AS link_text",
    )


def _extract_first_table_body(pages_df: DataFrame) -> DataFrame:
    """Return the markup fragments within the rows of each page's first table body, with ``row_no`` and ``cell_no``.

    A nested table is treated as cell content, so only tags at the body's own depth delimit rows and cells.
    """
    running_window = "OVER (PARTITION BY url ORDER BY position)"
    fragments_df = pages_df.selectExpr(
        "url", f"posexplode({extract_table_fragments('body')}) AS (position, markup)"
    )
    fragments_df = with_columns(fragments_df, tag=extract_tag_name("markup"))
    fragments_df = with_columns(
        fragments_df,
        depth=f"sum(int(tag = 'table') - int(tag = '/table')) {running_window} + int(tag = '/table')",
    )
    fragments_df = with_columns(
        fragments_df,
        own=f"if(depth = first(if(tag = 'tbody', depth, NULL), true) {running_window}, tag, NULL)",
    )
    fragments_df = with_columns(
        fragments_df,
        section=f"count_if(own NOT IN ('tr', '/tr', 'td', '/td', 'th', '/th')) {running_window}",
        row_no=f"int(count_if(own = 'tr') {running_window})",
        cell_no=f"if(last(own, true) {running_window} IN ('td', 'th'), count_if(own IN ('td', 'th')) {running_window}, NULL)",
    )
    return fragments_df.filter("section = 1 AND row_no > 0")


def read_html_table(
    responses_df: DataFrame, kind: str, column_names: Sequence[str]
) -> DataFrame:
    """Parse the first table body for each URL of the given kind, mapping the leading cells' text to ``column_names``."""
    fragments_df = _extract_first_table_body(
        _get_latest_responses(responses_df.filter(f"kind = {literal(kind)}"), "body")
    )
    cell_markup = (
        "array_join(sort_array(collect_list(struct(position, markup))).markup, '')"
    )
    cells_df = aggregate_by(
        fragments_df, ["url", "row_no", "cell_no"], markup=cell_markup
    )
    ordered_texts = "sort_array(collect_list(struct(cell_no, text)) FILTER (WHERE cell_no IS NOT NULL)).text"
    rows_df = aggregate_by(
        with_columns(cells_df, text=trimmed(extract_inner_text("markup"))),
        ["url", "row_no"],
        texts=ordered_texts,
    )
    column_exprs = (
        f"nullif(get(texts, {index}), '') AS {name}"
        for index, name in enumerate(column_names)
    )
    return rows_df.selectExpr("url", "row_no", *column_exprs)


def read_json_list(
    responses_df: DataFrame, kind: str, array_name: str, element_schema: str
) -> DataFrame:
    """Explode the top-level JSON array ``array_name`` in each URL's latest response into one row per element.

    Elements are parsed with ``element_schema``. A malformed latest response yields no rows, since an older
    one would be stale. Responses larger than the split size are parsed across multiple tasks.
    """
    filtered_df = responses_df.filter(f"kind = {literal(kind)}")
    document_expr = parse_json_strict("body", f"{array_name} array<string>")
    elements_expr = f"inline({parse_json_elements(f'{document_expr}.{array_name}', element_schema)})"
    is_large = f"octet_length(body) > {get_split_size(responses_df.sparkSession)}"
    if filtered_df.filter(is_large).isEmpty():
        return _get_latest_responses(filtered_df, "body").selectExpr(elements_expr)
    # Deduplicate without the body column to avoid sorting large payloads.
    latest_df = filtered_df.join(
        _get_latest_responses(filtered_df).select("response_id"),
        "response_id",
        "left_semi",
    )
    large_df = latest_df.filter(is_large).selectExpr(
        "response_id AS file_id", "binary(body) AS body"
    )
    return (
        latest_df.filter(f"NOT {is_large}")
        .selectExpr(elements_expr)
        .unionByName(read_long_lists(large_df, array_name, element_schema))
    )


def read_feature_properties(
    responses_df: DataFrame, kind: str, property_names: Sequence[str]
) -> DataFrame:
    """Extract the named properties, as strings, from every feature in the GeoJSON responses of the given kind."""
    properties_schema = ", ".join(f"{name} string" for name in property_names)
    return read_json_list(
        responses_df, kind, "features", f"properties struct<{properties_schema}>"
    ).select("properties.*")
