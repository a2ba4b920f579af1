"""Crawl from seed URLs to fetch all the pages and lookup documents that the download jobs need."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import (
    earliest,
    latest_per_key,
    aggregate_by,
    with_columns,
)
from carepanel.operators.skew import join_salted
from carepanel.plans.landing.links import HTML_PAGES, followed_links, wanted_files
from carepanel.sources.frontier import FETCHES_PER_BATCH, DocumentStore, crawl
from carepanel.sources.remote import Fetch, fetch_politely
from carepanel.sources.tables import RawTables
from carepanel.sources.web import FETCH_ORDER, read_links
from carepanel.workspace import materialise, new_scratch_folder


def _find_release_pages(responses: DataFrame) -> DataFrame:
    """Return the release pages linked from index pages. If several publishers link to one, use the first by name."""
    targets = followed_links(
        read_links(responses, "endswith(kind, '_index')")
    ).selectExpr("target AS url", "publisher")
    return aggregate_by(targets, ["url"], publisher="min(publisher)", kind="'release'")


def crawl_pages(
    seeds: DataFrame,
    raw: RawTables,
    fetch: Fetch = fetch_politely,
    stale_before: datetime | None = None,
    batch_size: int = FETCHES_PER_BATCH,
) -> DataFrame:
    """Fetch the seeds (``url``, ``publisher``, ``kind``) and their release pages into ``web_responses``.

    Returns each attempted URL with its ``status``. URLs that aren't ``dead`` also have their body length (``chars``),
    link count (``links``) and number of linked files to download (``files``). Cached pages are only refetched
    if they predate ``stale_before``, and the cached copy is used if the refetch fails.
    """
    store = DocumentStore(raw, "web_responses", "url", "response_id", stale_before)
    unique_seeds = earliest(
        seeds.select("url", "publisher", "kind").dropna(),
        ["url"],
        ["publisher", "kind"],
    )
    attempted_urls = crawl(unique_seeds, store, _find_release_pages, fetch, batch_size)
    responses = store.documents(attempted_urls)
    links = materialise(read_links(responses, HTML_PAGES))
    targets = aggregate_by(
        links.withColumnRenamed("page_url", "url"), ["url", "target"], links="count(*)"
    )
    files = (
        wanted_files(links).selectExpr("url AS target", "true AS is_file").distinct()
    )
    counts = aggregate_by(
        join_salted(targets, files, ["target"]),
        ["url"],
        links="sum(links)",
        files="count(is_file)",
    )
    page_stats = (
        responses.selectExpr("url", "bigint(length(body)) AS chars")
        .join(counts, "url", "left")
        .fillna(0)
    )
    report = with_columns(
        attempted_urls.join(page_stats, "url", "left"),
        status="if(chars IS NULL, 'dead', 'fetched')",
    )
    return report.select(
        "url", "publisher", "kind", "status", "chars", "links", "files"
    )


def publication_page_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetch: Fetch = fetch_politely,
    stale_before: datetime | None = None,
) -> DataFrame:
    """Fetch the index pages, their release pages and the lookup documents into the raw tables at ``out_dir``.

    The seeds are the URLs in ``web_responses`` that aren't release pages. Seed rows don't need a body.
    """
    latest_responses = latest_per_key(
        RawTables(spark, data_dir)["web_responses"].drop("body"), ["url"], FETCH_ORDER
    )
    output_tables = RawTables(spark, out_dir or new_scratch_folder(spark, "pages"))
    return crawl_pages(
        latest_responses.filter("kind != 'release'"), output_tables, fetch, stale_before
    )
