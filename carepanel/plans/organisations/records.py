"""Fetch the directory records of reporting organisations and all their successors."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.sql import is_in
from carepanel.operators.relational import union_by_name, aggregate_by, with_columns
from carepanel.plans.capacity.absence import absence_monthly_tidy
from carepanel.plans.capacity.beds import bed_availability_tidy
from carepanel.plans.capacity.covid import covid_beds_tidy
from carepanel.plans.capacity.patients import registered_population_tidy
from carepanel.plans.capacity.workforce import workforce_monthly_tidy
from carepanel.plans.organisations.bridge import load_bridge_inputs, build_bridge
from carepanel.plans.organisations.directory import read_directory, succession_links
from carepanel.plans.waits.pathways import pathway_bands_quarterly
from carepanel.plans.waits.referrals import referral_waits_tidy
from carepanel.sources.frontier import FETCHES_PER_BATCH, DocumentStore, crawl
from carepanel.sources.remote import Fetch, fetch_politely, record_url
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, new_scratch_folder

# Jobs whose facts the bridge maps to areas, with the ``org`` placeholders each uses for rows with no organisation.
_REPORTING_SOURCES = {
    bed_availability_tidy: (),
    absence_monthly_tidy: (),
    covid_beds_tidy: (),
    workforce_monthly_tidy: (),
    pathway_bands_quarterly: (),
    referral_waits_tidy: ("-",),
    registered_population_tidy: ("UNKNOWN",),
}


def get_reporting_codes(raw: RawTables) -> DataFrame:
    """Return the distinct ``org_code`` of every organisation with data in any publication."""
    fact_tables = run_concurrently(
        raw.spark,
        *(partial(job, raw.spark, raw.data_dir) for job in _REPORTING_SOURCES),
    )
    return union_by_name(
        facts.filter(
            f"org IS NOT NULL AND NOT {is_in('org', placeholders)}"
        ).selectExpr("org AS org_code")
        for facts, placeholders in zip(fact_tables, _REPORTING_SOURCES.values())
    ).distinct()


def fetch_with_successors(
    codes: DataFrame,
    raw: RawTables,
    directory_url: str,
    fetch: Fetch = fetch_politely,
    stale_before: datetime | None = None,
    batch_size: int = FETCHES_PER_BATCH,
) -> DataFrame:
    """Fetch the record of each ``org_code`` and, recursively, its successors into ``org_records``.

    Returns every attempted code, with ``hops`` as the minimum number of successor links needed to
    reach it. Parent links are not followed.
    """

    def build_requests(orgs: DataFrame) -> DataFrame:
        return with_columns(
            orgs.select("org_code").dropna().distinct(), url=record_url(directory_url)
        )

    def build_successor_requests(records: DataFrame) -> DataFrame:
        return build_requests(
            succession_links(read_directory(records)).selectExpr("target AS org_code")
        )

    store = DocumentStore(raw, "org_records", "org_code", "record_id", stale_before)
    return crawl(
        build_requests(codes), store, build_successor_requests, fetch, batch_size
    ).drop("url")


def org_record_fetch(
    spark: SparkSession,
    data_dir: str,
    directory_url: str,
    out_dir: str | None = None,
    fetch: Fetch = fetch_politely,
    stale_before: datetime | None = None,
) -> DataFrame:
    """Fetch the records that the bridge needs into the raw tables at ``out_dir``, and map each code to its areas.

    A code's ``status`` is ``dead`` if the directory returns no record for it, otherwise ``ok`` or ``unreadable``.
    """
    raw = RawTables(spark, data_dir)
    output_tables = RawTables(spark, out_dir or new_scratch_folder(spark, "records"))
    attempted_codes = fetch_with_successors(
        get_reporting_codes(raw), output_tables, directory_url, fetch, stale_before
    )
    directory, *geography = load_bridge_inputs(
        raw, output_tables.current("org_records").filter("body IS NOT NULL")
    )
    org_areas = aggregate_by(
        build_bridge(directory, *geography),
        ["org_code"],
        areas="sort_array(collect_set(area))",
    )
    joined = attempted_codes.join(
        directory.select("org_code", "readable"), "org_code", "left"
    ).join(org_areas, "org_code", "left")
    status_expr = "CASE WHEN readable THEN 'ok' WHEN NOT readable THEN 'unreadable' ELSE 'dead' END AS status"
    return joined.selectExpr(
        "org_code", "hops", status_expr, "coalesce(areas, array()) AS areas"
    )
