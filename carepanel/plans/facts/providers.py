"""Allocation of provider indicators to areas, with an audit of unallocated and double-counted amounts."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import lenient_sum, safe_divide
from carepanel.operators.allocation import split_to_areas
from carepanel.operators.relational import null_safe_join, aggregate_by
from carepanel.plans.organisations.bridge import load_bridge, org_area_link_weights
from carepanel.sources.tables import RawTables

IS_PROVIDER = "org_type = 'provider'"


def facts_by_area(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Allocate ratio facts of any metric and frequency using the bridge table, and sum them per area."""
    period_cols = ["frequency", "year", "month", "quarter"]
    area_totals = split_to_areas(facts, bridge, [*period_cols, "metric"])
    return area_totals.selectExpr(
        *period_cols,
        "org",
        "metric",
        "numerator",
        "denominator",
        f"{safe_divide()} AS value",
    )


def audit_allocation(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Sum the denominator per metric and year: allocated, unallocated, and counted in full for every linked area."""
    area_counts = aggregate_by(
        bridge.filter("area IS NOT NULL").selectExpr("org_code AS org"),
        ["org"],
        areas="count(*)",
    )
    org_totals = aggregate_by(
        facts, ["metric", "year", "org"], total="sum(denominator)"
    )
    return aggregate_by(
        null_safe_join(org_totals, area_counts, ["org"]),
        ["metric", "year"],
        source_total=lenient_sum("total"),
        placed_total=lenient_sum("if(areas IS NULL, NULL, total)"),
        unplaced_total=lenient_sum("if(areas IS NULL, total, NULL)"),
        undivided_total=lenient_sum("total * areas"),
        unplaced_orgs="count_if(org IS NOT NULL AND areas IS NULL)",
        shared_orgs="count_if(areas > 1)",
    )


def split_facts_to_areas(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Split each provider's facts equally among its areas, for every metric and frequency."""
    raw = RawTables(spark, data_dir)
    return facts_by_area(
        raw["ratio_facts"].filter(IS_PROVIDER), load_bridge(raw, bridge_dir)
    )


def split_facts_by_link_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each provider's facts among its areas, weighted by the number of relationships linking it to each."""
    weighted_bridge = org_area_link_weights(spark, data_dir).selectExpr(
        "org_code", "area", "1 / share AS divisor"
    )
    return facts_by_area(
        RawTables(spark, data_dir)["ratio_facts"].filter(IS_PROVIDER), weighted_bridge
    )


def allocation_audit(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Report how much an equal split leaves unallocated, and how much a roll-up without splitting double-counts."""
    raw = RawTables(spark, data_dir)
    return audit_allocation(
        raw["ratio_facts"].filter(IS_PROVIDER), load_bridge(raw, bridge_dir)
    )
