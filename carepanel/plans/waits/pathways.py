"""Treatment pathways by weeks waited, from the wide monthly extract per provider."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import lenient_sum, plain_sum, row_sum
from carepanel.functions.periods import financial_quarter, parse_month_abbreviation
from carepanel.functions.sql import literal, is_in
from carepanel.functions.text import digits
from carepanel.operators.allocation import split_to_areas
from carepanel.operators.baseline import index_to_baseline
from carepanel.operators.relational import aggregate_by, with_columns
from carepanel.plans.organisations.bridge import load_bridge
from carepanel.sources.tables import WEEKLY_BANDS, RawTables

MEASURES = {
    "weeks_0_18": WEEKLY_BANDS[:18],
    "weeks_18_52": WEEKLY_BANDS[18:52],
    "weeks_52_104": WEEKLY_BANDS[52:],
    "weeks_104_plus": ("gt_104_weeks",),
    "total": ("total",),
    "total_all": ("total_all",),
}

# Pathway types that count as completed, with their labels in the extract.
COMPLETED_PATHWAY_TYPES = {
    "completed_admitted": "Completed Pathways For Admitted Patients",
    "completed_non_admitted": "Completed Pathways For Non-Admitted Patients",
}
IS_COMPLETED = is_in("pathway_type", COMPLETED_PATHWAY_TYPES.values())

BASELINE_YEAR, BASELINE_QUARTER = 2018, 1

# 2^14 HyperLogLog buckets keep the standard error of a distinct count below one percent.
_SKETCH_PRECISION = 14


def key_by_financial_quarter(extract: DataFrame) -> DataFrame:
    """Filter to the totals across treatment functions and add financial ``year``, ``quarter`` and ``org``."""
    totals_with_quarter = with_columns(
        extract.filter("treatment_function_name = 'Total'"),
        quarter=financial_quarter(parse_month_abbreviation("left(monthyr, 3)")),
        org="provider_org_code",
    )
    return with_columns(
        totals_with_quarter,
        year=f"2000 + {digits('substring(monthyr, 4, 2)', 2)} - int(quarter = 4)",
    )


def aggregate_quarterly_bands(extract: DataFrame) -> DataFrame:
    """Aggregate the four wait bands and the totals per provider, pathway type and quarter.

    A row is excluded from a band's sum if any of its weekly counts in that band is null.
    """
    agg_exprs = {
        name: lenient_sum(row_sum(columns)) for name, columns in MEASURES.items()
    }
    return aggregate_by(
        key_by_financial_quarter(extract),
        ["year", "quarter", "org", "pathway_type"],
        **agg_exprs,
    )


def aggregate_completed_pathways(extract: DataFrame) -> DataFrame:
    """Sum completed pathways per provider and quarter. Pathway types a provider did not report are null."""
    agg_exprs = {
        name: f"sum(coalesce(total, 0)) FILTER (WHERE pathway_type = {literal(pathway_type)})"
        for name, pathway_type in COMPLETED_PATHWAY_TYPES.items()
    }
    return aggregate_by(
        key_by_financial_quarter(extract.filter(IS_COMPLETED)),
        ["year", "quarter", "org"],
        **agg_exprs,
    )


def aggregate_completed_by_area(
    completed_pathways: DataFrame,
    bridge: DataFrame,
    year: int = BASELINE_YEAR,
    quarter: int = BASELINE_QUARTER,
) -> DataFrame:
    """Sum the output of ``aggregate_completed_pathways`` per area and quarter, and index it to the baseline quarter."""
    area_totals = split_to_areas(
        completed_pathways,
        bridge,
        ["year", "quarter"],
        list(COMPLETED_PATHWAY_TYPES),
        total=plain_sum,
    )
    indices = {
        f"{name}_vs_baseline": name
        for name in (*COMPLETED_PATHWAY_TYPES, "completed_all")
    }
    return index_to_baseline(
        with_columns(area_totals, completed_all=row_sum(list(COMPLETED_PATHWAY_TYPES))),
        indices,
        year,
        quarter,
    )


def compute_reporting_counts(extract: DataFrame) -> DataFrame:
    """Return monthly row counts and approximate distinct counts of providers and provider-commissioner pairs."""

    def approx_distinct_expr(*columns: str) -> str:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        hash_expr = f"if({all_not_null}, xxhash64({', '.join(columns)}), NULL)"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_PRECISION}))"

    return aggregate_by(
        extract,
        ["monthyr"],
        records="count(*)",
        providers=approx_distinct_expr("provider_org_code"),
        pairs=approx_distinct_expr("provider_org_code", "commissioner_org_code"),
    )


def pathway_bands_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the weekly wait columns into four bands, per provider, pathway type and financial quarter."""
    return aggregate_quarterly_bands(RawTables(spark, data_dir)["pathway_bands"])


def pathway_bands_by_area(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Return quarterly wait bands per area and pathway type."""
    raw_tables = RawTables(spark, data_dir)
    provider_bands = aggregate_quarterly_bands(raw_tables["pathway_bands"])
    bridge = load_bridge(raw_tables, bridge_dir)
    area_bands = split_to_areas(
        provider_bands, bridge, ["year", "quarter", "pathway_type"], list(MEASURES)
    )
    return area_bands.select("year", "quarter", "org", "pathway_type", *MEASURES)


def completed_pathways_vs_baseline(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Return completed pathways per area and quarter, indexed to the April-June 2018 baseline."""
    raw_tables = RawTables(spark, data_dir)
    return aggregate_completed_by_area(
        aggregate_completed_pathways(raw_tables["pathway_bands"]),
        load_bridge(raw_tables, bridge_dir),
    )


def approx_reporting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of providers reporting each month, as a cheap check for incomplete extracts."""
    return compute_reporting_counts(RawTables(spark, data_dir)["pathway_bands"])
