"""Detect periods in which an organisation is missing from a source. Such gaps silently lower its area's totals."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import union_by_name, with_columns
from carepanel.operators.skew import join_salted
from carepanel.plans.capacity.absence import absence_monthly_tidy
from carepanel.plans.capacity.beds import bed_availability_tidy
from carepanel.plans.capacity.workforce import workforce_monthly_tidy
from carepanel.plans.waits.percentiles import key_by_calendar_month
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, materialise

VALID_YEAR_RANGE = (1900, 2099)

_MONTH_START = "if(month BETWEEN 1 AND 12, make_date(year, month, 1), NULL)"
_QUARTER_START = (
    "if(quarter BETWEEN 1 AND 4, add_months(make_date(year, 1, 1), 3 * quarter), NULL)"
)


def _select_reported_periods(
    facts: DataFrame, source_expr: str, measure: str, start_expr: str = _MONTH_START
) -> DataFrame:
    period_expr = f"if(year BETWEEN {VALID_YEAR_RANGE[0]} AND {VALID_YEAR_RANGE[1]}, {start_expr}, NULL)"
    reported = facts.filter(f"{measure} IS NOT NULL")
    return reported.selectExpr(
        f"{source_expr} AS source", "org", f"{period_expr} AS period"
    ).dropna()


def find_gaps(reports: DataFrame) -> DataFrame:
    """Return one row per reporting gap for each ``source`` and ``org``.

    ``missed`` counts the periods in the gap in which other organisations reported to the source.
    ``next_report`` is null if the organisation never reported again. Window partitions are bounded
    by the number of periods.
    """
    reports = materialise(reports.distinct())
    timeline = with_columns(
        reports.select("source", "period").distinct(),
        step="row_number() OVER (PARTITION BY source ORDER BY period)",
        steps="count(*) OVER (PARTITION BY source)",
    )
    org_window = "OVER (PARTITION BY source, org ORDER BY period)"
    gaps = join_salted(reports, timeline, ["source", "period"], "inner").selectExpr(
        "source",
        "org",
        "period AS last_report",
        f"lead(period) {org_window} AS next_report",
        f"int(coalesce(lead(step) {org_window}, steps + 1) - step - 1) AS missed",
    )
    return gaps.filter("missed > 0")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive periods in which an organisation is missing from the bed, absence, workforce or pathway data."""
    raw = RawTables(spark, data_dir)
    beds, staff = run_concurrently(
        spark,
        lambda: bed_availability_tidy(spark, data_dir),
        lambda: workforce_monthly_tidy(spark, data_dir),
    )
    folders = raw["landed_files"].select("file_id", "folder")
    sources = [
        _select_reported_periods(
            join_salted(beds, folders, ["file_id"], "inner"),
            "folder",
            "denominator",
            _QUARTER_START,
        ),
        _select_reported_periods(
            absence_monthly_tidy(spark, data_dir), "'absence'", "denominator"
        ),
        _select_reported_periods(staff, "'workforce'", "fte"),
        _select_reported_periods(
            key_by_calendar_month(raw["pathway_bands"]), "'pathways'", "total"
        ),
    ]
    return find_gaps(union_by_name(sources))
