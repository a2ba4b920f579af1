"""Staff sickness absence, from the historical return and the monthly return that replaced it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.functions.periods import parse_month_abbreviation
from carepanel.functions.sql import literal, is_in
from carepanel.functions.text import digits, extract_first_match
from carepanel.operators.allocation import RATIO_MEASURES, split_to_areas
from carepanel.operators.relational import with_columns
from carepanel.operators.rollup import monthly_to_quarterly
from carepanel.plans.organisations.bridge import load_bridge
from carepanel.sources.tables import RawTables

# Primary role codes of care providers: care trusts, two kinds of independent
# provider, and hospital trusts.
PROVIDER_ROLES = ("RO107", "RO157", "RO172", "RO197")

METRIC_TEMPLATE = "ESR absence (%s organisation type)"
PANEL_METRIC = METRIC_TEMPLATE % "acute"


def _to_ratio_facts(
    returns: DataFrame,
    year_expr: str,
    month_expr: str,
    days_lost_col: str,
    rate_col: str,
) -> DataFrame:
    return returns.selectExpr(
        f"{digits(year_expr, 4)} AS year",
        f"{month_expr} AS month",
        f"replace({literal(METRIC_TEMPLATE)}, '%s', coalesce(lower(org_type), 'NA')) AS metric",
        "org_code AS org",
        "org_name",
        f"{days_lost_col} AS numerator",
        "fte_days_available AS denominator",
        f"{rate_col} AS value",
        "'monthly' AS frequency",
    )


def tidy_historical_return(history: DataFrame) -> DataFrame:
    """Convert the historical return, with dates like ``2018-APR``, to ratio facts."""
    month_expr = parse_month_abbreviation(
        extract_first_match("date_text", r"-([^-]*)\z", 1), ignore_case=True
    )
    return _to_ratio_facts(
        history, "left(date_text, 4)", month_expr, "fte_days_sick", "sa_rate"
    )


def tidy_monthly_return(monthly: DataFrame) -> DataFrame:
    """Convert the monthly return, with dates like ``30/04/2022`` or ``1/04/2022``, to ratio facts."""
    month_expr = digits("substring(date_text, -7, 2)", 2)
    return _to_ratio_facts(
        monthly,
        "right(date_text, 4)",
        month_expr,
        "fte_days_lost",
        "sickness_absence_rate_percent",
    )


def tidy_absence(history: DataFrame, monthly: DataFrame) -> DataFrame:
    """Union the historical and monthly returns. Months present in both are not deduplicated."""
    return tidy_historical_return(history).unionByName(tidy_monthly_return(monthly))


def provider_absence_by_area(
    absence: DataFrame, bridge: DataFrame, measures: Sequence[str] = RATIO_MEASURES
) -> DataFrame:
    """Aggregate monthly absence by area and organisation type, for care providers only."""
    providers = bridge.filter(is_in("primary_role", PROVIDER_ROLES))
    area_totals = split_to_areas(
        absence, providers, ["year", "month", "metric"], measures, unmatched="drop"
    )
    return with_columns(area_totals, value=safe_divide())


def acute_absence_by_area(absence: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return acute providers' mean monthly days lost and days available, per area and quarter."""
    monthly = provider_absence_by_area(
        absence.filter(f"metric = {literal(PANEL_METRIC)}"), bridge
    )
    return monthly_to_quarterly(monthly, "mean").selectExpr(
        "year",
        "quarter",
        "org",
        "numerator AS fte_sick_days",
        "denominator AS fte_available_days",
        "value AS sickness_rate",
    )


def absence_monthly_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical and monthly absence returns as one table of monthly facts."""
    raw = RawTables(spark, data_dir)
    return tidy_absence(raw["absence_history"], raw["absence_monthly"])


def sickness_absence_quarterly(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Compute the sickness rate of acute providers per area and quarter."""
    bridge = load_bridge(RawTables(spark, data_dir), bridge_dir)
    return acute_absence_by_area(absence_monthly_tidy(spark, data_dir), bridge)
