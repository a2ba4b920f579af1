"""The performance panel: emergency waits, cancer waits and discharge delays per area and quarter."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.functions.periods import financial_quarter, financial_year
from carepanel.functions.sql import literal
from carepanel.operators.allocation import RATIO_MEASURES
from carepanel.operators.recode import to_current_areas
from carepanel.operators.relational import union_by_name, aggregate_by, with_columns
from carepanel.plans.geography.codes import commissioner_codes
from carepanel.plans.geography.recoding import planning_area_lookups
from carepanel.plans.waits import emergency
from carepanel.plans.waits.cancer import tidy_cancer_waits
from carepanel.plans.waits.discharge import compute_monthly_discharge_delays
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, materialise

_MONTHLY_FACT_COLUMNS = ("year", "month", "org", *RATIO_MEASURES)


def compute_quarterly_rates(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute one rate per source, area and financial quarter, ignoring monthly facts that contain nulls."""
    facts = union_by_name(
        df.selectExpr(*_MONTHLY_FACT_COLUMNS, f"'{name}' AS source")
        for name, df in sources.items()
    ).dropna()
    quarterly = with_columns(
        facts,
        year=financial_year("year", "month BETWEEN 1 AND 3"),
        quarter=financial_quarter(),
    )
    rate_exprs = {
        name: safe_divide(
            *(
                f"sum({measure}) FILTER (WHERE source = '{name}')"
                for measure in RATIO_MEASURES
            )
        )
        for name in sources
    }
    return aggregate_by(quarterly, ["year", "quarter", "org"], **rate_exprs)


def performance_area_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly emergency, cancer and discharge rates, mapping each source's geography to areas."""
    raw = RawTables(spark, data_dir)
    files = raw["landed_files"]
    cells = raw["sheet_cells"]

    def load_total_attendances() -> DataFrame:
        is_total = f"metric = {literal(emergency.METRIC % emergency.ALL_DEPARTMENTS)}"
        return materialise(
            emergency.tidy_emergency_waits(files, cells)
            .filter(is_total)
            .select(*_MONTHLY_FACT_COLUMNS)
        )

    attendances, lookups = run_concurrently(
        spark, load_total_attendances, lambda: planning_area_lookups(raw)
    )
    cancer_waits = to_current_areas(
        tidy_cancer_waits(files, cells), "ccg", commissioner_codes(raw["web_responses"])
    )
    return compute_quarterly_rates(
        {
            "emergency_over_4h_rate": to_current_areas(attendances, "stp", *lookups),
            "cancer_within_standard_rate": cancer_waits,
            "discharge_delay_rate": compute_monthly_discharge_delays(files, cells),
        }
    )
