"""Completed pathways with waits over 18 weeks, from the monthly commissioner workbooks.

Each month has up to three kinds of workbook. The most recently landed file of each kind replaces earlier ones, and
an adjusted workbook supersedes the admitted one.
"""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.functions.periods import (
    financial_quarter,
    parse_month_abbreviation,
    month_start,
)
from carepanel.functions.sql import literal, mapped, is_in
from carepanel.functions.text import parse_double, extract_first_match
from carepanel.operators.allocation import RATIO_MEASURES, copy_to_areas
from carepanel.operators.headings import left, strip_headings, up
from carepanel.operators.relational import aggregate_by, with_columns
from carepanel.operators.sheets import select_first_sheet, list_sheets
from carepanel.plans.landing.covers import (
    extract_cover_periods,
    extract_outline_with_covers,
)
from carepanel.plans.organisations.bridge import materialise_bridge
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, materialise

FOLDER = "referrals"

# Workbook kinds to match in file names, and sheets that may contain the table, both in priority order.
WORKBOOK_KINDS = ("Adjusted", "NonAdmitted", "Admitted")
SHEETS = ("System", "ICB", "Commissioner")
SHEET_RULE = is_in("sheet", SHEETS)
SHEET_RANK = mapped("sheet", {name: rank for rank, name in enumerate(SHEETS)})

# Published sheet layout and measure headers.
TABLE_CELL_FILTER = "row_no > 13"
HEADER_LAYERS = (
    left("region", only_if="sheet = 'Commissioner'"),
    *map(left, ("org", "org_name", "function_code", "function_name")),
    up("measure"),
)
STANDARD_WEEKS = 18
RATIO_ROLES = {
    **{f">{week}-{week + 1}": "in_time" for week in range(STANDARD_WEEKS)},
    "Total number of completed pathways (with a known clock start)": "denominator",
}

METRIC = "Proportion of completed pathways greater than 18 weeks from referral (%s)"
PANEL_RATES = {
    "admitted_18plus_weeks": "admitted",
    "non_admitted_18plus_weeks": "not admitted",
}

# Pathways with no responsible commissioner are published with a dash as their org code.
HAS_COMMISSIONER = "org != '-'"


def key_referral_files(files: DataFrame, periods: DataFrame) -> DataFrame:
    """Parse each workbook's ``kind`` and month from its name, falling back to ``extract_cover_periods`` for the month."""
    referral_files = files.filter(f"folder = '{FOLDER}'").selectExpr(
        "*", f"{extract_first_match('file_name', '[A-Za-z]{3}[0-9]{2}')} AS stamp"
    )
    month_from_name = f"make_date(2000 + int(right(stamp, 2)), {parse_month_abbreviation('left(stamp, 3)')}, 1)"
    files_with_month = with_columns(
        referral_files.join(periods, "file_id", "left"),
        month_start=f"if(stamp IS NULL, {month_start('value')}, {month_from_name})",
    )
    when_clauses = " ".join(
        f"WHEN contains(file_name, '{kind}') THEN '{kind}'" for kind in WORKBOOK_KINDS
    )
    return files_with_month.selectExpr(
        "file_id",
        "publisher",
        "year(month_start) AS year",
        "month(month_start) AS month",
        f"CASE {when_clauses} END AS kind",
        "landed_at",
    )


def get_latest_file_per_kind(keyed_files: DataFrame) -> DataFrame:
    """Return the ID of the latest file of each kind per publisher and month. Supports streaming DataFrames."""
    agg_exprs = {
        kind: f"max(if(kind = '{kind}', struct(landed_at, file_id), NULL)).file_id"
        for kind in WORKBOOK_KINDS
    }
    return aggregate_by(
        keyed_files.filter("month IS NOT NULL AND kind IS NOT NULL"),
        ["publisher", "year", "month"],
        **agg_exprs,
    )


def select_files_by_admission_type(latest_files: DataFrame) -> DataFrame:
    """Unpivot each month into three admission types, each with its source ``file_id`` or null."""
    return latest_files.selectExpr(
        "publisher",
        "year",
        "month",
        """stack(3,
            'not admitted', NonAdmitted,
            'admitted', if(Admitted IS NULL, NULL, coalesce(Adjusted, Admitted)),
            'admitted - adjusted', if(Admitted IS NULL, Adjusted, NULL)) AS (admission_type, file_id)""",
    )


def select_referral_files(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return every referral workbook with its month, kind and ``status``, plus its admission type if it is used."""
    keyed_files = key_referral_files(files, extract_cover_periods(cells))
    latest_files = get_latest_file_per_kind(keyed_files)
    current_ids = latest_files.selectExpr(
        f"explode(array_compact(array({', '.join(WORKBOOK_KINDS)}))) AS file_id",
        "true AS is_current",
    )
    selected_files = (
        select_files_by_admission_type(latest_files)
        .filter("file_id IS NOT NULL")
        .select("file_id", "admission_type")
    )
    status_expr = """CASE
        WHEN month IS NULL OR kind IS NULL THEN 'unkeyed'
        WHEN is_current IS NULL THEN 'replaced'
        WHEN admission_type IS NULL THEN 'superseded'
        ELSE 'used' END"""
    flagged_files = keyed_files.join(current_ids, "file_id", "left").join(
        selected_files, "file_id", "left"
    )
    return flagged_files.selectExpr(
        "file_id",
        "publisher",
        "year",
        "month",
        "kind",
        f"{status_expr} AS status",
        "admission_type",
    )


def extract_referral_outline(workbooks: DataFrame, cells: DataFrame) -> DataFrame:
    """Extract the cover cells and table outline of each workbook."""
    return extract_outline_with_covers(
        workbooks, cells, SHEET_RULE, HEADER_LAYERS, TABLE_CELL_FILTER
    )


def read_referral_workbooks(
    selected_files: DataFrame, cells: DataFrame, outline: DataFrame
) -> DataFrame:
    """Return the proportion of pathways completed late per organisation, for files from ``select_files_by_admission_type``."""
    sheets = materialise(
        select_first_sheet(list_sheets(outline.filter(SHEET_RULE)), SHEET_RANK).join(
            selected_files, "file_id"
        )
    )
    role_kwargs = {
        "describe": {"role": mapped("measure", RATIO_ROLES)},
        "keep": "role IS NOT NULL",
    }
    labelled_cells = strip_headings(
        cells.filter(SHEET_RULE),
        HEADER_LAYERS,
        sheets,
        mask=TABLE_CELL_FILTER,
        outline=outline,
        **role_kwargs,
    )
    # The workbooks represent zero as a dash.
    pathway_count = "coalesce(" + parse_double("replace(content, '-', '0')") + ", 0)"
    totals = aggregate_by(
        labelled_cells.filter("function_name = 'Total'"),
        ["file_id", "year", "month", "org", "org_name", "admission_type"],
        in_time=f"sum({pathway_count}) FILTER (WHERE role = 'in_time')",
        denominator=f"sum({pathway_count}) FILTER (WHERE role = 'denominator')",
    )
    return totals.selectExpr(
        "* EXCEPT (admission_type, in_time, denominator)",
        f"replace({literal(METRIC)}, '%s', admission_type) AS metric",
        "denominator - in_time AS numerator",
        "denominator",
        f"{safe_divide('denominator - in_time')} AS value",
    )


def tidy_referrals(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the monthly facts from all selected referral workbooks."""
    outline = extract_referral_outline(files.filter(f"folder = '{FOLDER}'"), cells)
    latest_files = get_latest_file_per_kind(
        key_referral_files(files, extract_cover_periods(outline))
    )
    return read_referral_workbooks(
        select_files_by_admission_type(latest_files), cells, outline
    )


def aggregate_referral_waits_by_area(
    monthly_facts: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Both panel rates per area and quarter. A commissioner with two areas counts in both."""
    measure_exprs = {
        f"{rate}_{measure}": f"if(metric = {literal(METRIC % admission_type)}, {measure}, NULL)"
        for rate, admission_type in PANEL_RATES.items()
        for measure in RATIO_MEASURES
    }
    facts = with_columns(
        monthly_facts.filter(HAS_COMMISSIONER),
        quarter=financial_quarter(),
        **measure_exprs,
    )
    rate_exprs = (
        f"{safe_divide(f'{rate}_numerator', f'{rate}_denominator')} AS {rate}"
        for rate in PANEL_RATES
    )
    return copy_to_areas(
        facts, bridge, ["year", "quarter"], list(measure_exprs)
    ).selectExpr("year", "quarter", "org", *rate_exprs)


def referral_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each referral workbook: used, replaced, superseded or unkeyed."""
    raw_tables = RawTables(spark, data_dir)
    return select_referral_files(raw_tables["landed_files"], raw_tables["sheet_cells"])


def referral_waits_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly completed pathways over 18 weeks, per organisation and admission type."""
    raw_tables = RawTables(spark, data_dir)
    return tidy_referrals(raw_tables["landed_files"], raw_tables["sheet_cells"])


def referral_waits_quarterly(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Return the proportions of admitted and non-admitted completed pathways over 18 weeks, per area and quarter."""
    loaders = lambda: referral_waits_tidy(spark, data_dir), lambda: materialise_bridge(
        RawTables(spark, data_dir), bridge_dir
    )
    return aggregate_referral_waits_by_area(*run_concurrently(spark, *loaders))
