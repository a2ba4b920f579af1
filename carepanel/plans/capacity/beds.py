"""Available and occupied beds, from the quarterly workbooks of overnight and day beds."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import plain_sum, safe_divide
from carepanel.functions.periods import (
    financial_quarter,
    parse_financial_year_start,
    parse_month_name,
)
from carepanel.functions.sql import literal, mapped, is_in
from carepanel.functions.text import extension
from carepanel.operators.allocation import split_to_areas
from carepanel.operators.headings import (
    find_columns,
    left,
    pivot_by_role,
    strip_headings,
    up,
    up_left,
)
from carepanel.operators.relational import latest_per_key
from carepanel.operators.sheets import SHEET_KEYS, select_first_sheet, list_sheets
from carepanel.plans.landing.covers import (
    extract_cover_periods,
    extract_outline_with_covers,
)
from carepanel.plans.organisations.bridge import materialise_bridge
from carepanel.sources.tables import LANDING_ORDER, RawTables
from carepanel.workspace import run_concurrently, materialise

BED_TYPES = {"beds_overnight": "overnight", "beds_day": "day"}
SHEET_RULE = "endswith(sheet, 'Trust by Sector')"

# Source sheet layout. Rows 16 and 17 hold the national total; columns 12 and 18 are spacers.
TOTAL_ROW = 16
TABLE_CELL_FILTER = (
    "row_no > 13 AND row_no NOT IN (16, 17) AND col_no NOT IN (1, 12, 18)"
)
ROW_LABELS = ("financial_year", "month_name", "at_code", "org", "org_name")
LAYERS = (up_left("availability"), *map(left, ROW_LABELS), up("category"))
ROLES = {"Occupied": "numerator", "Available": "denominator"}
PANEL_CATEGORY = "General & Acute"

_IS_READABLE = "endswith(file_name, 'xlsx')"
_METRIC = "concat_ws(' - ', 'Bed availability', bed_type, category)"


def bed_outline(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Extract the cover cells and table outline of each bed workbook."""
    return extract_outline_with_covers(
        files.filter(is_in("folder", BED_TYPES)),
        cells,
        SHEET_RULE,
        LAYERS,
        TABLE_CELL_FILTER,
    )


def _add_file_periods(files: DataFrame, cells: DataFrame) -> DataFrame:
    periods = (
        extract_cover_periods(cells)
        .filter("labels = 1")
        .selectExpr("file_id", "replace(value, '/') AS period")
    )
    return (
        files.filter(is_in("folder", BED_TYPES))
        .drop("url", "body")
        .join(periods, "file_id", "left")
    )


def _latest_files(files_with_period: DataFrame) -> DataFrame:
    dated_files = files_with_period.filter("period IS NOT NULL").selectExpr(
        "*", f"{extension('file_name')} AS extension"
    )
    return latest_per_key(
        dated_files, ["publisher", "folder", "period", "extension"], LANDING_ORDER
    )


def select_bed_files(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return every bed workbook with its period and status: ``used``, or the reason it is skipped."""
    files_with_period = _add_file_periods(files, cells)
    status_expr = f"""CASE
        WHEN period IS NULL THEN 'no_period'
        WHEN is_current IS NULL THEN 'replaced'
        WHEN {_IS_READABLE} THEN 'used'
        ELSE 'legacy_format' END"""
    flagged_files = files_with_period.join(
        _latest_files(files_with_period).selectExpr("file_id", "true AS is_current"),
        "file_id",
        "left",
    )
    return flagged_files.selectExpr(
        "file_id", "publisher", "folder", "period", f"{status_expr} AS status"
    )


def unused_bed_files(files: DataFrame, outline: DataFrame) -> DataFrame:
    """Return the skipped bed workbooks with a ``reason``: their status, or ``no_sheet`` if the table sheet is missing."""
    files_with_sheet = (
        outline.filter(SHEET_RULE).selectExpr("file_id", "true AS has_sheet").distinct()
    )
    file_statuses = select_bed_files(files, outline).join(
        files_with_sheet, "file_id", "left"
    )
    unused_files = file_statuses.filter("status != 'used' OR has_sheet IS NULL")
    return unused_files.selectExpr(
        "file_id", "if(status = 'used', 'no_sheet', status) AS reason"
    )


def _select_table_sheets(files: DataFrame, outline: DataFrame) -> DataFrame:
    used_files = _latest_files(_add_file_periods(files, outline)).filter(_IS_READABLE)
    bed_types = used_files.selectExpr(
        "file_id", f"{mapped('folder', BED_TYPES)} AS bed_type"
    )
    return select_first_sheet(list_sheets(outline.filter(SHEET_RULE))).join(
        bed_types, "file_id"
    )


def locate_total_cells(files: DataFrame, outline: DataFrame) -> DataFrame:
    """Return the expected position of the total for each metric (``item``) and ``measure`` in the selected workbooks."""
    table_cells = outline.filter(
        f"{SHEET_RULE} AND content IS NOT NULL AND {TABLE_CELL_FILTER}"
    )
    columns = find_columns(table_cells, LAYERS).join(
        _select_table_sheets(files, outline), SHEET_KEYS
    )
    key_exprs = f"{_METRIC} AS item", f"{mapped('availability', ROLES)} AS measure"
    measure_columns = columns.filter(
        f"label IS NULL AND category IS NOT NULL AND {is_in('availability', ROLES)}"
    )
    return measure_columns.selectExpr(
        *SHEET_KEYS, f"{TOTAL_ROW} AS row_no", "col_no", *key_exprs
    )


def _extract_bed_counts(
    files: DataFrame, cells: DataFrame, outline: DataFrame, category_filter: str
) -> DataFrame:
    sheets = materialise(_select_table_sheets(files, outline))
    column_attrs = {
        "category": "category",
        "role": f"coalesce({mapped('availability', ROLES)}, 'value')",
    }
    labelled_cells = strip_headings(
        cells.filter(SHEET_RULE),
        LAYERS,
        sheets,
        mask=TABLE_CELL_FILTER,
        describe=column_attrs,
        keep=category_filter,
        outline=outline,
    )
    counts = pivot_by_role(
        labelled_cells,
        ["bed_type", *ROW_LABELS, "category"],
        ("numerator", "denominator", "value"),
    )
    return counts.selectExpr(
        "*",
        f"{parse_financial_year_start('financial_year')} AS year",
        f"{financial_quarter(parse_month_name('month_name'))} AS quarter",
    )


def tidy_beds(files: DataFrame, cells: DataFrame, outline: DataFrame) -> DataFrame:
    """Return ratio facts of occupied to available beds per trust row and bed category in the selected workbooks."""
    return _extract_bed_counts(
        files, cells, outline, "category IS NOT NULL"
    ).selectExpr(
        "file_id",
        "row_no",
        "year",
        "quarter",
        "at_code",
        "org",
        "org_name",
        f"{_METRIC} AS metric",
        "numerator",
        "denominator",
        "value",
    )


def acute_beds(files: DataFrame, cells: DataFrame, outline: DataFrame) -> DataFrame:
    """Return general and acute bed counts per trust row. The columns for the other bed type are null."""
    counts = _extract_bed_counts(
        files, cells, outline, f"category = {literal(PANEL_CATEGORY)}"
    )
    measure_exprs = (
        f"if(bed_type = '{bed_type}', coalesce({source_col}, 0), NULL) AS {bed_type}_bed_{measure}"
        for bed_type in BED_TYPES.values()
        for measure, source_col in (
            ("occupancy", "numerator"),
            ("capacity", "denominator"),
        )
    )
    return counts.selectExpr("year", "quarter", "org", *measure_exprs)


def beds_by_area(acute_counts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute occupancy from the output of ``acute_beds`` for each area and quarter that has overnight beds."""
    measures, output_exprs = [], []
    for bed_type in BED_TYPES.values():
        ratio_cols = [f"{bed_type}_bed_occupancy", f"{bed_type}_bed_capacity"]
        measures += ratio_cols
        output_exprs += [
            *ratio_cols,
            f"{safe_divide(*ratio_cols)} AS {bed_type}_occupancy_rate",
        ]
    area_totals = split_to_areas(
        acute_counts, bridge, ["year", "quarter"], measures, total=plain_sum
    )
    return area_totals.filter("overnight_bed_capacity IS NOT NULL").selectExpr(
        "year", "quarter", "org", *output_exprs
    )


def bed_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bed workbook is used, replaced, undated or in the legacy format."""
    raw = RawTables(spark, data_dir)
    return select_bed_files(raw["landed_files"], raw["sheet_cells"])


def bed_availability_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tidy bed facts per trust, quarter and bed category."""
    raw = RawTables(spark, data_dir)
    tables = raw["landed_files"], raw["sheet_cells"]
    return tidy_beds(*tables, bed_outline(*tables))


def bed_occupancy_quarterly(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Compute overnight and day occupancy of general and acute beds per area and quarter."""
    raw = RawTables(spark, data_dir)
    tables = raw["landed_files"], raw["sheet_cells"]
    tasks = lambda: acute_beds(
        *tables, bed_outline(*tables)
    ), lambda: materialise_bridge(raw, bridge_dir)
    return beds_by_area(*run_concurrently(spark, *tasks))
