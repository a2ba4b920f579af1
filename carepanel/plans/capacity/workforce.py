"""Full-time equivalents by staff group, from monthly workbooks in which the table position varies."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import plain_sum, safe_divide, row_sum
from carepanel.functions.periods import MONTH_NAMES, financial_quarter, parse_month_name
from carepanel.functions.sql import literal, is_in
from carepanel.functions.text import (
    build_keyword_pattern,
    contains_any,
    parse_double,
    extract_first_match,
    matches,
)
from carepanel.operators.allocation import split_to_areas
from carepanel.operators.relational import null_safe_join, aggregate_by, with_columns
from carepanel.operators.sheets import (
    SHEET_KEYS,
    prefilter_by_position,
    select_first_sheet,
    list_sheets,
    unpivot_table,
)
from carepanel.plans.capacity.patients import patients_by_area, tidy_patients
from carepanel.plans.organisations.bridge import load_bridge, materialise_bridge
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, materialise, new_scratch_folder

FOLDER = "workforce"
SHEET_RULE = "sheet_no = 4"

# Row range that contains the headers and a caption like "April 2018 monthly data".
TITLE_ROWS = (2, 51)
CAPTION_REGEX = (
    rf"(?i)({build_keyword_pattern(MONTH_NAMES)})\s+([0-9]{{4}})\s+monthly data"
)
CODE_HEADING = "Organisation code"

# Maps each panel staff category to the published staff groups that it sums.
STAFF_GROUPS = {
    "workforce": ["Total"],
    "doctors": ["HCHS Doctors"],
    "nurses": ["Nurses & health visitors"],
    "ambulance_staff": ["Ambulance staff"],
    "technical_staff": ["Scientific, therapeutic & technical staff"],
    "senior_doctors": [
        "Consultant",
        "Associate Specialist",
        "Staff Grade",
        "Specialty Doctor",
    ],
    "managers": ["Managers", "Senior managers"],
}
PER_POPULATION_GROUPS = (
    "workforce",
    "doctors",
    "nurses",
    "ambulance_staff",
    "technical_staff",
)
STAFF_MIX_RATIOS = {
    "senior_doctors_proportion_of_doctors": ("senior_doctors", "doctors"),
    "managers_proportion_of_total_staff": ("managers", "workforce"),
}
WORKFORCE_MEASURES = (
    *(f"{category}_per_1000_pop" for category in PER_POPULATION_GROUPS),
    *STAFF_MIX_RATIOS,
)

_GROUP_COLUMNS = {
    group: f"{category}_{index}"
    for category, groups in STAFF_GROUPS.items()
    for index, group in enumerate(groups)
}
_STATUS_EXPR = """CASE
    WHEN sheet IS NULL THEN 'no_sheet'
    WHEN total_col IS NULL THEN 'no_total'
    WHEN total_col = 1 THEN 'total_first'
    WHEN month_start IS NULL THEN 'no_date'
    ELSE 'ok' END"""


def locate_tables(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return every workbook with the position of its ``Total`` header, its month and its ``status``."""
    in_title_rows = f"row_no BETWEEN {TITLE_ROWS[0]} AND {TITLE_ROWS[1]}"
    # Both search strings contain a "t", so this check excludes numeric cells before any pattern matching.
    is_candidate = (
        f"{in_title_rows} AND (contains(content, 't') OR contains(content, 'T'))"
    )
    total_filter = (
        f"FILTER (WHERE {contains_any('words', ['total'], ignore_case=True)})"
    )
    caption_filter = f"FILTER (WHERE {matches('words', CAPTION_REGEX)})"
    month_expr = parse_month_name(
        extract_first_match("words", CAPTION_REGEX, 1), ignore_case=True
    )
    caption_date_expr = f"make_date(int({extract_first_match('words', CAPTION_REGEX, 2)}), {month_expr}, 1)"
    # Pack each position into one bigint, because ordering by a struct would make Spark sort the cells.
    sheets = list_sheets(
        with_columns(
            cells.filter(SHEET_RULE), words=f"if({is_candidate}, content, NULL)"
        ),
        total_col=f"min(col_no) {total_filter}",
        header_row=f"min_by(row_no, shiftleft(bigint(col_no), 32) + row_no) {total_filter}",
        month_start=f"min_by({caption_date_expr}, shiftleft(bigint(row_no), 32) + col_no) {caption_filter}",
    )
    workbooks = (
        files.filter(f"folder = '{FOLDER}'")
        .select("file_id")
        .join(select_first_sheet(sheets), "file_id", "left")
    )
    return with_columns(
        workbooks,
        year="year(month_start)",
        month="month(month_start)",
        status=_STATUS_EXPR,
    )


def tidy_workforce(
    tables: DataFrame, cells: DataFrame, group_filter: str = "true"
) -> DataFrame:
    """Unpivot the valid tables from ``locate_tables`` to one row per organisation row and staff column.

    ``group_filter`` is a SQL predicate that selects staff columns.
    """
    tables = tables.filter("status = 'ok'")
    cells = cells.filter(f"{SHEET_RULE} AND content IS NOT NULL")
    header_rows = tables.selectExpr(*SHEET_KEYS, "header_row AS row_no", "total_col")
    candidate_cells = prefilter_by_position(
        cells.filter(f"row_no <= {TITLE_ROWS[1]}"), header_rows, "row_no"
    )
    header_cells = candidate_cells.join(header_rows, [*SHEET_KEYS, "row_no"])
    staff_columns = with_columns(header_cells, staff_group="content").filter(
        f"col_no >= total_col AND ({group_filter})"
    )
    unpivoted = unpivot_table(
        cells,
        tables.selectExpr(
            *SHEET_KEYS,
            "last_row",
            "occupied",
            "total_col - 1 AS key_col",
            "year",
            "month",
        ),
        staff_columns.selectExpr(
            *SHEET_KEYS, "col_no", "row_no + 1 AS first_row", "staff_group"
        ),
    )
    staff = with_columns(
        unpivoted.filter(f"key != {literal(CODE_HEADING)}"),
        org="key",
        fte=parse_double("content"),
    )
    return staff.select(
        "file_id", "row_no", "col_no", "year", "month", "org", "staff_group", "fte"
    )


def total_places(tables: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the position of the total for each staff group (``item``): the row below the header, unless it has a code."""
    top_cells = cells.filter(
        f"{SHEET_RULE} AND content IS NOT NULL AND row_no <= {TITLE_ROWS[1] + 1}"
    )
    tables = tables.filter("status = 'ok'").select(
        *SHEET_KEYS, "header_row", "total_col"
    )
    code_positions = with_columns(
        tables, row_no="header_row + 1", col_no="total_col - 1"
    )
    candidate_codes = top_cells.filter(f"content != {literal(CODE_HEADING)}")
    tables_with_total = code_positions.join(
        candidate_codes, [*SHEET_KEYS, "row_no", "col_no"], "left_anti"
    )
    header_cells = top_cells.join(
        tables_with_total.selectExpr(*SHEET_KEYS, "header_row AS row_no", "total_col"),
        [*SHEET_KEYS, "row_no"],
    )
    key_exprs = "content AS item", "'fte' AS measure"
    return header_cells.filter("col_no >= total_col").selectExpr(
        *SHEET_KEYS, "row_no + 1 AS row_no", "col_no", *key_exprs
    )


def pivot_staff_groups(tables: DataFrame, cells: DataFrame) -> DataFrame:
    """Pivot the panel's staff groups to columns per organisation and month. Missing groups are null."""
    # Always read the first staff column, so a workbook with none of the groups still produces rows.
    staff = tidy_workforce(
        tables, cells, f"col_no = total_col OR {is_in('staff_group', _GROUP_COLUMNS)}"
    )
    agg_exprs = {
        column: f"sum(coalesce(fte, 0)) FILTER (WHERE staff_group = {literal(group)})"
        for group, column in _GROUP_COLUMNS.items()
    }
    return aggregate_by(staff, ["year", "month", "org"], **agg_exprs)


def staffing_by_area(
    staff: DataFrame, bridge: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute staff per 1,000 patients and the staff mix per area from quarterly means of ``pivot_staff_groups``.

    Areas and quarters without a population snapshot are dropped. If there are several, the latest is used.
    """
    keys = ["year", "quarter", "org"]
    columns = list(_GROUP_COLUMNS.values())
    monthly = split_to_areas(staff, bridge, ["year", "month"], columns, total=plain_sum)
    quarterly_means = aggregate_by(
        with_columns(monthly, quarter=financial_quarter()),
        keys,
        **{column: f"avg({column})" for column in columns},
    )
    latest_snapshots = aggregate_by(
        populations, keys, population="max_by(population, coalesce(month, 0))"
    )
    fte_exprs = {
        category: row_sum([_GROUP_COLUMNS[group] for group in groups])
        for category, groups in STAFF_GROUPS.items()
    }
    return null_safe_join(quarterly_means, latest_snapshots, keys, "inner").selectExpr(
        *keys,
        *(
            f"1000 * {safe_divide(fte_exprs[category], 'population')} AS {category}_per_1000_pop"
            for category in PER_POPULATION_GROUPS
        ),
        *(
            f"{safe_divide(fte_exprs[numerator], fte_exprs[denominator])} AS {name}"
            for name, (numerator, denominator) in STAFF_MIX_RATIOS.items()
        ),
    )


def workforce_sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status, header position and month of each workforce workbook."""
    raw = RawTables(spark, data_dir)
    tables = locate_tables(raw["landed_files"], raw["sheet_cells"])
    return tables.select(
        "file_id", "status", "total_col", "header_row", "year", "month"
    )


def workforce_monthly_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-time equivalents per organisation, month and staff group."""
    raw = RawTables(spark, data_dir)
    return tidy_workforce(
        materialise(locate_tables(raw["landed_files"], raw["sheet_cells"])),
        raw["sheet_cells"],
    )


def workforce_by_area_monthly(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Aggregate full-time equivalents by area, month and staff group."""
    bridge = load_bridge(RawTables(spark, data_dir), bridge_dir)
    area_totals = split_to_areas(
        workforce_monthly_tidy(spark, data_dir),
        bridge,
        ["year", "month", "staff_group"],
        ["fte"],
    )
    return area_totals.select("year", "month", "org", "staff_group", "fte")


def workforce_per_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bridge_dir: str | None = None,
) -> DataFrame:
    """Compute staff per 1,000 registered patients and the staff mix, per area and quarter.

    Also writes the ``workforce_workbooks`` table, which records which workbooks were skipped and why.
    """
    raw = RawTables(spark, data_dir)
    files = raw["landed_files"]
    cells = raw["sheet_cells"]
    workbooks_table = StoredTable(
        spark,
        f"{out_dir or new_scratch_folder(spark, 'workforce')}/workforce_workbooks",
    )
    bridge, staff, patients = run_concurrently(
        spark,
        lambda: materialise_bridge(raw, bridge_dir),
        lambda: materialise(
            pivot_staff_groups(
                workbooks_table.replace(locate_tables(files, cells)), cells
            )
        ),
        lambda: materialise(tidy_patients(files, raw["csv_lines"])),
    )
    return staffing_by_area(staff, bridge, patients_by_area(patients, bridge))
