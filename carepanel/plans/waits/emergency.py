"""Emergency attendances that took over four hours, from the monthly workbooks per planning area."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.functions.periods import month_start
from carepanel.functions.sql import literal, mapped, is_in
from carepanel.functions.text import parse_double
from carepanel.operators.headings import (
    left,
    pivot_by_role,
    strip_headings,
    up,
    up_left,
)
from carepanel.operators.sheets import (
    SHEET_KEYS,
    select_first_sheet,
    list_sheets,
    find_value_by_label,
)
from carepanel.plans.landing.covers import LABEL_COLUMN, NULL_MARKERS, PERIOD_LABEL
from carepanel.sources.tables import RawTables

FOLDER = "emergency"
SHEET_RULE = (
    "(contains(sheet, 'STP Level Data') OR contains(sheet, 'System Level Data'))"
)

# Published sheet layout and all known spellings of its headers.
FIRST_ROW = 15
TABLE_CELL_FILTER = f"""row_no BETWEEN {FIRST_ROW} AND 500 AND col_no BETWEEN 2 AND 31
    AND NOT {is_in("content", NULL_MARKERS)}"""
HEADER_LAYERS = (up_left("category"), left("org"), left("org_name"), up("department"))
RATIO_ROLES = {
    "A&E attendances": "denominator",
    "A&E attendances > 4 hours from arrival to admission, transfer or discharge": "numerator",
    "A&E attendances greater than 4 hours from arrival to admission, transfer or discharge": "numerator",
}
ALL_DEPARTMENTS = "Total attendances"
DEPARTMENTS = (
    "Type 1 Departments - Major A&E",
    "Type 2 Departments - Single Specialty",
    "Type 3 Departments - Other A&E/Minor Injury Unit",
    ALL_DEPARTMENTS,
)
DEPARTMENT_HEADINGS = {
    **{name: name for name in DEPARTMENTS},
    "Total Attendances > 4 hours": ALL_DEPARTMENTS,
}

METRIC = "Proportion of A&E attendances greater than 4 hours (%s)"


def tidy_emergency_waits(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the proportion of attendances over four hours per area row and department type, ignoring other workbooks."""
    cells = cells.filter(SHEET_RULE)
    periods = find_value_by_label(cells, PERIOD_LABEL, LABEL_COLUMN).selectExpr(
        *SHEET_KEYS, f"{month_start('value')} AS period"
    )
    workbooks = files.filter(f"folder = '{FOLDER}'").select("file_id")
    labelled_cells = strip_headings(
        cells,
        HEADER_LAYERS,
        select_first_sheet(list_sheets(cells).join(periods, SHEET_KEYS, "left")).join(
            workbooks, "file_id"
        ),
        mask=TABLE_CELL_FILTER,
        describe={
            "role": mapped("category", RATIO_ROLES),
            "department": mapped("department", DEPARTMENT_HEADINGS),
        },
        keep="role IS NOT NULL AND department IS NOT NULL",
    )
    attendance_counts = pivot_by_role(
        labelled_cells, ["period", "org", "department"], value=parse_double("content")
    )
    return attendance_counts.filter("org IS NOT NULL").selectExpr(
        "file_id",
        "row_no",
        "year(period) AS year",
        "month(period) AS month",
        "org",
        f"replace({literal(METRIC)}, '%s', department) AS metric",
        "numerator",
        "denominator",
        f"{safe_divide()} AS value",
    )


def emergency_waits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly proportion of attendances over four hours, per planning area and department type."""
    raw_tables = RawTables(spark, data_dir)
    return tidy_emergency_waits(raw_tables["landed_files"], raw_tables["sheet_cells"])
