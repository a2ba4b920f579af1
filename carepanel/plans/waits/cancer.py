"""Cancer patients treated within the 62-day standards, from workbooks with a sheet per standard."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.functions.periods import parse_date_or_month
from carepanel.functions.sql import mapped
from carepanel.functions.text import trimmed
from carepanel.operators.headings import (
    left,
    pivot_by_role,
    strip_headings,
    up,
    up_left,
)
from carepanel.operators.sheets import list_sheets
from carepanel.sources.tables import RawTables

FOLDER = "cancer"
SHEET_RULE = "startswith(sheet, '62')"

# Sheet layout and measure headers of the published workbooks.
FIRST_ROW = 4
HEADER_LAYERS = (up_left("month_heading"), left("org"), left("org_name"), up("measure"))
RATIO_ROLES = {"Within Standard": "numerator", "Total Treated": "denominator"}


def tidy_cancer_waits(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Extract the proportion of treated patients who met the standard, per standard, commissioner row and month."""
    cells = cells.filter(SHEET_RULE)
    month_expr = parse_date_or_month("month_heading")
    labelled_cells = strip_headings(
        cells,
        HEADER_LAYERS,
        list_sheets(cells).join(
            files.filter(f"folder = '{FOLDER}'").select("file_id"), "file_id"
        ),
        mask=f"row_no >= {FIRST_ROW}",
        describe={
            "year": f"year({month_expr})",
            "month": f"month({month_expr})",
            "role": mapped(trimmed("measure"), RATIO_ROLES),
        },
        keep="role IS NOT NULL",
    )
    keys = ["year", "month", "org", "org_name"]
    return pivot_by_role(labelled_cells, keys).selectExpr(
        "file_id",
        "row_no",
        *keys,
        "concat(sheet, ' (proportion within standard)') AS metric",
        "numerator",
        "denominator",
        f"{safe_divide()} AS value",
        "'monthly' AS frequency",
    )


def cancer_waits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of cancer patients treated within each 62-day standard, per commissioner."""
    raw = RawTables(spark, data_dir)
    return tidy_cancer_waits(raw["landed_files"], raw["sheet_cells"])
