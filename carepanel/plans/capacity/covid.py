"""Beds occupied by covid patients, from a workbook with one column per quarter."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.functions.sql import mapped, is_in
from carepanel.functions.text import digits
from carepanel.operators.allocation import split_to_areas
from carepanel.operators.relational import aggregate_by, with_columns
from carepanel.operators.sheets import (
    SHEET_KEYS,
    find_columns_by_header_row,
    list_sheets,
    unpivot_table,
)
from carepanel.plans.organisations.bridge import load_bridge
from carepanel.sources.tables import RawTables

FOLDER = "covid"
OCCUPIED_SHEET = "Occupied_Beds_Quarter"
COVID_SHEET = "Covid_Beds_Quarter"
MEASURES = {OCCUPIED_SHEET: "occupied_beds", COVID_SHEET: "covid_beds"}
SHEET_RULE = is_in("sheet", MEASURES)
TOTAL_ROW = 2

_CODE_COLUMN_EXPR = "min(col_no) FILTER (WHERE row_no = 1 AND content = 'Code')"


def tidy_covid_beds(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return occupied and covid bed counts for each file, organisation and quarter in the occupied beds sheet.

    The two sheets are matched on code and header, because their row and column positions may differ.
    """
    cells = cells.filter(SHEET_RULE)
    sheets = list_sheets(cells, key_col=_CODE_COLUMN_EXPR)
    workbooks = files.filter(f"folder = '{FOLDER}'").select("file_id")
    quarter_columns = find_columns_by_header_row(cells, 1).filter(
        "heading NOT IN ('Code', 'Name') AND NOT endswith(heading, 'Region')"
    )
    bed_counts = aggregate_by(
        unpivot_table(
            cells, sheets.join(workbooks, "file_id"), quarter_columns, value="num"
        ),
        ["file_id", "key", "heading"],
        listed=f"bool_or(sheet = '{OCCUPIED_SHEET}')",
        occupied_beds=f"sum(num) FILTER (WHERE sheet = '{OCCUPIED_SHEET}')",
        covid_beds=f"sum(num) FILTER (WHERE sheet = '{COVID_SHEET}')",
    )
    return bed_counts.filter("listed").selectExpr(
        "file_id",
        "key AS org",
        "heading AS quarter_label",
        f"{digits('substring(heading, 4, 5)')} AS year",
        f"{digits('substring(heading, 2, 1)')} AS quarter",
        "occupied_beds",
        "covid_beds",
    )


def total_places(cells: DataFrame) -> DataFrame:
    """Return the expected position of the total for each quarter (``item``) and ``measure``. Rows with a code are not totals."""
    top_cells = cells.filter(
        f"{SHEET_RULE} AND row_no <= {TOTAL_ROW} AND content IS NOT NULL"
    )
    populated_cols_expr = f"collect_list(col_no) FILTER (WHERE row_no = {TOTAL_ROW})"
    sheets = aggregate_by(
        top_cells,
        SHEET_KEYS,
        has_code=f"array_contains({populated_cols_expr}, {_CODE_COLUMN_EXPR})",
    ).filter("has_code IS NOT TRUE")
    key_exprs = "heading AS item", f"{mapped('sheet', MEASURES)} AS measure"
    columns = find_columns_by_header_row(top_cells, 1).join(sheets, SHEET_KEYS)
    return columns.selectExpr(
        *SHEET_KEYS, f"{TOTAL_ROW} AS row_no", "col_no", *key_exprs
    )


def covid_beds_by_area(bed_counts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Aggregate covid and occupied beds by area and quarter, and compute their ratio."""
    measures = ["covid_beds", "occupied_beds"]
    area_totals = split_to_areas(bed_counts, bridge, ["year", "quarter"], measures)
    return with_columns(area_totals, covid_occupancy_rate=safe_divide(*measures))


def covid_beds_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the two wide covid sheets into one long table."""
    raw = RawTables(spark, data_dir)
    return tidy_covid_beds(raw["landed_files"], raw["sheet_cells"])


def covid_occupancy_quarterly(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Compute covid patients' share of occupied beds per area and quarter."""
    return covid_beds_by_area(
        covid_beds_tidy(spark, data_dir),
        load_bridge(RawTables(spark, data_dir), bridge_dir),
    )
