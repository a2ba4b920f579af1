"""Target areas and lookups from statistical codes to health codes."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.sql import mapped
from carepanel.operators.headings import pivot_by_role
from carepanel.operators.relational import bloom_prefilter
from carepanel.operators.sheets import (
    select_cells_by_columns,
    find_columns_by_header_row,
    list_sheets,
)
from carepanel.sources.tables import RawTables
from carepanel.sources.web import read_feature_properties, read_html_table

FOLDER = "area_codes"
SHEET_RULE = "sheet_no = 1"

# Column names for the (statistical code, health code) pair in the output and in each source lookup.
CODE_PAIR_COLUMNS = ("stat_code", "health_code")
AREA_FIELDS_2022 = ("ICB22CD", "ICB22CDH")
AREA_FIELDS_2023 = ("ICB23CD", "ICB23CDH")
COMMISSIONER_FIELDS_2021 = ("CCG21CD", "STP21CDH")


def commissioner_areas(responses: DataFrame) -> DataFrame:
    """Parse the published HTML table of commissioners and their areas."""
    return read_html_table(
        responses, "area_list", ["ccg_code", "ccg_name", "icb_code", "icb_name"]
    )


def target_areas(responses: DataFrame) -> DataFrame:
    """Return the distinct health codes of the target geography in an ``area`` column."""
    return (
        commissioner_areas(responses)
        .selectExpr("icb_code AS area")
        .filter("area IS NOT NULL")
        .distinct()
    )


def commissioner_codes(responses: DataFrame) -> DataFrame:
    """Return distinct pairs of commissioner statistical code and area health code."""
    return (
        read_feature_properties(responses, "ccg_codes", COMMISSIONER_FIELDS_2021)
        .toDF(*CODE_PAIR_COLUMNS)
        .dropna()
        .distinct()
    )


def area_codes(files: DataFrame, cells: DataFrame, responses: DataFrame) -> DataFrame:
    """Return distinct pairs of area statistical code and health code from the 2022 and 2023 lookups."""
    workbooks = files.filter(f"folder = '{FOLDER}'").select("file_id")
    cells = bloom_prefilter(cells.filter(SHEET_RULE), workbooks)
    role_expr = mapped("heading", dict(zip(AREA_FIELDS_2022, CODE_PAIR_COLUMNS)))
    columns = (
        find_columns_by_header_row(cells, 1)
        .selectExpr("* EXCEPT (heading)", f"{role_expr} AS role")
        .filter("role IS NOT NULL")
    )
    code_cells = select_cells_by_columns(
        cells, list_sheets(cells).join(workbooks, "file_id"), columns
    )
    workbook_codes = pivot_by_role(
        code_cells, [], CODE_PAIR_COLUMNS, value="content"
    ).select(*CODE_PAIR_COLUMNS)
    geojson_codes = read_feature_properties(
        responses, "icb_codes", AREA_FIELDS_2023
    ).toDF(*CODE_PAIR_COLUMNS)
    return workbook_codes.unionByName(geojson_codes).dropna().distinct()


def commissioner_area_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commissioner-to-area table from the HTML pages that define the target geography."""
    return commissioner_areas(RawTables(spark, data_dir)["web_responses"])


def area_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistical-to-health code lookup from the 2022 workbook and the 2023 GeoJSON."""
    raw = RawTables(spark, data_dir)
    return area_codes(raw["landed_files"], raw["sheet_cells"], raw["web_responses"])


def commissioner_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A commissioner's statistical code to its area's health code, from the GeoJSON lookup."""
    return commissioner_codes(RawTables(spark, data_dir)["web_responses"])
