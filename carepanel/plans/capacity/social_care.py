"""Council spend on adult social care per person in long-term support, from annual workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from carepanel.functions.measures import safe_divide, strict_sum
from carepanel.functions.periods import extract_first_year
from carepanel.functions.sql import literal, mapped, is_in
from carepanel.functions.text import contains_none, squished
from carepanel.operators.allocation import apportion, compute_population_shares
from carepanel.operators.headings import left, strip_headings, up, up_left
from carepanel.operators.relational import (
    latest_per_key,
    block_bitmap_expr,
    aggregate_by,
    with_columns,
)
from carepanel.operators.sheets import first_matching_row_expr
from carepanel.plans.geography.weights import council_units
from carepanel.sources.tables import LANDING_ORDER, RawTables
from carepanel.workspace import materialise

FOLDER = "social_care"
TABLE_SHEET = "T1"
SHEET_RULE = f"sheet = '{TABLE_SHEET}'"

# Source workbook layout: the title, the header that starts the table, and the table's two measures.
TITLE_PREFIX = "Adult Social Care Activity and Finance"
FIRST_HEADINGS = ("Geography code", "Local Authority code and description")
LAYERS = (
    *map(left, ("code", "number", "name", "region", "region_name")),
    up_left("measure"),
    up("age_band"),
)
ROLES = {
    "Gross Total Expenditure": "numerator",
    "Long Term Support during the year": "denominator",
}

# Country and region codes, which identify subtotal rows.
SUBTOTAL_CODES = ("E92", "E12")
METRIC = "Gross Total Expenditure (£000s) per individual with long term support during the year"


def _add_file_titles(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return every workbook with its cleaned ``title`` and, if it has a table sheet, that sheet's row metadata."""
    is_title = f"sheet = 'Title' AND col_no = 1 AND startswith(content, {literal(TITLE_PREFIX)})"
    file_metadata = aggregate_by(
        cells.filter(f"{SHEET_RULE} OR ({is_title})"),
        ["file_id"],
        last_row=f"max(row_no) FILTER (WHERE {SHEET_RULE})",
        occupied=block_bitmap_expr("row_no"),
        table_row=first_matching_row_expr(is_in("content", FIRST_HEADINGS)),
        title=f"min_by(content, row_no) FILTER (WHERE NOT {SHEET_RULE})",
    )
    cleaned_metadata = with_columns(
        file_metadata, title=f"replace({squished('title')}, ':')"
    )
    workbooks = files.filter(f"folder = '{FOLDER}'").select("publisher", *LANDING_ORDER)
    return with_columns(
        workbooks.join(cleaned_metadata, "file_id", "left"),
        year=extract_first_year("title"),
    )


def _latest_usable_files(files_with_title: DataFrame) -> DataFrame:
    return latest_per_key(
        files_with_title.filter("last_row IS NOT NULL AND title IS NOT NULL"),
        ["publisher", "title"],
        LANDING_ORDER,
    )


def select_social_care_files(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return every workbook with its title, year and status: ``used``, or the reason it is skipped."""
    files_with_title = _add_file_titles(files, cells)
    status_expr = """CASE
        WHEN last_row IS NULL THEN 'no_table'
        WHEN title IS NULL THEN 'no_title'
        WHEN is_used THEN 'used'
        ELSE 'replaced' END"""
    flagged_files = files_with_title.join(
        _latest_usable_files(files_with_title).selectExpr("file_id", "true AS is_used"),
        "file_id",
        "left",
    )
    return flagged_files.selectExpr(
        "file_id", "publisher", "title", "year", f"{status_expr} AS status"
    )


def tidy_social_care(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ratio facts of spend to people supported per council, with both measures summed across age bands."""
    used_files = _latest_usable_files(_add_file_titles(files, cells))
    labelled_cells = strip_headings(
        cells.filter(SHEET_RULE),
        LAYERS,
        used_files.selectExpr(
            "file_id",
            f"'{TABLE_SHEET}' AS sheet",
            "table_row",
            "last_row",
            "occupied",
            "year",
        ),
        start="table_row",
        describe={"role": mapped("measure", ROLES)},
    )
    council_cells = with_columns(
        labelled_cells, org="coalesce(nullif(code, ''), region)"
    ).filter(f"startswith(org, 'E') AND {contains_none('org', SUBTOTAL_CODES)}")
    totals = aggregate_by(
        council_cells,
        ["file_id", "year", "org", "region"],
        metric=literal(METRIC),
        **{
            role: strict_sum("num", where=f"role = '{role}'") for role in ROLES.values()
        },
    )
    return with_columns(totals, value=safe_divide(), frequency="'annual financial'")


def spend_by_area(spend: DataFrame, shares: DataFrame) -> DataFrame:
    """Apportion council figures to areas, clamping the weight year to the range covered by ``shares``."""
    min_year, max_year = (
        shares.selectExpr(agg_expr).scalar() for agg_expr in ("min(year)", "max(year)")
    )
    dated_spend = spend.filter("year IS NOT NULL").withColumn(
        "weight_year", least(greatest(col("year"), min_year), max_year)
    )
    return with_columns(apportion(dated_spend, shares, ["year"]), value=safe_divide())


def social_care_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each social care workbook is used, replaced, or missing its table or title."""
    raw = RawTables(spark, data_dir)
    return select_social_care_files(raw["landed_files"], raw["sheet_cells"])


def social_care_spend_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross spend per person in long-term support, per council and financial year."""
    raw = RawTables(spark, data_dir)
    return tidy_social_care(raw["landed_files"], raw["sheet_cells"])


def social_care_spend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion council spend and people supported to current areas by population."""
    shares = materialise(
        compute_population_shares(council_units(RawTables(spark, data_dir)))
    )
    return spend_by_area(social_care_spend_annual(spark, data_dir), shares)
