"""Diagnostic views of the landed workbooks, for inspecting a new or changed layout before it is tidied."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.sql import mapped, is_in
from carepanel.operators.headings import left, strip_headings, up, up_left
from carepanel.operators.relational import bloom_prefilter
from carepanel.operators.sheets import SHEET_KEYS, list_sheets
from carepanel.plans.capacity import beds, covid, social_care, workforce
from carepanel.plans.geography import codes, populations
from carepanel.plans.waits import cancer, discharge, emergency, referrals
from carepanel.sources.tables import RawTables

_PUBLICATIONS = (
    cancer,
    codes,
    covid,
    discharge,
    emergency,
    populations,
    social_care,
    workforce,
)
SHEET_RULES = {
    **{publication.FOLDER: publication.SHEET_RULE for publication in _PUBLICATIONS},
    **dict.fromkeys(beds.BED_TYPES, beds.SHEET_RULE),
    referrals.FOLDER: f"{referrals.SHEET_RANK} = min({referrals.SHEET_RANK}) OVER (PARTITION BY file_id)",
}

# Cancer and emergency workbooks use the same layout on all sheets, but start at different rows.
CROSS_TABLE_ROWS = {
    cancer.FOLDER: cancer.FIRST_ROW,
    emergency.FOLDER: emergency.FIRST_ROW,
}
CROSS_TABLE_LAYERS = (
    up_left("group_heading"),
    left("label_1"),
    left("label_2"),
    up("column_heading"),
)


def describe_sheets(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each sheet's used range and whether it matches the sheet filter of its folder's tidy job."""
    non_null_filter = "FILTER (WHERE content IS NOT NULL)"
    sheets = list_sheets(
        cells,
        cells="count(content)",
        first_row=f"min(row_no) {non_null_filter}",
        last_filled_row=f"max(row_no) {non_null_filter}",
        first_col=f"min(col_no) {non_null_filter}",
        last_col=f"max(col_no) {non_null_filter}",
    )
    when_clauses = " ".join(
        f"WHEN '{folder}' THEN {rule}" for folder, rule in SHEET_RULES.items()
    )
    return sheets.join(files.select("file_id", "folder"), "file_id", "left").selectExpr(
        "file_id",
        "folder",
        "sheet",
        "sheet_no",
        "cells",
        "first_row",
        "last_filled_row AS last_row",
        "first_col",
        "last_col",
        f"(CASE folder {when_clauses} END) IS TRUE AS picked",
    )


def label_cross_tables(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Attach two column headings and two row labels to each data cell of the cancer and emergency workbooks."""
    start_rows = files.filter(is_in("folder", CROSS_TABLE_ROWS)).selectExpr(
        "file_id", f"{mapped('folder', CROSS_TABLE_ROWS)} AS table_row"
    )
    cells = bloom_prefilter(cells, start_rows)
    labelled = strip_headings(
        cells,
        CROSS_TABLE_LAYERS,
        list_sheets(cells).join(start_rows, "file_id"),
        start="table_row",
    )
    return labelled.select(
        *SHEET_KEYS,
        "row_no",
        "col_no",
        *(layer.name for layer in CROSS_TABLE_LAYERS),
        "content",
    )


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sheet of every workbook with its used range, flagging those that the tidy jobs select."""
    raw = RawTables(spark, data_dir)
    return describe_sheets(raw["landed_files"], raw["sheet_cells"])


def sheet_cell_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells of the cancer and emergency workbooks with their headings."""
    raw = RawTables(spark, data_dir)
    return label_cross_tables(raw["landed_files"], raw["sheet_cells"])
