"""Parse landed workbooks and CSV files into cells, and inspect archive contents."""

import logging

from pyspark.sql import DataFrame, SparkSession

from carepanel.sources.archives import describe_members, files_to_lines
from carepanel.sources.delimited import lines_to_cells
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.sources.workbooks import decode_workbooks
from carepanel.workspace import run_concurrently, new_scratch_folder

log = logging.getLogger(__name__)

INBOX = "inbox"


def workbook_to_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the inbox workbooks into a stored table of cells, and write unreadable ones to a separate table."""
    out_dir = out_dir or new_scratch_folder(spark, "cells")
    decoded = decode_workbooks(
        RawTables(spark, data_dir).files_with_content().filter(f"folder = '{INBOX}'")
    )
    cells, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{out_dir}/sheet_cells").replace(decoded.cells),
        lambda: StoredTable(spark, f"{out_dir}/unreadable_workbooks").replace(
            decoded.unreadable
        ),
    )
    log.info(
        "Workbooks that couldn't be read are listed in %s/unreadable_workbooks", out_dir
    )
    return cells


def archive_csv_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, record count and size of every CSV member of the landed ZIP archives."""
    archives = (
        RawTables(spark, data_dir)
        .files_with_content()
        .filter("endswith(file_name, 'zip')")
    )
    return describe_members(archives.filter("body IS NOT NULL OR address IS NOT NULL"))


def csv_files_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed CSV files and archives whose content is still available into numbered lines, one per record.

    Unreadable archives produce no lines; ``archive_csv_members`` lists them.
    """
    return files_to_lines(RawTables(spark, data_dir).files_with_content()).lines


def csv_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files with any number of columns into cells with row and column positions."""
    return lines_to_cells(RawTables(spark, data_dir)["csv_lines"])
