"""Parse the cover block: the label/value metadata at the top of a statistical workbook."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.headings import Layer, extract_outline
from carepanel.operators.relational import bloom_prefilter
from carepanel.operators.sheets import read_range, find_value_by_label
from carepanel.sources.tables import RawTables

# Position of the cover block on the first sheet, its period label, and the values treated as null.
COVER_ROWS = (1, 20)
LABEL_COLUMN = 2
PERIOD_LABEL = "Period:"
NULL_MARKERS = ("N/A", "-", "")

COVER_CELL_FILTER = f"""sheet_no = 1 AND row_no BETWEEN {COVER_ROWS[0]} AND {COVER_ROWS[1]}
    AND col_no IN ({LABEL_COLUMN}, {LABEL_COLUMN + 1})"""


def extract_outline_with_covers(
    workbooks: DataFrame,
    cells: DataFrame,
    sheet_filter: str,
    layers: Sequence[Layer],
    mask: str,
) -> DataFrame:
    """Extract the workbooks' cover cells and table outlines, which are sufficient for selecting files and columns."""
    filtered_cells = bloom_prefilter(
        cells.filter(f"({COVER_CELL_FILTER}) OR ({sheet_filter})"), workbooks
    )
    return extract_outline(filtered_cells, layers, mask, also=COVER_CELL_FILTER)


def extract_cover_periods(cells: DataFrame) -> DataFrame:
    """Return the number of period ``labels`` on each workbook's cover and the ``value`` of the topmost one."""
    return find_value_by_label(
        cells.filter(COVER_CELL_FILTER), PERIOD_LABEL, LABEL_COLUMN, keys=["file_id"]
    )


def sheet_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cover block of every workbook as a two-column table."""
    cells = RawTables(spark, data_dir)["sheet_cells"]
    return read_range(
        cells,
        1,
        COVER_ROWS,
        (LABEL_COLUMN, LABEL_COLUMN + 1),
        ["col1", "col2"],
        NULL_MARKERS,
    )
