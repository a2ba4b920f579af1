"""Find sheets, labels and ranges in a table of spreadsheet cells.

Cells have ``file_id``, ``sheet``, ``sheet_no``, ``row_no``, ``col_no`` and ``content`` columns. A sheet
may have any number of rows, so no operator here collects a whole sheet into one task. The largest unit
collected is a single sheet row, which the file format limits to 16,384 cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from carepanel.functions.sql import literal, is_in, struct_of
from carepanel.operators.relational import (
    block_id_expr,
    earliest,
    join_salted_by_block,
    block_bitmap_expr,
    aggregate_by,
    with_columns,
)

SHEET_KEYS = ["file_id", "sheet"]
SHEET_ROW_KEYS = [*SHEET_KEYS, "block", "row_no"]


def list_sheets(cells: DataFrame, /, **aggregates: str) -> DataFrame:
    """Return one row per sheet with ``sheet_no``, ``last_row``, the ``occupied`` block bitmap and any ``aggregates``."""
    extent_exprs = {"last_row": "max(row_no)", "occupied": block_bitmap_expr("row_no")}
    return aggregate_by(
        cells, SHEET_KEYS, sheet_no="min(sheet_no)", **extent_exprs, **aggregates
    )


def first_matching_row_expr(condition: str) -> str:
    """Return a SQL aggregate for ``list_sheets`` that finds the first row with a cell matching ``condition``."""
    return f"min(row_no) FILTER (WHERE {condition})"


def select_first_sheet(sheets: DataFrame, order_by: str = "sheet_no") -> DataFrame:
    """Select each workbook's first sheet in ``sheets`` according to ``order_by``, which defaults to position."""
    return earliest(sheets, ["file_id"], [order_by, "sheet"])


def join_cells_to_sheets(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Inner join cells to ``sheets``, adding the sheet-level columns to each cell."""
    return join_salted_by_block(cells, sheets.drop("sheet_no"), SHEET_KEYS, "row_no")


def find_value_by_label(
    cells: DataFrame, label: str, col_no: int, keys: Sequence[str] = tuple(SHEET_KEYS)
) -> DataFrame:
    """Return, per sheet, the label's match count in a column (``labels``) and the ``value`` right of the first match."""
    is_label = f"col_no = {col_no} AND content = {literal(label)}"
    candidate_rows = aggregate_by(
        cells.filter(f"({is_label}) OR col_no = {col_no + 1}"),
        [*keys, "row_no"],
        labelled=f"bool_or(col_no = {col_no})",
        value=f"max(if(col_no = {col_no}, NULL, content))",
    )
    return aggregate_by(
        candidate_rows.filter("labelled"),
        keys,
        labels="count(*)",
        value="min_by(value, row_no)",
    )


def read_range(
    cells: DataFrame,
    sheet: int | str,
    row_range: tuple[int, int],
    col_range: tuple[int, int],
    column_names: Sequence[str],
    null_values: Sequence[str] = ("",),
) -> DataFrame:
    """Read a cell range from every workbook into a table with ``file_id``, ``row_no`` and ``column_names``.

    ``sheet`` is a position or a name, and ``row_range`` and ``col_range`` are inclusive.
    Values are trimmed of spaces and tabs and set to null if they are in ``null_values``. Rows
    with no values are dropped.
    """
    positions = range(col_range[0], col_range[1] + 1)
    if len(column_names) != len(positions):
        raise ValueError(
            f"The range has {len(positions)} columns, but {len(column_names)} names were given."
        )
    in_sheet = f"{'sheet' if isinstance(sheet, str) else 'sheet_no'} = {literal(sheet)}"
    in_range = f"row_no BETWEEN {row_range[0]} AND {row_range[1]} AND col_no BETWEEN {col_range[0]} AND {col_range[1]}"
    trimmed_cells = with_columns(
        cells.filter(f"{in_sheet} AND {in_range}"), value=r"btrim(content, ' \t')"
    )
    return aggregate_by(
        trimmed_cells.filter(
            f"value IS NOT NULL AND NOT {is_in('value', null_values)}"
        ),
        ["file_id", "row_no"],
        **{
            name: f"max(if(col_no = {position}, value, NULL))"
            for name, position in zip(column_names, positions)
        },
    )


def find_columns_by_header_row(cells: DataFrame, row_no: int) -> DataFrame:
    """Return the columns that have a ``heading`` in the given row, with the ``first_row`` of their data."""
    headings = cells.filter(f"row_no = {row_no} AND content IS NOT NULL")
    return headings.selectExpr(
        *SHEET_KEYS, "col_no", "row_no + 1 AS first_row", "content AS heading"
    )


def prefilter_by_position(
    cells: DataFrame, positions: DataFrame, position_col: str
) -> DataFrame:
    """Keep cells whose ``row_no`` or ``col_no`` appears in ``positions`` for any sheet.

    This reduces shuffle volume when few positions are needed. Only distinct positions are broadcast, so
    the broadcast is bounded by the maximum dimensions of one sheet, regardless of the number of sheets.
    """
    return cells.join(
        broadcast(positions.select(position_col).distinct()), position_col, "left_semi"
    )


def with_layout(sheets: DataFrame, columns: DataFrame) -> DataFrame:
    """Add a ``layout`` column to ``sheets`` that maps each column position to its metadata."""
    metadata_struct = struct_of(
        name for name in columns.columns if name not in (*SHEET_KEYS, "col_no")
    )
    layouts = aggregate_by(
        columns,
        SHEET_KEYS,
        layout=f"map_from_entries(collect_list(struct(col_no, {metadata_struct})))",
    )
    return sheets.join(layouts, SHEET_KEYS)


def select_cells_by_columns(
    cells: DataFrame, sheets: DataFrame, columns: DataFrame
) -> DataFrame:
    """Select the cells in the given sheets and columns, starting at each column's ``first_row``.

    Each cell is enriched with the remaining fields of its sheet and column.
    """
    return select_cells_by_layout(cells, with_layout(sheets, columns))


def select_cells_by_layout(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Select cells like ``select_cells_by_columns``, given the output of ``with_layout``."""
    joined = join_cells_to_sheets(cells, layouts)
    with_metadata = joined.selectExpr(
        "* EXCEPT (layout)", "layout[col_no] AS place"
    ).filter("row_no >= place.first_row")
    return with_metadata.selectExpr("* EXCEPT (place)", "place.* EXCEPT (first_row)")


def unpivot_table(
    cells: DataFrame, sheets: DataFrame, columns: DataFrame, value: str = "content"
) -> DataFrame:
    """Unpivot a wide table to long format, with one row per keyed sheet row and listed column.

    ``sheets`` provides each sheet's ``key_col``, whose content becomes the row's ``key``. Unlike
    ``select_cells_by_columns``, this also emits rows for missing cells, with null in the column
    named by ``value``.
    """
    map_entry = f"struct(col_no, {struct_of(dict.fromkeys(['content', value]))})"
    blocked_cells = with_columns(cells, block=block_id_expr("row_no")).repartition(
        *SHEET_KEYS, "block"
    )
    sheet_rows = aggregate_by(
        blocked_cells,
        SHEET_ROW_KEYS,
        cells=f"map_from_entries(collect_list({map_entry}))",
    )
    keyed_rows = with_columns(
        join_cells_to_sheets(sheet_rows, with_layout(sheets, columns)),
        key="cells[key_col].content",
    )
    exploded = keyed_rows.filter("key IS NOT NULL").selectExpr(
        "* EXCEPT (layout)", "explode(layout) AS (col_no, place)"
    )
    return exploded.filter("row_no >= place.first_row").selectExpr(
        "* EXCEPT (cells, place)",
        "place.* EXCEPT (first_row)",
        f"cells[col_no].{value} AS {value}",
    )
