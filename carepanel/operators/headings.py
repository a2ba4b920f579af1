"""Label the data cells of presentation tables with their row and column headings.

A layout is a list of layers, outermost first. Each layer is the top row or the leftmost column
of the remaining cells, so empty rows and spacer columns are ignored::

    [up_left("month"), left("org"), left("org_name"), up("measure")]

With k row layers, the top k + 1 cells of each column determine the position of every layer. The
layout is therefore inferred from those cells alone, and the rest of the sheet is joined to the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from carepanel.functions.sql import identifier, literal, is_in
from carepanel.operators.relational import (
    block_id_expr,
    bloom_prefilter,
    repartition_by_size,
    aggregate_by,
    estimate_partitions_from_stats,
    with_columns,
)
from carepanel.operators.sheets import (
    SHEET_KEYS,
    SHEET_ROW_KEYS,
    prefilter_by_position,
    select_cells_by_layout,
    list_sheets,
    join_cells_to_sheets,
    with_layout,
)
from carepanel.workspace import materialise

DIRECTIONS = ("left", "up", "up-left")

_WORKING_COLUMNS = ("block", "depth", "first_row", "label", "layer")


@dataclass(frozen=True)
class Layer:
    """A row or column of headings that becomes the output column ``name``.

    ``value`` is the cell column that the heading is read from. ``only_if`` is a SQL predicate on
    ``sheet``, for layers that are present in only some sheets.
    """

    direction: str
    name: str
    value: str = "content"
    only_if: str = "true"

    def __post_init__(self) -> None:
        if self.direction not in DIRECTIONS:
            raise ValueError(
                f"direction must be one of {DIRECTIONS}, not {self.direction!r}."
            )

    @property
    def is_row(self) -> bool:
        return self.direction != "left"


def left(name: str, only_if: str = "true") -> Layer:
    """Define a column of row labels."""
    return Layer("left", name, only_if=only_if)


def up(name: str) -> Layer:
    """Define a row of headings that each apply to their own column."""
    return Layer("up", name)


def up_left(name: str, value: str = "content") -> Layer:
    """Define a row of merged headings, each forward-filled rightwards until the next."""
    return Layer("up-left", name, value)


def _header_depth(layers: Sequence[Layer]) -> int:
    return sum(layer.is_row for layer in layers) + 1


def extract_outline(
    cells: DataFrame, layers: Sequence[Layer], mask: str = "true", also: str = "false"
) -> DataFrame:
    """Extract and materialise, in one scan, the subset of cells needed to list sheets and infer their layouts.

    The outline has the top cells of each column in each row block, ranked separately for cells that do
    and do not have content matching ``mask``, plus all cells matching ``also``. It can replace the full
    cell table when listing and selecting sheets.

    Each task sorts all of its input, so large tables are repartitioned first to bound the partition size.
    """
    category_keys = f"content IS NOT NULL AND ({mask}), if({also}, row_no, NULL)"
    blocked_cells = with_columns(cells, block=block_id_expr("row_no"))
    if (
        estimate_partitions_from_stats(cells)
        > cells.sparkSession.sparkContext.defaultParallelism
    ):
        blocked_cells = repartition_by_size(blocked_cells, *SHEET_KEYS, "block")
    # Spark sorts fastest on the leading key, so start with one that distinguishes most groups on its own.
    partition_keys = f"shiftleft(file_id, 16) ^ col_no, file_id, sheet, sheet_no, col_no, block, {category_keys}"
    ranked = with_columns(
        blocked_cells,
        depth=f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY row_no)",
    )
    output_columns = dict.fromkeys(
        [
            *SHEET_KEYS,
            "sheet_no",
            "row_no",
            "col_no",
            "content",
            *(layer.value for layer in layers),
        ]
    )
    return materialise(
        ranked.filter(f"depth <= {_header_depth(layers)}").select(*output_columns)
    )


def _top_cells_by_layer(cells: DataFrame, layers: Sequence[Layer]) -> DataFrame:
    """Return the top cells of each column, tagged with their ``layer`` (null for data cells).

    Spark applies the depth limit within each task before the shuffle, so window partitions hold only
    a few rows' worth of cells regardless of the sheet's row count.
    """
    top_cells = with_columns(
        cells,
        depth="row_number() OVER (PARTITION BY file_id, sheet, col_no ORDER BY row_no)",
        layer="string(NULL)",
    ).filter(f"depth <= {_header_depth(layers)}")
    for is_row, layer_group in groupby(layers, key=lambda layer: layer.is_row):
        layer_names = ", ".join(
            f"if({layer.only_if}, {literal(layer.name)}, NULL)" for layer in layer_group
        )
        order_by = f"isnotnull(layer), {'row_no' if is_row else 'col_no'}"
        rank_expr = (
            f"dense_rank() OVER (PARTITION BY file_id, sheet ORDER BY {order_by})"
        )
        top_cells = with_columns(
            top_cells,
            layer=f"coalesce(layer, get(array_compact(array({layer_names})), {rank_expr} - 1))",
        )
    return top_cells


def find_columns(cells: DataFrame, layers: Sequence[Layer]) -> DataFrame:
    """Return one row per sheet column, with its headings and the ``first_row`` below them.

    ``label`` is the layer name for row-label columns and null for data columns.
    """
    row_layers = [layer for layer in layers if layer.is_row]
    in_heading_row = is_in("layer", [layer.name for layer in row_layers])
    # Wrap headings in a struct so that a heading with a null value still stops the forward fill.
    columns = aggregate_by(
        _top_cells_by_layer(cells, layers),
        [*SHEET_KEYS, "col_no"],
        label=f"max(if({in_heading_row}, NULL, layer))",
        first_row=f"min(if({in_heading_row}, NULL, row_no))",
        **{
            layer.name: f"max(if(layer = {literal(layer.name)}, struct({layer.value} AS value), NULL))"
            for layer in row_layers
        },
    )

    def heading_expr(layer: Layer) -> str:
        struct_expr = name = identifier(layer.name)
        if layer.direction == "up-left":
            struct_expr = f"(last({name}, true) OVER (PARTITION BY file_id, sheet ORDER BY col_no))"
        return f"{struct_expr}.value AS {name}"

    return columns.selectExpr(
        *SHEET_KEYS, "col_no", "label", "first_row", *map(heading_expr, row_layers)
    )


def strip_headings(
    cells: DataFrame,
    layers: Sequence[Layer],
    sheets: DataFrame | None = None,
    *,
    mask: str = "true",
    start: str | None = None,
    describe: Mapping[str, str] | None = None,
    keep: str = "true",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Return each sheet's data cells with one column per layer, null where a cell has no heading.

    Only cells that have content and match ``mask`` are used. ``sheets``, from ``list_sheets``,
    restricts the input to those sheets and adds its columns to their cells. If the table's start row
    varies by sheet, ``start`` names the column of ``sheets`` that holds it.

    ``describe`` replaces the column headings with SQL expressions derived from them, and ``keep`` filters
    data columns on the result. Both are evaluated once per sheet column rather than once per cell.

    For tables without a varying start row, pass the result of ``extract_outline`` as ``outline``. The cells
    are then scanned only once, and those in other files and columns are filtered out before any shuffle.
    """
    layer_names = [layer.name for layer in layers]
    if len(set(layer_names) - {*cells.columns, *_WORKING_COLUMNS}) < len(layer_names):
        raise ValueError(
            f"Layer names must differ from each other, the cells' columns and {_WORKING_COLUMNS}."
        )
    sheets = list_sheets(cells) if sheets is None else sheets
    table_cells = non_null_cells = cells.filter(f"content IS NOT NULL AND ({mask})")
    if start:
        sheets = sheets.filter(f"{start} IS NOT NULL")
        table_cells = join_cells_to_sheets(non_null_cells, sheets).filter(
            f"row_no >= {start}"
        )
    elif outline is not None:
        table_cells = outline.filter(f"content IS NOT NULL AND ({mask})").join(
            sheets, SHEET_KEYS, "left_semi"
        )
    columns = find_columns(table_cells, layers)
    if describe is not None:
        fields = (f"{sql} AS {identifier(name)}" for name, sql in describe.items())
        columns = columns.selectExpr(
            *SHEET_KEYS, "col_no", "label", "first_row", *fields
        )
    columns = columns.filter(f"label IS NOT NULL OR ({keep})")
    layouts = with_layout(sheets, columns)
    if outline is not None:
        # Materialise the layouts so their size is known. Otherwise Spark may treat the cells as the smaller join side.
        layouts = materialise(layouts)
        column_positions = layouts.selectExpr("explode(map_keys(layout)) AS col_no")
        non_null_cells = prefilter_by_position(
            bloom_prefilter(non_null_cells, layouts), column_positions, "col_no"
        )
    selected_cells = select_cells_by_layout(non_null_cells, layouts)
    row_window = f"OVER (PARTITION BY {', '.join(SHEET_ROW_KEYS)})"
    label_exprs = {
        layer.name: f"max(if(label = {literal(layer.name)}, {layer.value}, NULL)) {row_window}"
        for layer in layers
        if not layer.is_row
    }
    return (
        with_columns(selected_cells, **label_exprs)
        .filter("label IS NULL")
        .drop("label")
    )


def pivot_by_role(
    cells: DataFrame,
    keys: Sequence[str],
    roles: Sequence[str] = ("numerator", "denominator"),
    value: str = "num",
) -> DataFrame:
    """Pivot cells to one row per sheet row and ``keys``, with one column per ``role``.

    If a row has several cells with the same role, the leftmost is used.
    """
    pivot_exprs = {
        role: f"min_by({value}, col_no) FILTER (WHERE role = {literal(role)})"
        for role in roles
    }
    return aggregate_by(cells, [*SHEET_ROW_KEYS, *keys], **pivot_exprs)
