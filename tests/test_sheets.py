import random

import pytest

from carepanel.operators.headings import (
    DIRECTIONS,
    Layer,
    left,
    pivot_by_role,
    strip_headings,
    up,
    up_left,
)
from carepanel.operators.sheets import (
    find_columns_by_header_row,
    first_matching_row_expr,
    select_first_sheet,
    list_sheets,
    read_range,
    unpivot_table,
    find_value_by_label,
)
from tests.support import assert_rows_equal

CELLS_SCHEMA = (
    "file_id long, sheet string, sheet_no int, row_no int, col_no int, content string"
)


def make_cells(rows, file_id=1, sheet="Data", sheet_no=1):
    return [
        (file_id, sheet, sheet_no, row_no, col_no, content)
        for row_no, row in enumerate(rows, 1)
        for col_no, content in enumerate(row, 1)
        if content is not None
    ]


def reference_strip_layers(cells, directions):
    """Strip header layers from one sheet in plain Python and return the labels of each remaining cell."""
    labels = {coord: [] for coord, content in cells.items() if content is not None}
    for direction in directions:
        axis = 1 if direction == "left" else 0
        header_index = min((coord[axis] for coord in labels), default=None)
        headers = {
            coord[1 - axis]: cells[coord]
            for coord in labels
            if coord[axis] == header_index
        }
        labels = {
            coord: cell_labels
            for coord, cell_labels in labels.items()
            if coord[axis] != header_index
        }
        for coord, cell_labels in labels.items():
            position = coord[1 - axis]
            if direction == "up-left":
                position = max(
                    (start for start in headers if start <= position), default=None
                )
            cell_labels.append(headers.get(position))
    return labels


@pytest.mark.parametrize("seed", range(8))
def test_strip_headings_matches_reference_for_random_layers_on_ragged_sheets(
    spark, seed
):
    rng = random.Random(seed)
    directions = rng.choices(DIRECTIONS, k=1 + seed % 6)
    sheets = {}
    for sheet_index in range(60):
        rows, columns = rng.sample(range(1, 5000), rng.randint(1, 9)), rng.sample(
            range(1, 30), 7
        )
        density = rng.random()
        sheets[sheet_index // 2, f"Sheet {sheet_index % 2}"] = {
            (row, column): f"{row}/{column}" if rng.random() > 0.1 else None
            for row in rows
            for column in columns
            if rng.random() < density
        }
    cells = [
        (*sheet_key, 1, *coord, content)
        for sheet_key, grid in sheets.items()
        for coord, content in grid.items()
    ]
    layers = [
        Layer(direction, f"layer_{index}") for index, direction in enumerate(directions)
    ]
    labelled_df = strip_headings(spark.createDataFrame(cells, CELLS_SCHEMA), layers)
    assert_rows_equal(
        labelled_df.select(
            "file_id", "sheet", "row_no", "col_no", *(layer.name for layer in layers)
        ),
        [
            (*sheet_key, *coord, *labels)
            for sheet_key, grid in sheets.items()
            for coord, labels in reference_strip_layers(grid, directions).items()
        ],
    )


def test_pivots_masked_table_with_optional_layer(spark):
    body = [
        [None, "2020", None, None, "2021"],
        ["Org", "n", "n", "d", "d"],
        ["A", "1", "9", "2", "4"],
    ]
    plain_cells = make_cells([["Title"], *body])
    regional_cells = make_cells(
        [
            ["Title"],
            *([label, *row] for label, row in zip([None, "Region", "North"], body)),
        ],
        2,
        "Regional",
    )
    labelled_df = strip_headings(
        spark.createDataFrame(plain_cells + regional_cells, CELLS_SCHEMA),
        [
            up_left("year"),
            left("region", only_if="sheet = 'Regional'"),
            left("org"),
            up("measure"),
        ],
        mask="row_no > 1",
        describe={"year": "int(year)", "role": "measure"},
    )
    pivoted_df = pivot_by_role(
        labelled_df, ["region", "org", "year"], ["n", "d"], value="content"
    )
    assert_rows_equal(
        pivoted_df.select("region", "org", "year", "n", "d"),
        [
            (region, "A", *values)
            for region in (None, "North")
            for values in [(2020, "1", "2"), (2021, None, "4")]
        ],
    )


def test_rejects_unknown_direction():
    with pytest.raises(ValueError, match="direction"):
        Layer("down", "total")


@pytest.mark.parametrize("name", ["org", "content", "label"])
def test_rejects_duplicate_or_reserved_layer_name(spark, name):
    with pytest.raises(ValueError, match="Layer names"):
        strip_headings(spark.createDataFrame([], CELLS_SCHEMA), [left("org"), up(name)])


def test_anchor_row_label_lookup_and_first_sheet_selection(spark):
    data_cells = make_cells(
        [["note"], ["Period:", "May"], ["Code", "x"], ["Period:", "June"]], sheet_no=2
    )
    cells_df = spark.createDataFrame(
        data_cells + make_cells([["Period:"]], sheet="Notes"), CELLS_SCHEMA
    )
    sheets_df = list_sheets(
        cells_df, table_row=first_matching_row_expr("content = 'Code'")
    )
    anchored_df = strip_headings(
        cells_df, [up("heading")], sheets_df, start="table_row"
    )
    assert_rows_equal(
        anchored_df.select("heading", "content"), [("Code", "Period:"), ("x", "June")]
    )
    assert_rows_equal(
        find_value_by_label(cells_df, "Period:", 1),
        [(1, "Data", 2, "May"), (1, "Notes", 1, None)],
    )
    assert_rows_equal(
        select_first_sheet(list_sheets(cells_df)).drop("occupied"), [(1, "Notes", 1, 1)]
    )


def test_read_range_by_sheet_name_with_custom_null_markers(spark):
    cells_df = spark.createDataFrame(
        make_cells(
            [["x", "out"], ["x", None, " a  b\t"], ["x", "*", " * "], ["x", "-"]]
        ),
        CELLS_SCHEMA,
    )
    assert_rows_equal(
        read_range(cells_df, "Data", (2, 9), (2, 3), ["a", "b"], ["*"]),
        [(1, 2, None, "a  b"), (1, 4, "-", None)],
    )
    with pytest.raises(ValueError, match="names"):
        read_range(cells_df, 1, (1, 2), (1, 3), ["a"])


def test_unpivot_emits_rows_for_missing_cells(spark):
    cells_df = spark.createDataFrame(
        make_cells([["Code", "Q1", "Q2"], ["A", None, "2", "stray"], [None, "3", "4"]]),
        CELLS_SCHEMA,
    )
    long_df = unpivot_table(
        cells_df,
        list_sheets(cells_df, key_col="1"),
        find_columns_by_header_row(cells_df, 1).filter("col_no > 1"),
    )
    assert_rows_equal(
        long_df.select("key", "heading", "content"),
        [("A", "Q1", None), ("A", "Q2", "2")],
    )
