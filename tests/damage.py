"""Generate a synthetically corrupted copy of the sample tables for testing.

The corruption is far heavier than is typical of real publications, but IDs and cell positions stay unique.
"""

import random
from collections import defaultdict
from pathlib import Path

from carepanel.sources.tables import SCHEMAS
from tests.support import read_rows, write_tables

NON_NULLABLE_COLUMNS = {
    *(
        "file_id",
        "file_name",
        "folder",
        "landed_at",
        "publisher",
        "sheet",
        "sheet_no",
        "row_no",
        "col_no",
    ),
    *(
        "data_type",
        "member_name",
        "line_no",
        "line_text",
        "response_id",
        "kind",
        "url",
        "fetched_at",
    ),
    *(
        "record_id",
        "postcode",
        "loaded_at",
        "fact_id",
        "frequency",
        "metric",
        "published_at",
    ),
}
PRIMARY_KEYS = {"org_records": "org_code", "unit_areas": "lsoa11cd"}
TABLES_ALLOWING_DUPLICATES = (
    "unit_changes",
    "absence_history",
    "absence_monthly",
    "pathway_bands",
    "ratio_facts",
)
DUPLICATE_ID_OFFSET = 10**9


def _corrupt_sheet(cells: list[dict], rng: random.Random) -> list[dict]:
    """Randomly drop or shift a row or column, duplicate a row, drop some cells, or leave the sheet unchanged."""
    row_no, col_no = (rng.choice(cells)[axis] for axis in ("row_no", "col_no"))
    match rng.randrange(10):
        case 0:
            return [cell for cell in cells if cell["row_no"] != row_no]
        case 1:
            return [cell for cell in cells if cell["col_no"] != col_no]
        case 2:
            return [
                {**cell, "row_no": cell["row_no"] + 3000 * (cell["row_no"] >= row_no)}
                for cell in cells
            ]
        case 3:
            return [
                {**cell, "col_no": cell["col_no"] + (cell["col_no"] >= col_no)}
                for cell in cells
            ]
        case 4:
            return cells + [
                {**cell, "row_no": 5000} for cell in cells if cell["row_no"] == row_no
            ]
        case 5:
            return [cell for cell in cells if rng.random() > 0.05]
    return cells


def write_corrupted_copy(source_dir: str, output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    # Rows sharing a fact ID must be identical, so deduplicate before corrupting and add duplicates afterwards.
    tables["ratio_facts"] = list(
        {fact["fact_id"]: fact for fact in tables["ratio_facts"]}.values()
    )

    redelivered_ids = {
        file["file_id"] for file in tables["landed_files"] if rng.random() < 0.15
    }
    for name in ("landed_files", "sheet_cells", "csv_lines"):
        redelivered_rows = [
            row for row in tables[name] if row["file_id"] in redelivered_ids
        ]
        tables[name] += [
            {**row, "file_id": row["file_id"] + DUPLICATE_ID_OFFSET}
            for row in redelivered_rows
        ]
    for file in rng.sample(tables["landed_files"], len(tables["landed_files"]) // 20):
        file["file_name"] = "".join(
            character for character in file["file_name"] if not character.isdigit()
        )
    for name in ("landed_files", "csv_lines", "org_records", "postcodes"):
        tables[name] = [row for row in tables[name] if rng.random() > 0.03]

    cells_by_sheet = defaultdict(list)
    for cell in tables["sheet_cells"]:
        cells_by_sheet[cell["file_id"], cell["sheet"]].append(cell)
    tables["sheet_cells"] = [
        cell for cells in cells_by_sheet.values() for cell in _corrupt_sheet(cells, rng)
    ]

    for name, rows in tables.items():
        nullable_columns = [
            column
            for column in rows[0]
            if column not in NON_NULLABLE_COLUMNS and column != PRIMARY_KEYS.get(name)
        ]
        for column in nullable_columns:
            for row in rng.sample(
                rows,
                len(rows) // (500 if name in ("sheet_cells", "pathway_bands") else 40),
            ):
                row[column] = None
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)
