import io
import zipfile
from collections import defaultdict
from datetime import date

from carepanel.plans.landing.files import workbook_to_cells
from carepanel.plans.waits.discharge import (
    discharge_inbox_refresh,
    tidy_discharge_delays,
)
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.statements import render_statement
from tests.packing import make_workbook, make_workbook_from_cells, make_zip
from tests.support import (
    assert_rows_equal,
    connect,
    deliver,
    make_landed_file,
    read_rows,
    stopped_at,
    write_tables,
)


def read_cells_by_file(data_dir):
    cells = defaultdict(list)
    for cell in read_rows(data_dir, "sheet_cells"):
        cells[cell["file_id"]].append(cell)
    return cells


def test_sample_workbooks_round_trip_through_xlsx(spark, tiny_dir, tmp_path):
    cells = read_cells_by_file(tiny_dir)
    files = [
        make_landed_file(
            file_id, "inbox", "a.xlsx", make_workbook_from_cells(file_cells)
        )
        for file_id, file_cells in cells.items()
    ]
    decoded_df = workbook_to_cells(spark, write_tables(tmp_path, landed_files=files))
    assert_rows_equal(
        decoded_df,
        [cell.values() for file_cells in cells.values() for cell in file_cells],
    )


def test_sample_inbox_workbooks_decode_fully_with_months_matching_file_names(
    spark, small_dir
):
    files_df = RawTables(spark, small_dir)["landed_files"]
    cells_df = workbook_to_cells(spark, small_dir)
    daily_rows = (
        tidy_discharge_delays(files_df, cells_df)
        .join(files_df, "file_id")
        .select("file_id", "file_name", "date")
        .collect()
    )
    assert daily_rows and all(f"{row.date:%b%y}" in row.file_name for row in daily_rows)

    def count_xml_cells(body):
        archive = zipfile.ZipFile(io.BytesIO(body))
        parts = {name: archive.read(name) for name in archive.namelist()}
        return sum(
            count_xml_cells(part) if name.endswith("xlsx") else part.count(b"<c ")
            for name, part in parts.items()
        )

    inbox_files = [
        file
        for file in read_rows(small_dir, "landed_files")
        if file["folder"] == "inbox"
    ]
    readable_files = {
        file["file_id"]: file["body"]
        for file in inbox_files
        if zipfile.is_zipfile(io.BytesIO(file["body"]))
    }
    assert {row.file_id for row in daily_rows} == readable_files.keys()
    assert_rows_equal(
        cells_df.groupBy("file_id").count(),
        [(file_id, count_xml_cells(body)) for file_id, body in readable_files.items()],
    )


def test_decodes_each_cell_type(spark, tmp_path):
    rows_xml = """<row r="3"><c r="AA3" t="s"><v>0</v></c><c t="inlineStr"><is><r><t>in</t></r><r><t>line </t></r></is></c>
        <c t="str"><f>A1</f><v></v></c><c s="3"><f>1+1</f><v>2.50</v></c><c s="2"><v>45017.75</v></c>
        <c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c s="1"><f>A1</f></c></row><row><c><v>1E-2</v></c></row>"""
    workbook = make_workbook(
        {"Empty": "", "A & B": rows_xml},
        ["<r><t> rich</t></r><r><t>\ntext</t></r><rPh><t>hint</t></rPh>"],
    )
    files = [
        make_landed_file(
            1,
            "inbox",
            "a.zip",
            make_zip({"folder/": "", "folder/a.xlsx": workbook, "notes.txt": ""}),
        )
    ]
    expected = [
        (3, 27, "character", " rich\ntext", " rich\ntext", None, None),
        (3, 28, "character", "inline ", "inline ", None, None),
        (3, 29, "character", "", "", None, None),
        (3, 30, "numeric", "2.50", None, 2.5, None),
        (3, 31, "date", "2023-04-01", None, None, date(2023, 4, 1)),
        (3, 32, "logical", "TRUE", None, None, None),
        (3, 33, "error", "#N/A", None, None, None),
        (3, 34, "blank", None, None, None, None),
        (4, 1, "numeric", "1E-2", None, 0.01, None),
    ]
    decoded_df = workbook_to_cells(spark, write_tables(tmp_path, landed_files=files))
    assert_rows_equal(decoded_df, [(1, "A & B", 2, *cell) for cell in expected])


def test_unreadable_workbooks_are_reported_and_produce_no_cells(spark, tmp_path):
    valid_xml = "<row><c><v>1</v></c></row>"
    # All workbooks except the first are deliberately invalid.
    bodies = [
        make_workbook({"a": valid_xml}),
        None,
        make_workbook({"a": valid_xml})[:90],
        make_workbook({"a": valid_xml, "b": "<row>"}),
        make_zip({}),
    ]
    files = [
        make_landed_file(file_id, "inbox", "a.xlsx", body)
        for file_id, body in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path,
        landed_files=[*files, make_landed_file(5, "inbox", "empty.zip", make_zip({}))],
    )
    assert_rows_equal(
        workbook_to_cells(spark, data_dir, f"{tmp_path}/out").select("file_id"), [(0,)]
    )
    unreadable_df = StoredTable(spark, f"{tmp_path}/out/unreadable_workbooks").read()
    assert_rows_equal(
        unreadable_df.select("file_id"), [(file_id,) for file_id in range(1, 6)]
    )


def test_inbox_refresh_merges_workbooks_exactly_once_after_restart(
    spark, tiny_dir, tmp_path
):
    cells = read_cells_by_file(tiny_dir)
    existing_id, new_id, *_ = [
        file["file_id"]
        for file in read_rows(tiny_dir, "landed_files")
        if file["folder"] == "discharge"
    ]
    data_dir = write_tables(
        tmp_path,
        landed_files=[make_landed_file(existing_id, "discharge", "a.xlsx")],
        sheet_cells=cells[existing_id],
    )
    out_dir = f"{tmp_path}/out"
    discharge_inbox_refresh(spark, data_dir, out_dir)

    inbox_cells = {1: cells[existing_id], 2: cells[new_id]}
    deliver(
        tmp_path,
        "landed_files",
        [
            make_landed_file(
                file_id,
                "inbox",
                "a.xlsx",
                make_workbook_from_cells(inbox_cells[file_id]),
            )
            for file_id in inbox_cells
        ],
    )
    with stopped_at(StoredTable, "merge", call=2):
        discharge_inbox_refresh(spark, data_dir, out_dir)

    all_cells = {existing_id: cells[existing_id], **inbox_cells}
    reference_dir = write_tables(
        tmp_path / "decoded",
        landed_files=[
            make_landed_file(file_id, "discharge", "a.xlsx") for file_id in all_cells
        ],
        sheet_cells=[
            {**cell, "file_id": file_id}
            for file_id, file_cells in all_cells.items()
            for cell in file_cells
        ],
    )
    expected = connect(reference_dir).sql(
        f"""
        SELECT year, month, org, org_name, days, numerator, denominator, value
        FROM ({render_statement("discharge_delay_monthly")})
        JOIN (SELECT year(date) AS year, month(date) AS month, org, org_name, count(*) AS days
              FROM ({render_statement("discharge_delay_daily")}) GROUP BY ALL) USING (year, month, org, org_name)"""
    )
    assert_rows_equal(
        discharge_inbox_refresh(spark, data_dir, out_dir), expected.fetchall()
    )
