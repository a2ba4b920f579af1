import csv
import io
import re
import zipfile
from carepanel.plans.landing.files import archive_csv_members, csv_files_to_lines
from carepanel.plans.waits.appointments import (
    appointment_wait_shares,
    appointment_waits_ingest,
)
from tests.packing import make_zip
from tests.support import (
    assert_rows_equal,
    connect,
    deliver,
    get_file_mtimes,
    make_landed_file,
    read_rows,
    write_tables,
)

HEADER = "STP_CODE,APPT_STATUS,TIME_BETWEEN_BOOK_AND_APPT,COUNT_OF_APPOINTMENTS\n"


def read_sample_members(data_dir):
    """Yield each CSV member of the sample archives in landing order. An unreadable archive yields a name of None."""
    for file in sorted(
        read_rows(data_dir, "landed_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    ):
        if file["body"] is None or not file["file_name"].endswith("zip"):
            continue
        if not zipfile.is_zipfile(io.BytesIO(file["body"])):
            yield file, None, b"", []
            continue
        archive = zipfile.ZipFile(io.BytesIO(file["body"]))
        for name in sorted(name for name in archive.namelist() if name.endswith("csv")):
            content = archive.read(name)
            yield file, name, content, [
                row
                for row in csv.reader(io.StringIO(content.decode("utf-8-sig")))
                if row
            ]


def test_member_metadata_matches_python_reference(spark, small_dir):
    expected = [
        (
            (file["file_id"], name, "ok", rows[0], len(rows) - 1, len(content))
            if name
            else (file["file_id"], None, "unreadable", None, None, None)
        )
        for file, name, content, rows in read_sample_members(small_dir)
    ]
    assert_rows_equal(archive_csv_members(spark, small_dir), expected)


def test_extracted_lines_match_member_records(spark, small_dir):
    lines = [
        (*key, next(csv.reader([text])))
        for *key, text in csv_files_to_lines(spark, small_dir).collect()
    ]
    members = read_sample_members(small_dir)
    assert_rows_equal(
        lines,
        [
            (file["file_id"], name, *row)
            for file, name, _, rows in members
            for row in enumerate(rows, 1)
        ],
    )


def test_ingested_months_are_never_overwritten(spark, tmp_path):
    special_char_value = ' "late",\r\n\\ '
    initial_members = {
        "x_Apr_22.csv": "\ufeff"
        + HEADER
        + 'E1,Attended," ""late"",\r\n\\ ",2\r\n\r\nE1,Attended,,1.5\n,Attended\n',
        "x_May_22.csv": HEADER + "E1,Missed,Same day,7\n",
    }
    data_dir = write_tables(
        tmp_path,
        landed_files=[
            make_landed_file(5, "appointments", "a.zip", make_zip(initial_members))
        ],
    )
    april_rows = [("E1", special_char_value, 2), ("E1", None, None), (None, None, None)]
    expected = [("north", "Apr_22.csv", *row, 5) for row in april_rows]
    assert_rows_equal(
        appointment_waits_ingest(spark, data_dir, f"{tmp_path}/out"), expected
    )
    initial_mtimes = get_file_mtimes(tmp_path / "out")

    restated_members = {
        f"x_{month}_22.csv": HEADER + "E1,Attended,Same day,9\n"
        for month in ("Apr", "May")
    }
    deliver(
        tmp_path,
        "landed_files",
        [make_landed_file(1, "appointments", "b.zip", make_zip(restated_members))],
    )
    expected.append(("north", "May_22.csv", "E1", "Same day", 9, 1))
    assert_rows_equal(
        appointment_waits_ingest(spark, data_dir, f"{tmp_path}/out"), expected
    )
    assert initial_mtimes.items() < get_file_mtimes(tmp_path / "out").items()


def test_corrupt_member_marks_whole_archive_unreadable(spark, tmp_path):
    # The second archive is deliberately corrupted to trigger a checksum failure.
    valid_zip = make_zip(
        {"empty.csv": "", "long.csv": "a\n" + "x" * 200_000, "upper.CSV": "a\n"}
    )
    bodies = [
        valid_zip,
        valid_zip.replace(b"xxxx", b"yyyy", 1),
        make_zip({"notes.txt": ""}),
        None,
    ]
    files = [
        make_landed_file(file_id, "appointments", "a.zip", body)
        for file_id, body in enumerate(bodies)
    ]
    assert_rows_equal(
        archive_csv_members(spark, write_tables(tmp_path, landed_files=files)),
        [
            (0, "empty.csv", "ok", [], 0, 0),
            (0, "long.csv", "ok", ["a"], 1, 200_002),
            (1, None, "unreadable", None, None, None),
        ],
    )
