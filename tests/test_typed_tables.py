import csv
import math
import re
from collections import Counter, defaultdict

import pytest

from carepanel.functions.types import try_cast_text, infer_narrowest_type
from carepanel.operators.relational import aggregate_by
from carepanel.plans.landing.typed_tables import typed_csv_load, get_typed_table
from carepanel.sources.stored import StoredTable
from carepanel.sources.typed import LINEAGE_COLUMNS, read_typed_csv
from tests.packing import make_zip
from tests.support import (
    assert_rows_equal,
    make_landed_file,
    read_rows,
    write_files,
    write_tables,
)
from tests.test_archives import read_sample_members


def reference_infer_type(values):
    """Return the inferred type and a control total for a column's non-null string values."""
    trimmed = [text.strip(" ") for text in values]
    if all(re.fullmatch("T|F|TRUE|FALSE|[Tt]rue|[Ff]alse", text) for text in trimmed):
        return "boolean", sum(text[0] in "Tt" for text in trimmed)
    if all(
        re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        for text in trimmed
    ):
        return "int", sum(map(int, trimmed))
    if all(
        re.fullmatch(r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        for text in trimmed
    ):
        return "double", math.fsum(map(float, trimmed))
    return "string", sum(map(len, values))


def test_sample_types_and_totals_match_reference_implementation(spark, small_dir):
    folders = {
        file["file_id"]: file["folder"] for file in read_rows(small_dir, "landed_files")
    }
    members = defaultdict(
        list,
        {
            (file["file_id"], name): rows
            for file, name, _, rows in read_sample_members(small_dir)
        },
    )
    for line in sorted(
        read_rows(small_dir, "csv_lines"), key=lambda line: line["line_no"]
    ):
        members[line["file_id"], line["member_name"]] += filter(
            None, csv.reader([line["line_text"].lstrip("\ufeff")])
        )
    column_values = defaultdict(list)
    member_counts = Counter()
    record_counts = Counter()
    for (file_id, _), rows in members.items():
        record_counts[folders[file_id]] += len(rows[1:])
        for position, name in enumerate(rows[0] if rows else ()):
            member_counts[folders[file_id], name] += 1
            column_values[folders[file_id], name] += [
                row[position] for row in rows[1:] if row[position] not in ("", "NA")
            ]
    expected = [
        (
            folder,
            name,
            reference_infer_type(values)[0],
            member_counts[folder, name],
            len(values),
            record_counts[folder] - len(values),
            total,
        )
        for (folder, name), values in column_values.items()
        for total in reference_infer_type(values)[1:]
    ]
    assert_rows_equal(typed_csv_load(spark, small_dir), expected)


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = {
        "boolean": [[None], [" T", "false", None]],
        "int": [["007", " +5 "], ["-2147483648", "2147483647"]],
        "double": [["1", "2147483648"], ["1.", ".5", "-1E-3"]],
        "string": [
            ["T", "1"],
            ["tRUE"],
            ["1e999"],
            ["NaN"],
            ["1d"],
            ["0x1"],
            ["٣"],
            ["\t1"],
            [" "],
            ["1,234"],
            ["."],
        ],
    }
    columns = [
        (data_type, values)
        for data_type, examples in cases.items()
        for values in examples
    ]
    values_df = spark.createDataFrame(columns, "kind string, texts array<string>")
    inferred_df = aggregate_by(
        values_df.selectExpr("texts", "explode(texts) AS text"),
        ["texts"],
        kind=infer_narrowest_type("text"),
    )
    assert_rows_equal(inferred_df.select("kind", "texts"), columns)
    with pytest.raises(ValueError, match="date"):
        try_cast_text("text", "date")


def test_handles_irregular_column_names_malformed_records_and_declared_types(
    spark, tmp_path
):
    # Synthetic input files; one archive is deliberately truncated.
    lines = [
        "\ufeffn,N,file_id,,n,a.`b` ${c}",
        "1,x,2.5,-,no,T",
        "",
        "NA,y",
        '3,"open',
        "1,2,3,4,5,6,7",
    ]
    archive = make_zip({"m.csv": 'N,n,code\n z ,4,007\n"stray,5,1\nw,6,x\n'})
    files = [
        make_landed_file(1, "a/b", "a.zip", archive),
        make_landed_file(2, "a/b", "b.zip", archive),
    ]
    files.append(make_landed_file(3, "c", "c.zip", archive[:9]))
    csv_lines = [(1, "a.csv", line_no, text) for line_no, text in enumerate(lines, 1)]
    data_dir = write_tables(tmp_path, landed_files=files, csv_lines=csv_lines)
    out_dir = f"{tmp_path}/out"
    assert_rows_equal(
        typed_csv_load(spark, data_dir, out_dir, {"a/b": {"code": "int"}}).drop(
            "folder"
        ),
        [
            ("n", "int", 2, 3, 1, 11),
            ("N", "string", 2, 4, 0, 6),
            ("file_id", "double", 1, 1, 3, 2.5),
            ("a.`b` ${c}", "boolean", 1, 1, 3, 1),
            ("code", "int", 1, 1, 3, 7),
        ],
    )
    typed_df = (
        get_typed_table(spark, out_dir, "a/b")
        .read()
        .select(*LINEAGE_COLUMNS, "N", "n_2", "file_id_2")
    )
    assert_rows_equal(
        typed_df.filter("line_no = 2"),
        [(1, "a.csv", 2, "x", 1, 2.5), (2, "m.csv", 2, " z ", 4, None)],
    )

    def read_report(name, *columns):
        return (
            StoredTable(spark, f"{out_dir}/{name}").read().select("file_id", *columns)
        )

    expected_quarantined = [
        (1, 5, "unclosed quote"),
        (1, 6, "7 fields instead of 6"),
        (2, 3, "unclosed quote"),
    ]
    assert_rows_equal(
        read_report("records_set_aside", "line_no", "problem"), expected_quarantined
    )
    assert_rows_equal(
        read_report("misfit_values", "line_no", "column_name", "data_type", "text"),
        [(2, 4, "code", "int", "x")],
    )
    assert_rows_equal(read_report("unreadable_archives"), [(3,)])


def test_read_typed_csv_infers_schema_per_folder(spark, tmp_path):
    files = {
        "beds/2021.csv": "ward,beds\nA,3\n",
        "beds/_2022.csv": "beds,open,ward\n2.5,T,B\n",
        "loose.csv": "x\n",
    }
    tables, quarantined_df = read_typed_csv(spark, write_files(tmp_path, files))
    assert tables.keys() == {"", "beds"} and quarantined_df.isEmpty()
    beds_df = tables["beds"].rows.drop("file_id", "line_no")
    assert [data_type for _, data_type in beds_df.dtypes] == [
        "string",
        "double",
        "boolean",
        "string",
    ]
    assert_rows_equal(
        beds_df, [("beds/2021.csv", 3.0, None, "A"), ("beds/_2022.csv", 2.5, True, "B")]
    )
