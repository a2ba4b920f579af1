"""Tests for splitting CSV files into records. All files are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import strategies as st

from carepanel.functions.delimited import match_column_by_name
from carepanel.sources.delimited import read_csv_files
from carepanel.sources.listing import list_files
from tests.support import assert_rows_equal, session_settings, write_files

COLUMNS = {name: match_column_by_name(name) for name in "abc"}
TABLE_STRATEGY = st.integers(1, 4).flatmap(
    lambda width: st.lists(
        st.lists(st.text('aé,"\r\n ', max_size=6), min_size=width, max_size=width),
        min_size=1,
    )
)


def written(rows, **dialect):
    csv.writer(buffer := io.StringIO(), **dialect).writerows(rows)
    return buffer.getvalue()


def test_malformed_file_is_split_across_tasks_and_only_bad_lines_are_rejected(
    spark, tmp_path
):
    rng = random.Random(8)
    rows = [
        [f"n{i}", "x" + "".join(rng.choices('a,"\n', k=rng.choice([0, 3, 90]))), "z"]
        for i in range(600)
    ]
    rows[7], rows[8] = ["a", "b", "c"], ["\ufeffmarked", "x", "z"]
    lines = [
        f'n{i},"stray,z\n' if i % 50 == 9 else written([row])
        for i, row in enumerate(rows)
    ]
    root = write_files(
        tmp_path, {"one.csv": "".join(["\ufeffa,b,c\n", *lines, '1,"x"y,3\n1,2'])}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "41"}):
        records_df = read_csv_files(list_files(spark, root), COLUMNS)
        parsed_rows = records_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    valid_rows = [
        (row.line_no, row.a, row.b, row.c) for row in parsed_rows if not row.problem
    ]
    assert_rows_equal(
        valid_rows, [(i + 2, *row) for i, row in enumerate(rows) if i % 50 != 9]
    )
    unclosed_quote_errors = [
        (i + 2, "unclosed quote", f'n{i},"stray,z') for i in range(9, 600, 50)
    ]
    other_errors = [
        (602, "text after a closing quote", '1,"x"y,3'),
        (603, "2 fields instead of 3", "1,2"),
    ]
    assert_rows_equal(
        [(row.line_no, row.problem, row.record) for row in parsed_rows if row.problem],
        unclosed_quote_errors + other_errors,
    )
    assert len({row.task for row in parsed_rows}) > 4


def test_handles_compressed_empty_and_unrecognised_files(spark, tmp_path):
    compressed = gzip.compress(b'c,a\n"two\nlines",1\n')
    files = {
        "a.csv.gz": compressed,
        "cut.csv.gz": compressed[:-12],
        "empty.csv": "",
        "head.csv": "a",
        ".notes": b"x\n\xff",
    }
    assert_rows_equal(
        read_csv_files(list_files(spark, write_files(tmp_path, files)), COLUMNS).select(
            "path", "a", "c", "problem"
        ),
        [
            ("a.csv.gz", "1", "two\nlines", None),
            ("cut.csv.gz", None, None, "the file is cut short or corrupt"),
            (".notes", None, None, "no known column in the header"),
        ],
    )
