"""Test helpers for building raw tables and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from carepanel.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def get_arrow_schema(table: str) -> pa.Schema:
    return pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, SCHEMAS[table].split(","))
        ]
    )


def make_landed_file(
    file_id: int, folder: str, file_name: str, body: bytes | None = None
) -> tuple:
    """Build a ``landed_files`` row. A higher file ID gives a later ``landed_at`` timestamp."""
    landed_at = datetime(2022, 1, 1, tzinfo=UTC) + timedelta(seconds=file_id)
    return file_id, "north", folder, file_name, None, landed_at, body


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def deliver(folder: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Append rows to a raw table as a new Parquet file. Missing columns are set to null."""
    schema = get_arrow_schema(table)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_path = folder / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all raw tables and return the data directory. Tables that are not given are empty."""
    for table in SCHEMAS:
        deliver(folder, table, tables.get(table, []))
    return str(folder)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        table_path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path / '*.parquet' if table_path.is_dir() else table_path}'"
        )
    return connection


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under the root directory, overwriting any that already exist."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under the folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at(
    owner: type, method: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or after) the given call to a method, and assert that the enclosed job raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def failing_method(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, failing_method)
        yield


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _row_sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.7e}" if isinstance(value, int | float) else repr(value)
        for value in row
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and allowing for floating-point error."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)

    def rows_match(left: Sequence, right: Sequence) -> bool:
        return len(left) == len(right) and all(map(_is_close, left, right))

    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:8]} against {expected_rows[:8]}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if not rows_match(actual_row, expected_row)
    ]
    # Values that differ only by floating-point error may still have been sorted differently.
    unmatched = [expected_row for _, expected_row in mismatches]
    for actual_row, expected_row in mismatches:
        match = next(
            (candidate for candidate in unmatched if rows_match(actual_row, candidate)),
            None,
        )
        assert (
            match is not None
        ), f"{actual_row} is unexpected; the row expected in its place is {expected_row}"
        unmatched.remove(match)


def assert_matches_sql(
    result_df: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    expected = connection.execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    expected_rows = expected.fetchall()
    assert expected_rows, "Comparing with no rows would prove little."
    assert_rows_equal(result_df, expected_rows)
