"""Readers for CSV files with varying schemas, resolving columns against each file's own header.

``columns`` maps output names to header rules from ``carepanel.functions.delimited``. Rules are never
evaluated per record. Values are strings, or null if empty or missing. The ``position`` struct holds
each column's index in the header, so ``position.<name> IS NULL`` means the file lacks that column.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carepanel.functions.delimited import (
    detect_quoting_error,
    split_fields,
    unquote_field,
    strip_bom,
    split_raw_fields,
)
from carepanel.functions.sql import is_in
from carepanel.operators.relational import (
    with_columns_evaluated_once,
    join_salted_by_block,
    aggregate_by,
    with_columns,
)
from carepanel.sources.csv_splits import as_lines, read_chunks

MEMBER_KEY = ["file_id", "member_name"]
HEADER_TEXT = "make_valid_utf8(string(header_text))"

# Raw field values that count as empty. Checking for them before unquoting saves a pass over all columns.
_EMPTY_FIELDS = ("", '""', '"')


def locate_columns(headers: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace ``header`` with a ``position`` struct holding the index of each requested column."""
    position_exprs = ", ".join(f"{rule} AS {name}" for name, rule in columns.items())
    return headers.selectExpr(
        "* EXCEPT (header)", f"struct({position_exprs}) AS position"
    )


def select_fields(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace the raw ``fields`` array with the unquoted value at each ``position``."""
    # Projecting the fields first keeps the generated code small enough for the JVM to compile.
    projected = with_columns_evaluated_once(
        records, **{name: f"get(fields, position.{name} - 1)" for name in columns}
    ).drop("fields")
    value_exprs = {
        name: f"if({is_in(name, _EMPTY_FIELDS)}, NULL, {unquote_field(name)})"
        for name in columns
    }
    return with_columns(projected, **value_exprs)


def split_and_select_fields(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Split ``line_text`` into fields and replace it with the unquoted value at each ``position``."""
    records = with_columns_evaluated_once(lines, fields=split_raw_fields("line_text"))
    return select_fields(records, columns).drop("line_text")


def list_members(lines: DataFrame) -> DataFrame:
    """Return one row per archive member in ``lines``, with its ``header`` and ``last_row``."""
    header_expr = split_fields(strip_bom("line_text"))
    headers = lines.filter("line_no = 1").selectExpr(
        *MEMBER_KEY, f"{header_expr} AS header"
    )
    return aggregate_by(lines, MEMBER_KEY, last_row="max(line_no)").join(
        headers, MEMBER_KEY, "left"
    )


def read_lines(
    lines: DataFrame, members: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Parse the non-empty data lines of the given ``members``, keeping the members' other columns."""
    data_lines = lines.filter("line_no > 1 AND line_text != ''")
    return split_and_select_fields(
        join_salted_by_block(
            data_lines, locate_columns(members, columns), MEMBER_KEY, "line_no"
        ),
        columns,
    )


def lines_to_cells(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per non-empty field, with its position and column name."""
    record_expr = f"if(line_no = 1, {strip_bom('line_text')}, line_text)"
    records = lines.selectExpr(
        *MEMBER_KEY, "line_no AS row_no", f"{record_expr} AS record"
    )
    fields = join_salted_by_block(
        records, list_members(lines), MEMBER_KEY, "row_no"
    ).selectExpr(
        *MEMBER_KEY,
        "row_no",
        "header",
        f"posexplode({split_raw_fields('record')}) AS (position, field)",
    )
    return fields.selectExpr(
        *MEMBER_KEY,
        "row_no",
        "position + 1 AS col_no",
        "nullif(get(header, position), '') AS column_name",
        f"{unquote_field('field')} AS content",
    ).filter("content != ''")


def read_csv_files(
    files: DataFrame,
    columns: Mapping[str, str],
    key_exprs: Mapping[str, str] | None = None,
    heading: str = "heading",
) -> DataFrame:
    """Read the CSV files from ``list_files`` into records with their ``path`` and ``line_no`` (the header is line 1).

    ``key_exprs`` defines extra columns derived from file metadata, which header rules may reference. ``heading`` is a
    SQL expression that normalises each header name. Records with invalid quoting, with a field count that differs from
    the header's, or from a file with none of the requested columns have the error in ``problem`` and raw text in ``record``.

    Large files are split across tasks, even if they contain quoted line breaks, and records are never
    shuffled. Empty lines are skipped, and an unmatched quote invalidates only its own line.
    """
    key_exprs = key_exprs or {}
    chunks = read_chunks(files).selectExpr(
        "*", *(f"{expr} AS {key}" for key, expr in key_exprs.items())
    )
    header_expr = f"transform({split_fields(HEADER_TEXT)}, heading -> {heading})"
    chunks_with_header = with_columns_evaluated_once(
        chunks.filter("first_no != 1"), header=header_expr
    )
    has_no_known_columns = (
        f"coalesce({', '.join(f'position.{name}' for name in columns)}) IS NULL"
    )
    file_error_expr = f"coalesce(problem, if({has_no_known_columns}, 'no known column in the header', NULL))"
    resolved_chunks = with_columns(
        locate_columns(with_columns(chunks_with_header, width="size(header)"), columns),
        of_file=file_error_expr,
    )
    record_error_expr = f"""coalesce(of_file, {detect_quoting_error("line_text")},
        if(size(fields) != width, concat(size(fields), ' fields instead of ', width), NULL))"""
    records = with_columns_evaluated_once(
        as_lines(resolved_chunks.drop("problem")), fields=split_raw_fields("line_text")
    )
    return select_fields(
        with_columns_evaluated_once(records, problem=record_error_expr), columns
    ).selectExpr(
        "path",
        *key_exprs,
        "line_no",
        "position",
        *columns,
        "problem",
        "if(problem IS NULL, NULL, line_text) AS record",
    )
