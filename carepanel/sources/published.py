"""Readers for raw tables published as plain CSV: the absence returns, the pathway extract and lookups."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.delimited import match_column_by_name
from carepanel.functions.text import replace_matches
from carepanel.functions.types import NULL_MARKER
from carepanel.operators.relational import with_columns
from carepanel.sources.delimited import read_csv_files
from carepanel.sources.listing import list_files
from carepanel.sources.tables import CSV_SOURCE_TABLES, SCHEMAS, WEEKLY_BANDS

# Maps raw table column names to normalised source headers, where the two differ.
PUBLISHED_NAMES = {
    "date_text": "date",
    "period_label": "period",
    "pathway_type": "rtt_part_description",
    **{band: f"{band}_sum_1" for band in (*WEEKLY_BANDS, "gt_104_weeks")},
}

# Normalises ``Org Code``, ``Org.Code`` and ``ORG_CODE`` to ``org_code``.
_NORMALISED_HEADER = (
    f"btrim({replace_matches('lower(heading)', '[^a-z0-9]+', '_')}, '_')"
)

_CAST_FAILURES_TYPE = "array<struct<column_name string, text string>>"


def get_published_columns(table: str) -> dict[str, str]:
    """Return the name and data type of each column expected in a table's source files."""
    if table not in CSV_SOURCE_TABLES:
        raise ValueError(f"table must be one of {CSV_SOURCE_TABLES}, not {table!r}.")
    return {
        name: data_type
        for name, data_type in map(str.split, SCHEMAS[table].split(","))
        if name != "loaded_at"
    }


def read_published_files(files_df: DataFrame, table: str) -> DataFrame:
    """Read the listed CSV files into a raw table's schema, adding each record's ``path`` and ``line_no``.

    Columns are matched against each file's own header, ignoring order, case and punctuation.
    Missing columns, empty fields and ``NA`` in numeric columns become null; text is left unchanged.
    Other numeric fields that aren't finite numbers also become null and are reported in ``unreadable``.
    Malformed records, and all records of a file with no matching columns, have a ``problem`` and their raw text in ``record``.
    """
    column_types = get_published_columns(table)
    numeric_columns = [
        name for name, data_type in column_types.items() if data_type == "double"
    ]
    column_rules = {
        name: match_column_by_name(
            *dict.fromkeys([name, PUBLISHED_NAMES.get(name, name)])
        )
        for name in column_types
    }
    records_df = read_csv_files(files_df, column_rules, heading=_NORMALISED_HEADER)
    # Skip the cast for null markers: a failed cast throws and catches an exception, which is far slower than parsing.
    cast_exprs = (
        f"if({name} = '{NULL_MARKER}', NULL, try_cast({name} AS DOUBLE)) AS _{name}"
        for name in numeric_columns
    )
    parsed_df = records_df.selectExpr("*", *cast_exprs)
    finite_exprs = {
        name: f"if(abs(_{name}) < double('Infinity'), _{name}, NULL)"
        for name in numeric_columns
    }
    cast_failed = {
        name: f"{value_expr} IS NULL AND {name} != '{NULL_MARKER}'"
        for name, value_expr in finite_exprs.items()
    }
    failure_structs = (
        f"if({cast_failed[name]}, struct('{name}' AS column_name, {name} AS text), NULL)"
        for name in numeric_columns
    )
    # Building the failure array is slow, so only do it for the few records that have failures.
    has_failures = f"coalesce({', '.join([*(f'if({cast_failed[name]}, true, NULL)' for name in numeric_columns), 'false'])})"
    failures_array = f"array_compact(CAST(array({', '.join(failure_structs)}) AS {_CAST_FAILURES_TYPE}))"
    unreadable_expr = (
        f"if({has_failures}, {failures_array}, CAST(array() AS {_CAST_FAILURES_TYPE}))"
    )
    typed_df = with_columns(parsed_df, **finite_exprs, unreadable=unreadable_expr)
    return typed_df.select(
        *column_types, "path", "line_no", "problem", "record", "unreadable"
    )


def read_published_csv(spark: SparkSession, table: str, *locations: str) -> DataFrame:
    """Apply ``read_published_files`` to files or directories on disk or in an object store."""
    return read_published_files(list_files(spark, *locations), table)
