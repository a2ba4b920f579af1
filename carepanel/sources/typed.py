"""Read CSV files of any layout into typed tables, matching columns by name and inferring types from all values.

Headers are a small dataset, so each folder's columns are resolved first. Records are then parsed once into
arrays in that column order, which feed both type inference and the typed tables. Only column names and
types are collected to the driver, which needs them to build the schemas.
"""

from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.delimited import (
    detect_quoting_error,
    unquote_field,
    split_raw_fields,
)
from carepanel.functions.sql import literal
from carepanel.functions.text import replace_matches
from carepanel.functions.types import NULL_MARKER, try_cast_text, infer_narrowest_type
from carepanel.operators.relational import (
    with_columns_evaluated_once,
    join_salted_by_block,
    aggregate_by,
    with_columns,
)
from carepanel.operators.skew import join_salted
from carepanel.sources.csv_splits import as_lines, read_chunks
from carepanel.sources.delimited import MEMBER_KEY, list_members
from carepanel.sources.listing import list_files
from carepanel.workspace import materialise

LINEAGE_COLUMNS = [*MEMBER_KEY, "line_no"]

# Data types keyed by folder, then by column name.
DeclaredTypes = Mapping[str, Mapping[str, str]]


class TypedColumn(NamedTuple):
    """A column's header name, stored name, data type and the number of ``members`` that contain it."""

    name: str
    stored_as: str
    data_type: str
    members: int


class TypedTable(NamedTuple):
    """Typed ``rows``, plus the values (``misfits``) that became null because the cast to their declared type failed."""

    columns: list[TypedColumn]
    rows: DataFrame
    misfits: DataFrame


class TypedFolders(NamedTuple):
    """One table per folder, plus the rejected records (``set_aside``) with their ``problem``."""

    tables: dict[str, TypedTable]
    set_aside: DataFrame


def _align_records(
    lines_df: DataFrame, members_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Parse each record into ``texts`` in its folder's column order. Malformed records get a ``problem`` and their raw text."""
    positions_df = join_salted(members_df, layouts_df, ["folder"]).selectExpr(
        *MEMBER_KEY,
        "folder",
        "last_row",
        "array_size(header) AS width",
        "transform(columns.name, name -> int(array_position(header, name))) AS positions",
    )
    records_df = join_salted_by_block(
        lines_df.filter("line_no > 1 AND line_text != ''"),
        positions_df,
        MEMBER_KEY,
        "line_no",
    )
    problem_expr = f"""coalesce({detect_quoting_error("line_text")}, CASE WHEN width IS NULL THEN 'no header'
        WHEN size(fields) > width THEN concat(size(fields), ' fields instead of ', width) END)"""
    validated_df = with_columns_evaluated_once(
        with_columns_evaluated_once(records_df, fields=split_raw_fields("line_text")),
        problem=problem_expr,
    )
    texts_expr = f"transform(transform(positions, at -> get(fields, at - 1)), field -> {unquote_field('field')})"
    return validated_df.selectExpr(
        "folder",
        *LINEAGE_COLUMNS,
        "problem",
        "if(problem IS NULL, NULL, line_text) AS record",
        f"if(problem IS NULL, transform({texts_expr}, text -> if(text IN ('', '{NULL_MARKER}'), NULL, text)), NULL) AS texts",
    )


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Add a numeric suffix to names that collide with each other or ``LINEAGE_COLUMNS``, ignoring case as Spark does."""
    reserved_names = {name.casefold() for name in names}
    used_names = set(LINEAGE_COLUMNS)
    unique_names = []
    for name in names:
        if name.casefold() in used_names:
            name += next(
                f"_{suffix}"
                for suffix in count(2)
                if f"{name}_{suffix}".casefold() not in reserved_names | used_names
            )
        used_names.add(name.casefold())
        unique_names.append(name)
    return unique_names


def _build_typed_table(
    records_df: DataFrame, columns: list[TypedColumn], declared_types: Mapping[str, str]
) -> TypedTable:
    cast_exprs = {
        column: try_cast_text(f"texts[{index}]", column.data_type)
        for index, column in enumerate(columns)
    }
    typed_df = records_df.selectExpr(*LINEAGE_COLUMNS, *cast_exprs.values()).toDF(
        *LINEAGE_COLUMNS, *(column.stored_as for column in columns)
    )
    cast_checks = [
        f"named_struct('name', {literal(name)}, 'type', '{data_type}', 'text', if({cast_expr} IS NULL, texts[{index}], NULL))"
        for index, ((name, _, data_type, _), cast_expr) in enumerate(cast_exprs.items())
        if name in declared_types
    ]
    checks_array = f"CAST(array({', '.join(cast_checks)}) AS array<struct<column_name string, data_type string, text string>>)"
    cast_failures_df = (
        records_df.filter(str(bool(cast_checks)))
        .selectExpr(*LINEAGE_COLUMNS, f"inline({checks_array})")
        .filter("text IS NOT NULL")
    )
    return TypedTable(columns, typed_df, cast_failures_df)


def parse_typed_tables(
    lines_df: DataFrame, files_df: DataFrame, declared: DeclaredTypes | None = None
) -> TypedFolders:
    """Parse the members in a ``csv_lines`` table into one typed table per ``folder``, as assigned by ``files_df``.

    Columns are matched by exact name. If a header repeats a name, the leftmost column is used; unnamed columns
    are dropped. Empty, missing and ``NA`` fields become null. Unless a column's type is ``declared``, it is
    inferred as the first of ``boolean``, ``int``, ``double`` and ``string`` that fits all its values.
    Records with invalid quoting or extra fields are rejected and excluded from type inference.
    """
    members_df = materialise(
        list_members(lines_df).join(files_df.select("file_id", "folder"), "file_id")
    )
    headers_df = members_df.selectExpr(
        "folder", "explode_outer(array_distinct(header)) AS name"
    )
    name_counts_df = aggregate_by(headers_df, ["folder", "name"], members="count(*)")
    columns_expr = (
        "sort_array(collect_list(struct(name, members)) FILTER (WHERE name != ''))"
    )
    layouts_df = materialise(
        aggregate_by(name_counts_df, ["folder"], columns=columns_expr)
    )
    records_df = materialise(
        _align_records(lines_df, members_df, layouts_df).sortWithinPartitions("folder")
    )
    values_df = records_df.selectExpr("folder", "posexplode(texts) AS (position, text)")
    type_rows = aggregate_by(
        values_df, ["folder", "position"], data_type=infer_narrowest_type("text")
    ).collect()
    inferred_types = {
        (folder, position): data_type for folder, position, data_type in type_rows
    }
    tables = {}
    for folder, layout in sorted(layouts_df.collect()):
        declared_types = (declared or {}).get(folder, {})
        columns = [
            TypedColumn(
                name,
                stored_as,
                declared_types.get(name)
                or inferred_types.get((folder, index), "boolean"),
                num_members,
            )
            for index, ((name, num_members), stored_as) in enumerate(
                zip(layout, _deduplicate_column_names([name for name, _ in layout]))
            )
        ]
        tables[folder] = _build_typed_table(
            records_df.filter(f"folder = {literal(folder)} AND problem IS NULL"),
            columns,
            declared_types,
        )
    return TypedFolders(tables, records_df.filter("problem IS NOT NULL").drop("texts"))


def read_typed_csv(
    spark: SparkSession, *locations: str, declared: DeclaredTypes | None = None
) -> TypedFolders:
    """Apply ``parse_typed_tables`` to the CSV files under the locations. A file's folder is its relative parent directory."""
    folder_expr = replace_matches("path", r"/?[^/]*\z")
    files_df = with_columns(
        list_files(spark, *locations), folder=folder_expr, member_name="path"
    )
    lines_df = materialise(
        as_lines(read_chunks(files_df)).select(
            "folder", *LINEAGE_COLUMNS, "line_text", "problem"
        )
    )
    tables, rejected_df = parse_typed_tables(
        lines_df.filter("problem IS NULL").drop("folder", "problem"), files_df, declared
    )
    read_errors_df = lines_df.filter("problem IS NOT NULL").withColumnRenamed(
        "line_text", "record"
    )
    return TypedFolders(tables, rejected_df.unionByName(read_errors_df))
