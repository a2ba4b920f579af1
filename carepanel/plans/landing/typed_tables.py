"""Load landed CSV files and archive members with arbitrary schemas into one typed table per folder."""

from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.sql import literal
from carepanel.operators.relational import union_by_name, with_columns
from carepanel.sources.archives import files_to_lines
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.sources.typed import DeclaredTypes, TypedColumn, parse_typed_tables
from carepanel.workspace import run_concurrently, new_scratch_folder

_CATALOGUE_SCHEMA = pa.schema(
    dict.fromkeys(("folder", "column_name", "stored_as", "data_type"), pa.string())
    | {"members": pa.int64()}
)
_EMPTY_PROFILE = {"filled": "0L", "nulls": "0L", "total": "0D"}

# SQL template for the value summed into a column's profile total, by data type.
_TOTAL_EXPR_BY_TYPE = {
    "boolean": "int({})",
    "int": "{}",
    "double": "{}",
    "string": "length({})",
}


def get_typed_table(spark: SparkSession, out_dir: str, folder: str) -> StoredTable:
    """Return the stored typed table for a folder."""
    return StoredTable(spark, f"{out_dir}/typed/folder-{quote(folder, safe='')}")


def profile_columns(df: DataFrame, columns: list[TypedColumn]) -> DataFrame:
    """Profile each column: stored type, non-null and null counts, and the sum of numbers, true values or text lengths."""
    aliases_and_types = {
        name: (f"column_{position}", data_type)
        for position, (name, data_type) in enumerate(df.dtypes)
    }

    def build_profile_expr(column: TypedColumn) -> str:
        alias, data_type = aliases_and_types[column.stored_as]
        return f"""struct({literal(column.name)} AS column_name, '{data_type}' AS data_type,
            {column.members}L AS members, count({alias}) AS filled, count(*) - count({alias}) AS nulls,
            double(coalesce(sum({_TOTAL_EXPR_BY_TYPE[data_type].format(alias)}), 0)) AS total)"""

    aliased_df = df.toDF(*(alias for alias, _ in aliases_and_types.values()))
    return aliased_df.selectExpr(
        f"array({', '.join(map(build_profile_expr, columns))}) AS profiles"
    ).selectExpr("inline(profiles)")


def typed_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    declared: DeclaredTypes | None = None,
) -> DataFrame:
    """Write the landed CSV files and archive members to one typed table per folder, and profile its columns.

    Archives that have no ``csv_lines`` yet are extracted. ``declared`` overrides type inference by folder and
    column. Alongside the typed tables (see ``get_typed_table``), ``typed_columns`` lists their columns,
    ``records_set_aside`` and ``unreadable_archives`` list the rejected input, and ``misfit_values`` lists
    values that don't match their declared type.
    """
    raw, out_dir = RawTables(spark, data_dir), out_dir or new_scratch_folder(
        spark, "typed"
    )
    archives = raw.files_with_content().filter("endswith(file_name, 'zip')")
    extracted = files_to_lines(
        archives.join(
            raw["csv_lines"].select("file_id").distinct(), "file_id", "left_anti"
        )
    )
    tables, quarantined = parse_typed_tables(
        union_by_name([raw["csv_lines"], extracted.lines]),
        raw["landed_files"],
        declared,
    )

    catalogue_rows = [
        dict(zip(_CATALOGUE_SCHEMA.names, (name, *column)))
        for name in tables
        for column in tables[name].columns
    ]
    catalogue = spark.createDataFrame(
        pa.Table.from_pylist(catalogue_rows, _CATALOGUE_SCHEMA)
    ).coalesce(1)
    reports = {
        "typed_columns": catalogue,
        "records_set_aside": quarantined,
        "unreadable_archives": extracted.unreadable,
    }
    if tables:
        reports["misfit_values"] = union_by_name(
            with_columns(tables[name].misfits, folder=literal(name)) for name in tables
        )
    written_dfs = run_concurrently(
        spark,
        *(
            partial(get_typed_table(spark, out_dir, name).replace, table.rows)
            for name, table in tables.items()
        ),
        *(
            partial(StoredTable(spark, f"{out_dir}/{name}").replace, df)
            for name, df in reports.items()
        ),
    )
    profiles = [
        with_columns(profile_columns(df, table.columns), folder=literal(name))
        for (name, table), df in zip(tables.items(), written_dfs)
        if table.columns
    ]
    return union_by_name(
        [
            with_columns(catalogue.drop("stored_as").filter("false"), **_EMPTY_PROFILE),
            *profiles,
        ]
    )
