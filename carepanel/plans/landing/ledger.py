"""Manage loads of published CSV files: dry-run status, load history and rollback."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.sql import literal
from carepanel.operators.relational import (
    null_safe_join,
    union_by_name,
    aggregate_by,
    with_columns,
)
from carepanel.operators.skew import join_salted
from carepanel.plans.landing.returns import (
    METADATA_UNCHANGED,
    append_to_ledger,
    join_files_with_ledger,
    period_changes_since,
)
from carepanel.sources.deliveries import finish_deliveries
from carepanel.sources.editions import EDITION_KEY, LEDGER_TABLE, build_rollback_entries
from carepanel.sources.listing import with_digests
from carepanel.sources.tables import CSV_SOURCE_TABLES, RawTables
from carepanel.workspace import resolve_hadoop_path, materialise

_STATUS_EXPR = """CASE WHEN source IS NULL THEN 'no_table' WHEN address IS NULL THEN 'gone'
    WHEN known.digest IS NULL THEN 'new' WHEN digest != known.digest THEN 'changed' ELSE 'unchanged' END"""

_FILE_WINDOW = "OVER (PARTITION BY path ORDER BY entry_no)"
_CHANGE_TYPE_EXPR = f"""CASE WHEN digest IS NULL THEN 'withdrawn' WHEN digest = lag(digest) {_FILE_WINDOW} THEN 'undone'
    WHEN replaces IS NULL THEN 'added' ELSE 'replaced' END"""


def csv_folder_status(
    spark: SparkSession, data_dir: str, landing_dir: str, verify: bool = False
) -> DataFrame:
    """Compare each published CSV file with its loaded version, without loading anything.

    ``status`` is ``new``, ``changed``, ``unchanged``, ``gone`` or ``no_table``. ``copy_of`` names an identical
    file for the same table, preferring one that is already loaded. Loading both would duplicate every row.
    """
    files = join_files_with_ledger(RawTables(spark, data_dir), landing_dir)
    needs_digest = f"source IS NOT NULL AND address IS NOT NULL AND ({verify} OR NOT {METADATA_UNCHANGED})"
    skipped_files = with_columns(
        files.filter(f"NOT ({needs_digest})"), digest="known.digest"
    )
    hashed_files = materialise(
        union_by_name([with_digests(files.filter(needs_digest)), skipped_files])
    )
    content_key = ["source", "digest"]
    originals = aggregate_by(
        hashed_files.dropna(subset="digest"),
        content_key,
        original="min(struct(isnull(known.digest), path))",
    )
    return join_salted(hashed_files, originals, content_key).selectExpr(
        "source",
        "path",
        f"{_STATUS_EXPR} AS status",
        "bytes",
        "nullif(original.path, path) AS copy_of",
    )


def csv_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each CSV file: ``added``, ``replaced``, ``withdrawn`` or ``undone``.

    ``load_id`` identifies the load holding the file's rows after the change. Current versions also have counts of
    valid (``records``) and quarantined (``set_aside``) records, which help detect truncated files and error pages.
    """
    raw = RawTables(spark, data_dir)
    entries = raw.current(LEDGER_TABLE).filter("is_new")
    current_versions = materialise(raw.editions())
    history = with_columns(
        entries,
        change=_CHANGE_TYPE_EXPR,
        is_current=f"isnull(lead(entry_no) {_FILE_WINDOW})",
    )
    records = union_by_name(
        raw.loaded_records(table, current_versions).select(*EDITION_KEY, "problem")
        for table in CSV_SOURCE_TABLES
    )
    counts = aggregate_by(
        records,
        EDITION_KEY,
        records="count_if(problem IS NULL)",
        set_aside="count(problem)",
    )
    count_exprs = (
        f"if(is_current, coalesce({name}, 0), NULL) AS {name}"
        for name in ("records", "set_aside")
    )
    history_columns = "source", "path", "entry_no", "change", "load_id", "is_current"
    return null_safe_join(history, counts, EDITION_KEY).selectExpr(
        *history_columns, *count_exprs
    )


def csv_load_undo(spark: SparkSession, data_dir: str, load_id: str) -> DataFrame:
    """Roll back a CSV load by restoring the file versions it replaced, and report the changes per file and period.

    Rows from files that the load added are removed. Files republished or withdrawn since then are unaffected.
    The rollback is idempotent and doesn't parse or rewrite any data. A rolled-back file isn't reloaded until
    its content changes. If the data of a previous version has been deleted, nothing is rolled back.
    """
    raw = RawTables(spark, data_dir)
    load_filter = f"load_id = {literal(load_id)}"
    finish_deliveries(raw)
    ledger = raw.current(LEDGER_TABLE)
    versions_before = materialise(raw.editions())
    if ledger.filter(load_filter).isEmpty():
        raise ValueError(f"There is no load {load_id}; csv_load_history lists them.")
    entries = materialise(
        build_rollback_entries(ledger, versions_before.filter(load_filter))
    )
    for table, previous_load_id in (
        entries.select("source", "load_id").dropna().distinct().collect()
    ):
        file_system, folder = resolve_hadoop_path(
            spark, f"{raw.loads_location(table)}/{previous_load_id}"
        )
        if not file_system.exists(folder):
            raise FileNotFoundError(
                f"The load can't be undone, since the rows that it replaced are gone: {folder}"
            )
    if not entries.isEmpty():
        append_to_ledger(raw, entries)
    return period_changes_since(raw, versions_before)
