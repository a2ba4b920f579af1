"""Incrementally load the statistical returns, extracts and lookups that are published as CSV."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import lenient_sum
from carepanel.functions.sql import mapped, is_in
from carepanel.functions.text import extract_first_match, replace_matches
from carepanel.operators.relational import (
    union_by_name,
    aggregate_by,
    default_partition_count,
    estimate_partitions_from_stats,
    estimate_partitions_from_scan,
    with_columns,
)
from carepanel.operators.skew import join_salted
from carepanel.sources.deliveries import deliver, finish_deliveries
from carepanel.sources.editions import EDITION_KEY, LEDGER_TABLE
from carepanel.sources.listing import list_files, with_digests
from carepanel.sources.published import get_published_columns, read_published_files
from carepanel.sources.tables import ARRIVAL_TIME_COLUMNS, CSV_SOURCE_TABLES, RawTables
from carepanel.workspace import run_concurrently, materialise

log = logging.getLogger(__name__)

BATCH_MONTH_EXPR = (
    "date_format(convert_timezone(current_timezone(), 'UTC', loaded_at), 'yyyy-MM')"
)

# For each statistical return, the period column and the measure summed as a control total per period.
PERIODS_AND_MEASURES = {
    "absence_history": ("date_text", "fte_days_available"),
    "absence_monthly": ("date_text", "fte_days_available"),
    "pathway_bands": ("monthyr", "total"),
}

METADATA_UNCHANGED = "(bytes <=> known.bytes AND modified_at <=> known.modified_at)"

_TABLE_IN_PATH = extract_first_match(
    "path", r"\A([^/.]+)(?:/|\.csv(?:\.(?:gz|bz2|zst))?\z)", 1
)
_NEEDS_LOAD = "is_new AND address IS NOT NULL"
_BATCH_IN_PATH = extract_first_match(
    "path", "(?<![0-9])[0-9]{4}-(?:0[1-9]|1[0-2])(?![0-9])"
)


def join_files_with_ledger(raw: RawTables, root: str) -> DataFrame:
    """Full outer join the file listing with the ledger on ``path``, with the latest ledger entry as ``known``.

    ``source`` is null for files that match no table, and ``address`` is null for files missing from the folder.
    """
    table_expr = (
        f"if({is_in(_TABLE_IN_PATH, CSV_SOURCE_TABLES)}, {_TABLE_IN_PATH}, NULL)"
    )
    joined = list_files(raw.spark, root).join(
        raw.editions().selectExpr("path", "struct(*) AS known"), "path", "full"
    )
    return materialise(
        with_columns(joined, source=table_expr).filter(
            "address IS NOT NULL OR known.bytes IS NOT NULL"
        )
    )


def _find_changed_files(
    raw: RawTables, root: str, verify: bool, withdraw_missing: bool
) -> DataFrame:
    """Return the files that need a new ledger entry with their ``digest``, which is null for files to withdraw."""
    files = join_files_with_ledger(raw, root)
    unmatched_count, example_path = (
        files.filter("source IS NULL").selectExpr("count(*)", "min(path)").first()
    )
    if unmatched_count:
        log.warning(
            "%d files in %s, such as %s, belong to no table and aren't loaded.",
            unmatched_count,
            root,
            example_path,
        )
    present_files = files.filter("source IS NOT NULL AND address IS NOT NULL")
    hashed_files = with_digests(
        present_files.filter(f"{verify} OR NOT {METADATA_UNCHANGED}")
    )
    missing_files = files.filter("address IS NULL").join(
        present_files.select("source").distinct(), "source", "left_semi"
    )
    return (
        union_by_name([hashed_files, missing_files])
        if withdraw_missing
        else hashed_files
    )


def _write_load(raw: RawTables, table: str, files: DataFrame, load_id: str) -> None:
    loaded_at = (
        f"coalesce(timestamp({_BATCH_IN_PATH} || '-01T00:00:00Z'), current_timestamp())"
    )
    table_files = files.filter(f"{_NEEDS_LOAD} AND source = '{table}'")
    listing = table_files.select("file_id", "path", "address", "bytes", "modified_at")
    records = with_columns(
        read_published_files(listing, table),
        loaded_at=loaded_at,
        load_id=f"'{load_id}'",
    )
    records.write.parquet(f"{raw.loads_location(table)}/{load_id}")


def append_to_ledger(raw: RawTables, entries: DataFrame) -> None:
    """Append entries to the ledger atomically, coalescing them to one file so that a single move commits them."""
    deliver(raw, {LEDGER_TABLE: entries.coalesce(1)})


def load_published_files(
    raw: RawTables, root: str, verify: bool = False, withdraw_missing: bool = False
) -> None:
    """Incrementally load each raw table from ``<root>/<table>.csv`` and all CSV files under ``<root>/<table>/``.

    New files are appended, and changed files replace their previously loaded rows. Files with unchanged size and
    modification time aren't read unless ``verify`` is set, and files with an unchanged digest aren't parsed.
    Each run is atomic: an interrupted run commits all of its changes or none.

    Rows from missing files are retained, so renaming a file duplicates its rows. ``withdraw_missing`` removes
    those rows, unless all of the table's files are missing, which more likely indicates a failed folder copy.

    ``loaded_at`` is the start of the month in the file's path (e.g. ``2022-04``), or else the current time.
    ``csv_load_problems`` lists quarantined records and unparseable numbers.
    """
    finish_deliveries(raw)
    changed_files = _find_changed_files(raw, root, verify, withdraw_missing)
    files = materialise(
        with_columns(changed_files, is_new="NOT digest <=> known.digest")
    )
    load_id = uuid.uuid4().hex
    if not (
        new_file_counts := dict(
            aggregate_by(files, ["source"], files=f"count_if({_NEEDS_LOAD})").collect()
        )
    ):
        return
    run_concurrently(
        raw.spark,
        *(
            partial(_write_load, raw, name, files, load_id)
            for name in new_file_counts
            if new_file_counts[name]
        ),
    )
    entries = with_columns(
        files,
        entry_no="coalesce(known.entry_no, 0) + 1",
        load_id=f"CASE WHEN {_NEEDS_LOAD} THEN '{load_id}' WHEN NOT is_new THEN known.load_id END",
        files_in_load=f"if(is_new, {mapped('source', new_file_counts)}, known.files_in_load)",
        replaces="if(is_new, known.load_id, NULL)",
    )
    append_to_ledger(raw, entries)


def profile_batches(df: DataFrame, source: str) -> DataFrame:
    """Profile each column per load month: row, non-null and multiline counts, and the sum or total text length."""

    def build_profile_expr(name: str, is_text: bool) -> str:
        multiline = f"count_if(contains({name}, '\\n'))" if is_text else "0L"
        total = f"double(coalesce(sum({f'length({name})' if is_text else name}), 0))"
        counts = (
            f"count(*) AS records, count({name}) AS filled, {multiline} AS multiline"
        )
        return f"struct('{name}' AS column_name, {counts}, {total} AS total)"

    profile_exprs = ", ".join(
        build_profile_expr(name, dtype == "string")
        for name, dtype in df.dtypes
        if name != "loaded_at"
    )
    batches = aggregate_by(
        with_columns(df, batch=BATCH_MONTH_EXPR),
        ["batch"],
        profiles=f"array({profile_exprs})",
    )
    return batches.selectExpr(f"'{source}' AS source", "batch", "inline(profiles)")


def _diff_file_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of file versions. ``sign`` is 1 for added, -1 for removed and 0 for unchanged versions."""
    signed = union_by_name(
        [with_columns(before, sign="-1"), with_columns(after, sign="1")]
    )
    editions = aggregate_by(
        signed, ["source", *EDITION_KEY, "files_in_load"], sign="sum(sign)"
    )
    return with_columns(editions, is_replaced="min(sign) OVER (PARTITION BY path) < 0")


def period_changes(raw: RawTables, table: str, editions: DataFrame) -> DataFrame:
    """Return the current row count, measure total, and rows ``added`` and ``withdrawn`` per file and period.

    Only the old and new versions of a replaced file are diffed row by row. Duplicate rows are counted individually.
    """
    period, measure = PERIODS_AND_MEASURES[table]
    records = raw.loaded_records(table, editions).filter("problem IS NULL")
    signed_rows = join_salted(
        records,
        editions.select(*EDITION_KEY, "sign", "is_replaced"),
        EDITION_KEY,
        "inner",
    )
    current_rows = with_columns(
        signed_rows.filter("sign >= 0"),
        net="if(is_replaced, 0, sign)",
        is_stored="true",
    )
    # Nearly all rows in a file version are distinct, so partial aggregation before the shuffle would only waste memory.
    row_key = ["path", *get_published_columns(table)]
    replaced = signed_rows.filter("is_replaced").select(*row_key, "sign")
    num_partitions = max(
        default_partition_count(raw.spark),
        estimate_partitions_from_stats(replaced),
        estimate_partitions_from_scan(replaced),
    )
    row_diffs = aggregate_by(
        replaced.repartition(num_partitions, *row_key), row_key, net="sum(sign)"
    )
    periods = aggregate_by(
        union_by_name(
            [current_rows, row_diffs.filter("net != 0").select("path", period, "net")]
        ),
        ["path", period],
        records="count(is_stored)",
        measure_sum=lenient_sum(measure),
        added="sum(greatest(net, 0))",
        withdrawn="sum(greatest(-net, 0))",
    )
    key_exprs = (
        f"'{table}' AS source",
        f"{replace_matches('path', f'^{table}/')} AS file_name",
        f"{period} AS period",
    )
    return periods.selectExpr(*key_exprs, *periods.columns[2:])


def period_changes_since(raw: RawTables, before: DataFrame) -> DataFrame:
    """Compute ``period_changes`` for all statistical returns between the ``before`` and current file versions."""
    editions = materialise(_diff_file_versions(before, raw.editions()))
    report_tasks = (
        partial(period_changes, raw, name, editions) for name in PERIODS_AND_MEASURES
    )
    return union_by_name(run_concurrently(raw.spark, *report_tasks))


def published_csv_load(
    spark: SparkSession, data_dir: str, landing_dir: str
) -> DataFrame:
    """Load the CSV files at ``<landing_dir>/<table>/`` into the raw tables, and profile each monthly batch."""
    raw = RawTables(spark, data_dir)
    load_published_files(raw, landing_dir)
    return union_by_name(
        profile_batches(raw.current(table), table)
        for table in CSV_SOURCE_TABLES
        if table in ARRIVAL_TIME_COLUMNS
    )


def republished_csv_refresh(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    verify: bool = False,
    withdraw_missing: bool = False,
) -> DataFrame:
    """Load new and republished CSV files into the raw tables, and report the changes per file and period."""
    raw = RawTables(spark, data_dir)
    before = materialise(raw.editions())
    load_published_files(raw, landing_dir, verify, withdraw_missing)
    return period_changes_since(raw, before)


def csv_load_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarantined records of the current CSV files and the unparseable numbers that were loaded as null."""
    raw = RawTables(spark, data_dir)
    editions = materialise(raw.editions())
    raw_record_expr = "array(struct(string(NULL) AS column_name, record AS text))"
    problem_exprs = (
        f"inline(if(problem IS NULL, unreadable, {raw_record_expr}))",
        "coalesce(problem, 'not a number') AS problem",
    )
    return union_by_name(
        raw.loaded_records(table, editions).selectExpr(
            f"'{table}' AS source", "path", "line_no", *problem_exprs
        )
        for table in CSV_SOURCE_TABLES
    )
