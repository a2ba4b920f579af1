"""Versioned storage for rows loaded from published CSV files. Only each file's current edition is read.

Publishers reissue cumulative files under the same names. Each load is therefore written to its own
directory, ``<table>.loads/<load_id>``, and the ``loaded_csv_files`` ledger maps each file edition to its
load. A single append to the ledger commits a load's rows and retracts the rows they replace, so readers
always see exactly one edition and never see an interrupted load. Data is never rewritten. Directories
that the ledger no longer references are not read and can be cleaned up by a retention policy.
"""

from pyspark.sql import DataFrame

from carepanel.operators.relational import (
    earliest,
    null_safe_join,
    latest_per_key,
    union_by_name,
    aggregate_by,
    with_columns,
)
from carepanel.operators.skew import join_salted

LEDGER_TABLE = "loaded_csv_files"
EDITION_KEY = ["load_id", "path"]

# An entry is written whenever a file's size or modification time changes. If the content is unchanged, it
# references the same edition. Otherwise ``is_new`` is set and ``replaces`` holds the previous edition's load ID.
# A null ``load_id`` means the file contributes no rows, and null ``bytes`` marks the file as deleted.
LEDGER_SCHEMA = """source string, path string, entry_no int, bytes bigint, modified_at timestamp, digest string,
    load_id string, files_in_load bigint, is_new boolean, replaces string"""

# Per-record metadata that a load stores alongside the table's own columns.
RECORD_METADATA_SCHEMA = """load_id string, path string, line_no bigint, problem string, record string,
    unreadable array<struct<column_name string, text string>>"""


def get_current_editions(ledger_df: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each file."""
    return latest_per_key(ledger_df, ["path"], ["entry_no"])


def compute_net_changes(entries_df: DataFrame) -> DataFrame:
    """Return the editions that new entries add (``sign`` 1) or retract (-1), excluding those that cancel out."""
    added_df = entries_df.selectExpr(
        "source", *EDITION_KEY, "files_in_load", "1 AS sign"
    )
    retracted_df = entries_df.selectExpr(
        "source", "replaces AS load_id", "path", "-1 AS sign"
    )
    net_df = aggregate_by(
        union_by_name([added_df, retracted_df]),
        ["source", *EDITION_KEY],
        files_in_load="max(files_in_load)",
        sign="sum(sign)",
    )
    return net_df.filter("load_id IS NOT NULL AND sign != 0")


def build_rollback_entries(ledger_df: DataFrame, rollback_df: DataFrame) -> DataFrame:
    """Build ledger entries that revert the given current editions to the ones they replaced when loaded.

    Each entry keeps the rolled-back file's size, modification time and digest, so it isn't reloaded until it changes.
    """
    first_entries_df = earliest(
        ledger_df.filter("load_id IS NOT NULL"), EDITION_KEY, ["entry_no"]
    )
    with_previous_df = null_safe_join(
        rollback_df.drop("files_in_load"),
        first_entries_df.selectExpr(*EDITION_KEY, "replaces AS earlier"),
        EDITION_KEY,
    )
    reverted_df = with_columns(
        with_previous_df,
        entry_no="entry_no + 1",
        is_new="true",
        replaces="load_id",
        load_id="earlier",
    )
    return null_safe_join(
        reverted_df.drop("earlier"),
        first_entries_df.select(*EDITION_KEY, "files_in_load"),
        EDITION_KEY,
    )


def read_editions(editions_df: DataFrame, loads_dir: str, schema: str) -> DataFrame:
    """Read all records of the given editions, including malformed ones, from a table's loads directory.

    A join is only needed for loads where just a subset of the files is requested.
    """
    editions_df = editions_df.filter("load_id IS NOT NULL")
    loads = aggregate_by(
        editions_df, ["load_id"], is_whole="count(*) <=> max(files_in_load)"
    ).collect()

    def read_loads(is_whole: bool) -> DataFrame:
        load_dirs = [
            f"{loads_dir}/{load.load_id}" for load in loads if load.is_whole == is_whole
        ]
        return editions_df.sparkSession.read.schema(
            f"{schema}, {RECORD_METADATA_SCHEMA}"
        ).parquet(*load_dirs)

    if all(load.is_whole for load in loads):
        return read_loads(True)
    return read_loads(True).unionByName(
        join_salted(
            read_loads(False), editions_df.select(EDITION_KEY), EDITION_KEY, "left_semi"
        )
    )
