"""Monthly referral totals, updated incrementally as workbooks arrive and replace or supersede earlier ones."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.operators.relational import aggregate_by, with_columns
from carepanel.plans.landing.covers import extract_cover_periods
from carepanel.plans.waits.referrals import (
    HAS_COMMISSIONER,
    select_files_by_admission_type,
    key_referral_files,
    get_latest_file_per_kind,
    read_referral_workbooks,
    extract_referral_outline,
)
from carepanel.sources.tables import RawTables
from carepanel.streaming.runner import run_available_now, get_sink_table
from carepanel.workspace import materialise

KEY = ("publisher", "year", "month", "admission_type")
SCHEMA = """publisher string, year int, month int, admission_type string, file_id bigint, orgs bigint,
    numerator double, denominator double, value double"""


def compute_workbook_totals(selected_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each row of ``select_files_by_admission_type`` to its workbook's totals across all commissioners."""
    totals = aggregate_by(
        read_referral_workbooks(
            selected_files, cells, extract_referral_outline(selected_files, cells)
        ).filter(HAS_COMMISSIONER),
        ["file_id"],
        orgs="count(*)",
        numerator="sum(numerator)",
        denominator="sum(denominator)",
    )
    files_with_totals = selected_files.join(totals, "file_id", "left").fillna(
        0, ["orgs", "numerator", "denominator"]
    )
    return with_columns(files_with_totals, value=safe_divide())


def stream_referral_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update monthly referral totals, retracting the figures of replaced and superseded files.

    The streaming state holds the latest file of each kind per publisher and month. When it changes,
    that month's admission types are recomputed, and any that no longer have a file are deleted.
    """
    raw_tables = RawTables(spark, data_dir)
    sink = get_sink_table(spark, out_dir, "referral_totals", KEY, SCHEMA)
    periods = materialise(extract_cover_periods(raw_tables["sheet_cells"]))
    latest_files = get_latest_file_per_kind(
        key_referral_files(raw_tables.stream("landed_files", files_per_batch), periods)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = compute_workbook_totals(
            materialise(select_files_by_admission_type(batch_df)),
            raw_tables["sheet_cells"],
        )
        sink.merge(totals, batch_id, deleted="file_id IS NULL")

    return run_available_now(latest_files, sink, merge_batch)
