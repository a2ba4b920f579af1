"""Attended appointments by time since booking, from archives with one CSV member per month."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.delimited import match_column_by_name
from carepanel.functions.measures import safe_divide, strict_sum
from carepanel.functions.periods import parse_month_abbreviation
from carepanel.functions.text import parse_bigint
from carepanel.operators.recode import to_current_areas
from carepanel.operators.relational import (
    earliest,
    null_safe_join,
    aggregate_by,
    with_columns,
)
from carepanel.operators.skew import join_salted
from carepanel.plans.geography.recoding import planning_area_lookups
from carepanel.sources.archives import read_members, without_unreadable
from carepanel.sources.csv_tables import CsvTable
from carepanel.sources.delimited import MEMBER_KEY
from carepanel.sources.tables import LANDING_ORDER, RawTables
from carepanel.workspace import run_concurrently, materialise, new_scratch_folder

MONTH_FILE_PATTERN = r"[A-Za-z]{3}_[0-9]{2}\.csv"

# Column aliases across schema versions. Early files have no status column and list attended appointments only.
STATUS_COLUMNS = ("APPT_STATUS", "APPOINTMENT_STATUS")
COLUMNS = {
    "area_code": match_column_by_name("STP_ONS_CODE", "ICB_ONS_CODE", "STP_CODE"),
    "wait_band": match_column_by_name("TIME_BETWEEN_BOOK_AND_APPT"),
    "appointments": match_column_by_name("COUNT_OF_APPOINTMENTS"),
    **{name: match_column_by_name(name) for name in STATUS_COLUMNS},
}

SUMMARY_SCHEMA = """publisher string, month_file string, area_code string, wait_band string,
    appointments bigint, file_id bigint"""


def summarise_months(
    archives: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Sum attended appointments per publisher, month, area and wait band, skipping months in ``existing``.

    Later archives restate earlier months, so each month is deduplicated to the earliest-landed
    archive member that has attended appointments.
    """
    skip_expr = "NULL"
    if existing is not None:
        existing_months = aggregate_by(
            existing, ["publisher"], saved_months="collect_set(month_file)"
        )
        archives = join_salted(archives, existing_months, ["publisher"])
        skip_expr = "saved_months"
    is_attended = " AND ".join(
        f"(position.{name} IS NULL OR {name} = 'Attended')" for name in STATUS_COLUMNS
    )
    records = read_members(archives, MONTH_FILE_PATTERN, COLUMNS, skip_expr).filter(
        f"problem IS NOT NULL OR ({is_attended})"
    )
    parsed = with_columns(
        records, month_file="member_key", appointments=parse_bigint("appointments")
    )
    group_keys = [*MEMBER_KEY, "problem", "month_file", "area_code", "wait_band"]
    summaries, _ = without_unreadable(
        aggregate_by(parsed, group_keys, appointments=strict_sum("appointments"))
    )
    archive_metadata = archives.select("publisher", *LANDING_ORDER)
    members = null_safe_join(
        summaries.select(*MEMBER_KEY, "month_file"),
        archive_metadata,
        ["file_id"],
        "inner",
    )
    earliest_members = earliest(
        members, ["publisher", "month_file"], [*LANDING_ORDER, "member_name"]
    )
    return null_safe_join(
        summaries,
        earliest_members.select("publisher", *MEMBER_KEY),
        MEMBER_KEY,
        "inner",
    ).select(
        "publisher", "month_file", "area_code", "wait_band", "appointments", "file_id"
    )


def compute_wait_band_shares(
    summaries: DataFrame, codes: DataFrame, shares: DataFrame
) -> DataFrame:
    """Map the monthly summaries to current areas and compute each wait band's share of the area's monthly total."""
    facts = summaries.selectExpr(
        "2000 + int(substring(month_file, 5, 2)) AS year",
        f"{parse_month_abbreviation('left(month_file, 3)')} AS month",
        "area_code AS org",
        "wait_band",
        "double(appointments) AS numerator",
        "double(NULL) AS denominator",
    )
    recoded = to_current_areas(
        facts, "stp", codes, shares, retain=["month", "wait_band"]
    )
    band_totals = aggregate_by(
        recoded,
        ["year", "month", "org", "wait_band"],
        appointments=strict_sum("numerator"),
    )
    return with_columns(
        band_totals,
        share=safe_divide(
            "appointments", "sum(appointments) OVER (PARTITION BY year, month, org)"
        ),
    )


def appointment_waits_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a CSV summary partition for each publisher and month not yet ingested, and return the full table."""
    location = (
        f"{out_dir or new_scratch_folder(spark, 'appointments')}/appointment_waits"
    )
    table = CsvTable(
        spark, location, SUMMARY_SCHEMA, partition_by=["publisher", "month_file"]
    )
    archives = (
        RawTables(spark, data_dir)
        .files_with_content()
        .filter("folder = 'appointments'")
    )
    summaries = summarise_months(archives, table.read() if table.exists() else None)
    table.append(summaries)
    return table.read()


def appointment_wait_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the share of attended appointments in each wait band, per current area and month."""
    summaries, lookups = run_concurrently(
        spark,
        # Materialise because mapping to areas takes several passes, each of which would rescan every CSV file.
        lambda: materialise(appointment_waits_ingest(spark, data_dir, out_dir)),
        lambda: planning_area_lookups(RawTables(spark, data_dir)),
    )
    return compute_wait_band_shares(summaries, *lookups)
