"""Delayed discharges (patients fit to leave who remain in hospital), from workbooks with one column group per day."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide, strict_sum
from carepanel.functions.sql import literal, mapped
from carepanel.operators.headings import (
    left,
    pivot_by_role,
    strip_headings,
    up,
    up_left,
)
from carepanel.operators.relational import (
    bloom_prefilter,
    union_by_name,
    aggregate_by,
    with_columns,
)
from carepanel.operators.rollup import daily_to_monthly
from carepanel.operators.sheets import first_matching_row_expr, list_sheets
from carepanel.plans.landing.files import INBOX
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.sources.workbooks import decode_workbooks
from carepanel.workspace import new_scratch_folder

FOLDER = "discharge"
SHEET_RULE = "sheet = 'Table 2'"

# Published sheet layout. Notes of varying length precede the table, whose first date is in column 5.
FIRST_DATE_FILTER = "col_no = 5 AND content IS NOT NULL"
HEADER_LAYERS = (
    up_left("date", value="dt"),
    left("region"),
    left("org"),
    left("org_name"),
    up("measure"),
)
RATIO_ROLES = {
    "Number of patients who no longer meet the criteria to reside": "denominator",
    "Number of patients remaining in hospital who no longer meet the criteria to reside": "numerator",
}

METRIC = "Average daily proportion of patients who no longer meet the criteria to reside that remain in hospital"
MONTH_KEY = ("year", "month", "org", "org_name")


def tidy_discharge_delays(workbooks: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the ratio of patients remaining to patients fit to leave, per area row and day in ``workbooks``."""
    cells = cells.filter(SHEET_RULE)
    labelled_cells = strip_headings(
        cells,
        HEADER_LAYERS,
        list_sheets(cells, table_row=first_matching_row_expr(FIRST_DATE_FILTER)).join(
            workbooks.select("file_id"), "file_id"
        ),
        start="table_row",
        describe={"date": "date", "role": mapped("measure", RATIO_ROLES)},
        keep="role IS NOT NULL",
    )
    key_columns = ["date", "region", "org", "org_name"]
    return pivot_by_role(
        labelled_cells.filter("startswith(org, 'Q')"), key_columns
    ).selectExpr(
        "file_id",
        "row_no",
        *key_columns,
        "numerator",
        "denominator",
        f"{safe_divide()} AS value",
    )


def compute_monthly_discharge_delays(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the daily average per area and month, or null if a day's value is missing."""
    daily_delays = tidy_discharge_delays(files.filter(f"folder = '{FOLDER}'"), cells)
    return daily_to_monthly(with_columns(daily_delays, metric=literal(METRIC)))


def _aggregate_monthly_totals(parts: DataFrame) -> DataFrame:
    return aggregate_by(
        parts,
        MONTH_KEY,
        days="sum(days)",
        remaining=strict_sum("remaining"),
        fit_to_leave=strict_sum("fit_to_leave"),
    )


class DischargeStore:
    """Incremental store of monthly discharge facts that ingests each workbook exactly once.

    A single write to ``intake`` records both the ingested workbooks and their monthly deltas.
    Pending writes are then merged into ``monthly``, so a failure between the two steps loses no data.
    Only the months covered by new workbooks are rewritten.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.intake = StoredTable(spark, f"{location}/discharge_intake")
        self.monthly = StoredTable(
            spark, f"{location}/discharge_monthly", key=MONTH_KEY
        )
        self.unreadable = StoredTable(
            spark, f"{location}/discharge_unreadable", key=["file_id"]
        )

    def unseen(self, workbooks: DataFrame) -> DataFrame:
        """Return the workbooks that have not been ingested yet."""
        if not self.intake.exists():
            return workbooks
        return workbooks.join(
            self.intake.read().select("file_id"), "file_id", "left_anti"
        )

    def take_in(self, workbooks: DataFrame, cells: DataFrame) -> None:
        """Add the daily counts from ``workbooks`` to the monthly totals, skipping workbooks already ingested."""
        new_workbooks = self.unseen(workbooks.select("file_id"))
        daily_counts = tidy_discharge_delays(
            new_workbooks, bloom_prefilter(cells, new_workbooks)
        ).selectExpr(
            "year(date) AS year",
            "month(date) AS month",
            "org",
            "org_name",
            "1L AS days",
            "numerator AS remaining",
            "denominator AS fit_to_leave",
        )
        self.intake.append(
            union_by_name([new_workbooks, _aggregate_monthly_totals(daily_counts)])
        )
        pending_deltas = self.intake.added_after(self.monthly.last_number()).filter(
            "file_id IS NULL"
        )
        self.monthly.accumulate(
            _aggregate_monthly_totals(pending_deltas),
            _aggregate_monthly_totals,
            self.intake.last_number(),
        )

    def read(self) -> DataFrame:
        """Return the stored monthly totals as daily averages over ``days``."""
        daily_averages = self.monthly.read().selectExpr(
            *MONTH_KEY,
            "days",
            "remaining / days AS numerator",
            "fit_to_leave / days AS denominator",
        )
        return with_columns(daily_averages, value=safe_divide())


def discharge_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of patients fit to leave who remain in hospital, per area and day."""
    raw_tables = RawTables(spark, data_dir)
    return tidy_discharge_delays(
        raw_tables["landed_files"].filter(f"folder = '{FOLDER}'"),
        raw_tables["sheet_cells"],
    )


def discharge_delay_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daily proportion of patients fit to leave who remain in hospital, per area and month."""
    raw_tables = RawTables(spark, data_dir)
    return compute_monthly_discharge_delays(
        raw_tables["landed_files"], raw_tables["sheet_cells"]
    )


def discharge_inbox_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new discharge workbooks, including undecoded ones in the inbox, into the stored monthly facts.

    Unreadable workbooks are recorded in the stored table ``discharge_unreadable``.
    """
    raw_tables = RawTables(spark, data_dir)
    store = DischargeStore(spark, out_dir or new_scratch_folder(spark, "discharge"))
    store.take_in(
        raw_tables["landed_files"].filter(f"folder = '{FOLDER}'"),
        raw_tables["sheet_cells"],
    )
    new_inbox_files = store.unseen(
        raw_tables.files_with_content().filter(f"folder = '{INBOX}'")
    )
    decoded = decode_workbooks(new_inbox_files)
    store.unreadable.merge(decoded.unreadable)
    store.take_in(new_inbox_files, decoded.cells)
    return store.read()
