"""Raw tables and their schemas. Each table is stored at ``<data_dir>/<name>.parquet``, as a file or a directory.

Rows loaded from published CSV files are stored alongside it in ``<name>.loads``; see ``editions``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import latest_per_key
from carepanel.sources.content import with_content_columns
from carepanel.sources.editions import (
    LEDGER_TABLE,
    LEDGER_SCHEMA,
    get_current_editions,
    read_editions,
)
from carepanel.workspace import escape_glob, resolve_hadoop_path

WEEKLY_BANDS = tuple(f"gt_{week:02d}_to_{week + 1:02d}_weeks" for week in range(104))

SCHEMAS = {
    "landed_files": """file_id bigint, publisher string, folder string, file_name string, url string,
        landed_at timestamp, body binary""",
    "sheet_cells": """file_id bigint, sheet string, sheet_no int, row_no int, col_no int, data_type string,
        content string, chr string, num double, dt date""",
    "csv_lines": "file_id bigint, member_name string, line_no int, line_text string",
    "web_responses": """response_id bigint, publisher string, kind string, url string, fetched_at timestamp,
        body string""",
    "org_records": "record_id bigint, org_code string, fetched_at timestamp, body string",
    "postcodes": "postcode string, lsoa_code string",
    "unit_areas": "lsoa11cd string, lsoa11nm string, icb22cdh string",
    "unit_changes": "lsoa11cd string, lsoa21cd string",
    "absence_history": """date_text string, org_type string, org_code string, org_name string,
        fte_days_sick double, fte_days_available double, sa_rate double, loaded_at timestamp""",
    "absence_monthly": """date_text string, org_type string, org_code string, org_name string,
        fte_days_lost double, fte_days_available double, sickness_absence_rate_percent double,
        loaded_at timestamp""",
    "pathway_bands": f"""provider_org_code string, commissioner_org_code string, period_label string,
        monthyr string, pathway_type string, treatment_function_name string,
        {", ".join(f"{band} double" for band in WEEKLY_BANDS)},
        gt_104_weeks double, total double, total_all double, loaded_at timestamp""",
    "ratio_facts": """fact_id bigint, year int, month int, quarter int, org string, org_name string,
        org_type string, metric string, numerator double, denominator double, value double, frequency string,
        published_at timestamp""",
}

CSV_SOURCE_TABLES = (
    "absence_history",
    "absence_monthly",
    "pathway_bands",
    "postcodes",
    "unit_areas",
    "unit_changes",
)

# Metadata tables that the fetch, import and load jobs write alongside the raw tables.
INGESTION_SCHEMAS = {
    "failed_fetches": "url string, fetched_at timestamp, problem string",
    "file_checks": "file_id bigint, members bigint, problem string",
    "file_addresses": "file_id bigint, address string, bytes bigint, modified_at timestamp",
    LEDGER_TABLE: LEDGER_SCHEMA,
}

# The arrival timestamp column of each table that receives publications.
ARRIVAL_TIME_COLUMNS = {
    "landed_files": "landed_at",
    "absence_history": "loaded_at",
    "absence_monthly": "loaded_at",
    "pathway_bands": "loaded_at",
    "ratio_facts": "published_at",
}

# Sort keys for selecting the latest delivery: timestamp first, with the ID as a tiebreaker.
LANDING_ORDER = ("landed_at", "file_id")
PUBLICATION_ORDER = ("published_at", "fact_id")


class RawTables:
    """Access to the raw tables in a data directory by name, e.g. ``raw["sheet_cells"]``.

    If ``before`` is set, publications that arrived at or after that time are filtered out, which reproduces
    the input of an earlier run. Lookup tables and organisation directory records are never filtered.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, before: datetime | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.before = before
        self._opened: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @staticmethod
    def schema(name: str) -> str:
        return (SCHEMAS | INGESTION_SCHEMAS)[name]

    def loads_location(self, name: str) -> str:
        return f"{self.data_dir}/{name}.loads"

    def _exists(self, location: str) -> bool:
        file_system, path = resolve_hadoop_path(self.spark, location)
        return file_system.exists(path)

    def has(self, name: str) -> bool:
        return self._exists(self.location(name))

    def has_loads(self, name: str) -> bool:
        return name in CSV_SOURCE_TABLES and self._exists(self.loads_location(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(self.schema(name))
            df = (
                self.current(name)
                if self.has_loads(name)
                else reader.parquet(self.location(name))
            )
            if self.before and name in ARRIVAL_TIME_COLUMNS:
                df = df.filter(
                    f"{ARRIVAL_TIME_COLUMNS[name]} < TIMESTAMP '{self.before.isoformat()}'"
                )
            self._opened[name] = df
        return self._opened[name]

    def current(self, name: str) -> DataFrame:
        """Read a fresh snapshot of a table, for jobs that append to it. It is empty if the table doesn't exist yet."""
        df = self.spark.read.schema(self.schema(name)).parquet(
            *([self.location(name)] if self.has(name) else [])
        )
        return (
            df.unionByName(self.loaded_rows(name, self.editions()))
            if self.has_loads(name)
            else df
        )

    def editions(self) -> DataFrame:
        """Return the current edition of each loaded CSV file."""
        return get_current_editions(self.current(LEDGER_TABLE))

    def loaded_records(self, name: str, editions_df: DataFrame) -> DataFrame:
        """Return all records in the given editions of a table's files, with their load metadata."""
        return read_editions(
            editions_df.filter(f"source = '{name}'"),
            self.loads_location(name),
            SCHEMAS[name],
        )

    def loaded_rows(self, name: str, editions_df: DataFrame) -> DataFrame:
        """Return the valid rows that the given editions contribute to a table."""
        columns = (column.split()[0] for column in SCHEMAS[name].split(","))
        return (
            self.loaded_records(name, editions_df)
            .filter("problem IS NULL")
            .select(*columns)
        )

    def files_with_content(self) -> DataFrame:
        """Return ``landed_files``, with the address of each file imported from a directory and not since overwritten."""
        if not self.has("file_addresses"):
            return with_content_columns(self["landed_files"])
        addresses_df = latest_per_key(
            self["file_addresses"], ["address"], ["modified_at"]
        )
        return self["landed_files"].join(
            latest_per_key(addresses_df, ["file_id"], ["modified_at", "address"]),
            "file_id",
            "left",
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        # By default, Spark skips new files that are more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(self.schema(name)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob pattern also matches a single-file table.
        return reader.parquet(f"{escape_glob(self.data_dir)}/{{{name}.parquet}}")
