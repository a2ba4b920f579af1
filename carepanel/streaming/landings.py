"""A ledger of landed files, deduplicated by publisher, folder and file name."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import aggregate_by
from carepanel.sources.tables import RawTables
from carepanel.streaming.runner import run_available_now, get_sink_table

KEY = ("publisher", "folder", "file_name")
SCHEMA = "publisher string, folder string, file_name string, file_id bigint, url string, bytes bigint, skipped bigint"


def deduplicate_landings(files: DataFrame) -> DataFrame:
    """Return the earliest landing for each key, with the number of duplicates in ``skipped``."""
    landings = files.selectExpr(
        *KEY,
        "struct(landed_at, file_id, url, bigint(length(body)) AS bytes) AS landing"
    )
    deduplicated_df = aggregate_by(
        landings, KEY, earliest="min(landing)", skipped="count(*) - 1"
    )
    return deduplicated_df.selectExpr(
        *KEY, "earliest.file_id", "earliest.url", "earliest.bytes", "skipped"
    )


def stream_new_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest landed files, deduplicating by key and counting the skipped duplicates."""
    sink = get_sink_table(spark, out_dir, "landing_ledger", KEY, SCHEMA)
    files = RawTables(spark, data_dir).stream("landed_files", files_per_batch)
    return run_available_now(deduplicate_landings(files), sink, sink.merge)
