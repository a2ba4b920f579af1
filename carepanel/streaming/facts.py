"""Streaming quarterly sums of monthly facts, handling duplicate deliveries and late revisions."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide, row_sum
from carepanel.functions.periods import financial_quarter
from carepanel.functions.sql import struct_of
from carepanel.operators.allocation import RATIO_MEASURES
from carepanel.operators.relational import aggregate_by, with_columns
from carepanel.sources.tables import PUBLICATION_ORDER, RawTables
from carepanel.streaming.runner import run_available_now, get_sink_table

KEY = ("org_type", "org", "metric", "year", "quarter")
SCHEMA = """org_type string, org string, metric string, year int, quarter int, months int,
    numerator double, denominator double, value double"""


def aggregate_latest_by_quarter(facts: DataFrame) -> DataFrame:
    """Sum the latest published version of each month by quarter.

    Each quarter has one slot per month, so a single aggregation with fixed-size state both deduplicates and sums.
    """
    monthly_facts = with_columns(
        facts.filter("frequency = 'monthly' AND month BETWEEN 1 AND 12"),
        quarter=financial_quarter(),
    )
    version = struct_of([*PUBLICATION_ORDER, *RATIO_MEASURES])
    month_slots = {
        f"month_{slot + 1}": f"max(if(pmod(month - 1, 3) = {slot}, {version}, NULL))"
        for slot in range(3)
    }
    quarterly_sums = aggregate_by(monthly_facts, KEY, **month_slots).selectExpr(
        *KEY,
        f"{row_sum([f'int({slot} IS NOT NULL)' for slot in month_slots])} AS months",
        *(
            f"{row_sum([f'coalesce({slot}.{measure}, 0)' for slot in month_slots])} AS {measure}"
            for measure in RATIO_MEASURES
        ),
    )
    return with_columns(quarterly_sums, value=safe_divide())


def stream_revised_quarterly_sums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally upsert quarterly sums, replacing a month's earlier figures when it is revised."""
    sink = get_sink_table(spark, out_dir, "quarterly_sums", KEY, SCHEMA)
    facts = RawTables(spark, data_dir).stream("ratio_facts", files_per_batch)
    return run_available_now(aggregate_latest_by_quarter(facts), sink, sink.merge)
