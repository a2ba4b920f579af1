"""Monthly sickness absence per area, updated incrementally as returns arrive."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.operators.relational import union_by_name, aggregate_by, with_columns
from carepanel.plans.capacity.absence import (
    provider_absence_by_area,
    tidy_monthly_return,
)
from carepanel.plans.organisations.bridge import materialise_bridge
from carepanel.sources.tables import RawTables
from carepanel.streaming.changes import net_sum, get_signed_deltas, read_change_stream
from carepanel.streaming.runner import run_available_now, get_sink_table

KEY = ("year", "month", "org", "metric")
SCHEMA = """year int, month int, org string, metric string, numerator double, denominator double, returns double,
    value double"""

# ``returns`` is the source row count weighted by area share, so an aggregate can be deleted once all its rows are retracted.
_MEASURES = ("numerator", "denominator", "returns")


def _aggregate_deltas(parts: DataFrame) -> DataFrame:
    return with_columns(
        aggregate_by(parts, KEY, **{name: net_sum(name) for name in _MEASURES}),
        value=safe_divide(),
    )


def stream_absence_by_area(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bridge_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update monthly absence per area and organisation type as monthly returns arrive.

    Each micro-batch is apportioned to areas through the bridge table, as in the quarterly job, and added to
    the stored totals. When a file is republished, its previous edition is subtracted from them.
    """
    raw = RawTables(spark, data_dir)
    sink_table = get_sink_table(spark, out_dir, "absence_by_area", KEY, SCHEMA)
    bridge_df = materialise_bridge(raw, bridge_dir)

    def compute_area_deltas(sign: int, df: DataFrame) -> DataFrame:
        area_df = provider_absence_by_area(
            with_columns(tidy_monthly_return(df), returns="1D"), bridge_df, _MEASURES
        )
        return with_columns(area_df, **{name: f"{sign} * {name}" for name in _MEASURES})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = union_by_name(
            compute_area_deltas(*signed_delta)
            for signed_delta in get_signed_deltas(raw, "absence_monthly", batch_df)
        )
        sink_table.accumulate(
            _aggregate_deltas(deltas_df),
            _aggregate_deltas,
            batch_id,
            deleted="returns = 0",
        )

    return run_available_now(
        read_change_stream(raw, "absence_monthly", files_per_batch),
        sink_table,
        process_batch,
    ).drop("returns")
