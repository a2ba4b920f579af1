"""Each provider's completed pathways indexed to its baseline, updated incrementally as the extract arrives."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.baseline import index_to_baseline
from carepanel.operators.relational import null_safe_join, union_by_name, aggregate_by
from carepanel.plans.waits.pathways import (
    BASELINE_QUARTER,
    BASELINE_YEAR,
    IS_COMPLETED,
    key_by_financial_quarter,
)
from carepanel.sources.tables import RawTables
from carepanel.streaming.changes import net_sum, get_signed_deltas, read_change_stream
from carepanel.streaming.runner import run_available_now, get_sink_table
from carepanel.workspace import materialise

KEY = ("year", "quarter", "org")
SCHEMA = "year int, quarter int, org string, completed double, n_rows bigint, vs_baseline double"


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return aggregate_by(
        deltas, KEY, completed=net_sum("completed"), n_rows="sum(n_rows)"
    )


def _build_completed_deltas(sign: int, extract_df: DataFrame) -> DataFrame:
    completed_df = key_by_financial_quarter(extract_df.filter(IS_COMPLETED))
    return completed_df.selectExpr(
        *KEY, f"{sign} * total AS completed", f"{sign}L AS n_rows"
    )


def stream_pathway_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each provider's completed pathways and baseline index.

    The index is recomputed for all quarters of the providers in a micro-batch, which may contain late-arriving
    baseline rows. Other providers' rows are unchanged. When a file is republished, its earlier edition is retracted.
    """
    sink = get_sink_table(spark, out_dir, "pathways_vs_baseline", KEY, SCHEMA)
    raw_tables = RawTables(spark, data_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = _aggregate_deltas(
            union_by_name(
                _build_completed_deltas(*delta)
                for delta in get_signed_deltas(raw_tables, "pathway_bands", batch_df)
            )
        )
        if sink.exists():
            batch_totals = materialise(totals)
            totals = _aggregate_deltas(
                union_by_name(
                    [
                        batch_totals,
                        null_safe_join(
                            sink.read(),
                            batch_totals.select("org"),
                            ["org"],
                            "left_semi",
                        ),
                    ]
                )
            )
        indexed_df = index_to_baseline(
            totals, {"vs_baseline": "completed"}, BASELINE_YEAR, BASELINE_QUARTER
        )
        sink.merge(indexed_df, batch_id, deleted="n_rows = 0")

    return run_available_now(
        read_change_stream(raw_tables, "pathway_bands", files_per_batch),
        sink,
        merge_batch,
    ).drop("n_rows")
