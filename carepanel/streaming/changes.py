"""Change streams over raw tables whose rows can be retracted when a CSV file is republished.

A change stream combines the rows appended to the table's own folder with the ledger entries for new
editions. Each micro-batch looks up the rows of those editions and of the editions they supersede.
"""

from pyspark.sql import DataFrame

from carepanel.operators.relational import union_by_name
from carepanel.sources.editions import LEDGER_TABLE, compute_net_changes
from carepanel.sources.tables import RawTables
from carepanel.workspace import materialise


def read_change_stream(
    raw_tables: RawTables, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Return a table's change stream. Pass its micro-batches to ``get_signed_deltas``."""
    ledger_entries = raw_tables.stream(LEDGER_TABLE, files_per_batch).filter(
        f"is_new AND source = '{table_name}'"
    )
    return union_by_name(
        [
            raw_tables.stream(table_name, files_per_batch),
            ledger_entries.selectExpr("struct(*) AS edition"),
        ]
    )


def get_signed_deltas(
    raw_tables: RawTables, table_name: str, batch_df: DataFrame
) -> list[tuple[int, DataFrame]]:
    """Return a micro-batch's inserted rows with sign 1 and its retracted rows with sign -1."""
    appended_df = batch_df.filter("edition IS NULL").drop("edition")
    if not raw_tables.has_loads(table_name):
        return [(1, appended_df)]
    net_changes = materialise(
        compute_net_changes(batch_df.filter("edition IS NOT NULL").select("edition.*"))
    )
    inserted_df, retracted_df = (
        raw_tables.loaded_rows(table_name, net_changes.filter(condition))
        for condition in ("sign > 0", "sign < 0")
    )
    return [(1, appended_df.unionByName(inserted_df)), (-1, retracted_df)]


def net_sum(measure: str) -> str:
    """Return a SQL aggregate that sums signed deltas, yielding 0 if only floating-point error remains."""
    return f"if(abs(sum({measure})) > 1e-12 * max(abs({measure})), sum({measure}), 0)"
