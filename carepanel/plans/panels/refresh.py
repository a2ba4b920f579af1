"""Refresh a stored panel with new, late-arriving and revised publications."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import differs_beyond_tolerance
from carepanel.operators.relational import union_by_name, aggregate_by, with_columns
from carepanel.plans.panels.inputs import PanelInputs, load_bridge_async
from carepanel.plans.panels.quarterly import PANEL_KEY, PANEL_TABLE, build_panel
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, materialise, new_scratch_folder

INITIAL_BUILD_TIME = datetime(2022, 7, 1, tzinfo=UTC)


def compare_panels(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Diff two panels, returning every key in either with its ``change``, ``changed_measures`` and new values.

    Differences caused only by floating-point summation order are ignored.
    """
    measures = [name for name in new_panel.columns if name not in PANEL_KEY]
    values_expr = f"array({', '.join(measures)})"
    unioned = union_by_name(
        [
            old_panel.selectExpr(*PANEL_KEY, f"{values_expr} AS old"),
            new_panel.selectExpr(*PANEL_KEY, f"{values_expr} AS new"),
        ]
    )
    changed_flags = (
        f"zip_with(old, new, (was, now) -> {differs_beyond_tolerance('was', 'now')})"
    )
    paired = with_columns(
        aggregate_by(
            unioned, PANEL_KEY, old="first(old, true)", new="first(new, true)"
        ),
        changed_measures=f"array_size(array_remove({changed_flags}, false))",
    )
    change_type = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN changed_measures > 0 THEN 'updated'
        ELSE 'unchanged' END"""
    new_measures = (f"new[{index}] AS {name}" for index, name in enumerate(measures))
    return paired.selectExpr(
        *PANEL_KEY, f"{change_type} AS change", "changed_measures", *new_measures
    )


def refresh_table(table: StoredTable, new_panel: DataFrame) -> DataFrame:
    """Merge upserts and deletes into a stored panel so it matches ``new_panel``, and return each key's change type."""
    diff = materialise(compare_panels(table.read(), new_panel))
    table.merge(diff.filter("change != 'unchanged'"), deleted="change = 'deleted'")
    return diff.select(*PANEL_KEY, "change", "changed_measures")


def panel_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bridge_dir: str | None = None,
    cutoff: datetime = INITIAL_BUILD_TIME,
) -> DataFrame:
    """Update the stored panel from all publications, and report which of its rows changed.

    If no panel is stored yet, it is first initialised from the publications before ``cutoff``.
    """
    raw = RawTables(spark, data_dir)
    table = StoredTable(
        spark,
        f"{out_dir or new_scratch_folder(spark, 'panel')}/{PANEL_TABLE}",
        PANEL_KEY,
    )
    bridge = load_bridge_async(raw, bridge_dir)

    def initialise_if_missing() -> None:
        if not table.exists():
            table.replace(
                build_panel(
                    PanelInputs(RawTables(spark, data_dir, before=cutoff), bridge)
                )
            )

    _, new_panel = run_concurrently(
        spark, initialise_if_missing, lambda: build_panel(PanelInputs(raw, bridge))
    )
    return refresh_table(table, new_panel)
