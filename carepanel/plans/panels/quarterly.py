"""The capacity panel: beds, absence, covid load, workforce and completed pathways per area and quarter."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import lenient_sum, safe_divide
from carepanel.functions.periods import financial_quarter, financial_year
from carepanel.operators.relational import (
    left_join_all,
    union_by_name,
    aggregate_by,
    with_columns,
)
from carepanel.plans.capacity.beds import bed_outline
from carepanel.plans.capacity.workforce import locate_tables
from carepanel.plans.organisations.bridge import (
    build_link_weighted_bridge,
    store_bridge,
)
from carepanel.plans.panels.inputs import (
    ABSENCE,
    ALL_SOURCES,
    BEDS,
    REFERRALS,
    WORKFORCE,
    PanelInputs,
    set_aside,
    load_bridge_async,
)
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.workspace import (
    run_concurrently,
    submit_in_background,
    materialise,
    new_scratch_folder,
)

PANEL_TABLE = "quarterly_area_panel"
QUARANTINE_TABLE = "files_set_aside"
PANEL_KEY = ("year", "quarter", "org")

PANEL_SOURCES = tuple(name for name in ALL_SOURCES if name != REFERRALS)
CALENDAR_YEAR_SOURCES = (ABSENCE, REFERRALS, WORKFORCE)

RATES = {
    "overnight_occupancy_rate": ("overnight_bed_occupancy", "overnight_bed_capacity"),
    "day_occupancy_rate": ("day_bed_occupancy", "day_bed_capacity"),
    "sickness_rate": ("fte_sick_days", "fte_available_days"),
    "covid_occupancy_rate": ("covid_beds", "occupied_beds"),
}
FLOW_MEASURES = ("completed_admitted", "completed_non_admitted", "completed_all")


def _join_to_beds(sources: Mapping[str, DataFrame]) -> DataFrame:
    return left_join_all(
        sources[BEDS], (df for name, df in sources.items() if name != BEDS), PANEL_KEY
    )


def build_panel(inputs: PanelInputs) -> DataFrame:
    """Build one row per area and quarter with bed data, keeping each source's published year convention.

    Quarter 4 therefore joins January to March at the end of the financial year (beds, pathways) to
    January to March of the calendar year (absence, workforce). ``build_aligned_panel`` avoids this mismatch.
    """
    return _join_to_beds(inputs.by_area(PANEL_SOURCES))


def build_aligned_panel(inputs: PanelInputs) -> DataFrame:
    """The panel with every source on the same financial year and quarter, and with referral waits."""
    sources = inputs.by_area(ALL_SOURCES, snapshot_quarter=financial_quarter())
    for name in CALENDAR_YEAR_SOURCES:
        sources[name] = with_columns(
            sources[name], year=financial_year("year", "quarter = 4")
        )
    return _join_to_beds(sources)


def aggregate_by_financial_year(aligned_panel: DataFrame) -> DataFrame:
    """Average stock measures and sum flow measures per year and area, deriving rates from the averages."""
    agg_exprs = {}
    for rate, components in RATES.items():
        mean_exprs = {column: f"avg({column})" for column in components}
        agg_exprs |= {**mean_exprs, rate: safe_divide(*mean_exprs.values())}
    agg_exprs |= {measure: lenient_sum(measure) for measure in FLOW_MEASURES}
    return aggregate_by(
        aligned_panel.filter("quarter IS NOT NULL"),
        ["year", "org"],
        quarters="int(count(*))",
        **agg_exprs,
    )


def compute_source_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each source's areas with those in the bed data, per quarter.

    Counts the areas in both (``matched``), only in the bed data (``missing``) and only in the source (``lost``).
    """
    keys = union_by_name(
        df.selectExpr(*PANEL_KEY, f"'{name}' AS source") for name, df in sources.items()
    )
    presence = aggregate_by(
        keys, PANEL_KEY, **{name: f"bool_or(source = '{name}')" for name in sources}
    )
    unpivoted = presence.unpivot(
        [*PANEL_KEY, BEDS],
        [name for name in sources if name != BEDS],
        "source",
        "present",
    )
    return aggregate_by(
        unpivoted.filter(f"present OR {BEDS}"),
        ["source", "year", "quarter"],
        matched=f"count_if(present AND {BEDS})",
        missing="count_if(NOT present)",
        lost=f"count_if(NOT {BEDS})",
    )


def quarterly_area_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bridge_dir: str | None = None,
) -> DataFrame:
    """Build the quarterly capacity panel from the raw publications and store it.

    The list of quarantined files is stored alongside it, as is the bridge unless ``bridge_dir`` is given.
    """
    raw = RawTables(spark, data_dir)
    out_dir = out_dir or new_scratch_folder(spark, "panel")
    bridge = (
        load_bridge_async(raw, bridge_dir)
        if bridge_dir
        else submit_in_background(spark, lambda: store_bridge(raw, out_dir))
    )
    inputs = PanelInputs(raw, bridge)
    panel, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{out_dir}/{PANEL_TABLE}", PANEL_KEY).replace(
            build_panel(inputs)
        ),
        lambda: StoredTable(spark, f"{out_dir}/{QUARANTINE_TABLE}").replace(
            inputs.files_set_aside()
        ),
    )
    return panel


def panel_files_set_aside(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return the list of quarantined bed and workforce workbooks, with reasons, without building the panel."""
    raw = RawTables(spark, data_dir)
    files = raw["landed_files"]
    cells = raw["sheet_cells"]
    table = StoredTable(
        spark, f"{out_dir or new_scratch_folder(spark, 'panel')}/{QUARANTINE_TABLE}"
    )
    return table.replace(
        set_aside(files, bed_outline(files, cells), locate_tables(files, cells))
    )


def link_weighted_area_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly panel with link-weighted allocation to areas, for comparison with the equal split."""
    raw = RawTables(spark, data_dir)
    return build_panel(
        PanelInputs(
            raw,
            submit_in_background(
                spark, lambda: materialise(build_link_weighted_bridge(raw))
            ),
        )
    )


def aligned_area_panel(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Build the quarterly panel with all sources aligned to financial quarters, including referral waits."""
    raw = RawTables(spark, data_dir)
    return build_aligned_panel(PanelInputs(raw, load_bridge_async(raw, bridge_dir)))


def annual_area_panel(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Average beds, absence and covid load, and total completed pathways, per area and financial year."""
    return aggregate_by_financial_year(aligned_area_panel(spark, data_dir, bridge_dir))


def panel_coverage(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Report how many areas of each source are matched in the panel, missing, or dropped for lack of bed data."""
    raw = RawTables(spark, data_dir)
    return compute_source_coverage(
        PanelInputs(raw, load_bridge_async(raw, bridge_dir)).by_area(ALL_SOURCES)
    )
