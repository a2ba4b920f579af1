"""Traverse merger, split and ownership relationships to any depth."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import lenient_sum, safe_divide
from carepanel.operators.graph import connected_components, shortest_paths_to_goals
from carepanel.operators.relational import null_safe_join, aggregate_by, with_columns
from carepanel.plans.capacity.absence import tidy_absence
from carepanel.plans.geography.codes import target_areas
from carepanel.plans.organisations.directory import read_directory, succession_links
from carepanel.sources.tables import RawTables
from carepanel.workspace import materialise


def _join_reachable_goals(
    organisations: DataFrame, paths: DataFrame, output_column: str
) -> DataFrame:
    """Join each organisation to its reachable goal nodes: itself if ``is_goal``, or null if none is reachable."""
    return null_safe_join(
        organisations, paths.withColumnRenamed("source", "org_code"), ["org_code"]
    ).selectExpr(
        "org_code",
        f"if(is_goal, org_code, target) AS {output_column}",
        "if(is_goal, 0, hops) AS hops",
    )


def find_final_successors(directory: DataFrame) -> DataFrame:
    """Find each organisation's terminal successors (codes with no successor) and the minimum ``hops`` to each."""
    superseded = directory.filter("size(successors) > 0").selectExpr(
        "org_code AS target", "true AS closed"
    )
    edges = with_columns(
        null_safe_join(succession_links(directory), superseded, ["target"]),
        finished="closed IS NULL",
    )
    organisations = directory.selectExpr("org_code", "size(successors) = 0 AS is_goal")
    return _join_reachable_goals(
        organisations, shortest_paths_to_goals(edges), "final_code"
    )


def find_nearest_areas(directory: DataFrame, areas: DataFrame) -> DataFrame:
    """Find each organisation's nearest areas by hop count, following successors or, if there are none, active parents."""
    organisations = directory.join(
        areas.selectExpr("area AS org_code", "true AS is_goal"), "org_code", "left"
    )
    outgoing_edges = organisations.filter("is_goal IS NULL").selectExpr(
        "org_code AS source",
        "explode(if(size(successors) > 0, successors, active_parents)) AS target",
    )
    edges = null_safe_join(
        outgoing_edges, areas.selectExpr("area AS target", "area"), ["target"]
    )
    paths = shortest_paths_to_goals(
        with_columns(edges, finished="area IS NOT NULL"), nearest_only=True
    )
    return _join_reachable_goals(organisations, paths, "area")


def aggregate_by_lineage(facts: DataFrame, directory: DataFrame) -> DataFrame:
    """Sum ratio facts by year and lineage, where a lineage is a connected component of the undirected succession graph."""
    lineages = connected_components(succession_links(directory)).toDF("org", "lineage")
    sum_exprs = {name: lenient_sum(name) for name in ("numerator", "denominator")}
    org_totals = aggregate_by(
        facts.filter("org IS NOT NULL AND year IS NOT NULL"),
        ["org", "year"],
        **sum_exprs,
    )
    with_lineage = with_columns(
        org_totals.join(lineages, "org", "left"), lineage="coalesce(lineage, org)"
    )
    lineage_totals = aggregate_by(
        with_lineage, ["lineage", "year"], reporting="count(*)", **sum_exprs
    )
    return lineage_totals.join(
        aggregate_by(lineages, ["lineage"], others="count(*)"), "lineage", "left"
    ).selectExpr(
        "lineage",
        "year",
        "coalesce(others, 0) + 1 AS members",
        "reporting",
        *sum_exprs,
        f"{safe_divide()} AS value",
    )


def org_final_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each organisation to the current organisations that it has merged or split into."""
    return find_final_successors(
        materialise(read_directory(RawTables(spark, data_dir)["org_records"]))
    )


def org_areas_by_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each organisation to its nearest areas at any depth, which also covers sites and practices."""
    raw = RawTables(spark, data_dir)
    return find_nearest_areas(
        materialise(read_directory(raw["org_records"])),
        target_areas(raw["web_responses"]),
    )


def org_lineage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sickness absence per lineage, giving a continuous time series across mergers and splits."""
    raw = RawTables(spark, data_dir)
    absence = tidy_absence(raw["absence_history"], raw["absence_monthly"])
    return aggregate_by_lineage(absence, read_directory(raw["org_records"]))
