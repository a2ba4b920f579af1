"""The many-to-many bridge table from organisations to areas.

Publications report by trust or commissioner, and many of those have since merged or closed. The
bridge maps each to areas through its successors and their active parents, falling back to its postcode.
"""

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import (
    null_safe_join,
    union_by_name,
    aggregate_by,
    with_columns,
)
from carepanel.operators.skew import join_salted
from carepanel.plans.geography.codes import target_areas
from carepanel.plans.organisations.directory import read_directory
from carepanel.plans.organisations.postcodes import locate_by_postcode
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, materialise, new_scratch_folder

BRIDGE_TABLE = "org_area_bridge"


def _holders(directory: DataFrame) -> DataFrame:
    """Return each organisation's join keys for the parent lookup (``via``): its successors, or itself if it has none."""
    return directory.selectExpr(
        "org_code",
        "explode(if(size(successors) > 0, successors, array(org_code))) AS via",
    )


def _active_parents(directory: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per organisation (``via``) and active ``parent``, with ``area`` set if the parent is an area."""
    parents = directory.selectExpr(
        "org_code AS via", "explode(active_parents) AS parent"
    )
    return join_salted(parents, areas.selectExpr("area AS parent", "area"), ["parent"])


def build_bridge(
    directory: DataFrame, areas: DataFrame, by_postcode: DataFrame
) -> DataFrame:
    """Build one row per organisation and area, using the first ``method`` that finds a match.

    ``divisor`` is the organisation's row count and ``primary_role`` is its role. Each organisation's
    areas are collected into an array, whose size is bounded by the number of areas in the geography.
    """
    area_parents = _active_parents(directory, areas).filter("area IS NOT NULL")
    by_parent = join_salted(_holders(directory), area_parents, ["via"], "inner")
    candidates = union_by_name(
        [
            areas.selectExpr("area AS org_code", "true AS is_area"),
            directory.select("org_code", "primary_role"),
            by_parent.selectExpr("org_code", "area AS parent_area"),
            by_postcode.selectExpr("org_code", "area AS postcode_area"),
        ]
    )
    candidates_per_org = aggregate_by(
        candidates,
        ["org_code"],
        is_area="bool_or(is_area)",
        primary_role="max(primary_role)",
        parent_areas="collect_set(parent_area)",
        postcode_area="max(postcode_area)",
    )
    resolved = with_columns(
        candidates_per_org,
        choice="""CASE
            WHEN is_area THEN struct('self' AS method, array(org_code) AS areas)
            WHEN size(parent_areas) > 0 THEN struct('parent' AS method, parent_areas AS areas)
            ELSE struct(if(postcode_area IS NULL, 'none', 'postcode') AS method, array(postcode_area) AS areas)
            END""",
    )
    return resolved.selectExpr(
        "org_code",
        "explode(choice.areas) AS area",
        "choice.method",
        "size(choice.areas) AS divisor",
        "primary_role",
    )


def _count_links(directory: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the ``paths`` through successors and the distinct parents (``links``) per organisation and area.

    Only an organisation with multiple successors can reach a parent twice. The rest join to counts
    pre-aggregated by ``via``, which avoids repeating a successor's parents for each of its predecessors.
    """
    parents = _active_parents(directory, areas)
    parent_counts = aggregate_by(
        parents, ["via", "area"], links="count(*)", paths="count(*)"
    )
    unsplit_counts = join_salted(
        _holders(directory.filter("size(successors) <= 1")), parent_counts, ["via"]
    )
    paths = join_salted(
        _holders(directory.filter("size(successors) > 1")), parents, ["via"]
    )
    links = aggregate_by(paths, ["org_code", "parent", "area"], paths="count(*)")
    return union_by_name(
        [
            unsplit_counts,
            aggregate_by(
                links, ["org_code", "area"], links="count(*)", paths="sum(paths)"
            ),
        ]
    )


def weigh_links(
    directory: DataFrame, areas: DataFrame, by_postcode: DataFrame
) -> DataFrame:
    """Build a weighted bridge where ``share`` is the fraction of an organisation's links that lead to each area.

    Links that reach no area are dropped if exactly one path reaches an area. Otherwise they are
    attributed to the area of the organisation's postcode.
    """
    self_links = areas.selectExpr("area AS org_code", "area AS itself")
    all_links = (
        _count_links(directory, areas)
        .join(self_links, "org_code", "full")
        .selectExpr(
            "org_code",
            "coalesce(itself, area) AS area",
            "coalesce(links, 1) AS links",
            "coalesce(paths, 1) AS paths",
        )
    )
    org_window = "OVER (PARTITION BY org_code)"
    filtered_links = with_columns(
        all_links, placed=f"sum(if(area IS NULL, 0, paths)) {org_window}"
    ).filter("area IS NOT NULL OR placed != 1")
    with_postcode_area = filtered_links.join(
        by_postcode.selectExpr("org_code", "area AS postcode_area"), "org_code", "left"
    )
    link_counts = aggregate_by(
        with_columns(with_postcode_area, area="coalesce(area, postcode_area)"),
        ["org_code", "area"],
        links="int(sum(links))",
    )
    return with_columns(link_counts, share=f"links / sum(links) {org_window}")


def load_bridge_inputs(
    raw: RawTables, records: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the directory, target areas and postcode-based area mapping. The first two are materialised for reuse.

    If given, ``records`` overrides the ``org_records`` table in ``raw``.
    """
    directory, areas = run_concurrently(
        raw.spark,
        lambda: materialise(
            read_directory(raw["org_records"] if records is None else records)
        ),
        lambda: materialise(target_areas(raw["web_responses"])),
    )
    by_postcode = locate_by_postcode(directory, raw["postcodes"], raw["unit_areas"])
    return directory, areas, by_postcode


def load_bridge(raw: RawTables, bridge_dir: str | None = None) -> DataFrame:
    """Read the bridge from ``bridge_dir`` if given, or build it from the raw tables."""
    if bridge_dir:
        return StoredTable(raw.spark, f"{bridge_dir}/{BRIDGE_TABLE}").read()
    return build_bridge(*load_bridge_inputs(raw))


def build_link_weighted_bridge(raw: RawTables) -> DataFrame:
    """Build a drop-in replacement for the bridge that weights areas by link count instead of equally."""
    directory, areas, by_postcode = load_bridge_inputs(raw)
    weighted = weigh_links(directory, areas, by_postcode).selectExpr(
        "* EXCEPT (share)", "1 / share AS divisor"
    )
    return weighted.join(
        directory.select("org_code", "primary_role"), "org_code", "left"
    )


def materialise_bridge(raw: RawTables, bridge_dir: str | None = None) -> DataFrame:
    """Return a materialised bridge for jobs that use it more than once."""
    return load_bridge(raw, bridge_dir) if bridge_dir else materialise(load_bridge(raw))


def store_bridge(raw: RawTables, out_dir: str) -> DataFrame:
    """Build the bridge, write it under ``out_dir`` and return the stored table."""
    return StoredTable(raw.spark, f"{out_dir}/{BRIDGE_TABLE}").replace(load_bridge(raw))


def org_area_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map every organisation to its areas, and store the bridge for downstream jobs."""
    return store_bridge(
        RawTables(spark, data_dir), out_dir or new_scratch_folder(spark, "bridge")
    ).drop("primary_role")


def org_area_link_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge that weights each area by the number of relationships leading to it."""
    return weigh_links(*load_bridge_inputs(RawTables(spark, data_dir)))
