"""Graph traversal to any depth over edge lists with ``source`` and ``target`` columns.

Both operators checkpoint each iteration to a scratch table, which truncates lineage and limits the
cost of a lost executor to one iteration. Chains converge in a number of iterations logarithmic in
their length, and no iteration enumerates all node pairs of a connected component.

A path leads from a source to a target in some number of ``hops``. It is ``finished`` if the target
is a goal node and open otherwise, ``known`` if it was carried over from the previous iteration, and
``improved`` if it is new or shorter. A source with no open paths is settled: its paths are
materialised separately and are read-only in later iterations.
"""

from pyspark.sql import DataFrame

from carepanel.operators.relational import (
    null_safe_join,
    union_by_name,
    aggregate_by,
    with_columns,
)
from carepanel.workspace import IterationCheckpoint, materialise

# A source with more open paths than this is high-fanout (`is_wide`). Open paths per source never
# exceed the square of this value or the source's out-degree, whichever is larger.
MAX_JUMP_FANOUT = 8


def _keep_shortest_paths(paths: DataFrame, nearest_only: bool) -> DataFrame:
    """Keep the shortest path per source and target. On open paths, ``width`` is the source's open path count.

    Only open paths, whose count is bounded, are co-located by source. Finished paths are also
    partitioned by target, unless ``nearest_only`` requires comparing them.
    """
    subpartition_expr = "string(NULL)" if nearest_only else "if(finished, target, NULL)"
    shortest = aggregate_by(
        with_columns(paths, lane=subpartition_expr).repartition("source", "lane"),
        ["source", "lane", "target", "finished"],
        hops="min(hops)",
        improved="NOT min(hops) <=> min(hops) FILTER (WHERE known)",
    )
    source_window = "OVER (PARTITION BY source, lane)"
    if nearest_only:
        with_nearest = with_columns(
            shortest, nearest=f"min(if(finished, hops, NULL)) {source_window}"
        )
        shortest = with_nearest.filter(
            "nearest IS NULL OR if(finished, hops, hops + 1) <= nearest"
        )
    fanout_expr = f"if(finished, 0, count_if(NOT finished) {source_window})"
    return shortest.selectExpr(
        "source", "target", "hops", "finished", "improved", f"{fanout_expr} AS width"
    )


def _extend_paths(paths: DataFrame, settled_paths: list[DataFrame]) -> DataFrame:
    """Extend each open path with the paths that start at its target.

    The target's finished paths are always followed. Its open paths are followed (pointer jumping) if
    there is only one, or if neither the source nor the target is high-fanout. Otherwise the open path
    is carried forward unchanged.
    """
    can_jump = f"width <= if(is_wide, 1, {MAX_JUMP_FANOUT})"
    candidates = with_columns(
        union_by_name([paths, *settled_paths]), is_wide="explode(array(false, true))"
    )
    extensions = candidates.filter(can_jump).selectExpr(
        "source AS via", "is_wide", "target", "hops AS further", "finished"
    )
    self_loops = (
        candidates.filter(f"NOT {can_jump}")
        .selectExpr("source AS via", "is_wide", "source", "0L", "finished")
        .distinct()
    )
    open_paths = paths.filter("NOT finished").selectExpr(
        "source", "target AS via", "hops", f"width > {MAX_JUMP_FANOUT} AS is_wide"
    )
    extended = null_safe_join(
        open_paths, extensions.union(self_loops), ["via", "is_wide"], "inner"
    ).filter("source != target")
    return extended.selectExpr(
        "source", "target", "hops + further AS hops", "finished", "false AS known"
    )


def shortest_paths_to_goals(links: DataFrame, nearest_only: bool = False) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to each reachable goal node (``target``).

    ``links`` must have a boolean ``finished`` column that is true where the target is a goal, and goals
    must have no outgoing edges. With ``nearest_only``, each source keeps only its closest goals.
    Cycles are safe: the search stops when an iteration neither finds nor shortens a path to a goal.
    """
    direct_paths = with_columns(
        links.filter("source != target"), hops="1L", known="false"
    )
    checkpoint = IterationCheckpoint()
    settled_paths = []
    paths = checkpoint.replace(_keep_shortest_paths(direct_paths, nearest_only))
    while paths.selectExpr(
        "bool_or(finished AND improved) AND bool_or(NOT finished)"
    ).first()[0]:
        finished_paths = paths.filter("finished")
        active_sources = paths.filter("NOT finished").select("source").distinct()
        known_paths = with_columns(
            null_safe_join(finished_paths, active_sources, ["source"], "left_semi"),
            known="true",
        )
        next_paths = union_by_name([_extend_paths(paths, settled_paths), known_paths])
        settled_paths.append(
            materialise(
                null_safe_join(finished_paths, active_sources, ["source"], "left_anti")
            )
        )
        paths = checkpoint.replace(_keep_shortest_paths(next_paths, nearest_only))
    return union_by_name([paths.filter("finished"), *settled_paths]).selectExpr(
        "source", "target", "int(hops) AS hops"
    )


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step over edges directed from ``high`` to ``low`` nodes."""
    min_neighbours = aggregate_by(edges, ["high"], lowest="min(low)").withColumnRenamed(
        "high", "low"
    )
    large_star = null_safe_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )
    small_star = null_safe_join(
        large_star, aggregate_by(large_star, ["high"], lowest="min(low)"), ["high"]
    ).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return aggregate_by(small_star, ["high", "low"], moved="bool_or(moved)")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, the smallest node connected to it.

    Edges are treated as undirected. The smallest node of a component has no output row: like an isolated
    node, it is its own component ID. The algorithm follows Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), using aggregates for the minima so that the neighbours of a
    high-degree node are never collected into one task.
    """
    oriented_edges = links.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    checkpoint = IterationCheckpoint()
    edges = checkpoint.replace(
        _run_star_iteration(
            checkpoint.replace(oriented_edges.filter("high != low").distinct())
        )
    )
    while not edges.filter("moved").isEmpty():
        edges = checkpoint.replace(_run_star_iteration(edges))
    return edges.selectExpr("high AS node", "low AS component")
