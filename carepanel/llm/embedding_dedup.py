"""Near-duplicate detection on embeddings using a proximity graph.

Identical vectors are deduplicated before indexing. A graph is built for each shard from
``overlapping_shards``, and each vector's neighbour lists are merged across shards. Every vector then
queries that graph, starting from the medoids of its shards. Edges short enough to extend a search are
followed across shards by replicating the vector at the far end. Candidates are verified in double
precision. Individual links are never shuffled: each task emits only a link count per vector and one
edge towards the smallest ID. A brute-force audit estimates recall, and the index is rebuilt with larger
settings if recall is too low.

A shard that can't be split is hash-partitioned into subshards (``piece``), and each pair of subshards
is searched together, so no task holds more than about two shards' worth of vectors.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from carepanel.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    segment_sums,
    union_components,
)
from carepanel.llm.exchange import settle
from carepanel.llm.proximity_graph import (
    build_edges,
    cosine_similarities,
    find_medoid,
    range_search,
    build_undirected_graph,
)
from carepanel.llm.vector_shards import overlapping_shards, normalise_vectors
from carepanel.operators.graph import connected_components
from carepanel.operators.relational import (
    null_safe_join,
    spread,
    aggregate_by,
    with_columns,
)

AUDIT_SAMPLE_INTERVAL = 50

_IS_VALID_VECTOR = "exists(vector, x -> x != 0) AND forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"
_EDGE_SCHEMA = """vec_id bigint, shard bigint, piece bigint, n_pieces bigint, is_medoid boolean, neighbours array<bigint>,
    close array<bigint>"""
_SUBSHARD_EXPR = "pmod(xxhash64(shard, vec_id), n_pieces)"
_SEARCH_RESULT_SCHEMA = "vec_id bigint, n_links bigint, root bigint"
_AUDIT_SCHEMA = "vec_id bigint, n_links bigint, matches bigint"
_QUERY_BATCH_SIZE = 64
_AUDIT_BLOCK_QUERIES = 16_384
_AUDIT_BLOCK_ROWS = 8192
# Also expand nodes just below the threshold: they may lead to other matches, and the search uses single precision.
_SEARCH_MARGIN = 0.02


class IndexSettings(NamedTuple):
    """Index parameters: vectors per shard, shards per vector, edges per node, pruning factor and search beam width."""

    shard_size: int = 2048
    overlap: int = 3
    degree: int = 24
    alpha: float = 1.2
    beam: int = 12

    def widened(self) -> "IndexSettings":
        return self._replace(
            overlap=2 * self.overlap, degree=2 * self.degree, beam=2 * self.beam
        )


def _build_subshard_graph(
    members: pa.Table, threshold: float, settings: IndexSettings
) -> pa.Table:
    members = members.sort_by("vec_id")
    ids = members["vec_id"].to_numpy()
    vectors = normalise_vectors(members["vector"]).astype(np.float32)
    neighbours, degrees = build_edges(vectors, settings.degree, settings.alpha)
    is_close = (
        cosine_similarities(vectors, lengths_to_parent_indices(degrees), neighbours)
        >= threshold - _SEARCH_MARGIN
    )
    return pa.table(
        {name: members[name] for name in ("vec_id", "shard", "piece", "n_pieces")}
        | {"is_medoid": np.arange(len(vectors)) == find_medoid(vectors)}
        | {"neighbours": to_list_array(ids[neighbours], lengths_to_offsets(degrees))}
        | {
            "close": to_list_array(
                ids[neighbours[is_close]],
                lengths_to_offsets(segment_sums(is_close, lengths_to_offsets(degrees))),
            )
        }
    )


def _select_probe_shards(adjacency: DataFrame, overlap: int) -> DataFrame:
    """Select up to ``overlap`` additional shards per vector, ranked by how many of its ``close`` neighbours they hold.

    A search that reaches such a neighbour follows the edge to the vector, so the vector is replicated to that shard.
    """
    edges = adjacency.selectExpr(
        "vec_id", "places.shard AS own", "explode(close) AS neighbour"
    )
    neighbour_shards = null_safe_join(
        edges,
        adjacency.selectExpr("vec_id AS neighbour", "places"),
        ["neighbour"],
        "inner",
    )
    cross_shard_edges = neighbour_shards.selectExpr(
        "vec_id", "own", "inline(places)"
    ).filter("NOT array_contains(own, shard)")
    candidate_shards = aggregate_by(
        cross_shard_edges, ["vec_id", "shard", "n_pieces"], rank="-count(*)"
    )
    placement_expr = f"struct(shard, {_SUBSHARD_EXPR} AS piece, n_pieces, false AS is_medoid) AS place"
    return aggregate_by(
        candidate_shards,
        ["vec_id"],
        visits=f"slice(sort_array(collect_list(struct(rank, {placement_expr}))), 1, {overlap})",
    )


def build_graph(
    vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Add ``neighbours``, merged across shards, to ``vectors``, which needs a unique ``vec_id`` and a valid ``vector``.

    ``places`` lists the shards in which a vector's edges were built, and ``visits`` the additional shards to probe.
    """
    shards = overlapping_shards(
        vectors, threshold, settings.shard_size, settings.overlap
    )
    subshards = with_columns(
        with_columns(shards, n_pieces=f"ceil(n_members / {settings.shard_size})"),
        piece=_SUBSHARD_EXPR,
    )
    grouped = (
        vectors.select("vec_id", "vector")
        .join(subshards, "vec_id")
        .groupBy("shard", "piece")
    )
    edges = grouped.applyInArrow(
        lambda members: _build_subshard_graph(members, threshold, settings),
        _EDGE_SCHEMA,
    )
    merge_exprs = {
        name: f"array_distinct(flatten(collect_list({name})))"
        for name in ("neighbours", "close")
    }
    placements_expr = "collect_list(struct(shard, piece, n_pieces, is_medoid))"
    adjacency = settle(
        aggregate_by(edges, ["vec_id"], **merge_exprs, places=placements_expr)
    )
    graph = vectors.join(adjacency, "vec_id").join(
        _select_probe_shards(adjacency, settings.overlap), "vec_id", "left"
    )
    return with_columns(graph, visits="coalesce(visits.place, array())")


def _search_tile(tile: pa.Table, threshold: float, beam: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids, subshards, copies = (
        tile[name].to_numpy() for name in ("vec_id", "piece", "copies")
    )
    shard, low, high = (tile[name][0].as_py() for name in ("shard", "low", "high"))
    vectors = normalise_vectors(tile["vector"])
    neighbours, offsets = flatten_lists(tile["neighbours"])
    is_local = np.isin(neighbours, ids)
    edges = lengths_to_parent_indices(np.diff(offsets))[is_local], np.searchsorted(
        ids, neighbours[is_local]
    )
    graph = build_undirected_graph(vectors.astype(np.float32), *edges)
    medoids = np.flatnonzero(tile["is_medoid"].to_numpy())
    batches = np.array_split(np.arange(len(ids)), len(ids) // _QUERY_BATCH_SIZE + 1)
    is_candidate = np.vstack(
        [
            range_search(graph, queries, medoids, beam, threshold - _SEARCH_MARGIN)
            for queries in batches
        ]
    )

    # Count each pair once: in the first shard containing both vectors, and only in the tile for their two subshards.
    shards, offsets = flatten_lists(tile["shards"])
    earlier_shards, columns = np.unique(shards[shards < shard], return_inverse=True)
    in_earlier_shard = np.zeros((len(ids), len(earlier_shards)), np.float32)
    in_earlier_shard[
        lengths_to_parent_indices(np.diff(offsets))[shards < shard], columns
    ] = 1
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for queries in batches:
        is_tile_pair = (in_earlier_shard[queries] @ in_earlier_shard.T == 0) & (
            subshards[queries, None] + subshards == low + high
        )
        rows, right = np.nonzero(
            (is_candidate[queries] | is_candidate[:, queries].T)
            & is_tile_pair
            & (ids[queries, None] < ids)
        )
        is_match = cosine_similarities(vectors, queries[rows], right) >= threshold
        left = queries[rows[is_match]]
        right = right[is_match]
        np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
        union_components(roots, left, right)
    return pa.table({"vec_id": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )


def search_graph(graph: DataFrame, threshold: float, beam: int) -> DataFrame:
    """Return, per vector and tile, the verified link count (``n_links``) and the smallest connected ID (``root``)."""
    nodes = with_columns(graph, places="concat(places, visits)")
    placements = nodes.selectExpr(
        "vec_id",
        "vector",
        "copies",
        "neighbours",
        "places.shard AS shards",
        "inline(places)",
    )
    replicated = with_columns(placements, other="explode(sequence(0, n_pieces - 1))")
    tiles = with_columns(
        replicated, low="least(piece, other)", high="greatest(piece, other)"
    ).groupBy("shard", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, threshold, beam), _SEARCH_RESULT_SCHEMA
    )


def _count_by_brute_force(
    queries: pa.Table, block: pa.Table, threshold: float
) -> pa.Table:
    match_counts = np.zeros(len(queries), np.int64)
    if len(queries) and len(block):
        query_vectors = normalise_vectors(queries["vector"])
        block_vectors = normalise_vectors(block["vector"])
        canonical_ids = queries["first"].to_numpy()
        ids = block["vec_id"].to_numpy()
        copies = block["copies"].to_numpy()
        for batch in np.array_split(
            np.arange(len(query_vectors)), len(query_vectors) // _QUERY_BATCH_SIZE + 1
        ):
            match_counts[batch] = (
                (query_vectors[batch] @ block_vectors.T >= threshold)
                | (canonical_ids[batch, None] == ids)
            ) @ copies
    return queries.select(["vec_id", "n_links"]).append_column(
        "matches", pa.array(match_counts)
    )


def _estimate_recall(
    link_counts: DataFrame,
    distinct_vectors: DataFrame,
    threshold: float,
    sample_interval: int,
) -> float | None:
    """Estimate recall by comparing IDs divisible by ``sample_interval`` against all vectors, block by block.

    Return the lower of micro-averaged (per link) and macro-averaged (per query) recall, so that one large
    cluster can't mask misses elsewhere, or None if the sample has no true links. If the sample is less than
    half its expected size, IDs whose hash is divisible by ``sample_interval`` are also included.
    """
    id_filter = f"vec_id % {sample_interval} = 0"
    hash_filter = f"xxhash64(vec_id) % {sample_interval} = 0"
    n_rows, n_queries = link_counts.selectExpr(
        "count(*)", f"count_if({id_filter})"
    ).first()
    queries = link_counts.filter(
        id_filter
        if 2 * sample_interval * n_queries >= n_rows
        else f"{id_filter} OR {hash_filter}"
    )
    n_query_blocks = (
        max(n_queries, n_rows // sample_interval) // _AUDIT_BLOCK_QUERIES + 1
    )
    n_row_blocks = n_rows // _AUDIT_BLOCK_ROWS + 1

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        block_exprs = {
            bucket_col: f"pmod(hash(vec_id), {n_buckets})",
            replica_col: f"explode(sequence(0, {n_replicas - 1}))",
        }
        return with_columns(df, width="size(vector)", **block_exprs).groupBy(
            "width", "query_block", "row_block"
        )

    vectors = distinct_vectors.selectExpr("vec_id AS first", "vector AS vector")
    queries = null_safe_join(queries, vectors, ["first"])
    tiles = group_by_tile(
        spread(queries, "vec_id"),
        "query_block",
        n_query_blocks,
        "row_block",
        n_row_blocks,
    ).cogroup(
        group_by_tile(
            distinct_vectors, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
    )
    matches = tiles.applyInArrow(
        lambda query_block, block: _count_by_brute_force(query_block, block, threshold),
        _AUDIT_SCHEMA,
    )
    ground_truth = aggregate_by(
        matches, ["vec_id", "n_links"], true_links="sum(matches) - 1"
    ).filter("true_links > 0")
    return ground_truth.selectExpr(
        "least(sum(n_links) / sum(true_links), avg(n_links / true_links))"
    ).first()[0]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
    least_recall: float = 0.9,
    attempts: int = 3,
    audit_every: int = AUDIT_SAMPLE_INTERVAL,
) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``threshold`` and group them into connected components.

    ``n_links`` is each vector's link count, ``component_id`` is the smallest ``vec_id`` in its component, and
    ``kept`` flags the vector with that ID. There are no false positives. ``recall`` is the audited fraction of
    true links found, or null if the audited vectors have none. The index is built up to ``attempts`` times with
    increasingly large settings, and ``RuntimeError`` is raised if recall stays below ``least_recall``. The audit
    compares one in every ``audit_every`` vectors with all others, so increase it for billions of vectors.

    Each input row produces one output row. An ``embedding`` that is null, empty or all zeros, or that has a
    null or non-finite element, has no links. Rows with a null ID have no links and are kept. Only vectors of
    the same dimension can be linked. Rows that share an ID are represented by their smallest valid vector.
    Other columns are ignored, and empty input produces empty output.
    """
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast(vector_type).alias("vector")
    )
    valid_vectors = aggregate_by(
        rows.filter(f"vec_id IS NOT NULL AND {_IS_VALID_VECTOR}"),
        ["vec_id"],
        vector="min(vector)",
    )
    # Use a hash as the leading key so that sorting rarely has to compare full vectors.
    valid_vectors = valid_vectors.withColumn("hash", xxhash64("vector"))
    dedup_keys = ["hash", "vector"]
    distinct_vectors = settle(
        aggregate_by(valid_vectors, dedup_keys, vec_id="min(vec_id)", copies="count(*)")
    )
    members = settle(
        null_safe_join(
            valid_vectors,
            distinct_vectors.withColumnRenamed("vec_id", "first"),
            dedup_keys,
        ).drop(*dedup_keys)
    )
    for _ in range(attempts):
        search_results = settle(
            search_graph(
                build_graph(distinct_vectors, threshold, settings),
                threshold,
                settings.beam,
            )
        )
        totals = aggregate_by(
            search_results.withColumnRenamed("vec_id", "first"),
            ["first"],
            n_links="sum(n_links)",
        )
        link_counts = settle(
            with_columns(
                null_safe_join(members, totals, ["first"]),
                n_links="copies - 1 + nvl(n_links, 0)",
            )
        )
        recall = _estimate_recall(link_counts, distinct_vectors, threshold, audit_every)
        if recall is None or recall >= least_recall:
            break
        settings = settings.widened()
    else:
        raise RuntimeError(
            f"The index finds only {recall:.1%} of the links; give it larger shards."
        )

    components = connected_components(
        search_results.selectExpr("vec_id AS source", "root AS target")
    )
    assignments = null_safe_join(
        link_counts, components.withColumnRenamed("node", "first"), ["first"]
    )
    component_expr = "coalesce(component, first, vec_id)"
    return null_safe_join(rows.select("vec_id"), assignments, ["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        f"{component_expr} AS component_id",
        f"vec_id <=> {component_expr} AS kept",
        f"double({'NULL' if recall is None else recall}) AS recall",
    )
