import numpy as np
import pytest

from carepanel.llm import embedding_dedup, vector_shards
from carepanel.llm.embedding_dedup import (
    IndexSettings,
    build_graph,
    find_embedding_duplicates,
    search_graph,
)
from carepanel.llm.proximity_graph import robust_prune
from carepanel.llm.queries import embedding_components
from carepanel.workspace import materialise
from tests.llm.support import (
    capture_intermediate_tables,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
            2
        )
    )


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, near duplicates around the threshold, a cluster larger than a shard, and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 24))
    near_duplicates = base_vectors[:400] + rng.normal(size=(400, 24)) * rng.uniform(
        0.05, 0.4, (400, 1)
    )
    cluster = base_vectors[500] + 0.1 * rng.normal(size=(450, 24))
    return rng.permutation(
        np.vstack(
            [base_vectors, near_duplicates, cluster, base_vectors[:20], cluster[:5]]
        )
    )


def test_robust_prune_drops_candidate_occluded_by_neighbour():
    angles = np.radians([0, 10, -15, 20])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbour_mask = robust_prune(
        unit_vectors, np.array([0]), np.array([[0, 1, 2, 3]]), 3, 1.2
    )
    assert neighbour_mask.tolist() == [[False, True, True, False]]


def test_finds_duplicates_with_high_recall_and_no_false_positives(spark, vectors):
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    actual = (
        find_embedding_duplicates(embeddings_df, settings=IndexSettings(shard_size=200))
        .orderBy("vec_id")
        .collect()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= adjacency.sum(axis=1)).all() and (
        n_links == adjacency.sum(axis=1)
    ).mean() > 0.97
    assert all(components[row.component_id] == components[row.vec_id] for row in actual)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in actual]) > 0.99
    )
    assert all(
        row.kept == (row.vec_id == row.component_id) and row.recall >= 0.9
        for row in actual
    )


def test_raises_when_index_recall_is_below_minimum(spark, vectors):
    embeddings_df = embeddings(
        spark, [(50 * i, vector) for i, vector in enumerate(vectors.tolist())]
    )
    with pytest.raises(RuntimeError, match="finds only"):
        find_embedding_duplicates(
            embeddings_df,
            settings=IndexSettings(shard_size=600, overlap=1),
            least_recall=0.99,
            attempts=1,
        )


def test_replication_factor_does_not_grow_with_split_depth(spark, monkeypatch):
    rows = enumerate(np.random.default_rng(1).normal(size=(3000, 16)).tolist())
    vectors_df = spark.createDataFrame(rows, ["vec_id", "vector"])
    levels = capture_intermediate_tables(monkeypatch, vector_shards)
    vector_shards.overlapping_shards(
        materialise(vectors_df), 0.95, shard_size=90, overlap=2, most_centres=8
    )
    assert len(levels) >= 3
    for assignments_df in levels:
        assert tuple(
            assignments_df.groupBy("vec_id")
            .count()
            .selectExpr("count(*)", "max(count)")
            .first()
        ) == (3000, 2)


def test_search_starts_at_medoids_and_follows_merged_edges_across_shards(
    spark, monkeypatch
):
    # Vectors 0 and 2 are close but share no shard. Each shares one with vector 1, which lies between them.
    vector_rows = [
        (vec_id, [float(np.cos(angle)), float(np.sin(angle))], 1)
        for vec_id, angle in enumerate([0, 0.1, 0.2, 2, 3])
    ]
    assignment_rows = [(0, 7, 3), (1, 7, 3), (3, 7, 3), (1, 8, 3), (2, 8, 3), (4, 8, 3)]
    assignments_df = spark.createDataFrame(
        assignment_rows, ["vec_id", "shard", "n_members"]
    )
    monkeypatch.setattr(
        embedding_dedup, "overlapping_shards", lambda *_: assignments_df
    )
    graph = materialise(
        build_graph(
            spark.createDataFrame(vector_rows, ["vec_id", "vector", "copies"]),
            0.95,
            IndexSettings(),
        )
    )
    assert_rows_equal(
        search_graph(graph, 0.95, 4).groupBy("vec_id").sum("n_links"),
        [(0, 2), (1, 2), (2, 2)],
    )
    clear_medoids_expr = "transform(places, place -> struct(place.shard, place.piece, place.n_pieces, false AS is_medoid))"
    assert search_graph(
        graph.selectExpr("* EXCEPT (places)", f"{clear_medoids_expr} AS places"),
        0.95,
        4,
    ).isEmpty()


def test_recall_is_measured_for_any_ids_and_null_without_ground_truth_links(
    spark, vectors, tmp_path
):
    odd_ids_df = embeddings(
        spark, [(2 * i + 1, vector) for i, vector in enumerate(vectors[:500].tolist())]
    )
    odd_ids_df.selectExpr("vec_id", "CAST(embedding AS array<float>)").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert 0.9 <= embedding_components(spark, str(tmp_path)).first().recall <= 1
    # The last two vectors have a cosine similarity of exactly 0.5, and the only vector sampled for recall has no links.
    at_threshold_df = embeddings(
        spark, [(0, [-1.0, 0.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0] * 4)]
    )
    actual = find_embedding_duplicates(at_threshold_df, 0.5).select(
        "vec_id", "n_links", "recall"
    )
    assert_rows_equal(actual, [(0, 0, None), (1, 1, None), (2, 1, None)])


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (10, [1.0, 0.0]),
        (11, [1e300, 1e299]),
        (12, [1.0, 0.0]),
        (12, [1.0, 0.0]),
        (13, [1.0, 0.0, 0.0]),
    ]
    rows += [(14, [-1.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors)]
    expected = [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (12, 2, 10, False),
        (None, 0, None, True),
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in (13, 14, *range(len(invalid_vectors)))
    ]
    assert_rows_equal(
        find_embedding_duplicates(embeddings(spark, rows)).drop("recall"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
