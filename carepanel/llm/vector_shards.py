"""Cluster vectors into overlapping shards so that similar vectors share a shard.

Oversized shards are split recursively by k-means on a bounded per-shard sample until all are small
enough, so the number of shards grows with the data. Centroids are never collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carepanel.llm.arrays import combine_hashes, flatten_lists, hash64
from carepanel.llm.exchange import settle
from carepanel.operators.relational import union_by_name, aggregate_by, with_columns
from carepanel.operators.skew import join_salted
from carepanel.workspace import materialise

MAX_CENTROIDS = 1024
SAMPLES_PER_CENTROID = 32

_CENTROIDS_SCHEMA = "shard bigint, centres binary"
_CANDIDATES_SCHEMA = "vec_id bigint, shard bigint, nearness double"
_ITERATIONS = 6
_ROW_BATCH_SIZE = 2048
_MAX_SPLIT_FRACTION = 0.75


def normalise_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as L2-normalised rows of a float64 matrix. They must be non-zero and of equal dimension."""
    vectors = flatten_lists(column)[0].astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_to_centroids(
    vectors: np.ndarray, centres: np.ndarray, overlap: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and centroid indices for each row's ``overlap`` nearest centroids, if at most ``radius`` farther than the nearest."""
    pairs, overlap = [], min(overlap, len(centres))
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        distances = np.sqrt(
            np.maximum(2 - 2 * vectors[start : start + _ROW_BATCH_SIZE] @ centres.T, 0)
        )
        nearest = np.argpartition(distances, overlap - 1, axis=1)[:, :overlap]
        within_radius = (
            np.take_along_axis(distances, nearest, axis=1)
            <= distances.min(axis=1, keepdims=True) + radius
        )
        pairs.append(
            np.stack([start + np.nonzero(within_radius)[0], nearest[within_radius]])
        )
    return tuple(np.hstack(pairs))


def _fit_centroids(sample: pa.Table, overlap: int, radius: float) -> pa.Table:
    """Fit a shard's k-means centroids. Return no row if the split would be ineffective, as with near-duplicates."""
    sample = sample.take(np.argsort(hash64(sample["vec_id"].to_numpy())))
    vectors = normalise_vectors(sample["vector"]).astype(np.float32)
    centres = vectors[: sample["n_centres"][0].as_py()]
    for _ in range(_ITERATIONS):
        sums = centres * np.float32(1e-3)
        np.add.at(sums, _assign_to_centroids(vectors, centres, 1, radius)[1], vectors)
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centres = centres[
            ~np.tril(2 - 2 * centres @ centres.T <= (radius / 2) ** 2, -1).any(axis=1)
        ]
    cluster_fractions = np.bincount(
        _assign_to_centroids(vectors, centres, overlap, radius)[1]
    ) / len(vectors)
    result = pa.table({"shard": sample["shard"][:1], "centres": [centres.tobytes()]})
    return result if (cluster_fractions**2).sum() <= _MAX_SPLIT_FRACTION else result[:0]


def _propose_shard_assignments(
    members: pa.Table, model: pa.Table, overlap: int, radius: float
) -> pa.Table:
    if not len(members) or not len(model):
        return pa.table(
            {
                "vec_id": np.zeros(0, np.int64),
                "shard": np.zeros(0, np.int64),
                "nearness": np.zeros(0),
            }
        )
    members = members.sort_by("vec_id")
    vectors = normalise_vectors(members["vector"]).astype(np.float32)
    centres = np.frombuffer(model["centres"][0].as_py(), np.float32).reshape(
        -1, vectors.shape[1]
    )
    rows, cluster_ids = _assign_to_centroids(vectors, centres, overlap, radius)
    shards = combine_hashes(
        hash64(members["shard"].to_numpy()[rows]), cluster_ids
    ).view(np.int64)
    similarity = np.einsum(
        "ij,ij->i", vectors[rows], centres[cluster_ids], dtype=np.float64
    )
    return pa.table(
        {
            "vec_id": members["vec_id"].take(rows),
            "shard": shards,
            "nearness": similarity,
        }
    )


def overlapping_shards(
    vectors: DataFrame,
    threshold: float,
    shard_size: int,
    overlap: int,
    most_centres: int = MAX_CENTROIDS,
) -> DataFrame:
    """Return one row per ``vec_id`` and assigned ``shard``, with the shard's ``n_members``.

    Each split proposes up to ``overlap`` child shards for each shard a vector is in, and only the ``overlap``
    nearest overall are kept, so replication is bounded at any split depth. Vectors of different dimensions never
    share a shard. A shard that can't be split stays larger than ``shard_size``.
    """
    radius = math.sqrt(max(2 - 2 * threshold, 0))
    vectors = vectors.select("vec_id", "vector")
    n_centres_expr = f"least({most_centres}, greatest({4 * overlap**2}, {2 * overlap} * n_members div {shard_size}))"
    assignments = vectors.selectExpr(
        "vec_id", "bigint(size(vector)) AS shard", "0D AS nearness", "true AS is_new"
    )
    while True:
        sizes = materialise(
            aggregate_by(
                assignments, ["shard"], n_members="count(*)", is_new="any(is_new)"
            )
        )
        with_sizes = join_salted(assignments.drop("is_new"), sizes, ["shard"])
        needs_split = f"is_new AND n_members > {shard_size}"
        if sizes.filter(needs_split).isEmpty():
            return with_sizes.select("vec_id", "shard", "n_members")
        oversized = with_columns(
            with_sizes.filter(needs_split), n_centres=n_centres_expr
        )
        sample = oversized.filter(
            f"pmod(xxhash64(vec_id, shard), n_members) < n_centres * {SAMPLES_PER_CENTROID}"
        )
        sample_by_shard = vectors.join(sample, "vec_id").groupBy("shard")
        models = materialise(
            sample_by_shard.applyInArrow(
                lambda rows: _fit_centroids(rows, overlap, radius), _CENTROIDS_SCHEMA
            )
        )

        salted = with_columns(
            oversized, part=f"pmod(xxhash64(vec_id), n_members div {shard_size} + 1)"
        )
        all_salts_expr = f"explode(sequence(0, n_members div {shard_size})) AS part"
        replicated_models = models.join(sizes, "shard").selectExpr(
            "shard AS shard", all_salts_expr, "centres"
        )
        cogrouped = (
            vectors.join(salted, "vec_id")
            .groupBy("shard", "part")
            .cogroup(replicated_models.groupBy("shard", "part"))
        )
        proposals = cogrouped.applyInArrow(
            lambda rows, model: _propose_shard_assignments(
                rows, model, overlap, radius
            ),
            _CANDIDATES_SCHEMA,
        )
        unsplit = join_salted(
            assignments, models.select("shard"), ["shard"], "left_anti"
        )
        candidates = union_by_name(
            [
                with_columns(proposals, is_new="true"),
                with_columns(unsplit, is_new="false"),
            ]
        )
        ranked = with_columns(
            candidates,
            rank="row_number() OVER (PARTITION BY vec_id ORDER BY nearness DESC, shard)",
        )
        assignments = settle(ranked.filter(f"rank <= {overlap}").drop("rank"))
