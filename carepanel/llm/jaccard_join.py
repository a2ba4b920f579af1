"""Exact Jaccard self-join on word shingles, reduced to clusters of near-duplicate documents.

1. Exact duplicates are linked to the copy with the smallest id, which represents them from then on.
2. Shingles are counted across the corpus. A set with too many unique shingles cannot match; the rest
   get PartEnum ``signatures``, which are the blocking keys for candidate pairs.
3. Each set is compared with the most representative sets (pivots) that share its signatures. This
   connects a group of near-duplicates of any size with two comparisons per member.
4. Where a signature still spans several clusters, the cross-cluster pairs are compared. A large
   group, such as pages from one template, is split into chunks that are compressed once and then compared
   in tiles of bounded size. Pairs within a cluster can't change the result, so they are never enumerated.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from carepanel.llm.corpus import WORD_PATTERN, select_id_and_text
from carepanel.llm.exchange import choose_bucket_count, settle
from carepanel.llm.set_tiles import (
    LINKED_CHUNK_SCHEMA,
    LINK_SCHEMA,
    count_similar_documents,
    is_similar,
    link_chunk,
    link_tile,
)
from carepanel.llm.signed_sets import build_shingle_signatures
from carepanel.operators.graph import connected_components
from carepanel.operators.relational import (
    null_safe_join,
    spread,
    aggregate_by,
    default_partition_count,
    with_columns,
)
from carepanel.operators.skew import join_salted
from carepanel.workspace import materialise

BLOCK_BYTES = 8 << 20
TILE_SHINGLES = 1 << 21

_MIN_CHUNK_SIZE = 1 << 14
_TILE_KEY_EXPRS = {"low": "least(chunk, other)", "high": "greatest(chunk, other)"}


def _find_unresolved_sets(sets: DataFrame) -> DataFrame:
    """Return the sets of each signature that spans several ``label`` values, filtered to sizes that could match.

    A signature's ``pivot`` is its set with the smallest fraction of unique shingles.
    """
    pivot_score = "shiftleft(1024 * reach div size, 40) + shiftrightunsigned(xxhash64(doc_id), 24)"
    exploded = sets.selectExpr(
        "doc_id", "label", "size", "reach", "explode(signatures) AS signature"
    )
    signature_stats = aggregate_by(
        exploded,
        ["signature"],
        cell="min(label)",
        last_label="max(label)",
        smallest="min(size)",
        farthest="max(reach)",
        pivot=f"max_by(doc_id, {pivot_score})",
        pivot_typical=f"max({pivot_score})",
    )
    unresolved = null_safe_join(
        exploded, signature_stats.filter("cell < last_label"), ["signature"], "inner"
    )
    return unresolved.filter("reach >= smallest AND size <= farthest")


def _link_to_pivots(sets: DataFrame, threshold: Fraction) -> DataFrame:
    members = _find_unresolved_sets(with_columns(sets, label="doc_id")).filter(
        "doc_id != pivot"
    )
    votes = aggregate_by(
        members, ["doc_id", "pivot", "pivot_typical"], votes="count(*)"
    )
    best_pivots = "array_distinct(array(max_by(pivot, struct(votes, pivot_typical)), max_by(pivot, pivot_typical)))"
    with_pivots = null_safe_join(
        sets, aggregate_by(votes, ["doc_id"], pivots=best_pivots), ["doc_id"], "inner"
    )
    pairs = null_safe_join(
        with_pivots.selectExpr(
            "doc_id", "size", "shingles", "explode(pivots) AS pivot"
        ),
        sets.selectExpr(
            "doc_id AS pivot", "size AS pivot_size", "shingles AS pivot_shingles"
        ),
        ["pivot"],
        "inner",
    )
    intersection_size = size(array_intersect("shingles", "pivot_shingles")).cast(
        "bigint"
    )
    is_match = is_similar(intersection_size, col("size"), col("pivot_size"), threshold)
    return pairs.filter(is_match).selectExpr("doc_id AS source", "pivot AS target")


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Assign the sets of unresolved signatures to comparison groups (``cell``). A signature's sets share a cell.

    Signatures with the same minimum label form a cell, which is then merged into the lowest cell of any of its
    sets. A template's many signatures thus end up in one cell, so its sets aren't replicated per signature.
    """
    members = materialise(
        _find_unresolved_sets(sets).select("cell", "doc_id", "label", "size").distinct()
    )
    first_cells = with_columns(
        members, first_cell="min(cell) OVER (PARTITION BY doc_id)"
    )
    reassigned = join_salted(
        members,
        aggregate_by(first_cells, ["cell"], first_cell="min(first_cell)"),
        ["cell"],
    )
    return materialise(
        reassigned.selectExpr(
            "first_cell AS cell", "doc_id", "label", "size"
        ).distinct()
    )


def _assign_chunks(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition each cell into chunks so that every cross-cluster pair falls within one chunk or one tile.

    In a cell too large for one chunk, the largest cluster (``core``) and the rest are chunked separately, and each
    non-core chunk is paired with every other chunk. The chunk size is reduced when tasks would outnumber tiles.
    """
    members = _assign_cells(sets)
    balanced_size = (members.agg(F.sum("size")).first()[0] or 0) // math.isqrt(
        2 * default_partition_count(sets.sparkSession)
    )
    chunk_size = min(max(balanced_size, _MIN_CHUNK_SIZE), tile_shingles // 2 + 1)
    cells = aggregate_by(
        aggregate_by(members, ["cell", "label"], weight="sum(size)"),
        ["cell"],
        core=f"if(sum(weight) > {chunk_size}, max_by(label, struct(weight, label)), NULL)",
        core_chunks=f"if(sum(weight) > {chunk_size}, ceil(max(weight) / {chunk_size}), 0)",
        rest_chunks=f"ceil((sum(weight) - max(weight)) / {chunk_size})",
    )
    chunked = join_salted(
        members, cells.filter("rest_chunks > 0"), ["cell"], "inner"
    ).selectExpr(
        "cell",
        "doc_id",
        "if(label = core, rest_chunks + pmod(hash(doc_id, cell), core_chunks), pmod(hash(doc_id, cell), rest_chunks))"
        " AS chunk",
        "rest_chunks + core_chunks AS n_chunks",
        "if(label = core, rest_chunks, rest_chunks + core_chunks) AS chunks_met",
    )
    return null_safe_join(chunked, sets, ["doc_id"], "inner")


def _find_spanning_links(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    pivot_components = connected_components(
        _link_to_pivots(sets, threshold)
    ).selectExpr("node AS doc_id", "component AS label")
    labelled = settle(
        with_columns(
            null_safe_join(sets, pivot_components, ["doc_id"]),
            label="coalesce(label, doc_id)",
        )
    )
    grouped = _assign_chunks(labelled, tile_shingles).groupBy("cell", "chunk")
    chunks = settle(
        grouped.applyInArrow(
            lambda chunk: link_chunk(chunk, threshold), LINKED_CHUNK_SCHEMA
        )
    )
    chunk_pairs = chunks.dropna().selectExpr(
        "cell", "chunk", "sets", "explode(sequence(0, chunks_met - 1)) AS other"
    )
    tiles = spread(
        with_columns(chunk_pairs.filter("other != chunk"), **_TILE_KEY_EXPRS),
        "cell",
        *_TILE_KEY_EXPRS,
    ).groupBy("cell", *_TILE_KEY_EXPRS)
    cross_chunk_links = tiles.applyInArrow(
        lambda tile: link_tile(tile, threshold), LINK_SCHEMA
    )
    return cross_chunk_links.union(
        chunks.selectExpr("inline(arrays_zip(sources, targets))")
    ).union(pivot_components)


class _SelfJoinResult(NamedTuple):
    """Row ids and digests, shingle sets with signatures, the component of each non-root id, and the threshold."""

    rows: DataFrame
    sets: DataFrame
    components: DataFrame
    threshold: Fraction


def _self_join(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    block_bytes: int,
    tile_shingles: int,
) -> _SelfJoinResult:
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = select_id_and_text(docs).withColumn(
        "digest", when(col("text").rlike(WORD_PATTERN), unhex(sha2("text", 256)))
    )
    rows = materialise(
        texts.select("doc_id", "digest", octet_length("text").alias("n_bytes"))
    )
    canonical_ids = aggregate_by(
        rows.filter("digest IS NOT NULL"), ["digest"], first="min(doc_id)"
    )
    duplicates = materialise(
        null_safe_join(rows, canonical_ids, ["digest"], "inner").filter(
            "NOT doc_id <=> first"
        )
    )
    n_buckets = choose_bucket_count(
        docs.sparkSession, rows.agg(F.sum("n_bytes")).first()[0] or 0, block_bytes
    )

    sets = build_shingle_signatures(
        texts.filter(col("text").rlike(WORD_PATTERN)),
        duplicates,
        shingle_words,
        ratio,
        n_buckets,
    )
    links = _find_spanning_links(sets.filter("reach > 0"), ratio, tile_shingles)
    components = connected_components(
        links.union(duplicates.select("doc_id", "first"))
    ).toDF("doc_id", "component")
    return _SelfJoinResult(rows, sets, components, ratio)


def _count_links(join_result: _SelfJoinResult, tile_shingles: int) -> DataFrame:
    """Count the other documents linked to each text, by ``digest``. Only pairs within a cluster need comparing."""
    rows, sets, components, threshold = join_result
    doc_counts = aggregate_by(
        rows.filter("digest IS NOT NULL").distinct(),
        ["digest"],
        holders="count(doc_id)",
    )
    candidates = null_safe_join(
        null_safe_join(sets.filter("reach > 0"), doc_counts, ["digest"]),
        components,
        ["doc_id"],
    )
    members = materialise(
        with_columns(candidates, component="coalesce(component, doc_id)")
    )
    chunk_counts = aggregate_by(
        members, ["component"], n_chunks=f"ceil(2 * sum(size) / {tile_shingles})"
    )
    chunk_pairs = with_columns(
        null_safe_join(members, chunk_counts, ["component"]),
        chunk="pmod(xxhash64(digest), n_chunks)",
        other="explode(sequence(0, n_chunks - 1))",
    )
    tiles = with_columns(chunk_pairs, **_TILE_KEY_EXPRS).groupBy(
        "component", *_TILE_KEY_EXPRS
    )
    link_counts = tiles.applyInArrow(
        lambda tile: count_similar_documents(tile, threshold),
        "digest binary, n_links bigint",
    )
    return aggregate_by(
        link_counts.union(doc_counts.selectExpr("digest", "holders - 1")),
        ["digest"],
        n_links="sum(n_links)",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its connected component.

    Texts are tokenised on ASCII whitespace, with A to Z lowercased. A text of fewer than
    ``shingle_words`` words is a single shingle. Two documents are linked if the Jaccard similarity of their
    shingles, compared by 64-bit hash, is at least ``threshold``. There are no false negatives.
    ``block_bytes`` and ``tile_shingles`` bound per-task memory and don't affect the result.

    ``count_links`` adds ``n_links``, the number of other documents linked directly. Unlike clustering,
    this requires comparing every pair of distinct texts in a group of near-duplicates.

    Each input row produces one output row. A null or blank text has no shingles and no links. Rows
    that share an id are one document, which can be linked through any of their texts. A null id has
    no links and a null ``component_id``. Other columns are ignored, very long texts are not
    truncated, and empty input produces empty output.
    """
    join_result = _self_join(docs, threshold, shingle_words, block_bytes, tile_shingles)
    with_sizes = null_safe_join(
        join_result.rows, join_result.sets.select("digest", "size"), ["digest"]
    )
    clustered = null_safe_join(with_sizes, join_result.components, ["doc_id"])
    columns = [
        "doc_id",
        "coalesce(size, 0) AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
    ]
    if count_links:
        clustered = null_safe_join(
            clustered, _count_links(join_result, tile_shingles), ["digest"]
        )
        columns.append("if(doc_id IS NULL, 0, coalesce(n_links, 0)) AS n_links")
    return clustered.selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    duplicates = _self_join(
        docs, threshold, shingle_words, block_bytes, TILE_SHINGLES
    ).components
    rows = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), struct("*").alias("row")
    )
    row_number = "row_number() OVER (PARTITION BY doc_id ORDER BY row.text NULLS LAST)"
    deduplicated = with_columns(
        rows.join(duplicates, "doc_id", "left_anti"), nth=row_number
    ).filter("nth = 1")
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))
