"""Measure how term distributions diverge between the sources of each language, and which terms are overrepresented.

Smoothed term frequencies are stored as integer billionths, so sums are exact and independent of
aggregation order. All terms missing from a source have the same frequency, its *baseline*. The L1
distance between two sources is therefore the difference between their baselines times the vocabulary
size, plus a correction for each term present in either. Only these sparse entries are stored or shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carepanel.llm.arrays import find_runs
from carepanel.llm.term_counts import (
    GROUP_KEYS,
    TERM_WINDOW,
    count_terms,
    select_text_columns,
)
from carepanel.operators.relational import union_by_name, aggregate_by, with_columns
from carepanel.operators.skew import join_salted
from carepanel.workspace import materialise

SCALE = 1_000_000_000

_TILE_KEYS = ["lang", "term_block", "low", "high"]
_DISTANCE_SCHEMA = "lang string, source string, item string, value bigint"


def _smoothed_frequency(count_expr: str, total_expr: str, smoothing: int) -> str:
    """Build the smoothed frequency SQL, using decimals because counts above 9 billion overflow 64 bits when scaled."""
    scaled_expr = f"CAST({count_expr} + {smoothing} AS DECIMAL(20, 0)) * {SCALE}"
    return f"1 + ({scaled_expr}) div nullif({total_expr} + {smoothing} * n_terms, 0)"


def _count_vocabulary_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary term per group (``occurrences``) and per language (``in_lang``)."""
    vocab_counts = (
        count_terms(docs).filter(f"documents >= {min_documents}").drop("documents")
    )
    return with_columns(
        vocab_counts,
        in_lang=f"sum(occurrences) {TERM_WINDOW}",
        is_first=f"source = min(source) {TERM_WINDOW}",
    )


def _compute_group_totals(docs: DataFrame, vocab_counts: DataFrame) -> DataFrame:
    """Compute each group's ``total`` and its language's ``lang_total``, ``n_terms`` and ``n_sources``."""
    group_rows = union_by_name(
        [vocab_counts, select_text_columns(docs).select(GROUP_KEYS).distinct()]
    )
    group_totals = aggregate_by(
        group_rows,
        GROUP_KEYS,
        total="coalesce(sum(occurrences), 0)",
        n_terms="count_if(is_first)",
    )
    lang_aggs = {
        "lang_total": "sum(total)",
        "n_terms": "sum(n_terms)",
        "n_sources": "count(*)",
    }
    return with_columns(
        group_totals,
        **{name: f"{sql} OVER (PARTITION BY lang)" for name, sql in lang_aggs.items()},
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute partial distances between two source blocks over one term block. Rows with a null term hold baselines."""
    baseline_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid()).sort_by("source")
    baselines = baseline_rows["share"].to_numpy()
    blocks = baseline_rows["block"].to_numpy()
    source_indices = pc.index_in(
        term_rows["source"], baseline_rows["source"].combine_chunks()
    ).to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    freqs = term_rows["share"].to_numpy()
    term_indices = terms.indices.to_numpy()
    freq_matrix = np.zeros((len(terms.dictionary), len(baselines)), np.int64)
    freq_matrix[term_indices, source_indices] = freqs

    baseline_diffs = np.abs(baselines[:, None] - baselines)
    corrections = np.zeros_like(baseline_diffs)
    all_sources = np.arange(len(baselines))
    is_tile_pair = (
        blocks[:, None] + blocks == tile["low"][0].as_py() + tile["high"][0].as_py()
    )
    for start, length in zip(*find_runs(source_indices)):
        left = source_indices[start]
        left_rows = slice(start, start + length)
        others = all_sources[is_tile_pair[left]]
        other_freqs = freq_matrix[term_indices[left_rows, None], others]
        diffs = (
            np.abs(
                freqs[left_rows, None]
                - np.where(other_freqs > 0, other_freqs, baselines[others])
            )
            - baseline_diffs[left, others]
        )
        # To avoid double counting, a term present in both sources is corrected only for the lower-indexed one.
        corrections[left, others] = diffs.sum(
            axis=0, where=(other_freqs == 0) | (left < others)
        )

    baseline_distances = (
        baseline_diffs
        * tile["n_terms"][0].as_py()
        * (tile["term_block"][0].as_py() == 0)
    )
    left, right = np.nonzero(is_tile_pair & (all_sources[:, None] != all_sources))
    pairs = (
        baseline_rows.select(GROUP_KEYS)
        .take(left)
        .append_column("item", baseline_rows["source"].take(right))
    )
    return pairs.append_column(
        "value",
        pa.array((baseline_distances + corrections + corrections.T)[left, right]),
    )


def _compute_pairwise_distances(
    term_freqs: DataFrame, baselines: DataFrame, tile: tuple[int, int]
) -> DataFrame:
    """Compute the L1 distance over ``share`` for every pair of sources in a language, using term-by-source tiles."""
    n_term_blocks = f"(n_terms div {tile[0]} + 1)"
    n_source_blocks = f"(n_sources div {tile[1]} + 1)"
    rows = union_by_name(
        [
            with_columns(
                term_freqs, term_block=f"pmod(xxhash64(term), {n_term_blocks})"
            ),
            with_columns(
                baselines, term_block=f"explode(sequence(0, {n_term_blocks} - 1))"
            ),
        ]
    )
    replicated = with_columns(
        rows,
        block=f"pmod(xxhash64(source), {n_source_blocks})",
        other=f"explode(sequence(0, {n_source_blocks} - 1))",
    )
    keyed = with_columns(
        replicated, low="least(block, other)", high="greatest(block, other)"
    )
    tiles = keyed.select(
        *_TILE_KEYS, "source", "block", "term", "share", "n_terms"
    ).groupBy(_TILE_KEYS)
    partial_distances = tiles.applyInArrow(_compute_tile_distances, _DISTANCE_SCHEMA)
    return aggregate_by(partial_distances, [*GROUP_KEYS, "item"], value="sum(value)")


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    )
    return df.selectExpr(
        *GROUP_KEYS, f"'{part}' AS part", "item", "value", f"{rank_expr} AS rank"
    )


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    tile: tuple[int, int] = (2048, 128),
) -> DataFrame:
    """For each ``lang`` and ``source``, compute the distance to every other source and the overrepresented terms.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its documents. In a source,
    or a whole language, with N vocabulary term occurrences, a term occurring ``count`` times has the frequency
    ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``.

    Where ``part`` is ``pair``, ``item`` is another source and ``value`` is the L1 distance between their frequencies:
    0 for identical distributions and about ``2 * SCALE`` for disjoint ones. Where ``part`` is ``term``, ``item`` is
    one of the source's ``top_terms`` most overrepresented terms and ``value`` is how far its frequency exceeds the
    language's. ``rank`` orders by descending value, with ties broken by the item's code points.

    Null texts, languages and sources are treated as empty strings, and duplicate rows are each counted. A source
    with no terms is still compared, and all distances are 0 if the vocabulary is empty. A language with one source
    produces no rows, as does empty input. Texts are never truncated, and other columns are ignored. ``tile`` is the
    approximate number of terms and sources that a task compares at once, and does not affect the result.
    """
    if smoothing < 1:
        raise ValueError(
            "smoothing must be 1 or more, or a source without terms would have no shares."
        )
    vocab_counts = materialise(_count_vocabulary_terms(docs, min_documents))
    group_totals = materialise(_compute_group_totals(docs, vocab_counts))
    term_freqs = with_columns(
        join_salted(vocab_counts, group_totals, GROUP_KEYS, "inner"),
        share=_smoothed_frequency("occurrences", "total", smoothing),
    )
    baselines = with_columns(
        group_totals,
        share=f"coalesce({_smoothed_frequency('0', 'total', smoothing)}, 0)",
    )
    excess_freqs = with_columns(
        term_freqs,
        item="term",
        value=f"share - ({_smoothed_frequency('in_lang', 'lang_total', smoothing)})",
    )
    ranked_terms = _rank_items(excess_freqs.filter("value > 0"), "term").filter(
        f"rank <= {top_terms}"
    )
    return _rank_items(
        _compute_pairwise_distances(term_freqs, baselines, tile), "pair"
    ).unionByName(ranked_terms)
