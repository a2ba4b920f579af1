import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from carepanel.llm import jaccard_join
from carepanel.llm.arrays import hash64
from carepanel.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from carepanel.llm.queries import near_duplicate_classes
from carepanel.llm.signatures import sign
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    capture_intermediate_tables,
    reference_connected_components,
    words,
)
from tests.support import assert_rows_equal, read_rows


def reference_jaccard_clusters(rows, threshold=Fraction(3, 4), width=5):
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    inverted_index = defaultdict(list)
    for row_index, (doc_id, shingles) in enumerate(shingle_sets):
        for shingle in shingles if doc_id is not None else ():
            inverted_index[shingle].append(row_index)
    pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    candidates = ((*shingle_sets[i], *shingle_sets[j]) for i, j in pairs)
    edges = [
        (left_id, right_id)
        for left_id, a, right_id, b in candidates
        if len(a & b) >= threshold * len(a | b)
    ]
    components = reference_connected_components({doc_id for doc_id, _ in rows}, edges)
    return [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(2, 5), Fraction(1)])
def test_sets_at_threshold_always_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    for _ in range(1500):
        n_common = int(rng.integers(1, rng.choice([8, 60, 400])))
        n_differing = int(n_common / threshold) - n_common
        hashes = np.sort(hash64(rng.integers(0, 2**62, n_common + n_differing)))
        frequencies = rng.choice([2, 3, 900], len(hashes))
        # Membership codes: 0 = in both sets; 1, 2 = in one set and elsewhere in the corpus; 3, 4 = unique to one set.
        membership = rng.permutation(
            [0] * n_common + [*rng.choice(rng.integers(1, 5, 2), n_differing)]
        )
        shared_masks = [np.isin(membership, (0, side)) for side in (1, 2)]
        shared_counts = np.array([mask.sum() for mask in shared_masks])
        sizes = shared_counts + [(membership == 3).sum(), (membership == 4).sum()]
        columns = (
            np.concatenate([values[mask] for mask in shared_masks])
            for values in (hashes, frequencies)
        )
        signatures, counts = sign(*columns, shared_counts, sizes, threshold)
        assert set(signatures[: counts[0]]) & set(signatures[counts[0] :])


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(3, 4), 5), (Fraction(1, 2), 2)]
)
def test_clusters_match_brute_force_on_edge_cases(spark, threshold, width):
    rng = random.Random(2)
    original = generate_text(0, 60)
    chain_words = generate_text(1, 300).split()
    long_text = generate_text(2, 20_000)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 0, 200),
    ]
    texts += [
        replace_random_words(original, seed, 1 + seed % 6 * 6 // width)
        for seed in range(120)
    ] + [generate_text(3, 30)] * 20
    texts += [
        " ".join(chain_words[i : i + 46])
        for i in (*range(0, 120, 6), *range(121, 250, 7))
    ]
    texts += [
        f"{generate_text(4, 50)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 160)
    ]
    rows = [
        *zip(rng.sample(range(-99, 10**12), len(texts)), texts),
        (None, original),
        (None, "alone"),
    ]
    rows += [
        (-100, generate_text(5, 9)),
        (-100, generate_text(5, 9)),
        (5, generate_text(5, 9)),
        (5, generate_text(6, 9)),
        (6, generate_text(6, 10)),
    ]
    docs = documents(spark, rows)
    clusters = cluster_near_duplicates(
        docs, float(threshold), width, block_bytes=50_000, tile_shingles=2000
    )
    assert_rows_equal(clusters, reference_jaccard_clusters(rows, threshold, width))


def make_templated_documents(count):
    """Return documents generated from one template, along with their expected clusters.

    The template has 300 words, including 20 slots with 6 possible values each. Two documents are
    near-duplicates if at least 12 slots match.
    """
    slot_values = np.random.default_rng(count).integers(6, size=(count, 20))
    texts = [
        " ".join(
            f"v{i}x{slots[i // 15]}" if i % 15 == 7 else f"w{i}" for i in range(300)
        )
        for slots in slot_values
    ]
    edges = [
        (i, j)
        for i, slots in enumerate(slot_values)
        for j in np.flatnonzero((slot_values == slots).sum(1) >= 12)
    ]
    return list(enumerate(texts)), reference_connected_components(range(count), edges)


def test_templated_documents_are_shuffled_compressed_to_a_single_cell(
    spark, monkeypatch
):
    (rows, components), tables = make_templated_documents(
        3000
    ), capture_intermediate_tables(monkeypatch, jaccard_join)
    assert len(set(components.values())) < len(rows) - 20
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows)),
        [(doc_id, 296, cluster_id) for doc_id, cluster_id in components.items()],
    )
    n_chunks, n_cells, shuffled_bytes = (
        tables[-1]
        .selectExpr(
            "count(*)", "count(DISTINCT cell)", "sum(length(sets) * chunks_met)"
        )
        .first()
    )
    assert (
        n_chunks > 2
        and n_cells == 1
        and shuffled_bytes < sum(len(text) for _, text in rows)
    )


def test_count_links_reports_near_duplicates_per_document(spark):
    texts = [
        replace_random_words(generate_text(0, 60), seed, seed % 3) for seed in range(90)
    ]
    texts += [generate_text(1, 9), generate_text(1, 9), "alone", None, None]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}
        for tokens in map(words, texts)
    ]
    expected = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    clusters = cluster_near_duplicates(
        documents(spark, enumerate(texts)), count_links=True, tile_shingles=2000
    )
    assert_rows_equal(clusters.select("doc_id", "n_links"), enumerate(expected))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    docs = documents(
        spark,
        [
            (3, text),
            (2, replace_random_words(text, 0, 1)),
            (4, "other"),
            (4, "other"),
            (5, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (4,), (5,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert_rows_equal(
        near_duplicate_classes(spark, small_dir), reference_jaccard_clusters(rows)
    )
