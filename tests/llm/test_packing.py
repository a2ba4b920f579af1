import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carepanel.llm.configurations import solve_knapsack, plan_sequences
from carepanel.llm.corpus import resolve_tokenizer_path
from carepanel.llm.packing import assemble_sequences, pack_pieces
from carepanel.llm.pieces import CachingEncoder, tokenize_into_pieces
from carepanel.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    packed_pieces,
    build_packing_manifest,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, read_rows

FRAGMENTS = [
    *"aSéÉßΣİ'.,!1  \n\u00a0\u0301\x1c中",
    "ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def count_packed_sequences(histogram, capacity):
    patterns = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for length_counts, repeats in patterns:
        assert (
            0
            < sum(length * count for length, count in length_counts.items())
            <= capacity
            and repeats > 0
        )
        packed_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert packed_counts == Counter(histogram)
    return sum(pattern.repeats for pattern in patterns)


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (*offsets, sum(lengths)) == (0, *accumulate(lengths)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.fixture(scope="module")
def word_encoders():
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return CachingEncoder(Path(path).read_text()), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(word_encoders, texts):
    encoder, tokenizer = word_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert encoder.by_words and (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(30):
        sizes, values = rng.choice(np.arange(4, 21), 4, replace=False), rng.random(4)
        feasible = [
            counts for counts in product(range(6), repeat=4) if sizes @ counts <= 20
        ]
        solution = solve_knapsack(sizes, values, 20)
        assert sizes @ solution <= 20 and values @ solution == pytest.approx(
            max(values @ counts for counts in feasible)
        )


@settings(deadline=None, database=None, max_examples=25)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_every_piece_is_planned_exactly_once(histogram):
    count_packed_sequences(histogram, 30)


def test_small_plans_are_near_optimal():
    def find_min_bins(lengths, free_space=()):
        if not lengths:
            return len(free_space)
        placements = {
            (*free_space[:i], space - lengths[0], *free_space[i + 1 :])
            for i, space in enumerate((*free_space, 20))
        }
        return min(
            find_min_bins(lengths[1:], placement)
            for placement in placements
            if min(placement) >= 0
        )

    cases = np.random.default_rng(0).integers(3, 14, (40, 8)).tolist()
    optimality_gaps = [
        count_packed_sequences(Counter(lengths), 20) - find_min_bins(lengths)
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 2


def test_linear_program_beats_best_fit_decreasing():
    # The optimum is 900 sequences; best-fit decreasing needs 1,100.
    assert count_packed_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) <= 905


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_edge_case_documents_round_trip_through_sequences(spark, name):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 31 + "a"),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, generate_text(0, 5000)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), resolve_tokenizer_path(name), 1, 32
        ),
        32,
    )
    pieces = packed_df.collect()
    assert_gapless(pieces, 32)
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    actual = [
        (row.doc_id, row.start, sequences[row.sequence_id][row.offset :][: row.length])
        for row in pieces
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, start, ids[start : start + 32])
            for doc_id, ids in encoded
            for start in range(0, len(ids), 32)
        ],
    )


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = with_conflicting_columns(
        spark.range(100).selectExpr("id AS doc_id", "0 AS piece", "5 AS length")
    )
    packed_df = pack_pieces(pieces, 10)
    assert assert_gapless(packed_df.collect(), 10) == 50 and set(packed_df.columns) == {
        *pieces.columns,
        "sequence_id",
    }
    with pytest.raises(ValueError, match="100 pieces"):
        pack_pieces(pieces, 4)


def test_empty_input_returns_no_rows(spark):
    assert build_packing_manifest(documents(spark, [])).collect() == []


def test_sample_corpus_packing_is_near_optimal(spark, small_dir, word_encoders):
    pieces = packed_pieces(spark, small_dir).collect()
    expected = []
    for row in read_rows(small_dir, "documents"):
        ids = np.array(
            [*word_encoders[1].encode(row["text"], add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert_rows_equal([row[:5] for row in pieces], expected)
    assert assert_gapless(pieces, 4096) <= sum(row.length for row in pieces) // 4096 + 2
