import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carepanel.llm import substring_dedup
from carepanel.llm.queries import repeated_text
from carepanel.llm.substring_dedup import remove_repeats
from carepanel.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    capture_intermediate_tables,
)
from tests.support import assert_rows_equal, read_rows


def reference_substring_dedup(rows, window):
    """Deduplicate substrings by brute force, yielding each document's ID, removed spans and kept bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + window]] < doc_id
            ):
                removed_mask[offset : offset + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", removed_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


@settings(deadline=None, database=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes),
    st.integers(1, 5),
)
def test_suffix_and_lcp_arrays_match_brute_force(chunk, repeats):
    data = chunk * repeats
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    suffixes = build_suffix_array(text)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(commonprefix([data[i:], data[prev:]]))
        for i, prev in zip(expected, [len(data), *expected])
    ]
    assert build_permuted_lcp_array(text, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_is_sorted_when_input_triggers_batched_scans():
    data = (generate_text(0, 1500) + "a" * 700 + generate_text(0, 900)).encode()
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (50, {}),
        (50, {"block_bytes": 30_000, "shard_bytes": 3000, "frequent_from": 10}),
        (9, {"frequent_from": 20}),
    ],
)
def test_dedup_matches_brute_force_on_edge_cases(spark, window, sizes):
    rng = random.Random(1)
    passage = generate_text(1, 40)
    long_text = generate_text(2, 20_000)
    texts = [
        None,
        "",
        "short",
        long_text,
        replace_random_words(long_text, 0, 30),
        "x" * 49,
        "x" * 50,
        "x" * 3000,
        "xy" * 900,
        "yx" * 40,
    ]
    texts += [
        f"{generate_text(seed, seed % 9)} {passage[seed % 7 :]} {generate_text(-seed, seed % 5)}"
        for seed in range(10, 70)
    ]
    texts += [passage] * 12 + [
        "".join(rng.choices("é\0", [9, 1], k=200)) for _ in range(12)
    ]
    texts += [
        ("ab" + "c" * (seed % 3)) * (30 + seed) + "-" * seed + "abc" * 25
        for seed in range(40)
    ]
    ids = rng.sample(range(-50, 2**40), len(texts))
    rows = [
        *zip(ids, texts),
        (None, passage),
        (-60, generate_text(3, 30)),
        (-60, generate_text(3, 35)),
        (7, passage),
        (7, passage),
    ]
    docs_df = documents(spark, rows)
    deduped_df = remove_repeats(docs_df, window, **sizes)
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in deduped_df.collect()
    ]
    assert_rows_equal(actual, reference_substring_dedup(rows, window))
    assert deduped_df.select("document.*").columns == docs_df.columns


def test_windows_around_common_phrase_are_shuffled_only_if_duplicate_candidates(
    spark, monkeypatch
):
    # Synthetic log lines: a fixed 45-byte phrase between random IDs.
    rng = random.Random(4)
    phrase = " connection closed by the remote host, retry "
    lines = [
        f"{rng.getrandbits(64):016x}{phrase}{rng.getrandbits(64):016x}\n"
        for _ in range(12_000)
    ]
    rows = [(doc_id, "".join(lines[doc_id::400])) for doc_id in range(400)]
    tables = capture_intermediate_tables(monkeypatch, substring_dedup)
    deduped_rows = remove_repeats(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in deduped_rows
    ]
    assert sum(len(spans) for _, spans, _ in actual) > 100
    assert_rows_equal(actual, reference_substring_dedup(rows, 50))
    shuffled_bytes = (
        tables[0]
        .union(tables[1])
        .selectExpr("sum(length(places) + length(texts))")
        .first()[0]
    )
    assert shuffled_bytes < 3 * sum(map(len, lines))


def test_matches_do_not_span_documents_and_partial_utf8_characters_are_dropped(spark):
    left, right = "a1b2c3d4e5" * 3, "v6w7x8y9z0" * 3
    rows = [
        (1, "-" * 30 + left),
        (2, right + "+" * 30),
        (3, left + right),
        (4, "q" * 50 + "é"),
        (5, "q" * 50 + "è!"),
    ]
    deduped_df = remove_repeats(documents(spark, [*rows, (6, None)])).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(deduped_df, [*rows[:4], (5, "!"), (6, None)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_dedup_matches_brute_force_on_sample_corpus(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = []
    for doc_id, spans, kept_bytes in reference_substring_dedup(rows, 50):
        removed_length = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + removed_length,
                removed_length,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(repeated_text(spark, small_dir), expected)
