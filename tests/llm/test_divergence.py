import random
import re
from collections import Counter, defaultdict

import pytest

from carepanel.llm.divergence import (
    SCALE,
    _smoothed_frequency,
    compute_source_divergence,
)
from carepanel.llm.queries import source_divergence
from carepanel.llm.statements import SOURCE_DIVERGENCE_SQL
from carepanel.llm.term_counts import deduplicate_texts, count_terms
from carepanel.operators import relational
from tests.llm.support import connect_corpus, documents, generate_text
from tests.support import assert_matches_sql, assert_rows_equal


def tokenise(text):
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_audit(rows, min_doc_freq, smoothing, top_terms):
    """Compute the expected source divergence using dense vectors, without deduplicating documents."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(tokenise(text))
        doc_freqs[lang or ""].update(set(tokenise(text)))

    def compute_frequencies(counts, vocabulary):
        total = sum(counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + SCALE * (counts[term] + smoothing) // total for term in vocabulary
        }

    def rank_descending(scores):
        sorted_pairs = sorted(
            scores.items(), key=lambda pair: (-pair[1], pair[0].encode())
        )
        return [(*pair, rank) for rank, pair in enumerate(sorted_pairs, 1)]

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_doc_freq
        ]
        overall_freqs = compute_frequencies(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        source_freqs = {
            source: compute_frequencies(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in source_freqs.items():
            l1_distances = {
                other: sum(abs(p[term] - q[term]) for term in vocabulary)
                for other, q in source_freqs.items()
                if other != source
            }
            freq_diffs = {
                term: p[term] - overall_freqs[term]
                for term in vocabulary
                if counts_by_source[source][term]
            }
            overrepresented = {
                term: diff for term, diff in freq_diffs.items() if diff > 0
            }
            yield from (
                (lang, source, "pair", *row) for row in rank_descending(l1_distances)
            )
            yield from (
                (lang, source, "term", *row)
                for row in rank_descending(overrepresented)[:top_terms]
            )


def make_edge_case_rows():
    rng = random.Random(2)
    texts = [
        generate_text(seed, rng.randrange(40), "ka Lo É é ß 😀 ｚ x1y [a] '")
        for seed in range(120)
    ]
    langs = ["en", "en", None, ""]
    sources = [None, "", "a", "b", "B", "c", "d", "e", "😀", "ｚ"]
    rows = [
        (doc_id, *map(rng.choice, (texts, langs, sources))) for doc_id in range(400)
    ]
    rows += [(1, texts[7], "en", "hot")] * 200 + [
        (2, None, "en", "silent"),
        (3, "1 2 3", "en", "digits"),
    ]
    rows += [
        (None, "rare", "xx", "a"),
        (4, "", "xx", "b"),
        (5, None, "xx", "c"),
        *[(6, "alone", "yy", "a")] * 9,
    ]
    return [*rows, (7, "ka lo " * 800_000, "en", "long")]


@pytest.mark.parametrize("tile", [(2048, 128), (9, 3)])
def test_divergence_matches_dense_reference_for_any_tile_size(spark, tile):
    rows = make_edge_case_rows()
    assert_rows_equal(
        compute_source_divergence(documents(spark, rows), 5, 2, 8, tile),
        reference_audit(rows, 5, 2, 8),
    )


def test_texts_are_deduplicated_but_term_counts_include_duplicates(spark):
    rows = [(1, "A a b", "en", "x")] * 3 + [
        (2, "A a b", "en", "y"),
        (3, "A a b", "de", "x"),
        (4, "b", "en", "x"),
    ]
    docs = documents(spark, rows)
    assert_rows_equal(
        deduplicate_texts(docs).selectExpr(
            "lang", "text", "string(sort_array(holders))"
        ),
        [
            ("en", "A a b", "[{x, 3}, {y, 1}]"),
            ("de", "A a b", "[{x, 1}]"),
            ("en", "b", "[{x, 1}]"),
        ],
    )
    counts = count_terms(docs).filter("lang = 'en' AND source = 'x'")
    assert_rows_equal(
        counts.select("term", "documents", "occurrences"), [("a", 4, 6), ("b", 5, 4)]
    )


@pytest.mark.parametrize("filter_words", [1, 64, relational.FILTER_WORDS])
def test_deduplication_is_unaffected_by_filter_false_positives(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(relational, "FILTER_WORDS", filter_words)
    rows = [
        (doc_id, f"text {doc_id % 1500}", "en", "xy"[doc_id % 7 == 0])
        for doc_id in range(2000)
    ]
    deduplicated = deduplicate_texts(documents(spark, rows)).collect()
    assert len(deduplicated) == 1500
    actual = {
        (row.text, source): count
        for row in deduplicated
        for source, count in row.holders
    }
    assert actual == Counter((text, source) for _, text, _, source in rows)


def test_divergence_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert (
        compute_source_divergence(
            documents(session, [(1, "a", "en", "x"), (2, "a b", "en", "y")]), 1
        ).count()
        > 0
    )
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
    assert (
        session.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_smoothed_frequency_is_exact_for_trillions_of_occurrences(spark):
    count = 3_000_000_000_001
    total = 17_000_000_000_003
    frequency = spark.sql(
        f"SELECT {_smoothed_frequency(count, total, 5)} FROM VALUES (1000L) AS languages(n_terms)"
    ).first()[0]
    assert frequency == 1 + SCALE * (count + 5) // (total + 5000)


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergence(documents(spark, [])).isEmpty()


def test_divergence_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        source_divergence(spark, small_dir),
        SOURCE_DIVERGENCE_SQL,
        connect_corpus(small_dir),
    )
