import math
import re
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from carepanel.llm.language import (
    LanguageModel,
    _predict_batch,
    fit_language_model,
    identify_languages,
    keep_identified,
)
from carepanel.llm.queries import document_languages
from carepanel.llm.scripts import build_script_table
from carepanel.llm.viterbi import decode_best_spans
from tests.llm.support import documents, generate_text
from tests.support import assert_rows_equal, read_rows

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ung ei ter zü", "cc": "да но ви же ск"}


def generate_language_text(language, count, seed=99):
    return generate_text(seed, count, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, 100, seed), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        documents(
            spark, [*rows, (9, None, "dd"), (9, "123", "ee"), (9, "unlabelled", None)]
        )
    )


@pytest.mark.parametrize("spread", [2, 30])
def test_span_scores_match_sequential_viterbi(spread):
    scores = np.random.default_rng(0).integers(-spread, 1, (900, 3))
    offsets = np.array([0, 0, 1, 64, 700, 900])
    penalty = 20
    span_starts, labels = decode_best_spans([scores], offsets, penalty)
    assert np.array_equal(
        decode_best_spans(np.split(scores, [1, 2, 64, 65, 333, 699]), offsets, penalty),
        (span_starts, labels),
    )
    path = np.repeat(labels, np.diff(span_starts, append=len(scores)))
    for start, stop in pairwise(offsets):
        best_scores = np.zeros(3)
        for row in scores[start:stop]:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + row
        doc_path = path[start:stop]
        assert (
            scores[np.arange(start, stop), doc_path].sum()
            - penalty * np.count_nonzero(np.diff(doc_path))
            == best_scores.max()
        )


def test_labels_spans_of_mixed_language_text(spark, model):
    parts = [
        ("aa", generate_language_text("aa", 60)),
        ("bb", generate_language_text("bb", 20).upper()),
        ("cc", "жевино"),
        ("aa", generate_language_text("aa", 9)),
    ]
    text = "😀 " + ". ".join(part for _, part in parts)
    prediction = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [
        (span.lang, text[span.start : span.stop]) for span in prediction.spans
    ] == parts
    assert prediction.lang_pred == "aa" and 0.5 < prediction.score < 0.9


def reference_identify_language(text, training_texts):
    """Return the language and score of a single-script text, using exact n-gram counts and sequential Viterbi decoding."""

    def extract_ngrams(word):
        return [
            f" {word} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(word) + 3 - n)
        ]

    counts = [
        Counter(ngram for word in sample.split() for ngram in extract_ngrams(word))
        for sample in training_texts.values()
    ]

    def score_word(word):
        frequencies = np.array(
            [
                [lang_counts[ngram] / lang_counts.total() for lang_counts in counts]
                for ngram in extract_ngrams(word)
            ]
        )
        log_probs = (
            np.log(
                frequencies + 0.001 * (frequencies.sum(1, keepdims=True) + 2**-17)
            ).sum(0)
            / 4
        )
        return (np.maximum(log_probs - log_probs.max(), -6) * 64).astype(int)

    scored_words, paths = [
        (word, score_word(word)) for word in re.findall(r"[^\W\d_]+", text.lower())
    ], [(0, [])] * len(counts)
    for _, row in scored_words:
        best_path = max(paths, key=lambda path: path[0])
        paths = [
            (
                path
                if path[0] > best_path[0] - 12 * 64
                else (best_path[0] - 12 * 64, best_path[1])
            )
            for path in paths
        ]
        paths = [
            (total + row[label], [*labels, label])
            for label, (total, labels) in enumerate(paths)
        ]
    support = np.zeros(len(counts))
    for label, span in groupby(
        zip(max(paths, key=lambda path: path[0])[1], scored_words),
        key=lambda step: step[0],
    ):
        words, rows = zip(*(step[1] for step in span))
        support[label] += len("".join(words)) / sum(
            math.exp((total - sum(rows)[label]) / 64) for total in sum(rows)
        )
    return list(training_texts)[support.argmax()], support.max() / sum(
        len(word) for word, _ in scored_words
    )


def test_languages_and_scores_match_reference(spark):
    training_texts = {
        "aa": generate_text(1, 99, "ka lo mi ne"),
        "bb": generate_text(2, 99, "ka lo ei ter"),
        "dd": generate_text(3, 99, "mi ei zü"),
    }
    trained_model = fit_language_model(
        documents(
            spark, [(0, text, language) for language, text in training_texts.items()]
        )
    )
    syllable_sets = ["ka lo mi ne", "ka lo ei ter", "mi ei zü", "ka lo", "KA mi ei 7 -"]
    texts = [
        " ".join(
            generate_text(i, 1 + i * part % 17, syllable_sets[i * part % 5])
            for part in (0, 1, 2)
        )
        for i in range(60)
    ]
    predictions = (
        identify_languages(documents(spark, enumerate(texts)), trained_model)
        .orderBy("doc_id")
        .collect()
    )
    languages, scores = zip(
        *(reference_identify_language(text, training_texts) for text in texts)
    )
    assert (
        tuple(row.lang_pred for row in predictions) == languages and min(scores) < 0.6
    )
    assert tuple(row.score for row in predictions) == pytest.approx(scores, abs=0.01)


def test_model_size_is_bounded_with_hundreds_of_languages(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [
        (i, f"{letters[i % 20]}ä{letters[i // 20]} " * 5, f"l{i}") for i in range(300)
    ]
    trained_model = fit_language_model(documents(spark, rows), model_bytes=8 << 20)
    assert trained_model.log_probabilities.nbytes <= 8 << 20
    predictions = identify_languages(documents(spark, rows), trained_model).select(
        "doc_id", "lang_pred"
    )
    assert_rows_equal(predictions, [(doc_id, language) for doc_id, _, language in rows])


def test_chunked_decoding_of_long_text_preserves_spans_and_bounds_memory(model):
    texts = pa.array(
        [
            " ".join(
                generate_language_text(language, 400, seed)
                for seed in range(10)
                for language in SYLLABLES
            )
            * 52
        ]
    )
    expected_spans = _predict_batch(texts, model, build_script_table(), 12.0)[0][
        "spans"
    ].as_py()
    # Enlarge the model with copies of the three languages. Ties always resolve to the originals.
    large_model = LanguageModel(
        model.languages * 34, *(np.tile(table, 34) for table in model[1:])
    )
    tracemalloc.start()
    chunked_result = _predict_batch(texts, large_model, build_script_table(), 12.0)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 5_000_000 and peak_bytes < 300_000_000
    assert (
        chunked_result[0]["spans"].as_py() == expected_spans
        and len(expected_spans) == 1560
    )


def test_single_foreign_word_does_not_outweigh_switch_penalty(spark, model):
    text = (
        f"{generate_language_text('aa', 20)} schung {generate_language_text('aa', 20)}"
    )
    assert (
        len(identify_languages(documents(spark, [(1, text)]), model).first().spans) == 1
    )


def test_handles_edge_case_documents(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "中文"),
        (None, generate_language_text("bb", 60_000), "aa"),
    ]
    rows += [(5, "да")] * 2
    docs = documents(spark, rows)
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 0),
        (None, "bb", 1),
        (5, "cc", 1),
        (5, "cc", 1),
    ]
    assert_rows_equal(identify_languages(docs, model).drop("spans"), expected)
    identified_df = keep_identified(docs, model)
    assert identified_df.columns == docs.columns
    assert_rows_equal(
        identified_df.select("doc_id", "lang"), [(None, "bb"), (5, "cc"), (5, "cc")]
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "word")]), empty_model),
        [(1, "und", 0, [])],
    )
    identified_df = keep_identified(
        documents(spark, [(1, "word"), (2, "語"), (3, "123"), (4, None)]), empty_model
    )
    assert_rows_equal(identified_df.select("doc_id", "lang"), [(1, "und"), (2, "und")])
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_rows(small_dir, "documents")
    }
    held_out = document_languages(spark, small_dir).filter("held_out").collect()
    assert (
        len(held_out) > 150
        and np.mean([row.lang_pred == true_languages[row.doc_id] for row in held_out])
        > 0.98
    )
