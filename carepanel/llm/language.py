"""Language identification with span-level labels for mixed-language texts.

A word's script determines its candidate languages. Each candidate scores the word by its character
n-grams, and Viterbi decoding finds the best label sequence given a penalty for each language switch.
Training only aggregates counts, and the model size is bounded regardless of corpus size. Long texts are
scored in chunks, so memory doesn't grow with words times languages.
"""

import logging
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, make_valid_utf8, struct

from carepanel.llm.arrays import (
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    expand_ranges,
    split_batches,
    segment_sums,
)
from carepanel.llm.corpus import text_or_empty
from carepanel.llm.exchange import limit_arrow_batch_size, aggregate_counts
from carepanel.llm.scripts import MARK, Words, build_script_table, split_words
from carepanel.llm.viterbi import decode_best_spans

log = logging.getLogger(__name__)

UNDETERMINED_LANG = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_SLOTS = 1 << 17
MAX_MODEL_BYTES = 64 << 20

_MIN_SCRIPT_SHARE = 0.02
_POOLED_SHARE = 0.001
_POINTS_PER_NAT = 64
_MAX_NATS_PER_WORD = 6
_EXCLUDED_SCORE = -(1 << 24)
_BATCH_BYTES = 2 << 20
_MAX_SCORES_PER_BATCH = 4 * _BATCH_BYTES
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, stop: bigint, lang: string>>"


class LanguageModel(NamedTuple):
    """The ``languages``, their log-probabilities per n-gram hash slot, and a mask of which use each script."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def _hash_ngrams(words: Words, n_slots: int) -> Iterator[np.ndarray]:
    """For each n, yield the hash slot of the n-gram at every position of the spellings, padded on both sides.

    ``n_slots`` must be a power of two. N-grams that cross a word boundary get the extra slot ``n_slots``.
    """
    padded_lengths = words.spelling_lengths + 2
    offsets = lengths_to_offsets(padded_lengths)
    code_points = np.zeros(offsets[-1] + MAX_NGRAM_LENGTH, np.uint64)
    code_points[expand_ranges(offsets[:-1] + 1, words.spelling_lengths)] = (
        words.spellings
    )
    remaining_chars = np.repeat(offsets[1:], padded_lengths) - np.arange(offsets[-1])
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = combine_hashes(hashes, code_points[shift : shift + len(hashes)])
        yield np.where(
            remaining_chars > shift, hashes.view(np.int64) & n_slots - 1, n_slots
        )


def fit_language_model(
    labelled: DataFrame, model_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Fit a model by counting the n-grams and scripts of every ``text`` with a non-null ``lang``.

    Duplicate rows are all counted, and empty input produces an empty model. Each language gets ``NGRAM_SLOTS``
    slots, reduced as needed to fit the model into ``model_bytes`` (by default, from 129 languages up).
    """
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    rows = rows.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    languages = sorted(
        row.lang
        for row in rows.select("lang").distinct().head(model_bytes // (4 * MARK))
    )
    if (max_slots := model_bytes // (4 * max(len(languages), 1))) < 2 * MARK:
        raise ValueError(
            f"The column lang has {len(languages)} values or more; raise model_bytes if it should."
        )
    n_slots = min(NGRAM_SLOTS, 1 << max_slots.bit_length() - 1)
    script_table_bc = labelled.sparkSession.sparkContext.broadcast(build_script_table())
    n_features = n_slots + MARK

    def count_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for language in pc.unique(batch["lang"]).to_pylist():
            ngram_counts, script_counts = np.split(
                counts.reshape(-1, n_features)[languages.index(language)], [n_slots]
            )
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))], _BATCH_BYTES
            ):
                words = split_words(chunk["text"], script_table_bc.value)
                script_counts += np.bincount(words.script, words.length, MARK).astype(
                    np.int64
                )
                occurrences = np.repeat(
                    np.bincount(words.entry), words.spelling_lengths + 2
                ).astype(float)
                for slots in _hash_ngrams(words, n_slots):
                    ngram_counts += np.bincount(slots, occurrences, n_slots + 1)[
                        :-1
                    ].astype(np.int64)

    counts = (
        aggregate_counts(rows, count_batch, len(languages) * n_features)
        .reshape(-1, n_features)
        .astype(np.float32)
    )
    has_counts = counts.any(axis=1)
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(counts[has_counts].T, [n_slots])
    )
    # Smooth with the frequencies pooled across languages, so an n-gram unseen in all of them has no effect.
    ngram_freqs += _POOLED_SHARE * (
        ngram_freqs.sum(axis=1, keepdims=True) + 1 / n_slots
    )
    log_probabilities = np.zeros((n_slots + 1, has_counts.sum()), np.float32)
    np.log(ngram_freqs, out=log_probabilities[:-1])
    return LanguageModel(
        np.array(languages, object)[has_counts].tolist(),
        log_probabilities,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return scores by word and language: 0 for the most likely language, and all 0 for an unknown script."""
    offsets = lengths_to_offsets(words.spelling_lengths + 2)
    log_probs = model.log_probabilities
    ngrams = [
        slots.astype(np.int32) for slots in _hash_ngrams(words, len(log_probs) - 1)
    ]
    # Score an extremely long word a few languages at a time to bound memory.
    language_groups = np.array_split(
        log_probs,
        min(
            offsets[-1] * log_probs.shape[1] // (3 * _MAX_SCORES_PER_BATCH) + 1,
            log_probs.shape[1],
        ),
        1,
    )
    sums = [
        np.add.reduceat(
            sum(group.take(slots, axis=0) for slots in ngrams), offsets[:-1]
        )
        for group in language_groups
    ]
    scripts = np.zeros(len(offsets) - 1, np.uint8)
    scripts[words.entry] = words.script
    is_candidate = model.uses_script[scripts]
    log_likelihoods = np.where(
        is_candidate, np.hstack(sums) / MAX_NGRAM_LENGTH, np.finfo(np.float32).min
    )
    scaled_scores = (
        np.maximum(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True),
            -_MAX_NATS_PER_WORD,
        )
        * _POINTS_PER_NAT
    )
    scores = np.where(
        is_candidate,
        scaled_scores,
        _EXCLUDED_SCORE * is_candidate.any(axis=1, keepdims=True),
    )
    return scores.astype(np.int32).take(words.entry, axis=0)


def _label_spans(
    words: Words, model: LanguageModel, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's first word index, its label, and the probability of that label given the span's words."""
    chunks = list(
        slice_by_size(words.length, _MAX_SCORES_PER_BATCH // len(model.languages) + 1)
    )

    @lru_cache(maxsize=1)
    def score_chunk(chunk: slice) -> np.ndarray:
        return _score_words(words.part(chunk) if len(chunks) > 1 else words, model)

    span_starts, labels = decode_best_spans(
        map(score_chunk, chunks), words.text_offsets, penalty
    )
    confidence, carry = np.zeros(len(labels)), 0
    for chunk in chunks:
        spans = slice(
            np.searchsorted(span_starts, chunk.start, "right") - 1,
            np.searchsorted(span_starts, chunk.stop),
        )
        span_scores = np.add.reduceat(
            score_chunk(chunk),
            np.maximum(span_starts[spans] - chunk.start, 0),
            dtype=np.int64,
        )
        span_scores[0] += carry * (span_starts[spans.start] < chunk.start)
        odds = np.exp(
            (span_scores - span_scores.max(axis=1, keepdims=True)) / _POINTS_PER_NAT
        )
        carry = span_scores[-1]
        confidence[spans] = odds[np.arange(len(odds)), labels[spans]] / odds.sum(axis=1)
    return span_starts, labels, confidence


def _predict_batch(
    texts: pa.Array,
    model: LanguageModel,
    script_table: np.ndarray,
    switch_penalty: float,
) -> pa.Array:
    words = split_words(texts, script_table)
    span_starts, labels, confidence = _label_spans(
        words, model, max(1, round(switch_penalty * _POINTS_PER_NAT))
    )
    bounds = np.append(span_starts, len(words.entry))
    span_offsets = np.searchsorted(span_starts, words.text_offsets)
    known_letters = segment_sums(
        words.length * model.uses_script.any(axis=1)[words.script], bounds
    )
    support = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        support,
        (np.repeat(np.arange(len(texts)), np.diff(span_offsets)), labels),
        known_letters * confidence,
    )

    letter_counts = segment_sums(words.length, words.text_offsets)
    lang_names = pa.array([UNDETERMINED_LANG, *model.languages])
    stops = (words.start + words.length)[bounds[1:] - 1]
    span_fields = [
        words.start[span_starts],
        stops,
        lang_names.take((labels + 1) * (known_letters > 0)),
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(span_fields, ["start", "stop", "lang"]), span_offsets
    )
    predicted = lang_names.take((support.argmax(axis=1) + 1) * (letter_counts > 0))
    score = np.minimum(support.max(axis=1) / np.maximum(letter_counts, 1), 1)
    return pa.StructArray.from_arrays(
        [predicted, score, spans], ["lang_pred", "score", "spans"]
    )


def _build_prediction_column(
    docs: DataFrame, model: LanguageModel, switch_penalty: float
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED_LANG), lit(0.0), array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    limit_arrow_batch_size(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (tuple(model), build_script_table())
    )
    batch_bytes = _MAX_SCORES_PER_BATCH // max(4, len(model.languages))

    def predict(texts: pa.Array) -> pa.Array:
        model_fields, script_table = model_bc.value
        chunks = (
            texts[rows]
            for rows in slice_by_size(
                pc.binary_length(texts).to_numpy() + 1, batch_bytes
            )
        )
        return pa.concat_arrays(
            [
                _predict_batch(
                    chunk, LanguageModel(*model_fields), script_table, switch_penalty
                )
                for chunk in chunks
            ]
        )

    # Marked nondeterministic so that a filter on the prediction reuses it instead of evaluating the UDF twice.
    return arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(
        make_valid_utf8(text_or_empty())
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return each document's dominant language ``lang_pred``, its ``score``, and the ``spans`` of all its languages.

    The score is the fraction of letters in spans of that language, with each span weighted by its
    label confidence. Span offsets are zero-based code point indices. ``switch_penalty`` is in nats.

    Each input row, including duplicates and null ids, produces one output row based only on its text. A
    text that is null or has no letters is ``und`` with score 0, as is every text if the model is
    empty. A text in unknown scripts gets score 0. Ties go to the first language in sorted order.
    Very long texts are not truncated, and empty input produces empty output.
    """
    predictions = docs.select(
        "doc_id", _build_prediction_column(docs, model, switch_penalty).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, and set ``lang`` to that language.

    An empty model cannot distinguish languages, so all texts that contain a letter are kept and labelled ``und``.
    """
    if not model.languages:
        log.warning(
            "There were no labelled texts to learn from, so languages stay undetermined."
        )
        return docs.filter(text_or_empty().rlike(r"\p{L}")).withColumn(
            "lang", lit(UNDETERMINED_LANG)
        )
    predictions = docs.select(
        struct("*").alias("row"),
        _build_prediction_column(docs, model, switch_penalty).alias("found"),
    )
    identified = predictions.filter(
        (col("found.lang_pred") != UNDETERMINED_LANG)
        & (col("found.score") >= min_score)
    )
    return identified.select(
        col("row").withField("lang", col("found.lang_pred")).alias("row")
    ).select("row.*")
