"""Document quality classifier: a linear support vector machine on naive Bayes features (NBSVM).

Each binary n-gram feature is scaled by its log-count ratio between the classes (Wang and Manning, 2012),
computed over all labelled documents. The hinge-loss model is fitted to a bounded sample of them by
dual coordinate descent (Hsieh et al., 2008). Platt scaling, fitted on out-of-fold margins, converts
its margins to probabilities.
"""

import logging
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from carepanel.llm.arrays import to_binary_array, flatten_bytes, split_batches
from carepanel.llm.corpus import select_id_and_text
from carepanel.llm.exchange import limit_arrow_batch_size, settle, aggregate_counts
from carepanel.llm.ngram_features import SLOTS, extract_features, normalize_features
from carepanel.operators.relational import bloom_prefilter
from carepanel.workspace import materialise

log = logging.getLogger(__name__)

MAX_BROADCAST_LABELS = 2_000_000
MAX_EPOCHS = 50
CALIBRATION_FOLDS = 3

_BATCH_BYTES = 1 << 20
_NEWTON_STEPS = 50
_TOLERANCE = 0.05


class QualityModel(NamedTuple):
    """Linear model for the log-odds of good quality: ``bias`` plus ``weights`` dotted with ``normalize_features`` values."""

    weights: np.ndarray
    bias: float


def compute_log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Smoothing is proportional to each class's total, so a feature absent from both has a log ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = counts / totals + 1 / totals.min()
    return np.log(positive_freqs / negative_freqs)


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    size: int,
    cost: float,
    epochs: int = MAX_EPOCHS,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times the hinge loss.

    Each example is a sparse vector of distinct feature indices and their values, labelled 1 or -1 in ``signs``.
    If the solver doesn't converge within ``epochs``, it logs a warning and returns the current solution.
    """
    weights = np.zeros(size)
    bias = 0.0
    duals = np.zeros(len(examples))
    hessian_diagonal = [1 + float(values @ values) for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)).tolist():
            indices, values = examples[row]
            gradient = signs[row] * (weights.take(indices) @ values + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diagonal[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                weights[indices] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            return weights, bias
    log.warning(
        "The quality classifier hasn't converged after %d epochs; allow more, or lower the cost.",
        epochs,
    )
    return weights, bias


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method on Platt's smoothed targets."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return coefficients


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    valid_labels = materialise(valid_labels.distinct())
    if valid_labels.count() <= MAX_BROADCAST_LABELS:
        labelled = select_id_and_text(docs).join(broadcast(valid_labels), "doc_id")
    else:
        labelled = bloom_prefilter(
            select_id_and_text(docs), valid_labels, "doc_id"
        ).join(valid_labels, "doc_id")

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "slots", to_binary_array(*extract_features(batch["text"]))
            )

    limit_arrow_batch_size(docs.sparkSession)
    hashed = labelled.select(
        xxhash64("doc_id", "label", "text").alias("draw"), "label", "text"
    )
    examples = hashed.mapInArrow(
        featurize_batches, "draw bigint, label int, slots binary"
    )
    return settle(examples.withColumn("n_bytes", length("slots")))


def _sample_examples(examples: DataFrame, max_rows: int, n_bytes: int) -> pa.Table:
    """Collect the examples with the lowest ``draw`` hashes, limited to ``max_rows`` rows and ``n_bytes`` bytes."""
    # The hashes are uniformly distributed, so only about twice the target row count needs to be sorted.
    candidates = examples.filter(
        col("draw") / 2.0**64 + 0.5 <= 2 * max_rows / max(examples.count(), 1)
    )
    lowest = (
        candidates.select("draw", "n_bytes").orderBy("draw").limit(max_rows).toArrow()
    )
    sample_size = int(
        np.searchsorted(np.cumsum(lowest["n_bytes"].to_numpy()), n_bytes, "right")
    )
    max_hash = lowest["draw"][sample_size - 1].as_py() if sample_size else 0
    return (
        examples.filter(col("draw") <= max_hash)
        .limit(sample_size)
        .toArrow()
        .sort_by("draw")
    )


def _fit_svm(
    features: list[np.ndarray],
    classes: np.ndarray,
    counts: np.ndarray,
    **solver_options: float,
) -> QualityModel:
    ratios = compute_log_count_ratios(counts)
    scaled = [
        (
            indices,
            (ratios[indices] * normalize_features(indices, [0, len(indices)])).astype(
                np.float32
            ),
        )
        for indices in features
    ]
    weights, bias = dual_coordinate_descent(
        scaled, 2.0 * classes - 1, SLOTS, **solver_options
    )
    return QualityModel(ratios * weights, float(bias))


def _compute_out_of_fold_margins(
    features: list[np.ndarray],
    classes: np.ndarray,
    counts: np.ndarray,
    **solver_options: float,
) -> np.ndarray:
    """Return each example's margin from a model that excludes its fold from both training and the feature counts."""
    margins = np.zeros(len(features))
    folds = np.argsort(np.argsort(classes, kind="stable")) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        held_out_rows, train_rows, train_counts = (
            np.flatnonzero(folds == fold),
            np.flatnonzero(folds != fold),
            counts.copy(),
        )
        for row in held_out_rows:
            train_counts[classes[row], features[row]] -= 1
        weights, bias = _fit_svm(
            [features[row] for row in train_rows],
            classes[train_rows],
            train_counts,
            **solver_options,
        )
        margins[held_out_rows] = [
            weights[features[row]]
            @ normalize_features(features[row], [0, len(features[row])])
            + bias
            for row in held_out_rows
        ]
    return margins


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 0.3,
    sample_rows: int = 20_000,
    sample_bytes: int = 16 << 20,
    epochs: int = MAX_EPOCHS,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The SVM is fitted to a random sample of at most ``sample_rows`` documents and ``sample_bytes`` of
    feature indices (4 bytes each). Duplicate labels count once; conflicting labels are both used.
    With no training examples, every text scores 0.5.
    """
    examples = _build_examples(docs, labels)

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        feature_bytes, offsets = flatten_bytes(batch["slots"])
        np.add.at(
            counts,
            np.repeat(batch["label"].to_numpy(), np.diff(offsets) // 4) * SLOTS
            + feature_bytes.view(np.int32),
            1,
        )

    counts = aggregate_counts(
        examples.select("label", "slots"), accumulate_counts, 2 * SLOTS
    ).reshape(2, SLOTS)
    sample = _sample_examples(examples, sample_rows, sample_bytes)
    (data, offsets), classes = (
        flatten_bytes(sample["slots"]),
        sample["label"].to_numpy(),
    )
    features = [data[start:stop].view(np.int32) for start, stop in pairwise(offsets)]
    weights, bias = _fit_svm(features, classes, counts, cost=cost, epochs=epochs)
    slope, intercept = _fit_platt_scaling(
        _compute_out_of_fold_margins(
            features, classes, counts, cost=cost, epochs=epochs
        ),
        classes,
    )
    if slope < 0:
        # The margins aren't predictive on held-out texts, so fall back to the class prior.
        slope, intercept = _fit_platt_scaling(np.zeros(len(features)), classes)
    return QualityModel(slope * weights, float(slope * bias + intercept))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each document's probability of good quality (``score``) and ``predicted``: 1 if at least ``threshold``, else 0.

    Every input row produces one output row, including duplicates and null ids; the score depends only on the text.
    Null text is treated as empty, long texts are not truncated, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = broadcast_model.value
        for batch in split_batches(batches, _BATCH_BYTES):
            indices, offsets = extract_features(batch["text"])
            log_odds = bias + np.add.reduceat(
                weights.take(indices) * normalize_features(indices, offsets),
                offsets[:-1],
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(log_odds)}
            )

    scored = select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
