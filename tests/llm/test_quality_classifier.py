import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from carepanel.llm import quality_classifier
from carepanel.llm.ngram_features import WORD_SLOTS, extract_features
from carepanel.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    compute_log_count_ratios,
    score_quality,
)
from carepanel.llm.queries import quality_scores
from tests.llm.support import documents, generate_text
from tests.support import assert_rows_equal, read_rows


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_log_count_ratios_favour_observed_class_and_ignore_unseen_features():
    ratios = compute_log_count_ratios(np.array([[9, 0, 0], [0, 99, 0]]))
    assert ratios[0] < 0 < ratios[1] and ratios[2] == 0


def test_coordinate_descent_finds_maximum_margin():
    examples = [(np.array([0]), np.array([value])) for value in (2.0, 5.0, -2.0, -3.0)]
    weights, bias = dual_coordinate_descent(
        examples, np.array([1, 1, -1, -1]), 1, cost=100
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.03)


def test_coordinate_descent_warns_when_not_converged(caplog):
    examples = [(np.array([0]), np.array([value])) for value in (2.0, 5.0, -2.0, -3.0)]
    dual_coordinate_descent(examples, np.array([1, 1, -1, -1]), 1, cost=100, epochs=1)
    assert "hasn't converged" in caplog.text


def reference_scores(texts, classes, cost=0.3):
    """Compute quality scores with projected gradient descent on dense matrices.

    ``classes`` holds the labels of the leading texts, which must be in training sample order.
    """
    feature_ids = [extract_features(pa.array([text]))[0] for text in texts]
    active_ids = np.unique(np.concatenate(feature_ids))
    indicators = np.array([np.isin(active_ids, ids) for ids in feature_ids], float)
    feature_groups = np.split(indicators, [sum(active_ids < WORD_SLOTS)], axis=1)
    normalised = np.hstack(
        [group / np.sqrt(group.sum(1, keepdims=True)) for group in feature_groups]
    )

    def compute_margins(train_indices):
        counts = np.array(
            [
                indicators[train_indices[classes[train_indices] == label]].sum(0)
                for label in (0, 1)
            ]
        )
        frequencies = counts / (counts.sum(1, keepdims=True) + 1) + 1 / (
            counts.sum(1).min() + 1
        )
        features = np.column_stack(
            [normalised * np.log(frequencies[1] / frequencies[0]), np.ones(len(texts))]
        )
        signed_features = features[train_indices] * (
            2 * classes[train_indices, None] - 1
        )
        duals = np.zeros(len(train_indices))
        gram = signed_features @ signed_features.T
        for _ in range(20_000):
            duals = np.clip(duals - (gram @ duals - 1) / np.trace(gram), 0, cost)
        return features @ (duals @ signed_features)

    labelled_indices = np.arange(len(classes))
    out_of_fold_margins = np.zeros(len(classes))
    for fold in (np.argsort(classes, kind="stable")[offset::3] for offset in range(3)):
        out_of_fold_margins[fold] = compute_margins(
            np.setdiff1d(labelled_indices, fold)
        )[fold]
    targets = np.where(classes, 1 - 1 / (classes.sum() + 2), 1 / (sum(1 - classes) + 2))
    platt_params = np.zeros(2)
    for _ in range(20_000):
        errors = targets - 1 / (
            1 + np.exp(-platt_params[0] * out_of_fold_margins - platt_params[1])
        )
        platt_params += np.mean(errors * out_of_fold_margins), errors.mean()
    return 1 / (
        1
        + np.exp(-platt_params[0] * compute_margins(labelled_indices) - platt_params[1])
    )


def test_scores_match_dense_reference_and_are_calibrated_on_noisy_labels(spark):
    texts = [
        generate_text(i, 25, "ka lo mi" if i % 2 else "ka lo BUY") for i in range(90)
    ]
    classes = np.array([i % 2 if i % 5 else 1 - i % 2 for i in range(60)])
    docs = documents(spark, enumerate(texts))
    labels_df = labels(spark, list(enumerate(classes.tolist())))
    sample_df = (
        docs.select("doc_id", "text")
        .join(labels_df, "doc_id")
        .orderBy(xxhash64("doc_id", "quality", "text"))
    )
    sample_order = [row.doc_id for row in sample_df.collect()]
    expected = reference_scores(
        [texts[i] for i in sample_order] + texts[60:], classes[sample_order]
    )[60:]
    scores = [
        row.score
        for row in score_quality(docs, fit_quality_model(docs, labels_df))
        .orderBy("doc_id")
        .collect()[60:]
    ]
    assert scores == pytest.approx(expected, abs=0.03)
    assert 0.6 < np.mean(scores[1::2]) < 0.9 and 0.1 < np.mean(scores[::2]) < 0.4


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", generate_text(0, 30), generate_text(0, 30), "word", ""]
    feature_ids, offsets = extract_features(pa.array(texts))
    assert [part.tolist() for part in np.split(feature_ids, offsets[1:-1])] == [
        extract_features(pa.array([text]))[0].tolist() for text in texts
    ]


def test_trains_on_bounded_sample_with_edge_case_rows(spark, monkeypatch):
    def make_text(seed, count=40):
        return (
            generate_text(seed, count)
            if seed % 2
            else generate_text(seed, count).replace(" ", " buy now ")
        )

    docs = documents(
        spark,
        [
            *enumerate(map(make_text, range(200))),
            (1, make_text(1)),
            (200, None),
            (None, "x"),
        ],
    )
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(201)),
        (1, 1),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(docs, labels(spark, label_rows), sample_rows=80)
    monkeypatch.setattr(quality_classifier, "MAX_BROADCAST_LABELS", 0)
    assert np.array_equal(
        fit_quality_model(docs, labels(spark, label_rows), sample_rows=80).weights,
        model.weights,
    )
    unseen_rows = [
        (1, make_text(301)),
        (1, make_text(301)),
        (2, make_text(302)),
        (None, make_text(303, 50_000)),
        (3, None),
        (4, ""),
    ]
    scored = score_quality(documents(spark, unseen_rows), model).collect()
    assert [row.predicted for row in scored[:4]] == [1, 1, 0, 1] and 0 <= scored[
        4
    ].score == scored[5].score <= 1


def test_handles_empty_and_single_class_training_sets(spark):
    docs = documents(spark, [(1, "some text"), (2, "more text")])
    empty_df = documents(spark, [])
    untrained_model = fit_quality_model(empty_df, labels(spark, []))
    assert_rows_equal(score_quality(docs, untrained_model), [(1, 0.5, 1), (2, 0.5, 1)])
    assert score_quality(empty_df, untrained_model).collect() == []
    assert (
        score_quality(docs, fit_quality_model(docs, labels(spark, [(1, 0), (2, 0)])))
        .first()
        .predicted
        == 0
    )


def test_held_out_recall_per_class_on_sample_corpus(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")
    }
    held_out = [
        row
        for row in quality_scores(spark, large_dir).filter("held_out").collect()
        if row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.9
        )
