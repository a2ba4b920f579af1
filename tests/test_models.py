import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from carepanel.plans.panels.modelling import (
    FEATURES,
    OUTCOME,
    completed_pathways_model,
    build_examples,
    predict_pathways,
    rank_features,
)
from carepanel.plans.panels.peers import (
    area_peer_groups,
    fill_empty_clusters,
    assign_peer_groups,
)
from carepanel.sources.stored import StoredTable
from tests.support import assert_rows_equal


def make_synthetic_panel(spark, years, num_areas, last_year_shift=0.0):
    """Build a panel whose outcome decreases with the third feature and increases, more weakly, with the first."""
    rng = random.Random(7)
    rows = []
    for year, area in itertools.product(years, range(num_areas)):
        features = [rng.random() for _ in FEATURES]
        outcome = (
            1
            + 0.3 * features[0]
            - features[2]
            + rng.gauss(0, 0.05)
            + last_year_shift * (year == years[-1])
        )
        features[1], features[3], features[4] = (
            None,
            1.0,
            features[4] if area % 3 else None,
        )
        rows.append((year, 1, f"Q{area}", *features, outcome))
    columns_ddl = ", ".join(f"{name} double" for name in (*FEATURES, OUTCOME))
    return spark.createDataFrame(
        rows, f"year int, quarter int, org string, {columns_ddl}"
    )


def test_model_beats_mean_baseline_on_holdout_year(spark, large_dir, tmp_path):
    rows = completed_pathways_model(spark, large_dir, str(tmp_path)).collect()
    training_mean = np.mean([row.actual for row in rows if row.split == "train"])
    holdout_rows = [row for row in rows if row.split == "test"]
    assert {row.year for row in holdout_rows} == {max(row.year for row in rows)}
    model_mae = np.mean([abs(row.actual - row.predicted) for row in holdout_rows])
    baseline_mae = np.mean([abs(row.actual - training_mean) for row in holdout_rows])
    assert model_mae <= 0.95 * baseline_mae
    metrics_df = StoredTable(spark, f"{tmp_path}/model_errors").read().drop("model")
    assert_rows_equal(metrics_df, [(len(holdout_rows), model_mae, baseline_mae)])


def test_holdout_labels_do_not_leak_into_saved_model(spark, tmp_path):
    panel_df = make_synthetic_panel(spark, [2020, 2021], 40)
    shifted_df = predict_pathways(
        make_synthetic_panel(spark, [2020, 2021], 40, last_year_shift=5.0),
        f"{tmp_path}/shifted",
    )
    predict_pathways(panel_df, f"{tmp_path}/plain")
    (model_path,) = (tmp_path / "plain" / "models").iterdir()
    predictions_df = (
        PipelineModel.load(str(model_path))
        .transform(panel_df)
        .select("year", "org", "predicted")
    )
    assert_rows_equal(
        predictions_df, shifted_df.select("year", "org", "predicted").collect()
    )


def test_trains_on_single_row_and_predicts_null_without_training_data(spark, tmp_path):
    rows = predict_pathways(
        make_synthetic_panel(spark, [2020, 2021], 1), str(tmp_path)
    ).collect()
    assert len(rows) == 2 and all(math.isfinite(row.predicted) for row in rows)
    untrained_df = predict_pathways(
        make_synthetic_panel(spark, [2020], 1), str(tmp_path)
    )
    assert_rows_equal(untrained_df.select("split", "predicted"), [("test", None)])


def test_feature_importance_ranks_true_predictors_first_and_sums_to_r_squared(spark):
    examples_df = build_examples(make_synthetic_panel(spark, [2020, 2021], 150))
    ranked_features = sorted(rank_features(examples_df).collect())
    assert [row.measure for row in ranked_features[:2]] == [FEATURES[2], FEATURES[0]]
    assert ranked_features[0].correlation < 0 < ranked_features[1].correlation

    def impute_and_winsorize(values):
        low, median, high = np.quantile(
            values.dropna(), [0.01, 0.5, 0.99], method="inverted_cdf"
        )
        return values.fillna(median).clip(low, high)

    examples_pdf = examples_df.toPandas()
    features = (
        examples_pdf[list(FEATURES)]
        .dropna(axis="columns", how="all")
        .apply(impute_and_winsorize)
        .assign(intercept=1.0)
        .to_numpy()
    )
    residuals = (
        examples_pdf["actual"]
        - features @ np.linalg.lstsq(features, examples_pdf["actual"])[0]
    )
    assert sum(row.explained_share for row in ranked_features) == pytest.approx(
        1 - residuals.var() / examples_pdf["actual"].var()
    )


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_identical_profiles_share_peer_group(spark, distinct):
    rows = [(f"Q{area}", 2020, [area % distinct / 10] * 10) for area in range(7)]
    groups_df = assign_peer_groups(
        spark.createDataFrame(rows, "org string, year int, profile array<double>")
    )
    assert_rows_equal(
        groups_df, [(f"Q{area}", 2020, f"Q{area % distinct}", 0) for area in range(7)]
    )


def test_empty_clusters_are_filled_with_farthest_profiles(spark):
    rows = [
        (org, [value] * 10, 0) for org, value in zip("ABCDE", (0.0, 0.0, 1.0, 1.0, 9.0))
    ]
    filled_df = fill_empty_clusters(
        spark.createDataFrame(rows, "org string, profile array<double>, cluster int"), 3
    )
    cluster_members = (
        filled_df.groupBy("cluster").agg({"org": "collect_list"}).collect()
    )
    assert sorted(sorted(orgs) for _, orgs in cluster_members) == [
        ["A", "B"],
        ["C", "D"],
        ["E"],
    ]
