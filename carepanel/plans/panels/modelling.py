"""Model an area's completed pathways against baseline as a function of its capacity."""

import logging
import math
import uuid
from datetime import UTC, datetime
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import with_columns
from carepanel.plans.capacity.workforce import WORKFORCE_MEASURES
from carepanel.plans.panels.quarterly import PANEL_KEY, RATES, aligned_area_panel
from carepanel.sources.stored import StoredTable
from carepanel.workspace import run_concurrently, materialise, new_scratch_folder

log = logging.getLogger(__name__)

FEATURES = (*RATES, *WORKFORCE_MEASURES)
OUTCOME = "completed_all_vs_baseline"

# The workforce measures are collinear; a small ridge penalty keeps their coefficients stable.
RIDGE_PENALTY = 0.001


def build_examples(panel: DataFrame) -> DataFrame:
    """Select panel rows with a non-null key and ``actual`` label, holding out the latest year as the test set."""
    labelled = panel.dropna(subset=[*PANEL_KEY, OUTCOME])
    examples = materialise(
        labelled.selectExpr(*PANEL_KEY, *FEATURES, f"{OUTCOME} AS actual")
    )
    latest_year = examples.selectExpr("coalesce(max(year), 0)").first()[0]
    return with_columns(examples, split=f"if(year = {latest_year}, 'test', 'train')")


def _fit_feature_cleaner(df: DataFrame) -> SQLTransformer:
    """Fit a stage that clips features to their 1st and 99th percentiles, and imputes and flags nulls.

    Nulls are imputed with the median. One faulty submission can make an area's rate an extreme
    outlier, and missingness is itself informative: there is no covid data from before the pandemic.
    """
    feature_quantiles = df.selectExpr(
        *(f"percentile_approx({name}, array(0.01, 0.5, 0.99))" for name in FEATURES)
    ).first()
    select_exprs = []
    for name, quantiles in zip(FEATURES, feature_quantiles):
        low, median, high = (f"{value!r}D" for value in quantiles or (0.0, 0.0, 0.0))
        select_exprs.append(
            f"least(greatest(coalesce({name}, {median}), {low}), {high}) AS {name}"
        )
        select_exprs.append(f"double({name} IS NULL) AS {name}_missing")
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(FEATURES)}), {', '.join(select_exprs)} FROM __THIS__"
    )


def fit_pathway_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``actual`` on the features. The model adds ``predicted`` to panel rows."""
    stages = [
        _fit_feature_cleaner(train_df),
        VectorAssembler(
            inputCols=[*FEATURES, *(f"{name}_missing" for name in FEATURES)],
            outputCol="features",
        ),
        LinearRegression(
            labelCol="actual",
            predictionCol="predicted",
            regParam=RIDGE_PENALTY,
            solver="normal",
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute the test mean absolute error of the model and of a baseline that predicts the training mean."""
    training_mean = (
        predictions.filter("split = 'train'").selectExpr("avg(actual)").scalar()
    )
    test_df = predictions.filter("split = 'test'").withColumn(
        "training_mean", training_mean
    )
    return test_df.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(actual - predicted)) AS model_error",
        "avg(abs(actual - training_mean)) AS training_mean_error",
    )


def _shapley_r2_shares(correlations: np.ndarray) -> list[float]:
    """Compute each feature's gain in R-squared, averaged over all orders of adding features to a regression.

    The outcome is the last row and column. The shares sum to the R-squared of the full model, and
    correlated features split the variance they jointly explain (Lindeman, Merenda and Gold, 1980).
    """
    features = range(len(correlations) - 1)

    @cache
    def r_squared(subset: frozenset[int]) -> float:
        indices = sorted(subset)
        outcome_corr = correlations[indices, -1]
        return float(
            outcome_corr
            @ np.linalg.pinv(correlations[np.ix_(indices, indices)], 1e-10)
            @ outcome_corr
        )

    def shapley_value(feature: int) -> float:
        others = [other for other in features if other != feature]
        return sum(
            (r_squared(frozenset((*subset, feature))) - r_squared(frozenset(subset)))
            / math.comb(len(others), size)
            for size in features
            for subset in combinations(others, size)
        ) / len(features)

    return [shapley_value(feature) for feature in features]


def rank_features(examples: DataFrame) -> DataFrame:
    """Rank the features by the share of the outcome's variance that they explain in a linear model.

    Spark reduces the rows to one small correlation matrix, from which every sub-model is derived.
    The shares and each feature's ``correlation`` with the outcome are computed on the preprocessed
    features, with outliers clipped and missing values imputed with the median.
    """
    schema = "rank int, measure string, explained_share double, correlation double"
    if examples.limit(2).count() < 2:
        return examples.sparkSession.createDataFrame([], schema)
    assembler = VectorAssembler(inputCols=[*FEATURES, "actual"], outputCol="values")
    vectors = assembler.transform(_fit_feature_cleaner(examples).transform(examples))
    correlations = np.nan_to_num(
        Correlation.corr(vectors, "values").first()[0].toArray()
    )
    ranked = sorted(
        zip(FEATURES, _shapley_r2_shares(correlations), correlations[-1].tolist()),
        key=lambda row: -row[1],
    )
    return examples.sparkSession.createDataFrame(
        [(rank, *row) for rank, row in enumerate(ranked, 1)], schema
    )


def predict_pathways(panel: DataFrame, out_dir: str) -> DataFrame:
    """Train on all but the latest year, save the model and its test metrics, and score every labelled row."""
    spark = panel.sparkSession
    examples = build_examples(panel)
    train_df = examples.filter("split = 'train'")
    if train_df.isEmpty():
        return examples.selectExpr(
            *PANEL_KEY, "split", "actual", "double(NULL) AS predicted"
        )
    model = fit_pathway_model(train_df)
    predictions = model.transform(examples).select(
        *PANEL_KEY, "split", "actual", "predicted"
    )
    model_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    metrics = with_columns(evaluate_holdout(predictions), model=f"'{model_id}'")
    _, stored_metrics = run_concurrently(
        spark,
        lambda: model.save(f"{out_dir}/models/{model_id}"),
        lambda: StoredTable(spark, f"{out_dir}/model_errors").replace(metrics).first(),
    )
    log.info("Saved under %s/models: %s", out_dir, stored_metrics.asDict())
    return predictions


def completed_pathways_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bridge_dir: str | None = None,
) -> DataFrame:
    """Predict completed pathways against baseline from beds, absence, covid load and workforce."""
    return predict_pathways(
        aligned_area_panel(spark, data_dir, bridge_dir),
        out_dir or new_scratch_folder(spark, "model"),
    )


def capacity_driver_importance(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Rank the capacity measures by how much of the variance in completed pathways they explain."""
    return rank_features(
        build_examples(aligned_area_panel(spark, data_dir, bridge_dir))
    )
