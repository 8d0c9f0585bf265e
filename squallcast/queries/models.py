"""Queries that prepare model inputs, train the classifiers and score rows with them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.functions.metrics import CONFUSION_COUNT_COLUMNS, predicted
from squallcast.ml import backtest, per_station
from squallcast.ml.examples import TrainingSet, stage_examples, with_feature_vector
from squallcast.ml.learners import coefficient_table, fit, score
from squallcast.ml.stages import FEATURE_ARRAY_COL, FeatureStandardizer
from squallcast.operators import splits
from squallcast.operators.evaluation import CANDIDATE_KEYS, evaluate
from squallcast.operators.labels import drop_incomplete_rows, with_early_labels
from squallcast.operators.splits import SPLITS, is_train
from squallcast.plans import layout
from squallcast.plans.monitor import score_history
from squallcast.plans.train import train, train_one
from squallcast.queries import inputs
from squallcast.queries.inputs import resolve_output_dir
from squallcast.schema import FEATURES_WITHOUT_FLAGS, LABEL_COL, STATION_COL
from squallcast.sources.scratch import stage
from squallcast.sources.tables import empty_table, table_path, write_report, write_table

_SCORED_HISTORY_SCHEMA = (
    "seq bigint, station_id bigint, obs_ts timestamp_ntz, risk_score int, is_extreme int, probability double, "
    "model_name string, split_name string, threshold double"
)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector of 40 features, in fixed order, and the label of every processed row."""
    return with_feature_vector(inputs.processed(spark, data_dir).rows).select(
        "seq", STATION_COL, "features", LABEL_COL
    )


def temporal_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each processed row to train or test in both chronological splits, and write a report of split sizes."""
    df = splits.with_split_position(inputs.unlabelled(spark, data_dir)).rows
    write_report(
        splits.split_sizes(df),
        f"{resolve_output_dir(spark, output_dir)}/split_sizes",
        ["split_name"],
    )
    split_columns = [
        F.when(is_train(fraction), "train")
        .otherwise("test")
        .alias(f"side_{fraction * 100:.0f}")
        for fraction in SPLITS.values()
    ]
    return df.select("seq", STATION_COL, "row_pos", "station_rows", *split_columns)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all rows' features using the means and standard deviations of the pooled training rows."""
    # With only two passes, shuffling the readings twice writes less data than materializing the 40 features once.
    examples = splits.with_split_position(inputs.processed(spark, data_dir)).rows
    training_set = TrainingSet.of(examples.where(is_train()))
    scaled = FeatureStandardizer(**training_set.scaling).transform(
        examples if training_set.size else examples.limit(0)
    )
    return scaled.select(
        "seq",
        STATION_COL,
        is_train().alias("is_train"),
        F.col(FEATURE_ARRAY_COL).alias("scaled"),
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights that balance extreme and normal training rows in both splits."""
    return splits.compute_class_weights(
        splits.with_split_position(inputs.load_labelled_series(spark, data_dir)).rows
    )


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and score the test rows."""
    return _score_test_rows(spark, data_dir, "logistic_regression")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest and score the test rows."""
    return _score_test_rows(spark, data_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and score the test rows."""
    return _score_test_rows(spark, data_dir, "boosted_trees")


def fit_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibrated RBF-kernel support vector machine and score the test rows."""
    return _score_test_rows(spark, data_dir, "rbf_svm")


def fit_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a neural network and score the test rows."""
    return _score_test_rows(spark, data_dir, "neural_network")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient of each standardized feature."""
    return coefficient_table(
        TrainingSet.of(_load_examples(spark, data_dir).where(is_train()))
    )


def fit_without_label_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with a model trained without the six flags or test-period thresholds, to avoid leakage."""
    examples = stage(
        drop_incomplete_rows(
            with_early_labels(inputs.load_featured_series(spark, data_dir))
        ).rows
    )
    model = fit(TrainingSet.of(examples.where("is_early"), FEATURES_WITHOUT_FLAGS))
    return _select_predictions(score(model, examples.where(~F.col("is_early"))))


def fit_model_per_station(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression per station, and score each station's test rows with its own model."""
    examples = _load_examples(spark, data_dir)
    station_models = per_station.fit_regressions(examples.where(is_train()))
    saved_models = write_table(
        station_models,
        f"{resolve_output_dir(spark, output_dir)}/{layout.STATION_MODELS}",
    )
    return _select_predictions(
        per_station.score_with_regressions(examples.where(~is_train()), saved_models),
        "train_rows",
    )


def choose_pooled_or_own_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the ten pooled models against each station's own regressions, and save the best model per station."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    leaderboards = per_station.select_best_models(
        _load_examples(spark, data_dir), f"{resolved_dir}/{layout.STATION_BEST_MODELS}"
    )
    columns = (
        STATION_COL,
        *CANDIDATE_KEYS,
        "place",
        "test_rows",
        "test_extremes",
        *CONFUSION_COUNT_COLUMNS,
        "recall",
        "f1",
        "roc_auc",
    )
    return write_table(
        leaderboards, f"{resolved_dir}/{layout.STATION_LEADERBOARDS}"
    ).select(*columns)


def backtest_next_day_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest of each station's next-day predictions, and write a report of yearly metrics.

    Each year is scored by a regression trained on earlier years.
    """
    cases = backtest.build_next_day_cases(inputs.processed(spark, data_dir))
    scored = backtest.run_walk_forward(cases).withColumnsRenamed(
        {"train_rows": "train_cases", LABEL_COL: "outcome"}
    )
    scored = stage(
        scored.select(
            STATION_COL,
            "target_date",
            "seq",
            "train_cases",
            "outcome",
            "probability",
            backtest.TARGET_YEAR,
        )
    )
    metrics = evaluate(scored, [backtest.TARGET_YEAR]).select(
        backtest.TARGET_YEAR, *CONFUSION_COUNT_COLUMNS, "recall", "f1", "roc_auc"
    )
    write_report(
        metrics,
        f"{resolve_output_dir(spark, output_dir)}/{layout.YEARLY_SKILL}",
        [backtest.TARGET_YEAR],
    )
    return scored.drop(backtest.TARGET_YEAR).withColumn("predicted", predicted())


def train_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train five models on two splits of the pooled rows, save the best for monitoring, and return the leaderboard."""
    return train(
        spark,
        table_path(data_dir, "observations"),
        resolve_output_dir(spark, output_dir),
    )


def score_history_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model, then reload it and score the full history."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    examples = _load_examples(spark, data_dir)
    if not train_one(examples, resolved_dir):
        return empty_table(spark, _SCORED_HISTORY_SCHEMA)
    return score_history(examples, resolved_dir)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_examples(inputs.processed(spark, data_dir))


def _score_test_rows(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    examples = _load_examples(spark, data_dir)
    model = fit(TrainingSet.of(examples.where(is_train())), model_name)
    return _select_predictions(score(model, examples.where(~is_train())))


def _select_predictions(scored: DataFrame, *extra_columns: str) -> DataFrame:
    return scored.select(
        "seq",
        STATION_COL,
        *extra_columns,
        LABEL_COL,
        "probability",
        predicted().alias("predicted"),
    )
