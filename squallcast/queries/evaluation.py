"""Queries that evaluate candidate models on their backtests, and external forecasts against the rule-based label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.functions.metrics import CONFUSION_COUNT_COLUMNS, DECISION_THRESHOLD
from squallcast.ml.calibration import fit_sigmoids
from squallcast.operators import evaluation
from squallcast.operators.evaluation import CANDIDATE_KEYS, METRICS, SELECTION_RULE
from squallcast.operators.situations import with_forecasts
from squallcast.plans import layout
from squallcast.queries import inputs
from squallcast.schema import LABEL_COL, STATION_COL
from squallcast.sources.scratch import checkpoint_table
from squallcast.sources.tables import load_table, write_json, write_report


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion counts and metrics at the decision threshold."""
    return evaluation.compute_confusion_metrics(_load_valid_cases(spark, data_dir))


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact ROC AUC."""
    return evaluation.evaluate(_load_valid_cases(spark, data_dir)).select(
        *CANDIDATE_KEYS, "positives", "negatives", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC AUC to within 0.001, without ranking the cases."""
    return evaluation.estimate_roc_auc(_load_valid_cases(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's precision, recall, F1 and support per class, with accuracy and averages."""
    return evaluation.classification_report(
        evaluation.compute_confusion_metrics(_load_valid_cases(spark, data_dir))
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all candidates across both splits. Write the leaderboard as CSV and the best model's metadata as JSON."""
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    ranked = evaluation.rank_candidates(
        evaluation.evaluate(_load_valid_cases(spark, data_dir))
    )
    annotated = ranked.withColumns(
        {"is_best": F.col("place") == 1, "threshold": F.lit(DECISION_THRESHOLD)}
    )
    leaderboard = checkpoint_table(
        annotated.select(
            *CANDIDATE_KEYS,
            "place",
            "is_best",
            *METRICS,
            "threshold",
            *CONFUSION_COUNT_COLUMNS,
        )
    )
    write_report(leaderboard, f"{resolved_dir}/{layout.LEADERBOARD}", ["place"])
    if (
        best_candidate := leaderboard.where("is_best")
        .select(*CANDIDATE_KEYS, "threshold")
        .first()
    ):
        write_json(
            spark,
            f"{resolved_dir}/winner.json",
            {**best_candidate.asDict(), "selection_rule": SELECTION_RULE},
        )
    return leaderboard


def best_model_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate for each station."""
    best_candidates = evaluation.select_best_per_group(
        _load_valid_cases(spark, data_dir), [STATION_COL]
    )
    return best_candidates.select(
        STATION_COL, *CANDIDATE_KEYS, "recall", "f1", "roc_auc", "cases", "candidates"
    )


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion counts, precision, recall and F1 at decision thresholds from 0 to 1."""
    sweep = evaluation.threshold_sweep(_load_valid_cases(spark, data_dir))
    return sweep.select(
        *CANDIDATE_KEYS,
        "step",
        "threshold",
        *CONFUSION_COUNT_COLUMNS,
        "precision",
        "recall",
        "f1",
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling for each candidate, so that fixed alert thresholds are comparable across candidates."""
    return fit_sigmoids(_load_valid_cases(spark, data_dir))


def forecast_skill_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the external forecast probabilities against the labels for each year and season."""
    scored = with_forecasts(
        inputs.load_labelled_series(spark, data_dir).rows,
        load_table(spark, data_dir, "forecasts"),
    )
    metrics = evaluation.evaluate(
        scored.withColumnRenamed(LABEL_COL, "outcome"), ["year", "season"]
    )
    return metrics.select(
        "year",
        "season",
        "unscored_rows",
        *CONFUSION_COUNT_COLUMNS,
        "precision",
        "recall",
        "roc_auc",
    )


def _load_valid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_cases(load_table(spark, data_dir, "backtests"))
