"""Fit every candidate model on every chronological split and rank the results by test set performance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.functions.metrics import CONFUSION_COUNT_COLUMNS, DECISION_THRESHOLD
from squallcast.ml.bundle import ModelBundle
from squallcast.ml.examples import TrainingSet
from squallcast.ml.learners import LEARNERS, Learner, score
from squallcast.operators.evaluation import (
    CANDIDATE_KEYS,
    METRICS,
    evaluate,
    rank_candidates,
)
from squallcast.operators.splits import SPLITS, is_train
from squallcast.schema import FEATURES, LABEL_COL, STATION_COL
from squallcast.session import run_concurrently
from squallcast.sources.scratch import checkpoint_table
from squallcast.sources.tables import empty_table

_CASES_SCHEMA = "split_name string, model_name string, train_rows bigint, station_id bigint, outcome int, probability double"
_MAX_CONCURRENT_FITS = 4


@dataclass(frozen=True)
class ComparisonResult:
    """A leaderboard with one row per fitted model, and the best model (not refitted), or None if none was fitted."""

    leaderboard: DataFrame
    winner: ModelBundle | None


def compare_models(
    examples_df: DataFrame,
    learners: Mapping[str, Learner] = LEARNERS,
    splits: Mapping[str, float] = SPLITS,
    features: Sequence[str] = FEATURES,
    threshold: float = DECISION_THRESHOLD,
) -> ComparisonResult:
    """Compare ``learners`` on the pooled rows returned by ``stage_examples``."""
    models, predictions_df = fit_candidates(examples_df, learners, splits, features)
    leaderboard_df = checkpoint_table(
        leaderboard(predictions_df, list(splits), list(learners), threshold)
    )
    best_key = leaderboard_df.where(F.col("place") == 1).select(*CANDIDATE_KEYS).first()
    return ComparisonResult(
        leaderboard_df,
        best_key
        and ModelBundle(
            models[best_key], tuple(features), *best_key, threshold=threshold
        ),
    )


def fit_candidates(
    examples_df: DataFrame,
    learners: Mapping[str, Learner],
    splits: Mapping[str, float],
    features: Sequence[str] = FEATURES,
) -> tuple[dict[tuple[str, str], PipelineModel], DataFrame]:
    """Fit every learner on every split, and return the models and their test set predictions.

    Splits whose training set lacks a class are skipped. Several fits run concurrently, because each is a long
    sequence of short jobs that would leave most of the cluster idle on its own.
    """
    spark = examples_df.sparkSession
    training_sets = {
        name: TrainingSet.of(examples_df.where(is_train(fraction)), features)
        for name, fraction in splits.items()
    }
    candidates = [
        (split, model_name)
        for model_name in learners
        for split in splits
        if training_sets[split].has_both_classes
    ]

    def fit_and_score(split: str, model_name: str) -> tuple[PipelineModel, DataFrame]:
        model = learners[model_name](training_sets[split])
        scored_df = score(model, examples_df.where(~is_train(splits[split])))
        metadata_cols = map(F.lit, (split, model_name, training_sets[split].size))
        return model, checkpoint_table(
            scored_df.select(*metadata_cols, STATION_COL, LABEL_COL, "probability")
        )

    fits = run_concurrently(
        spark,
        [partial(fit_and_score, *candidate) for candidate in candidates],
        _MAX_CONCURRENT_FITS,
    )
    predictions_df = reduce(
        DataFrame.union,
        [scored_df for _, scored_df in fits],
        empty_table(spark, _CASES_SCHEMA),
    )
    return {
        candidate: model for candidate, (model, _) in zip(candidates, fits)
    }, predictions_df


def leaderboard(
    predictions_df: DataFrame,
    split_names: list[str],
    model_names: list[str],
    threshold: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank fitted models by their test set predictions, which must include a ``train_rows`` column.

    Ties are broken by position in ``split_names``, then in ``model_names``.
    """
    metrics_df = evaluate(
        predictions_df, [*group_cols, *CANDIDATE_KEYS, "train_rows"], threshold
    )
    ranked_df = rank_candidates(
        metrics_df,
        [
            _position_in_list("split_name", split_names),
            _position_in_list("model_name", model_names),
        ],
        group_cols,
    )
    return ranked_df.select(
        *group_cols,
        *CANDIDATE_KEYS,
        "place",
        "train_rows",
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        F.col("positives").alias("test_extremes"),
        *METRICS,
        F.lit(threshold).alias("threshold"),
        *CONFUSION_COUNT_COLUMNS,
    )


def _position_in_list(column: str, names: list[str]) -> Column:
    return F.array_position(F.lit(names), F.col(column))
