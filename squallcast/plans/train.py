"""Training plan: compare candidate models, then store the best one and the artifacts that monitoring needs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from squallcast.ml.bundle import ModelBundle, save_bundle
from squallcast.ml.comparison import ComparisonResult, compare_models
from squallcast.ml.examples import TrainingSet, stage_examples
from squallcast.ml.learners import DEFAULT_MODEL, LEARNERS, Learner, fit
from squallcast.operators.evaluation import CANDIDATE_KEYS, classification_report
from squallcast.operators.labels import select_processed_columns
from squallcast.operators.series import Series
from squallcast.operators.splits import MAIN_SPLIT, is_train
from squallcast.plans import layout
from squallcast.plans.prepare import process_observations, store_processed
from squallcast.session import run_concurrently
from squallcast.sources.filesystem import Paths
from squallcast.sources.tables import read_table, write_report, write_table


def train(
    spark: SparkSession,
    input_paths: Paths,
    output_dir: str,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Process the observations at ``input_paths``, run ``train_and_store_best_model`` and return the leaderboard."""
    return train_and_store_best_model(
        process_observations(read_table(spark, input_paths)), output_dir, learners
    ).leaderboard


def train_and_store_best_model(
    processed: Series, output_dir: str, learners: Mapping[str, Learner] = LEARNERS
) -> ComparisonResult:
    """Compare the learners, and store the processed table, leaderboard, classification reports and best model."""
    examples = stage_examples(processed)
    store_processed(
        select_processed_columns(examples, processed.order),
        output_dir,
        [*processed.keys, *processed.order],
    )
    comparison = compare_models(examples, learners)
    write_report(
        comparison.leaderboard, f"{output_dir}/{layout.LEADERBOARD}", ["place"]
    )
    class_reports = classification_report(
        comparison.leaderboard, ["place", *CANDIDATE_KEYS]
    )
    write_report(
        class_reports, f"{output_dir}/{layout.CLASS_REPORTS}", ["place", "report_row"]
    )
    if comparison.winner:
        save_bundle(
            examples.sparkSession, comparison.winner, f"{output_dir}/{layout.MODEL}"
        )
    return comparison


def train_and_store_single_model(observations: DataFrame, output_dir: str) -> bool:
    """Store the processed table and a model for monitoring, using ``train_one`` instead of a model comparison."""
    examples = stage_examples(process_observations(observations))
    is_trained, _ = run_concurrently(
        observations.sparkSession,
        [
            lambda: train_one(examples, output_dir),
            lambda: write_table(
                select_processed_columns(examples), f"{output_dir}/{layout.PROCESSED}"
            ),
        ],
    )
    return is_trained


def train_one(
    examples: DataFrame, output_dir: str, model_name: str = DEFAULT_MODEL
) -> bool:
    """Fit the named model on the main split and save it. Return False if the training set is missing a class."""
    training_set = TrainingSet.of(examples.where(is_train()))
    model = fit(training_set, model_name)
    if model is not None:
        bundle = ModelBundle(
            model,
            training_set.features,
            MAIN_SPLIT,
            model_name,
            selection_rule="chosen by name",
        )
        save_bundle(examples.sparkSession, bundle, f"{output_dir}/{layout.MODEL}")
    return model is not None
