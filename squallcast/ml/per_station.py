"""Per-group logistic regressions, and model selection between per-station and pooled models."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.functions.metrics import DECISION_THRESHOLD
from squallcast.ml.bundle import (
    ModelBundle,
    load_bundle,
    require_training_artifact,
    save_bundle,
)
from squallcast.ml.comparison import fit_candidates, leaderboard
from squallcast.ml.examples import scaled_array, training_summary, weights_by_class
from squallcast.ml.learners import LEARNERS, Learner
from squallcast.ml.linear import fit_per_group
from squallcast.ml.stages import sigmoid
from squallcast.operators.evaluation import CANDIDATE_KEYS, SELECTION_RULE
from squallcast.operators.skew import skew_aware_join
from squallcast.operators.splits import SPLITS, explode_by_split
from squallcast.schema import FEATURES, LABEL_COL, STATION_COL
from squallcast.session import run_concurrently
from squallcast.sources.scratch import checkpoint_table, stage
from squallcast.sources.tables import write_table

PER_STATION_MODEL = "own_logistic"

_REGRESSION_COLUMNS = ("means", "deviations", "coefficients")


def fit_regressions(
    train_df: DataFrame, keys: Sequence[str] = (STATION_COL,)
) -> DataFrame:
    """Fit a class-balanced logistic regression, with scaling statistics, per key whose training rows have both classes."""
    summary_df = training_summary(train_df, keys)
    scaling_df = checkpoint_table(
        summary_df.where(F.col("train_extremes").between(1, F.col("train_rows") - 1))
    )
    return fit_per_group(
        train_df,
        scaling_df,
        keys,
        {"x": scaled_array(), **weights_by_class()},
        penalty=1.0,
    )


def score_with_regressions(
    df: DataFrame, regressions_df: DataFrame, keys: Sequence[str] = (STATION_COL,)
) -> DataFrame:
    """Add ``probability`` using the regression for each row's key. Rows without a matching regression are dropped."""
    return skew_aware_join(df, regressions_df, keys, "seq", "inner").withColumn(
        "probability", _regression_probability()
    )


def select_best_models(
    examples_df: DataFrame,
    model_dir: str,
    learners: Mapping[str, Learner] = LEARNERS,
    splits: Mapping[str, float] = SPLITS,
) -> DataFrame:
    """Rank the pooled models and per-station regressions on each station's test rows, and return the leaderboards.

    Each station's best model is saved under ``model_dir`` without refitting. A regression is stored in the station's
    row of the ``stations`` table. A pooled model is saved once and referenced by every station that selected it.
    """
    spark = examples_df.sparkSession
    keys = [STATION_COL, "split_name"]
    pooled_models, pooled_predictions_df = fit_candidates(examples_df, learners, splits)
    split_df = explode_by_split(examples_df, splits)
    regressions_df = stage(fit_regressions(split_df.where("is_train"), keys))
    scored_df = score_with_regressions(
        split_df.where("NOT is_train"), regressions_df, keys
    )
    station_predictions_df = scored_df.withColumns(
        {"model_name": F.lit(PER_STATION_MODEL), "outcome": F.col(LABEL_COL)}
    ).select(pooled_predictions_df.columns)
    model_names = [*learners, PER_STATION_MODEL]
    leaderboard_df = checkpoint_table(
        leaderboard(
            pooled_predictions_df.union(station_predictions_df),
            list(splits),
            model_names,
            DECISION_THRESHOLD,
            [STATION_COL],
        )
    )

    best_models_df = leaderboard_df.where("place = 1").select(
        STATION_COL, *CANDIDATE_KEYS, "threshold"
    )
    selected_keys = (
        pooled_models.keys()
        & best_models_df.select(*CANDIDATE_KEYS).distinct().collect()
    )
    bundles = {
        f"pooled-{uuid.uuid4().hex[:12]}": ModelBundle(
            pooled_models[key], FEATURES, *key
        )
        for key in selected_keys
    }
    run_concurrently(
        spark,
        [
            partial(save_bundle, spark, bundle, f"{model_dir}/{name}")
            for name, bundle in bundles.items()
        ],
    )
    bundles_df = spark.createDataFrame(
        [
            (bundle.split_name, bundle.model_name, name)
            for name, bundle in bundles.items()
        ],
        "split_name string, model_name string, bundle string",
    )
    station_models_df = regressions_df.select(
        *keys, F.lit(PER_STATION_MODEL).alias("model_name"), *_REGRESSION_COLUMNS
    )
    manifest_df = (
        best_models_df.withColumns(
            {"selection_rule": F.lit(SELECTION_RULE), "features": F.lit(list(FEATURES))}
        )
        .join(bundles_df, list(CANDIDATE_KEYS), "left")
        .join(station_models_df, [STATION_COL, *CANDIDATE_KEYS], "left")
    )
    write_table(manifest_df, f"{model_dir}/stations")
    return leaderboard_df


def score_with_best_models(df: DataFrame, model_dir: str) -> DataFrame:
    """Return ``seq``, the station ID and ``probability`` for rows whose station has a model saved in ``model_dir``."""
    spark = df.sparkSession
    best_models_df = spark.read.parquet(
        require_training_artifact(spark, f"{model_dir}/stations", "table of winners")
    )
    routed_df = stage(
        skew_aware_join(
            df,
            best_models_df.select(STATION_COL, "bundle"),
            [STATION_COL],
            "seq",
            "inner",
        )
    )
    scored_dfs = [
        score_with_regressions(
            routed_df.where("bundle IS NULL"),
            best_models_df.select(STATION_COL, *_REGRESSION_COLUMNS),
        )
    ]
    for (bundle_name,) in best_models_df.select("bundle").dropna().distinct().collect():
        scored_dfs.append(
            load_bundle(spark, f"{model_dir}/{bundle_name}").score(
                routed_df.where(F.col("bundle") == bundle_name)
            )
        )
    return reduce(
        DataFrame.union,
        [
            scored_df.select("seq", STATION_COL, "probability")
            for scored_df in scored_dfs
        ],
    )


def _regression_probability() -> Column:
    terms = [
        f"({name} - means[{i}]) / deviations[{i}] * coefficients[{i + 1}]"
        for i, name in enumerate(FEATURES)
    ]
    return sigmoid(F.expr(" + ".join(["coefficients[0]", *terms])))
