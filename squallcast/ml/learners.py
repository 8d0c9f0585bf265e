"""The five candidate classifiers. Each learner fits a ``TrainingSet`` and returns a model that adds ``probability``."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.ml.boosting import fit_boosted_trees
from squallcast.ml.calibration import fit_sigmoids
from squallcast.ml.examples import SEED, TrainingSet
from squallcast.ml.forest import fit_random_forest
from squallcast.ml.linear import ProblemBuilder, NewtonState, fit_pooled, squared_hinge
from squallcast.ml.network import HIDDEN_UNITS, NeuralNetwork
from squallcast.ml.stages import (
    FEATURE_ARRAY_COL,
    CLASS_PROBABILITIES_COL,
    NUM_LANDMARKS,
    FEATURE_VECTOR_COL,
    FeatureVectorAssembler,
    ProbabilityCalibrator,
    PositiveClassExtractor,
    RandomForestScorer,
    FeatureArrayAssembler,
    KernelMarginScorer,
    LogisticScorer,
    NetworkMarginScorer,
    FeatureStandardizer,
    BoostedMarginScorer,
    nystroem_basis,
    rbf_kernel,
)
from squallcast.ml.trees import compute_bin_edges, to_blocks
from squallcast.schema import LABEL_COL, quoted
from squallcast.sources.tables import empty_table

Learner = Callable[[TrainingSet], PipelineModel]

# Deep trees grow with the training set, and every scoring task has to hold the whole forest in memory.
MAX_FOREST_ROWS = 5_000_000

# Without this metadata, MLlib makes an extra pass over the data to count the classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def score(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of an extreme event. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return rows.limit(0).withColumn("probability", F.lit(None).cast("double"))
    passthrough_cols = [quoted(name) for name in rows.columns if name != "probability"]
    return model.transform(rows).selectExpr(*passthrough_cols, "probability")


def logistic_regression(training: TrainingSet, c: float = 1.0) -> PipelineModel:
    """Fit a class-balanced logistic regression on scaled features, with an L2 penalty of strength ``1 / c``."""
    return PipelineModel(
        [
            LogisticScorer(
                **training.scaling,
                coefficients=_fit_logistic_regression(
                    training, c
                ).coefficients.tolist(),
            )
        ]
    )


def random_forest(
    training: TrainingSet, trees: int = 300, max_train_rows: int = MAX_FOREST_ROWS
) -> PipelineModel:
    """Fit a class-balanced forest of deep trees on unscaled features, sampling down to about ``max_train_rows`` rows."""
    sample_df = training.keyed.where(
        F.pmod("key", F.lit(training.size)) < max_train_rows
    )
    bin_edges = compute_bin_edges(training.keyed)
    blocks = to_blocks(sample_df, bin_edges, min(training.size, max_train_rows))
    class_weights = [
        training.size / (2 * count)
        for count in (training.size - training.extremes, training.extremes)
    ]
    scorer = RandomForestScorer.of(
        bin_edges, fit_random_forest(blocks, len(bin_edges), trees, class_weights, SEED)
    )
    return PipelineModel(
        [FeatureArrayAssembler(features=list(training.features)), scorer]
    )


def boosted_trees(training: TrainingSet, trees: int = 300) -> PipelineModel:
    """Fit unweighted gradient-boosted trees with log loss on unscaled features."""
    bin_edges = compute_bin_edges(training.keyed)
    base_margin = math.log(training.extremes / (training.size - training.extremes))
    blocks = to_blocks(training.keyed, bin_edges, training.size)
    scorer = BoostedMarginScorer.of(
        bin_edges, fit_boosted_trees(blocks, len(bin_edges), trees, base_margin, SEED)
    )
    return PipelineModel(
        [
            FeatureArrayAssembler(features=list(training.features)),
            scorer,
            ProbabilityCalibrator(slope=1.0, intercept=base_margin),
        ]
    )


def rbf_svm(
    training: TrainingSet, c: float = 1.0, landmarks: int = NUM_LANDMARKS
) -> PipelineModel:
    """Fit a class-balanced RBF-kernel SVM on scaled features, and calibrate its probabilities with Platt scaling.

    The exact kernel needs all pairs of rows. The Nystroem method (Williams and Seeger, 2001) approximates it with
    a fixed number of landmark rows, which reduces the fit to a linear problem over all rows.
    """
    scaler = FeatureStandardizer(**training.scaling)
    gamma = 1 / len(training.features)
    scaled_df = scaler.transform(training.rows)
    landmarks_df = (
        scaled_df.select(FEATURE_ARRAY_COL, training.random_key().alias("key"))
        .orderBy("key")
        .limit(landmarks)
    )
    landmark_vectors = np.array(
        [row[FEATURE_ARRAY_COL] for row in landmarks_df.collect()]
    )
    basis = nystroem_basis(landmark_vectors, gamma)
    kernel_problem = partial(
        _project_to_kernel_space, training.problem, landmark_vectors, gamma, basis
    )
    bias, *coefficients = fit_pooled(
        training.columns, basis.shape[1], 1 / c, squared_hinge, kernel_problem
    ).coefficients.tolist()
    scorer = KernelMarginScorer(
        landmarks=landmark_vectors.tolist(),
        gamma=gamma,
        weights=(basis @ coefficients).tolist(),
        bias=bias,
    )
    # Three decimals are enough for calibration, and rounding lets rows be pre-aggregated before the shuffle.
    calibration_cols = {
        "model": F.lit("svm"),
        "outcome": F.col(LABEL_COL),
        "_margin": F.rint(F.col("_margin") * 1000) / 1000,
    }
    calibration = fit_sigmoids(
        scorer.transform(scaled_df).withColumns(calibration_cols), ["model"], "_margin"
    ).first()
    return PipelineModel(
        [
            scaler,
            scorer,
            ProbabilityCalibrator(
                slope=calibration.slope, intercept=calibration.intercept
            ),
        ]
    )


def neural_network(
    training: TrainingSet, hidden: tuple[int, ...] = HIDDEN_UNITS, **settings
) -> PipelineModel:
    """Fit an unweighted ReLU network on scaled features. ``settings`` are passed to ``NeuralNetwork``."""
    scaler = FeatureStandardizer(**training.scaling)
    network = NeuralNetwork((len(training.features), *hidden, 1), **settings)
    weights = network.fit(
        training.dealt().select("x", F.col(LABEL_COL).alias("y")),
        training.means,
        training.deviations,
    )
    scorer = NetworkMarginScorer(sizes=list(network.sizes), weights=weights.tolist())
    return PipelineModel(
        [scaler, scorer, ProbabilityCalibrator(slope=1.0, intercept=0.0)]
    )


def learner_from_estimator(
    estimator: Estimator, max_train_rows: int | None = None
) -> Learner:
    """Wrap a probabilistic MLlib classifier as a learner. It receives unscaled features and a ``weight`` column.

    Training sets larger than ``max_train_rows`` are uniformly sampled down to about that many rows.
    """
    column_names = {
        "features": FEATURE_VECTOR_COL,
        "label": LABEL_COL,
        "probability": CLASS_PROBABILITIES_COL,
        "rawPrediction": "",
        "prediction": "",
    }

    def fit_estimator(training: TrainingSet) -> PipelineModel:
        sample_df = training.dealt().where(
            F.pmod("key", F.lit(training.size)) < (max_train_rows or training.size)
        )
        train_df = sample_df.withColumn(
            FEATURE_VECTOR_COL, array_to_vector(F.col("x"))
        ).withMetadata(LABEL_COL, _BINARY_LABEL_METADATA)
        model = estimator.fit(
            train_df,
            {
                estimator.getParam(f"{role}Col"): name
                for role, name in column_names.items()
            },
        )
        return PipelineModel(
            [
                FeatureVectorAssembler(features=list(training.features)),
                model,
                PositiveClassExtractor(),
            ]
        )

    return fit_estimator


# The candidate models, in tie-breaking order.
LEARNERS: dict[str, Learner] = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
    "rbf_svm": rbf_svm,
    "neural_network": neural_network,
}

# Used by jobs that skip model selection, because it is the fastest to fit and to score.
DEFAULT_MODEL = "logistic_regression"


def fit(training: TrainingSet, model_name: str = DEFAULT_MODEL) -> PipelineModel | None:
    """Fit the named model, or return None if the training set does not contain both classes."""
    return LEARNERS[model_name](training) if training.has_both_classes else None


def coefficient_table(training: TrainingSet) -> DataFrame:
    """Fit a logistic regression on the scaled features and return its intercept, coefficients and final objective.

    The objective is the weighted log loss summed over the rows, plus half the sum of squared coefficients.
    """
    spark = training.rows.sparkSession
    schema = "feature_no int, feature_name string, coefficient double, objective double"
    if not training.has_both_classes:
        return empty_table(spark, schema)
    solution = _fit_logistic_regression(training)
    named_coefficients = zip(
        ["intercept", *training.features], solution.coefficients.tolist()
    )
    return spark.createDataFrame(
        [
            (index, *pair, solution.objective)
            for index, pair in enumerate(named_coefficients)
        ],
        schema,
    )


def _project_to_kernel_space(
    problem: ProblemBuilder,
    landmarks: np.ndarray,
    gamma: float,
    basis: np.ndarray,
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, ...]:
    """Project a batch onto the Nystroem basis. Recomputing this on each pass is cheaper than caching 1 KB per row."""
    x, *weights = problem(rows)
    return rbf_kernel(x, landmarks, gamma) @ basis, *weights


def _fit_logistic_regression(training: TrainingSet, c: float = 1.0) -> NewtonState:
    return fit_pooled(
        training.columns, len(training.features), 1 / c, problem=training.problem
    )
