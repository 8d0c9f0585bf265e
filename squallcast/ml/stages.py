"""Pipeline stages used by all saved models. Together they map feature columns to a scalar ``probability``."""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.ml.arrays import to_list_array, to_matrix
from squallcast.ml.examples import feature_array
from squallcast.ml.network import NeuralNetwork
from squallcast.ml.trees import (
    MAX_BINS,
    to_bins,
    sum_leaf_values,
    deserialize_trees,
    serialize_trees,
)
from squallcast.schema import quoted

FEATURE_ARRAY_COL = "_feature_array"
FEATURE_VECTOR_COL = "_feature_vector"
CLASS_PROBABILITIES_COL = "_classes"

# Number of landmark rows used to approximate the RBF kernel.
NUM_LANDMARKS = 128


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the RBF kernel, ``exp(-gamma * squared_distance)``, between each point and each landmark."""
    # The kernel matrix is much larger than the input, so update it in place.
    distances = -2.0 * points @ landmarks.T
    distances += (points**2).sum(1)[:, None]
    distances += (landmarks**2).sum(1)
    np.maximum(distances, 0, out=distances)
    distances *= -gamma
    return np.exp(distances, out=distances)


def nystroem_basis(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the Nystroem matrix, which maps landmark kernel values to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(rbf_kernel(landmarks, landmarks, gamma))
    above_tolerance = eigenvalues > 1e-8
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def kernel_projection(landmarks: np.ndarray, gamma: float, basis: np.ndarray) -> Column:
    """Compute each row's kernel values against the landmarks and project them onto ``basis``."""

    @F.arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        return to_list_array(rbf_kernel(to_matrix(points), landmarks, gamma) @ basis)

    return project(FEATURE_ARRAY_COL)


class _JsonParamsTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base transformer with JSON-serializable settings, which MLlib's default persistence can save directly."""

    settings = Param(Params._dummy(), "settings", "the keyword arguments of apply")

    def __init__(self, **settings):
        super().__init__()
        self.set(self.settings, settings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.apply(dataset, **self.getOrDefault(self.settings))


class FeatureVectorAssembler(_JsonParamsTransformer):
    """Assemble the feature columns into a vector."""

    def apply(self, rows: DataFrame, features: list[str]) -> DataFrame:
        return rows.withColumn(
            FEATURE_VECTOR_COL, array_to_vector(feature_array(features))
        )


class FeatureArrayAssembler(_JsonParamsTransformer):
    """Assemble the unscaled feature columns into an array."""

    def apply(self, rows: DataFrame, features: list[str]) -> DataFrame:
        return rows.withColumn(FEATURE_ARRAY_COL, feature_array(features))


class FeatureStandardizer(_JsonParamsTransformer):
    """Standardize the feature columns with training statistics and assemble them into an array."""

    def apply(
        self,
        rows: DataFrame,
        features: list[str],
        means: list[float],
        deviations: list[float],
    ) -> DataFrame:
        return rows.withColumn(
            FEATURE_ARRAY_COL,
            F.expr(
                f"array({', '.join(_standardized_feature_sql(features, means, deviations))})"
            ),
        )


class PositiveClassExtractor(_JsonParamsTransformer):
    """Extract the positive-class (extreme event) probability from an MLlib classifier's probability vector."""

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "probability", vector_to_array(CLASS_PROBABILITIES_COL)[1]
        )


class LogisticScorer(_JsonParamsTransformer):
    """Score a logistic regression on standardized features as one SQL expression, without vectors or Python UDFs."""

    def apply(
        self,
        rows: DataFrame,
        features: list,
        means: list,
        deviations: list,
        coefficients: list,
    ) -> DataFrame:
        intercept, *weights = coefficients
        terms = [
            f"{feature_sql} * double('{weight}')"
            for feature_sql, weight in zip(
                _standardized_feature_sql(features, means, deviations), weights
            )
        ]
        return rows.withColumn(
            "probability", sigmoid(intercept + F.expr(" + ".join(terms)))
        )


class KernelMarginScorer(_JsonParamsTransformer):
    """Compute the margin of an SVM whose support vectors are a fixed set of landmarks."""

    def apply(
        self,
        rows: DataFrame,
        landmarks: list,
        gamma: float,
        weights: list[float],
        bias: float,
    ) -> DataFrame:
        return _with_rounded_margin(
            rows,
            kernel_projection(np.array(landmarks), gamma, np.array(weights)[:, None])[0]
            + bias,
        )


class NetworkMarginScorer(_JsonParamsTransformer):
    """Compute the margin (log odds) of a neural network."""

    def apply(
        self, rows: DataFrame, sizes: list[int], weights: list[float]
    ) -> DataFrame:
        network = NeuralNetwork(tuple(sizes))
        flat_weights = np.array(weights)

        @F.arrow_udf("double")
        def predict_margins(points: pa.Array) -> pa.Array:
            return pa.array(network.margins(flat_weights, to_matrix(points)))

        return _with_rounded_margin(rows, predict_margins(FEATURE_ARRAY_COL))


class _TreeEnsembleScorer(_JsonParamsTransformer):
    """Base scorer for tree ensembles that operate on the binned feature array."""

    @classmethod
    def of(cls, edges: Sequence[np.ndarray], trees: Sequence[np.ndarray]) -> Self:
        return cls(
            edges=[feature_edges.tolist() for feature_edges in edges],
            trees=serialize_trees(trees),
        )

    @property
    def totalNumNodes(self) -> int:
        """Total number of split and leaf nodes across all trees. Named to match MLlib's ensemble models."""
        trees = deserialize_trees(self.getOrDefault(self.settings)["trees"])
        return sum(2 * int((tree["cut"] < MAX_BINS - 1).sum()) + 1 for tree in trees)

    @staticmethod
    def total(edges: list, trees: list[np.ndarray]) -> Column:
        @F.arrow_udf("double")
        def sum_tree_predictions(points: pa.Array) -> pa.Array:
            return pa.array(sum_leaf_values(trees, to_bins(to_matrix(points), edges)))

        return sum_tree_predictions(FEATURE_ARRAY_COL)


class RandomForestScorer(_TreeEnsembleScorer):
    """Average the probabilities predicted by the trees."""

    def apply(self, rows: DataFrame, edges: list, trees: str) -> DataFrame:
        forest = deserialize_trees(trees)
        return rows.withColumn("probability", self.total(edges, forest) / len(forest))


class BoostedMarginScorer(_TreeEnsembleScorer):
    """Compute the margin as the sum of the boosted trees' leaf values."""

    def apply(self, rows: DataFrame, edges: list, trees: str) -> DataFrame:
        return rows.withColumn("_margin", self.total(edges, deserialize_trees(trees)))


class ProbabilityCalibrator(_JsonParamsTransformer):
    """Convert a margin to a probability with sigmoid calibration."""

    def apply(self, rows: DataFrame, slope: float, intercept: float) -> DataFrame:
        return rows.withColumn(
            "probability", sigmoid(slope * F.col("_margin") + intercept)
        )


def _standardized_feature_sql(
    features: list[str], means: list[float], deviations: list[float]
) -> list[str]:
    """Return a SQL expression that standardizes each feature."""
    feature_stats = zip(features, means, deviations)
    return [
        f"({quoted(name)} - double('{mean}')) / double('{deviation}')"
        for name, mean, deviation in feature_stats
    ]


def _with_rounded_margin(rows: DataFrame, margin: Column) -> DataFrame:
    """Add ``_margin`` rounded to single precision so that identical rows get identical scores.

    The low-order bits of a matrix product depend on the row's position in its batch.
    """
    return rows.withColumn("_margin", margin.cast("float").cast("double"))
