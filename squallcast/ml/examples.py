"""Training data preparation: feature vectors, scaling statistics, and balanced class weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallcast.ml.arrays import Batches, to_matrix
from squallcast.ml.linear import ProblemBuilder
from squallcast.operators.series import Series
from squallcast.operators.splits import with_split_position
from squallcast.schema import (
    FEATURES,
    FILE_ROW_ORDER,
    LABEL_COL,
    OBSERVATION_ORDER,
    quoted,
    require_columns,
)
from squallcast.sources.scratch import checkpoint_table, stage

SEED = 42

# A feature with a standard deviation below this is treated as constant: it is centred but not scaled.
MIN_STDDEV = 1e-6

# Small training sets use up to eight tasks. Large ones use as many as needed to bound the rows per task.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 250_000
_FEW_TASKS = 8

_MOMENTS_SCHEMA = "place bigint, size bigint, extremes bigint, known bigint, total double, scatter double"


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Combine the feature columns into one array of doubles."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")


def with_feature_vector(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a ``features`` array of the given columns, in order. Raise if a feature or label column is missing."""
    require_columns(rows, [*features, LABEL_COL])
    return rows.withColumn("features", feature_array(features))


def scaled_array(features: Sequence[str] = FEATURES) -> Column:
    """Return the feature array standardized with the ``means`` and ``deviations`` array columns."""
    means = F.col("means")
    deviations = F.col("deviations")
    return F.transform(
        feature_array(features),
        lambda value, index: (value - means[index]) / deviations[index],
    )


def balanced_weight() -> Column:
    """Return the sample weight that makes each class sum to half of ``train_rows``.

    ``train_extremes`` is the number of positive (extreme) rows.
    """
    positive_count = F.col("train_extremes")
    row_count = F.col("train_rows")
    return row_count / (
        2
        * F.when(F.col(LABEL_COL) == 1, positive_count).otherwise(
            row_count - positive_count
        )
    )


def weights_by_class() -> dict[str, Column]:
    """Return the balanced weight as ``for_one`` for positive rows and ``for_zero`` for negative rows. The other is 0."""
    weight = balanced_weight()
    label = F.col(LABEL_COL)
    return {"for_one": weight * label, "for_zero": weight * (1 - label)}


def feature_moments(
    training_df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute ``train_rows``, ``train_extremes``, feature ``means`` and population ``variances`` per key."""
    require_columns(training_df, [*features, LABEL_COL])
    moments = [
        F.expr(
            f"array({', '.join(f'{agg_func}(double({quoted(name)}))' for name in features)}) AS {column}"
        )
        for column, agg_func in {"means": "avg", "variances": "var_pop"}.items()
    ]
    return training_df.groupBy(*keys).agg(
        F.count("*").alias("train_rows"),
        F.sum(LABEL_COL).alias("train_extremes"),
        *moments,
    )


def training_summary(
    training_df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute ``train_rows``, ``train_extremes``, feature ``means`` and population standard ``deviations`` per key."""
    deviations = F.transform("variances", _safe_stddev)
    return (
        feature_moments(training_df, keys, features)
        .withColumn("deviations", deviations)
        .drop("variances")
    )


def stage_examples(processed: Series) -> DataFrame:
    """Materialize the processed rows with their split position, since training scans them many times."""
    return stage(with_split_position(processed).rows)


@dataclass(frozen=True)
class TrainingSet:
    """Pooled training rows and their summary statistics. Nothing here is derived from test rows."""

    rows: DataFrame
    features: tuple[str, ...]
    size: int
    extremes: int
    means: list[float]
    deviations: list[float]
    _dealing: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str] = FEATURES) -> TrainingSet:
        """Build a training set by computing the summary statistics of ``rows``.

        Materialize ``rows`` first if they will be used for fitting, so that a lost partition is recovered in the
        same order.
        """
        require_columns(rows, [*features, LABEL_COL])
        moments = sorted(
            _pooled_moments(
                rows.select(feature_array(features).alias("x"), LABEL_COL)
            ).collect()
        )
        if not moments:
            return cls(
                rows,
                tuple(features),
                0,
                0,
                [0.0] * len(features),
                [1.0] * len(features),
            )
        _, row_counts, positive_counts, means, deviations = map(list, zip(*moments))
        return cls(
            rows, tuple(features), row_counts[0], positive_counts[0], means, deviations
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.extremes < self.size

    @property
    def scaling(self) -> dict[str, list]:
        return {
            "features": list(self.features),
            "means": self.means,
            "deviations": self.deviations,
        }

    @property
    def columns(self) -> DataFrame:
        """The rows projected to the unscaled feature array ``x`` and the label."""
        return self.rows.select(feature_array(self.features).alias("x"), LABEL_COL)

    @property
    def keyed(self) -> DataFrame:
        """The rows projected to the unscaled feature array ``x``, ``label``, and ``random_key`` as ``key``."""
        return self.rows.select(
            feature_array(self.features), LABEL_COL, self.random_key()
        ).toDF("x", "label", "key")

    @property
    def problem(self) -> ProblemBuilder:
        """The function a task calls to standardize a batch of ``columns`` and compute its balanced class weights."""
        return partial(
            _standardize_and_weight,
            self.means,
            self.deviations,
            self.size,
            self.extremes,
        )

    @property
    def tasks(self) -> int:
        """The number of tasks per pass over the rows. It depends only on the row count, never on the cluster."""
        min_tasks = min(_FEW_TASKS, math.ceil(self.size / _MIN_ROWS_PER_TASK))
        return max(min_tasks, math.ceil(self.size / _MAX_ROWS_PER_TASK))

    def weighted(self) -> DataFrame:
        """Return the rows with a balanced ``weight`` column, coalesced to at most ``tasks`` partitions."""
        count_cols = {
            "train_rows": F.lit(self.size).cast("long"),
            "train_extremes": F.lit(self.extremes).cast("long"),
        }
        return (
            self.rows.withColumns(count_cols)
            .withColumn("weight", balanced_weight())
            .coalesce(self.tasks)
        )

    def dealt(self) -> DataFrame:
        """Return ``random_key`` as ``key``, feature array ``x``, label and ``weight``, checkpointed once for all learners.

        Rows are partitioned and sorted by the key alone, so a learner that draws random numbers per partition
        fits the same model on any cluster.
        """
        with self._dealing:
            return self._dealt

    @cached_property
    def _dealt(self) -> DataFrame:
        key = self.random_key().alias("key")
        x = feature_array(self.features).alias("x")
        weighted_df = self.weighted().select(key, x, LABEL_COL, "weight")
        return checkpoint_table(
            weighted_df.repartition(self.tasks, "key").sortWithinPartitions("key")
        )

    def random_key(self) -> Column:
        """Return a deterministic pseudo-random hash of the row, so that a retried task produces the same value.

        The ID columns are hashed when present, so that duplicate readings do not end up together.
        """
        id_cols = [
            name
            for name in (*OBSERVATION_ORDER[1:], *FILE_ROW_ORDER[1:])
            if name in self.rows.columns
        ]
        return F.xxhash64(F.lit(SEED), *(id_cols or [feature_array(self.features)]))


def _safe_stddev(variance: Column) -> Column:
    return F.when(F.sqrt(variance) < MIN_STDDEV, 1.0).otherwise(F.sqrt(variance))


def _pooled_moments(df: DataFrame) -> DataFrame:
    """Compute the row count, positive count, mean and standard deviation for each feature index in ``x``.

    Tasks aggregate whole Arrow batches, which is faster than updating two aggregates per feature for every row.
    """
    partials_df = df.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    feature_window = Window.partitionBy("place")
    with_mean_df = partials_df.withColumn(
        "mean",
        F.try_divide(
            F.sum("total").over(feature_window), F.sum("known").over(feature_window)
        ),
    )
    sum_sq_dev = (
        F.col("scatter")
        + F.col("known") * (F.try_divide("total", "known") - F.col("mean")) ** 2
    )
    stddev = _safe_stddev(F.try_divide(F.sum(sum_sq_dev), F.sum("known")))
    return with_mean_df.groupBy("place").agg(
        F.sum("size"), F.sum("extremes"), F.first("mean"), stddev
    )


def _compute_partition_moments(batches: Batches) -> Batches:
    """Compute each feature's non-null count, sum, and sum of squared deviations from the partition mean."""
    row_count = positive_count = 0
    batch_moments = []
    for batch in filter(len, batches):
        x = to_matrix(batch["x"])
        values = batch["x"].flatten()
        is_valid = (
            np.asarray(values.is_valid()).reshape(x.shape)
            if values.null_count
            else True
        )
        valid_count = (
            is_valid.sum(axis=0) if values.null_count else np.full(x.shape[1], len(x))
        )
        total = x.sum(axis=0, where=is_valid)
        batch_moments.append(
            (
                valid_count,
                total,
                ((x - total / valid_count.clip(1)) ** 2).sum(axis=0, where=is_valid),
            )
        )
        row_count = row_count + len(x)
        positive_count = positive_count + int(batch[LABEL_COL].sum(min_count=0).as_py())
    if batch_moments:
        counts, totals, sum_sq_devs = map(np.array, zip(*batch_moments))
        valid_count = counts.sum(axis=0)
        total = totals.sum(axis=0)
        feature_indices = np.arange(counts.shape[1])
        sum_sq_dev = (
            sum_sq_devs
            + counts * (totals / counts.clip(1) - total / valid_count.clip(1)) ** 2
        ).sum(axis=0)
        count_cols = {
            "size": np.full_like(feature_indices, row_count),
            "extremes": np.full_like(feature_indices, positive_count),
        }
        yield pa.record_batch(
            {
                "place": feature_indices,
                **count_cols,
                "known": valid_count,
                "total": total,
                "scatter": sum_sq_dev,
            }
        )


def _standardize_and_weight(
    means: list[float],
    deviations: list[float],
    size: int,
    extremes: int,
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = (to_matrix(rows["x"]) - means) / deviations
    label = np.asarray(rows[LABEL_COL])
    return (
        x,
        label * (size / (2 * extremes)),
        (1 - label) * (size / (2 * (size - extremes))),
    )
