"""Tests that results are unaffected by task failures or by losing cached data with an executor."""

import pytest

from squallcast.ml import linear
from squallcast.ml.examples import TrainingSet, stage_examples
from squallcast.ml.learners import coefficient_table
from squallcast.operators.labels import select_processed_columns
from squallcast.queries import inputs
from squallcast.sources.scratch import CHECKPOINT_SETTING, checkpoint_table, stage
from tests.support import collect_column


def test_fit_is_unaffected_by_cache_loss(spark, awkward_dir, monkeypatch):
    training = TrainingSet.of(stage_examples(inputs.processed(spark, awkward_dir)))
    expected = collect_column(coefficient_table(training), "coefficient", "feature_no")
    original_sum_over_tasks = linear.sum_over_tasks

    def sum_then_clear_cache(*args):
        totals = original_sum_over_tasks(*args)
        spark.catalog.clearCache()
        return totals

    monkeypatch.setattr(linear, "sum_over_tasks", sum_then_clear_cache)
    assert collect_column(
        coefficient_table(training), "coefficient", "feature_no"
    ) == pytest.approx(expected, abs=1e-6)


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    df = spark.range(3)
    assert all(checkpoint_dir in path for path in stage(df).inputFiles())
    assert (
        checkpoint_table(df).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )
