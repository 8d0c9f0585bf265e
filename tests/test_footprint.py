"""Check that jobs do not copy, cache or shuffle wide rows unnecessarily."""

import gzip
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from squallcast.ml import linear
from squallcast.ml.examples import TrainingSet, stage_examples
from squallcast.ml.learners import fit, score
from squallcast.ml.network import NeuralNetwork
from squallcast.operators import cleaning, situations
from squallcast.operators.series import Series
from squallcast.operators.settings import report_rows
from squallcast.plans import layout
from squallcast.plans.baseline import build_baseline
from squallcast.queries import alerts, features, inputs, intake, models
from squallcast.sources.tables import load_table
from tests.support import assert_same_rows, override_min_heavy_rows


@contextmanager
def recorded(owner, name: str):
    """Spy on ``owner.name``, yielding a list of the positional arguments of each call made inside the block."""
    calls, original = [], getattr(owner, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield calls


@pytest.fixture
def cached_tables(spark):
    with recorded(type(spark.range(0)), "persist") as calls:
        yield calls


def test_backtest_does_not_cache_cases_across_years(spark, awkward_dir, cached_tables):
    with override_min_heavy_rows(spark, 1):
        skew_result = models.backtest_next_day_warnings(spark, awkward_dir).toArrow()
    assert len(skew_result) > 0 and not cached_tables
    assert_same_rows(
        skew_result,
        models.backtest_next_day_warnings(spark, awkward_dir),
        tolerance=1e-6,
    )


def points(spark, label_condition: str) -> TrainingSet:
    """Build a training set of synthetic points in a square, labelled by a SQL condition on ``a`` and ``b``."""
    a, b = (F.hash("id", F.lit(axis)) / 2**31 for axis in (1, 2))
    df = spark.range(20_000, numPartitions=2).select(
        F.col("id").alias("seq"), a.alias("a"), b.alias("b")
    )
    return TrainingSet.of(
        df.withColumn("is_extreme", F.expr(f"int({label_condition})")), ["a", "b"]
    )


def test_rbf_svm_does_not_materialize_kernel_features(spark, cached_tables):
    training = points(spark, "hypot(a, b) > 0.9")
    with recorded(linear, "sum_over_tasks") as passes:
        model = fit(training, "rbf_svm")
    assert not cached_tables and {len(df.first().x) for df, _ in passes} == {2}
    assert (
        score(model, training.rows)
        .where("int(probability > 0.5) != is_extreme")
        .count()
        < 100
    )


def test_baseline_builds_thresholds_and_profiles_without_caching(
    spark, awkward_dir, tmp_path, cached_tables
):
    history, stations = (
        load_table(spark, awkward_dir, name) for name in ("observations", "stations")
    )
    with override_min_heavy_rows(spark, 1):
        assert build_baseline(history, stations, str(tmp_path)) and not cached_tables
    thresholds, profiles = (
        spark.read.parquet(f"{tmp_path}/{subdir}")
        for subdir in (layout.LABEL_THRESHOLDS, layout.PROFILES)
    )
    assert_same_rows(
        thresholds, features.label_thresholds(spark, awkward_dir).drop("clean_rows")
    )
    assert_same_rows(profiles, inputs.load_profiles(spark, awkward_dir))


def test_regression_on_nearly_separable_classes_converges_in_few_passes(
    spark, cached_tables
):
    training = points(spark, "a + 0.02 * sin(seq) > 0.7")
    with recorded(linear, "sum_over_tasks") as passes:
        fit(training)
    assert not cached_tables and len(passes) <= 5
    assert all(df.count() == training.size for df, _ in passes)


def test_latest_row_lookup_does_not_shuffle_feature_columns(spark, awkward_dir):
    staged = stage_examples(inputs.processed(spark, awkward_dir))
    stations = load_table(spark, awkward_dir, "stations")
    expected = situations.get_current_situations(
        report_rows(Series.of(staged), stations)
    )
    with override_min_heavy_rows(spark, 1), recorded(
        situations, "report_rows"
    ) as calls:
        actual = situations.get_current_situations(
            situations.get_latest_report_rows(staged, stations)
        )
    assert [len(series.rows.columns) for series, _ in calls] == [7]
    assert_same_rows(actual.select(expected.columns), expected)


def test_standardization_does_not_write_unscaled_features(spark, awkward_dir):
    with recorded(DataFrameWriter, "parquet") as writes:
        scaled = models.standardized_features(spark, awkward_dir)
    moments = (
        scaled.where("is_train")
        .selectExpr("avg(scaled[0])", "var_pop(scaled[0])")
        .first()
    )
    assert not writes and list(moments) == pytest.approx([0, 1], abs=1e-9)


def test_network_does_not_train_past_last_convergence_check(spark, tmp_path):
    class SpyNetwork(NeuralNetwork):
        def _train(self, state, epochs_done, x, y):
            (tmp_path / str(epochs_done)).touch()
            return super()._train(state, epochs_done, x, y)

    df = points(spark, "a > 0").rows.selectExpr("array(a, b) AS x", "is_extreme AS y")
    SpyNetwork((2, 8, 1), max_epochs=10).fit(df, [0, 0], [1, 1])
    assert [path.name for path in tmp_path.iterdir()] == ["0"]


def test_coverage_partition_count_scales_with_row_count(
    spark, awkward_dir, monkeypatch
):
    expected = intake.series_coverage(spark, awkward_dir)
    monkeypatch.setattr(cleaning, "COVERAGE_ROWS_PER_TASK", 50)
    actual = intake.series_coverage(spark, awkward_dir)
    assert (
        actual.rdd.getNumPartitions()
        >= load_table(spark, awkward_dir, "observations").count() / 50
    )
    assert_same_rows(actual, expected)


def test_warm_start_reduces_full_passes_without_changing_optimum(spark, monkeypatch):
    training = points(spark, "a + 0.02 * sin(seq) > 0.7")
    results = []
    full_passes = []
    monkeypatch.setattr(linear, "_START_ROWS", 20)
    for warm_start_min_rows in (training.size + 1, training.size):
        monkeypatch.setattr(linear, "_REHEARSE_FROM_ROWS", warm_start_min_rows)
        with recorded(linear, "sum_over_tasks") as passes:
            results.append(
                linear.fit_pooled(training.columns, 2, 1.0, problem=training.problem)
            )
        full_passes.append(sum(df.count() == training.size for df, _ in passes))
    assert full_passes[0] > full_passes[1] > 0
    assert results[1].coefficients == pytest.approx(results[0].coefficients, abs=1e-5)


def test_fresh_flags_and_features_share_sorted_history(spark, awkward_dir):
    with override_min_heavy_rows(spark, 1), recorded(cleaning, "clean") as clean_calls:
        skew_result = alerts.scenario_statuses_with_fresh_flags(
            spark, awkward_dir
        ).toArrow()
    assert len(clean_calls) == 1 and len(skew_result) > 0
    assert_same_rows(
        skew_result,
        alerts.scenario_statuses_with_fresh_flags(spark, awkward_dir),
        tolerance=1e-6,
    )
