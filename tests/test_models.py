import json
import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from squallcast.ml import per_station
from squallcast.ml.bundle import ModelBundle, load_bundle, save_bundle
from squallcast.ml.comparison import compare_models
from squallcast.ml.examples import TrainingSet, stage_examples, with_feature_vector
from squallcast.ml.learners import (
    LEARNERS,
    fit,
    learner_from_estimator,
    logistic_regression,
    random_forest,
    score,
)
from squallcast.ml.stages import LogisticScorer
from squallcast.operators.series import Series
from squallcast.operators.splits import is_train
from squallcast.plans.dispatch import dispatch_model_alerts
from squallcast.plans.monitor import monitor_saved_model
from squallcast.plans.train import train_one
from squallcast.queries import alerts, inputs, models, monitoring
from squallcast.schema import FEATURES
from squallcast.sources.alert_store import AlertStore
from tests.samples import (
    csv_text,
    observation,
    situation,
    upload,
    random_weather,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    override_min_heavy_rows,
    pairwise_auc,
    setting,
    table,
)

# Smaller ensembles for testing the code around model fitting. The full-size ensembles are tested separately.
FAST_LEARNERS = LEARNERS | {
    name: partial(LEARNERS[name], trees=12)
    for name in ("random_forest", "boosted_trees")
}


@pytest.fixture
def quick_learners(monkeypatch):
    for name, learner in FAST_LEARNERS.items():
        monkeypatch.setitem(LEARNERS, name, learner)


@pytest.fixture(scope="module")
def examples(spark, awkward_dir):
    return stage_examples(inputs.processed(spark, awkward_dir))


def scaled(training: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Return the design matrix: an intercept column, then the features standardized with training-set statistics."""
    x_train = training[list(FEATURES)].to_numpy(float)
    std = np.where(x_train.std(0) < 1e-6, 1, x_train.std(0))
    return np.column_stack(
        [
            np.ones(len(rows)),
            (rows[list(FEATURES)].to_numpy(float) - x_train.mean(0)) / std,
        ]
    )


def objective(training: pd.DataFrame, coefficients: np.ndarray) -> float:
    y = training.is_extreme.to_numpy()
    losses = np.logaddexp(0, (1 - 2 * y) * (scaled(training, training) @ coefficients))
    return (len(y) / (2 * np.bincount(y)[y])) @ losses + coefficients[
        1:
    ] @ coefficients[1:] / 2


def solve_irls(training: pd.DataFrame) -> np.ndarray:
    """Minimize ``objective`` with damped iteratively reweighted least squares (IRLS)."""
    x = scaled(training, training)
    y = training.is_extreme.to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0] + [1] * 40)
    coefficients = np.zeros(41)
    for _ in range(80):
        probs = (1 + np.tanh(x @ coefficients / 2)) / 2
        gradient = x.T @ (weights * (probs - y)) + penalty @ coefficients
        coefficients -= (
            np.linalg.solve(
                (x.T * weights * probs * (1 - probs)) @ x + penalty, gradient
            )
            / 2
        )
    return coefficients


def test_train_and_save_ranks_ten_accurate_models_and_saves_best(
    spark, small_dir, tmp_path
):
    leaderboard = (
        models.train_and_save(spark, small_dir, tmp_path)
        .toPandas()
        .sort_values("place")
    )
    assert leaderboard.place.tolist() == list(range(1, 11))
    ranking_metrics = list(zip(leaderboard.recall, leaderboard.f1, leaderboard.roc_auc))
    assert ranking_metrics == sorted(ranking_metrics, reverse=True)
    assert leaderboard.roc_auc.min() >= 0.95 and leaderboard.recall.min() >= 0.75
    assert (leaderboard.tp + leaderboard.fn == leaderboard.test_extremes).all()
    processed_df = spark.read.parquet(str(tmp_path / "processed"))
    assert (
        leaderboard.train_rows
        + leaderboard.tn
        + leaderboard.fp
        + leaderboard.fn
        + leaderboard.tp
        == processed_df.count()
    ).all()

    bundle = load_bundle(spark, str(tmp_path / "model"))
    best = leaderboard.iloc[0]
    assert (bundle.split_name, bundle.model_name, bundle.features) == (
        best.split_name,
        best.model_name,
        FEATURES,
    )
    split_df = processed_df.join(
        models.temporal_split(spark, small_dir).drop("station_id"), "seq"
    )
    flagged_df = bundle.score(
        split_df.where(f"side_{best.split_name[:2]} = 'test'")
    ).where("probability >= 0.3")
    assert flagged_df.count() == best.tp + best.fp
    for report, expected_count in {"leaderboard": 10, "class_reports": 50}.items():
        (csv_path,) = (tmp_path / report).glob("*.csv")
        assert (
            len(pd.read_csv(csv_path)) == expected_count
            and pd.read_csv(csv_path).place.is_monotonic_increasing
        )


@pytest.mark.parametrize("name", LEARNERS)
def test_save_load_round_trip_preserves_scores(spark, examples, tmp_path, name):
    model = FAST_LEARNERS[name](TrainingSet.of(examples.where(is_train())))
    save_bundle(spark, ModelBundle(model, FEATURES, "80/20", name), str(tmp_path))
    before_df = score(model, examples).select("seq", "is_extreme", "probability")
    after_df = (
        load_bundle(spark, str(tmp_path))
        .score(examples.repartition(3))
        .select(*before_df.columns)
    )
    assert_same_rows(after_df, before_df, tolerance=1e-10)
    rows = before_df.toPandas()
    assert (
        rows.probability.between(0, 1).all()
        and pairwise_auc(rows.is_extreme, rows.probability) > 0.9
    )


@pytest.mark.parametrize("name", LEARNERS)
def test_default_model_scores_all_test_rows_with_high_auc_and_recall(
    spark, small_dir, name
):
    rows = getattr(models, f"fit_{name}")(spark, small_dir).toPandas()
    assert sorted(rows.seq) == collect_column(
        models.temporal_split(spark, small_dir).where("side_80 = 'test'"), "seq"
    )
    assert pairwise_auc(rows.is_extreme, rows.probability) >= 0.95
    assert rows.predicted[rows.is_extreme == 1].mean() >= 0.75


@pytest.mark.parametrize("name", ["random_forest", "boosted_trees", "neural_network"])
def test_model_is_independent_of_partition_count_and_arrow_batch_size(spark, name):
    feature_cols = (F.hash("id", F.lit(1)) / 2**31).alias("a"), (
        F.hash("id", F.lit(2)) / 2**31
    ).alias("b")
    scores = []
    for num_partitions, batch_size in [(1, 10_000), (5, 700)]:
        df = spark.range(21_000, numPartitions=num_partitions).select(
            F.col("id").alias("seq"), *feature_cols
        )
        df = df.withColumn("is_extreme", (F.hypot("a", "b") > 0.9).cast("int"))
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_size):
            model = FAST_LEARNERS[name](TrainingSet.of(df, ["a", "b"]))
            scores.append(score(model, df).select("seq", "probability").toArrow())
    assert_same_rows(*scores, tolerance=1e-6)


def test_forest_with_max_train_rows_still_scores_all_rows(examples):
    training = TrainingSet.of(examples)
    capped_model, full_model = (
        random_forest(training, trees=3, max_train_rows=max_rows)
        for max_rows in (50, 10**6)
    )
    assert 3 * capped_model.stages[1].totalNumNodes < full_model.stages[1].totalNumNodes
    assert (
        score(capped_model, examples).where("probability BETWEEN 0 AND 1").count()
        == training.size
    )


def test_duplicate_readings_are_partitioned_evenly(spark):
    duplicates_df = spark.range(40_000).selectExpr(
        "id AS seq", "1 AS reading", "1 AS is_extreme"
    )
    partition_counts_df = (
        TrainingSet.of(duplicates_df, ["reading"])
        .dealt()
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = collect_column(partition_counts_df, "count")
    assert len(sizes) == 4 and sizes[-1] < 2 * sizes[0]


def test_logistic_coefficients_minimize_objective(spark, small_dir):
    training = (
        stage_examples(inputs.processed(spark, small_dir)).where(is_train()).toPandas()
    )
    coefficients = (
        models.logistic_coefficients(spark, small_dir)
        .toPandas()
        .sort_values("feature_no")
    )
    assert coefficients.feature_name.tolist() == ["intercept", *FEATURES]
    loss = objective(training, coefficients.coefficient.to_numpy())
    assert coefficients.objective.tolist() == pytest.approx([loss] * 41, rel=1e-9)
    assert loss <= 1.0002 * objective(training, solve_irls(training))


def test_held_out_rows_do_not_leak_into_training(examples):
    perturbed_df = examples.withColumn(
        "temp_max", F.when(is_train(), F.col("temp_max")).otherwise(1e6)
    )
    learners = {"regression": logistic_regression}
    main_split = {"80/20": 0.8}
    expected_df, actual_df = (
        compare_models(df, learners, main_split).winner.score(examples)
        for df in (examples, perturbed_df)
    )
    assert_same_rows(
        expected_df.select("seq", "probability"),
        actual_df.select("seq", "probability"),
        tolerance=1e-6,
    )


def test_compare_models_breaks_ties_by_learner_order_and_skips_splits_missing_a_class(
    examples,
):
    tree = learner_from_estimator(DecisionTreeClassifier(seed=1))
    comparison = compare_models(
        examples, {"z": tree, "a": tree}, {"none": 0.0, "half": 0.5}
    )
    assert sorted(
        comparison.leaderboard.select("place", "split_name", "model_name").collect()
    ) == [
        (1, "half", "z"),
        (2, "half", "a"),
    ]


def test_single_class_training_set_yields_no_model_or_scores(examples):
    model = fit(TrainingSet.of(examples.where("is_extreme = 1")))
    assert model is None and score(model, examples).collect() == []


def test_error_lists_missing_feature_and_label_columns(examples):
    for step in (with_feature_vector, TrainingSet.of):
        with pytest.raises(ValueError, match="season, is_extreme"):
            step(examples.drop("season", "is_extreme"))


def test_monitoring_error_names_missing_training_artifact(spark, examples, tmp_path):
    with pytest.raises(FileNotFoundError, match="model metadata is missing"):
        monitor_saved_model(spark, str(tmp_path))
    train_one(examples, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="processed table is missing"):
        monitor_saved_model(spark, str(tmp_path))
    (tmp_path / "copy").mkdir()
    (tmp_path / "copy/metadata.json").write_text(
        (tmp_path / "model/metadata.json").read_text()
    )
    with pytest.raises(FileNotFoundError, match="model is missing"):
        load_bundle(spark, str(tmp_path / "copy"))


def test_auc_without_label_leakage_is_lower_but_above_chance(spark, small_dir):
    leak_free, leaky = (
        query(spark, small_dir).toPandas()
        for query in (models.fit_without_label_leak, models.fit_logistic_regression)
    )
    assert (leak_free.predicted == (leak_free.probability >= 0.3)).all()
    leak_free_auc, leaky_auc = (
        pairwise_auc(rows.is_extreme, rows.probability) for rows in (leak_free, leaky)
    )
    assert 0.65 < leak_free_auc < leaky_auc


def test_per_station_regression_matches_irls_reference(
    spark, awkward_dir, examples, either_way
):
    result = (
        models.fit_model_per_station(spark, awkward_dir).toPandas().set_index("seq")
    )
    checked_count = 0
    for _, rows in (
        examples.withColumn("trains", is_train()).toPandas().groupby("station_id")
    ):
        training = rows[rows.trains]
        test = rows[~rows.trains]
        if training.is_extreme.nunique() == 2:
            expected = (
                1 + np.tanh(scaled(training, test) @ solve_irls(training) / 2)
            ) / 2
            assert result.probability[test.seq].tolist() == pytest.approx(
                expected.tolist(), abs=1e-5
            )
            assert set(result.train_rows[test.seq]) == {len(training)}
            checked_count += len(test)
    assert checked_count == len(result) > 0


def test_saved_best_models_per_station_reproduce_test_metrics(
    spark, examples, tmp_path
):
    # Replicate station 1's rows 30 times so that it exceeds 10,000 rows; the last of them form its test set.
    replicated_df = examples.withColumn(
        "copy", F.expr("explode(sequence(0, if(station_id = 1, 29, 0)))")
    )
    df = stage_examples(
        Series.of(replicated_df.withColumn("seq", F.col("seq") * 30 + F.col("copy")))
    )
    stump = {
        "stump": learner_from_estimator(DecisionTreeClassifier(maxDepth=1, seed=1))
    }
    with override_min_heavy_rows(spark, 5_000):
        leaderboard = per_station.select_best_models(
            df, str(tmp_path), stump
        ).toPandas()
        scored = (
            per_station.score_with_best_models(df, str(tmp_path))
            .toPandas()
            .merge(df.toPandas())
        )
    ranks = {
        station: sorted(ranked.place)
        for station, ranked in leaderboard.groupby("station_id")
    }
    assert ranks == dict.fromkeys([1, 2, 4, 5], [1, 2, 3, 4]) | dict.fromkeys(
        [3, 9], [1, 2]
    )
    assert set(leaderboard[leaderboard.place == 1].model_name) == {
        "stump",
        "own_logistic",
    }
    for best in leaderboard[leaderboard.place == 1].itertuples():
        test = scored[scored.station_id == best.station_id].nlargest(
            best.test_rows, "row_pos"
        )
        flagged = test[test.probability >= 0.3]
        assert (flagged.is_extreme.sum(), len(flagged)) == (best.tp, best.tp + best.fp)
    assert len(scored) == df.count() > 10_000
    assert (scored.groupby(scored.seq // 30).probability.nunique() == 1).all()


def test_backtest_matches_irls_reference_trained_on_prior_years(
    spark, tiny_dir, tmp_path
):
    result = (
        models.backtest_next_day_warnings(spark, tiny_dir, tmp_path)
        .toPandas()
        .set_index("seq")
    )
    rows = (
        inputs.processed(spark, tiny_dir).rows.toPandas().sort_values(["obs_ts", "seq"])
    )
    daily_groups = rows.assign(day=rows.obs_ts.dt.normalize()).groupby(
        ["station_id", "day"]
    )
    prior_day_features = (
        daily_groups.tail(1)
        .drop(columns="is_extreme")
        .assign(day=lambda pdf: pdf.day + pd.Timedelta(days=1))
    )
    cases = prior_day_features.merge(daily_groups.is_extreme.max().reset_index())
    test_sizes = []
    for year, test in cases.groupby(cases.day.dt.year):
        training = cases[cases.day.dt.year < year]
        if training.is_extreme.nunique() == 2:
            expected = (
                1 + np.tanh(scaled(training, test) @ solve_irls(training) / 2)
            ) / 2
            assert result.probability[test.seq].tolist() == pytest.approx(
                expected.tolist(), abs=1e-4
            )
            assert result.outcome[test.seq].tolist() == test.is_extreme.tolist()
            assert set(result.train_cases[test.seq]) == {len(training)}
            test_sizes.append(len(test))
    (report_path,) = (tmp_path / "reports/next_day_skill").glob("*.csv")
    assert (
        pd.read_csv(report_path)[["tn", "fp", "fn", "tp"]].sum(axis=1).tolist()
        == test_sizes
    )
    assert sum(test_sizes) == len(result) > 0


def test_red_alerts_triggered_only_by_model_are_sent_once(spark, examples, tmp_path):
    # The model uses only temp_max, and the limits are too high for any rule to trigger.
    temp_only_model = PipelineModel(
        [
            LogisticScorer(
                features=["temp_max"], means=[45], deviations=[1], coefficients=[0, 1]
            )
        ]
    )
    save_bundle(
        spark,
        ModelBundle(temp_only_model, ("temp_max",), "80/20", "thermometer"),
        str(tmp_path / "model"),
    )
    examples.write.parquet(str(tmp_path / "processed"))
    stations_df = table(
        spark,
        "stations",
        [{"station_id": n, "precip_limit": 200.0, "score_limit": 10} for n in (1, 2)],
    )
    states_df = table(spark, "alert_states", [{"station_id": 2, "state_line": "RED|x"}])
    hot_rows = [
        situation(situation_id, 0.0, temp_max=50.0, station_id=station)
        for situation_id, station in enumerate([1, 1, 2, 6], 2)
    ]
    feed_df = table(
        spark,
        "situations",
        [situation(1, 1.0, temp_max=float("nan")), *hot_rows, hot_rows[0]],
    )
    for is_first_run in (True, False):
        baseline, *others = (
            dispatch_model_alerts(feed_df, str(tmp_path), stations_df, states_df)
            .orderBy("situation_id")
            .collect()
        )
        assert (baseline.status, baseline.probability) == (
            "NORMAL",
            baseline.base_probability,
        )
        assert [(row.status, row.alert_sent) for row in others] == [
            ("RED", is_first_run),
            *[("RED", False)] * 2,
        ]
    (message,) = AlertStore(str(tmp_path / "alerts"), states_df).outbox().collect()
    assert message.situation_id == 2 and "99.33%" in message.body
    assert collect_column(
        spark.read.parquet(str(tmp_path / "quarantine/situations")), "situation_id"
    ) == [5]


def test_files_to_alerts_only_alerts_stations_not_already_red(
    spark, tmp_path, quick_learners
):
    rng = random.Random(9)
    days = [observation(day, **random_weather(rng)) for day in range(1, 200)] + [
        observation(200, precip=80.0)
    ]
    uploads = [
        upload(station, "days.csv", csv_text(days), station) for station in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        uploads=uploads,
        alert_states=[{"station_id": 2, "state_line": "RED|x"}],
    )
    statuses_df = monitoring.files_to_alerts(spark, data_dir).select(
        "station_id", "row_no", "status", "alert_sent"
    )
    assert sorted(statuses_df.collect()) == [
        (1, 200, "RED", True),
        (2, 200, "RED", False),
    ]


@pytest.mark.parametrize(
    "query",
    [monitoring.monitor_with_saved_model, monitoring.monitor_with_station_winners],
)
def test_model_monitoring_applies_same_rules_as_forecast_monitoring(
    spark, awkward_dir, either_way, quick_learners, query
):
    model_df = query(spark, awkward_dir)
    forecast_df = monitoring.monitor_with_forecasts(spark, awkward_dir)
    shared_cols = [
        "station_id",
        "seq",
        "obs_ts",
        "precip",
        "wind_max",
        "live_score",
        "extreme_events",
    ]
    assert_same_rows(model_df.select(shared_cols), forecast_df.select(shared_cols))
    for row in model_df.where("station_id IN (1, 5)").collect():
        assert 0 <= row.probability <= 1
        assert (row.status == "RED") == (row.live_score >= 2 or row.probability >= 0.8)
        assert row.alert_sent == (row.status == "RED" and row.station_id != 5)


def test_scenario_precip_affects_probability_only_when_flags_are_recomputed(
    spark, awkward_dir
):
    stale_df = alerts.scenario_statuses(spark, awkward_dir)
    rule_based_df = alerts.scenario_live_scores(spark, awkward_dir).select(
        stale_df.columns[:5]
    )
    assert_same_rows(stale_df.select(rule_based_df.columns), rule_based_df)
    assert all(
        row.probability == row.base_probability
        for row in stale_df.where("scenario_id <= 2").collect()
    )
    fresh_df = alerts.scenario_statuses_with_fresh_flags(spark, awkward_dir).where(
        "station_id = 2"
    )
    observed, heavy_rain, _ = fresh_df.orderBy("scenario_id").collect()
    assert observed.probability == observed.base_probability < heavy_rain.probability
    assert heavy_rain.status == "RED"


def test_history_scoring_covers_all_rows_and_includes_model_metadata(
    spark, awkward_dir, examples
):
    scored_df = models.score_history_with_saved_model(spark, awkward_dir)
    assert collect_column(
        scored_df.where("probability BETWEEN 0 AND 1"), "seq"
    ) == collect_column(examples, "seq")
    model_metadata = (
        scored_df.select("model_name", "split_name", "threshold").distinct().collect()
    )
    assert model_metadata == [("logistic_regression", "80/20", 0.3)]
