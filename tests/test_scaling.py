"""Tests that feature scaling statistics pooled across batches match those computed over the full dataset."""

import pytest

from squallcast.ml.examples import TrainingSet, training_summary
from tests.support import setting
from tests.test_footprint import recorded


def test_pooled_statistics_are_exact_without_per_feature_aggregates(spark):
    features = {
        "far_from_zero": "1e6 + sin(id)",
        "drifting": "id * id",
        "constant": "0.1D",
        "gappy": "if(id > 400 AND id % 3 = 0, id, NULL)",
        "missing": "double(NULL)",
    }
    columns = [f"{sql} AS {name}" for name, sql in features.items()]
    df = (
        spark.range(1_200, numPartitions=4)
        .where("id < 900")
        .selectExpr(*columns, "int(id % 9 = 0) AS is_extreme")
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 70), recorded(
        type(df), "collect"
    ) as collect_calls:
        training = TrainingSet.of(df, list(features))
    expected = training_summary(df, [], list(features)).first()
    assert (training.size, training.extremes) == (900, 100)
    assert training.means[:-1] == pytest.approx(expected.means[:-1], rel=1e-12)
    assert training.means[-1] is expected.means[-1] is None
    assert training.deviations[:-1] == pytest.approx(expected.deviations[:-1], rel=1e-8)
    assert training.deviations[-1] is expected.deviations[-1] is None
    assert collect_calls and not any(
        "var_pop" in collected_df._jdf.queryExecution().analyzed().toString()
        for (collected_df,) in collect_calls
    )
