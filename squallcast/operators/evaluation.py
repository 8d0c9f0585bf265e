"""Binary classification metrics, computed for any number of groups at once.

The input *predictions* are rows with an ``outcome`` of 0 or 1, a ``probability``, and the grouping columns.
Predictions are aggregated to counts before any sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallcast.functions.metrics import (
    CONFUSION_COUNT_COLUMNS,
    DECISION_THRESHOLD,
    class_metrics,
    metric_columns,
)
from squallcast.functions.numeric import fraction_digits, indicator, step_reached
from squallcast.operators.series import Series, alias_columns
from squallcast.sources.scratch import checkpoint_table

CANDIDATE_KEYS = ("split_name", "model_name")
METRICS = (
    "accuracy",
    "balanced_accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "mcc",
)
SELECTION_RULE = "highest recall, then F1, then ROC area"

# Each class is approximated by this many quantiles, each with a relative rank error of at most 1/10000. This bounds
# the AUC error at 2 * (1/4000 + 1/10000) = 0.0007, regardless of how the probabilities are distributed.
_SKETCH_POINTS = 2_000
_SKETCH_ACCURACY = 10_000


def filter_valid_cases(backtests_df: DataFrame) -> DataFrame:
    """Keep rows with an outcome of 0 or 1 and a probability in [0, 1]. Duplicates are retained."""
    return backtests_df.where(
        F.col("outcome").isin(0, 1) & F.col("probability").between(0.0, 1.0)
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.count_if(F.col("outcome") == 0).alias("negatives"),
    ]


def compute_confusion_metrics(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = CANDIDATE_KEYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each group's confusion matrix counts at ``threshold`` and the metrics derived from them."""
    count_exprs = _confusion_counts(
        F.col("probability") >= threshold, F.col("outcome"), 1 - F.col("outcome")
    )
    return (
        predictions_df.groupBy(*group_cols)
        .agg(*count_exprs)
        .withColumns(metric_columns())
    )


def evaluate(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = CANDIDATE_KEYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return the output of ``compute_confusion_metrics`` plus the exact ``roc_auc``, which is null unless both classes occur.

    The AUC is the fraction of correctly ranked positive-negative pairs, with ties counting half. It is computed from
    a cumulative count of negatives over the distinct probabilities, so pairs are never materialized. Rows with a null
    probability are counted in ``unscored_rows`` and excluded from everything else.
    """
    counts_df = checkpoint_table(
        predictions_df.groupBy(*group_cols, "probability").agg(*outcome_counts())
    )
    is_scored = F.col("probability").isNotNull()
    return _roc_summary(
        Series.of(counts_df, group_cols, ["probability"]),
        group_cols,
        _sum_where(~is_scored, F.col("positives") + F.col("negatives")).alias(
            "unscored_rows"
        ),
        *_confusion_counts(
            F.col("probability") >= threshold, F.col("positives"), F.col("negatives")
        ),
    ).withColumns(metric_columns())


def estimate_roc_auc(
    predictions_df: DataFrame, group_cols: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Compute each group's exact class counts and ROC AUC to within 0.001, in one pass that shuffles only quantile sketches."""
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / _SKETCH_POINTS}D" for i in range(_SKETCH_POINTS)
    )
    sketches_df = predictions_df.groupBy(*group_cols, "outcome").agg(
        F.count("*").alias("cases"),
        F.percentile_approx(
            "probability", F.expr(f"array({percentiles_sql})"), _SKETCH_ACCURACY
        ).alias("points"),
    )
    class_sizes = [
        F.max(F.col("cases") * indicator(F.col("outcome") == label)).alias(
            f"cases_{label}"
        )
        for label in (0, 1)
    ]
    quantiles_df = sketches_df.withColumn("probability", F.explode("points"))
    counts_df = quantiles_df.groupBy(*group_cols, "probability").agg(
        *outcome_counts(), *class_sizes
    )
    bounded_series = Series(counts_df, tuple(group_cols), ("probability",))
    summary_df = _roc_summary(
        bounded_series,
        group_cols,
        F.max("cases_0").alias("cases_0"),
        F.max("cases_1").alias("cases_1"),
    )
    return summary_df.select(
        *group_cols,
        F.col("cases_1").alias("positives"),
        F.col("cases_0").alias("negatives"),
        "roc_auc",
    )


def rank_candidates(
    metrics_df: DataFrame,
    tiebreakers: Sequence[Column] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank the candidates from ``evaluate`` by the selection rule, comparing metrics as exact fractions.

    By default, remaining ties are broken by split name descending (80/20 before 70/30), then model name ascending.
    """
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    fractions = [
        (tp, F.greatest(tp + fn, F.lit(1))),
        (2 * tp, F.greatest(2 * tp + fp + fn, F.lit(1))),
    ]
    fractions.append((F.col("half_pairs_won"), _doubled_pair_count()))
    sort_keys = [fraction_digits(*fraction).desc_nulls_last() for fraction in fractions]
    tiebreakers = (
        [F.desc("split_name"), F.asc("model_name")]
        if tiebreakers is None
        else tiebreakers
    )
    return metrics_df.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy(*within).orderBy(*sort_keys, *tiebreakers)
        ),
    )


def select_best_per_group(
    predictions_df: DataFrame,
    within: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return each group's top-ranked candidate with its metrics, its number of ``cases`` and the number of ``candidates``."""
    ranked_df = rank_candidates(
        evaluate(predictions_df, [*within, *CANDIDATE_KEYS], threshold), within=within
    )
    with_counts_df = ranked_df.withColumns(
        {
            "cases": F.col("positives") + F.col("negatives"),
            "candidates": F.count("*").over(Window.partitionBy(*within)),
        }
    )
    return with_counts_df.where(F.col("place") == 1)


def classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Expand confusion counts into a row per observed or predicted class, plus accuracy, macro and weighted average rows."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNT_COLUMNS)
    normal_metrics = class_metrics(tn, fn, fp)
    extreme_metrics = class_metrics(tp, fp, fn)
    has_normal = tn + fp + fn > 0
    has_extreme = tp + fp + fn > 0
    total = tn + fp + fn + tp
    num_classes = indicator(has_normal) + indicator(has_extreme)
    null_metric = F.lit(None).cast("double")
    weighted_avg = {
        name: (normal_metrics[name] * (tn + fp) + extreme_metrics[name] * (tp + fn))
        / total
        for name in normal_metrics
    }

    def build_report_row(
        label: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        return F.struct(
            F.lit(label).alias("report_row"),
            *alias_columns(metrics),
            support.alias("support"),
        )

    report_rows = F.array(
        F.when(has_normal, build_report_row("0", normal_metrics, tn + fp)),
        F.when(has_extreme, build_report_row("1", extreme_metrics, tp + fn)),
        build_report_row(
            "accuracy",
            {"precision": null_metric, "recall": null_metric, "f1": (tn + tp) / total},
            total,
        ),
        build_report_row(
            "macro avg",
            {
                name: (normal_metrics[name] + extreme_metrics[name]) / num_classes
                for name in normal_metrics
            },
            total,
        ),
        build_report_row("weighted avg", weighted_avg, total),
    )
    return confusion_df.select(*group_cols, F.inline(F.array_compact(report_rows)))


def threshold_sweep(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = CANDIDATE_KEYS,
    num_steps: int = 20,
) -> DataFrame:
    """Compute each group's confusion counts and metrics at every threshold ``step / num_steps`` from 0 to 1."""
    counts_df = predictions_df.groupBy(
        *group_cols, step_reached(F.col("probability"), num_steps).alias("reached")
    ).agg(*outcome_counts())
    return (
        counts_df.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_steps))))
        .groupBy(*group_cols, "step")
        .agg(
            *_confusion_counts(
                F.col("reached") >= F.col("step"),
                F.col("positives"),
                F.col("negatives"),
            )
        )
        .withColumns({"threshold": F.col("step") / num_steps, **metric_columns()})
    )


def _sum_where(condition: Column, count: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))


def _confusion_counts(
    predicted_positive: Column, positives: Column, negatives: Column
) -> list[Column]:
    cells = [
        (~predicted_positive, negatives),
        (predicted_positive, negatives),
        (~predicted_positive, positives),
        (predicted_positive, positives),
    ]
    return [
        _sum_where(*cell).alias(name)
        for name, cell in zip(CONFUSION_COUNT_COLUMNS, cells)
    ]


def _doubled_pair_count() -> Column:
    return 2 * F.col("positives").cast("decimal(19,0)") * F.col("negatives")


def _roc_summary(
    counts: Series, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate per-probability outcome counts into class totals, ROC AUC and any ``extra_aggs``."""
    is_scored = F.col("probability").isNotNull()
    cumulative_counts = counts.with_running_sums(
        {"_at_or_below": F.when(is_scored, F.col("negatives")).otherwise(0)}
    )
    doubled_concordant_pairs = F.col("positives").cast("decimal(19,0)") * (
        2 * F.col("_at_or_below") - F.col("negatives")
    )
    totals_df = cumulative_counts.rows.groupBy(*group_cols).agg(
        *extra_aggs,
        _sum_where(is_scored, doubled_concordant_pairs).alias("half_pairs_won"),
        _sum_where(is_scored, F.col("positives")).alias("positives"),
        _sum_where(is_scored, F.col("negatives")).alias("negatives"),
    )
    roc_auc = F.try_divide(
        F.col("half_pairs_won").cast("double"), _doubled_pair_count().cast("double")
    )
    return totals_df.withColumn("roc_auc", roc_auc)
