"""Platt scaling (Platt, 1999), which maps raw scores to calibrated probabilities suitable for fixed thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import safe_divide
from squallcast.ml.linear import fit_per_group
from squallcast.operators.evaluation import CANDIDATE_KEYS, outcome_counts
from squallcast.sources.scratch import checkpoint_table


def fit_sigmoids(
    cases_df: DataFrame,
    group_cols: Sequence[str] = CANDIDATE_KEYS,
    score_col: str = "probability",
) -> DataFrame:
    """Fit a sigmoid of ``score_col`` per group, returning the ``slope`` and ``intercept`` minimizing mean ``log_loss``.

    Targets are smoothed away from 0 and 1 based on the class counts, so the optimum is finite even when the score
    perfectly separates the classes. A constant score gets slope 0.
    """
    counts_df = checkpoint_table(
        cases_df.groupBy(*group_cols, score_col).agg(*outcome_counts())
    )
    summary_df = counts_df.groupBy(*group_cols).agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
        F.min(score_col).alias("lowest"),
        (F.max(score_col) - F.min(score_col)).alias("span"),
    )
    summary_df = checkpoint_table(summary_df)
    positives = F.col("all_positives")
    negatives = F.col("all_negatives")
    positive_weight = F.col("positives") * ((positives + 1) / (positives + 2)) + F.col(
        "negatives"
    ) / (negatives + 2)
    # Min-max scale the scores to [0, 1] to keep the problem well conditioned even when they are tightly clustered.
    problem = {
        "x": F.array(safe_divide(F.col(score_col) - F.col("lowest"), F.col("span"))),
        "for_one": positive_weight,
        "for_zero": F.col("positives") + F.col("negatives") - positive_weight,
    }
    fitted_df = fit_per_group(counts_df, summary_df, group_cols, problem, penalty=0.0)
    slope = safe_divide(F.col("coefficients")[1], F.col("span"))
    return fitted_df.select(
        *group_cols,
        positives.alias("positives"),
        negatives.alias("negatives"),
        slope.alias("slope"),
        (F.col("coefficients")[0] - slope * F.col("lowest")).alias("intercept"),
        (F.col("objective") / (positives + negatives)).alias("log_loss"),
    )
