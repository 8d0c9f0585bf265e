"""Classification metrics as expressions over the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from squallcast.functions.numeric import indicator, safe_divide

# A false negative costs more than a false positive, so the threshold is well below 0.5.
DECISION_THRESHOLD = 0.30

CONFUSION_COUNT_COLUMNS = ("tn", "fp", "fn", "tp")


def predicted(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if ``probability`` is at or above the threshold, else 0."""
    return indicator(F.col("probability") >= threshold)


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class, each 0 when undefined."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def metric_columns() -> dict[str, Column]:
    """Return non-null accuracy, balanced accuracy, precision, recall, F1 and Matthews correlation columns."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNT_COLUMNS)
    num_classes = indicator(tp + fn > 0) + indicator(tn + fp > 0)
    # Cast before multiplying: products of counts overflow 64 bits long before the counts do.
    covariance = (tp.cast("decimal(19,0)") * tn - fp.cast("decimal(19,0)") * fn).cast(
        "double"
    )
    marginal_product = (tp + fp).cast("double") * (tp + fn) * (tn + fp) * (tn + fn)
    return {
        "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
        "balanced_accuracy": safe_divide(
            safe_divide(tp, tp + fn) + safe_divide(tn, tn + fp), num_classes
        ),
        **class_metrics(tp, fp, fn),
        "mcc": safe_divide(covariance, F.sqrt(marginal_product)),
    }
