"""Chronological train/test splits: each series' earlier rows are used for training and its later rows for testing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallcast.operators.series import Series
from squallcast.schema import LABEL_COL

# Training fraction by split name, in order of preference.
SPLITS = {"80/20": 0.8, "70/30": 0.7}
MAIN_SPLIT = "80/20"


def is_in_first_fraction(position: Column, length: Column, fraction: float) -> Column:
    """Check whether a 1-based position is at most ``floor(length * fraction)``, multiplying in double precision."""
    return position <= F.floor(length * float(fraction))


def with_split_position(processed: Series) -> Series:
    """Add the columns that splits are based on: row number ``row_pos`` and series row count ``station_rows``."""
    return processed.with_position().with_aggregates({"station_rows": F.count("*")})


def is_train(fraction: float = SPLITS[MAIN_SPLIT]) -> Column:
    """Check whether a row from ``with_split_position`` is in the training set."""
    return is_in_first_fraction(F.col("row_pos"), F.col("station_rows"), fraction)


def explode_by_split(
    numbered_df: DataFrame, splits: Mapping[str, float] = SPLITS
) -> DataFrame:
    """Explode each row into one row per split, adding ``split_name`` and ``is_train``."""
    split_assignments = [
        F.struct(F.lit(name).alias("split_name"), is_train(fraction).alias("is_train"))
        for name, fraction in splits.items()
    ]
    return numbered_df.select("*", F.inline(F.array(*split_assignments)))


def split_sizes(
    numbered_df: DataFrame, splits: Mapping[str, float] = SPLITS
) -> DataFrame:
    """Count the training and test rows of each split across all series."""
    is_train_row = F.col("is_train")
    return (
        explode_by_split(numbered_df, splits)
        .groupBy("split_name")
        .agg(
            F.count_if(is_train_row).alias("train_rows"),
            F.count_if(~is_train_row).alias("test_rows"),
        )
    )


def compute_class_weights(
    numbered_df: DataFrame, splits: Mapping[str, float] = SPLITS
) -> DataFrame:
    """Compute balanced class weights per split, so each class in the training set has the same total weight."""
    train_df = explode_by_split(numbered_df, splits).where("is_train")
    class_counts_df = train_df.groupBy("split_name", LABEL_COL).agg(
        F.count("*").alias("class_rows")
    )
    split_window = Window.partitionBy("split_name")
    train_rows = F.sum("class_rows").over(split_window)
    weight = train_rows / (F.count("*").over(split_window) * F.col("class_rows"))
    return class_counts_df.select(
        "split_name",
        LABEL_COL,
        train_rows.alias("train_rows"),
        "class_rows",
        weight.alias("weight"),
    )
