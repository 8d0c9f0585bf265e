"""Detect heavy (skewed) keys that have too many rows for one task, and handle them with salted joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from squallcast.sources.scratch import stage

MIN_HEAVY_ROWS_CONF = "spark.squallcast.minHeavyRows"

# Break-even point: one task processes this many rows in about the time the extra jobs to split them would take.
DEFAULT_MIN_HEAVY_ROWS = 250_000
MAX_LIGHT_ROWS = 2_000_000

# Up to this many heavy keys are inlined as literals to allow predicate pushdown. Larger sets use a join.
MAX_LISTED_KEYS = 100
MAX_BROADCAST_ROWS = 1_000_000

_KEY = "_heavy_key"
_SALT = "_salt"
_SALTS = "_salts"
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HeavyKeys:
    """The values of the key expression ``label`` that each have more than ``limit`` rows.

    ``count`` is the number of heavy keys and ``rows`` is their combined row count.
    ``sizes`` holds the row count per heavy key: a dictionary if there are few, otherwise a materialized DataFrame.
    ``table_rows`` is the total row count across all keys, heavy or not.
    """

    label: Column
    sizes: dict | DataFrame
    limit: int
    count: int
    rows: int
    table_rows: int

    def tasks(self, spark: SparkSession) -> int:
        """Return the number of tasks needed to use every core and keep the heavy rows per task within the limit."""
        return max(
            math.ceil(self.rows / self.limit), spark.sparkContext.defaultParallelism
        )

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a heavy key."""
        if isinstance(self.sizes, dict):
            return df.where(self.label.isin(list(self.sizes)))
        return self._with_salts(df).where(F.col(_SALTS) > 1).drop(_SALTS)

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not have a heavy key."""
        if isinstance(self.sizes, dict):
            return df.where(self.label.isNull() | ~self.label.isin(list(self.sizes)))
        return self._with_salts(df).where(F.col(_SALTS) == 1).drop(_SALTS)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        salt_by: str,
        how: str,
    ) -> DataFrame:
        """Salt heavy keys by a hash of ``salt_by`` and join, replicating only their ``lookup_df`` rows per salt."""
        salted_df = (
            self._with_salts(rows)
            .withColumn(_SALT, F.pmod(F.hash(salt_by), _SALTS))
            .drop(_SALTS)
        )
        replicated_df = self._with_salts(lookup_df).withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
        )
        return salted_df.join(replicated_df.drop(_SALTS), [*keys, _SALT], how).drop(
            _SALT
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        """Add the number of salt buckets for each row's key, which is 1 unless the key is heavy."""
        if isinstance(self.sizes, dict):
            # A comparison upcasts the literal key. A map lookup would downcast every row's key to the literals' type.
            key_size = F.coalesce(
                *[
                    F.when(self.label == key, row_count)
                    for key, row_count in self.sizes.items()
                ]
            )
        else:
            sizes_df = self.sizes.toDF(_KEY, _SALTS)
            sizes_df = (
                F.broadcast(sizes_df) if self.count <= MAX_BROADCAST_ROWS else sizes_df
            )
            df = df.join(sizes_df, self.label == F.col(_KEY), "left").drop(_KEY)
            key_size = F.col(_SALTS)
        return df.withColumn(
            _SALTS,
            F.coalesce(F.ceil(key_size / self.limit * _SALTS_PER_TASK), F.lit(1)),
        )


def compute_row_limit(
    spark: SparkSession, total_rows: int, upper_bound: int = MAX_LIGHT_ROWS
) -> int:
    """Return the maximum rows per key for one task: the average shuffle partition size, clamped to bounds.

    Below the lower bound, splitting costs more than it saves. The limit never exceeds ``upper_bound``.
    """
    rows_per_partition = total_rows // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    lower_bound = int(spark.conf.get(MIN_HEAVY_ROWS_CONF, str(DEFAULT_MIN_HEAVY_ROWS)))
    return min(max(rows_per_partition, lower_bound), upper_bound)


def find_heavy_keys(
    rows: DataFrame, keys: Sequence[str], upper_bound: int = MAX_LIGHT_ROWS
) -> HeavyKeys | None:
    """Count the rows per key and return the keys that exceed ``compute_row_limit``, or None if there are none.

    Only the key columns are read, once. Without keys the whole table is one group, which always counts as heavy.
    """
    spark = rows.sparkSession
    if not keys:
        total_rows = rows.count()
        return HeavyKeys(
            F.lit(0),
            {0: total_rows},
            compute_row_limit(spark, total_rows, upper_bound),
            1,
            total_rows,
            total_rows,
        )
    # Using the column directly instead of a hash lets the heavy-key filter be pushed down to the scan.
    is_simple_key = len(keys) == 1 and dict(rows.dtypes)[keys[0]] in (
        "int",
        "bigint",
        "string",
    )
    key_expr = F.col(keys[0]) if is_simple_key else F.xxhash64(*keys)
    counts_df = rows.groupBy(key_expr.alias(_KEY)).count()
    has_key = F.col(_KEY).isNotNull()
    metrics = Observation()
    observed_df = counts_df.observe(metrics, F.sum("count").alias("rows"))
    candidates_df = observed_df.where(
        has_key & (F.col("count") > compute_row_limit(spark, 0, upper_bound))
    )
    top_keys = (
        candidates_df.orderBy(F.desc("count")).limit(MAX_LISTED_KEYS + 1).collect()
    )
    if not top_keys:
        return None
    total_rows = metrics.get["rows"]
    limit = compute_row_limit(spark, total_rows, upper_bound)
    heavy_counts = {key: row_count for key, row_count in top_keys if row_count > limit}
    if len(heavy_counts) <= MAX_LISTED_KEYS:
        return (
            HeavyKeys(
                key_expr,
                heavy_counts,
                limit,
                len(heavy_counts),
                sum(heavy_counts.values()),
                total_rows,
            )
            if heavy_counts
            else None
        )
    heavy_counts_df = stage(counts_df.where(has_key & (F.col("count") > limit)))
    return HeavyKeys(
        key_expr,
        heavy_counts_df,
        limit,
        *heavy_counts_df.agg(F.count("*"), F.sum("count")).first(),
        total_rows,
    )


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``rows``, salting any skewed join keys.

    Neither side has to be small. ``sized_by`` is a cheaper DataFrame with the same keys, used to detect skew.
    """
    heavy_keys = find_heavy_keys(rows if sized_by is None else sized_by, keys)
    return (
        rows.join(lookup_df, list(keys), how)
        if heavy_keys is None
        else heavy_keys.join(rows, lookup_df, keys, salt_by, how)
    )
