"""Skew-aware window functions over ordered series of any length.

``Window.partitionBy(station)`` sends all of a station's rows to one task. That is the cheapest plan for non-skewed
stations, so they use it: a chain of transformations shuffles them only once. It does not scale to a station with a
third of all rows. A skewed (heavy) series is instead numbered with a range-partitioned sort and split into blocks of
consecutive rows, and its windows run per block. Each block is given the context it needs from other blocks: copies
of the immediately preceding rows, the total of the earlier blocks, or an aggregate of the whole series.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squallcast.operators.skew import MAX_BROADCAST_ROWS, HeavyKeys, find_heavy_keys
from squallcast.schema import OBSERVATION_ORDER, STATION_COL, quoted
from squallcast.session import cached
from squallcast.sources.scratch import checkpoint_table, stage

# Blocks are a fraction of the per-task row limit, so that hash partitioning distributes them evenly.
BLOCKS_PER_TASK = 8

_POSITION_COL = "_position"
_BLOCK_COL = "_block"
_GLOBAL_KEY_COL = "_series"

Aggregates = Mapping[str, Column]
Summarizer = Callable[[DataFrame, list[str]], DataFrame]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert ``{name: column}`` to aliased columns for ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


@dataclass(frozen=True)
class Series:
    """A collection of series, partitioned by ``keys`` and totally ordered by ``order``.

    ``whole`` holds the non-skewed series. If there are ``heavy`` keys, ``cut`` holds their rows, each with a row
    position and block ID. ``has_gaps`` indicates that rows may have been filtered out since positions were assigned.
    """

    whole: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut: DataFrame | None = None
    heavy: HeavyKeys | None = None
    has_gaps: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = (STATION_COL,),
        order: Sequence[str] = OBSERVATION_ORDER,
        sized_by: DataFrame | None = None,
    ) -> Series:
        """Detect the skewed series in ``rows`` and split them into blocks. Without keys, all rows form one series.

        ``sized_by`` is a cheaper DataFrame to count that has a similar key distribution, such as a filter's input.
        """
        heavy_keys = find_heavy_keys(rows if sized_by is None else sized_by, keys)
        if not keys:
            rows = rows.withColumn(_GLOBAL_KEY_COL, F.lit(0))
            keys = (_GLOBAL_KEY_COL,)
        if heavy_keys is None:
            return cls(rows, tuple(keys), tuple(order))
        numbered_df = _with_row_positions(
            heavy_keys.only(rows), keys, order, heavy_keys
        )
        skewed_df = numbered_df.withColumn(_BLOCK_COL, _block_id(heavy_keys))
        return cls(
            heavy_keys.without(rows), tuple(keys), tuple(order), skewed_df, heavy_keys
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of all series, without internal helper columns."""
        return self._united(
            self.whole,
            None if self.cut is None else self.cut.drop(_POSITION_COL, _BLOCK_COL),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply ``func``, which must preserve every row and pass through any columns it does not use."""
        return replace(
            self,
            whole=func(self.whole),
            cut=None if self.cut is None else func(self.cut),
        )

    def where(self, condition: Column) -> Series:
        return replace(
            self.transform(lambda rows: rows.where(condition)), has_gaps=True
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        return self.transform(lambda rows: rows.withColumns(dict(columns)))

    def drop(self, *names: str) -> Series:
        return self.transform(lambda rows: rows.drop(*names)) if names else self

    def select(self, *names: str) -> Series:
        """Select the named columns in addition to the key and order columns."""
        return self.drop(*set(self.whole.columns) - {*self.keys, *self.order, *names})

    def join(self, lookup_df: DataFrame) -> Series:
        """Left-join a lookup table of any size with one row per key. Only its rows for heavy keys are replicated."""
        joined = replace(
            self, whole=self.whole.join(lookup_df, list(self.keys), "left")
        )
        if self.cut is None:
            return joined
        return replace(
            joined,
            cut=_join_summary(
                self.cut, self.heavy.only(lookup_df), self.keys, self.heavy
            ),
        )

    def settled(self) -> Series:
        """Materialize the skewed series so that downstream steps do not recompute their windows."""
        return self if self.cut is None else replace(self, cut=stage(self.cut))

    @contextmanager
    def cached(self) -> Iterator[Series]:
        """Cache the rows for the duration of the ``with`` block."""
        with ExitStack() as stack:
            yield self.transform(lambda rows: stack.enter_context(cached(rows)))

    def with_position(self, name: str = "row_pos") -> Series:
        """Add a 1-based row number within each series."""
        if self.cut is None or self.has_gaps:
            return self.with_running_sums({name: F.lit(1)})
        return replace(
            self._ordinary.with_position(name),
            cut=self.cut.withColumn(name, F.col(_POSITION_COL)),
        )

    def with_lags(self, lags: Mapping[str, tuple[str, int]]) -> Series:
        """Add a lag column for each ``name: (column, offset)``, null where there is no row ``offset`` rows earlier."""

        def add_lags(
            rows: DataFrame, partition_by: Sequence[str], order: Sequence[str]
        ) -> DataFrame:
            window = f"PARTITION BY {', '.join(map(quoted, partition_by))} ORDER BY {', '.join(map(quoted, order))}"
            columns = [
                f"lag({column}, {offset}) OVER ({window}) AS {name}"
                for name, (column, offset) in lags.items()
            ]
            return rows.selectExpr("*", *columns)

        series = self.drop(*lags.keys() & self.whole.columns)._without_gaps()
        regular_df = add_lags(series.whole, self.keys, self.order)
        if series.cut is None:
            return replace(series, whole=regular_df)
        # Replicate each row into the later blocks within lag range, then drop the copies once the lags are computed.
        max_lag = max(offset for _, offset in lags.values())
        block_ids = F.sequence(
            _block_id(self.heavy), _block_id(self.heavy, rows_ahead=max_lag)
        )
        padded_df = add_lags(
            series.cut.withColumn(_BLOCK_COL, F.explode(block_ids)),
            [*self.keys, _BLOCK_COL],
            [_POSITION_COL],
        )
        return replace(
            series,
            whole=regular_df,
            cut=padded_df.where(F.col(_BLOCK_COL) == _block_id(self.heavy)),
        )

    def with_running_sums(self, values: Mapping[str, Column]) -> Series:
        """Add the cumulative sum of each value, including the current row. Values must not be null."""
        return self._with_running(
            values,
            F.sum,
            Window.currentRow,
            lambda local, carry: F.coalesce(local + carry, local),
        )

    def with_previous_max(self, name: str, value: Column) -> Series:
        """Add the maximum ``value`` over all preceding rows, or null if there is none."""
        return self._with_running({name: value}, F.max, -1, F.greatest)

    def aggregate(
        self,
        aggregates: Aggregates,
        by: Sequence[str] = (),
        skew_agg: Summarizer | None = None,
    ) -> DataFrame:
        """Return one row of aggregates per series and value of ``by``.

        For an aggregate whose buffer grows with the group size, ``skew_agg(df, group_cols)`` computes the same
        columns for the skewed series in a distributed way.
        """
        regular_df = self.whole.groupBy(*self.keys, *by).agg(*alias_columns(aggregates))
        return self._united(
            regular_df,
            (
                None
                if self.cut is None
                else self._summary_of_cut(aggregates, by, skew_agg)
            ),
        )

    def with_aggregates(
        self,
        aggregates: Aggregates,
        by: Sequence[str] = (),
        skew_agg: Summarizer | None = None,
    ) -> Series:
        """Add each group's ``aggregate`` result to all of its rows. ``by`` must have very low cardinality."""
        # Reusing the series' sort order lets Spark compute this and a running aggregate in one window operator.
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window = Window.partitionBy(*self.keys, *by) if by else full_window
        regular_df = self.whole.withColumns(
            {name: agg_expr.over(window) for name, agg_expr in aggregates.items()}
        )
        if self.cut is None:
            return replace(self, whole=regular_df)
        summary_df = checkpoint_table(
            self._summary_of_cut(aggregates, by, skew_agg).select(
                *self.keys, *by, *aggregates
            )
        )
        skewed_df = _join_summary(
            self.cut.drop(*aggregates), summary_df, [*self.keys, *by], self.heavy
        )
        return replace(self, whole=regular_df, cut=skewed_df)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def _ordinary(self) -> Series:
        return replace(self, cut=None)

    def _united(self, regular_df: DataFrame, skewed_df: DataFrame | None) -> DataFrame:
        # Put the skewed series first in the union, since their tasks tend to run longest.
        rows = (
            regular_df
            if skewed_df is None
            else skewed_df.selectExpr(*map(quoted, regular_df.columns)).union(
                regular_df
            )
        )
        return rows.drop(_GLOBAL_KEY_COL) if self.keys == (_GLOBAL_KEY_COL,) else rows

    def _summary_of_cut(
        self, aggregates: Aggregates, by: Sequence[str], skew_agg: Summarizer | None
    ) -> DataFrame:
        group_cols = [*self.keys, *by]
        return (
            skew_agg(self.cut, group_cols)
            if skew_agg
            else self.cut.groupBy(*group_cols).agg(*alias_columns(aggregates))
        )

    def _without_gaps(self) -> Series:
        if self.cut is None or not self.has_gaps:
            return self
        renumbered_df = self.with_position(_POSITION_COL).cut
        return replace(
            self,
            cut=renumbered_df.withColumn(_BLOCK_COL, _block_id(self.heavy)),
            has_gaps=False,
        )

    def _with_running(
        self,
        values: Mapping[str, Column],
        agg_func: Callable,
        last: int,
        combine: Callable,
    ) -> Series:
        """Add running aggregates from the start of each series to the row at offset ``last``.

        For skewed series, ``combine`` merges the result within a block with the aggregate of the preceding blocks.
        """
        window = self._window.rowsBetween(Window.unboundedPreceding, last)
        regular_df = self.whole.withColumns(
            {name: agg_func(value).over(window) for name, value in values.items()}
        )
        if self.cut is None:
            return replace(self, whole=regular_df)
        block_keys = [*self.keys, _BLOCK_COL]
        totals_df = self.cut.groupBy(*block_keys).agg(
            *[agg_func(value).alias(name) for name, value in values.items()]
        )
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(_BLOCK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = F.struct(
            *[agg_func(name).over(preceding_blocks).alias(name) for name in values]
        )
        joined_df = _join_summary(
            self.cut,
            checkpoint_table(totals_df.select(*block_keys, carry.alias("_before"))),
            block_keys,
            self.heavy,
        )
        block_window = (
            Window.partitionBy(*block_keys)
            .orderBy(_POSITION_COL)
            .rowsBetween(Window.unboundedPreceding, last)
        )
        running_cols = {
            name: combine(agg_func(value).over(block_window), F.col("_before")[name])
            for name, value in values.items()
        }
        return replace(
            self,
            whole=regular_df,
            cut=joined_df.withColumns(running_cols).drop("_before"),
        )


def _with_row_positions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], heavy_keys: HeavyKeys
) -> DataFrame:
    """Number the rows of each series: range-partition, number within each partition, then add partition offsets.

    Range bounds are sampled and differ between evaluations, so the sorted rows are materialized before any use.
    """
    # Sampling would rescan the full table. Checkpoint only the skewed rows, which are written once and read twice.
    if 3 * heavy_keys.rows < heavy_keys.table_rows:
        rows = checkpoint_table(rows)
    sorted_df = rows.repartitionByRange(
        heavy_keys.tasks(rows.sparkSession), *keys, *order
    ).sortWithinPartitions(*keys, *order)
    staged_df = stage(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    ranges_df = staged_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_position = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = checkpoint_table(
        ranges_df.select(
            *keys, "_range", (last_position - F.col("_last_id")).alias("_shift")
        )
    )
    joined_df = _join_summary(
        staged_df.withColumnRenamed("_id", _POSITION_COL),
        offsets_df,
        [*keys, "_range"],
        heavy_keys,
    )
    return joined_df.withColumn(
        _POSITION_COL, F.col(_POSITION_COL) + F.col("_shift")
    ).drop("_range", "_shift")


def _block_id(heavy_keys: HeavyKeys, rows_ahead: int = 0) -> Column:
    return F.expr(
        f"({_POSITION_COL} + {rows_ahead}) div {math.ceil(heavy_keys.limit / BLOCKS_PER_TASK)}"
    )


def _join_summary(
    cut: DataFrame, summary_df: DataFrame, keys: Sequence[str], heavy_keys: HeavyKeys
) -> DataFrame:
    """Left-join a summary with at most a few rows per heavy key or block, broadcasting it if there are few blocks."""
    if BLOCKS_PER_TASK * heavy_keys.rows / heavy_keys.limit <= MAX_BROADCAST_ROWS:
        return cut.join(F.broadcast(summary_df), list(keys), "left")
    if keys[-1] in (_BLOCK_COL, "_range"):
        return cut.join(summary_df, list(keys), "left")
    return heavy_keys.join(cut, summary_df, keys, _POSITION_COL, "left")
