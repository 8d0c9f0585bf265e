"""Quantiles per series: exact with linear interpolation, or approximate from a mergeable sketch.

Spark's ``percentile`` keeps a group's distinct values in memory, which is fine for a series that fits in one task.
For a skewed series, value counts are computed instead, and the two values adjacent to each quantile are found from
the cumulative counts. These are computed as a ``Series`` too, so the method scales even when all values are distinct.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.operators.series import Series, Summarizer, alias_columns
from squallcast.sources.scratch import checkpoint_table

# Maps an output column name to its source column and quantile level.
QuantileSpecs = Mapping[str, tuple[str, float]]

# Approximate quantiles have a relative rank error of at most 1/4000.
SKETCH_ACCURACY = 4_000

ROW_COUNT_COL = "row_count"


def build_quantile_table(
    series: Series, specs: QuantileSpecs, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Return one row per series and ``by`` group with the quantiles in ``specs``. Null values are ignored.

    ``row_count`` is the number of non-null values in the first source column.
    """
    levels = _group_levels_by_column(specs)
    aggregates, skew_fallback = _choose_quantile_method(levels, exact)
    quantiles_df = series.aggregate(
        {ROW_COUNT_COL: F.count(next(iter(levels))), **aggregates}, by, skew_fallback
    )
    return quantiles_df.withColumns(_unpack_quantiles(specs, levels)).drop(*aggregates)


def with_quantiles(
    series: Series, specs: QuantileSpecs, by: Sequence[str] = (), exact: bool = True
) -> Series:
    """Add the quantiles in ``specs`` to every row, computed per series and ``by`` group."""
    levels = _group_levels_by_column(specs)
    aggregates, skew_fallback = _choose_quantile_method(levels, exact)
    return (
        series.with_aggregates(aggregates, by, skew_fallback)
        .with_columns(_unpack_quantiles(specs, levels))
        .drop(*aggregates)
    )


def _group_levels_by_column(specs: QuantileSpecs) -> dict[str, list[float]]:
    levels = defaultdict(list)
    for column, level in specs.values():
        levels[column].append(float(level))
    return dict(levels)


def _quantile_array_name(column: str) -> str:
    return f"_{column}_quantiles"


def _unpack_quantiles(
    specs: QuantileSpecs, levels: dict[str, list[float]]
) -> dict[str, Column]:
    element_exprs = {
        name: f"{_quantile_array_name(column)}[{levels[column].index(level)}]"
        for name, (column, level) in specs.items()
    }
    return {name: F.expr(sql) for name, sql in element_exprs.items()}


def _choose_quantile_method(
    levels: dict[str, list[float]], exact: bool
) -> tuple[dict[str, Column], Summarizer | None]:
    """Return one array-valued aggregate per column and, if ``exact``, the fallback to use for skewed series."""
    sql_template = (
        "percentile({}, array({}))"
        if exact
        else f"percentile_approx({{}}, array({{}}), {SKETCH_ACCURACY})"
    )
    aggregates = {
        _quantile_array_name(column): F.expr(
            sql_template.format(
                column, ", ".join(f"{level}D" for level in column_levels)
            )
        )
        for column, column_levels in levels.items()
    }
    return aggregates, partial(_quantiles_from_value_counts, levels) if exact else None


def _quantiles_from_value_counts(
    levels: dict[str, list[float]], rows: DataFrame, groups: list[str]
) -> DataFrame:
    values_df = rows.select(
        *groups, F.posexplode(F.array(*levels)).alias("_column", "_value")
    ).dropna(subset="_value")
    counts_df = checkpoint_table(
        values_df.groupBy(*groups, "_column", "_value").count()
    )
    cumulative_counts = (
        Series.of(counts_df, [*groups, "_column"], ["_value"])
        .with_running_sums({"_through": F.col("count")})
        .with_aggregates({"_total": F.sum("count")})
    )
    quantiles = {
        _quantile_array_name(column): F.array(
            *[_interpolate_quantile(index, level) for level in column_levels]
        )
        for index, (column, column_levels) in enumerate(levels.items())
    }
    row_count = F.sum(F.when(F.col("_column") == 0, F.col("count")).otherwise(0))
    return cumulative_counts.rows.groupBy(*groups).agg(
        row_count.alias(ROW_COUNT_COL), *alias_columns(quantiles)
    )


def _interpolate_quantile(column_index: int, level: float) -> Column:
    """Interpolate the value at zero-based position ``level * (total - 1)`` from a column's cumulative value counts."""
    target_rank = f"if(_column = {column_index}, (_total - 1) * {level}D, NULL)"
    low, high = (
        f"min(_value) FILTER (WHERE _through > {round_func}({target_rank}))"
        for round_func in ("floor", "ceil")
    )
    position = f"max({target_rank})"
    interpolated = f"(ceil({position}) - {position}) * {low} + ({position} - floor({position})) * {high}"
    return F.expr(f"if({low} = {high}, {low}, {interpolated})")
