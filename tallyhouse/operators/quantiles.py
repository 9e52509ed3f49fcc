"""Exact quantiles per group, without sorting a group or holding it in memory.

Each quantile's search state is a row (keys, _name, _rank, _size, _low, _high): the target value has
rank `_rank` among the `_size` values in [_low, _high]. Each pass builds a histogram of that range
and narrows the search to the bin containing the rank. Only histograms are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    inline,
    lit,
    log2,
    signum,
    struct,
    when,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.workspace import materialize

BINS = 2**14
# The value range is unknown in the first pass, so it uses log-scale bins that grow by about 3% each.
_BINS_PER_DOUBLING = 24


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sums: Sequence[str] = (),
    num_bins: int = BINS,
) -> DataFrame:
    """Compute exact percentiles of `value_col` and totals of the `sums` columns for each group.

    Percentile p is the value at rank ceil(n * p / 100). Keys must be non-null, and values must be
    non-null integers. Two passes suffice for groups of up to about half a million rows, and each
    additional pass narrows the search by a factor of `num_bins`.
    """
    magnitude = ceil(
        log2(F.abs(col(value_col).cast("double")) + 1) * _BINS_PER_DOUBLING
    )
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    initial_bin = (signum(value_col) * magnitude).alias("_bin")
    histogram = df.groupBy(*keys, initial_bin).agg(
        *_range_aggregates(value_col), *sum_exprs
    )

    group_window = Window.partitionBy(*keys)
    target_ranks = [
        struct(
            lit(name).alias("_name"),
            _integer_divide(col("_rows") * percentile + 99, lit(100)).alias("_rank"),
        )
        for name, percentile in percentiles.items()
    ]
    search_state = materialize(
        histogram.withColumns({name: F.sum(name).over(group_window) for name in sums})
        .withColumn("_rows", F.sum("_size").over(group_window))
        .select(*keys, *sums, "_size", "_low", "_high", inline(array(*target_ranks)))
        .transform(_find_rank_bin, keys)
    )
    while not search_state.filter(_bin_width(num_bins) > 1).isEmpty():
        search_state = materialize(
            _refine_bins(df, search_state, keys, value_col, num_bins)
        )
    quantile_exprs = [
        F.max(when(col("_name") == name, col("_low"))).alias(name)
        for name in percentiles
    ]
    return (
        _refine_bins(df, search_state, keys, value_col, num_bins)
        .groupBy(*keys, *sums)
        .agg(*quantile_exprs)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _range_aggregates(value_col: str) -> list[Column]:
    return [
        count("*").alias("_size"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    ]


def _bin_width(num_bins: int) -> Column:
    """Return a width that yields at most `num_bins` non-empty bins. A pass with width 1 ends the search."""
    uniform_width = _integer_divide(col("_high") - col("_low"), lit(num_bins)) + 1
    return when(col("_size") <= num_bins, 1).otherwise(uniform_width)


def _find_rank_bin(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bin containing each target rank and make the rank relative to that bin."""
    rank_offset = F.sum("_size").over(
        Window.partitionBy(*keys, "_name").orderBy("_low")
    ) - col("_size")
    ranked = histogram.withColumn("_rank", col("_rank") - rank_offset)
    return ranked.filter(col("_rank").between(1, col("_size")))


def _refine_bins(
    df: DataFrame,
    search_state: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_bins: int,
) -> DataFrame:
    group_cols = search_state.drop("_size", "_low", "_high").columns
    histogram = (
        skew_join(df.select(*keys, value_col), search_state, keys)
        .filter(col(value_col).between(col("_low"), col("_high")))
        .groupBy(
            *group_cols,
            _integer_divide(col(value_col) - col("_low"), _bin_width(num_bins)).alias(
                "_bin"
            )
        )
        .agg(*_range_aggregates(value_col))
    )
    return _find_rank_bin(histogram.drop("_bin"), keys)
