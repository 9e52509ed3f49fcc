"""Detect hot keys that are too large for one task and range-partition them into ordered slices.

Aggregations handle skew through partial aggregation, and joins through adaptive query execution.
Order-dependent operations benefit from neither, so they process hot keys separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.workspace import checkpoint

SLICE_COLUMN = "_slice"

# Session config for the row count at which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.tallyhouse.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Any key outside the top 10,000 accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 50
# A short slice has up to 2^15 rows.
_SHORT_SLICE_BITS = 15


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if no hot key is found.

    Key frequencies are estimated from a sample, and keys are matched by hash. Sampling error and hash
    collisions cannot affect results, since the predicate only selects between two exact code paths.
    """
    if not keys:
        return lit(True)
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_threshold = min(row_threshold, _SAMPLES_PER_HOT_KEY)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.select(key_hash.alias("key_hash"))
        .sample(sample_threshold / row_threshold, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(col("count") >= sample_threshold)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], short_slices: bool = False
) -> DataFrame:
    """Range-partition by (keys, order) into roughly equal slices, with increasing IDs in SLICE_COLUMN.

    A slice is a whole partition or, with `short_slices`, a contiguous chunk of one: many short slices
    distribute more evenly in a later shuffle. Spark determines range boundaries by sampling, so the
    result is checkpointed to keep them stable for downstream use.
    """
    sort_cols = [*keys, *map(asc_nulls_last, order)]
    chunk_id = shiftright(monotonically_increasing_id(), _SHORT_SLICE_BITS)
    partitioned = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint(
        partitioned.withColumn(
            SLICE_COLUMN, chunk_id if short_slices else spark_partition_id()
        )
    )
