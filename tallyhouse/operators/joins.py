"""Equi-joins that stay parallel when the join keys are skewed.

Spark broadcasts a side that it measures as small. Otherwise adaptive query execution (AQE) splits
skewed partitions, but only if the join reads both sides directly from a shuffle, which is not the
case for a side just grouped by the same keys. Adding a hash of the keys to the join condition
forces that shuffle, and the integer hash also sorts faster than long string keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

_KEY_HASH_COLUMN = "_key_hash"


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left`, whose join keys may be skewed, with `right`. Null keys never match.

    The result has the columns of `left` in order, followed by the additional columns of `right`.
    """
    # Equal numbers hash differently across types, so cast both sides to the same types first.
    dtypes = dict(left.dtypes)
    key_hash = F.hash(*[col(key).try_cast(dtypes[key]) for key in keys]).alias(
        _KEY_HASH_COLUMN
    )
    joined = left.select("*", key_hash).join(
        right.select("*", key_hash), [_KEY_HASH_COLUMN, *keys], how
    )
    right_cols = [
        name for name in joined.columns if name not in (_KEY_HASH_COLUMN, *left.columns)
    ]
    return joined.select(*left.columns, *right_cols)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no matching keys in `right`, treating nulls as equal."""
    key_struct = struct(*keys).alias("_key")
    return skew_join(
        left.select("*", key_struct), right.select(key_struct), ["_key"], "left_anti"
    ).drop("_key")
