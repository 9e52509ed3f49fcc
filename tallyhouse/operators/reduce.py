"""Reduce a DataFrame to one row per key.

These operators use aggregates rather than windows, so hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: str | None = None
) -> DataFrame:
    """Return the row with the highest `order` for each key.

    If `count` is given, add a column of that name with the key's input row count.
    """
    value_struct = struct(*[name for name in rows.columns if name not in keys])
    count_cols = [count] if count else []
    grouped = rows.groupBy(*keys).agg(
        max_by(value_struct, struct(*order)).alias("_row"),
        *[F.count("*").alias(name) for name in count_cols]
    )
    return grouped.select(*keys, "_row.*", *count_cols)


def totals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all non-key columns."""
    return rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )
