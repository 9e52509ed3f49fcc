"""Find a column's frequent values (heavy hitters) without shuffling its long tail."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tallyhouse.workspace import checkpoint

MIN_SUPPORT = 1e-6
_BUCKETS_PER_SHARE = 32


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return (column, count, total) for each non-null value where count / total >= `support`.

    `total` is the number of non-null values. The first pass counts rows per hash bucket. A frequent
    value always falls in a frequent bucket, so the second pass counts only the values in those
    buckets, with no false negatives (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    if not MIN_SUPPORT <= support <= 1:
        raise ValueError(f"the share must lie between {MIN_SUPPORT} and 1")
    bucket = pmod(xxhash64(column), lit(math.ceil(_BUCKETS_PER_SHARE / support)))
    values = df.filter(col(column).isNotNull()).select(column, bucket.alias("_bucket"))
    buckets = checkpoint(values.groupBy("_bucket").count())
    is_frequent = col("count") / col("total") >= support
    # At most 1 / support buckets can be frequent, which bounds the broadcast size.
    frequent_buckets = (
        buckets.withColumn("total", buckets.agg(F.sum("count")).scalar())
        .filter(is_frequent)
        .drop("count")
    )
    candidates = values.join(broadcast(frequent_buckets), "_bucket")
    return (
        candidates.groupBy(column, "total")
        .count()
        .filter(is_frequent)
        .select(column, "count", "total")
    )
