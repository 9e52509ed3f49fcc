"""Point-in-time lookups that avoid joining each event to every interval for its key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import Running, numbered, running
from tallyhouse.workspace import checkpoint


def _explode_levels(size: Column) -> Column:
    """Generate one row for each tree level where 2^level <= `size`."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))


def _block_index(position: Column) -> Column:
    """Return the index of the block of size 2^_level that contains `position`."""
    return call_function("shiftright", position, col("_level"))


def resolve_overlapping_claims(claims: DataFrame, key: str) -> DataFrame:
    """Flatten each key's overlapping claims into a (key, time, claim) timeline.

    An input row (key, start, end, claim) is active over the non-empty interval [start, end); a null
    `end` means open-ended. Claims must be distinct within a key. Each output row holds the maximum
    active claim from its `time` until the key's next row, or null if none is active.

    Uses a segment tree over each key's sorted interval endpoints. Each claim is assigned to the
    O(log n) aligned blocks that cover it, and each endpoint looks up the O(log n) blocks that
    contain it. This avoids O(n^2) pairs even for a key with n overlapping claims.
    """
    endpoints = checkpoint(claims).select(
        key, "claim", explode(array("start", "end")).alias("time")
    )
    indexed_endpoints = numbered(endpoints, [key], ["time", "claim"], "_step")

    # At each level, assign the claim to the first and last blocks fully contained in its interval.
    first_block = _block_index(col("_from") - 1) + 1
    last_block = _block_index(col("_to")) - 1
    blocks = (
        indexed_endpoints.groupBy(key, "claim")
        .agg(F.min("_step").alias("_from"), F.max("_step").alias("_to"))
        .withColumn("_level", _explode_levels(col("_to") - col("_from")))
        .filter(first_block <= last_block)
        .withColumn("_block", explode(array(first_block, last_block)))
        .groupBy(key, "_level", "_block")
        .agg(F.max("claim").alias("claim"))
    )
    lookups = (
        indexed_endpoints.filter(col("time").isNotNull())
        .select(key, "time", "_step", _explode_levels(col("_step")).alias("_level"))
        .withColumn("_block", _block_index(col("_step")))
    )
    # Force a sort-merge join: Spark's size estimate ignores exploded rows and could trigger a broadcast.
    matches = skew_join(
        lookups, blocks.hint("merge"), [key, "_level", "_block"], "left"
    )
    # When endpoints share a timestamp, the last one reflects the state after all of them.
    return matches.groupBy(key, "time").agg(
        F.max(struct("_step", "claim"))["claim"].alias("claim")
    )


def as_of_join(events: DataFrame, timeline: DataFrame, key: str) -> DataFrame:
    """Add to each event the `claim` from its key's latest timeline row at or before its `time`.

    Both inputs must be unique on (key, time).
    """
    is_event = col("_event")
    changes = timeline.withColumn("_event", lit(False))
    combined = events.withColumn("_event", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    forward_fill = {"_newest": Running(F.max, when(~is_event, struct("time", "claim")))}
    filled = running(checkpoint(combined), [key], ["time", "_event"], forward_fill)
    return filled.filter(is_event).select(*events.columns, "_newest.claim")
