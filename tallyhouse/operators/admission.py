"""Greedy first-come, first-served admission of claims under a per-key limit.

A claim is granted if adding it to the previously granted total stays within the limit. Rejected
claims do not count towards the total, so this is not a running sum: each decision depends on all
earlier ones. Claims for non-hot keys are collected into an array and folded with `aggregate`.

Hot keys are range-partitioned into slices that are processed in parallel, so each segment (one key's
claims within one slice) needs its opening total. Most opening totals can be derived from aggregates,
because a segment's claims are either all granted or all rejected. The remaining segments are
evaluated speculatively in parallel. If any are unresolved after MAX_TRIALS passes, one sequential
pass scans just the amounts of the remaining slices. Both kinds of pass skip claims that would exceed
the limit even after all refunds. Only keys and amounts of hot keys are ever sent to Python.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    nullifzero,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.skew import SLICE_COLUMN, detect_hot_keys, slice_by_range
from tallyhouse.workspace import checkpoint

# Maps (slice, key) to the key's granted total, in cents, at the start of that slice.
OpeningTotals = dict[tuple[int, int], int]

MAX_TRIALS = 2

_CHUNK_SIZE = 128
_TOTAL_TYPE = "decimal(28,0)"


def with_granted_before(
    rows: DataFrame,
    key: str,
    order: str,
    claim: Column,
    limit: Column,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add `granted_before`, the per-key sum of granted claims preceding each row in `order`.

    The key must be a non-null integer with a single limit. Claims and limits have two decimal places
    and may be negative. A row with a null claim or limit counts as a zero claim. `order` must be
    unique within a key. If `rows` is expensive to compute, pass a cheaper DataFrame with the same
    key frequencies as `keys` for hot key detection.
    """
    claims = rows.withColumns(
        {
            "_claim": _to_cents(when(limit.isNotNull(), claim)),
            "_limit": _to_cents(limit),
        }
    )
    is_hot_key = detect_hot_keys(rows if keys is None else keys, [key])
    result = _fold_claims(
        claims if is_hot_key is None else claims.filter(~is_hot_key), key, order
    )
    if is_hot_key is not None:
        hot_claims = checkpoint(claims.filter(is_hot_key))
        slices = slice_by_range(
            hot_claims.select(key, order, "_claim", "_limit"), [key], [order]
        )
        scanned = _admit_sorted_claims(
            slices, key, _compute_opening_totals(slices, key, order)
        ).select(key, order, "_before")
        result = result.unionByName(hot_claims.join(scanned, [key, order]))
    granted_before = (col("_before") * lit(Decimal("0.01"))).cast("decimal(28,2)")
    return result.select(*rows.columns, granted_before.alias("granted_before"))


def _fold_claims(claims: DataFrame, key: str, order: str) -> DataFrame:
    """Add `_before` for keys whose claims fit in one array.

    Each row folds only the preceding claims in its chunk, starting from the chunk's opening total.
    """

    def sum_granted(amounts: Column, length: Column, opening: Column) -> Column:
        def apply_claim(total: Column, claim: Column) -> Column:
            return when(
                total + claim <= col("_limit"), (total + claim).cast(_TOTAL_TYPE)
            ).otherwise(total)

        return aggregate(
            F.slice(amounts, 1, length), opening.cast(_TOTAL_TYPE), apply_claim
        )

    row_struct = struct(
        order, *[name for name in claims.columns if name not in (key, order, "_limit")]
    )
    chunk_start = col("start")
    return (
        claims.repartition(key)
        .groupBy(key, "_limit")
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
        .withColumn(
            "start", explode(sequence(lit(0), size("rows") - 1, lit(_CHUNK_SIZE)))
        )
        .withColumn("opening", sum_granted(col("rows._claim"), chunk_start, lit(0)))
        .select(
            key,
            "_limit",
            "opening",
            F.slice("rows", chunk_start + 1, _CHUNK_SIZE).alias("chunk"),
        )
        .select("*", posexplode("chunk").alias("place", "row"))
        .withColumn(
            "_before", sum_granted(col("chunk._claim"), col("place"), col("opening"))
        )
        .select(key, "_limit", "row.*", "_before")
    )


def _to_cents(amount: Column) -> Column:
    return coalesce((amount * 100).cast("bigint"), lit(0))


def _exact_sum(cents: Column) -> Column:
    return F.sum(cents.cast("decimal(20,0)"))


def _admit_sorted_claims(
    claims: DataFrame, key: str, openings: OpeningTotals
) -> DataFrame:
    """Scan sorted claims and add `_before`, the total in cents granted before each claim.

    A segment without an opening total continues from the previous segment's closing total.
    """
    input_cols = (SLICE_COLUMN, key, "_claim", "_limit")

    def scan_batches(batches):
        import pyarrow

        segment_id, total = None, 0
        for batch in batches:
            totals_before = []
            columns = [batch[name].to_numpy().tolist() for name in input_cols]
            for slice_no, row_key, claim, limit in zip(*columns):
                if (slice_no, row_key) != segment_id:
                    segment_id = slice_no, row_key
                    total = openings.get(segment_id, total)
                totals_before.append(total)
                if total + claim <= limit:
                    total += claim
            yield batch.append_column(
                "_before", pyarrow.array(totals_before, pyarrow.decimal128(28, 0))
            )

    schema = claims.withColumn("_before", lit(None).cast(_TOTAL_TYPE)).schema
    return claims.mapInArrow(scan_batches, schema)


@dataclass
class _SegmentStats:
    """Summary statistics, in cents, for one key's claims within one slice."""

    slice_no: int
    key: int
    limit: int
    smallest: int
    claimed: int
    positive_part: int
    closing_by_opening: dict[int, int] = field(default_factory=dict)

    @property
    def refunded(self) -> int:
        """Total refunds: the maximum amount by which this segment can reduce the granted total."""
        return self.positive_part - self.claimed

    def closing(self, opening: int) -> int | None:
        """Return the closing total for `opening`, or None if the claims must be rescanned."""
        if opening + self.smallest > self.limit:
            return opening
        if opening + self.positive_part <= self.limit:
            return opening + self.claimed
        return self.closing_by_opening.get(opening)

    def likely_closing(self) -> int:
        """Estimate the closing total from the latest trial, defaulting to the limit.

        A segment that reaches the limit closes near it, almost regardless of its opening total.
        """
        return next(reversed(self.closing_by_opening.values()), self.limit)


def _compute_opening_totals(slices: DataFrame, key: str, order: str) -> OpeningTotals:
    """Compute the exact opening total of every segment in at most MAX_TRIALS + 1 passes.

    The segment count is bounded by the number of slices plus the number of hot keys. A key's first
    unresolved segment has an exact opening total, so every trial resolves at least that segment.
    """
    claim = col("_claim")
    summaries = slices.groupBy(SLICE_COLUMN, key).agg(
        F.max("_limit"),
        coalesce(F.min(nullifzero(claim)), lit(0)),
        _exact_sum(claim),
        _exact_sum(greatest(claim, lit(0))),
    )
    segments = [
        _SegmentStats(*map(int, summary)) for summary in sorted(summaries.collect())
    ]
    claims = slices.filter(claim != 0)
    for trial in count():
        openings, unresolved, totals = {}, {}, defaultdict(int)
        for segment in segments:
            openings[segment.slice_no, segment.key] = totals[segment.key]
            closing = segment.closing(totals[segment.key])
            if closing is None:
                unresolved[segment.slice_no, segment.key] = segment
            totals[segment.key] = (
                segment.likely_closing() if closing is None else closing
            )
        if not unresolved:
            return openings
        if trial == MAX_TRIALS:
            return _resolve_openings_sequentially(
                claims, key, order, segments, openings, unresolved
            )
        lower_bounds = {
            segment_id: openings[segment_id] - segment.refunded
            for segment_id, segment in unresolved.items()
        }
        for segment_id, granted in _granted(
            _filter_grantable_claims(claims, key, lower_bounds), key, openings
        ).items():
            unresolved[segment_id].closing_by_opening[openings[segment_id]] = (
                openings[segment_id] + granted
            )


def _filter_grantable_claims(
    claims: DataFrame, key: str, lower_bounds: dict[tuple[int, int], int]
) -> DataFrame:
    """Keep claims that could be granted at their segment's lowest possible total.

    Segments missing from `lower_bounds` are dropped. Row order is preserved.
    """
    rows = [(*segment_id, Decimal(total)) for segment_id, total in lower_bounds.items()]
    bounds_df = claims.sparkSession.createDataFrame(
        rows, f"{SLICE_COLUMN} int, `{key}` bigint, _floor {_TOTAL_TYPE}"
    )
    joined = claims.join(broadcast(bounds_df), [SLICE_COLUMN, key])
    return joined.filter(col("_floor") + col("_claim") <= col("_limit")).drop("_floor")


def _resolve_openings_sequentially(
    claims: DataFrame,
    key: str,
    order: str,
    segments: Sequence[_SegmentStats],
    openings: OpeningTotals,
    unresolved: Iterable[tuple[int, int]],
) -> OpeningTotals:
    """Correct the opening totals by scanning each key's claims in order from its first unresolved segment."""
    start_slices = {
        segment_key: slice_no
        for slice_no, segment_key in sorted(unresolved, reverse=True)
    }
    known = {
        (slice_no, segment_key): openings[slice_no, segment_key]
        for segment_key, slice_no in start_slices.items()
    }
    lower_bounds = {}
    min_totals = {segment_key: total for (_, segment_key), total in known.items()}
    for segment in segments:
        if (
            segment.key in start_slices
            and segment.slice_no >= start_slices[segment.key]
        ):
            min_totals[segment.key] -= segment.refunded
            lower_bounds[segment.slice_no, segment.key] = min_totals[segment.key]
    remaining = _filter_grantable_claims(claims, key, lower_bounds)
    granted = _granted(
        remaining.repartition(key).sortWithinPartitions(key, order), key, known
    )

    resolved = dict(openings)
    totals = {segment_key: total for (_, segment_key), total in known.items()}
    for slice_no, segment_key in sorted(openings):
        if segment_key in start_slices and slice_no >= start_slices[segment_key]:
            resolved[slice_no, segment_key] = totals[segment_key]
            totals[segment_key] += granted.get((slice_no, segment_key), 0)
    return resolved


def _granted(
    claims: DataFrame, key: str, openings: OpeningTotals
) -> dict[tuple[int, int], int]:
    """Return the sum of granted claims per segment, given the opening totals."""
    claim = col("_claim")
    granted = when(col("_before") + claim <= col("_limit"), claim).otherwise(0)
    sums = (
        _admit_sorted_claims(claims, key, openings)
        .groupBy(SLICE_COLUMN, key)
        .agg(_exact_sum(granted))
    )
    return {
        (slice_no, segment_key): int(total)
        for slice_no, segment_key, total in sums.collect()
    }
