"""Range-partition an ordered table into contiguous shards, minimizing the size of the largest shard.

Rows with the same key form a group that is never split. The minimum feasible capacity is found by binary search, with
a greedy fill as the feasibility check. The search runs on key ranges and their total sizes rather than on every group.
It assumes that a multi-group range can be split anywhere, and whenever a shard boundary falls inside one, Spark splits
that range further. This relaxation gives a lower bound, so the result is optimal once all boundaries lie between groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from weirhouse.functions.columns import unique_column_name
from weirhouse.llm.tables import count_below, long_array_literal
from weirhouse.operators.ordering import with_row_number
from weirhouse.plans.workspace import materialise, temporary_steps

# Each pass produces about 2 ** _PASS_BITS subranges in total, but at least 2 ** _LEAST_BITS per input range.
_PASS_BITS = 14
_LEAST_BITS = 4


class _KeyRange(NamedTuple):
    first_key: int
    last_key: int
    size: int = 0
    rows: int = 0


@dataclass(frozen=True)
class ShardPlan:
    """The size of the largest shard, plus the last key and starting row offset of each non-empty shard."""

    capacity: int
    last_keys: Sequence[int]
    rows_before: Sequence[int]

    def shard_of(self, key: Column) -> Column:
        """Return the zero-based shard index for ``key``."""
        return count_below(self.last_keys[:-1], key)


def text_shard_key(text: str = "text") -> Column:
    """Return a hash key that co-locates identical texts and orders the rest pseudo-randomly. Nulls form one group."""
    return xxhash64(text)


def text_size_bytes(text: str = "text") -> Column:
    """Return the UTF-8 byte length of a text (0 for null), plus one for its terminator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def plan_shards(sizes_df: DataFrame, shards: int) -> ShardPlan:
    """Compute the minimax partitioning of a table of integer keys and sizes. The table is scanned several times.

    Among partitionings with the minimum capacity, a balanced one is chosen. If the groups are too few or too skewed
    to fill every shard, the trailing shards stay empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    sizes_df = sizes_df.toDF("key", "size")
    histogram = _CumulativeRanges(
        _split_ranges(sizes_df, [_KeyRange(-(2**63), 2**63 - 1)])
    )
    while True:
        capacity = histogram.least_capacity(shards)
        boundaries = histogram.even_cuts(shards, capacity)
        to_split = {
            key_range
            for boundary in boundaries
            if (key_range := histogram.range_around(boundary))
        }
        if not to_split:
            return histogram.plan(capacity, boundaries)
        histogram = _CumulativeRanges(
            [
                *set(histogram.ranges) - to_split,
                *_split_ranges(sizes_df, sorted(to_split)),
            ]
        )


def assign_shards(
    rows: DataFrame,
    shards: int,
    *,
    key: Column,
    size: Column,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based position within the shard ordered by ``key`` and then ``order``.

    Null keys form one group that sorts first, and null or negative sizes count as 0. Duplicate rows and ties get
    consecutive slots. A group may span multiple tasks. Empty input returns no rows.
    """
    key_col, size_col, position_col = (
        unique_column_name(rows, name) for name in ("group_key", "row_size", "position")
    )
    keyed_df = rows.withColumns(
        dict(zip((key_col, size_col), _normalize_key_and_size(key, size), strict=True))
    )
    numbered_df = with_row_number(keyed_df, position_col, [key_col, *order], start=0)
    plan = plan_shards(numbered_df.select(key_col, size_col), shards)
    slot = col(position_col) - get(long_array_literal(plan.rows_before), col("shard"))
    sharded_df = numbered_df.withColumn(
        "shard", plan.shard_of(col(key_col))
    ).withColumn("slot", slot)
    return sharded_df.drop(key_col, size_col, position_col)


@temporary_steps()
def write_shards(
    rows: DataFrame, folder: str, shards: int, *, key: Column, size: Column
) -> ShardPlan:
    """Write the rows to ``shard=N`` partitions of a new directory, without shuffling the rows themselves."""
    plan = plan_shards(
        materialise(
            rows.select(*_normalize_key_and_size(key, size)).toDF("key", "size"),
            "sizes",
        ),
        shards,
    )
    rows.withColumn("shard", plan.shard_of(key)).write.partitionBy("shard").parquet(
        folder
    )
    return plan


def _normalize_key_and_size(key: Column, size: Column) -> tuple[Column, Column]:
    return coalesce(key.cast("bigint"), lit(-(2**63))), greatest(
        size.cast("bigint"), lit(0)
    )


def _split_ranges(sizes_df: DataFrame, ranges: Sequence[_KeyRange]) -> list[_KeyRange]:
    """Split the sorted ``ranges`` into subranges, each bounded by the minimum and maximum key it contains."""
    bits = max(_PASS_BITS - len(ranges).bit_length(), _LEAST_BITS)
    shifts = [max((r.last_key - r.first_key).bit_length() - bits, 0) for r in ranges]
    indexed_df = sizes_df.withColumn(
        "part", count_below([r.last_key for r in ranges], col("key"))
    )
    in_range_df = indexed_df.filter(
        col("key")
        >= get(long_array_literal([r.first_key for r in ranges]), col("part"))
    )
    bucket = call_function(
        "shiftright",
        col("key"),
        get(long_array_literal(shifts), col("part")).cast("int"),
    )
    totals_df = in_range_df.groupBy("part", bucket).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    return [_KeyRange(*row[2:]) for row in totals_df.collect()]


class _CumulativeRanges:
    """Sorted key ranges with prefix sums of their sizes. A position is an offset into the cumulative size."""

    def __init__(self, ranges: Iterable[_KeyRange]) -> None:
        self.ranges = sorted(ranges)
        self._edges = list(
            accumulate((key_range.size for key_range in self.ranges), initial=0)
        )
        self._total = self._edges[-1]

    def range_around(self, position: int) -> _KeyRange | None:
        """Return the range that strictly contains ``position``, or None."""
        index = bisect_right(self._edges, position) - 1
        return (
            self.ranges[index] if self._edges[index] < position < self._total else None
        )

    def least_capacity(self, shards: int) -> int:
        """Return the minimum capacity at which greedily filling the shards covers all ranges."""

        def is_feasible(capacity: int) -> bool:
            position = 0
            for _ in range(shards):
                position, _ = self._nearest_cuts(position + capacity)
            return position == self._total

        return bisect_left(range(self._total), True, key=is_feasible)

    def even_cuts(self, shards: int, capacity: int) -> list[int]:
        """Return each shard's end position, splitting the remainder as evenly as possible within ``capacity``."""
        min_ends = [self._total]
        for _ in range(shards - 1):
            min_ends.append(self._nearest_cuts(min_ends[-1] - capacity)[1])
        boundaries, start = [], 0
        for remaining in range(shards, 0, -1):
            min_end = max(min_ends[remaining - 1], self._nearest_cuts(start + 1)[1])
            max_end, _ = self._nearest_cuts(start + capacity)
            target = min(
                max(start + (self._total - start) // remaining, min_end), max_end
            )
            before, after = self._nearest_cuts(target)
            start = before if target - before <= after - target else after
            boundaries.append(start)
        return boundaries

    def plan(self, capacity: int, boundaries: Sequence[int]) -> ShardPlan:
        """Build the shard plan. All boundaries must lie between ranges."""
        stops = sorted(
            {bisect_right(self._edges, boundary) - 1 for boundary in boundaries} - {0}
        )
        row_offsets = list(
            accumulate((key_range.rows for key_range in self.ranges), initial=0)
        )
        last_keys = [self.ranges[stop - 1].last_key for stop in stops]
        return ShardPlan(
            capacity, last_keys, [row_offsets[start] for start in [0, *stops][:-1]]
        )

    def _nearest_cuts(self, position: int) -> tuple[int, int]:
        """Return the nearest positions at or before and at or after ``position`` not known to split a group."""
        position = min(max(position, 0), self._total)
        key_range = self.range_around(position)
        if key_range is None or key_range.first_key < key_range.last_key:
            return position, position
        index = bisect_right(self._edges, position)
        return self._edges[index - 1], self._edges[index]
