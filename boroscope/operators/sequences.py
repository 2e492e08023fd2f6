"""Skew-tolerant ordered window calculations.

A window processes each group in a single task, and in city data one address, agency or counter can
account for a third of all rows. ``Sequences`` range-partitions such groups into slices of
consecutive rows and windows each slice separately. State from preceding slices (last row, running
total) is carried over through a small broadcast table.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from boroscope.functions.utc import floor_div
from boroscope.operators.search import with_search_index

MIN_SLICE_ROWS = 10_000
MAX_BOUNDARIES = 10_000
SAMPLES_PER_SLICE = 16

_PLACE = "_place"
_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` (null-safe) and sorted by ``order`` within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
    ) -> "Sequences":
        """Detect large groups and range-partition them into slices.

        ``order`` names non-null integer columns that are unique within a group. ``rows`` is read
        more than once, so it should be materialised. ``row_count`` is only used to size the
        slices, so an estimate is sufficient.
        """
        keyed_df = rows.withColumn(_PLACE, array(xxhash64(*keys), *order))
        cuts = _sample_range_boundaries(keyed_df.select(_PLACE), row_count)
        return cls(
            _with_slice_id(keyed_df, cuts) if cuts else rows, keys, order, len(cuts)
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows and any added columns, without the internal slice ID."""
        return self.sliced.drop(_SLICE)

    def with_previous(self, name: str, *columns: str) -> "Sequences":
        """Add a struct of the previous row's ``columns``, which is null on a group's first row."""
        value = struct(*columns)
        df = self._with_carried(
            max_by(value, struct(*self.order)),
            lambda last, window: lag(last).over(window),
        )
        previous = coalesce(lag(value).over(self._window()), col(_CARRIED))
        return replace(self, sliced=df.withColumn(name, previous).drop(_CARRIED))

    def with_running_total(self, name: str, value: Column) -> "Sequences":
        """Add the cumulative sum of a non-null ``value`` per group, including the current row."""
        df = self._with_carried(
            F.sum(value),
            lambda slice_total, window: F.sum(slice_total).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = F.sum(value).over(running_window) + coalesce(col(_CARRIED), lit(0))
        return replace(self, sliced=df.withColumn(name, total).drop(_CARRIED))

    def _window(self) -> WindowSpec:
        partition_cols = [_SLICE, *self.keys] if self.cuts else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _with_carried(
        self, slice_agg: Column, carry_fn: Callable[[Column, WindowSpec], Column]
    ) -> DataFrame:
        """Add each slice's carry-over: ``carry_fn`` applied to its group's per-slice aggregates."""
        if not self.cuts:
            return self.sliced.withColumn(_CARRIED, lit(None))

        key_aliases = {name: f"_of_{name}" for name in (_SLICE, *self.keys)}
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_df = (
            self.sliced.filter(col(_SLICE) >= 0)
            .groupBy(*key_aliases)
            .agg(slice_agg.alias(_CARRIED))
            .withColumn(_CARRIED, carry_fn(col(_CARRIED), slice_window))
            .withColumnsRenamed(key_aliases)
        )
        join_on = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        # Safe to broadcast: only split groups are aggregated, so at most 2 * MAX_BOUNDARIES rows.
        return self.sliced.join(broadcast(carry_df), join_on, "left").drop(
            *key_aliases.values()
        )


def _sample_range_boundaries(
    sort_keys_df: DataFrame, row_count: int
) -> list[list[int]]:
    """Return sorted slice start boundaries, each a group hash followed by the ordering values.

    The boundaries are sampled. They only affect how the work is distributed: results are the same
    with any boundaries, or none.
    """
    rows_per_slice = max(MIN_SLICE_ROWS, 2 * row_count // MAX_BOUNDARIES)
    if row_count <= rows_per_slice:
        return []
    fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
    row_number = F.row_number().over(Window.partitionBy(col(_PLACE)[0]).orderBy(_PLACE))
    boundaries_df = (
        sort_keys_df.sample(fraction=fraction, seed=0)
        .withColumn("nth", row_number)
        .filter(col("nth") % min(SAMPLES_PER_SLICE, rows_per_slice) == 0)
        .limit(MAX_BOUNDARIES)
    )
    return sorted(row[_PLACE] for row in boundaries_df.collect())


def _with_slice_id(keyed_df: DataFrame, cuts: list[list[int]]) -> DataFrame:
    """Add a slice ID: the number of boundaries at or before the row, negative in unsplit groups."""
    boundaries = from_json(lit(json.dumps(cuts)), "array<array<bigint>>")
    sort_key = col(_PLACE)
    df = with_search_index(
        keyed_df, _SLICE, lambda i: get(boundaries, i) <= sort_key, len(cuts)
    )

    group_hash = sort_key[0]
    is_split = group_hash.isin(sorted({boundary[0] for boundary in cuts}))
    slice_id = when(is_split, col(_SLICE)).otherwise(-1 - pmod(group_hash, lit(2**16)))
    return df.withColumn(_SLICE, slice_id).drop(_PLACE)


def with_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    step: str,
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window ``columns`` with a lookback of at most ``reach`` on the integer ``step`` column.

    Steps must be unique within a group. Groups are partitioned into blocks of steps, and the tail
    of each block is replicated into the next. This needs one shuffle and bounds the window size.
    """
    block_size = 256 * reach
    block_id = floor_div(col(step), block_size)
    target_blocks = sequence(block_id, floor_div(col(step) + reach, block_size))
    return (
        rows.withColumn("_block", explode(target_blocks))
        .withColumns(columns(Window.partitionBy(*keys, "_block").orderBy(step)))
        .filter(col("_block") == block_id)
        .drop("_block")
    )
