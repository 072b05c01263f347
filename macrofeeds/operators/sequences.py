"""Lag, lead and running totals over window partitions that are too large for one task.

A regular window sends all rows of a key to one task, and a single source can account for a third
of a table. This module splits each key's rows into consecutive slices. Windows run within each
slice, and a one-row summary per slice propagates the aggregate across slice boundaries, so the
result matches that of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from macrofeeds.session import materialize

_SLICE_COLUMN = "_slice"
POSITIONS_PER_SLICE = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding (or following) rows whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    after: bool = False

    def frame(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # Reverse the sort order to look ahead, because Spark recomputes a shrinking frame per row.
        direction = desc if self.after else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over all preceding rows, defaulting to 0."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum non-null `value` over all preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum non-null `value` over all following rows."""
    return RunningAggregate(value, F.min, least, after=True)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys`, sorted by `order` and evaluated in slices.

    The key and order columns must be non-null and together identify a row uniquely.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def cut_by_size(self, df: DataFrame) -> DataFrame:
        """Assign slices by range partitioning, which evens out skew in keys or timestamps.

        The range bounds are sampled, so the result is materialized to keep the slices stable.
        """
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        )

    def cut_by_position(self, df: DataFrame) -> DataFrame:
        """Assign fixed-size slices from a single integer order column, without an extra pass."""
        (position_col,) = self.order
        return df.withColumn(
            _SLICE_COLUMN, floor(col(position_col) / POSITIONS_PER_SLICE)
        )

    def previous(self, *columns: str, where: Column | None = None) -> RunningAggregate:
        """Take a struct of `order` and `columns` from the nearest preceding row matching `where`."""
        return max_before(self._ordered(columns, where))

    def following(self, *columns: str, where: Column | None = None) -> RunningAggregate:
        """Take a struct of `order` and `columns` from the nearest following row matching `where`."""
        return min_after(self._ordered(columns, where))

    def scan(self, sliced_df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate.

        `sliced_df` must come from `cut_by_size` or `cut_by_position`, with only filters applied since.
        """
        slice_keys = [*self.keys, _SLICE_COLUMN]
        summaries_df = sliced_df.groupBy(*slice_keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        cross_slice_cols = [
            agg.aggregate(col(name))
            .over(agg.frame(self.keys, [_SLICE_COLUMN]))
            .alias(name)
            for name, agg in aggregates.items()
        ]
        carryover_df = (
            summaries_df.withColumn(
                "_slices", count("*").over(Window.partitionBy(*self.keys))
            )
            .where(col("_slices") > 1)
            .select(*slice_keys, struct(*cross_slice_cols).alias("_carried"))
        )
        result_cols = {
            name: agg.merge(
                agg.aggregate(agg.value).over(agg.frame(slice_keys, self.order)),
                col("_carried")[name],
            )
            for name, agg in aggregates.items()
        }
        return (
            sliced_df.join(carryover_df, slice_keys, "left")
            .withColumns(result_cols)
            .drop("_carried")
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `previous` struct column with the preceding row, or null for each key's first row."""
        return self.scan(self.cut_by_size(df), previous=self.previous(*columns))

    def _ordered(self, columns: Sequence[str], where: Column | None) -> Column:
        row = struct(*self.order, *columns)
        return row if where is None else when(where, row)


def with_global_rank(
    df: DataFrame, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add each row's 1-based global rank by `order_by`, without a single-partition sort."""
    window = SlicedWindow(["_all"], order_by)
    sliced_df = window.cut_by_size(df.withColumn("_all", lit(0)))
    ranked_df = window.scan(sliced_df, _before=sum_before(lit(1)))
    return ranked_df.select(*df.columns, (col("_before") + 1).alias(rank_col))


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `n`, `low`, `median` and `high` per key, without sending all its values to one task."""
    window = SlicedWindow(keys, [value_col])
    value_counts_df = window.cut_by_size(
        df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    )
    running_count = sum_before(col("n"))
    ranked_df = window.scan(
        value_counts_df, below=running_count, above=replace(running_count, after=True)
    )
    # A value is one of the middle two unless more than half of all rows lie on one side of it.
    middle_value = when(F.abs(col("below") - col("above")) <= col("n"), col(value_col))
    return ranked_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min(value_col).alias("low"),
        avg(middle_value).alias("median"),
        F.max(value_col).alias("high"),
    )
