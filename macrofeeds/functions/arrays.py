"""Shuffle-free transformations of the small arrays extracted from a single document."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_remove,
    array_repeat,
    array_size,
    concat,
    forall,
    get,
    lit,
    shiftright,
    transform,
    when,
    zip_with,
)

from macrofeeds.functions.text import trimmed


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once even if `func` reuses it."""
    return transform(array(value), func)[0]


def trim_and_drop_blanks(texts: Column) -> Column:
    """Trim each string and drop null or blank elements, preserving order."""
    return array_remove(transform(array_compact(texts), trimmed), "")


def select_by_positions(items: Column, positions: Sequence[int]) -> Column:
    """Select the elements at the zero-based `positions`, in that order; null if out of bounds."""
    return array(*[get(items, position) for position in positions])


def drop_first(items: Column, count: int) -> Column:
    """Drop the first `count` elements."""
    return F.slice(items, count + 1, array_size(items))


def pad_array(texts: Column, width: Column, fill: str = "") -> Column:
    """Right-pad a string array with `fill` to `width` elements."""
    return concat(texts, array_repeat(lit(fill), width - array_size(texts)))


def shifted(texts: Column, start: int, distance: int) -> Column:
    """Insert `distance` nulls at index `start`, shifting the remaining elements right."""
    padding = array_repeat(lit(None).cast("string"), distance)
    return concat(F.slice(texts, 1, start), padding, drop_first(texts, start))


def pairs(items: Column) -> Column:
    """Group consecutive elements into two-element arrays, padding the last with null if needed."""
    evens = F.filter(items, lambda _, index: index % 2 == 0)
    odds = F.filter(items, lambda _, index: index % 2 == 1)
    return zip_with(evens, odds, lambda even, odd: array(even, odd))


def add_positions(records: Column) -> Column:
    """Add a zero-based `pos` field to each struct in the array."""
    return transform(records, lambda record, index: record.withField("pos", index))


def deduplicate_keep_last(records: Column, field: str) -> Column:
    """Deduplicate an array of structs by `field`, keeping the last occurrence."""
    keys = records[field]
    return F.filter(
        records,
        lambda record, index: ~array_contains(
            F.slice(keys, index + 2, array_size(keys)), record[field]
        ),
    )


def has_no_nulls(items: Column) -> Column:
    """Return whether all elements are non-null."""
    return forall(items, lambda item: item.isNotNull())


def exact_sum(counts: Column) -> Column:
    """Sum an integer array; null if it is empty, contains a null or the sum overflows bigint."""
    sum_type = "decimal(38,0)"
    total = aggregate(
        counts, lit(0).cast(sum_type), lambda acc, x: acc + x.cast(sum_type)
    )
    return when(array_size(counts) > 0, total.try_cast("long"))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted numeric array."""
    size = array_size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
