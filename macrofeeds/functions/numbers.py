"""Parse Brazilian-format numbers, with dots as thousands separators and a decimal comma."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    concat,
    length,
    lit,
    lpad,
    replace,
    rpad,
    signum,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from macrofeeds.functions.text import matches_fully, without

LOCALE_INTEGER_PATTERN = r"-?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)"
LOCALE_NUMBER_PATTERN = LOCALE_INTEGER_PATTERN + r"(?:,[0-9]+)?"


def local_number(text: Column, as_type: str = "double") -> Column:
    """Parse '-1.234,5' as -1234.5. Other formats, such as '12.34' or 'n/d', yield null."""
    normalized = replace(without(text, "."), lit(","), lit("."))
    return when(
        matches_fully(text, LOCALE_NUMBER_PATTERN), normalized.try_cast(as_type)
    )


def sign_of_sum(*terms: tuple[int, Column]) -> Column:
    """Return the sign of a sum of locale-formatted numbers, each multiplied by 1 or -1.

    The result is exact at any precision. The numbers are aligned on the decimal comma and summed
    from the most significant digit. Once the running sum's magnitude reaches the number of terms,
    the remaining digits cannot change its sign.
    """
    parts = [
        split(concat(translate(text, "-.", ""), lit(",")), ",") for _, text in terms
    ]
    int_width, frac_width = (
        array_max(array(*[length(part[n]) for part in parts])) for n in (0, 1)
    )

    def to_signed_digits(factor: int, text: Column, part: Column) -> Column:
        aligned = concat(lpad(part[0], int_width, "0"), rpad(part[1], frac_width, "0"))
        sign = when(text.startswith("-"), -factor).otherwise(factor)
        return transform(split(aligned, ""), lambda digit: sign * digit.try_cast("int"))

    def accumulate(acc: Column, digit_sum: Column) -> Column:
        return when(F.abs(acc) >= len(terms), acc).otherwise(10 * acc + digit_sum)

    digit_arrays = [to_signed_digits(*term, part) for term, part in zip(terms, parts)]
    digit_sums = reduce(
        lambda acc, digits: zip_with(acc, digits, lambda a, b: a + b), digit_arrays
    )
    return signum(aggregate(digit_sums, lit(0), accumulate))


def parse_locale_integer(text: Column, max_digits: int) -> Column:
    """Parse a locale-formatted integer with at most `max_digits` digits."""
    digits = without(text, ".")
    is_within_limit = length(without(digits, "-")) <= max_digits
    return when(
        matches_fully(text, LOCALE_INTEGER_PATTERN) & is_within_limit,
        digits.try_cast("long"),
    )


def dotted_count(text: Column) -> Column:
    """Parse an unsigned integer of up to 17 digits, ignoring dots in any position."""
    digits = without(text, ".")
    return when(matches_fully(digits, "[0-9]{1,17}"), digits.try_cast("long"))


def format_percent(number: Column) -> Column:
    """Format 71.256 as '71.26%'. Rounds the exact binary value half-even, so 2.675 is '2.67%'."""
    return concat(call_function("format_number", number, lit("0.00")), lit("%"))


def percent_hundredths(text: Column) -> Column:
    """Parse a stored percentage such as '64.20%' as an exact number of basis points (6420)."""
    digits = without(without(text, "."), "%")
    return when(matches_fully(text, r"[0-9]{1,3}\.[0-9]{2}%"), digits.try_cast("int"))


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")
