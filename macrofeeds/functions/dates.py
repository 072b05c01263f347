"""Parse day-first dates, Portuguese months and epoch times, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    date_from_unix_date,
    floor,
    get,
    lit,
    make_date,
    nullif,
    regexp_extract,
    reverse,
    split,
    when,
)

from macrofeeds.functions.text import matches_fully

# Portuguese month names, capitalized as they appear in the source data.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
PADDED_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
LOOSE_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

# Reject year 0, which Spark accepts but the Gregorian calendar does not have.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MS_PER_DAY = 86_400_000
_VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def first_date(text: Column, pattern: str = PADDED_DATE_PATTERN) -> Column:
    """Parse the first `pattern` match as a day-first date; null if invalid, with no fallback."""
    date_text = regexp_extract(text, pattern, 0)
    year_first = array_join(reverse(split(date_text, "/")), "-")
    return regexp_extract(year_first, rf"\A{_YEAR_PATTERN}.*", 0).try_cast("date")


def day_first_date(text: Column) -> Column:
    """Parse a string that is exactly one valid dd/mm/yyyy date."""
    year_first = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        matches_fully(text, "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN),
        year_first.try_cast("date"),
    )


def leading_iso_date(text: Column) -> Column:
    """Parse the yyyy-mm-dd prefix of a timestamp as a local date, ignoring any UTC offset."""
    return regexp_extract(
        text, rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}", 0
    ).try_cast("date")


def epoch_day(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, including dates before 1970."""
    days = floor(milliseconds / _MS_PER_DAY).try_cast("int")
    return when(milliseconds.between(*_VALID_EPOCH_MS_RANGE), date_from_unix_date(days))


def four_digit_year(text: Column) -> Column:
    """Parse a string of exactly four digits as an integer."""
    return when(matches_fully(text, "[0-9]{4}"), text.try_cast("int"))


def parse_month_name(name: Column) -> Column:
    """Map a case-sensitive month name to its number, from 'Janeiro' (1) to 'Dezembro' (12)."""
    return nullif(array_position(lit(list(MONTH_NAMES)), name).cast("int"), lit(0))


def month_start(year_text: Column, month: Column) -> Column:
    """Return the first day of the month; null unless the year is between 1000 and 9999."""
    year = four_digit_year(year_text)
    return when(year >= 1000, make_date(year, month, lit(1)))


def named_month(text: Column) -> Column:
    """Parse a string formatted exactly like 'Março de 2023' as the first day of that month."""
    parts = split(text, " de ", 2)
    return month_start(get(parts, 1), parse_month_name(get(parts, 0)))


def month_index(day: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two timezone-naive timestamps."""
    return (end - start).cast("long")
