"""Parse wide CSV files of levels, forecasts and indices, detecting the feed from the header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    transform,
    when,
)

from macrofeeds.functions.dates import day_first_date, four_digit_year, leading_iso_date
from macrofeeds.functions.numbers import local_number, percent_hundredths
from macrofeeds.functions.verdicts import first_failed_check
from macrofeeds.operators.json_documents import json_number
from macrofeeds.sources.csv_files import parse_csv_records


def is_feed(feed: str) -> Column:
    return col("feed") == feed


def _value(text: Column, col_pos: Column) -> Column:
    """Convert a field to a value struct, or null if it is empty or not in a value column."""
    column_name = get("header", col_pos)
    is_forecast = is_feed("fiscal_forecasts")
    year = when(is_forecast, four_digit_year(column_name))
    is_value_column = when(is_forecast, year.isNotNull()).otherwise(
        column_name.isNotNull() & (col_pos > 0)
    )
    value = struct(
        col_pos.alias("col_pos"),
        when(is_forecast, get("fields", 1)).otherwise(column_name).alias("series"),
        year.alias("target_year"),
        text.alias("value_text"),
        (col("row_pos") * array_size("header") + col_pos).alias("pos"),
    )
    return when(is_value_column & text.isNotNull(), value)


def validate_records(
    files: DataFrame, id_cols: Sequence[str] = ("file_id", "path")
) -> DataFrame:
    """Parse each record's `feed`, `day` and `values`, with a rejection `reason` if invalid."""
    header_prefix = F.slice("header", 1, 2)
    date_text = get("fields", 0)
    feed = (
        when(isnotnull("header") & isnull(get("header", 0)), "reservoirs")
        .when(header_prefix == lit(["Data", "Topics"]), "fiscal_forecasts")
        .when(header_prefix == lit(["timestamp", "actual"]), "pmi")
    )
    iso_day = when(length(date_text) == len("yyyy-mm-dd"), leading_iso_date(date_text))
    reason = first_failed_check(
        {
            "unknown_header": isnotnull("feed") | isnull("header"),
            "no_records": isnotnull("row_pos"),
            "ragged": array_size("fields") == array_size("header"),
            "no_date": isnotnull("day"),
            "no_topic": ~is_feed("fiscal_forecasts") | get("fields", 1).isNotNull(),
            "no_values": array_size("values") > 0,
        }
    )
    return (
        parse_csv_records(files, id_cols)
        .withColumn("feed", feed)
        .withColumn(
            "day",
            when(is_feed("reservoirs"), day_first_date(date_text)).otherwise(iso_day),
        )
        .withColumn("values", array_compact(transform("fields", _value)))
        .select(*id_cols, "row_pos", "feed", "day", "values", reason.alias("reason"))
    )


def explode_record_values(records: DataFrame) -> DataFrame:
    """Explode the valid records from `validate_records` into one row per value.

    The `value` column holds the parsed number, or null if the text cannot be parsed.
    """
    text = col("value_text")
    parsed_value = (
        when(is_feed("reservoirs"), percent_hundredths(text) / 100)
        .when(is_feed("pmi"), json_number(text))
        .otherwise(local_number(text))
    )
    exploded_df = records.where(isnull("reason")).select("*", inline("values"))
    return exploded_df.drop("values", "reason").withColumn("value", parsed_value)
