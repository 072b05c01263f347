"""Human-readable CSV exports: one file per source or release, overwritten in place by new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import array_join, col, concat, lit, replace, transform, when

from macrofeeds.functions.urls import url_to_folder_name

# RFC 4180 quoting with whitespace preserved. By default, Spark trims and escapes with a backslash.
CSV_DIALECT = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _build_partitioned_writer(
    df: DataFrame,
    folders: Sequence[str],
    sort_column: str,
    columns: Sequence[str | Column],
) -> DataFrameWriter:
    """Build a writer that emits one sorted file per partition, overwriting only those in `df`."""
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.withColumn("source", url_to_folder_name(col("url")))
        .repartition(n_partitions, *folders)
        .sortWithinPartitions(*folders, sort_column)
        .select(*folders, *columns)
        .write.partitionBy(*folders)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def write_csv_snapshots(
    df: DataFrame,
    path: str,
    columns: Sequence[str | Column],
    sep: str = ";",
    folders: Sequence[str] = ("source",),
) -> None:
    """Overwrite the CSV file of each `url` in `df` with the given `columns`, sorted by `pos`."""
    writer = _build_partitioned_writer(df, folders, "pos", columns)
    writer.options(**{**CSV_DIALECT, "sep": sep, "emptyValue": ""}).csv(path)


def write_lines(
    lines_df: DataFrame, path: str, folders: Sequence[str] = ("source",)
) -> None:
    """Overwrite each `url`'s text file with its `line` values. Use when headers vary by file."""
    _build_partitioned_writer(lines_df, folders, "line_no", ["line"]).text(path)


def csv_line(fields: Column) -> Column:
    """Format a string array as a ';'-delimited record with minimal quoting. Nulls become empty."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[;"\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ";", "")
