"""Parse CSV files whose headers and delimiters vary from file to file.

Spark's CSV reader applies one schema and delimiter to all files and does not preserve record order.
Each file is therefore loaded as a single row and parsed on the JVM with two regular expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from macrofeeds.functions.arrays import drop_first
from macrofeeds.functions.text import fill_template, strip_bom
from macrofeeds.operators.keyed import ensure_parallelism
from macrofeeds.sources.listing import read_files
from macrofeeds.sources.saved_pages import decode_files

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf"((?:{_QUOTED_PATTERN}|[^\"\r\n]++|\"|\r(?!\n))++)"
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^{{sep}}]*+)[{{sep}}]"


def read_csv_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Load a directory with `read_files` and return the columns of the `csv_files` table.

    The delimiter is inferred as ';' if the file's first line contains one, and ',' otherwise.
    """
    files_df = read_files(spark, folder, pattern).withColumn("charset", lit("utf-8"))
    separator = when(col("text").rlike(r"\A\s*[^\n;]*;"), ";").otherwise(",")
    return decode_files(files_df).select(
        "file_id",
        "path",
        separator.alias("sep"),
        col("text").alias("content"),
        "unread",
    )


def _fields(record: Column) -> Column:
    def parse_field(field: Column) -> Column:
        unquoted = substring(field, 2, length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        text = when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
        return when(~field.isin("", '""'), text)

    sep = col("sep")
    raw_fields = regexp_extract_all(
        concat(record, sep), fill_template(_FIELD_PATTERN, sep=sep)
    )
    return transform(raw_fields, parse_field)


def parse_csv_records(
    files_df: DataFrame, file_keys: Sequence[str] = ("file_id", "path")
) -> DataFrame:
    """Return one row per record with its `row_pos`, `fields` and file `header`.

    The `file_keys` columns identify the source file. Empty fields become null, and a file with no
    records yields one row with a null `row_pos`.
    """
    records = regexp_extract_all(strip_bom(col("content")), lit(_RECORD_PATTERN))
    return (
        ensure_parallelism(files_df.select(*file_keys, "sep", "content"), "content")
        .select(*file_keys, "sep", records.alias("records"))
        .withColumn("header", _fields(get("records", 0)))
        .select(
            "*",
            posexplode_outer(drop_first(col("records"), 1)).alias("row_pos", "record"),
        )
        .select(*file_keys, "header", "row_pos", _fields(col("record")).alias("fields"))
    )


def unpivot_csv_values(files_df: DataFrame) -> DataFrame:
    """Unpivot to one row per record and value column, using the first column as the row key."""
    return (
        parse_csv_records(files_df)
        .dropna(subset="row_pos")
        .select(
            "file_id",
            "row_pos",
            get("fields", 0).alias("row_key"),
            (array_size("fields") != array_size("header")).alias("ragged"),
            posexplode(
                F.slice(arrays_zip("header", "fields"), 2, array_size("header") - 1)
            ).alias("after_key", "cell"),
        )
        .select(
            "file_id",
            "row_pos",
            (col("after_key") + 1).alias("col_pos"),
            "row_key",
            col("cell.header").alias("column_name"),
            col("cell.fields").alias("value"),
            "ragged",
        )
    )
