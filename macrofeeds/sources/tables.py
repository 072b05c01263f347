"""Input table schemas and readers. Each table is stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from macrofeeds.session import is_directory

# Reference to a body that is too large to store inline and is kept in a separate file.
LARGE_BODY_FIELD = (
    "large_body struct<path:string,n_bytes:long,sha256:string,head:binary>"
)
BYTES_PER_BATCH = 256 << 30

SCHEMAS = {
    "captures": "doc_id long, feed string, url string, fetched_at timestamp_ntz, status int, "
    "content_type string, body string, error string",
    "watchlist": "url string, feed string, first_day date, last_day date",
    "downloads": "download_id long, url string, fetched_at timestamp_ntz, status int, "
    "content_type string, content_length long, redirect_to string, body binary, error string, "
    f"{LARGE_BODY_FIELD}",
    "fetch_queue": "request_id long, url string, queued_at timestamp_ntz",
    "pages": "page_id long, url string, html string",
    "redesigned_pages": "page_id long, feed string, url string, fetched_at timestamp_ntz, "
    "body string",
    "saved_pages": "file_id long, path string, charset string, content binary",
    "csv_files": "file_id long, path string, sep string, content string",
    "scraped_cells": "doc_id long, url string, fetched_at timestamp_ntz, table_pos int, "
    "caption string, section string, row_pos int, col_pos int, text string, strong_text string",
    "cell_patches": "patch_id long, url string, table_pos int, row_pos int, col_pos int, "
    "new_text string, entered_at timestamp_ntz",
    "reservoir_history": "entry_id long, url string, day_text string, subsystem string, "
    "level_text string",
    "forecast_history": "entry_id long, url string, release_date date, topic string, "
    "target_year int, value_text string",
    "pmi_history": "entry_id long, url string, reading_day date, actual double",
}

# IDs reflect arrival order rather than event time, so they are only used as tiebreakers.
CAPTURE_ORDER = ("fetched_at", "doc_id")
DOWNLOAD_ORDER = ("fetched_at", "download_id")


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string, in the format used by `SCHEMAS`."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_cols).where(lit(False))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or an optionally partitioned directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, in file arrival order.

    Each micro-batch is limited to `files_per_batch` files if set, otherwise to `BYTES_PER_BATCH`.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    path = f"{data_dir}/{name}.parquet"
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(
        path if is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
