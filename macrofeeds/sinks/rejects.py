"""The common schema that all jobs use to report rejected input rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

REJECTS_SCHEMA = "job string, input string, id long, url string, reason string, status int, error string"

_ID_COLUMNS = {
    "captures": "doc_id",
    "live/captures": "doc_id",
    "manifest": "doc_id",
    "downloads": "download_id",
    "live/downloads": "download_id",
    "redesigned_pages": "page_id",
    "fetch_queue": "request_id",
    "saved_pages": "file_id",
    "csv_files": "file_id",
    "pmi_history": "entry_id",
}


def as_rejects(df: DataFrame, input_table: str) -> DataFrame:
    """Convert rows with a non-null `reason` to rejects, keeping `status` and `error` if present."""
    detail_columns = [
        (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in (("status", "int"), ("error", "string"))
    ]
    return df.where(isnotnull("reason")).select(
        lit(input_table).alias("input"),
        col(_ID_COLUMNS[input_table]).alias("id"),
        "url",
        "reason",
        *detail_columns,
    )
