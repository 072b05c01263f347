"""Load HTML and CSV files saved by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, lit, when

from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.csv_files import unpivot_csv_values, read_csv_folder
from macrofeeds.sources.listing import read_files
from macrofeeds.sources.saved_pages import decode_files
from macrofeeds.workspace import Workspace

PAGES_SCHEMA = "file_id long, path string, encoding string, html string, n_chars int"


def _unreadable_file_rejects(files: DataFrame, input_table: str) -> DataFrame:
    return as_rejects(
        files.withColumnsRenamed({"path": "url", "unread": "reason"}), input_table
    )


def read_saved_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    charset: str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Decode saved HTML files into a table of pages, and quarantine those without content.

    Reads the `saved_pages` table by default. If `folder` is given, reads its files whose names
    match `pattern` instead and decodes them with `charset`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job = "read_saved_pages"
    if folder:
        raw_files = materialize(read_files(spark, folder, pattern))
        files = raw_files.withColumn("charset", lit(charset or "utf-8"))
    else:
        reject_reason = when(isnull("content"), "no_content")
        files = workspace.read("saved_pages").withColumn("unread", reject_reason)
    pages_table = workspace.table(f"{job}/pages", PAGES_SCHEMA)
    decoded = decode_files(files.dropna(subset="content")).withColumns(
        {"html": col("text"), "n_chars": length("text")}
    )
    in_parallel(
        spark,
        lambda: pages_table.replace(decoded),
        lambda: workspace.quarantine(
            job, _unreadable_file_rejects(files, "saved_pages")
        ),
    )
    return pages_table.read()


def load_csv_inputs(
    workspace: Workspace, job: str, folder: str | None, pattern: str
) -> DataFrame:
    """Load the `csv_files` table, or the matching files in `folder`, quarantining unreadable ones."""
    if not folder:
        return workspace.read("csv_files")
    # Materialize a snapshot, because a file may be rewritten while the job runs.
    files = materialize(read_csv_folder(workspace.spark, folder, pattern))
    workspace.quarantine(job, _unreadable_file_rejects(files, "csv_files"))
    return files.where(isnull("unread"))


def read_history_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Load CSV files with differing headers into one long table of keys, column names and values.

    Reads the `csv_files` table by default. If `folder` is given, reads its files whose names match
    `pattern` instead. Malformed quoting affects only the values of the file that contains it.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return unpivot_csv_values(
        load_csv_inputs(workspace, "read_history_csv", folder, pattern)
    )


JOBS = (read_saved_pages, read_history_csv)
