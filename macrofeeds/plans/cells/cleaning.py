"""Cleaning jobs for all scraped tables, built on `macrofeeds.operators.cells`."""

from pyspark.sql import DataFrame, SparkSession

from macrofeeds.operators import cells
from macrofeeds.sources.tables import read_table


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's caption, size and raggedness, and whether a caption lookup selects it."""
    return cells.describe_tables(read_table(spark, data_dir, "scraped_cells"))


def padded_row_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-empty row into an array of lines, padded to match the table's widest row."""
    return cells.pad_body_rows(read_table(spark, data_dir, "scraped_cells"))


def patched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual corrections by cell position to every scrape of the matching source."""
    patches = read_table(spark, data_dir, "cell_patches")
    return cells.patched(read_table(spark, data_dir, "scraped_cells"), patches)


def filled_down_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill group labels in the first column and fill other blank cells with zero."""
    return cells.filled_down(read_table(spark, data_dir, "scraped_cells"))


def typed_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cell's latest revision as a number, percent, date or month, ignoring footnote marks."""
    return cells.parse_typed_values(read_table(spark, data_dir, "scraped_cells"))


def table_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a totals row for each table. Columns with an unparseable cell get no total."""
    return cells.compute_column_totals(read_table(spark, data_dir, "scraped_cells"))


def header_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each body row to fields keyed by normalized column header."""
    return cells.key_cells_by_header(read_table(spark, data_dir, "scraped_cells"))


JOBS = (
    table_catalog,
    padded_row_tokens,
    patched_cells,
    filled_down_cells,
    typed_cell_values,
    table_column_totals,
    header_keyed_records,
)
