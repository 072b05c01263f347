"""Landing zone access for incremental jobs that process each input file once, in batches."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, replace, struct, url_decode

from macrofeeds.session import is_directory, literal_glob, materialize
from macrofeeds.sources.listing import FILES_SCHEMA, list_files
from macrofeeds.sources.tables import BYTES_PER_BATCH, SCHEMAS, empty_table

# Rewriting a file changes this key, so it is treated as a new file.
LANDED_FILE_KEYS = ("input", "path", "length", "modified")
LANDED_FILES_SCHEMA = f"input string, {FILES_SCHEMA}"
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class LandingZone:
    """The Parquet files or directories (`roots`) that make up the input table `name`."""

    spark: SparkSession
    name: str
    roots: Sequence[str]

    def files(self) -> DataFrame:
        """List the current non-empty files as `LANDED_FILES_SCHEMA` rows without opening them."""
        files_df = list_files(self.spark, self.roots).where(col("length") > 0)
        return files_df.select(lit(self.name).alias("input"), "*")

    def read(self, files: Iterable[Row]) -> DataFrame:
        """Read the given `files`, ignoring any that belong to another input table."""
        paths = sorted(
            literal_glob(file.path) for file in files if file.input == self.name
        )
        if not paths:
            return empty_table(self.spark, SCHEMAS[self.name])
        reader = self.spark.read.schema(SCHEMAS[self.name])
        if len(self.roots) == 1 and is_directory(self.spark, self.roots[0]):
            reader = reader.option("basePath", self.roots[0])
        return reader.parquet(*paths)


def source_file_columns() -> dict[str, Column]:
    """Return the source file's `path` and `length` for freshly read rows, matching the listing."""
    escaped_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return {"path": url_decode(escaped_path), "length": col("_metadata.file_size")}


def in_batches(
    files: DataFrame, max_files: int | None = None, max_bytes: int = BYTES_PER_BATCH
) -> Iterator[list[Row]]:
    """Paginate a listing of distinct files, oldest first, collecting one bounded batch at a time."""
    max_files = max_files or FILES_PER_BATCH
    sort_key = struct("modified", "path")
    files = remaining_df = materialize(files)
    while page := remaining_df.orderBy(sort_key).limit(max_files).collect():
        n_within_limit = sum(
            size <= max_bytes for size in accumulate(file.length for file in page)
        )
        batch = page[: max(n_within_limit, 1)]
        yield batch
        if len(batch) == len(page) < max_files:
            return
        last_modified = lit(batch[-1].modified).cast("long")
        last_path = lit(batch[-1].path)
        remaining_df = files.where(
            sort_key > struct(last_modified.alias("modified"), last_path.alias("path"))
        )
