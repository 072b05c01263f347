"""Crash-safe tables with atomic writes, used for histories, archives and streaming results.

Each write creates a new numbered directory (a part), which is committed by its `_SUCCESS` marker.
Parts are never modified or deleted, so writes do not affect concurrent readers. A table supports
only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from macrofeeds.operators.keyed import last_per_key, filter_to_range
from macrofeeds.session import NewFolder, literal_glob, glob_paths, get_size_bytes
from macrofeeds.sinks.exports import CSV_DIALECT
from macrofeeds.sources.tables import empty_table

# Multiline CSV files are not splittable, so cap the number of records per file.
_WRITE_OPTIONS = {"parquet": {}, "csv": {**CSV_DIALECT, "maxRecordsPerFile": "1000000"}}
# Use a null sentinel absent from the data, so an empty field reads as null and "" as an empty string.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "multiLine": "true", "nullValue": "\uffff"},
}
# An empty part contains at most a header, so only parts below this size are checked for rows.
_HEADER_BYTES = 4096


def _number(part: str) -> int:
    return int(part.partition("-")[0])


@dataclass(frozen=True)
class Table:
    """A table made up of all committed parts that have not been superseded.

    An `added` part appends rows, a `full` part supersedes all earlier parts, and a `since<n>` part
    supersedes those from number n onward. An append that exceeds `max_parts` compacts the newest
    parts. Tables of response bodies disable this limit so that bodies are never rewritten.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    split_by: Sequence[str] = ()
    max_parts: int | None = 24

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.parts())

    def parts(self) -> list[str]:
        """List the active parts. Any other directory under `path` is eligible for cleanup."""
        markers = glob_paths(self.spark, f"{literal_glob(self.path)}/[0-9]*/_SUCCESS")
        active_parts: list[str] = []
        for name in sorted(marker.split("/")[-2] for marker in markers):
            if (part_type := name.split("-")[1]) != "added":
                first_superseded = (
                    0 if part_type == "full" else int(part_type.removeprefix("since"))
                )
                active_parts = [
                    part for part in active_parts if _number(part) < first_superseded
                ]
            active_parts.append(name)
        return active_parts

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given `parts`. A missing table reads as empty."""
        return self._combined(self.parts() if parts is None else parts)

    def append(self, df: DataFrame) -> None:
        """Append `df` atomically. No part is added if it is empty."""
        self._write(df, "added")
        if self.max_parts and len(parts := self.parts()) > self.max_parts:
            self._merge_newest(parts)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, "full")

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with `df` if it does not exist yet."""
        if not self.exists():
            self.replace(df)

    def lacking(
        self, df: DataFrame, keys: Sequence[str], rising: str | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose `keys` are not in the table.

        `rising` names an increasing key column used to prune the scan by range.
        """
        existing_df = self.read()
        if rising and self.exists():
            existing_df = filter_to_range(existing_df, df, rising)
        return df.join(existing_df, list(keys), "left_anti")

    def append_new(
        self, df: DataFrame, keys: Sequence[str], rising: str | None = None
    ) -> None:
        """Idempotently append the rows whose `keys` are not in the table."""
        self.append(self.lacking(df, keys, rising))

    def compact(self) -> None:
        """Compact all parts into one."""
        self.replace(self.read())

    def _merge_newest(self, parts: list[str]) -> None:
        """Compact the newest parts, stopping at one that covers over twice their combined writes.

        Parts therefore grow geometrically with age, and each row is rewritten only a logarithmic
        number of times.
        """
        range_starts = [0, *(_number(part) + 1 for part in parts)]
        cutoff = len(parts) - 2
        while cutoff and range_starts[cutoff] - range_starts[cutoff - 1] <= 2 * (
            range_starts[-1] - range_starts[cutoff]
        ):
            cutoff -= 1
        self._write(self._combined(parts[cutoff:]), f"since{range_starts[cutoff]}")

    def _combined(self, parts: Sequence[str]) -> DataFrame:
        return self._read(parts)

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            **_READ_OPTIONS[self.format]
        )
        paths = [literal_glob(f"{self.path}/{part}") for part in parts]
        if not self.split_by:
            return reader.load(paths, self.format)
        # Spark requires this option for partition discovery across multiple root paths.
        df = reader.option("ignoreInvalidPartitionPaths", "true").load(
            paths, self.format
        )
        return df.select(*StructType.fromDDL(self.schema).names)

    def _write(self, df: DataFrame, part_type: str) -> None:
        parts = self.parts()
        part_number = _number(parts[-1]) + 1 if parts else 0
        part = NewFolder(self.spark, self.path, f"{part_number:09}-{part_type}")
        (
            df.select(*StructType.fromDDL(self.schema).names)
            .write.options(**_WRITE_OPTIONS[self.format])
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .partitionBy(*self.split_by)
            .save(part.path, self.format)
        )
        may_be_empty = (
            part_type == "added"
            and get_size_bytes(self.spark, part.path) < _HEADER_BYTES
        )
        if may_be_empty and self._read([part.name]).isEmpty():
            part.discard()
        else:
            part.complete()


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table that exposes the latest row per key by `order`, despite late or duplicate writes.

    Upserts are merge-on-read: each writes only its own rows, and readers deduplicate across parts.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` into the table. Stale and replayed rows have no effect."""
        self.append(last_per_key(df, self.keys, self.order))

    def newer(self, df: DataFrame, rising: str | None = None) -> DataFrame:
        """Return the rows of `df` that have a new key or a newer version than the stored row.

        `rising` names an increasing key column used to prune the scan by range.
        """
        if not (parts := self.parts()):
            return df
        existing_df = (
            filter_to_range(self._read(parts), df, rising)
            if rising
            else self._read(parts)
        )
        version = struct(*self.order)
        latest_df = existing_df.groupBy(*self.keys).agg(F.max(version).alias("stored"))
        joined_df = df.join(latest_df, list(self.keys), "left")
        return joined_df.where(isnull("stored") | (version > col("stored"))).drop(
            "stored"
        )

    def _combined(self, parts: Sequence[str]) -> DataFrame:
        df = self._read(parts)
        return last_per_key(df, self.keys, self.order) if len(parts) > 1 else df
