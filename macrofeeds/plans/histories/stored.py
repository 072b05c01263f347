"""The canonical stored history of each feed, written by collection jobs and read by analyses.

Each history is seeded once from its input table. Before seeding, or without an output directory,
reads fall back to that table. Either way, reads return the input columns plus metadata: `is_given`
marks seed rows, and `entry_order` sorts by the rank of the `origin`, then by `source_id`. The order
of duplicate values therefore does not depend on when a capture was collected.

Levels and forecasts are stored as CSV, which does not support data skipping. Writers therefore look
up existing rows in Parquet extracts, and each part of the history is parsed only once per extract.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from macrofeeds.functions.numbers import is_finite, format_percent
from macrofeeds.functions.text import map_values
from macrofeeds.operators.keyed import filter_to_range
from macrofeeds.session import materialize
from macrofeeds.sinks.extracts import TableExtract
from macrofeeds.sinks.tables import KeyedTable, Table
from macrofeeds.sources.tables import CAPTURE_ORDER, SCHEMAS
from macrofeeds.workspace import Workspace

ORIGIN_RANKS = {"history": 0, "import": 1, "backfill": 2, "capture": 3, "stream": 3}
SOURCE_KEYS = ("origin", "source_id")
FORECAST_KEYS = ("url", "release_date", "topic", "target_year")
READING_KEYS = ("url", "reading_day")
READINGS_SCHEMA = (
    "url string, reading_day date, actual double, change string, origin string, source_id long, "
    "fetched_at timestamp_ntz, is_given boolean"
)


def _read_seed_history(workspace: Workspace, table_name: str) -> DataFrame:
    entry_id = col("entry_id")
    lineage_cols = {
        "origin": lit("history"),
        "source_id": entry_id,
        "pos": lit(None).cast("int"),
    }
    entry_cols = {"is_given": lit(True), "entry_order": entry_id}
    return workspace.read_optional(table_name).withColumns(lineage_cols | entry_cols)


def entry_order(origin: Column, source_id: Column, pos: Column) -> Column:
    """Pack the origin rank, source ID and position into a single numeric sort key."""
    rank = map_values(origin, ORIGIN_RANKS).cast("decimal(38)")
    return (rank * (1 << 32) * (1 << 32) + source_id) * (1 << 32) + pos


def _with_entry_columns(df: DataFrame, pos: Column) -> DataFrame:
    sort_key = entry_order(*map(col, SOURCE_KEYS), pos)
    return df.withColumns({"entry_id": col("source_id"), "entry_order": sort_key})


@dataclass(frozen=True)
class CsvHistory:
    """A CSV-backed history that tracks each value's `origin`, `source_id` and source `pos`."""

    given: str
    path: str

    bookkeeping = "pos int"

    def table(self, workspace: Workspace) -> Table:
        """Return the table that stores this history."""
        value_schema = SCHEMAS[self.given].removeprefix("entry_id long, ")
        schema = f"origin string, source_id long, {value_schema}, {self.bookkeeping}"
        return workspace.table(self.path, schema, "csv")

    def read(self, workspace: Workspace) -> DataFrame:
        """Read all current rows, falling back to the input table if not yet seeded."""
        table = self.table(workspace)
        if not table.exists():
            return _read_seed_history(workspace, self.given)
        stored_df = table.read().withColumn("is_given", col("origin") == "history")
        return _with_entry_columns(stored_df, zeroifnull("pos"))

    def start(self, workspace: Workspace) -> None:
        """Seed the history from its input table, unless it is already seeded."""
        table = self.table(workspace)
        table.start_from(
            _with_origin(
                table, workspace.read_optional(self.given), "history", "entry_id"
            )
        )

    def extend(
        self, workspace: Workspace, df: DataFrame, origin: str, source_id_col: str
    ) -> None:
        """Append all rows of `df`, seeding the history first if needed."""
        self.start(workspace)
        table = self.table(workspace)
        table.append(_with_origin(table, df, origin, source_id_col))

    def append(
        self, workspace: Workspace, df: DataFrame, origin: str, source_id_col: str
    ) -> DataFrame:
        """Append the rows of `df` from sources not yet loaded, and return the full history.

        Values are not deduplicated, but no capture or file is appended twice, so reruns are
        idempotent.
        """
        # Skip the lookup on the first run to avoid reading back the history it seeds.
        if self.table(workspace).exists():
            self._appended_sources(workspace).update()
            loaded_sources = (
                self.sources(workspace).where(col("origin") == origin).drop("origin")
            )
            sources_in_range = filter_to_range(
                loaded_sources.toDF(source_id_col, "url"), df, source_id_col
            )
            df = df.join(sources_in_range, [source_id_col, "url"], "left_anti")
        self.extend(workspace, df, origin, source_id_col)
        return (
            self.table(workspace)
            .read()
            .drop(*StructType.fromDDL(self.bookkeeping).names)
        )

    def sources(self, workspace: Workspace) -> DataFrame:
        """Return `origin`, `source_id` and `url` of all appended sources, possibly duplicated."""
        return self._appended_sources(workspace).read()

    def _appended_sources(self, workspace: Workspace) -> TableExtract:
        def extract_sources(df: DataFrame) -> DataFrame:
            return (
                df.where(col("origin") != "history")
                .select(*SOURCE_KEYS, "url")
                .distinct()
            )

        return TableExtract(
            self.table(workspace), "sources", extract_sources, "source_id"
        )


def _with_origin(
    table: Table, df: DataFrame, origin: str, source_id_col: str
) -> DataFrame:
    missing_fields = [
        field
        for field in StructType.fromDDL(table.schema)
        if field.name not in df.columns
    ]
    null_cols = {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    return df.withColumns(
        null_cols | {"origin": lit(origin), "source_id": col(source_id_col)}
    )


def _get_first_entry_order(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*FORECAST_KEYS).agg(
        F.min("entry_order").alias("entry_order")
    )


class ForecastHistory(CsvHistory):
    """The forecast history, shared by backfills, daily appends, imports and the streaming job.

    Compaction keeps the first copy of each forecast and records on it the total number of copies,
    how many were seeded or backfilled, and whether their values conflicted.
    """

    bookkeeping = (
        "pos int, n_copies long, n_given long, n_backfilled long, conflict boolean"
    )

    def read(self, workspace: Workspace) -> DataFrame:
        """Read all current rows, each with the counts of the copies it represents."""
        df = super().read(workspace)
        defaults = {
            "n_copies": lit(1).cast("long"),
            "n_given": col("is_given").cast("long"),
            "n_backfilled": (col("origin") == "backfill").cast("long"),
            "conflict": lit(False),
        }
        if "n_copies" not in df.columns:
            return df.withColumns(defaults)
        return df.withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )

    def keyed(self, workspace: Workspace) -> DataFrame:
        """Deduplicate to each forecast's first copy, with counts summed over its `n_rows` rows."""
        entry = struct(*SOURCE_KEYS, "pos", "value_text")
        # Wrap in a struct so that min and max compare nulls instead of ignoring them.
        value = struct("value_text")
        return (
            self.read(workspace)
            .groupBy(*FORECAST_KEYS)
            .agg(
                min_by(entry, struct("entry_order", "origin")).alias("first"),
                count("*").alias("n_rows"),
                *[
                    F.sum(name).alias(name)
                    for name in ("n_copies", "n_given", "n_backfilled")
                ],
                (bool_or("conflict") | (F.min(value) != F.max(value))).alias(
                    "conflict"
                ),
            )
            .select("*", "first.*")
            .drop("first")
        )

    def first_entries(self, workspace: Workspace, batch_df: DataFrame) -> DataFrame:
        """Return each forecast's minimum `entry_order` in the release date range of `batch_df`.

        Intended for writers, as it also updates the key extract.
        """

        def extract_keys(df: DataFrame) -> DataFrame:
            return _get_first_entry_order(_with_entry_columns(df, zeroifnull("pos")))

        key_extract = TableExtract(
            self.table(workspace), "keys", extract_keys, "release_date"
        )
        key_extract.update()
        entries = (
            key_extract.read() if key_extract.table.exists() else self.read(workspace)
        )
        return _get_first_entry_order(
            filter_to_range(entries, batch_df, "release_date")
        )

    def compact(self, workspace: Workspace) -> None:
        """Overwrite the history with its `keyed` rows, unless it is stored without duplicates.

        Sources are recorded first, so a source whose rows are removed is not appended again.
        """
        table = self.table(workspace)
        deduplicated_df = materialize(self.keyed(workspace))
        if table.exists():
            if deduplicated_df.where(col("n_rows") > 1).isEmpty():
                return
            loaded_sources = super().sources(workspace).distinct()
            self._compacted_sources(workspace).append_new(
                loaded_sources, loaded_sources.columns
            )
        table.replace(deduplicated_df)

    def sources(self, workspace: Workspace) -> DataFrame:
        return (
            super().sources(workspace).union(self._compacted_sources(workspace).read())
        )

    def _compacted_sources(self, workspace: Workspace) -> Table:
        return workspace.table(
            f"{self.path}_sources", "origin string, source_id long, url string"
        )


def format_level_columns(levels: DataFrame) -> DataFrame:
    """Add `day_text` and `level_text` in the history's storage format."""
    return levels.withColumns(
        {
            "day_text": date_format("day", "dd/MM/yyyy"),
            "level_text": format_percent(col("level")),
        }
    )


def streamed_levels_table(workspace: Workspace) -> KeyedTable:
    """Return the streaming table of unrounded levels, with one row per series and day."""
    schema = "url string, day date, subsystem string, level double, doc_id long, precedence long"
    key_cols = ["url", "day", "subsystem"]
    return workspace.keyed_table(
        "stream_reservoir_history/history", schema, key_cols, ["precedence"]
    )


class LevelHistory(CsvHistory):
    """The reservoir level history. Reads include captures processed only by the streaming job."""

    def read(self, workspace: Workspace) -> DataFrame:
        stored_df = super().read(workspace)
        stream_table = streamed_levels_table(workspace)
        if not stream_table.exists():
            return stored_df
        streamed_df = _with_origin(
            self.table(workspace),
            format_level_columns(stream_table.read()),
            "stream",
            "doc_id",
        )
        loaded_captures = self.sources(workspace).where(col("origin") == "capture")
        stream_only_df = _with_entry_columns(
            streamed_df.join(loaded_captures, ["source_id", "url"], "left_anti"), lit(0)
        )
        return stored_df.union(
            stream_only_df.withColumn("is_given", lit(False)).select(*stored_df.columns)
        )


LEVEL_HISTORY = LevelHistory("reservoir_history", "reservoir_levels/history")
FORECAST_HISTORY = ForecastHistory(
    "forecast_history", "fiscal_forecast_history/history"
)


def readings_table(workspace: Workspace) -> Table:
    """Return the table of index readings, which holds the latest revision per source and day."""
    return workspace.table("pmi_history_upsert/readings", READINGS_SCHEMA)


def load_current_readings(workspace: Workspace) -> DataFrame:
    """Read the readings table, falling back to the last `pmi_history` value per source and day."""
    table = readings_table(workspace)
    if table.exists():
        return table.read()
    return (
        workspace.read_optional("pmi_history")
        .dropna(subset="reading_day")
        .groupBy(*READING_KEYS)
        .agg(
            max_by("actual", "entry_id").alias("actual"),
            lit("kept").alias("change"),
            lit("history").alias("origin"),
            F.max("entry_id").alias("source_id"),
            lit(None).cast("timestamp_ntz").alias("fetched_at"),
            (count_if(is_finite(col("actual"))) > 0).alias("is_given"),
        )
    )


def streamed_readings_table(workspace: Workspace) -> KeyedTable:
    """Return the streaming table that holds the latest value of each index reading."""
    schema = "url string, reading_day date, actual double, doc_id long, fetched_at timestamp_ntz"
    return workspace.keyed_table(
        "stream_pmi_latest/readings", schema, READING_KEYS, CAPTURE_ORDER
    )


def load_index_history(workspace: Workspace) -> DataFrame:
    """Load all index readings, including revisions processed only by the streaming job."""
    table = readings_table(workspace)
    stream_table = streamed_readings_table(workspace)
    if not (table.exists() or stream_table.exists()):
        return _read_seed_history(workspace, "pmi_history")
    readings = load_current_readings(workspace)
    if stream_table.exists():
        lineage_cols = {
            "origin": lit("stream"),
            "source_id": col("doc_id"),
            "is_given": lit(False),
        }
        latest = F.max(struct("fetched_at", "source_id", "origin", "actual")).alias(
            "newest"
        )
        readings = (
            readings.unionByName(
                stream_table.read().withColumns(lineage_cols), allowMissingColumns=True
            )
            .groupBy(*READING_KEYS)
            .agg(latest, bool_or("is_given").alias("is_given"))
            .select(*READING_KEYS, "is_given", "newest.*")
        )
    return _with_entry_columns(readings, lit(0))
