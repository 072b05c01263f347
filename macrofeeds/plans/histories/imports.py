"""Incrementally import wide CSV files, which may grow or be rewritten, into the stored histories.

Each distinct content version of a path is a *delivery*. Deliveries get increasing source IDs,
assigned in path order within a run, and the histories order imported values by these IDs. Values
are keyed by content rather than position: path, source, day, series, text, and the occurrence
number of that combination in the file. Adding a column or removing a line therefore does not
re-import existing values, while a changed field counts as a new value.

The value log is written first, then the histories are updated from it, and the delivery log is
written last. A failure between any two of these writes neither loses nor duplicates a value.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    struct,
    when,
    zeroifnull,
)

from macrofeeds.functions.text import map_values
from macrofeeds.functions.urls import last_piece
from macrofeeds.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    join_large_columns,
)
from macrofeeds.operators.sequences import with_global_rank
from macrofeeds.plans.histories.stored import (
    FORECAST_HISTORY,
    LEVEL_HISTORY,
    READING_KEYS,
    CsvHistory,
    load_current_readings,
    readings_table,
)
from macrofeeds.plans.histories.wide_files import (
    is_feed,
    validate_records,
    explode_record_values,
)
from macrofeeds.plans.pages.saved_files import load_csv_inputs
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sinks.tables import Table
from macrofeeds.workspace import Workspace

JOB = "csv_history_import"
CSV_BYTES_PER_TASK = 4 << 20
FILE_KEYS = ("path", "url")
VALUE_KEYS = ("feed", "day", "series", "target_year", "value_text")
DELIVERIES_SCHEMA = (
    "source_id long, path string, url string, delivery int, sha256 string"
)
VALUE_LOG_SCHEMA = (
    "source_id long, pos int, path string, url string, delivery int, row_pos int, feed string, "
    "day date, series string, target_year int, value_text string, repeat int"
)


def delivery_log_table(workspace: Workspace) -> Table:
    """Return the log of fully imported deliveries, numbered from 1 for each path."""
    return workspace.table(f"{JOB}/deliveries", DELIVERIES_SCHEMA)


def value_log_table(workspace: Workspace) -> Table:
    """Return the deduplicated log of imported values, with each one's first delivery and line."""
    return workspace.table(f"{JOB}/values", VALUE_LOG_SCHEMA)


def read_imported_rows(workspace: Workspace, history: CsvHistory) -> DataFrame:
    """Read a history's imported rows, adding `path`, `delivery`, `row_pos` and `day`."""
    join_keys = ["source_id", "pos"]
    log_df = (
        value_log_table(workspace)
        .read()
        .select(*join_keys, "path", "delivery", "row_pos", "day")
    )
    return (
        history.read(workspace).where(col("origin") == "import").join(log_df, join_keys)
    )


def _max_source_id(table: Table) -> int:
    return table.read().agg(zeroifnull(F.max("source_id"))).first()[0]


def _find_new_deliveries(
    files: DataFrame, delivery_log: DataFrame, last_source_id: int
) -> DataFrame:
    """Return the file versions to import, with the `DELIVERIES_SCHEMA` columns and `file_id`.

    These are versions not yet seen for their path, plus any earlier version that a path has
    reverted to. A reverted version keeps its delivery number and has no new values, but it may
    undo a revision.
    """
    version_keys = [*FILE_KEYS, "sha256"]
    file_window = Window.partitionBy(*FILE_KEYS)
    hashed_df = files.withColumn("sha256", sha2(concat_ws("", "sep", "content"), 256))
    known_versions = delivery_log.groupBy(*version_keys).agg(
        F.max("delivery").alias("delivery")
    )
    latest_versions = delivery_log.groupBy(*FILE_KEYS).agg(
        F.max("delivery").alias("n_known"),
        max_by("sha256", "source_id").alias("latest"),
    )
    is_new = isnull("delivery")
    is_current = col("last") == F.max("last").over(file_window)
    next_delivery = zeroifnull("n_known") + count_if(is_new).over(
        file_window.orderBy("file_id")
    )
    numbered_df = materialize(
        hashed_df.groupBy(*version_keys)
        .agg(F.min("file_id").alias("file_id"), F.max("file_id").alias("last"))
        .join(known_versions, version_keys, "left")
        .join(latest_versions, list(FILE_KEYS), "left")
        .withColumn("is_back", is_current & (col("sha256") != col("latest")))
        .where(is_new | col("is_back"))
        .select(
            *version_keys,
            "file_id",
            coalesce("delivery", next_delivery).cast("int").alias("delivery"),
        )
    )
    ranked_df = with_global_rank(numbered_df, [*FILE_KEYS, "file_id"], "source_id")
    return materialize(
        ranked_df.withColumn("source_id", col("source_id") + last_source_id)
    )


def _deduplicate_values(records: DataFrame, n_bytes: int) -> DataFrame:
    """Deduplicate values across deliveries, keeping the first `source_id` and its position.

    Each delivery mostly repeats the previous one. Duplicates share a file and day, so a single
    shuffle on those keys lets values be numbered and compared within each partition. `n_bytes` is
    the total size of the deliveries and is used to choose the partition count.
    """
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    partitioned_df = records.repartition(
        max(parallelism, n_bytes // CSV_BYTES_PER_TASK), "file_no", "day"
    )
    # Each window partition holds duplicates from one file, which fit in a single cell before parsing.
    duplicate_window = Window.partitionBy("file_no", *VALUE_KEYS, "source_id").orderBy(
        "pos"
    )
    first_position = [
        min_by(name, "source_id").alias(name) for name in ("pos", "row_pos")
    ]
    return (
        explode_record_values(partitioned_df)
        .fillna({"target_year": 0})
        .withColumn("repeat", row_number().over(duplicate_window))
        .groupBy("file_no", *VALUE_KEYS, "repeat")
        .agg(F.min("source_id").alias("source_id"), *first_position)
    )


def _append_levels(workspace: Workspace, log_df: DataFrame) -> None:
    levels = log_df.where(is_feed("reservoirs")).withColumnsRenamed(
        {"series": "subsystem", "value_text": "level_text"}
    )
    if not levels.isEmpty():
        formatted_df = levels.withColumn("day_text", date_format("day", "dd/MM/yyyy"))
        LEVEL_HISTORY.append(workspace, formatted_df, "import", "source_id")


def _append_forecasts(workspace: Workspace, log_df: DataFrame) -> None:
    forecasts = log_df.where(is_feed("fiscal_forecasts")).withColumnsRenamed(
        {"day": "release_date", "series": "topic"}
    )
    if not forecasts.isEmpty():
        FORECAST_HISTORY.append(workspace, forecasts, "import", "source_id")


def _upsert_readings(workspace: Workspace, values: DataFrame) -> DataFrame:
    """Insert new days, update imported ones, and return values that conflict with other origins.

    Seeded or captured readings may be later revisions than the file's, so they are not overwritten.
    """
    incoming_df = values.where(
        is_feed("pmi") & (col("series") == "actual")
    ).withColumnsRenamed({"day": "reading_day", "value": "actual"})
    current_df = load_current_readings(workspace)
    stored_df = current_df.select(
        *READING_KEYS, struct("actual", "origin").alias("stored")
    )
    changed_df = materialize(
        last_per_key(incoming_df, READING_KEYS, ["source_id", "pos"])
        .join(stored_df, list(READING_KEYS), "left")
        .where(isnull("stored") | ~col("actual").eqNullSafe(col("stored.actual")))
    )
    can_upsert = isnull("stored") | (col("stored.origin") == "import")
    if not changed_df.where(can_upsert).isEmpty():
        change_type = (
            when(isnull("stored"), "inserted").otherwise("updated").alias("change")
        )
        upserts_df = changed_df.where(can_upsert).select(
            *READING_KEYS, "actual", "source_id", change_type
        )
        tagged_df = upserts_df.withColumns(
            {"origin": lit("import"), "is_given": lit(False)}
        )
        unchanged_df = current_df.join(upserts_df, list(READING_KEYS), "left_anti")
        readings_table(workspace).replace(
            unchanged_df.unionByName(tagged_df, allowMissingColumns=True)
        )
    return changed_df.where(~can_upsert).withColumn(
        "reason", lit("differs_from_stored")
    )


def _join_deliveries(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    return lookup_join(df, deliveries.drop("sha256"), ["source_id"])


def _quarantine(
    workspace: Workspace,
    records: DataFrame,
    deliveries: DataFrame,
    conflicts: DataFrame,
) -> None:
    """Quarantine each rejected line once as 'path#row', and each file without values by path."""
    line_cols = ["file_id", concat_ws("#", "path", "row_pos").alias("url"), "reason"]
    invalid_df = _join_deliveries(
        records.dropna(subset=["feed", "row_pos", "reason"]), deliveries
    )
    line_rejects = invalid_df.select(*line_cols).union(conflicts.select(*line_cols))
    file_reason = when(count("reason") == count("*"), F.min("reason")).alias("reason")
    file_results = _join_deliveries(
        records.groupBy("source_id").agg(file_reason), deliveries
    )
    rejects = line_rejects.union(
        file_results.select("file_id", "path", "reason")
    ).dropna()
    unique_rejects = rejects.groupBy("url", "reason").agg(
        F.min("file_id").alias("file_id")
    )
    workspace.quarantine(
        JOB, as_rejects(unique_rejects, "csv_files"), keys=["input", "url", "reason"]
    )


def import_deliveries(workspace: Workspace, files: DataFrame) -> None:
    """Append the values in `files` that are not yet imported to their feeds' histories.

    `files` has the columns of the `csv_files` table plus each file's source `url`. Rows that share
    a path are successive versions of that file, in ID order. Unchanged files are not parsed.
    """
    spark = workspace.spark
    delivery_log = delivery_log_table(workspace)
    value_log = value_log_table(workspace)
    last_committed_id = _max_source_id(delivery_log)
    deliveries = _find_new_deliveries(
        files, delivery_log.read(), max(last_committed_id, _max_source_id(value_log))
    )
    contents = files.select("file_id", "sep", "content")
    # Use a numeric surrogate key for the file, since its path and URL are larger than the values.
    file_no = F.min("source_id").over(Window.partitionBy(*FILE_KEYS)).alias("file_no")
    new_files = materialize(
        join_large_columns(
            deliveries.select("file_id", "source_id", file_no), contents, "file_id"
        )
    )
    n_bytes = new_files.agg(zeroifnull(F.sum(octet_length("content")))).first()[0]
    records = materialize(validate_records(new_files, ["source_id", "file_no"]))
    value_log.append_new(
        _join_deliveries(_deduplicate_values(records, n_bytes), deliveries),
        [*FILE_KEYS, *VALUE_KEYS, "repeat"],
    )
    values = _join_deliveries(explode_record_values(records), deliveries)
    pending_df = value_log.read().where(col("source_id") > last_committed_id)
    in_parallel(
        spark,
        lambda: _append_levels(workspace, pending_df),
        lambda: _append_forecasts(workspace, pending_df),
        lambda: _quarantine(
            workspace, records, deliveries, _upsert_readings(workspace, values)
        ),
    )
    delivery_log.append(deliveries)


def csv_history_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    pattern: str = "*",
    urls: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import wide CSV files of levels, forecasts and indices into the stored histories.

    Files are read from the `csv_files` table or from `folder` and processed in path order. The
    feed is detected from the header. `urls` maps a file's path or name to its source URL, which
    defaults to the path.

    An unchanged file adds nothing, and a file that has grown adds only its new values. A changed
    value is appended after the old one. A changed index reading updates an imported reading, but
    is quarantined if it conflicts with a seeded or captured one. Returns all values in the files.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    files = load_csv_inputs(workspace, JOB, folder, pattern)
    path = col("path")
    path_variants = (path, regexp_replace(path, r"\Afile:", ""), last_piece(path))
    url = coalesce(
        *[map_values(variant, urls) for variant in path_variants if urls], path
    )
    import_deliveries(workspace, files.withColumn("url", url))
    location_cols = ["file_id", "row_pos", "col_pos", "path"]
    return explode_record_values(materialize(validate_records(files))).select(
        *location_cols, *VALUE_KEYS, "value"
    )


JOBS = (csv_history_import,)
