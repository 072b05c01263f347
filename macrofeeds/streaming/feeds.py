"""Streaming jobs that update history and snapshot tables from incoming captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, isnotnull, isnull, lit, when

from macrofeeds.operators.keyed import first_per_key
from macrofeeds.plans.feeds import open_interest, pmi
from macrofeeds.plans.feeds.collector import accepted, explode_outcome_rows
from macrofeeds.plans.feeds.fiscal_forecasts import parse_forecasts
from macrofeeds.plans.feeds.reservoirs import parse_levels
from macrofeeds.plans.histories.stored import (
    FORECAST_KEYS,
    FORECAST_HISTORY,
    entry_order,
    streamed_levels_table,
    streamed_readings_table,
)
from macrofeeds.session import materialize
from macrofeeds.sources.tables import CAPTURE_ORDER
from macrofeeds.streaming.runner import ingest_captures
from macrofeeds.workspace import Workspace

SNAPSHOTS_SCHEMA = (
    "url string, doc_id long, fetched_at timestamp_ntz, layout int, "
    "rows array<struct<release_date:date,pos:int,participant:string,buy:long,sell:long>>"
)


def stream_reservoir_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate reservoir levels by source, day and subsystem, keeping the lowest `doc_id`."""
    workspace = Workspace(spark, data_dir, out_dir)
    job = "stream_reservoir_history"
    history = streamed_levels_table(workspace)
    keys = history.keys

    def write_batch(outcomes: DataFrame) -> None:
        deduped = first_per_key(
            explode_outcome_rows(outcomes).select(*keys, "level", "doc_id"),
            keys,
            ["doc_id"],
        )
        ranked = materialize(deduped.withColumn("precedence", bitwise_not("doc_id")))
        history.append(history.newer(ranked, rising="day"))

    ingest_captures(
        workspace, job, "reservoirs", parse_levels, write_batch, files_per_batch
    )
    return history.read().drop("precedence")


def stream_forecast_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append forecasts from incoming pages to the stored history, deduplicating releases.

    A forecast is appended if it is new or reappears in a capture with a lower ID. Returns the first
    entry for each forecast; `doc_id` is null if that entry came from the seed history or an import.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job = "stream_forecast_history"
    FORECAST_HISTORY.start(workspace)

    def write_batch(outcomes: DataFrame) -> None:
        forecasts = explode_outcome_rows(outcomes).select(
            *FORECAST_KEYS, "value_text", "doc_id", "pos"
        )
        deduped = materialize(
            first_per_key(forecasts, FORECAST_KEYS, ["doc_id", "pos"])
        )
        joined = deduped.join(
            FORECAST_HISTORY.first_entries(workspace, deduped),
            list(FORECAST_KEYS),
            "left",
        )
        incoming_order = entry_order(lit("stream"), col("doc_id"), col("pos"))
        stored_order_col = "entry_order"
        new_entries = joined.where(
            isnull(stored_order_col) | (incoming_order < col(stored_order_col))
        )
        FORECAST_HISTORY.extend(workspace, new_entries, "stream", "doc_id")

    ingest_captures(
        workspace,
        job,
        "fiscal_forecasts",
        parse_forecasts,
        write_batch,
        files_per_batch,
    )
    doc_id = when(~col("origin").isin("history", "import"), col("source_id"))
    return FORECAST_HISTORY.keyed(workspace).select(
        *FORECAST_KEYS, "value_text", doc_id.alias("doc_id")
    )


def stream_pmi_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest value of each PMI reading. Late captures never overwrite newer revisions."""
    workspace = Workspace(spark, data_dir, out_dir)
    job = "stream_pmi_latest"
    readings = streamed_readings_table(workspace)

    def write_batch(outcomes: DataFrame) -> None:
        readings.upsert(pmi.get_latest_readings(outcomes))

    ingest_captures(
        workspace, job, "pmi", pmi.parse_readings, write_batch, files_per_batch
    )
    return readings.read()


def _parse_with_layout_fallback(captures: DataFrame) -> DataFrame:
    """Parse each capture with the first layout that accepts it.

    If both layouts reject a capture, the first layout's rejection is returned.
    """
    tables = open_interest.parse_dollar_tables(captures)
    primary, fallback = (
        layout.outcomes(tables).withColumn("layout", lit(layout_id))
        for layout_id, layout in (
            (1, open_interest.FIRST_LAYOUT),
            (2, open_interest.SECOND_LAYOUT),
        )
    )
    candidates = primary.union(fallback).withColumn("rejected", isnotnull("reason"))
    return first_per_key(candidates, ["doc_id"], ["rejected", "layout"]).drop(
        "rejected"
    )


def stream_open_interest_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest dollar-futures positions per source, supporting both page layouts.

    Each snapshot is stored as a single row, so it is replaced atomically. Older or invalid data
    never overwrites it.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job = "stream_open_interest_snapshot"
    snapshots = workspace.keyed_table(
        f"{job}/snapshots", SNAPSHOTS_SCHEMA, ["url"], CAPTURE_ORDER
    )

    def write_batch(outcomes: DataFrame) -> None:
        snapshots.upsert(accepted(outcomes))

    ingest_captures(
        workspace,
        job,
        "open_interest",
        _parse_with_layout_fallback,
        write_batch,
        files_per_batch,
    )
    return explode_outcome_rows(snapshots.read()).drop("fetched_at")


JOBS = (
    stream_reservoir_history,
    stream_forecast_history,
    stream_pmi_latest,
    stream_open_interest_snapshot,
)
