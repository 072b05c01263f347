"""Streaming jobs that derive feed health metrics and change events from incoming captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    to_date,
    when,
    zeroifnull,
)

from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.keyed import lookup_join, filter_to_range
from macrofeeds.operators.sequences import SlicedWindow, max_before, sum_before
from macrofeeds.plans.monitoring.polling import has_content
from macrofeeds.session import materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.tables import stream_table
from macrofeeds.streaming.runner import run_available_now
from macrofeeds.workspace import Workspace

POLLS_SCHEMA = "doc_id long, feed string, day date, fetched_at timestamp_ntz, status int, n_bytes int"
HEALTH_SCHEMA = (
    "feed string, day date, n_captures long, n_ok long, n_no_response long, n_bad_status long, "
    "n_bytes long, last_ok_at timestamp_ntz"
)
CONTENTS_SCHEMA = (
    "url string, doc_id long, fetched_at timestamp_ntz, sha256 string, turn long"
)
SOURCE_STATE_SCHEMA = f"{CONTENTS_SCHEMA}, change_no int"
SEQUENCED_SCHEMA = f"{SOURCE_STATE_SCHEMA}, previous_sha256 string"
ARRIVAL_SEQUENCES = SlicedWindow(["url"], ["doc_id"])


def _aggregate_feed_health(polls: DataFrame) -> DataFrame:
    return polls.groupBy("feed", "day").agg(
        count("*").alias("n_captures"),
        count_if(is_http_ok()).alias("n_ok"),
        count_if(isnull("status")).alias("n_no_response"),
        count_if(col("status") != 200).alias("n_bad_status"),
        zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
        F.max(when(is_http_ok(), col("fetched_at"))).alias("last_ok_at"),
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count polls, failures and bytes per feed and fetch day, including late-arriving captures.

    The days affected by a micro-batch are recomputed from a deduplicated log of capture metadata.
    Counts never decrease, so the row with the highest `n_captures` is the current one.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job = "stream_feed_health"
    polls = workspace.table(f"{job}/polls", POLLS_SCHEMA)
    health = workspace.keyed_table(
        f"{job}/counts", HEALTH_SCHEMA, ["feed", "day"], ["n_captures"]
    )

    def write_batch(batch: DataFrame) -> None:
        new_polls = materialize(batch.distinct())
        polls.append_new(new_polls, ["doc_id"], rising="doc_id")
        affected_keys = new_polls.select("feed", "day").distinct()
        polls_in_range = filter_to_range(polls.read(), new_polls, "day")
        health.upsert(
            _aggregate_feed_health(
                lookup_join(polls_in_range, affected_keys, ["feed", "day"], "left_semi")
            )
        )

    poll_stream = stream_table(spark, data_dir, "captures", files_per_batch).select(
        "doc_id",
        coalesce("feed", lit("unknown")).alias("feed"),
        to_date("fetched_at").alias("day"),
        "fetched_at",
        "status",
        when(is_http_ok(), octet_length("body")).alias("n_bytes"),
    )
    run_available_now(workspace, job, poll_stream, write_batch)
    return health.read()


def _number_content_changes(
    new_captures: DataFrame, source_state: DataFrame
) -> DataFrame:
    """Add `change_no` and `previous_sha256` to new captures, dropping stale ones.

    A capture is stale if one with the same URL and a lower ID was fetched later. `source_state`
    holds the latest non-stale capture per URL, which seeds that URL's sequence.
    """
    seed_rows = source_state.join(new_captures.select("url").distinct(), "url")
    sliced = ARRIVAL_SEQUENCES.cut_by_size(
        seed_rows.unionByName(new_captures, allowMissingColumns=True)
    )
    non_stale = materialize(
        ARRIVAL_SEQUENCES.scan(sliced, newest=max_before(col("fetched_at"))).where(
            isnull("newest") | (col("fetched_at") >= col("newest"))
        )
    )
    has_changed = ~col("sha256").eqNullSafe(col("previous.sha256"))
    with_changes = materialize(
        ARRIVAL_SEQUENCES.scan(
            non_stale, previous=ARRIVAL_SEQUENCES.previous("sha256")
        ).withColumn("changes", coalesce("change_no", has_changed.cast("int")))
    )
    return (
        ARRIVAL_SEQUENCES.scan(with_changes, earlier=sum_before(col("changes")))
        .where(isnull("change_no"))
        .select(
            *new_captures.columns,
            (col("earlier") + col("changes")).cast("int").alias("change_no"),
            col("previous.sha256").alias("previous_sha256"),
        )
    )


def stream_content_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append a change event whenever a source's content changes.

    A capture is ignored if one from the same source with a lower ID was fetched later.
    Micro-batches only log content hashes. All captures logged in a run share a run number (`turn`)
    and are then processed together in ID order, so file order and batching do not affect the
    result. Events are never retracted: a capture that arrives after an earlier run has accepted a
    higher ID for its source is quarantined as 'out_of_order'.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job = "stream_content_changes"
    hash_log = workspace.table(f"{job}/contents", CONTENTS_SCHEMA)
    sequenced = workspace.table(f"{job}/sequenced", SEQUENCED_SCHEMA)
    source_state = workspace.keyed_table(
        f"{job}/sources", SOURCE_STATE_SCHEMA, ["url"], ["doc_id"]
    )
    run_number = sequenced.read().agg(zeroifnull(F.max("turn")) + 1).first()[0]

    hash_stream = (
        stream_table(spark, data_dir, "captures", files_per_batch)
        .where(has_content())
        .select("url", "doc_id", "fetched_at", sha2("body", 256).alias("sha256"))
        .withColumn("turn", lit(run_number).cast("long"))
    )
    run_available_now(workspace, job, hash_stream, hash_log.append)

    run_captures = hash_log.read().where(col("turn") == run_number)
    new_captures = materialize(
        sequenced.lacking(run_captures.distinct(), ["doc_id"], rising="doc_id")
    )
    if not new_captures.isEmpty():
        # The source state lags one run behind, so that each run commits in a single write.
        source_state.upsert(
            sequenced.read()
            .where(col("turn") == run_number - 1)
            .dropna(subset="change_no")
        )
        high_water_marks = source_state.read().select(
            "url", col("doc_id").alias("passed_id")
        )
        reason = when(col("doc_id") < col("passed_id"), "out_of_order")
        validated = lookup_join(new_captures, high_water_marks, ["url"]).withColumn(
            "reason", reason
        )
        workspace.quarantine(job, as_rejects(validated, "captures"))
        in_order = validated.where(isnull("reason")).select(*new_captures.columns)
        numbered = _number_content_changes(in_order, source_state.read())
        sequenced.append(new_captures.join(numbered, new_captures.columns, "left"))

    is_change = isnotnull("change_no") & ~col("sha256").eqNullSafe(
        col("previous_sha256")
    )
    events = sequenced.read().where(is_change)
    return events.select(
        "url", "change_no", "doc_id", "fetched_at", "sha256", "previous_sha256"
    )


JOBS = (stream_feed_health, stream_content_changes)
