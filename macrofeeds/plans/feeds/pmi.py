"""Purchasing managers' indices (PMI), parsed from chart responses with recent and revised readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
    to_date,
    transform,
    when,
)

from macrofeeds.functions.arrays import add_positions
from macrofeeds.functions.dates import epoch_day
from macrofeeds.functions.text import map_values
from macrofeeds.functions.urls import last_piece
from macrofeeds.operators.calendar import forward_fill_daily
from macrofeeds.operators.json_documents import record_list_checks, with_parsed_json
from macrofeeds.operators.keyed import last_per_key
from macrofeeds.operators.sequences import SlicedWindow
from macrofeeds.plans.feeds.collector import (
    Collector,
    validate_captures,
    get_latest_accepted,
    filter_by_feed,
    deduplicate_captures,
    explode_outcome_rows,
)
from macrofeeds.plans.histories.stored import (
    READING_KEYS,
    load_current_readings,
    readings_table,
)
from macrofeeds.sinks.exports import write_csv_snapshots
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.tables import CAPTURE_ORDER, read_table
from macrofeeds.workspace import Workspace

# Maps the publisher's index codes to the stored series names.
SERIES_BY_CODE = {
    "829": "pmi_industrial",
    "1062": "pmi_servicos",
    "173": "pmi_industrial_ism",
    "176": "pmi_ism_nao_manufatura",
    "594": "china_pmi_industrial",
    "831": "china_pmi_nao_manufatura",
}
UNKNOWN_SERIES = "tipo_pmi_desconhecido"
FIELDS = {"timestamp": "long", "actual": "double"}


def series_name(url: Column) -> Column:
    """Return the series name for a URL ending in '/{code}.json'."""
    code = regexp_replace(last_piece(url), r"\.json\z", "")
    return coalesce(map_values(code, SERIES_BY_CODE), lit(UNKNOWN_SERIES))


def parse_readings(captures: DataFrame) -> DataFrame:
    """Parse each capture's dates and values in source order. Unparseable fields become null."""

    def parse_reading(record: Column) -> Column:
        day = epoch_day(record.timestamp)
        return struct(day.alias("reading_day"), record.actual.alias("actual"))

    responses = with_parsed_json(
        filter_by_feed(captures, "pmi"), "body", FIELDS, member="attr"
    )
    readings = add_positions(transform("json.value", parse_reading))
    return deduplicate_captures(
        validate_captures(responses, readings, record_list_checks())
    )


def extract_readings(outcomes: DataFrame) -> DataFrame:
    """Return the readings with a non-null date and value. A higher `pos` takes precedence."""
    return (
        explode_outcome_rows(outcomes)
        .select(*READING_KEYS, *CAPTURE_ORDER, "pos", "actual")
        .dropna()
    )


def get_latest_readings(outcomes: DataFrame) -> DataFrame:
    """Return each reading from the latest capture that contains it."""
    return last_per_key(
        extract_readings(outcomes), READING_KEYS, [*CAPTURE_ORDER, "pos"]
    ).drop("pos")


def _publish_series(outcomes: DataFrame, space: Workspace, job: str) -> DataFrame:
    with_series = outcomes.withColumn("series", series_name(col("url")))
    write_csv_snapshots(
        explode_outcome_rows(get_latest_accepted(with_series)),
        space.path(f"{job}/readings"),
        [col("reading_day").alias("timestamp"), "actual"],
        folders=("series", "source"),
    )
    return explode_outcome_rows(with_series).select(
        "doc_id", "url", "pos", "series", col("reading_day").alias("day"), "actual"
    )


PMI_SERIES = Collector("pmi_series", parse_readings, _publish_series)


def pmi_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the unfiltered readings of every captured response, with their date and series name.

    Each source's CSV file is refreshed from its latest accepted capture.
    """
    return PMI_SERIES.run(Workspace(spark, data_dir, out_dir))


def _upsert_history(outcomes: DataFrame, space: Workspace, _job: str) -> DataFrame:
    updates = get_latest_readings(outcomes).withColumns(
        {"origin": lit("capture"), "source_id": col("doc_id")}
    )
    # Struct comparison orders versions by fetch time, then ID; a null fetch time sorts as oldest.
    version = struct("fetched_at", "source_id", "origin", "actual")
    merged = (
        load_current_readings(space)
        .select(*READING_KEYS, "is_given", version.alias("stored"))
        .join(
            updates.select(*READING_KEYS, version.alias("captured")),
            list(READING_KEYS),
            "full",
        )
        .withColumn("newest", greatest("stored", "captured"))
        .select(
            *READING_KEYS,
            "newest.*",
            col("is_given").eqNullSafe(True).alias("is_given"),
            when(isnull("stored"), "inserted")
            .when(~col("newest.actual").eqNullSafe(col("stored.actual")), "updated")
            .otherwise("kept")
            .alias("change"),
        )
    )
    table = readings_table(space)
    table.replace(merged)
    return table.read().select(*READING_KEYS, "actual", "change")


def _upsert_rejects(outcomes: DataFrame, space: Workspace) -> DataFrame:
    reject_reason = when(isnull("reading_day"), "no_date")
    history = space.read_optional("pmi_history").withColumn("reason", reject_reason)
    return as_rejects(outcomes, "captures").union(as_rejects(history, "pmi_history"))


PMI_HISTORY = Collector(
    "pmi_history_upsert", parse_readings, _upsert_history, rejects=_upsert_rejects
)


def pmi_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert captured readings into the history: insert new dates, update revisions, keep the rest.

    The first run is seeded from `pmi_history`; later runs start from the previous run's table. A
    late-arriving capture never overwrites a newer revision.
    """
    return PMI_HISTORY.run(Workspace(spark, data_dir, out_dir))


def pmi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's first published value, latest value and revision count."""
    readings = extract_readings(parse_readings(read_table(spark, data_dir, "captures")))
    vintages = last_per_key(readings, ["doc_id", "reading_day"], ["pos"]).drop("pos")
    is_revised = col("actual") != col("previous.actual")
    capture_order = struct(*CAPTURE_ORDER)
    return (
        SlicedWindow(READING_KEYS, CAPTURE_ORDER)
        .with_previous(vintages, "actual")
        .groupBy(*READING_KEYS)
        .agg(
            count("*").alias("n_captures"),
            min_by("actual", capture_order).alias("first_actual"),
            F.min("fetched_at").alias("first_seen"),
            max_by("actual", capture_order).alias("last_actual"),
            count_if(is_revised).alias("n_revisions"),
            F.max(when(is_revised, col("fetched_at"))).alias("last_revised"),
        )
    )


def pmi_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's latest reading as of the end of each day, ignoring later revisions."""
    known_readings = (
        extract_readings(parse_readings(read_table(spark, data_dir, "captures")))
        .withColumn("as_of", to_date("fetched_at"))
        .where(col("reading_day") <= col("as_of"))
    )
    latest_per_day = last_per_key(
        known_readings, ["url", "as_of"], [*CAPTURE_ORDER, "reading_day", "pos"]
    )
    return forward_fill_daily(latest_per_day, ["url"], "as_of").select(
        "url", "as_of", "doc_id", "reading_day", "actual", "age_days"
    )


JOBS = (pmi_series, pmi_history_upsert, pmi_revisions, pmi_point_in_time)
