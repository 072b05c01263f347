"""Hydro reservoir levels, parsed from the grid operator's JSON list of dams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, struct, transform

from macrofeeds.functions.arrays import (
    has_no_nulls,
    deduplicate_keep_last,
    add_positions,
    select_by_positions,
)
from macrofeeds.functions.dates import leading_iso_date
from macrofeeds.functions.text import header_name
from macrofeeds.operators.json_documents import record_list_checks, with_parsed_json
from macrofeeds.plans.feeds.collector import (
    Collector,
    parse_and_quarantine,
    validate_captures,
    filter_by_feed,
    deduplicate_captures,
    explode_outcome_rows,
)
from macrofeeds.plans.histories.stored import LEVEL_HISTORY, format_level_columns
from macrofeeds.workspace import Workspace

# The record schema, and the 0-based indices of the records that represent the four subsystems.
FIELDS = {
    "Data": "string",
    "Subsistema": "string",
    "SubsistemaValorUtil": "double",
    "Represa": "string",
    "RepresaCota": "double",
}
SUBSYSTEM_RECORDS = (19, 7, 3, 1)


def _parse_responses(captures: DataFrame) -> DataFrame:
    return with_parsed_json(filter_by_feed(captures, "reservoirs"), "body", FIELDS)


def parse_levels(captures: DataFrame) -> DataFrame:
    """Parse each capture's subsystem levels, dated by its first record. All four must be valid."""

    def parse_level(record: Column) -> Column:
        return struct(
            col("day"),
            header_name(record.Subsistema).alias("subsystem"),
            record.SubsistemaValorUtil.alias("level"),
        )

    records = col("json.value")
    levels = col("levels")
    responses = (
        _parse_responses(captures)
        .withColumn("day", leading_iso_date(get(records, 0).Data))
        .withColumn(
            "levels",
            transform(select_by_positions(records, SUBSYSTEM_RECORDS), parse_level),
        )
    )
    checks = record_list_checks() | {
        "no_date": isnotnull("day"),
        "no_subsystem": has_no_nulls(levels.subsystem),
        "unreadable_level": has_no_nulls(levels.level),
    }
    return deduplicate_captures(
        validate_captures(responses, deduplicate_keep_last(levels, "subsystem"), checks)
    )


def _publish_levels(outcomes: DataFrame, space: Workspace, _job: str) -> DataFrame:
    return LEVEL_HISTORY.append(
        space, format_level_columns(explode_outcome_rows(outcomes)), "capture", "doc_id"
    )


RESERVOIR_LEVELS = Collector("reservoir_levels", parse_levels, _publish_levels)


def reservoir_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each response's four subsystem levels to the CSV history and return the full history.

    Dates are not deduplicated: a date already stored by another capture is appended again.
    """
    return RESERVOIR_LEVELS.run(Workspace(spark, data_dir, out_dir))


def _parse_records(captures: DataFrame) -> DataFrame:
    def parse_record(record: Column) -> Column:
        return struct(
            leading_iso_date(record.Data).alias("day"),
            record.Subsistema.alias("subsystem"),
            record.SubsistemaValorUtil.alias("level"),
            record.Represa.alias("dam"),
            record.RepresaCota.alias("dam_level"),
        )

    records = add_positions(transform("json.value", parse_record))
    return deduplicate_captures(
        validate_captures(_parse_responses(captures), records, record_list_checks())
    )


def reservoir_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each response's typed records with their positions. Only invalid fields are nulled."""
    records = parse_and_quarantine(
        Workspace(spark, data_dir, out_dir), "reservoir_records", _parse_records
    )
    return records.select(
        "doc_id", "url", "pos", "day", "subsystem", "level", "dam", "dam_level"
    )


JOBS = (reservoir_levels, reservoir_records)
