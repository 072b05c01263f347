"""Validate raw source responses before downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    flatten,
    inline,
    isnotnull,
    lit,
    when,
)

from macrofeeds.functions.text import is_blank, map_values
from macrofeeds.functions.verdicts import (
    first_failed_check,
    http_status_checks,
    is_http_ok,
)
from macrofeeds.operators.json_documents import is_valid_json, with_json_types
from macrofeeds.operators.keyed import deduplicate_new_rows
from macrofeeds.plans.feeds.collector import deduplicate_captures
from macrofeeds.sources.tables import SCHEMAS, read_table
from macrofeeds.workspace import Workspace

# Maps each JSON feed to the top-level key that holds its records, or "" for the root itself.
JSON_FEEDS = {"reservoirs": "", "pmi": "attr"}
VALIDATED_SCHEMA = (
    SCHEMAS["captures"] + ", verdict string, has_feed boolean, table string"
)


def with_verdict(captures: DataFrame) -> DataFrame:
    """Add a `verdict` column with each capture's first failed pre-parsing check, or 'ok'."""
    is_json_feed = col("feed").isin(*JSON_FEEDS)
    failed_check = first_failed_check(
        http_status_checks()
        | {
            "no_feed": isnotnull("feed"),
            "empty_body": ~is_blank(col("body")),
            "bad_json": ~is_json_feed | is_valid_json(col("body")),
            "cut_html": is_json_feed | col("body").rlike("(?i)</html>"),
        }
    )
    return captures.withColumn("verdict", coalesce(failed_check, lit("ok")))


def capture_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split raw captures into valid ones, partitioned by feed, and rejects with their verdict.

    Both tables are partitions of a single write, so each capture lands in exactly one of them.
    Reruns validate and append only new captures, and only duplicate deliveries are shuffled.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    output_table = workspace.body_table(
        "capture_quarantine/captures", VALIDATED_SCHEMA, split_by=["table", "feed"]
    )
    validated = with_verdict(
        deduplicate_new_rows(workspace.read("captures"), output_table.read(), "doc_id")
    )
    table_name = when(col("verdict") == "ok", "usable").otherwise("rejects")
    # Partition paths cannot distinguish an empty feed from null, so `has_feed` records which it is.
    output_table.append(
        validated.withColumns({"table": table_name, "has_feed": isnotnull("feed")})
    )
    feed = when(col("has_feed"), coalesce("feed", lit("")))
    return output_table.read().select("doc_id", feed.alias("feed"), "url", "verdict")


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each JSON source's observed fields and types, and when they appeared."""
    feed = col("feed")
    captures = read_table(spark, data_dir, "captures").where(
        is_http_ok() & feed.isin(*JSON_FEEDS)
    )
    responses = with_json_types(captures, "body", map_values(feed, JSON_FEEDS))
    members = flatten(array_compact("json.value"))
    field_keys = ["feed", "url", "field", "json_type"]
    return (
        deduplicate_captures(
            responses.select(
                "doc_id", "feed", "url", "fetched_at", members.alias("members")
            )
        )
        .select("*", inline("members").alias("field", "json_type"))
        .groupBy(*field_keys, "doc_id", "fetched_at")
        .count()
        .groupBy(*field_keys)
        .agg(
            F.sum("count").alias("n_records"),
            count("*").alias("n_captures"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


JOBS = (capture_quarantine, json_field_drift)
