"""Two-year forecasts from fiscal institutes, parsed by CSS class from a grid of `div` elements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    date_format,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    zip_with,
)

from macrofeeds.functions.arrays import trim_and_drop_blanks, pairs, drop_first
from macrofeeds.functions.dates import first_date, four_digit_year
from macrofeeds.operators.keyed import first_per_key
from macrofeeds.operators.selectors import ByTag, Elements
from macrofeeds.plans.feeds.collector import (
    CAPTURE_COLUMNS,
    Collector,
    FeedSelectors,
    validate_captures,
    get_latest_accepted,
    deduplicate_captures,
    explode_outcome_rows,
)
from macrofeeds.plans.histories.stored import FORECAST_KEYS, FORECAST_HISTORY
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.exports import csv_line, write_lines
from macrofeeds.sources.tables import CAPTURE_ORDER
from macrofeeds.workspace import Workspace

# CSS class selectors for the page's topics, values and release note.
TOPICS = Elements(ByTag("div", "col-xs-8 linha-simples-titulo"), plain=True)
VALUES = Elements(ByTag("div", "col-xs-1 linha-simples-dado"), plain=True)
RELEASE_NOTE = Elements(ByTag("ul", "projecoes-ul-linha"), plain=True)
FORECAST_SELECTORS = FeedSelectors(
    "fiscal_forecasts", topics=TOPICS, values=VALUES, notes=RELEASE_NOTE
)


def release_date(notes: Column) -> Column:
    """Extract the date from the first non-blank release note."""
    return first_date(get(trim_and_drop_blanks(notes.text), 0))


def parse_forecasts(captures: DataFrame) -> DataFrame:
    """Parse each capture's forecasts into one row per topic and year.

    Values are matched to topics by position only, so a page with a missing or extra value is
    rejected to avoid misaligning them.
    """
    grids = (
        FORECAST_SELECTORS.of(captures)
        .select(
            *CAPTURE_COLUMNS,
            release_date(col("notes")).alias("release_date"),
            trim_and_drop_blanks(col("topics.text")).alias("topics"),
            trim_and_drop_blanks(col("values.text")).alias("values"),
        )
        .withColumn("years", transform(F.slice("values", 1, 2), four_digit_year))
    )

    def build_topic_rows(values: Column, pos: Column) -> Column:
        return zip_with(
            "years",
            values,
            lambda year, value: struct(
                col("release_date"),
                pos.alias("pos"),
                get("topics", pos).alias("topic"),
                year.alias("target_year"),
                value.alias("value_text"),
            ),
        )

    rows = flatten(transform(pairs(drop_first(col("values"), 2)), build_topic_rows))
    checks = {
        "no_release_date": isnotnull("release_date"),
        "no_table": array_size("topics") > 0,
        "unreadable_year": get("years", 0) != get("years", 1),
        "wrong_value_count": array_size("values") == 2 * (array_size("topics") + 1),
    }
    return deduplicate_captures(validate_captures(grids, rows, checks))


def _publish_vintages(outcomes: DataFrame, space: Workspace, job: str) -> DataFrame:
    vintage = date_format(get("rows", 0).release_date, "yyyyMMdd")
    releases = outcomes.withColumn("vintage", vintage)
    years = F.slice("rows.target_year", 1, 2).cast("array<string>")
    header = concat(lit(["Data", "Topics"]), years)
    records = transform(
        pairs(col("rows")),
        lambda pair: concat(
            array(pair[0].release_date.cast("string"), pair[0].topic), pair.value_text
        ),
    )
    csv_lines = transform(concat(array(header), records), csv_line)
    write_lines(
        get_latest_accepted(releases, ["url", "vintage"]).select(
            "url", "vintage", posexplode(csv_lines).alias("line_no", "line")
        ),
        space.path(f"{job}/vintages"),
        folders=("source", "vintage"),
    )
    return explode_outcome_rows(outcomes).select(
        "doc_id",
        "url",
        "release_date",
        "pos",
        "topic",
        col("target_year").alias("year"),
        col("value_text").alias("value"),
    )


def _publish_history(outcomes: DataFrame, space: Workspace, _job: str) -> DataFrame:
    return FORECAST_HISTORY.append(
        space, explode_outcome_rows(outcomes), "capture", "doc_id"
    )


def _publish_new_keys(outcomes: DataFrame, space: Workspace, _job: str) -> DataFrame:
    forecasts = explode_outcome_rows(outcomes).select(
        *FORECAST_KEYS, "value_text", *CAPTURE_ORDER, "pos"
    )
    existing_rows = FORECAST_HISTORY.first_entries(space, forecasts)
    earliest_rows = first_per_key(
        forecasts, FORECAST_KEYS, [*CAPTURE_ORDER, "pos"]
    ).drop("fetched_at")
    new_rows, _ = in_parallel(
        space.spark,
        lambda: materialize(
            earliest_rows.join(existing_rows, list(FORECAST_KEYS), "left_anti")
        ),
        lambda: FORECAST_HISTORY.start(space),
    )
    FORECAST_HISTORY.extend(space, new_rows, "backfill", "doc_id")
    return new_rows.drop("pos")


FISCAL_FORECASTS = Collector(
    "fiscal_forecasts", parse_forecasts, _publish_vintages, FORECAST_SELECTORS
)
FISCAL_FORECAST_HISTORY = Collector(
    "fiscal_forecast_history", parse_forecasts, _publish_history, FORECAST_SELECTORS
)
FORECAST_BACKFILL = Collector(
    "forecast_append_once", parse_forecasts, _publish_new_keys, FORECAST_SELECTORS
)


def fiscal_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every captured page's forecasts by topic and year, with values kept as strings.

    Each release's latest accepted capture is written as a wide CSV file under its release date.
    """
    return FISCAL_FORECASTS.run(Workspace(spark, data_dir, out_dir))


def fiscal_forecast_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every captured page's forecasts to the CSV history and return the full history.

    Releases are not deduplicated: one already stored from another capture is appended again.
    """
    return FISCAL_FORECAST_HISTORY.run(Workspace(spark, data_dir, out_dir))


def forecast_append_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill captured forecasts that are missing from the history, and return the added rows.

    Each value comes from the earliest capture that contains it. Rerunning adds no rows.
    """
    return FORECAST_BACKFILL.run(Workspace(spark, data_dir, out_dir))


JOBS = (fiscal_forecasts, fiscal_forecast_history, forecast_append_once)
