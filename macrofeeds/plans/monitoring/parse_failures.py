"""Detect sources that respond successfully but return pages their jobs cannot parse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    nullif,
    struct,
    to_date,
    when,
)

from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.keyed import IdBitmapFilter
from macrofeeds.plans.feeds.collector import register_shared_scan
from macrofeeds.plans.feeds.daily_run import COLLECTORS
from macrofeeds.plans.monitoring.validation import with_verdict
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sources.tables import CAPTURE_ORDER
from macrofeeds.workspace import Workspace

SOURCE_KEYS = ("job", "url")


def find_failure_streaks(responses: DataFrame) -> DataFrame:
    """Return streaks of days on which all responses per `job` and `url` have a reject `reason`."""
    is_good = col("good")
    failed_day = when(~col("good"), col("day"))
    prior_days_window = (
        Window.partitionBy(*SOURCE_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        responses.groupBy(*SOURCE_KEYS, to_date("fetched_at").alias("day"))
        .agg(
            bool_or(isnull("reason")).alias("good"),
            count("*").alias("n_answers"),
            F.min(struct(*CAPTURE_ORDER, "reason")).alias("oldest"),
        )
        # Gaps and islands: a streak and its recovery day share the same count of prior good days.
        .withColumn("stretch", count_if(is_good).over(prior_days_window))
        .groupBy(*SOURCE_KEYS, "stretch")
        .agg(
            F.min(failed_day).alias("from_day"),
            F.max(failed_day).alias("to_day"),
            count(failed_day).cast("int").alias("n_days"),
            F.sum(when(~is_good, col("n_answers"))).alias("n_rejected"),
            F.min(when(is_good, col("day"))).alias("recovered_on"),
            F.min("oldest").doc_id.alias("first_doc_id"),
            F.min("oldest").reason.alias("detail"),
        )
        .where(col("n_days") > 0)
        .drop("stretch")
    )


def source_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of days on which a source responds but a job rejects every response.

    Days without a successful response neither count toward a streak nor end it. `reason` and
    `detail` describe the streak's earliest capture: `reason` is the validation failure if the body
    is malformed and 'unexpected_content' otherwise, and `detail` is the job's own reject reason.
    """
    workspace = Workspace(spark, data_dir)
    register_shared_scan(workspace, COLLECTORS.values())
    outcomes = in_parallel(
        spark, *[partial(job.outcomes, workspace) for job in COLLECTORS.values()]
    )
    responses = [
        df.where(is_http_ok()).select(
            lit(job).alias("job"), "url", *CAPTURE_ORDER, "reason"
        )
        for job, df in zip(COLLECTORS, outcomes)
    ]
    streaks = materialize(find_failure_streaks(reduce(DataFrame.union, responses)))
    first_id_filter = IdBitmapFilter(
        streaks.select(col("first_doc_id").alias("doc_id")), "doc_id"
    )
    reason = coalesce(nullif("verdict", lit("ok")), lit("unexpected_content"))
    reasons = (
        with_verdict(first_id_filter.candidates(workspace.read("captures")))
        .select(col("doc_id").alias("first_doc_id"), reason.alias("reason"))
        .distinct()
    )
    streaks_with_reasons = streaks.join(reasons, "first_doc_id")
    return streaks_with_reasons.select(
        *streaks.drop("detail").columns, "reason", "detail"
    )


JOBS = (source_parse_failures,)
