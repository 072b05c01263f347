"""End-to-end maintenance of the forecast history, with row count reconciliation per release."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from macrofeeds.plans.feeds.fiscal_forecasts import (
    FISCAL_FORECAST_HISTORY,
    FORECAST_BACKFILL,
)
from macrofeeds.plans.histories.forecasts import forecast_revisions
from macrofeeds.plans.histories.stored import FORECAST_HISTORY
from macrofeeds.streaming.feeds import stream_forecast_history
from macrofeeds.workspace import Workspace

RELEASE_KEYS = ("url", "release_date")
RECONCILIATION_SCHEMA = (
    "url string, release_date date, n_given long, n_backfilled long, n_appended long, "
    "n_removed long, n_kept long, n_conflicts long, n_forecasts long, n_raised long, n_lowered long"
)


def _select_release_counts(df: DataFrame, **counts: Column) -> DataFrame:
    return df.select(
        *RELEASE_KEYS, *[expr.cast("long").alias(name) for name, expr in counts.items()]
    )


def forecast_history_upkeep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill, extend, compact and stream the forecast history, and reconcile counts per release.

    `n_given + n_backfilled + n_appended - n_removed` equals `n_kept`. Of those rows, `n_forecasts`
    are numeric, and `n_raised` and `n_lowered` count revisions to the previous release.

    Each count is read from the history after the corresponding step and is cumulative over all
    runs into `out_dir`, because compacted rows retain the counts of their duplicates. Restarting an
    interrupted run therefore gives the same counts. Previously imported or streamed rows count as
    appended.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    n_copies, n_given, n_backfilled = map(col, ("n_copies", "n_given", "n_backfilled"))
    step_counts = []

    def record_counts(**counts: Column) -> None:
        step_counts.append(
            _select_release_counts(FORECAST_HISTORY.read(workspace), **counts)
        )

    FORECAST_BACKFILL.run(workspace)
    record_counts(n_given=n_given, n_backfilled=n_backfilled)
    FISCAL_FORECAST_HISTORY.run(workspace)
    record_counts(n_appended=n_copies - n_given - n_backfilled)
    FORECAST_HISTORY.compact(workspace)
    record_counts(n_removed=n_copies - 1, n_conflicts=col("conflict"))
    stream_forecast_history(spark, data_dir, workspace.out_dir)
    record_counts(n_kept=lit(1))
    revisions = forecast_revisions(spark, data_dir, workspace.out_dir)
    revision = col("revision")
    revision_counts = {
        "n_forecasts": lit(1),
        "n_raised": revision > 0,
        "n_lowered": revision < 0,
    }
    step_counts.append(_select_release_counts(revisions, **revision_counts))

    counts_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), step_counts
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in counts_df.drop(*RELEASE_KEYS).columns
    ]
    reconciliation_table = workspace.table(
        "forecast_history_upkeep/accounts", RECONCILIATION_SCHEMA
    )
    reconciliation_table.replace(counts_df.groupBy(*RELEASE_KEYS).agg(*sums))
    return reconciliation_table.read()


JOBS = (forecast_history_upkeep,)
