"""Tests that last-attempt deduplication never loads a full scan or all due days into one task."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from macrofeeds.plans.feeds.file_collection import watchlist_file_collection
from macrofeeds.plans.files.fetching import get_recorded_days, watchlist_daily_poll
from tests.sample_pages import minutes_page
from tests.support import assert_rows, capture, download, get_physical_plan

URL = "https://site.example/a/page"
WATCHLIST_ROW = (URL, "policy_minutes", date(2024, 1, 1), date(2024, 1, 3))


def plans_before_deduplication(plans: list[tuple[str, DataFrame]]) -> list[str]:
    """Return the physical plan between each last-attempt aggregation and its scan of responses."""
    subplans = [
        get_physical_plan(df).partition("partial_max_by(")[2]
        for path, df in plans
        if not path
    ]
    attempt_subplans = [
        subplan for subplan in subplans if "attempt" in subplan.partition("\n")[0]
    ]
    return [subplan.partition("FileScan")[0] for subplan in attempt_subplans]


def test_polls_are_shuffled_before_sort_and_due_days_are_not_broadcast(inputs, plans):
    inputs.add("watchlist", [WATCHLIST_ROW]).add(
        "captures", [capture(1, "policy_minutes", "")]
    )
    polls_df = inputs.run(watchlist_daily_poll)
    assert_rows(polls_df.select("attempts", "status"), [(1, 200), (2, None), (2, None)])
    (polls_plan,) = plans_before_deduplication(plans)
    assert (
        "Exchange hashpartitioning(url" in polls_plan
        and "BroadcastHashJoin" not in polls_plan
    )


def test_downloads_are_shuffled_before_sort(inputs, plans):
    inputs.add("watchlist", [WATCHLIST_ROW])
    inputs.add("captures", [capture(1, "policy_minutes", minutes_page("/Ata_1.pdf"))])
    inputs.add("downloads", [download(1, "https://site.example/Ata_1.pdf", b"%PDF")])
    assert_rows(
        inputs.run(watchlist_file_collection).select("attempts", "n_bytes"), [(1, 4)]
    )
    polls_plan, downloads_plan = plans_before_deduplication(plans)
    assert "Exchange hashpartitioning(url" in polls_plan
    assert "Exchange hashpartitioning(source_url" in downloads_plan


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_partition_size_stays_bounded_as_attempts_grow(
    spark, inputs, plans, monkeypatch
):
    monkeypatch.setattr("macrofeeds.operators.keyed.ROWS_PER_TASK", 200, raising=False)
    n_sources = 4 * spark.sparkContext.defaultParallelism
    hundred_day_range = date(2024, 1, 1), date(2024, 4, 9)
    inputs.add(
        "watchlist",
        [(f"{URL}/{n}", "treasury", *hundred_day_range) for n in range(n_sources)],
    )
    assert_rows(inputs.run(watchlist_file_collection), [])
    polls_df = next(df for _, df in plans if {"attempt", "reason"} <= set(df.columns))
    assert_rows(polls_df.groupBy("attempt").count(), [(2, 100 * n_sources)])
    assert max(count_rows_per_partition(polls_df)) < 200
    assert "Broadcast" not in get_physical_plan(polls_df)


def test_due_days_from_single_watchlist_file_are_partitioned_across_all_cores(
    spark, inputs
):
    n_cores = spark.sparkContext.defaultParallelism
    inputs.add(
        "watchlist", [(f"{URL}/{n}", *WATCHLIST_ROW[1:]) for n in range(50 * n_cores)]
    )
    partition_sizes = count_rows_per_partition(get_recorded_days(inputs.space))
    assert (len(partition_sizes), sum(partition_sizes)) == (n_cores, 150 * n_cores)
