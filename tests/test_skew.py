"""Test the operators that mitigate data skew by spreading a hot key across tasks."""

import re
import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lag,
    signum,
    spark_partition_id,
    when,
    zeroifnull,
)

from macrofeeds.operators.graphs import resolve_chains, connected_components
from macrofeeds.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    join_large_columns,
)
from macrofeeds.operators.sequences import (
    SlicedWindow,
    exact_medians,
    max_before,
    sum_before,
)
from tests.support import assert_rows, download, get_physical_plan, session_settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

KEY_SEQUENCES = SlicedWindow(["key"], ["position"])


@pytest.fixture
def crowded(spark):
    """Return skewed rows, half with key 0. Values are sparse, so must carry across empty slices."""
    row_id = col("id")
    return spark.range(0, 4000, numPartitions=8).select(
        when(row_id % 2 == 0, 0).otherwise(row_id % 101).alias("key"),
        (row_id * 100).alias("position"),
        when((row_id % 1700 < 30) & (row_id % 3 != 0), row_id % 17).alias("value"),
    )


@pytest.mark.parametrize(
    "cut", [KEY_SEQUENCES.cut_by_size, KEY_SEQUENCES.cut_by_position]
)
def test_sliced_scan_matches_plain_window(crowded, cut):
    value = col("value")
    sliced_df = cut(crowded)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0] < 800
    )
    scanned_df = KEY_SEQUENCES.scan(
        sliced_df,
        total=sum_before(value),
        greatest=max_before(value),
        previous=KEY_SEQUENCES.previous("value"),
        following=KEY_SEQUENCES.following("value", where=value.isNotNull()),
    )
    key_window = Window.partitionBy("key").orderBy("position")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = crowded.select(
        "position",
        zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        lag(value).over(key_window),
        first(value, ignorenulls=True).over(
            key_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    actual_df = scanned_df.select(
        "position", "total", "greatest", "previous.value", "following.value"
    )
    assert_rows(actual_df, expected_df.collect())


def test_exact_medians(spark):
    rng = Random(1)
    groups = {
        key: [float(rng.randrange(size)) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 4, 6, 9, 500])
    }
    groups |= {10: [1.0, 1.0, 2.0, 2.0], 11: [1.0, 2.0, 2.0, 3.0]}
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values], ["k", "v"]
    )
    expected = [
        (k, len(v), min(v), statistics.median(v), max(v)) for k, v in groups.items()
    ]
    assert_rows(exact_medians(df, ["k"], "v"), expected)


def test_lookup_join_against_aggregate_splits_hot_key(spark, crowded):
    tiny_partitions_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, tiny_partitions_conf):
        joined_df = lookup_join(crowded, crowded.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 4000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, crowded, how):
    df = crowded.withColumn("key", when(col("position") % 700 > 0, col("key")))
    lookup_rows = [(0, "a"), (0, "b"), (0, "b"), (1, "c"), (None, "d"), (500, "e")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, name string")
    for left_df in (df, df.where("position < 1000"), df.limit(0)):
        assert_rows(
            salted_join(left_df, lookup_df, ["key"], how),
            left_df.join(lookup_df, "key", how).collect(),
        )


def test_salted_join_splits_hot_key_without_aqe(spark):
    df = spark.range(60_000).withColumn("key", col("id") * signum(col("id") % 3))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with session_settings(spark, no_aqe_conf):
        joined_df = salted_join(
            df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 4000


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10_000, True), (100, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    crowded, max_bytes, broadcast
):
    joined_df = crowded.join(
        broadcast_if_small(crowded.select("key").distinct(), max_bytes), "key"
    )
    assert len(joined_df.collect()) == 4000
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


def test_duplicate_and_unmatched_bodies_are_dropped_before_shuffle(spark, inputs):
    inputs.add("downloads", [download(n, "url", bytes([n])) for n in range(3)] * 50)
    selected_df = spark.range(40).withColumn("download_id", col("id") % 2 * 2)
    bodies_df = inputs.space.read("downloads").select(
        "download_id", "body", "large_body"
    )
    joined_df = join_large_columns(selected_df, bodies_df, "download_id")
    assert_rows(
        joined_df, [(n % 2 * 2, n, bytes([n % 2 * 2]), None) for n in range(40)]
    )
    final_plan = get_physical_plan(joined_df).split("== Initial Plan ==")[0]
    _, below_partial_dedupe = final_plan.split("partial_first(body")
    assert re.search("BroadcastHashJoin .* LeftSemi", below_partial_dedupe)


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = Random(2)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *[(500, n) for n in range(300, 700)], (900, 900)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(connected_components(spark.createDataFrame(edges)), expected)


def test_chains_are_resolved_up_to_max_hops(spark):
    edges = [
        *[(n, n - 1) for n in range(1, 41)],
        (50, 50),
        (60, 61),
        (61, 60),
        (62, 60),
    ]
    resolved_df = resolve_chains(
        spark.createDataFrame(edges, ["node", "next"]), max_hops=30
    )
    assert_rows(resolved_df.where("hops <= 30"), [(n, 0, n) for n in range(1, 31)])
    assert resolved_df.count() == len(edges)
