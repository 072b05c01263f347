"""Volume metrics for sizing storage and request limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    to_date,
    xxhash64,
)

from macrofeeds.functions.urls import host
from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.sources.tables import read_table

# 2**14 HyperLogLog buckets give a standard error of about 0.8 %.
SKETCH_BITS = 14


def approx_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct bodies and URLs, per month (yyyyMM) and overall ('all').

    The captures are scanned once; the overall estimates come from merging the monthly sketches.
    """
    metric_columns = {"n_bodies": "body", "n_urls": "url"}
    month = date_format(to_date("fetched_at"), "yyyyMM")
    sketches = [
        hll_sketch_agg(xxhash64(column), SKETCH_BITS).alias(name)
        for name, column in metric_columns.items()
    ]
    return (
        read_table(spark, data_dir, "captures")
        .where(is_http_ok() & isnotnull("body"))
        .groupBy(coalesce("feed", lit("unknown")).alias("feed"), month.alias("month"))
        .agg(*sketches)
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("feed", "period")
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_columns
            ]
        )
    )


def approx_busiest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that account for at least one percent of all recorded polls and downloads.

    Each task shuffles one partial count per host, no more than a frequent-items sketch would, so
    the counts are exact despite the name. The total comes from the Parquet footers.
    """
    captures, downloads = (
        read_table(spark, data_dir, name).select(host(col("url")).alias("host"))
        for name in ("captures", "downloads")
    )
    requests = captures.union(downloads)
    return (
        requests.groupBy("host")
        .agg(count("*").alias("n_rows"))
        .withColumn("total_rows", requests.agg(count("*")).scalar())
        .where(col("n_rows") * 100 >= col("total_rows"))
    )


JOBS = (approx_distinct_versions, approx_busiest_hosts)
