"""File URL analysis: pending downloads, redirect chains and mirrors with identical content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    unhex,
    when,
    zeroifnull,
)

from macrofeeds.functions.urls import strip_fragment, strip_query
from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.graphs import resolve_chains, connected_components
from macrofeeds.operators.keyed import last_per_key, salted_join
from macrofeeds.plans.pages.extraction import links
from macrofeeds.session import materialize
from macrofeeds.sources.bodies import body_sha256, body_size
from macrofeeds.sources.tables import DOWNLOAD_ORDER, read_table
from macrofeeds.sources.transports import MAX_REDIRECTS, REDIRECT_STATUSES

DOCUMENT_EXTENSION_PATTERN = r"(?i)\.(?:xlsx?|pdf)\z"


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks and PDFs linked from captured pages that have no successful download."""
    linked_files = (
        links(read_table(spark, data_dir, "captures"))
        .select(strip_fragment(col("target")).alias("file_url"), "doc_id", "fetched_at")
        .where(strip_query(col("file_url")).rlike(DOCUMENT_EXTENSION_PATTERN))
        .distinct()
        .groupBy("file_url")
        .agg(
            count("*").alias("n_captures"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    attempt_stats = (
        read_table(spark, data_dir, "downloads")
        .select(
            "download_id",
            "url",
            (is_http_ok() & body_size().isNotNull()).alias("brought"),
        )
        .distinct()
        .groupBy(col("url").alias("file_url"))
        .agg(count("*").alias("n_attempts"), bool_or("brought").alias("brought"))
    )
    return (
        linked_files.join(attempt_stats, "file_url", "left")
        .where(~col("brought").eqNullSafe(True))
        .select(*linked_files.columns, zeroifnull("n_attempts").alias("n_attempts"))
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each URL's redirect chain from the latest responses, to repair links and find loops."""
    downloads = read_table(spark, data_dir, "downloads")
    redirect_target = when(col("status").isin(*REDIRECT_STATUSES), col("redirect_to"))
    responses = downloads.select(
        "url", *DOWNLOAD_ORDER, "status", redirect_target.alias("next")
    )
    latest_responses = materialize(
        last_per_key(responses, ["url"], DOWNLOAD_ORDER).drop(*DOWNLOAD_ORDER)
    )
    edges = latest_responses.select(col("url").alias("node"), "next").dropna()
    chain_ends = resolve_chains(edges, MAX_REDIRECTS).withColumnRenamed("node", "url")
    final_statuses = latest_responses.select(
        col("url").alias("end"), struct("status").alias("final")
    )
    within_limit = col("hops") <= MAX_REDIRECTS
    resolved = latest_responses.join(chain_ends, "url", "left").withColumns(
        {"end": coalesce("end", "url"), "hops": zeroifnull("hops")}
    )
    return salted_join(resolved, final_statuses, ["end"], "left").select(
        "url",
        when(within_limit, col("end")).alias("final_url"),
        when(within_limit, col("hops")).alias("hops"),
        when(within_limit, col("final.status")).alias("final_status"),
        when(~within_limit, "too_many")
        .when(isnull("final"), "unknown")
        .when(col("final.status") == 200, "ok")
        .otherwise("failed")
        .alias("outcome"),
    )


def mirror_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that have served identical content, directly or transitively.

    Each URL is linked only to the minimum URL with the same content hash, so the number of edges
    grows linearly with the number of mirrors rather than quadratically.
    """
    url_hashes = materialize(
        read_table(spark, data_dir, "downloads")
        .where(is_http_ok() & (body_size() > 0))
        .select("url", unhex(body_sha256()).alias("content"))
        .distinct()
    )
    min_urls = materialize(
        url_hashes.groupBy("content").agg(F.min("url").alias("least_url"))
    )
    components = connected_components(
        salted_join(url_hashes, min_urls, ["content"]).select("url", "least_url")
    )
    # Attribute each content hash to its minimum URL so that it is counted once per group.
    content_counts = (
        url_hashes.select("url", lit(0).alias("owned"))
        .union(min_urls.select("least_url", lit(1)))
        .groupBy("url")
        .agg(F.sum("owned").alias("owned"))
    )
    members = materialize(
        content_counts.join(
            components.withColumnRenamed("node", "url"), "url", "left"
        ).select("url", coalesce("root", "url").alias("group_url"), "owned")
    )
    group_stats = members.groupBy("group_url").agg(
        count("*").alias("n_urls"), F.sum("owned").alias("n_contents")
    )
    members_with_stats = salted_join(members, group_stats, ["group_url"])
    return members_with_stats.select("url", "group_url", "n_urls", "n_contents")


JOBS = (pending_downloads, redirect_chains, mirror_groups)
