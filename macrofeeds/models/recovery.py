"""Data recovery from redesigned pages, using selectors learned from accepted captures.

Only the selectors change. Extracted values go through each job's own parsing and validation, so a
recovered page either yields the same rows as the old design or fails with the job's usual reasons.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    year,
)
from pyspark.sql.types import StructType

from macrofeeds.models.selector_repair import (
    MIN_SIMILARITY,
    PAGE_KEYS,
    SOURCE_KEYS,
    TARGETS,
    distinct_features,
    lookalikes,
    redesigned_captures,
    count_features,
    compute_feature_weights,
    with_similarity,
)
from macrofeeds.operators.html import extract_at
from macrofeeds.operators.keyed import last_per_key, lookup_join
from macrofeeds.plans.feeds import fiscal_forecasts, inflation_targets, open_interest
from macrofeeds.plans.feeds import published_files as files
from macrofeeds.plans.feeds.collector import CAPTURE_COLUMNS, Collector
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sinks.tables import Table
from macrofeeds.workspace import Workspace

JOB = "redesign_recovery"
SELECTORS_SCHEMA = "page_id long, feed string, url string, target string, selector string, likeness double"
VALUE_COLUMNS_DDL = (
    "release_date date, participant string, buy long, sell long, year int, band_width double, "
    "topic string, value string, vintage string, file_url string, file_name string"
)
RECOVERED_SCHEMA = (
    f"job string, page_id long, row_no int, url string, {VALUE_COLUMNS_DDL}"
)

# A redesign may move the workbook to another folder.
_find_proxy_rate_files_in_any_folder = partial(
    files.find_proxy_rate_files, link=files.PROXY_RATE_FILE_PATTERN
)
RECOVERABLE_COLLECTORS = (
    open_interest.OPEN_INTEREST,
    open_interest.OPEN_INTEREST_V2,
    inflation_targets.INFLATION_TARGET_BANDS,
    fiscal_forecasts.FISCAL_FORECASTS,
    *(job for job in files.ARCHIVERS if job is not files.PROXY_RATE),
    replace(files.PROXY_RATE, parse=_find_proxy_rate_files_in_any_folder),
)


def learned_selectors_table(workspace: Workspace) -> Table:
    """Return the table of the latest selector used for each target on each redesigned page."""
    return workspace.table(f"{JOB}/selectors", SELECTORS_SCHEMA)


def find_best_selectors(reference_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the selector of the best candidate per page and target (see `SELECTORS_SCHEMA`).

    Both inputs come from `lookalikes`. A candidate's similarity is the mean of its source-level and
    feed-level scores, with weights learned from `reference_df`, or just the feed-level score if its
    source has no accepted captures. The old selector gets no preference, since a redesign may reuse
    its class for something else. Candidates whose path or class has only ever matched non-target
    elements, such as menu links, are excluded.
    """
    keys_by_scope = {"own": SOURCE_KEYS, "common": ("feed", "target")}
    feature_counts, elements = in_parallel(
        reference_df.sparkSession,
        lambda: count_features(reference_df),
        lambda: materialize(
            candidates_df.dropna(subset="pos").select(
                *PAGE_KEYS, "pos", "proposal", "look"
            )
        ),
    )
    features_df = distinct_features(elements)
    for scope, keys in keys_by_scope.items():
        weights_df = compute_feature_weights(feature_counts, keys).select(
            *keys, "trait", col("share").alias(scope)
        )
        features_df = lookup_join(features_df, weights_df, [*keys, "trait"])
    source_score, feed_score = map(F.sum, keys_by_scope)
    is_known_non_target = bool_or(
        col("trait").startswith("address:") & col("own").eqNullSafe(0)
    )
    similarity = when(
        ~is_known_non_target,
        F.round((coalesce(source_score, feed_score) + feed_score) / 2, 6),
    )
    similarity_df = features_df.groupBy("look_id").agg(similarity.alias("likeness"))
    scored_df = with_similarity(elements, similarity_df).where(
        col("likeness") >= MIN_SIMILARITY
    )
    best_df = last_per_key(scored_df, PAGE_KEYS, ["likeness", "earliness"]).drop(
        "selector"
    )
    return best_df.withColumnsRenamed({"doc_id": "page_id", "proposal": "selector"})


def extract_with_selectors(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Extract the fields that each page's jobs need, using that page's learned `selectors`."""
    selector_entries = [
        when(
            (col("feed") == target.feed) & (col("target") == target.name),
            struct(lit(target.field), concat("selector", lit(target.below))),
        )
        for target in TARGETS
    ]
    page_selectors = selectors.groupBy(col("page_id").alias("doc_id")).agg(
        map_from_entries(sort_array(collect_list(coalesce(*selector_entries)))).alias(
            "places"
        )
    )
    selectors_by_feed = {
        job.selection.feed: job.selection.selectors for job in RECOVERABLE_COLLECTORS
    }
    recoverable_pages = pages.where(col("feed").isin(*selectors_by_feed)).select(
        *CAPTURE_COLUMNS, "feed", "body"
    )
    joined_df = lookup_join(recoverable_pages, page_selectors, ["doc_id"])
    return materialize(
        extract_at(joined_df, "body", "feed", "places", selectors_by_feed)
    )


def _normalized_outcomes(job: Collector, extracted_df: DataFrame) -> DataFrame:
    """Return a job's parse outcomes, with its rows conformed to the schema shared by all jobs."""
    outcomes = job.view(job.parse(extracted_df))
    field_names = outcomes.schema["rows"].dataType.elementType.names

    def to_common_schema(row: Column) -> Column:
        values = {name: row[name] for name in field_names}
        if "target_year" in field_names:
            values |= {"year": row.target_year, "value": row.value_text}
        elif "year" in field_names:
            values["year"] = year(row.year)
        fields = [
            values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(f"pos int, {VALUE_COLUMNS_DDL}")
        ]
        return struct(*fields)

    # Rows with the same position sort by year, the first field in which they differ.
    rows = sort_array(transform("rows", to_common_schema)).alias("rows")
    key_cols = lit(job.name).alias("job"), col("doc_id").alias("page_id")
    return outcomes.select(*key_cols, "url", "reason", rows)


def redesign_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover each collection job's rows from `redesigned_pages` using learned selectors.

    The selectors are saved first and then read back for extraction. All values come from the page
    itself. A page that no job accepts is quarantined with the jobs' rejection reasons.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    pages = redesigned_captures(workspace.read("redesigned_pages"))
    candidate_tasks = [
        partial(lookalikes, df) for df in (workspace.read("captures"), pages)
    ]
    selectors_table = learned_selectors_table(workspace)
    selectors_table.replace(find_best_selectors(*in_parallel(spark, *candidate_tasks)))
    extracted_df = extract_with_selectors(pages, selectors_table.read())
    outcomes = materialize(
        reduce(
            DataFrame.union,
            [_normalized_outcomes(job, extracted_df) for job in RECOVERABLE_COLLECTORS],
        )
    )

    recovered_df = outcomes.select(
        "*", posexplode("rows").alias("row_no", "row")
    ).select("*", "row.*")
    reasons = array_join(sort_array(collect_set("reason")), ",")
    page_outcomes = outcomes.groupBy("page_id", "url").agg(
        when(count("reason") == count("*"), reasons).alias("reason")
    )
    recovered_table = workspace.table(f"{JOB}/rows", RECOVERED_SCHEMA)
    in_parallel(
        spark,
        lambda: recovered_table.replace(recovered_df),
        lambda: workspace.quarantine(
            JOB, as_rejects(page_outcomes, "redesigned_pages")
        ),
    )
    return recovered_table.read()


JOBS = (redesign_recovery,)
