"""Shared building blocks for collection jobs.

A job first parses each capture into an *outcome*: one row holding either an array of parsed `rows`
or a rejection `reason`. Parsing uses array functions within the scan stage, so response bodies are
never shuffled and each capture is processed independently. Results, rejects and exports are all
derived from the materialized outcomes.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, isnull, when

from macrofeeds.functions.verdicts import (
    first_failed_check,
    http_status_checks,
    is_http_ok,
)
from macrofeeds.operators.html import extract, extract_by_kind
from macrofeeds.operators.keyed import last_per_key
from macrofeeds.operators.selectors import Selector
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.tables import CAPTURE_ORDER
from macrofeeds.workspace import Workspace

CAPTURE_COLUMNS = ("doc_id", "url", "fetched_at", "status", "error")


def _body_if_succeeded() -> Column:
    return when(is_http_ok(), col("body")).alias("body")


def filter_by_feed(captures: DataFrame, feed: str) -> DataFrame:
    """Return the feed's captures, nulling the body of failed ones to avoid parsing error pages."""
    return captures.where(col("feed") == feed).select(
        *CAPTURE_COLUMNS, _body_if_succeeded()
    )


class FeedSelectors:
    """Named HTML selectors applied to each page of a feed."""

    def __init__(self, feed: str, /, **selectors: Selector) -> None:
        self.feed, self.selectors = feed, selectors

    def of(self, captures: DataFrame) -> DataFrame:
        """Return the feed's captures with one column per selector.

        Accepts raw captures or the output of `pre_extract_captures`.
        """
        if self.feed in captures.columns:
            return captures.where(col("feed") == self.feed).select(
                *CAPTURE_COLUMNS, f"{self.feed}.*"
            )
        return extract(filter_by_feed(captures, self.feed), "body", **self.selectors)


def pre_extract_captures(
    captures: DataFrame, feed_selectors: Iterable[FeedSelectors]
) -> DataFrame:
    """Materialize the captures of several feeds, replacing each body with its extracted elements.

    This needs a single scan. Run separately, each job would read the bodies of all feeds.
    """
    selectors_by_feed = {
        selection.feed: selection.selectors for selection in feed_selectors
    }
    pages = captures.where(col("feed").isin(*selectors_by_feed)).select(
        *CAPTURE_COLUMNS, "feed", _body_if_succeeded()
    )
    return materialize(extract_by_kind(pages, "body", "feed", selectors_by_feed))


def validate_captures(
    captures: DataFrame, rows: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Return each capture's outcome: its `rows` if valid, else the first failed check as `reason`."""
    with_reason = captures.withColumn(
        "reason", first_failed_check(http_status_checks() | checks)
    )
    return with_reason.select(
        *CAPTURE_COLUMNS, "reason", when(isnull("reason"), rows).alias("rows")
    )


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Deduplicate captures by `doc_id`. Called after parsing, when rows are cheap to shuffle."""
    return captures.dropDuplicates(["doc_id"])


def accepted(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that passed validation."""
    return outcomes.where(isnull("reason")).drop("status", "error", "reason")


def get_latest_accepted(
    outcomes: DataFrame, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return the latest accepted outcome per key (source URL by default), for use in snapshots."""
    return last_per_key(accepted(outcomes), keys, CAPTURE_ORDER)


def explode_outcome_rows(outcomes: DataFrame) -> DataFrame:
    """Explode `rows` into one record per element, keeping the capture's columns."""
    return outcomes.select("*", inline("rows")).drop("rows")


def rejected_captures(outcomes: DataFrame, _: Workspace) -> DataFrame:
    """Return reject records for failed and invalid captures."""
    return as_rejects(outcomes, "captures")


def parse_and_quarantine(
    space: Workspace, job: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse captures, quarantine rejects and return accepted rows, for jobs with no output files."""
    outcomes = space.once(parse, "captures")
    space.quarantine(job, as_rejects(outcomes, "captures"))
    return explode_outcome_rows(outcomes)


@dataclass(frozen=True)
class Collector:
    """A collection job. Every step of `publish` must be idempotent.

    Jobs with the same `parse` function share its result within a run, and `view` derives each job's
    outcomes from it. Jobs that parse HTML set `selection` to the selectors that `parse` uses.
    """

    name: str
    parse: Callable[[DataFrame], DataFrame]
    publish: Callable[[DataFrame, Workspace, str], DataFrame]
    selection: FeedSelectors | None = None
    view: Callable[[DataFrame], DataFrame] = lambda parsed: parsed
    rejects: Callable[[DataFrame, Workspace], DataFrame] = rejected_captures
    reads_downloads: bool = False

    def outcomes(self, space: Workspace) -> DataFrame:
        """Return one outcome per capture of the job's feed."""
        is_pre_extracted = self.selection and "selections" in space.inputs
        return self.view(
            space.once(self.parse, "selections" if is_pre_extracted else "captures")
        )

    def run(self, space: Workspace) -> DataFrame:
        """Write the job's outputs and rejects for all captures, and return its result."""
        return self.store(self.outcomes(space), space)

    def store(self, outcomes: DataFrame, space: Workspace) -> DataFrame:
        """Write the outputs and rejects for the given outcomes, and return the job's result."""
        result, _ = in_parallel(
            space.spark,
            lambda: self.publish(outcomes, space, self.name),
            lambda: space.quarantine(self.name, self.rejects(outcomes, space)),
        )
        return result


def register_shared_scan(space: Workspace, collectors: Iterable[Collector]) -> None:
    """Register a lazy input that parses all these jobs' pages in a single scan on first use."""
    feed_selectors = [
        collector.selection for collector in collectors if collector.selection
    ]
    space.inputs["selections"] = lambda: pre_extract_captures(
        space.read("captures"), feed_selectors
    )
