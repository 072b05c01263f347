"""Test that per-task memory stays bounded regardless of page count. All pages are synthetic."""

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest

from macrofeeds.models.selector_repair import redesign_selectors, selector_repair
from macrofeeds.operators import html
from macrofeeds.operators.selectors import ByTag, Elements
from macrofeeds.plans.feeds.daily_run import run_all_feeds
from macrofeeds.plans.feeds.open_interest import (
    open_interest,
    open_interest_all_markets,
)
from macrofeeds.plans.monitoring.parse_failures import source_parse_failures
from macrofeeds.plans.monitoring.polling import release_calendar
from tests.sample_pages import exchange_page, market
from tests.support import assert_rows, at, capture

MIB = 1 << 20
N_PAGES = 48
PAGE = exchange_page(market()) + f"<!--{'x' * (MIB // 4)}-->"
MOVED_PAGE = PAGE.replace("divContainerIframeBmf", "moved")
PARAGRAPHS = {"paragraphs": Elements(ByTag("p"))}


@pytest.fixture
def long_pages(spark, inputs, monkeypatch):
    """Add 12 MiB of identical pages that land in one task, and fail on any batch over 6 MiB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def enforce_batch_limit(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.nbytes > 6 * MIB:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_in_arrow_with_limit(df, func: Callable, schema):
        return map_in_arrow(
            df, lambda batches: func(enforce_batch_limit(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_limit)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    return inputs.add(
        "captures", [capture(n, "open_interest", PAGE) for n in range(N_PAGES)]
    )


@pytest.fixture
def task_for(spark, monkeypatch) -> Callable:
    """Return a factory that builds the mapInArrow function for the given page kinds."""
    pages_df = spark.createDataFrame([], "kind string, body string")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda _, func, schema: func)
    return lambda kinds: html.extract_by_kind(
        pages_df, "body", "kind", dict.fromkeys(kinds, PARAGRAPHS)
    )


def test_large_batch_is_chunked_without_splitting_pages(task_for):
    texts = [str(n) * MIB for n in range(9)] + ["x" * 5 * MIB, None, "y"]
    bodies = [text and f"<p>{text}" for text in texts]
    batch = pa.record_batch({"kind": ["a"] * len(texts), "body": bodies})
    results = list(task_for("a")(iter([batch])))
    assert [len(result) for result in results] == [3, 3, 3, 1, 2]
    page_matches = [
        row["paragraphs"] for result in results for row in result["a"].to_pylist()
    ]
    assert [
        matches[0]["text"] if matches else None for matches in page_matches
    ] == texts


def test_page_kinds_share_cache_size_limit(task_for, monkeypatch):
    monkeypatch.setattr(html, "MAX_REMEMBERED_BYTES", MIB)
    gc.collect()
    kinds = list("abcdefgh")
    baseline_bytes = pa.total_allocated_bytes()
    batches = (
        pa.record_batch({"kind": kinds, "body": [f"<p>{n:020000}"] * len(kinds)})
        for n in range(60)
    )
    assert (
        max(pa.total_allocated_bytes() for _ in task_for(kinds)(batches))
        - baseline_bytes
        < 2 * MIB
    )


def test_run_all_feeds_limits_batch_size(long_pages):
    ledger_df = long_pages.run(run_all_feeds, jobs=["open_interest"])
    assert_rows(ledger_df.select("n_loaded", "n_rows"), [(N_PAGES, 8 * N_PAGES)])


def test_redesign_selectors_limits_batch_size(long_pages):
    url = capture(0, None, None)["url"]
    pages = [(n, "open_interest", url, at(1), MOVED_PAGE) for n in range(N_PAGES)]
    proposals_df = long_pages.add("redesigned_pages", pages).run(redesign_selectors)
    assert_rows(
        proposals_df.select("target", "n_confirmed"),
        [("date", N_PAGES), ("table", N_PAGES)],
    )


def test_selector_repair_limits_batch_size(long_pages):
    long_pages.add("captures", [capture(N_PAGES, "open_interest", MOVED_PAGE)])
    proposals_df = long_pages.run(selector_repair).dropna(subset="proposal")
    assert_rows(proposals_df.select("target", "n_pages"), [("date", 1), ("table", 1)])


def test_open_interest_all_markets_limits_batch_size(long_pages):
    doc_ids_df = long_pages.run(open_interest_all_markets).select("doc_id").distinct()
    assert_rows(doc_ids_df, [(n,) for n in range(N_PAGES)])


def test_open_interest_limits_batch_size(long_pages):
    counts_df = long_pages.run(open_interest).groupBy("doc_id").count()
    assert_rows(counts_df, [(n, 8) for n in range(N_PAGES)])


def test_release_calendar_limits_batch_size(long_pages):
    assert_rows(long_pages.run(release_calendar).select("n_captures"), [(N_PAGES,)])


def test_source_parse_failures_limits_batch_size(long_pages):
    failures_df = long_pages.run(source_parse_failures)
    assert_rows(
        failures_df.select("job", "n_rejected"), [("open_interest_v2", N_PAGES)]
    )
