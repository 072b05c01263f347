"""Extract typed columns, table cells and regular grids from a DataFrame of HTML pages."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from macrofeeds.operators.keyed import ensure_parallelism
from macrofeeds.operators.markup import parse
from macrofeeds.operators.selectors import Selector, parse_locator

REPARTITION_PAGES_CONF = "spark.macrofeeds.regroupPages"
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20
MAX_REMEMBERED_BYTES = 32 << 20
_BYTES_PER_DIGEST = 240
_PAGES_IN_MEMORY = 128
_TABLE_SECTIONS = ("head", "body", "foot")


def extract(pages: DataFrame, html: str, /, **selectors: Selector) -> DataFrame:
    """Replace the column `html` with one array column per selector, with matches in page order.

    Each page is parsed once for all selectors, results are cached for identical pages within a
    task, and only the matches leave the task. A null page is treated as empty.
    """
    matches_schema = _matches_schema(selectors)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = CachingPageExtractor(selectors, to_arrow_type(matches_schema))
        for batch in _split_batches(batches, html):
            columns = extractor.select(batch[html].fill_null("")).flatten()
            passthrough = batch.drop_columns(html)
            yield pa.record_batch(
                [*passthrough.columns, *columns],
                [*passthrough.schema.names, *selectors],
            )

    schema = StructType([*pages.drop(html).schema, *matches_schema])
    return _map_pages(_maybe_repartition(pages, html), extract_batches, schema)


def extract_by_kind(
    pages: DataFrame,
    html: str,
    kind: str,
    selectors: Mapping[str, Mapping[str, Selector]],
) -> DataFrame:
    """Run `extract` on several kinds of pages in one scan, each with its own selectors.

    Each value of the column `kind` gets a struct column of that name, null in other kinds' rows.
    All kinds share a cache budget of `MAX_REMEMBERED_BYTES` for their matches.
    """
    kind_schemas = {
        page_kind: _matches_schema(kind_selectors)
        for page_kind, kind_selectors in selectors.items()
    }

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractors = {
            page_kind: CachingPageExtractor(
                kind_selectors, to_arrow_type(kind_schemas[page_kind])
            )
            for page_kind, kind_selectors in selectors.items()
        }
        for batch in _split_batches(batches, html):
            while (
                sum(extractor.n_bytes for extractor in extractors.values())
                > MAX_REMEMBERED_BYTES
            ):
                max(
                    extractors.values(), key=lambda extractor: extractor.n_bytes
                ).forget()
            bodies = batch[html].fill_null("")
            result = batch.drop_columns(html)
            for page_kind, extractor in extractors.items():
                kind_bodies = pc.if_else(pc.equal(batch[kind], page_kind), bodies, None)
                result = result.append_column(page_kind, extractor.select(kind_bodies))
            yield result

    kind_fields = [
        StructField(page_kind, schema) for page_kind, schema in kind_schemas.items()
    ]
    schema = StructType([*pages.drop(html).schema, *kind_fields])
    return _map_pages(_maybe_repartition(pages, html), extract_batches, schema)


def extract_at(
    pages: DataFrame,
    html: str,
    kind: str,
    locators_col: str,
    selectors: Mapping[str, Mapping[str, Selector]],
) -> DataFrame:
    """Like `extract_by_kind`, but with per-page selector locators from the map `locators_col`.

    A selector with no entry in the map matches nothing. Identical pages in a chunk are parsed once.
    """
    kind_schemas = {
        page_kind: _matches_schema(kind_selectors)
        for page_kind, kind_selectors in selectors.items()
    }
    matches_schema = StructType(
        [StructField(page_kind, schema) for page_kind, schema in kind_schemas.items()]
    )

    def extract_page(page: str | None, page_kind: str, locator_entries: tuple) -> dict:
        document = parse(page or "")
        locators = dict(locator_entries)
        return {
            page_kind: tuple(
                (
                    replace(selector, where=parse_locator(locators[name])).read(
                        document
                    )
                    if name in locators
                    else []
                )
                for name, selector in selectors[page_kind].items()
            )
        }

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, html):
            for start in range(0, len(batch), _PAGES_IN_MEMORY):
                chunk = batch.slice(start, _PAGES_IN_MEMORY)
                rows = chunk.select([html, kind, locators_col]).to_pylist()
                cache_keys = [
                    (row[html], row[kind], tuple(row[locators_col] or ()))
                    for row in rows
                ]
                cache = {key: extract_page(*key) for key in set(cache_keys)}
                matches = [cache[key] for key in cache_keys]
                columns = pa.array(matches, to_arrow_type(matches_schema)).flatten()
                passthrough = chunk.drop_columns([html, locators_col])
                yield pa.record_batch(
                    [*passthrough.columns, *columns],
                    [*passthrough.schema.names, *kind_schemas],
                )

    schema = StructType([*pages.drop(html, locators_col).schema, *matches_schema])
    return _map_pages(
        pages.withColumn(html, make_valid_utf8(html)), extract_batches, schema
    )


def _map_pages(
    pages: DataFrame, extract_batches: Callable, schema: StructType
) -> DataFrame:
    """Run `mapInArrow` with a small batch size limit, unless the session already sets one.

    Spark reads the limit only from the session config, at execution time, so it is left set.
    """
    conf = pages.sparkSession.conf
    if conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    return pages.mapInArrow(extract_batches, schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], html: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `MAX_BATCH_BYTES` of HTML, or one oversized page.

    The chunks are copies, because `pc.if_else` misreads sliced string arrays.
    """
    for batch in batches:
        start, chunk_bytes = 0, 0
        for row, size in enumerate(
            pc.binary_length(batch[html]).fill_null(0).to_pylist()
        ):
            if chunk_bytes and chunk_bytes + size > MAX_BATCH_BYTES:
                yield batch.take(list(range(start, row)))
                start, chunk_bytes = row, 0
            chunk_bytes += size
        yield batch.take(list(range(start, len(batch)))) if start else batch


def _matches_schema(selectors: Mapping[str, Selector]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"`{name}` {s.schema}" for name, s in selectors.items())
    )


class CachingPageExtractor:
    """Applies selectors to one task's batches, caching each page's matches by its digest.

    The cache is cleared once it exceeds `MAX_REMEMBERED_BYTES`, which only costs extra parsing.
    """

    def __init__(self, selectors: Mapping[str, Selector], found: pa.StructType) -> None:
        self._selectors, self._found = selectors, found
        self.forget()

    def select(self, pages: pa.Array) -> pa.Array:
        """Return a struct of the selectors' matches for each non-null page."""
        if self.n_bytes > MAX_REMEMBERED_BYTES:
            self.forget()
        encoded = pages.cast(pa.binary()).dictionary_encode()
        pages_by_digest = {
            sha256(page.as_py()).digest(): page for page in encoded.dictionary
        }
        cache_misses = [
            digest for digest in pages_by_digest if digest not in self._places
        ]
        for digests in batched(cache_misses, _PAGES_IN_MEMORY):
            chunk = pa.array(
                [self._read(pages_by_digest[digest]) for digest in digests], self._found
            )
            self._places |= {digest: (chunk, row) for row, digest in enumerate(digests)}
            self.n_bytes += chunk.nbytes + _BYTES_PER_DIGEST * len(digests)
        matches = [
            chunk.slice(row, 1) for chunk, row in map(self._places.get, pages_by_digest)
        ]
        return pa.concat_arrays(matches or [pa.array([], self._found)]).take(
            encoded.indices
        )

    def forget(self) -> None:
        """Clear the cache."""
        self._places: dict[bytes, tuple[pa.Array, int]] = {}
        self.n_bytes = 0

    def _read(self, page: pa.BinaryScalar) -> tuple:
        document = parse(page.as_py().decode(errors="replace"))
        return tuple(selector.read(document) for selector in self._selectors.values())


def _maybe_repartition(pages: DataFrame, html: str) -> DataFrame:
    """Co-locate identical pages if `REPARTITION_PAGES_CONF` is true, else just ensure parallelism.

    Shuffling a page is far cheaper than parsing it, so repartitioning pays off in backfills where
    daily duplicates are in different files. The rebalance hint handles skew from very common pages.
    """
    if pages.sparkSession.conf.get(REPARTITION_PAGES_CONF, "false").lower() != "true":
        return ensure_parallelism(pages, html)
    repartitioned = pages.withColumn("_content", xxhash64(html)).hint(
        "rebalance", "_content"
    )
    return repartitioned.sortWithinPartitions("_content").drop("_content")


def explode_table_rows(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the column `tables` into one row per table row, with its position and `cells`."""
    sections = [
        struct(lit(name).alias("section"), col("table")[name].alias("rows"))
        for name in _TABLE_SECTIONS
    ]
    row = posexplode("rows").alias("row_pos", "cells")
    return (
        pages.select(*keys, posexplode("tables").alias("table_pos", "table"))
        .select(*keys, "table_pos", "table.caption", inline(array(*sections)))
        .select(*keys, "table_pos", "caption", "section", row)
    )


def explode_table_cells(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the column `tables` into one row per cell, with its physical position."""
    cells = explode_table_rows(pages, keys).select(
        "*", posexplode("cells").alias("col_pos", "cell")
    )
    return cells.select("*", "cell.*").drop("cells", "cell")


def explode_table_grid(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the `SpannedTables` column `tables` into one row per grid slot covered by a cell."""
    slot_keys = [*keys, "table_pos", "section", "row_pos", "grid_col"]
    cells = explode_table_cells(pages, keys)
    is_merged = col("n_rows") * col("n_cols") > 1
    single_slots = cells.where(~is_merged).withColumns(
        {"grid_col": col("first_col"), "spanned": lit(False)}
    )
    # Only merged cells can overlap, so only their slots are shuffled to keep the earliest cell.
    merged_slots = (
        cells.where(is_merged)
        .withColumn("down", explode(sequence(lit(0), col("n_rows") - 1)))
        .withColumn("right", explode(sequence(lit(0), col("n_cols") - 1)))
        .withColumns(
            {
                "cell_order": struct("row_pos", "col_pos"),
                "row_pos": col("row_pos") + col("down"),
                "grid_col": col("first_col") + col("right"),
                "spanned": col("down") + col("right") > 0,
            }
        )
        .groupBy(*slot_keys)
        .agg(min_by(struct("text", "spanned"), "cell_order").alias("cell"))
    )
    return single_slots.select(*slot_keys, "text", "spanned").unionByName(
        merged_slots.select(*slot_keys, "cell.*")
    )
