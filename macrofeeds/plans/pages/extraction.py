"""Extract elements, links and table cells from any page, for sources without a dedicated job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from macrofeeds.functions.text import trimmed
from macrofeeds.functions.urls import linked_file_name, resolved
from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.html import extract, explode_table_cells, explode_table_grid
from macrofeeds.operators.selectors import (
    ByPath,
    ByTag,
    Elements,
    Selector,
    SpannedTables,
    Tables,
)
from macrofeeds.plans.feeds.collector import deduplicate_captures
from macrofeeds.sources.tables import read_table

# Default selectors and paths, used unless the caller overrides them.
CLASS_SELECTORS = (
    "a.download",
    "a.menu",
    "h2.outstanding-title",
    "ul.projecoes-ul-linha",
    "div.col-xs-1 linha-simples-dado",
    "a.td-download-docs-card anual",
)
PATHS = ("/html/body/nav/ul/li[2]/a", "/html/body/div[1]", "/html/body/article/p")


def extract_captured_pages(captures: DataFrame, **selectors: Selector) -> DataFrame:
    """Extract the selectors' matches from each successfully captured HTML page."""
    is_html_page = is_http_ok() & col("content_type").startswith("text/html")
    pages = captures.where(is_html_page).select("doc_id", "url", "fetched_at", "body")
    return deduplicate_captures(extract(pages, "body", **selectors))


def links(captures: DataFrame) -> DataFrame:
    """Return one row per anchor with an href, with its page position and absolute `target` URL."""
    pages = extract_captured_pages(captures, anchors=Elements(ByTag("a")))
    anchors = F.filter("anchors", lambda anchor: anchor.link.isNotNull())
    return (
        pages.select(
            "doc_id", "url", "fetched_at", posexplode(anchors).alias("pos", "anchor")
        )
        .withColumn("link", trimmed(col("anchor.link")))
        .select(
            "doc_id",
            "fetched_at",
            "pos",
            col("anchor.link").alias("href"),
            col("anchor.text").alias("link_text"),
            resolved(col("url"), col("link")).alias("target"),
        )
    )


def _matches(
    pages: DataFrame, id_column: str, label_column: str, selectors: Sequence[str]
) -> DataFrame:
    """Unpivot the columns named in `selectors` and explode them into one row per match."""
    unpivoted = pages.unpivot(
        id_column, [f"`{name}`" for name in selectors], label_column, "matches"
    )
    return unpivoted.select(
        id_column, label_column, posexplode("matches").alias("pos", "match")
    )


def elements_by_class(
    spark: SparkSession, data_dir: str, selectors: Sequence[str] = CLASS_SELECTORS
) -> DataFrame:
    """Extract the position, text and href of elements matching 'tag.class' selectors in one pass."""
    selectors_by_name = {
        name: Elements(ByTag(*name.split(".", 1)), plain=True) for name in selectors
    }
    pages = extract_captured_pages(
        read_table(spark, data_dir, "captures"), **selectors_by_name
    )
    return (
        _matches(pages, "doc_id", "selector", list(selectors_by_name))
        .withColumns({"text": trimmed(col("match.text")), "href": col("match.link")})
        .drop("match")
    )


def elements_by_path(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = PATHS
) -> DataFrame:
    """Extract the position and rendered text of elements at absolute `paths` in table `pages`."""
    selectors_by_path = {path: Elements(ByPath(path)) for path in paths}
    pages = extract(
        read_table(spark, data_dir, "pages").drop("url"), "html", **selectors_by_path
    )
    matches = _matches(pages, "page_id", "path", list(selectors_by_path))
    return matches.select("page_id", "path", "pos", "match.text")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from captured pages, with their absolute targets and linked file names."""
    links_df = links(read_table(spark, data_dir, "captures")).drop("fetched_at")
    return links_df.withColumn("file_name", linked_file_name(col("target")))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all cells of captured tables, with caption, section, position and bold label."""
    pages = extract_captured_pages(
        read_table(spark, data_dir, "captures"), tables=Tables()
    )
    return explode_table_cells(pages, ["doc_id"])


def html_table_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all captured tables with merged cells expanded, so that values align in columns."""
    pages = extract_captured_pages(
        read_table(spark, data_dir, "captures"), tables=SpannedTables()
    )
    return explode_table_grid(pages, ["doc_id"])


JOBS = (
    elements_by_class,
    elements_by_path,
    page_links,
    html_table_cells,
    html_table_grid,
)
