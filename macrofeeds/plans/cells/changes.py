"""Detect changes in a source's tables between consecutive scrapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    every,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from macrofeeds.operators.cells import is_body_cell
from macrofeeds.operators.keyed import broadcast_if_small, first_per_key, last_per_key
from macrofeeds.operators.sequences import SlicedWindow
from macrofeeds.session import materialize
from macrofeeds.sources.tables import CAPTURE_ORDER, read_table
from macrofeeds.workspace import Workspace

SCRAPE_KEYS = ("url", *CAPTURE_ORDER)
POSITION_KEYS = ("table_pos", "section", "row_pos", "col_pos")
SNAPSHOT_SCHEMA = (
    "url string, doc_id long, fetched_at timestamp_ntz, table_pos int, section string, "
    "row_pos int, col_pos int, text string"
)


def get_latest_scrapes(cells_df: DataFrame) -> DataFrame:
    """Return the deduplicated cells of each source's latest scrape."""
    latest_scrapes_df = last_per_key(
        cells_df.select(*SCRAPE_KEYS), ["url"], CAPTURE_ORDER
    )
    latest_cells_df = cells_df.join(
        broadcast_if_small(latest_scrapes_df), list(SCRAPE_KEYS), "left_semi"
    )
    return latest_cells_df.dropDuplicates(["url", *POSITION_KEYS])


def latest_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return all cells of each source's latest scrape, discarding older scrapes.

    Stored snapshots are unioned with the input, so a late-arriving scrape never overwrites a newer one.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    snapshot_table = workspace.table("latest_snapshots/cells", SNAPSHOT_SCHEMA)
    stored_df = snapshot_table.read()
    cells_df = (
        workspace.read("scraped_cells").select(stored_df.columns).union(stored_df)
    )
    snapshot_table.replace(get_latest_scrapes(cells_df))
    return snapshot_table.read()


def table_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of cells added, removed or changed since the source's previous scrape."""
    cells_df = read_table(spark, data_dir, "scraped_cells").select(
        *SCRAPE_KEYS, *POSITION_KEYS, "text"
    )
    scrape_pairs_df = materialize(
        SlicedWindow(["url"], CAPTURE_ORDER)
        .with_previous(cells_df.select(*SCRAPE_KEYS).distinct())
        .where(isnotnull("previous"))
        .select(*SCRAPE_KEYS, "previous", monotonically_increasing_id().alias("step"))
    )
    # Each `step` pairs consecutive scrapes. A scrape is new in one pair and old in the next.
    pair_sides_df = scrape_pairs_df.select(
        "step", *SCRAPE_KEYS, lit(False).alias("is_old")
    ).union(scrape_pairs_df.select("step", "url", "previous.*", lit(True)))
    # Most cells have the same text in both scrapes of a pair and are filtered out here.
    diff_df = (
        cells_df.distinct()
        .join(pair_sides_df, list(SCRAPE_KEYS))
        .groupBy("step", *POSITION_KEYS, "text")
        .agg(bool_or("is_old").alias("old"), bool_or(~col("is_old")).alias("new"))
        .where(col("old") != col("new"))
    )
    change_type = (
        when(every("new"), "added").when(every("old"), "removed").otherwise("changed")
    )
    text_cols = [
        F.max(when(col(s), col("text"))).alias(f"{s}_text") for s in ("old", "new")
    ]
    return (
        diff_df.groupBy("step", *POSITION_KEYS)
        .agg(change_type.alias("change"), *text_cols)
        .join(scrape_pairs_df, "step")
        .withColumn("previous_doc_id", col("previous.doc_id"))
        .select(
            *SCRAPE_KEYS,
            "previous_doc_id",
            *POSITION_KEYS,
            "change",
            "old_text",
            "new_text",
        )
    )


def table_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scrapes in which a captioned table's position, row count or header changed.

    These changes silently break position-based extraction.
    """
    table_keys = ["url", "caption", *CAPTURE_ORDER]
    layout_cols = ["table_pos", "n_rows", "header"]
    head_cell = when(col("section") == "head", struct("row_pos", "col_pos", "text"))
    layouts_df = (
        read_table(spark, data_dir, "scraped_cells")
        .where(isnotnull("caption"))
        .select(
            *table_keys,
            "table_pos",
            when(is_body_cell(), col("row_pos")).alias("body_row"),
            head_cell.alias("head_cell"),
        )
        .distinct()
        .groupBy(*table_keys, "table_pos")
        .agg(
            count("body_row").cast("int").alias("n_rows"),
            array_join(sort_array(collect_list("head_cell")).text, "|", "").alias(
                "header"
            ),
        )
    )
    previous_cols = [
        col("previous")[name].alias(f"previous_{name}") for name in layout_cols
    ]
    return (
        SlicedWindow(["url", "caption"], CAPTURE_ORDER)
        .with_previous(
            first_per_key(layouts_df, table_keys, ["table_pos"]), *layout_cols
        )
        .where(isnotnull("previous") & (struct(*layout_cols) != struct(*previous_cols)))
        .select(*table_keys, *layout_cols, *previous_cols)
    )


JOBS = (latest_snapshots, table_cell_changes, table_layout_drift)
