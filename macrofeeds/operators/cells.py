"""Clean, parse and aggregate tables stored as one row per cell.

`cells` has `doc_id`, `table_pos`, `section`, `row_pos`, `col_pos` and `text`, and may contain
duplicate rows. Table size is unbounded, so no step holds more than one table row, or one block of
a column, in a task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
)

from macrofeeds.functions.arrays import pad_array
from macrofeeds.functions.dates import LOOSE_DATE_PATTERN, first_date, named_month
from macrofeeds.functions.numbers import parse_locale_integer, local_number
from macrofeeds.functions.text import (
    header_name,
    is_blank,
    extract_last_revision,
    lines,
    trimmed,
    without,
)
from macrofeeds.operators.keyed import last_per_key, lookup_join
from macrofeeds.operators.sequences import SlicedWindow, sum_before
from macrofeeds.session import materialize

TABLE_KEYS = ("doc_id", "table_pos")
ROW_KEYS = (*TABLE_KEYS, "row_pos")
CELL_KEYS = (*ROW_KEYS, "col_pos")
PATCH_KEYS = ("url", "table_pos", "row_pos", "col_pos")
_TABLE_ROW_ORDER = SlicedWindow(TABLE_KEYS, ["row_pos"])


def is_body_cell() -> Column:
    """Return whether a cell is in its table's body."""
    return col("section") == "body"


def _body_cells(cells: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        cells.where(is_body_cell())
        .select(*CELL_KEYS, "text", *extra_columns)
        .distinct()
    )


def describe_tables(cells: DataFrame) -> DataFrame:
    """Return each table's `caption`, body shape, and whether it is the first with that caption."""
    is_blank_cell = (is_body_cell() & is_blank(col("text"))).alias("blank")
    caption = F.min("caption").alias("caption")
    row_stats = (
        cells.select(*CELL_KEYS, "section", "caption", is_blank_cell)
        .distinct()
        .groupBy(*ROW_KEYS)
        .agg(
            caption,
            count_if(is_body_cell()).alias("width"),
            count_if("blank").alias("blanks"),
        )
    )
    width_stats = row_stats.groupBy(*TABLE_KEYS, "width").agg(
        caption,
        count_if(col("width") > 0).alias("rows"),
        F.sum("blanks").alias("blanks"),
    )
    table_stats = materialize(
        width_stats.groupBy(*TABLE_KEYS).agg(
            caption,
            F.sum("rows").cast("int").alias("n_rows"),
            F.max("width").cast("int").alias("max_width"),
            (F.sum("rows") - max_by("rows", "width")).cast("int").alias("n_short_rows"),
            F.sum("blanks").cast("int").alias("n_blank_cells"),
        )
    )
    first_positions = table_stats.groupBy("doc_id", "caption").agg(
        F.min("table_pos").alias("first_pos")
    )
    return lookup_join(table_stats, first_positions, ["doc_id", "caption"]).select(
        *table_stats.columns,
        col("first_pos").eqNullSafe(col("table_pos")).alias("first_of_caption"),
    )


def pad_body_rows(cells: DataFrame) -> DataFrame:
    """Return non-empty body rows, renumbered, as arrays of text lines padded to equal length."""
    texts = sort_array(collect_list(struct("col_pos", "text"))).text
    rows = materialize(
        _body_cells(cells)
        .groupBy(*ROW_KEYS)
        .agg(lines(array_join(texts, "\n")).alias("tokens"))
        .withColumn("n_tokens", array_size("tokens"))
        .where(col("n_tokens") > 0)
    )
    widths = rows.groupBy(*TABLE_KEYS).agg(F.max("n_tokens").alias("width"))
    blocks = _TABLE_ROW_ORDER.cut_by_position(rows)
    renumbered = _TABLE_ROW_ORDER.scan(blocks, pos=sum_before(lit(1)))
    return lookup_join(renumbered, widths, TABLE_KEYS).select(
        *TABLE_KEYS,
        col("pos").cast("int"),
        "row_pos",
        "n_tokens",
        pad_array(col("tokens"), col("width")).alias("tokens"),
    )


def get_active_patches(patches: DataFrame) -> DataFrame:
    """Return the latest patch for each position. A null `new_text` revokes earlier patches."""
    latest = last_per_key(patches, PATCH_KEYS, ["entered_at", "patch_id"])
    return latest.dropna(subset="new_text")


def patched(cells: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the body cells with any active patch for their `url` and position applied."""
    return lookup_join(
        _body_cells(cells, "url"), get_active_patches(patches), PATCH_KEYS
    ).select(
        *CELL_KEYS,
        coalesce("new_text", "text").alias("text"),
        isnotnull("new_text").alias("patched"),
    )


def filled_down(cells: DataFrame) -> DataFrame:
    """Return the body cells with blanks forward-filled in the first column and zeroed elsewhere."""
    body = _body_cells(cells)
    is_blank_cell = is_blank(col("text"))
    is_label = col("col_pos") == 0

    def fill_blanks(
        df: DataFrame, fill_value: Column, fill_method: Column
    ) -> DataFrame:
        return df.select(
            *CELL_KEYS,
            when(is_blank_cell, fill_value).otherwise(col("text")).alias("text"),
            when(is_blank_cell, fill_method).otherwise("kept").alias("fill"),
        )

    labels = _TABLE_ROW_ORDER.scan(
        _TABLE_ROW_ORDER.cut_by_position(body.where(is_label)),
        above=_TABLE_ROW_ORDER.previous("text", where=~is_blank_cell),
    )
    label_fill_method = when(isnull("above"), "open").otherwise("carried")
    return fill_blanks(labels, col("above.text"), label_fill_method).union(
        fill_blanks(body.where(~is_label), lit("0"), lit("zero"))
    )


def parse_typed_values(cells: DataFrame) -> DataFrame:
    """Parse each body cell's last line, ignoring '*', into a `kind` and a `number` or `day`."""
    value = col("value")
    is_percent = value.endswith("%")
    kind = (
        when(coalesce(value, lit("")) == "", "blank")
        .when(isnotnull("number"), when(is_percent, "percent").otherwise("number"))
        .when(isnotnull("date"), "date")
        .when(isnotnull("month"), "month")
        .otherwise("text")
    )
    number_text = when(is_percent, left(value, length(value) - 1)).otherwise(value)
    return (
        _body_cells(cells)
        .withColumn(
            "value",
            trimmed(extract_last_revision(trimmed(without(col("text"), "*")), "\n")),
        )
        .withColumns(
            {
                "number": local_number(number_text),
                "date": when(
                    value.contains("/"), first_date(value, LOOSE_DATE_PATTERN)
                ),
                "month": when(value.contains(" de "), named_month(value)),
            }
        )
        .select(
            *CELL_KEYS,
            kind.alias("kind"),
            "number",
            coalesce("date", "month").alias("day"),
        )
    )


def compute_column_totals(cells: DataFrame) -> DataFrame:
    """Sum each count column after the first exactly. The total is null if a cell fails to parse."""
    counts = (
        _body_cells(cells)
        .where(col("col_pos") >= 1)
        .withColumn("text", trimmed(col("text")))
        .withColumn(
            "count",
            parse_locale_integer(col("text"), max_digits=15).cast("decimal(15,0)"),
        )
    )
    n_invalid = count_if(isnull("count"))
    return (
        counts.groupBy(*TABLE_KEYS, "col_pos")
        .agg(
            count("count").cast("int").alias("n_counts"),
            n_invalid.cast("int").alias("n_bad"),
            when(n_invalid == 0, F.sum("count").try_cast("long")).alias("total"),
        )
        .where(col("n_counts") > 0)
    )


def key_cells_by_header(cells: DataFrame) -> DataFrame:
    """Key body cells by header name, dropping those without one. The rightmost duplicate is kept."""
    column_keys = [*TABLE_KEYS, "col_pos"]
    field_keys = [*ROW_KEYS, "field"]
    field_name = nullif(header_name(col("text")), lit(""))
    headers = (
        cells.where((col("section") == "head") & (col("row_pos") == 0))
        .select(
            *column_keys,
            coalesce(field_name, concat(lit("_c"), "col_pos")).alias("field"),
        )
        .distinct()
    )
    with_headers = lookup_join(_body_cells(cells), headers, column_keys, "inner")
    return last_per_key(
        with_headers.select(*field_keys, "col_pos", "text"), field_keys, ["col_pos"]
    )
