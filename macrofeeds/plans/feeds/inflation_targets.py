"""Parse the central bank's inflation target table, which has ragged rows.

A row's layout is inferred from its number of tokens (the lines of its cells): 7 is a regular year,
6 a year without actual inflation yet, 5 a year whose regulation and date cells span from a row
above, and 12 or 13 a revised year with two lines per cell.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    inline,
    last,
    lit,
    nullif,
    replace,
    struct,
    transform,
    when,
)

from macrofeeds.functions.arrays import (
    has_no_nulls,
    add_positions,
    pad_array,
    pairs,
    shifted,
)
from macrofeeds.functions.dates import four_digit_year, month_start
from macrofeeds.functions.numbers import local_number, sign_of_sum
from macrofeeds.functions.text import (
    matches_fully,
    extract_last_revision,
    lines,
    without,
)
from macrofeeds.operators.keyed import last_per_key
from macrofeeds.operators.selectors import ByPath, Elements
from macrofeeds.plans.feeds.collector import (
    CAPTURE_COLUMNS,
    Collector,
    FeedSelectors,
    parse_and_quarantine,
    validate_captures,
    get_latest_accepted,
    deduplicate_captures,
    explode_outcome_rows,
)
from macrofeeds.sinks.exports import write_csv_snapshots
from macrofeeds.sources.tables import CAPTURE_ORDER, read_table
from macrofeeds.workspace import Workspace

# The table's XPath in the page, and its output column names.
TABLE_PATH = ByPath(
    "/html/body/app-root/app-root/div/div/main/dynamic-comp/div/div[7]/div/div/table"
)
ROW_SELECTORS = FeedSelectors(
    "inflation_targets", found=Elements(ByPath(f"{TABLE_PATH}/tbody/tr"))
)
FIELDS = (
    "ano",
    "norma",
    "data",
    "meta",
    "tamanho_intervalo",
    "intervalo_tolerancia",
    "inflacao_efetiva",
)


def _repair_row(tokens: Column) -> Column:
    """Normalize a row to seven fields (revised ones as two lines), or null for an unknown layout."""
    token_count = array_size(tokens)
    revisions = transform(
        pairs(F.slice(tokens, 2, 10)), lambda pair: array_join(pair, "\n")
    )
    year = F.slice(tokens, 1, 1)
    actual_inflation = F.slice(tokens, 12, 1)
    return (
        when(token_count == 5, shifted(tokens, start=1, distance=2))
        .when(token_count.isin(6, 7), pad_array(tokens, lit(len(FIELDS))))
        .when(token_count.isin(12, 13), concat(year, revisions, actual_inflation))
    )


def _to_record(fields: Column) -> Column:
    record = struct(*[fields[index].alias(name) for index, name in enumerate(FIELDS)])
    return when(fields.isNotNull(), record.withField("ano", without(fields[0], "*")))


def _extract_target_pages(captures: DataFrame) -> DataFrame:
    """Return each capture with a `years` array of its normalized, non-empty table rows."""
    pages = ROW_SELECTORS.of(captures)
    tokens = transform(array_remove("found.text", ""), lines)
    years = transform(transform(tokens, _repair_row), _to_record)
    return pages.select(*CAPTURE_COLUMNS, years.alias("years"))


def _table_checks() -> dict[str, Column]:
    return {
        "no_table": array_size("years") > 0,
        "unknown_row_shape": has_no_nulls(col("years")),
    }


def _latest_revision(field: Column) -> Column:
    return extract_last_revision(field, "\n")


def parse_bands(captures: DataFrame) -> DataFrame:
    """Parse each capture's years and band widths, rejecting the capture if any row is unparseable."""

    def parse_band(row: Column) -> Column:
        width = _latest_revision(row.tamanho_intervalo)
        return struct(
            month_start(row.ano, lit(1)).alias("year"),
            when(matches_fully(width, "[0-9,]+"), local_number(width)).alias(
                "band_width"
            ),
        )

    bands = col("bands")
    pages = _extract_target_pages(captures).withColumn(
        "bands", transform("years", parse_band)
    )
    checks = _table_checks() | {
        "unreadable_year": has_no_nulls(bands.year),
        "unreadable_width": has_no_nulls(bands.band_width),
    }
    return deduplicate_captures(validate_captures(pages, add_positions(bands), checks))


def _publish_bands(outcomes: DataFrame, space: Workspace, job: str) -> DataFrame:
    write_csv_snapshots(
        explode_outcome_rows(get_latest_accepted(outcomes)),
        space.path(f"{job}/snapshots"),
        [col("year").alias("ano"), col("band_width").alias("tamanho_intervalo")],
        sep=",",
    )
    return explode_outcome_rows(outcomes).select(
        "doc_id", "url", "pos", "year", "band_width"
    )


INFLATION_TARGET_BANDS = Collector(
    "inflation_target_bands", parse_bands, _publish_bands, ROW_SELECTORS
)


def inflation_target_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest revision of each year's tolerance band width, for every captured page.

    Each source's CSV snapshot is overwritten from its latest accepted capture.
    """
    return INFLATION_TARGET_BANDS.run(Workspace(spark, data_dir, out_dir))


def _parse_tables(captures: DataFrame) -> DataFrame:
    pages = _extract_target_pages(captures)
    return deduplicate_captures(
        validate_captures(pages, add_positions(col("years")), _table_checks())
    )


def inflation_target_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the full target table of every captured page, normalized to seven string fields.

    Row-spanning regulations and dates are forward-filled, revised values are joined with ' e ', and
    missing actual inflation is set to 0.
    """
    space = Workspace(spark, data_dir, out_dir)
    # Window partitions stay small: each is one page's table, which fit in one row before exploding.
    page_window = Window.partitionBy("doc_id").orderBy("pos")
    fields = {name: replace(name, lit("\n"), lit(" e ")) for name in FIELDS}
    for rowspan_field in ("norma", "data"):
        fields[rowspan_field] = last(fields[rowspan_field], ignorenulls=True).over(
            page_window
        )
    fields["inflacao_efetiva"] = coalesce(nullif("inflacao_efetiva", lit("")), lit("0"))
    rows = parse_and_quarantine(space, "inflation_target_table", _parse_tables)
    return rows.withColumns(fields).select("doc_id", "pos", *FIELDS)


def inflation_target_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each year's inflation as above, within or below its band, using the latest figures.

    Unparseable rows are skipped individually. Band limits are inclusive, so values are compared
    using their exact decimal digits to avoid rounding errors.
    """
    text_columns = {
        "target": _latest_revision(col("meta")),
        "width": _latest_revision(col("tamanho_intervalo")),
        "outcome": col("inflacao_efetiva"),
    }
    pages = _extract_target_pages(read_table(spark, data_dir, "captures"))
    completed_years = (
        pages.select("url", *CAPTURE_ORDER, inline(add_positions(col("years"))))
        .withColumns({"year": four_digit_year(col("ano")), **text_columns})
        .select("url", "year", *CAPTURE_ORDER, "pos", *text_columns)
        .where(
            has_no_nulls(
                array("year", *[local_number(col(name)) for name in text_columns])
            )
        )
    )
    target, width, actual_inflation = map(col, text_columns)
    band_status = (
        when(sign_of_sum((1, actual_inflation), (-1, target), (-1, width)) > 0, "above")
        .when(sign_of_sum((1, actual_inflation), (-1, target), (1, width)) < 0, "below")
        .otherwise("within")
    )
    return last_per_key(
        completed_years, ["url", "year"], [*CAPTURE_ORDER, "pos"]
    ).select(
        "url",
        "year",
        "doc_id",
        *[local_number(col(name)).alias(name) for name in text_columns],
        band_status.alias("verdict"),
    )


JOBS = (inflation_target_bands, inflation_target_table, inflation_target_misses)
