"""Futures open interest by participant type, parsed from the exchange's daily market tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    posexplode,
    struct,
    transform,
    try_subtract,
    try_sum,
    when,
)

from macrofeeds.functions.arrays import (
    has_no_nulls,
    exact_sum,
    add_positions,
    select_by_positions,
)
from macrofeeds.functions.dates import first_date
from macrofeeds.functions.numbers import dotted_count
from macrofeeds.functions.verdicts import first_failed_check
from macrofeeds.operators.keyed import last_per_key
from macrofeeds.operators.selectors import ByPath, Elements, Tables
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

# Selectors for the release date and market tables, plus the dollar table's caption and headers.
CONTAINER_ID = "divContainerIframeBmf"
RELEASE_NOTE = Elements(ByPath("div[1]/div/form/div/div[3]/p", CONTAINER_ID))
MARKET_TABLES = ByPath("div[2]/div/table", CONTAINER_ID)
DOLLAR_FUTURES = "MERCADO FUTURO DE DÓLAR"
BUY_HEADER, SELL_HEADER = "Compra", "Venda"
ALL_MARKETS_SELECTORS = FeedSelectors(
    "open_interest", notes=RELEASE_NOTE, tables=Tables(MARKET_TABLES)
)
DOLLAR_MARKET_SELECTORS = FeedSelectors(
    "open_interest", notes=RELEASE_NOTE, tables=Tables(MARKET_TABLES, DOLLAR_FUTURES)
)


def _extract_market_pages(
    captures: DataFrame, selectors: FeedSelectors = ALL_MARKETS_SELECTORS
) -> DataFrame:
    return selectors.of(captures).withColumn(
        "release_date", first_date(get("notes", 0).text)
    )


def _parse_position(cells: Column) -> Column:
    """Parse a table row into its label, group name (the label's bold text) and buy/sell counts."""
    label = get(cells, 0)
    return struct(
        label.text.alias("label"),
        label.strong_text.alias("group"),
        dotted_count(get(cells, 1).text).alias("buy"),
        dotted_count(get(cells, 3).text).alias("sell"),
    )


def _groups(positions: Column) -> Column:
    return F.filter(positions, lambda position: position.group.isNotNull())


def parse_dollar_tables(captures: DataFrame) -> DataFrame:
    """Parse each capture's release date and the header and positions of its first dollar table."""
    table = get("tables", 0)
    pages = _extract_market_pages(captures, DOLLAR_MARKET_SELECTORS).select(
        *CAPTURE_COLUMNS,
        "release_date",
        get(table["head"], 0).text.alias("header"),
        transform(table.body, _parse_position).alias("positions"),
    )
    return deduplicate_captures(pages)


@dataclass(frozen=True)
class TableLayout:
    """The 1-based numbers of the body rows that cover the whole market without double counting."""

    member_rows: tuple[int, ...]
    group_rows: tuple[int, ...]

    def outcomes(self, dollar_tables: DataFrame) -> DataFrame:
        """Select the layout's positions and add their total. Any invalid count rejects the capture."""

        def select_participants(
            row_numbers: tuple[int, ...], name_field: str
        ) -> Column:
            rows = select_by_positions(
                col("positions"), [number - 1 for number in row_numbers]
            )
            return transform(
                rows,
                lambda row: _participant_struct(row[name_field], row.buy, row.sell),
            )

        selected = col("chosen")
        total = _participant_struct(
            lit("Total"), exact_sum(selected.buy), exact_sum(selected.sell)
        )
        members = select_participants(self.member_rows, "label")
        groups = select_participants(self.group_rows, "group")
        return validate_captures(
            dollar_tables.withColumn("chosen", concat(members, groups)),
            transform(
                add_positions(concat(selected, array(total))),
                lambda row: row.withField("release_date", col("release_date")),
            ),
            {
                "no_release_date": isnotnull("release_date"),
                "no_table": isnotnull("positions"),
                "unexpected_header": F.slice("header", 2, 2)
                == lit([BUY_HEADER, SELL_HEADER]),
                "other_layout": has_no_nulls(selected.participant),
                "unreadable_count": has_no_nulls(concat(selected.buy, selected.sell)),
            },
        )


def _participant_struct(name: Column, buy: Column, sell: Column) -> Column:
    return struct(name.alias("participant"), buy.alias("buy"), sell.alias("sell"))


def _publish_snapshot(outcomes: DataFrame, space: Workspace, job: str) -> DataFrame:
    count_columns = col("buy").alias(BUY_HEADER), col("sell").alias(SELL_HEADER)
    write_csv_snapshots(
        explode_outcome_rows(get_latest_accepted(outcomes)),
        space.path(f"{job}/snapshots"),
        ["release_date", "participant", *count_columns],
    )
    return explode_outcome_rows(outcomes).select(
        "doc_id", "url", "release_date", "pos", "participant", "buy", "sell"
    )


# The exchange alternates between these two row layouts.
FIRST_LAYOUT = TableLayout(member_rows=(2, 3, 4), group_rows=(5, 7, 9, 10))
SECOND_LAYOUT = TableLayout(member_rows=(2, 3), group_rows=(4, 6, 8, 9))

OPEN_INTEREST, OPEN_INTEREST_V2 = (
    Collector(
        name,
        parse_dollar_tables,
        _publish_snapshot,
        DOLLAR_MARKET_SELECTORS,
        layout.outcomes,
    )
    for name, layout in (
        ("open_interest", FIRST_LAYOUT),
        ("open_interest_v2", SECOND_LAYOUT),
    )
)


def open_interest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the dollar-futures positions of seven participants and their total for each capture.

    The total is recomputed because the published one may be wrong. Each source's CSV snapshot is
    overwritten from its latest accepted capture.
    """
    return OPEN_INTEREST.run(Workspace(spark, data_dir, out_dir))


def open_interest_v2(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Same as `open_interest`, but for the six-participant layout. Writes separate snapshots."""
    return OPEN_INTEREST_V2.run(Workspace(spark, data_dir, out_dir))


def _parse_all_markets(captures: DataFrame) -> DataFrame:
    def parse_market(table: Column, table_pos: Column) -> Column:
        positions = transform(
            table.body,
            lambda cells: when(array_size(cells) >= 4, _parse_position(cells)),
        )
        return struct(
            col("release_date"),
            table_pos.alias("table_pos"),
            table.caption.alias("market"),
            positions.alias("positions"),
        )

    markets = col("markets")
    pages = _extract_market_pages(captures).withColumn(
        "markets", transform("tables", parse_market)
    )
    checks = {
        "no_release_date": isnotnull("release_date"),
        "no_table": exists(flatten(markets.positions), lambda row: row.isNotNull()),
    }
    return deduplicate_captures(validate_captures(pages, markets, checks))


def open_interest_all_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the positions for every market on every page, each with its participant group.

    Groups are detected by their bold label, so both layouts are supported.
    """
    space = Workspace(spark, data_dir, out_dir)
    # Each window partition is one table from one page, which fit in a single row before the explode.
    table_window = Window.partitionBy("doc_id", "table_pos").orderBy("row_pos")
    table_columns = ["doc_id", "release_date", "table_pos", "market"]
    return (
        parse_and_quarantine(space, "open_interest_all_markets", _parse_all_markets)
        .select(*table_columns, posexplode("positions").alias("row_pos", "row"))
        .where(isnotnull("row"))
        .select(
            *table_columns,
            "row_pos",
            coalesce("row.group", "row.label").alias("participant"),
            isnotnull("row.group").alias("is_group"),
            last("row.group", ignorenulls=True).over(table_window).alias("group_name"),
            "row.buy",
            "row.sell",
        )
    )


def open_interest_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's net dollar-futures position and its change from the previous release.

    Each release uses its latest capture in which all groups have valid counts.
    """
    groups = col("groups")
    has_valid_counts = (array_size(groups) > 0) & has_no_nulls(
        concat(groups.buy, groups.sell)
    )
    valid_captures = (
        parse_dollar_tables(read_table(spark, data_dir, "captures"))
        .select(
            "url",
            "release_date",
            *CAPTURE_ORDER,
            _groups(col("positions")).alias("groups"),
        )
        .where(isnotnull("release_date") & has_valid_counts)
    )
    net_positions = (
        last_per_key(valid_captures, ["url", "release_date"], CAPTURE_ORDER)
        .select("url", "release_date", inline(groups))
        .groupBy("url", "release_date", col("group").alias("participant"))
        .agg(try_sum(col("buy") - col("sell")).alias("net"))
    )
    release_window = Window.partitionBy("url", "participant").orderBy("release_date")
    return net_positions.withColumns(
        {
            "previous_date": lag("release_date").over(release_window),
            "net_change": try_subtract("net", lag("net").over(release_window)),
        }
    )


def open_interest_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each market table: groups must sum to the published total, and buys must equal sells."""

    def compute_totals(table: Column, table_pos: Column) -> Column:
        group_rows = F.filter(
            table.body, lambda cells: get(cells, 0).strong_text.isNotNull()
        )
        published_total = _parse_position(get(table.foot, 0))
        return struct(
            table_pos.alias("table_pos"),
            table.caption.alias("market"),
            exact_sum(
                transform(group_rows, lambda cells: _parse_position(cells).buy)
            ).alias("buy"),
            exact_sum(
                transform(group_rows, lambda cells: _parse_position(cells).sell)
            ).alias("sell"),
            published_total.buy.alias("printed_buy"),
            published_total.sell.alias("printed_sell"),
        )

    pages = _extract_market_pages(read_table(spark, data_dir, "captures"))
    table_totals = deduplicate_captures(
        pages.select("doc_id", transform("tables", compute_totals).alias("rows"))
    )
    buy, sell = col("buy"), col("sell")
    failed_check = first_failed_check(
        {
            "unreadable": buy.isNotNull() & sell.isNotNull(),
            "no_total": isnotnull("printed_buy") & isnotnull("printed_sell"),
            "mismatch": (buy == col("printed_buy")) & (sell == col("printed_sell")),
            "unbalanced": buy == sell,
        }
    )
    return explode_outcome_rows(table_totals).withColumn(
        "verdict", coalesce(failed_check, lit("ok"))
    )


JOBS = (
    open_interest,
    open_interest_v2,
    open_interest_all_markets,
    open_interest_net_change,
    open_interest_total_check,
)
