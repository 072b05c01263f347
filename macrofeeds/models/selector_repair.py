"""Propose replacement selectors after a publisher changes its page layout.

The pages that a source's jobs accept provide the features of each target element: its classes, its
ancestors, its position among its peers, and the pattern of its text and link. In a rejected page,
the element that best matches these features is proposed, by path or class like the old selector,
unless that path or class identifies a different element in the accepted pages. If the old selector
still selects that element, the page was rejected for another reason and needs no proposal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    inline,
    isnull,
    least,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_date,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from macrofeeds.functions.arrays import add_positions
from macrofeeds.functions.dates import MONTH_NAMES, PADDED_DATE_PATTERN
from macrofeeds.functions.text import words
from macrofeeds.functions.urls import last_piece
from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.keyed import last_per_key, lookup_join
from macrofeeds.operators.selectors import ByPath, ByTag, CandidateElements
from macrofeeds.plans.feeds import fiscal_forecasts, inflation_targets, open_interest
from macrofeeds.plans.feeds import published_files as files
from macrofeeds.plans.feeds.collector import (
    FeedSelectors,
    deduplicate_captures,
    pre_extract_captures,
)
from macrofeeds.plans.feeds.daily_run import COLLECTORS
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sources.tables import read_table

MIN_SIMILARITY = 0.25
SOURCE_KEYS = ("feed", "url", "target")
PAGE_KEYS = (*SOURCE_KEYS, "selector", "doc_id", "fetched_at")


@dataclass(frozen=True)
class SelectorTarget:
    """An element that a feed's jobs extract, whose link or text matches the regex `form`.

    Of the elements at `place` that also match `needs`, the jobs select the first, or all if `many`
    is set. They read the element, or its subpath `below`, into the `field` of their selection.
    """

    feed: str
    name: str
    field: str
    place: ByTag | ByPath
    form: str
    needs: str = ""
    many: bool = False
    below: str = ""

    def search(self) -> Column:
        """Return a struct of the target, its candidate `elements` and selected positions (`taken`)."""
        elements = add_positions(col(self.feed)[self.name])
        matches = F.filter(
            elements,
            lambda element: element.found & _content(element).rlike(self.needs),
        )
        return struct(
            lit(self.name).alias("target"),
            lit(str(self.place)).alias("selector"),
            lit(isinstance(self.place, ByTag)).alias("by_class"),
            elements.alias("elements"),
            (matches.pos if self.many else F.slice(matches.pos, 1, 1)).alias("taken"),
        )


_FILE_EXTENSION_PATTERN = r"(?i)\.(?:xlsx?|pdf|png)"
_DOLLAR_CAPTION_PATTERN = f"^{open_interest.DOLLAR_FUTURES}\n"
_VERSIONED_FILE_PATTERN = r"\.xlsx\?[0-9]"
_YEAR_PATTERN = "(?m)^[0-9]{4}"
_TOPIC_PATTERN = r"[^\W\d]{3}"
_VALUE_PATTERN = r"^-?[0-9]"
_ROWS_XPATH = "/tbody/tr"
TARGETS = (
    SelectorTarget(
        "open_interest",
        "date",
        "notes",
        open_interest.RELEASE_NOTE.where,
        PADDED_DATE_PATTERN,
    ),
    SelectorTarget(
        "open_interest",
        "table",
        "tables",
        open_interest.MARKET_TABLES,
        _DOLLAR_CAPTION_PATTERN,
    ),
    SelectorTarget(
        "inflation_targets",
        "table",
        "found",
        inflation_targets.TABLE_PATH,
        _YEAR_PATTERN,
        below=_ROWS_XPATH,
    ),
    SelectorTarget(
        "fiscal_forecasts",
        "date",
        "notes",
        fiscal_forecasts.RELEASE_NOTE.where,
        PADDED_DATE_PATTERN,
    ),
    SelectorTarget(
        "fiscal_forecasts",
        "topic",
        "topics",
        fiscal_forecasts.TOPICS.where,
        _TOPIC_PATTERN,
        many=True,
    ),
    SelectorTarget(
        "fiscal_forecasts",
        "value",
        "values",
        fiscal_forecasts.VALUES.where,
        _VALUE_PATTERN,
        many=True,
    ),
    SelectorTarget(
        "employment",
        "date",
        "headings",
        files.EMPLOYMENT_HEADING.where,
        "|".join(MONTH_NAMES),
    ),
    SelectorTarget(
        "household_debt",
        "link",
        "links",
        files.HOUSEHOLD_DEBT_LINK.where,
        _FILE_EXTENSION_PATTERN,
    ),
    SelectorTarget(
        "proxy_rate",
        "link",
        "anchors",
        ByTag("a"),
        _VERSIONED_FILE_PATTERN,
        needs=files.PROXY_RATE_LINK_PATTERN,
    ),
    SelectorTarget(
        "treasury",
        "link",
        "links",
        files.TREASURY_LINKS.where,
        _FILE_EXTENSION_PATTERN,
        many=True,
    ),
    SelectorTarget(
        "policy_minutes",
        "link",
        "links",
        files.MINUTES_LINK.where,
        _FILE_EXTENSION_PATTERN,
    ),
    SelectorTarget(
        "fuel_report", "link", "links", files.FUEL_IMAGE.where, _FILE_EXTENSION_PATTERN
    ),
    SelectorTarget(
        "fuel_report", "date", "headings", files.FUEL_HEADING.where, PADDED_DATE_PATTERN
    ),
)


def _content(element: Column) -> Column:
    return coalesce(element.link, element.text)


def _element_selector(element: Column, by_class: Column) -> Column:
    """Return 'tag.classes' if `by_class` is true and the element has classes, else its path."""
    class_selector = concat_ws(".", element.tag, element.classes)
    return when(by_class & (element.classes != ""), class_selector).otherwise(
        element.path
    )


def _element_signature(element: Column, selector: Column) -> Column:
    """Return the element's attributes that are stable across releases, with digits masked."""
    return struct(
        selector.alias("address"),
        *[
            element[name].alias(name)
            for name in ("path", "classes", "peer_pos", "n_peers")
        ],
        regexp_replace(element.text, "[0-9]+", "9").alias("text"),
        regexp_replace(last_piece(element.link), "[0-9]+", "9").alias("file_name"),
    )


def _signature_features(signature: Column) -> Column:
    """Return a signature's features. There are many, so apply this to distinct signatures only."""
    text = signature.text
    file_name = signature.file_name
    features_by_kind = {
        "address": array(signature.address),
        "within": regexp_extract_all(signature.path, lit(r"/([^/\[]+)")),
        "class": words(signature.classes),
        "peer": array(
            signature.peer_pos.cast("string"),
            concat_ws("/", signature.peer_pos, signature.n_peers),
        ),
        "word": words(text),
        "link": array_append(words(file_name), file_name),
        "shape": array(
            regexp_replace(coalesce(file_name, text), r"\p{L}[\p{L} _]*", "a")
        ),
    }

    def prefix_features(kind: str) -> Column:
        return transform(
            features_by_kind[kind], lambda value: concat(lit(f"{kind}:"), value)
        )

    return array_distinct(
        flatten(array_compact(array(*map(prefix_features, features_by_kind))))
    )


def _with_candidate_selectors(selection: FeedSelectors) -> FeedSelectors:
    candidate_selectors = {
        t.name: CandidateElements(t.place, t.form)
        for t in TARGETS
        if t.feed == selection.feed
    }
    return FeedSelectors(selection.feed, **selection.selectors, **candidate_selectors)


def lookalikes(pages: DataFrame) -> DataFrame:
    """Return one row per page, target and candidate element, with a null `pos` if there is none.

    `accepted` is true if any of the feed's jobs accepts the page, and `is_taken` if the old
    selector selects the element. Each page is parsed once for both.
    """
    jobs = [collector for collector in COLLECTORS.values() if collector.selection]
    selections = [_with_candidate_selectors(job.selection) for job in jobs]
    extracted = pre_extract_captures(pages.where(is_http_ok()), selections)
    outcomes = [
        job.view(job.parse(extracted)).select("doc_id", "reason") for job in jobs
    ]
    outcomes_by_doc = reduce(DataFrame.union, outcomes).groupBy("doc_id")
    searches = array(*[target.search() for target in TARGETS])
    feed_searches = F.filter(
        searches, lambda search: search.elements.isNotNull()
    ).alias("searches")
    element = col("element")
    return (
        deduplicate_captures(
            extracted.select("doc_id", "feed", "url", "fetched_at", feed_searches)
        )
        .join(
            outcomes_by_doc.agg(bool_or(isnull("reason")).alias("accepted")), "doc_id"
        )
        .select("*", inline("searches"))
        .withColumn("element", explode_outer("elements"))
        .withColumn("proposal", _element_selector(element, col("by_class")))
        .select(
            *PAGE_KEYS,
            "accepted",
            "element.pos",
            "proposal",
            array_contains("taken", element.pos).eqNullSafe(True).alias("is_taken"),
            when(
                element.isNotNull(), _element_signature(element, col("proposal"))
            ).alias("look"),
            substring_index(_content(element), "\n", 1).alias("example"),
            xxhash64(coalesce(last_piece(element.link), element.text)).alias("content"),
        )
    )


def count_features(candidates: DataFrame) -> DataFrame:
    """Count all candidates and selected candidates in accepted pages, per source and feature."""
    return materialize(
        candidates.where("accepted")
        .dropna(subset="look")
        .groupBy(*SOURCE_KEYS, "look")
        .agg(count("*").alias("n"), count_if("is_taken").alias("n_wanted"))
        .withColumn("trait", explode(_signature_features(col("look"))))
        .groupBy(*SOURCE_KEYS, "trait")
        .agg(F.sum("n").alias("n"), F.sum("n_wanted").alias("n_wanted"))
    )


def compute_feature_weights(
    counts: DataFrame, keys: Sequence[str] = SOURCE_KEYS
) -> DataFrame:
    """Compute each feature's similarity weight, normalized so a typical target element scores 1."""
    n_selected = F.sum("n_wanted")
    # A feature weighs more when it is common among selected elements and rare among the others.
    weight = (n_selected / F.sum("n") * n_selected).alias("weight")
    weights = materialize(
        counts.groupBy(*keys, "trait").agg(n_selected.alias("n_wanted"), weight)
    )
    typical_scores = weights.groupBy(*keys).agg(
        try_divide(F.sum(col("weight") * col("n_wanted")), F.max("n_wanted")).alias(
            "typical"
        )
    )
    return lookup_join(weights, typical_scores, keys).withColumn(
        "share", col("weight") / col("typical")
    )


def _signature_id() -> Column:
    return unhex(sha2(to_json(struct(*SOURCE_KEYS, "look")), 256)).alias("look_id")


def distinct_features(candidates: DataFrame) -> DataFrame:
    """Return one row per source, signature and feature (`trait`), deduplicated across pages."""
    signatures = (
        candidates.select(*SOURCE_KEYS, "look").dropna(subset="look").distinct()
    )
    with_ids = signatures.select("*", _signature_id())
    return with_ids.select(
        *SOURCE_KEYS,
        "look_id",
        explode(_signature_features(col("look"))).alias("trait"),
    )


def with_similarity(candidates: DataFrame, signature_scores: DataFrame) -> DataFrame:
    """Add each candidate's similarity score (`likeness`) and negated position (`earliness`)."""
    with_ids = candidates.select(
        "*", _signature_id(), (-col("pos")).alias("earliness")
    ).drop("look")
    # Spark estimates the element count from the page count and would otherwise broadcast them.
    return lookup_join(
        with_ids, signature_scores.hint("shuffle_hash"), ["look_id"]
    ).drop("look_id")


def propose_page_selectors(reference: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the best candidate for each target that has moved in a rejected page.

    Both inputs are outputs of `lookalikes`. The `proposal` is null if the target is missing and no
    candidate is similar enough.
    """
    rejected = pages.where(~col("accepted"))
    is_conflicting_selector = col("trait").startswith("address:") & col(
        "n_wanted"
    ).eqNullSafe(0)
    similarity = F.round(least(zeroifnull(F.sum("share")), lit(1.0)), 3)
    signature_scores = (
        lookup_join(
            distinct_features(rejected),
            compute_feature_weights(count_features(reference)),
            [*SOURCE_KEYS, "trait"],
        )
        .groupBy("look_id")
        .agg(
            when(bool_or(is_conflicting_selector), 0.0)
            .otherwise(similarity)
            .alias("likeness")
        )
    )
    scored = with_similarity(rejected, signature_scores).fillna({"likeness": 0.0})
    is_similar = col("likeness") >= MIN_SIMILARITY
    ranked = scored.withColumn("stands", is_similar | col("is_taken"))
    best = last_per_key(
        ranked, PAGE_KEYS, ["stands", "likeness", "is_taken", "earliness"]
    )
    masked_columns = {
        name: when(is_similar, col(name)) for name in ("proposal", "example", "content")
    }
    is_new = ~col("is_taken") & ~col("proposal").eqNullSafe(col("selector"))
    return best.where(is_new).withColumns(masked_columns)


def _summarize_proposals(proposals: DataFrame, *extra_aggs: Column) -> DataFrame:
    return proposals.groupBy(*SOURCE_KEYS, "selector", "proposal").agg(
        count("*").alias("n_pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max("likeness").alias("likeness"),
        F.max("doc_id").alias("example_doc_id"),
        max_by("example", "doc_id").alias("example"),
        *extra_aggs,
    )


def selector_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new selector for each table, date or link that has moved in a rejected page.

    Returns one row per source, target and `proposal`, with the count and time range of the pages it
    would repair, its similarity to the known element (`likeness`, 0 to 1), and an example for
    review. A null proposal counts the pages where the target is missing with no likely replacement.
    """
    candidates = materialize(lookalikes(read_table(spark, data_dir, "captures")))
    return _summarize_proposals(propose_page_selectors(candidates, candidates))


def redesigned_captures(pages: DataFrame) -> DataFrame:
    """Convert rows of `redesigned_pages` to successful captures."""
    return pages.withColumns(
        {"doc_id": col("page_id"), "status": lit(200), "error": lit("")}
    )


def redesign_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose and validate selectors for the page redesigns that publishers are testing.

    Returns the same rows as `selector_repair`, for `redesigned_pages`. `n_checked` counts the pages
    whose source also has an accepted capture on the same day, and `n_confirmed` those where the
    proposed element has the text or file name that the old selector extracts from that capture.
    """
    redesigned = redesigned_captures(read_table(spark, data_dir, "redesigned_pages"))
    reference, redesign_candidates = in_parallel(
        spark,
        lambda: materialize(lookalikes(read_table(spark, data_dir, "captures"))),
        lambda: materialize(lookalikes(redesigned)),
    )
    day = to_date("fetched_at").alias("day")
    published = reference.where(col("accepted") & col("is_taken")).select(
        *SOURCE_KEYS, day, "content"
    )
    proposals = propose_page_selectors(reference, redesign_candidates).select("*", day)
    for flag, join_keys in (
        ("checked", [*SOURCE_KEYS, "day"]),
        ("confirmed", published.columns),
    ):
        flag_lookup = published.select(*join_keys, lit(True).alias(flag)).distinct()
        proposals = lookup_join(proposals, flag_lookup, join_keys)
    counts = [count(flag).alias(f"n_{flag}") for flag in ("checked", "confirmed")]
    return _summarize_proposals(proposals, *counts).withColumnRenamed(
        "example_doc_id", "example_page_id"
    )


JOBS = (selector_repair, redesign_selectors)
