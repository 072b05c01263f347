"""Find and archive the workbooks, minutes and images published on captured pages.

Each `find_*` function returns outcomes whose rows form a manifest of `file_url` and `file_name`.
Each file is matched to the latest successful download of its URL on the capture date.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    concat,
    date_format,
    exists,
    get,
    isnotnull,
    lit,
    lpad,
    regexp_extract,
    replace,
    struct,
    to_date,
    transform,
)

from macrofeeds.functions import urls
from macrofeeds.functions.arrays import add_positions, drop_first
from macrofeeds.functions.dates import first_date, four_digit_year, parse_month_name
from macrofeeds.functions.text import (
    fill_template,
    is_blank,
    extract_title_suffix,
    trimmed,
    words,
)
from macrofeeds.operators.keyed import IdBitmapFilter, last_per_key, lookup_join
from macrofeeds.operators.selectors import ByPath, ByTag, Elements
from macrofeeds.plans.feeds.collector import (
    Collector,
    FeedSelectors,
    accepted,
    validate_captures,
    deduplicate_captures,
    explode_outcome_rows,
    register_shared_scan,
)
from macrofeeds.plans.files.payloads import digested, usable, wanted_bodies
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.archives import Archive
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.tables import DOWNLOAD_ORDER
from macrofeeds.workspace import Workspace

# Per-publisher selectors, URL patterns and file naming rules.
EMPLOYMENT_HEADING = Elements(ByTag("h2", "outstanding-title"), plain=True)
EMPLOYMENT_URL_TEMPLATE = "{site}/images/Novo_CAGED/{year}/{vintage}/3-tabelas.xlsx"
EMPLOYMENT_NAME_TEMPLATE = "{vintage}_caged.xlsx"
HOUSEHOLD_DEBT_LINK = Elements(ByTag("a", "download"))
HOUSEHOLD_DEBT_NAME_REPLACEMENT = ("peic_link_download_", "peic_")
PROXY_RATE_FILE_PATTERN = r"/proxy-funds-rate-data\.xlsx\?([0-9]+)"
PROXY_RATE_LINK_PATTERN = "/wp-content/uploads" + PROXY_RATE_FILE_PATTERN
TREASURY_LINKS = Elements(ByTag("a", "td-download-docs-card anual"))
TREASURY_LEADING_LINKS = 2
MINUTES_LINK = Elements(
    ByPath("div[1]/div/div/div/div[1]/div[2]/download/div/div/a", "publicacao")
)
FUEL_CARD_XPATH = "article/div/div/div/div/div/div[1]/a"
FUEL_IMAGE = Elements(ByPath(f"{FUEL_CARD_XPATH}/img", "page"), link="src")
FUEL_HEADING = Elements(ByPath(f"{FUEL_CARD_XPATH}/div/h5", "page"))
FUEL_NAME_TEMPLATE = "{vintage}_abicom.png"

EMPLOYMENT_SELECTORS = FeedSelectors("employment", headings=EMPLOYMENT_HEADING)
HOUSEHOLD_DEBT_SELECTORS = FeedSelectors("household_debt", links=HOUSEHOLD_DEBT_LINK)
PROXY_RATE_SELECTORS = FeedSelectors("proxy_rate", anchors=Elements(ByTag("a")))
TREASURY_SELECTORS = FeedSelectors("treasury", links=TREASURY_LINKS)
MINUTES_SELECTORS = FeedSelectors("policy_minutes", links=MINUTES_LINK)
FUEL_SELECTORS = FeedSelectors("fuel_report", links=FUEL_IMAGE, headings=FUEL_HEADING)

REQUEST_KEYS = ("file_url", "day")
MANIFEST_SCHEMA = (
    "doc_id long, pos int, url string, day date, vintage string, file_url string, "
    "file_name string, download_id long, fetched_at timestamp_ntz, n_bytes long, sha256 string"
)


def _build_manifest(
    pages: DataFrame,
    file_urls: Column,
    checks: Mapping[str, Column],
    name_fn: Callable[[Column], Column] = urls.last_piece,
) -> DataFrame:
    """Build manifest outcomes from `file_urls`, including the page's `vintage` if present."""
    vintage = col("vintage") if "vintage" in pages.columns else lit(None).cast("string")
    files = transform(
        file_urls,
        lambda url: struct(
            vintage.alias("vintage"),
            url.alias("file_url"),
            name_fn(url).alias("file_name"),
        ),
    )
    return deduplicate_captures(validate_captures(pages, add_positions(files), checks))


def _resolve_links(links: Column) -> Column:
    return transform(
        transform(links, trimmed), lambda link: urls.resolved(col("url"), link)
    )


def _build_first_link_manifest(
    pages: DataFrame,
    name_fn: Callable[[Column], Column] = urls.last_piece,
    **checks: Column,
) -> DataFrame:
    """Build manifest outcomes from the first of `links`, with no fallback if it is blank."""
    link = get("links", 0).link
    checks = {"no_link": ~is_blank(link), **checks}
    return _build_manifest(pages, _resolve_links(array(link)), checks, name_fn)


def find_employment_files(captures: DataFrame) -> DataFrame:
    """The workbook of the month in a heading like 'Painel - Março de 2023'."""
    heading = get("headings", 0).text
    year = get("words", 2)
    month = parse_month_name(get("words", 0))
    vintage = col("vintage")
    pages = (
        EMPLOYMENT_SELECTORS.of(captures)
        .withColumn("words", words(extract_title_suffix(heading)))
        .withColumn("vintage", concat(year, lpad(month.cast("string"), 2, "0")))
    )
    site = urls.origin(col("url"))
    return _build_manifest(
        pages,
        array(
            fill_template(
                EMPLOYMENT_URL_TEMPLATE, site=site, year=year, vintage=vintage
            )
        ),
        {
            "no_heading": heading.isNotNull(),
            "unreadable_month": month.isNotNull(),
            "unreadable_year": four_digit_year(year).isNotNull(),
        },
        lambda _: fill_template(EMPLOYMENT_NAME_TEMPLATE, vintage=vintage),
    )


def find_household_debt_files(captures: DataFrame) -> DataFrame:
    """Find the first download link and shorten its file name."""
    pages = HOUSEHOLD_DEBT_SELECTORS.of(captures)
    long_prefix, short_prefix = map(lit, HOUSEHOLD_DEBT_NAME_REPLACEMENT)
    return _build_first_link_manifest(
        pages, lambda url: replace(urls.last_piece(url), long_prefix, short_prefix)
    )


def find_proxy_rate_files(
    captures: DataFrame, link: str = PROXY_RATE_LINK_PATTERN
) -> DataFrame:
    """Find the first link to a versioned workbook, using the version as its vintage."""
    pages = (
        PROXY_RATE_SELECTORS.of(captures)
        .withColumn(
            "links", F.filter("anchors", lambda anchor: anchor.link.rlike(link))
        )
        .withColumn("vintage", regexp_extract(get("links", 0).link, link, 1))
    )
    return _build_first_link_manifest(
        pages, lambda url: urls.strip_query(urls.last_piece(url))
    )


def find_treasury_files(captures: DataFrame) -> DataFrame:
    """Find the yearly workbooks, skipping the leading matches, which link to face values."""
    pages = TREASURY_SELECTORS.of(captures)
    links = col("links.link")
    checks = {
        "no_link": array_size(links) > TREASURY_LEADING_LINKS,
        "blank_link": ~exists(links, is_blank),
    }
    return _build_manifest(
        pages, _resolve_links(drop_first(links, TREASURY_LEADING_LINKS)), checks
    )


def find_policy_minutes_files(captures: DataFrame) -> DataFrame:
    """Find the document linked by the download button."""
    return _build_first_link_manifest(MINUTES_SELECTORS.of(captures))


def find_fuel_report_files(captures: DataFrame) -> DataFrame:
    """Find the first card's image and name it after the date in the card's heading."""
    vintage = date_format(first_date(get("headings", 0).text), "yyyyMMdd")
    pages = FUEL_SELECTORS.of(captures).withColumn("vintage", vintage)
    return _build_first_link_manifest(
        pages,
        lambda _: fill_template(FUEL_NAME_TEMPLATE, vintage=col("vintage")),
        no_release_date=isnotnull("vintage"),
    )


def file_archive(space: Workspace, job: str) -> Archive:
    """Return the job's file archive, keyed by page URL and file name."""
    return space.archive(job, ["url", "file_name"], "file_url")


def get_listed_files(outcomes: DataFrame) -> DataFrame:
    """Return one row per listed file, with its capture columns and the capture date as `day`."""
    return explode_outcome_rows(accepted(outcomes)).withColumn(
        "day", to_date("fetched_at")
    )


def _with_request_keys(downloads: DataFrame) -> DataFrame:
    with_day = downloads.withColumn("day", to_date("fetched_at"))
    return with_day.withColumnRenamed("url", "file_url")


def _get_stored_attempts(
    space: Workspace, requests: list[DataFrame]
) -> list[DataFrame]:
    """Return the stored digests matching each job's `requests`, using one join for all jobs."""
    job_tags = [f"asked_by_{index}" for index in range(len(requests))]
    tagged_requests = [
        df.withColumn("asker", lit(tag)) for tag, df in zip(job_tags, requests)
    ]
    job_flags = [bool_or(col("asker") == tag).alias(tag) for tag in job_tags]
    all_requests = (
        reduce(DataFrame.union, tagged_requests).groupBy(*REQUEST_KEYS).agg(*job_flags)
    )
    matched = materialize(
        lookup_join(
            _with_request_keys(space.read("digests")),
            all_requests,
            REQUEST_KEYS,
            "inner",
        )
    )
    return [matched.where(col(tag)).drop(*job_tags) for tag in job_tags]


def _get_download_attempts(outcomes: DataFrame, space: Workspace) -> DataFrame:
    """Return digests for the listed files' downloads on their capture dates, without hashing others."""
    requests = get_listed_files(outcomes).select(*REQUEST_KEYS)

    def filter_requested(downloads: DataFrame) -> DataFrame:
        return lookup_join(
            _with_request_keys(downloads),
            requests.distinct(),
            REQUEST_KEYS,
            "left_semi",
        )

    def load_attempts() -> DataFrame:
        if "digests" in space.inputs:
            return space.pooled(_get_stored_attempts, requests)
        downloads = space.read("downloads")
        candidates = IdBitmapFilter(
            filter_requested(downloads), "download_id"
        ).candidates(downloads)
        return filter_requested(digested(candidates))

    return space.shared(
        (_get_download_attempts, outcomes), lambda: materialize(load_attempts())
    )


def _archive(
    details: list[str], outcomes: DataFrame, space: Workspace, job: str
) -> DataFrame:
    latest_downloads = last_per_key(
        usable(_get_download_attempts(outcomes, space)), REQUEST_KEYS, DOWNLOAD_ORDER
    )
    manifest = materialize(
        lookup_join(
            get_listed_files(outcomes).drop("fetched_at"),
            latest_downloads,
            REQUEST_KEYS,
        )
    )
    manifest_table = space.keyed_table(
        f"{job}/manifest", MANIFEST_SCHEMA, ["doc_id", "pos"], DOWNLOAD_ORDER
    )
    downloaded_files = manifest.dropna(subset="download_id")
    in_parallel(
        space.spark,
        lambda: manifest_table.append(manifest_table.newer(manifest)),
        lambda: file_archive(space, job).store(
            downloaded_files, partial(space.pooled, wanted_bodies)
        ),
    )
    return manifest.select(
        "doc_id", "url", *details, "file_url", "file_name", "n_bytes", "sha256"
    )


def _build_rejects(outcomes: DataFrame, space: Workspace) -> DataFrame:
    """Build rejects for invalid captures and for listed files with failed or no download attempts."""
    listed_files = get_listed_files(outcomes)
    attempts = _get_download_attempts(outcomes, space)
    unattempted = lookup_join(
        listed_files,
        attempts.select(*REQUEST_KEYS).distinct(),
        REQUEST_KEYS,
        "left_anti",
    )
    unattempted = unattempted.withColumn("reason", lit("not_requested"))
    return (
        as_rejects(outcomes, "captures")
        .union(
            as_rejects(
                attempts.withColumn("url", col("file_url")), "downloads"
            ).distinct()
        )
        .union(as_rejects(unattempted.withColumn("url", col("file_url")), "manifest"))
    )


def _make_archiver(
    name: str,
    selectors: FeedSelectors,
    find_files: Callable[[DataFrame], DataFrame],
    *details: str,
) -> Collector:
    publish = partial(_archive, list(details))
    return Collector(
        name,
        find_files,
        publish,
        selectors,
        rejects=_build_rejects,
        reads_downloads=True,
    )


EMPLOYMENT = _make_archiver(
    "employment_archive", EMPLOYMENT_SELECTORS, find_employment_files, "vintage"
)
HOUSEHOLD_DEBT = _make_archiver(
    "household_debt_archive", HOUSEHOLD_DEBT_SELECTORS, find_household_debt_files
)
PROXY_RATE = _make_archiver(
    "proxy_rate_archive", PROXY_RATE_SELECTORS, find_proxy_rate_files, "vintage"
)
TREASURY = _make_archiver(
    "treasury_archive", TREASURY_SELECTORS, find_treasury_files, "pos"
)
POLICY_MINUTES = _make_archiver(
    "policy_minutes_archive", MINUTES_SELECTORS, find_policy_minutes_files
)
FUEL_REPORT = _make_archiver(
    "fuel_report_archive", FUEL_SELECTORS, find_fuel_report_files, "vintage"
)
ARCHIVERS = (
    EMPLOYMENT,
    HOUSEHOLD_DEBT,
    PROXY_RATE,
    TREASURY,
    POLICY_MINUTES,
    FUEL_REPORT,
)


def get_archive_outcomes(space: Workspace) -> DataFrame:
    """Union the outcomes of all six archive jobs, tagged by `job`, scanning the captures once."""
    register_shared_scan(space, ARCHIVERS)
    job_outcomes = in_parallel(
        space.spark, *[partial(job.outcomes, space) for job in ARCHIVERS]
    )
    tagged_outcomes = [
        df.withColumn("job", lit(job.name)) for job, df in zip(ARCHIVERS, job_outcomes)
    ]
    return reduce(DataFrame.union, tagged_outcomes)


def employment_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the employment workbook for each page's reference month, under a dated file name."""
    return EMPLOYMENT.run(Workspace(spark, data_dir, out_dir))


def household_debt_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the first workbook linked from each household-debt page, under a shortened name."""
    return HOUSEHOLD_DEBT.run(Workspace(spark, data_dir, out_dir))


def proxy_rate_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive each proxy-rate page's workbook, stripping the version from its file name."""
    return PROXY_RATE.run(Workspace(spark, data_dir, out_dir))


def treasury_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive each treasury page's yearly bond workbooks. A failed download does not block the rest."""
    return TREASURY.run(Workspace(spark, data_dir, out_dir))


def policy_minutes_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the minutes linked from each policy-meeting page."""
    return POLICY_MINUTES.run(Workspace(spark, data_dir, out_dir))


def fuel_report_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the first report image on each fuel-price page, named by its publication date."""
    return FUEL_REPORT.run(Workspace(spark, data_dir, out_dir))


JOBS = (
    employment_archive,
    household_debt_archive,
    proxy_rate_archive,
    treasury_archive,
    policy_minutes_archive,
    fuel_report_archive,
)
