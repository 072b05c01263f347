"""Fetch URLs in bulk, retrying each failed request once.

Recomputing a fetch would resend the request and could return a different response, so responses
are persisted to a table before anything reads them.
"""

from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    shiftleft,
    spark_partition_id,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from macrofeeds.functions.verdicts import (
    first_failed_check,
    http_status_checks,
    is_http_ok,
)
from macrofeeds.operators.keyed import (
    repartition_by_row_count,
    last_per_key,
    filter_to_range,
)
from macrofeeds.session import materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sinks.tables import Table
from macrofeeds.sources.bodies import body_digest, load_full_body
from macrofeeds.sources.headers import (
    DEFAULT_HEADERS,
    HeaderRules,
    build_request_headers,
)
from macrofeeds.sources.journal import Journal
from macrofeeds.sources.saved_pages import decode_files
from macrofeeds.sources.tables import LARGE_BODY_FIELD, SCHEMAS, get_schema_ddl
from macrofeeds.sources.transports import (
    RESPONSE_SCHEMA,
    MAX_ATTEMPTS,
    HttpTransport,
    ReplayTransport,
    Transport,
)
from macrofeeds.workspace import Workspace

RESPONSES_SCHEMA = f"url string, {RESPONSE_SCHEMA}, attempt int"
DAILY_KEYS = ("url", "day")
FILE_REQUEST_KEYS = ("source_url", "url", "day")
# Larger pages may exceed the JVM's maximum string size once decoded.
MAX_PAGE_BYTES = 1 << 29

_REQUEST_COLUMNS_DDL = "day date, attempt int, accept string, referer string, recorded_id long, journal_file string"
FETCHED_SCHEMAS = {
    "captures": f"{SCHEMAS['captures']}, {LARGE_BODY_FIELD}, {_REQUEST_COLUMNS_DDL}",
    "downloads": f"{SCHEMAS['downloads']}, source_url string, {_REQUEST_COLUMNS_DDL}",
}


def fetch(
    requests: DataFrame,
    transport: Transport,
    response_table: Table,
    keys: Sequence[str] = ("url",),
    to_table_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run the request attempts not yet in `response_table` and return all stored responses.

    `requests` must be unique on `keys`. `to_table_rows` maps responses to the table's schema.
    Responses journaled by an interrupted run are recovered first.
    """
    journal = Journal(
        response_table,
        f"{get_schema_ddl(requests.drop('headers'))}, attempt int, {RESPONSE_SCHEMA}",
    )
    for batch in journal.left_over():
        response_table.append(to_table_rows(batch))
    prior_attempts = response_table.read()
    if "day" in keys and response_table.exists():
        prior_attempts = filter_to_range(prior_attempts, requests, "day")
    attempts_used = F.max(
        when(is_http_ok(), MAX_ATTEMPTS).otherwise(col("attempt"))
    ).alias("attempt")
    pending = materialize(
        requests.join(
            prior_attempts.groupBy(*keys).agg(attempts_used), list(keys), "left"
        )
        .withColumn("attempt", zeroifnull("attempt") + 1)
        .where(col("attempt") <= MAX_ATTEMPTS)
    )
    if not pending.isEmpty():
        with closing(transport(pending, keys, journal)) as batches:
            for batch in batches:
                response_table.append(to_table_rows(batch))
    return response_table.read()


def get_last_attempts(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each request's last response, with a body digest on success or `reason` on failure."""
    digest_columns = {
        name: when(is_http_ok(), value) for name, value in body_digest().items()
    }
    return _get_last_responses(responses.withColumns(digest_columns), keys)


def _get_last_responses(
    responses: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    # Failed responses compress so well that one input split may hold them all, which is too many
    # rows for a single task to sort.
    repartitioned = repartition_by_row_count(
        responses.drop("body", "large_body"), keys, max_rows
    )
    latest = last_per_key(repartitioned, keys, ["attempt", "fetched_at"])
    return latest.withColumn("reason", first_failed_check(http_status_checks()))


def request_queue_table(space: Workspace, job: str) -> Table:
    """Return the table of requests that a job has queued for `fetch_with_retry`."""
    return space.table(f"{job}/fetch_queue", SCHEMAS["fetch_queue"])


def queue_responses_table(space: Workspace, job: str) -> Table:
    """Return the table of responses that `fetch_with_retry` received for a job's queue."""
    return space.body_table(f"{job}/answers", RESPONSES_SCHEMA)


def fetch_with_retry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: Transport | None = None,
    queue: str | None = None,
) -> DataFrame:
    """Fetch each queued URL, retry failures once, and report the last response.

    By default, responses are replayed from the `downloads` table; pass `Network()` to send real
    requests. A restart skips attempts that are already stored. If `queue` names a job, that job's
    queue is fetched instead of the `fetch_queue` table and the responses are stored alongside it.
    """
    space = Workspace(spark, data_dir, out_dir)
    job = "fetch_with_retry"
    queued = (
        request_queue_table(space, queue).read() if queue else space.read("fetch_queue")
    )
    requests = (
        queued.dropna(subset="url")
        .groupBy("url")
        .agg(count("*").alias("n_requests"), F.min("request_id").alias("request_id"))
    )
    transport = transport or ReplayTransport(space.read("downloads"))
    responses = fetch(
        requests.select("url"), transport, queue_responses_table(space, queue or job)
    )
    results = materialize(requests.join(get_last_attempts(responses, ["url"]), "url"))
    space.quarantine(
        job,
        as_rejects(results, "fetch_queue"),
        as_rejects(
            queued.withColumn("reason", when(isnull("url"), "no_url")), "fetch_queue"
        ),
    )
    attempts = col("attempt").alias("attempts")
    return results.select("url", "n_requests", attempts, "status", "n_bytes", "sha256")


def fetched_table(space: Workspace, name: str) -> Table:
    """Return the table of `captures` or `downloads` fetched into the output directory."""
    return space.body_table(f"live/{name}", FETCHED_SCHEMAS[name])


def _assign_row_ids(responses: DataFrame, table: Table, id_column: str) -> DataFrame:
    """Assign IDs above the stored maximum, combining the row's partition offset and partition ID."""
    max_id = table.read().agg(zeroifnull(F.max(id_column))).first()[0]
    row_offset = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return responses.withColumns(
        {
            id_column: max_id + 1 + shiftleft(row_offset, 20) + spark_partition_id(),
            "fetched_at": coalesce("fetched_at", col("day").cast("timestamp_ntz")),
        }
    )


def _with_headers(
    requests: DataFrame, source_url_column: str, rules: HeaderRules
) -> DataFrame:
    """Add per-source `headers`. Only Accept and Referer are stored, as others may hold secrets."""
    prepared = requests.withColumn(
        "headers", build_request_headers(rules, col(source_url_column), col("feed"))
    )
    return prepared.withColumns(
        {
            name: try_element_at("headers", lit(name.title()))
            for name in ("accept", "referer")
        }
    )


def poll(
    space: Workspace, due: DataFrame, transport: Transport, rules: HeaderRules
) -> DataFrame:
    """Poll each `url` of a `feed` for its `day` unless already polled, and return all captures."""
    captures = fetched_table(space, "captures")

    def to_capture_rows(responses: DataFrame) -> DataFrame:
        if ("body", "binary") in responses.dtypes:
            charset = regexp_extract("content_type", r'(?i)charset="?([\w-]+)', 1)
            with_content = responses.withColumns(
                {"content": load_full_body(MAX_PAGE_BYTES), "charset": charset}
            )
            size_error = when(
                col("large_body.n_bytes") > MAX_PAGE_BYTES, "too long for a text"
            )
            decoded_columns = {
                "body": col("text"),
                "error": coalesce("error", size_error),
            }
            responses = decode_files(with_content).withColumns(decoded_columns)
        return _assign_row_ids(responses, captures, "doc_id")

    requests = _with_headers(due.select(*DAILY_KEYS, "feed"), "url", rules)
    return fetch(requests, transport, captures, DAILY_KEYS, to_capture_rows)


def download(
    space: Workspace, files: DataFrame, transport: Transport, rules: HeaderRules
) -> DataFrame:
    """Fetch each `url` once per `source_url` and `day`, and return all downloads.

    Request headers depend on the source page and its `feed`, not on where the file is hosted.
    """
    downloads = fetched_table(space, "downloads")

    def to_download_rows(responses: DataFrame) -> DataFrame:
        with_null_redirect = responses.withColumn(
            "redirect_to", lit(None).cast("string")
        )
        return _assign_row_ids(with_null_redirect, downloads, "download_id")

    requests = _with_headers(
        files.select(*FILE_REQUEST_KEYS, "feed").distinct(), "source_url", rules
    )
    return fetch(requests, transport, downloads, FILE_REQUEST_KEYS, to_download_rows)


def parse_day_or_today(day: str | None) -> Column:
    """Parse a yyyy-mm-dd string into a date literal, defaulting to today in UTC."""
    return lit(date.fromisoformat(day) if day else datetime.now(UTC).date())


def get_due_sources(space: Workspace, day: str | None) -> DataFrame:
    """Return the `url` and `feed` of watchlist sources active on `day` (default: today in UTC)."""
    poll_date = parse_day_or_today(day)
    is_due = poll_date.between(col("first_day"), coalesce("last_day", poll_date))
    return (
        space.read("watchlist")
        .where(is_due)
        .select("url", "feed", poll_date.alias("day"))
    )


def get_recorded_days(space: Workspace) -> DataFrame:
    """Expand the watchlist by `day`. Open-ended entries run through the latest capture date."""
    last_capture_date = (
        space.read("captures").agg(F.max(to_date("fetched_at"))).scalar()
    )
    # Repartition first: one small watchlist file can explode into millions of rows, too many for
    # a single task.
    return materialize(
        space.read("watchlist")
        .repartition(space.spark.sparkContext.defaultParallelism, "url")
        .withColumn("last_day", coalesce("last_day", last_capture_date))
        .where(col("first_day") <= col("last_day"))
        .select("url", "feed", explode(sequence("first_day", "last_day")).alias("day"))
    )


def load_daily_recording(
    space: Workspace, name: str, id_column: str
) -> ReplayTransport:
    """Return a transport that replays responses from an input table, matched by URL and day."""
    return ReplayTransport(
        space.read(name).withColumn("day", to_date("fetched_at")), id_column, DAILY_KEYS
    )


def capture_count_upper_bound(space: Workspace, due: DataFrame) -> int:
    """Return an upper bound on the capture count for the `due` days after the next `poll`."""
    captures = fetched_table(space, "captures")
    n_stored = (
        filter_to_range(captures.read(), due, "day").count() if captures.exists() else 0
    )
    return n_stored + MAX_ATTEMPTS * due.count()


def get_last_polls(
    captures: DataFrame, due: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return the last attempt of each due poll, without its body and with a `reason` on failure.

    Pass `max_rows`, an upper bound on the number of `captures`, to avoid a scan to count them.
    """
    latest = _get_last_responses(captures, DAILY_KEYS, max_rows)
    # Force a sort-merge join: Spark estimates `due` to be as small as the watchlist and would
    # broadcast it regardless of its actual size.
    return materialize(latest.join(due.hint("merge"), list(DAILY_KEYS), "left_semi"))


def fetch_live_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str | None = None,
    transport: Transport | None = None,
    headers: HeaderRules = DEFAULT_HEADERS,
) -> DataFrame:
    """Poll the URLs active on `day` (default: today in UTC) and store each attempt as a capture.

    Each request uses the `headers` for its feed and host. Rerunning for the same day does not
    repeat any request. Returns all captures stored so far.
    """
    space = Workspace(spark, data_dir, out_dir)
    captures = poll(
        space, get_due_sources(space, day), transport or HttpTransport(), headers
    )
    return captures.select(*StructType.fromDDL(SCHEMAS["captures"]).names)


def watchlist_daily_poll(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    headers: HeaderRules = DEFAULT_HEADERS,
) -> DataFrame:
    """Replay each watchlist source's daily polls from `captures` and report their outcomes.

    Polls like `fetch_live_sites`, but serves responses from each day's recorded captures.
    Open-ended watchlist entries run through the latest capture date. `doc_id` identifies the
    recorded response to the last attempt.
    """
    space = Workspace(spark, data_dir, out_dir)
    due = get_recorded_days(space)
    polls = get_last_polls(
        poll(space, due, load_daily_recording(space, "captures", "doc_id"), headers),
        due,
    )
    space.quarantine("watchlist_daily_poll", as_rejects(polls, "live/captures"))
    last_attempt_columns = col("attempt").alias("attempts"), col("recorded_id").alias(
        "doc_id"
    )
    return polls.select(
        *DAILY_KEYS, "feed", "accept", "referer", *last_attempt_columns, "status"
    )


JOBS = (fetch_with_retry, fetch_live_sites, watchlist_daily_poll)
