"""Transports that fetch URLs in bulk, either over HTTP or by replaying recorded responses."""

import socket
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPResponse
from itertools import chain
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urljoin, urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lit,
    lower,
    row_number,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macrofeeds.functions.urls import host
from macrofeeds.operators.keyed import lookup_join, join_large_columns
from macrofeeds.session import NewFolder, create_marker_file, materialize, qualify_path
from macrofeeds.sources.bodies import write_large_body
from macrofeeds.sources.hosts import HostScheduler
from macrofeeds.sources.journal import Journal, TaskJournal
from macrofeeds.sources.tables import LARGE_BODY_FIELD, empty_table

RESPONSE_SCHEMA = (
    "fetched_at timestamp_ntz, status int, content_type string, content_length long, body binary, "
    f"error string, {LARGE_BODY_FIELD}, recorded_id long, journal_file string"
)
MAX_ATTEMPTS = 2
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30

_CHUNK_BYTES = 1 << 20
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

ResponseBatches = Generator[DataFrame, None, None]


class Transport(Protocol):
    """Executes requests, given as rows of `url`, next `attempt` number and optional `headers`."""

    def __call__(
        self, requests: DataFrame, keys: Sequence[str], journal: Journal
    ) -> ResponseBatches:
        """Yield one row per attempt until the request succeeds or reaches `MAX_ATTEMPTS`.

        Rows include the `RESPONSE_SCHEMA` columns and are yielded in batches. The caller must
        write each batch before consuming the next.
        """


@dataclass(frozen=True)
class ReplayTransport:
    """Replays the n-th recorded response in `answers` for the n-th attempt, matching on `keys`.

    An attempt with no recorded response is reported as a connection error. Bodies recorded as
    strings keep their type.
    """

    answers: DataFrame
    row_id: str = "download_id"
    keys: Sequence[str] = ("url",)

    def __call__(
        self, requests: DataFrame, keys: Sequence[str], journal: Journal
    ) -> ResponseBatches:
        attempt = col("attempt")
        recorded = col("recorded")

        def is_final(response: Column) -> Column:
            return (response.status == 200) & (response.turn >= attempt)

        last_attempt = coalesce(
            get(F.filter(recorded, is_final), 0).turn, lit(MAX_ATTEMPTS)
        )
        attempts = materialize(
            lookup_join(requests.drop("headers"), self._first_answers(), self.keys)
            .withColumn("attempt", explode(sequence(attempt, last_attempt)))
            .withColumn("recorded", get(recorded, attempt - 1))
            .select("*", "recorded.*")
            .drop("recorded", "turn")
        )
        bodies = self.answers.select(self.row_id, *self._recorded("body", "large_body"))
        matched = join_large_columns(
            attempts.dropna(subset=self.row_id), bodies, self.row_id
        )
        unmatched = attempts.where(isnull(self.row_id)).fillna(
            {"error": "connection error"}
        )
        schema_template = empty_table(requests.sparkSession, RESPONSE_SCHEMA).drop(
            "body"
        )
        yield (
            matched.unionByName(unmatched, allowMissingColumns=True)
            .withColumnRenamed(self.row_id, "recorded_id")
            .unionByName(schema_template, allowMissingColumns=True)
        )

    def _recorded(self, *col_names: str) -> list[str]:
        return [name for name in col_names if name in self.answers.columns]

    def _first_answers(self) -> DataFrame:
        order_cols = ("fetched_at", self.row_id)
        meta_cols = (
            *order_cols,
            *self._recorded("status", "content_type", "content_length", "error"),
        )
        # Filtering on row_number lets each task keep only the first rows per key before the shuffle.
        row_num = row_number().over(Window.partitionBy(*self.keys).orderBy(*order_cols))
        return (
            self.answers.select(*self.keys, *meta_cols)
            .distinct()
            .withColumn("turn", row_num)
            .where(col("turn") <= MAX_ATTEMPTS)
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(struct("turn", *meta_cols))).alias("recorded"))
        )


class _NoRedirectHandler(HTTPRedirectHandler):
    def redirect_request(self, *_) -> None:
        return None


def _open_without_redirects(request: Request, timeout: float) -> HTTPResponse:
    return build_opener(_NoRedirectHandler).open(request, timeout=timeout)


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests from the executors. Request failures are returned as rows with an `error`.

    Requests are partitioned by host, so a single task handles all URLs of a host and waits
    `pause_seconds` after every request that may have reached it. Each task fetches from up to
    `connections` hosts concurrently, with rate limiting and retries handled per host. Tasks flush
    responses to the journal every `journal_seconds` and the driver yields them every
    `store_seconds`, so a slow host does not delay writing the responses of other hosts.

    `headers` are sent to every host. Per-request headers are dropped once a redirect leaves the
    original host. Bodies larger than `max_cell_bytes` are streamed to a file. JavaScript is not
    executed.
    """

    headers: Mapping[str, str] = field(
        default_factory=lambda: {"User-Agent": "macrofeeds"}
    )
    pause_seconds: float = 5.0
    timeout_seconds: float = 30.0
    max_cell_bytes: int = 64 * 1024 * 1024
    connections: int = 8
    journal_seconds: float = 20.0
    store_seconds: float = 300.0
    open_url: Callable = _open_without_redirects

    def __call__(
        self, requests: DataFrame, keys: Sequence[str], journal: Journal
    ) -> ResponseBatches:
        spark = requests.sparkSession
        run_dir = NewFolder(spark, qualify_path(spark, journal.path), "run")
        create_marker_file(spark, f"{run_dir.path}/_STARTED")
        schema = to_arrow_schema(StructType.fromDDL(journal.schema))
        large_body_dir = qualify_path(spark, f"{journal.table.path}/large_bodies")
        fetch_df = (
            requests.withColumn("host", lower(host(col("url"))))
            .repartition(spark.sparkContext.defaultParallelism, "host")
            .withColumn(
                "turn", row_number().over(Window.partitionBy("host").orderBy(*keys))
            )
            .sortWithinPartitions("turn")
            .mapInArrow(
                partial(self._serve, keys, run_dir.path, schema, large_body_dir),
                "none int",
            )
        )
        with ThreadPoolExecutor(1) as pool:
            fetch_future = pool.submit(
                inheritable_thread_target(spark)(fetch_df.collect)
            )
            try:
                while wait([fetch_future], self.store_seconds).not_done:
                    yield from journal.unstored(run_dir.path)
            finally:
                journal.stop(run_dir.path)
        yield from journal.unstored(run_dir.path)
        fetch_future.result()
        run_dir.discard()

    def _serve(
        self,
        keys: Sequence[str],
        run_path: str,
        schema: pa.Schema,
        large_body_dir: str,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        journal = TaskJournal(run_path, schema, self.journal_seconds)
        requests = chain.from_iterable(batch.to_pylist() for batch in batches)
        pending = _iter_pending_requests(
            requests, keys, journal.earlier([*keys, "attempt", "status"])
        )
        with ThreadPoolExecutor(self.connections) as pool:
            scheduler = HostScheduler(
                pending, partial(self._ask, large_body_dir), pool, self.connections
            )
            while not journal.is_stopped() and scheduler.start():
                journal.add(responses := scheduler.answers())
                for response in responses:
                    if attempt := _next_attempt(response):
                        scheduler.add(response["request"] | {"attempt": attempt})
            journal.add(scheduler.last_answers())
        journal.flush()
        return iter(())

    def _ask(self, large_body_dir: str, request: dict) -> tuple[dict, float]:
        now = datetime.now(UTC).replace(tzinfo=None)
        response = request | {"request": request, "fetched_at": now}
        try:
            response |= self._get(
                request["url"], dict(request.get("headers") or ()), large_body_dir
            )
        except Exception as error:
            response["error"] = f"{type(error).__name__}: {error}"
            if isinstance(getattr(error, "reason", None), socket.gaierror):
                return response, 0
        return response, self.pause_seconds

    def _get(self, url: str, headers: Mapping[str, str], large_body_dir: str) -> dict:
        with self._follow(quote(url, _URL_SAFE_CHARS), headers) as response:
            body, large_body = response.read(self.max_cell_bytes + 1), None
            n_bytes, content_length = len(body), response.headers.get("Content-Length")
            if n_bytes > self.max_cell_bytes:
                chunks = iter(partial(response.read, _CHUNK_BYTES), b"")
                body, large_body = None, write_large_body(
                    chain([body], chunks), large_body_dir
                )
                n_bytes = large_body["n_bytes"]
            if content_length and not 0 <= int(content_length) <= n_bytes:
                raise ConnectionError("the transfer was cut off")
            return {
                "status": response.status,
                "content_type": response.headers.get("Content-Type"),
                "content_length": int(content_length) if content_length else None,
                "body": body,
                "large_body": large_body,
            }

    def _follow(self, url: str, headers: Mapping[str, str]) -> HTTPResponse | HTTPError:
        original_host = urlsplit(url).hostname
        for _ in range(MAX_REDIRECTS + 1):
            headers = headers if urlsplit(url).hostname == original_host else {}
            response = self._open(url, headers)
            location = response.headers.get("Location")
            if response.status not in REDIRECT_STATUSES or not location:
                return response
            response.close()
            url = urljoin(url, quote(location, _URL_SAFE_CHARS, "iso-8859-1"))
        raise ConnectionError("too many redirects")

    def _open(self, url: str, headers: Mapping[str, str]) -> HTTPResponse | HTTPError:
        # URLs come from untrusted pages and must not be able to read an executor's local files.
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError("not a web address")
        request = Request(url, headers={**self.headers, **headers})
        try:
            return self.open_url(request, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


def _next_attempt(response: dict) -> int | None:
    is_final = response.get("status") == 200 or response["attempt"] >= MAX_ATTEMPTS
    return None if is_final else response["attempt"] + 1


def _iter_pending_requests(
    requests: Iterator[dict], keys: Sequence[str], prior_responses: Iterator[dict]
) -> Iterator[dict]:
    """Yield the requests still pending after `prior_responses`, with their next attempt number."""
    responses = sorted(prior_responses, key=lambda response: response["attempt"])
    next_attempts = {
        tuple(response[key] for key in keys): _next_attempt(response)
        for response in responses
    }
    for request in requests:
        if attempt := next_attempts.get(
            tuple(request[key] for key in keys), request["attempt"]
        ):
            yield request | {"attempt": attempt}
