"""Brute-force expected rows for the HTML and saved-file jobs, computed one document at a time."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from copy import copy
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from itertools import count, product
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq

from tests.brute_force.dom import Node, tree
from tests.support import run_reference_sql

MONTHS = "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro"
TARGET_ROWS_XPATH = "/html/body/app-root/app-root/div/div/main/dynamic-comp/div/div[7]/div/div/table/tbody/tr"
CARD_XPATH = "article/div/div/div/div/div/div[1]/a"
LAYOUTS = {1: (2, 3, 4, 5, 7, 9, 10), 2: (2, 3, 4, 6, 8, 9)}
FEEDS = {
    "open_interest": "open_interest",
    "open_interest_v2": "open_interest",
    "inflation_target_bands": "inflation_targets",
    "reservoir_levels": "reservoirs",
    "pmi_series": "pmi",
    "fiscal_forecasts": "fiscal_forecasts",
    "fiscal_forecast_history": "fiscal_forecasts",
    "employment_archive": "employment",
    "household_debt_archive": "household_debt",
    "proxy_rate_archive": "proxy_rate",
    "treasury_archive": "treasury",
    "policy_minutes_archive": "policy_minutes",
    "fuel_report_archive": "fuel_report",
}
PARSE_ERRORS = (LookupError, ValueError)


def require(condition) -> None:
    if not condition:
        raise ValueError


def first_date(text: str) -> date:
    return datetime.strptime(
        re.findall("[0-9]{2}/[0-9]{2}/[0-9]{4}", text)[0], "%d/%m/%Y"
    ).date()


def number(text: str) -> Decimal:
    require(re.fullmatch(r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?", text))
    return Decimal(text.replace(".", "").replace(",", "."))


def parse_strict_date(text: str | None, date_format: str = "%d/%m/%Y") -> date:
    require(len(text or "") == 10)
    return datetime.strptime(text, date_format).date()


def level(text: str | None) -> float:
    require(re.fullmatch(r"[0-9]{1,3}\.[0-9]{2}%", text or ""))
    return float(text[:-1])


def counts(cells: list[Node]) -> list[int | None]:
    texts = [cells[i].text.replace(".", "") if i < len(cells) else "" for i in (1, 3)]
    return [int(text) if re.fullmatch("[0-9]{1,17}", text) else None for text in texts]


def non_blank_texts(nodes: list[Node]) -> list[str]:
    return [node.plain.strip() for node in nodes if node.plain.strip()]


def markets(page: Node) -> list[Node]:
    return page.at("div[2]/div/table", "divContainerIframeBmf")


def find_dollar_table(page: Node) -> Node:
    return [
        t for t in markets(page) if t.child_text("caption") == "MERCADO FUTURO DE DÓLAR"
    ][0]


def group_rows(table: Node) -> list[list[Node]]:
    return [
        cells for cells in table.rows("body") if cells and cells[0].children("strong")
    ]


def parse_release_date(page: Node, feed: str) -> date:
    date_texts = {
        "open_interest": [
            p.text
            for p in page.at("div[1]/div/form/div/div[3]/p", "divContainerIframeBmf")
        ],
        "fiscal_forecasts": non_blank_texts(page.classed("ul", "projecoes-ul-linha")),
        "fuel_report": [
            heading.text for heading in page.at(f"{CARD_XPATH}/div/h5", "page")
        ],
    }
    return first_date(date_texts[feed][0])


def positions(page: Node, layout: int) -> list[tuple]:
    table = find_dollar_table(page)
    require([cell.text for cell in table.rows("head")[0][1:3]] == ["Compra", "Venda"])
    rows = [table.rows("body")[row_number - 1] for row_number in LAYOUTS[layout]]
    labels = [cells[0] for cells in rows[:-4]] + [
        cells[0].children("strong")[0] for cells in rows[-4:]
    ]
    count_pairs = [counts(cells) for cells in rows]
    require(all(None not in pair for pair in count_pairs))
    labeled = zip(
        [*(label.text for label in labels), "Total"],
        [*count_pairs, map(sum, zip(*count_pairs))],
    )
    day = parse_release_date(page, "open_interest")
    return [(day, pos, name, *pair) for pos, (name, pair) in enumerate(labeled)]


def parse_target_tokens(page: Node) -> list[list[str]]:
    rows = (
        [t for cell in row.children() for t in cell.text.splitlines()]
        for row in page.at(TARGET_ROWS_XPATH)
    )
    return [[tokens[0].replace("*", ""), *tokens[1:]] for tokens in rows if tokens]


def parse_forecasts(page: Node) -> list[tuple]:
    topics = non_blank_texts(page.classed("div", "col-xs-8 linha-simples-titulo"))
    values = non_blank_texts(page.classed("div", "col-xs-1 linha-simples-dado"))
    require(len(values) == 2 * len(topics) + 2 and values[0] != values[1])
    require(all(re.fullmatch("[0-9]{4}", year) for year in values[:2]))
    day = parse_release_date(page, "fiscal_forecasts")
    return [
        (day, i // 2, topics[i // 2], int(values[i % 2]), v)
        for i, v in enumerate(values[2:])
    ]


def target(url: str, node: Node, attribute: str = "href") -> str:
    require(node.attributes[attribute].strip())
    return urljoin(url, node.attributes[attribute].strip())


def last_path_segment(url: str) -> str:
    return url.split("/")[-1]


def digest(body) -> tuple:
    return (
        (len(body), sha256(body).hexdigest())
        if isinstance(body, bytes)
        else (None, None)
    )


class ExpectedResults:
    """Each public method returns the expected rows for the job of the same name."""

    def __init__(self, data_dir: str) -> None:
        self._data_dir = data_dir
        self._captures = self._in_time_order("captures", "doc_id")
        self._downloads = self._in_time_order("downloads", "download_id")

    def _table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self._data_dir}/{name}.parquet").to_pylist()

    def _in_time_order(self, name: str, key: str) -> list[dict]:
        distinct = {row[key]: row for row in self._table(name)}.values()
        return sorted(distinct, key=lambda row: (row["fetched_at"], row[key]))

    def _accepted(
        self, feed: str, parse: Callable[[Node, str], Iterable]
    ) -> Iterator[tuple]:
        """Yield the feed's HTTP 200 captures with their rows, oldest first, skipping parse errors."""
        for row in self._captures:
            if (row["feed"], row["status"]) == (feed, 200):
                with suppress(*PARSE_ERRORS):
                    yield row, list(parse(tree(row["body"]), row["url"]))

    def _rows(
        self, feed: str, parse: Callable[[Node, str], Iterable], *columns: str
    ) -> list[tuple]:
        return [
            (capture["doc_id"], *(capture[name] for name in columns), *row)
            for capture, rows in self._accepted(feed, parse)
            for row in rows
        ]

    def _pages(self) -> Iterator[tuple[dict, Node]]:
        for row in self._captures:
            if row["status"] == 200 and (row["content_type"] or "").startswith(
                "text/html"
            ):
                yield row, tree(row["body"])

    def _sections(self) -> Iterator[tuple]:
        for capture, page in self._pages():
            for table_pos, table in enumerate(page.descendants("table")):
                for section in ("head", "body", "foot"):
                    yield capture["doc_id"], table_pos, table, section

    def _archive(
        self, feed: str, find_files: Callable[[Node, str], Iterable]
    ) -> Iterator[tuple]:
        digests = {
            (row["url"], row["fetched_at"].date()): (
                len(row["body"]),
                sha256(row["body"]).hexdigest(),
            )
            for row in self._downloads
            if row["status"] == 200 and row["body"] is not None
        }
        for doc_id, fetched_at, *row in self._rows(
            feed, find_files, "fetched_at", "url"
        ):
            yield doc_id, *row, *digests.get((row[-2], fetched_at.date()), (None, None))

    def open_interest(self):
        return self._rows("open_interest", lambda page, _: positions(page, 1), "url")

    def open_interest_v2(self):
        return self._rows("open_interest", lambda page, _: positions(page, 2), "url")

    def stream_open_interest_snapshot(self):
        def parse(page, _):
            with suppress(*PARSE_ERRORS):
                return [(1, *row) for row in positions(page, 1)]
            return [(2, *row) for row in positions(page, 2)]

        latest = {
            c["url"]: (c["doc_id"], rows)
            for c, rows in self._accepted("open_interest", parse)
        }
        return [
            (url, doc_id, *row)
            for url, (doc_id, rows) in latest.items()
            for row in rows
        ]

    def open_interest_all_markets(self):
        def parse(page, _):
            day = parse_release_date(page, "open_interest")
            for table_pos, table in enumerate(markets(page)):
                group = None
                for row_pos, cells in enumerate(table.rows("body")):
                    if len(cells) >= 4:
                        bold = cells[0].children("strong")
                        name = (bold or cells)[0].text
                        group = name if bold else group
                        location = day, table_pos, table.child_text("caption"), row_pos
                        yield *location, name, bool(bold), group, *counts(cells)

        return self._rows("open_interest", parse)

    def open_interest_net_change(self):
        def parse(page, _):
            rows = group_rows(find_dollar_table(page))
            require(rows and all(None not in counts(cells) for cells in rows))
            net_positions = Counter()
            for cells in rows:
                net_positions[cells[0].child_text("strong")] += (
                    counts(cells)[0] - counts(cells)[1]
                )
            return parse_release_date(page, "open_interest"), net_positions

        releases = {
            (c["url"], day): net_positions
            for c, (day, net_positions) in self._accepted("open_interest", parse)
        }
        previous = {}
        for url, day in sorted(releases):
            for name, net in releases[url, day].items():
                previous_day, previous_net = previous.get((url, name), (None, None))
                yield url, day, name, net, previous_day, previous_day and net - previous_net
                previous[url, name] = day, net

    def open_interest_total_check(self):
        def parse(page, _):
            for table_pos, table in enumerate(markets(page)):
                sides = zip(*map(counts, group_rows(table) or [[]]))
                sums = [None if None in side else sum(side) for side in sides]
                footer_totals = counts((table.rows("foot") or [[]])[0])
                verdicts = {
                    "unreadable": None in sums,
                    "no_total": None in footer_totals,
                    "mismatch": sums != footer_totals,
                    "unbalanced": sums[0] != sums[1],
                    "ok": True,
                }
                verdict = next(filter(verdicts.get, verdicts))
                yield table_pos, table.child_text(
                    "caption"
                ), *sums, *footer_totals, verdict

        return self._rows("open_interest", parse)

    def inflation_target_bands(self):
        def parse(page, _):
            for pos, tokens in enumerate(parse_target_tokens(page)):
                width = tokens[{5: 2, 6: 4, 7: 4, 12: 8, 13: 8}[len(tokens)]]
                require(re.fullmatch("[1-9][0-9]{3}", tokens[0]))
                require(re.fullmatch("[0-9]+(,[0-9]+)?", width))
                yield pos, date(int(tokens[0]), 1, 1), float(number(width))

        return self._rows("inflation_targets", parse, "url")

    def inflation_target_table(self):
        def parse(page, _):
            fields = [None] * 7
            for pos, tokens in enumerate(parse_target_tokens(page)):
                require(len(tokens) in (5, 6, 7, 12, 13))
                if len(tokens) == 5:
                    fields = [tokens[0], *fields[1:3], *tokens[1:]]
                elif len(tokens) < 12:
                    fields = [*tokens, "0"][:7]
                else:
                    joined = [" e ".join(tokens[i : i + 2]) for i in range(1, 11, 2)]
                    fields = [tokens[0], *joined, tokens[11]]
                yield pos, *fields

        return self._rows("inflation_targets", parse)

    def inflation_target_misses(self):
        token_indices = {5: (1, 2, 4), 7: (3, 4, 6), 12: (6, 8, 11), 13: (6, 8, 11)}
        by_year = {}
        rows = self._rows(
            "inflation_targets", lambda page, _: parse_target_tokens(page), "url"
        )
        for doc_id, url, *tokens in rows:
            with suppress(*PARSE_ERRORS):
                require(re.fullmatch("[0-9]{4}", tokens[0]))
                target_rate, width, actual = (
                    number(tokens[i]) for i in token_indices[len(tokens)]
                )
                above, below = (
                    actual > target_rate + width,
                    actual < target_rate - width,
                )
                side = "above" if above else "below" if below else "within"
                by_year[url, int(tokens[0])] = (
                    doc_id,
                    float(target_rate),
                    float(width),
                    float(actual),
                    side,
                )
        return [(*key, *row) for key, row in by_year.items()]

    def fiscal_forecasts(self):
        return self._rows(
            "fiscal_forecasts", lambda page, _: parse_forecasts(page), "url"
        )

    def fiscal_forecast_history(self):
        for row in self._table("forecast_history"):
            yield "history", *row.values()
        for doc_id, url, day, _, *forecast in self.fiscal_forecasts():
            yield "capture", doc_id, url, day, *forecast

    def _first_forecasts(self, captured: list[tuple]) -> list[tuple]:
        first_by_key = {}
        for _, *key, value in sorted(
            tuple(row.values()) for row in self._table("forecast_history")
        ):
            first_by_key.setdefault(tuple(key), (value, None))
        for doc_id, url, day, _, topic, year, value in captured:
            first_by_key.setdefault((url, day, topic, year), (value, doc_id))
        return [(*key, *row) for key, row in first_by_key.items()]

    def forecast_append_once(self):
        return [
            row
            for row in self._first_forecasts(self.fiscal_forecasts())
            if row[-1] is not None
        ]

    def stream_forecast_history(self):
        return self._first_forecasts(sorted(self.fiscal_forecasts()))

    def employment_archive(self):
        def find_files(page, url):
            heading = page.classed("h2", "outstanding-title")[0].plain
            period = re.split(r"(?<=\w) - ", heading, maxsplit=1)[1].split("\n")[0]
            month, _, year = re.sub(r"\W", " ", period).split()[:3]
            require(re.fullmatch("[0-9]{4}", year))
            vintage = f"{year}{MONTHS.split().index(month) + 1:02}"
            file_url = urljoin(
                url, f"/images/Novo_CAGED/{year}/{vintage}/3-tabelas.xlsx"
            )
            yield vintage, file_url, f"{vintage}_caged.xlsx"

        return self._archive("employment", find_files)

    def household_debt_archive(self):
        def find_files(page, url):
            file_url = target(url, page.classed("a", "download")[0])
            yield file_url, last_path_segment(file_url).replace(
                "peic_link_download_", "peic_"
            )

        return self._archive("household_debt", find_files)

    def proxy_rate_archive(self):
        def find_versions(anchor):
            workbook = re.escape("/wp-content/uploads/proxy-funds-rate-data.xlsx?")
            return re.findall(f"{workbook}([0-9]+)", anchor.attributes.get("href", ""))

        def find_files(page, url):
            anchor = list(filter(find_versions, page.descendants("a")))[0]
            yield find_versions(anchor)[0], target(url, anchor), last_path_segment(
                target(url, anchor)
            ).split("?")[0]

        return self._archive("proxy_rate", find_files)

    def treasury_archive(self):
        def find_files(page, url):
            links = [
                target(url, a) for a in page.classed("a", "td-download-docs-card anual")
            ]
            return [
                (pos, link, last_path_segment(link))
                for pos, link in enumerate(links[2:])
            ]

        return self._archive("treasury", find_files)

    def policy_minutes_archive(self):
        def find_files(page, url):
            button = page.at(
                "div[1]/div/div/div/div[1]/div[2]/download/div/div/a", "publicacao"
            )[0]
            yield target(url, button), last_path_segment(target(url, button))

        return self._archive("policy_minutes", find_files)

    def fuel_report_archive(self):
        def find_files(page, url):
            vintage = f"{parse_release_date(page, 'fuel_report'):%Y%m%d}"
            image = page.at(f"{CARD_XPATH}/img", "page")[0]
            yield vintage, target(url, image, "src"), f"{vintage}_abicom.png"

        return self._archive("fuel_report", find_files)

    def _listed_files(self) -> Iterator[tuple]:
        """Yield (job, doc_id, page URL, file URL, file name), oldest capture first within each job."""
        for job in FEEDS:
            if job.endswith("_archive"):
                for doc_id, url, *_, file_url, name, _, _ in getattr(self, job)():
                    yield job, doc_id, url, file_url, name

    def _downloads_by_day(self) -> dict[tuple, list[dict]]:
        by_day = defaultdict(list)
        for row in self._downloads:
            by_day[row["url"], row["fetched_at"].date()].append(row)
        return by_day

    def archive_repair(self):
        checks = run_reference_sql("archive_payload_check", self._data_dir)[1]
        verdicts = {row[0]: row[-1] for row in checks if row[-2] is not None}
        capture_days = {
            row["doc_id"]: row["fetched_at"].date() for row in self._captures
        }
        by_day = self._downloads_by_day()
        files = defaultdict(dict)
        latest = {}
        for job, doc_id, url, file_url, name in self._listed_files():
            for row in by_day[file_url, capture_days[doc_id]]:
                if row["download_id"] in verdicts:
                    files[job, url, name][row["fetched_at"], row["download_id"]] = row[
                        "body"
                    ]
            if latest.get((job, url, name), [None])[0] != doc_id:
                latest[job, url, name] = doc_id, file_url
        for file_key, (_, file_url) in latest.items():
            copies = [
                (download_id, body)
                for (_, download_id), body in sorted(files[file_key].items())
            ]
            valid_copies = [
                entry
                for entry in copies
                if verdicts[entry[0]] in ("ok", "unknown_type")
            ]
            outcome = "lost" if copies else "missing"
            if valid_copies:
                outcome = "sound" if valid_copies[-1] == copies[-1] else "restored"
            download_id, body = valid_copies[-1] if valid_copies else (None, None)
            state = len(copies), verdicts[copies[-1][0]] if copies else None, outcome
            yield *file_key, *state, download_id, *digest(body), (
                None if outcome == "sound" else file_url
            )

    def archive_refetch(self):
        checks = run_reference_sql("archive_payload_check", self._data_dir)[1]
        verdicts = {row[0]: row[-1] for row in checks}
        capture_days = {
            row["doc_id"]: row["fetched_at"].date() for row in self._captures
        }
        damaged = {
            row[:3]: row[5:] for row in self.archive_repair() if row[5] != "sound"
        }
        last_listed = {}
        later_downloads = defaultdict(list)
        for job, doc_id, url, _, name in self._listed_files():
            if state := damaged.get((job, url, name)):
                last_listed[state[-1]] = max(
                    capture_days[doc_id], last_listed.get(state[-1], date.min)
                )
        for row in self._downloads:
            if row["fetched_at"].date() > last_listed.get(row["url"], date.max):
                later_downloads[row["url"]].append(row)
        for file_key, (outcome, _, *size_and_hash, file_url) in damaged.items():
            first, second, *_ = later_downloads[file_url] + [{"status": None}] * 2
            attempts, last = (1, first) if first["status"] == 200 else (2, second)
            failure = "no_response" if last["status"] is None else "bad_status"
            verdict = verdicts.get(last.get("download_id"), failure)
            if verdict in ("ok", "unknown_type"):
                outcome = "refetched"
                size_and_hash = digest(last["body"])
            yield *file_key, file_url, attempts, verdict, outcome, *size_and_hash

    def watchlist_file_collection(self):
        polls = run_reference_sql("watchlist_daily_poll", self._data_dir)[1]
        successful_polls = {poll[-2]: poll for poll in polls if poll[-1] == 200}
        polled = copy(self)
        by_day = self._downloads_by_day()
        position_counters = defaultdict(count)
        polled._captures = [
            row | {"feed": successful_polls[row["doc_id"]][2]}
            for row in self._captures
            if row["doc_id"] in successful_polls
        ]
        for _, doc_id, url, file_url, name in polled._listed_files():
            _, day, feed, accept, referer, *_ = successful_polls[doc_id]
            first, second, *_ = by_day[file_url, day] + [{"status": None}] * 2
            attempts, last = (1, first) if first["status"] == 200 else (2, second)
            response = (
                attempts,
                last["status"],
                *digest(last["status"] == 200 and last["body"]),
            )
            listing = (
                url,
                day,
                next(position_counters[doc_id]),
                feed,
                doc_id,
                file_url,
                name,
            )
            yield *listing, accept, referer, *response

    def forecast_history_upkeep(self):
        history = sorted(tuple(row.values()) for row in self._table("forecast_history"))
        stored = [("given", *row[1:]) for row in history]
        stored += [("backfilled", *row[:-1]) for row in self.forecast_append_once()]
        stored += [
            ("appended", *r[1:3], *r[4:]) for r in sorted(self.fiscal_forecasts())
        ]
        release_stats = defaultdict(Counter)
        texts_by_key = defaultdict(list)
        last_values = {}
        for step, *key, text in stored:
            release_stats[tuple(key[:2])][step] += 1
            texts_by_key[tuple(key)].append(text)
        for (url, day, *series), texts in sorted(texts_by_key.items()):
            stats = release_stats[url, day]
            stats.update(removed=len(texts) - 1, kept=1, conflicts=len(set(texts)) > 1)
            with suppress(*PARSE_ERRORS):
                value = number(texts[0] or "")
                previous, last_values[url, *series] = (
                    last_values.get((url, *series), value),
                    value,
                )
                stats.update(
                    forecasts=1, raised=value > previous, lowered=value < previous
                )
        metrics = "given backfilled appended removed kept conflicts forecasts raised lowered".split()
        return [
            (*key, *(stats[metric] for metric in metrics))
            for key, stats in release_stats.items()
        ]

    def _loaded(self) -> dict[str, list[int]]:
        """Map each collection job to the source `doc_id` of every row it loads."""
        loaded = {
            job: [row[0] for row in getattr(self, job)()]
            for job in FEEDS
            if hasattr(self, job)
        }
        loaded["fiscal_forecast_history"] = loaded["fiscal_forecasts"]
        loaded["pmi_series"] = [
            row[0] for row in run_reference_sql("pmi_series", self._data_dir)[1]
        ]
        levels = run_reference_sql("reservoir_levels", self._data_dir)[1]
        loaded["reservoir_levels"] = [row[1] for row in levels if row[0] == "capture"]
        return loaded

    def source_parse_failures(self):
        """Yield the expected rows, omitting the free-text `detail` column."""
        verdicts = {
            row[0]: row[3]
            for row in run_reference_sql("capture_quarantine", self._data_dir)[1]
        }
        for job, loaded in self._loaded().items():
            sources = defaultdict(lambda: defaultdict(list))
            accepted = set(loaded)
            for row in self._captures:
                if (row["feed"], row["status"]) == (FEEDS[job], 200):
                    sources[row["url"]][row["fetched_at"].date()].append(row["doc_id"])
            for url, ids_by_day in sources.items():
                failed_days = []
                for day in [*ids_by_day, None]:
                    if day and accepted.isdisjoint(ids_by_day[day]):
                        failed_days.append(day)
                    elif failed_days:
                        ids = [
                            doc_id
                            for failed_day in failed_days
                            for doc_id in ids_by_day[failed_day]
                        ]
                        reason = verdicts[ids[0]].replace("ok", "unexpected_content")
                        yield job, url, failed_days[0], failed_days[-1], len(
                            failed_days
                        ), len(ids), day, ids[0], reason
                        failed_days = []

    def history_refresh(self):
        def sort_history_first(rows):
            return sorted(rows, key=lambda row: (row[0] == "capture", row[1]))

        observations = []
        levels = run_reference_sql("reservoir_levels", self._data_dir)[1]
        for origin, _, url, day, name, text in sort_history_first(levels):
            with suppress(*PARSE_ERRORS):
                observations.append(
                    (
                        ("reservoirs", url, name),
                        parse_strict_date(day),
                        level(text),
                        origin,
                    )
                )
        for origin, _, url, day, topic, year, text in sort_history_first(
            self.fiscal_forecast_history()
        ):
            with suppress(*PARSE_ERRORS):
                series = "fiscal_forecasts", url, f"{topic}|{year}"
                observations.append((series, day, float(number(text or "")), origin))
        for url, day, actual, _ in run_reference_sql(
            "pmi_history_upsert", self._data_dir
        )[1]:
            observations += [(("pmi", url, "actual"), day, actual, None)] * (
                actual is not None
            )
        history_keys = {
            (series, day)
            for series, day, _, origin in observations
            if origin == "history"
        }
        for row in self._table("pmi_history"):
            if row["actual"] is not None:
                history_keys.add((("pmi", row["url"], "actual"), row["reading_day"]))
        by_series = defaultdict(dict)
        for series, day, value, _ in observations:
            by_series[series].setdefault(day, value)
        for series, by_day in by_series.items():
            *_, previous, last = None, *sorted(by_day)
            day_counts = len(by_day), sum(
                (series, day) not in history_keys for day in by_day
            )
            values = by_day[last], min(by_day.values()), max(by_day.values())
            change = previous and by_day[last] - by_day[previous]
            yield *series, *day_counts, min(by_day), last, *values, previous, change

    def run_all_feeds(self):
        loaded = self._loaded()
        for job, feed in FEEDS.items():
            n_rows = Counter(loaded[job])
            counts_by_day = defaultdict(list)
            for row in self._captures:
                if row["feed"] == feed:
                    row_count = n_rows[row["doc_id"]] if row["status"] == 200 else None
                    counts_by_day[row["fetched_at"].date()].append(row_count)
            for day, row_counts in counts_by_day.items():
                nonzero = list(filter(None, row_counts))
                yield job, day, row_counts.count(None), row_counts.count(0), len(
                    nonzero
                ), sum(nonzero)

    def release_calendar(self):
        fetch_times = defaultdict(list)
        for feed in ("open_interest", "fiscal_forecasts", "fuel_report"):
            for capture, (page,) in self._accepted(feed, lambda page, _: [page]):
                with suppress(*PARSE_ERRORS):
                    fetch_times[
                        feed, capture["url"], parse_release_date(page, feed)
                    ].append(capture["fetched_at"])
        for (feed, url, day), times in fetch_times.items():
            gaps = [
                (day - key[2]).days
                for key in fetch_times
                if key[:2] == (feed, url) and key[2] < day
            ]
            lag = (times[0].date() - day).days
            yield feed, url, day, len(times), times[0], lag, min(gaps, default=None)

    def elements_by_class(self):
        selectors = (
            "a.download",
            "a.menu",
            "h2.outstanding-title",
            "ul.projecoes-ul-linha",
            "div.col-xs-1 linha-simples-dado",
            "a.td-download-docs-card anual",
        )
        for (capture, page), selector in product(self._pages(), selectors):
            for pos, node in enumerate(page.classed(*selector.split("."))):
                yield capture[
                    "doc_id"
                ], selector, pos, node.plain.strip(), node.attributes.get("href")

    def elements_by_path(self):
        paths = (
            "/html/body/nav/ul/li[2]/a",
            "/html/body/div[1]",
            "/html/body/article/p",
        )
        for page, path in product(self._table("pages"), paths):
            for pos, node in enumerate(tree(page["html"]).at(path)):
                yield page["page_id"], path, pos, node.text

    def page_links(self):
        for capture, page in self._pages():
            for pos, node in enumerate(
                a for a in page.descendants("a") if "href" in a.attributes
            ):
                link = urljoin(capture["url"], node.attributes["href"].strip())
                name = link.startswith(("http://", "https://")) and last_path_segment(
                    urlsplit(link).path
                )
                yield capture["doc_id"], pos, node.attributes[
                    "href"
                ], node.text, link, name or None

    def pending_downloads(self):
        fetch_times = {row["doc_id"]: row["fetched_at"] for row in self._captures}
        attempts = Counter(row["url"] for row in self._downloads)
        downloaded = {
            r["url"]
            for r in self._downloads
            if r["status"] == 200 and r["body"] is not None
        }
        referrers_by_url = defaultdict(dict)
        for doc_id, *_, link, _ in self.page_links():
            referrers_by_url[link.split("#")[0]][doc_id] = fetch_times[doc_id]
        for url, seen_at in referrers_by_url.items():
            if url not in downloaded and url.split("?")[0].lower().endswith(
                (".xls", ".xlsx", ".pdf")
            ):
                yield url, len(seen_at), min(seen_at.values()), max(
                    seen_at.values()
                ), attempts[url]

    def html_table_cells(self):
        for doc_id, table_pos, table, section in self._sections():
            location = doc_id, table_pos, table.child_text("caption"), section
            for row_pos, cells in enumerate(table.rows(section)):
                for col_pos, cell in enumerate(cells):
                    yield *location, row_pos, col_pos, cell.text, cell.child_text(
                        "strong"
                    )

    def html_table_grid(self):
        def span_offsets(cell, attribute):
            text = cell.attributes.get(attribute, "")
            return range(
                int(text) if text.isdecimal() and 1 <= int(text) <= 1000 else 1
            )

        for doc_id, table_pos, table, section in self._sections():
            rows, grid = table.rows(section), {}
            for row, cells in enumerate(rows):
                for cell in cells:
                    column = next(
                        column for column in count() if (row, column) not in grid
                    )
                    for row_offset, col_offset in product(
                        span_offsets(cell, "rowspan"), span_offsets(cell, "colspan")
                    ):
                        grid.setdefault(
                            (row + row_offset, column + col_offset),
                            (cell.text, row_offset + col_offset > 0),
                        )
            for slot, content in grid.items():
                if slot[0] < len(rows):
                    yield doc_id, table_pos, section, *slot, *content

    def read_saved_pages(self):
        for file in self._table("saved_pages"):
            if file["content"] is not None:
                declared = (file["charset"] or "").lower()
                encoding = (
                    declared if declared in ("iso-8859-1", "windows-1252") else "utf-8"
                )
                try:
                    text = file["content"].decode(
                        encoding.replace("utf-8", "utf-8-sig")
                    )
                except UnicodeDecodeError:
                    encoding, text = "iso-8859-1", file["content"].decode("iso-8859-1")
                yield file["file_id"], file["path"], encoding, text, len(text)

    def _csv_files(self) -> Iterator[tuple[dict, list[str], list[list[str]]]]:
        for file in self._table("csv_files"):
            text = io.StringIO(
                (file["content"] or "").removeprefix("\ufeff"), newline=""
            )
            header, *records = list(
                filter(None, csv.reader(text, delimiter=file["sep"]))
            ) or [[]]
            yield file, header, records

    def csv_history_import(self):
        feeds = {("Data", "Topics"): "fiscal_forecasts", ("timestamp", "actual"): "pmi"}
        parsers = {"reservoirs": level, "fiscal_forecasts": number, "pmi": json.loads}
        for file, header, records in self._csv_files():
            for (row_pos, record), col_pos in product(
                enumerate(records), range(1, len(header))
            ):
                with suppress(*PARSE_ERRORS):
                    feed = feeds[tuple(header[:2])] if header[0] else "reservoirs"
                    day = parse_strict_date(
                        record[0], "%Y-%m-%d" if header[0] else "%d/%m/%Y"
                    )
                    series, year, text, value = (
                        header[col_pos],
                        None,
                        record[col_pos],
                        None,
                    )
                    if feed == "fiscal_forecasts":
                        require(re.fullmatch("[0-9]{4}", series))
                        series, year = record[1], int(series)
                    require(len(record) == len(header) and series and text)
                    with suppress(ValueError):
                        require(text == text.strip())
                        value = float(parsers[feed](text))
                    location = file["file_id"], row_pos, col_pos, file["path"]
                    yield *location, feed, day, series, year, text, value

    def read_history_csv(self):
        for file, header, records in self._csv_files():
            for (row_pos, record), col_pos in product(
                enumerate(records), range(1, len(header))
            ):
                texts = (
                    record[0],
                    header[col_pos],
                    "".join(record[col_pos : col_pos + 1]),
                )
                ragged = len(record) != len(header)
                yield file["file_id"], row_pos, col_pos, *(
                    text or None for text in texts
                ), ragged


JOB_NAMES = [name for name in vars(ExpectedResults) if not name.startswith("_")]
