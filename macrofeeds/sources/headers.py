"""HTTP request header configuration per feed or host."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, map_filter, replace

from macrofeeds.functions.text import map_values
from macrofeeds.functions.urls import host, origin

# Headers keyed by feed or host. In a value, {origin} expands to the URL's scheme and host.
HeaderRules = Mapping[str, Mapping[str, str]]

# The headers a browser sends for a same-origin JSON request (XHR) and for a page load.
_XHR_HEADERS = {
    "Accept": "application/json, text/javascript, */*; q=0.01",
    "Referer": "{origin}/",
}
_HTML_HEADERS = {
    "Accept": "text/html,application/xhtml+xml,application/xml;q=0.9,*/*;q=0.8"
}

DEFAULT_HEADERS: HeaderRules = {
    **dict.fromkeys(("reservoirs", "pmi"), _XHR_HEADERS),
    **dict.fromkeys(
        ("fiscal_forecasts", "household_debt", "proxy_rate"), _HTML_HEADERS
    ),
}


def build_request_headers(rules: HeaderRules, url: Column, feed: Column) -> Column:
    """Build a source's header map with title-cased names. Host rules override feed rules."""
    values_by_header: dict[str, dict[str, str]] = {}
    for source, headers in rules.items():
        for name, value in headers.items():
            values_by_header.setdefault(name.title(), {})[source] = value
    entries = []
    for name, values_by_source in values_by_header.items():
        value = coalesce(
            map_values(host(url), values_by_source), map_values(feed, values_by_source)
        )
        entries += [lit(name), replace(value, lit("{origin}"), origin(url))]
    headers = create_map(*entries).cast("map<string,string>")
    return map_filter(headers, lambda _, value: value.isNotNull())
