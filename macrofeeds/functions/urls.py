"""URL helpers that tolerate the unescaped spaces and accents that `parse_url` rejects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    split_part,
    substring,
    substring_index,
    when,
)

from macrofeeds.functions.arrays import evaluate_once, drop_first

_HTTP_URL_PATTERN = r"(?is)\A(https?://[^/?#]*)(/[^?#]*)(.*)"
_DOT_SEGMENT_PATTERN = r"(?i)\Ahttps?://[^?#]*/\.\.?(?:[/?#]|\z)"


def host(url: Column) -> Column:
    """Return the host, taken as the third '/'-separated segment; empty if there is none."""
    return split_part(url, lit("/"), lit(3))


def origin(url: Column) -> Column:
    """Return the scheme and host."""
    return substring_index(url, "/", 3)


def last_piece(url: Column) -> Column:
    """Return the substring after the last '/'."""
    return substring_index(url, "/", -1)


def strip_query(url: Column) -> Column:
    """Remove the first '?' and everything after it."""
    return substring_index(url, "?", 1)


def strip_fragment(url: Column) -> Column:
    """Remove the first '#' and everything after it."""
    return substring_index(url, "#", 1)


def file_name(url: Column) -> Column:
    """Return the file name used to save a download of `url`; empty for a directory URL."""
    return last_piece(strip_query(url))


def extension(name: Column) -> Column:
    """Return the lowercase extension of a file name; null if the name has no dot."""
    return when(name.contains("."), lower(substring_index(name, ".", -1)))


def linked_file_name(target: Column) -> Column:
    """Return the last path segment; null for directories, bare hosts and non-HTTP(S) links."""
    path = regexp_extract(target, r"\Ahttps?://[^/?#]*([^?#]*)", 1)
    return nullif(last_piece(path), lit(""))


def url_to_folder_name(url: Column) -> Column:
    """Build a readable, unique and filesystem-safe directory name from a source URL."""
    slug = regexp_replace(substring_index(url, "://", -1), "[^A-Za-z0-9.-]+", "_")
    return concat_ws("-", substring(slug, 1, 100), substring(sha2(url, 256), 1, 24))


def resolved(base_url: Column, link: Column) -> Column:
    """Resolve `link` to an absolute URL against `base_url`, following RFC 3986 section 5.2.

    No percent-encoding or case normalization is applied, and links with non-HTTP(S) schemes are
    returned unchanged.
    """
    base_origin = regexp_extract(base_url, r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?", 0)
    page_url = strip_query(strip_fragment(base_url))
    prefix = (
        when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), regexp_extract(base_url, r"\A[^:/?#]+:", 0))
        .when(link.startswith("/"), base_origin)
        .when(page_url == base_origin, concat(base_origin, lit("/")))
        .otherwise(regexp_extract(page_url, r"(?s)\A.*/", 0))
    )
    return (
        when(
            (link == "") | link.startswith("#"), concat(strip_fragment(base_url), link)
        )
        .when(link.startswith("?"), concat(page_url, link))
        .otherwise(evaluate_once(concat(prefix, link), _remove_dot_segments))
    )


def _remove_dot_segments(url: Column) -> Column:
    url_origin, path, suffix = (
        regexp_extract(url, _HTTP_URL_PATTERN, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    segments = drop_first(split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/"), 1)
    normalized_path = aggregate(
        segments,
        lit(""),
        lambda acc, segment: when(segment == ".", acc)
        .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
        .otherwise(concat(acc, lit("/"), segment)),
    )
    return when(
        url.rlike(_DOT_SEGMENT_PATTERN), concat(url_origin, normalized_path, suffix)
    ).otherwise(url)
