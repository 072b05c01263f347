"""Process downloads without shuffling their bodies.

Jobs work on sizes, digests and validation results, then load bodies only for the files they keep.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from macrofeeds.functions import urls
from macrofeeds.functions.text import map_values
from macrofeeds.functions.verdicts import (
    first_failed_check,
    http_status_checks,
    is_http_ok,
)
from macrofeeds.operators.keyed import IdBitmapFilter, filter_to_range
from macrofeeds.session import materialize
from macrofeeds.sources.bodies import body_digest, body_head
from macrofeeds.workspace import Workspace

DIGESTS_SCHEMA = (
    "download_id long, url string, fetched_at timestamp_ntz, status int, error string, "
    "reason string, n_bytes long, sha256 string"
)
# Magic bytes (the first four, in hex) of each published file type.
FILE_SIGNATURES = {
    "xlsx": "504B0304",
    "xls": "D0CF11E0",
    "pdf": "25504446",
    "png": "89504E47",
}


def digested(downloads: DataFrame, *kept: str) -> DataFrame:
    """Return distinct downloads with `n_bytes`, `sha256` and a `reason` if no file was received."""
    reason = first_failed_check(
        http_status_checks() | {"no_body": isnotnull("n_bytes")}
    )
    with_digests = downloads.withColumns(body_digest()).withColumn("reason", reason)
    return with_digests.select(
        *StructType.fromDDL(DIGESTS_SCHEMA).names, *kept
    ).distinct()


def usable(digests: DataFrame) -> DataFrame:
    """Filter `digests` to the downloads that returned a file, including empty files."""
    return digests.where(isnull("reason")).drop("status", "error", "reason")


def wanted_bodies(
    space: Workspace, wanted: list[DataFrame]
) -> list[Iterable[DataFrame]]:
    """Return, per archive, the batches holding the bodies of its materialized `wanted` downloads.

    A single archive reads the downloads directly. For multiple archives, one shared scan
    materializes the required bodies, so that the rest (mostly duplicates of stored files) are not
    read once per archive.
    """
    if len(wanted) == 1:
        return [space.downloads_holding(wanted[0])]
    all_wanted = reduce(DataFrame.unionByName, wanted)
    # Fetched download IDs are spaced so widely that, unless hashed, they would collide on a few
    # bits of the bitmap.
    id_filter = IdBitmapFilter(all_wanted, xxhash64("download_id"))

    def materialize_bodies(downloads: DataFrame) -> DataFrame:
        bodies = downloads.select("download_id", "body", "large_body")
        candidates = materialize(
            id_filter.candidates(filter_to_range(bodies, all_wanted, "download_id"))
        )
        # Materialized rows get no column pruning, so keep separate rows for large-body lookups.
        large_bodies = materialize(candidates.drop("body").dropna())
        return candidates.drop("large_body").unionByName(
            large_bodies, allowMissingColumns=True
        )

    batches = map(materialize_bodies, space.downloads_holding(all_wanted))
    return [[reduce(DataFrame.union, batches)]] * len(wanted)


def checked(downloads: DataFrame) -> DataFrame:
    """Validate successful downloads, replacing bodies with `extension`, digest and `verdict`."""
    n_bytes = col("n_bytes")
    expected_signature = map_values(col("extension"), FILE_SIGNATURES)
    failed_check = first_failed_check(
        {
            "empty": n_bytes > 0,
            "wrong_length": coalesce("content_length", n_bytes) == n_bytes,
            "unknown_type": expected_signature.isNotNull(),
            "wrong_signature": F.hex(body_head()).startswith(expected_signature),
        }
    )
    return (
        downloads.where(is_http_ok())
        .withColumns(
            {"extension": urls.extension(urls.file_name(col("url"))), **body_digest()}
        )
        .withColumn("verdict", coalesce(failed_check, lit("ok")))
        .drop("body", "large_body")
    )
