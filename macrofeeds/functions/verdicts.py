"""Row-level validation checks and failure reasons."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null; null if all checks pass."""
    return coalesce(
        *[when(~condition.eqNullSafe(True), name) for name, condition in checks.items()]
    )


def is_http_ok() -> Column:
    """Return whether `status` is 200. Other 2xx codes, such as partial content, are failures."""
    return col("status").eqNullSafe(200)


def http_status_checks() -> dict[str, Column]:
    """Return the checks that every HTTP response must pass before its body is parsed."""
    return {"no_response": col("status").isNotNull(), "bad_status": is_http_ok()}
