"""Derive page outcomes and pagination progress from API response logs with one row per attempt.

Each response has a ``reply_id`` in response order, a ``request_id``, a 1-based ``page_no``, a ``body``,
and an HTTP ``status_code`` that is null if no response was received.
"""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, when

from granary.functions.columns import first_matching_label
from granary.functions.rules import all_not_null
from granary.operators.dedup import first_per_key
from granary.operators.groups import top_per_group
from granary.operators.joins import lookup
from granary.session import checkpoint_table
from granary.sources.api import DATA_KEY
from granary.sources.documents import get_page_records, with_document

_PAGE_KEY = ["request_id", "page_no"]

# Status codes below 500 that the catalogue API clients retry.
TRANSIENT_STATUSES = (
    HTTPStatus.REQUEST_TIMEOUT.value,
    HTTPStatus.TOO_MANY_REQUESTS.value,
)


def resolve_page_outcomes(
    responses_df: DataFrame, max_attempts: int, data_key: str = DATA_KEY
) -> DataFrame:
    """Return one row per page with its ``outcome``, ``tries``, and the final attempt's ``reply_id`` and ``records``.

    An attempt is *fetched* if it has a success status and a list of records, *missing* on status 204 or 404, and
    *refused* on any other non-retryable status from 300 to 499. The first such attempt determines the page outcome.
    All other attempts are *failed*, including those with a truncated body. A page is *failed* if it has only failures
    within its first ``max_attempts`` attempts. Only fetched pages have a record count.
    """
    if max_attempts < 1:
        raise ValueError("A page needs at least one attempt")
    status = col("status_code")
    attempt_no = col("tries")
    is_missing = status.isin(HTTPStatus.NO_CONTENT.value, HTTPStatus.NOT_FOUND.value)
    is_refused = status.between(300, 499) & ~status.isin(*TRANSIENT_STATUSES)
    outcome = first_matching_label(
        {
            "fetched": all_not_null("records"),
            "missing": is_missing,
            "refused": is_refused,
        },
        "failed",
    )
    success_body = when(status.between(200, 299) & ~is_missing, col("body"))
    parsed_df = with_document(
        responses_df.filter(all_not_null("request_id") & (col("page_no") >= 1)),
        success_body,
    )
    record_counts_df = parsed_df.select(
        *_PAGE_KEY,
        "reply_id",
        status,
        array_size(get_page_records(data_key)).alias("records")
    )
    attempts_df = top_per_group(
        record_counts_df, _PAGE_KEY, ["reply_id"], max_attempts, "tries"
    ).withColumn("outcome", outcome)
    has_failed = col("outcome") == "failed"
    return first_per_key(
        attempts_df,
        _PAGE_KEY,
        [has_failed, when(has_failed, -attempt_no).otherwise(attempt_no)],
    )


def with_last_page(pages_df: DataFrame, page_size: int) -> DataFrame:
    """Add ``last_page`` to resolved pages: the request's first page, from 1, that is not full or was never attempted.

    The candidates are page 1 and the successor of each full page; the lowest candidate that is not full is the last
    page. Finding it takes one anti join and one aggregation, which avoids collecting all pages of a long request in
    a single task.
    """
    pages_df = checkpoint_table(pages_df)
    full_pages_df = pages_df.filter(col("records") >= page_size).select(_PAGE_KEY)
    next_pages_df = full_pages_df.withColumn(
        "page_no", col("page_no").cast("bigint") + 1
    )
    candidates_df = next_pages_df.union(
        pages_df.select("request_id", lit(1)).distinct()
    )
    last_pages_df = (
        candidates_df.join(full_pages_df, _PAGE_KEY, "left_anti")
        .groupBy("request_id")
        .agg(F.min("page_no").alias("last_page"))
    )
    return lookup(pages_df, last_pages_df, ["request_id"], "inner")
