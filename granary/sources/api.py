"""Paginated API ingestion: fetch pages across the cluster and extract records from landed responses.

Landed responses have a ``payload_id`` in arrival order, the ``request_id`` of their API call, a ``page_no``
or the ``page_cursor`` that was sent, and a JSON ``body``. For retried pages, the latest response is used.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.functions.columns import first_matching_label, is_true
from granary.functions.json_values import json_list, json_string, member
from granary.functions.numbers import null_to_zero
from granary.functions.rules import all_not_null, in_range
from granary.functions.text import empty_to_null
from granary.operators.dedup import first_per_key, last_per_key
from granary.operators.graph import walk_chains
from granary.operators.groups import top_per_group
from granary.operators.joins import lookup
from granary.operators.schema import to_struct_type
from granary.session import checkpoint_table, checkpoint_with_metric
from granary.sources.documents import (
    DOCUMENT,
    explode_records,
    get_page_records,
    get_response_records,
    is_valid_json_text,
    with_document,
)
from granary.sources.http import (
    RETRIED_STATUSES,
    PageFetcher,
    RetryPolicy,
    fetch_batches,
)

# Takes rows with a ``request_id`` and a ``page_no`` in the given range, and adds the number of ``attempts`` for each
# page plus the ``status_code`` and ``body`` of the final attempt.
PageSource = Callable[[DataFrame, range], DataFrame]

DATA_KEY = "data"

# JSON fields that may hold the next-page token, in order of preference.
TOKEN_KEYS = ("next_cursor", "next")

# Cap on batch size growth; calls with more pages just take more batches.
MAX_PAGES_PER_BATCH = 1_000_000


def _page_size(data_key: str) -> Column:
    return null_to_zero(array_size(get_page_records(data_key)))


def extract_numbered_page_records(
    responses_df: DataFrame,
    schema: str,
    page_size: int,
    max_pages: int | None = None,
    data_key: str = DATA_KEY,
) -> DataFrame:
    """Extract records from each call's pages 1, 2, 3, ..., stopping after a partial page or before a missing one.

    The last page is found by aggregating page numbers, so a call's pages never need to be shuffled to a single task.
    """
    request_key = "request_id"
    page_no = col("page_no")
    responses_df = responses_df.filter(
        all_not_null(request_key) & in_range(page_no, 1, max_pages)
    )
    page_sizes_df = with_document(responses_df, "body").select(
        request_key, page_no, "payload_id", _page_size(data_key).alias("records")
    )
    pages_df = checkpoint_table(
        last_per_key(page_sizes_df, [request_key, "page_no"], ["payload_id"])
    )
    expected_pages_df = pages_df.filter(col("records") >= page_size).select(
        request_key, (page_no.cast("bigint") + 1).alias("page_no")
    )
    orphan_pages_df = pages_df.filter(page_no > 1).join(
        expected_pages_df, [request_key, "page_no"], "left_anti"
    )
    cutoffs_df = orphan_pages_df.groupBy(request_key).agg(F.min(page_no).alias("_end"))
    valid_pages_df = lookup(pages_df, cutoffs_df, [request_key]).filter(
        col("_end").isNull() | (page_no < col("_end"))
    )
    parsed_df = with_document(
        responses_df.join(valid_pages_df, "payload_id", "left_semi"), "body"
    )
    return explode_records(parsed_df, get_page_records(data_key), schema)


def follow_cursor_pages(responses_df: DataFrame, data_key: str = DATA_KEY) -> DataFrame:
    """Follow each call's cursor chain and return its pages with ``step``, ``records`` and ``records_so_far``.

    Pagination starts at the page with no cursor. It stops after a page with no next-page token, or before a page
    that is missing, empty or already visited.
    """
    page_keys = ["request_id", "page_cursor"]
    next_token = coalesce(
        *(empty_to_null(json_string(member(DOCUMENT, name))) for name in TOKEN_KEYS)
    )
    parsed_df = with_document(
        responses_df.filter(all_not_null("request_id")), "body"
    ).select(
        *page_keys,
        "payload_id",
        next_token.alias("token"),
        array_size(json_list(member(DOCUMENT, data_key))).alias("records"),
    )
    pages_df = checkpoint_table(
        last_per_key(parsed_df, page_keys, ["payload_id"])
    ).filter(col("records") > 0)
    next_pages_df = pages_df.select(*page_keys, "payload_id").toDF(
        "request_id", "token", "next_payload_id"
    )
    edges_df = lookup(pages_df, next_pages_df, ["request_id", "token"])
    chains_df = walk_chains(
        edges_df,
        "payload_id",
        "next_payload_id",
        col("page_cursor").isNull(),
        "records",
    )
    return chains_df.select(
        "request_id",
        col("step").cast("int"),
        "payload_id",
        "records",
        col("weight_so_far").alias("records_so_far"),
    )


def live_page_source(
    fetch: PageFetcher,
    retries: RetryPolicy = RetryPolicy(),
    num_connections: int | None = None,
) -> PageSource:
    """Return a source that fetches pages on the executors. ``fetch`` receives a page's row and must be idempotent."""

    def fetch_pages(requests_df: DataFrame, page_range: range) -> DataFrame:
        schema = StructType(
            [
                *requests_df.schema,
                *to_struct_type(
                    "attempts int, status_code int, body string, error string"
                ),
            ]
        )
        fetch_partition = partial(
            fetch_batches, fetch=fetch, retries=retries, schema=to_arrow_schema(schema)
        )
        num_partitions = (
            num_connections or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        return requests_df.repartition(
            num_partitions, "request_id", "page_no"
        ).mapInArrow(fetch_partition, schema)

    return fetch_pages


def _is_retryable() -> Column:
    return isnull("status_code") | col("status_code").isin(*RETRIED_STATUSES)


def replay_page_source(
    responses_df: DataFrame, retries: RetryPolicy = RetryPolicy()
) -> PageSource:
    """Return a source that replays each page's logged responses in ``reply_id`` order, one per attempt.

    Attempts beyond the last logged response get no response.
    """
    page_keys = ["request_id", "page_no"]
    attempts = col("attempts")
    attempts_df = top_per_group(
        responses_df, page_keys, ["reply_id"], retries.attempts, "attempts"
    )
    final_attempts_df = first_per_key(
        attempts_df.filter(~_is_retryable() | (attempts == retries.attempts)),
        page_keys,
        [attempts],
    )
    final_attempts_df = checkpoint_table(
        final_attempts_df.sortWithinPartitions("page_no")
    )

    def replay_pages(requests_df: DataFrame, page_range: range) -> DataFrame:
        requests_df = requests_df.repartition(
            requests_df.sparkSession.sparkContext.defaultParallelism, *page_keys
        )
        replayed_df = lookup(
            requests_df,
            final_attempts_df.filter(
                col("page_no").between(page_range[0], page_range[-1])
            ),
            page_keys,
        )
        return replayed_df.withColumn(
            "attempts", coalesce(attempts, lit(retries.attempts))
        )

    return replay_pages


def _with_outcome(responses_df: DataFrame, data_key: str) -> DataFrame:
    is_client_error = in_range("status_code", 400, 499)
    outcomes = {
        "exhausted": _is_retryable(),
        "refused": is_client_error,
        "landed": is_valid_json_text("_problem"),
    }
    is_landed = col("outcome") == "landed"
    landed_columns = {
        "records": array_size(get_response_records(data_key)),
        "body": col("body"),
    }
    classified_df = with_document(responses_df, "body", "_problem").withColumn(
        "outcome", first_matching_label(outcomes, "invalid_body")
    )
    classified_df = classified_df.withColumns(
        {name: when(is_landed, value) for name, value in landed_columns.items()}
    )
    return classified_df.drop(DOCUMENT, "_problem")


def fetch_numbered_pages(
    calls_df: DataFrame, source: PageSource, page_size: int, data_key: str = DATA_KEY
) -> DataFrame:
    """Fetch each call's pages 1, 2, 3, ..., stopping after the first that fails or has under ``page_size`` records.

    ``calls_df`` has one row per ``request_id``. Adds ``page_no``, the source's response columns and an ``outcome``:
    *exhausted* if every attempt got no response, status 429 or a server error, *refused* for any other 4xx status,
    and otherwise *landed* if the body is valid JSON or *invalid_body* if not. Only landed pages have a ``body`` and
    a ``records`` count: the length of the array in the ``data_key`` field or of the top-level array, or 1 for
    anything else.

    The page count is not known in advance, so pages are requested in batches that double in size. This spreads a long
    call across all connections, at the cost of some requests past its last page. Each batch is checkpointed
    before the next starts, so executor loss never causes a completed batch to be refetched.
    """
    if page_size < 1:
        raise ValueError("A full page must have at least one record")
    page_no = col("page_no")
    is_full = is_true(col("records") >= page_size)
    batches = []
    page_range = range(1, 3)
    has_more = True
    while has_more:
        requests_df = calls_df.withColumn(
            "page_no", explode(sequence(lit(page_range[0]), lit(page_range[-1])))
        )
        responses_df = _with_outcome(source(requests_df, page_range), data_key)
        batch_df, has_more = checkpoint_with_metric(
            responses_df, count_if(is_full & (page_no == page_range[-1]))
        )
        last_pages_df = (
            batch_df.filter(~is_full)
            .groupBy("request_id")
            .agg(F.min(page_no).alias("_end"))
        )
        joined_df = lookup(batch_df, last_pages_df, ["request_id"])
        is_unfinished = col("_end").isNull()
        batches.append(
            joined_df.filter(is_unfinished | (page_no <= col("_end"))).drop("_end")
        )
        calls_df = joined_df.filter(is_unfinished & (page_no == page_range[-1])).select(
            calls_df.columns
        )
        page_range = range(
            page_range.stop,
            page_range.stop + min(2 * len(page_range), MAX_PAGES_PER_BATCH),
        )
    return reduce(DataFrame.unionByName, batches)
