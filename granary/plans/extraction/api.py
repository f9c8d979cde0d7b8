"""Jobs that land API responses and parse them into rows."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, to_date, when

from granary.functions.json_values import is_object, json_string
from granary.functions.rules import all_not_null
from granary.jobs import REPORTING_DATE, job
from granary.plans.extraction.files import USER_JSON_SCHEMA, json_user_columns
from granary.session import run_concurrently, repartition_for_parallelism
from granary.sinks.formats import JSON, PARQUET
from granary.sinks.output import Output
from granary.sinks.reconcile import reconcile
from granary.sources.api import (
    DATA_KEY,
    follow_cursor_pages,
    fetch_numbered_pages,
    replay_page_source,
    extract_numbered_page_records,
    live_page_source,
)
from granary.sources.documents import (
    DOCUMENT,
    classify_invalid_json,
    explode_records,
    get_page_records,
    get_response_records,
    is_valid_json_text,
    with_document,
)
from granary.sources.http import PageFetcher, HttpPageFetcher, RetryPolicy
from granary.sources.tables import read_as_stored, read_payloads, read_table

POST_SCHEMA = "id bigint, userId bigint, title string, body string"
PAGE_SIZE = 100


def parse_post_records(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per record, handling arrays, wrapped arrays, objects and strings."""
    return explode_records(
        responses, get_response_records(DATA_KEY), POST_SCHEMA
    ).select(
        "payload_id",
        "item_no",
        col("fields.id").alias("post_id"),
        col("fields.userId").alias("user_id"),
        "fields.title",
        col("fields.body").alias("post_body"),
        json_string("record").alias("scalar_text"),
        to_date("extraction_date").alias("extraction_day"),
    )


@job
def api_posts_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse landed post responses, write them as JSON partitioned by extraction day, and reconcile the output.

    Rows are written to ``posts``. Invalid JSON bodies go to ``rejected_post_responses`` with their ``reason`` and
    error category (``damage``), as do valid bodies with a part too large to parse.
    """
    output = Output(spark, output_dir)
    responses = with_document(
        read_payloads(spark, input_dir, "posts"), "body", "reason"
    )
    rejected = (
        responses.filter(all_not_null("reason"))
        .withColumn("damage", classify_invalid_json("body", "reason"))
        .drop(DOCUMENT)
    )
    posts_table = output.table("posts", "extraction_day", file_format=JSON)
    load_result, _ = run_concurrently(
        spark,
        partial(posts_table.replace_partitions, parse_post_records(responses)),
        partial(output.save, "rejected_post_responses", rejected),
    )
    written_posts = posts_table.read(load_result.partitions)
    reconcile(written_posts, load_result.rows, allow_empty=True)
    return written_posts.drop("extraction_day")


@job
def api_payload_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Land valid JSON API responses in daily partitions and count the records in each response.

    All partitions are committed to ``landed_responses`` atomically. Existing partitions are
    skipped, or replaced if ``overwrite`` is set.
    """
    payloads = repartition_for_parallelism(
        read_table(spark, input_dir, "raw_payloads").filter(col("source_type") == "api")
    )
    record_count = coalesce(
        array_size(get_page_records(DATA_KEY)), is_object(DOCUMENT).cast("int")
    )
    responses = with_document(payloads, "body", "problem").select(
        "payload_id",
        "source_name",
        to_date("extraction_date").alias("landing_date"),
        when(is_valid_json_text("problem"), "landed")
        .otherwise("rejected")
        .alias("status"),
        when(all_not_null(DOCUMENT), record_count).alias("records_count"),
        "body",
    )
    table = Output(spark, output_dir).table(
        "landed_responses", "landing_date", file_format=JSON
    )
    skipped_days = (
        [] if overwrite else list(map(date.fromisoformat, table.partitions()))
    )
    pending_responses = responses.filter(
        (col("status") == "landed") & ~col("landing_date").isin(skipped_days)
    )
    table.replace_partitions(pending_responses.drop("status"))
    return responses.drop("body")


@job
def api_paged_scan(
    spark: SparkSession,
    input_dir: str,
    page_size: int = PAGE_SIZE,
    max_pages: int | None = None,
) -> DataFrame:
    """Extract users from each call's numbered pages, stopping after a partial page or before an unavailable one."""
    records = extract_numbered_page_records(
        read_payloads(spark, input_dir, "users"), USER_JSON_SCHEMA, page_size, max_pages
    )
    users = records.select("request_id", "page_no", "item_no", *json_user_columns())
    return users.select(
        "request_id", "page_no", "item_no", "user_id", "email", "full_name"
    )


@job
def api_cursor_walk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order the landed pages of each cursor-paginated posts call by following their cursor tokens."""
    return follow_cursor_pages(read_payloads(spark, input_dir, "posts"))


@job
def api_parallel_fetch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    api: PageFetcher | str | None = None,
    calls_table: str = "api_replies",
    run_date: date = REPORTING_DATE,
    page_size: int = PAGE_SIZE,
    attempts: int = 3,
    pause_seconds: float = 1.0,
    connections: int | None = None,
) -> DataFrame:
    """Fetch each call's numbered pages into ``fetched_pages``, in parallel across executors and with retries.

    Each ``request_id`` in ``calls_table`` is one call. ``api`` is a function that fetches a page, or a URL template
    that may use ``{request_id}``, ``{page_no}``, ``{offset}`` and ``{limit}``. If omitted, responses are replayed from
    the ``api_replies`` log. ``connections`` limits the number of concurrent requests.

    A page that gets no response, HTTP 429 or a server error is tried up to ``attempts`` times with increasing backoff,
    which is longer after a 429. Its ``outcome`` is landed, invalid_body, refused or exhausted. A page that is partial
    or not landed stops pagination for that call only. Landed bodies are stored unchanged.
    """
    calls = (
        read_as_stored(spark, input_dir, calls_table)
        .select("request_id")
        .dropna()
        .distinct()
    )
    retry_policy = RetryPolicy(attempts, pause_seconds)
    if api:
        source = live_page_source(
            HttpPageFetcher(api, page_size) if isinstance(api, str) else api,
            retry_policy,
            connections,
        )
        calls = calls.withColumn("reply_id", lit(None).cast("bigint"))
    else:
        source = replay_page_source(
            read_table(spark, input_dir, "api_replies"), retry_policy
        )
    pages = fetch_numbered_pages(calls, source, page_size)
    written_pages = Output(spark, output_dir).save_for_run(
        "fetched_pages", pages, run_date, PARQUET
    )
    return written_pages.select(
        "request_id",
        "page_no",
        "attempts",
        "reply_id",
        "status_code",
        "outcome",
        "records",
    )
