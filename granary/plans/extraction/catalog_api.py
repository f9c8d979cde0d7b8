"""Product extraction and call status reporting from logged catalog API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from granary.functions.columns import first_matching_label
from granary.functions.numbers import null_to_zero
from granary.jobs import job
from granary.plans.extraction.api import PAGE_SIZE
from granary.session import repartition_for_parallelism
from granary.sinks.output import Output
from granary.sources.api import DATA_KEY
from granary.sources.documents import explode_records, get_page_records, with_document
from granary.sources.replies import resolve_page_outcomes, with_last_page
from granary.sources.tables import read_table

PRODUCT_SCHEMA = "id bigint, name string, price double"


def _is_within_page_range() -> Column:
    return col("page_no") <= col("last_page")


@job
def catalog_api_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    attempts: int = 3,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Extract the products from each catalog call's logged responses into ``catalog_api_products``.

    A page is valid if it returned a record list within ``attempts`` attempts, before any refused or not-found
    response. Each call is read from page 1, stopping after the first partial page or before the first invalid one.
    """
    responses = repartition_for_parallelism(read_table(spark, input_dir, "api_replies"))
    pages = with_last_page(
        resolve_page_outcomes(responses, attempts), page_size
    ).filter(_is_within_page_range() & (col("records") > 0))
    documents = with_document(
        responses.join(pages.select("reply_id"), "reply_id", "left_semi"), "body"
    )
    products = explode_records(
        documents, get_page_records(DATA_KEY), PRODUCT_SCHEMA
    ).select(
        "request_id",
        "page_no",
        "item_no",
        col("fields.id").alias("product_id"),
        col("fields.name").alias("product_name"),
        "fields.price",
    )
    return Output(spark, output_dir).save("catalog_api_products", products)


@job
def catalog_api_call_report(
    spark: SparkSession, input_dir: str, attempts: int = 3, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Report each catalog call's pagination progress, retry statistics and whether it needs to be resumed.

    ``status`` is complete if ``last_page`` is partial or does not exist, failed or refused if that was the page's
    outcome, and unfinished if it was never requested. Incomplete calls are missing records and resume from that page.
    """
    pages = with_last_page(
        resolve_page_outcomes(
            repartition_for_parallelism(read_table(spark, input_dir, "api_replies")),
            attempts,
        ),
        page_size,
    )
    is_fetched = _is_within_page_range() & (col("outcome") == "fetched")
    last_outcome = F.max(when(col("page_no") == col("last_page"), col("outcome")))
    status = first_matching_label(
        {
            "unfinished": last_outcome.isNull(),
            "complete": last_outcome.isin("fetched", "missing"),
        },
        last_outcome,
    )
    return pages.groupBy("request_id", "last_page").agg(
        status.alias("status"),
        count_if(is_fetched).alias("pages_fetched"),
        count_if(is_fetched & (col("tries") > 1)).alias("pages_recovered"),
        *(
            null_to_zero(F.sum(when(_is_within_page_range(), col(name)))).alias(name)
            for name in ("tries", "records")
        ),
    )
