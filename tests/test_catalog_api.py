"""Tests for retries and call outcomes, using mock API responses with a page size of two."""

import json

from granary.plans.extraction.catalog_api import (
    catalog_api_call_report,
    catalog_api_extract,
)
from tests.support import assert_same_rows, write_table


def page(*product_ids):
    return json.dumps([{"id": product_id} for product_id in product_ids])


ATTEMPTS_BY_REQUEST = {
    1: [
        (1, 500, page(8, 9)),
        (1, 200, page(1, 2)[:-1]),
        (1, 200, page(1, 2)),
        (2, 203, page(3)),
        (2, 200, page(9)),
    ],
    2: [
        (1, 200, page(4, 5)),
        (2, None, None),
        (2, 429, "{}"),
        (2, 200, "{}"),
        (2, 200, page(6)),
        (3, 200, page(9)),
    ],
    3: [(1, 403, "{}"), (1, 200, page(9))],
    4: [(2, 200, page(9))],
    5: [(1, 204, None)],
}


def write_replies(input_dir):
    responses = [
        (request_id, *attempt)
        for request_id, attempts in ATTEMPTS_BY_REQUEST.items()
        for attempt in attempts
    ]
    columns = ["reply_id", "request_id", "page_no", "status_code", "body"]
    rows = [
        dict(zip(columns, (reply_id, *response), strict=True))
        for reply_id, response in enumerate(responses)
    ]
    return write_table(input_dir, "api_replies", reversed(rows))


def test_call_report_covers_every_outcome(spark, tmp_path):
    expected = [
        (1, 2, "complete", 2, 1, 4, 3),
        (2, 2, "failed", 1, 0, 4, 2),
        (3, 1, "refused", 0, 0, 1, 0),
        (4, 1, "unfinished", 0, 0, 0, 0),
        (5, 1, "complete", 0, 0, 1, 0),
    ]
    assert_same_rows(
        catalog_api_call_report(spark, write_replies(tmp_path), page_size=2), expected
    )


def test_extra_retry_recovers_failed_page(spark, tmp_path):
    products_df = catalog_api_extract(
        spark, write_replies(tmp_path), attempts=4, page_size=2
    )
    assert sorted(row.product_id for row in products_df.collect()) == [1, 2, 3, 4, 5, 6]
