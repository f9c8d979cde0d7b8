"""Test per-record validation of malformed, deeply nested and oversized JSON. All JSON inputs here are synthetic."""

import itertools
import json
import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, when

from granary.functions.json_syntax import (
    is_valid_json,
    prune_json,
    is_valid_json_prefix,
)
from granary.jobs import get_all_jobs
from granary.plans.quality.payloads import payload_intake_summary, payload_quarantine
from granary.session import run_concurrently, small_table
from granary.sinks.output import Output
from granary.sources.documents import (
    classify_invalid_json,
    document_fields,
    flatten_documents,
    with_document,
)
from granary.sources.json_leaves import decode_without_recursion
from tests.brute_force import starts_json
from tests.support import as_tuples, assert_same_rows, table_rows, write_table
from tests.test_damaged_input import make_zip_archive

OVERSIZED_PARTS = {
    "deep": '[{"a":' * 500 + "0" + "}]" * 500,
    "long string": json.dumps("x" * 20_000_001),
    "long number": "1" * 1001,
    "long name": json.dumps({"k" * 50_001: 1}),
}
MALFORMED_BODY = '{"id": ' + "1" * 1000 + " oops}"

PAYLOAD_JOBS = """
    api_cursor_walk api_paged_scan api_posts_extract bookmark_payments_extract catalog_api_call_report
    catalog_api_extract json_files_scan multi_source_extract order_payment_reconciliation payment_document_flatten
    user_catalog_fill_gaps user_catalog_merge user_catalog_statistics weather_daily_summary zip_member_scan""".split()


def make_texts_df(spark, texts):
    return small_table(
        spark, list(enumerate(texts)), "id int, body string"
    ).repartition(4)


def try_decode(decode, text):
    try:
        return [decode(text)]
    except ValueError:
        return None


def generate_json_fuzz_cases():
    """Return all sequences of up to five tokens, plus single-character mutations of a valid document."""
    tokens = ["[", "]", "{", "}", ",", '"a":', '"b"', "1"]
    texts = [
        "".join(sequence)
        for length in range(6)
        for sequence in itertools.product(tokens, repeat=length)
    ]
    valid_json = ' {"a": [1, -0.5e+3, {"b": {}, "c,:": [[], [true, null]]}, "]\\"\\\\\\u00e9"] ,\n"d" : {"e": false}}\t'
    rng = random.Random(0)
    for _ in range(8000):
        position = rng.randrange(len(valid_json))
        char = rng.choice(["", *'[]{},:"\\ 0-.e\x01\f'])
        texts.append(
            valid_json[:position] + char + valid_json[position + rng.randrange(2) :]
        )
    return texts


def test_json_validation_and_decoding_match_standard_library(spark):
    texts = generate_json_fuzz_cases()
    body = col("body")
    expected = [
        (row_id, text if try_decode(json.loads, text) else None)
        for row_id, text in enumerate(texts)
    ]
    assert_same_rows(
        make_texts_df(spark, texts).select(
            "id", when(is_valid_json(body), prune_json(body))
        ),
        expected,
    )
    decoder = json.JSONDecoder()
    for text in texts:
        assert try_decode(
            lambda text: decode_without_recursion(text, decoder), text
        ) == try_decode(json.loads, text)


@pytest.mark.parametrize("part", OVERSIZED_PARTS)
def test_oversized_json_keeps_other_fields_and_is_distinguished_from_invalid_json(
    spark, part
):
    valid_json = f'{{"before": "[1", "big": {OVERSIZED_PARTS[part]}, "after": 2}}'
    texts = [
        valid_json,
        valid_json + "}",
        valid_json[:-1] + "]",
        valid_json.replace('"after":', ""),
        None,
    ]
    parsed_df = with_document(make_texts_df(spark, texts), "body", "problem")
    expected = [
        (0, "oversized_json", "[1", 2),
        *((row_id, "invalid_json", None, None) for row_id in (1, 2, 3)),
    ]
    fields_df = parsed_df.select(
        "id", "problem", document_fields("before string, after int")
    )
    assert_same_rows(fields_df, [*expected, (4, "missing_text", None, None)])


def test_number_exceeding_digit_limit_is_rounded(spark):
    parsed_df = with_document(
        make_texts_df(spark, ['{"a": -0.25' + "0" * 2000 + "1e1}"]), "body"
    )
    assert_same_rows(parsed_df.select(document_fields("a double")), [(-2.5,)])


def test_long_json_within_limits_is_parsed_or_flagged_invalid(spark):
    texts = [
        "[" * 999 + "]" * 999,
        "[" * 2000,
        json.dumps(['\\"' + "[" * 2000 + "]" * 2000]) + "junk",
        "<p>" * 2000,
    ]
    texts += ["1,2", "1,2,3", "1]", ""]
    df = with_document(make_texts_df(spark, texts), "body", "problem").select(
        "id", "problem", isnull("document")
    )
    assert_same_rows(
        df,
        [(0, None, False), *((row_id, "invalid_json", True) for row_id in range(1, 8))],
    )


def test_deeply_nested_documents_are_validated_and_flattened(spark):
    prefix, suffix = '{"a":' * 200_000, "}" * 200_000
    texts_df = make_texts_df(
        spark,
        [f"{prefix}[1]{suffix}", f"{prefix}[1}}{suffix}", f'{prefix}[1,"b":2]{suffix}'],
    )
    problems_df = with_document(texts_df, "body", "problem").select("id", "problem")
    assert_same_rows(
        problems_df, [(0, "oversized_json"), (1, "invalid_json"), (2, "invalid_json")]
    )
    expected_leaf = (0, ".".join("a" * 200_000) + "[0]", "number", None, 1.0)
    assert_same_rows(flatten_documents(texts_df, "id", "body"), [expected_leaf])


def test_malformed_body_in_each_source_does_not_affect_results(
    spark, data_sets, tmp_path
):
    baseline_dir = data_sets["sf0.001"]
    for table in ("shop_customers", "shop_orders", "order_items", "web_events"):
        shutil.copy(Path(baseline_dir, f"{table}.parquet"), tmp_path)
    payloads = table_rows(baseline_dir, "raw_payloads")
    source_samples = {row["source_name"]: row for row in payloads}.values()
    files = {
        "exports/x/broken.json": MALFORMED_BODY.encode(),
        "archives/x/broken.zip": make_zip_archive(".json", users=MALFORMED_BODY),
    }
    response = table_rows(baseline_dir, "api_replies")[0]
    malformed_rows_by_table = {
        "raw_payloads": [
            {**row, "payload_id": -index, "request_id": -index, "body": MALFORMED_BODY}
            for index, row in enumerate(source_samples, 1)
        ],
        "landing_files": [
            {"file_path": path, "content": content} for path, content in files.items()
        ],
        "api_replies": [
            {
                **response,
                "reply_id": -1,
                "page_no": 9999,
                "status_code": 200,
                "body": MALFORMED_BODY,
            }
        ],
    }
    for table, rows in malformed_rows_by_table.items():
        write_table(tmp_path, table, table_rows(baseline_dir, table) + rows)

    def make_comparison_task(job):
        return lambda: assert_same_rows(
            job(spark, str(tmp_path)), job(spark, baseline_dir)
        )

    run_concurrently(
        spark, *(make_comparison_task(get_all_jobs()[name]) for name in PAYLOAD_JOBS)
    )


def test_jobs_process_oversized_bodies_and_report_each_error_type(spark, tmp_path):
    bodies = {
        1: '{"data": [{"id": 7, "junk": ' + OVERSIZED_PARTS["deep"] + "}, {}]}",
        2: MALFORMED_BODY,
    }
    common_fields = {"source_type": "api", "extraction_date": datetime(2025, 1, 1)}
    payloads = [
        {
            **common_fields,
            "payload_id": key + id_offset,
            "source_name": source,
            "body": body,
        }
        for id_offset, source in [(0, "posts"), (10, "payments")]
        for key, body in bodies.items()
    ]
    write_table(tmp_path, "raw_payloads", payloads)
    files = {f"exports/{key}.json": body.encode() for key, body in bodies.items()} | {
        "exports/3.json": b'"\xff"'
    }
    files |= {
        f"archives/{key}.zip": make_zip_archive(".json", users=body)
        for key, body in bodies.items()
    }
    write_table(
        tmp_path,
        "landing_files",
        [{"file_path": path, "content": content} for path, content in files.items()],
    )
    output = Output(spark, str(tmp_path / "out"))
    reasons = ["oversized_json", "invalid_json"]

    def run_job(name):
        return get_all_jobs()[name](spark, str(tmp_path), output.path)

    def get_reported_reasons(table, key_column, reason_column="reason"):
        return [
            value
            for _, value in sorted(
                as_tuples(output.table(table).read().select(key_column, reason_column))
            )
        ]

    assert_same_rows(run_job("api_posts_extract").select("post_id"), [(7,), (None,)])
    assert get_reported_reasons("rejected_post_responses", "payload_id") == reasons
    outcomes_df = run_job("api_payload_landing").select("status", "records_count")
    assert_same_rows(outcomes_df, [("landed", 2), ("rejected", None)] * 2)
    assert (
        run_job("payment_document_validation")
        .filter("violations = 'not_object'")
        .count()
        == 1
    )
    assert (
        get_reported_reasons("checked_payments", "payload_id", "json_problem")
        == reasons
    )
    assert run_job("json_files_scan").count() == run_job("zip_member_scan").count() == 1
    assert get_reported_reasons("unparsable_json_files", "file_path") == [
        *reasons,
        "invalid_json",
    ]
    assert get_reported_reasons("unreadable_archives", "file_path") == reasons


def test_json_prefix_validation_matches_brute_force(spark):
    rng = random.Random(1)
    texts = sorted(
        {
            text[: rng.randrange(len(text) + 3)]
            for text in 2 * generate_json_fuzz_cases()
        }
    )
    expected = list(enumerate(map(starts_json, texts)))
    assert (
        1000
        < sum(is_valid_prefix for _, is_valid_prefix in expected)
        < len(texts) - 1000
    )
    assert_same_rows(
        make_texts_df(spark, texts).select("id", is_valid_json_prefix(col("body"))),
        expected,
    )


def test_invalid_json_is_classified_regardless_of_size(spark):
    cases = {
        None: [None, "{}", OVERSIZED_PARTS["deep"]],
        "blank": ["", " \n"],
        "markup": ["\n<html>busy</html>"],
        "cut_off": [
            '{"a": [1, tr',
            '{"a":' * 50_000,
            '["' + "x\\n" * 500_000 + "\\u00",
        ],
        "malformed": [MALFORMED_BODY, "{}]", "[1 tr", '{"a": 1} {', "busy"],
    }
    texts = [text for samples in cases.values() for text in samples]
    classified_df = with_document(
        make_texts_df(spark, texts), "body", "problem"
    ).select("id", classify_invalid_json("body", "problem"))
    assert_same_rows(
        classified_df,
        enumerate(error_type for error_type, samples in cases.items() for _ in samples),
    )


def test_retry_replaces_quarantined_payload_only_for_same_request_and_page(
    spark, tmp_path
):
    def make_payload(payload_id, day, body, request_id=1, page=1):
        fields = {
            "source_name": "users",
            "extraction_date": datetime(2025, 1, day),
            "body": body,
        }
        return {
            "payload_id": payload_id,
            "request_id": request_id,
            "page_no": page,
            **fields,
        }

    def run_quarantine(*date_bounds):
        payload_quarantine(spark, input_dir, output.path, *date_bounds)
        return (
            output.table("quarantined_payloads")
            .read()
            .select("payload_id", "body", "damage", "replaced_by")
        )

    initial_payloads = [
        make_payload(1, 1, "[1,"),
        make_payload(2, 1, "<p>", page=2),
        make_payload(3, 1, None, request_id=None),
        make_payload(4, 2, ""),
    ]
    input_dir = write_table(tmp_path, "raw_payloads", initial_payloads, "first")
    output = Output(spark, str(tmp_path / "out"))
    unchanged = [
        (2, "<p>", "markup", None),
        (3, None, None, None),
        (4, "", "blank", None),
    ]
    assert_same_rows(run_quarantine(), [(1, "[1,", "cut_off", None), *unchanged])
    retries = [
        make_payload(9000, 3, "[1]"),
        make_payload(9001, 3, "[]", request_id=2, page=2),
        make_payload(9002, 3, "{}", request_id=None),
    ]
    write_table(tmp_path, "raw_payloads", retries, "retries")
    assert_same_rows(
        run_quarantine(date(2025, 1, 1), date(2025, 1, 1)),
        [(1, "[1,", "cut_off", 9000), *unchanged],
    )
    summary_df = payload_intake_summary(spark, input_dir, tolerated_loss=0.7).select(
        "payloads", "lost_bodies", "status"
    )
    assert_same_rows(
        summary_df, [(3, 2, "degraded"), (1, 0, "complete"), (3, 0, "complete")]
    )
