"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

from granary.llm.personal_data import find_personal_data, redact_personal_data
from granary.llm.queries import personal_data_report
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan, table_rows

BASE_KINDS = ("email", "ip", "card", "phone")


def digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(text):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text)))
    ]
    return (
        16 <= len(weighted_digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


def by_regular_expressions(text):
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules, strict=True)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_anchor_expansion_matches_regex_reference(spark):
    fragments = [
        "a",
        "Z",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "007",
        "256",
        "1.2",
        "😀",
        "é",
        "\n",
        "x.org",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 0100", "٣"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(6000)]
    spans_by_id = dict(find_personal_data(documents(spark, texts)).collect())
    expected = list(map(by_regular_expressions, texts))
    assert [
        [tuple(span) for span in spans_by_id[i] if span.kind in BASE_KINDS]
        for i in range(len(texts))
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(BASE_KINDS)


def test_scheme_and_keyword_matches_are_expanded_and_validated(spark):
    cases = {
        "Write to jo.doe [at] example [dot] org today": "Write to <spelled_email> today",
        "mailto:jo@example.org?subject=hi": "mailto:<email>?subject=hi",
        "Phone: (555) 010-0199, tel:5550100199": "Phone: <local_phone>, tel:<local_phone>",
        "ftp://jo:pw@localhost/file": "ftp://<login>@localhost/file",
        "IBAN: GB82 WEST 1234 5698 7654 32 is mine": "IBAN: <iban> is mine",
        "Account number 12-345678.": "Account number <account>.",
        "SSN 123-45-6789": "SSN <ssn>",
        "passport no. X1234567": "passport no. <passport>",
        "at 12 Old Mill Road, then 5 42nd Street": "at <address>, then <address>",
    }
    clean_texts = [
        "IBAN GB82 WEST 1234 5698 7654 33",
        "SSN 000-45-6789",
        "a saxophone 5550100199",
        "passport control",
    ]
    clean_texts += [
        "the road ahead",
        "3 miles abroad",
        "https://example.org/a",
        "meet (at) noon",
        "account 12",
    ]
    redacted_df = redact_personal_data(documents(spark, [*cases, *clean_texts]))
    assert_same_rows(redacted_df, enumerate([*cases.values(), *clean_texts]))


def test_handles_edge_case_rows(spark):
    long_text = "9" * 300_000 + " " + "a" * 300_000 + "@ " + "é" * 300_000 + " 10.0.0.1"
    texts = [*EDGE_CASE_TEXTS, long_text, "a@b.c", "a@b.c"]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 50, 50]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    expected = [
        *EDGE_CASE_TEXTS,
        long_text.replace("10.0.0.1", "<ip>"),
        "<email>",
        "<email>",
    ]
    assert_same_rows(
        redact_personal_data(docs_df),
        [(*row, *CLASHING_NAMES) for row in zip(ids, expected, strict=True)],
    )
    assert find_personal_data(docs_df).filter("size(spans) = 0").count() == len(
        EDGE_CASE_TEXTS
    )
    assert find_personal_data(documents(spark, [])).count() == 0


def test_scan_uses_single_python_pass_without_shuffle(spark, corpora):
    plan = final_plan(
        find_personal_data(
            spark.read.parquet(str(corpora / "sf0.001" / "documents.parquet"))
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_personal_data_report_matches_regex_reference(spark, corpora):
    def build_expected_row(row):
        spans = by_regular_expressions(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    corpus_dir = corpora / "sf0.01"
    assert_same_rows(
        personal_data_report(spark, str(corpus_dir)),
        map(build_expected_row, table_rows(corpus_dir, "documents")),
    )
