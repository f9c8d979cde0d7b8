"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re

from granary.llm.queries import secret_report
from granary.llm.secret_scan import SecretScan
from granary.session import small_table
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, table_rows

BASE_KINDS = ("assign", "access", "hex")
FILES_SCHEMA = "doc_id bigint, text string, repo string, account string"


def by_regular_expressions(text):
    rules = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        (r"AKIA[A-Z0-9]+", 0, 18),
        (r"[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(BASE_KINDS, rules, strict=True)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, rows):
    return SecretScan(
        with_clashing_columns(small_table(spark, rows, FILES_SCHEMA).repartition(3)),
        "repo",
        "account",
    )


def test_base_rules_match_regex_reference(spark):
    fragments = [
        "ToKen",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "Q7Q7Q7Q",
        "0f3a9c1d",
        "😀",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    spans_by_id = dict(
        scan(spark, [(i, text, "r", "o") for i, text in enumerate(texts)])
        .findings()
        .collect()
    )
    expected = list(map(by_regular_expressions, texts))
    assert [
        [tuple(span[:3]) for span in spans_by_id[i]] for i in range(len(texts))
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(BASE_KINDS)


def test_ownership_separates_examples_from_live_credentials(spark):
    example = "Zk3vQ9xLm2Rt7Wp"
    live = "ghp_h7Qm2Xv9Lk4Tz8Rw1Np6Yb3"
    shared = "p9Xq2Lm7Vt4Kz"
    weak = "your_token_here1"
    rows = [
        (doc_id, f"token = '{example}'", "tutorial", f"owner{doc_id % 5}")
        for doc_id in range(20)
    ]
    rows += [
        (doc_id, f"see {live}.", f"repo{doc_id % 4}", "owner1")
        for doc_id in range(20, 28)
    ]
    rows += [
        (28, f"db://u:{shared}@host", "a", "owner1"),
        (29, f"secret={shared}", "a", "owner2"),
    ]
    rows += [(30, f"api_key: {weak}", "a", "owner1")]
    secret_scan = scan(spark, rows)
    expected = {
        example: (20, 5, 5, "example"),
        live: (8, 4, 1, "live"),
        shared: (2, 2, 2, "shared"),
        weak: (1, 1, 1, "weak"),
    }
    assert_same_rows(
        secret_scan.ownership(),
        [
            (hashlib.sha256(secret.encode()).hexdigest(), *row)
            for secret, row in expected.items()
        ],
    )
    redacted = [
        (doc_id, text.replace(live, "<secret>").replace(shared, "<secret>"))
        for doc_id, text, _, _ in rows
    ]
    assert_same_rows(secret_scan.redacted().select("doc_id", "text"), redacted)


def test_handles_edge_case_rows(spark):
    secret = "é" * 200_000 + " password=Zk3vQ9xLm2Rt7Wp"
    rows = [(doc_id, text, "r", "o") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, secret, None, None),
        (50, secret, None, None),
        (50, secret, None, None),
        (50, "clean", None, None),
    ]
    secret_scan = scan(spark, rows)
    verdicts = [(row[0], ["live"] if row[1] == secret else []) for row in rows]
    assert_same_rows(
        secret_scan.findings().select("doc_id", "findings.verdict"), verdicts
    )
    redacted = [
        (
            doc_id,
            text and text.replace(secret[-15:], "<secret>"),
            *rest,
            *CLASHING_NAMES,
        )
        for doc_id, text, *rest in rows
    ]
    assert_same_rows(secret_scan.redacted(), redacted)
    assert scan(spark, []).findings().count() == 0


def test_secret_report_lists_verdicts_and_counts_distinct_values(spark, tmp_path):
    example = "token=Zk3vQ9xLm2Rt7Wp"
    live = "secret=p9Xq2Lm7Vt4Kz"
    texts = [f"{live} {example} {live}", *[example] * 19, "clean"]
    rows = [
        {"doc_id": doc_id, "text": text, "source": f"owner{doc_id % 5}"}
        for doc_id, text in enumerate(texts)
    ]
    spark.createDataFrame(rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, "live,example,live", 1, 1),
        *((doc_id, "example", 0, 1) for doc_id in range(1, 20)),
        (20, "", 0, 0),
    ]
    assert_same_rows(
        secret_report(spark, str(tmp_path)).select(
            "doc_id", "verdicts", "n_live", "n_example"
        ),
        expected,
    )


def test_secret_report_matches_regex_reference(spark, corpora):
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

    report_df = secret_report(spark, str(corpora / "sf0.01"))
    assert_same_rows(
        report_df.select(report_df.columns[:6]),
        map(build_expected_row, table_rows(corpora / "sf0.01", "documents")),
    )
