"""Tests that corruption affects only the malformed record and valid input is never lost. All corruption is synthetic."""

import csv
import gzip
import io
import tracemalloc
import zipfile
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from granary.plans.cleaning.raw_files import clean_customers, order_features
from granary.plans.cleaning.repair import customer_error_handling
from granary.plans.quality.metrics import customer_quality_metrics
from granary.plans.quality.validation import customer_validation_gate
from granary.sinks.output import Output
from granary.sources import codecs
from tests.support import assert_same_rows

CUSTOMER_HEADER = "customer_id,email,full_name,age,city,gender,phone,registration_date"
ORDER_HEADER = "order_id,status,customer_id,product_id,quantity,price,amount,order_date,delivery_date"


@pytest.mark.parametrize(
    ("job", "table", "header"),
    [
        (clean_customers, "customers_raw", CUSTOMER_HEADER),
        (order_features, "orders_raw", ORDER_HEADER),
    ],
)
def test_unclosed_quote_drops_only_one_record(spark, tmp_path, job, table, header):
    def write_csv(*malformed_ids):
        other_fields = ",1" * (header.count(",") - 1)
        lines = [
            (
                f'{i},"open{other_fields}'
                if i in malformed_ids
                else f"{i},fine{other_fields}"
            )
            for i in range(1000)
        ]
        (tmp_path / "raw.csv").write_text("\n".join([header, *lines]))
        return str(tmp_path / "raw.csv")

    output = Output(spark, str(tmp_path / "out"))
    assert job(spark, "", output.path, write_csv(10)).count() == 999
    assert output.table(f"{table}_malformed_lines").read().count() == 1
    for malformed_ids in [(10,), (10, 20)]:
        with pytest.raises(Exception, match="unclosed quote|Unescaped quote"):
            job(spark, "", output.path, write_csv(*malformed_ids), multi_line=True)


def test_customer_checks_read_csv_files(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(
        f"{CUSTOMER_HEADER}\n1,a@shop.test,A,30,SPB,F,+70001112233,\n2, B@shop.test,B,,SPB,M,,\nshort\n"
    )
    outcomes = customer_error_handling(spark, "", csv_path=str(path)).select(
        "customer_id", "outcome", "email", "age"
    )
    assert_same_rows(
        outcomes, [(1, "clean", "a@shop.test", 30.0), (2, "fixed", "b@shop.test", 30.0)]
    )
    assert 0.5 in [
        row.value
        for row in customer_quality_metrics(spark, "", csv_path=str(path)).collect()
    ]
    assert (
        customer_validation_gate(spark, "", threshold=0.4, csv_path=str(path))
        .first()
        .gate_status
        == "PASSED"
    )
    path.write_text(
        "customer_id,email,full_name,age,phone\n1,a@shop.test,A,30,+70001112233\n"
    )
    assert (
        customer_validation_gate(spark, "", csv_path=str(path)).first().gate_status
        == "FAILED"
    )


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.text('aё,,""\n\r ', max_size=40), st.sampled_from([3, 1000]), st.booleans())
def test_chunked_csv_parsing_matches_stdlib_reader(text, block_size, is_gzipped):
    text += "a"
    path, content = (
        ("f.csv.gz", gzip.compress(text.encode()))
        if is_gzipped
        else ("f.csv", text.encode("utf-8-sig"))
    )
    with patch.multiple(codecs, BLOCK_CHARACTERS=block_size, RECORDS_PER_CHUNK=2):
        chunks = list(codecs.csv_chunks(path, content, codecs.CsvLayout()))
    records = [
        row
        for chunk in chunks
        for row in enumerate(chunk["records"].to_pylist(), chunk["first_record_no"])
    ]
    expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert [(0, chunks[0]["header"]), *records] == list(enumerate(expected))


def make_zip_archive(extension=".csv", **members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name + extension, text)
    return buffer.getvalue()


def test_large_archive_member_is_streamed_with_bounded_memory():
    content = make_zip_archive(
        notes="x", users="id,name\n" + f"1,{'n' * 997}\n" * 60_000
    )
    tracemalloc.start()
    try:
        (member,) = codecs.zip_member("a.zip", content, "users.csv", inflated=".json")
        chunks = codecs.csv_chunks(
            "a.zip", member["content"], codecs.CsvLayout(member="users.csv")
        )
        assert sum(len(chunk["records"]) for chunk in chunks) == 60_000
        assert tracemalloc.get_traced_memory()[1] < 15_000_000
    finally:
        tracemalloc.stop()


def test_checksum_mismatch_is_detected_in_member_left_compressed():
    content = make_zip_archive(users="id\n1\n")
    corrupted = content.replace(
        zipfile.crc32(b"id\n1\n").to_bytes(4, "little"), bytes(4)
    )
    assert list(codecs.zip_member("a.zip", corrupted, None, inflated=".json")) == [
        {"problem": "broken_archive"}
    ]
    assert not next(
        codecs.csv_chunks("a.zip", corrupted, codecs.CsvLayout(member="users.csv"))
    )["is_decoded"]
