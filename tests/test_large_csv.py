"""Test reading CSV files with quoted newlines across byte-range splits. Malformed inputs here are synthetic."""

import csv
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import substring_index

from granary.operators.schema import MissingColumnsError
from granary.plans.extraction.folders import load_csv_files
from granary.session import default_settings
from granary.sinks.output import Output
from granary.sources import csv_ranges
from tests.support import assert_same_rows, measured_work

FIELD_FRAGMENTS = [
    "",
    "a",
    "ё",
    " ",
    '"',
    '""',
    ",",
    ";",
    "\\",
    "\r",
    "\n",
    "\r\n",
    "\n\n",
    "NA",
    '\n1,"x","y"\n',
]


def write_csv(path, rows, encoding="utf-8", **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


@pytest.mark.parametrize(
    ("range_bytes", "block_bytes", "encoding", "dialect"),
    [
        (97, 2**17, "utf-8-sig", {}),
        (
            1000,
            1,
            "windows-1251",
            {"delimiter": ";", "lineterminator": "\n", "quoting": csv.QUOTE_ALL},
        ),
        (2**27, 50, "utf-8", {"delimiter": "|"}),
    ],
    ids=["tiny ranges", "one line a block", "one range"],
)
def test_records_and_record_numbers_are_independent_of_split_boundaries(
    spark, tmp_path, remote, monkeypatch, range_bytes, block_bytes, encoding, dialect
):
    rng = random.Random(range_bytes)

    def generate_field():
        return "".join(rng.choices(FIELD_FRAGMENTS, k=rng.choice([0, 1, 3, 3, 60])))

    rows = [(row_id, generate_field(), generate_field()) for row_id in range(1, 150)]
    write_csv(
        tmp_path / "in/a.csv",
        [[], ("id", "first", "odd\nname"), *rows, []],
        encoding,
        **dialect,
    )
    reordered_rows = [
        line
        for row_id, first, last in rows
        for line in ((last, "unused", row_id, first), [])
    ]
    write_csv(
        tmp_path / "in/sub/b.csv",
        [("odd\nname", "other", "id", "first"), *reordered_rows],
        encoding,
        **dialect,
    )
    write_csv(
        tmp_path / "in/header_only.csv",
        [("id", "first", "odd\nname")],
        encoding,
        **dialect,
    )
    (tmp_path / "in/empty.csv").touch()
    original_blocks = csv_ranges._blocks

    def read_blocks_with_split_size(*args):
        with default_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(range_bytes)}
        ):
            return original_blocks(*args)

    monkeypatch.setattr(csv_ranges, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(csv_ranges, "_blocks", read_blocks_with_split_size)
    schema = "id int, first string, `odd\nname` string"
    delimiter = dialect.get("delimiter", ",")
    loaded_df = load_csv_files(
        spark, f"{remote}/in", str(tmp_path / "out"), schema, "t", delimiter, encoding
    )
    numbered_rows = [
        (row_id, row_id, first or None, last or None) for row_id, first, last in rows
    ]
    expected = [(name, *row) for name in ("a.csv", "b.csv") for row in numbered_rows]
    assert_same_rows(
        loaded_df.withColumn("file_path", substring_index("file_path", "/", -1)),
        expected,
    )


def test_large_file_is_read_in_parallel_with_minimal_shuffle(spark, tmp_path):
    rows = [
        (row_id, f"{random.Random(row_id).random()}\nsecond line")
        for row_id in range(1, 200_001)
    ]
    path = write_csv(tmp_path / "large.csv", [("id", "note"), *rows])
    with default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1MB"}
    ), measured_work(spark) as metrics:
        assert len(csv_ranges._blocks(spark, path, "utf-8").inputFiles()) == 8
        loaded_df = load_csv_files(spark, path, str(tmp_path / "out"), "note string")
    assert_same_rows(loaded_df.drop("file_path"), rows)
    assert metrics["shuffled"] < 0.02 * (tmp_path / "large.csv").stat().st_size


def test_malformed_records_are_quarantined_with_record_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'id,size\n1,5" by 3"\nshort\n3,"closed"early\nx,\xff\n5,"a\nb",long\n6,last'
    )
    output = Output(spark, str(tmp_path / "out"))
    loaded_df = load_csv_files(
        spark, str(tmp_path / "a.csv"), output.path, "id int, size string"
    )
    assert_same_rows(
        loaded_df.drop("file_path"),
        [(1, 1, '5" by 3"'), (4, None, "�"), (6, 6, "last")],
    )
    malformed_df = output.table("csv_records_malformed").read().drop("file_path")
    assert_same_rows(
        malformed_df, [(2, "short"), (3, '3,"closed"early'), (5, '5,"a\nb",long')]
    )


def test_utf16_file_is_read_without_splitting(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv",
        [("id", "note"), (7, "Ёж\nਢ"), (8, "")],
        "utf-16",
        lineterminator="\n",
    )
    loaded_df = load_csv_files(
        spark, path, str(tmp_path / "out"), "id int, note string", encoding="utf-16"
    )
    assert_same_rows(loaded_df.drop("file_path"), [(1, 7, "Ёж\nਢ"), (2, 8, None)])


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (None, AnalysisException, "PATH_NOT_FOUND"),
        ("other\n1\n", MissingColumnsError, "a.csv lacks the column id"),
        ('id\n"1\n2\n', ValueError, "unclosed quote"),
        (
            'id\n"1\n' + "2\n" * 1000 + '3"\n',
            ValueError,
            "Record 1 of .* has 2005 bytes",
        ),
    ],
    ids=["missing file", "missing column", "one stray quote", "a huge record"],
)
def test_invalid_input_fails_load_without_writing_output(
    spark, tmp_path, monkeypatch, text, error, message
):
    monkeypatch.setattr(csv_ranges, "BLOCK_BYTES", 100)
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 1000)
    if text:
        (tmp_path / "a.csv").write_text(text)
    with pytest.raises(error, match=message):
        load_csv_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"), "id int")
    assert not (tmp_path / "out").exists()
