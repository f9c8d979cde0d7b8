import os
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from granary.llm import token_files
from granary.llm.queries import TOKENIZER_NAME, token_round_trip
from granary.llm.token_files import OrcLayout, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table_rows


def vocabulary(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_sequentially(ids, texts, tokenizer_name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(vocabulary(tokenizer_name))
    tokens = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    token_counts = list(map(len, tokens))
    return list(
        zip(
            ids,
            accumulate(token_counts[:-1], initial=0),
            token_counts,
            tokens,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_tokenizer_output(
    spark, tmp_path, monkeypatch, name, by_word
):
    monkeypatch.setattr(token_files, "_BATCH_BYTES", 500)
    monkeypatch.setattr(token_files, "_MAX_KNOWN_WORDS", 50)
    fragments = [*"aZ1.'s \t\n\v\f\r\x1c\x85  ́İΣ😀", "'ll", "<|endoftext|>", " "]
    rng = random.Random(0)
    texts = [
        "no id",
        "twice",
        "twice",
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(1000)),
    ]
    ids = [None, -5, -5, *range(len(texts) - 3)]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    write_token_files(docs_df, str(tmp_path), vocabulary(name), 1, by_word)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), encode_sequentially(ids, texts, name)
    )


def test_seeded_order_separates_duplicates_and_is_independent_of_sharding(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_PILE_BYTES", 2000)
    ids = [None, *range(600), *range(600)]
    docs_df = documents(spark, [f"text {doc_id}" for doc_id in ids], ids)

    def write_and_read_ids(subdir, seed, **layout_options):
        write_token_files(
            docs_df,
            str(tmp_path / subdir),
            vocabulary(),
            1,
            True,
            OrcLayout(**layout_options),
            seed,
        )
        return [
            row.doc_id
            for row in read_token_files(spark, str(tmp_path / subdir))
            .orderBy("start")
            .collect()
        ]

    baseline_ids = write_and_read_ids("first", 0)
    assert (
        Counter(baseline_ids) == Counter(ids)
        and sum(a == b for a, b in pairwise(baseline_ids)) < 20
    )
    assert (
        baseline_ids
        == write_and_read_ids("more shards", 0, shard_bytes=700)
        != write_and_read_ids("other seed", 1)
    )


def test_stripes_are_run_length_encoded_and_lookups_skip_row_groups(spark, tmp_path):
    rng = random.Random(0)
    ids = range(0, 64_000, 2)
    texts = [generate_text(rng, 20) for _ in range(32_000)]
    layout = OrcLayout(stripe_bytes=2**16, row_group_rows=1000, false_positives=1e-6)
    write_token_files(
        documents(spark, texts, ids), str(tmp_path), vocabulary(), 1, True, layout
    )

    orc = spark._jvm.org.apache.orc
    shards = sorted(Path(tmp_path, "documents").glob("*.orc"))
    num_stripes = 0
    for shard in shards:
        path = spark._jvm.org.apache.hadoop.fs.Path(str(shard))
        reader = orc.OrcFile.createReader(
            path, orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
        )
        footer, num_stripes = reader.rows().readStripeFooter(
            reader.getStripes()[0]
        ), num_stripes + len(reader.getStripes())
        stream_kinds = {
            stream.getKind().name()
            for stream in footer.getStreamsList()
            if stream.getColumn() == 1
        }
        assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= stream_kinds
        assert {
            column.getKind().name() for column in list(footer.getColumnsList())[1:]
        } == {"DIRECT_V2"}
    assert num_stripes > len(shards)
    stored_ids = [
        row.doc_id
        for shard in shards
        for row in spark.read.orc(str(shard)).select("doc_id").collect()
    ]
    assert stored_ids == list(ids)

    def count_matched_and_scanned_rows(doc_ids):
        lookup_df = read_token_files(spark, str(tmp_path), doc_ids)
        num_matched = len(lookup_df.collect())
        leaves = (
            lookup_df._jdf.queryExecution()
            .executedPlan()
            .finalPhysicalPlan()
            .collectLeaves()
        )
        return num_matched, leaves.head().metrics().apply("numOutputRows").value()

    num_matched, num_scanned = count_matched_and_scanned_rows([30_000])
    assert num_matched == 1 and num_scanned <= layout.row_group_rows
    assert count_matched_and_scanned_rows([101, 30_001, 50_001]) == (0, 0)


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary(), 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["a"]), str(tmp_path), vocabulary(), 1)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="keeps white space"):
        write_token_files(
            documents(spark, ["a"]),
            str(tmp_path),
            vocabulary("byte_bpe_50k.json"),
            1,
            by_word=True,
        )


def test_token_round_trip_matches_sequential_encoding(spark, corpora):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in table_rows(corpora / "sf0.01", "documents")
    )
    encoded = encode_sequentially(*zip(*rows, strict=True))
    expected = [
        (doc_id, start, size, zlib.crc32(struct.pack(f"<{size}I", *ids)))
        for doc_id, start, size, ids in encoded
    ]
    assert_same_rows(token_round_trip(spark, str(corpora / "sf0.01")), expected)
