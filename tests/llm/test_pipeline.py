from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from granary.llm.corpus import read_corpus_table, store
from granary.llm.token_files import read_token_files
from granary.session import small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns, words_of
from tests.llm.test_decontamination import brute_force_contamination as contamination
from tests.llm.test_jaccard_join import brute_force_jaccard_join as near_duplicates
from tests.llm.test_token_files import encode_sequentially
from tests.support import assert_same_rows, table_rows


def test_each_stage_processes_full_output_of_previous_stage(spark, corpora, tmp_path):
    corpus_dir = str(corpora / "sf0.001")
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    edge_cases_df = small_table(
        spark,
        [(-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
        docs_df.schema,
    )
    docs_df = with_clashing_columns(
        docs_df.union(edge_cases_df).union(docs_df.filter("doc_id < 10"))
    )
    *transform_stages, (_, write_stage) = corpus_pipeline.STAGES
    stage_outputs = []
    for _, stage in transform_stages:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(
            sorted(map(tuple, docs_df.select("doc_id", "text").collect()))
        )
    high_quality, deduplicated, decontaminated, mixed = stage_outputs

    labels = table_rows(corpus_dir, "labels")
    assert sum(
        (row["doc_id"] in dict(high_quality)) == row["quality"] for row in labels
    ) > 0.95 * len(labels)
    groups, _ = near_duplicates([text for _, text in high_quality], 5, 0.8)
    assert (
        deduplicated
        == [high_quality[i] for i, _, component, _ in groups if i == component]
        != high_quality
    )
    benchmark_items = [
        (item["item_id"], item["text"]) for item in table_rows(corpus_dir, "benchmark")
    ]
    assert decontaminated == [
        row for row in deduplicated if not contamination(row[1], benchmark_items, 10)[1]
    ]
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert (
        1.4
        < sum(len(words_of(text)) for _, text in mixed)
        / sum(len(words_of(text)) for _, text in decontaminated)
        < 1.6
    )

    assert write_stage(spark, docs_df, corpus_dir, str(tmp_path)).count() == len(mixed)
    written_df = read_token_files(spark, str(tmp_path)).orderBy("start")
    ids = [row.doc_id for row in written_df.collect()]
    assert (
        sorted(ids) == [doc_id for doc_id, _ in mixed]
        and sum(a == b for a, b in pairwise(ids)) < 5
    )
    tokens = {row[0]: row[-1] for row in encode_sequentially(*zip(*mixed, strict=True))}
    starts = accumulate((len(tokens[doc_id]) for doc_id in ids[:-1]), initial=0)
    expected = [
        (doc_id, start, len(tokens[doc_id]), tokens[doc_id])
        for doc_id, start in zip(ids, starts, strict=True)
    ]
    assert_same_rows(written_df, expected)


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, corpora, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(corpora / "sf0.001" / f"{table}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{table}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.count() == 0
    )
