"""Detect and remove benchmark contamination in training text.

Texts are tokenised into words by lowercasing A-Z and splitting on non-alphanumeric ASCII characters.
The hashes of the benchmark's word windows (n-grams) are broadcast, every document window is looked up in them, and
each hash match is verified word by word. The documents are not shuffled.

Each broadcast holds one size-bounded shard of the benchmark. Larger benchmarks require one document scan per shard.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from granary.llm.batches import make_text_udf
from granary.llm.corpus import store, sanitized_text
from granary.llm.spans import SPANS_SCHEMA, SPANS_ARROW_TYPE, replace_spans
from granary.llm.words import NON_ALPHANUMERIC, HashIndex, Words, run_starts
from granary.operators.joins import broadcast_if_small, lookup
from granary.operators.ordering import (
    BLOCK_ID_COLUMN,
    SEQUENCE_COLUMN,
    join_block_summary,
    sort_into_blocks,
)

WINDOW_WORDS = 10

# Benchmark bytes per shard, which may be exceeded by one item. The broadcast index is about five times as large.
BENCHMARK_SHARD_BYTES = 32 * 2**20

_HITS_SCHEMA = f"struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,word_runs:array<array<bigint>>,spans:{SPANS_SCHEMA}>"
_TO_SPACES = bytes.maketrans(NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC))


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build an index from sorted window hashes to their locations in the benchmark text."""
    words = Words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    sizes = np.minimum(words.counts, window)[words.owners]
    window_starts = np.flatnonzero(words.remaining() >= sizes)
    sizes = sizes[window_starts]
    hashes = np.zeros(len(window_starts), np.uint64)
    for size, window_hashes in words.window_hashes(window):
        hashes[sizes == size] = window_hashes[window_starts[sizes == size]]
    order = np.argsort(hashes)
    locations = np.column_stack(
        [
            words.owners[window_starts],
            words.starts[window_starts],
            words.ends[window_starts + sizes - 1],
        ]
    )
    hash_offsets = np.flatnonzero(run_starts(hashes[order]))
    return {
        "hashes": hashes[order[hash_offsets]],
        "bounds": np.append(hash_offsets, len(order)).astype(np.uint32),
        "places": locations.astype(np.uint32)[order],
        "sizes": set(np.unique(sizes).tolist()),
        "text": words.data,
        "item_ids": items["item_id"].to_pylist(),
    }


def _merge_ranges(runs: list[list[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent word ranges."""
    merged = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _word_ranges_to_spans(
    words: Words, row: int, runs: list[list[int]]
) -> list[tuple[str, int, int]]:
    """Convert the word ranges of one text to code point spans."""
    byte_offset = words.origins[row]
    word_offset = words.bounds[row]
    text_bytes = np.frombuffer(words.data, np.uint8)[
        byte_offset : words.origins[row + 1]
    ]
    char_indices = np.cumsum(text_bytes & 0xC0 != 0x80) - 1
    byte_ranges = (
        (words.starts[word_offset + start], words.ends[word_offset + end - 1])
        for start, end in runs
    )
    return [
        (
            "benchmark",
            char_indices[start - byte_offset],
            char_indices[end - byte_offset],
        )
        for start, end in byte_ranges
    ]


class _BenchmarkScanner:
    """Looks up the windows of documents in one broadcast share of the benchmark."""

    def __init__(self, table: Broadcast) -> None:
        self._table = table

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self._table.value["hashes"])

    def _verified_hits(self, words: Words) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start word index, size and matching item ids of each window found in the benchmark."""
        table = self._table.value
        remaining_words = words.remaining()

        @cache
        def find_item_ids(passage: bytes, slot: int) -> frozenset:
            passage_words = passage.translate(_TO_SPACES).split()
            return frozenset(
                table["item_ids"][item_index]
                for item_index, start, end in table["places"][
                    table["bounds"][slot] : table["bounds"][slot + 1]
                ].tolist()
                if table["text"][start:end].translate(_TO_SPACES).split()
                == passage_words
            )

        for size, window_hashes in words.window_hashes(max(table["sizes"], default=1)):
            if size in table["sizes"]:
                window_starts, slots = self._index.find(window_hashes)
                in_bounds = remaining_words[window_starts] >= size
                for first_word, slot in zip(
                    window_starts[in_bounds].tolist(),
                    slots[in_bounds].tolist(),
                    strict=True,
                ):
                    if item_ids := find_item_ids(
                        words.data[
                            words.starts[first_word] : words.ends[first_word + size - 1]
                        ],
                        slot,
                    ):
                        yield first_word, size, item_ids

    def __call__(
        self, texts: pa.Array, earlier_runs: pa.Array, earlier_item_ids: pa.Array
    ) -> pa.Array:
        words = Words(texts, NON_ALPHANUMERIC)
        ranges_by_row, item_id_sets = [
            previous or [] for previous in earlier_runs.to_pylist()
        ], defaultdict(set)
        for first_word, size, item_ids in self._verified_hits(words):
            row = int(words.owners[first_word])
            position = first_word - int(words.bounds[row])
            ranges_by_row[row].append([position, position + size])
            item_id_sets[row].add(item_ids)
        ranges_by_row = list(map(_merge_ranges, ranges_by_row))
        ids_by_row = [
            set(previous or ()).union(*item_id_sets[row])
            for row, previous in enumerate(earlier_item_ids.to_pylist())
        ]
        spans = [
            ranges and _word_ranges_to_spans(words, row, ranges)
            for row, ranges in enumerate(ranges_by_row)
        ]
        columns = {
            "n_words": words.counts,
            "n_hit": pa.array(
                [sum(end - start for start, end in ranges) for ranges in ranges_by_row],
                pa.int64(),
            ),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in ids_by_row], pa.list_(pa.string())
            ),
            "word_runs": pa.array(ranges_by_row, pa.list_(pa.list_(pa.int64()))),
            "spans": pa.array(spans, SPANS_ARROW_TYPE),
        }
        return pa.record_batch(columns).to_struct_array()


def _shares(benchmark_df: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards wherever the cumulative item size crosses a multiple of ``shard_bytes``."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) <= shard_bytes:
        return [items_df]
    blocks_df = sort_into_blocks(items_df.distinct(), [xxhash64("item_id", "text")])
    block_offset = F.sum("bytes").over(Window.orderBy(BLOCK_ID_COLUMN)) - col("bytes")
    offsets_df = (
        blocks_df.groupBy(BLOCK_ID_COLUMN)
        .agg(F.sum(item_bytes).alias("bytes"))
        .select(BLOCK_ID_COLUMN, block_offset.alias("offset"))
    )
    item_offset = (
        col("offset")
        + F.sum(item_bytes).over(
            Window.partitionBy(BLOCK_ID_COLUMN).orderBy(SEQUENCE_COLUMN)
        )
        - item_bytes
    )
    sharded_df = store(
        join_block_summary(blocks_df, offsets_df).withColumn(
            "share", floor(item_offset / shard_bytes)
        )
    )
    shard_ids = sorted(
        row.share for row in sharded_df.select("share").distinct().collect()
    )
    return [
        sharded_df.filter(col("share") == shard_id).select("item_id", "text")
        for shard_id in shard_ids
    ]


class Decontaminator:
    """Checks documents for n-gram overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A *window* is ``window`` consecutive words of a benchmark item. Shorter items form a single window, and items
    with no words have none. A document word is a *hit* if it falls within any occurrence of a window. Duplicate item
    ids are reported once; items with a null id produce hits but are not reported. Each document row is checked
    independently on its full text, and null text has no words. An empty benchmark produces no hits.
    """

    def __init__(
        self,
        benchmark_df: DataFrame,
        window: int = WINDOW_WORDS,
        shard_bytes: int = BENCHMARK_SHARD_BYTES,
    ) -> None:
        if window < 1:
            raise ValueError("A window needs at least one word")
        self._window = window
        self._shares = _shares(benchmark_df, shard_bytes)

    def _broadcast(self, shard_df: DataFrame) -> Broadcast:
        return shard_df.sparkSession.sparkContext.broadcast(
            _build_window_index(shard_df.toArrow(), self._window)
        )

    def _with_hits(self, docs_df: DataFrame) -> DataFrame:
        """Return each row as a ``doc`` struct with its ``hits``. The last shard's scan merges in all earlier hits."""

        def build_hits_column(table: Broadcast) -> Column:
            return make_text_udf(_BenchmarkScanner(table), _HITS_SCHEMA)(
                sanitized_text("doc.text"), "word_runs", "item_ids"
            ).alias("hits")

        join_key = struct("doc_id", xxhash64(sanitized_text()).alias("content"))
        keyed_df = docs_df.select(struct("*").alias("doc"), join_key.alias("key"))
        null_hit_columns = {
            "word_runs": lit(None).cast("array<array<bigint>>"),
            "item_ids": lit(None).cast("array<string>"),
        }
        scan_input_df = keyed_df.withColumns(null_hit_columns)
        earlier_hit_dfs = []
        for shard_df in self._shares[:-1]:
            table = self._broadcast(shard_df)
            hits_df = scan_input_df.select("key", build_hits_column(table)).filter(
                "hits.n_hit > 0"
            )
            earlier_hit_dfs.append(
                store(
                    hits_df.select("key", "hits.word_runs", "hits.item_ids").distinct()
                )
            )
            table.destroy()
        if earlier_hit_dfs:
            agg_exprs = [
                flatten(collect_list(name)).alias(name) for name in null_hit_columns
            ]
            merged_hits_df = (
                reduce(DataFrame.union, earlier_hit_dfs).groupBy("key").agg(*agg_exprs)
            )
            scan_input_df = lookup(
                keyed_df, broadcast_if_small(merged_hits_df), ["key"]
            )
        return scan_input_df.select(
            "doc", build_hits_column(self._broadcast(self._shares[-1]))
        )

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_hit``, sorted string ``item_ids`` and matched ``spans``."""
        hits_df = self._with_hits(docs_df.select("doc_id", "text"))
        return hits_df.select(
            "doc.doc_id", "hits.n_words", "hits.n_hit", "hits.item_ids", "hits.spans"
        )

    def remove_documents(self, docs_df: DataFrame) -> DataFrame:
        """Drop rows with any hit and return the rest unchanged."""
        return self._with_hits(docs_df).filter("hits.n_hit = 0").select("doc.*")

    def remove_passages(self, docs_df: DataFrame, replacement: str = "") -> DataFrame:
        """Replace each matched span in ``text`` with ``replacement``, preserving all rows, null texts and other columns."""
        cleaned_text = replace_spans(
            sanitized_text("doc.text"), col("hits.spans"), replacement
        )
        cleaned_doc = col("doc").withField(
            "text", when(col("doc.text").isNotNull(), cleaned_text)
        )
        return self._with_hits(docs_df).select(cleaned_doc.alias("doc")).select("doc.*")
