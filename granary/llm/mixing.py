"""Mix sources according to target weights when a document can belong to multiple sources.

Documents are aggregated by *pattern*, their set of sources. A minimum-cost flow determines how many words each
pattern contributes to each source. Within a pattern, documents are ordered by a seeded hash (``draw``). That order
repeats every epoch, and each source is assigned a contiguous range of it. Only the range boundaries are computed,
so sampling is a per-row comparison and the document text is never shuffled.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    col,
    count,
    explode,
    flatten,
    from_json,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from granary.llm.batches import make_text_udf
from granary.llm.corpus import store, sanitized_text
from granary.llm.flow import Source, allocate_capped_shares, solve_min_cost_flow
from granary.llm.words import Words
from granary.session import small_table

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_DRAW_BITS = 62
_TARGETS_SCHEMA = "source string, source_size bigint, target double, routed bigint"
_POSITION_SCHEMA = "struct<epoch:bigint,draw:bigint>"
_ROUTES_SCHEMA = f"pattern string, routes array<struct<source:string,start:{_POSITION_SCHEMA},end:{_POSITION_SCHEMA}>>"


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, which are sorted by code point with nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(Words(texts).counts)


def _find_draw_cutoffs(
    sizes_df: DataFrame, num_rows: int, offsets: Mapping[str, list[int]]
) -> dict[tuple[str, int], int]:
    """Map each (pattern, word offset) to an inclusive ``draw`` cutoff for documents whose midpoint precedes the offset.

    A histogram of ``draw`` locates the bin containing each offset, and only those bins are sorted. Bin count and
    bin size both scale with the square root of the row count, regardless of pattern skew.
    """
    shift = _DRAW_BITS - num_rows.bit_length() // 2
    binned_df = sizes_df.withColumn("bin", shiftright("draw", shift))
    words = col("words")
    words_before = (
        F.sum(words).over(Window.partitionBy("pattern").orderBy("bin")) - words
    )
    histogram_df = (
        binned_df.groupBy("pattern", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", words_before)
    )
    offsets_df = small_table(
        sizes_df.sparkSession,
        list(offsets.items()),
        "pattern string, offsets array<bigint>",
    )
    bin_offsets = F.filter(
        "offsets",
        lambda offset: (offset >= col("before")) & (offset < col("before") + words),
    )
    bins_df = histogram_df.join(broadcast(offsets_df), "pattern").select(
        "pattern", "bin", "before", explode(bin_offsets)
    )
    bins_df = bins_df.withColumnRenamed("col", "offset")

    draws_df = (
        binned_df.join(broadcast(bins_df), ["pattern", "bin"])
        .groupBy(*bins_df.columns, "draw")
        .agg(F.sum("size"))
    )
    midpoint = (
        col("before")
        + F.sum(words).over(Window.partitionBy("pattern", "offset").orderBy("draw"))
        - words / 2
    )
    cutoff = when(midpoint < col("offset"), col("draw")).otherwise(
        shiftleft("bin", shift) - 1
    )
    grouped = (
        draws_df.withColumnRenamed("sum(size)", "words")
        .withColumn("last", cutoff)
        .groupBy("pattern", "offset")
    )
    return {
        (pattern, offset): draw
        for pattern, offset, draw in grouped.agg(F.max("last")).collect()
    }


class SourceMix:
    """A sample of ``budget`` times the corpus word count, allocated across sources by ``weights``.

    ``source`` names a column holding one source or an array of sources per document. A null value, null array or
    empty array is treated as the null source. Document size is the number of words separated by ASCII whitespace.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Sources
    without a weight get no allocation. No document is sampled more than ``max_epochs`` times, so heavily overlapping
    sources may miss their targets.

    Documents are never split, so a pattern's contribution to a source is off by at most half a document at each end
    of its range. Sampling depends only on ``seed``, IDs and text, not on partitioning. Duplicate rows are all counted
    and sampled identically. Documents with no words are never sampled, and empty input yields empty output. The
    pattern table is collected and broadcast; exceeding ``max_patterns`` raises ``ValueError``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: int = 2,
        source: str = "source",
        seed: int = 0,
        max_patterns: int = 100_000,
    ) -> None:
        is_array = dict(docs.dtypes)[source].startswith("array")
        sources = (col(source) if is_array else array(source)).cast("array<string>")
        pattern = when(
            size(sources) > 0, to_json(array_sort(array_distinct(sources)))
        ).otherwise("[null]")
        draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
        )
        self._docs = docs
        self._place = (pattern.alias("pattern"), draw.alias("draw"))
        word_count = make_text_udf(_count_words, "bigint")(sanitized_text())
        self._sized = store(
            docs.select("doc_id", word_count.alias("size"), *self._place)
        )

        pattern_stats = (
            self._sized.groupBy("pattern")
            .agg(F.sum("size"), count("*"))
            .limit(max_patterns + 1)
            .collect()
        )
        if len(pattern_stats) > max_patterns:
            raise ValueError(
                f"The documents have more than {max_patterns} combinations of sources"
            )
        pattern_keys = {tuple(json.loads(key)): key for key, _, _ in pattern_stats}
        pattern_sizes = {
            tuple(json.loads(key)): num_words
            for key, num_words, _ in sorted(pattern_stats)
        }
        self._source_sizes = Counter()
        for source_set, num_words in pattern_sizes.items():
            self._source_sizes.update(dict.fromkeys(source_set, num_words))

        sorted_sources = sorted(
            self._source_sizes, key=lambda name: (name is None, name)
        )
        caps = {name: max_epochs * self._source_sizes[name] for name in sorted_sources}
        word_budget = Fraction(budget) * sum(pattern_sizes.values())
        self._targets = allocate_capped_shares(
            word_budget, weights(sorted_sources) if callable(weights) else weights, caps
        )
        self._flows = solve_min_cost_flow(
            pattern_sizes,
            {name: round(target) for name, target in self._targets.items()},
            max_epochs,
        )

        boundaries = {
            pattern_keys[source_set]: [
                divmod(end, pattern_sizes[source_set])
                for end in accumulate(flow.values(), initial=0)
            ]
            for source_set, flow in self._flows.items()
            if flow
        }
        offsets = {
            key: sorted({offset for _, offset in positions} - {0})
            for key, positions in boundaries.items()
        }
        cutoffs = _find_draw_cutoffs(
            self._sized, sum(num_rows for _, _, num_rows in pattern_stats), offsets
        )
        routes = []
        for source_set, flow in self._flows.items():
            key = pattern_keys[source_set]
            positions = [
                (epoch, cutoffs.get((key, offset), -1))
                for epoch, offset in boundaries.get(key, [])
            ]
            routes.append(
                (
                    key,
                    [
                        (source_name, *bounds)
                        for source_name, bounds in zip(
                            flow, pairwise(positions), strict=True
                        )
                    ],
                )
            )
        self._routes = small_table(docs.sparkSession, routes, _ROUTES_SCHEMA)

    def _with_takers(self, df: DataFrame, has_words: Column) -> DataFrame:
        """Add ``taken_for``, an array with one source entry for each time the row is sampled."""

        def count_occurrences_before(position: Column) -> Column:
            return position["epoch"] + (col("draw") <= position["draw"]).cast("int")

        def repeat_source(route: Column) -> Column:
            num_copies = (
                count_occurrences_before(route["end"])
                - count_occurrences_before(route["start"])
            ).cast("int")
            return array_repeat(
                route["source"], when(has_words, num_copies).otherwise(0)
            )

        routed_df = df.join(broadcast(self._routes), "pattern")
        return routed_df.withColumn(
            "taken_for", flatten(transform("routes", repeat_source))
        )

    def targets(self) -> DataFrame:
        """Return ``source_size``, ``target`` and ``routed`` (words allocated by the flow) for each ``source``."""
        routed = Counter()
        for flow in self._flows.values():
            routed.update(flow)
        rows = [
            (name, self._source_sizes[name], float(target), routed[name])
            for name, target in self._targets.items()
        ]
        return small_table(self._docs.sparkSession, rows, _TARGETS_SCHEMA)

    def choices(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``sources`` and ``taken_for`` (one source per sampled copy) for each row."""
        sources = from_json("pattern", "array<string>").alias("sources")
        return self._with_takers(self._sized, col("size") > 0).select(
            "doc_id", "size", sources, "taken_for"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row emitted unchanged once for each time it is sampled."""
        keyed_df = self._docs.select(struct("*").alias("doc"), *self._place)
        assigned_df = self._with_takers(
            keyed_df, col("doc.text").rlike(r"[^\x20\x09-\x0D]")
        )
        return assigned_df.select("doc", explode("taken_for")).select("doc.*")
