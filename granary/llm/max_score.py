"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

A vector is a list of ``terms`` with their integer ``weights``. Vectors are hash-partitioned into shards and queries
into blocks, and each task searches one shard for one block. The task builds an inverted index one window at a time, in
id order, while each query tracks its current top k rows. The k-th score is the query's *threshold*.

A term's score contribution is bounded by its weight times the minimum or maximum of its posting list. The terms with
the smallest upper bounds are *non-essential* as long as their cumulative bound does not exceed the threshold. Only the
essential lists are traversed. The non-essential lists are then probed, largest bound first, only for rows that can
still exceed the threshold.

Shards are searched in *waves* of increasing size, and Spark merges the top k results after each wave. A query's current
k-th score becomes its *floor* (minimum score) for the next wave. Later shards can therefore prune from their first row
and usually return nothing, so the merge cost scales with the number of waves rather than the number of shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    desc,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from granary.llm.words import run_starts
from granary.operators.groups import top_per_group
from granary.operators.joins import lookup
from granary.session import checkpoint_table, checkpoint_with_metric

# Target number of postings per shard and per query block.
SHARD_POSTINGS = 2**21

# The first window only needs to establish a threshold. Later windows grow until their scores fill the CPU cache.
_FIRST_WINDOW = 128
_WINDOW_GROWTH = 16
_LARGEST_WINDOW = 2**15

# Each wave multiplies the total number of shards searched by this factor.
_WAVE_GROWTH = 8

_MAX_TASKS = 2**17


class PostingList:
    """Row indices and weights for one term in a window. Frequent terms are stored as a dense array."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, window_size: int) -> None:
        self._rows, self._weights = rows, weights
        if 4 * len(rows) > window_size:
            self._rows = slice(None)
            self._weights = np.zeros(window_size, weights.dtype)
            self._weights[rows] = weights

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add each posting's contribution to its row's score, in place."""
        scores[self._rows] += query_weight * self._weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the weights of the given rows, with 0 for rows that are not in the list."""
        if isinstance(self._rows, slice):
            return self._weights.take(rows)
        positions = np.searchsorted(self._rows[:-1], rows)
        return self._weights[positions] * (self._rows[positions] == rows)


class WindowIndex:
    """Inverted index over a contiguous range of vectors in a shard."""

    def __init__(self, vectors: pa.Table, score_type: type) -> None:
        self._size = len(vectors)
        self._score_type = score_type
        terms, weights = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
        )
        order = np.argsort(terms, kind="stable")
        rows = np.repeat(np.arange(self._size), pc.list_value_length(vectors["terms"]))[
            order
        ]
        terms, weights = terms[order], weights[order].astype(score_type)
        starts = np.flatnonzero(run_starts(terms))
        self._terms = terms[starts]
        self._extremes = np.stack(
            [ufunc.reduceat(weights, starts) for ufunc in (np.minimum, np.maximum)]
        )
        self._lists = [
            PostingList(rows[a:b], weights[a:b], self._size)
            for a, b in pairwise([*starts, len(terms)])
        ]

    def rows_above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of rows that score above ``threshold`` for a query, in row order."""
        list_ids = np.searchsorted(self._terms, terms)
        is_indexed = list_ids < np.searchsorted(self._terms, terms, "right")
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        upper_bounds = (self._extremes[:, list_ids] * weights).max(axis=0, initial=0)
        order = np.argsort(upper_bounds)
        lists_by_bound = list(
            zip(list_ids[order].tolist(), weights[order].tolist(), strict=True)
        )
        cumulative_bounds = np.cumsum(upper_bounds[order])
        num_non_essential = np.searchsorted(cumulative_bounds, threshold, "right")
        # cutoffs[n] is the partial score a row must exceed while the first n terms remain to be probed.
        cutoffs = [
            threshold,
            *(threshold - cumulative_bounds[:num_non_essential]).tolist(),
        ]

        scores = np.zeros(self._size, self._score_type)
        for list_id, weight in lists_by_bound[num_non_essential:]:
            self._lists[list_id].traverse(scores, weight)
        rows = np.flatnonzero(scores > cutoffs.pop())
        scores = scores.take(rows)
        while cutoffs and len(rows):
            list_id, weight = lists_by_bound[len(cutoffs) - 1]
            scores += weight * self._lists[list_id].probe(rows)
            competitive = np.flatnonzero(scores > cutoffs.pop())
            rows = rows.take(competitive)
            scores = scores.take(competitive)
        return rows, scores


def _iter_windows(rows: int) -> Iterator[slice]:
    start, size = 0, _FIRST_WINDOW
    while start < rows:
        yield slice(start, start + size)
        start = start + size
        size = min(size * _WINDOW_GROWTH, _LARGEST_WINDOW)


def _iter_waves(num_shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * _WAVE_GROWTH


def search_shard(
    vectors: pa.Table,
    queries: pa.Table,
    k: int,
    exclude_self: bool,
    score_type: type,
    floors: Sequence[int | None] = (),
) -> pa.Table:
    """Return each query's top ``k`` vectors that score at least its floor, if it has one.

    Vectors are scanned in id order, so a later one needs a strictly higher score to displace an earlier one. Floors are
    inclusive because they come from other shards, whose rows may still lose the tie-break on id.
    """
    initial_thresholds = [
        -math.inf if floor is None else floor - 1
        for floor in floors or [None] * len(queries)
    ]
    vectors = vectors.sort_by("vec_id")
    ids = vectors["vec_id"].fill_null(0).to_numpy()
    has_id = vectors["vec_id"].is_valid().to_numpy()
    excluded_ids = (
        queries["vec_id"].to_pylist() if exclude_self else [None] * len(queries)
    )
    terms, weights = (queries[name].to_numpy() for name in ("terms", "weights"))
    top_rows, top_scores = ([np.zeros(0, np.int64)] * len(queries) for _ in range(2))
    for window in _iter_windows(len(vectors)):
        index = WindowIndex(vectors[window], score_type)
        for query, excluded_id in enumerate(excluded_ids):
            threshold = (
                int(top_scores[query][-1])
                if len(top_scores[query]) == k
                else initial_thresholds[query]
            )
            rows, scores = index.rows_above(terms[query], weights[query], threshold)
            rows = np.append(top_rows[query], rows + window.start)
            scores = np.append(top_scores[query], scores)
            eligible = np.flatnonzero(~has_id[rows] | (ids[rows] != excluded_id))
            top_k = eligible[np.argsort(-scores[eligible], kind="stable")[:k]]
            top_rows[query], top_scores[query] = rows[top_k], scores[top_k]
    query_keys = queries.select(["row", "vec_id"]).take(
        np.repeat(np.arange(len(queries)), list(map(len, top_rows)))
    )
    rows, scores = (
        np.concatenate([np.zeros(0, np.int64), *arrays])
        for arrays in (top_rows, top_scores)
    )
    match_columns = vectors["vec_id"].take(rows), scores.astype(np.int64)
    return pa.table(
        [*query_keys.columns, *match_columns], ["row", "query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class _StoredVectors:
    """Checkpointed vectors with unique ``row`` ids, plus their posting count and weight magnitude bounds."""

    rows: DataFrame
    postings: int
    largest_weight: float
    largest_sum: float

    @classmethod
    def of(cls, vectors: DataFrame) -> "_StoredVectors":
        terms, weights = (
            col(name).cast("array<bigint>") for name in ("terms", "weights")
        )
        is_valid = (F.size(array_distinct(array_compact(terms))) == F.size(weights)) & (
            F.size(array_compact(weights)) == F.size(terms)
        )
        valid_df = vectors.filter(terms.isNotNull() & is_valid).select(
            col("vec_id").cast("bigint"),
            terms,
            weights,
            monotonically_increasing_id().alias("row"),
        )
        max_abs_weight = greatest(
            array_max(weights).cast("double"), -array_min(weights).cast("double")
        )
        stats = array(
            F.sum(F.size(terms) + 1),
            F.max(max_abs_weight),
            F.max(max_abs_weight * F.size(terms)),
        )
        rows, (postings, *weight_bounds) = checkpoint_with_metric(valid_df, stats)
        return cls(rows, int(postings or 0), *(bound or 0 for bound in weight_bounds))


def _tiles(
    vectors: DataFrame, queries: DataFrame, num_shards: int, wave: range, blocks: int
) -> GroupedData:
    """Group rows into one tile per (shard, query block) pair in the wave. Query rows are flagged with ``is_query``."""
    shard, block = (
        pmod(xxhash64("row"), lit(num_buckets)) for num_buckets in (num_shards, blocks)
    )
    shard_tiles = sequence(shard * blocks, (shard + 1) * blocks - 1)
    block_tiles = sequence(
        wave[0] * blocks + block, wave[-1] * blocks + block, lit(blocks).cast("bigint")
    )
    tiled_vectors = vectors.filter(shard.between(wave[0], wave[-1])).withColumn(
        "tile", explode(shard_tiles)
    )
    tiled_queries = queries.withColumn("tile", explode(block_tiles)).withColumn(
        "is_query", lit(True)
    )
    num_tasks = min(len(wave) * blocks, _MAX_TASKS)
    return (
        tiled_vectors.withColumn("is_query", lit(False))
        .unionByName(tiled_queries, allowMissingColumns=True)
        .withColumn("task", pmod("tile", lit(num_tasks)).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
    )


def quantize_embeddings(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Convert (``vec_id``, ``embedding``) rows to search vectors: component x becomes a term of weight floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")

    def quantize(component: Column) -> Column:
        return F.floor(component * scale)

    return embeddings.filter(
        forall(components, lambda component: F.abs(component) < math.inf)
    ).select(
        "vec_id",
        transform(components, lambda _, position: position).alias("terms"),
        transform(components, quantize).alias("weights"),
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and integer arrays of ``terms`` and ``weights``, which may be negative. The result is
    exact. Ties are broken by ascending id, nulls last. With ``exclude_self``, a query never matches its own id.

    Missing terms have weight 0, so empty vectors and vectors of different lengths are supported. A vector is dropped
    if its arrays are null, contain a null, differ in length or repeat a term. Duplicate rows count as separate
    candidates and separate queries. Fewer than ``k`` candidates yield fewer rows, and an empty input yields none. Other
    columns are not read. Intermediate sums never overflow, but a result score that exceeds 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for")
    corpus = _StoredVectors.of(vectors)
    query_set = _StoredVectors.of(queries)
    score_bound = max(corpus.largest_weight, 1) * max(query_set.largest_sum, 1)
    score_type = (
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**62 else object
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        shard = tile.filter(~pc.field("is_query"))
        block = tile.filter(pc.field("is_query"))
        return search_shard(
            shard, block, k, exclude_self, score_type, block["floor"].to_pylist()
        )

    num_shards = corpus.postings // shard_postings + 1
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    top_k = None
    queries_with_floors = query_set.rows.withColumn("floor", lit(None).cast("bigint"))
    for wave in _iter_waves(num_shards):
        num_blocks = max(
            query_set.postings // shard_postings + 1, math.ceil(num_cores / len(wave))
        )
        tiles = _tiles(corpus.rows, queries_with_floors, num_shards, wave, num_blocks)
        candidates = tiles.applyInArrow(
            search_tile, "row bigint, query_id bigint, vec_id bigint, score bigint"
        )
        candidates = (
            candidates if top_k is None else candidates.unionByName(top_k.drop("rank"))
        )
        top_k = top_per_group(
            candidates, ["row"], [desc("score"), asc_nulls_last("vec_id")], k, "rank"
        )
        if wave.stop < num_shards:
            top_k = checkpoint_table(top_k)
            floors = top_k.filter(col("rank") == k).select(
                "row", col("score").alias("floor")
            )
            queries_with_floors = lookup(query_set.rows, floors, ["row"])
    return top_k.select("query_id", "rank", "vec_id", "score")
