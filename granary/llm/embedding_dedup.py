"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's *signature* is the ordered list of its nearest reference points, the *pivots*. Similar vectors rank the
pivots in nearly the same order. Each vector is added to the inverted lists of its first few pivots. Two vectors in a
list are candidates if their signatures share enough pivots, and are linked if their exact cosine similarity meets the
threshold (Amato and Savino, InfoScale 2008; Tellez, Chávez and Navarro, SISAP 2011).

Embeddings often share a common direction, so signatures are computed on mean-centred vectors and are lengthened when
the recall estimated on a sample is too low. Cosine similarity is always computed on the original vectors.

The number of pivots is bounded, so lists grow with the table. Because candidates share several pivots, a long list
can be partitioned by a *second* pivot without losing any. Lists and their partitions are compared in tiles of
bounded size. Each tile emits a link count and a component root per vector, never the pairs themselves.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from granary.llm.batches import as_matrix, as_row_lists
from granary.llm.components import find_connected_components, label_components
from granary.llm.corpus import sample_keys, store
from granary.operators.joins import broadcast_if_small, lookup

_ROWS_PER_BATCH = 512

_TRIAL_PAIRS = 1024

_LIST_KEY_COLUMNS = ["width", "pivot"]

# Sentinel for the second pivot of a list that is not partitioned.
_UNPARTITIONED = -1

# Fixed cost of a list partition regardless of its size, measured in vectors.
_PART_OVERHEAD = 64


@dataclass(frozen=True)
class PivotIndex:
    """Index configuration. More ``lists`` per vector and fewer ``min_shared`` pivots increase recall and cost.

    Pivots are chosen from a sample of ``pivot_factor`` times the square root of the vector count, capped at
    ``max_pivots``. Only that sample and 1,024 more vectors are collected to the driver. A list of more than
    ``tile_rows`` vectors is split into chunks of that size. ``signature_size`` and ``lists`` are increased until recall
    on trial pairs exactly at the threshold reaches ``min_recall``.
    """

    signature_size: int = 12
    lists: int = 5
    min_shared: int = 3
    pivot_factor: float = 8.0
    max_pivots: int = 16_384
    tile_rows: int = 512
    min_recall: float = 0.94
    seed: int = 0


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length in double precision, rescaling first so that squaring cannot overflow."""
    scaled = vectors.astype(np.float64)
    scaled = np.ldexp(
        scaled, -np.frexp(np.abs(scaled).max(axis=1, keepdims=True, initial=0))[1]
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _pad_and_normalize(vectors: pa.Array, width: int) -> np.ndarray:
    """Pad or truncate vectors to ``width`` and normalize them. Returns float32, which is enough for signatures."""
    resized = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return _l2_normalize(
        resized.flatten().fill_null(0).to_numpy().reshape(len(vectors), width)
    ).astype(np.float32)


@dataclass(frozen=True)
class _Pivots:
    """The centroid (``centre``) of the unit vectors and the pivot ``directions`` relative to it."""

    centre: np.ndarray
    directions: np.ndarray

    def signatures(self, points: np.ndarray, size: int) -> np.ndarray:
        distances = (self.centre - points) @ self.directions.T
        size = min(size, len(self.directions))
        nearest = np.argpartition(distances, size - 1, axis=1)[:, :size]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _prune_similar_directions(directions: np.ndarray, max_cosine: float) -> np.ndarray:
    """Greedily keep the directions whose cosine with every previously kept one is at most ``max_cosine``."""
    keep_mask = np.ones(len(directions), bool)
    for start in range(0, len(directions), _ROWS_PER_BATCH):
        is_similar = (
            directions[start : start + _ROWS_PER_BATCH] @ directions.T > max_cosine
        )
        for row, neighbours in enumerate(is_similar, start):
            if keep_mask[row]:
                keep_mask[row + 1 :] &= ~neighbours[row + 1 :]
    return directions[keep_mask]


def _choose_pivots(points: np.ndarray, threshold: float) -> _Pivots:
    """Greedily choose pivots that are at least twice the threshold angle apart, measured from the centroid.

    Many pivots inside one cluster of near duplicates would give its members dissimilar signatures. Falls back to the
    threshold angle itself if fewer than half of the points are that far apart.
    """
    centroid = points.sum(axis=0) / max(len(points), 1)
    directions = _l2_normalize(points - centroid).astype(np.float32)
    link_cosine = max(1 - (1 - threshold) / max(1 - centroid @ centroid, 1e-6), 0.5)
    selected = _prune_similar_directions(directions, max(2 * link_cosine**2 - 1, 0.5))
    return _Pivots(
        centroid,
        (
            selected
            if 2 * len(selected) >= len(points)
            else _prune_similar_directions(directions, link_cosine)
        ),
    )


def _fit_index(
    sample: pa.Array, max_pivots: int, threshold: float, index: PivotIndex
) -> tuple[_Pivots, PivotIndex]:
    """Choose pivots from the first ``max_pivots`` sample vectors and widen the index until it meets the recall target.

    Recall is estimated on trial pairs: a vector from the end of the sample and a copy rotated by the threshold angle,
    in a direction in which the sample varies. If the index would end up comparing all pairs anyway, fall back to a
    single pivot, which does that most cheaply.
    """
    points = _pad_and_normalize(
        sample, pc.max(pc.list_value_length(sample)).as_py() or 1
    )
    pivots = _choose_pivots(points[:max_pivots], threshold)
    trials = points[-_TRIAL_PAIRS:]
    orthogonal = np.roll(trials, 1, axis=0) - np.roll(trials, 2, axis=0)
    orthogonal = _l2_normalize(
        orthogonal - (orthogonal * trials).sum(axis=1, keepdims=True) * trials
    )
    rotated = (
        threshold * trials + math.sqrt(max(1 - threshold**2, 0)) * orthogonal
    ).astype(np.float32)

    def count_shared(size: int) -> np.ndarray:
        merged = np.sort(
            np.hstack(
                [pivots.signatures(trials, size), pivots.signatures(rotated, size)]
            )
        )
        return (np.diff(merged) == 0).sum(axis=1)

    while index.lists**2 < len(pivots.directions):
        if (
            (count_shared(index.lists) > 0)
            & (count_shared(index.signature_size) >= index.min_shared)
        ).mean() >= index.min_recall:
            return pivots, index
        index = replace(
            index,
            signature_size=math.ceil(1.2 * index.signature_size),
            lists=math.ceil(1.2 * index.lists),
        )
    return replace(pivots, directions=pivots.directions[:1]), index


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, upper_bound: float = math.inf
) -> np.ndarray:
    """Count the shared pivots with an id below ``upper_bound`` for every pair of a left and a right signature."""
    common = np.intersect1d(left[left < upper_bound], right)

    def encode_multi_hot(signatures: np.ndarray) -> np.ndarray:
        rows, positions = np.nonzero(np.isin(signatures, common))
        matrix = np.zeros((len(signatures), len(common)), np.float32)
        matrix[rows, np.searchsorted(common, signatures[rows, positions])] = 1
        return matrix

    return encode_multi_hot(left) @ encode_multi_hot(right).T


def _find_tile_edges(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Compare two chunks of one inverted list, or a chunk with itself.

    To avoid double counting, a pair counts only in its lowest-numbered common list and, within that list, only in
    its lowest-numbered common partition.
    """
    width, pivot, second_pivot, low, high = (
        tile[name][0].as_py() for name in (*_LIST_KEY_COLUMNS, "second", "low", "high")
    )
    nodes, copies, chunk_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "piece")
    )
    signatures = as_matrix(tile["signature"], len(tile["signature"][0]))
    left = np.flatnonzero(chunk_ids == low)
    right = np.flatnonzero(chunk_ids == high)

    is_candidate = _count_shared_pivots(signatures[left], signatures[right]) >= min(
        index.min_shared, signatures.shape[1]
    )
    is_candidate &= (
        _count_shared_pivots(
            signatures[left, : index.lists], signatures[right, : index.lists], pivot
        )
        == 0
    )
    if second_pivot != _UNPARTITIONED:
        is_candidate &= _count_shared_pivots(
            signatures[left], signatures[right], second_pivot
        ) == int(pivot < second_pivot)
    if low == high:
        is_candidate &= nodes[left, None] < nodes[right]
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    vectors = as_matrix(tile["vector"], width)
    a, b = np.nonzero(
        is_candidate[row_mask][:, column_mask]
        & (_l2_normalize(vectors[left]) @ _l2_normalize(vectors[right]).T >= threshold)
    )
    a, b = left[a], right[b]

    n_links = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    roots = nodes[label_components(len(nodes), a, b)]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _list_entries(
    postings: DataFrame, index: PivotIndex, signature_size: int
) -> DataFrame:
    """Return one row per posting and list partition, with its ``second`` pivot and chunk count (``pieces``).

    A vector is replicated once per chunk of its partition. A list is partitioned only if that reduces replication.
    It does not for a single dense cluster, whose members would co-occur in every partition. The resulting links are
    the same either way.
    """
    n_chunks = ceil(col("count") / index.tile_rows)
    list_sizes = broadcast_if_small(
        postings.groupBy(_LIST_KEY_COLUMNS).count().withColumn("pieces", n_chunks)
    )
    entries = lookup(
        postings, list_sizes.drop("count"), _LIST_KEY_COLUMNS, "inner"
    ).withColumn("second", lit(_UNPARTITIONED))

    # The lowest-numbered other pivot that two candidates share is among the n_second_pivots lowest of each.
    min_shared = min(index.min_shared, signature_size)
    n_second_pivots = signature_size - min_shared + 1
    long_lists = list_sizes.filter(col("pieces") > n_second_pivots).select(
        *_LIST_KEY_COLUMNS, (col("count") * n_chunks).alias("cost")
    )
    if min_shared < 2 or long_lists.isEmpty():
        return entries

    def explode_second_pivots(list_keys: DataFrame) -> DataFrame:
        second_pivots = F.slice(
            sort_array(array_remove("signature", col("pivot"))), 1, n_second_pivots
        )
        return lookup(postings, list_keys, _LIST_KEY_COLUMNS, "left_semi").withColumn(
            "second", explode(second_pivots)
        )

    partitions = store(
        explode_second_pivots(long_lists)
        .groupBy(*_LIST_KEY_COLUMNS, "second")
        .count()
        .filter("count > 1")
    )
    costs = partitions.groupBy(_LIST_KEY_COLUMNS).agg(
        F.sum(col("count") * n_chunks + _PART_OVERHEAD).alias("divided_cost")
    )
    lists_to_split = broadcast_if_small(
        costs.join(long_lists, _LIST_KEY_COLUMNS)
        .filter("divided_cost < cost")
        .select(_LIST_KEY_COLUMNS)
    )
    split_entries = lookup(
        explode_second_pivots(lists_to_split),
        partitions.withColumn("pieces", n_chunks),
        [*_LIST_KEY_COLUMNS, "second"],
        "inner",
    )
    return lookup(entries, lists_to_split, _LIST_KEY_COLUMNS, "left_anti").unionByName(
        split_entries.drop("count")
    )


def _find_similarity_edges(
    unique_vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``n_links`` and component ``root`` within that tile."""
    max_pivots = min(
        math.ceil(index.pivot_factor * math.sqrt(unique_vectors.count())),
        index.max_pivots,
    )
    sample_df = unique_vectors.join(
        broadcast(
            sample_keys(unique_vectors, max_pivots + _TRIAL_PAIRS, index.seed, "key")
        ),
        "key",
    )
    sample = (
        sample_df.select(xxhash64("key").alias("turn"), "vector")
        .toArrow()
        .sort_by("turn")
    )
    pivots, index = _fit_index(
        sample["vector"].combine_chunks(), max_pivots, threshold, index
    )
    pivots_bc = unique_vectors.sparkSession.sparkContext.broadcast(
        (pivots.centre, pivots.directions)
    )
    width = len(pivots.centre)

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(vectors), _ROWS_PER_BATCH)
        )
        signatures = [
            _Pivots(*pivots_bc.value).signatures(
                _pad_and_normalize(batch, width), index.signature_size
            )
            for batch in batches
        ]
        return as_row_lists(np.concatenate(signatures))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold, index)

    with_signatures = store(
        unique_vectors.drop("key").withColumn(
            "signature", arrow_udf(compute_signatures, "array<int>")("vector")
        )
    )
    postings = with_signatures.withColumn(
        "pivot", explode(F.slice("signature", 1, index.lists))
    )
    tiles = (
        _list_entries(
            postings, index, min(index.signature_size, len(pivots.directions))
        )
        .withColumn("piece", pmod(xxhash64("node"), "pieces"))
        .withColumn("partner", explode(sequence(lit(0), col("pieces") - 1)))
        .withColumns(
            {"low": least("piece", "partner"), "high": greatest("piece", "partner")}
        )
        .drop("pieces", "partner")
        .groupBy(*_LIST_KEY_COLUMNS, "second", "low", "high")
    )
    return store(
        tiles.applyInArrow(compare_tile, "node bigint, n_links bigint, root bigint")
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def deduplicate_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link the (``vec_id``, ``embedding``) rows that the index finds with cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that id is its own).

    Every row is indexed and every link is verified in double precision, so there are no false positives; a few
    percent of the pairs right at the threshold are missed. Identical vectors are indexed once and are always linked,
    including in duplicate rows. A vector that is null, empty or zero, or contains a null or non-finite value, is never
    linked, and neither are vectors of different lengths. Empty input produces empty output.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    key = when(
        _is_valid_vector(vector),
        struct(xxhash64(vector).alias("a"), xxhash64(lit(1), vector).alias("b")),
    )
    rows = embeddings.select("vec_id", vector.alias("vector"), key.alias("key"))
    unique_vectors = store(
        rows.dropna(subset="key")
        .groupBy("key", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"node": monotonically_increasing_id(), "width": F.size("vector")})
    )
    edges = _find_similarity_edges(unique_vectors.drop("first_id"), threshold, index)
    components = find_connected_components(
        edges.select("node", "root").toDF("a", "b").filter("a != b")
    )
    with_counts = lookup(
        unique_vectors,
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        ["node"],
    )
    labelled = lookup(with_counts, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    summary = lookup(labelled, component_ids, ["component"], "inner").select(
        "key", "copies", "n_links", "component_id"
    )

    n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("component_id", "vec_id")
    return lookup(rows.drop("vector"), summary, ["key"]).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
