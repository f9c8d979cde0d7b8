"""An exact self-join of documents on the Jaccard similarity of their word n-grams, using vertical partitioning.

N-grams are globally ordered by hash. Range-partitioning this order into *fragments* splits every set into
*segments*. The overlap of two sets is the sum of their segments' overlaps, so each fragment is processed
independently and no set is ever replicated in full (Rong et al., ICDE 2017). The steps:

1. Group documents with identical sets into one equivalence class.
2. Count the n-grams exclusive to each set in the leading fragments. This bounds the set's overlap with any other
   set, which prunes most sets after shuffling only a fraction of the n-grams.
3. Prefix and positional filtering: add each remaining set to an inverted list for each of its rarest n-grams. Two sets
   can only be similar if they share a list with enough n-grams remaining (Xiao et al., WWW 2008), so boilerplate
   generates no pairs.
4. Bitmap filtering: require a pair to differ in few bits of a small parity bitmap (Sandes et al., Information
   Systems 2020), which prunes most texts that only share a template.
5. Count the partial overlaps of the candidate pairs in each fragment and sum them per pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from granary.functions.columns import as_rows, sum_columns
from granary.functions.numbers import null_to_zero
from granary.llm.batches import (
    to_list_array,
    as_row_lists,
    split_batches,
    make_text_udf,
)
from granary.llm.components import find_connected_components
from granary.llm.corpus import store, sanitized_text
from granary.llm.shingles import ShingleSets
from granary.llm.words import run_starts
from granary.operators.joins import broadcast_if_small, lookup
from granary.session import temporary_table

# The leading fragments cover this multiple of the largest fraction of exclusive n-grams that a linked set can have.
_SCREENING_MARGIN = 1.75

# N-grams in at most this many sets are ranked as equally rare, so only the few frequent ones need a lookup.
_RARE = 8

# Growth factor, per pass, of the number of probe sets compared with the rest of their list.
_PASS_GROWTH = 32

# Long lists are compared in chunks of about this many sets.
_PIECE_SETS = 1024

# Broadcast up to this many candidate pairs when joining to the segments. Above that, both sides are shuffled.
_MAX_BROADCAST_PAIRS = 1_000_000

# Number of 64-bit words in a set's parity bitmap.
_PARITY_WORDS = 8

_SUMMARY_SCHEMA = "struct<set:struct<key:bigint,check:bigint,size:bigint>,parity:array<bigint>,leading:array<bigint>>"


def _summarize_shingle_sets(texts: pa.Array, words: int, leading: float) -> pa.Array:
    """Return each set's fingerprint, size, parity bitmap and n-grams in the ``leading`` fraction of the hash range."""
    sets = ShingleSets(texts, words)
    (key, checksum), is_leading = sets.fingerprints().T, sets.places() < leading
    n_leading = np.bincount(sets.owners[is_leading], minlength=len(texts))
    return pa.record_batch(
        {
            "set": pa.record_batch(
                {"key": key, "check": checksum, "size": sets.sizes}
            ).to_struct_array(),
            "parity": as_row_lists(sets.parities(_PARITY_WORDS)),
            "leading": to_list_array(sets.grams[is_leading].view(np.int64), n_leading),
        }
    ).to_struct_array()


def _count_exclusive_ngrams(summaries: DataFrame) -> DataFrame:
    """Count, for each set ``key``, the leading n-grams that occur in no other set.

    A set emits one row per leading n-gram regardless of partitioning. Map-side aggregation prevents hot keys, even
    for an n-gram that occurs in every text, and no join back to the containing sets is needed.
    """
    postings = summaries.select("set.key", explode("leading").alias("gram"))
    key_ranges = postings.groupBy("gram").agg(
        F.min("key").alias("key"), F.max("key").alias("last_key")
    )
    return (
        key_ranges.filter("key = last_key")
        .groupBy("key")
        .agg(count("*").alias("n_own"))
    )


def _segments(
    batches: Iterator[pa.RecordBatch], words: int, fragments: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = ShingleSets(batch["text"], words)
        fragment = (sets.places() * fragments).astype(np.int32)
        starts = np.flatnonzero(run_starts(sets.owners, fragment))
        rows = sets.owners[starts]
        ngrams = to_list_array(
            sets.grams.view(np.int64), np.diff(starts, append=len(fragment))
        )
        yield pa.record_batch(
            {
                "node": batch["node"].take(rows),
                "size": sets.sizes[rows],
                "fragment": fragment[starts],
                "grams": ngrams,
            }
        )


def _row_sort_key() -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties by a hash of the text."""
    return struct(
        isnull("doc_id").alias("is_nameless"),
        "doc_id",
        xxhash64(sanitized_text()).alias("content"),
    )


class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``words`` words is one shingle;
    a null text or one without words has no shingles and is never linked. The threshold is inclusive. Every row
    counts, including duplicate rows and rows with a null id, and empty input produces empty output. Shingles are
    compared by 64-bit hashes; otherwise the join is exact, with no capping or sampling.

    ``fragments`` is the number of vertical partitions in which overlaps are counted.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        fragments: int = 8,
    ) -> None:
        if words < 1 or fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Words and fragments must be positive, and the threshold above 0 and at most 1"
            )
        self._docs = docs
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        leading = min(max(_SCREENING_MARGIN * (1 - threshold), 0.05), 1.0)

        summary_udf = make_text_udf(
            partial(_summarize_shingle_sets, words=words, leading=leading),
            _SUMMARY_SCHEMA,
        )
        summary_df = docs.select(
            _row_sort_key().alias("row"), summary_udf(sanitized_text()).alias("summary")
        )
        with temporary_table(summary_df.select("row", "summary.*")) as summaries:
            self._rows = store(summaries.select("row", "set"))
            classes = summaries.filter("set.size > 0").groupBy("set", "parity")
            classes = classes.agg(
                F.min("row").alias("first"), count("*").alias("copies")
            )
            self._classes = store(
                classes.withColumn("node", monotonically_increasing_id())
            )

            sets = self._classes.select("set.*", col("first").alias("row"), "node")
            is_candidate = (col("size") - null_to_zero("n_own")) * self._whole >= col(
                "size"
            ) * self._part
            candidate_sets = store(
                lookup(sets, _count_exclusive_ngrams(summaries), ["key"])
                .filter(is_candidate)
                .select("row", "node")
            )

        texts = docs.select(
            _row_sort_key().alias("row"), sanitized_text().alias("text")
        )
        candidate_texts = lookup(
            texts, broadcast_if_small(candidate_sets), ["row"], "inner"
        )
        split_into_segments = partial(_segments, words=words, fragments=fragments)
        self._segments = store(
            candidate_texts.select("node", "text")
            .distinct()
            .mapInArrow(
                split_into_segments,
                "node bigint, size bigint, fragment int, grams array<bigint>",
            )
        )
        self._lists = self._inverted_lists()

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (self._whole + self._part) >= (size + other_size) * self._part

    def _inverted_lists(self) -> DataFrame:
        """Build the inverted index of set prefixes, with n-grams ordered rarest first.

        A set's prefix holds every n-gram that could be the first it shares with a similar set. Its ``node``, ``size``
        and ``parity`` are added to the ``list`` of each, and ``rest`` counts its n-grams from that one onwards.

        Single-member lists are dropped, and lists with identical members are deduplicated, keeping the first.
        """
        ngrams = self._segments.select("node", "size", explode("grams").alias("gram"))
        frequent_ngrams = broadcast_if_small(
            store(ngrams.groupBy("gram").count().filter(col("count") > _RARE))
        )
        frequency_bucket = coalesce(ceil(log2("count")), lit(0))
        ranked = lookup(ngrams, frequent_ngrams, ["gram"]).withColumn(
            "rank", shiftleft(frequency_bucket, 57) + shiftrightunsigned("gram", 7)
        )
        prefix_size = expr(
            f"cast(size * {self._whole - self._part} div {self._whole} + 1 as int)"
        )
        prefixes = store(
            ranked.groupBy("node", "size")
            .agg(
                F.slice(sort_array(collect_list("rank")), 1, prefix_size).alias(
                    "prefix"
                )
            )
            .select("node", "size", posexplode("prefix").alias("position", "list"))
            .select(
                "list", "node", "size", (col("size") - col("position")).alias("rest")
            )
        )
        fingerprint = struct(
            count("*").alias("sets"), F.min("node"), bit_xor(xxhash64("node"))
        )
        lists = (
            prefixes.groupBy("list")
            .agg(fingerprint.alias("members"))
            .filter("members.sets > 1")
        )
        unique_lists = (
            lists.groupBy("members")
            .agg(F.min("list").alias("list"))
            .select("list", "members.sets")
        )
        entries = lookup(prefixes, unique_lists, ["list"], "inner")
        return store(
            lookup(entries, self._classes.select("node", "parity"), ["node"], "inner")
        )

    def _candidates(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Generate candidate pairs ``(a, b)`` of a probe and a member of its list in a different component.

        The smaller set of a link is always *tight*: its remaining n-grams could meet the threshold against a set of
        the same size. Sets that merely share a long passage are not tight and are never compared with each other.
        """
        n_chunks = ceil(col("sets") / _PIECE_SETS)
        is_tight = self._is_enough(col("rest"), col("size"), col("size"))
        entry = struct("node", "size", "rest", "parity", "component")
        probe_side = probes.withColumn(
            "piece", explode(sequence(lit(0), n_chunks - 1))
        ).withColumn("is_tight", explode(array_distinct(array(lit(True), ~is_tight))))
        member_side = members.withColumns(
            {"piece": pmod(xxhash64("node"), n_chunks), "is_tight": is_tight}
        )
        join_keys = ["list", "piece", "is_tight"]
        pairs = probe_side.select(*join_keys, entry.alias("x")).join(
            member_side.select(*join_keys, entry.alias("y")), join_keys
        )
        x, y = col("x"), col("y")
        hamming_distance = sum_columns(
            bit_count(x["parity"][i].bitwiseXOR(y["parity"][i]))
            for i in range(_PARITY_WORDS)
        )
        max_overlap = least(
            x["rest"],
            y["rest"],
            shiftright(x["size"] + y["size"] - hamming_distance, 1),
        )
        is_candidate = self._is_enough(max_overlap, x["size"], y["size"])
        return (
            pairs.filter((col("x.component") != col("y.component")) & is_candidate)
            .select(
                least("x.node", "y.node").alias("a"),
                greatest("x.node", "y.node").alias("b"),
            )
            .distinct()
        )

    def _links_among(self, candidates: DataFrame) -> DataFrame:
        """Verify materialized candidates: sum their per-fragment overlaps and keep pairs that meet the threshold."""
        if not (n_candidates := candidates.count()):
            return candidates.limit(0).withColumn("jaccard", lit(0.0))
        pairs = (
            broadcast(candidates)
            if n_candidates <= _MAX_BROADCAST_PAIRS
            else candidates
        )
        left = self._segments.toDF("a", "size_a", "fragment", "grams_a").join(
            pairs, "a"
        )
        right = self._segments.toDF("b", "size_b", "fragment", "grams_b").join(
            pairs, "b", "left_semi"
        )
        partial_overlaps = left.join(right, ["b", "fragment"]).withColumn(
            "overlap", F.size(array_intersect("grams_a", "grams_b"))
        )
        total_overlaps = partial_overlaps.groupBy("a", "b", "size_a", "size_b").agg(
            F.sum("overlap").alias("overlap")
        )
        overlap, size_a, size_b = map(col, ("overlap", "size_a", "size_b"))
        similar_pairs = total_overlaps.filter(self._is_enough(overlap, size_a, size_b))
        return store(
            similar_pairs.select(
                "a", "b", (overlap / (size_a + size_b - overlap)).alias("jaccard")
            )
        )

    def _node_components(self) -> DataFrame:
        """Compute the connected components using far fewer comparisons than there are links.

        A representative set of each list is first compared with the others, which connects a cluster of near
        duplicates in linear time. Any link still missing has an endpoint outside its list's largest component, so
        growing batches of those sets are probed against the other components until none remain. A set is removed from
        a list once it has been a probe, and a pair that recurs in another list is not verified again.
        """
        members = self._lists.withColumn("component", col("node"))
        representative = F.max(
            struct(
                (col("rest") / col("size")).alias("share"),
                *members.drop("list").columns,
            )
        )
        initial_probes = (
            members.groupBy("list")
            .agg(representative.alias("leader"))
            .select("list", "leader.*")
        )
        verified = store(self._candidates(initial_probes, members))
        components = find_connected_components(self._links_among(verified))
        pending = lookup(
            self._lists,
            initial_probes.select("list", "node"),
            ["list", "node"],
            "left_anti",
        )
        probes_per_list = 1
        while True:
            probes_per_list *= _PASS_GROWTH
            labelled = lookup(pending, components, ["node"]).withColumn(
                "component", coalesce("component", "node")
            )
            counts_by_list = (
                labelled.groupBy("list", "component").count().groupBy("list")
            )
            sizes = counts_by_list.agg(
                F.sum("count").alias("sets"),
                F.max(struct("count", "component")).alias("largest"),
            )
            n_outside_largest = col("sets") - col("largest.count")
            members = store(
                lookup(labelled.drop("sets"), sizes, ["list"], "inner").filter(
                    n_outside_largest > 0
                )
            )
            is_sampled = (
                pmod(xxhash64("node"), lit(2**32)) / 2**32 * n_outside_largest
                < probes_per_list
            )
            is_probe = (col("component") != col("largest.component")) & is_sampled
            candidates = self._candidates(members.filter(is_probe), members)
            candidates = store(candidates.join(verified, ["a", "b"], "left_anti"))
            if not (links := self._links_among(candidates)).isEmpty():
                components = find_connected_components(
                    links.select("a", "b").union(components)
                )
            if members.filter(n_outside_largest > probes_per_list).isEmpty():
                return components
            pending = members.filter(~is_probe).select(self._lists.columns)
            verified = verified.union(candidates)

    def _node_links(self) -> DataFrame:
        """Return every link in both directions, from node ``own`` to node ``other``, with its ``jaccard`` score."""
        members = self._lists.withColumn("component", col("node"))
        links = self._links_among(store(self._candidates(members, members)))
        a, b = col("a"), col("b")
        return links.select(
            as_rows([{"own": a, "other": b}, {"own": b, "other": a}]), "jaccard"
        )

    def _grouped_rows(self) -> DataFrame:
        """Return each ``row`` with its ``set`` and the smallest row of its class (``first``) and component
        (``leader``)."""
        classes = lookup(self._classes, self._node_components(), ["node"])
        classes = classes.withColumn("component", coalesce("component", "node"))
        canonical_rows = classes.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        rows = lookup(
            self._rows, lookup(classes, canonical_rows, ["component"], "inner"), ["set"]
        )
        return rows.select(
            "row",
            "set",
            *(coalesce(name, "row").alias(name) for name in ("first", "leader")),
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component,
        including its own) and ``class_id`` (the smallest id with an identical shingle set).
        """
        id_columns = [
            col("leader.doc_id").alias("component_id"),
            col("first.doc_id").alias("class_id"),
        ]
        return self._grouped_rows().select(
            "row.doc_id", col("set.size").alias("n_shingles"), *id_columns
        )

    def links(self) -> DataFrame:
        """Return every link between two classes, in both directions.

        The columns are ``class_id``, ``other_class_id``, ``other_copies`` (the other class's row count) and
        ``jaccard``. A cluster of n near duplicates has n² links; :meth:`groups` avoids enumerating them.
        """
        classes = self._classes.select("node", "first.doc_id", "copies")
        class_links = lookup(
            self._node_links(),
            classes.toDF("own", "class_id", "copies"),
            ["own"],
            "inner",
        )
        class_links = lookup(
            class_links,
            classes.toDF("other", "other_class_id", "other_copies"),
            ["other"],
            "inner",
        )
        return class_links.select(
            "class_id", "other_class_id", "other_copies", "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked to it.

        Exact duplicates are counted without generating pairs, but near duplicates cost as much as in :meth:`links`.
        """
        neighbours = lookup(
            self._node_links(),
            self._classes.select(col("node").alias("other"), "copies"),
            ["other"],
        )
        neighbour_counts = neighbours.groupBy(col("own").alias("node")).agg(
            F.sum("copies").alias("beyond")
        )
        n_links = col("copies") - 1 + null_to_zero("beyond")
        classes = lookup(self._classes, neighbour_counts, ["node"]).select(
            "set", n_links.alias("n_links")
        )
        return lookup(self._rows, classes, ["set"]).select(
            "row.doc_id", null_to_zero("n_links").alias("n_links")
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the documents, keeping exactly one row per component: the one with the smallest id."""
        is_canonical = (col("row") == col("leader")).alias("is_leader")
        duplicates = store(
            self._grouped_rows()
            .groupBy("row", is_canonical)
            .count()
            .filter("count > 1 OR NOT is_leader")
        )
        rows = self._docs.select(struct("*").alias("doc"), _row_sort_key().alias("row"))
        unique_docs = lookup(
            rows, broadcast_if_small(duplicates.select("row")), ["row"], "left_anti"
        ).select("doc")
        if not (repeated_canonical := duplicates.filter("is_leader")).isEmpty():
            copies = lookup(
                rows,
                broadcast_if_small(repeated_canonical.select("row")),
                ["row"],
                "left_semi",
            )
            canonical_doc = min_by("doc", xxhash64(to_json("doc"))).alias("doc")
            unique_docs = unique_docs.union(
                copies.groupBy("row").agg(canonical_doc).select("doc")
            )
        return unique_docs.select("doc.*")
