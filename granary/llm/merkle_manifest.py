"""Merkle manifests: a root digest that commits to a whole dataset, and a short inclusion proof for each document.

Each source has a tree over its documents in id order, and a top-level tree combines the per-source *subroots* into the
root. Leaf positions come from rank queries on a bitmap of the source's ids, which avoids sorting the documents. Each
position maps to a *tile* and a slot within it. A tile's slot array is reduced by several levels at once, and its root
fills a slot in the next tier, so a source of any size is partitioned into tiles of a few hundred nodes.

Digests are lowercase hex SHA-256, and a parent node hashes its children's concatenated hex digests. Texts are hashed
map-side and proofs are assembled after the last shuffle, so only ids and digests are shuffled.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    greatest,
    lit,
    map_from_entries,
    nvl,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    transform,
)

from granary.filesystem import Folder
from granary.functions.columns import first_matching_label, is_true, quoted, sum_columns
from granary.llm.bitmap_rank import RankIndex, slot_map_to_array
from granary.operators.joins import lookup
from granary.operators.ordering import with_row_number
from granary.session import checkpoint_table, checkpoint_with_metric

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Left and right sibling digests for each level, from the leaf up.
PROOF_SCHEMA = "array<struct<left:array<string>,right:array<string>>>"

TILE_SLOTS = 256

# Paths within a saved manifest. The metadata file is written last, so it also serves as the commit marker.
_LEAVES, _DESCRIPTION = "leaves", "manifest.json"
_LEAF_SCHEMA = "id bigint, group string, leaf string"


class ManifestError(ValueError):
    """Raised when the root recomputed from a saved manifest's leaves does not match the expected root."""


class _HashedDocuments(NamedTuple):
    """Documents that have already been hashed into ``leaves``."""

    leaves: DataFrame


def _digest(parts: Column) -> Column:
    return sha2(array_join(parts, ""), 256)


def _integer_divide(dividend: str, divisor: int) -> Column:
    return expr(f"{dividend} div {divisor}")


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    texts = [quoted(name).cast("string") for name in fields]
    length_prefixed = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*length_prefixed), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. This is the only computation needed to verify a received leaf."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _digest(concat(step["left"], array(node), step["right"])),
    )


def proof_digest(proof: Column) -> Column:
    """Return the digest of all siblings in a proof, ordered by level and then from left to right."""
    return _digest(
        flatten(transform(proof, lambda step: concat(step["left"], step["right"])))
    )


class _MerkleForest:
    """One Merkle tree per ``group``, built from nodes with a ``digest``, 0-based ``position`` and group ``size``."""

    def __init__(self, nodes: DataFrame, fan_out: int, tile_slots: int) -> None:
        self._fan_out = fan_out
        # Number of slots covered by one node, for each level below the tile's root.
        self._widths = [1]
        while self._widths[-1] * fan_out**2 <= tile_slots:
            self._widths.append(self._widths[-1] * fan_out)
        self._slots = self._widths[-1] * fan_out
        self._tiers: list[DataFrame] = []
        max_group_size = self._slots + 1
        while max_group_size > self._slots:
            tiles, max_group_size = checkpoint_with_metric(
                self._tiles(nodes), nvl(F.max("size"), lit(0))
            )
            self._tiers.append(tiles)
            parent = {
                "size": _integer_divide("(size - 1)", self._slots) + 1,
                "digest": element_at("levels", -1)[0],
            }
            nodes = tiles.withColumns(parent)
        self.roots = nodes.select("group", "digest")

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        """Compute each tile's ``position`` and ``levels``. Height depends on the size of the group, not the tile."""
        slot = (col("position") % self._slots).cast("int")
        tiles = nodes.groupBy(
            "group", "size", _integer_divide("position", self._slots).alias("position")
        ).agg(map_from_entries(collect_list(struct(slot, "digest"))).alias("slots"))

        def append_level(levels: Column, _: Column) -> Column:
            top = element_at(levels, -1)
            starts = sequence(lit(1), size(top), lit(self._fan_out))
            return array_append(
                levels,
                transform(starts, lambda i: _digest(F.slice(top, i, self._fan_out))),
            )

        height = sum_columns(
            (col("size") > width).cast("int") for width in self._widths
        )
        leaves = array(slot_map_to_array(col("slots"))).cast("array<array<string>>")
        return tiles.withColumn(
            "levels", aggregate(array_repeat(lit(0), height), leaves, append_level)
        ).drop("slots")

    def with_proofs(
        self, rows: DataFrame, root_proofs: DataFrame, tier: int = 0
    ) -> DataFrame:
        """Add the ``digest`` and ``proof`` of the node at each row's ``group`` and ``position``.

        ``root_proofs`` has one row per group: the rest of the ``proof`` above its root, and any extra columns to add.
        """
        if tier == len(self._tiers):
            return lookup(rows, root_proofs, ["group"], match_nulls=True)
        tiles = self._tiers[tier].select(
            "group", "position", col("levels").alias(f"levels_{tier}")
        )
        tiles = (
            self.with_proofs(tiles, root_proofs, tier + 1)
            .withColumnRenamed("position", "tile")
            .drop("digest")
        )
        levels = col(f"levels_{tier}")
        slot = (col("position") % self._slots).cast("int")

        def get_siblings(level: Column, height: Column) -> Column:
            node_idx = (slot / lit(self._widths)[height]).cast("int")
            n_left = node_idx % self._fan_out
            return struct(
                F.slice(level, node_idx - n_left + 1, n_left).alias("left"),
                F.slice(level, node_idx + 2, self._fan_out - 1 - n_left).alias("right"),
            )

        proof = concat(
            transform(F.slice(levels, 1, array_size(levels) - 1), get_siblings), "proof"
        )
        keyed_rows = rows.withColumn("tile", _integer_divide("position", self._slots))
        joined = lookup(keyed_rows, tiles, ["group", "tile"], match_nulls=True)
        return joined.withColumns({"digest": levels[0][slot], "proof": proof}).drop(
            "tile", f"levels_{tier}"
        )


class MerkleManifest:
    """A Merkle tree over ``docs``, with leaves hashed from ``fields`` and grouped by the ``group`` column.

    At each level, every ``fan_out`` consecutive nodes are hashed into a parent until one node remains. A shorter final
    run is hashed too, even if it has one node. A single leaf is its own subroot, and a single subroot is the ``root``.

    Every row is a leaf. Null hashes differently from any string, including the empty string, and texts are never
    truncated. Groups are ordered by UTF-8 bytes, nulls first. Within a group, null ids come last and duplicate ids are
    ordered by digest; only those rows and their nearest neighbours are sorted. Other columns are ignored. Empty input
    produces no proofs and a ``root`` of None.
    """

    def __init__(
        self,
        docs: DataFrame | _HashedDocuments,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group: str = "source",
        fan_out: int = 3,
        tile_slots: int = TILE_SLOTS,
    ) -> None:
        if fan_out < 2:
            raise ValueError("A node needs room for at least two children")
        self._fields = list(fields)
        self._group = group
        self._fan_out = fan_out
        leaves = (
            docs.leaves if isinstance(docs, _HashedDocuments) else self._leaves(docs)
        )
        self._entries, id_span = checkpoint_with_metric(
            leaves, F.max("id").cast("double") - F.min("id")
        )
        self._index = RankIndex(self._entries, int(id_span or 0))
        self._placed = self._index.ranks(self._entries)
        if self._index.has_repeats:
            collisions = self._placed.filter("is_crowded")
            numbered = with_row_number(
                collisions, ["id", "leaf"], "nth", ["group", "position"]
            )
            self._crowded = checkpoint_table(
                numbered.withColumn("position", expr("position + nth - 1")).drop("nth")
            )
            self._placed = self._placed.filter("NOT is_crowded").unionByName(
                self._crowded
            )
        self._sources = _MerkleForest(
            self._placed.withColumnRenamed("leaf", "digest"), fan_out, tile_slots
        )

        subroots = with_row_number(self._sources.roots, ["group"], "nth").select(
            col("group").alias("name"),
            col("digest").alias("subroot"),
            lit("").alias("group"),
            (col("nth") - 1).alias("position"),
            lit(self._sources.roots.count()).cast("bigint").alias("size"),
        )
        top = _MerkleForest(
            subroots.withColumnRenamed("subroot", "digest"), fan_out, tile_slots
        )
        self.root: str | None = next((row.digest for row in top.roots.collect()), None)
        root_proof = top.roots.select(
            "group", array().cast(PROOF_SCHEMA).alias("proof")
        )
        self._crowns = top.with_proofs(subroots, root_proof).select(
            col("name").alias("group"), "subroot", "proof"
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, root: str | None = None
    ) -> "MerkleManifest":
        """Load a manifest written by :meth:`save`, rebuilding its trees from the leaves without the document text.

        Raises :class:`ManifestError` if leaves were modified, added or removed. Pass a trusted ``root`` stored
        elsewhere to detect tampering that also rewrote the saved root. The root covers only the digests and their
        order; the stored ids and groups are authenticated only when :meth:`verify` accepts the matching document.
        """
        metadata = json.loads(Folder(spark, folder).read_text(_DESCRIPTION))
        leaves = spark.read.schema(_LEAF_SCHEMA).parquet(f"{folder}/{_LEAVES}")
        manifest = cls(
            _HashedDocuments(leaves),
            metadata["fields"],
            metadata["group"],
            metadata["fan_out"],
        )
        if manifest.root != (expected := root or metadata["root"]):
            raise ManifestError(
                f"The leaves in {folder} lead to the root {manifest.root}, not to {expected}"
            )
        return manifest

    def save(self, folder: str) -> None:
        """Write the leaves, root and settings to ``folder``. Fails if it already contains a manifest."""
        self._entries.write.parquet(f"{folder}/{_LEAVES}")
        metadata = {
            "root": self.root,
            "fields": self._fields,
            "group": self._group,
            "fan_out": self._fan_out,
        }
        Folder(self._entries.sparkSession, folder).publish_text(
            _DESCRIPTION, json.dumps(metadata)
        )

    def _leaves(self, docs: DataFrame) -> DataFrame:
        group = quoted(self._group).cast("string")
        leaf = leaf_digest(self._fields)
        return docs.select(
            col("doc_id").cast("bigint").alias("id"),
            group.alias("group"),
            leaf.alias("leaf"),
        )

    def _proven(self, ranked: DataFrame, *extra_columns: Column) -> DataFrame:
        return self._sources.with_proofs(ranked, self._crowns).select(
            col("id").alias("doc_id"),
            "group",
            "position",
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_columns,
        )

    def subroots(self) -> DataFrame:
        """Return each ``group`` with its ``subroot``. Compare these across manifests to find changed sources."""
        return self._sources.roots.withColumnRenamed("digest", "subroot")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``group``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row."""
        return self._proven(self._placed)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify documents, such as a later full or partial copy of the dataset, against the manifest.

        For each row, returns the manifest entry for its group and id (see :meth:`proofs`), the ``folded_root`` computed
        from the row's current contents and that proof, and a ``verified`` flag. If several entries share the id, the
        first with a matching digest is used, falling back to the first. Unmatched rows get nulls and are not verified.
        """
        ranked = self._index.ranks(self._leaves(docs))
        if self._index.has_repeats:
            for join_keys in ["group", "id"], ["group", "id", "leaf"]:
                first_positions = self._crowded.groupBy(join_keys).agg(
                    F.min("position").alias("first")
                )
                ranked = lookup(ranked, first_positions, join_keys, match_nulls=True)
                ranked = ranked.withColumn(
                    "position", coalesce("first", "position")
                ).drop("first")
        recomputed = self._proven(
            ranked,
            compute_root_from_proof(col("leaf"), col("proof")).alias("folded_root"),
        )
        return recomputed.withColumn(
            "verified", is_true(col("folded_root") == col("root"))
        )

    def changes(self, docs: DataFrame) -> DataFrame:
        """Diff a full copy of the dataset against the manifest. Unlike :meth:`verify`, this detects missing rows.

        Returns each changed ``group`` and ``doc_id`` with ``rows_removed``, ``rows_added`` and a ``change`` type:
        removed, added, or modified if both apply. A document that changes group is removed from one and added to the
        other. Duplicate rows are counted individually, null groups and ids are valid keys, and an identical copy
        returns no rows.
        """
        signed = (
            self._leaves(docs)
            .withColumn("rows", lit(1))
            .union(self._entries.withColumn("rows", lit(-1)))
        )
        deltas = (
            signed.groupBy("group", "id", "leaf")
            .agg(F.sum("rows").alias("rows"))
            .filter("rows != 0")
        )
        change_counts = deltas.groupBy("group", col("id").alias("doc_id")).agg(
            F.sum(greatest(-col("rows"), lit(0))).alias("rows_removed"),
            F.sum(greatest("rows", lit(0))).alias("rows_added"),
        )
        change_types = {
            "removed": col("rows_added") == 0,
            "added": col("rows_removed") == 0,
        }
        return change_counts.withColumn(
            "change", first_matching_label(change_types, "modified")
        )
