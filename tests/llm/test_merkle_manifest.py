import hashlib
import random
import shutil
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from granary.llm.bitmap_rank import RankIndex
from granary.llm.merkle_manifest import (
    DOCUMENT_FIELDS,
    ManifestError,
    MerkleManifest,
    compute_root_from_proof,
)
from granary.llm.queries import manifest_proofs
from granary.session import small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, table_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def folded(node, proof):
    for step in proof:
        node = digest(*step["left"], node, *step["right"])
    return node


def build_merkle_tree(nodes, fan_out):
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // leaves_per_node, fan_out)
            proof.append(
                {
                    "left": groups[group_index][:offset],
                    "right": groups[group_index][offset + 1 :],
                }
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def brute_force_proofs(rows, fan_out=3):
    """Compute the expected proof rows by sorting and hashing the documents in memory."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, leaf_of(row)))
    rows.sort(key=lambda row: (row[1] is not None, (row[1] or "").encode()))
    source_groups = [
        list(source_rows) for _, source_rows in groupby(rows, lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (
            *row[:2],
            position,
            leaf_of(row),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs, strict=True
        )
        for position, row in enumerate(source_rows)
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("reach", [2**13, 2**30, 2**63])
def test_ranks_match_sort_order_for_any_id_range(spark, reach):
    rng = random.Random(0)
    ids = {
        -reach,
        reach - 1,
        *range(-130, 130),
        *(rng.randrange(-reach, reach) for _ in range(2000)),
    }
    groups = {"all": [*sorted(ids), None], None: sorted(ids)[::7]}
    expected = [
        (group, key, rank, len(keys), False)
        for group, keys in groups.items()
        for rank, key in enumerate(keys)
    ]
    ids_df = small_table(
        spark, [row[:2] for row in expected], "group string, id bigint"
    ).repartition(5)
    index = RankIndex(ids_df, 2 * reach)
    assert not index.has_repeats
    assert_same_rows(index.ranks(ids_df), expected)
    unindexed_rows = [(None, key) for key in ids - set(groups[None])] + [
        (None, None),
        ("other", 0),
    ]
    assert (
        index.ranks(small_table(spark, unindexed_rows, ids_df.schema))
        .filter("position IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(("fan_out", "tile_slots"), [(3, 9), (2, 256), (4, 1)])
def test_proofs_match_brute_force_across_source_sizes(spark, fan_out, tile_slots):
    sizes = {f"s{size}": size for size in [*range(1, 13), 26, 27, 28, 81, 82, 257]}
    sizes |= {None: 4, "": 1, "Z": 2, "～": 1, "😀": 1}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(0).shuffle(sources)
    rows = [
        (37 * i - 999, source, "en", 3, f"t{i}") for i, source in enumerate(sources)
    ]
    manifest = MerkleManifest(
        small_table(spark, rows, SCHEMA).repartition(4),
        fan_out=fan_out,
        tile_slots=tile_slots,
    )
    expected = brute_force_proofs(rows, fan_out)
    proofs_df = manifest.proofs().withColumn(
        "folded", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert_same_rows(proofs_df, [(*row, manifest.root) for row in expected])
    assert_same_rows(manifest.subroots(), {(row[1], row[4]) for row in expected})


def test_nulls_duplicate_ids_and_duplicate_rows_all_become_leaves(spark):
    rows = [
        (doc_id, "a", None, None, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "-", "1:x"])
    ]
    rows += [
        rows[3],
        rows[3],
        (3, "a", "en", 1, "other"),
        (3, "b", "", 0, ""),
        (900, "a", "en", 1, "far"),
    ]
    rows += [
        (None, "a", "en", 1, "x"),
        (None, "a", "en", 1, "y"),
        (None, None, None, None, None),
    ]
    docs_df = with_clashing_columns(small_table(spark, rows, SCHEMA)).withColumns(
        {"id": lit(0), "leaf": lit("")}
    )
    manifest = MerkleManifest(docs_df.repartition(3))
    assert_same_rows(manifest.proofs(), brute_force_proofs(rows))
    assert_same_rows(
        manifest.verify(docs_df).select("doc_id", "verified"),
        [(row[0], True) for row in rows],
    )


def test_modified_moved_and_unknown_documents_fail_verification(spark):
    rows = [(doc_id, "ab"[doc_id % 2], "en", 4, "text") for doc_id in range(20)]
    entries = {row[0]: row for row in brute_force_proofs(rows)}
    modified = (1, "b", "en", 4, "test")
    moved = (2, "b", "en", 4, "text")
    unknown = (5000, "a", "en", 4, "text")
    manifest = MerkleManifest(small_table(spark, rows, SCHEMA))
    expected = [
        (*entries[0], manifest.root, True),
        (*entries[1], folded(leaf_of(modified), entries[1][-1]), False),
    ]
    expected += [
        (*row[:2], None, None, None, manifest.root, None, None, False)
        for row in (moved, unknown)
    ]
    assert_same_rows(
        manifest.verify(
            small_table(spark, [rows[0], modified, moved, unknown], SCHEMA)
        ),
        expected,
    )


def test_single_leaf_is_the_root_and_empty_manifest_has_no_root(spark):
    row = (7, "a", "en", 1, "x")
    assert_same_rows(
        MerkleManifest(small_table(spark, [row], SCHEMA)).proofs(),
        [(7, "a", 0, *[leaf_of(row)] * 3, [])],
    )
    empty_manifest = MerkleManifest(small_table(spark, [], SCHEMA))
    assert empty_manifest.root is None and empty_manifest.proofs().count() == 0
    assert_same_rows(
        empty_manifest.verify(small_table(spark, [row], SCHEMA)).select("verified"),
        [(False,)],
    )


def test_reloaded_manifest_preserves_proofs_and_reports_changes(spark, remote):
    rows = [(doc_id, "ab"[doc_id % 2], "en", 4, "text") for doc_id in range(20)]
    rows += [rows[5], rows[5], (None, None, None, None, None)]
    docs_df = small_table(spark, rows, SCHEMA)
    MerkleManifest(docs_df, fan_out=2).save(f"{remote}/saved")
    manifest = MerkleManifest.load(spark, f"{remote}/saved")
    assert_same_rows(manifest.proofs(), brute_force_proofs(rows, 2))
    assert manifest.changes(
        with_clashing_columns(docs_df).withColumn("rows", lit(7))
    ).isEmpty()
    new_rows = [
        (1, "b", "en", 4, "test"),
        (2, "b", "en", 4, "text"),
        rows[4],
        *rows[3:20],
    ]
    expected = [
        ("a", 0, 1, 0, "removed"),
        ("b", 1, 1, 1, "modified"),
        ("a", 2, 1, 0, "removed"),
    ]
    expected += [
        ("b", 2, 0, 1, "added"),
        ("a", 4, 0, 1, "added"),
        ("b", 5, 2, 0, "removed"),
    ]
    assert_same_rows(
        manifest.changes(small_table(spark, new_rows, SCHEMA)),
        [*expected, (None, None, 1, 0, "removed")],
    )
    with pytest.raises(Exception, match="already exists"):
        manifest.save(f"{remote}/saved")


def test_load_rejects_tampered_manifest(spark, tmp_path):
    row = (7, "a", "en", 1, "x")
    MerkleManifest(small_table(spark, [row], SCHEMA)).save(str(tmp_path / "true"))
    # Simulate tampering by removing all leaves: first with the stored root rewritten to match, then with the original.
    MerkleManifest(small_table(spark, [], SCHEMA)).save(str(tmp_path / "forged"))
    with pytest.raises(ManifestError, match=leaf_of(row)):
        MerkleManifest.load(spark, str(tmp_path / "forged"), root=leaf_of(row))
    shutil.copytree(tmp_path / "forged" / "leaves", tmp_path / "damaged" / "leaves")
    shutil.copy(tmp_path / "true" / "manifest.json", tmp_path / "damaged")
    with pytest.raises(ManifestError, match=leaf_of(row)):
        MerkleManifest.load(spark, str(tmp_path / "damaged"))


def test_manifest_proofs_match_brute_force_on_corpus(spark, corpora):
    rows = [
        tuple(row[name] for name in DOCUMENT_FIELDS)
        for row in table_rows(corpora / "sf0.01", "documents")
    ]
    assert_same_rows(
        manifest_proofs(spark, str(corpora / "sf0.01")), brute_force_proofs(rows)
    )
