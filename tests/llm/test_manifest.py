"""Test the Merkle manifest against a pure Python reference implementation."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowfold.llm.manifest import LEAF_FIELDS, Manifest, build_manifest
from rowfold.llm.queries import manifest_audit
from rowfold.plans.explain import plan_text
from rowfold.session import temporary_settings
from tests.llm.support import documents
from tests.support import LARGE_DATA_CONFIG, assert_same_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row[name] for name in LEAF_FIELDS]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes):
    """Return the Merkle root and each leaf's proof, a list of (sibling hash, is_left) pairs with one per level."""
    proofs, height = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            sibling_idx = (leaf_idx >> height) ^ 1
            proof.append(
                (
                    nodes[sibling_idx] if sibling_idx < len(nodes) else "",
                    sibling_idx % 2 == 0,
                )
            )
        nodes, height = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], height + 1
    return nodes[0], proofs


def reference_manifest(rows):
    """Return each row with its expected leaf hash, subroot, root and proof."""
    groups = {}
    for row in sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id, leaf_of(row))
    ):
        groups.setdefault(() if row.lang is None else (row.lang.encode(),), []).append(
            row
        )
    sorted_groups = [groups[lang] for lang in sorted(groups)]
    trees = [build_merkle_tree(list(map(leaf_of, group))) for group in sorted_groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            sorted_groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def folded(node_hash, proof):
    for sibling, is_left in proof:
        node_hash = (
            digest(sibling, node_hash) if is_left else digest(node_hash, sibling)
        )
    return node_hash


def reference_audit(docs, copy_df):
    copy_leaves = {row.doc_id: leaf_of(row) for row in copy_df.collect()}
    for row, leaf, subroot, root, proof in reference_manifest(docs.collect()):
        copy_root = (
            folded(copy_leaves[row.doc_id], proof)
            if row.doc_id in copy_leaves
            else None
        )
        yield row.doc_id, leaf, subroot, root, digest(
            *(sibling for sibling, _ in proof)
        ), copy_root, copy_root == root


def assert_all_proofs_valid(manifest, docs):
    actual = [
        (*row[:4], tuple(map(tuple, row.proof)), *row[5:])
        for row in manifest.verify(docs).collect()
    ]
    reference = reference_manifest(docs.collect())
    expected = [
        (row.doc_id, leaf, subroot, root, (*proof,), root, True)
        for row, leaf, subroot, root, proof in reference
    ]
    assert_same_rows(actual, expected)


def make_corpus(spark, sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(i * 7919 % 10007, f"text {i}", lang) for i, lang in enumerate(langs)]
    )


@pytest.mark.parametrize("levels_per_link", [1, 2, 6])
def test_proofs_match_reference_across_tree_shapes_and_levels_per_link(
    spark, levels_per_link
):
    docs = make_corpus(
        spark, {None: 1, "": 2, "a": 3, "B": 4, "é": 5, "￮": 16, "\U0001f600": 17}
    )
    assert_all_proofs_valid(build_manifest(docs, levels_per_link=levels_per_link), docs)


def test_single_leaf_is_the_root(spark):
    docs = make_corpus(spark, {"a": 1})
    manifest = build_manifest(docs)
    assert manifest.root == leaf_of(docs.first())
    assert_all_proofs_valid(manifest, docs)


def test_skewed_group_larger_than_recursion_row_limit_is_split_and_verified(spark):
    docs = make_corpus(spark, {"hot": 4097, "cold": 64})
    with temporary_settings(
        spark, {**LARGE_DATA_CONFIG, "spark.sql.cteRecursionRowLimit": "100"}
    ):
        manifest = build_manifest(docs)
        assert manifest.nodes.agg(F.max("lanes")).first()[0] == 9
        assert_all_proofs_valid(manifest, docs)
        plan = plan_text(manifest.climb(docs)) + plan_text(manifest.verify(docs))
    assert "UnionLoop" in plan and "Python" not in plan


def test_edge_case_rows_get_one_leaf_each_and_empty_input_has_no_root(
    odd_docs, no_docs
):
    assert_all_proofs_valid(build_manifest(odd_docs), odd_docs)
    empty_manifest = build_manifest(no_docs)
    assert empty_manifest.root is None and empty_manifest.verify(odd_docs).isEmpty()


def test_only_changed_and_missing_rows_fail_verification(spark):
    docs = make_corpus(spark, {"a": 70, "b": 9})
    copy_df = docs.filter("doc_id % 11 > 0").withColumn(
        "text", expr("if(doc_id % 3 = 0, text || ' ', text)")
    )
    audit = manifest_audit(docs, copy_df).collect()
    assert_same_rows(audit, reference_audit(docs, copy_df))
    assert all(
        row.verified == (row.doc_id % 11 > 0 and row.doc_id % 3 > 0) for row in audit
    )


def test_reloaded_manifest_verifies_corpus_and_reports_added_rows(spark, tmp_path):
    docs = make_corpus(spark, {"a": 5, "b": 2})
    build_manifest(docs).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert_all_proofs_valid(manifest, docs)
    assert_same_rows(
        manifest.unlisted(docs.union(documents(spark, [(0, "other"), (-1, "new")]))),
        [(0,), (-1,)],
    )


def test_excerpt_keeps_only_shard_proof_paths_and_verifies_against_same_root(
    spark, tmp_path
):
    docs = make_corpus(spark, {"a": 70, "b": 1, "c": 3, "d": 2, None: 5})
    shard = docs.filter("doc_id IN (0, 7919) OR lang = 'b'")
    manifest = build_manifest(docs, levels_per_link=2)
    manifest.excerpt(
        shard.union(shard).union(documents(spark, [(-1, "unknown"), (None, "")]))
    ).save(str(tmp_path))
    excerpt = Manifest.load(spark, str(tmp_path))
    copy_df = shard.withColumn("text", expr("if(doc_id = 0, '', text)"))
    assert excerpt.root == manifest.root and excerpt.nodes.count() < 15
    expected = [
        (doc_id, *rest)
        for doc_id, _, _, _, _, *rest in reference_audit(docs, copy_df)
        if rest[0]
    ]
    assert_same_rows(
        excerpt.verify(copy_df).select("doc_id", "folded_root", "verified"), expected
    )
    assert sorted(verified for *_, verified in expected) == [False, True, True]
    assert manifest.excerpt(shard.limit(0)).nodes.isEmpty()


def test_changes_since_reports_added_removed_and_changed_documents(spark):
    common_rows = [(1, "same"), (2, "twice"), (2, "twice"), (3, "repeated later")]
    previous = build_manifest(
        documents(spark, [*common_rows, (4, None), (5, "gone"), (None, "no id")])
    )
    current = build_manifest(
        documents(spark, [*common_rows, (3, "repeated later"), (4, ""), (6, "new")])
    )
    expected = [
        (3, "changed"),
        (4, "changed"),
        (5, "removed"),
        (None, "removed"),
        (6, "added"),
    ]
    assert_same_rows(current.changes_since(previous), expected)
    assert current.changes_since(current).isEmpty()
    with pytest.raises(ValueError, match="different fields"):
        current.changes_since(Manifest(previous.nodes, ["text"], previous.root))
