"""Test the Merkle manifest against an in-memory reference tree, rebuilt level by level for every change."""

from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from curbsight.llm import jobs
from curbsight.llm.merkle import Manifest, build_manifest, with_leaf_digest
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SCHEMAS,
    sort_rows,
    read_sample_rows,
    add_clashing_columns,
)
from tests.support import make_df, rows

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    doc_id, text, lang, source, n_chars = doc
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def compute_root_and_proof(nodes, index=0):
    """Return the Merkle root and the inclusion proof (sibling hashes) for the node at `index`."""
    siblings = []
    while len(nodes) > 1:
        siblings += nodes[index ^ 1 : (index ^ 1) + 1]
        nodes, index = [digest(*pair) for pair in batched(nodes, 2)], index // 2
    return nodes[0], siblings


def replace_node(nodes, index, node):
    return [*nodes[:index], node, *nodes[index + 1 :]]


def reference_merkle_report(docs, modify_doc):
    def sort_key(doc):
        return (
            doc[2] is not None,
            (doc[2] or "").encode(),
            doc[0] is not None,
            doc[0] or 0,
            leaf(doc),
        )

    shards = [
        list(members)
        for _, members in groupby(sorted(docs, key=sort_key), lambda doc: doc[2])
    ]
    leaves = [list(map(leaf, shard)) for shard in shards]
    subroots = [compute_root_and_proof(shard_leaves)[0] for shard_leaves in leaves]
    for shard_index, (shard, shard_leaves) in enumerate(zip(shards, leaves)):
        root, subroot_proof = compute_root_and_proof(subroots, shard_index)
        for index, doc in enumerate(shard):
            new_root = compute_root_and_proof(
                replace_node(
                    subroots,
                    shard_index,
                    compute_root_and_proof(
                        replace_node(shard_leaves, index, leaf(modify_doc(doc)))
                    )[0],
                )
            )[0]
            yield doc[0], shard_leaves[index], subroots[shard_index], root, digest(
                *compute_root_and_proof(shard_leaves, index)[1], *subroot_proof
            ), new_root, new_root == root


def make_sharded_docs(*sizes):
    return [
        (7 * n, f"text {n}", f"lang {shard}", "web", n)
        for shard, size in enumerate(sizes)
        for n in range(size)
    ]


def test_verification_report_matches_reference(spark, small_sample):
    docs = [
        *read_sample_rows(small_sample, "documents", *COLUMNS),
        *make_sharded_docs(257, 256, 1),
    ]
    docs += [
        (doc_id, text, lang, None, None)
        for doc_id, text in EDGE_CASE_DOCS
        for lang in (None, "", "￮", "😀")
    ]
    docs_df = add_clashing_columns(
        make_df(spark, SCHEMAS["documents"], docs)
    ).withColumns({"leaf": F.lit(1), "tree": F.lit(2)})
    # Deliberately corrupt every third row.
    corrupted_df = with_leaf_digest(docs_df).withColumn(
        "source", F.expr("IF(doc_id % 3 = 0, 'forged', source)")
    )

    def corrupt_doc(doc):
        return (
            (*doc[:3], "forged", doc[4])
            if doc[0] is not None and doc[0] % 3 == 0
            else doc
        )

    assert rows(jobs.verification_report(docs_df, corrupted_df)) == sort_rows(
        reference_merkle_report(docs, corrupt_doc)
    )


@pytest.mark.parametrize(
    "sizes",
    [[], [1], [1, 2, 3, 4, 5, 16, 17, 21, 1]],
    ids=["none", "one", "several tiers"],
)
def test_proofs_match_reference_with_small_block_height(spark, sizes):
    docs = make_sharded_docs(*sizes)
    manifest = build_manifest(
        make_df(spark, SCHEMAS["documents"], docs), block_height=2
    )
    proofs_df = manifest.proofs().selectExpr(
        "doc_id", "leaf", "subroot", "root", "sha2(concat_ws('', path.sibling), 256)"
    )
    expected = sort_rows(
        row[:5] for row in reference_merkle_report(docs, lambda doc: doc)
    )
    assert rows(proofs_df) == expected
    assert manifest.root() == (expected[0][3] if docs else None)


def test_saved_manifest_shares_nodes_across_versions_and_detects_missing_and_added_rows(
    spark, tmp_path
):
    docs = make_sharded_docs(19, 6)
    docs_df = make_df(spark, SCHEMAS["documents"], docs)
    build_manifest(docs_df, block_height=2).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    leaves = list(map(leaf, docs))
    shared_nodes = {node.digest: node[1:] for node in manifest.nodes().collect()}

    def collect_leaves(node, nodes):
        return (
            [
                leaf_digest
                for child in nodes[node]
                if child
                for leaf_digest in collect_leaves(child, nodes)
            ]
            if node in nodes
            else [node]
        )

    edits_df = make_df(
        spark,
        "leaf string, new_leaf string",
        [(leaves[3], "a"), (leaves[3], "b"), (leaves[18], "c")],
    )
    versions = manifest.versions(edits_df).collect()
    assert [len(version.copies) for version in versions] == [6, 6, 6]
    for version in versions:
        nodes = shared_nodes | {copy.digest: copy[1:] for copy in version.copies}
        assert collect_leaves(version.new_root, nodes) == replace_node(
            leaves, leaves.index(version.leaf), version.new_leaf
        )
        assert collect_leaves(manifest.root(), nodes) == leaves

    current_df = with_leaf_digest(
        make_df(
            spark, SCHEMAS["documents"], [*docs[1:], (1, "new", "lang 0", "web", 3)]
        )
    )
    assert rows(
        manifest.verify(current_df).where("NOT verified"), "leaf", "new_root"
    ) == [(leaves[0], None)]
    assert rows(manifest.strangers(current_df), "text") == [("new",)]


@pytest.mark.parametrize(
    "sizes", [[], [1, 2, 3, 5, 21, 1]], ids=["none", "several tiers"]
)
def test_batch_update_matches_rebuild_from_corrected_rows(spark, sizes):
    docs = make_sharded_docs(*sizes)
    corrected_docs = [
        (doc[0], "corrected", *doc[2:]) if index in (0, 4, 12, 13, 31) else doc
        for index, doc in enumerate(docs)
    ]
    edits = [
        (leaf(old), leaf(new) if old != new else None)
        for old, new in zip(docs, corrected_docs)
    ] * 2
    schema = "leaf string, new_leaf string"
    proof_expr = "sha2(concat_ws('', path.sibling), 256)"
    original_manifest = build_manifest(
        make_df(spark, SCHEMAS["documents"], docs), block_height=2
    )
    updated_manifest = original_manifest.updated(
        make_df(spark, schema, [*edits, ("unknown", "a"), (None, "b")])
    )
    for manifest, expected_docs in (
        (original_manifest, docs),
        (updated_manifest, corrected_docs),
    ):
        proofs_df = manifest.proofs().selectExpr(
            "doc_id", "leaf", "subroot", "root", proof_expr
        )
        assert rows(proofs_df) == sort_rows(
            row[:5] for row in reference_merkle_report(expected_docs, lambda doc: doc)
        )
    with pytest.raises(ValueError, match="different edits"):
        original_manifest.updated(make_df(spark, schema, [("one", "a"), ("one", "b")]))


def test_verify_recomputes_root_for_unchanged_rows_and_detects_corrupted_manifest(
    spark,
):
    docs = make_sharded_docs(4)
    docs_df = make_df(spark, SCHEMAS["documents"], docs)
    leaves = list(map(leaf, docs))
    manifest = build_manifest(docs_df)
    root = compute_root_and_proof(leaves)[0]

    def verify_with_blocks(blocks_df):
        result_df = Manifest(manifest.leaves, blocks_df).verify(
            with_leaf_digest(docs_df)
        )
        return [
            row[1:]
            for row in rows(result_df, "doc_id", "new_root", "verified", "copies")
        ]

    assert verify_with_blocks(manifest.blocks) == [(root, True, [])] * 4
    # Corrupt the stored root, then the first row's sibling, with a dummy value.
    assert (
        verify_with_blocks(manifest.blocks.withColumn("root", F.lit("forged")))
        == [(root, False, [])] * 4
    )
    corrupted_levels = F.expr(
        f"transform(levels, level -> transform(level, node -> replace(node, '{leaves[1]}', 'forged')))"
    )
    corrupted_root = compute_root_and_proof(replace_node(leaves, 1, "forged"))[0]
    assert verify_with_blocks(
        manifest.blocks.withColumn("levels", corrupted_levels)
    ) == [(corrupted_root, False, []), *[(root, True, [])] * 3]
