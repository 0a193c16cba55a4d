"""Merkle tree manifests for datasets: one root digest that covers every row, and a short inclusion proof per row.

Every row is a *leaf*, the SHA-256 of its fields. Within each shard, leaves are sorted by key and hashed in pairs, level
by level, until one *subroot* remains; an unpaired last node is hashed on its own. The subroots, sorted by shard, are
combined the same way into the *root*. Digests are concatenated and hashed as lowercase hexadecimal text.

The tree is a persistent data structure that uses path copying: changing a leaf creates a new *version*, which copies
only that leaf's ancestors and shares all other nodes with the original. Nodes are stored in aligned *blocks*, each a
subtree of a few hundred leaves in one row, and the block roots of one tier are the leaves of the next. The proof path
above a block is propagated down to it once. A version can therefore recompute its path within its block and through the
upper tiers locally, so no task has to collect all versions at the root. Multiple edits can also be applied together as
one version, which is itself a manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.llm.joins import join_skewed
from curbsight.operators.frames import aggregate, join_summary, union_all, with_pinned
from curbsight.operators.keys import assign_ids
from curbsight.sources.scratch import (
    materialize,
    materialize_with_metrics,
    compute_metrics,
)
from curbsight.sources.tables import TableFolder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_HEIGHT = 8

# A proof path lists the sibling at each level, if any, and which side it is on, from the bottom up.
_PROOF_PATH_SCHEMA = "array<struct<sibling: string, on_left: boolean>>"
_NODE_SCHEMA = "struct<digest: string, left: string, right: string>"
_BLOCK_PROOF_PATH_SQL = """transform(slice(levels, 1, size(levels) - 1), (level, height) -> named_struct(
    'sibling', get(level, ({0} >> height) ^ 1), 'on_left', ({0} >> height) % 2 = 1))"""


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as ``<byte length>:<text>``, or as ``-`` if it is null."""

    def encode_field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def with_leaf_digest(
    df: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Add the ``leaf`` digest, which :meth:`Manifest.verify` uses to look up a row even if its other columns change."""
    return df.withColumn("leaf", leaf_digest(fields))


@dataclass(frozen=True)
class Manifest:
    """A materialized Merkle tree.

    ``leaves`` holds each row's key, ``leaf`` digest and location: ``tree``, ``block`` and ``offset``. ``blocks`` holds,
    for each ``tree``, ``tier`` and ``block``, its ``levels`` of digests, the ``path`` from the block's root to the
    overall root, the ``subroot`` and the ``root``. ``tree`` is null for the top-level tree over the shards.
    """

    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load the manifest most recently written to ``folder`` by :meth:`save`."""
        store = TableFolder(spark, folder)
        return cls(store.read("manifest_leaves"), store.read("manifest_blocks"))

    def save(self, folder: str) -> None:
        """Publish both tables atomically."""
        tables = {"manifest_leaves": self.leaves, "manifest_blocks": self.blocks}
        TableFolder(self.leaves.sparkSession, folder).publish(tables)

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        block = self.blocks.select("root").first()
        return block and block.root

    def nodes(self) -> DataFrame:
        """Return every internal node of the original tree: its ``digest``, ``left`` child and optional ``right`` child."""
        nodes_sql = """flatten(transform(slice(levels, 2, size(levels)), (level, below) -> transform(level, (digest, at) ->
            struct(digest, levels[below][2 * at], get(levels[below], 2 * at + 1)))))"""
        return self.blocks.selectExpr(
            f"inline(CAST({nodes_sql} AS array<{_NODE_SCHEMA}>))"
        )

    def proofs(self) -> DataFrame:
        """Return each row's key, ``leaf``, ``subroot`` and ``root``, and the proof ``path`` from leaf to root."""
        return self._with_paths(self.leaves)

    def versions(self, edits: DataFrame) -> DataFrame:
        """Return one version per edit (a ``leaf`` and its ``new_leaf``) and per occurrence of that leaf.

        In addition to the columns of :meth:`proofs`, a version has its ``new_root`` and its new nodes in ``copies``.
        The children that are not copied are shared with :meth:`nodes` and the leaves, which are unchanged.
        """
        edited_leaves = join_summary(
            self.leaves, edits.select("leaf", "new_leaf").distinct(), ["leaf"]
        )
        return _recompute_ancestors(self._with_paths(edited_leaves))

    def updated(self, edits: DataFrame) -> Manifest:
        """Return a new manifest with all edits applied, e.g. for a corrected release, without reading source rows.

        Tier by tier, the affected blocks rehash the ancestors of edited leaves and reuse all other nodes. Leaves keep
        their positions, and this manifest is unchanged. Edits with an unknown ``leaf`` or a null ``new_leaf`` are
        ignored. Conflicting edits to the same leaf raise ``ValueError``.
        """
        unique_edits, metrics = materialize_with_metrics(
            aggregate(edits, ["leaf"], new_leaf="min(new_leaf)", other="max(new_leaf)"),
            clashes="count_if(new_leaf != other)",
        )
        if metrics["clashes"]:
            raise ValueError(
                f"{metrics['clashes']} leaves have different edits, which only versions() can keep apart"
            )
        leaves = materialize(
            join_summary(self.leaves, unique_edits.drop("other"), ["leaf"], "left")
        )
        shape = compute_metrics(
            self.blocks,
            height="greatest(max(size(levels)) - 1, 1)",
            tiers="coalesce(max(tier), 0) + 1",
        )
        changed_nodes = leaves.where("new_leaf != leaf").withColumn(
            "digest", F.col("new_leaf")
        )
        shard_tiers = []
        for tier in range(shape["tiers"]):
            shard_tiers.append(
                materialize(
                    _update_blocks(
                        self.blocks.where(f"tree IS NOT NULL AND tier = {tier}"),
                        changed_nodes,
                    )
                )
            )
            block_roots = (
                shard_tiers[-1]
                .where("is_copy AND NOT is_top")
                .selectExpr("tree", "block AS position", "top AS digest")
            )
            changed_nodes = _assign_blocks(block_roots, shape["height"])
        updated_leaves = leaves.withColumn(
            "leaf", F.coalesce("new_leaf", "leaf")
        ).select(*self.leaves.columns)
        return Manifest(
            updated_leaves,
            _merge_shard_trees(
                [tier.drop("is_copy") for tier in shard_tiers], shape["height"]
            ),
        )

    def verify(
        self, df: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS
    ) -> DataFrame:
        """Verify the current contents of rows from :func:`with_leaf_digest`. Each modified row yields its own version.

        Returns the columns of :meth:`versions` for every leaf and each distinct row content with that ``leaf`` value,
        plus ``verified``, which is true if ``new_root`` equals the root. ``new_root`` is null if the row is missing.
        Rows whose ``leaf`` is not in the manifest are omitted; use :meth:`strangers` to find them.
        """
        current_digests = df.select(
            "leaf", leaf_digest(fields).alias("new_leaf")
        ).distinct()
        versions = _recompute_ancestors(
            self._with_paths(
                join_summary(self.leaves, current_digests, ["leaf"], "left")
            )
        )
        return versions.withColumn(
            "verified", F.col("new_root").eqNullSafe(F.col("root"))
        )

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``leaf`` is not in the manifest."""
        return join_summary(df, self.leaves.select("leaf").distinct(), ["leaf"], "anti")

    def _with_paths(self, leaves: DataFrame) -> DataFrame:
        leaf_blocks = self.blocks.where("tier = 0").drop("tier").hint("shuffle_hash")
        path = F.concat(F.expr(_BLOCK_PROOF_PATH_SQL.format("offset")), "path")
        return with_pinned(leaves.join(leaf_blocks, ["tree", "block"]), path=path).drop(
            "tree", "block", "offset", "levels"
        )


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    shard: str = "lang",
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Build a manifest over the ``fields`` of all rows. Only digests are shuffled; large shards are partitioned by key.

    The null shard sorts first, and the others in byte order. Null keys also sort first, ties are broken by leaf digest,
    and duplicate rows each get a leaf. Null and empty fields hash differently. Other columns are ignored.
    A block has ``2 ** block_height`` leaves; the block size does not affect any digest.
    """
    if block_height < 1:
        raise ValueError("block_height must be at least 1")
    tree_id = F.coalesce(F.concat(F.lit("="), F.col(shard).cast("string")), F.lit(""))
    hashed = materialize(
        df.select(
            tree_id.alias("tree"),
            F.col(key).alias("key"),
            leaf_digest(fields).alias("digest"),
        )
    )
    numbered = assign_ids(hashed, ["tree", "key", "digest"], "number", start=0)
    shard_stats = materialize(
        aggregate(numbered, ["tree"], first="min(number)", width="count(*)")
    )
    leaves = join_skewed(numbered, shard_stats, ["tree"], "width").withColumn(
        "position", F.col("number") - F.col("first")
    )
    leaves = materialize(leaves.drop("number", "first"))
    leaves_with_blocks = _assign_blocks(leaves, block_height)
    return Manifest(
        leaves_with_blocks.select(
            F.col("key").alias(key),
            F.col("digest").alias("leaf"),
            "tree",
            "block",
            "offset",
        ),
        _merge_shard_trees(_build_tiers(leaves, block_height), block_height),
    )


def _merge_shard_trees(shard_tiers: list[DataFrame], block_height: int) -> DataFrame:
    """Build the top-level tree over the shards and return the blocks of all trees, each with its path to the root."""
    shard_roots = union_all(tier.where("is_top") for tier in shard_tiers).selectExpr(
        "tree AS shard", "top AS digest"
    )
    subroots = assign_ids(shard_roots, ["shard"], "position", start=0)
    top_tiers = _build_tiers(
        subroots.selectExpr("*", "'' AS tree", f"{subroots.count()}L AS width"),
        block_height,
    )
    root = top_tiers[-1].selectExpr(
        "tree",
        f"CAST(array() AS {_PROOF_PATH_SCHEMA}) AS path",
        "string(NULL) AS subroot",
        "top AS root",
    )
    top_tiers = _propagate_proof_paths(top_tiers, root, block_height)
    shard_paths = _explode_proof_paths(top_tiers[0], block_height).join(
        subroots, "position"
    )
    shard_paths = shard_paths.selectExpr(
        "shard AS tree", "path", "digest AS subroot", "root"
    )
    return union_all(
        [
            *_propagate_proof_paths(shard_tiers, shard_paths, block_height),
            *(tier.drop("tree") for tier in top_tiers),
        ]
    )


def _assign_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.selectExpr(
        "*", f"position >> {height} AS block", f"int(position % {2**height}) AS offset"
    )


def _build_tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Materialize each tier's blocks bottom-up, from nodes with a ``position`` and their tree's node count ``width``.

    A tree ends at the tier where it fits in one block, which is flagged ``is_top`` and has only the levels it needs.
    """
    parents_sql = """transform(sequence(0, size(element_at(levels, -1)) - 1, 2), at ->
        sha2(concat_ws('', element_at(levels, -1)[at], get(element_at(levels, -1), at + 1)), 256))"""
    levels_sql = f"""aggregate(sequence(0, {height - 1}), array(members.digest), (levels, done) ->
        IF(width > shiftleft(1L, done), array_append(levels, {parents_sql}), levels))"""
    tiers = []
    while True:
        members_sql = "sort_array(collect_list(struct(offset, digest)))"
        grouped = aggregate(
            _assign_blocks(nodes, height),
            ["tree", "block"],
            width="max(width)",
            members=members_sql,
        )
        hashed_blocks = with_pinned(grouped, levels=F.expr(levels_sql)).selectExpr(
            "* EXCEPT (members)",
            f"width <= {2**height} AS is_top",
            "element_at(levels, -1)[0] AS top",
        )
        blocks, metrics = materialize_with_metrics(
            hashed_blocks, unfinished="count_if(NOT is_top)"
        )
        tiers.append(blocks.drop("width"))
        if not metrics["unfinished"]:
            return tiers
        nodes = blocks.where("NOT is_top").selectExpr(
            "tree",
            "block AS position",
            "top AS digest",
            f"((width - 1) >> {height}) + 1 AS width",
        )


def _propagate_proof_paths(
    tiers: list[DataFrame], tree_paths: DataFrame, height: int
) -> list[DataFrame]:
    """Propagate each tree's ``path``, ``subroot`` and ``root`` down to its blocks, extending the path at every tier."""
    resolved_tiers = []
    for tier_index, blocks in reversed(list(enumerate(tiers))):
        blocks_with_paths = blocks.where("is_top").join(tree_paths, "tree")
        if resolved_tiers:
            block_paths = _explode_proof_paths(
                resolved_tiers[-1], height
            ).withColumnRenamed("position", "block")
            blocks_with_paths = blocks_with_paths.unionByName(
                blocks.join(block_paths, ["tree", "block"])
            )
        resolved_tiers.append(
            materialize(
                blocks_with_paths.selectExpr(
                    "* EXCEPT (is_top, top)", f"{tier_index} AS tier"
                )
            )
        )
    return resolved_tiers[::-1]


def _explode_proof_paths(blocks: DataFrame, height: int) -> DataFrame:
    """Return the ``position`` and full ``path`` of each bottom-level node. The blocks must already have a ``path``."""
    entries = blocks.selectExpr(
        "*", "explode(sequence(0, size(levels[0]) - 1)) AS offset"
    )
    path_sql = f"concat({_BLOCK_PROOF_PATH_SQL.format('offset')}, path) AS path"
    return entries.selectExpr(
        "tree", f"(block << {height}) + offset AS position", path_sql, "subroot", "root"
    )


def _update_blocks(blocks: DataFrame, changed_nodes: DataFrame) -> DataFrame:
    """Apply ``changed_nodes`` to the bottom level of one tier's blocks, rehashing only nodes with a changed child."""
    children_template = "slice({}, 2 * at + 1, 2)"
    new_children = children_template.format("element_at(copied, -1)")
    old_children = children_template.format("levels[size(copied) - 1]")
    new_levels_sql = f"""aggregate(
        slice(levels, 2, size(levels)),
        array(transform(levels[0], (digest, at) -> coalesce(try_element_at(digests, at), digest))),
        (copied, level) -> array_append(copied, transform(level, (digest, at) ->
            IF({new_children} = {old_children}, digest, sha2(concat_ws('', {new_children}), 256)))))"""
    changes_by_block = aggregate(
        changed_nodes,
        ["tree", "block"],
        digests="map_from_entries(collect_list(struct(offset, digest)))",
    )
    joined = blocks.join(changes_by_block, ["tree", "block"], "left").selectExpr(
        "*",
        "element_at(levels, -1)[0] = subroot AS is_top",
        "digests IS NOT NULL AS is_copy",
    )
    updated_blocks = with_pinned(
        joined, levels=F.expr(f"IF(is_copy, {new_levels_sql}, levels)")
    )
    return updated_blocks.selectExpr(
        "tree",
        "block",
        "levels",
        "is_top",
        "element_at(levels, -1)[0] AS top",
        "is_copy",
    )


def _recompute_ancestors(leaves: DataFrame) -> DataFrame:
    """Add ``copies``, the recomputed ancestors of each ``new_leaf`` from the bottom up, and the ``new_root``.

    Every ``new_leaf`` is hashed along its proof path, so a corrupt proof is detected even if the row is intact. The
    ancestors of an unchanged leaf are rehashed but not copied, since the original tree already contains them.
    """
    child_sql = "coalesce(try_element_at(copies, -1).digest, new_leaf)"
    left_sql = f"IF(step.on_left, step.sibling, {child_sql})"
    right_sql = f"IF(step.on_left, {child_sql}, step.sibling)"
    node_sql = f"CAST(struct(sha2(concat_ws('', {left_sql}, {right_sql}), 256), {left_sql}, {right_sql}) AS {_NODE_SCHEMA})"
    path_sql = "IF(new_leaf != leaf, path, array())"
    copies_sql = f"aggregate({path_sql}, CAST(array() AS array<{_NODE_SCHEMA}>), (copies, step) -> array_append(copies, {node_sql}))"
    parent_sql = "sha2(IF(step.on_left, concat_ws('', step.sibling, node), concat_ws('', node, step.sibling)), 256)"
    new_root = F.expr(
        f"IF(new_leaf = leaf, aggregate(path, new_leaf, (node, step) -> {parent_sql}), {child_sql})"
    )
    return with_pinned(leaves, copies=F.expr(copies_sql)).withColumn(
        "new_root", new_root
    )
