"""Build and verify a Merkle manifest of a corpus: a single root hash and an inclusion proof for each document.

Each group's documents, sorted by id, form the leaves of a binary tree. The group roots (subroots) in turn form the
leaves of a top-level tree. Trees are built several levels per shuffle and stored as node rows. Each row links to its
parent, that many levels up, and holds the sibling hashes along the path. A recursive query follows the parent links
from all leaves in parallel, appending the siblings to each proof and folding them into the document's current hash.

All hashes are SHA-256, and digests are encoded as lowercase hex before being hashed again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from rowfold.llm.corpus import doc_id, materialize_with_row_ids
from rowfold.operators.joins import attach
from rowfold.operators.ranking import with_row_numbers
from rowfold.plans.sizing import broadcast_if_small, joined_by_shuffle
from rowfold.plans.workspace import materialize
from rowfold.session import temporary_settings
from rowfold.sources.tables import StoredTable

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Each recursion step shuffles all partial proofs, so one level per step would make the cost quadratic in tree depth.
LEVELS_PER_LINK = 6
# Nodes near the root are skewed join keys. Salt them with one bucket (lane) per LEAVES_PER_LANE descendant leaves.
LEAVES_PER_LANE, MAX_LANES = 512, 65536
TOP_SUBTREE_ID = -1
# Spark reuses the first recursion step's partition count for the rows of all steps, even though the proofs keep growing.
SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}
# A proof step is one marker byte for the sibling's side, followed by its digest (zeros if there is no sibling).
ALONE, LEFT, RIGHT = b"-", b"L", b"R"
DIGEST_BYTES = 32
PROOF_STEP_BYTES = 1 + DIGEST_BYTES

CLIMB_SQL = """
    WITH RECURSIVE climb AS (
        SELECT doc_id, digest AS leaf, xxhash64(node) AS draw, way AS proof, {fold_presented} AS folded,
               CAST(NULL AS BINARY) AS subroot, parent, parent_lanes
        FROM {{leaves}}
        UNION ALL
        SELECT doc_id, leaf, draw, concat(proof, way), {fold_on},
               if(node.tree = {crown}, coalesce(subroot, digest), NULL), above.parent, above.parent_lanes
        FROM climb JOIN {{inner_nodes}} AS above
          ON above.node = climb.parent AND above.lane = pmod(draw, climb.parent_lanes))
    SELECT * FROM climb LIMIT ALL
"""


@dataclass(frozen=True)
class Manifest:
    """The stored Merkle trees of a corpus.

    Attributes:
        nodes: doc_id (leaves only), node, digest, lanes, parent, parent_lanes and ``way``, the packed proof steps for
            all levels up to the parent. A null parent denotes the root.
        fields: the columns included in each leaf hash.
        root: the root hash, or None if there are no documents.
    """

    nodes: DataFrame
    fields: Sequence[str]
    root: str | None

    def save(self, location: str) -> None:
        """Write the full manifest to ``location``, overwriting any existing one."""
        properties = {"fields": list(self.fields), "root": self.root}
        StoredTable(self.nodes.sparkSession, location).create(
            self.nodes.schema, rows=self.nodes, properties=properties
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Manifest:
        table = StoredTable(spark, location)
        return cls(table.read(), table.properties["fields"], table.properties["root"])

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify ``docs``, returning doc_id, leaf, subroot, root, proof, folded_root and verified for each leaf.

        ``proof`` holds each level's ``sibling`` hash (empty if there is none) and its ``is_left`` flag.
        ``folded_root`` is the root recomputed from the proof and the row of ``docs`` with the leaf's id, or null if
        there is no such row. If several rows share an id (including null), the one matching the leaf is used, falling
        back to the one with the lowest hash.
        """
        partial_proofs = self.climb(docs)
        with temporary_settings(docs.sparkSession, SMALL_PARTITION_CONF):
            proofs = materialize(
                partial_proofs.filter(isnull("parent")).drop(
                    "draw", "parent", "parent_lanes"
                ),
                "proofs",
            )
        root = lit(self.root).cast("string")
        return proofs.select(
            "doc_id",
            _hex("leaf").alias("leaf"),
            _hex("subroot").alias("subroot"),
            root.alias("root"),
            expr(_unpack_proof_steps_sql("proof")).alias("proof"),
            _hex("folded").alias("folded_root"),
            _hex("folded").eqNullSafe(root).alias("verified"),
        )

    def climb(self, docs: DataFrame) -> DataFrame:
        """Build the recursive query for ``verify``: one row per leaf and link, with the partial proof and running hash."""
        doc_digests = materialize(
            _compute_leaf_digests(docs, self.fields)
            .toDF("doc_id", "presented")
            .distinct(),
            "presented",
        )
        digest_lookup = doc_digests.withColumn("digest", col("presented"))
        min_digests = doc_digests.groupBy("doc_id").agg(
            F.min(F.hex("presented")).alias("least")
        )
        leaves = self.nodes.filter(_is_leaf())
        leaves = attach(
            attach(leaves, joined_by_shuffle(digest_lookup), ["doc_id", "digest"]),
            min_digests,
            ["doc_id"],
        )
        inner_nodes = self.nodes.filter(~_is_leaf()).drop("doc_id")
        salt = explode(sequence(lit(0), col("lanes") - 1))
        return docs.sparkSession.sql(
            CLIMB_SQL.format(
                crown=TOP_SUBTREE_ID,
                fold_presented=_proof_root_sql("presented"),
                fold_on=_proof_root_sql("folded"),
            ),
            leaves=leaves.withColumn(
                "presented", coalesce("presented", unhex("least"))
            ),
            inner_nodes=broadcast_if_small(inner_nodes.withColumn("lane", salt)),
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the doc_id of each row of ``docs`` that matches no leaf because it was added or changed."""
        leaves = self.nodes.filter(_is_leaf()).select("digest").distinct()
        return attach(
            _compute_leaf_digests(docs, self.fields), leaves, ["digest"], "left_anti"
        ).select("doc_id")

    def excerpt(self, docs: DataFrame) -> Manifest:
        """Return a manifest with the same root, pruned to the leaves for the ids in ``docs`` and their ancestors.

        The result verifies a shard at a cost proportional to the shard's size, and can be saved and shipped with it.
        Unknown ids are ignored, and a null id matches all leaves without an id.
        """
        doc_ids = docs.select(doc_id()).distinct()
        levels = [
            materialize(
                attach(self.nodes.filter(_is_leaf()), doc_ids, ["doc_id"], "left_semi"),
                "excerpt",
            )
        ]
        while not (frontier := levels[-1].filter(isnotnull("parent"))).isEmpty():
            parents = frontier.select(col("parent").alias("node")).distinct()
            levels.append(
                materialize(
                    attach(
                        self.nodes.filter(~_is_leaf()), parents, ["node"], "left_semi"
                    ),
                    "excerpt",
                )
            )
        # Deduplicate, since trees of different heights reach the same top-level node in different iterations.
        inner_nodes = reduce(DataFrame.union, levels[1:], levels[0].limit(0)).distinct()
        return replace(self, nodes=materialize(levels[0].union(inner_nodes), "excerpt"))

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each doc_id whose leaves differ from ``previous``, with its ``change``: "added", "removed" or "changed".

        No document text is read. An id that gained or lost a duplicate row counts as changed. All rows with a null id
        are treated as one document.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError("Manifests that hash different fields cannot be compared")
        new, old = (
            manifest.nodes.filter(_is_leaf()).select("doc_id", "digest")
            for manifest in (self, previous)
        )
        leaves = new.withColumn("is_new", lit(True)).union(
            old.withColumn("is_new", lit(False))
        )
        counts = count_if("is_new").alias("now"), count_if(~col("is_new")).alias("then")
        change = (
            when(F.sum("then") == 0, "added")
            .when(F.sum("now") == 0, "removed")
            .when(bool_or(col("now") != col("then")), "changed")
        )
        by_id = leaves.groupBy("doc_id", "digest").agg(*counts).groupBy("doc_id")
        return by_id.agg(change.alias("change")).filter(isnotnull("change"))


def build_manifest(
    docs: DataFrame,
    group_col: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    levels_per_link: int = LEVELS_PER_LINK,
) -> Manifest:
    """Hash each row into a leaf, then build one tree per ``group_col`` value and a top-level tree over their roots.

    For the leaf hash, each of ``fields`` is encoded as "-" if null, otherwise as its byte length, ":" and its text.
    Null and empty strings therefore hash differently, and long texts are hashed in full. Nodes are hashed in pairs
    until one remains; an unpaired last node is hashed on its own. Groups are sorted in byte order. Null groups and ids
    sort first, ties on id are broken by hash, and duplicate rows each get a leaf. Other columns are ignored. An empty
    table has no root.
    """
    if levels_per_link < 1:
        raise ValueError("A link must lead at least one level up")
    digests = materialize_with_row_ids(
        _compute_leaf_digests(
            docs, fields, col(group_col).cast("string").alias("group")
        ),
        "leaves",
    )
    group_sizes = materialize(
        digests.groupBy("group").agg(count("*").alias("width")), "group-sizes"
    )
    tree_count, max_width = group_sizes.agg(count("*"), F.max("width")).first()
    trees = with_row_numbers(group_sizes, [], ["group"], "tree").withColumn(
        "tree", col("tree") - 1
    )
    numbered = with_row_numbers(
        digests.withColumn("tie", F.hex("digest")),
        ["group"],
        ["doc_id", "tie", "__row"],
        "n",
    )
    leaf_cols = {"position": col("n") - 1, "leaves": lit(1).cast("long")}
    leaves = attach(numbered, broadcast_if_small(trees), ["group"]).withColumns(
        leaf_cols
    )
    lower_nodes, subroots = _build_trees(leaves, max_width or 0, levels_per_link)

    top_tree_cols = {
        "position": col("tree"),
        "tree": lit(TOP_SUBTREE_ID).cast("long"),
        "width": lit(tree_count).cast("long"),
    }
    upper_nodes, roots = _build_trees(
        subroots.withColumns(top_tree_cols), tree_count, levels_per_link
    )
    return Manifest(
        lower_nodes.union(upper_nodes),
        tuple(fields),
        roots.agg(first(_hex("digest"))).first()[0],
    )


def _build_trees(
    level: DataFrame, max_width: int, levels_per_link: int
) -> tuple[DataFrame, DataFrame]:
    """Build all trees bottom-up and return their node rows and their roots.

    Args:
        level: the bottom-level nodes, with doc_id, tree, position, digest, leaves (descendant leaf count) and width
            (number of nodes in the level).
    """
    nodes, roots = [], []
    for tier in range(max(-(-(max_width - 1).bit_length() // levels_per_link), 1)):
        linked_nodes = materialize(
            _build_parent_level(level, tier, levels_per_link), "merkle-nodes"
        )
        parents = linked_nodes.filter(isnotnull("top")).select(
            lit(None).cast("long").alias("doc_id"), "top.*"
        )
        nodes.append(linked_nodes.drop("top"))
        roots.append(parents.filter("width = 1"))
        level = parents.filter("width > 1")
    return reduce(DataFrame.union, nodes), reduce(DataFrame.union, roots)


def _build_parent_level(level: DataFrame, tier: int, levels_per_link: int) -> DataFrame:
    """Hash each chunk of 2 ** ``levels_per_link`` nodes into a parent, stored as ``top`` on the chunk's first row."""
    member = struct("position", "digest", "leaves", "doc_id")
    chunks = level.groupBy(
        "tree", "width", shiftright("position", levels_per_link).alias("run")
    ).agg(
        sort_array(collect_list(member)).alias("members"),
        F.sum("leaves").alias("leaves"),
    )
    # Stop at the first level with a single node, which is the tree's root.
    spans = F.filter(
        lit([2**height for height in range(levels_per_link)]),
        lambda span: span < col("width"),
    )
    digests = aggregate(
        spans, array("members.digest").cast("array<array<binary>>"), _append_next_level
    )
    parent_width = shiftright(col("width") - 1, levels_per_link) + 1
    parent_row = struct(
        "tree",
        parent_width.alias("width"),
        col("run").alias("position"),
        "leaves",
        element_at("digests", -1)[0].alias("digest"),
    )
    parent_id = when(parent_width > 1, _node_id(col("tree"), tier + 1, col("run")))
    parent_id = parent_id.when(
        col("tree") != TOP_SUBTREE_ID, _node_id(lit(TOP_SUBTREE_ID), 0, col("tree"))
    )

    def build_node_row(node: Column, index: Column) -> Column:
        def encode_proof_step(span: Column, height: Column) -> Column:
            pos = floor(index / span).cast("int")
            side = when(pos % 2 == 1, LEFT).otherwise(RIGHT)
            sibling = get(get("digests", height), pos.bitwiseXOR(1))
            return coalesce(concat(side, sibling), lit(ALONE + bytes(DIGEST_BYTES)))

        return struct(
            node["doc_id"].alias("doc_id"),
            _node_id(col("tree"), tier, node["position"]).alias("node"),
            node["digest"].alias("digest"),
            _salt_bucket_count(node["leaves"]).alias("lanes"),
            parent_id.alias("parent"),
            _salt_bucket_count(col("leaves")).alias("parent_lanes"),
            aggregate(
                transform("rises", encode_proof_step),
                lit(b""),
                lambda acc, step: concat(acc, step),
            ).alias("way"),
            when(index == 0, parent_row).alias("top"),
        )

    return chunks.withColumns({"rises": spans, "digests": digests}).select(
        inline(transform("members", build_node_row))
    )


def _append_next_level(levels: Column, _: Column) -> Column:
    last_level = element_at(levels, -1)

    def hash_pair(index: Column) -> Column:
        return unhex(
            sha2(
                concat_ws(
                    "", _hex(get(last_level, index)), _hex(get(last_level, index + 1))
                ),
                256,
            )
        )

    return concat(
        levels,
        array(transform(sequence(lit(0), size(last_level) - 1, lit(2)), hash_pair)),
    )


def _unpack_proof_steps_sql(proof_col: str) -> str:
    """Return SQL that unpacks a binary proof column into an array of ``sibling`` (hex) and ``is_left`` structs."""
    side = f"substr({proof_col}, level * size + 1, 1)"
    digest = f"substr({proof_col}, level * size + 2, size - 1)"
    return f"""
        transform(array_repeat({PROOF_STEP_BYTES}, int(length({proof_col}) div {PROOF_STEP_BYTES})), (size, level) -> struct(
            if({side} = X'{ALONE.hex()}', '', lower(hex({digest}))) AS sibling, {side} = X'{LEFT.hex()}' AS is_left))
    """


def _proof_root_sql(digest_col: str) -> str:
    """Return SQL that folds the proof steps in ``way`` into the digest in ``digest_col``."""
    return f"""
        unhex(aggregate({_unpack_proof_steps_sql("way")}, lower(hex({digest_col})), (own, step) -> sha2(
            if(step.is_left, step.sibling || own, own || step.sibling), 256)))
    """


def _compute_leaf_digests(
    docs: DataFrame, fields: Sequence[str], *carried: Column
) -> DataFrame:
    values = [col(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return docs.select(
        doc_id(), unhex(sha2(concat(*encoded), 256)).alias("digest"), *carried
    )


def _node_id(tree: Column, tier: int, position: Column) -> Column:
    return struct(
        tree.cast("long").alias("tree"),
        lit(tier).alias("storey"),
        position.alias("position"),
    )


def _is_leaf() -> Column:
    return (col("node.storey") == 0) & (col("node.tree") != TOP_SUBTREE_ID)


def _salt_bucket_count(leaf_count: Column) -> Column:
    return least(ceil(leaf_count / LEAVES_PER_LANE), lit(MAX_LANES))


def _hex(digest: Column | str) -> Column:
    return lower(F.hex(digest))
