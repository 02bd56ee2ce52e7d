"""Merkle manifests for tables: a root digest for the whole table and an inclusion proof for every row.

Each group of rows has its own tree, and the group roots (subroots) are the leaves of a top tree. Trees are hashed
bottom-up, several levels per shuffle. Proofs are built by pointer jumping: every node stores the siblings on its path
to an ancestor, and each self-join doubles the path length, so trees of depth d need about log2(d) joins.

Digests are lower-case hex SHA-256, and a parent is the digest of its children's concatenated hex strings. Only built-in
Spark functions are used, and the texts are read once and never shuffled. Incremental updates read only the rows of the
updated groups.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
)

from statlens.functions.columns import column, named_exprs
from statlens.llm.tables import checkpoint_table
from statlens.operators.joins import null_safe_join, lookup_join
from statlens.operators.ordering import with_row_number
from statlens.operators.sizing import SizedTable, materialize
from statlens.sources.versions import read_text, write_text

# Group tree IDs start at 0, so this cannot collide with them.
_TOP_TREE_ID = -1
# Maximum number of nodes that are collected into one row, or that may share an ancestor key in a plain join.
_NODES_TOGETHER = 1024


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return a row's digest. Each field is encoded as its UTF-8 byte length, a colon and its text, or '-' if null."""
    string_cols = [column(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def _powers_below(arity: int, limit: int) -> list[int]:
    """Return the powers of ``arity`` below ``limit``. Their count is the height of a tree with ``limit`` leaves."""
    return list(
        takewhile(
            lambda power: power < limit, (arity**exponent for exponent in count())
        )
    )


def _build_levels(
    nodes: DataFrame, base_level: int, levels: int, arity: int
) -> DataFrame:
    """Build the internal nodes of the next ``levels`` levels above ``base_level`` in a single shuffle."""
    chunks = nodes.groupBy(
        "tree", "height", *named_exprs(chunk=f"place div {arity**levels}")
    )
    chunks = chunks.agg(
        *named_exprs(digests="sort_array(collect_list(struct(place, digest))).digest")
    )
    siblings_expr = f"transform(sequence(1, size(digests), {arity}), first -> slice(digests, first, {arity}))"
    for level in range(levels):
        chunks = chunks.selectExpr(
            "* EXCEPT (digests)", f"{siblings_expr} AS runs_{level}"
        )
        chunks = chunks.selectExpr(
            "*",
            f"transform(runs_{level}, run -> sha2(array_join(run, ''), 256)) AS digests",
        )
    stack_args = [
        f"{base_level + level + 1}, chunk * {arity ** (levels - level - 1)}, runs_{level}"
        for level in range(levels)
    ]
    rows = chunks.selectExpr(
        "tree",
        "height",
        f"stack({levels}, {', '.join(stack_args)}) AS (level, first, runs)",
    )
    rows = rows.where("level <= height").selectExpr(
        "* EXCEPT (runs)", "posexplode(runs) AS (number, children)"
    )
    return rows.selectExpr(
        "tree", "height", "level", "first + number AS place", "children"
    )


def _build_trees(
    leaves: DataFrame, height: int, arity: int
) -> tuple[DataFrame, DataFrame]:
    """Build trees from (tree, height, place, digest) leaves. Returns the internal nodes and the (tree, digest) roots.

    Each internal node row lists the ``children`` of the node at index ``place`` on ``level``. Leaves are on level 0.
    """
    levels_per_shuffle = max(len(_powers_below(arity, _NODES_TOGETHER + 1)) - 1, 1)
    parent_exprs = [
        "tree",
        "height",
        "place",
        "sha2(array_join(children, ''), 256) AS digest",
    ]
    stages, nodes = [], leaves
    for base_level in range(0, max(height, 1), levels_per_shuffle):
        stages.append(
            checkpoint_table(
                _build_levels(
                    nodes.where(f"height > {base_level}"),
                    base_level,
                    levels_per_shuffle,
                    arity,
                )
            )
        )
        nodes = (
            stages[-1]
            .where(f"level = {base_level + levels_per_shuffle}")
            .selectExpr(*parent_exprs)
        )
    internal_nodes = reduce(DataFrame.union, stages)
    roots = (
        internal_nodes.where("level = height")
        .selectExpr(*parent_exprs)
        .unionByName(leaves.where("height = 0"))
    )
    return internal_nodes, roots.select("tree", "digest")


def _node_id(level: str, place: str) -> str:
    """Return the SQL expression for a node's ID. A tree's root uses its ID as a leaf of the top tree."""
    local_id = f"struct(tree, {level} AS level, {place} AS place)"
    return f"if({level} < height, {local_id}, struct({_TOP_TREE_ID}L AS tree, 0 AS level, tree AS place))"


def _pointer_jump(
    paths: DataFrame, nodes: SizedTable, max_rows_per_node: int
) -> DataFrame:
    """Extend each row's ``segment`` with that of its ``up`` node, and advance ``up`` to that node's own pointer."""
    targets = replace(
        nodes, df=nodes.df.selectExpr("node AS up", "up AS further", "segment AS rest")
    )
    if nodes.fits_broadcast or max_rows_per_node > _NODES_TOGETHER:
        joined = lookup_join(paths, targets, "up", "left")
    else:
        joined = null_safe_join(paths, targets.df, "up", "left")
    updated_cols = {
        "up": F.col("further"),
        "segment": expr("concat(segment, coalesce(rest, array()))"),
    }
    return joined.withColumns(updated_cols).drop("further", "rest")


def _assign_tree_ids(groups: DataFrame | SizedTable) -> SizedTable:
    """Assign each group a zero-based ``tree`` ID in sort order, with the null group first."""
    groups = groups if isinstance(groups, SizedTable) else materialize(groups)
    groups = replace(groups, df=groups.df.withColumn("named", isnotnull("group")))
    numbered = with_row_number(groups, ["named", "group"])
    return materialize(
        numbered.selectExpr("* EXCEPT (named, position)", "position - 1 AS tree")
    )


class _GroupTrees(NamedTuple):
    """Per-group Merkle trees, without the top tree. ``subroots`` has the columns group, tree, height and subroot."""

    leaves: DataFrame
    families: DataFrame
    subroots: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, fields: list[str], arity: int, key: str, group: str
    ) -> _GroupTrees:
        rows = docs.select(
            column(key).alias("key"),
            column(group).alias("group"),
            leaf_digest(fields).alias("leaf"),
        )
        # A unique tiebreaker lets several tasks share the numbering of a heavily duplicated row.
        rows = materialize(rows.withColumn("repeat", monotonically_increasing_id()))

        height_col = size(
            F.filter(
                lit(_powers_below(arity, 2**63)), lambda power: power < F.count("*")
            )
        )
        trees = _assign_tree_ids(
            rows.reduced(rows.df.groupBy("group").agg(height_col.alias("height")))
        )
        max_height = trees.df.selectExpr("coalesce(max(height), 0)").first()[0]
        numbered = lookup_join(
            with_row_number(rows, ["key", "leaf", "repeat"], "group"), trees, "group"
        )
        leaves = checkpoint_table(
            numbered.selectExpr(
                "key", "leaf", "tree", "height", "position - 1 AS place"
            )
        )

        internal_nodes, roots = _build_trees(
            leaves.selectExpr("tree", "height", "place", "leaf AS digest"),
            max_height,
            arity,
        )
        subroots = trees.df.join(roots, "tree").selectExpr(
            "group", "tree", "height", "digest AS subroot"
        )
        return cls(leaves, internal_nodes, materialize(subroots).df)


def _assemble_manifest(
    trees: _GroupTrees, arity: int, key: str, group: str, fields: list[str]
) -> Manifest:
    """Build the top tree over the group subroots and return the complete manifest."""
    n_trees, max_height = trees.subroots.selectExpr(
        "count(*)", "coalesce(max(height), 0)"
    ).first()
    top_height = len(_powers_below(arity, n_trees))
    leaf_cols = named_exprs(
        tree=f"{_TOP_TREE_ID}L", height=str(top_height), place="tree", digest="subroot"
    )
    top_nodes, top_root = _build_trees(
        trees.subroots.select(*leaf_cols), top_height, arity
    )
    root = top_root.first().digest if n_trees else None
    internal_nodes = trees.families.unionByName(top_nodes)
    return Manifest(
        trees.leaves,
        internal_nodes,
        trees.subroots,
        root,
        max_height + top_height,
        arity,
        key,
        group,
        fields,
    )


@dataclass(frozen=True)
class Manifest:
    """A table's Merkle leaves, internal nodes (``families``) and subroots. ``root`` is ``None`` for an empty table."""

    leaves: DataFrame
    families: DataFrame
    subroots: DataFrame
    root: str | None
    depth: int
    arity: int
    key: str
    group: str
    fields: list[str]

    _TABLES = ("leaves", "families", "subroots")

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The metadata file is written last and serves as the commit marker."""
        for name in self._TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        metadata = {
            name: value
            for name, value in vars(self).items()
            if name not in self._TABLES
        }
        write_text(
            self.leaves.sparkSession, f"{folder}/manifest.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest written to ``folder`` by :meth:`save`."""
        tables = [spark.read.parquet(f"{folder}/{name}") for name in cls._TABLES]
        return cls(*tables, **json.loads(read_text(spark, f"{folder}/manifest.json")))

    def updated(self, docs: DataFrame, withdrawn: DataFrame | None = None) -> Manifest:
        """Return the manifest after upserting the groups in ``docs``. An existing group is replaced in full.

        ``withdrawn`` lists, in the group column, additional groups whose existing rows are deleted; unknown and
        duplicate entries are ignored. The result matches :func:`build_manifest` on the full updated table, but other
        groups keep their digests, so their rows are not read or hashed again. An empty update is a no-op.
        """
        new_trees = _GroupTrees.of(docs, self.fields, self.arity, self.key, self.group)
        stale_groups = new_trees.subroots.select("group")
        if withdrawn is not None:
            stale_groups = stale_groups.union(
                withdrawn.select(column(self.group)).distinct()
            )
        unchanged = null_safe_join(
            self.subroots, stale_groups, "group", "left_anti"
        ).withColumn("is_new", lit(False))
        merged = unchanged.unionByName(
            new_trees.subroots.withColumn("is_new", lit(True))
        )
        subroots = _assign_tree_ids(merged.withColumnRenamed("tree", "earlier"))

        def remap_tree_ids(nodes: DataFrame, condition: str) -> DataFrame:
            id_mapping = replace(
                subroots, df=subroots.df.where(condition).select("earlier", "tree")
            )
            return lookup_join(
                nodes.withColumnRenamed("tree", "earlier"), id_mapping, "earlier"
            ).select(*nodes.columns)

        leaves, internal_nodes = (
            checkpoint_table(
                remap_tree_ids(existing, "NOT is_new").unionByName(
                    remap_tree_ids(incoming, "is_new")
                )
            )
            for existing, incoming in [
                (self.leaves, new_trees.leaves),
                (self.families, new_trees.families),
            ]
        )
        trees = _GroupTrees(
            leaves, internal_nodes, subroots.df.select(*self.subroots.columns)
        )
        return _assemble_manifest(trees, self.arity, self.key, self.group, self.fields)

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff against a previous manifest, returning the number of rows added and removed per group and key.

        A modified row counts as both, and a moved row is removed from one group and added to the other. Null groups
        and keys are treated as ordinary values. Only leaf digests under differing subroots are compared, never texts.
        """
        if (self.key, self.group, self.fields) != (
            previous.key,
            previous.group,
            previous.fields,
        ):
            raise ValueError(
                "only manifests of the same key, group and fields can be compared"
            )

        def get_candidate_leaves(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            changed_trees = null_safe_join(
                manifest.subroots, other.subroots, ["group", "subroot"], "left_anti"
            ).select("tree", "group")
            return lookup_join(manifest.leaves, changed_trees, "tree").selectExpr(
                "group", "key", "leaf", f"{sign} AS gain"
            )

        candidates = (
            get_candidate_leaves(self, previous, 1)
            .union(get_candidate_leaves(previous, self, -1))
            .groupBy("group", "key", "leaf")
        )
        changed = (
            candidates.agg(*named_exprs(gain="sum(gain)"))
            .where("gain != 0")
            .groupBy("group", "key")
        )
        counts = changed.agg(
            *named_exprs(
                added="sum(greatest(gain, 0))", removed="sum(greatest(-gain, 0))"
            )
        )
        return counts.toDF(self.group, self.key, "added", "removed")

    def _proved(self, leaves: DataFrame) -> DataFrame:
        """Add the subroot, root and proof columns to the given leaves."""
        # Sibling digests are shuffled as binary rather than hex, which halves the shuffle size.
        sibling_exprs = [
            "slice(children, 1, number)",
            f"slice(children, number + 2, {self.arity})",
        ]
        step_expr = "struct(unhex(array_join({}, '')) AS before, unhex(array_join({}, '')) AS after)".format(
            *sibling_exprs
        )
        nodes = self.families.selectExpr(
            "*", "explode(sequence(0, size(children) - 1)) AS number"
        ).select(
            *named_exprs(
                node=_node_id("level - 1", f"place * {self.arity} + number"),
                up=_node_id("level", "place"),
            ),
            *named_exprs(segment=f"array({step_expr})"),
        )
        # Each row starts one step below its leaf, so a jump lands it one level below a multiple of the new distance.
        paths = leaves.selectExpr(
            "*", f"{_node_id('0', 'place')} AS up", "array() AS segment"
        )
        distance = 1
        while True:
            targets = materialize(nodes)
            paths = _pointer_jump(paths, targets, self.arity**distance)
            if 2 * distance > self.depth:
                break
            active_nodes = targets.df.where(
                f"node.tree = {_TOP_TREE_ID} OR (node.level + 1) % {2 * distance} = 0"
            )
            nodes = _pointer_jump(active_nodes, targets, self.arity**distance)
            distance = 2 * distance

        proof_expr = "transform(segment, step -> struct(lcase(hex(step.before)) AS before, lcase(hex(step.after)) AS after))"
        paths = lookup_join(paths, self.subroots.select("tree", "subroot"), "tree")
        return paths.withColumns(
            {"root": lit(self.root).cast("string"), "proof": expr(proof_expr)}
        )

    def proofs(self) -> DataFrame:
        """Return one row per leaf with its key, leaf digest, subroot, root and inclusion proof.

        A proof lists, from the leaf level up, the siblings ``before`` and ``after`` the path as concatenated hex.
        """
        return self._proved(self.leaves).select(
            F.col("key").alias(self.key), "leaf", "subroot", "root", "proof"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the table. Returns :meth:`proofs` plus the recomputed ``folded_root`` and ``verified``.

        A manifest row is verified if it appears unchanged in the copy, any number of times. Otherwise its root is
        recomputed from the modified row with the same key (the smallest digest if there are several), or is null if
        there is none. New or modified rows with any other key are appended once per key, unverified and without digests.
        """
        actual = docs.select(
            column(self.key).alias("key"),
            leaf_digest(self.fields).alias("leaf"),
            lit(False),
        )
        combined = (
            self.leaves.selectExpr("key", "leaf", "true AS listed")
            .union(actual)
            .groupBy("key", "leaf")
        )
        combined = combined.agg(
            *named_exprs(lost="bool_and(listed)", new="NOT bool_or(listed)")
        )
        differences = checkpoint_table(combined.where("lost OR new"))
        missing = differences.where("lost")
        unexpected = materialize(
            differences.where("new")
            .groupBy("key")
            .agg(*named_exprs(replacement="min(leaf)"))
        )
        replacements = lookup_join(missing, unexpected, "key", "left").select(
            "leaf", "lost", "replacement"
        )

        rows = self._proved(lookup_join(self.leaves, replacements, "leaf", "left"))
        rows = rows.withColumn(
            "folded_root",
            compute_root_from_proof(
                expr("if(lost, replacement, leaf)"), F.col("proof")
            ),
        )
        unmatched_keys = null_safe_join(
            unexpected.df.select("key"),
            missing.select("key").distinct(),
            "key",
            "left_anti",
        )
        return rows.unionByName(unmatched_keys, allowMissingColumns=True).select(
            F.col("key").alias(self.key),
            *["leaf", "subroot", "root", "proof", "folded_root"],
            *named_exprs(verified="coalesce(folded_root = root, false)"),
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] | None = None,
    arity: int = 3,
    *,
    key: str = "doc_id",
    group: str = "source",
) -> Manifest:
    """Hash the ``fields`` of every row (all columns by default) into a Merkle tree with one subtree per ``group``.

    Each group's leaves are sorted by ``key``. Every ``arity`` consecutive nodes, including a shorter final run, are
    hashed into a parent until one node remains. A single leaf is its own subroot. The subroots, sorted by group, are
    combined into the root in the same way.

    The null group sorts first and null keys sort last. Key ties are broken by digest, and duplicate rows are separate
    leaves, so the root does not depend on row order or partitioning. Null and empty fields hash differently, and
    texts are never truncated. Other columns are ignored regardless of their names. An empty table has no root and no
    proofs.
    """
    fields = list(docs.columns if fields is None else fields)
    if arity < 2 or key not in fields:
        raise ValueError(
            "a manifest needs an arity of at least 2, and its key among its fields"
        )
    return _assemble_manifest(
        _GroupTrees.of(docs, fields, arity, key, group), arity, key, group, fields
    )
