"""Tile selection and multiplication for the Jaccard join's matrix product.

Matrix rows are grouped with their likely neighbours, and each group is split into blocks of bounded size. A tile is
the product of two blocks. It emits a spanning forest and a link count per row, never the matching pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, pmod, struct, xxhash64

from statlens.functions.columns import named_exprs
from statlens.llm.components import connected_components, find_local_roots
from statlens.llm.incidence import ShingleSets, count_shared_shingles
from statlens.llm.tables import checkpoint_table
from statlens.operators.joins import lookup_join, salted_join
from statlens.session import get_shuffle_partitions

# Rows are grouped if they share _VOTES prefix shingles, or a single one that occurs in at least _POPULAR rows.
_VOTES, _POPULAR = 6, 64


@dataclass(frozen=True)
class BlockingConfig:
    """Limits on how much data a task processes at a time. They do not affect the result."""

    entries: int = 2**20  # matrix entries processed at a time when counting columns
    tile_rows: int = 1024
    tile_entries: int = 2**18
    crowd_blocks: int = (
        8  # groups with more blocks than this are connected first when link counts are not needed
    )


def _compute_tile_links(
    left: list[dict], right: list[dict] | None, threshold: Fraction
) -> np.ndarray:
    """Return the set ID, lowest connected set ID in the tile, and number of linked copies for each linked row."""
    ids, copies = np.array(
        [(row["set_id"], row["copies"]) for row in left + (right or [])]
    ).T
    left_sets, right_sets = (
        ShingleSets.of_bytes([row["shingles"] for row in block])
        for block in (left, right or left)
    )
    overlap = count_shared_shingles(left_sets, right_sets)
    linked = (
        overlap * threshold.denominator
        >= (left_sets.sizes[:, None] + right_sets.sizes - overlap) * threshold.numerator
    )
    src, dst = np.nonzero(linked if right else np.triu(linked, 1))
    dst += len(left) if right else 0
    links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    sorted_ids, rank = np.unique(ids, return_inverse=True)
    root = sorted_ids[find_local_roots(len(ids), rank[src], rank[dst])[rank]]
    return np.stack([ids, root, links.astype(np.int64)])[:, links > 0]


@dataclass(frozen=True)
class TiledProduct:
    """The product of ``matrix`` (set_id, copies, shingles) and its transpose, pruned by ``threshold``.

    ``prefixes`` has the columns (shingle, set_id, size, need, reach). Two sets can be linked only if they share at
    least the smaller ``need`` of prefix shingles, and neither set's ``size`` exceeds the other's ``reach``.
    """

    matrix: DataFrame
    prefixes: DataFrame
    threshold: Fraction
    blocking: BlockingConfig

    def _neighbourhoods(self) -> DataFrame:
        """Group likely neighbours, returning (set_id, size, group, connected).

        Each prefix shingle votes for the lowest set ID that contains it. Sharing one or two rare shingles is treated
        as coincidence, since grouping on those would only make the groups larger.
        """
        shingle_stats = self.prefixes.groupBy("shingle").agg(
            *named_exprs(lowest="min(set_id)", rows="count(*)")
        )
        votes = salted_join(
            self.prefixes.drop("reach"), shingle_stats.where("rows > 1"), "shingle"
        )
        has_support = (
            f"count(*) >= least(min(need), {_VOTES}) OR max(rows) >= {_POPULAR}"
        )
        candidates = votes.groupBy("set_id", "size", "lowest").agg(
            *named_exprs(convincing=has_support)
        )
        group = "min(if(convincing, lowest, set_id))"
        return candidates.groupBy("set_id", "size").agg(
            *named_exprs(group=group, connected="false")
        )

    def _in_blocks(self, grouped: DataFrame) -> DataFrame:
        """Split groups into blocks, adding ``parts`` (block count), ``part`` (block index) and ``block`` (block ID)."""
        grouped = checkpoint_table(grouped)
        parts = f"ceil(greatest(count(*) / {self.blocking.tile_rows}, sum(size) / {self.blocking.tile_entries}))"
        large_groups = (
            grouped.groupBy("group").agg(*named_exprs(parts=parts)).where("parts > 1")
        )
        assignments = lookup_join(grouped, large_groups, "group", "left").fillna(
            {"parts": 1}
        )
        return assignments.withColumn("part", pmod("set_id", "parts")).withColumn(
            "block", xxhash64("group", "part")
        )

    def _possible_tiles(self, assignments: DataFrame) -> DataFrame:
        """Return the pairs of distinct blocks that may contain a link, except those within a connected group."""
        group_shingles = self.prefixes.join(assignments.drop("size"), "set_id").groupBy(
            "shingle", "group", "parts", "connected"
        )
        group_shingles = group_shingles.agg(
            *named_exprs(size="min(size)", need="min(need)", reach="max(reach)")
        )
        left, right = (
            group_shingles.select("shingle", struct("*").alias(side)) for side in "ab"
        )
        pair_filter = "a.group < b.group OR (a.group = b.group AND a.parts > 1 AND NOT a.connected)"
        matches = (
            left.join(right, "shingle")
            .where(pair_filter)
            .where("a.size <= b.reach AND b.size <= a.reach")
        )
        has_min_overlap = expr("count(*) >= min(least(a.need, b.need))")
        overlaps = matches.groupBy("a.group", "a.parts", "b.group", "b.parts").agg(
            has_min_overlap
        )
        group_pairs = overlaps.toDF("a", "m", "b", "n", "enough").where("enough")
        strips = group_pairs.selectExpr(
            "*", "explode(sequence(0, m - 1)) AS i"
        ).repartition("a", "b", "i")
        tiles = strips.selectExpr("*", "explode(sequence(0, n - 1)) AS j").where(
            "a < b OR i < j"
        )
        return tiles.selectExpr(
            "xxhash64(a, i) AS left_block", "xxhash64(b, j) AS right_block"
        )

    def _multiplied(self, assignments: DataFrame, tiles: DataFrame) -> DataFrame:
        """Compute (set_id, root, links) for the given tiles and for each block's diagonal tile."""
        threshold = self.threshold

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                results = [
                    _compute_tile_links(left.as_py(), right.as_py(), threshold)
                    for left, right in zip(*batch.columns)
                ]
                yield pa.record_batch(
                    list(np.hstack(results)), ["set_id", "root", "links"]
                )

        block_rows = collect_list(struct("set_id", "copies", "shingles"))
        blocks = checkpoint_table(
            self.matrix.join(assignments, "set_id").groupBy("block").agg(block_rows)
        )
        left = blocks.toDF("left_block", "left")
        right = blocks.toDF("right_block", "right")
        pairs = salted_join(
            salted_join(checkpoint_table(tiles), left, "left_block"),
            right,
            "right_block",
        )
        pairs = pairs.repartition(
            get_shuffle_partitions(assignments.sparkSession),
            "left_block",
            "right_block",
        )
        pairs = pairs.unionByName(
            left.where("size(left) > 1"), allowMissingColumns=True
        ).select("left", "right")
        return checkpoint_table(
            pairs.mapInArrow(multiply_tiles, "set_id bigint, root bigint, links bigint")
        )

    def links(self) -> DataFrame:
        """Return (set_id, root, links) rows: each connects a set to a root, and a set's ``links`` sum to its total."""
        assignments = self._in_blocks(self._neighbourhoods())
        return self._multiplied(assignments, self._possible_tiles(assignments))

    def connections(self) -> DataFrame:
        """Return the same components as :meth:`links` without exact counts, skipping most tiles in large groups.

        Each block of a large group is first multiplied only with that group's first block. Any large component found
        this way becomes a connected group that needs no further internal tiles, so n near-duplicates cost O(n) work.
        """
        assignments = self._in_blocks(self._neighbourhoods())
        large_groups = assignments.where(col("parts") > self.blocking.crowd_blocks)
        if not large_groups.count():
            return self._multiplied(assignments, self._possible_tiles(assignments))
        star_tiles = large_groups.where("part > 0").selectExpr(
            "xxhash64(group, 0L) AS left_block", "block AS right_block"
        )
        initial_links = self._multiplied(large_groups, star_tiles.distinct())

        roots = connected_components(initial_links.select("set_id", "root"))
        large_components = (
            roots.groupBy("root")
            .count()
            .where(col("count") >= self.blocking.crowd_blocks)
            .select("root")
        )
        roots = (
            salted_join(roots, large_components, "root")
            .union(large_components.select("root", "root"))
            .toDF("set_id", "root")
        )
        regrouped = assignments.join(roots, "set_id", "left").selectExpr(
            "set_id",
            "size",
            "if(root IS NULL, group, xxhash64(root)) AS group",
            "root IS NOT NULL AS connected",
        )
        assignments = self._in_blocks(regrouped)
        return initial_links.union(
            self._multiplied(assignments, self._possible_tiles(assignments))
        )
