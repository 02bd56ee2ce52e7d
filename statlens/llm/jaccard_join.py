"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose contains every pairwise overlap. Nearly all of that
product is pruned using bounds derived from the set sizes and the threshold t. None of the steps can drop a true match:

1. Identical sets are deduplicated into one row, so a group of exact duplicates costs no more than one document.
2. A row x is dropped if more than (1 - t)|x| of its shingles occur in no other row.
3. The shingles of each remaining row are sorted by ascending frequency. If two rows match, their first few shared
   shingles appear early in both; those leading shingles form a row's prefix.
4. Likely neighbours are grouped, and the overlaps between the groups' prefixes are counted. A tile of the product is
   computed only where that count reaches the bound and the set sizes allow a match.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from statlens.functions.columns import column, named_exprs
from statlens.llm.arrays import (
    assign_buckets,
    distinct_tuples,
    lengths_to_segment_ids,
    concat_ranges,
    stable_argsort,
    tally,
)
from statlens.llm.components import connected_components
from statlens.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    packets_to_table,
    get_block_id,
    align_responses,
    unpack_packets,
    build_records,
    with_round_robin_key,
)
from statlens.llm.incidence import ShingleSets
from statlens.llm.tables import nest_input_columns, deduplicate_by_key, checkpoint_table
from statlens.llm.tiles import BlockingConfig, TiledProduct
from statlens.llm.words import as_bytes, apply_text_udf, rebatch_by_text_size
from statlens.operators.joins import lookup_join, salted_join


def _row_key(key: Column, text: Column) -> Column:
    """Hash the key and text to distinguish rows with duplicate or null ids."""
    return xxhash64(key, text.cast("string"))


def _assign_set_ids(texts: DataFrame, width: int) -> DataFrame:
    """Map each document to its shingle set, returning key, row_key, set_id and size."""

    def summarise_sets(batch: list[bytes]) -> pa.Array:
        shingle_sets = ShingleSets.of_texts(batch, width)
        return pa.StructArray.from_arrays(
            [shingle_sets.ids(), shingle_sets.sizes], ["set_id", "size"]
        )

    summary = apply_text_udf(
        summarise_sets, "struct<set_id: bigint, size: bigint>", "text"
    ).alias("summary")
    return checkpoint_table(
        texts.select("key", "row_key", summary).select("key", "row_key", "summary.*")
    )


def _count_unique_shingles(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    num_entries: int,
    blocking: BlockingConfig,
) -> DataFrame:
    """Return ``private`` for each set_id: a lower bound on the number of its shingles found in no other document.

    The filter only needs a lower bound, so only part of the shingle hash range is counted. That part is large enough to
    prune a row in which two fifths of the shingles are unique. Rows that are not pruned go on to the exact steps.
    """
    sample_fraction = min(max((1 - threshold) * Fraction(5, 2), Fraction(1, 16)), 1)
    max_hash = np.uint64(int(sample_fraction * (2**64 - 1)))
    exchange = Exchange.sized(
        texts.sparkSession, num_entries * sample_fraction, blocking.entries
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 6 * blocking.entries):
            shingle_sets = ShingleSets.of_texts(as_bytes(batch["text"]), width)
            is_sampled = shingle_sets.shingles <= max_hash
            shingles = shingle_sets.shingles[is_sampled]
            set_ids = np.repeat(shingle_sets.ids(), shingle_sets.sizes)[is_sampled]
            # Emit a shingle that repeats within the batch only once, with set id 0, to avoid hot keys in the shuffle.
            codes, distinct_shingles = pd.factorize(shingles)
            set_id_by_shingle = np.zeros(len(distinct_shingles), np.int64)
            set_id_by_shingle[codes] = set_ids
            yield exchange.send(
                assign_buckets(distinct_shingles, exchange.blocks),
                build_records(
                    distinct_shingles, set_id_by_shingle * (np.bincount(codes) == 1)
                ),
            )

    def count_unique_in_block(packets: pa.Table) -> pa.Table:
        shingles, set_ids = unpack_packets(packets)
        counts = tally(
            set_ids[
                None,
                ~pd.Series(shingles).duplicated(keep=False).to_numpy() & (set_ids != 0),
            ]
        )
        return packets_to_table(
            [exchange.send(assign_buckets(counts[0], exchange.blocks), counts)]
        )

    def sum_partial_counts(packets: pa.Table) -> pa.Table:
        counts = unpack_packets(packets)
        return pa.table(
            list(tally(counts[:1], counts[1:]).view(np.int64)), ["set_id", "private"]
        )

    postings = texts.select("text").mapInArrow(emit_postings, PACKET_SCHEMA)
    partial_counts = exchange.delivered(postings).applyInArrow(
        count_unique_in_block, PACKET_SCHEMA
    )
    return exchange.delivered(partial_counts).applyInArrow(
        sum_partial_counts, "set_id bigint, private bigint"
    )


def _build_incidence_matrix(
    texts: DataFrame,
    doc_sets: DataFrame,
    width: int,
    threshold: Fraction,
    blocking: BlockingConfig,
) -> DataFrame:
    """Return one row (set_id, copies, size, shingles) for each distinct set that could have a match."""
    num_entries = doc_sets.agg(F.sum("size")).first()[0] or 0
    sets = doc_sets.where("size > 0").groupBy("set_id")
    sets = sets.agg(
        *named_exprs(copies="count(*)", size="min(size)", row_key="min(row_key)")
    )
    sets = sets.join(
        _count_unique_shingles(texts, width, threshold, num_entries, blocking),
        "set_id",
        "left",
    )
    is_candidate = f"(size - coalesce(private, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    candidates = lookup_join(
        texts.select("row_key", "text"),
        checkpoint_table(sets.where(is_candidate).drop("private")),
        "row_key",
    )
    shingles = apply_text_udf(
        lambda batch: ShingleSets.of_texts(batch, width).as_bytes(), "binary", "text"
    ).alias("shingles")
    return checkpoint_table(
        deduplicate_by_key(candidates, "row_key", doc_sets).select(
            "set_id", "copies", "size", shingles
        )
    )


def _build_prefix_index(
    matrix: DataFrame, threshold: Fraction, blocking: BlockingConfig
) -> DataFrame:
    """Index the prefix shingles that also occur in another row, returning shingle, set_id, size, need and reach.

    A row's prefix is long enough to contain the first ``need`` shingles it shares with any matching row. ``reach`` is
    the size of the largest set the row can match if this shingle is one of those.
    """
    exchange = Exchange.sized(
        matrix.sparkSession, matrix.agg(F.sum("size")).first()[0] or 0, blocking.entries
    )
    numerator = threshold.numerator
    denominator = threshold.denominator

    def request_frequencies(group: pa.Table) -> pa.Table:
        counts = tally(
            ShingleSets.of_bytes(group["shingles"].to_pylist()).shingles[None]
        )
        return packets_to_table(
            [
                exchange.ask(
                    get_block_id(group),
                    assign_buckets(counts[0], exchange.blocks),
                    counts,
                    0,
                )
            ]
        )

    def aggregate_frequencies(packets: pa.Table) -> pa.Table:
        requests = unpack_packets(packets)
        codes = pd.factorize(requests[0])[0]
        return exchange.answer(
            get_block_id(packets), requests, np.bincount(codes, requests[1])[codes]
        )

    def extract_prefixes(group: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of_bytes(group["shingles"].to_pylist())
        (distinct_shingles,), inverse = distinct_tuples(shingle_sets.shingles[None])
        frequency = align_responses(
            assign_buckets(distinct_shingles, exchange.blocks), responses
        ).view(np.int64)[inverse]
        row_ids = lengths_to_segment_ids(shingle_sets.sizes)
        rarest_first = stable_argsort(row_ids * (frequency.max() + 1) + frequency)
        size = shingle_sets.sizes[row_ids]
        min_prefix_overlap = 1 + size * min(denominator - numerator, numerator) // (
            2 * denominator
        )
        max_overlap = np.minimum(
            size - concat_ranges(0, shingle_sets.sizes) + min_prefix_overlap - 1, size
        )
        is_indexed = (max_overlap * denominator >= size * numerator) & (
            frequency[rarest_first] > 1
        )
        max_match_size = (
            max_overlap[is_indexed] * (numerator + denominator) // numerator
            - size[is_indexed]
        )
        prefix_shingles = shingle_sets.shingles[rarest_first[is_indexed]].view(np.int64)
        values = [
            prefix_shingles,
            group["set_id"].take(row_ids[is_indexed]),
            size[is_indexed],
            min_prefix_overlap[is_indexed],
            max_match_size,
        ]
        return pa.table(values, ["shingle", "set_id", "size", "need", "reach"])

    def group_by_block() -> GroupedData:
        rows = matrix.select(
            pmod("set_id", exchange.blocks).alias("block"), "set_id", "shingles"
        )
        return with_round_robin_key(rows).groupBy("turn")

    requests = group_by_block().applyInArrow(request_frequencies, PACKET_SCHEMA)
    responses = exchange.delivered(
        exchange.delivered(requests).applyInArrow(aggregate_frequencies, PACKET_SCHEMA)
    )
    schema = "shingle bigint, set_id bigint, size bigint, need bigint, reach bigint"
    return checkpoint_table(
        group_by_block().cogroup(responses).applyInArrow(extract_prefixes, schema)
    )


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    key: str,
    text: str,
    blocking: BlockingConfig,
    count_links: bool,
) -> DataFrame:
    """Return key, row_key, size, n_links and root for each input row.

    ``root`` identifies the row's connected component and is null if the text has no words. If ``count_links`` is
    false, n_links only indicates whether the row has any links.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = max(
        Fraction(threshold).limit_denominator(10**6), Fraction(1, 10**6)
    )

    texts = docs.select(
        column(key).alias("key"), column(text).cast("string").alias("text")
    )
    texts = texts.withColumn("row_key", _row_key(col("key"), col("text")))
    doc_sets = _assign_set_ids(texts, width)
    matrix = _build_incidence_matrix(texts, doc_sets, width, min_similarity, blocking)
    product = TiledProduct(
        matrix,
        _build_prefix_index(matrix, min_similarity, blocking),
        min_similarity,
        blocking,
    )
    edges = product.links() if count_links else product.connections()

    # A document links to its exact duplicates but not to itself. A component's root is its smallest set_id.
    duplicate_edges = doc_sets.where("size > 0").selectExpr(
        "set_id", "set_id AS root", "1L AS links"
    )
    roots = connected_components(edges.select("set_id", "root")).withColumn(
        "links", lit(0)
    )
    sets = duplicate_edges.union(edges).union(roots).groupBy("set_id")
    sets = sets.agg(*named_exprs(root="min(root)", n_links="sum(links) - 1"))
    return checkpoint_table(
        salted_join(doc_sets, sets, "set_id", "left")
        .fillna({"n_links": 0})
        .drop("set_id")
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle set contains the distinct sequences of
    ``width`` consecutive words, or the whole text if it is shorter. Returns one row per input row: ``key``, n_shingles,
    component_id (the smallest key in the row's connected component, including its own) and n_links (the number of
    other rows it links to directly).

    Duplicate rows link to each other. Null and empty texts have no links. Null keys are ignored when choosing the
    component id, so it is null only if every key in the component is null. The threshold is inclusive. Texts are never
    truncated. Other columns are ignored, and empty input produces empty output.

    Counting the links in a cluster of n distinct near-duplicates takes O(n^2) work, split across tiles of bounded
    size. If ``count_links`` is false, the n_links column is omitted and such a cluster takes O(n) work. The components
    are the same either way.
    """
    components = _assign_components(
        docs, width, threshold, key, text, blocking, count_links
    )
    min_keys = (
        components.where("n_links > 0").groupBy("root").agg(F.min("key").alias("least"))
    )
    joined = salted_join(components, min_keys, "root", "left").select(
        col("key").alias(key),
        *named_exprs(n_shingles="size", component_id="coalesce(least, key)"),
        "n_links",
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` component, with all its columns unchanged.

    The row with the smallest key is kept; null keys sort last, and ties are broken by a hash of the text. Among rows
    with the same key and text, an arbitrary one is kept. Texts without words have no links, so they are all kept.
    Links are not counted, so a densely connected cluster of near-duplicates takes work linear in its size.
    """
    linked = _assign_components(
        docs, width, threshold, key, text, blocking, count_links=False
    ).where("n_links > 0")
    representatives = linked.groupBy("root").agg(
        *named_exprs(winner="min_by(row_key, struct(key IS NULL, key, row_key))")
    )
    keys_to_drop = (
        salted_join(linked, representatives, "root")
        .where("row_key != winner")
        .select("row_key")
        .distinct()
    )
    rows = nest_input_columns(docs, row_key=_row_key(column(key), column(text)))
    return deduplicate_by_key(
        lookup_join(rows, keys_to_drop, "row_key", "left_anti"), "row_key", linked
    ).select("row.*")
