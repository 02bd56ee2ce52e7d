"""Substring deduplication by seed-and-extend: remove passages that occur earlier in the corpus.

1. Documents are partitioned into blocks and their winnowed anchors are counted. Most occur once and are discarded.
2. Repeated anchors are joined as seeds, each with its context words, and extended in both directions
   (:mod:`statlens.llm.seeds`). Seeds that repeat within their block are resolved locally, without a shuffle.
3. The seeds of a hot anchor are salted across several join groups (the ``meeting`` column). The earliest copy of each
   window in each group goes through a second join, keyed by the window itself.
4. Matches are sent back to their block, merged into maximal repeats, and removed from the text.

The texts are shuffled once, and that shuffle is read three times, so checkpoint any nondeterministic input.
A text longer than a block is winnowed and extended one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from statlens.functions.columns import ColumnTypeError, column
from statlens.llm.arrays import (
    bounded_slices,
    assign_buckets,
    distinct_tuples,
    hash_tuples,
    lengths_to_offsets,
    tally,
)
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
from statlens.llm.seeds import (
    SEED_SCHEMA,
    Anchors,
    SeedExtension,
    joined,
    iter_overlapping_chunks,
    winnow,
)
from statlens.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts, as_bytes

BLOCK_BYTES = 4 * 2**20
HOT_ANCHOR_THRESHOLD = 512

_CONTEXT_BATCH_WORDS = 2**20
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: bigint, length: bigint>>"


def _sort_and_tokenize(block: pa.Table) -> tuple[pa.Table, TokenizedTexts]:
    """Sort a block's documents deterministically, so that all tasks agree on the order, and tokenize them."""
    docs = block.sort_by(
        [("key", "ascending"), ("tie", "ascending"), ("text", "ascending")]
    )
    return docs, TokenizedTexts.of(as_bytes(docs["text"]), CASE_SENSITIVE_TABLE)


def _count_anchors(chunks: Iterable[tuple[int, TokenizedTexts, Anchors]]) -> np.ndarray:
    """Return the distinct anchor hashes across the chunks in ascending order, with their counts."""
    first, *rest = (tally(anchors.hashes[None]) for _, _, anchors in chunks)
    return tally(*np.split(np.hstack([first, *rest]), 2)) if rest else first


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``meeting`` so that no join group is split across batches."""
    pending = SEED_SCHEMA.empty_table()
    for batch in filter(len, batches):
        rows = pa.concat_tables([pending, pa.table(batch).cast(SEED_SCHEMA)])
        join_keys = rows["meeting"].to_numpy()
        last_group_start = np.searchsorted(join_keys, join_keys[-1])
        yield rows[:last_group_start]
        pending = rows[last_group_start:]
    yield pending


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side functions for each stage of the deduplication."""

    min_words: int
    anchor_words: int
    crowd: int
    exchange: Exchange
    words_at_once: int

    def _anchored(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, TokenizedTexts, Anchors]]:
        for chunk_start, chunk in iter_overlapping_chunks(
            words, self.min_words, self.words_at_once
        ):
            yield chunk_start, chunk, winnow(chunk, self.min_words, self.anchor_words)

    def ask(self, block: pa.Table) -> pa.Table:
        """Build the requests for the global counts of a block's anchors."""
        counts = _count_anchors(
            self._anchored(
                TokenizedTexts.of(as_bytes(block["text"]), CASE_SENSITIVE_TABLE)
            )
        )
        return packets_to_table(
            [
                self.exchange.ask(
                    get_block_id(block),
                    assign_buckets(counts[0], self.exchange.blocks),
                    counts,
                    0,
                )
            ]
        )

    def answer(self, packets: pa.Table) -> pa.Table:
        """Respond to each block with the global counts of its anchors."""
        requests = unpack_packets(packets)
        _, anchor_idx = distinct_tuples(requests[:1])
        return self.exchange.answer(
            get_block_id(packets),
            requests,
            np.bincount(anchor_idx, requests[1])[anchor_idx],
        )

    def sow(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the seeds for a block's repeated anchors, along with the matches that can be resolved locally."""
        if not len(responses):
            return SEED_SCHEMA.empty_table()
        docs, words = _sort_and_tokenize(block)
        # A multi-chunk block is winnowed twice, so that only one chunk's anchors are in memory at a time.
        cached = (
            list(self._anchored(words))
            if len(words.starts) <= self.words_at_once
            else None
        )
        block_hashes = _count_anchors(cached or self._anchored(words))[0]
        tables = [SEED_SCHEMA.empty_table()]
        global_counts = align_responses(
            assign_buckets(block_hashes, self.exchange.blocks), responses
        )
        for chunk_start, chunk, anchors in cached or self._anchored(words):
            (chunk_hashes,), anchor_idx = distinct_tuples(anchors.hashes[None])
            totals = global_counts[np.searchsorted(block_hashes, chunk_hashes)][
                anchor_idx
            ]
            is_local_repeat = np.bincount(anchor_idx)[anchor_idx] > 1
            strings = chunk.strings()
            repeated = np.flatnonzero(totals > 1)
            offsets = words.offsets - chunk_start
            for batch_slice in bounded_slices(
                anchors.windows[repeated] + self.min_words, _CONTEXT_BATCH_WORDS
            ):
                idx = repeated[batch_slice]
                seeds = self._seeds(
                    docs,
                    offsets,
                    strings,
                    Anchors(*[field[idx] for field in anchors]),
                    totals[idx],
                )
                local = SeedExtension.of(
                    seeds.filter(is_local_repeat[idx]), self.min_words
                )
                tables += [
                    seeds.filter(~is_local_repeat[idx]),
                    local.open_seeds(),
                    local.findings(),
                ]
        return pa.concat_tables(tables)

    def _seeds(
        self,
        docs: pa.Table,
        offsets: np.ndarray,
        strings: pa.Array,
        anchors: Anchors,
        totals: np.ndarray,
    ) -> pa.Table:
        """Build the seed rows. ``offsets`` holds each document's start, relative to the chunk's ``strings``."""
        row = np.searchsorted(offsets, anchors.firsts, "right") - 1
        # Cap the salt count at the square root; more salts would only move the skew to the second join.
        num_salts = np.ceil(np.minimum(totals / self.crowd, np.sqrt(totals))).astype(
            np.uint64
        )
        salt = (
            hash_tuples(
                build_records(anchors.hashes, get_block_id(docs), anchors.places[0]),
                len(row),
            )
            % num_salts
        )
        fields = {
            "meeting": (anchors.hashes + salt).view(np.int64),
            "salted": num_salts > 1,
            **{name: docs[name].take(row) for name in ("key", "tie", "block")},
            "row": row,
            "start": anchors.firsts - offsets[row],
            "windows": anchors.windows,
            "anchor": anchors.places - anchors.firsts,
            "context": joined(
                strings, anchors.firsts, anchors.windows + self.min_words - 1
            ),
        }
        return pa.table(fields).cast(SEED_SCHEMA)

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend the seeds in each join group, yielding matches and the windows that need a second join."""
        for rows in _rebatch_by_group(batches):
            extension = SeedExtension.of(
                rows.filter(rows["context"].is_valid()), self.min_words
            )
            parts = [
                rows.filter(rows["context"].is_null()),
                extension.findings(),
                extension.open_windows(),
            ]
            yield from pa.concat_tables(parts).to_batches()

    def cut(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge the matches into maximal spans and remove those from the block's documents."""
        docs, words = _sort_and_tokenize(block)
        matches = matches.sort_by([("row", "ascending"), ("start", "ascending")])
        row, start, windows = (
            matches[name].to_numpy() for name in ("row", "start", "windows")
        )
        first = words.offsets[row] + start
        end = np.maximum.accumulate(first + windows + self.min_words - 1)
        is_span_start = np.diff(row, prepend=-1) > 0
        is_span_start[1:] |= first[1:] > end[:-1]
        row = row[is_span_start]
        first = first[is_span_start]
        end = end[np.roll(is_span_start, -1)]

        spans = pa.StructArray.from_arrays(
            [first - words.offsets[row], end - first], ["start", "length"]
        )
        result_columns = {
            "text": _remove_word_spans(docs["text"], words, row, first, end),
            "n_words": words.counts,
            "n_removed": np.bincount(row, end - first, len(docs)).astype(np.int64),
            "repeats": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row, minlength=len(docs))), spans
            ),
        }
        return pa.table(
            {
                name: docs[name]
                for name in docs.column_names
                if name.startswith("column_")
            }
            | result_columns
        )


def _remove_word_spans(
    texts: pa.ChunkedArray,
    words: TokenizedTexts,
    row: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
) -> pa.Array:
    """Remove each word span ``[first, end)`` and its trailing whitespace from the texts."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    text_offsets = (
        lengths_to_offsets([len(content or b"") + 1 for content in contents]) + 1
    )
    byte_starts, byte_ends = (
        np.append(words.starts, len(words.data))[pos] - text_offsets[row]
        for pos in (first, end)
    )
    affected_rows, splits = np.unique(row, return_index=True)
    for i, span_starts, span_ends in zip(
        affected_rows,
        np.split(byte_starts, splits[1:]),
        np.split(byte_ends, splits[1:]),
    ):
        contents[i] = b"".join(
            contents[i][a:b] for a, b in zip([0, *span_ends], [*span_starts, None])
        )
    return pa.array(contents, pa.binary()).view(pa.string())


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    anchor_words: int = 8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Words are delimited by ASCII whitespace and compared exactly. Earlier means a lower ``key``, which must be an
    integer column, or an earlier position in the same text. The first occurrence of a passage is therefore kept, and
    duplicates are detected on the input, not on the deduplicated output. The result does not depend on
    ``anchor_words``, ``block_bytes`` or ``crowd``, the seed count above which an anchor is salted.

    Every row is returned with its columns, the deduplicated text, n_words, n_removed, and ``repeats``: the maximal
    removed spans as (start, length) in words, zero-based. Input columns with those names are replaced. Null keys sort
    last, and ties are broken by the CRC-32 of the text; among duplicate rows, one is treated as the first. Null, empty
    and short texts are unchanged, long texts are never truncated, and an empty input gives an empty result.
    """
    if not 1 <= anchor_words <= min_words or min(block_bytes, crowd) < 1:
        raise ValueError(
            "anchor_words must lie between 1 and min_words, and block_bytes and crowd must be positive"
        )
    if not isinstance(docs.schema[key].dataType, IntegralType):
        raise ColumnTypeError(f"{key} must hold whole numbers")
    text_col = column(text).cast("string")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    input_columns = [
        name for name in docs.columns if name.lower() not in result_schema.names[1:]
    ]
    aliases = {
        name: f"column_{i}" for i, name in enumerate(input_columns) if name != text
    }
    estimated_bytes = (
        docs.agg(F.sum(coalesce(octet_length(text_col), lit(0)) + 16)).first()[0] or 0
    )
    exchange = Exchange.sized(docs.sparkSession, estimated_bytes, block_bytes)
    stages = _DedupStages(
        min_words,
        anchor_words,
        crowd,
        exchange,
        words_at_once=max(block_bytes // 4, min_words),
    )
    seed_schema = from_arrow_schema(SEED_SCHEMA)

    rows = docs.select(
        *[column(name).alias(alias) for name, alias in aliases.items()],
        column(key).cast("bigint").alias("key"),
        crc32(text_col).alias("tie"),
        text_col.alias("text"),
    )

    def group_by_block() -> GroupedData:
        # Hash the input partition ID too, so that a heavily duplicated row is also spread across blocks.
        block = pmod(
            xxhash64("key", "tie", spark_partition_id()), exchange.blocks
        ).cast("int")
        return with_round_robin_key(
            rows.toDF(*rows.columns).withColumn("block", block)
        ).groupBy("turn")

    requests = group_by_block().applyInArrow(
        lambda block: stages.ask(block), PACKET_SCHEMA
    )
    responses = exchange.delivered(requests).applyInArrow(
        lambda packets: stages.answer(packets), PACKET_SCHEMA
    )
    seeds = (
        group_by_block()
        .cogroup(exchange.delivered(responses))
        .applyInArrow(lambda a, b: stages.sow(a, b), seed_schema)
    )
    for join_key in (
        col("meeting"),
        expr("if(context IS NULL, xxhash64(block, row, start), xxhash64(context))"),
    ):
        shuffled = (
            seeds.withColumn("meeting", join_key)
            .repartition("meeting")
            .sortWithinPartitions("meeting")
        )
        seeds = shuffled.mapInArrow(stages.extend, seed_schema)

    matches = with_round_robin_key(
        seeds.select("block", "row", "start", "windows")
    ).groupBy("turn")
    output_schema = StructType([*rows.schema[: len(aliases)], *result_schema])
    deduplicated = (
        group_by_block()
        .cogroup(matches)
        .applyInArrow(lambda a, b: stages.cut(a, b), output_schema)
    )
    return deduplicated.select(
        *[col(aliases.get(name, "text")).alias(name) for name in input_columns],
        *result_schema.names[1:],
    )
