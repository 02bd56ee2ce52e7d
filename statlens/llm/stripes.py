"""N-gram counting with the stripes pattern: each prefix maps to the counts of the words that follow it.

Each task builds the stripes of its texts and hash-partitions them into blocks by prefix, where stripes with the same
prefix are summed element-wise. The stripes for one block are shuffled as a single compressed packet, since most have
one entry and a row per stripe would be mostly overhead. A skewed prefix, one with very many distinct next words, is
salted by the next word. Hashes are used only for partitioning; words and prefixes are compared by value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    octet_length,
    spark_partition_id,
)

from statlens.llm.arrays import (
    assign_buckets,
    distinct_tuples,
    lengths_to_offsets,
    stable_argsort,
    is_run_start,
    tally,
)
from statlens.llm.exchange import Exchange, build_records
from statlens.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    as_bytes,
    hash_strings,
    rebatch_by_text_size,
)
from statlens.session import get_shuffle_partitions

CHUNK_BYTES = 4 * 2**20

# The end-of-segment marker is counted as a word, so that a stripe's counts sum to the frequency of its prefix.
_SEGMENT_END = b"."
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEPARATOR_TABLE = bytes.maketrans(
    b"\t" + _SEGMENT_DELIMITERS, b" " + _SEGMENT_END * len(_SEGMENT_DELIMITERS)
)
_SPACE, _NEWLINE = (
    pa.scalar(separator, pa.large_binary()) for separator in (b" ", b"\n")
)

_PACKET_SCHEMA = "address int, prefixes binary, blocks binary, widths binary, words binary, counts binary"
# Skew detection: the sample fraction, the maximum number of skewed prefixes, and their maximum length in bytes.
_PROBED = 1 / 64
_MOST_WIDE = 2**16
_LONGEST_WIDE = 256


@dataclass(frozen=True)
class _Stripes:
    """Columnar stripes. Each entry is (block, prefix, word, count), with prefix and word dictionary-encoded."""

    prefixes: pa.Array
    words: pa.Array
    entries: np.ndarray

    @classmethod
    def of_texts(
        cls, texts: list[bytes], max_prefix_words: int, lookahead_words: int = 0
    ) -> _Stripes:
        """Build stripes from texts that each start with a group label and end with an end-of-segment marker.

        The last ``lookahead_words`` words can extend an n-gram but never start one.
        """
        tokens = TokenizedTexts.of(texts, LOWERCASE_TABLE)
        words, codes = _dictionary_encode(tokens.strings())
        label_pos = tokens.offsets[:-1]
        is_word = codes != words.index(_SEGMENT_END).as_py()
        is_word[label_pos] = False
        next_pos = np.flatnonzero(is_word[: len(codes) - lookahead_words])
        prefix = np.repeat(codes[label_pos], tokens.counts)[next_pos]
        levels = [words]
        entries = []
        while True:
            (parent, word), entry = distinct_tuples(
                build_records(prefix, codes[next_pos])
            )
            entries.append(
                build_records(
                    0, parent + sum(map(len, levels[:-1])), word, np.bincount(entry)
                )
            )
            if len(levels) > max_prefix_words:
                return cls(
                    pa.concat_arrays(levels), words, np.hstack(entries).view(np.int64)
                )
            # The n-grams at this level become the prefixes of the next level.
            levels.append(
                pc.binary_join_element_wise(
                    levels[-1].take(parent), words.take(word), _SPACE
                )
            )
            can_extend = is_word[next_pos]
            prefix = entry[can_extend]
            next_pos = next_pos[can_extend] + 1

    @classmethod
    def of_parcels(cls, packets: pa.Table) -> _Stripes:
        """Deserialize stripes from packets without merging them."""
        decompress = zstandard.ZstdDecompressor().decompress

        def decode_strings(name: str) -> tuple[pa.Array, np.ndarray]:
            lines = b"\n".join(map(decompress, packets[name].to_pylist()))
            return _dictionary_encode(
                pc.split_pattern(pa.array([lines], pa.large_binary()), "\n").values
            )

        def decode_ints(name: str) -> np.ndarray:
            return np.frombuffer(
                b"".join(map(decompress, packets[name].to_pylist())), np.int64
            )

        (prefixes, prefix), (words, word), widths = (
            decode_strings("prefixes"),
            decode_strings("words"),
            decode_ints("widths"),
        )
        entries = [
            np.repeat(decode_ints("blocks"), widths),
            np.repeat(prefix, widths),
            word,
            decode_ints("counts"),
        ]
        return cls(prefixes, words, np.stack(entries))

    def deal(self, blocks: int, skewed: pa.Table) -> None:
        """Assign stripes to blocks in place. A ``skewed`` prefix is salted across ``parts`` consecutive blocks."""
        block, prefix, word, _ = self.entries
        parts = (
            skewed["parts"]
            .take(pc.index_in(self.prefixes, skewed["prefix"]))
            .fill_null(1)
            .to_numpy()
        )
        base, salt = (
            assign_buckets(hash_strings(strings), blocks)
            for strings in (self.prefixes, self.words)
        )
        block[:] = (base[prefix] + salt[word] % parts[prefix]) % blocks

    def merged(self) -> _Stripes:
        """Sum the counts for each (block, prefix, word)."""
        entries = self.entries.view(np.uint64)
        return replace(self, entries=tally(entries[:3], entries[3:]).view(np.int64))

    def parcels(self, span: int) -> pa.Table:
        """Serialize the stripes into one compressed packet per ``span`` consecutive blocks."""
        block, prefix, word, count = self.entries
        order = stable_argsort(block)
        stripe_offsets = np.append(
            np.flatnonzero(is_run_start(self.entries[:2].take(order, axis=1))),
            len(order),
        )
        first_entries = order[stripe_offsets[:-1]]
        address, sizes = np.unique(block[first_entries] // span, return_counts=True)
        packet_offsets = lengths_to_offsets(sizes)
        compress = zstandard.ZstdCompressor(level=1).compress

        def encode_strings(values: pa.Array, offsets: np.ndarray) -> pa.Array:
            lines = pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, values), _NEWLINE
            )
            return pa.array((compress(line.as_buffer()) for line in lines), pa.binary())

        def encode_ints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.array(
                map(compress, np.split(values, offsets[1:])[:-1]), pa.binary()
            )

        return pa.table(
            {
                "address": address.astype(np.int32),
                "prefixes": encode_strings(
                    self.prefixes.take(prefix[first_entries]), packet_offsets
                ),
                "blocks": encode_ints(block[first_entries], packet_offsets),
                "widths": encode_ints(np.diff(stripe_offsets), packet_offsets),
                "words": encode_strings(
                    self.words.take(word[order]), stripe_offsets[packet_offsets]
                ),
                "counts": encode_ints(count[order], stripe_offsets[packet_offsets]),
            }
        )

    def frequent(self, min_count: int, skewed: pa.Table) -> pa.Table:
        """Merge a block's stripes and drop words and prefixes below ``min_count``.

        Skewed prefixes are always kept, because their totals in one block are only partial.
        """
        _, prefix, _, count = self.entries
        totals = np.bincount(prefix, count).astype(np.int64)
        keep = (totals >= min_count) | pc.is_in(
            self.prefixes, skewed["prefix"]
        ).to_numpy(zero_copy_only=False)
        entries = (
            replace(self, entries=self.entries.compress(keep[prefix], axis=1))
            .merged()
            .entries
        )
        _, prefix, word, count = entries[
            :,
            (entries[3] >= min_count)
            & (entries[2] != self.words.index(_SEGMENT_END).as_py()),
        ]
        offsets = lengths_to_offsets(np.bincount(prefix, minlength=len(keep))[keep])
        next_counts = pa.MapArray.from_arrays(
            offsets, _to_string_array(self.words.take(word)), count
        )
        return pa.table(
            {
                "prefix": _to_string_array(self.prefixes.filter(keep)),
                "total": totals[keep],
                "next": next_counts,
            }
        )


def _dictionary_encode(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct strings and each input string's index in it."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _to_string_array(strings: pa.Array) -> pa.Array:
    return strings.cast(pa.binary()).view(pa.string())


def _iter_stripe_chunks(
    batches: Iterator[pa.RecordBatch], max_prefix_words: int, portion_bytes: int
) -> Iterator[_Stripes]:
    """Yield a partition's stripes in chunks. Oversized texts are split at word boundaries, with lookahead."""
    lookahead_pattern = re.compile(rb"(?: +[^ ]+){0,%d}" % max_prefix_words)
    for chunk in rebatch_by_text_size(batches, portion_bytes):
        texts = [
            text.translate(_SEPARATOR_TABLE).replace(_SEGMENT_END, b" . ")
            for text in as_bytes(chunk["text"])
        ]
        if len(texts) > 1:
            yield _Stripes.of_texts(texts, max_prefix_words)
            continue
        (label, text), start = texts.pop().split(b" ", 1), 0
        while start < len(text):
            end = text.index(b" ", min(start + portion_bytes, len(text) - 1))
            lookahead = [*lookahead_pattern.match(text, end)[0].split(), _SEGMENT_END]
            yield _Stripes.of_texts(
                [b" ".join([label, text[start:end], *lookahead])],
                max_prefix_words,
                len(lookahead),
            )
            start = end + 1


def _find_skewed_prefixes(
    texts: DataFrame, max_prefix_words: int, portion_bytes: int, entries_per_part: float
) -> pa.Table:
    """Estimate from a sample which prefixes need several ``parts``. Errors affect load balance, never the counts."""

    def compute_widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripes in _iter_stripe_chunks(batches, max_prefix_words, portion_bytes):
            width = np.bincount(stripes.entries[1], minlength=len(stripes.prefixes))
            yield pa.record_batch(
                {"prefix": _to_string_array(stripes.prefixes), "width": width}
            ).filter(width > 1)

    sampled_widths = texts.sample(_PROBED, seed=0).mapInArrow(
        compute_widths, "prefix string, width bigint"
    )
    parts = ceil(F.sum("width") / (_PROBED * entries_per_part)).alias("parts")
    skewed = sampled_widths.groupBy(col("prefix").cast("binary")).agg(parts)
    skewed = skewed.where(f"parts > 1 AND length(prefix) <= {_LONGEST_WIDE}")
    return skewed.orderBy(desc("parts"), "prefix").limit(_MOST_WIDE).toArrow()


def _relay_packets(packets: DataFrame, span: int, next_span: int) -> DataFrame:
    """Run one intermediate shuffle: ``span`` groups split the packets for ``span`` blocks, then merge and repack."""
    grouped = packets.withColumn("lane", spark_partition_id() % span).groupBy(
        "address", "lane"
    )
    return grouped.applyInArrow(
        lambda received: _Stripes.of_parcels(received).merged().parcels(next_span),
        _PACKET_SCHEMA,
    )


def count_stripes(
    docs: DataFrame,
    text: Column,
    group: Column,
    max_prefix_words: int,
    min_count: int = 1,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the stripes (group, prefix, total, next) for all prefixes of up to ``max_prefix_words`` words.

    A-Z is lowercased, texts are split into segments at ``.,;:!?`` and line breaks, and segments into words at spaces
    and tabs. ``total`` is the frequency of the prefix; for the empty prefix it is the total word count. ``next`` maps
    each word that follows the prefix within a segment at least ``min_count`` times to its count. Prefixes below
    ``min_count`` may be omitted. A skewed prefix is returned as several rows with partial totals and disjoint words.
    ``group`` must not be null.
    """
    spark = docs.sparkSession
    texts = docs.select(
        concat_ws(" ", concat(lit("g"), F.hex(group)), text, lit(".")).alias("text")
    )
    estimated_bytes = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    ) * max_prefix_words
    exchange = Exchange.sized(spark, estimated_bytes, 2 * portion_bytes)
    skewed = _find_skewed_prefixes(
        texts, max_prefix_words, portion_bytes, estimated_bytes / exchange.blocks / 32
    )
    skewed = spark.sparkContext.broadcast(skewed)
    spans = [1]
    while spans[0] * exchange.fan_out < exchange.blocks:
        spans.insert(0, spans[0] * exchange.fan_out)

    def pack_stripes(stripes: _Stripes) -> list[pa.RecordBatch]:
        stripes.deal(exchange.blocks, skewed.value)
        return stripes.parcels(spans[0]).to_batches()

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(
                pack_stripes,
                _iter_stripe_chunks(batches, max_prefix_words, portion_bytes),
            )
        )

    def merge_packets(received: pa.Table) -> pa.Table:
        return _Stripes.of_parcels(received).frequent(min_count, skewed.value)

    packets = texts.mapInArrow(build_packets, _PACKET_SCHEMA)
    for span, next_span in zip(spans, spans[1:]):
        packets = _relay_packets(packets, span, next_span)
    blocks = packets.repartitionById(
        min(exchange.blocks, get_shuffle_partitions(spark)), "address"
    ).groupBy("address")
    return blocks.applyInArrow(
        merge_packets, "prefix string, total bigint, next map<string, bigint>"
    ).selectExpr(
        "string(unhex(substring(substring_index(prefix, ' ', 1), 2))) AS group",
        "substring(prefix, instr(concat(prefix, ' '), ' ') + 1) AS prefix",
        "total",
        "next",
    )
