"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard, and looks up
every benchmark suffix by binary search. Duplicate items and windows are searched only once. The search does not shuffle
the corpus: the benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    min_by,
    sha2,
    struct,
    unhex,
)

from statlens.functions.columns import column, named_exprs
from statlens.llm.arrays import (
    bounded_slices,
    distinct_tuples,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    is_run_start,
)
from statlens.llm.tables import nest_input_columns, checkpoint_table
from statlens.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    as_bytes,
    apply_text_udf,
)
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import with_window_measures, running_sum
from statlens.operators.sizing import materialize

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 16 * 2**20

# Word ids come from the benchmark vocabulary and start at 1. A match never crosses either of these separators.
_SENTINEL = 0  # In a shard, marks the end of a document or an out-of-vocabulary word
_ITEM_SEPARATOR = -1
_PAIRS_AT_ONCE = 2**19


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Build a suffix array of the non-sentinel positions by prefix doubling, ending each suffix at its first sentinel.

    ``words`` must end with a sentinel. Each sentinel has a unique rank, so a suffix is resolved once it reaches one.
    """
    size = len(words)
    order = np.flatnonzero(words)
    order = order[
        np.argsort(words[order].astype(np.min_scalar_type(words.max())), kind="stable")
    ]
    rank = np.arange(size)
    tied = np.arange(len(order))
    keys = words[order]
    depth = 1
    while len(tied):
        is_start = is_run_start(keys[None])
        rank[order[tied]] = size + np.maximum.accumulate(tied * is_start)
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        suffixes = order[tied]
        keys = rank[suffixes] * (2 * size) + rank[suffixes + depth]
        key_order = np.argsort(keys)
        order[tied], keys, depth = suffixes[key_order], keys[key_order], 2 * depth
    return order


def _insert_separators(
    words: np.ndarray, offsets: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator before, between and after the texts. Return the new words and each text's start offset."""
    return np.insert(words, offsets, separator), offsets + np.arange(
        1, len(offsets) + 1
    )


def _get_suffix_prefixes(
    words: np.ndarray, starts: np.ndarray, count: int
) -> np.ndarray:
    """Return the first ``count`` words of the given suffixes, one row per word, zeroed from the first separator on."""
    prefixes = np.empty((count, len(starts)), np.uint64)
    active = True
    for depth, row in enumerate(prefixes):
        word = words.take(starts + depth, mode="clip")
        active = active & (word > 0)
        row[:] = word * active
    return prefixes


def _pack_sort_keys(prefixes: np.ndarray, bits_per_word: int) -> np.ndarray:
    """Pack rows of word ids into one order-preserving integer key per suffix."""
    return reduce(lambda acc, word: acc << bits_per_word | word, prefixes)


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of distinct benchmark texts encoded as one sequence of word ids, with its sorted distinct windows."""

    ids: pa.ListArray  # Item ids for each distinct text
    vocabulary: pd.Index
    words: np.ndarray
    starts: np.ndarray
    places: np.ndarray  # Window start positions, grouped by distinct window
    firsts: (
        np.ndarray
    )  # Start offset of each window's group in `places`, followed by the end offset of the last
    needed: np.ndarray  # Length of each window in words
    head_words: int  # Number of words packed into one sort key
    heads: (
        np.ndarray
    )  # Minimum and maximum sort key of the suffixes that share each window's prefix

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _BenchmarkBlock:
        tokenized = TokenizedTexts.of(as_bytes(block["text"]), ALPHANUMERIC_TABLE)
        vocabulary, word_ids = np.unique(tokenized.hashes(), return_inverse=True)
        words, starts = _insert_separators(
            word_ids.astype(np.int32) + 1, tokenized.offsets, _ITEM_SEPARATOR
        )
        positions = concat_ranges(
            starts[:-1], tokenized.counts - np.clip(tokenized.counts, 1, window) + 1
        ).astype(np.int32)
        rank = np.zeros(len(positions), np.int64)
        lengths = np.minimum(
            starts[np.searchsorted(starts, positions, "right")] - positions - 1, window
        )
        for depth in range(window):
            word = words.take(positions + depth, mode="clip") * (depth < lengths)
            _, rank = distinct_tuples(np.stack([rank, word]).view(np.uint64))
        order = np.argsort(rank, kind="stable")
        group_offsets = lengths_to_offsets(np.bincount(rank)).astype(np.int32)
        positions = positions[order]
        window_lengths = lengths[order[group_offsets[:-1]]].astype(np.int32)

        bits_per_word = max(len(vocabulary).bit_length(), 1)
        words_per_key = min(64 // bits_per_word, window)
        min_keys = _pack_sort_keys(
            _get_suffix_prefixes(words, positions[group_offsets[:-1]], words_per_key),
            bits_per_word,
        )
        wildcard_mask = (
            1
            << bits_per_word
            * np.maximum(words_per_key - window_lengths, 0).astype(np.uint64)
        ) - 1
        ids = block["ids"].combine_chunks()
        key_bounds = np.stack([min_keys, min_keys | wildcard_mask])
        return cls(
            ids,
            pd.Index(vocabulary),
            words,
            starts,
            positions,
            group_offsets,
            window_lengths,
            words_per_key,
            key_bounds,
        )


class _DocumentShard:
    """A shard of documents and its suffix array."""

    def __init__(self, texts: list[bytes], items: _BenchmarkBlock) -> None:
        tokenized = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
        self.items = items
        self.word_counts = tokenized.counts
        self.words, self.starts = _insert_separators(
            items.vocabulary.get_indexer(tokenized.hashes()) + 1,
            tokenized.offsets,
            _SENTINEL,
        )
        self.order = suffix_array(self.words)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each suffix array range for the first index whose word at ``depth`` is at least its target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self.words[self.order[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low

    def _stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows that occur in the shard, each with the start and length of its suffix array range."""
        items = self.items
        # Search the first few words as one packed key, which resolves nearly every window in a single step.
        prefix_keys = _pack_sort_keys(
            _get_suffix_prefixes(self.words, self.order, items.head_words),
            len(items.vocabulary).bit_length(),
        )
        low = np.searchsorted(prefix_keys, items.heads[0])
        windows = np.flatnonzero(
            np.append(prefix_keys, ~np.uint64(0))[low] <= items.heads[1]
        )
        low = low[windows]
        high = np.searchsorted(prefix_keys, items.heads[1, windows], "right")
        active = np.arange(len(windows))
        depth = items.head_words
        while len(
            active := active[
                (low[active] < high[active]) & (items.needed[windows[active]] > depth)
            ]
        ):
            targets = items.words[items.places[items.firsts[windows[active]]] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
            depth += 1
        return windows[low < high], low[low < high], (high - low)[low < high]

    def _spans(
        self, windows: np.ndarray, low: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the start and end of every maximal run of words covered by a matching window."""
        starts = self.order[concat_ranges(low, counts)]
        size = len(self.words)
        ends = starts + np.repeat(self.items.needed[windows], counts)
        covered = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )
            > 0
        )
        return (np.flatnonzero(np.diff(covered)) + 1).reshape(-1, 2).T

    def _maximal_matches(self, hits: np.ndarray) -> np.ndarray:
        """Return each maximal match's shard position, block position and length. ``hits`` must cover whole items."""
        (positions, window_lengths, low, counts), match_starts, match_ends = (
            hits,
            [],
            [],
        )
        for batch in bounded_slices(counts, _PAIRS_AT_ONCE):
            shard_pos = self.order[concat_ranges(low[batch], counts[batch])]
            block_pos, length = (
                np.repeat(values[batch], counts[batch])
                for values in (positions, window_lengths)
            )
            is_start = self.words[shard_pos - 1] != self.items.words[block_pos - 1]
            is_end = (
                self.words[shard_pos + length] != self.items.words[block_pos + length]
            )
            match_starts.append(
                np.stack([shard_pos[is_start], (block_pos - shard_pos)[is_start]])
            )
            match_ends.append(
                np.stack(
                    [(shard_pos + length)[is_end], (block_pos - shard_pos)[is_end]]
                )
            )
        # For a given shift between the two sequences, match starts and ends alternate, so sorting pairs them up.
        (start, shift), (end, _) = (
            bounds[:, np.lexsort(bounds)]
            for bounds in (np.hstack(match_starts), np.hstack(match_ends))
        )
        return np.stack([start, start + shift, end - start])

    def _longest_matches(
        self, windows: np.ndarray, low: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the text index, longest match and match count for each matching (document, item text) pair."""
        items = self.items
        results = [np.empty((5, 0), np.int64)]
        group_sizes = items.firsts[windows + 1] - items.firsts[windows]
        positions = items.places[concat_ranges(items.firsts[windows], group_sizes)]
        hits = np.vstack(
            [
                positions,
                np.repeat([items.needed[windows], low, counts], group_sizes, axis=1),
            ]
        )[:, positions.argsort()]
        item_offsets = np.unique(np.searchsorted(hits[0], items.starts))
        for batch in bounded_slices(
            segment_sums(hits[3], item_offsets), _PAIRS_AT_ONCE
        ):
            shard_pos, block_pos, length = self._maximal_matches(
                hits[:, item_offsets[batch.start] : item_offsets[batch.stop]]
            )
            pairs = np.stack(
                [
                    np.searchsorted(items.starts, block_pos, "right") - 1,
                    self._documents(shard_pos),
                ]
            )
            order = np.lexsort([block_pos, shard_pos, -length, *pairs])
            run_starts = np.flatnonzero(is_run_start(pairs[:, order]))
            longest = np.stack([pairs[0], shard_pos, block_pos, length])[
                :, order[run_starts]
            ]
            results.append(np.vstack([longest, np.diff(run_starts, append=len(order))]))
        return np.hstack(results)

    def _documents(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def _per_document(
        self, positions: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Group the positions by document, returning one list of (start, fields) structs per document."""
        doc_idx = self._documents(positions)
        entries = pa.StructArray.from_arrays(
            [positions - self.starts[doc_idx], *fields.values()], ["start", *fields]
        )
        offsets = lengths_to_offsets(
            np.bincount(doc_idx, minlength=len(self.word_counts))
        )
        return pa.ListArray.from_arrays(offsets, entries.take(positions.argsort()))

    def findings(self, with_matches: bool) -> pa.Array:
        """Return one (n_words, spans, matches) struct per document."""
        suffix_ranges = self._stretches()
        start, end = self._spans(*suffix_ranges)
        longest = self._longest_matches(
            *[values[: None if with_matches else 0] for values in suffix_ranges]
        )
        ids = self.items.ids.take(longest[0])
        text_idx, shard_pos, block_pos, length, count = np.repeat(
            longest, ids.value_lengths(), axis=1
        )
        item_fields = {
            "item_id": ids.flatten(),
            "item_start": block_pos - self.items.starts[text_idx],
            "n_matches": count,
        }
        fields = [
            self._per_document(start, length=end - start),
            self._per_document(shard_pos, length=length, **item_fields),
        ]
        return pa.StructArray.from_arrays(
            [self.word_counts, *fields], ["n_words", "spans", "matches"]
        )


def _split_into_blocks(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the distinct items into one or more blocks. A block exceeds ``block_bytes`` by at most its last item."""
    table = materialize(
        items.distinct().withColumn(
            "bytes", expr("coalesce(octet_length(text), 0) + 16L")
        )
    )
    if table.bytes <= block_bytes:
        yield table.df
        return
    with_offsets = with_window_measures(
        table, ["text", "item_id"], end=running_sum("bytes")
    )
    with_offsets = checkpoint_table(
        with_offsets.withColumn("block", expr(f"(end - bytes) div {block_bytes}"))
    )
    for (block_id,) in sorted(with_offsets.select("block").distinct().collect()):
        yield with_offsets.where(col("block") == block_id)


def _search_block(
    block: DataFrame, window: int, shard_bytes: int, with_matches: bool
) -> Column:
    """Broadcast a block of items and return an expression that searches the ``text`` column for them."""
    texts = block.groupBy("text").agg(
        *named_exprs(ids="collect_list(struct(item_id)).item_id")
    )
    broadcast_block = block.sparkSession.sparkContext.broadcast(
        vars(_BenchmarkBlock.of(texts.toArrow(), window))
    )
    span_schema = "start: bigint, length: bigint"
    match_schema = f"{span_schema}, item_id: {dict(block.dtypes)['item_id']}, item_start: bigint, n_matches: bigint"
    result_type = f"struct<n_words: bigint, spans: array<struct<{span_schema}>>, matches: array<struct<{match_schema}>>>"

    def search(shard: list[bytes]) -> pa.Array:
        return _DocumentShard(shard, _BenchmarkBlock(**broadcast_block.value)).findings(
            with_matches
        )

    return apply_text_udf(search, result_type, "text", shard_bytes)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the spans, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["start"] + span["length"])
        words = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(end.alias("end"), words.alias("words"))

    return aggregate(spans, expr("struct(0L AS end, 0L AS words)"), merge_span)["words"]


def _add_match_columns(
    docs: DataFrame,
    items: DataFrame,
    text: str,
    window: int,
    shard_bytes: int,
    block_bytes: int,
    with_matches: bool,
) -> DataFrame:
    """Return the documents with their input columns nested in ``row``, plus ``n_words``, ``spans`` and ``matches``."""
    if min(window, shard_bytes, block_bytes) < 1:
        raise ValueError("window, shard_bytes and block_bytes must be positive")
    rows = nest_input_columns(docs, text=column(text).cast("string"))
    blocks = _split_into_blocks(
        items.select("item_id", col("text").cast("string")), block_bytes
    )
    search_cols = (
        _search_block(block, window, shard_bytes, with_matches).alias("found")
        for block in blocks
    )
    results = rows.select("*", next(search_cols)).select("row", "text", "found.*")
    # Checkpoint only the results of the remaining blocks, so no executor has to hold two blocks at once.
    digest = unhex(sha2("text", 256)).alias("digest")
    if block_results := [
        checkpoint_table(
            rows.select(digest, search_col).where("size(found.spans) > 0").distinct()
        )
        for search_col in search_cols
    ]:
        extra_results = (
            reduce(DataFrame.union, block_results)
            .groupBy("digest")
            .agg(collect_list("found").alias("more"))
        )
        results = lookup_join(
            results.select("*", digest).drop("text"), extra_results, "digest", "left"
        )
        for name in ("spans", "matches"):
            results = results.withColumn(
                name, expr(f"concat({name}, coalesce(flatten(more.{name}), array()))")
            )
    return results.select(
        "row",
        "n_words",
        *named_exprs(spans="sort_array(spans)", matches="sort_array(matches)"),
    )


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find verbatim matches of benchmark ``items`` (item_id, text) in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match spans at least
    ``window`` words, or the whole of a shorter item, and is maximal: it cannot be extended in either direction.

    Returns one row per input row: ``key``, n_words, n_hit (the number of words inside any match), ``spans``, which
    cover those words as (start, length), and ``matches``. ``matches`` has one entry per matching item: its longest
    match (the earliest on ties) as (start, length, item_id, item_start), and n_matches, its total match count.
    Positions are 0-based word offsets.

    Null and empty texts have no words and never match, in either documents or items. Duplicate items count once, and
    an item with a null id is matched like any other. A text longer than ``shard_bytes`` gets its own shard. Other
    columns are ignored, and an empty input produces no rows.
    """
    results = _add_match_columns(
        docs, items, text, window, shard_bytes, block_bytes, with_matches=True
    )
    n_hit = _count_covered_words(col("spans")).alias("n_hit")
    return results.select(
        col("row")[key].alias(key), "n_words", n_hit, "spans", "matches"
    )


def longest_matches(match_results: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return each leaked item's longest match in the corpus and its location, given :func:`find_matches` output.

    Returns item_id, n_matches, length, ``key``, start and item_start. Ties go to the lower key, then the lower start.
    """
    matches = match_results.select(column(key).alias("doc"), inline("matches"))
    location = struct("length", col("doc").alias(key), "start", "item_start")
    sort_key = expr("struct(-length, doc IS NULL, doc, start, item_start)")
    longest = matches.groupBy("item_id").agg(
        F.sum("n_matches").alias("n_matches"), min_by(location, sort_key).alias("best")
    )
    return longest.select("item_id", "n_matches", "best.*")


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    *,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no benchmark matches (see :func:`find_matches`), with all columns unchanged."""
    results = _add_match_columns(
        docs, items, text, window, shard_bytes, block_bytes, with_matches=False
    )
    return results.where("size(spans) = 0").select("row.*")
