"""Distributed document scoring with a Katz backoff model that is too large for a single machine.

The backoff recursion runs as one shuffle per n-gram order. Each token is routed to the block that holds its longest
n-gram. If the n-gram is found, its log probability is added to the document's score. Otherwise the log backoff weight
is added and the token moves to the next lower order with a shorter context. Hot n-grams are scored map-side from a
broadcast and are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64
from pyspark.sql.types import IntegralType

from statlens.functions.columns import column
from statlens.functions.hashing import mix64
from statlens.llm.arrays import (
    bounded_slices,
    assign_buckets,
    lengths_to_offsets,
    stable_argsort,
    is_run_start,
    tally,
)
from statlens.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    packets_to_table,
    unpack_packets_in_chunks,
    build_records,
    with_round_robin_key,
)
from statlens.llm.katz import NgramLevel, NgramLookup, extract_ngrams
from statlens.llm.language_model import BYTES_PER_TOKEN, KatzModel, build_block_lookup
from statlens.llm.tables import deduplicate_by_key, checkpoint_table
from statlens.llm.words import as_bytes, rebatch_by_text_size
from statlens.operators.joins import lookup_join, salted_join
from statlens.operators.reshape import create_local_df
from statlens.operators.sizing import materialize

# Record kinds. Every record starts with its document ID. For a positive kind n, a token's n-gram follows.
_KIND_COSTS = 0  # partial sum of negative log10 token probabilities
_KIND_WORDS = -1  # a word whose count is needed for the unigram score
_KIND_TOTALS = -2  # one value for each of _METRIC_COLUMNS
_METRIC_COLUMNS = ["n_tokens", "n_known", "log_counts"]

TaggedRecords = tuple[int, np.ndarray]

_SAMPLE_INTERVAL = 64

# Logarithms are summed as fixed-point integers in these units, so scores do not depend on summation order. Costs need
# no more precision than the backoff weights, which are single precision.
_UNIT, _COST_UNIT = 2.0**-32, 2.0**-23


def _sum_by_document(doc_ids: np.ndarray, *metrics: np.ndarray | None) -> np.ndarray:
    """Sum each metric over consecutive runs of the same document ID. A ``None`` metric is treated as zero."""
    starts = np.flatnonzero(is_run_start(doc_ids[None]))
    sums = [
        0 if values is None else np.add.reduceat(values.astype(np.int64), starts)
        for values in metrics
    ]
    return build_records(doc_ids[starts], *sums)


@dataclass(frozen=True)
class _BlockReplicas:
    """Replicas of skewed blocks, which would receive too many tokens for one task. Their IDs follow the block IDs.

    Skew occurs when the scored data is far larger than the training data, or an n-gram is hot only in the scored texts.
    """

    busy: np.ndarray
    offsets: (
        np.ndarray
    )  # the replicas of busy[i] have IDs in the range [offsets[i], offsets[i + 1])

    def chosen(self, block: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Route each record to its original block or one of the replicas, based on a hash of the document ID."""
        if not len(self.busy):
            return block
        idx = np.minimum(np.searchsorted(self.busy, block), len(self.busy) - 1)
        salt = assign_buckets(mix64(doc_ids), np.diff(self.offsets)[idx] + 1)
        return np.where(
            (self.busy[idx] == block) & (salt > 0), self.offsets[idx] + salt - 1, block
        )

    def with_copies(self, table: DataFrame) -> DataFrame:
        """Add replica rows to a block table. With no replicas, the table keeps its bucketing and avoids a shuffle."""
        if not len(self.busy):
            return table
        id_ranges = zip(self.busy, self.offsets, self.offsets[1:] - 1)
        replicas_df = create_local_df(
            table.sparkSession, id_ranges, "block int, first int, last int"
        )
        block_ids = expr(
            "explode(array_append(coalesce(sequence(first, last), array()), block))"
        )
        return with_round_robin_key(
            lookup_join(table, replicas_df, "block", "left")
            .withColumn("block", block_ids)
            .drop("first", "last")
        )


def _plan_lanes(
    texts: DataFrame, model: KatzModel, common_words: Broadcast, levels: Broadcast
) -> _BlockReplicas:
    """Plan block replicas from the load in a sample of the texts. Sampling error affects balance, never the scores."""
    max_order = len(model.levels)
    batch_bytes = BYTES_PER_TOKEN * model.block_tokens

    def count_block_lookups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, batch_bytes):
            ngrams, _ = extract_ngrams(
                as_bytes(batch["text"]), common_words.value, max_order
            )
            for order in range(max_order, 0, -1):
                level = NgramLevel(**levels.value[order - 1])
                ngrams = ngrams[-order:].compress(
                    level.hot_count(ngrams[-order:]) == 0, axis=1
                )
                block, count = np.unique(level.block_of(ngrams), return_counts=True)
                yield pa.record_batch(
                    [np.full(len(block), order), block, count], ["length", "block", "n"]
                )

    sample_df = texts.where(xxhash64("document") % _SAMPLE_INTERVAL == 0).select("text")
    loads_df = (
        sample_df.mapInArrow(
            count_block_lookups, "length bigint, block bigint, n bigint"
        )
        .groupBy("length", "block")
        .sum("n")
    )
    n_replicas = (
        (F.max("sum(n)") * _SAMPLE_INTERVAL / (2 * model.block_tokens))
        .cast("bigint")
        .alias("copies")
    )
    skewed_blocks = (
        loads_df.groupBy("block")
        .agg(n_replicas)
        .where("copies > 0")
        .toArrow()
        .sort_by("block")
    )
    return _BlockReplicas(
        skewed_blocks["block"].to_numpy(),
        model.blocks + lengths_to_offsets(skewed_blocks["copies"].to_numpy()),
    )


@dataclass(frozen=True)
class _Scorer:
    """The scoring stages that run on the executors."""

    exchange: Exchange
    lanes: _BlockReplicas
    block_tokens: int
    common_words: Broadcast
    levels: Broadcast

    def _level(self, order: int) -> NgramLevel:
        return NgramLevel(**self.levels.value[order - 1])

    def _settle(
        self, kind: int, tokens: np.ndarray, count: np.ndarray, lookup: NgramLookup
    ) -> Iterator[TaggedRecords]:
        """Run one step of the backoff recursion for tokens whose n-grams are covered by ``lookup``."""
        seen = count > 0
        if kind == _KIND_WORDS:
            yield _KIND_TOTALS, _sum_by_document(
                tokens[0], None, seen, np.rint(np.log10(count + 1) / _UNIT)
            )
            return
        probability, backoff = lookup.chances(tokens[1:], count)
        yield _KIND_COSTS, _sum_by_document(
            tokens[0],
            np.rint(np.log10(probability, out=backoff, where=seen) / -_COST_UNIT),
        )
        if kind > 1:
            yield from self._unless_hot(
                kind - 1, np.delete(tokens.compress(~seen, axis=1), 1, axis=0)
            )

    def _unless_hot(self, kind: int, tokens: np.ndarray) -> Iterator[TaggedRecords]:
        """Score tokens with hot n-grams locally and yield the rest to be shuffled."""
        level = self._level(abs(kind))
        count = level.hot_count(tokens[1:])
        if len(hot_idx := np.flatnonzero(count)):
            yield from self._settle(
                kind, tokens.take(hot_idx, axis=1), count[hot_idx], NgramLookup(level)
            )
        yield kind, tokens.compress(count == 0, axis=1)

    def _sent(self, outgoing: Iterable[TaggedRecords]) -> Iterator[pa.RecordBatch]:
        """Build one packet per kind and block. Tokens are partitioned by n-gram, and partial sums by document."""
        by_kind = defaultdict(list)
        for kind, records in outgoing:
            by_kind[kind].append(records)
        for kind, parts in by_kind.items():
            records = np.hstack(parts) if len(parts) > 1 else parts[0]
            parts.clear()
            if kind in (_KIND_COSTS, _KIND_TOTALS):
                records = tally(records[:1], records[1:])
                block = assign_buckets(mix64(records[0]), self.exchange.blocks)
            else:
                if (records[0, 1:] < records[0, :-1]).any():
                    records = records.take(stable_argsort(records[0]), axis=1)
                block = self.lanes.chosen(
                    self._level(abs(kind)).block_of(records[1:]), records[0]
                )
            yield self.exchange.send(block, records, kind=kind, sorted_fields=1)

    def _tokens(self, texts: pa.Table) -> Iterator[TaggedRecords]:
        max_order = len(self.levels.value)
        ngrams, lengths = extract_ngrams(
            as_bytes(texts["text"]), self.common_words.value, max_order
        )
        doc_ids = texts["document"].to_numpy().view(np.uint64)
        yield _KIND_TOTALS, build_records(doc_ids, lengths, 0, 0)
        ngrams = np.vstack([np.repeat(doc_ids, lengths), ngrams])
        yield from self._unless_hot(_KIND_WORDS, ngrams[[0, -1]])
        yield from self._unless_hot(max_order, ngrams)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize (document, text) batches into the packets for the first shuffle."""
        for batch in rebatch_by_text_size(batches, BYTES_PER_TOKEN * self.block_tokens):
            yield from self._sent(self._tokens(batch.sort_by("document")))

    def advance(self, order: int, table: DataFrame, packets_df: DataFrame) -> DataFrame:
        """Cogroup packets with the blocks of one order and score them. Records for later stages pass through."""

        def score_packets(
            lookup: NgramLookup, packets: pa.Table
        ) -> Iterator[TaggedRecords]:
            for kind, records in unpack_packets_in_chunks(
                packets, self.block_tokens // 8
            ):
                if kind == order or (kind, order) == (_KIND_WORDS, 1):
                    yield from self._settle(
                        kind, records, lookup.count(records[1:]), lookup
                    )
                else:
                    yield kind, records

        def process_block(block_row: pa.Table, packets: pa.Table) -> pa.Table:
            lookup = build_block_lookup(
                self._level(order), block_row if packets.num_rows else block_row[:0]
            )
            chunks = bounded_slices(
                packets["records"].to_numpy(), 2 * self.block_tokens
            )
            return packets_to_table(
                [
                    batch
                    for chunk in chunks
                    for batch in self._sent(score_packets(lookup, packets[chunk]))
                ]
            )

        grouped_blocks = self.lanes.with_copies(table).groupBy("turn")
        return grouped_blocks.cogroup(self.exchange.delivered(packets_df)).applyInArrow(
            process_block, PACKET_SCHEMA
        )

    def finish(self, packets_df: DataFrame) -> DataFrame:
        """Aggregate the partial sums into per-document totals."""

        def aggregate_totals(packets: pa.Table) -> pa.Table:
            totals = np.zeros((len(fields), 0), np.uint64)
            for kind, records in unpack_packets_in_chunks(packets, self.block_tokens):
                padded = np.insert(
                    records,
                    [1] * len(_METRIC_COLUMNS) if kind == _KIND_COSTS else len(records),
                    0,
                    axis=0,
                )
                totals = tally(*np.split(np.hstack([totals, padded]), [1]))
            return pa.table(list(totals.view(np.int64)), fields)

        fields = ["document", *_METRIC_COLUMNS, "cost"]
        schema = ", ".join(f"{name} bigint" for name in fields)
        return self.exchange.delivered(packets_df).applyInArrow(
            aggregate_totals, schema
        )


def _assign_document_ids(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (key, document) for every input row, and the texts deduplicated by ``document`` ID.

    Rows share an ID only if they have the same key and text. Unique integer keys are reused as IDs because they
    compress best.
    """
    doc_id = xxhash64("key", "text")
    if isinstance(texts.schema["key"].dataType, IntegralType):
        ambiguous_keys = materialize(
            texts.groupBy("key").count().where("count > 1 OR key IS NULL")
        )
        if not ambiguous_keys.rows:
            with_ids_df = texts.withColumn("document", col("key").cast("bigint"))
            return with_ids_df.drop("text"), with_ids_df.drop("key")
        texts = lookup_join(texts, ambiguous_keys, "key", "left")
        doc_id = when(col("count").isNull(), col("key")).otherwise(doc_id)
    ids_df = checkpoint_table(texts.select("key", doc_id.alias("document")))
    return ids_df, deduplicate_by_key(
        texts.select("text", doc_id.alias("document")), "document", ids_df
    )


def score_documents(
    docs: DataFrame, model: KatzModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score the full text of each document. Returns one row per input row, with these columns:

    * ``key``; n_tokens, the word count plus the end token; n_known, how many of those occur in the training data;
    * score, the log10 probability of the text under the model, and perplexity;
    * unigram_score, a baseline log10 probability under an add-one smoothed unigram model with the same counts.

    A null or empty text is scored as just the end token. Rows with null or duplicate keys are each scored on their own
    text. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    ids_df, texts = _assign_document_ids(
        docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))
    )
    broadcasts = [
        spark.sparkContext.broadcast(value)
        for value in (model.common_words, list(map(vars, model.levels)))
    ]
    replicas = _plan_lanes(texts, model, *broadcasts)
    scorer = _Scorer(
        Exchange.of(spark, int(replicas.offsets[-1])),
        replicas,
        model.block_tokens,
        *broadcasts,
    )

    packets_df = texts.mapInArrow(scorer.read, PACKET_SCHEMA)
    for order in range(len(model.levels), 0, -1):
        packets_df = scorer.advance(order, model.table(order), packets_df)
    totals_df = checkpoint_table(scorer.finish(packets_df))

    score = col("cost") * -_COST_UNIT
    unigram_score = col("log_counts") * _UNIT - col("n_tokens") * math.log10(
        model.tokens + model.vocabulary + 1
    )
    return salted_join(ids_df, totals_df, "document").select(
        col("key").alias(key),
        "n_tokens",
        "n_known",
        score.alias("score"),
        F.pow(lit(10.0), -score / col("n_tokens")).alias("perplexity"),
        unigram_score.alias("unigram_score"),
    )
