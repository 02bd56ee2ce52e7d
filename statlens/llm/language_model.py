"""Train a Katz backoff model on a whole corpus and store it in bucketed tables.

Every n-gram in the corpus is counted and stored. Each order has a counts table and a backoff weights table, with one
row per block. Both are bucketed by block, so scoring shuffles the input tokens and never the model. Only the
statistics of a bounded number of common words and hot n-grams are broadcast.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, octet_length, posexplode

from statlens.functions.columns import column
from statlens.llm.arrays import distinct_tuples, tally
from statlens.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    packets_to_table,
    get_block_id,
    align_responses,
    unpack_packets,
    unpack_packets_in_chunks,
    pack_records,
    unpack_records,
    with_round_robin_key,
)
from statlens.llm.katz import (
    START,
    NgramLevel,
    NgramLookup,
    context_starts,
    good_turing_discounts,
    hash_ngrams,
    extract_ngrams,
    compute_backoff_weights,
)
from statlens.llm.tables import eager_shuffle_cleanup
from statlens.llm.words import as_bytes, rebatch_by_text_size

BYTES_PER_TOKEN = 6

_MIN_HOT_COUNT = 16
_COUNTS_SCHEMA = "block int, grams binary, tokens bigint, seen array<bigint>, magnitudes array<bigint>, hot binary"
_BACKOFFS_SCHEMA = "block int, backoffs binary, shares array<struct<slot: bigint, sums: array<double>>>"
_INDEX_NAMES = ("hot_grams", "hot_contexts")


def _num_buckets(num_blocks: int) -> int:
    """Return the bucket count, capped at Spark's default limit. Each bucket is one task and holds a few blocks."""
    return min(num_blocks, 16 + num_blocks // 4, 100_000)


def _write_bucketed(df: DataFrame, path: str, num_blocks: int) -> None:
    """Write ``df`` to ``path`` as bucketed Parquet.

    Bucketed writes require a catalog table. The table is external, so dropping it does not delete the files.
    """
    spark = df.sparkSession
    table_name = f"statlens_{uuid.uuid4().hex}"
    with eager_shuffle_cleanup(spark):
        writer = (
            with_round_robin_key(df)
            .write.format("parquet")
            .bucketBy(_num_buckets(num_blocks), "turn")
        )
        writer.options(
            path=path, compression="none", **{"parquet.block.row.count.limit": 1}
        ).saveAsTable(table_name)
    spark.sql(f"DROP TABLE {table_name}")


def _read_bucketed(
    spark: SparkSession, path: str, schema: str, num_blocks: int
) -> DataFrame:
    table_name = f"statlens_{uuid.uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY (turn) INTO {_num_buckets(num_blocks)} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}, turn int) USING parquet {bucket_spec} LOCATION '{location}'"
    )
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


def build_block_lookup(level: NgramLevel, row: pa.Table) -> NgramLookup:
    """Build the lookup for one block from its row in :meth:`KatzModel.table`. An empty block has no row."""
    if not row.num_rows:
        return NgramLookup(level)
    table = unpack_records(row["grams"][0].as_py())
    if "backoffs" not in row.column_names:
        return NgramLookup(level, table)
    return NgramLookup(
        level,
        table,
        unpack_records(row["backoffs"][0].as_py())[0]
        .astype(np.uint32)
        .view(np.float32),
    )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model with its tables stored in ``folder``. ``levels[n - 1]`` describes the n-grams of order n."""

    spark: SparkSession
    folder: str
    tokens: int
    vocabulary: int
    block_tokens: int
    common_words: pd.Index
    levels: tuple[NgramLevel, ...]

    @property
    def blocks(self) -> int:
        """The number of blocks in each table."""
        return self.levels[0].blocks

    def table(self, order: int) -> DataFrame:
        """Read the blocks for one order. Unigrams have a single context, which is hot, so they need no backoff table."""
        counts = _read_bucketed(
            self.spark, f"{self.folder}/counts-{order}", _COUNTS_SCHEMA, self.blocks
        )
        if order == 1:
            return counts.select("turn", "block", "grams")
        backoffs = _read_bucketed(
            self.spark, f"{self.folder}/backoffs-{order}", _BACKOFFS_SCHEMA, self.blocks
        )
        return (
            counts.hint("merge")
            .join(backoffs.drop("block"), "turn")
            .select("turn", "block", "grams", "backoffs")
        )

    def save(self) -> None:
        """Write the broadcast data next to the tables. It is written last, so its presence marks a complete model."""
        arrays = {
            f"{name}-{n}": value
            for n, level in enumerate(self.levels)
            for name, value in vars(level).items()
        }
        sizes = [len(self.levels), self.tokens, self.vocabulary, self.block_tokens]
        archive = io.BytesIO()
        np.savez_compressed(
            archive, sizes=sizes, common_words=self.common_words, **arrays
        )
        content = pa.py_buffer(archive.getbuffer())
        offsets = np.append(np.arange(0, len(content), 2**19), len(content)).astype(
            np.int32
        )
        chunks = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), content]
        )
        table = pa.table({"start": offsets[:-1], "content": chunks})
        self.spark.createDataFrame(table).write.parquet(f"{self.folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load the model that :func:`train_katz_model` saved to ``folder``."""
        chunks = (
            spark.read.parquet(f"{folder}/summary")
            .toArrow()
            .sort_by("start")["content"]
            .to_pylist()
        )
        arrays = dict(np.load(io.BytesIO(b"".join(chunks))))
        order, *sizes = arrays["sizes"].tolist()
        levels = []
        for n in range(order):
            fields = {
                name.partition("-")[0]: value
                for name, value in arrays.items()
                if name.endswith(f"-{n}")
            }
            fields |= {name: pd.Index(fields[name]) for name in _INDEX_NAMES} | {
                "blocks": int(fields["blocks"])
            }
            levels.append(NgramLevel(**fields))
        return cls(
            spark, folder, *sizes, pd.Index(arrays["common_words"]), tuple(levels)
        )


def _build_routing_level(
    num_blocks: int,
    hot_contexts: np.ndarray,
    context_counts: np.ndarray,
    tokens_per_salt: int,
) -> NgramLevel:
    """Build a level containing only partitioning metadata, given the hot contexts and their counts."""
    num_salts = np.clip(-(-context_counts // tokens_per_salt), 1, num_blocks)
    empty = np.zeros(0)
    empty_hot_ngrams = pd.Index([], np.uint64), np.zeros(0, np.int64)
    return NgramLevel(
        num_blocks,
        empty,
        *empty_hot_ngrams,
        pd.Index(hot_contexts),
        num_salts,
        empty,
        empty,
    )


class _Trainer:
    """Runs the Spark jobs for one training run."""

    def __init__(
        self, texts: DataFrame, folder: str, reliable_count: int, block_tokens: int
    ) -> None:
        self.spark = texts.sparkSession
        self.texts = texts
        self.folder = folder
        self.reliable = reliable_count
        self.block_tokens = block_tokens
        self.documents, total_bytes = texts.agg(
            F.count("*"), F.sum(octet_length("text"))
        ).first()
        self.exchange = Exchange.sized(
            self.spark,
            self.documents + (total_bytes or 0) / BYTES_PER_TOKEN,
            block_tokens,
        )

    def share(self, level: NgramLevel) -> Broadcast:
        return self.spark.sparkContext.broadcast(vars(level))

    def count(
        self,
        order: int,
        common_words: Broadcast,
        routing_level: NgramLevel,
        hot_threshold: float,
    ) -> DataFrame:
        """Write and return the counts table. N-grams are pre-aggregated within each batch before the shuffle."""
        exchange = self.exchange
        level_bc = self.share(routing_level)
        reliable_count = self.reliable
        block_tokens = self.block_tokens

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, BYTES_PER_TOKEN * block_tokens):
                partial_counts = tally(
                    extract_ngrams(as_bytes(batch["text"]), common_words.value, order)[
                        0
                    ]
                )
                yield exchange.send(
                    NgramLevel(**level_bc.value).block_of(partial_counts[:-1]),
                    partial_counts,
                    sorted_fields=order,
                )

        def merge_counts(packets: pa.Table) -> pa.Table:
            table = np.zeros((order + 1, 0), np.uint64)
            for _, partial_counts in unpack_packets_in_chunks(
                packets, 2 * block_tokens
            ):
                table = tally(*np.split(np.hstack([table, partial_counts]), [order]))
            counts = table[-1].view(np.int64)
            row = {
                "block": packets["block"][:1],
                "grams": [pack_records(table, order)],
                "tokens": [counts.sum()],
                "seen": [
                    np.bincount(
                        np.minimum(counts, reliable_count + 2),
                        minlength=reliable_count + 3,
                    )
                ],
                "magnitudes": [np.bincount(np.log2(counts).astype(int))],
                "hot": [table[:, counts > hot_threshold].T.tobytes()],
            }
            return pa.table(row)

        path = f"{self.folder}/counts-{order}"
        merged = exchange.delivered(
            self.texts.mapInArrow(emit_partial_counts, PACKET_SCHEMA)
        ).applyInArrow(merge_counts, _COUNTS_SCHEMA)
        _write_bucketed(merged, path, exchange.blocks)
        return _read_bucketed(self.spark, path, _COUNTS_SCHEMA, exchange.blocks)

    def summary(self, counts: DataFrame) -> tuple[int, int, np.ndarray, float]:
        """Return a table's token count, distinct n-gram count, Good-Turing discounts and total discounted mass."""
        aggregations = [
            F.sum("tokens"),
            *[F.sum(col("seen")[count]) for count in range(self.reliable + 3)],
        ]
        num_tokens, *count_of_counts = (
            value or 0 for value in counts.agg(*aggregations).first()
        )
        discounts = good_turing_discounts(count_of_counts[:-1])
        return (
            num_tokens,
            sum(count_of_counts),
            discounts,
            float(discounts @ count_of_counts[:-1]),
        )

    def normalise(
        self, counts: DataFrame, level: NgramLevel, lower_model: KatzModel
    ) -> NgramLevel:
        """Write the backoff weights for the order above ``lower_model`` and return ``level`` with hot-context weights.

        Each block requests the lower-order probabilities of its suffixes (its n-grams without their first word).
        """
        exchange = self.exchange
        order = len(lower_model.levels) + 1
        level_bc = self.share(level)
        lower_level_bc = self.share(lower_model.levels[-1])

        def request_probabilities(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, ngrams in zip(batch["block"], batch["grams"]):
                    suffixes = tally(unpack_records(ngrams.as_py())[1:-1])[:-1]
                    yield exchange.ask(
                        block.as_py(),
                        NgramLevel(**lower_level_bc.value).block_of(suffixes),
                        suffixes,
                        order - 1,
                    )

        def look_up_probabilities(row: pa.Table, packets: pa.Table) -> pa.Table:
            if not packets.num_rows:
                return packets_to_table([])
            lookup = build_block_lookup(NgramLevel(**lower_level_bc.value), row)
            requests = unpack_packets(packets)
            probabilities, _ = lookup.chances(
                requests[:-1], lookup.count(requests[:-1])
            )
            return exchange.answer(
                get_block_id(packets), requests, probabilities.view(np.uint64)
            )

        def compute_block_backoffs(row: pa.Table, responses: pa.Table) -> pa.Table:
            table = unpack_records(row["grams"][0].as_py())
            level = NgramLevel(**level_bc.value)
            suffixes, inverse = distinct_tuples(table[1:-1])
            lower_probabilities = align_responses(
                NgramLevel(**lower_level_bc.value).block_of(suffixes), responses
            ).view(np.float64)[inverse]
            starts = context_starts(table)
            sums = np.add.reduceat(
                np.stack(
                    [
                        table[-1].astype(float),
                        level.loss(table[-1]),
                        lower_probabilities,
                    ]
                ),
                starts,
                axis=1,
            )
            backoffs = (
                compute_backoff_weights(*sums)[1]
                .astype(np.float32)
                .view(np.uint32)
                .astype(np.uint64)
            )
            slots = level.hot_contexts.get_indexer(hash_ngrams(table[:-2, starts]))
            partial_sums = pa.StructArray.from_arrays(
                [
                    slots[slots >= 0],
                    pa.array(list(sums.T[slots >= 0]), pa.list_(pa.float64())),
                ],
                ["slot", "sums"],
            )
            partial_sums = pa.ListArray.from_arrays(
                [0, len(partial_sums)], partial_sums
            )
            return pa.table(
                {
                    "block": row["block"],
                    "backoffs": [pack_records(backoffs[None])],
                    "shares": partial_sums,
                }
            )

        path = f"{self.folder}/backoffs-{order}"
        ngrams = counts.select("turn", "block", "grams")
        requests = exchange.delivered(
            ngrams.mapInArrow(request_probabilities, PACKET_SCHEMA)
        )
        responses = (
            lower_model.table(order - 1)
            .groupBy("turn")
            .cogroup(requests)
            .applyInArrow(look_up_probabilities, PACKET_SCHEMA)
        )
        block_backoffs = (
            ngrams.groupBy("turn")
            .cogroup(exchange.delivered(responses))
            .applyInArrow(compute_block_backoffs, _BACKOFFS_SCHEMA)
        )
        _write_bucketed(block_backoffs, path, exchange.blocks)
        level_bc.destroy()
        lower_level_bc.destroy()

        partial_sums = _read_bucketed(
            self.spark, path, _BACKOFFS_SCHEMA, exchange.blocks
        ).select(inline("shares"))
        slots, *totals = (
            partial_sums.groupBy("slot")
            .agg(*[F.sum(col("sums")[n]) for n in range(3)])
            .toArrow()
            .columns
        )
        sums = np.zeros((3, len(level.hot_contexts)))
        sums[:, slots.to_numpy()] = [values.to_numpy() for values in totals]
        denominators, backoffs = compute_backoff_weights(*sums)
        return replace(level, denominators=denominators, backoffs=backoffs)


def _select_common_words(
    counts: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and counts of the most frequent words, in descending order of count.

    The minimum count is the smallest power of two that selects at most ``max_words`` words.
    """
    histogram = (
        counts.select(posexplode("magnitudes")).groupBy("pos").sum("col").collect()
    )
    min_count = next(
        2**power
        for power in range(64)
        if sum(n for magnitude, n in histogram if magnitude >= power) <= max_words
    )

    def filter_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in (
            unpack_records(ngrams.as_py()).view(np.int64)
            for batch in batches
            for ngrams in batch["grams"]
        ):
            yield pa.record_batch(
                list(table.compress(table[1] >= min_count, axis=1)), ["word", "n"]
            )

    common_words = (
        counts.select("grams")
        .mapInArrow(filter_common_words, "word bigint, n bigint")
        .toArrow()
    )
    common_words = common_words.sort_by([("n", "descending"), ("word", "ascending")])
    return common_words["word"].to_numpy().view(np.uint64), common_words["n"].to_numpy()


def train_katz_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    *,
    text: str = "text",
    reliable_count: int = 5,
    block_tokens: int = 2**20,
    broadcast_entries: int = 2**20,
) -> KatzModel:
    """Count all n-grams up to ``order`` and save the model to ``folder``, a new directory on shared storage.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended, so a null or empty
    text has one token. Duplicate rows are counted each time they occur. Counts up to ``reliable_count`` are
    discounted. The discounted unigram mass is spread uniformly over the out-of-vocabulary words, whose number is
    assumed to be the vocabulary size plus one. With no training data, every token has probability 1.

    ``block_tokens`` is the number of tokens a task processes at a time. ``broadcast_entries`` limits how many words,
    and how many n-grams per order, have their statistics broadcast. Neither affects the probabilities, and nothing is
    pruned.
    """
    if min(order, reliable_count, block_tokens, broadcast_entries) < 1:
        raise ValueError(
            "order, reliable_count, block_tokens and broadcast_entries must be positive"
        )
    spark = docs.sparkSession
    trainer = _Trainer(
        docs.select(column(text).cast("string").alias("text")),
        folder,
        reliable_count,
        block_tokens,
    )
    num_blocks = trainer.exchange.blocks

    def hash_start_context(length: int) -> np.ndarray:
        return hash_ngrams(np.full((length, 1), START, np.uint64))

    level = _build_routing_level(
        num_blocks, hash_start_context(0), np.array([num_blocks]), 1
    )
    counts = trainer.count(1, spark.sparkContext.broadcast(pd.Index([])), level, np.inf)
    num_tokens, vocab_size, discounts, total_discount = trainer.summary(counts)
    word_hashes, word_counts = _select_common_words(counts, broadcast_entries)
    denominators, log_leftover_mass = compute_backoff_weights(
        np.array([float(num_tokens)]), np.array([total_discount]), np.zeros(1)
    )
    # Fewer than broadcast_entries n-grams per order can exceed this threshold, and any word that does is a common word.
    hot_threshold = max(2 * num_tokens // broadcast_entries + 1, _MIN_HOT_COUNT)
    tokens_per_salt = block_tokens // 16 + 1
    ranks = np.arange(
        1, np.count_nonzero(word_counts > hot_threshold) + 1, dtype=np.uint64
    )
    level = replace(
        level,
        losses=discounts,
        hot_grams=pd.Index(hash_ngrams(ranks[None])),
        hot_counts=word_counts,
    )
    level = replace(
        level,
        denominators=denominators,
        backoffs=log_leftover_mass - np.log10(vocab_size + 1),
    )
    model = KatzModel(
        spark,
        folder,
        num_tokens,
        vocab_size,
        block_tokens,
        pd.Index(word_hashes),
        (level,),
    )

    common_words_bc = spark.sparkContext.broadcast(model.common_words)
    for length in range(2, order + 1):
        hot_contexts = np.append(
            level.hot_grams.to_numpy(), hash_start_context(length - 1)
        )
        context_counts = np.append(
            level.hot_counts[: len(level.hot_grams)], trainer.documents
        )
        level = _build_routing_level(
            num_blocks, hot_contexts, context_counts, tokens_per_salt
        )
        counts = trainer.count(length, common_words_bc, level, hot_threshold)
        hot_buffers = (
            counts.select("hot").where("length(hot) > 0").toArrow()["hot"].to_pylist()
        )
        hot_table = (
            np.frombuffer(b"".join(hot_buffers), np.uint64).reshape(-1, length + 1).T
        )
        level = replace(
            level,
            hot_grams=pd.Index(hash_ngrams(hot_table[:-1])),
            hot_counts=hot_table[-1].astype(np.int64),
        )
        level = trainer.normalise(
            counts, replace(level, losses=trainer.summary(counts)[2]), model
        )
        model = replace(model, levels=(*model.levels, level))
    common_words_bc.destroy()
    model.save()
    return model
