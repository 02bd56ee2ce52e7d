"""Shuffle billions of small numeric records as compressed packets.

Storing each n-gram as a Spark row takes about ten times the bytes of the n-gram itself. Instead, each task serializes
all its records for a block into one binary packet, Spark groups the packets by block, and the receiving task
deserializes them back into NumPy arrays.

Records are stored as a uint64 matrix with one row per field. A record's block must be a deterministic function of its
content, so that a retried task sends every record to the same block.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, pmod, shiftleft, shiftright, spark_partition_id

from statlens.llm.arrays import bounded_slices, stable_argsort
from statlens.session import get_shuffle_partitions

PACKET_SCHEMA = "block int, kind int, records bigint, payload binary"
_PACKET_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "kind": pa.int32(),
        "records": pa.int64(),
        "payload": pa.binary(),
    }
)

# Maximum number of destinations per task. With more blocks than this, a multi-hop shuffle keeps the packets large.
FAN_OUT_CONF_KEY = "spark.statlens.llm.fanOut"

_HEADER_FORMAT = "<HHQ"
# Values at or above this sentinel are stored separately, and the sentinel marks their positions.
_WIDE_VALUE_MASK = 0xFF000000


def build_records(*fields: np.ndarray | int) -> np.ndarray:
    """Build a record matrix from integer arrays and scalars. Negative values keep their bit pattern."""
    return np.stack(np.broadcast_arrays(*fields), dtype=np.uint64, casting="unsafe")


def pack_records(records: np.ndarray, sorted_fields: int = 0) -> bytes:
    """Compress records, delta-encoding the first ``sorted_fields`` fields, by which they should be sorted ascending."""
    num_fields, num_records = records.shape
    values = records.copy()
    same_prefix = np.ones(max(num_records - 1, 0), bool)
    for field in range(sorted_fields):
        values[field, 1:] -= records[field, :-1] * same_prefix
        same_prefix &= values[field, 1:] == 0
    # Bytes of equal significance have similar distributions, so each byte plane is compressed separately.
    narrow = np.minimum(values, _WIDE_VALUE_MASK).astype(np.uint32)
    planes = np.stack(
        [(narrow >> 8 * byte).astype(np.uint8) for byte in range(4)], axis=1
    )
    sections = [
        *planes.reshape(4 * num_fields, num_records),
        values.take(np.flatnonzero(narrow == _WIDE_VALUE_MASK)).view(np.uint8),
    ]
    # Repeated sequences are rare, so minimize match finding and rely on entropy coding.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, hash_log=12, min_match=7
    )
    stream = zstandard.ZstdCompressor(compression_params=params).compressobj(
        size=sum(map(len, sections))
    )
    compressed = [
        stream.compress(section) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for section in sections
    ]
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, num_fields, sorted_fields, num_records),
            *compressed,
            stream.flush(),
        ]
    )


def unpack_records(payload: bytes) -> np.ndarray:
    """Decompress a payload produced by :func:`pack_records`."""
    num_fields, sorted_fields, num_records = struct.unpack_from(_HEADER_FORMAT, payload)
    data = zstandard.decompress(payload[struct.calcsize(_HEADER_FORMAT) :])
    planes = np.frombuffer(data, np.uint8, 4 * num_fields * num_records).reshape(
        num_fields, 4, num_records
    )
    narrow = planes[:, 3].astype(np.uint32)
    for byte in (2, 1, 0):
        narrow <<= 8
        narrow |= planes[:, byte]
    records = narrow.astype(np.uint64)
    records.put(
        np.flatnonzero(narrow == _WIDE_VALUE_MASK),
        np.frombuffer(data[planes.size :], np.uint64),
    )
    is_group_start = np.arange(num_records) == 0
    for values in records[:sorted_fields]:
        starts = np.flatnonzero(is_group_start)
        is_group_start |= values != 0
        prefix_sums = values.cumsum()[starts] - values[starts]
        values[starts[1:]] -= prefix_sums[1:] - prefix_sums[:-1]
        values.cumsum(out=values)
    return records


def _build_packets(
    block_ids: np.ndarray, records: np.ndarray, span: int, kind: int, sorted_fields: int
) -> pa.RecordBatch:
    """Build one packet per ``span`` consecutive blocks. Records that need another hop get their block ID appended."""
    destinations = block_ids // span
    if span > 1:
        records = np.vstack([records, block_ids.astype(np.uint64)])
    min_destination = destinations.min() if len(destinations) else 0
    sizes = np.bincount(destinations - min_destination)
    rows = np.ascontiguousarray(records.T)
    groups = np.split(
        stable_argsort(destinations - min_destination), np.cumsum(sizes[sizes > 0])
    )[:-1]
    payloads = [
        pack_records(rows.take(indices, axis=0).T, sorted_fields) for indices in groups
    ]
    columns = [
        min_destination + np.flatnonzero(sizes),
        [kind] * len(groups),
        list(map(len, groups)),
        payloads,
    ]
    return pa.RecordBatch.from_pydict(
        dict(zip(_PACKET_ARROW_SCHEMA.names, columns)), _PACKET_ARROW_SCHEMA
    )


def with_round_robin_key(df: DataFrame) -> DataFrame:
    """Add ``turn``, a key that distributes ``block`` values round-robin over any number of partitions or buckets.

    Spark partitions by the Murmur3 hash of the key. Blocks are few and large, so hashing their IDs directly would cause
    heavy skew. The key is the unique integer that hashes to the block ID, computed by inverting each step of Murmur3.
    """

    def invert_multiply(value: Column, factor: int) -> Column:
        inverse = (pow(factor, -1, 2**32) + 2**31) % 2**32 - 2**31
        return pmod(value * inverse, 2**32)

    def invert_xorshift(value: Column, bits: int) -> Column:
        return reduce(
            lambda acc, shift: acc.bitwiseXOR(shiftright(value, shift)),
            range(bits, 32, bits),
            value,
        )

    def rotate_right(value: Column, bits: int) -> Column:
        return pmod(shiftright(value, bits) + shiftleft(value, 32 - bits), 2**32)

    key = invert_xorshift(col("block").cast("bigint"), 16)
    key = invert_xorshift(
        invert_multiply(
            invert_xorshift(invert_multiply(key, 0xC2B2AE35), 13), 0x85EBCA6B
        ),
        16,
    )
    df = df.withColumn("turn", invert_multiply(key.bitwiseXOR(4) - 0xE6546B64, 5))
    key = invert_multiply(
        rotate_right(
            invert_multiply(rotate_right(col("turn"), 13).bitwiseXOR(42), 0x1B873593),
            15,
        ),
        0xCC9E2D51,
    )
    return df.withColumn("turn", (key.bitwiseXOR(2**31) - 2**31).cast("int"))


def get_block_id(group: pa.Table) -> int:
    """Return the block ID of a group of rows."""
    return group["block"][0].as_py()


def packets_to_table(batches: list[pa.RecordBatch]) -> pa.Table:
    """Combine zero or more packet batches into a table that a grouped map function can return."""
    return pa.Table.from_batches(batches, _PACKET_ARROW_SCHEMA)


def unpack_packets(packets: pa.Table) -> np.ndarray:
    """Unpack and concatenate the records of one or more packets of the same kind."""
    return np.hstack(
        [unpack_records(payload.as_py()) for payload in packets["payload"]]
    )


def unpack_packets_in_chunks(
    packets: pa.Table, max_records: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(kind, records)`` chunks, for processing that does not need a whole block in memory at once."""
    kinds = packets["kind"].to_numpy()
    for kind in np.unique(kinds):
        kind_packets = packets.filter(kinds == kind)
        for chunk in bounded_slices(kind_packets["records"].to_numpy(), max_records):
            yield int(kind), unpack_packets(kind_packets[chunk])


@dataclass(frozen=True)
class Exchange:
    """Routes records to blocks numbered from 0. Records sent to a block in one call arrive together and in order."""

    blocks: int
    fan_out: int

    @classmethod
    def of(cls, spark: SparkSession, num_blocks: int) -> Exchange:
        """Create an exchange with exactly ``num_blocks`` blocks."""
        return cls(num_blocks, max(int(spark.conf.get(FAN_OUT_CONF_KEY, "512")), 2))

    @classmethod
    def sized(
        cls, spark: SparkSession, total_load: float, load_per_block: int
    ) -> Exchange:
        """Create an exchange with enough blocks for a measured load.

        Blocks shrink to as little as 1/16 of ``load_per_block`` to spread the work over all shuffle partitions.
        """
        min_blocks = total_load / load_per_block
        return cls.of(
            spark,
            math.ceil(
                max(min_blocks, min(16 * min_blocks, get_shuffle_partitions(spark)), 1)
            ),
        )

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.blocks:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def send(
        self,
        block_ids: np.ndarray,
        records: np.ndarray,
        *,
        kind: int = 0,
        sorted_fields: int = 0,
    ) -> pa.RecordBatch:
        """Build the packets that route each record to its block. Call this inside a task."""
        return _build_packets(
            block_ids.astype(np.int64, copy=False),
            records,
            self._spans()[0],
            kind,
            sorted_fields,
        )

    def delivered(self, packets_df: DataFrame) -> GroupedData:
        """Shuffle the packets through any intermediate hops and group them by destination block."""
        spans = self._spans()
        for span, next_span in zip(spans, spans[1:]):
            packets_df = _relay_packets(packets_df, span, next_span)
        return with_round_robin_key(packets_df).groupBy("turn")

    def ask(
        self,
        requester_id: int,
        block_ids: np.ndarray,
        requests: np.ndarray,
        sorted_fields: int,
    ) -> pa.RecordBatch:
        """Send records that expect a response, appending the requesting block's ID as the last field."""
        return self.send(
            block_ids,
            build_records(*requests, requester_id),
            sorted_fields=sorted_fields,
        )

    def answer(
        self, responder_id: int, requests: np.ndarray, responses: np.ndarray
    ) -> pa.Table:
        """Send one response value per request. The requests are not sent back; see :func:`align_responses`."""
        return packets_to_table(
            [self.send(requests[-1], build_records(responder_id, responses))]
        )


def align_responses(block_ids: np.ndarray, packets: pa.Table) -> np.ndarray:
    """Reorder responses to match the requests of one :meth:`Exchange.ask` call, given their destination blocks."""
    responder_ids, responses = unpack_packets(packets)
    aligned = np.empty_like(responses)
    aligned[stable_argsort(block_ids)] = responses[stable_argsort(responder_ids)]
    return aligned


def _relay_packets(packets_df: DataFrame, span: int, next_span: int) -> DataFrame:
    """Run one hop, salting the packets for ``span`` blocks into ``span`` groups of about one block's load each."""

    def repack(packets: pa.Table) -> pa.Table:
        chunks = unpack_packets_in_chunks(packets, 2**20)
        return packets_to_table(
            [
                _build_packets(chunk[-1].view(np.int64), chunk[:-1], next_span, kind, 0)
                for kind, chunk in chunks
            ]
        )

    salted_df = packets_df.withColumn("lane", spark_partition_id() % span)
    return salted_df.groupBy("block", "lane").applyInArrow(repack, PACKET_SCHEMA)
