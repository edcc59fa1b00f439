"""Shuffle many small records as a few compressed blocks.

Shuffling a Spark row costs about twenty bytes and a microsecond, several times the cost of a suffix
or fingerprint itself. Each task therefore batches its records for a bucket into one row, a *block*.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from kindred.llm.arrays import run_starts
from kindred.runtime import shuffle_width

SHUFFLE_BLOCK_SCHEMA = "address int, kind string, payload binary"
# Above this many buckets, each block would hold few records, so the shuffle runs in two stages.
MAX_FAN_OUT = 4096


def group_by_partition_id(df: DataFrame, id_col: str, num_ids: int) -> GroupedData:
    """Group by a column of ids below ``num_ids``, avoiding the skew of hash partitioning."""
    num_partitions = min(num_ids, shuffle_width(df.sparkSession))
    return df.repartitionById(num_partitions, id_col).groupBy(id_col)


@dataclass(frozen=True)
class ShuffleRoute:
    """Serializes one ``kind`` of record and routes each record to its bucket.

    A record consists of its ``bucket``, the integer ``fields``, and a ``body`` of ``body_bytes`` bytes.
    """

    kind: str
    buckets: int
    fields: tuple[str, ...]
    body_bytes: int = 0

    def pack(self, sender_id: int, **columns: np.ndarray | int) -> pa.Table:
        """Serialize records, given as columns, into shuffle blocks."""
        records = np.zeros(len(columns["bucket"]), self._record)
        for name, values in columns.items():
            records[name] = values
        span = self._relay_span
        return self._parcels(
            records, records["bucket"] // span * span + sender_id % span
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Return blocks whose ``address`` is their final bucket, adding a relay shuffle if needed."""

        def repack_by_bucket(relay_blocks: pa.Table) -> pa.Table:
            records = self.unpack(relay_blocks)
            return self._parcels(records, records["bucket"])

        if self._relay_span == 1:
            return blocks
        return group_by_partition_id(blocks, "address", self.buckets).applyInArrow(
            repack_by_bucket, SHUFFLE_BLOCK_SCHEMA
        )

    def answer(
        self, blocks: DataFrame, func: Callable[[np.ndarray], pa.Table]
    ) -> DataFrame:
        """Shuffle records to their buckets and apply ``func`` to each bucket to produce new blocks."""
        buckets = group_by_partition_id(self.deliver(blocks), "address", self.buckets)
        return buckets.applyInArrow(
            lambda bucket_blocks: func(self.unpack(bucket_blocks)), SHUFFLE_BLOCK_SCHEMA
        )

    def unpack(self, blocks: pa.Table) -> np.ndarray:
        """Deserialize the records of this ``kind`` into a structured array, in no guaranteed order."""
        codec = zstandard.ZstdDecompressor()
        header_size = self._head_bytes
        record_size = self._record.itemsize
        parts = [np.empty((0, record_size), np.uint8)]
        for kind, payload in zip(
            blocks["kind"].to_pylist(), blocks["payload"], strict=True
        ):
            if kind == self.kind:
                buffer = np.frombuffer(codec.decompress(payload.as_buffer()), np.uint8)
                count = len(buffer) // record_size
                headers = buffer[: count * header_size].reshape(header_size, count).T
                parts.append(
                    np.hstack(
                        [
                            headers,
                            buffer[count * header_size :].reshape(
                                count, record_size - header_size
                            ),
                        ]
                    )
                )
        return np.ascontiguousarray(np.concatenate(parts)).view(self._record)[:, 0]

    @property
    def _record(self) -> np.dtype:
        header_fields = [(name, "<i8") for name in ("bucket", *self.fields)]
        return np.dtype([*header_fields, ("body", np.uint8, (self.body_bytes,))])

    @property
    def _head_bytes(self) -> int:
        return 8 * (1 + len(self.fields))

    @property
    def _relay_span(self) -> int:
        return 1 if self.buckets <= MAX_FAN_OUT else isqrt(self.buckets)

    def _parcels(self, records: np.ndarray, addresses: np.ndarray) -> pa.Table:
        order = np.argsort(addresses, kind="stable")
        starts = run_starts(addresses[order])
        record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)[
            order
        ]
        codec = zstandard.ZstdCompressor()
        header_size = self._head_bytes
        # Transpose the integer fields into byte planes so their unused high bytes compress away.
        payloads = [
            codec.compress(
                part[:, :header_size].T.tobytes() + part[:, header_size:].tobytes()
            )
            for part in np.split(record_bytes, starts)[1:]
        ]
        return pa.table(
            {
                "address": addresses[order[starts]].astype(np.int32),
                "kind": pa.repeat(self.kind, len(starts)),
                "payload": pa.array(payloads, pa.binary()),
            }
        )
