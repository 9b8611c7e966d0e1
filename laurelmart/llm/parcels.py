"""Pack integer arrays into compressed rows, for shuffles that would be too large at one row per token.

A message is a row containing a few arrays, routed to a partition by its ``slot`` id. Each slot is
processed by its own task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ``figures`` holds numeric metadata that Spark can read without decompressing the arrays.
MESSAGE_SCHEMA = "slot int, name string, figures array<bigint>, arrays array<binary>"

_END_OF_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK

Arrays = list[np.ndarray]


class NamedMessages:
    """A slot's named messages, stored compressed and decompressed on access."""

    def __init__(self) -> None:
        self.sealed: dict[str, list[bytes]] = {}

    def array(self, name: str, index: int = 0) -> np.ndarray:
        """Return the array at ``index`` in the named message, or an empty array if there is no such message."""
        return (
            _decompress_array(self.sealed[name][index])
            if name in self.sealed
            else np.zeros(0, np.int64)
        )


SlotHandler = Callable[[int, NamedMessages, Iterator[Arrays]], Iterator[pa.RecordBatch]]


def make_message(
    slot: int, *arrays: np.ndarray, name: str | None = None, figures: Sequence[int] = ()
) -> pa.RecordBatch:
    """Build a single-row record batch matching ``MESSAGE_SCHEMA``."""
    return pa.record_batch(
        {
            "slot": pa.array([slot], pa.int32()),
            "name": pa.array([name], pa.string()),
            "figures": pa.array([list(figures)], pa.list_(pa.int64())),
            "arrays": pa.array(
                [list(map(_compress_array, arrays))], pa.list_(pa.binary())
            ),
        }
    )


def apply_per_slot(
    messages: DataFrame,
    n_slots: int,
    handler: SlotHandler,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Run ``handler(slot, named_messages, stream)`` for each slot that receives unnamed messages.

    ``stream`` decompresses unnamed messages one at a time, so a slot can receive any number of them.
    The slot's named messages are buffered in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(batch["slot"], batch["name"], batch["arrays"])
        )
        named_messages = NamedMessages()
        for slot, name, blobs in rows:
            if name is None:
                payloads = chain([blobs], (payload for _, _, payload in rows))
                yield from handler(
                    slot,
                    named_messages,
                    (list(map(_decompress_array, payload)) for payload in payloads),
                )
            else:
                named_messages.sealed[name] = blobs

    partitioned = messages.repartitionById(n_slots, "slot").sortWithinPartitions(
        F.col("name").isNull()
    )
    return partitioned.mapInArrow(process_partition, schema)


def _compress_array(values: np.ndarray) -> bytes:
    """Split ``values`` into byte planes and compress them with zstd. Non-decreasing arrays are delta-encoded first."""
    is_sorted = bool(np.all(values[1:] >= values[:-1]))
    unsigned = values.astype("<u8")
    if is_sorted:
        unsigned[1:] = np.diff(unsigned)
    byte_width = max((int(unsigned.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = unsigned.view(np.uint8).reshape(-1, 8).T[:byte_width]
    # Write each plane as a separate block so that its entropy coding fits its own byte distribution.
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(_END_OF_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width, is_sorted]), *blocks, compressor.flush()])


def _decompress_array(blob: bytes) -> np.ndarray:
    """Decompress ``blob`` to int32 if its header guarantees that the values fit, otherwise to int64."""
    byte_width, is_sorted = blob[:2]
    planes = np.frombuffer(zstandard.decompress(blob[2:]), np.uint8).reshape(
        byte_width, -1
    )
    value_bytes = np.zeros(
        (planes.shape[1], 8 if is_sorted or byte_width > 3 else 4), np.uint8
    )
    for i, plane in enumerate(planes):
        value_bytes[:, i] = plane
    values = value_bytes.view(f"<i{value_bytes.shape[1]}").ravel()
    return values.cumsum(out=values) if is_sorted else values
