"""Shuffling many small numeric records as a few large ones.

Every task sorts its records into slices by a key and ships each slice as one binary value of a
numpy record array, so Spark neither stores nor sorts them one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED = "slice int, records binary"


def slice_count(spark: SparkSession) -> int:
    """As many slices as the session gives a shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_slices(records: np.ndarray, keys: np.ndarray, slices: int) -> pa.RecordBatch:
    """Rows of :data:`PACKED`. Records with equal keys (unsigned 64-bit) share a slice."""
    to = (keys % np.uint64(slices)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    records, to = records[order], to[order]
    starts = np.flatnonzero(np.diff(to, prepend=-1))
    parts = [part.tobytes() for part in np.split(records, starts[1:])] if len(records) else []
    return pa.record_batch([pa.array(to[starts], pa.int32()), pa.array(parts, pa.binary())],
                           names=["slice", "records"])


def map_slices(packed: DataFrame, slices: int, dtype: np.dtype, schema: str,
               work: Callable[[np.ndarray], Iterable[pa.RecordBatch]]) -> DataFrame:
    """Apply ``work`` to the whole record array of each slice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if number != current and parts:
                    yield from work(np.frombuffer(b"".join(parts), dtype))
                    parts = []
                current = number
                parts.append(part.as_py())
        if parts:
            yield from work(np.frombuffer(b"".join(parts), dtype))

    return (packed.repartition(slices, "slice").sortWithinPartitions("slice")
            .mapInArrow(run, schema))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# A random value for each byte, for hashes of byte strings.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
