"""Helpers for converting between Arrow batches and flat NumPy arrays with bounded task memory."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Token ids are serialized to binary as little-endian unsigned 32-bit integers.
TOKEN_TYPE = np.dtype("<u4")
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 4 * 2**20
# Workers are reused, and by default the Arrow and C library allocators each retain their peak
# memory. These settings select a single allocator that releases large blocks immediately.
WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(2**20),
}


def configure_workers(spark: SparkSession) -> None:
    """Limit Python worker memory usage without overriding existing settings.

    Arrow batches are capped at `SLICE_BYTES`. Spark's defaults suit narrow rows; with full
    documents, each task would hold hundreds of megabytes off-heap. In local mode, the workers'
    `PYTHONPATH` also defaults to this package's location; on a cluster, ship the package instead.
    """
    sc = spark.sparkContext
    spark.conf.set(
        ARROW_BATCH_BYTES_KEY, spark.conf.get(ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES))
    )
    for name, value in WORKER_ENVIRONMENT.items():
        sc.environment.setdefault(name, value)
    if sc.master.startswith("local"):
        sc.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounded_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of `values` of about `max_bytes` each. Oversized strings are never split."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // max_bytes)) + 1), len(values)]
    return map(slice, boundaries, boundaries[1:])


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate the binary `parts` between each pair of consecutive offsets."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts), pa.scalar(b"", parts.type)
    )


def pack_ids(token_ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(token_ids, TOKEN_TYPE).tobytes()
