"""Helpers for running NumPy and Arrow kernels on size-bounded slices within Spark tasks."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Kernel = Callable[[pa.Array], pa.Array]

# A kernel's working memory is tens of times the size of its input.
SLICE_BYTES = 2 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below a multiple of SLICE_BYTES, because a batch includes the row that takes it over the limit.
_BATCH_BYTES = 8_000_000


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few MB, unless the session already sets a size.

    The JVM and the worker each hold several copies of a batch, which dominates memory use at Spark's 64 MB default.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def run_with_memory_cleanup(task: Iterator) -> Iterator:
    """Run a task's generator so that it reuses freed memory, then release that memory from the long-lived worker."""
    # Raise glibc's mmap threshold by freeing a large block. Otherwise every large temporary array causes page faults.
    np.empty(31 * 2**20, np.uint8)
    yield from task
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and the strings' offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ascii_char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    lookup_table = np.isin(np.arange(256), list(characters.encode())).tobytes()
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at the given element offsets into an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def iter_bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or list array with at most `limit` bytes or items. A larger value gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_kernel(
    kernel_factory: Callable[[], Kernel], column: Column, result_type: str
) -> Column:
    """Apply a kernel to a string or list column as an Arrow UDF, calling `kernel_factory` once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in iter_bounded_slices(batch):
                yield kernel(batch[row_slice])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run_with_memory_cleanup(process_batches(batches))

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(run, result_type)(column)
