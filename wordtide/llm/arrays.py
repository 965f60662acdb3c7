"""NumPy and Arrow helpers used inside Spark tasks."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier (2**64 / golden ratio); mixes every input bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Character lookup tables cover the Basic Multilingual Plane; higher code points map to the last entry.
UNICODE_PLANE_SIZE = 1 << 16


def even_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size, each exceeding ``limit`` by at most one item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    split_points = np.linspace(0, total, math.ceil(total / limit) + 1)[1:-1]
    boundaries = sorted(
        {0, *np.searchsorted(ends, split_points, side="right").tolist(), len(ends)}
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def position_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[is_run_start(values)]


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets into it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack runs of numbers into binary values, which Spark transfers much faster than arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column created by ``pack_binary`` into a flat array."""
    return np.concatenate([raw_bytes(chunk)[0] for chunk in column.chunks]).view(dtype)


def python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list. Much faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text on ASCII whitespace, lowercasing only A-Z."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def lookup_indices(dictionary: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's index in ``dictionary``, or -1 if it is missing.

    ``keys`` must be distinct. The hash table is built on ``keys`` only.
    """
    key_indices = pc.index_in(dictionary, value_set=keys).fill_null(-1).to_numpy()
    positions = np.full(len(keys), -1)
    positions[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
    return positions
