"""Serialize arrays to compressed binary values, which are much smaller than rows to store and shuffle."""

import numpy as np
import pyarrow as pa


def pack(*arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize arrays of any length and type to a single compressed Arrow IPC stream."""
    lists = {
        str(i): pa.LargeListArray.from_arrays([0, len(array)], array)
        for i, array in enumerate(arrays)
    }
    batch = pa.record_batch(lists)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(value: pa.BinaryScalar) -> list[pa.Array]:
    """Deserialize the arrays written by ``pack``."""
    stream = pa.ipc.open_stream(
        value.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [column.flatten() for column in stream.read_next_batch().columns]


def pack_counts(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays with ``pack``, downcasting each to the smallest dtype that fits."""
    return pack(
        *[array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays]
    )


def unpack_counts(value: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by ``pack_counts`` as int64."""
    return [array.to_numpy().astype(np.int64) for array in unpack(value)]


def scatter_to_matrix(
    vectors: pa.ChunkedArray, indices: np.ndarray, width: int, num_columns: int
) -> np.ndarray:
    """Build a ``width`` x ``num_columns`` matrix with ``vectors`` at the column ``indices`` and zeros elsewhere."""
    matrix, start = np.zeros((width, num_columns)), 0
    for chunk in vectors.chunks:
        matrix[:, indices[start : start + len(chunk)]] = (
            chunk.flatten().to_numpy().reshape(-1, width).T
        )
        start += len(chunk)
    return matrix
