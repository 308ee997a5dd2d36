"""NumPy views of Arrow columns, for kernels that process many short sequences as one flat array with offsets."""

import numpy as np
import pyarrow as pa


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` array and row offsets for a string or binary column, which must not contain nulls."""
    binary_array = column.cast(pa.large_binary())
    binary_array = (
        binary_array.combine_chunks()
        if isinstance(binary_array, pa.ChunkedArray)
        else binary_array
    )
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with ``values[offsets[i]:offsets[i + 1]]`` in row ``i``. Inverse of :func:`unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(column: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value. Hashes are deterministic across processes."""
    data, offsets = unpack(column)
    positions = ranges(1, np.diff(offsets)).view(np.uint64)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix(positions << 8 | data))]
    )
    return mix(np.diff(prefix_sums[offsets]))
