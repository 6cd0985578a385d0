"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the generator's increment and the finalizer's multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a pseudorandom bijection."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and lengths of a numeric list array, treating nulls as empty."""
    return (
        list_array.flatten().to_numpy(),
        pc.list_value_length(list_array).fill_null(0).to_numpy(),
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Pack each sequence (or each matrix row, without ``offsets``) as little-endian bytes."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    data = np.ascontiguousarray(values, values.dtype.newbyteorder("<")).reshape(-1)
    offsets_buf = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, pa.py_buffer(data)]
    )


def from_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat UTF-8 bytes and offsets of a string array, treating nulls as empty."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buf, data_buf = filled.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64, len(filled) + 1, 8 * filled.offset)
    utf8_bytes = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
    return utf8_bytes, offsets - offsets[0]
