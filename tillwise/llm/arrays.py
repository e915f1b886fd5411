"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_sequences(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def starts_run(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, next_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next element's hash to produce (n+1)-gram hashes."""
    return mix_hashes(ngram_hashes) + next_hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of ``n`` consecutive elements."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:num_ngrams]
    for shift in range(1, n):
        ngram_hashes = extend_ngram_hashes(
            ngram_hashes, hashes[shift : shift + num_ngrams]
        )
    return ngram_hashes


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of an Arrow string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence as a binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_binary_array`` into flat values and offsets."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.cast(pa.large_binary()).combine_chunks()
    data, offsets = get_string_buffers(blobs)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
