"""Moving between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about ``n_bytes`` of the column, since work on text takes many times its size."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = run_starts((np.cumsum(sizes) - sizes) // n_bytes)
        for start, length in zip(starts, run_lengths(starts, len(sizes)), strict=True):
            yield batch.slice(start, length)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets at which each starts and the last one ends."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the items from each offset to the next, as a binary column."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Stretches of the bytes, which may overlap, as a binary column."""
    content = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([content[start:stop] for start, stop in bounds], pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches starts when they are laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several stretches, one stretch after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The indexes at which any of the arrays takes another value, and index zero."""
    changes = np.ones(len(first), bool)
    np.not_equal(first[1:], first[:-1], out=changes[1:])
    for values in others:
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each value that equal values share, and for each number an index at which it occurs."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    examples = np.empty(len(encoded.dictionary), np.int64)
    examples[codes] = np.arange(len(codes))
    return codes, examples


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word, one to one. This is the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_odd_uint64(count: int) -> np.ndarray:
    """Odd 64-bit numbers that look random and are the same in every task."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
