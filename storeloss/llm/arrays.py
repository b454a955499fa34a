"""NumPy and Arrow helpers for the work that operators do inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def chunk_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive slices whose weights add up to ``size`` at most, plus that of their last item."""
    firsts = np.flatnonzero(run_start_mask((np.cumsum(weights) - weights) // size))
    return (
        slice(first, last) for first, last in pairwise([*firsts.tolist(), len(weights)])
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Batches cut again, between rows, to about ``size`` bytes of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[rows] for rows in chunk_by_weight(lengths + 1, size))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row and each one that differs from the row before it in some column."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return marks


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` integers from ``starts`` on, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as a column of arrays."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls, end to end, and the offsets of its values in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_tuples(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """For integers shaped (rows, tables, length), one signed key per row and table.

    Equal tuples of different tables get different keys.
    """
    keys = mix64(
        np.arange(1, values.shape[1] + 1, dtype=np.uint64) + np.uint64(seed << 32)
    )
    for column in np.moveaxis(values, 2, 0):
        keys = mix64(keys + column.astype(np.uint64))
    return np.ascontiguousarray(keys).view(np.int64)


@dataclass(frozen=True)
class Words:
    """The words of several texts, in order, as places in their joint ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of which is null, at white space."""
        # After a final blank, Arrow reads past the text and may leave the blank on the last word.
        split = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
        encoded = split.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        counts = np.diff(counts_to_offsets(filled)[split.offsets.to_numpy()])
        return cls(encoded.dictionary, codes[filled], counts)
