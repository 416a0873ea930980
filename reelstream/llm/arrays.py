"""NumPy and Arrow helpers for work on a task's batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Working arrays are many times the size of their text. Slices this small keep them in the cache.
SLICE_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of several texts, end to end; text ``i`` has ``bounds[i]`` to ``bounds[i + 1]``."""

    strings: pa.Array
    bounds: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``length`` words inside one text: that text, and its start in it."""
        return ragged_indices(np.maximum(np.diff(self.bounds) - length + 1, 0))


class RollingHash:
    """Hashes of stretches of a sequence of 64-bit values, each found in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(
            len(values), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = counts_to_offsets(values * powers)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each stretch, which depends on its content alone."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Running totals that start with 0."""
    totals = np.cumsum(counts)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths laid end to end: each element's list, and its place in it."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of rows that are equal in all the columns."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings, end to end, and their offsets. Null counts as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(lists.values).to_numpy() > 0
    return Words(
        lists.values.filter(is_word),
        counts_to_offsets(is_word)[lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, taken eight bytes at a time."""
    data, offsets = get_string_buffers(strings)
    eight_bytes_at = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    lane_counts = (np.diff(offsets) + 7) // 8
    owners, lanes = ragged_indices(lane_counts)
    places = offsets[owners] + 8 * lanes
    left = offsets[owners + 1] - places
    lane_hashes = mix64(
        (eight_bytes_at[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)]) ^ mix64(left)
    )
    return np.diff(counts_to_offsets(lane_hashes)[counts_to_offsets(lane_counts)])


def slice_by_size(
    sizes: np.ndarray | pa.Array, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Cut rows into runs that exceed the limit on their total size by at most one row."""
    if isinstance(sizes, pa.Array):
        sizes = sizes.fill_null(0).to_numpy()
    starts, _ = find_runs(counts_to_offsets(sizes)[:-1] // limit)
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(sizes)]))


def map_text_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a function to all rows, in batches that hold about ``SLICE_BYTES`` of ``text``."""

    def work_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(pc.binary_length(batch["text"])):
                yield work(batch[part])

    return rows.mapInArrow(work_in_slices, schema)
