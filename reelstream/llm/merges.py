"""Priority-based byte-pair encoding (BPE) merges with seeded dropout.

Every pair of adjacent symbols that forms a vocabulary piece is a merge candidate. The best-ranked
candidate is merged, leftmost first on ties, and the two resulting pairs become candidates. With
dropout, a hash of the candidate and its position decides whether it is skipped (Provilkov,
Emelianenko and Voita, "BPE-Dropout", ACL 2020), so results are independent of batching,
partitioning and retries.

No merge can span two characters that are never adjacent in any piece. Splitting at those boundaries
gives short independent segments, which are vectorized as the rows of a matrix.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from reelstream.llm.arrays import slice_by_size

# Sentinel for a symbol that was merged into its left neighbor; also separates texts.
ABSENT = -1

_NO_MERGE = np.iinfo(np.int32).max
_MATRIX_WIDTHS = (1, 4, 8, 16, 32, 64)
_SYMBOLS_PER_BLOCK = 2**18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class MergeTable:
    """Lookup table from a vocabulary's symbol pairs to their merged ``piece`` and its ``rank``.

    Character pairs that occur only inside longer pieces are stored without a rank. A final unranked
    sentinel entry is the default for pairs that are not in the table.
    """

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        entries = {
            self.key(ids[left], ids[right]): (ABSENT, _NO_MERGE)
            for piece in ids
            for left, right in pairwise(piece)
        }
        for piece, piece_id in ids.items():
            for split_index in range(1, len(piece)):
                if (left := piece[:split_index]) in ids and (
                    right := piece[split_index:]
                ) in ids:
                    entries[self.key(ids[left], ids[right])] = (
                        piece_id,
                        rank_by_score[scores[piece]],
                    )
        self.pairs = pd.Index(list(entries), dtype=np.int64)
        columns = zip(*entries.values(), (ABSENT, _NO_MERGE))
        self.piece, self.rank = (np.array(column, np.int32) for column in columns)

    @staticmethod
    def key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
        """Pack a pair of piece ids into a single integer key."""
        return left * 2**31 + right


def apply_merges(
    symbols: np.ndarray, salts: np.ndarray, merges: MergeTable, dropout: float
) -> None:
    """Apply BPE merges to character ids in place. ``salts`` holds a random value per position."""
    entry_indices = merges.pairs.get_indexer(MergeTable.key(symbols[:-1], symbols[1:]))
    segment_offsets = np.concatenate(
        [[0], np.flatnonzero(entry_indices < 0) + 1, [len(symbols)]]
    )
    entry_indices = np.append(entry_indices, -1)
    for segment_slice in slice_by_size(np.diff(segment_offsets), _SYMBOLS_PER_BLOCK):
        offsets = segment_offsets[segment_slice.start : segment_slice.stop + 1]
        block = slice(offsets[0], offsets[-1])
        state = _MergeState(
            symbols[block], salts[block], entry_indices[block], merges, dropout
        )
        starts = offsets[:-1] - offsets[0]
        lengths = np.diff(offsets)
        for previous_width, width in pairwise(_MATRIX_WIDTHS):
            in_bucket = (previous_width < lengths) & (lengths <= width)
            state.advance_together(starts[in_bucket], lengths[in_bucket], width)
        for segment_index in np.flatnonzero(lengths > _MATRIX_WIDTHS[-1]):
            state.advance_alone(int(starts[segment_index]), int(lengths[segment_index]))
        symbols[block] = state.symbols[:-1]


def is_merge_dropped(
    salt: int | np.ndarray, pair_key: int | np.ndarray, dropout: float
) -> bool | np.ndarray:
    """Decide whether to drop a merge from its :meth:`MergeTable.key` and its left symbol's salt."""
    hash_value = (salt ^ pair_key) * _HASH_MULTIPLIER & 2**64 - 1
    hash_value = (hash_value ^ hash_value >> 32) * _HASH_MULTIPLIER & 2**64 - 1
    return hash_value >> 32 < round(dropout * 2**32)


class _MergeState:
    """Merge state for a block of segments.

    Each symbol, and its candidate merge with the next, is stored at the symbol's start position.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        salts: np.ndarray,
        entry_indices: np.ndarray,
        merges: MergeTable,
        dropout: float,
    ):
        self.symbols = np.append(symbols, ABSENT)
        self._salts = salts
        self._merges = merges
        self._dropout = dropout
        self._next = np.arange(len(self.symbols)) + 1
        self._previous = self._next - 2
        self._pieces = merges.piece[entry_indices]
        self._first_ranks = self._ranks(
            entry_indices, salts, MergeTable.key(symbols, self.symbols[1:])
        )

    def advance_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Fully merge segments of up to ``width`` characters, one merge per segment per step."""
        columns = np.arange(width)
        ranks = self._first_ranks.take(starts[:, None] + columns, mode="clip")
        ranks[columns >= lengths[:, None]] = _NO_MERGE
        while len(starts):
            best_columns = ranks.argmin(axis=1)
            active_rows = np.flatnonzero(
                ranks[np.arange(len(best_columns)), best_columns] != _NO_MERGE
            )
            ranks = ranks.take(active_rows, axis=0)
            starts = starts[active_rows]
            best_columns = best_columns[active_rows]
            rows = np.arange(len(best_columns))
            left = starts + best_columns
            ranks[rows, self._merge(left) - starts] = _NO_MERGE
            ranks[rows, best_columns] = self._propose(left)
            rows = np.flatnonzero(best_columns)
            predecessors = self._previous[left[rows]]
            ranks[rows, predecessors - starts[rows]] = self._propose(predecessors)

    def advance_alone(self, start: int, length: int) -> None:
        """Fully merge one long segment with a heap, since rescanning it per merge is quadratic."""
        ranks = dict(
            enumerate(self._first_ranks[start : start + length].tolist(), start)
        )
        heap = sorted((rank, left) for left, rank in ranks.items() if rank != _NO_MERGE)
        while heap:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            ranks[int(self._merge(left))] = _NO_MERGE
            for position in (
                (left, int(self._previous[left])) if left > start else (left,)
            ):
                ranks[position] = self._propose_one(position)
                if ranks[position] != _NO_MERGE:
                    heapq.heappush(heap, (ranks[position], position))

    def _merge(self, left: int | np.ndarray) -> int | np.ndarray:
        """Merge symbols with their successors and return the successors' former positions."""
        right = self._next[left]
        self.symbols[left], self.symbols[right] = self._pieces[left], ABSENT
        self._next[left] = new_successor = self._next[right]
        self._previous[new_successor] = left
        return right

    def _propose(self, left: np.ndarray) -> np.ndarray:
        pair_keys = MergeTable.key(self.symbols[left], self.symbols[self._next[left]])
        entry_indices = self._merges.pairs.get_indexer(pair_keys)
        self._pieces[left] = self._merges.piece[entry_indices]
        return self._ranks(entry_indices, self._salts[left], pair_keys)

    def _propose_one(self, left: int) -> int:
        pair_key = MergeTable.key(
            int(self.symbols[left]), int(self.symbols[self._next[left]])
        )
        salt = int(self._salts[left])
        if pair_key not in self._merges.pairs or is_merge_dropped(
            salt, pair_key, self._dropout
        ):
            return _NO_MERGE
        entry_index = self._merges.pairs.get_loc(pair_key)
        self._pieces[left] = self._merges.piece[entry_index]
        return int(self._merges.rank[entry_index])

    def _ranks(
        self, entry_indices: np.ndarray, salts: np.ndarray, pair_keys: np.ndarray
    ) -> np.ndarray:
        is_dropped = is_merge_dropped(salts, pair_keys.view(np.uint64), self._dropout)
        return np.where(is_dropped, _NO_MERGE, self._merges.rank[entry_indices])
