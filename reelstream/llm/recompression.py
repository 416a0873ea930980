"""Recompression: parse token sequences so that equal substrings get the same interior symbols.

Each round compresses every run of one symbol, then partitions the alphabet into left and right
symbols and compresses every left-right pair (Jeż, "Recompression: a simple and powerful technique
for word equations", JACM 2016). Symbol ids and left/right assignments are content hashes, so they
are consistent across tasks without a shared dictionary.

Whether a symbol forms depends on a few neighbours. Each symbol therefore tracks its *context*, the
token range that determines it: the same tokens always produce the same symbol.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from reelstream.llm.arrays import RollingHash, mix64, find_runs

_LEVEL_BITS = 6
_TOP_LEVEL = 2**_LEVEL_BITS - 1


class Symbols(NamedTuple):
    """One parse level: each symbol's id (``names``) and the token offsets of its context."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_window_anchors(
    tokens: np.ndarray, rolling_hash: RollingHash, window: int
) -> np.ndarray:
    """Return each sliding window's anchor: the highest-level symbol whose context lies inside it.

    One window starts at each token. Its anchor depends only on its content, so equal windows have
    equal anchors and texts can be concatenated for parsing. Contexts are capped at two fifths of
    the window, which lets many neighbouring windows share an anchor. The anchor id encodes the
    symbol's level and context.
    """
    max_context = max(2 * window // 5, 1)
    block_size = window - max_context + 1
    # A symbol is a candidate for windows ending between its context end and context start + window.
    # Two blocks cover that range, so record it at each block start for the rolling max to propagate.
    best_anchors = np.zeros(len(tokens) + window, np.uint64)
    for level, symbols in enumerate(iter_parse_levels(tokens, beyond=window)):
        is_eligible = symbols.ends - symbols.starts <= max_context
        if not is_eligible.any() or level > _TOP_LEVEL:
            break
        symbol_ids, starts, ends = (column[is_eligible] for column in symbols)
        context_hashes = symbol_ids ^ rolling_hash.between(starts, ends)
        anchors = context_hashes >> _LEVEL_BITS | level << (64 - _LEVEL_BITS)
        np.maximum.at(best_anchors, ends, anchors)
        np.maximum.at(best_anchors, starts + max_context, anchors)
    return _rolling_maximum(best_anchors, block_size)[window:]


def iter_parse_levels(tokens: np.ndarray, beyond: int) -> Iterator[Symbols]:
    """Yield the tokens, then the symbols after each compression round, indefinitely.

    If a symbol depends on an out-of-bounds neighbour, its context extends ``beyond`` tokens past
    that end of the sequence.
    """
    symbols = Symbols(tokens, np.arange(len(tokens)), np.arange(len(tokens)) + 1)
    sentinels = -beyond, len(tokens) + beyond
    for level in count(1):
        yield symbols
        symbols = _compress_pairs(_compress_runs(symbols, sentinels), sentinels, level)


def _compress_runs(symbols: Symbols, sentinels: tuple[int, int]) -> Symbols:
    """Merge each run into one symbol, whose context includes the two neighbours that delimit it."""
    run_starts, run_lengths = find_runs(symbols.names)
    symbol_ids = mix64(symbols.names[run_starts] + run_lengths.astype(np.uint64))
    return Symbols(
        symbol_ids,
        *_context_bounds(symbols, run_starts - 1, run_starts + run_lengths, sentinels)
    )


def _compress_pairs(
    symbols: Symbols, sentinels: tuple[int, int], level: int
) -> Symbols:
    """Merge each adjacent left-right pair into one symbol.

    Whether a left symbol merges depends on its successor, and a right symbol on its predecessor.
    """
    symbol_ids = symbols.names.copy()
    is_left = (mix64(symbol_ids ^ level) & 1).astype(bool)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    symbol_ids[pair_starts] = mix64(
        mix64(symbol_ids[pair_starts]) + symbol_ids[pair_starts + 1]
    )
    keep_indices = np.delete(np.arange(len(symbol_ids)), pair_starts + 1)
    last = keep_indices + is_left[keep_indices]
    return Symbols(
        symbol_ids[keep_indices], *_context_bounds(symbols, last - 1, last, sentinels)
    )


def _context_bounds(
    symbols: Symbols, first: np.ndarray, last: np.ndarray, sentinels: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined context bounds of symbols ``first`` through ``last``.

    Index -1 and the index one past the end map to ``sentinels``.
    """
    return (
        np.append(symbols.starts, sentinels[0])[first],
        np.append(symbols.ends, sentinels[1])[last],
    )


def _rolling_maximum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[step:] = np.maximum(values[step:], values[:-step])
        current_width += step
    return values
