"""Word tokenization that is robust to minor edits, and local alignment of token sequences."""

import unicodedata
from typing import NamedTuple

import numpy as np

from reelstream.llm import arrays

MATCH, MISMATCH, GAP = 2, -1, -1

# Kana and Han are written without spaces, so each character is a separate token.
_CJK_CODE_POINT_RANGE = 0x3040, 0xA000

# Pack an alignment's start index into the low bits of its score to avoid a traceback pass.
_SCORE_UNIT = 2**32


class Tokens(NamedTuple):
    """Flattened tokens for a batch: hashes, per-text bounds, and offsets within each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Alignment(NamedTuple):
    """A local alignment's score and its token span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


class Tokenizer:
    """Splits texts into alphanumeric tokens, ignoring case, accents and character width."""

    def __init__(self):
        self._folded = np.array(
            [
                *(_normalize_character(chr(code_point)) for code_point in range(2**16)),
                0,
            ],
            np.uint16,
        )

    def __call__(self, texts: list[str | None]) -> Tokens:
        """Tokenize a batch of texts. Non-BMP characters (mostly emoji) act as delimiters."""
        texts = [text or "" for text in texts]
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        normalized = self._folded.take(code_points, mode="clip")
        in_word = normalized > 0
        in_non_cjk_word = in_word & (
            (normalized < _CJK_CODE_POINT_RANGE[0])
            | (normalized >= _CJK_CODE_POINT_RANGE[1])
        )
        is_continuation = np.pad(in_non_cjk_word[:-1] & in_non_cjk_word[1:], 1)
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        text_offsets = arrays.counts_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        bounds = np.searchsorted(starts, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
        hashes = arrays.RollingHash(normalized).between(starts, ends)
        return Tokens(hashes, bounds, starts - base_offsets, ends - base_offsets)


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of two sequences, computing the scoring matrix row by row."""
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * _SCORE_UNIT
    row, best = initial_row, Alignment(0, 0, 0)
    for token in query:
        match_scores = np.where(
            passage == token, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        candidate_scores = np.maximum(initial_row, row + GAP * _SCORE_UNIT)
        np.maximum(
            candidate_scores[1:], row[:-1] + match_scores, out=candidate_scores[1:]
        )
        row = np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), _SCORE_UNIT)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def align_near_seeds(
    query: np.ndarray, text: np.ndarray, seeds: np.ndarray
) -> Alignment:
    """Find the best alignment among passages within twice the query length of a seed."""
    radius = 2 * len(query)
    seeds = np.sort(seeds)
    best = Alignment(0, 0, 0)
    for cluster in np.split(seeds, np.flatnonzero(np.diff(seeds) > 2 * radius) + 1):
        offset = max(int(cluster[0]) - radius, 0)
        score, start, end = smith_waterman(query, text[offset : cluster[-1] + radius])
        if score > best.score:
            best = Alignment(score, offset + start, offset + end)
    return best


def _normalize_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    base_char, *rest = unicodedata.normalize("NFKD", character)
    only_combining_marks = all(unicodedata.combining(mark) for mark in rest)
    return ord((base_char if only_combining_marks else character).casefold()[0]) % 2**16
