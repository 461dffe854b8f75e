"""Recompression of word sequences (Jeż, "Faster fully compressed pattern matching", 2015).

Each round replaces selected pairs of adjacent symbols, then runs of equal symbols, with new
symbols. A symbol's `name` is a hash of what it replaces, and that hash determines whether it can be
the left or right half of a pair. All tasks therefore assign the same hashes without a shared
dictionary, and a passage parses into the same symbols wherever it occurs, except near its ends.

Every symbol tracks its context: the range of words that were read to form it. Any other text that
contains those words is guaranteed to contain the symbol.
"""

from typing import NamedTuple

import numpy as np

# Shorter symbols are hashed with their neighbouring words to avoid frequent chance matches.
ANCHOR_WORDS = 5

_HASH_BITS = 60
_RUN_TAG = np.uint64(1 << 63)
# Odd 64-bit constants: the golden ratio and the two multipliers of SplitMix64.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Symbols(NamedTuple):
    """One level of the parse. Positions are word offsets, and ends are exclusive."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(values[indices] for values in self))


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor hash of the window starting at each word.

    The anchor is the longest symbol whose context lies inside the window. It therefore depends
    only on the window's words, and adjacent windows usually share an anchor.
    """
    anchor_words = min(ANCHOR_WORDS, window)
    ngram_hashes = hash_ngrams(word_hashes, anchor_words)
    anchors = np.zeros(len(word_hashes), np.uint64)
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    _update_anchors(anchors, symbols, ngram_hashes, anchor_words, window)
    for level in range(window.bit_length()):
        symbols, pairs = _merge_pairs(symbols, level)
        _update_anchors(anchors, symbols.at(pairs), ngram_hashes, anchor_words, window)
        symbols, runs = _merge_runs(symbols, word_hashes)
        _update_anchors(anchors, symbols.at(runs), ngram_hashes, anchor_words, window)
    return anchors


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each position, using prefix doubling."""
    hashes, covered = word_hashes, 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = _combine_hashes(hashes, np.roll(hashes, -step, axis=0))
        covered = covered + step
    return hashes


def _merge_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left/right pairs. Return all symbols and the indices of the new ones."""
    is_left = (symbols.name >> np.uint64(level) & np.uint64(1)).astype(bool)
    indices = np.arange(len(is_left))
    ends_pair = np.zeros(len(is_left) + 1, bool)
    ends_pair[1:-1] = is_left[:-1] & ~is_left[1:]
    # Whether a symbol is merged depends on its candidate partner, so include that context too.
    symbols = _extend_contexts(symbols, symbols, indices + 2 * is_left - 1)

    first = np.flatnonzero(~ends_pair[:-1])
    merged = symbols.at(first)
    pairs = np.flatnonzero(ends_pair[first + 1])
    second = first[pairs] + 1
    merged.name[pairs] = _combine_hashes(merged.name[pairs], symbols.name[second])
    merged.end[pairs] = symbols.end[second]
    return merged, pairs


def _merge_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. Return all symbols and the indices of the new ones."""
    first = np.flatnonzero(np.append(True, symbols.name[1:] != symbols.name[:-1]))
    last = np.append(first[1:], len(symbols.name)) - 1
    merged = _extend_contexts(symbols.at(first), symbols, last)._replace(
        end=symbols.end[last]
    )
    runs = np.flatnonzero(last > first)
    lengths = (last - first)[runs].astype(np.uint64)
    merged.name[runs] = _combine_hashes(merged.name[runs], lengths | _RUN_TAG)

    # One extra word on each side is usually enough to show that a run ends. If that word could be
    # part of another repetition, the context must include the whole neighbouring symbol.
    may_extend_left = (
        word_hashes.take(merged.start - 1, mode="clip") == word_hashes[merged.end - 1]
    )
    may_extend_right = (
        word_hashes.take(merged.end, mode="clip") == word_hashes[merged.start]
    )
    merged = _extend_contexts(merged, symbols, first - may_extend_left)
    merged = _extend_contexts(merged, symbols, last + may_extend_right)
    np.minimum(merged.context_start, merged.start - 1, out=merged.context_start)
    np.maximum(merged.context_end, merged.end + 1, out=merged.context_end)
    return merged, runs


def _extend_contexts(symbols: Symbols, others: Symbols, indices: np.ndarray) -> Symbols:
    """Extend contexts to cover those of `others` at `indices`; out-of-range ones fit no window."""
    sentinel = others.end[-1] + 1
    starts = np.concatenate([[-1], others.context_start, [sentinel]], dtype=np.int32)
    ends = np.concatenate([[-1], others.context_end, [sentinel]], dtype=np.int32)
    return symbols._replace(
        context_start=np.minimum(symbols.context_start, starts[indices + 1]),
        context_end=np.maximum(symbols.context_end, ends[indices + 1]),
    )


def _update_anchors(
    anchors: np.ndarray,
    symbols: Symbols,
    ngram_hashes: np.ndarray,
    anchor_words: int,
    window: int,
) -> None:
    """Update `anchors` in place where a window contains the context of a higher-ranked symbol."""
    length = np.minimum(symbols.end - symbols.start, anchor_words)
    start = symbols.start - (anchor_words - length) // 2
    hashes = np.where(
        length < anchor_words, ngram_hashes.take(start, mode="clip"), symbols.name
    )
    rank = length.astype(np.uint64) << np.uint64(_HASH_BITS) | hashes >> np.uint64(
        64 - _HASH_BITS
    )
    first = np.maximum(
        np.maximum(symbols.context_end, start + anchor_words) - window, 0
    )
    last = np.minimum(symbols.context_start, start)
    while len(active := np.flatnonzero(first <= last)):
        first = first[active]
        last = last[active]
        rank = rank[active]
        np.maximum.at(anchors, first, rank)
        first += 1


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _GOLDEN + right
    mixed = (mixed ^ mixed >> np.uint64(30)) * _FIRST_MIX
    mixed = (mixed ^ mixed >> np.uint64(27)) * _SECOND_MIX
    return mixed ^ mixed >> np.uint64(31)
