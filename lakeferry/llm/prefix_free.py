"""Suffix sorting of repetitive strings using prefix-free parsing.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A short byte window whose
rolling hash is below a threshold is a trigger: it ends one phrase and starts the next. As a result,
no phrase suffix longer than a trigger is a proper prefix of another. Text suffixes can therefore be
sorted by the remainder of their phrase (the dictionary's suffix array), with ties broken by the
following phrases (the parse's suffix array). For repetitive text, both arrays are much smaller
than the input.

Strings are passed as a concatenated byte buffer and an array of boundary offsets.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeferry.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    rolling_hashes,
)
from lakeferry.llm.chunks import pack_strings, unpack_strings

_TRIGGER_BYTES = 6
_MEAN_PHRASE_BYTES = 24
_COMPARE_BATCH_SIZE = 1 << 11


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted start positions of all ``width``-byte windows that occur more than once."""
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    if not len(starts):
        return starts
    sorted_starts = sort_by_suffix(data, offsets, starts)
    windows = sliding_window_view(data, width)
    is_repeated = np.zeros(len(data), bool)
    for batch_start in range(0, len(sorted_starts), _COMPARE_BATCH_SIZE):
        positions = sorted_starts[batch_start : batch_start + _COMPARE_BATCH_SIZE + 1]
        batch_windows = windows[positions]
        matches_next = (batch_windows[1:] == batch_windows[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True
    return np.flatnonzero(is_repeated)


def sort_by_suffix(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Sort positions lexicographically by the suffix from each to the end of its string."""
    starts, stops, parse_offsets = _parse_phrases(data, offsets)
    phrases = pack_strings(
        data[ranges(starts, stops - starts)], lengths_to_offsets(stops - starts)
    )
    parse = phrases.dictionary_encode()
    dictionary, entry_offsets = unpack_strings(parse.dictionary)
    entry_starts = entry_offsets[parse.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary, entry_offsets)
    parse_ranks = suffix_ranks(dictionary_ranks[entry_starts], parse_offsets)
    next_parse_ranks = _shift_ranks(parse_ranks, _suffix_lengths(parse_offsets), 1)

    phrase_ids = lengths_to_run_ids(np.diff(starts, append=len(data)))[positions]
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_ids] + positions - starts[phrase_ids]
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks[phrase_ids])
    ]


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of symbol strings, giving equal suffixes the same rank.

    Uses a variant of prefix doubling in which each round sorts by as many ranks as fit in an int64.
    """
    suffix_lengths = _suffix_lengths(offsets)
    ranks = symbols.astype(np.int64) + 1
    depth = 1
    max_length = suffix_lengths.max(initial=0)
    while depth < max_length:
        bits = int(ranks.max()).bit_length()
        keys = ranks
        for step in range(1, 63 // bits):
            keys = keys << bits | _shift_ranks(ranks, suffix_lengths, step * depth)
        ranks = np.unique(keys, return_inverse=True)[1] + 1
        depth *= 63 // bits
    return ranks


def _parse_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return phrase start and stop positions, and each string's offset into the phrase list."""
    hashes = rolling_hashes(data, _TRIGGER_BYTES)
    triggers = np.flatnonzero(hashes < (1 << 64) // _MEAN_PHRASE_BYTES)
    in_bounds = (
        triggers + _TRIGGER_BYTES
        <= offsets[np.searchsorted(offsets, triggers, "right")]
    )
    boundaries = np.union1d(triggers[in_bounds], offsets)
    string_stops = offsets[np.searchsorted(offsets, boundaries[:-1], "right")]
    stops = np.minimum(boundaries[1:] + _TRIGGER_BYTES, string_stops)
    return boundaries[:-1], stops, np.searchsorted(boundaries, offsets)


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _shift_ranks(
    ranks: np.ndarray, suffix_lengths: np.ndarray, distance: int
) -> np.ndarray:
    """Return the rank ``distance`` ahead of each position, or 0 past the end of its string."""
    shifted = np.zeros_like(ranks)
    shifted[:-distance] = ranks[distance:]
    shifted *= suffix_lengths > distance
    return shifted
