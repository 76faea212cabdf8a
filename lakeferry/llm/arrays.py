"""NumPy helpers for ragged arrays and hashing. All hashes wrap around at 64 bits."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive elements that match on all keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def merge_overlaps(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, given in ascending order. Adjacent spans are not merged."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each window of ``width`` symbols. High bits are best mixed."""
    num_windows = max(len(symbols) - width + 1, 0)
    return range_hashes(
        symbols, slice(0, num_windows), slice(width, width + num_windows)
    )


def range_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
) -> np.ndarray:
    """Return the Karp-Rabin hash of the symbols in each ``[start, stop)`` range."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(_powers(GOLDEN_RATIO_64, len(symbols)) * symbols, out=sums[1:])
    return (sums[stops] - sums[starts]) * _powers(_GOLDEN_RATIO_MOD_INVERSE, len(sums))[
        starts
    ]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))
