"""Bags (multisets) of word shingles, and signatures that estimate weighted Jaccard similarity.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Each unit of an
element's weight is a level with its own Poisson process, whose points are assigned to random
signature slots. Each slot stores its minimum arrival time. The minimum over the union of two bags
is equally likely to come from any level, so the probability that their signatures match in a slot
is exactly their weighted Jaccard similarity.

There are two optimisations. First, levels 1, 2, 3-4, 5-8 and so on form subtrees of a binary tree,
each simulated by a single higher-rate process: a point is assigned to a level by uniform binary
splits and accepted if that level is within the element's weight. Second, a process stops once it
passes the maximum time in the signature, which for a long text happens after its first point.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from lakeferry.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_run_ids,
    range_hashes,
    ranges,
    find_run_starts,
    mix64,
)
from lakeferry.llm.chunks import unpack_strings

# Arrival times are integer ticks, so a point has exactly the same time in every bag.
_TICKS_PER_UNIT = float(1 << 44)
_MAX_TICKS = np.iinfo(np.int64).max


def build_shingle_bags(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes, including duplicates, and the per-text offsets.

    A text with fewer than ``shingle_words`` words produces a single shingle of all its words.
    """
    data, offsets = unpack_strings(texts)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_hashes = mix64(
        range_hashes(data, starts, stops) + (stops - starts).view(np.uint64)
    )

    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    bag_sizes = np.maximum(word_counts - shingle_words + 1, 1)
    shingle_starts = ranges(word_offsets[:-1], bag_sizes)
    widths = np.repeat(np.minimum(word_counts, shingle_words), bag_sizes)
    shingles = range_hashes(word_hashes, shingle_starts, shingle_starts + widths)
    bag_offsets = lengths_to_offsets(bag_sizes)
    for start, stop in pairwise(bag_offsets.tolist()):
        shingles[start:stop].sort()
    return shingles, bag_offsets


def hash_shingle_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each (shingle, occurrence index) pair, converting bags to sets with the same overlap."""
    _, _, weights = _count_shingles(shingles, offsets)
    return mix64(shingles) + mix64(ranges(0, weights).view(np.uint64))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_slots: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature row of ``num_slots`` values for each bag from `build_shingle_bags`."""
    bag_ids, elements, weights = _count_shingles(shingles, offsets)
    subtree_counts = np.frexp(weights - 1)[1] + 1
    bag_ids, elements, weights = (
        np.repeat(values, subtree_counts) for values in (bag_ids, elements, weights)
    )
    levels_below = (1 << ranges(0, subtree_counts)) >> 1
    rates = np.maximum(levels_below, 1)
    remaining_weights = weights - levels_below
    rng_states = mix64(mix64(elements + np.uint64(seed)) + levels_below.view(np.uint64))
    # Each iteration advances a process by about half the time its bag needs to fill all slots.
    num_draws = np.ceil(
        rates * (num_slots * np.log(num_slots + 1) / 2) / np.diff(offsets)[bag_ids]
    ).astype(np.int64)

    signatures = np.full((len(offsets) - 1, num_slots), _MAX_TICKS)
    last_times = np.zeros(len(bag_ids), np.int64)
    active = np.arange(len(bag_ids))
    while len(active):
        counts = num_draws[active]
        process_ids = np.repeat(active, counts)
        bounds = lengths_to_offsets(counts)
        draw_states = rng_states[process_ids] + GOLDEN_RATIO_64 * ranges(
            1, counts
        ).view(np.uint64)
        random_bits = mix64(draw_states)
        wait_times = (
            -np.log(((random_bits >> 12).view(np.int64) + 0.5) / (1 << 52))
            / rates[process_ids]
        )
        elapsed = lengths_to_offsets((wait_times * _TICKS_PER_UNIT).astype(np.int64))
        times = elapsed[1:] + np.repeat(
            last_times[active] - elapsed[bounds[:-1]], counts
        )
        # The low bits select the level, one per binary split; the high bits select the slot.
        point_hashes = (mix64(random_bits) >> 1).view(np.int64)
        is_accepted = (point_hashes & (rates[process_ids] - 1)) < remaining_weights[
            process_ids
        ]
        flat_indices = bag_ids[process_ids] * num_slots + (
            (point_hashes >> 32) * num_slots >> 31
        )
        np.minimum.at(
            signatures.reshape(-1),
            flat_indices,
            np.where(is_accepted, times, _MAX_TICKS),
        )
        rng_states[active], last_times[active] = (
            draw_states[bounds[1:] - 1],
            times[bounds[1:] - 1],
        )
        active = active[last_times[active] < signatures.max(axis=1)[bag_ids[active]]]
    return signatures


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal-sized LSH bands and hash each band."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    hashes = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for slot in range(bands.shape[2]):
        hashes = mix64(hashes + bands[:, :, slot])
    return hashes


def _count_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag id, hash and count of each distinct shingle in each bag."""
    bag_ids = lengths_to_run_ids(np.diff(offsets))
    run_starts = find_run_starts(bag_ids, shingles)
    return (
        bag_ids[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )
