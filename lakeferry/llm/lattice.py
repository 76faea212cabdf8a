"""Segmentation lattice with vectorized dynamic programming over a batch of strings."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lakeferry.llm.arrays import ranges, find_run_starts
from lakeferry.llm.chunks import iter_chunk_slices, unpack_strings
from lakeferry.llm.vocabulary import BOUNDARY, Vocabulary

_LATTICE_BYTES = 1 << 16


class Lattice:
    """A DAG with one node per byte boundary and one edge per occurrence of a vocabulary piece.

    Each path from a string's ``first`` node to its ``last`` is a segmentation. Edges are sorted by
    end offset within their string, so each step processes one offset across all strings.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array) -> None:
        data, offsets = unpack_strings(strings)
        self.first = offsets[:-1] + np.arange(len(strings))
        self.last = offsets[1:] + np.arange(len(strings))
        self.nodes = len(data) + len(strings)
        symbols = np.insert(data.astype(np.int32), offsets[1:], BOUNDARY)
        starts, stops, pieces = vocabulary.occurrences(symbols)
        node_offsets = ranges(0, np.diff(offsets) + 1)
        depths = node_offsets.astype(np.min_scalar_type(node_offsets.max(initial=0)))[
            stops
        ]
        order = np.argsort(depths, kind="stable")
        self.starts = starts[order]
        self.stops = stops[order]
        self.pieces = pieces[order]
        self._steps = [*find_run_starts(depths[order]).tolist(), len(order)]

    def forward(self, weights: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Score each node by reducing the total weights of its incoming paths with ``combine``.

        Use ``np.maximum`` for Viterbi scores or ``np.logaddexp`` for the forward algorithm.
        """
        scores = np.full(self.nodes, -np.inf)
        scores[self.first] = 0
        for low, high in pairwise(self._steps):
            incoming_scores = scores[self.starts[low:high]] + weights[low:high]
            combine.at(scores, self.stops[low:high], incoming_scores)
        return scores

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability with the forward-backward algorithm."""
        log_alpha = self.forward(weights, np.logaddexp)
        log_beta = np.full(self.nodes, -np.inf)
        log_beta[self.last] = -log_alpha[self.last]
        for high, low in pairwise(reversed(self._steps)):
            outgoing_scores = log_beta[self.stops[low:high]] + weights[low:high]
            np.logaddexp.at(log_beta, self.starts[low:high], outgoing_scores)
        return np.exp(log_alpha[self.starts] + weights + log_beta[self.stops])

    def edge_strings(self) -> np.ndarray:
        """Return the index of the string that each edge belongs to."""
        return np.searchsorted(self.last, self.stops)


def iter_lattices(
    vocabulary: Vocabulary, strings: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    """Yield a row slice and lattice for each chunk of strings, sized to fit in the CPU cache."""
    for rows in iter_chunk_slices(strings, _LATTICE_BYTES):
        yield rows, Lattice(vocabulary, strings[rows])
