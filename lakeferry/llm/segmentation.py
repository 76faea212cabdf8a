"""N-best text segmentation using a forward Viterbi pass and a backward A* search.

See Nagata, "A Stochastic Japanese Morphological Analyzer Using a Forward-DP Backward-A* N-Best
Search Algorithm" (1994). A node's Viterbi score is an exact heuristic for the backward search, so
paths are completed in score order with no wasted expansions.

Texts are pre-tokenized (mostly into words) by `Vocabulary.stretches`, and every path passes through
each pretoken boundary. Deviating from the best path within a pretoken costs at least its margin:
the score gap between its two best segmentations. The N best paths can therefore differ only in the
N - 1 pretokens with the smallest margins, so the search branches only on those candidates.
Elsewhere it follows the Viterbi path, which is computed once per distinct pretoken.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from lakeferry.llm.arrays import lengths_to_offsets, ranges
from lakeferry.llm.chunks import pack_strings, unpack_strings
from lakeferry.llm.lattice import Lattice, iter_lattices
from lakeferry.llm.vocabulary import SCORE_UNIT, Vocabulary

_SPACE_BYTE = 32


def segment(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> dict:
    """Return the ``ids`` and ``score`` of each text's best path, and the next best ``alternatives``.

    Each alternative holds its ``score`` and the ``edits`` that derive it from the best path's ids.
    """
    pretokens, pretoken_offsets = vocabulary.stretches(_prepend_space(texts))
    encoded = pretokens.dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    ids, lengths, scores, margins = _viterbi_paths(encoded.dictionary, vocabulary)
    id_offsets = lengths_to_offsets(lengths[dict_indices])
    best_ids = ids[
        ranges(lengths_to_offsets(lengths)[dict_indices], lengths[dict_indices])
    ]
    best_scores = np.diff(lengths_to_offsets(scores[dict_indices])[pretoken_offsets])

    margins = margins[dict_indices]
    candidates = [
        start + _smallest_k_indices(margins[start:stop], n_best - 1)
        for start, stop in pairwise(pretoken_offsets.tolist())
    ]
    n_best_paths = _search_n_best_paths(pretokens, candidates, vocabulary, n_best)
    text_offsets = id_offsets[pretoken_offsets]
    positions = (
        (id_offsets[idx] - start).tolist()
        for idx, start in zip(candidates, text_offsets)
    )
    return {
        "ids": pa.ListArray.from_arrays(text_offsets, best_ids),
        "score": best_scores * SCORE_UNIT,
        "alternatives": list(
            map(_paths_to_edits, n_best_paths, best_scores.tolist(), positions)
        ),
    }


def decode_to_bytes(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to bytes, stripping the leading space added by encoding."""
    data, piece_offsets = unpack_strings(
        vocabulary.spell(ids.flatten().fill_null(-1).to_numpy())
    )
    offsets = piece_offsets[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    starts = offsets[:-1][np.diff(offsets) > 0]
    spaces = starts[data[starts] == _SPACE_BYTE]
    return pack_strings(
        np.delete(data, spaces), offsets - np.searchsorted(spaces, offsets)
    )


def _prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text so its first word is tokenized like any other."""
    data, offsets = unpack_strings(texts)
    non_empty = np.diff(offsets) > 0
    return pack_strings(
        np.insert(data, offsets[:-1][non_empty], _SPACE_BYTE),
        offsets + lengths_to_offsets(non_empty),
    )


def _viterbi_paths(
    pretokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the concatenated best-path ids and each pretoken's id count, score and margin."""
    ids = [np.empty(0, np.int32)]
    lengths, scores = np.empty((2, len(pretokens)), np.int64)
    margins = np.empty(len(pretokens))
    for rows, lattice in iter_lattices(vocabulary, pretokens):
        weights = vocabulary.scores[lattice.pieces]
        viterbi = lattice.forward(weights, np.maximum)
        losses = viterbi[lattice.stops] - viterbi[lattice.starts] - weights
        optimal_edges = np.flatnonzero(losses == 0)
        best_edge = np.full(lattice.nodes, -1)
        np.maximum.at(best_edge, lattice.stops[optimal_edges], optimal_edges)
        losses[best_edge[best_edge >= 0]] = np.inf
        node_margins = np.full(lattice.nodes, np.inf)
        np.minimum.at(node_margins, lattice.stops, losses)

        on_path = np.zeros(lattice.nodes, bool)
        nodes = lattice.last
        while len(nodes):
            on_path[nodes] = True
            nodes = lattice.starts[best_edge[nodes]]
            nodes = nodes[best_edge[nodes] >= 0]
        path = np.flatnonzero(on_path)
        path_starts = np.searchsorted(path, lattice.first)
        ids.append(lattice.pieces[best_edge[path]])
        lengths[rows], scores[rows] = (
            np.diff(path_starts, append=len(path)),
            viterbi[lattice.last],
        )
        margins[rows] = np.minimum.reduceat(node_margins[path], path_starts)
    return np.concatenate(ids), lengths, scores, margins


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[values[candidates].argsort(kind="stable")[:k]])


def _search_n_best_paths(
    pretokens: pa.Array,
    candidates: list[np.ndarray],
    vocabulary: Vocabulary,
    n_best: int,
) -> Iterator[list[tuple[float, list[list[int]]]]]:
    """Yield each text's best paths through its candidate pretokens as (score, ids per pretoken)."""
    lattice = Lattice(vocabulary, pretokens.take(np.concatenate(candidates)))
    search = _BackwardSearch(lattice, vocabulary.scores[lattice.pieces])
    boundaries = [0, *lattice.last.tolist()]
    for start, stop in pairwise(
        lengths_to_offsets([len(idx) for idx in candidates]).tolist()
    ):
        end_nodes, paths = boundaries[start + 1 : stop + 1], []
        for score, steps in search.best_paths(
            boundaries[start], boundaries[stop], n_best
        ):
            ids = [[] for _ in end_nodes]
            while steps:
                piece, node, steps = steps
                ids[bisect_left(end_nodes, node)].append(piece)
            paths.append((score, ids))
        yield paths


class _BackwardSearch:
    """Backward A* search over a lattice, using Viterbi scores as the heuristic.

    The lattice's strings are chained: each starts at the last node of the previous string.
    """

    def __init__(self, lattice: Lattice, weights: np.ndarray) -> None:
        viterbi = lattice.forward(weights, np.maximum)
        prefix_sums = lengths_to_offsets(viterbi[lattice.last].astype(np.int64))[:-1]
        self._viterbi = memoryview(
            viterbi + np.repeat(prefix_sums, lattice.last - lattice.first + 1)
        )
        node_map = np.arange(lattice.nodes)
        node_map[lattice.first[1:]] = lattice.last[:-1]
        order = np.argsort(lattice.stops, kind="stable")
        self._incoming = memoryview(
            lengths_to_offsets(np.bincount(lattice.stops, minlength=lattice.nodes))
        )
        edge_arrays = node_map[lattice.starts], lattice.pieces, weights
        self._edges = [memoryview(array[order]) for array in edge_arrays]

    def best_paths(
        self, first: int, last: int, count: int
    ) -> Iterator[tuple[float, tuple | None]]:
        """Yield (score, path), best first, with paths as nested (piece, stop node, tail) tuples."""
        viterbi, incoming, (starts, pieces, weights) = (
            self._viterbi,
            self._incoming,
            self._edges,
        )
        priority = itemgetter(0)
        # Sorted by ascending priority, so the best hypothesis pops first. Ties go to the newest.
        frontier = [(np.inf, 0, last, None)]
        while frontier and count:
            _, path_score, node, steps = frontier.pop()
            if node == first:
                count -= 1
                yield path_score, steps
                continue
            for edge in range(incoming[node], incoming[node + 1]):
                start = starts[edge]
                score = path_score + weights[edge]
                hypothesis = (
                    viterbi[start] + score,
                    score,
                    start,
                    (pieces[edge], node, steps),
                )
                insort(frontier, hypothesis, key=priority)
            # The heuristic is exact, so it is safe to prune to one hypothesis per remaining path.
            del frontier[:-count]


def _paths_to_edits(
    paths: list[tuple[float, list[list[int]]]], text_score: int, places: list[int]
) -> list[dict]:
    (best_score, best_ids), *alternatives = paths
    return [
        {
            "score": (text_score - best_score + score) * SCORE_UNIT,
            "edits": [
                {"start": start, "stop": start + len(original), "ids": replacement}
                for start, original, replacement in zip(
                    places, best_ids, ids, strict=True
                )
                if replacement != original
            ],
        }
        for score, ids in alternatives
    ]
