"""SentencePiece vocabulary loading and piece matching.

Pieces are stored as UTF-8 with the model's word marker replaced by a space. Text is not normalised,
so a literal marker character is encoded with byte fallback and survives a round trip.
"""

import os
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from lakeferry.llm.arrays import ranges
from lakeferry.llm.chunks import pack_strings, unpack_strings

DEFAULT_MODEL = "piece_bpe_32k.model"

# Scores are fixed-point multiples of this unit, so sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-20

# Sentinel symbol that appears in no piece. It separates strings that are searched in one batch.
BOUNDARY = 256

_WORD_MARKER = "▁"
_UNKNOWN = "�".encode()


class Vocabulary:
    """Pieces and log probabilities indexed by id, with a double-array trie of ordinary pieces."""

    def __init__(
        self,
        pieces: Sequence[bytes],
        log_probabilities: Sequence[float],
        ordinary_ids: Sequence[int],
        byte_ids: Sequence[int],
    ) -> None:
        if len(byte_ids) != 256:
            raise ValueError("the model must have a fallback piece for each byte")
        self.size = len(pieces)
        self.scores = np.rint(np.asarray(log_probabilities) / SCORE_UNIT).astype(
            np.int64
        )
        self._spellings = pa.array([*pieces, _UNKNOWN], pa.large_binary())
        self._byte_ids = np.asarray(byte_ids, np.int32)
        self._parting = _splittable_byte_pairs(
            [pieces[piece_id] for piece_id in ordinary_ids]
        )
        self._build_trie({pieces[piece_id]: piece_id for piece_id in ordinary_ids})

    def spell(self, ids: np.ndarray) -> pa.Array:
        """Return the bytes for each id. Control pieces are empty and unknown ids map to U+FFFD."""
        return self._spellings.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.size)
        )

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into spans at every character boundary that no piece can cross.

        Returns the spans and each text's offset into them. All segmentations share these split
        points, so each span can be segmented independently. A span is typically a word with its
        leading space, or a single character in a script without spaces.
        """
        data, offsets = unpack_strings(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[1:-1] = self._parting[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return pack_strings(data, split_points), np.searchsorted(split_points, offsets)

    def occurrences(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and id of every piece match in `BOUNDARY`-terminated strings.

        A character with no piece of its own also matches its byte fallback pieces.
        """
        starts = np.flatnonzero((symbols & 0xC0 != 0x80) & (symbols != BOUNDARY))
        nodes, length = np.zeros(len(starts), np.int32), 0
        matches, is_covered = [], symbols == BOUNDARY
        while len(starts):
            slots = self._bases[nodes] + symbols[starts + length]
            active = np.flatnonzero(self._parents[slots] == nodes)
            starts = starts[active]
            nodes = slots[active]
            length = length + 1
            ids = self._ids[nodes]
            terminal = np.flatnonzero(ids >= 0)
            matches.append((starts[terminal], starts[terminal] + length, ids[terminal]))
            char_starts = starts[self._is_character[nodes]]
            is_covered[ranges(char_starts, np.full(len(char_starts), length))] = True
        fallback_starts = np.flatnonzero(~is_covered)
        matches.append(
            (
                fallback_starts,
                fallback_starts + 1,
                self._byte_ids[symbols[fallback_starts]],
            )
        )
        return tuple(np.concatenate(arrays) for arrays in zip(*matches, strict=True))

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        """Build the trie. Slot ``base + byte`` is a node's child if its parent is that node."""
        transitions = defaultdict(set)
        for piece in piece_to_id:
            for length, byte in enumerate(piece):
                transitions[piece[:length]].add(byte)
        slots, bases, next_free_slot = {b"": 0}, {}, BOUNDARY + 1
        for prefix, next_bytes in transitions.items():
            bases[prefix] = next_free_slot - min(next_bytes)
            slots |= {
                prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes
            }
            next_free_slot = bases[prefix] + max(next_bytes) + 1
        self._bases = np.zeros(next_free_slot + BOUNDARY + 1, np.int32)
        self._parents, self._ids = np.full_like(self._bases, -1), np.full_like(
            self._bases, -1
        )
        self._is_character = np.zeros(len(self._bases), bool)
        self._bases[[slots[prefix] for prefix in bases]] = list(bases.values())
        self._parents[list(slots.values())] = [
            slots[key[:-1]] if key else -1 for key in slots
        ]
        terminal_slots = [slots[piece] for piece in piece_to_id]
        self._ids[terminal_slots] = list(piece_to_id.values())
        self._is_character[terminal_slots] = [
            len(piece.decode()) == 1 for piece in piece_to_id
        ]


def _splittable_byte_pairs(pieces: Sequence[bytes]) -> np.ndarray:
    """Return a mask of byte pairs that are in no piece and whose second byte starts a character."""
    is_splittable = np.arange(1 << 16) & 0xC0 != 0x80
    is_splittable[
        [first << 8 | second for piece in pieces for first, second in pairwise(piece)]
    ] = False
    return is_splittable


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a model with byte fallback, defaulting to `DEFAULT_MODEL` in ``TOKENIZER_DIR``.

    Only the driver needs the file. A unigram model's scores are log probabilities and are used
    unchanged. A BPE model only ranks its pieces, so their probabilities are derived from those
    ranks using Zipf's law.
    """
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a SentencePiece model, or set TOKENIZER_DIR")
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces, ordinary_ids, byte_ids = [], [], []
    for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
        if model.is_byte(piece_id):
            pieces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids.append(piece_id)
        elif model.is_unknown(piece_id):
            pieces.append(_UNKNOWN)
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            pieces.append(b"")
        else:
            pieces.append(piece.replace(_WORD_MARKER, " ").encode())
            ordinary_ids.append(piece_id)
    ordinary_scores = np.array(model.get_score(ordinary_ids))
    if np.array_equal(ordinary_scores, np.rint(ordinary_scores)):
        frequencies = 1 / np.arange(1, len(ordinary_scores) + 1)
        ordinary_scores = np.log(frequencies / frequencies.sum())
    scores = np.full(len(pieces), ordinary_scores.min())
    scores[ordinary_ids] = ordinary_scores
    return Vocabulary(
        pieces, scores, ordinary_ids, sorted(byte_ids, key=pieces.__getitem__)
    )
