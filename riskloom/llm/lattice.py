"""Viterbi segmentation of sorted words that reuses computation across common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The lattice's forward column at a node depends
only on the path to it, so each word reuses the columns of the prefix it shares with the previous word and computes only
the remainder.

In a unigram model, a path's score is the sum of its piece scores. A BPE model ranks merges instead. Its segmentation is
the unique path on which every pair of adjacent pieces re-encodes to the same two pieces (Berglund and van der Merwe,
2023), so a transition scores zero between such compatible pieces and negative infinity otherwise. In both cases the
result matches the model's own token IDs.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 1 << 20


@dataclass(eq=False, slots=True)
class _Piece:
    """A lattice edge. For each merge that builds it, `merges` holds the score and the pre-merge first and last part."""

    length: int
    score: float
    ids_backwards: array
    merges: list[tuple[float, str, str]]
    may_follow: dict["_Piece | None", bool] = field(
        default_factory=lambda: {None: True}
    )


@dataclass(eq=False, slots=True)
class _Ending:
    """A matcher state: the longest input suffix that is a prefix of a piece, and pieces ending there, longest first."""

    text: str
    pieces: list[_Piece]
    following: dict[str, "_Ending"] = field(default_factory=dict)


class SharedPrefixViterbi:
    """Segments words into the pieces in `scores`. `get_ids` maps a piece or an unknown character to its token IDs.

    Each lattice column is a tuple of the node's matcher state, the last piece on its best path, and that path's score.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        get_ids: Callable[[str], Sequence[int]],
        is_bpe: bool,
    ):
        self._scores = scores
        self._ids_of = get_ids
        self._is_bpe = is_bpe
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._forget()

    def walk(self, sorted_words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words and return their offsets into a flat array of token IDs, along with that array."""
        if self._steps > _MAX_CACHED_STEPS:
            self._forget()
        extend_lattice = (
            self._descend_by_merges if self._is_bpe else self._descend_by_scores
        )
        reversed_ids = array("i")
        end_offsets = array("i", [0])
        columns = [(_Ending("", []), None, 0.0)]
        prev_word = ""
        for word in sorted_words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del columns[prefix_length + 1 :]
            extend_lattice(columns, word[prefix_length:])
            depth, prev_word = len(word), word
            while depth:
                piece = columns[depth][1]
                reversed_ids += piece.ids_backwards
                depth -= piece.length
            end_offsets.append(len(reversed_ids))
        offsets = np.asarray(end_offsets)
        forward_indices = np.repeat(
            offsets[:-1] + offsets[1:] - 1, np.diff(offsets)
        ) - np.arange(len(reversed_ids))
        return offsets, np.asarray(reversed_ids)[forward_indices]

    def _descend_by_scores(self, columns: list[tuple], chars: str) -> None:
        state = columns[-1][0]
        for char in chars:
            state = state.following.get(char) or self._step(state, char)
            best_piece = max(
                state.pieces, key=lambda piece: columns[-piece.length][2] + piece.score
            )
            columns.append(
                (state, best_piece, columns[-best_piece.length][2] + best_piece.score)
            )

    def _descend_by_merges(self, columns: list[tuple], chars: str) -> None:
        state = columns[-1][0]
        for char in chars:
            state = state.following.get(char) or self._step(state, char)
            for piece in state.pieces:
                prev_piece = columns[-piece.length][1]
                if (is_compatible := piece.may_follow.get(prev_piece)) is None:
                    is_compatible = piece.may_follow[prev_piece] = self._stay_apart(
                        prev_piece, piece
                    )
                if is_compatible:
                    break
            columns.append((state, piece, 0.0))

    def _stay_apart(self, left: _Piece, right: _Piece) -> bool:
        """Return whether BPE never merges across the two pieces, replaying merges by score, leftmost first on ties."""
        self._steps += 1
        left_index = right_index = 0
        while True:
            (left_score, _, last_part), (right_score, first_part, _) = (
                left.merges[left_index],
                right.merges[right_index],
            )
            if (
                left_score
                < self._scores.get(last_part + first_part, -math.inf)
                >= right_score
            ):
                return False
            if left_score < right_score:
                right_index += 1
            elif left_score > -math.inf:
                left_index += 1
            else:
                return True

    def _forget(self) -> None:
        self._pieces: dict[str, _Piece | None] = {}
        self._endings: dict[str, _Ending] = {}
        self._steps = 0

    def _step(self, state: _Ending, char: str) -> _Ending:
        self._steps += 1
        suffixes = [state.text[start:] + char for start in range(len(state.text) + 1)]
        text = next((suffix for suffix in suffixes if suffix in self._beginnings), char)
        if text not in self._endings:
            pieces = (
                self._piece(suffix)
                for suffix in suffixes
                if suffix in self._scores or suffix == char
            )
            self._endings[text] = _Ending(text, list(filter(None, pieces)))
        return state.following.setdefault(char, self._endings[text])

    def _piece(self, text: str) -> _Piece | None:
        """Build and cache the piece for `text`. Return None for a BPE piece that the model's merges never produce."""
        if text not in self._pieces:
            parts = list(text)
            merges = []
            scores = self._scores
            while candidates := [
                (-scores[a + b], index)
                for index, (a, b) in enumerate(pairwise(parts))
                if a + b in scores
            ]:
                cost, index = min(candidates)
                merges.append((-cost, parts[0], parts[-1]))
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            merges.append((-math.inf, text, text))
            reversed_ids = array("i", reversed(self._ids_of(text)))
            piece = _Piece(
                len(text), scores.get(text, self._unknown_score), reversed_ids, merges
            )
            self._pieces[text] = None if self._is_bpe and len(parts) > 1 else piece
        return self._pieces[text]
