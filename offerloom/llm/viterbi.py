"""Streaming Viterbi segmentation of a text into the pieces of a vocabulary.

Each character boundary has one best path, stored as a backpointer. Only boundaries where an
incomplete piece starts can still be extended, so the *window* of surviving paths is no longer than
the longest piece. Once all surviving paths converge on one boundary, the pieces before it are
final: they are emitted and released from memory.

For a unigram vocabulary, the best path has the highest total score. In a byte-pair encoding (BPE)
vocabulary the scores are merge priorities, and summing them gives segmentations the model was not
trained on. For BPE, the correct path is the only one where every adjacent pair of pieces is
reproduced by running BPE on their concatenation, so backpointers are chosen by that check.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import islice, pairwise

PAIR_CACHE_SIZE = 200_000

# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# The key under which a trie node stores the piece that ends at that node.
_TERMINAL_KEY = ""


class LatticeNode:
    """A text position, with the last ``piece`` of its best path and a backpointer to its start."""

    __slots__ = ("piece", "position", "previous", "score")

    def __init__(
        self, previous: LatticeNode | None, piece: str, score: float = 0.0
    ) -> None:
        self.previous = previous
        self.piece = piece
        self.score = score
        self.position = previous.position + len(piece) if previous else 0


# Active lattice nodes, oldest first, each paired with the trie node for the text read since then.
Window = list[tuple[LatticeNode, dict]]


class Segmenter:
    """Splits text into vocabulary pieces. Characters that no piece covers are emitted individually."""

    def __init__(self, scores: Mapping[str, float], use_bpe: bool) -> None:
        self._scores = scores
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._trie: dict = {}
        for piece in scores:
            node = self._trie
            for character in piece:
                node = node.setdefault(character, {})
            node[_TERMINAL_KEY] = piece
        self._by_merges = use_bpe
        self._stay_apart = lru_cache(PAIR_CACHE_SIZE)(partial(_stay_apart, scores))
        self._last_opening, self._last_windows = "", [
            [(LatticeNode(None, ""), self._trie)]
        ]

    def pieces(self, text: str) -> Iterator[str]:
        """Yield the pieces of ``text`` incrementally, once later characters cannot change them."""
        window = self._opening(text[: self._longest])
        committed = 0
        for character in islice(text, self._longest, None):
            window = self._advance(window, character)
            n_pending = window[-1][0].position - committed
            # Paths can take long to converge, as in "aaaa...", so back off the check exponentially.
            if n_pending <= 4 * self._longest or n_pending.bit_count() == 1:
                convergence_node = _find_convergence_point(window)
                yield from _backtrack_pieces(committed, convergence_node)
                committed = convergence_node.position
                if committed > self._longest:
                    convergence_node.previous = None
        yield from _backtrack_pieces(committed, window[-1][0])

    def _opening(self, prefix: str) -> Window:
        """Return the window after ``prefix``; sorted inputs reuse most of the cached steps."""
        common_prefix = self._last_opening
        windows = self._last_windows
        while not prefix.startswith(common_prefix):
            common_prefix = common_prefix[:-1]
            windows.pop()
        for character in prefix[len(common_prefix) :]:
            windows.append(self._advance(windows[-1], character))
        self._last_opening = prefix
        return windows[-1]

    def _advance(self, window: Window, character: str) -> Window:
        candidates = [
            (start, node[character]) for start, node in window if character in node
        ]
        step_fn = self._step_by_merges if self._by_merges else self._step_by_score
        candidates.append((step_fn(candidates, window[-1][0], character), self._trie))
        return candidates

    def _step_by_score(
        self, candidates: Window, last_node: LatticeNode, character: str
    ) -> LatticeNode:
        score = last_node.score + self._scores.get(character, self._unknown_score)
        best = LatticeNode(last_node, character, score)
        for start, node in reversed(candidates):
            if (
                _TERMINAL_KEY in node
                and (score := start.score + self._scores[node[_TERMINAL_KEY]])
                >= best.score
            ):
                best = LatticeNode(start, node[_TERMINAL_KEY], score)
        return best

    def _step_by_merges(
        self, candidates: Window, last_node: LatticeNode, character: str
    ) -> LatticeNode:
        for start, node in candidates:
            piece = node.get(_TERMINAL_KEY)
            if piece and (start is last_node or self._stay_apart(start.piece, piece)):
                return LatticeNode(start, piece)
        return LatticeNode(last_node, character)


def _stay_apart(score_of_piece: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether running BPE merges on ``left + right`` yields exactly these two pieces."""
    parts = list(left + right)
    get_score = score_of_piece.get
    n_left = len(left)
    scores = [get_score(a + b, -math.inf) for a, b in pairwise(parts)]
    while scores and (best_score := max(scores)) > -math.inf:
        index = scores.index(best_score)
        if index == n_left - 1:
            return False
        n_left -= index < n_left
        parts[index] += parts.pop(index + 1)
        del scores[index]
        if index:
            scores[index - 1] = get_score(parts[index - 1] + parts[index], -math.inf)
        if index < len(scores):
            scores[index] = get_score(parts[index] + parts[index + 1], -math.inf)
    return parts[-1] == right


def _find_convergence_point(window: Window) -> LatticeNode:
    """Return the last lattice node shared by all surviving paths."""
    frontier = {start.position: start for start, _ in window}
    while len(frontier) > 1:
        predecessor = frontier.pop(max(frontier)).previous
        frontier[predecessor.position] = predecessor
    return frontier.popitem()[1]


def _backtrack_pieces(start_position: int, node: LatticeNode) -> list[str]:
    pieces = []
    while node.position > start_position:
        pieces.append(node.piece)
        node = node.previous
    return pieces[::-1]
