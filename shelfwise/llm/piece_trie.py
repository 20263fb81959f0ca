"""Segmentation of many short words at once, by a Viterbi pass down the trie of the words.

The pass takes one level of the trie after another, with array operations over all
prefixes of that length. A prefix that several words share is segmented once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

#: Characters of the longest word that the pass takes.
LONGEST = 32
_CHAR_BITS, _PIECE_BITS = 21, 24
_PAIR_SLOTS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * _SPREAD >> np.uint64(64 - bits)).view(np.int64)


class PieceTrie:
    """The pieces of a vocabulary, read from their last character to the first.

    ids are those of the pieces; apart tells whether a piece may follow another one, or
    the start of a word (""), and must leave one segmentation for every word.
    """

    def __init__(self, ids: dict[str, int], apart: Callable[[str, str], bool]) -> None:
        self.pieces, self.apart = ["", *ids], apart
        self.ids = np.array([-1, *ids.values()], dtype=np.int32)
        steps: dict[int, int] = {}
        piece_at = [0]
        for number, piece in enumerate(ids, 1):
            node = 0
            for char in reversed(piece):
                node = steps.setdefault(node << _CHAR_BITS | ord(char), len(piece_at))
                if node == len(piece_at):
                    piece_at.append(0)
            piece_at[node] = number
        self.piece_at = np.array(piece_at, dtype=np.int64)
        self._keep(steps)
        self.is_piece = np.zeros(1 << _CHAR_BITS, dtype=bool)
        self.is_piece[[ord(piece) for piece in ids if len(piece) == 1]] = True
        #: Judged pairs of pieces, each with its verdict as last bit; a new one takes the slot of an older one.
        self.judged = np.zeros(1 << _PAIR_SLOTS, dtype=np.int64)

    def _keep(self, steps: dict[int, int]) -> None:
        """Put the steps from node to node in a table with open addressing."""
        self.bits = max(4, (2 * len(steps)).bit_length())
        self.keys, self.nodes = np.full(1 << self.bits, -1, dtype=np.int64), np.zeros(1 << self.bits, dtype=np.int32)
        keys, nodes = np.array(list(steps), dtype=np.int64), np.array(list(steps.values()), dtype=np.int32)
        slots = _slots(keys, self.bits)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]], self.nodes[slots[free]] = keys[free], nodes[free]
            left = self.keys[slots] != keys  # those whose slot another key has
            keys, nodes, slots = keys[left], nodes[left], slots[left] + 1 & (1 << self.bits) - 1

    def _step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The node after each one by the character before it; 0 where no piece ends so."""
        keys = nodes << _CHAR_BITS | chars
        slots = _slots(keys, self.bits)
        kept = self.keys[slots]
        out = np.where(kept == keys, self.nodes[slots], 0).astype(np.int64)
        left = np.flatnonzero((kept != keys) & (kept >= 0))
        while len(left):
            slots[left] = slots[left] + 1 & (1 << self.bits) - 1
            kept = self.keys[slots[left]]
            same = kept == keys[left]
            out[left[same]] = self.nodes[slots[left[same]]]
            left = left[~same & (kept >= 0)]
        return out

    def _may_follow(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the one before it."""
        pairs = before << _PIECE_BITS | pieces
        kept = self.judged[_slots(pairs, _PAIR_SLOTS)]
        out = (kept & 1).astype(bool)
        new = np.flatnonzero(kept >> 1 != pairs)
        if len(new):
            asked, which = np.unique(pairs[new], return_inverse=True)
            name = self.pieces.__getitem__
            verdicts = np.array([self.apart(name(p >> _PIECE_BITS), name(p & (1 << _PIECE_BITS) - 1)) for p in asked.tolist()])
            self.judged[_slots(asked, _PAIR_SLOTS)] = asked << 1 | verdicts
            out[new] = verdicts[which]
        return out

    def takes(self, words: Sequence[str]) -> np.ndarray:
        """Whether each word is short enough and has only characters that are pieces."""
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        known = self.is_piece[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        return (size <= LONGEST) & (np.add.reduceat(~known, np.cumsum(size) - size, dtype=np.int64) == 0)

    def encode(self, words: Sequence[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit integers. The words are sorted, distinct
        and not empty, and the trie takes them all."""
        n = len(words)
        size = np.fromiter(map(len, words), dtype=np.int64, count=n)
        chars = np.ascontiguousarray(np.array(words).view(np.uint32).reshape(n, -1).T).astype(np.int64)
        # Characters that a word has in common with the one before it.
        shared = np.zeros(n, dtype=np.int64)
        shared[1:] = np.minimum((chars[:, 1:] != chars[:, :-1]).argmax(axis=0), size[:-1])
        # By end of the prefix and word: the last piece, and where it starts.
        last, start_of = np.zeros((len(chars) + 1, n), dtype=np.int32), np.zeros((len(chars) + 1, n), dtype=np.int8)
        for end in range(1, len(chars) + 1):
            own = (shared < end) & (end <= size)
            left = np.flatnonzero(own)
            nodes = np.zeros(len(left), dtype=np.int64)
            for start in range(end - 1, -1, -1):
                nodes = self._step(nodes, chars[start, left])
                pieces = self.piece_at[nodes]
                some = np.flatnonzero(pieces)
                some = some[self._may_follow(last[start, left[some]].astype(np.int64), pieces[some])]
                last[end, left[some]], start_of[end, left[some]] = pieces[some], start
                nodes[some] = 0
                on = np.flatnonzero(nodes)
                left, nodes = left[on], nodes[on]
                if not len(left):
                    break
            first = np.maximum.accumulate(np.where(own, np.arange(n), 0))
            last[end], start_of[end] = last[end, first], start_of[end, first]
        found, rows, ends = [], np.arange(n), size
        count = np.zeros(n, dtype=np.int64)
        while len(rows):
            pieces = last[ends, rows]
            if not pieces.all():
                raise ValueError(f"no segmentation of {words[rows[np.argmin(pieces)]]!r}")
            found.append((rows, pieces))
            count[rows] += 1
            ends = start_of[ends, rows]
            rows, ends = rows[ends > 0], ends[ends > 0]
        to = np.cumsum(count)
        ids = np.empty(int(count.sum()), dtype=np.int32)
        for back, (rows, pieces) in enumerate(found, 1):
            ids[to[rows] - back] = self.ids[pieces]
        raw, to = ids.tobytes(), (4 * to).tolist()
        return [raw[a:b] for a, b in zip([0, *to], to)]
