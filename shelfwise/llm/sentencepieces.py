"""SentencePiece encoding and decoding of whole text columns.

Texts are cut into marked words: a word with the spaces before it, where the mark is the
space itself. The distinct words of a batch are sorted, which is the depth-first order of
their trie, and a Viterbi pass runs down that trie: forward states of a prefix that the
next word shares are kept, not computed again. Short words take the same pass level by
level, with array operations (`piece_trie`). A merge vocabulary admits one piece after
another only where its merge order leaves the two apart, so that the single path that
survives is the library's own segmentation; a unigram vocabulary keeps the path with the
highest sum of scores.

Nothing is shuffled: every batch is encoded where it is read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, chain, compress
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.piece_trie import PieceTrie

MARK = "▁"
_WORD = re.compile(r" *[^ \n]+| +|\n")
#: Encoded words and judged pairs of pieces that a task keeps at most; then it starts anew.
KEPT_WORDS, KEPT_PAIRS = 100_000, 200_000
#: Characters of the longest word that is kept beyond its batch.
LONGEST_KEPT = 64
_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 256, 32_768
_KEPT: dict[int, tuple[dict, dict, dict, list]] = {}
_ID = np.dtype(np.int32)


def marked_words(text: str) -> list[str]:
    """The text's marked words and line ends, after a space before its first word."""
    text = " " + text
    if "  " in text or "\0" in text:
        return _WORD.findall(text)
    return [*filter(None, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0"))]  # the same, in half the time


@dataclass
class Vocabulary:
    """Pieces of a model file, with spaces for marks.

    ids and scores are by piece; raw holds every id's bytes; bytes_from is the id of byte
    0, or -1 where the model has no bytes and unknown characters become `unknown`. Merge
    vocabularies (merges) rank pieces by score: the highest merges first.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    raw: list[bytes]
    bytes_from: int
    unknown: int
    merges: bool
    longest: int = 0
    lowest: float = 0.0
    #: Ids are kept and joined as the bytes of 32-bit integers.
    _packed: dict[str, bytes] = field(default_factory=dict, repr=False)
    _words: dict[str, bytes] = field(default_factory=dict, repr=False)
    #: By piece: the ids of each one that may follow it; empty where the merge order forbids it.
    _next: dict[str, dict[str, bytes]] = field(default_factory=dict, repr=False)
    _merges_of: dict[str, tuple[list, list, list]] = field(default_factory=dict, repr=False)
    #: What segments short words, once there are any.
    _short: list[PieceTrie] = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        self.lowest = min(self.scores.values(), default=0.0) - 10.0  # of an unknown character
        self._packed = {piece: _ID.type(k).tobytes() for piece, k in self.ids.items()}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": None, "_next": None, "_merges_of": None, "_short": None}

    def __setstate__(self, state: dict) -> None:
        """Tasks that one worker process runs share what they have encoded and judged."""
        self.__dict__ |= state
        self._words, self._next, self._merges_of, self._short = _KEPT.setdefault(hash(tuple(self.ids.items())), ({}, {}, {}, []))

    def _merging(self, text: str) -> tuple[list[float], list[int], list[int]]:
        """How the text becomes one piece, by the best-ranked neighbours first, then from the
        left: before each merge its score and the lengths of the first and the last part.
        Nothing, if it stays apart."""
        if (known := self._merges_of.get(text)) is None:
            parts, scores, firsts, lasts = list(text), [], [], []
            while len(parts) > 1:
                ranks = [self.scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])]
                best = max(ranks)
                if best == -inf:
                    break
                scores.append(best)
                firsts.append(len(parts[0]))
                lasts.append(len(parts[-1]))
                k = ranks.index(best)
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            whole = len(parts) == 1
            known = ([*scores, -inf], [*firsts, len(text)], [*lasts, len(text)]) if whole else ([], [], [])
            if text in self.ids:
                self._merges_of[text] = known
        return known

    def apart(self, left: str, right: str) -> bool:
        """Whether the merge order leaves these neighbouring pieces as they are: each comes
        about before their edges would merge."""
        after, firsts, _ = self._merging(right)
        if not left or not after:
            return bool(after)
        before, _, lasts = self._merging(left)
        if not before:
            return False
        i = j = 0
        while True:
            edge = self.scores.get(left[-lasts[i] :] + right[: firsts[j]], -inf)
            if edge > before[i] and edge >= after[j]:
                return False
            if before[i] == after[j] == -inf:
                return True
            if before[i] >= after[j]:
                i += 1
            else:
                j += 1

    def piece_ids(self, piece: str) -> bytes:
        if (own := self._packed.get(piece)) is not None:
            return own
        if self.bytes_from < 0:
            return _ID.type(self.unknown).tobytes()
        return np.array([self.bytes_from + b for b in piece.encode("utf-8", "surrogatepass")], dtype=_ID).tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word, by passes over the trie of the words: of the short ones level
        by level, of all others depth first."""
        out, before = {}, ""
        words = sorted(words)
        if self.merges and words:
            if not self._short:
                self._short.append(PieceTrie(self.ids, self.apart))
            short = self._short[0].takes(words)
            if short.any():
                taken = list(compress(words, short.tolist()))
                for at in range(0, len(taken), _WORDS_AT_ONCE):
                    some = taken[at : at + _WORDS_AT_ONCE]
                    out.update(zip(some, self._short[0].encode(some)))
                words = list(compress(words, (~short).tolist()))
        if sum(map(len, self._next.values())) > KEPT_PAIRS:
            self._next.clear()
        # By end of the prefix: where its last piece starts, what may follow or the score, the piece's ids.
        states = [(0, self._next.setdefault("", {}) if self.merges else 0.0, b"")]
        extend = self._after_merges if self.merges else self._best_sums
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            extend(word, states)
            path, end = [], len(word)
            while end:
                end, _, own = states[end]
                path.append(own)
            path.reverse()
            out[word] = b"".join(path)
            before = word
        return out

    def _after_merges(self, word: str, states: list[tuple]) -> None:
        """Add a state for each further end: its last piece is the one that the merge order
        allows after the state before it. The last piece with one more character is the
        likeliest, then short ones."""
        for end in range(len(states), len(word) + 1):
            start = states[end - 1][0]
            piece = word[start:end]
            own = states[start][1].get(piece)
            if not own:
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    own = states[start][1].get(piece)
                    if own is None and (piece in self.ids or start == end - 1):
                        own = self._judge(word[states[start][0] : start], piece)
                    if own:
                        break
                else:
                    raise ValueError(f"no segmentation of {word[:end]!r}")
            states.append((start, self._next.get(piece) or self._next.setdefault(piece, {}), own))

    def _judge(self, left: str, right: str) -> bytes:
        """Note the right piece's ids as what may follow the left one, or none if they merge."""
        own = self._next.setdefault(left, {})[right] = self.piece_ids(right) if self.apart(left, right) else b""
        return own

    def _best_sums(self, word: str, states: list[tuple]) -> None:
        """Add a state for each further end: the path with the highest sum of scores."""
        for end in range(len(states), len(word) + 1):
            best, total = end - 1, states[end - 1][1] + self.scores.get(word[end - 1], self.lowest)
            for start in range(max(0, end - self.longest), end - 1):
                own = self.scores.get(word[start:end])
                if own is not None and states[start][1] + own > total:
                    best, total = start, states[start][1] + own
            states.append((best, total, self.piece_ids(word[best:end])))

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        """The ids of each text; null for null, none for an empty text."""
        words = [marked_words(t) if t else [] for t in texts]
        own = set(chain.from_iterable(words))
        new = own.difference(self._words)
        if len(self._words) + len(new) > KEPT_WORDS:  # what this batch has again is worth keeping
            again = {w: self._words[w] for w in own.difference(new)}
            self._words.clear()
            self._words.update(again)
        self._words.update(self.encode_words(new))
        get = self._words.__getitem__
        found = [None if t is None else np.frombuffer(b"".join(map(get, w)), dtype=_ID) for t, w in zip(texts, words)]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self._words[word]
        return found

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        raw = b"".join(map(self.raw.__getitem__, ids))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def read_vocabulary(path: str | Path) -> Vocabulary:
    """The vocabulary of a SentencePiece model file; the driver reads it, tasks get a copy.

    The file must keep text as it is: models that rewrite characters or split pieces
    anywhere but before spaces are refused.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    probe = "ﬁ Ａ  b"
    if model.decode(model.encode(probe)) != probe:
        raise ValueError(f"{path} rewrites text before encoding it; such models are not supported")
    ids, scores, raw, bytes_from = {}, {}, [], -1
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k).replace(MARK, " ")
        if model.is_byte(k):
            bytes_from = k if piece == "<0x00>" else bytes_from
            raw.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            raw.append(b"")
        else:
            if " " in piece.lstrip(" ") or "\n" in piece[1:]:
                raise ValueError(f"{path} has pieces over word ends; such models are not supported")
            ids[piece], scores[piece] = k, model.get_score(k)
            raw.append(piece.encode())
    merges = all(float(s).is_integer() for s in scores.values())
    return Vocabulary(ids, scores, raw, bytes_from, model.unk_id(), merges)


def encoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function: text to its ids (array<int>); null for null."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            found = vocabulary.encode(texts.slice(at, _TEXTS_AT_ONCE).to_pylist())
            ends = [0, *accumulate(0 if x is None else len(x) for x in found)]
            values = np.concatenate([x for x in found if x is not None] or [np.zeros(0, dtype=_ID)])
            nulls = pa.array([x is None for x in found], type=pa.bool_())
            parts.append(pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(values), mask=nulls))
        return pa.concat_arrays(parts) if parts else pa.array([], type=pa.list_(pa.int32()))

    return encode


def decoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function: ids to their text; null for null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return pa.array(
            [None if null else vocabulary.decode(values[a:b].tolist()) for a, b, null in zip(ends[:-1], ends[1:], ids.is_null().to_pylist())],
            type=pa.string(),
        )

    return decode


def encoded(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """All rows and columns of docs, with the ids of the text in the column `ids`.

    A column of that name is replaced. A null text has null ids, an empty one none;
    repeated rows stay.
    """
    return docs.withColumn(ids, encoder(vocabulary)(F.col(text)))


def decoded(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """All rows and columns of docs, with the text of the ids in the column `text`.

    Decoding gives back every encoded text exactly, control and unknown characters included.
    """
    return docs.withColumn(text, decoder(vocabulary)(F.col(ids)))
