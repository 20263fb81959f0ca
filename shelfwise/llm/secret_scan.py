"""Secrets in whole texts: fixed patterns, and a linear-chain conditional random field.

The field tags tokens as the begin or the inside of a secret, or as outside. It sees a
token's shape, the words beside it and what the whole text is like, and Viterbi decoding
gives the best tags of a run of tokens. Runs are the surroundings of tokens that hold a
digit or are long, and of words that announce a credential; there, short tokens and those of
letters alone can be secret, too. Scans are narrow column functions.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.samples import sampled_texts

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "model")
REDACTED = "[secret]"

_TOKEN = re.compile(r"(?<![\w+/.=~@-])[\w+/.=~@-]+", re.A)
_CANDIDATE = re.compile(r"(?<![\w+/.=~@-])(?:[A-Za-z_+/.=~-]*\d[\w+/.=~@-]*|[\w+/.=~-]{20,})", re.A)
_LEAST = 8
_CREDENTIAL = re.compile(r"(?<![A-Za-z])(?:pwd|pass(?:word|wd|phrase|code)?|login|credentials?|secret|token|(?:api|auth|access|private)[ _-]?key)(?![A-Za-z])", re.I | re.A)
#: The whole token before a place, tokens looked at after one, and signs between neighbours.
_LAST = re.compile(r"(?<![\w+/.=~@-])[\w+/.=~@-]+(?=[^\w+/.=~@-]{1,4}\Z)", re.A)
_NEAR, _GAP = 4, 4
_BEFORE = re.compile(r"([A-Za-z_-]{2,})\W{0,4}$")
_AFTER = re.compile(r"\W{0,3}([A-Za-z]{2,})")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+([^-]+?)\s+-----END")
#: Words of prose: capitals stand first only.
_PLAIN = re.compile(r"[^\W\d_]?[^\W\dA-Z_]*[.,;:!?]?")
_BUCKETS = 1 << 13
_OUTSIDE, _BEGIN, _INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans of the fixed patterns: leftmost matches that don't overlap, for each kind."""
    out = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= _LEAST]
    out += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return out + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Tokens that may be secret: candidates, which hold a digit or are long, and all tokens
    near a candidate or a credential word. A run has no gap of more than a few signs."""
    ends = {m.start(): m.end() for m in _CANDIDATE.finditer(text) if m.end() - m.start() >= _LEAST}
    for start, end in [*ends.items(), *(m.span() for m in _CREDENTIAL.finditer(text))]:
        before = _LAST.search(text, max(0, start - 24), start)
        if before:
            ends.setdefault(*before.span())
        for m in islice(_TOKEN.finditer(text, end), _NEAR):
            if m.start() - end > _GAP:
                break
            end = ends.setdefault(m.start(), m.end())
    out: list[list[tuple[int, int]]] = []
    for span in sorted(ends.items()):
        near = out and span[0] - out[-1][-1][1] <= _GAP
        out[-1].append(span) if near else out.append([span])
    return out


def _tags(run: list[tuple[int, int]], secrets: list[tuple[int, int]]) -> list[int]:
    """BEGIN for the first token of each secret, INSIDE for its others."""
    tags, last = [], None
    for start, end in run:
        own = next((s for s in secrets if s[0] < end and start < s[1]), None)
        tags.append(_OUTSIDE if own is None else _INSIDE if own == last else _BEGIN)
        last = own
    return tags


def _bucket(*feature: object) -> int:
    """The same number in every process, unlike hash()."""
    value = 2166136261
    for b in repr(feature).encode():
        value = (value ^ b) * 16777619 & 0xFFFFFFFF
    return value % _BUCKETS


def _features(text: str, run: list[tuple[int, int]], of_text: list[int]) -> list[list[int]]:
    out = []
    for start, end in run:
        token = text[start:end]
        kinds = "".join(k for k, chars in (("a", string.ascii_lowercase), ("A", string.ascii_uppercase), ("9", string.digits)) if any(c in chars for c in token))
        shape = re.sub(r"(.)\1+", r"\1", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", token))))
        before, after = _BEFORE.search(text, max(0, start - 24), start), _AFTER.match(text, end)
        word = before[1].lower() if before else ""
        turns = len(re.findall(r"(?<=[a-zA-Z])\d|(?<=\d)[a-zA-Z]|(?<=[a-z])[A-Z]", token))
        out.append(
            [
                _bucket("length", min(12, len(token) // 4), kinds),
                _bucket("shape", shape[:8], len(shape) > 8),
                _bucket("turns", min(turns, 8), kinds),
                _bucket("symbols", "".join(sorted(set(token) - set(string.ascii_letters + string.digits)))),
                _bucket("start", token[:3]),
                _bucket("before", word),
                _bucket("before and sign", word, text[max(0, start - 3) : start].strip()[-1:]),
                _bucket("line", "\n" in text[max(0, start - 2) : start], min(12, len(token) // 4)),
                _bucket("before and kinds", word, kinds, min(turns, 3)),
                _bucket("after", after[1].lower()[:12] if after else ""),
                *of_text,
            ]
        )
    return out


def _of_text(text: str, runs: int) -> list[int]:
    """What the whole text is like: code or configuration against prose, few or many tokens."""
    signs = sum(text.count(c) for c in "{};=<>")
    return [_bucket("signs", min(4, 200 * signs // max(1, len(text)))), _bucket("tokens", min(5, runs))]


@dataclass
class ChainModel:
    """weights: by feature and tag. steps: by tag before (last row: the start) and tag."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, features: list[list[int]]) -> list[int]:
        """The best sequence of tags, by Viterbi."""
        own = [self.weights[f].sum(axis=0) for f in features]
        score, back = self.steps[3] + own[0], []
        for x in own[1:]:
            through = score[:, None] + self.steps[:3]
            back.append(through.argmax(axis=0))
            score = through.max(axis=0) + x
        tags = [int(score.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str, known: list[tuple[int, int]] = []) -> list[tuple[str, int, int]]:
        """The secrets in the text, without tokens that the known spans cover in part or whole."""
        runs, out = _runs(text), []
        of_text = _of_text(text, len(runs)) if runs else []
        for run in runs:
            open_ = False
            for (start, end), tag in zip(run, self.decode(_features(text, run, of_text))):
                secret = tag != _OUTSIDE and not any(a < end and start < b for a, b in known)
                if secret and open_ and tag == _INSIDE:
                    out[-1] = ("model", out[-1][1], end)
                elif secret:
                    out.append(("model", start, end))
                open_ = secret
        return out


def _fit_chain(runs: list[tuple[list[list[int]], list[int]]], rounds: int = 6, rate: float = 0.15) -> ChainModel:
    """Maximum likelihood by gradient steps, one run at a time, with decaying weights."""
    weights, steps = np.zeros((_BUCKETS, 3)), np.zeros((4, 3))
    steps[[_OUTSIDE, 3], _INSIDE] = -20.0  # an inside follows a begin or an inside
    order = random.Random(5)
    for k in range(rounds):
        order.shuffle(runs)
        for features, tags in runs:
            own = np.array([weights[f].sum(axis=0) for f in features])
            n = len(own)
            ahead, behind = np.empty((n, 3)), np.zeros((n, 3))
            ahead[0] = steps[3] + own[0]
            for i in range(1, n):
                ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + steps[:3], axis=0) + own[i]
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(steps[:3] + own[i + 1] + behind[i + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            error = -np.exp(ahead + behind - total)
            error[np.arange(n), tags] += 1
            for f, e in zip(features, error):
                weights[f] += rate / (k + 1) * e
            steps[3] += rate / (k + 1) * error[0]
            for i in range(1, n):
                both = -np.exp(ahead[i - 1][:, None] + steps[:3] + own[i] + behind[i] - total)
                both[tags[i - 1], tags[i]] += 1
                steps[:3] += rate / (k + 1) * both
    return ChainModel(weights, steps)


def _made_up(rng: random.Random, words: list[str]) -> tuple[str, str, str, bool]:
    """What stands before a text of one or more tokens, the text, what follows, and whether
    the text is a secret; all are made up."""
    some = lambda chars, low, high: "".join(rng.choices(chars, k=rng.randint(low, high)))
    mixed, lower, letters = string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_lowercase
    name, number = some(letters, 3, 9), some(string.digits, 1, 4)
    label = rng.choice(["pwd", "pass", "login", "passphrase", "password", "passcode", "credential", "secret"])
    camel = lambda: "".join(some(letters, 3, 8).title() for _ in range(rng.randint(2, 3)))
    lines = lambda: "\n".join([*(some(mixed + "+/", 64, 64) for _ in range(rng.randint(1, 4))), some(mixed + "+/", 2, 40) + rng.choice(["", "=", "=="])])
    kind = rng.choice(["RSA ", "EC ", "OPENSSH ", ""])
    secret = lambda before, text, after="": (before, text, after, True)
    harmless = lambda before, text: (before, text, "", False)
    return rng.choice(
        [
            lambda: secret(rng.choice(["export GH=", "using ", "with token ", ""]), f"ghp_{some(mixed, 36, 36)}"),
            lambda: secret("slack ", f"xoxb-{some(string.digits, 10, 12)}-{some(mixed, 20, 26)}"),
            lambda: secret("stripe ", f"{rng.choice(['sk', 'rk'])}_{rng.choice(['live', 'test'])}_{some(mixed, 24, 34)}"),
            lambda: secret("Authorization: Bearer ", f"eyJ{some(mixed, 20, 40)}.eyJ{some(mixed, 30, 60)}.{some(mixed + '_-', 30, 43)}"),
            lambda: secret(f"{rng.choice(['client_secret', 'private key', 'auth key', 'access key', 'credential', 'passphrase'])} {rng.choice([': ', '= ', ''])}", some(mixed + "+/", 24, 44) + some(string.digits, 1, 2)),
            lambda: secret(f"{label}: ", some(mixed, 10, 16) + some(string.digits, 1, 2)),
            lambda: secret(f"{label}{rng.choice([': ', ' = '])}", camel()),
            lambda: secret(f"{label}{rng.choice([': ', ' = '])}", some(string.ascii_letters, 8, 18)),
            lambda: secret(f"-----BEGIN {kind}PRIVATE KEY-----\n", lines(), f"\n-----END {kind}PRIVATE KEY-----"),
            lambda: secret(f"-----BEGIN {kind}PRIVATE KEY-----\n", lines(), "\n"),
            lambda: harmless(f"{rng.choice(['call', 'tel', 'phone', name])} ", f"{some(string.digits, 3, 3)}-{some(string.digits, 4, 7)}"),
            lambda: harmless(f"{rng.choice(['card', 'order', 'number', name])} ", some(string.digits, 8, 19)),
            lambda: harmless(f"{name} ", f"{number}.{number}.{some(string.digits, 1, 3)}.{some(string.digits, 1, 3)}"),
            lambda: harmless("on ", f"{rng.randint(1900, 2099)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"),
            lambda: harmless(f"{rng.choice(['mail', 'contact', name])} ", f"{name}.{number}@{name}{number}.example.com"),
            lambda: harmless("see ", f"https://{name}.example.org/{name}/{number}/{name}-{name}-{number}.html"),
            lambda: harmless("file ", f"{name}_{name}_{number}.{rng.choice(['txt', 'py', 'jpg', 'csv'])}"),
            lambda: harmless("version ", f"{name}-{number}.{number}.{number}-{name}"),
            lambda: harmless(f"{name} ", some(letters, 20, 45)),
            lambda: harmless(f"{name} ", some(letters, 6, 12).title() + number),
            lambda: harmless("id ", f"{some(lower, 8, 8)}-{some(lower, 4, 4)}-{some(lower, 4, 4)}"),
            lambda: harmless(f"{rng.choice(['the', 'your', 'a'])} {label} ", " ".join(rng.choices([*words, "is", "must", "page", "of"], k=3))),
            lambda: harmless(f"{label}. ", " ".join(rng.choices(words, k=3)).capitalize()),
        ]
    )()


def fit(docs: DataFrame, sample: int = 300, text: str = "text", made_up: int = 3000) -> ChainModel:
    """Learn from `sample` texts (those with the lowest hashes, of up to 20,000 characters),
    whose secrets are what the fixed patterns find and private keys, and from made-up secrets and harmless
    tokens between words of these texts. An empty table teaches the made-up ones alone."""
    runs, words = [], ["the", "of"]
    for own in sampled_texts(docs, text, sample, 20_000):
        secret = [(_ASSIGN.match(own, a).start(2) if kind == "assign" else a, b) for kind, a, b in pattern_spans(own)]
        secret += [m.span(1) for m in _KEY_BLOCK.finditer(own)]
        found = _runs(own)
        of_text = _of_text(own, len(found))
        for run in found:
            runs.append((_features(own, run, of_text), _tags(run, secret)))
        words += [w for w in own.split()[:50] if _PLAIN.fullmatch(w)]
    rng = random.Random(7)
    for _ in range(made_up):
        before, own, after, secret = _made_up(rng, words)
        before = " ".join([*rng.choices(words, k=4), before])
        line = " ".join([before + own + after, *rng.choices(words, k=4)])
        found = _runs(line)
        for run in found:
            tags = _tags(run, [(len(before), len(before) + len(own))] if secret else [])
            runs.append((_features(line, run, _of_text(line, len(found))), tags))
    return _fit_chain(runs)


def all_spans(text: str | None, model: ChainModel) -> list[tuple[str, int, int]]:
    """The spans of the patterns and those the model adds beside them: by start, then kind."""
    if not text:
        return []
    found = pattern_spans(text)
    return sorted(found + model.spans(text, [s[1:] for s in found]), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scanner(model: ChainModel) -> Callable[[Column], Column]:
    """A column function: text to array<struct<kind, start, end>>, in code points, end
    exclusive. Null and empty texts have no spans."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        keys = ("kind", "start", "end")
        return pa.array([[dict(zip(keys, s)) for s in all_spans(t.as_py(), model)] for t in texts], type=kind)

    return scan


def redacter(model: ChainModel) -> Callable[[Column], Column]:
    """A column function: the text with REDACTED in place of every secret; of an assignment
    only the value goes. Texts without secrets, also null, stay as they are."""

    def clean(text: str | None) -> str | None:
        spans, out, at = all_spans(text, model), [], 0
        for kind, start, end in spans:
            start = max(at, _ASSIGN.match(text, start).start(2) if kind == "assign" else start)
            if start < end:
                out += [text[at:start], REDACTED]
                at = end
        return "".join([*out, text[at:]]) if spans else text

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([clean(t.as_py()) for t in texts], type=pa.string())

    return redact


def redacted(docs: DataFrame, model: ChainModel, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """All rows and columns of docs with secrets in the text replaced; where a text changed,
    its length in the column n_chars, if there is one, is brought up to date."""
    clean = redacter(model)(F.col(text))
    new = {text: clean}
    if n_chars in docs.columns:
        new[n_chars] = F.when(clean.eqNullSafe(F.col(text)), F.col(n_chars)).otherwise(F.length(clean))
    return docs.withColumns(new)
