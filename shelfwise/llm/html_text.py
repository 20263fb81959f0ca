"""Main text of web pages, by a recurrent labeller of text blocks.

A page becomes the sequence of its leaf blocks, each with the tags, classes and ids on its
path and its words, both hashed into vectors. A bidirectional LSTM reads the whole sequence
and says of every block whether it belongs to the article, so that the rest of the page
has its say. The network is small and runs as array operations over many pages at once.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words
from shelfwise.llm.samples import sampled_texts

PATH_BITS, WORD_BITS = 8, 6
_PATHS, _WORDS, _SHAPES = 1 << PATH_BITS, 1 << WORD_BITS, 5
_START = 8
INPUTS, HIDDEN = _PATHS + _WORDS + _SHAPES, 12

#: Comments, and elements whose text is raw: without a closing tag it runs to the page's end.
_RAW = r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>])[^>]*+>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
#: Other elements without article text. They are left out only where they are closed.
_HIDDEN = re.compile(rf"{_RAW}|<(/?)(noscript|template|select|button|svg|object)(?=[\s/>])[^>]*+>", re.S | re.I | re.A)
_MARKUP = re.compile(
    rf"""{_RAW}|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][a-z0-9:-]*+)([^>]*+)>|<[!?][^>]*+>""",
    re.S | re.I | re.A,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag ends an open element of the same group.
_ENDS = {"p": "p", "li": "li", "dd": "dd dt", "dt": "dd dt", "td": "td th", "th": "td th", "tr": "tr"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Block:
    """A run of text without a block boundary inside: white space is single spaces."""

    text: str
    path: frozenset[str]
    tag: str
    linked: float


def _runs_on(m: re.Match[str]) -> bool:
    """Whether this is a comment or raw element without an end, so that the page's rest is its.

    Tags are looked for up to the last `>` only; else each unclosed one would be sought an
    end for all over the page.
    """
    if m[0].startswith("<!--"):
        return not m[0].endswith("-->")
    return bool(m[1]) and m[0].rpartition("</")[2][: len(m[1])].lower() != m[1].lower()


def _visible(page: str) -> str:
    """The page without its closed hidden elements. A self-closing svg is empty."""
    opened: dict[str, list[int]] = {}
    hidden: list[tuple[int, int]] = []
    for m in _HIDDEN.finditer(page, 0, page.rfind(">") + 1):
        if not m[3]:
            continue
        starts = opened.setdefault(m[3].lower(), [])
        if not m[2]:
            if not (m[3].lower() == "svg" and m[0].endswith("/>")):
                starts.append(m.start())
        elif starts:
            hidden.append((starts.pop(), m.end()))
    out, at = [], 0
    for start, end in sorted(hidden):
        if end > at:
            out.append(page[at : max(at, start)])
            at = end
    return "".join([*out, page[at:]])


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, character references decoded. Scripts, styles,
    comments and form controls have no text; unclosed and stray tags are tolerated."""
    out: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    opened: dict[str, list[int]] = {}  # where each tag stands open in the stack
    parts: list[str] = []
    links = linked = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Block(text, stack[-1][1], stack[-1][0], min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        linked += len(piece) if links else 0

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            opened[stack.pop()[0]].pop()

    page = _visible(page or "")
    last = page.rfind(">") + 1
    for m in _MARKUP.finditer(page, 0, last):
        if m.start() > at:
            add(page[at : m.start()])
        at = len(page) if m.end() == last and _runs_on(m) else m.end()
        closing, tag, rest = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag in ("br", "hr", "img"):
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        flush()
        if closing:
            if opened.get(tag):
                close(opened[tag][-1])
            continue
        ended = _ENDS.get(tag, "p").split()
        if stack[-1][0] in ended:
            close(len(stack) - 1)
        names = {tag}
        for name in _NAMES.finditer(rest):
            names.update("." + part for part in _NAME_PART.findall((name[1] or name[2] or name[3] or "").lower()))
        opened.setdefault(tag, []).append(len(stack))
        stack.append((tag, stack[-1][1] | names))
    if at < len(page):
        add(page[at:])
    flush()
    return out


def _bucket(name: str) -> int:
    value = 2166136261
    for b in name.encode():
        value = (value ^ b) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % _PATHS


def features(pages: list[list[Block]]) -> np.ndarray:
    """A row for each block of all pages: its path and words as hashed vectors, its shape."""
    flat = [b for page in pages for b in page]
    x, seen = np.zeros((len(flat), INPUTS), dtype=np.float32), {}
    for k, b in enumerate(flat):
        if (own := seen.get((b.path, b.tag))) is None:
            # Names also count by their start, so that "commentlist" is like "comments".
            starts = {n[:_START] + "~" for n in b.path if n.startswith(".") and len(n) >= _START}
            own = seen[b.path, b.tag] = np.unique([_bucket(n) for n in (*b.path, *starts, f"leaf {b.tag}")])
        x[k, own] = 1
    row = 0
    for _, _, data, offsets in words.pieces(pa.array([b.text for b in flat], type=pa.string())):
        hashes, first = words.word_hashes(data, offsets)
        count = np.diff(first)
        n = len(count)
        cell = np.repeat(np.arange(n), count) * _WORDS + (hashes & np.uint64(_WORDS - 1)).astype(np.int64)
        x[row : row + n, _PATHS : _PATHS + _WORDS] = np.bincount(cell, minlength=n * _WORDS).reshape(n, _WORDS) / np.maximum(1, count)[:, None]
        row += n
    shapes = [(min(2.0, np.log1p(len(b.text)) / 4), b.linked, b.text[-1] in ".!?:\"”»", len(b.text) > 80, 1.0) for b in flat]
    x[:, -_SHAPES:] = np.array(shapes, dtype=np.float32).reshape(-1, _SHAPES)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """For each direction the weights of inputs, of the state before, and biases of the four
    gates (in, forget, out, new); last the weights of both states in the decision."""

    inputs: list[np.ndarray]
    states: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray

    @classmethod
    def new(cls, seed: int = 3) -> Labeller:
        rng = np.random.default_rng(seed)
        some = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        bias = np.zeros(4 * HIDDEN, dtype=np.float32)
        bias[HIDDEN : 2 * HIDDEN] = 1
        return cls([some(INPUTS, 4 * HIDDEN) for _ in range(2)], [some(HIDDEN, 4 * HIDDEN) for _ in range(2)], [bias.copy(), bias.copy()], some(2 * HIDDEN + 1))

    def run(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """The decision for each block (above 0: article) of pages padded to one length;
        mask is 1 for blocks and 0 for padding. keep: also what backward() needs."""
        n, length = mask.shape
        both, saved = np.ones((n, length, 2 * HIDDEN + 1), dtype=np.float32), []
        for side in range(2):
            given = x @ self.inputs[side] + self.biases[side]
            h, c, steps = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32), []
            for t in range(length) if side == 0 else range(length - 1, -1, -1):
                z = given[:, t] + h @ self.states[side]
                gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
                i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
                real = mask[:, t, None]
                if keep:
                    steps.append((t, h, c, i, f, o, new))
                c = real * (f * c + i * new)
                h = real * o * np.tanh(c)
                if keep:
                    steps[-1] += (c,)
                both[:, t, side * HIDDEN : (side + 1) * HIDDEN] = h
            saved.append(steps)
        decision = both @ self.out
        return (decision, both, saved) if keep else decision

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of parameters()."""
        decision, both, saved = self.run(x, mask, keep=True)
        error = (_sigmoid(decision) - labels) * mask / mask.sum()
        found: list[list[np.ndarray]] = [[], [], []]
        for side in range(2):
            to_h = error[:, :, None] * self.out[side * HIDDEN : (side + 1) * HIDDEN]
            dz = np.zeros((*mask.shape, 4 * HIDDEN), dtype=np.float32)
            dh, dc, ds = 0.0, 0.0, np.zeros_like(self.states[side])
            for t, h, c, i, f, o, new, after in reversed(saved[side]):
                real, squashed = mask[:, t, None], np.tanh(after)
                dh = (dh + to_h[:, t]) * real
                dc = (dc + dh * o * (1 - squashed**2)) * real
                dz[:, t] = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
                ds += h.T @ dz[:, t]
                dh, dc = dz[:, t] @ self.states[side].T, dc * f
            found[0].append(np.tensordot(x, dz, ((0, 1), (0, 1))))
            found[1].append(ds)
            found[2].append(dz.sum(axis=(0, 1)))
        return [*found[0], *found[1], *found[2], np.tensordot(error, both, ((0, 1), (0, 1)))]

    def parameters(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, *self.biases, self.out]

    def decide(self, pages: list[list[Block]], cells: int = 40_000) -> list[np.ndarray]:
        """For each page whether each of its blocks is article text. Pages of like length
        run together, so that padding and memory stay small."""
        x, sizes = features(pages), np.array([len(p) for p in pages])
        first, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
        out, at = [np.zeros(0, dtype=bool)] * len(pages), int((sizes == 0).sum())
        while at < len(order):
            end = at + 1
            while end < len(order) and (end + 1 - at) * sizes[order[end]] <= cells and sizes[order[end]] <= 1.3 * sizes[order[at]] + 4:
                end += 1
            group = order[at:end]
            padded, mask = _padded([x[first[k] : first[k] + sizes[k]] for k in group])
            for k, found in zip(group, self.run(padded, mask)):
                out[k] = found[: sizes[k]] > 0
            at = end
        return out


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(map(len, rows))
    x, mask = np.zeros((len(rows), length, *rows[0].shape[1:]), dtype=np.float32), np.zeros((len(rows), length), dtype=np.float32)
    for k, own in enumerate(rows):
        x[k, : len(own)], mask[k, : len(own)] = own, 1
    return x, mask


#: What surrounds an article, as class and id names and tags that pages use for it.
_AROUND = {
    "header": ("<header>", '<div class="header">', '<div id="masthead">', '<div class="site-header top-bar">'),
    "menu": ("<nav>", '<div class="navbar">', '<ul class="menu">', '<div id="navigation">', '<div class="breadcrumbs">', '<div role="navigation">'),
    "notice": ('<div class="cookie-notice">', '<div class="cookie-banner">', '<div id="consent">', '<div class="alert">', '<div class="notice">', '<div class="gdpr popup">', '<section class="banner">', '<div class="subscribe-notice">'),
    "advert": ('<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">', '<aside class="promo">', '<div id="ad-slot">', '<section class="ad">'),
    "form": ("<form>", '<form class="search">', '<form class="newsletter signup">', '<form id="login">', '<div class="contact-form">'),
    "sidebar": ("<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">', '<aside class="related-posts">', '<div role="complementary">'),
    "comments": ('<section class="comments">', '<div class="comments">', '<div id="comments">', '<ol class="comment-list">', '<ol class="commentlist">', '<ul class="commentlist">', '<div class="comment-body">', '<div class="comment">', '<section id="discussion">', '<div class="replies">', '<div class="reader-comments">'),
    "footer": ("<footer>", '<div class="footer">', '<div id="footer">', '<div id="colophon">', '<div class="copyright legal">'),
}
_ARTICLE = ("<article>", "<article>", "<main>", '<div class="content">', '<div class="post">', '<div class="article-body">', '<div id="content">', '<div class="entry-content">', '<section class="story">', '<div id="main">', '<div role="main">')
#: Blocks of an article, with the element around several of them.
_INNER = (("", "<p>"), ("", "<h2>"), ("<ul>", "<li>"), ("<ol>", "<li>"), ("", "<blockquote>"), ("", "<pre>"), ("<table>", "<td>"), ("", "<figcaption>"), ("", "<div>"))


def _made_up(rng: random.Random, texts: list[str]) -> tuple[list[Block], list[int]]:
    """A page of a made-up layout around given texts, with a label for each block."""
    page: list[str] = []
    marks: list[int] = []
    close = lambda tag: f"</{re.match('<([a-z]+)', tag)[1]}>"

    def put(tag: str, label: int, text: str | None = None) -> None:
        text = html.escape(text or rng.choice(texts)) or "x"
        page.append(f"{tag}{text}{close(tag)}" if tag else text)
        marks.append(label)

    def around(kind: str, most: int = 3) -> None:
        tag = rng.choice(_AROUND[kind])
        page.append(tag)
        listed = kind in ("menu", "sidebar", "footer") and rng.random() < 0.5
        page.append("<ul>" * listed)
        inner = "<li>" if listed else rng.choice(("<p>", "<div>", "<li>", "<h3>", "")) if kind != "comments" else rng.choice(("<p>", "<li>", "<div>"))
        for _ in range(1 if not inner else rng.randint(1, most)):
            short = " ".join(rng.choice(texts).split()[: rng.randint(1, 5)]) if kind in ("menu", "header", "form") or rng.random() < 0.3 else None
            linked = kind == "menu" or rng.random() < 0.2
            page.append("<a href='#'>" if linked and not inner else "")
            put(inner, 0, short)
        page.append("</ul>" * listed + close(tag))

    if rng.random() < 0.06:  # a bare page: all of it is text
        for _ in range(rng.randint(1, 8)):
            put("<p>", 1)
        return blocks("<html><body>" + "".join(page)), marks
    page.append("<html><body>" + "<div class='page wrapper'>" * (rng.random() < 0.4))
    for kind, often in (("header", 0.5), ("menu", 0.8), ("notice", 0.35), ("advert", 0.5), ("form", 0.2), ("sidebar", 0.2)):
        if rng.random() < often:
            around(kind, 8 if kind == "menu" else 3)
    # Many sites have names that say nothing; their articles are known by what they hold.
    unnamed = rng.random() < 0.35
    name = lambda: f'<div class="{"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 7)))}{rng.randint(1, 99)}">'
    main = rng.choice((name(), "<div>")) if unnamed else rng.choice(_ARTICLE)
    page.append("<main>" * (outer := rng.random() < 0.2) + main)
    if rng.random() < 0.85:
        title = rng.choice(("<h1>", "<h1>", "<header><h1>", "<h2>"))
        page.append("<header>" if title.startswith("<header") else "")
        put(title.removeprefix("<header>"), 1, rng.choice(texts)[: rng.randint(5, 80)].strip() or "x")
        page.append("</header>" if title.startswith("<header") else "")
    left = rng.choice((1, 1, 2, 3, 4, 6, 9, 14, 25, 120 if rng.random() < 0.3 else 5))
    while left > 0:
        if rng.random() < 0.08:
            around(rng.choice(("advert", "form", "sidebar", "notice")), 2)
        group, tag = rng.choices(_INNER, (20, 2, 2, 1, 1, 1, 1, 1, 1))[0]
        group = name() if unnamed and not group and rng.random() < 0.5 else group
        page.append(group)
        for _ in range(rng.randint(1, 4) if group else 1):
            put(tag, 1, " ".join(rng.choice(texts).split()[:4]) if rng.random() < 0.15 else None)
            left -= 1
        page.append(close(group) if group else "")
    if rng.random() < 0.15:
        around("comments", 5)
    page.append(close(main) + "</main>" * outer)
    for kind, often in (("comments", 0.55), ("sidebar", 0.4), ("form", 0.2), ("advert", 0.2), ("footer", 0.8)):
        if rng.random() < often:
            around(kind, 6)
    return blocks("".join(page)), marks


def fit(pages: DataFrame, sample: int = 300, made_up: int = 2500, rounds: int = 9, html_column: str = "html") -> Labeller:
    """Learn from made-up layouts around texts of `sample` pages (those with the lowest
    hashes, of up to 50,000 characters), and from those pages that mark their article."""
    real = [blocks(page) for page in sampled_texts(pages, html_column, sample, 50_000)]
    texts = [b.text[:600] for page in real for b in page] or ["Some words of a text.", "More words"]
    rng, examples = random.Random(11), []
    for page in real:
        if any("article" in b.path for b in page):
            examples.append((page, [int("article" in b.path and not b.path & {"nav", "aside", "footer", "form", ".ad", ".comments"}) for b in page]))
    for _ in range(made_up):
        page, marks = _made_up(rng, texts)
        if len(page) == len(marks):
            examples.append((page, marks))
    x = features([page for page, _ in examples])
    ends = np.cumsum([len(page) for page, _ in examples])
    rows = [(x[end - len(marks) : end], np.array(marks, dtype=np.float32)) for end, (_, marks) in zip(ends, examples) if 0 < len(marks) <= 200]
    return _trained(rows, rounds)


def _trained(rows: list[tuple[np.ndarray, np.ndarray]], rounds: int) -> Labeller:
    """Adam steps over batches of pages of like length."""
    model, rng = Labeller.new(), random.Random(2)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    rows.sort(key=lambda r: len(r[1]))
    batches, step = [rows[k : k + 32] for k in range(0, len(rows), 32)], 0
    for k in range(rounds):
        rng.shuffle(batches)
        for batch in batches:
            step += 1
            x, mask = _padded([r[0] for r in batch])
            labels, _ = _padded([r[1] for r in batch])
            rate = 0.02 * 0.7**k * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, (m, v) in zip(model.parameters(), model.gradients(x, mask, labels), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return model


def extractor(model: Labeller, at_once: int = 256) -> Callable[[Column], Column]:
    """A column function: a page's html to its article text, blocks joined by an empty line.

    White space inside a block is one space. Null, empty and article-less pages give "".
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(pages), at_once):
            found = [blocks(p.as_py()) for p in pages.slice(at, at_once)]
            out += ["\n\n".join(b.text for b, own in zip(page, keep) if own) for page, keep in zip(found, model.decide(found))]
        return pa.array(out, type=pa.string())

    return lambda column: extract(F.coalesce(column, F.lit("")))
