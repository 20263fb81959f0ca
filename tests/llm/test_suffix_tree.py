"""Suffix-tree scores against a plain version of the model, and its growth with the corpus."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from shelfwise.llm import suffix_tree


def _scores(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    return {r.doc_id: r.score for r in suffix_tree.scores(table, "learns").collect()}


def _plain_model(texts: list[list[str]]):
    """log10 probability of a token list under the tree, from counts of whole runs."""
    runs = [Counter(tuple(t[k : k + d + 1]) for t in texts for k in range(len(t) - d)) for d in range(3)]
    words = {w: c for (w,), c in runs[0].items() if w != "<s>"}
    n, once, twice = sum(words.values()), list(words.values()).count(1), list(words.values()).count(2)
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    states = {}

    def p(context, w):
        if not context:
            return (words[w] - discount) / n if w in words else discount * len(words) / n
        if context not in states:
            return p(context[1:], w)
        seen, total, free = states[context]
        return (seen.get(w, 0) + free * p(context[1:], w)) / (total + 5)

    for depth in (1, 2):
        after = defaultdict(dict)
        for run, c in runs[depth].items():
            if c >= 3 and runs[depth - 1][run[:-1]] >= 20:
                after[run[:-1]][run[-1]] = c
        for context, seen in after.items():
            total, known = runs[depth - 1][context], sum(seen.values())
            below = {w: p(context[1:], w) for w in seen}
            gain = sum(c * math.log(c / total / below[w]) for w, c in seen.items())
            if total > known:
                gain += (total - known) * math.log((total - known) / total / max(1 - sum(below.values()), 1e-9))
            if gain > 3 * len(seen):
                states[context] = seen, total, total - known + 5
    assert {len(c) for c in states} == {1, 2}
    return lambda text: sum(math.log10(p(tuple(text[max(0, k - 2) : k]), text[k])) for k in range(1, len(text)))


def test_scores_equal_a_plain_model(spark):
    random.seed(5)
    after = {a + b: random.sample("abcdefgh", 2) for a in "abcdefgh" for b in "abcdefgh"}
    texts = []
    for _ in range(300):
        text = random.choices("abcdefgh", k=2)
        for _ in range(random.randrange(30)):
            text.append(random.choice(after[text[-2] + text[-1]]) if random.random() < 0.9 else f"w{random.randrange(400)}")
            if text[-1] not in "abcdefgh":
                text += random.choices("abcdefgh", k=2)
        texts.append(text)
    got = _scores(spark, [(k, " ".join(t), k % 10 > 0) for k, t in enumerate(texts)] + [(300, "", False), (301, None, None)])
    model = _plain_model([["<s>", *t, "</s>"] for k, t in enumerate(texts) if k % 10])
    for k, text in enumerate([*texts, [], []]):
        assert math.isclose(got[k], model(["<s>", *text, "</s>"]), rel_tol=1e-9, abs_tol=1e-9)


def test_contexts_stay_states_in_a_larger_corpus(spark, monkeypatch):
    # Among other texts, one word in 400 is "salt", and "pepper" always follows it.
    random.seed(6)
    other = lambda: " ".join(f"w{random.randrange(50)}" for _ in range(400))
    few = [f"{other()} salt pepper {other()}" for _ in range(25)]
    asked = [(-1, "salt pepper", False), (-2, "pepper salt", False)]
    gains = []
    monkeypatch.setattr(suffix_tree, "HOT_SHARE", 0.01)  # these runs meet the join
    for more in (0, 225):
        texts = few + [other() for _ in range(more)]
        got = _scores(spark, asked + [(k, t, True) for k, t in enumerate(texts)])
        gains.append(got[-1] - got[-2])
    assert gains[0] > 1 and gains[1] > gains[0]


def test_no_rows_and_nothing_to_learn_from(spark):
    assert _scores(spark, []) == {}
    assert _scores(spark, [(1, "a b", False), (1, "a b", False), (2, None, False)]) == {1: 0.0, 2: 0.0}


def test_counting_runs_takes_little_memory_beyond_the_tokens():
    texts = pa.array([" ".join(map(str, range(k, k + 1000))) for k in range(2500)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    tracemalloc.start()
    try:
        counted = sum(int(np.sum(part.column(2).to_numpy())) for part in suffix_tree._count_runs(0, None)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 2500 * 1002
    assert peak < 80e6
