"""Spelling variants, URL verdicts and resampling against plain Python. Words, URLs and texts
are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shelfwise.llm import resampling, spelling, url_filter


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts: Counter[str | None] = Counter({None: 3, "kurz": 9, "onlyonce": 1, "straßen×": 40, "straßen÷": 3, "chained": 2, "chaired": 30, "chairxd": 400})
    for n in (500, 300, 40, 7):
        word = "".join(rng.choice("abcdeézü") for _ in range(rng.randrange(7, 12)))
        for _ in range(25):
            counts[word] += n
            k, n = rng.randrange(len(word)), max(2, n // rng.choice((2, 11)))
            word = rng.choice((word[:k] + word[k + 1 :], word[:k] + "x" + word[k:], word[:k] + "y" + word[k + 1 :], word[k:] + word[:k]))
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    seen = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    want = {}
    for w, n in seen.items():
        near = [x for x in seen if one_edit_apart(w, x)]
        best = min(near, key=lambda x: (-seen[x], x), default=None)
        form = best if near and seen[best] >= 10 * n else None
        want[w] = [form, n, len(near), seen.get(form)]
    root = lambda w: root(want[w][0]) if want[w][0] else w
    found = spelling.variants(spark.createDataFrame(rows, "word string")).collect()
    assert {r.word: [r.form, r.n, r.n_near, r.form_n] for r in found} == want and len(found) == len(want)
    assert all(r.root == root(r.word) for r in found) and any(r.root not in (r.word, r.form) for r in found)


def test_runs_are_whole_and_only_ascii_is_lowered(spark):
    docs = spark.createDataFrame([(1, "Straßenbahn ÉCOLES_abcdefg1short ab-cdefghi"), (2, None), (3, "")], "id long, body string")
    assert [r.word for r in spelling.letter_runs(docs, "id", "body").collect()] == ["straßenbahn", "abcdefg", "cdefghi"]
    assert spelling.variants(spelling.letter_runs(docs.limit(0), "id", "body")).collect() == []
    with pytest.raises(ValueError):
        spelling.variants(docs, "body", least=5)


RULES = [("allow", "org/"), ("block", "bad.org/x"), ("block", "com/de/"), ("allow", "com/fr/"), ("block", "net/ads/")]


def test_rules_fit_hosts_subdomains_and_paths(spark):
    urls = ["http://A.bad.org/x1?q", "https://notbad.org/x", "http://bad.org", "http://bad.org?/x", "x://COM/de/É#t", "no host", None, "http://a.com/DE/", "a://b://org/"]
    got = url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in got} == {
        0: ("a.bad.org", "/x1", "bad.org/x"), 1: ("notbad.org", "/x", "org/"), 2: ("bad.org", "", None), 3: ("bad.org", "", None),
        4: ("com", "/de/É", "com/de/"), 5: ("", "", None), 6: ("", "", None), 7: ("a.com", "/DE/", None), 8: ("b:", "//org/", None),
    }


def test_templates_without_rules_follow_their_labelled_siblings(spark):
    urls = [f"http://a.com/de/{k}" for k in range(60)] + [f"http://a.com/it/{k}" for k in range(9)]
    urls += [f"http://b.com/{s}/{k}" for s in ("de", "fr") for k in range(30)] + ["http://b.com/it/1", "http://c.info/1", "http://d.org/"]
    pages = spark.createDataFrame([(k, u, "kept out") for k, u in enumerate(urls)], "page_id long, url string, template string")
    got = {urls[r.page_id]: r for r in url_filter.judged(pages, RULES).collect()}
    assert len(got) == len(urls)
    # All that a.com has labels for is blocked; b.com has good and bad branches.
    assert got["http://a.com/it/3"].verdict == "block" and got["http://a.com/it/3"].template == "a.com/*/*"
    assert got["http://b.com/it/1"].verdict == "allow" and got["http://b.com/de/1"].template == "b.com/de/*"
    assert got["http://b.com/de/1"].purity > 0.8 > 0.3 > got["http://b.com/fr/1"].purity
    assert got["http://c.info/1"].verdict == "allow"
    assert url_filter.judged(pages.limit(0), RULES).collect() == []


def features(text: str | None) -> list[bytes]:
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [w.encode() for w in [*own, *(f"{a} {b}" for a, b in zip(own, own[1:]))]]


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_draw_equals_brute_force(spark, piece, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", piece)  # the driver's own counts; whole texts give the same
    rng = random.Random(5)
    vocabulary = [f"Wört{k}" for k in range(60)] + ["THE", "über", "x1"]
    texts = [None, "", "... !", "one", "a" * 50] + [rng.choice(" -\n").join(rng.choices(vocabulary, k=rng.randrange(5, 60))) for _ in range(300)]
    target = [" ".join(rng.choices(vocabulary[:20], k=40)) for _ in range(5)] + [None]
    bucket = lambda f: zlib.crc32(f) % 10_000
    s, t = (Counter(bucket(f) for x in side for f in features(x)) for side in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want, pool = {}, []
    for k, text in enumerate(texts):
        own = features(text)
        assert Counter(b for _, found in resampling._buckets(text.encode() if text else None) for b in found.tolist()) == Counter(map(bucket, own))
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        want[k] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if (len(own) + 1) // 2 >= 20:
            pool.append(k)
    for rank, k in enumerate(sorted(pool, key=lambda k: (-want[k][2], k))[: 25 * len(pool) // 100], 1):
        want[k][3] = rank
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, score int")
    found = resampling.resampled(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == want


def test_draw_of_little_or_nothing(spark):
    docs = spark.createDataFrame([(None, "w " * 30), (1, "w " * 30), (1, "w " * 30), (2, "few words")], "doc_id long, text string")
    rows = resampling.resampled(docs, docs.limit(0), percent=50).collect()
    assert sorted((r.doc_id or 0, r.rank) for r in rows if r.rank) == [(1, 1)] and len(rows) == 4
    assert resampling.resampled(docs.limit(0), docs).collect() == []
