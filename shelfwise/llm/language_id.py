"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines on byte trigrams of the whole text decide both steps: one
against the rest between families, one against one between the closely related languages
of a family. Texts stay where they are read; a prediction is a narrow column function.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfwise.llm import words

UNDETERMINED = "und"
#: Families of ISO 639-1 codes. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes}

#: A text of SHORT characters or more is in none of the languages if its score is not this
#: much above that of a text which tells nothing, as with most foreign scripts.
LEAST_GAIN, SHORT = 0.05, 20

FEATURES = 4096
_SCALE = 60.0
#: Letters as lower case (also Latin-1 letters after byte 0xC3); other ASCII as a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = 32
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The feature number of the three bytes from each position."""
    plain = _PLAIN[data]
    upper = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    plain[1:][upper] += 32
    code = plain[:-2].astype(np.uint32) << 16 | plain[1:-1].astype(np.uint32) << 8 | plain[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 12)


def _trigram_shares(texts: pa.Array) -> pa.Array:
    """Each text's share of every trigram feature."""
    rows = []
    for _, _, data, offsets in words.pieces(texts):
        codes = _trigrams(data) if len(data) > 2 else np.zeros(0, dtype=np.uint32)
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = codes[a : max(a, b - 2)]
            rows.append(np.bincount(own, minlength=FEATURES) / max(1, len(own)))
    flat = pa.array(np.concatenate(rows).astype(np.float32) if rows else np.zeros(0, dtype=np.float32))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * FEATURES), flat)


def _machine(x: np.ndarray, positive: np.ndarray, steps: int = 120) -> np.ndarray:
    """Weights, and last the bias, of a linear machine with squared hinge loss, both
    classes weighing the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w, v = np.zeros(x.shape[1], dtype=np.float32), np.random.default_rng(0).random(x.shape[1], dtype=np.float32)
    for _ in range(12):
        v = x.T @ (weight * (x @ v))
        top = float(np.linalg.norm(v))
        v /= top
    rate, ahead, keep = 1 / (2 * top + 1e-4), w, 1e-4
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (keep * ahead - 2 * (x.T @ (weight * short * y)))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """families: languages by family. weights: a row for each family (unless there is only
    one), then one for each pair of languages in `pairs`; the last column is the bias."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text the margin of every machine."""
        codes = _trigrams(data) if len(data) > 2 else np.zeros(0, dtype=np.uint32)
        first = np.minimum(offsets[:-1], len(codes))
        last = np.clip(offsets[1:] - 2, first, len(codes))
        out = np.empty((len(first), len(self.weights)))
        for k, w in enumerate(self.weights):
            sums = np.concatenate([[0.0], np.cumsum(w[:-1][codes], dtype=np.float64)])
            out[:, k] = _SCALE * (sums[last] - sums[first]) / np.maximum(1, last - first) + w[-1]
        return out

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """For each text its language and a certainty from 0 to 1: that of the family times
        that of the closest decision within it."""
        margins, names = self.margins(data, offsets), list(self.families)
        sure = lambda m: 1 / (1 + np.exp(-3 * np.clip(m, -20, 20)))
        split = len(names) if len(names) > 1 else 0
        family = margins[:, :split].argmax(axis=1) if split else np.zeros(len(margins), dtype=int)
        score = sure(margins[:, :split].max(axis=1)) if split else np.ones(len(margins))
        langs = np.empty(len(margins), dtype=object)
        for k, name in enumerate(names):
            own, codes = np.flatnonzero(family == k), self.families[name]
            votes, least = np.zeros((len(own), len(codes))), np.full((len(own), len(codes)), np.inf)
            for n, (a, b) in enumerate(self.pairs):
                if a in codes:
                    m = margins[own, split + n]
                    for code, side in ((codes.index(a), m), (codes.index(b), -m)):
                        votes[:, code] += (side > 0) + sure(side) / 1000
                        least[:, code] = np.minimum(least[:, code], side)
            best = votes.argmax(axis=1)
            langs[own] = np.array(codes, dtype=object)[best]
            if len(codes) > 1:
                score[own] *= sure(least[np.arange(len(own)), best])
        return langs.tolist(), score


def fit(labelled: DataFrame, sample: int = 2000, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn from labelled documents; None if no document has both text and language.

    The machines see `sample` documents at most, as many of each language (those with the
    lowest hashes of their ids), whole texts each. Of more than `sample` / 8 languages the
    most frequent are learned. Only their trigram shares reach the
    driver: 16 kB a document.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(doc_id).alias("key"), F.col(lang).alias("code"), F.col(text).alias("text")
    )
    codes = [r.code for r in rows.groupBy("code").count().orderBy(F.desc("count"), "code").limit(sample // 8).collect()]
    if not codes:
        return None
    order = Window.partitionBy("code").orderBy(F.xxhash64("key"), "key")
    chosen = rows.select("key", "code").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample // len(codes))
    picked = rows.join(F.broadcast(chosen.select("key", "code").distinct()), ["key", "code"])
    table = picked.select("code", F.arrow_udf(_trigram_shares, "array<float>")("text").alias("x")).toArrow()
    found = np.array(table["code"].to_pylist(), dtype=object)
    x = np.ones((len(found), FEATURES + 1), dtype=np.float32)
    x[:, :-1] = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES) * _SCALE
    families = defaultdict(list)
    for code in sorted(set(found)):
        families[_FAMILY.get(code, code)].append(code)
    weights, pairs = [], [p for own in families.values() for p in combinations(own, 2)]
    if len(families) > 1:
        weights += [_machine(x, np.isin(found, own)) for own in families.values()]
    for a, b in pairs:
        own = (found == a) | (found == b)
        weights.append(_machine(x[own], found[own] == a))
    return LanguageModel(dict(families), pairs, np.array(weights, dtype=np.float32).reshape(-1, FEATURES + 1))


def identifier(model: LanguageModel | None) -> Callable[[Column], Column]:
    """A column function: text to struct<lang, score>.

    A text that is null or has no letter, or any text without a model, is `und` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], [np.zeros(0)]
        for _, _, data, offsets in words.pieces(texts):
            found, score = model.predict(data, offsets)
            langs += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs, type=pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return lambda text: unknown
    return lambda text: F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def recognised(model: LanguageModel | None) -> Callable[[Column], Column]:
    """A column function: whether a text is in a language that the model knows.

    Texts without a letter, also null, are not. Short texts tell too little to be turned
    down by their score. Without a model, or with one of a single language, every text with a
    letter counts.
    """
    if model is None or not len(model.weights):
        return lambda text: F.coalesce(text, F.lit("")).rlike(r"\p{L}")
    identify = identifier(model)
    nothing = float(model.predict(np.zeros(0, dtype=np.uint8), np.zeros(2, dtype=np.int64))[1][0])
    return lambda text: identify(text)["score"] > F.when(F.length(text) < SHORT, 0.0).otherwise(nothing + LEAST_GAIN)
