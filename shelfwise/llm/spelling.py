"""Spelling variants: words one letter apart, grouped under the form that is written most.

One inserted, deleted or replaced letter changes a word's multiset of letters in two places
at most. As a binary vector over (letter, how many-th), it is then within a Hamming distance
of two. The letters are dealt into five parts; two changes touch two parts at most, so near
words agree in all letters of at least three parts. Each word gets a signature for every way
to leave two parts out, near words share one, and an equi-join finds them.

Syllables in another order give the same multiset. Signatures therefore also hold an edge of
the word: one change cannot alter the first three and the last three letters of a word of
seven or more. Every joined pair is then verified by its edit distance.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources import storage

#: Shorter words are left out; it must be 2 * EDGE + 1 at least.
LEAST_LETTERS = 7
EDGE = 3
PARTS = 5
#: Letters from frequent to rare; dealt in turn, they give parts of about equal weight.
_BY_USE = "etaoinsrhldcumfpgwybvkxjqz"


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word) for each maximal run of `least` or more letters A-Z, a-z and U+00C0 to
    U+00FF, with A-Z lower-cased. Null and empty texts have none."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    found = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(found).alias("word"))


def _signatures(word: str) -> Column:
    letters = F.array_sort(F.split(word, ""))
    place = lambda c: F.when(c <= "z", F.instr(F.lit(_BY_USE), c)).otherwise(F.ascii(c)) % PARTS
    # One struct, so that each part is worked out once and not for every signature.
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda k: F.array_join(F.filter(letters, lambda c: place(c) == k), ""))
    edges = [F.substring(word, 1, EDGE), F.substring(word, -EDGE, EDGE)]
    kept = list(combinations(range(PARTS), PARTS - 2))
    each = lambda p: F.array(*(F.xxhash64(F.lit(side * 100 + n), edge, *(p[k] for k in own)) for side, edge in enumerate(edges) for n, own in enumerate(kept)))
    return F.flatten(F.transform(F.array(parts), each))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct words (word, n) with a near one: word, n_near, and the near
    word of largest n (ties: the first in code-point order) as best, with best_n."""
    signed = words.select("word", "n", F.explode(_signatures("word")).alias("signature"))
    near = F.expr("x.signature = y.signature and x.word < y.word and levenshtein(x.word, y.word, 1) = 1")
    pairs = signed.alias("x").join(signed.alias("y"), near)
    sides = F.array(*(F.struct(F.col(f"{a}.word").alias("word"), F.struct((-F.col(f"{b}.n")).alias("n"), F.col(f"{b}.word").alias("word")).alias("near")) for a, b in ("xy", "yx")))
    # A word has a few thousand near ones at most: as many as there are single changes.
    found = pairs.select(F.inline(sides)).groupBy("word").agg(F.collect_set("near").alias("near"))
    best = F.array_min("near")
    return found.select("word", F.size("near").cast("long").alias("n_near"), best["word"].alias("best"), (-best["n"]).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): forms are followed to the last. Each round doubles the
    steps taken; n grows with every step, so there are no circles and few rounds."""
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        beyond = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.select("word", "root")


def variants(runs: DataFrame, word: str = "word", least: int = LEAST_LETTERS, seen: int = 2, ratio: int = 10) -> DataFrame:
    """The distinct words of runs, which has a row for each occurrence, and their variants.

    Kept are words of `least` letters or more that occur `seen` times or more (n). `form` is
    a word's near word of largest n if that is `ratio` times its own or more, else null;
    `root` is where forms lead in the end, the word itself if it has none. n_near counts near
    words, and form_n is the form's n. Null words are left out, and an empty table gives no
    rows. Other columns don't matter. The words and steps between go to the checkpoint folder.
    """
    if least < 2 * EDGE + 1:
        raise ValueError(f"words need {2 * EDGE + 1} letters or more")
    counts = runs.where(F.char_length(word) >= least).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    words = storage.staged(counts.where(F.col("n") >= seen), "spelled-words")
    found = words.join(near_words(words), "word", "left")
    fits = F.col("best_n") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best")).alias("form"), F.when(fits, F.col("best_n")).alias("form_n")).checkpoint()
    rows = found.join(_roots(found.where("form is not null")), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
