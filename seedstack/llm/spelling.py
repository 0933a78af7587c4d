"""Groups spelling variants: rare words that are one letter away from a frequent one.

Neighbours are found with an FM-index that is kept in both directions.  A word with
one changed, missing or additional letter still has one half of the other word
intact.  Two searches cover both cases: one matches the first half exactly and
extends to the right, the other matches the second half and extends to the left, and
both allow one error on the way.  The index for one direction holds the delimited
vocabulary backwards, so that both searches are the same code.

Words are dealt to indexes by the letters at the end where the search begins, which
a word shares with all neighbours that this search can find.  No index holds more
than about ``PER_INDEX`` words: where many words begin or end alike, words and
searches are dealt in blocks, and each block of searches meets each block of words.

* Null and empty words are ignored, and so is the letter case of nothing but A-Z in
  :func:`document_words`.  Repeated rows count as further occurrences.
* Of equally frequent neighbours, the first in code-point order becomes the form.
* An empty table gives an empty result.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedstack.llm.common import map_groups, staged

LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES_AS_FREQUENT = 5
PER_INDEX = 20_000
LANES = 4096
LETTERS = "[A-Za-zÀ-ÿ]+"


def document_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters of the texts, with A-Z in lower case."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(letters), F.lit(0))).alias("word"))


class WordIndex:
    """FM-index over different words, given in sorted order, each between delimiters.

    The suffixes are ordered by their part up to the next delimiter and then by their
    word, so an interval of suffix ranks stands for all places where a pattern occurs.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet, symbols = np.unique(text, return_inverse=True)
        self.delimiters = len(words) + 1
        rank = symbols + self.delimiters
        rank[symbols == 0] = np.arange(self.delimiters)
        step = 1
        while True:
            later = np.zeros(len(text), np.int64)
            later[:-step] = rank[step:]
            different, rank = np.unique(rank * (len(text) + len(self.alphabet)) + later, return_inverse=True)
            if len(different) == len(text):
                break
            step *= 2
        before = np.empty(len(text), np.int64)
        before[rank] = np.r_[len(self.alphabet), symbols[:-1]]
        # Row i: where the suffixes that begin with each symbol are, after i suffixes.
        self.ranks = np.zeros((len(text) + 1, len(self.alphabet) + 1), np.int32)
        self.ranks[np.arange(len(text)) + 1, before] = 1
        np.cumsum(self.ranks, axis=0, out=self.ranks)
        self.ranks[:, :-1] += np.r_[0, np.cumsum(np.bincount(symbols))[:-1]].astype(np.int32)
        self.ranks[:, -1] = 0

    def codes(self, words: list[str]) -> np.ndarray:
        """Symbols of words of one length; letters that the index lacks match nothing."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        at = np.searchsorted(self.alphabet, points)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == points
        return np.where(known, at, len(self.alphabet))

    def extend(self, symbol: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with ``symbol`` put before them."""
        return self.ranks[low, symbol], self.ranks[high, symbol]

    def one_error(self, words: list[str], exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) of words that differ by one
        letter, which lies before the last ``exact`` letters.  ``words`` have one length."""
        codes, every = self.codes(words), np.arange(len(words))
        low, high = np.zeros(len(words), np.int32), np.full(len(words), self.delimiters, np.int32)
        for at in range(codes.shape[1] - 1, codes.shape[1] - exact - 1, -1):
            low, high = self.extend(codes[:, at], low, high)
        wrong = [np.zeros(0, np.int64)] + [np.zeros(0, np.int32)] * 2  # word, interval: after the one error
        for at in range(codes.shape[1] - exact, -1, -1):
            lows, highs = self.ranks[low], self.ranks[high]
            word, letter = np.nonzero(highs[:, 1:] > lows[:, 1:])
            letter += 1
            other = (word, lows[word, letter], highs[word, letter])
            wrong = [np.concatenate(both) for both in zip(wrong, other, strict=True)]  # one letter more
            if not at:
                break
            own = codes[:, at - 1]
            lows, highs = self.extend(own[wrong[0]], *wrong[1:])
            going = highs > lows
            changed = letter != own[word]
            wrong = [
                np.concatenate(parts)  # went on, one letter less, one letter changed
                for parts in zip((wrong[0][going], lows[going], highs[going]), (every, low, high), (o[changed] for o in other), strict=True)
            ]
            low, high = self.extend(own, low, high)
        lows, highs = self.extend(0, *wrong[1:])
        found = highs > lows
        pairs = np.unique(wrong[0][found] * self.delimiters + lows[found])
        return pairs // self.delimiters, pairs % self.delimiters


def _neighbours(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Number of neighbours and the most frequent one, for each searched word of a block."""
    backwards = bool(rows["backwards"].iloc[0])
    indexed = rows[rows["indexed"]].sort_values("letters")
    words, counts = indexed["letters"].tolist(), indexed["n"].to_numpy()
    found: dict[str, list] = {"word": [], "near": [], "form": [], "form_n": []}
    if words:
        # The order of code points is that of the words as they are read.
        order = np.argsort(np.argsort(np.array([w[::-1] for w in words], object), kind="stable")) if backwards else np.arange(len(words))
        index, searched = WordIndex(words), rows.loc[~rows["indexed"], "letters"]
        for length, group in searched.groupby(searched.str.len()):
            first = length // 2
            exact = first if backwards else length - first
            for begin in range(0, len(group), LANES):
                part = group.iloc[begin : begin + LANES].tolist()
                word, near = index.one_error(part, exact)
                if backwards:  # with both halves intact, the other search finds the pair
                    apart = np.array([not words[v].startswith(part[w][: length - first]) for w, v in zip(word, near, strict=True)], bool)
                    word, near = word[apart], near[apart]
                best = np.lexsort((order[near], -counts[near], word))
                own, at, size = np.unique(word[best], return_index=True, return_counts=True)
                top = near[best][at]
                way = -1 if backwards else 1
                found["word"] += [part[w][::way] for w in own]
                found["form"] += [words[v][::way] for v in top]
                found["near"] += size.tolist()
                found["form_n"] += counts[top].tolist()
    return pd.DataFrame(found, dtype=object)


def neighbours(vocabulary: DataFrame, per_index: int = PER_INDEX) -> DataFrame:
    """``word``, its ``near`` words and the most frequent of them, for words that have any.

    ``vocabulary`` holds different words of at least ``LEAST_LETTERS`` letters as
    ``word`` and their counts as ``n``.
    """
    indexes = math.ceil(vocabulary.count() / per_index) or 1

    def home(length: Column) -> Column:
        """Where words of this length with the same shared letters are indexed."""
        shared = F.floor(F.greatest(length - 1, F.lit(LEAST_LETTERS)) / 2).cast("int")
        return F.pmod(F.xxhash64("backwards", F.col("letters").substr(F.length("letters") - shared + 1, shared)), F.lit(indexes))

    sides = vocabulary.withColumn("backwards", F.explode(F.array(F.lit(True), F.lit(False))))
    rows = sides.select("backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("letters"), "n")
    length = F.length("letters")
    indexed = rows.withColumn("index", home(length))
    searches = rows.withColumn("index", F.explode(F.array_distinct(F.array(*[home(length + d) for d in (-1, 0, 1)]))))
    # One row per index: a count of words divided by ``per_index``.
    blocks = indexed.groupBy("backwards", "index").agg(F.ceil(F.count(F.lit(1)) / per_index).cast("int").alias("blocks"))
    block, others = F.pmod(F.xxhash64("letters"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)

    def dealt(table: DataFrame, is_index: bool) -> DataFrame:
        table = table.join(F.broadcast(blocks), ["backwards", "index"]).withColumns({"own": block, "other": F.explode(others)})
        place = ("own", "other") if is_index else ("other", "own")
        return table.select(F.concat_ws("/", "backwards", "index", *place).alias("place"), "backwards", F.lit(is_index).alias("indexed"), "letters", "n")

    found = map_groups(dealt(indexed, True).unionByName(dealt(searches, False)), "place", _neighbours, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("near"), best).select("word", "near", "best.form", (-F.col("best.order")).alias("form_n"))


def _with_roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Every step leads to a word ``TIMES_AS_FREQUENT`` times as frequent, which bounds
    the chains; each round doubles how far a word sees.
    """
    steps = math.ceil(math.log(max(most, 2), TIMES_AS_FREQUENT)) + 1
    links = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return links


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every frequent enough word with the form that it is a variant of, if any.

    ``words`` has one row per occurrence in its column ``word``.
    """
    if least_letters < LEAST_LETTERS:
        raise ValueError(f"words need at least {LEAST_LETTERS} letters")
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = staged(counts.where(F.col("n") >= least_count), "spelling-words")
    is_form = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    found = vocabulary.join(neighbours(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    found = staged(found, "spelling-forms")
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = _with_roots(found.where("form IS NOT NULL"), most)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
