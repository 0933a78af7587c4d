"""Spelling variants, source divergence and languages against brute force on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seedstack.llm import divergence, language_id, spelling

DOCS = "doc_id long, text string, lang string, source string, n string, word string, place string"


def one_apart(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    """Made-up words with few letters, so that many are alike, some of them very long."""
    pick = random.Random(5)
    counts = Counter()
    for _ in range(500):
        word = "".join(pick.choice("abé") for _ in range(pick.choice([5, 6, 6, 7, 8, 9])))
        counts[word] += pick.choice([1, 4, 5, 6, 30, 200])
    return counts | Counter({"a" * 3000: 9, "a" * 3001: 50, "aaaaaa": 5, "aaaaaaa": 5, "zzzzzz": 5, "": 7})


@pytest.mark.parametrize("per_index", [spelling.PER_INDEX, 40])
def test_spelling_variants(spark, words, per_index, monkeypatch):
    find = spelling.neighbours
    monkeypatch.setattr(spelling, "neighbours", lambda vocabulary: find(vocabulary, per_index))
    rows = spark.createDataFrame(list(words.items()), "word string, times int")
    rows = rows.withColumn("n", F.explode(F.sequence(F.lit(1), "times"))).select("word", "n").union(spark.createDataFrame([(None, 1)], "word string, n int"))
    known = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if known[v] >= 5 * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert len(form) > 20
    got = spelling.spelling_variants(rows)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_words_of_documents(spark):
    rows = [(1, "ÉTÉ İstanbul K2 naïve—Été", None, None, None, "x", None), (2, None, None, None, None, "x", None), (3, "", None, None, None, None, None)]
    found = spelling.document_words(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.word for r in found) == sorted(["ÉtÉ", "stanbul", "k", "naïve", "Été"])
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


@pytest.fixture(scope="module")
def groups():
    """Made-up documents: hot and empty sources, nulls, repeated rows and terms beyond ASCII."""
    pick = random.Random(8)
    rows = []
    for i in range(400):
        source = pick.choice(["hot"] * 4 + [f"s{k}" for k in range(9)] + [None, ""])
        text = " ".join(pick.choice("abcdé日")[: pick.randint(1, 2)] * pick.randint(1, 4) for _ in range(pick.randint(0, 30)))
        rows.append((i, pick.choice([text, text.upper()]), pick.choice(["en", "de", None]), source, "x", "y", "z"))
    return rows + rows[:20] + [(900, None, "en", "no text", None, None, None), (901, "12 !", "xx", "alone", None, None, None), (902, "", "xx", "other", None, None, None)]


@pytest.mark.parametrize("side", [32, 4])
def test_source_divergence(spark, groups, side):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in groups:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    want = set()
    for lang, source in counts:
        kept = sorted((t for t, n in seen[lang].items() if n >= 10), key=str.encode)
        whole = sum((counts[g] for g in counts if g[0] == lang), Counter())

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        own, all_ = shares(counts[lang, source]), shares(whole)
        others = {s: sum(gap(own[t], shares(counts[lang, s])[t]) for t in kept) for x, s in counts if x == lang and s != source}
        typical = {t: gap(own[t], all_[t]) for t in kept if counts[lang, source][t] and own[t] > all_[t]}
        for part, values, most in (("pair", others, None), ("term", typical, 10)):
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
            want |= {(lang, source, part, item, values[item], rank) for rank, item in enumerate(ranked, 1)}
    got = divergence.source_divergence(spark.createDataFrame(groups, DOCS), side=side)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema][-2:] == [("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_documents_no_divergence(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_phrases_are_the_longest_matches():
    pick = random.Random(2)
    known = "".join(pick.choice("abc") for _ in range(300))
    model = language_id.LanguageModel({"x": language_id.letters_of(known.encode())})
    reference = model.references[0]
    for _ in range(50):
        text = "".join(pick.choice("abcd") for _ in range(pick.randint(1, 60)))
        phrases, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in known:
                size += 1
            phrases, at = phrases + 1, at + size
        symbols = model.symbols[language_id.letters_of(text.encode())]
        assert reference.phrases(symbols[:, None], np.ones(len(symbols), int)) == phrases


def test_languages(spark, smallest):
    found = language_id.document_languages(spark, smallest).alias("p").join(spark.read.parquet(f"{smallest}/documents.parquet"), "doc_id")
    rows = found.where("held_out AND lang IS NOT NULL AND text RLIKE '[a-z]'").select("lang", "lang_pred", "score").collect()
    assert len(rows) > 20 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_language(spark):
    # Made-up texts: nothing to read, a very long one, and a quotation in a longer text.
    known = [(1, "the cat and the dog are in the house", "en"), (2, "der hund und die katze sind im haus", "de"), (3, None, "en"), (4, "no label", None)]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string")
    model = language_id.LanguageModel(language_id.labelled_pieces(docs))
    texts = [(None, None), (2, ""), (3, "12 – !"), (4, "der hund und " * 100_000), (5, "THE DOG and the cat are in the house " * 9 + "und die katze sind im haus"), (6, "日本")]
    rows = spark.createDataFrame([(i, t, "s", "old") for i, t in texts], "doc_id long, text string, score string, has_letter string")
    got = {r.doc_id: r.lang_pred for r in language_id.with_language(rows, model).collect()}
    assert {k: got[k] for k in (None, 2, 3, 4, 5)} == {None: "und", 2: "und", 3: "und", 4: "de", 5: "en"} and got[6] in ("de", "en")
    none = language_id.LanguageModel(language_id.labelled_pieces(docs.limit(0)))
    assert {r.lang_pred for r in language_id.with_language(rows, none).collect()} == {"und"}
    assert language_id.with_language(rows.limit(0), model).count() == 0
