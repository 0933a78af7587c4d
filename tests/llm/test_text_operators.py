"""The text operators against the tokenizers library, brute force and hand-made cases."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from seedstack.llm import exact, html, near, packing, rollups, sharding, toxicity, vectors
from seedstack.llm.common import tokenizer_spec
from seedstack.llm.encoding import decode_ids, encode_texts, round_trip_digests
from seedstack.llm.subwords import SubwordEncoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string"
# Made-up texts: null, empty, blank, copies, near copies, and one without white space.
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, None, "en", "a", None, "x"), (2, "", None, "a", 0, "x"), (3, " \n\t", "en", None, 3, None),
    (4, BASE, "en", "a", 1, "x"), (5, BASE, "de", "b", 1, "x"), (6, BASE + " more", "en", "a", 1, "x"),
    (7, BASE.upper(), "en", "a", 1, "x"), (8, "two words", "en", "a", 1, "x"), (9, "Two Words", "en", "a", 1, "x"),
    (10, "z" * 5000, "en", "a", 1, "x"), (11, "It's <|endoftext|> ÉTÉ 日本 12", "fr", "a", 1, "x"), (None, "lost id", "en", "a", 1, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_encoder_equals_the_library():
    spec = tokenizer_spec()
    library, encoder, pick = Tokenizer.from_str(spec), SubwordEncoder(spec), random.Random(1)
    texts = [r[1] or "" for r in ROWS]
    texts += ["".join(pick.choice("ab cdeth'sin.,!0129éÈßΣ́\n XYZ<|>") for _ in range(pick.randint(1, 90))) for _ in range(200)]
    texts += ["".join(pick.choice(letters) for _ in range(2000)) for letters in ("a", "ab", "thein", "=-_*", "éàü")]
    for text, ids in zip(texts, encoder.encode_each([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]


def test_round_trip(spark, docs, none):
    spec = tokenizer_spec()
    library = Tokenizer.from_str(spec)
    encoded = encode_texts(docs, spec)
    texts = {r.doc_id: r.text for r in decode_ids(encoded, spec).collect()}
    digests = {r.doc_id: r for r in round_trip_digests(encoded, spec, step=7).collect()}
    for doc_id, text, *_ in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert texts[doc_id] == library.decode(ids, skip_special_tokens=False)
        assert digests[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[doc_id].decoded_sha256 == hashlib.sha256(texts[doc_id].encode()).hexdigest()
    assert encode_texts(none, spec).count() == 0


def test_exact_duplicates(docs, none):
    found = {r.doc_id: r for r in exact.exact_duplicates(docs).collect()}
    assert (found[1].keep_id, found[2].kept, found[1].group_size) == (2, True, 2)
    assert (found[4].keep_id, found[5].kept, found[6].kept, found[None].kept) == (5, True, True, True)
    # One-letter digests make different texts collide; the full text still tells them apart.
    weak = exact.exact_duplicates(docs, digest=lambda text: exact.F.substring(exact.sha256(text), 1, 1))
    assert {r.doc_id: r for r in weak.collect()} == found
    kept = exact.distinct_texts(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 8, 9, 10, 11]
    assert exact.exact_duplicates(none).count() == 0


@pytest.mark.parametrize("block", [near.BLOCK, 2])
def test_near_duplicates(smallest, spark, docs, none, monkeypatch, block):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}
    assert found[3] == (0, 3, True) and found[8] == (1, 8, True) and found[9] == (1, 8, False)
    assert [found[i][1] for i in (4, 5, 6, 7)] == [4, 4, 4, 4]
    assert near.near_duplicates(none).count() == 0
    table = spark.read.parquet(os.path.join(smallest, "documents.parquet"))
    monkeypatch.setattr(near, "BLOCK", block)
    sets = {}
    for r in table.collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode().lower())
        sets[r.doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(table).collect()} == {i: (len(s), top(i)) for i, s in sets.items()}


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 16))
    # Made-up vectors: each base, a near copy and an exact copy, and some that can't be compared.
    made = [*base, *(base + rng.normal(size=base.shape) * 0.25), *base[:5]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [None] * 16), (904, [float("nan")] * 16)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.stack(made) / np.linalg.norm(made, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert sum(found[i].n_links for i in range(len(made))) >= 0.95 * links.sum()
    assert all(found[i].n_links <= links[i] for i in range(len(made)))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905)) and found[80].component_id == 0


@pytest.mark.parametrize("depth", [2, 3, 4])
def test_deep_buckets_keep_near_vectors_together(depth):
    rng = np.random.default_rng(3)
    a, away = (vectors.unit_length(rng.normal(size=(1000, 64))) for _ in range(2))
    away = vectors.unit_length(away - (away * a).sum(1, keepdims=True) * a)
    tables = vectors.tables_needed(64, depth)
    x, y = (vectors.bucket_codes(v, depth, tables) for v in (a, 0.9 * a + np.sqrt(0.19) * away))
    assert (x[..., :, None] == y[..., None, :]).any((1, 2, 3)).mean() >= 0.99


def test_shards(docs, none, smallest, spark):
    table = spark.read.parquet(os.path.join(smallest, "documents.parquet"))
    rows = sharding.balanced_shards(table, shards=5).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == table.count() and sizes.max() < 1.1 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])
    own = {r.doc_id: r.shard for r in sharding.balanced_shards(docs, shards=3).collect()}
    assert own[4] == own[5] and len(own) == len(ROWS)
    assert sharding.balanced_shards(none, shards=3).count() == 0


def test_packing(docs, none):
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 3000)
    sequence, offset = packing.best_fit_decreasing(lengths, 100)
    assert sequence.max() + 1 <= 1.02 * -(-lengths.sum() // 100)
    order = np.lexsort((offset, sequence))
    assert all(np.r_[True, np.diff(sequence[order]) > 0] == (offset[order] == 0)) and (offset + lengths).max() <= 100
    found = packing.packed_pieces(docs).toPandas()
    assert set(found["doc_id"].dropna()) == set(range(1, 12)) and found.groupby("sequence_id")["length"].sum().max() <= 4096
    assert packing.packed_pieces(none).count() == 0


def test_main_text(spark):
    # A made-up site: every page ends its article with the same unmarked notice.
    pages = [(i, "https://news.example.org/p", f"<nav>menu</nav><article><h1>T{i}</h1><p>Body &amp; <b>text</b>\n {i}<div>Call us now</div><section class='comments'>Nice</section></article>") for i in range(12)]
    rows = [*pages, (50, None, None), (51, "x", ""), (52, "x", "<p>only<br>text"), (52, "x", "<p>only<br>text")]
    found = [(r.page_id, r.text, r.n_chars) for r in html.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert (3, "T3\nBody & text 3", 16) in found
    assert (50, "", 0) in found and (51, "", 0) in found and found.count((52, "only text", 9)) == 2


@pytest.mark.parametrize(("page", "text"), [
    ("<p>A<span class='share'>Share <span>now</span> this</span> b</p><p>c</p>", "A b\nc"),  # an inner end doesn't end the outer element
    ("<p>One <span class='ad'>Buy</span> two <script>x()</script>three</p>", "One two three"),  # the paragraph goes on
    ("<section class='social-impact'><p>Kept</p></section><div class='social'>f t</div><div class='site-footer'>x</div>", "Kept"),
])
def test_dropped_elements_in_a_page(page, text):
    assert "\n".join(html.read_page(f"<article>{page}</article>")[0]) == text


def test_templates_of_two_designs(spark):
    # A made-up site whose two page designs end with different unmarked notices.
    story = "<body><div class='story'><h1>T{0}</h1><p>Text {0}</p><div>Call us now</div></div></body>"
    table = "<body><section class='report'><h2>R{0}</h2><p>Facts {0}</p><div>All rights kept</div></section></body>"
    pages = [(i, "https://two.example.org/p", (story if i % 2 else table).format(i)) for i in range(24)]
    found = {r.page_id: r.text for r in html.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"T{i}\nText {i}" if i % 2 else f"R{i}\nFacts {i}" for i in range(24)}


def test_thresholds_cover_all_labelled_documents(spark):
    rng = random.Random(5)
    # Made-up texts in which "grubble" stands for an insult; the fit sees few of the second language.
    rows = [(i, " ".join(rng.choice(["sun", "rain", "wind"]) for _ in range(20)) + " grubble" * (i % 4 == 0), "de" if i % 3 == 0 else "en") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model, _ = toxicity.train_and_score(table, labels, sample=60)
    assert set(model.thresholds) == {"de", "en"}
    assert toxicity.without_toxic(table, labels).where("text LIKE '%grubble%'").count() == 0


def test_toxicity(spark, docs, none):
    rng = random.Random(4)
    # Made-up texts in which "grubble" stands for an insult.
    texts = [" ".join(rng.choice(["sun", "rain", "wind", "cloud", "river"]) for _ in range(30)) for _ in range(200)]
    rows = [(i, t + " grubble you" if i % 5 == 0 else t, "en") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model, found = toxicity.train_and_score(table, labels, held_out=2)
    scores = {r.doc_id: r.toxicity for r in found.collect()}
    assert min(s for i, s in scores.items() if i % 5 == 0) > max(s for i, s in scores.items() if i % 5)
    assert toxicity.document_scores(docs, model).count() == len(ROWS) and toxicity.without_toxic(none, labels).count() == 0
    own = table.selectExpr("*", "'mine' AS toxicity", "map('a', doc_id) AS given")
    kept = toxicity.without_toxic(own, labels)
    assert kept.columns == own.columns and {r.toxicity for r in kept.collect()} == {"mine"} and {r.given["a"] % 5 == 0 for r in kept.collect()} == {False}


def test_token_ledger(spark, docs, tmp_path):
    spec = tokenizer_spec()
    ledger = rollups.TokenLedger(spark, str(tmp_path / "a"), spec)
    assert ledger.bring_up_to(docs, "first") and not ledger.bring_up_to(docs, "first")
    changed = docs.where("doc_id <> 5").withColumn("text", rollups.F.concat("text", rollups.F.lit(" again")))
    assert ledger.bring_up_to(changed, "second")
    fresh = rollups.TokenLedger(spark, str(tmp_path / "b"), spec)
    fresh.bring_up_to(changed, "only")
    assert sorted(map(str, ledger.totals().collect())) == sorted(map(str, fresh.totals().collect()))


def test_token_ledger_keeps_one_row_of_each_id(spark, tmp_path):
    rows = [(1, "one two", "a", "en"), (1, "one two three four", "b", None), (2, None, None, "en"), (None, "lost", "a", "en"), (3, "five", "a", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    spec = tokenizer_spec()
    ledger = rollups.TokenLedger(spark, str(tmp_path / "a"), spec)
    ledger.bring_up_to(docs.where("doc_id = 3"), "first")
    ledger.bring_up_to(docs.orderBy("text"), "second")
    ledger.bring_up_to(docs.where("doc_id < 3 OR doc_id IS NULL").repartition(3), "third")
    fresh = rollups.TokenLedger(spark, str(tmp_path / "b"), spec)
    fresh.bring_up_to(docs.where("doc_id < 3"), "only")
    assert sorted(map(str, ledger.totals().collect())) == sorted(map(str, fresh.totals().collect()))
    assert sum(r.documents for r in ledger.totals().collect()) == 2
    empty = rollups.TokenLedger(spark, str(tmp_path / "c"), spec)
    empty.bring_up_to(docs.limit(0), "none")
    assert empty.totals().collect() == []


def test_transducer_equals_the_library_for_every_length():
    encoder = SubwordEncoder(tokenizer_spec())
    pick = random.Random(7)
    texts = ["".join(pick.choices("abcethe rin'dé 漢字ß12.-_", k=pick.randint(0, 60))) for _ in range(2000)]
    texts += ["".join(pick.choices("theraining", k=size)) for size in (127, 128, 129, 255, 256, 257, 3000)]
    texts += ["", " ", "a" * 999, "ab" * 200, "\u00a0x\u2003y"]
    found = list(encoder.encode_each(t.encode() for t in texts))
    assert [ids.tolist() for ids in found] == [encoder.library.encode(t, add_special_tokens=False).ids for t in texts]


def test_round_trip_digests_equal_the_library(spark):
    texts = ["Hello, Wörld! 漢字", "", None, "x" * 700, "tabs\tand\nlines  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_str(tokenizer_spec())
    found = round_trip_digests(encode_texts(docs, tokenizer_spec()), tokenizer_spec(), step=3)
    assert [f.simpleString() for f in found.schema] == ["doc_id:bigint", "n_tokens:bigint", "ids_sha256:string", "decoded_sha256:string"]
    for row in found.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
