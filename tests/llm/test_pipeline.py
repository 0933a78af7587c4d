"""The corpus pipeline on the smallest tables and on made-up odd ones."""

from __future__ import annotations

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from seedstack.llm import exact, near, packing


def test_stages_keep_what_they_should(spark, smallest):
    docs, sizes = spark.read.parquet(f"{smallest}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, smallest)
        assert kept.schema.names == docs.schema.names
        assert kept.exceptAll(docs).isEmpty()
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    texts = [r.text or "" for r in docs.select("text").collect()]
    assert len(texts) == len(set(texts))
    assert near.near_duplicates(docs).where("NOT kept").isEmpty()
    packed = corpus_pipeline.run(spark, smallest)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_clashing_columns_and_empty_tables(spark, tmp_path):
    pick = random.Random(6)
    # Made-up texts in which "grubble" stands for an insult; columns have the names that stages use.
    rows = [(1 << 60 | i, " ".join(pick.choice(["sun", "rain", "wind", "sea"]) for _ in range(30)) + " grubble" * (i % 4 == 0), "en", "mine", {"a": i}, i) for i in range(240)]
    rows += [rows[1], (None, rows[1][1], None, "mine", None, 0), (None, None, None, "mine", {}, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxicity string, given map<string, int>, own int")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([(r[0], i % 4 == 0) for i, r in enumerate(rows[:240])], "doc_id long, toxic boolean").selectExpr("doc_id", "int(toxic) AS toxic").write.parquet(f"{tmp_path}/some/labels.parquet")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/some/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    kept = exact.distinct_texts(docs).collect()
    assert len(kept) == 241 and {r.toxicity for r in kept} == {"mine"} and all(r.given["a"] == r.own for r in kept if r.doc_id)
    packed = {r.doc_id for r in packing.packed_pieces(docs).collect()}
    assert packed == {r[0] for r in rows}
    whole = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()}
    assert whole == {r[0] for i, r in enumerate(rows[:240]) if i % 4} | {None}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
