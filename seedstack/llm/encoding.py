"""Encode texts to subword ids and decode ids to text, at scale.

Both directions are one narrow pass: a text never leaves its task, and each
Python worker keeps one encoder with a bounded table of words.

* A null text counts as empty and gives no ids; an empty id list gives "".
* Repeated rows and extra columns don't matter: rows are handled one by one and
  only the named columns are read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seedstack.llm.common import map_batches, read_table, text_bytes, tokenizer_spec
from seedstack.llm.subwords import SubwordDecoder, encoder_of


def encode_texts(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (unsigned 32-bit little-endian) of each text."""

    def encode(batch: pa.RecordBatch) -> dict:
        ids = list(encoder_of(spec).encode_each(text_bytes(batch["text"])))
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
            "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
        }

    chosen = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return map_batches(chosen, encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and the ``text`` that the ids stand for."""

    def decode(batch: pa.RecordBatch) -> dict:
        decoder, texts = SubwordDecoder(spec), []
        for ids in batch["ids"].to_pylist():
            decoder.reset()
            texts.append(decoder.feed(np.frombuffer(ids or b"", "<u4")))
        return {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, text string")


def round_trip_digests(encoded: DataFrame, spec: str, step: int = 1 << 16) -> DataFrame:
    """Digests of the ids, written in decimal with spaces between, and of their text.

    Ids are decoded ``step`` at a time, so neither string is ever held whole.
    """

    def digest(batch: pa.RecordBatch) -> dict:
        decoder = SubwordDecoder(spec)
        decimal = [str(i).encode() for i in range(len(decoder.strings))]
        of_ids, of_text = [], []
        for raw in batch["ids"].to_pylist():
            ids, written, text = np.frombuffer(raw or b"", "<u4"), hashlib.sha256(), hashlib.sha256()
            decoder.reset()
            for begin in range(0, len(ids), step):
                part = ids[begin : begin + step]
                written.update(b" " * (begin > 0) + b" ".join(map(decimal.__getitem__, part.tolist())))
                text.update(decoder.feed(part).encode())
            of_ids.append(written.hexdigest())
            of_text.append(text.hexdigest())
        return {"doc_id": batch["doc_id"], "n_tokens": batch["n_tokens"], "ids_sha256": pa.array(of_ids), "decoded_sha256": pa.array(of_text)}

    return map_batches(encoded, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both results."""
    spec = tokenizer_spec()
    return round_trip_digests(encode_texts(read_table(spark, folder, "documents"), spec), spec)
