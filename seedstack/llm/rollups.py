"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A ledger is a folder of committed batches.  Each batch holds signed rows: +1 for
a document that came, -1 for one that left, and both for one whose text, source
or language changed, with its old and its new count.  Totals are sums over all
batches, so they are never recounted, and a batch only tokenises what changed.

A batch is written under a name of its own and becomes visible when one small
file that names it appears, whole and never overwritten.  Committing a batch id
again changes nothing, and a stopped run leaves no trace in the totals.

* Null and empty texts count as documents with no tokens.  A null source or
  language is a group of its own.
* A document id stands for one document: of rows that share an id, the one with
  the smallest text hash, source and language counts.  Rows without an id are left
  out, as later batches could not find them again.
* An empty table gives no totals; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.llm.common import WORD_TOKENIZER, map_batches, text_bytes, tokenizer_spec
from seedstack.llm.subwords import encoder_of
from seedstack.settings import run_dir
from seedstack.sources.store import publish_text_file, read_text_file

ROWS = "doc_id long, source string, lang string, text_hash long, n_tokens long, sign int"
SPLIT = ["source", "lang"]


def counted(docs: DataFrame, spec: str) -> DataFrame:
    """``docs`` with the number of ids of each text instead of the text."""

    def count(batch: pa.RecordBatch) -> dict:
        columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        texts = text_bytes(columns.pop("text"))
        return columns | {"n_tokens": pa.array(np.array([len(i) for i in encoder_of(spec).encode_each(texts)], np.int64))}

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return map_batches(docs, count, f"{own}, n_tokens long")


def one_per_document(rows: DataFrame) -> DataFrame:
    """Of the rows of each id always the same one."""
    rest = [c for c in rows.columns if c not in ("doc_id", "text_hash", *SPLIT)]
    return rows.groupBy("doc_id").agg(F.min(F.struct("text_hash", *SPLIT, *rest)).alias("row")).select("doc_id", "row.*")


class TokenLedger:
    """The batches of one tokenizer version under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, spec: str, name: str = WORD_TOKENIZER):
        self.spark, self.folder, self.spec = spark, folder.rstrip("/"), spec
        self.version = f"{name.removesuffix('.json')}-{hashlib.sha256(spec.encode()).hexdigest()[:8]}"

    def batches(self) -> list[dict]:
        """Committed batches, oldest first."""
        found = []
        while text := read_text_file(self.spark, f"{self.folder}/commits/{len(found)}.json"):
            found.append(json.loads(text))
        return found

    def has(self, batch_id: str) -> bool:
        return any(b["id"] == batch_id and b["version"] == self.version for b in self.batches())

    def entries(self) -> DataFrame:
        paths = [b["path"] for b in self.batches() if b["version"] == self.version]
        return self.spark.read.schema(ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], ROWS)

    def current(self) -> DataFrame:
        """The documents that are counted now."""
        kept = ["doc_id", *SPLIT, "text_hash", "n_tokens"]
        return self.entries().groupBy(kept).agg(F.sum("sign").alias("sign")).where("sign > 0").drop("sign")

    def totals(self) -> DataFrame:
        """Documents and tokens of each source and language."""
        sums = self.entries().groupBy(SPLIT).agg(
            F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("tokens"),
        )
        return sums.where("documents > 0").select(*SPLIT, F.lit(self.version).alias("tokenizer_version"), "documents", "tokens")

    def commit(self, batch_id: str, signed: DataFrame) -> bool:
        """Adds signed rows under ``batch_id``; False if it was committed before."""
        path = f"{self.folder}/batches/{uuid.uuid4().hex}"
        written = False
        while True:
            before = self.batches()
            if any(b["id"] == batch_id and b["version"] == self.version for b in before):
                return False
            if not written:
                signed.select(*[c.split()[0] for c in ROWS.split(", ")]).write.parquet(path)
                written = True
            entry = json.dumps({"id": batch_id, "version": self.version, "path": path})
            if publish_text_file(self.spark, f"{self.folder}/commits/{len(before)}.json", entry):
                return True

    def bring_up_to(self, docs: DataFrame, batch_id: str) -> bool:
        """Commits what changed between the counted documents and ``docs``; False if the batch id came before."""
        if self.has(batch_id):
            return False
        now = docs.where("doc_id IS NOT NULL").select(
            docs["doc_id"].cast("long").alias("doc_id"), *SPLIT, F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text",
        )
        if not self.batches():
            new = one_per_document(counted(now, self.spec))
            return self.commit(batch_id, new.withColumn("sign", F.lit(1)))
        was, seen = self.current(), one_per_document(now.drop("text"))
        key = ["doc_id", *SPLIT, "text_hash"]

        def equal(a: DataFrame, b: DataFrame):
            return [a[c].eqNullSafe(b[c]) if c in SPLIT else a[c] == b[c] for c in key]

        gone = was.join(seen, equal(was, seen), "left_anti").withColumn("sign", F.lit(-1))
        ids = seen.join(was, equal(seen, was), "left_anti").select("doc_id", "text_hash", *[F.col(c).alias(f"new_{c}") for c in SPLIT])
        changed = now.join(ids, ["doc_id", "text_hash"])
        changed = changed.where(" AND ".join(f"{c} <=> new_{c}" for c in SPLIT)).select(now.columns)
        come = one_per_document(counted(changed, self.spec)).withColumn("sign", F.lit(1))
        return self.commit(batch_id, gone.unionByName(come))


def token_totals(spark: SparkSession, deliveries: list[tuple[str, DataFrame]]) -> DataFrame:
    """Token totals after some (batch id, all documents at that time), from a new ledger.

    The first delivery is counted whole, each later one by what it changed.  One
    whose batch id came before changes nothing.
    """
    ledger = TokenLedger(spark, run_dir(spark, "token-ledger"), tokenizer_spec())
    for batch_id, docs in deliveries:
        ledger.bring_up_to(docs, batch_id)
    return ledger.totals()
