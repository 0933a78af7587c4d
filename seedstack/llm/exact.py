"""Exact de-duplication of texts that no group of copies can slow down.

Rows meet by digest and full text, in three steps: each task combines its own
copies, salted groups combine those of all tasks, and the winners of all salts
combine last.  A step passes on one row per text and task or salt, so a text
that holds a third of the corpus is never gathered in one place.  The text is
part of the key at every step; equal digests alone never make two texts equal.

* Null counts as the empty text, which forms a group like any other.
* The row with the largest id stays.  Rows without an id stay only where no
  copy has one.  Repeated rows with the same id are equally kept in the report;
  ``distinct_texts`` returns exactly one row per text.
* An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from seedstack.llm.common import read_table, staged

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _combined(rows: DataFrame, salts: int) -> DataFrame:
    """One row per text: the largest ``row`` and the number of copies.

    ``rows`` has ``digest``, ``text`` and ``row``.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts)))
    winners = salted.groupBy("digest", "salt", "text").agg(F.max("row").alias("row"), F.count(F.lit(1)).alias("copies"))
    return winners.groupBy("digest", "text").agg(F.max("row").alias("row"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every row with the copy that stays in its place and the size of its group."""
    rows = docs.select(docs["doc_id"].cast("long").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("row", "text", digest(F.col("text")).alias("digest"))
    groups = _combined(rows, salts).select("digest", F.xxhash64("text").alias("other"), F.col("row").alias("keep_id"), F.col("copies").alias("group_size"))
    groups = staged(groups, "text-groups")
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    found = rows.select("digest", "row", sha256(F.col("text")).alias("text_sha256"))
    if shared.isEmpty():
        found = found.join(groups.drop("other"), "digest")
    else:  # different texts with one digest: only these rows compare texts again
        apart = rows.join(shared, "digest", "left_semi")
        own = _combined(apart, salts).select("digest", "text", F.col("row").alias("keep_id"), F.col("copies").alias("group_size"))
        apart = apart.join(own, ["digest", "text"]).select("digest", "row", sha256(F.col("text")).alias("text_sha256"), "keep_id", "group_size")
        found = found.join(shared, "digest", "left_anti").join(groups.drop("other"), "digest").unionByName(apart)
    return found.select(
        F.col("row").alias("doc_id"), "keep_id", "group_size",
        F.col("row").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def distinct_texts(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row of ``docs`` per text, with all its columns: the one with the largest id."""
    others = [f for f in docs.schema if f.name not in ("doc_id", "text")]
    # Maps have no order to choose by, but their entries do.
    own = F.struct(F.lit(0), *[(F.map_entries(f.name) if isinstance(f.dataType, MapType) else F.col(f.name)).alias(f.name) for f in others])
    row = F.struct("doc_id", F.col("text").isNotNull().alias("given"), own.alias("own"))
    rows = docs.select(row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    kept = _combined(rows.select("row", "text", sha256(F.col("text")).alias("digest")), salts)
    back = {"doc_id": F.col("row.doc_id"), "text": F.when(F.col("row.given"), F.col("text"))}
    for f in others:
        value = F.col("row.own").getField(f.name)
        back[f.name] = F.map_from_entries(value) if isinstance(f.dataType, MapType) else value
    return kept.select(*[back[c].alias(c) for c in docs.columns])


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exact copies among all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
