"""Shards of near-equal bytes whose documents are alike: a k-d tree over metadata.

The tree splits the corpus where the bytes divide as the shards below do, each
time along the dimension in which that part of the corpus is widest, until a
leaf holds one shard's bytes.  A cut is a weighted quantile, found by counting
bytes in ever finer bins, so only bin totals reach the driver.

Every dimension is a property of the text and ties are split by its hash, so
equal texts share a shard.  A group of copies with over 1 / ``HEAVY_PARTS`` of a
shard's bytes would spoil a cut; such groups (at most ``shards * HEAVY_PARTS``)
are dealt to the emptiest shard first, and the tree fills what is left.

Null texts have no bytes and count as a text of their own; rows without an id
and repeated rows are placed like others.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedstack.llm.common import read_table, staged

SHARDS = 24
HEAVY_PARTS = 100
BINS = 4096
TIE_BITS = 24
ROW_BYTES = 8
SLOT_ROWS = 50_000


@dataclass
class Node:
    """A part of the tree; ``cut`` is the last key of ``dimension`` that goes left."""

    shards: list[int]
    dimension: str = ""
    cut: int = 0
    below: tuple[Node, Node] | None = None

    def place(self, label) -> Column:
        """The label of the leaf that a row belongs to."""
        if self.below is None:
            return F.lit(label(self))
        left, right = self.below
        return F.when(F.col(self.dimension) <= self.cut, left.place(label)).otherwise(right.place(label))


def metadata(text: Column) -> dict[str, Column]:
    """Dimensions of a text as small whole numbers: length, non-ASCII share, lines."""
    size, lines = F.octet_length(text), F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return {
        "length": F.round(F.log2(size + 1) * 1000),
        "foreign": F.round((size - F.char_length(text)) * 10_000 / F.greatest(size, F.lit(1))),
        "line": F.round(F.log2(size / (lines + 1) + 1) * 1000),
    }


def _capacities(heavy: list[tuple[int, int]], light: int, shards: int) -> tuple[dict[int, int], list[float]]:
    """Shard of each heavy group, and the bytes that each shard should get besides."""
    load, placed = [0] * shards, {}
    for size, group in sorted(heavy, reverse=True):
        placed[group] = shard = min(range(shards), key=load.__getitem__)
        load[shard] += size
    level, rest = 0.0, float(light)
    for k, full in enumerate(sorted(load), 1):
        if k == shards or (sorted(load)[k] - full) * k >= rest:
            level = full + rest / k
            break
        rest -= (sorted(load)[k] - full) * k
    return placed, [max(0.0, level - own) for own in load]


def _cuts(rows: DataFrame, root: Node, open_nodes: list[Node], room: list[float], dimensions: list[str], exact: float) -> None:
    """Finds dimension, cut and children of every open node."""
    number = {id(node): k for k, node in enumerate(open_nodes)}
    here = rows.withColumn("node", root.place(lambda n: number.get(id(n), -1))).where("node >= 0")
    spans = [f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max)]
    ranges = {r["node"]: r for r in here.groupBy("node").agg(F.sum("size").alias("size"), *spans).collect()}
    whole = {d: max(1, max((r[f"max_{d}"] for r in ranges.values()), default=1) - min((r[f"min_{d}"] for r in ranges.values()), default=0)) for d in dimensions}
    search: dict[int, list] = {}
    for k, node in enumerate(open_nodes):
        total = sum(room[s] for s in node.shards)
        part = min(range(1, len(node.shards)), key=lambda i: abs(sum(room[s] for s in node.shards[:i]) - total / 2))
        node.below = (Node(node.shards[:part]), Node(node.shards[part:]))
        node.dimension = dimensions[0]
        if found := ranges.get(k):
            node.dimension = max(dimensions, key=lambda d: (found[f"max_{d}"] - found[f"min_{d}"]) / whole[d])
            low, high = found[f"min_{node.dimension}"], found[f"max_{node.dimension}"]
            node.cut = low - 1
            search[k] = [low, high, found["size"] * sum(room[s] for s in node.shards[:part]) / total]
    while search:
        def by_node(value) -> Column:
            pairs = [x for k in search for x in (F.lit(k), value(k))]
            return F.element_at(F.create_map(*pairs), F.col("node"))

        widths = {k: (high - low) // BINS + 1 for k, (low, high, _) in search.items()}
        key = F.coalesce(*[F.when(F.col("node") == k, F.col(open_nodes[k].dimension)) for k in search])
        binned = here.where(F.col("node").isin(list(search))).withColumn("key", key)
        low, high = by_node(lambda k: F.lit(search[k][0]).cast("long")), by_node(lambda k: F.lit(search[k][1]).cast("long"))
        binned = binned.where((F.col("key") >= low) & (F.col("key") <= high))
        width = by_node(lambda k: F.lit(widths[k]).cast("long"))
        bins = binned.groupBy("node", F.floor((F.col("key") - low) / width).alias("bin"))
        counted = bins.agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last")).collect()
        for k in list(search):
            want = search[k][2]
            for b in sorted((b for b in counted if b["node"] == k), key=lambda b: b["first"]):
                if b["size"] <= want:
                    want -= b["size"]
                    open_nodes[k].cut = b["last"]
                    continue
                if b["size"] <= exact or b["first"] == b["last"]:
                    if want > b["size"] / 2:
                        open_nodes[k].cut = b["last"]
                    del search[k]
                else:
                    search[k] = [b["first"], b["last"], want]
                break
            else:
                del search[k]


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs``' ids with size, text checksum, ``shard`` and gapless ``slot``."""
    text = F.col("text")
    full = F.coalesce(text, F.lit(""))
    dims = metadata(full)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(full, "UTF-8")).alias("text_crc32"), F.xxhash64(full).alias("same"),
        *[d.cast("long").alias(name) for name, d in dims.items()],
    )
    tie = F.col("same").bitwiseAND(F.lit((1 << TIE_BITS) - 1))
    rows = staged(rows.select("doc_id", "size", "text_crc32", "same", *[(F.col(d) * (1 << TIE_BITS) + tie).alias(d) for d in dims]), "sizes")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("same").agg(F.sum("size").alias("size")).where(F.col("size") * shards * HEAVY_PARTS > total)
    heavy = [(r["size"], r["same"]) for r in groups.collect()]
    placed, room = _capacities(heavy, total - sum(size for size, _ in heavy), shards)
    listed = F.from_json(F.lit(json.dumps([{"same": g, "fixed": s} for g, s in placed.items()])), "array<struct<same:long,fixed:int>>")
    dealt = rows.join(F.broadcast(rows.sparkSession.range(1).select(F.inline(listed))), "same", "left")

    root = Node([s for s in range(shards) if room[s] > 0] or [0])
    level = [root]
    while open_nodes := [node for node in level if len(node.shards) > 1]:
        _cuts(dealt.where("fixed IS NULL"), root, open_nodes, room, list(dims), total / shards / 1000)
        level = [child for node in open_nodes for child in node.below]
    dealt = dealt.withColumn("shard", F.coalesce("fixed", root.place(lambda n: n.shards[0])).cast("int"))
    return numbered(dealt.select("doc_id", "size", "text_crc32", "shard"), count)


def numbered(rows: DataFrame, count: int) -> DataFrame:
    """Numbers each shard's rows from 0 in ``slot``, about ``SLOT_ROWS`` to a task."""
    parts = count // SLOT_ROWS + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").count()
    counts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    placed = rows.withColumn("own", F.row_number().over(own) - 1).join(counts, ["shard", "part"])
    return placed.withColumn("slot", (F.col("own") + F.col("before")).cast("long")).drop("own", "before", "part")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = balanced_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
