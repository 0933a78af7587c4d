"""Near-duplicate vectors by cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and a fast Hadamard
transform) turns a vector, and the hash is the axis it then lies closest to.
``depth`` hashes make a bucket; it grows with the number of vectors, so buckets
stay small.  Each table puts a vector into its own bucket and, as a second probe,
into the one it nearly chose.  Deeper buckets part more near pairs, so there are
as many tables as keep ``RECALL`` of the pairs at the limit together somewhere.  Within a bucket, cosines are
computed in double precision, block against block; a pair that shares several
buckets counts in the first one only.  Buckets return, for each vector, how many
links it has and the smallest id it is connected to, never the pairs.

* Null and zero vectors, and those with null or non-finite components, are
  linked with nothing.  Vectors of different lengths are never linked.
* Equal vectors form a class that is compared once and counts in full.
* Repeated rows are vectors like others; a row without an id has a null
  component.  Extra columns are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.llm.common import map_batches, map_groups, read_table, staged
from seedstack.llm.components import connected_components

COSINE = 0.9
TABLES = 10  # at least
RECALL = 0.999
PROBES = 2
BLOCK = 1024
TASK_ROWS = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width, half = *x.shape, 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return x / math.sqrt(width)


def bucket_codes(unit: np.ndarray, depth: int, tables: int = TABLES, seed: int = 5) -> np.ndarray:
    """Codes of each vector: row x table x probe."""
    width = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), width), np.float32)
    padded[:, : unit.shape[1]] = unit
    rng, codes = np.random.default_rng(seed), np.zeros((len(unit), tables, PROBES), np.int64)
    for table in range(tables):
        closest = np.full(len(unit), np.inf)
        own, second = np.zeros(len(unit), np.int64), np.zeros(len(unit), np.int64)
        for _ in range(depth):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice(np.float32([-1, 1]), width))
            size = np.abs(turned)
            best = np.argpartition(-size, 1, axis=1)[:, :2] if width > 2 else np.argsort(-size, axis=1)
            row = np.arange(len(unit))[:, None]
            order = np.argsort(-size[row, best], axis=1)
            best = best[row, order]
            axis = 2 * best + (turned[row, best] < 0)
            gap = size[row[:, 0], best[:, 0]] - size[row[:, 0], best[:, 1]]
            second = np.where(gap < closest, own * 2 * width + axis[:, 1], second * 2 * width + axis[:, 0])
            closest = np.minimum(gap, closest)
            own = own * 2 * width + axis[:, 0]
        codes[:, table] = np.stack([own, second], 1)
    return codes


def tables_needed(size: int, depth: int, limit: float = COSINE, pairs: int = 1000) -> int:
    """Number of tables for vectors of ``size`` values, from how often one table
    puts random pairs at the limit into a common bucket."""
    if size < 2 or limit >= 1:
        return TABLES
    rng = np.random.default_rng(11)
    a, away = unit_length(rng.normal(size=(pairs, size))), rng.normal(size=(pairs, size))
    away = unit_length(away - (away * a).sum(1, keepdims=True) * a)
    x, y = bucket_codes(a, depth), bucket_codes(limit * a + math.sqrt(1 - limit**2) * away, depth)
    apart = 1 - (x[..., :, None] == y[..., None, :]).any((2, 3)).mean()
    return max(TABLES, math.ceil(math.log(1 - RECALL) / math.log(min(max(apart, 1e-9), 1 - 1e-4))))


def unit_length(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest value is divided out first, so squares don't overflow."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def number_kind(vectors: DataFrame) -> str:
    return "<f4" if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else "<f8"


def found_before(codes: np.ndarray, i: np.ndarray, j: np.ndarray, table: int, code: int) -> np.ndarray:
    """Whether each pair shares a bucket that comes before the given one."""
    before = np.zeros(len(i), bool)
    for t in range(table + 1):
        for p in range(PROBES):
            for q in range(PROBES):
                same = codes[i, t, p] == codes[j, t, q]
                before |= same if t < table else same & (codes[i, t, p] < code)
    return before


def linked_in_bucket(rows: pd.DataFrame, unit: np.ndarray, codes: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """New links of each vector of a bucket, and the smallest id it is connected to there.

    ``rows`` holds the one or two blocks that are to be compared.
    """
    ids, copies, block = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
    first, x, y = rows.iloc[0], rows["x"].iloc[0], rows["y"].iloc[0]
    a, b = np.flatnonzero(block == x), np.flatnonzero(block == y)
    i, j = np.nonzero(unit[a] @ unit[b].T >= limit)
    i, j = a[i], b[j]
    if x == y:
        i, j = i[i < j], j[i < j]
    new = ~found_before(codes, i, j, int(first["table"]), int(first["code"]))
    links = np.bincount(i[new], copies[j[new]], len(ids)) + np.bincount(j[new], copies[i[new]], len(ids))
    least = ids.copy()
    while len(i):
        old = least.copy()
        np.minimum.at(least, i, old[j])
        np.minimum.at(least, j, old[i])
        if (old == least).all():
            break
    return links.astype(np.int64), least


def hashed(vectors: DataFrame, depth: int, tables: int) -> DataFrame:
    """Each usable vector's id, values as bytes, number of values and bucket codes."""
    kind = number_kind(vectors)

    def code(batch: pa.RecordBatch) -> dict | None:
        ids, raws, sizes, codes = [], [], [], []
        rows = [(i, np.array(v, float)) for i, v in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()) if v]
        rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
        for size in sorted({len(v) for _, v in rows}):
            own = [(i, v) for i, v in rows if len(v) == size]
            values = np.stack([v for _, v in own])
            ids += [i for i, _ in own]
            raws += [v.astype(kind).tobytes() for v in values]
            sizes += [size] * len(own)
            codes += list(bucket_codes(unit_length(values), depth, tables).reshape(len(own), -1))
        if not ids:
            return None
        return {"vec_id": pa.array(ids, pa.int64()), "raw": pa.array(raws, pa.binary()), "size": pa.array(sizes, pa.int32()), "codes": pa.array(codes, pa.list_(pa.int64()))}

    chosen = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), "embedding")
    return map_batches(chosen, code, "vec_id long, raw binary, size int, codes array<long>")


def near_duplicate_vectors(vectors: DataFrame, limit: float = COSINE) -> DataFrame:
    """Every vector with its number of links, its component, and whether it stays."""
    kind = number_kind(vectors)
    widest = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    depth = max(1, round(math.log(max(widest[0], 4) / 4) / math.log(2 * max(widest[1] or 2, 2))))
    coded = staged(hashed(vectors, depth, tables_needed(widest[1] or 0, depth, limit)), "vector-codes")
    classes = staged(coded.where("vec_id IS NOT NULL").groupBy("raw", "size").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    firsts = coded.select("vec_id", "codes").join(classes.select(F.col("first").alias("vec_id"), "copies", "raw", "size"), "vec_id").dropDuplicates(["vec_id"])
    places = firsts.select("vec_id", "size", F.posexplode("codes").alias("place", "code"))
    places = places.select("vec_id", "size", F.floor(F.col("place") / PROBES).cast("int").alias("table"), "code")
    bucket = ["size", "table", "code"]
    full = places.groupBy(bucket).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count")
    met = places.join(full, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = staged(met.select("vec_id", *bucket, "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")), "buckets")
    tasks = met.count() // TASK_ROWS + 1
    ready = met.join(firsts.select("vec_id", "copies", "raw", "codes"), "vec_id")
    ready = ready.withColumn("task", F.pmod(F.xxhash64(*bucket, "x", "y"), F.lit(tasks)))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, same in rows.groupby("size"):
            same = same.sort_values(["table", "code", "x", "y"], ignore_index=True)
            unit = unit_length(np.frombuffer(b"".join(same["raw"]), kind).reshape(-1, size).astype(float))
            codes = np.stack(same["codes"].to_list()).reshape(len(same), -1, PROBES)
            keys = same[["table", "code", "x", "y"]].to_numpy()
            edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys)]
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a > 2 or b - a == 2 and unit[a] @ unit[a + 1] >= limit:
                    links, least = linked_in_bucket(same.iloc[a:b], unit[a:b], codes[a:b], limit)
                    out.append(pd.DataFrame({"vec_id": same["vec_id"].to_numpy()[a:b], "links": links, "least": least}))
        found = pd.concat(out) if out else pd.DataFrame({"vec_id": [], "links": [], "least": []})
        return found[(found["links"] > 0) | (found["least"] != found["vec_id"])].astype("int64")

    found = staged(map_groups(ready, "task", compare, "vec_id long, links long, least long"), "vector-links")
    joined = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = classes.join(links.withColumnRenamed("vec_id", "first"), "first", "left").join(joined.withColumnRenamed("node", "first"), "first", "left")
    usable = coded.select("vec_id", "raw", "size").join(classes, ["raw", "size"]).dropDuplicates(["vec_id"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"),
    )
    every = vectors.select(vectors["vec_id"].cast("long").alias("vec_id")).join(usable, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
