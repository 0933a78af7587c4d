"""Near-duplicate texts by b-bit MinHash over word shingles.

A text's set holds its distinct runs of five words.  The minima of ``HASHES``
hash functions serve twice: groups of ``ROWS`` full minima are band keys that
bring candidates together, and the low ``BITS`` bits of each minimum stay packed
in a few longs.  Counting equal bits and correcting for chance collisions
estimates a pair's similarity; pairs far below the limit go, and all others are
confirmed on their full sets.

Sets that are equal form a class and only its smallest id is compared.  First,
each band key's members are compared with the smallest of them, which joins a
group of near copies by as many pairs as it has members.  Then those members of
a key that are still in different components are compared with each other, so
every candidate pair is either confirmed, refused, or already connected.  This
is done in blocks of bounded size: a text travels once for each block it is
compared in, not once for each partner, and only links leave a task.

* Null, empty and blank texts have an empty set and are linked with nothing.
* Texts with fewer than five words have one shingle, their whole word sequence.
* A row without an id is its own component with a null id; of repeated rows with
  one id, each is returned.  Extra columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.llm.common import map_batches, map_groups, read_table, staged, text_bytes
from seedstack.llm.components import connected_components
from seedstack.llm.words import grouped, mixed, text_words

WORDS = 5
SIMILARITY = 0.75
HASHES, BITS = 256, 2
BANDS, ROWS = 32, 4
LONGS = HASHES * BITS // 64
# An estimate this far below the limit is over five standard deviations off.
MARGIN = 0.17
BLOCK_BYTES = 1 << 20
# Members of a band key, and shingles of their sets, that a block holds on average at most.
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000
TASK_ROWS = 20_000
# So many ids, 16 MB, may be sent to every executor; more of them meet the texts in a shuffle.
SENT_IDS = 2_000_000
LOW_BITS = int("01" * 32, 2)
_RANDOM = np.random.default_rng(11)
FACTORS = _RANDOM.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)
PLACES = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted 64-bit shingles of each text."""
    sets: list[np.ndarray] = []
    for group in grouped(texts, BLOCK_BYTES):
        words, counts = text_words(group)
        last = len(words) - WORDS + 1
        runs = mixed(sum(words[i : last + i] * PLACES[i] for i in range(WORDS))) if last > 0 else words[:0]
        begin = 0
        for n in counts.tolist():
            if n >= WORDS:
                sets.append(np.unique(runs[begin : begin + n - WORDS + 1]))
            else:
                own = words[begin : begin + n] * PLACES[:n]
                sets.append(mixed(own.sum(keepdims=True) + np.uint64(n)) if n else own)
            begin += n
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for begin in range(0, len(values), 2048):
        part = values[begin : begin + 2048]
        np.minimum(least, (FACTORS[:, None] * part + SHIFTS[:, None]).min(axis=1), out=least)
    return least


def similar(a: np.ndarray, b: np.ndarray, limit: float = SIMILARITY) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return len(a) > 0 and 100 * both >= round(100 * limit) * (len(a) + len(b) - both)


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, a 128-bit digest of the set, band keys and packed bits of each text."""

    def sign(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(text_bytes(batch["text"]))
        digests = np.array([(s.sum(), mixed(s).sum()) for s in sets], np.uint64).view(np.int64)
        least = np.stack([minima(s) if len(s) else np.zeros(HASHES, np.uint32) for s in sets])
        rows = least[:, : BANDS * ROWS].reshape(len(sets), BANDS, ROWS).astype(np.uint64)
        keys = mixed(sum(rows[:, :, i] * PLACES[i] for i in range(ROWS)) + np.arange(BANDS, dtype=np.uint64))
        low = (least & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(sets), LONGS, -1)
        packed = (low << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
        return {
            "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "sum_a": pa.array(digests[:, 0]), "sum_b": pa.array(digests[:, 1]),
            "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
            "bits": pa.array(list(packed.view(np.int64)), pa.list_(pa.int64())),
        }

    chosen = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return map_batches(chosen, sign, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, bits array<long>")


def estimated(a: str, b: str) -> Column:
    """Similarity by equal low bits, corrected for those that are equal by chance."""
    low = F.lit(LOW_BITS)
    unequal = sum(
        F.bit_count((F.col(a)[i].bitwiseXOR(F.col(b)[i])).bitwiseOR(F.shiftrightunsigned(F.col(a)[i].bitwiseXOR(F.col(b)[i]), 1)).bitwiseAND(low))
        for i in range(LONGS)
    )
    chance = 2.0**-BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and the text, as bytes, of the wanted documents."""
    ids = staged(ids.select("doc_id").distinct(), "wanted")
    wanted = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"))
    return staged(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")


def confirmed(pairs: DataFrame, docs: DataFrame, limit: float) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    ends = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id")))
    texts = texts_of(docs, ends).withColumnRenamed("doc_id", "a")
    both = pairs.join(texts, "a").join(texts.select(F.col("a").alias("b"), F.col("text").alias("other")), "b")

    def confirm(batch: pa.RecordBatch) -> dict:
        texts, others = text_bytes(batch["text"]), text_bytes(batch["other"])
        own = dict.fromkeys([*texts, *others])
        own = dict(zip(own, shingle_sets(list(own)), strict=True))
        keep = pa.array([similar(own[t], own[o], limit) for t, o in zip(texts, others, strict=True)])
        return {"a": batch["a"].filter(keep), "b": batch["b"].filter(keep)}

    return staged(map_batches(both.select("a", "b", "text", "other"), confirm, "a long, b long"), "similar")


def blocks_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of each comparison: one block of a band with itself or with another."""
    for _, met in rows.groupby(["band", "x", "y"], sort=False):
        if len(met) > 1:
            yield met


def unconfirmed(met: pd.DataFrame, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs to confirm in this comparison, likeliest first.

    They are in different components, their sizes and bits allow the limit, and
    no earlier band has brought them together.
    """
    block, component, size = (met[c].to_numpy() for c in ("block", "component", "n_shingles"))
    bits, bands = np.stack(met["bits"].to_list()).view(np.uint64), np.stack(met["bands"].to_list())
    x, y = met["x"].iloc[0], met["y"].iloc[0]
    own, others = np.flatnonzero(block == x), np.flatnonzero(block == y)
    most = HASHES * (1 - limit + MARGIN) * (1 - 2.0**-BITS)
    found = []
    for begin in range(0, len(own), 64):
        i = own[begin : begin + 64, None]
        fits = (component[i] != component[others]) & ((i < others) | (x != y))
        fits &= 100 * np.minimum(size[i], size[others]) >= round(100 * limit) * np.maximum(size[i], size[others])
        a, b = np.nonzero(fits)
        a, b = i[a, 0], others[b]
        differ = bits[a] ^ bits[b]
        unequal = np.bitwise_count((differ | (differ >> np.uint64(1))) & np.uint64(LOW_BITS)).sum(axis=1)
        near = unequal <= most
        found.append(np.stack([unequal[near], a[near], b[near]]).astype(np.int64))
    unequal, a, b = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    here = bands[a, (bands[a] == bands[b]).argmax(axis=1)] == met["band"].iloc[0]
    order = np.argsort(unequal[here], kind="stable")
    return a[here][order], b[here][order]


def links_in_block(met: pd.DataFrame, sets: dict[int, np.ndarray], limit: float) -> list[tuple[int, int]]:
    """Confirmed links that connect the components of a comparison."""
    ids, component = met["doc_id"].to_numpy(), met["component"].to_numpy().copy()
    links = []
    for a, b in zip(*unconfirmed(met, limit)):
        if component[a] != component[b] and similar(sets[ids[a]], sets[ids[b]], limit):
            links.append((ids[a], ids[b]))
            component[component == component[b]] = component[a]
    return links


def links_across(shared: DataFrame, found: DataFrame, signed: DataFrame, docs: DataFrame, limit: float) -> DataFrame:
    """Links (a, b) between members of a band that ``found`` has in different components."""
    placed = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(signed.select("doc_id", "n_shingles"), "doc_id")
    placed = staged(placed.select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "placed")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks).where("low < high")
    met = placed.join(apart.select("band", "blocks"), "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = staged(met.select("band", "doc_id", "component", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")), "apart")
    shape = "band long, doc_id long, component long, block int, x int, y int"

    def by_task(rows: DataFrame, tasks: int) -> DataFrame:
        return rows.join(signed, "doc_id").withColumn("task", F.pmod(F.xxhash64("band", "x", "y"), F.lit(tasks)))

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        chosen = [rows.iloc[:0]]
        for block in blocks_of(rows):
            chosen.append(block.iloc[np.unique(np.concatenate(unconfirmed(block, limit)))])
        return pd.concat(chosen)[["band", "doc_id", "component", "block", "x", "y"]]

    def confirm(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.drop_duplicates("doc_id")
        sets = dict(zip(texts["doc_id"], shingle_sets([t or b"" for t in texts["text"]]), strict=True))
        links = [link for block in blocks_of(rows) for link in links_in_block(block, sets, limit)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    chosen = staged(map_groups(by_task(met, met.count() // TASK_ROWS + 1), "task", choose, shape), "chosen")
    total = chosen.join(signed, "doc_id").agg(F.sum("n_shingles")).first()[0] or 0
    ready = by_task(chosen, total // BLOCK_SHINGLES + 1).join(texts_of(docs, chosen), "doc_id")
    return staged(map_groups(ready, "task", confirm, "a long, b long"), "similar")


def near_duplicates(docs: DataFrame, limit: float = SIMILARITY) -> DataFrame:
    """Every document with its set size, component, and whether it stays."""
    signed = staged(signatures(docs), "signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    some = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = staged(some.groupBy(same).agg(F.min("doc_id").alias("first")), "set-classes")
    firsts = some.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = firsts.select("doc_id", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    shared = staged(members.join(hubs.select("band", "hub"), "band"), "shared-bands")
    bits = firsts.select("doc_id", "bits")

    def close(pairs: DataFrame) -> DataFrame:
        known = pairs.join(bits.select(F.col("doc_id").alias("a"), F.col("bits").alias("bits_a")), "a")
        known = known.join(bits.select(F.col("doc_id").alias("b"), F.col("bits").alias("bits_b")), "b")
        return known.where(estimated("bits_a", "bits_b") >= limit - MARGIN).select("a", "b")

    stars = shared.where("doc_id > hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = confirmed(staged(close(stars), "candidates"), docs, limit)
    found = connected_components(links)

    more = links_across(shared.select("band", "doc_id"), found, firsts.select("doc_id", "n_shingles", "bits", "bands"), docs, limit)
    if not more.isEmpty():
        found = connected_components(found.toDF("a", "b").unionByName(more))

    first = signed.select("doc_id", *same).join(classes, same, "left")
    own = first.join(found.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return own.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the smallest id."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
