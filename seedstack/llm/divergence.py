"""Audits how the sources of a language differ in their words.

For every (language, source) group there are two lists: how far its word use is from
each other source of the language (``pair``), and the words that it uses more than the
language as a whole does (``term``).  Both add up ``(p - q)**2 / (p + q)`` over smoothed
word shares ``p`` and ``q``, in whole numbers.

The counts of a language form a matrix of groups and terms, which is mostly empty.  It
is cut into bands of terms and bands of groups, and each piece becomes a K2-tree: a
quadtree that says which quadrants hold any count.  All pairs of groups walk down the
tree together and skip quadrants that are empty for both.  What such a quadrant adds
to a pair is the same for each of its terms, so it is priced by its number of terms.

* Null texts, languages and sources count as empty ones.  Groups without any kept term
  have their ``pair`` rows too; a language with one source has none.
* Of equal values, the item that comes first in UTF-8 order has the better rank.
* Repeated rows count as further documents.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedstack.llm.common import map_batches, map_groups, read_table, staged, text_bytes
from seedstack.llm.words import cut

# Terms are runs of letters, where every character beyond ASCII counts as a letter.
TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
BATCH_ROWS = 5000
PART_BYTES = 1 << 22
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
SMOOTHING = 2
SIDE = 32  # groups and terms of one tree
BAND = 1024  # terms of one piece


def _share(count: str, total: str, kinds: str) -> Column:
    """Smoothed share of a count in units of 1 / UNIT, at least 1."""
    whole = f"CAST({UNIT} AS DECIMAL(11,0)) * ({count} + {SMOOTHING})"
    return F.expr(f"1 + ({whole}) div greatest({total} + {SMOOTHING} * {kinds}, 1)")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def count_terms(batch: pa.RecordBatch) -> dict:
    """Occurrences and documents of each term in each group of a batch."""
    occurs, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), text_bytes(batch["text"]), strict=True):
        different = set()
        for part in cut(text.translate(TERMS), PART_BYTES):
            terms = part.split()
            occurs[lang, source].update(terms)
            different.update(terms)
        documents[lang, source].update(different)
    rows = [(*group, term, n, documents[group][term]) for group, terms in occurs.items() for term, n in terms.items()]
    lang, source, term, n, docs = zip(*rows, strict=True) if rows else ((),) * 5
    return {
        "lang": pa.array(lang, pa.string()), "source": pa.array(source, pa.string()), "term": pa.array(term, pa.binary()).cast(pa.string()),
        "n": pa.array(n, pa.int64()), "docs": pa.array(docs, pa.int64()),
    }


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``n`` occurrences of each term in each (lang, source) group that has it.

    ``everywhere`` is the term's count in the language, and ``first`` marks one row of
    each term.  Terms in fewer than ``least_documents`` documents of the language are left out.
    """
    cells = map_batches(docs.select("lang", "source", "text"), count_terms, "lang string, source string, term string, n long, docs long", BATCH_ROWS)
    cells = cells.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    cells = cells.withColumns({
        "everywhere": F.sum("n").over(term), "in_docs": F.sum("docs").over(term),
        "first": F.min("source").over(term) == F.col("source"),
    })
    return cells.where(F.col("in_docs") >= least_documents).drop("docs", "in_docs")


def tree_of(filled: np.ndarray, side: int = SIDE) -> list[np.ndarray]:
    """Levels of a K2-tree, whole trees first: whether a quadrant holds anything.

    ``filled`` has a multiple of ``side`` (a power of two) rows and columns.
    """
    levels = [filled]
    while len(levels) <= np.log2(side):
        rows, columns = levels[-1].shape
        levels.append(levels[-1].reshape(rows // 2, 2, columns // 2, 2).any((1, 3)))
    return levels[::-1]


def cells_of_pairs(filled: np.ndarray, apart: bool, side: int = SIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, later row, column) wherever at least one of two rows is filled.

    With ``apart``, the first row is of the first tree and the other of the second.
    """
    levels = tree_of(filled, side)
    column = np.arange(levels[0].shape[1])
    a, b = np.zeros_like(column), np.full_like(column, int(apart))
    for depth, level in enumerate(levels):
        if depth:
            a, b, column = (np.add.outer(2 * x, part).ravel() for x, part in zip((a, b, column), np.indices((2, 2, 2)).reshape(3, 8), strict=True))
        keep = (a <= b) & (level[a, column] | level[b, column])
        a, b, column = a[keep], b[keep], column[keep]
    keep = a < b
    return a[keep], b[keep], column[keep]


def _piece(key: tuple, rows: pd.DataFrame, side: int) -> pd.DataFrame:
    """For each pair of groups: terms of the piece that one of them has, and their value.

    Rows without a term bring the share ``p`` that a group gives to terms it lacks.
    """
    lacking = rows[rows["term"].isna()]
    groups = np.sort(lacking["at"].to_numpy())
    bands = np.unique(groups // side)

    def row_of(at: np.ndarray) -> np.ndarray:
        return np.searchsorted(bands, at // side) * side + at % side

    found = rows[rows["term"].notna()]
    column, terms = pd.factorize(found["term"])
    shape = (len(bands) * side, -(-max(len(terms), 1) // side) * side)
    share = np.ones(shape, np.int64)
    share[row_of(lacking["at"].to_numpy())] = lacking["p"].to_numpy()[:, None]
    row = row_of(found["at"].to_numpy())
    share[row, column] = found["p"]
    filled = np.zeros(shape, bool)
    filled[row, column] = True
    known = np.full(shape[0], -1)
    known[row_of(groups)] = groups
    a, b, column = cells_of_pairs(filled, len(bands) > 1, side)
    real = (known[a] >= 0) & (known[b] >= 0)
    a, b, column = a[real], b[real], column[real]
    p, q = share[a, column], share[b, column]
    pair, at = np.unique(a * shape[0] + b, return_inverse=True)
    value = np.bincount(at, (p - q) ** 2 // (p + q), len(pair))  # below 2**53, so exact
    return pd.DataFrame({
        "lang": rows["lang"].iloc[0], "a": known[pair // shape[0]], "b": known[pair % shape[0]],
        "terms": np.bincount(at, minlength=len(pair)), "value": value.astype(np.int64),
    })


def _pair_values(cells: DataFrame, groups: DataFrame, side: int) -> DataFrame:
    """``value`` for each two groups ``a`` < ``b`` of a language that share a piece.

    ``terms`` counts the terms that this covers; the others are in neither group.
    """
    # Every two bands of groups meet once per band of terms; few sources make one band.
    band, last = F.floor(F.col("at") / side).cast("int"), F.floor((F.col("groups") - 1) / side).cast("int")
    others = F.when(last == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), last))
    terms = F.ceil(F.col("kinds") / BAND).cast("int")
    own = cells.select("lang", "term", "at", "p", "groups", F.pmod(F.xxhash64("term"), terms).cast("int").alias("piece"))
    lacking = groups.where("kinds > 0").select(
        "lang", F.lit(None).cast("string").alias("term"), "at", F.col("p0").alias("p"), "groups", F.explode(F.sequence(F.lit(0), terms - 1)).alias("piece")
    )
    rows = own.unionByName(lacking).withColumns({"band": band, "other": F.explode(others)})
    low, high = F.least("band", "other"), F.greatest("band", "other")
    rows = rows.select(F.to_json(F.struct("lang", "piece", low.alias("low"), high.alias("high"))).alias("place"), "lang", "term", "at", "p")
    found = map_groups(rows, "place", lambda key, piece: _piece(key, piece, side), "lang string, a int, b int, terms long, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("terms").alias("terms"), F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, side: int = SIDE) -> DataFrame:
    """Both lists of every (lang, source) group, with ranks."""
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    cells = staged(term_counts(docs, least_documents), "term-counts")
    langs = cells.groupBy("lang").agg(F.count_if("first").alias("kinds"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(langs, "lang", "left").na.fill(0, ["total", "kinds", "lang_total"])
    lang = Window.partitionBy("lang")
    groups = groups.withColumns({
        "at": F.row_number().over(lang.orderBy("source")) - 1, "groups": F.count(F.lit(1)).over(lang),
        "p0": _share("0", "total", "kinds"),
    })
    groups = staged(groups, "term-groups")
    cells = cells.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "kinds"))

    a, b = (groups.select("lang", "kinds", *[F.col(c).alias(c + side) for c in ("source", "at", "p0")]) for side in ("_a", "_b"))
    both = a.join(b.drop("kinds"), "lang").where("at_a < at_b")
    values = _pair_values(cells, groups, side).select("lang", F.col("a").alias("at_a"), F.col("b").alias("at_b"), "terms", "value")
    both = both.join(values, ["lang", "at_a", "at_b"], "left").na.fill(0, ["terms", "value"])
    both = both.withColumn("value", F.col("value") + (F.col("kinds") - F.col("terms")) * _gap("p0_a", "p0_b"))
    ways = [F.struct(F.col(f"source_{x}").alias("source"), F.col(f"source_{y}").alias("item")) for x, y in ("ab", "ba")]
    pairs = both.select("lang", F.inline(F.array(*ways)), F.lit("pair").alias("part"), "value")

    typical = cells.withColumn("q", _share("everywhere", "lang_total", "kinds")).where("p > q")
    typical = typical.select("lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"), _gap("p", "q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = typical.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(top).select("lang", "source", "part", "item", "value", "rank")


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the folder's documents differ, language by language."""
    return source_divergence(read_table(spark, folder, "documents"))
