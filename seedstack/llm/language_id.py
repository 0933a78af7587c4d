"""Names the language of texts by cross-parsing them with labelled texts.

For each language a suffix automaton holds all substrings of a reference text, which
is made of labelled pieces.  A text is cut into the longest phrases that occur in the
reference: at each place the longest match is taken, and the next phrase begins behind
it.  The number of phrases times the logarithm of the reference's length estimates how
many bits the text needs when the language is known, and the language that needs the
fewest wins.

Texts quote other languages, and a short quotation can cost more phrases than all the
rest.  So a text is parsed in blocks of ``BLOCK`` letters, each block is shared out by
the phrases that it needs, and the text's language is the one with most of its letters.

* The references are the fitted part.  Each language gets about ``PIECES`` pieces of
  ``PIECE`` characters, from documents chosen by a hash of their text and from all over
  each text.  All references together keep to ``MOST`` characters.  Equal texts give
  their pieces once.
* Texts are read whole, and many blocks are parsed side by side.  Letter case and
  everything in ASCII but letters make no difference.
* Null texts and texts without letters are ``und`` with score 0, and so is every text
  if nothing is labelled.  Ties go to the language that sorts first.  Repeated rows are
  named alike.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.llm.common import map_batches, read_table, text_bytes
from seedstack.llm.words import cut, grouped

PIECE = 256
PIECES = 300
MOST = 1 << 20
BLOCK = 128
GROUP_BYTES = 1 << 20
UNKNOWN = "und"
# Everything in ASCII but letters counts as one space.
PLAIN = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def letters_of(text: bytes) -> np.ndarray:
    """The text's bytes with one space in place of every run of other characters."""
    raw = PLAIN[np.frombuffer(text, np.uint8)]
    space = raw == 32
    return raw[~(space & np.r_[True, space[:-1]])]


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts all substrings of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            there = moves[at][symbol]
            if length[there] > length[at] + 1:  # split off the shorter substrings
                copy = len(moves)
                moves.append(dict(moves[there]))
                length.append(length[at] + 1)
                link.append(link[there])
                link[there] = copy
                while at >= 0 and moves[at].get(symbol) == there:
                    moves[at][symbol] = copy
                    at = link[at]
                there = copy
            link[state] = there
        last = state
    return moves


class Reference:
    """A language's automaton as a table that also restarts phrases.

    An entry holds twice the place of the next state's row, plus one if a phrase ended
    before this symbol.
    """

    def __init__(self, text: np.ndarray, symbols: np.ndarray, width: int):
        moves = suffix_automaton(symbols[text])
        self.bits = math.log2(len(text) + 1)
        # A symbol that the text lacks is a phrase of its own, and leads to a last row
        # that nothing goes on from.
        start = np.full(width, 2 * len(moves) * width + 1, np.int32)
        for symbol, state in moves[0].items():
            start[symbol] = 2 * state * width + 1
        table = np.tile(start, (len(moves) + 1, 1))
        table[0] -= 1
        for state, known in enumerate(moves):
            table[state, list(known)] = np.fromiter(known.values(), np.int64, len(known)) * (2 * width)
        self.table = table.ravel()

    def phrases(self, blocks: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Phrases of each block; column i of ``blocks`` goes on for ``active[i]`` blocks."""
        count, row = np.ones(blocks.shape[1], np.int32), np.zeros(blocks.shape[1], np.int32)
        for symbols, n in zip(blocks, active, strict=True):
            entry = self.table[row[:n] + symbols[:n]]
            count[:n] += entry & 1
            row[:n] = entry >> 1
        return count


class LanguageModel:
    def __init__(self, texts: dict[str, np.ndarray]):
        self.names = sorted(texts)
        used = np.unique(np.concatenate([np.zeros(0, np.uint8), *texts.values()]))
        self.symbols = np.zeros(256, np.int32)  # 0: in no reference
        self.symbols[used] = np.arange(1, len(used) + 1)
        self.references = [Reference(texts[name], self.symbols, len(used) + 1) for name in self.names]

    def letters(self, texts: list[bytes]) -> np.ndarray:
        """How many letters of each text (row) are in each language (column)."""
        out = np.zeros((len(texts), len(self.names)))
        parts, owner = [], []
        for i, text in enumerate(texts):
            symbols = self.symbols[letters_of(text)]
            for begin in range(0, len(symbols), BLOCK):
                parts.append(symbols[begin : begin + BLOCK])
                owner.append(i)
        if not parts:
            return out
        size = np.array([len(p) for p in parts])
        order = np.argsort(-size, kind="stable")
        blocks = np.zeros((BLOCK, len(parts)), np.int32)
        for column, i in enumerate(order):
            blocks[: size[i], column] = parts[i]
        active = len(parts) - np.searchsorted(size[order][::-1], np.arange(BLOCK), side="right")
        owner = np.array(owner)[order]
        bits = np.stack([r.phrases(blocks, active) * r.bits for r in self.references])
        odds = np.exp2(np.maximum(bits.min(0) - bits, -1000))
        for k, share in enumerate(odds / odds.sum(0)):
            out[:, k] = np.bincount(owner, share * size[order], len(texts))
        return out

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language with most letters of each text, and its share of them."""
        letters = np.zeros((len(texts), len(self.names)))
        done = 0
        for group in grouped(texts, GROUP_BYTES):
            if len(group) > 1:
                letters[done : done + len(group)] = self.letters(group)
            else:
                for part in cut(group[0], GROUP_BYTES):
                    letters[done] += self.letters([part])[0]
            done += len(group)
        return [self.names[i] for i in letters.argmax(1)], letters.max(1) / np.maximum(letters.sum(1), 1e-9)


def labelled_pieces(docs: DataFrame, pieces: int = PIECES, most: int = MOST) -> dict[str, np.ndarray]:
    """Reference text of each language of ``docs``: pieces of its different texts."""
    docs = docs.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("lang", F.lower("text").alias("text"))
    docs = docs.withColumn("hash", F.xxhash64("text"))
    texts = {r["lang"]: r["texts"] for r in docs.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    wanted = min(pieces, most // PIECE // max(len(texts), 1)) or 1
    plan = docs.sparkSession.createDataFrame(
        [(lang, min(wanted / n, 1.0), math.ceil(wanted / n)) for lang, n in texts.items()], "lang string, share double, each int"
    )
    chosen = docs.join(F.broadcast(plan), "lang").where(F.pmod("hash", F.lit(1 << 20)) < F.col("share") * (1 << 20))
    place = F.col("i") + F.pmod(F.xxhash64("hash", "i"), F.lit(1000)) / 1000
    start = (F.greatest(F.length("text") - PIECE, F.lit(0)) * place / F.col("each")).cast("int") + 1
    chosen = chosen.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("each") - 1)))
    rows = chosen.select("lang", F.col("text").substr(start, F.lit(PIECE)).alias("piece")).distinct().orderBy("lang", "piece").collect()
    found: dict[str, list] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row["piece"])
    return {lang: letters_of(" ".join(parts).encode()) for lang, parts in found.items()}


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and its ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(batch: pa.RecordBatch) -> dict:
        columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        texts, known = text_bytes(columns.pop("text")), columns.pop("has_letter")
        if not shared.value.names:
            return columns | {"lang_pred": pa.array([UNKNOWN] * len(texts)), "score": pa.array(np.zeros(len(texts)))}
        names, scores = shared.value.predict(texts)
        known = np.array(known)
        return columns | {
            "lang_pred": pa.array([n if k else UNKNOWN for n, k in zip(names, known, strict=True)]),
            "score": pa.array(np.where(known, scores, 0.0)),
        }

    kept = docs.drop("lang_pred", "score", "has_letter")
    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema if f.name != "text")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return map_batches(kept.withColumns({"has_letter": has_letter, "text": F.lower("text")}), name, f"{own}lang_pred string, score double")


def in_fold(doc_id: Column, folds: int = 5, held_out: int = 0) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == held_out, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the folder's documents, by references that leave out one fold of five."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    docs = docs.withColumn("held_out", in_fold(F.col("doc_id")))
    model = LanguageModel(labelled_pieces(docs.where("NOT held_out")))
    return with_language(docs.select("doc_id", "held_out", "text"), model)
