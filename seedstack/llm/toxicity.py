"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding holds what the labels say about it: how much likelier a
toxic document is to have the word, and its first letters, than a clean one.
Both come from hashed tables, and rare words are drawn to no evidence.  Filters
over one, two and three neighbouring words read the embeddings, the largest
output of each filter over the whole text is kept, and a logistic layer turns
these into a score.  While the filters are fitted, each document's own label is
left out of its words' evidence.  Texts are scored whole, in blocks.

* The fit takes at most ``SAMPLE`` labelled documents, chosen by a hash of their
  id; language, source and id are no inputs of a score.
* Each language gets the threshold that divides its labelled documents best, if
  it has enough of them, and else the common one.  All labelled documents that the
  fit left out are scored for this; the fitted ones, scored without their own
  label, join them only where those are too few.
* Null and empty texts have no evidence and get the score of neutral words.
  Repeated rows are scored alike.  Without labels every score is ``PRIOR``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.llm.common import map_batches, read_table, staged, text_bytes
from seedstack.llm.words import cut, find_words, grouped

SAMPLE = 6000
BUCKET_BITS = 20
FIRST_LETTERS = 4
WIDTHS = (1, 2, 3)
FILTERS = 6
PRIOR = 0.1
DOUBT = 4.0
EPOCHS = 12
LEAST_LABELS = 20
LOGIT_STEP = 0.01
BLOCK_BYTES = 1 << 20
# Everything in ASCII but letters and digits separates words here.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (word, first letters) of all words, and the text of each word."""
    raw = np.frombuffer(b" ".join(texts), np.uint8)
    at, whole = find_words(raw, between=BETWEEN)
    _, first = find_words(raw, between=BETWEEN, letters=FIRST_LETTERS)
    buckets = (np.stack([whole, first], 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return buckets, np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), at, side="right")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    evidence: np.ndarray  # kind of bucket x bucket
    filters: list[np.ndarray]  # per width: (width * 2) x FILTERS
    output: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def pooled(self, words: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Largest output of every filter in every text, and the word where it begins.

        Each text has neutral words before and after its own.
        """
        pad = max(WIDTHS)
        at = np.arange(len(words)) + pad * (text + 1)
        row = np.zeros((len(words) + pad * (texts + 1), 2), np.float32)
        row[at] = words
        starts = np.r_[0, np.cumsum(np.bincount(text, minlength=texts) + pad)[:-1]]
        best, where = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            out = sum(row[i : len(row) - pad + i] @ weights[2 * i : 2 * i + 2] for i in range(width))
            top = np.maximum.reduceat(out, starts, axis=0)
            best.append(top)
            where.append((out, starts))
        return np.hstack(best), (row, where)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score of each text; long texts are read in blocks."""
        out = []
        for group in grouped(texts, BLOCK_BYTES):
            parts = [group] if len(group) > 1 else [[part] for part in cut(group[0], BLOCK_BYTES)]
            best = None
            for part in parts:
                buckets, text = word_buckets(part)
                words = np.stack([self.evidence[k][buckets[:, k]] for k in (0, 1)], 1)
                top, _ = self.pooled(words, text, len(part))
                best = top if best is None else np.maximum(best, top)
            out.append(sigmoid(best @ self.output + self.bias))
        return np.concatenate(out).astype(float) if out else np.zeros(0)


def fit(texts: list[bytes], toxic: np.ndarray, seed: int = 3) -> tuple[ToxicityModel, np.ndarray | None]:
    """Trains the classifier; also returns the logits of its texts without their own
    labels, or None if the labels are all alike."""
    toxic = np.asarray(toxic, np.float32)
    rng = np.random.default_rng(seed)
    filters = [np.abs(rng.normal(0.5, 0.2, (2 * w, FILTERS))).astype(np.float32) / w for w in WIDTHS]
    model = ToxicityModel(np.zeros((2, 1 << BUCKET_BITS), np.float32), filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), 0.0)
    if not 0 < toxic.sum() < len(toxic):
        model.output[:] = 0
        model.bias = float(np.log(PRIOR / (1 - PRIOR)))
        return model, None
    found, begin = [], 0
    for group in grouped(texts, BLOCK_BYTES):
        buckets, text = word_buckets(group)
        found.append((buckets, (text + begin).astype(np.int32)))
        begin += len(group)
    buckets, text = np.concatenate([b for b, _ in found]), np.concatenate([t for _, t in found])
    del found
    rate = toxic.mean()
    own = toxic[text]
    words = np.zeros((len(text), 2), np.float32)
    for k in (0, 1):
        once = np.unique(text.astype(np.int64) << BUCKET_BITS | buckets[:, k])
        label, bucket = toxic[once >> BUCKET_BITS], once & ((1 << BUCKET_BITS) - 1)
        bad = np.bincount(bucket, label, 1 << BUCKET_BITS)
        good = np.bincount(bucket, 1 - label, 1 << BUCKET_BITS)

        def weight(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
            return np.log((bad + DOUBT * rate) / (good + DOUBT * (1 - rate))) - np.log(rate / (1 - rate))

        model.evidence[k] = weight(bad, good)
        words[:, k] = weight(bad[buckets[:, k]] - own, good[buckets[:, k]] - (1 - own))

    first = np.searchsorted(text, np.arange(len(texts) + 1))
    values = [*model.filters, model.output, np.zeros(1, np.float32)]
    slope, spread, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    model.bias = values[-1]
    for _ in range(max(EPOCHS, 600 // (len(texts) // 64 + 1))):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, len(texts) // 64 + 1):
            picks = np.concatenate([np.arange(first[d], first[d + 1]) for d in batch])
            of = np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch])
            top, (row, where) = model.pooled(words[picks], of, len(batch))
            error = (sigmoid(top @ model.output + model.bias) - toxic[batch]) / len(batch)
            change = []
            for k, (width, (out, starts)) in enumerate(zip(WIDTHS, where, strict=True)):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                size = np.diff(np.r_[starts, len(out)])
                hit = out == np.repeat(top[:, part], size, axis=0)
                at, column = np.nonzero(hit)
                doc = np.repeat(np.arange(len(batch)), size)[at]
                _, unique = np.unique(doc * FILTERS + column, return_index=True)
                at, column, doc = at[unique], column[unique], doc[unique]
                push = error[doc] * model.output[part][column]
                grad = np.zeros_like(model.filters[k])
                for i in range(width):
                    for d in (0, 1):
                        grad[2 * i + d] = np.bincount(column, push * row[at + i, d], FILTERS)
                change.append(grad)
            change += [top.T @ error, error.sum(keepdims=True)]
            step += 1
            for value, grad, m, v in zip(values, change, slope, spread, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                value -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    fitted = np.concatenate([
        model.pooled(words[first[a] : first[min(a + 64, len(texts))]], text[first[a] : first[min(a + 64, len(texts))]] - a, min(64, len(texts) - a))[0]
        for a in range(0, len(texts), 64)
    ]) @ model.output + model.bias
    model.bias = float(values[-1][0])
    return model, fitted


def dividing(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The score with the best F1, half way between the documents that it divides.

    ``toxic`` and ``clean`` count the documents at each logit.
    """
    order = np.argsort(-logits)
    hits = np.cumsum(toxic[order])
    k = int(np.argmax(2 * hits / (np.cumsum((toxic + clean)[order]) + toxic.sum())))
    below = logits[order[k + 1]] if k + 1 < len(order) else logits[order[k]] - 1
    return float(np.clip(sigmoid((logits[order[k]] + below) / 2), 0.02, 0.98))


def set_thresholds(model: ToxicityModel, fitted: pd.DataFrame, others: pd.DataFrame) -> None:
    """Sets the thresholds from rows of ``lang``, ``logit``, ``toxic`` and ``clean``."""

    def best(*tables: pd.DataFrame) -> float | None:
        for chosen in (tables[0], pd.concat(tables)):
            if min(chosen["toxic"].sum(), chosen["clean"].sum()) >= LEAST_LABELS:
                return dividing(*(chosen[c].to_numpy(float) for c in ("logit", "toxic", "clean")))
        return None

    every = pd.concat([others, fitted])
    model.threshold = best(others, fitted) or dividing(*(every[c].to_numpy(float) for c in ("logit", "toxic", "clean")))
    for name in every["lang"].unique():
        if (own := best(*(t[t["lang"] == name] for t in (others, fitted)))) is not None:
            model.thresholds[str(name)] = own


def document_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``lang`` and ``toxicity`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "toxicity": pa.array(shared.value.scores(text_bytes(batch["text"])), pa.float64())}

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), lang, "text"), score, "doc_id long, lang string, toxicity double")


def score_histogram(scores: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Toxic and clean documents of each language at each logit, in steps of ``LOGIT_STEP``."""
    score = F.least(F.greatest("toxicity", F.lit(1e-4)), F.lit(1 - 1e-4))
    found = scores.join(labels, "doc_id").groupBy(F.coalesce("lang", F.lit("")).alias("lang"), F.rint(F.log(score / (1 - score)) / LOGIT_STEP).alias("step"))
    found = found.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    return found.select("lang", (F.col("step") * LOGIT_STEP).alias("logit"), "toxic", "clean").orderBy("lang", "logit").toPandas()


def train_and_score(docs: DataFrame, labels: DataFrame, held_out: int | None = None, sample: int = SAMPLE) -> tuple[ToxicityModel, DataFrame]:
    """The model fitted on labelled documents, and the scores of all ``docs``.

    ``held_out`` names a fold whose labels are left alone.  The thresholds come from
    joining labels to scores, so no text is shuffled.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    if held_out is not None:
        known = known.where(fold(F.col("doc_id")) != held_out)
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    rows = docs.select("doc_id", "text", lang).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    toxic, langs, texts = np.array(rows["toxic"].to_pylist()), [x or "" for x in rows["lang"].to_pylist()], text_bytes(rows["text"].combine_chunks())
    del rows
    model, logits = fit(texts, toxic)
    del texts  # the driver needs its memory for the jobs that follow
    pa.default_memory_pool().release_unused()
    scores = staged(document_scores(docs, model), "toxicity-scores")
    if logits is not None:
        fitted = pd.DataFrame({"lang": langs, "logit": logits.astype(float), "toxic": toxic, "clean": 1 - toxic})
        set_thresholds(model, fitted, score_histogram(scores, known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")))
    return model, scores


def fold(doc_id, folds: int = 4):
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def threshold_of(lang: Column, model: ToxicityModel) -> Column:
    """The threshold of each row's language."""
    own = [F.lit(x) for pair in model.thresholds.items() for x in pair]
    common = F.lit(model.threshold)
    return F.coalesce(F.try_element_at(F.create_map(*own), F.coalesce(lang, F.lit(""))), common) if own else common


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier finds clean, with all their columns."""
    model, _ = train_and_score(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_lang = "lang" in docs.columns

    def keep(batch: pa.RecordBatch) -> dict:
        model = shared.value
        langs = batch["lang"].to_pylist() if has_lang else [None] * batch.num_rows
        clean = model.scores(text_bytes(batch["text"])) < [model.thresholds.get(x or "", model.threshold) for x in langs]
        kept = batch.filter(pa.array(clean))
        return {name: kept.column(i) for i, name in enumerate(kept.schema.names)}

    return map_batches(docs, keep, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def toxicity_scores(spark: SparkSession, folder: str, held_out: int = 2, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of one fold."""
    model, scores = train_and_score(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)
    return scores.select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        threshold_of(F.col("lang"), model).alias("toxicity_threshold"),
    )
