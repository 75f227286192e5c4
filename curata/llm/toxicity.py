"""Toxicity of documents by multiple-instance learning: labels of documents teach scores of sentences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.bytestext import WordHasher, texts
from curata.llm.rows import hashed_sample, with_text_columns
from curata.sources.tables import read_table

FEATURE_BITS = 19
PREFIX_BYTES = (4, 5, 6)  # word beginnings, so that inflected forms share evidence
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
SENTENCE_ENDS = b".!?\n"
THRESHOLD = 0.3

FIELDS = "toxicity double, offending array<struct<start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hashed feature, and the log-odds that every sentence with any of them starts from."""

    weights: np.ndarray
    bias: float


def _sentences(hasher: WordHasher, ends_sentence: np.ndarray, text: np.ndarray):
    """For each block of a text: features, the sentence of each, and the byte offsets of sentence ends."""
    for block in hasher.blocks(text):
        starts, hashes = hasher.block(block)
        ends = np.flatnonzero(ends_sentence[block]) + 1
        if not len(ends) or ends[-1] < len(block):
            ends = np.append(ends, len(block))
        features = np.concatenate([x >> np.uint64(64 - FEATURE_BITS) for x in hashes]).astype(np.int64)
        yield features, np.tile(np.searchsorted(ends, starts, side="right"), len(hashes)), ends, block


def _reader() -> tuple[WordHasher, np.ndarray]:
    ends_sentence = np.zeros(256, bool)
    ends_sentence[list(SENTENCE_ENDS)] = True
    return WordHasher(SEPARATORS, PREFIX_BYTES), ends_sentence


def _telling(having: np.ndarray, harmless: int, toxic: int) -> np.ndarray:
    """Which features more toxic documents have than chance explains (over five standard errors).

    having: how many harmless and how many toxic documents have each feature.
    """
    good, bad = having
    share = (bad + good) / (harmless + toxic)
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / harmless))
    return (bad >= 3) & (bad / toxic - good / harmless > 5 * error)


def train(docs: DataFrame, labels: DataFrame, max_docs_per_class: int = 2500, max_chars: int = 30_000, steps: int = 120) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic 0 or 1; NULL labels don't count) and the texts of `docs`.

    The sample holds at most `max_docs_per_class` documents of either label, of
    at most `max_chars` characters each; these bounds keep the fit on the
    driver small. A document is toxic unless all its sentences are harmless
    (noisy-or), so the gradient of its label reaches the sentences that stand
    out. Sentences without any telling feature add nothing, so a harmless text
    may be of any length. Without labels of both kinds nothing counts as toxic.
    """
    marked = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = hashed_sample(marked.where("toxic = 1"), max_docs_per_class, 1).union(hashed_sample(marked.where("toxic = 0"), max_docs_per_class, 1))
    rows = docs.select("doc_id", "text").where(F.char_length("text") <= max_chars).join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    table = rows.toArrow()
    toxic = table["toxic"].to_numpy().astype(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -np.inf)

    hasher, ends_sentence = _reader()
    having = np.zeros((2, 1 << FEATURE_BITS))
    for bad, text in zip(toxic.astype(int), texts(table["text"])):
        having[bad, np.unique(np.concatenate([found for found, *_ in _sentences(hasher, ends_sentence, text)]))] += 1
    telling = _telling(having, int((~toxic).sum()), int(toxic.sum()))

    features, sentence, document, n = [], [], [], 0
    for k, text in enumerate(texts(table["text"])):
        for found, at, ends, _ in _sentences(hasher, ends_sentence, text):
            kept = telling[found]
            features.append(found[kept])
            sentence.append(at[kept] + n)
            document.append(np.full(len(ends), k))
            n += len(ends)
    features, sentence, document = np.concatenate(features), np.concatenate(sentence), np.concatenate(document)
    used, features = np.unique(features, return_inverse=True)
    told, sentence = np.unique(sentence, return_inverse=True)
    document, n = document[told], len(told)

    weights, bias = np.zeros(len(used) + 1), -4.0
    weights[-1] = bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(toxic, 0.3 / toxic.sum(), 0.7 / (~toxic).sum())
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[features], minlength=n) + weights[-1]
        harmless = np.exp(-np.bincount(document, np.logaddexp(0, z), minlength=len(toxic)))
        pull = share * np.where(toxic, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)
        slope = pull[document] * np.exp(-np.logaddexp(0, -z))
        gradient = np.append(np.bincount(features, slope[sentence], minlength=len(used)), slope.sum()) + 1e-6 * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    full = np.zeros(1 << FEATURE_BITS, np.float32)
    full[used] = weights[:-1]
    return ToxicityModel(full, float(weights[-1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add the toxicity (0 to 1) of every text, and its offending sentences, to the columns `keep` (default: all).

    Sentences end at `.`, `!`, `?` and line breaks. Those that score at least
    THRESHOLD alone are listed with their start and end (exclusive) in code points. An empty
    or NULL text scores 0. Existing columns named toxicity or offending are
    replaced; repeated rows stay, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        hasher, ends_sentence = _reader()
        weights, bias = shared.value.weights, shared.value.bias

        def score(text: np.ndarray) -> tuple[float, list[dict]]:
            harmless, offending, chars = 0.0, [], 0
            if not len(text):
                return 0.0, offending
            for features, at, ends, block in _sentences(hasher, ends_sentence, text):
                z = np.bincount(at, weights[features], minlength=len(ends)) + bias
                z[np.bincount(at, weights[features] != 0, minlength=len(ends)) == 0] = -np.inf
                harmless -= np.logaddexp(0, z).sum()
                count = np.concatenate(([0], np.cumsum((block & 0xC0) != 0x80))) + chars
                for k in np.flatnonzero(z >= np.log(THRESHOLD / (1 - THRESHOLD))):
                    start = ends[k - 1] if k else 0
                    offending.append({"start": int(count[start]), "end": int(count[ends[k]]), "score": float(1 / (1 + np.exp(-z[k])))})
                chars = int(count[-1])
            return abs(float(np.expm1(harmless))), offending

        def compute(column: pa.Array) -> list[pa.Array]:
            scored = [score(text) for text in texts(column)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            return [pa.array([s for s, _ in scored], pa.float64()), pa.array([o for _, o in scored], kind)]

        return compute

    return with_text_columns(docs, docs.columns if keep is None else keep, FIELDS, prepare)


def fold(modulus: int) -> F.Column:
    """A fixed random part (0 to modulus - 1) for each doc_id, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a quarter of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = with_toxicity(docs, train(docs, labels.where(fold(4) != 2)), ["doc_id"])
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "offending")
