"""Language of documents by a bidirectional gated recurrent network over bytes, trained in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.bytestext import texts
from curata.llm.rows import with_text_columns
from curata.llm.toxicity import fold
from curata.sources.tables import read_table

UNITS = 8  # in each direction
WINDOW = 64  # bytes the network reads in one go; every byte of a text lies in one window
WINDOWS_AT_ONCE = 2048
SAMPLE_PARTS = 64  # of each language, drawn from on their own, so that no task sorts a whole language
FIRST_ROWS = 1000  # of each part; up to this number, Spark drops the others before the shuffle
UNKNOWN = "und"

FIELDS = "lang_pred string, lang_score double"


@dataclass
class LanguageModel:
    """Weights of both directions and of the output layer; `languages` names its classes.

    tables: 2 x 3*UNITS x 256, what each byte adds to the update gate, the reset
    gate and the candidate. states: 2 x 3*UNITS x UNITS, what the last state
    adds. outputs: classes x 2*UNITS, and biases.
    """

    languages: list[str]
    tables: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray


def _windows(text: np.ndarray) -> np.ndarray:
    """Rows of WINDOW bytes; the last one is filled up with zeros."""
    rows = np.zeros((-(-len(text) // WINDOW), WINDOW), np.uint8)
    rows.ravel()[: len(text)] = text
    return rows


def _run(table: np.ndarray, state: np.ndarray, steps: np.ndarray, states: np.ndarray, trace: list | None = None) -> None:
    """Fill `states` with the state after each step (step x UNITS x window).

    Gates are straight lines cut at 0 and 1, and the candidate is x / (1 + |x|):
    both cost a fraction of the exponential forms and learn as well here.
    """
    n, count = UNITS, steps.shape[1]
    size, low, high = np.empty((n, count), np.float32), np.float32(0), np.float32(1)
    h, given, gates = np.zeros((n, count), np.float32), np.empty((3 * n, count), np.float32), np.empty((3 * n, count), np.float32)
    for t, codes in enumerate(steps):
        np.take(table, codes, axis=1, out=given, mode="clip")
        np.matmul(state, h, out=gates)
        recalled = gates[2 * n :]
        both = gates[: 2 * n]
        both += given[: 2 * n]
        np.clip(both, low, high, out=both)
        update, reset = both[:n], both[n:]
        if trace is not None:
            trace.append((codes, h, update.copy(), reset.copy(), recalled.copy()))
        new = np.multiply(reset, recalled, out=recalled)
        new += given[2 * n :]
        np.abs(new, out=size)
        size += high
        new /= size
        if trace is not None:
            trace[-1] += (new.copy(),)
        h = np.subtract(h, new, out=states[t])
        h *= update
        h += new


def _likelihoods(model: LanguageModel, states: np.ndarray) -> np.ndarray:
    """Probability of each class at each position (step x class x window)."""
    z = np.matmul(model.outputs, states)
    z += model.biases[:, None]
    np.exp(np.subtract(z, z.max(axis=1, keepdims=True), out=z), out=z)
    z /= z.sum(axis=1, keepdims=True)
    return z


def _both_ways(model: LanguageModel, windows: np.ndarray, traces: tuple | None = None) -> np.ndarray:
    steps = np.ascontiguousarray(windows.T)
    states = np.empty((WINDOW, 2 * UNITS, len(windows)), np.float32)
    _run(model.tables[0], model.states[0], steps, states[:, :UNITS], traces and traces[0])
    _run(model.tables[1], model.states[1], steps[::-1], states[::-1, UNITS:], traces and traces[1])
    return states


def _backward(table: np.ndarray, state: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a direction's table and state weights by backpropagation through time."""
    n = UNITS
    of_table, of_state, carried = np.zeros_like(table), np.zeros_like(state), np.zeros_like(slopes[0])
    for (codes, h, update, reset, recalled, new), slope in zip(reversed(trace), slopes[::-1]):
        total = slope + carried
        into = total * (1 - update) * (1 - np.abs(new)) ** 2
        gate = np.concatenate((total * (h - new) * ((update > 0) & (update < 1)), into * recalled * ((reset > 0) & (reset < 1)), into))
        for row, values in zip(of_table, gate):
            row += np.bincount(codes, values, minlength=256)
        gate[2 * n :] *= reset
        of_state += gate @ h.T
        carried = total * update + state.T @ gate
    return of_table, of_state


def fit(windows: np.ndarray, classes: np.ndarray, languages: list[str], steps: int = 300, batch: int = 384) -> LanguageModel:
    """Train on windows and the number of each one's language; every position learns the label of its document."""
    rng, n = np.random.default_rng(7), UNITS
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, draw(2, 3 * n, 256), draw(2, 3 * n, n), draw(len(languages), 2 * n), np.zeros(len(languages), np.float32))
    model.tables[:, : 2 * n] += 0.5
    weights = [model.tables, model.states, model.outputs, model.biases]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    members = [np.flatnonzero(classes == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(rows, -(-batch // len(languages))) for rows in members])
        traces = ([], [])
        states = _both_ways(model, windows[picked], traces)
        slopes = _likelihoods(model, states)
        slopes[:, classes[picked], np.arange(len(picked))] -= 1
        slopes *= (windows[picked].T != 0)[:, None, :] / np.float32(len(picked) * WINDOW)
        down = np.matmul(model.outputs.T, slopes)
        parts = [_backward(model.tables[0], model.states[0], traces[0], down[:, :n]), _backward(model.tables[1], model.states[1], traces[1], down[::-1, n:])]
        gradients = [np.stack([p[0] for p in parts]), np.stack([p[1] for p in parts]), np.einsum("tcw,tuw->cu", slopes, states), slopes.sum(axis=(0, 2))]
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, (mean, square) in zip(weights, gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _sample(known: DataFrame, size: int) -> DataFrame:
    """At most `size` rows (doc_id, lang) of each language, the same ones on every run."""
    rows = known.select("doc_id", "lang", F.xxhash64("doc_id", F.lit(3)).alias("draw"))
    for group, most in ((["lang", F.pmod("draw", F.lit(SAMPLE_PARTS))], min(size, FIRST_ROWS)), (["lang"], size)):
        rows = rows.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("draw", "doc_id"))).where(F.col("place") <= most)
    return rows.select("doc_id", "lang")


def train(docs: DataFrame, max_docs_per_language: int = 1500, windows_per_doc: int = 4) -> LanguageModel | None:
    """Learn from text and lang of `docs`; rows where either is NULL or the text is empty don't count.

    The sample holds at most `max_docs_per_language` documents of each language, so
    rare ones are learnt too, and `windows_per_doc` windows of each document, spread over the whole text. Returns None if there is nothing to learn from.
    """
    known = docs.where("doc_id is not null and lang is not null and char_length(text) > 0")
    chosen = _sample(known, max_docs_per_language)
    size = F.octet_length("text")

    def prepare():
        def compute(column: pa.Array) -> list[pa.Array]:
            cut = []
            for text in texts(column):
                rows = _windows(text)
                cut.append([row.tobytes() for row in rows[np.linspace(0, len(rows) - 1, min(len(rows), windows_per_doc)).astype(int)]])
            return [pa.array(cut, pa.list_(pa.binary()))]

        return compute

    rows = known.join(F.broadcast(chosen), ["doc_id", "lang"]).where(size > 0)
    rows = with_text_columns(rows, ["lang"], "windows array<binary>", prepare).select("lang", F.explode("windows").alias("window")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "window"])
    languages = sorted(rows.lang.unique())
    return fit(np.frombuffer(b"".join(rows.window), np.uint8).reshape(-1, WINDOW), np.searchsorted(languages, rows.lang), languages)


def _has_letter(text: np.ndarray) -> bool:
    plain = text & 0xDF
    return bool(((plain >= 65) & (plain <= 90)).any()) or any(map(str.isalpha, text[text > 127].tobytes().decode("utf-8", "ignore")))


def with_language(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """Add the most likely language of each whole text and its probability to the columns `keep`.

    A document's probabilities are the means over all its bytes. Texts that are
    NULL or without a letter get `und` with score 0, as do all texts without a
    model. Columns named lang_pred or lang_score are replaced; repeated rows stay,
    and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value

        def compute(column: pa.Array) -> list[pa.Array]:
            sums = np.zeros((len(column), len(model.languages) if model else 1))
            waiting, owners, size = [], [], 0

            def flush():
                nonlocal waiting, owners, size
                windows, owner = np.concatenate(waiting), np.repeat(owners, [len(w) for w in waiting])
                for first in range(0, len(windows), WINDOWS_AT_ONCE):
                    part = windows[first : first + WINDOWS_AT_ONCE]
                    shares = _likelihoods(model, _both_ways(model, part))
                    shares *= (part.T != 0)[:, None, :]
                    np.add.at(sums, owner[first : first + WINDOWS_AT_ONCE], shares.sum(axis=0).T)
                waiting, owners, size = [], [], 0

            for row, text in enumerate(texts(column)):
                if model and _has_letter(text):
                    waiting.append(_windows(text))
                    owners.append(row)
                    size += len(waiting[-1])
                    if size >= 8 * WINDOWS_AT_ONCE:
                        flush()
            if waiting:
                flush()
            total = sums.sum(axis=1)
            best = sums.argmax(axis=1)
            named = [model.languages[k] if t else UNKNOWN for k, t in zip(best, total)]
            return [pa.array(named, pa.string()), pa.array(sums.max(axis=1) / np.maximum(total, 1e-9), pa.float64())]

        return compute

    return with_text_columns(docs, keep, FIELDS, prepare)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that never saw a fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    found = with_language(docs, train(docs.where(fold(5) != 0)), ["doc_id"])
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
