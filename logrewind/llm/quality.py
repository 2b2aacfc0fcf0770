"""Quality rules: fixed counts over a text, then a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams.
It is fitted on a bounded sample of labelled documents, its output is turned into a
probability on labelled documents it has not seen, and texts are scored in Arrow batches.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import map_batches, mix, utf8, window_hashes, word_hashes

BITS = 17  # features of either kind are hashed to 2 ** BITS numbers
CHARS = 4  # bytes in a character n-gram
SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
WHITESPACE_AND_CONTINUATION = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))


def text_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated 3-word windows."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        covered = bytearray(len(words))
        for at, window in enumerate(windows):
            first = seen.setdefault(window, at)
            if first != at:
                covered[first : first + 3] = covered[at : at + 3] = b"\x01\x01\x01"
        repeated = sum(covered)
    return (
        len(words),
        len(text.translate(None, WHITESPACE_AND_CONTINUATION)),
        len(text.translate(None, NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def features(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and weights: words, word pairs and character n-grams, each kind of unit length."""
    ids = word_hashes(words)
    of_words = np.concatenate([mix(ids), window_hashes(ids, 2)]) >> np.uint64(64 - BITS)
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    of_chars = (window_hashes(raw, CHARS) >> np.uint64(64 - BITS)) + np.uint64(1 << BITS)
    numbers, weights = [], []
    for kind in (of_words, of_chars):
        number, count = np.unique(kind.astype(np.int32), return_counts=True)
        weight = np.log1p(count)
        numbers.append(number)
        weights.append((weight / max(np.linalg.norm(weight), 1e-9)).astype(np.float32))
    return np.concatenate(numbers), np.concatenate(weights)


@dataclass
class QualityModel:
    """Weights by feature number, a bias, and the line that turns scores into log odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, numbers: np.ndarray, values: np.ndarray) -> float:
        score = float(self.weights[numbers] @ values) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50))))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Features of at most ``size`` labelled documents, taken in the order of a hash of doc_id.

    Of repeated rows with one doc_id, the least label and the least text count.
    """
    chosen = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t, t.split()) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([x[0] for x in found], pa.list_(pa.int32())),
                    pa.array([x[1] for x in found], pa.list_(pa.float32())),
                ],
                ["doc_id", "good", "numbers", "values"],
            )

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "good").agg(F.min("text").alias("text"))
    texts = texts.select("doc_id", "good", utf8("text"))
    return map_batches(texts, run, "doc_id long, good int, numbers array<int>, values array<float>")


def logistic_fit(numbers: np.ndarray, values: np.ndarray, rows: np.ndarray, good: np.ndarray, decay: float, steps: int = 100) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the logistic loss, by accelerated gradient steps."""
    size, n = int(numbers.max(initial=0)) + 1, len(good)
    w, bias, before, bias_before = np.zeros(size), 0.0, np.zeros(size), 0.0
    rate = 2.0  # each row has squared length 3 at most, so the loss bends by less than 1 / rate
    for step in range(steps):
        ahead = step / (step + 3)
        at, bias_at = w + ahead * (w - before), bias + ahead * (bias - bias_before)
        error = 1 / (1 + np.exp(-(np.bincount(rows, at[numbers] * values, n) + bias_at))) - good
        before, bias_before = w, bias
        w = at - rate * (np.bincount(numbers, error[rows] * values, size) / n + decay * at)
        bias = bias_at - rate * error.mean() / 2
    return w, bias


def fit_features(table: pa.Table) -> QualityModel | None:
    """Fit on the features of labelled rows; a fifth of them is left out of the fit and calibrates it."""
    table = table.sort_by("doc_id").combine_chunks()
    good = table["good"].to_numpy().astype(float)
    if len(set(good)) < 2:
        return None
    lengths = np.array([len(x) for x in table["numbers"]])
    rows = np.repeat(np.arange(len(good)), lengths)
    numbers = table["numbers"].combine_chunks().flatten().to_numpy()
    values = table["values"].combine_chunks().flatten().to_numpy()
    apart = np.arange(len(good)) % 5 == 4
    fit = ~apart[rows]
    place = np.cumsum(~apart) - 1
    w, bias = logistic_fit(numbers[fit], values[fit], place[rows[fit]], good[~apart], 1e-5)
    weights = np.zeros(2 << BITS, np.float32)
    weights[: len(w)] = w
    model = QualityModel(weights, bias)
    scores = np.bincount(rows, weights[numbers] * values, len(good))[apart] + bias
    if len(set(good[apart])) == 2:
        one = np.arange(len(scores))
        slope, shift = logistic_fit(np.zeros(len(scores), int), scores / max(abs(scores).max(), 1e-9), one, good[apart], 1e-3, 2000)
        model.slope, model.shift = max(float(slope[0]) / max(abs(scores).max(), 1e-9), 1e-3), shift
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> QualityModel | None:
    """Fit on a bounded sample of labelled rows; None unless both labels occur.

    The sample holds at most ``sample`` rows at every input size, so its features fit in
    the memory of one task, which returns only the model.
    """

    def fit(table: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps(fit_features(table))]})

    found = labelled_sample(docs, labels, sample).groupBy().applyInArrow(fit, "model binary").first()
    return pickle.loads(found.model) if found else None


def judge_quality(
    docs: DataFrame,
    model: QualityModel | None,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_probability: float = 0.3,
) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and probability.

    The rules fail a text with fewer than ``min_words`` words, or with more than
    ``max_repeated_percent`` of its words in repeated 3-word windows. Of the others,
    those are kept whose probability of good quality is ``min_probability`` or more. A
    null text counts as empty. Without a model, probability is null and the rules decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = text.split()
                counts = text_counts(text, words)
                failed = counts[0] < min_words or 100 * counts[4] > max_repeated_percent * counts[0]
                chance = model.probability(*features(text, words)) if model and not failed else None
                rows.append((*counts, failed, not failed and (chance is None or chance >= min_probability), chance))
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], schema.names)

    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
    for name, kind in (("base_failed", pa.bool_()), ("kept", pa.bool_()), ("probability", pa.float64())):
        schema = schema.append(pa.field(name, kind))
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), utf8("text")),
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, probability double",
    )


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` without those that the rules or the model reject; rows without doc_id stay."""
    rejected = judge_quality(docs, model).filter("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
