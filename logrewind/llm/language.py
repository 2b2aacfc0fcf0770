"""Language of mixed-language text: scripts narrow the candidates, character
n-grams score each word, and a Viterbi path labels spans of one language.

Training counts hashed character n-grams per language over all given texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import map_batches, window_hashes

BITS = 16  # n-grams are hashed to 2 ** BITS numbers
SIZES = (2, 4)  # characters in an n-gram
PIECE = 1 << 20  # characters scored at a time

# First code point of each script block; letters of blocks not named here count as script 0.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


@cache
def letter_scripts() -> np.ndarray:
    """For each code point: 0 if it is no letter, else 1 plus the number of its script."""
    table = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            table[first : last + 1] *= number + 1
    return table


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts in lower case, each word led by a 0; and per word its start, text and script."""
    points = np.frombuffer("\n".join(texts).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    script = letter_scripts()[points]
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    letter = script > 0
    first = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
    keep = np.concatenate([[True], letter[:-1]]) | letter  # one separator before each word
    place = np.cumsum(keep) - 1
    letters = np.where(letter, points, 0)[keep]
    starts = place[first] - (first > 0)
    return letters, starts, np.searchsorted(ends, first, "right"), script[first]


def ngrams(letters: np.ndarray, size: int) -> np.ndarray:
    """The number of the n-gram that starts at each place, the last ones padded."""
    padded = np.concatenate([letters, np.zeros(size - 1, letters.dtype)]).astype(np.uint64)
    return (window_hashes(padded, size) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages in order, their log n-gram chances by size, and which scripts each is written in."""

    languages: list[str]
    chances: list[np.ndarray]
    written: np.ndarray

    def word_scores(self, letters: np.ndarray, starts: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        """Log chance of each word in each language; languages not written in its script are ruled out."""
        scores = np.zeros((len(starts), len(self.languages)), np.float32)
        for size, chance in zip(SIZES, self.chances, strict=True):
            scores += np.add.reduceat(chance[ngrams(letters, size)], starts, axis=0)
        allowed = self.written[scripts]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, np.float32(-1e4))


def language_spans(scores: np.ndarray, texts: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of its text; a change of language costs ``penalty``.

    Texts advance together: step k handles the k-th word of every text that has one.
    """
    if not len(texts):
        return np.empty(0, np.int64)
    _, begin, count = np.unique(texts, return_index=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    begin, count = begin[order], count[order]
    active = np.searchsorted(-count, -np.arange(count[0]), "left")
    stay = np.ones(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int64)
    total = scores[begin].astype(np.float64)
    for k in range(1, count[0]):
        n = active[k]
        here, now = begin[:n] + k, total[:n]
        best = now.argmax(axis=1)
        change = now[np.arange(n), best][:, None] - penalty
        stay[here] = now >= change
        best_before[here] = best
        total[:n] = np.maximum(now, change) + scores[here]
    path = np.empty(len(scores), np.int64)
    state = total.argmax(axis=1)
    for k in range(count[0] - 1, -1, -1):
        n = active[k]
        here = begin[:n] + k
        path[here] = state[:n]
        state[:n] = np.where(stay[here, state[:n]], state[:n], best_before[here])
    return path


def pieces(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about PIECE characters, with the place of the first."""
    begin = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= PIECE:
            yield begin, texts[begin : at + 1]
            begin, size = at + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model of every language named in ``docs`` (text, lang), from all their texts.

    Rows with a null text or lang teach nothing. What reaches the driver is one table of
    n-gram counts per language, however many texts there are.
    """
    kinds = len(SCRIPTS) + 2
    width = len(SIZES) << BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                mine = counts.setdefault(lang, np.zeros(width + kinds, np.int64))
                for _, part in pieces(list(texts[langs == lang])):
                    letters, _, _, scripts = words_of(part)
                    for i, size in enumerate(SIZES):
                        mine[i << BITS : (i + 1) << BITS] += np.bincount(ngrams(letters, size), minlength=1 << BITS)
                    mine[width:] += np.bincount(scripts, minlength=kinds)
        for lang, mine in counts.items():
            at = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(mine[at])], ["lang", "at", "n"])

    known = docs.filter("text is not null and lang is not null").select("lang", "text")
    table = map_batches(known, count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((width + kinds, len(languages)))
    if languages:
        counts[table["at"].to_numpy(), np.searchsorted(languages, table["lang"].to_pylist())] = table["n"].to_numpy()
    chances = []
    for i in range(len(SIZES)):
        part = counts[i << BITS : (i + 1) << BITS] + 0.1
        chances.append(np.log(part / part.sum(axis=0)).astype(np.float32))
    words = counts[width:]
    return LanguageModel(languages, chances, words > 0.01 * words.sum(axis=0))


def detect_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and spans.

    ``docs`` needs doc_id and text only. lang_pred is the language with the most letters,
    score its share of all letters, and spans lists the runs of words in one language as
    (lang, words) in order. A text that is null or has no letter, or a model without
    languages, gives ``und``, a score of 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            best, share = np.full(len(texts), -1), np.zeros(len(texts))
            spans: list[list[dict]] = [[] for _ in texts]
            for begin, part in pieces(texts) if model.languages else ():
                letters, starts, owner, scripts = words_of(part)
                if not len(starts):
                    continue
                path = language_spans(model.word_scores(letters, starts, scripts), owner, penalty)
                sizes = np.diff(starts, append=len(letters))
                width = len(model.languages)
                sums = np.bincount(owner * width + path, sizes, len(part) * width).reshape(len(part), width)
                some = sums.sum(axis=1) > 0
                best[begin : begin + len(part)] = np.where(some, sums.argmax(axis=1), -1)
                share[begin : begin + len(part)] = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1)
                cut = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(path) != 0)]))
                for at, words in zip(cut, np.diff(cut, append=len(path)), strict=True):
                    spans[begin + owner[at]].append({"lang": names[path[at]], "words": int(words)})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(share), pa.array(spans, span_type)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    span_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return map_batches(rows, run, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,words:long>>")
