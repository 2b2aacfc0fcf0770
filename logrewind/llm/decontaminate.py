"""Find passages of test items in documents: BM25 over an inverted index of the
items, searched with block-max WAND, then a check of question and answer.

The index holds the test items, and every passage of every document is a query. A
score is the share of an item's BM25 weight that the passage covers, so one threshold
suits short and long items.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..shipping import ship_package
from ..storage import open_folder, read_file, write_file
from .corpus import LOWER, UPPER, map_batches, utf8

PUNCTUATION = bytes(set(range(33, 127)) - set(UPPER) - set(LOWER) - set(b"0123456789"))
TO_TERMS = bytes.maketrans(UPPER + PUNCTUATION, LOWER + b" " * len(PUNCTUATION))
BLOCK = 16  # items in a block of the index
SHORTEST = 16  # words; shorter items are searched in passages for this length
GROUPS = 64  # groups of items whose largest weights are checked for all passages at once
K1, B = 1.2, 0.75


def terms_of(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), cut at white space and ASCII punctuation."""
    return text.translate(TO_TERMS).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The last sentence is the answer; of a single sentence, the last quarter."""
    sentences = [x for s in re.split(r"(?<=[.!?])\s+", text) if (x := terms_of(s.encode()))]
    if len(sentences) > 1:
        return [w for s in sentences[:-1] for w in s], sentences[-1]
    words = sentences[0] if sentences else []
    cut = len(words) - max(1, len(words) // 4)
    return words[:cut], words[cut:]


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the 3-word runs of ``part`` that occur in the passage; 1.0 if it has no words."""
    n = min(3, len(part))
    if n == 0:
        return 1.0
    runs = list(zip(*(part[k:] for k in range(n)), strict=False))
    there = set(zip(*(passage[k:] for k in range(n)), strict=False))
    return sum(r in there for r in runs) / len(runs)


Parts = tuple[list[bytes], list[bytes]]


def build_indexes(items: list[tuple[int, str]]) -> list[ItemIndex]:
    """An index for each length of passage: items of up to 16, 32, 64, ... words.

    So the passages searched for an item depend on its own length only. How rare a term is and how
    long an item usually is are judged over all ``items``.
    """
    parts = sorted(((i, question_and_answer(t)) for i, t in items), key=lambda x: (len(x[1][0]) + len(x[1][1]), x[0]))
    parts = [x for x in parts if x[1][0] or x[1][1]]
    in_items = Counter(t for _, (q, a) in parts for t in set(q + a))
    rarity = {t: log(1 + (len(parts) - n + 0.5) / (n + 0.5)) for t, n in in_items.items()}
    mean = sum(len(q) + len(a) for _, (q, a) in parts) / max(1, len(parts))
    lengths = groupby(parts, key=lambda x: max(SHORTEST, 1 << (len(x[1][0]) + len(x[1][1]) - 1).bit_length()))
    return [ItemIndex(list(some), length, rarity, mean) for length, some in lengths]


class ItemIndex:
    """Postings by term: items in order of length, their weights, and the largest weight by block."""

    def __init__(self, parts: list[tuple[int, Parts]], longest: int, rarity: dict[bytes, float], mean: float):
        self.items = [i for i, _ in parts]
        self.parts = [qa for _, qa in parts]
        self.longest = longest
        texts = [q + a for q, a in self.parts]
        self.terms = {t: k for k, t in enumerate(dict.fromkeys(t for text in texts for t in text))}
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in self.terms]
        self.block_max = np.zeros((len(self.terms), -(-len(texts) // BLOCK)), np.float32)
        for item, text in enumerate(texts):
            weights = {}
            for term, n in Counter(text).items():
                weights[self.terms[term]] = rarity[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / mean))
            total = sum(weights.values())
            for term, weight in weights.items():
                self.postings[term][0].append(item)
                self.postings[term][1].append(weight / total)
                self.block_max[term, item // BLOCK] = max(self.block_max[term, item // BLOCK], weight / total)
        self.term_max = self.block_max.max(axis=1, initial=0)
        self.group_max = np.zeros((len(self.terms) + 1, GROUPS), np.float32)  # the last row serves unknown terms
        for term, (places, weights) in enumerate(self.postings):
            np.maximum.at(self.group_max[term], np.array(places) * GROUPS // len(texts), weights)

    def promising(self, terms: np.ndarray, threshold: float) -> np.ndarray:
        """Numbers of the passages (rows of ``terms``) in which some group of items can reach the threshold."""
        found = []
        size = max(1, 200_000 // terms.shape[1])
        for at in range(0, len(terms), size):
            part = np.sort(terms[at : at + size], axis=1)
            part[:, 1:][part[:, 1:] == part[:, :-1]] = -1  # each term counts once
            found.append(at + np.flatnonzero(self.group_max[part].sum(axis=1).max(axis=1) >= threshold))
        return np.concatenate(found)

    def search(self, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """Items that the distinct ``terms`` cover to ``threshold`` or more, by block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms.tolist()]

        def advance(cursor: list[int], item: int) -> None:
            found = self.postings[cursor[2]][0]
            while cursor[1] < len(found) and found[cursor[1]] < item:
                cursor[1] += 1
            cursor[0] = found[cursor[1]] if cursor[1] < len(found) else len(self.items)

        while True:
            cursors = sorted(c for c in cursors if c[0] < len(self.items))
            bound, pivot = 0.0, -1
            for k, cursor in enumerate(cursors):
                bound += self.term_max[cursor[2]]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            block = item // BLOCK
            if sum(self.block_max[c[2], block] for c in ahead) < threshold:
                following = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.items)
                target = min((block + 1) * BLOCK, following)
            else:
                for cursor in ahead:
                    advance(cursor, item)
                score = sum(self.postings[c[2]][1][c[1]] for c in ahead if c[0] == item)
                if score >= threshold:
                    yield item, score
                target = item + 1
            for cursor in ahead:
                advance(cursor, target)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75, least_overlap: float = 0.7, items_per_index: int = 20_000
) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, score,
    question_overlap and answer_overlap, of the passage that covers the item best.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. An item of up to 16, 32, 64, ... words is
    searched in passages of twice that many words that start so many words apart, so each
    occurrence lies whole in one. A hit needs ``threshold`` of the item's weight, and ``least_overlap``
    of the 3-word runs of both its question and its answer. Null or empty texts match nothing.

    Items are dealt to blocks of about ``items_per_index``. Tasks build the indexes of each block
    and keep them as a file; each block takes one pass over the documents.
    """
    ship_package(docs.sparkSession)
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = -(-items.count() // items_per_index)
    folder = run_dir(docs.sparkSession, "item-indexes")

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["item_id"].to_pylist(), table["text"].to_pylist(), strict=True), key=str)
        system, path = open_folder(folder)
        write_file(system, f"{path}/{key[0].as_py()}", pickle.dumps(build_indexes(rows)))
        return pa.table({"block": [key[0].as_py()]})

    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))))
    built = dealt.groupBy("block").applyInArrow(build, "block long").collect()
    rows = docs.select(F.col("doc_id").cast("long"), utf8("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = [map_batches(rows, searcher(f"{folder}/{block}", threshold, least_overlap), schema) for (block,) in sorted(built)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def searcher(path: str, threshold: float, least_overlap: float):
    """The task that searches every passage of its documents for the items of the indexes in a file."""

    def best_hits(words: list[bytes], index: ItemIndex) -> dict[int, tuple[float, float, float]]:
        best: dict[int, tuple[float, float, float]] = {}
        if not words:
            return best
        step = index.longest
        starts = np.arange(0, max(1, len(words) - step), step)
        ids = np.full(starts[-1] + 2 * step, -1)
        ids[: len(words)] = np.fromiter(map(index.terms.get, words, repeat(-1)), np.int64, len(words))
        passages = np.lib.stride_tricks.sliding_window_view(ids, 2 * step)[starts]
        for number in index.promising(passages, threshold).tolist():
            start = number * step
            terms = np.unique(passages[number])
            terms = terms[terms >= 0]
            passage = words[start : start + 2 * step]
            for item, score in index.search(terms, threshold):
                question, answer = (overlap(part, passage) for part in index.parts[item])
                if min(question, answer) >= least_overlap:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (float(score), question, answer))
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = pickle.loads(read_file(*open_folder(path)))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = terms_of(text)
                rows += [(doc_id, index.items[i], *hit) for index in indexes for i, hit in best_hits(words, index).items()]
            types = [pa.int64()] * 2 + [pa.float64()] * 3
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those in which a test item was found; rows without doc_id stay."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
