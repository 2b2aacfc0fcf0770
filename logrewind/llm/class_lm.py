"""Class-based n-gram language model: words are assigned to classes by exchange
clustering, and a text is scored by class transitions and word emissions.

Exchange clustering first settles the most frequent words, which are few at every
corpus size. Every other word seen MIN_COUNT times or more then joins the class that makes
its own neighbours most likely; its neighbour counts stay distributed, and its class is
chosen in a task. Words too rare to judge, and words the model has never seen, take the
class of their ending.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import lower_words, map_batches, stored, utf8

END = b""  # the token that closes each text
ENDINGS = 2048  # units shared by rare words, by a hash of their last bytes
ENDING_BYTES = 3
UNIT_SHARE = 2e-5  # words this frequent settle the classes: 50,000 at most
COMMON_SHARE = 1e-6  # words this frequent are looked up in memory: 1,000,000 at most
MIN_COUNT = 20  # words seen this often are judged by their own neighbours
ADD = 0.5  # added to each count
CELLS = 1024  # neighbour counts that travel as one row


class Numbers(dict):
    """Common words by number; any other word has the number of its ending."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word[-ENDING_BYTES:]) % ENDINGS


@dataclass
class Vocabulary:
    """Common words by number. Numbers below ENDINGS stand for the endings of all others."""

    tokens: int
    words: int
    common: Numbers
    counts: np.ndarray  # by number
    units: np.ndarray  # by number: the word's own unit, or that of its ending
    places_others: bool  # whether words outside ``common`` can be frequent enough for a class by their neighbours

    def sequence(self, words: list[bytes]) -> np.ndarray:
        """Numbers of a text's words, between two END tokens."""
        found = np.full(len(words) + 2, ENDINGS, np.int32)
        found[1:-1] = np.fromiter(map(self.common.__getitem__, words), np.int32, len(words))
        return found


@dataclass
class ClassModel:
    """``words`` has every word of the training texts: word, n, and the class that its
    neighbours gave it (null for the most frequent words and those below MIN_COUNT)."""

    vocabulary: Vocabulary
    classes: np.ndarray  # by word number
    transitions: np.ndarray  # log10 P(class | previous class)
    emission_base: np.ndarray  # log10 of the count all words of a class share, smoothing included
    words: DataFrame


def ending(word: bytes) -> int:
    return crc32(word[-ENDING_BYTES:]) % ENDINGS


def joined_numbers(column: pa.Array) -> np.ndarray:
    """The word numbers of all texts of a batch, one text after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, lower-cased (A-Z); END counts once per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(lower_words(text))
            counts[END] += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts = map_batches(docs.select(utf8("text")), run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counts.filter("n > 0"), "word-counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_end = F.col("word") == F.lit(END)
    table = counts.filter(is_end | (F.col("n") >= COMMON_SHARE * total[0])).sort(is_end.desc(), F.desc("n"), "word").toArrow()
    words, n = table["word"].to_pylist() or [END], table["n"].to_pylist() or [0]
    own = 1 + sum(x >= UNIT_SHARE * total[0] for x in n[1:])
    units = [*range(ENDINGS + own), *map(ending, words[own:])]
    numbers = Numbers((w, ENDINGS + i) for i, w in enumerate(words))
    return Vocabulary(*total, numbers, np.array([0] * ENDINGS + n), np.array(units, np.int32), COMMON_SHARE * total[0] > MIN_COUNT)


def neighbour_counts(sequences: DataFrame, units: np.ndarray, classes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each unit, how often each class follows it and how often each class comes before it.

    ``units`` has the unit of each word number, ``classes`` the class of each word number.
    Each task sends its counts in blocks of CELLS, packed, since single counts would be
    many more rows than the tasks have texts.
    """
    n_units = int(units.max()) + 1
    shared = sequences.sparkSession.sparkContext.broadcast((units, classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (units, classes), counts = shared.value, np.zeros((2, n_units * width), np.int64)
        starts = units.astype(np.int64) * width
        for batch in batches:
            seq = joined_numbers(batch.column(0))
            start, label = starts[seq], classes[seq]
            counts[0] += np.bincount(start[:-1] + label[1:], minlength=n_units * width)
            counts[1] += np.bincount(start[1:] + label[:-1], minlength=n_units * width)
            # Where two texts meet, END follows END; that is no pair.
            counts[:, starts[ENDINGS] + classes[ENDINGS]] -= max(batch.num_rows - 1, 0)
        counts = counts.ravel()
        at = np.flatnonzero(counts)
        blocks, first = np.unique(at // CELLS, return_index=True)
        cells, n = (np.split(x, first[1:]) if len(at) else [] for x in ((at % CELLS).astype(np.uint16), counts[at]))
        packed = [pa.array([x.tobytes() for x in part], pa.binary()) for part in (cells, n)]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *packed], ["block", "cells", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: defaultdict[int, np.ndarray] = defaultdict(lambda: np.zeros(CELLS, np.int64))
        for batch in batches:
            for block, cells, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[block][np.frombuffer(cells, np.uint16)] += np.frombuffer(n, np.int64)
        columns = [pa.array(totals.keys(), pa.int64()), pa.array([x.tobytes() for x in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "n"])

    packed = map_batches(sequences.select("numbers"), run, "block long, cells binary, n binary")
    table = map_batches(packed.repartition("block"), add_up, "block long, n binary").toArrow()
    size = 2 * n_units * width
    counts = np.zeros((-(-size // CELLS), CELLS))
    for block, n in zip(table["block"].to_pylist(), table["n"].to_pylist(), strict=True):
        counts[block] = np.frombuffer(n, np.int64)
    after, before = counts.ravel()[:size].reshape(2, n_units, width)
    return after, before


def class_pairs(classes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How often each class follows each class."""
    pairs = np.zeros((after.shape[1], after.shape[1]))
    np.add.at(pairs, classes, after)
    return pairs


def count_class_pairs(sequences: DataFrame, classes: np.ndarray, width: int) -> np.ndarray:
    """The same, counted from the corpus; ``classes`` has the class of each word number."""
    after, _ = neighbour_counts(sequences, classes, classes, width)
    return np.pad(after, ((0, width - len(after)), (0, 0)))


def best_classes(present: np.ndarray, after: np.ndarray, before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each word, the class that makes its neighbours most likely.

    A word supports its present class with its own counts, so that class is judged
    without them. Class 0 is that of END and takes no words.
    """
    width = len(pairs)
    # log P(next class | class) and log P(class | previous class) P(word | class), per candidate class
    ahead = np.log(pairs + 0.1) - np.log(pairs.sum(axis=1) + 0.1 * width)[:, None]
    back = np.log(pairs + 0.1).T - np.log(pairs.sum(axis=0) + 0.1 * width)[:, None]
    gain = after @ ahead.T + before @ back.T
    own = np.zeros(len(present))
    for mine, table in ((after, pairs), (before, pairs.T)):
        rest = np.maximum(table[present] - mine, 0)
        own += (mine * (np.log(rest + 0.1) - np.log(rest.sum(axis=1) + 0.1 * width)[:, None])).sum(axis=1)
    gain[np.arange(len(present)), present] = own
    return 1 + gain[:, 1:].argmax(axis=1)


def settle_classes(sequences: DataFrame, units: np.ndarray, n_classes: int, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units by exchange clustering, and how often each class follows each.

    The moves of a pass are made together, from the same counts, so that one pass over the
    corpus serves them all. Early passes move half of the units, so that like words do not swap.
    """
    classes = np.random.default_rng(8).integers(1, n_classes, int(units.max()) + 1)
    classes[ENDINGS] = 0  # texts begin and end in a class of their own
    others = np.delete(np.arange(len(classes)), ENDINGS)
    for step in range(passes):
        after, before = neighbour_counts(sequences, units, classes[units], n_classes)
        part = others if step >= passes // 2 else others[(others + step) % 2 == 0]
        pairs = class_pairs(classes, after)
        classes[part] = best_classes(classes[part], after[part], before[part], pairs)
    return classes, count_class_pairs(sequences, classes[units], n_classes)


def place_words(sequences: DataFrame, vocab: Vocabulary, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """(word, class) of every word that has no unit of its own and occurs MIN_COUNT times or more."""
    shared = sequences.sparkSession.sparkContext.broadcast((vocab, classes, pairs))
    width = len(pairs)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, classes, _ = shared.value
        wanted = (vocab.units < ENDINGS) & (vocab.counts >= MIN_COUNT)
        wanted[:ENDINGS] = vocab.places_others
        words, names = pa.array(vocab.common.keys(), pa.binary()), ["word", "place", "n"]
        for batch in batches:
            numbers = joined_numbers(batch.column("numbers"))
            path = classes[vocab.units[numbers]]
            here = np.flatnonzero(wanted[numbers])
            place = path[here + 1] * width + path[here - 1]
            known = numbers[here] >= ENDINGS
            at, n = np.unique((numbers[here][known] - ENDINGS) * width**2 + place[known], return_counts=True)
            yield pa.RecordBatch.from_arrays([words.take(pa.array(at // width**2)), pa.array(at % width**2), pa.array(n)], names)
            others = pa.table({"word": batch.column("others").flatten(), "place": place[~known]})
            counted = others.group_by(["word", "place"]).aggregate([([], "count_all")])
            yield from counted.select(["word", "place", "count_all"]).rename_columns(names).to_batches()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, classes, pairs = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                seen = part.column(1)
                row = np.repeat(np.arange(len(part)), np.diff(seen.offsets.to_numpy()))
                place, n = (x.to_numpy() for x in seen.flatten().flatten())
                after, before = np.zeros((2, len(part), width))
                np.add.at(after, (row, place // width), n)
                np.add.at(before, (row, place % width), n)
                present = classes[[ending(w) for w in part.column(0).to_pylist()]]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(best_classes(present, after, before, pairs))], ["word", "class"])

    # One shuffle by word serves both groupings; no word here is frequent enough to be a hot key.
    seen = map_batches(sequences, neighbours, "word binary, place long, n long").repartition("word")
    seen = seen.groupBy("word", "place").agg(F.sum("n").alias("n"))
    by_word = seen.groupBy("word").agg(F.collect_list(F.struct("place", "n")).alias("seen"), F.sum("n").alias("n"))
    return map_batches(by_word.filter(F.col("n") >= MIN_COUNT).select("word", "seen"), choose, "word binary, class long")


def fit_class_model(docs: DataFrame, n_classes: int = 64, passes: int = 8) -> ClassModel:
    """The model of the texts in ``docs``."""
    counts = count_words(docs)
    vocab = vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found, others = [], []
                for text in batch.column(0).slice(at, 1000).to_pylist():
                    words = lower_words(text)
                    found.append(shared.value.sequence(words))
                    others.append([words[i] for i in np.flatnonzero(found[-1][1:-1] < ENDINGS).tolist()] if shared.value.places_others else [])
                # Packed, as every pass over the corpus reads them all.
                columns = [pa.array([x.tobytes() for x in found], pa.binary()), pa.array(others, pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["numbers", "others"])

    sequences = stored(map_batches(docs.select(utf8("text")), encode, "numbers binary, others array<binary>"), "word-numbers")
    unit_classes, pairs = settle_classes(sequences, vocab.units, n_classes, passes)
    words = stored(counts.join(place_words(sequences, vocab, unit_classes, pairs), "word", "left"), "word-classes")

    classes = unit_classes[vocab.units]
    placed = words.filter(F.col("class").isNotNull() & (F.col("n") >= COMMON_SHARE * vocab.tokens)).select("word", "class").toArrow()
    classes[[vocab.common[w] for w in placed["word"].to_pylist()]] = placed["class"].to_numpy()
    # Transitions count words that are not looked up in memory under the class of their ending.
    pairs = count_class_pairs(sequences, classes, n_classes)
    transitions = np.log10((pairs + ADD) / (pairs + ADD).sum(axis=1, keepdims=True))

    sizes = np.zeros((2, n_classes))
    own = vocab.units >= ENDINGS
    own[:ENDINGS] = False
    np.add.at(sizes, (0, classes[own]), vocab.counts[own])
    np.add.at(sizes, (1, classes[own]), 1)
    others = words.filter((F.col("n") < UNIT_SHARE * vocab.tokens) & (F.col("word") != F.lit(END)))
    by_ending = F.when(F.col("class").isNull(), F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS)
    for label, unit, n, distinct in others.groupBy("class", by_ending).agg(F.sum("n"), F.count("*")).collect():
        sizes[:, unit_classes[unit] if label is None else label] += n, distinct
    return ClassModel(vocab, classes, transitions, np.log10(sizes[0] + ADD * (sizes[1] + 1)), words)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity.

    Tokens are the words of the text and one END. n_known counts those seen in training.
    base_score is the log10 probability under smoothed word frequencies alone, score that
    under the class model; perplexity is per token. A null text counts as empty.

    Common words are looked up in memory; the others are joined to the table of words, and
    the transitions beside them are added once their classes are known. Rows are told
    apart by their place in the input, so a repeated doc_id does no harm.
    """
    vocab = model.vocabulary
    shared = docs.sparkSession.sparkContext.broadcast((vocab, model.classes, model.transitions, model.emission_base))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, classes, transitions, base = shared.value
        classes, emission = classes.astype(np.int32), np.log10(vocab.counts + ADD)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for text in part.column(1).to_pylist():
                    words = lower_words(text)
                    numbers = vocab.sequence(words)
                    path = classes[numbers]
                    here = np.flatnonzero(numbers < ENDINGS)
                    rare: dict[bytes, int] = {}
                    places = np.array([rare.setdefault(words[i], len(rare)) for i in (here - 1).tolist()], np.int32)
                    endings = np.zeros(len(rare), np.int32)
                    endings[places] = path[here]
                    path[here] = -1 - places
                    one, two, token = path[:-1], path[1:], numbers[1:]
                    known, open_ = token >= ENDINGS, (one < 0) | (two < 0)
                    score = transitions[one[~open_], two[~open_]].sum() - base[two[known]].sum()
                    rows.append((len(token), int((vocab.counts[token] > 0).sum()), emission[token[known]].sum(), score, one[open_], two[open_], list(rare), endings))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    def add_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, transitions, base = shared.value
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                one, two, classes = (batch.column(c)[i].values.to_numpy() for c in ("one", "two", "endings"))
                place, n, label = (x.to_numpy() for x in batch.column("found")[i].values.flatten())
                counts, classes = np.zeros(len(place)), classes.copy()
                counts[place] = n
                classes[place[label >= 0]] = label[label >= 0]
                rare = -1 - two[two < 0]
                one, two = (np.where(x < 0, classes[np.maximum(-1 - x, 0)], x) for x in (one, two))
                score = transitions[one, two].sum() - base[classes[rare]].sum()
                rows.append((int((counts[rare] > 0).sum()), np.log10(counts[rare] + ADD).sum(), score))
            columns = map(pa.array, zip(*rows, strict=True), (pa.int64(), pa.float64(), pa.float64())) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_rare", "rare_emitted", "rare_path"])

    names = ["doc_id", "n_tokens", "n_common", "emitted", "path", "one", "two", "rare", "endings"]
    codes = pa.list_(pa.int32())
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), codes, codes, pa.list_(pa.binary()), codes]
    schema = "doc_id long, n_tokens long, n_common long, emitted double, path double, one array<int>, two array<int>, rare array<binary>, endings array<int>"
    rows = map_batches(docs.select(F.col("doc_id").cast("long"), utf8("text")), look_up, schema)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    seen = model.words.filter((F.col("n") < COMMON_SHARE * vocab.tokens) & (F.col("word") != F.lit(END)))
    found = (
        rows.select("row", F.posexplode("rare").alias("place", "word"))
        .join(seen, "word", "left")
        .groupBy("row")
        .agg(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", F.lit(-1)).alias("class"))).alias("found"))
    )
    rare = map_batches(rows.select("row", "one", "two", "endings").join(found, "row"), add_rare, "row long, n_rare long, rare_emitted double, rare_path double")
    emitted = F.col("emitted") + F.coalesce("rare_emitted", F.lit(0.0))
    score = F.col("path") + F.coalesce("rare_path", F.lit(0.0)) + emitted
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (emitted - F.col("n_tokens") * log10(vocab.tokens + ADD * (vocab.words + 1))).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )
