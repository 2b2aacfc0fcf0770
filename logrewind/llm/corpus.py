"""Shared pieces of the corpus operators: reading text in Arrow batches, cutting
words, hashing them, and storing intermediate tables.

Words are the runs of characters other than space and U+0009 to U+000D. Text
travels to Python as UTF-8 bytes, where ``bytes.split`` cuts exactly these runs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import run_dir
from ..shipping import ship_package

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
TO_LOWER = bytes.maketrans(UPPER, LOWER)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of earlier ones, and Spark knows the table's real size when it plans joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def utf8(text: str | Column) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def lower_words(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return text.translate(TO_LOWER).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word. Hashing a word takes less time than looking up a remembered hash."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that nearby inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


SPACE = re.compile(rb"[ \t-\r]")
BLOCK = 1 << 18  # bytes hashed at once
BASE = 0xD1342543DE82EF95


@cache
def byte_codes() -> np.ndarray:
    """A random number for each byte; A-Z have those of a-z, white space has 0."""
    codes = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
    codes[list(UPPER)] = codes[list(LOWER)]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


@cache
def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    return np.multiply.accumulate(np.array([1] + [base] * (n - 1), np.uint64))


def lower_word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a text, A-Z counting as lower case.

    A word's hash is the polynomial of its bytes, taken from running sums over the
    text, so no word becomes a Python object. Long texts are cut between words.
    """
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        cut = SPACE.search(text, at + BLOCK)
        end = cut.end() if cut else len(text)
        codes = byte_codes()[np.frombuffer(text, np.uint8, end - at, at)]
        size = 1 << (end - at).bit_length()
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers(BASE, size)[: end - at])])
        inside = np.concatenate([[False], codes != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        found.append(mix((sums[last] - sums[first]) * powers(pow(BASE, -1, 2**64), size)[first]))
        at = end
    return np.concatenate(found)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, in order."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word_hashes[k : k + n]
    return mix(total)
