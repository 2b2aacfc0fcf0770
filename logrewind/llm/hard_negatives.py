"""Hard negatives: for an anchor and a like vector, unlike vectors that score nearly as high.

Anchors and candidates are cut into blocks, and each pair of blocks is one unit of work
of bounded size. A unit multiplies its blocks as integer matrices and keeps the best few
candidates of each anchor; Spark merges those of all units. The first round finds the
positives, whose scores set the windows in which the second round looks for negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..shipping import ship_package
from .corpus import stored

ANCHORS, CANDIDATES = 1024, 4096  # rows of a block, about
SMALL = 32  # matrices with a side up to this are multiplied directly
NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion: seven half-size products
    instead of eight. Like sums of long integers, results are exact modulo 2 ** 64."""
    rows, inner, columns = a.shape[0], *b.shape
    if min(rows, inner, columns) <= SMALL:
        return multiply_small(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[:rows, :columns]


def multiply_small(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Multiply as floating-point numbers where these hold every sum exactly."""

    def largest(x: np.ndarray) -> int:
        return max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))

    if largest(a) * largest(b) * len(b) < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``n`` highest scores, of equal ones the first. NONE is no score; ``scores`` is used up."""
    every, found = np.arange(len(scores)), [(np.empty(0, int), np.empty(0, int))]
    for _ in range(min(n, scores.shape[1])):
        columns = scores.argmax(axis=1)
        some = scores[every, columns] != NONE
        found.append((every[some], columns[some]))
        scores[every, columns] = NONE
    rows, columns = map(np.concatenate, zip(*found))
    return rows, columns


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, short ones filled up with zeros."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(lists), width), np.int64)
    filled[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return filled


def table(names: tuple[str, ...], found: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


class Unit:
    """A block of anchors and one of candidates, each by id."""

    def __init__(self, anchors: pa.Table, candidates: pa.Table):
        self.anchors, candidates = anchors.sort_by("anchor_id"), candidates.sort_by("vec_id")
        self.anchor_ids, self.ids = (t.to_numpy() for t in (self.anchors["anchor_id"], candidates["vec_id"]))
        labels = np.concatenate([self.anchors["anchor_label"].to_numpy(), candidates["label"].to_numpy()])
        labels = np.unique(labels, return_inverse=True)[1]
        self.anchor_labels, self.labels = np.split(labels, [len(self.anchor_ids)])
        lists = self.anchors["anchor_vector"], candidates["vector"]
        width = max(max(x.combine_chunks().value_lengths().to_pylist(), default=0) for x in lists)
        self.left, self.right = (matrix(x, width) for x in lists)

    def positives(self, n: int) -> pa.Table:
        """The best candidates with each anchor's label."""
        found = []
        for label in np.unique(self.anchor_labels):
            rows, columns = np.flatnonzero(self.anchor_labels == label), np.flatnonzero(self.labels == label)
            scores = multiply(self.left[rows], self.right[columns].T)
            left = np.where(self.anchor_ids[rows][:, None] == self.ids[columns], NONE, scores)
            i, j = best(left, n)
            found.append((self.anchor_ids[rows[i]], self.ids[columns[j]], scores[i, j]))
        return table(("anchor_id", "positive_id", "positive_score"), found)

    def negatives(self, n: int, low: int, high: int) -> pa.Table:
        """The best candidates of other labels within the window of each positive."""
        scores = multiply(self.left, self.right.T)
        other = self.anchor_labels[:, None] != self.labels
        lengths = self.anchors["positive_ids"].combine_chunks().value_lengths().to_numpy()
        most = lengths.max(initial=0)
        ids, tops = (matrix(self.anchors[c], most) for c in ("positive_ids", "positive_scores"))
        found = []
        for k in range(most):
            rows = np.flatnonzero(lengths > k)
            mine, top = scores[rows], tops[rows, k][:, None]
            inside = other[rows] & (low * top <= 100 * mine) & (100 * mine <= high * top)
            i, j = best(np.where(inside, mine, NONE), n)
            found.append((self.anchor_ids[rows[i]], ids[rows[i], k], tops[rows[i], k], self.ids[j], mine[i, j]))
        return table(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), found)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the components times ``scale``, rounded down, of rows in which none is missing."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(numbers, lambda x: F.floor(x * scale))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = F.min(F.struct("label", whole.alias("vector"))).alias("one")
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "one.label", "one.vector")


def units(anchors: DataFrame, vectors: DataFrame, grid: tuple[int, int]):
    """Each block of anchors beside each block of candidates."""

    def block(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    a = anchors.select("*", block("anchor_id", grid[0]).alias("row")).select("*", every(grid[1]).alias("column"))
    v = vectors.select("*", block("vec_id", grid[1]).alias("column")).select("*", every(grid[0]).alias("row"))
    return a.groupBy("row", "column").cogroup(v.groupBy("row", "column"))


def keep_best(found: DataFrame, keys: tuple[str, ...], score: str, vec_id: str, n: int) -> DataFrame:
    """The ``n`` best rows for each key with their rank; Spark drops others before the shuffle too."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows with its label, the ``negatives``
    best rows with other labels that score ``low`` to ``high`` percent of the positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id. A score is
    the inner product of the components times ``scale``, rounded down. Ties go to the smaller
    vec_id. Rows with a null id, label, vector or component, or one that is not finite, take no
    part; of rows that share a vec_id only the least by label and vector does. A short vector
    counts as filled up with zeros. Anchors without positives or negatives return no rows.
    """
    ship_package(vectors.sparkSession)
    vectors = stored(usable_vectors(vectors, scale), "whole-vectors")
    anchors = vectors.filter(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"))
    grid = -(-max(anchors.count(), 1) // ANCHORS), -(-max(vectors.count(), 1) // CANDIDATES)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        return Unit(left, right).positives(positives)

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        return Unit(left, right).negatives(negatives, low, high)

    schema = "anchor_id long, positive_id long, positive_score long"
    like = units(anchors, vectors, grid).applyInArrow(find_positives, schema)
    like = keep_best(like, ("anchor_id",), "positive_score", "positive_id", positives)
    in_order = F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score")))
    like = like.groupBy("anchor_id").agg(in_order.alias("all"))
    like = like.select("anchor_id", F.col("all.positive_id").alias("positive_ids"), F.col("all.positive_score").alias("positive_scores"))
    anchors = stored(anchors.join(like, "anchor_id"), "anchors")

    schema += ", negative_id long, negative_score long"
    unlike = units(anchors, vectors, grid).applyInArrow(find_negatives, schema)
    unlike = keep_best(unlike, ("anchor_id", "positive_id", "positive_score"), "negative_score", "negative_id", negatives)
    return unlike.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
