"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles. Two collections of small keys
are computed per document, each key over a few minhashes; a hash table is
addressed by one key from either collection. 16 + 16 keys thus serve 256 tables
for the minhash work of 32. Two documents with similarity 0.8 miss every table
with a chance of about 2 in 100,000.

Candidates are confirmed on their full shingle sets. Groups of copies are never
expanded into pairs: documents with equal sets share one representative, and in
each round a representative is compared with a single hub from its tables.
Linked documents merge and need no more comparison. Once a round links few documents,
what is left is compared with the rest of its tables through the rarest shingles of each set,
an exact filter: two sets that are similar enough always share one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .corpus import lower_word_hashes, map_batches, sorted_distinct, stored, utf8, window_hashes

KEYS = 16  # keys in either collection
ROWS = 3  # minhashes in a key
WORDS = 8  # 64-bit words of a parity bitmap


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct shingles; a text shorter than one shingle is a single one."""
    hashes = lower_word_hashes(text)
    return sorted_distinct(window_hashes(hashes, min(width, len(hashes)) or 1))


def minhash_keys(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Both collections of keys, one after the other, from a non-empty set."""
    least = np.full(len(multipliers), np.iinfo(np.uint32).max)
    upper = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(upper), 256):
        least = np.minimum(least, (multipliers[:, None] * upper[at : at + 256]).min(axis=1))
    return window_hashes(least.astype(np.uint64), ROWS)[::ROWS]


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, and its minhash keys (both null when empty)."""
    multipliers = np.random.default_rng(20).integers(0, 2**32, 2 * KEYS * ROWS, np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, width)
                counts.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                keys.append(minhash_keys(found, multipliers).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), utf8("text")), run, "doc_id long, n_shingles long, digest binary, keys array<long>"
    )


def parities(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash slot: whether an odd number of the shingles falls in it.

    Two sets differ in at least as many shingles as their bitmaps differ in bits.
    """
    slots = np.bincount((shingles & np.uint64(64 * WORDS - 1)).astype(np.int64), minlength=64 * WORDS)
    return np.packbits(slots & 1).view(np.int64)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """node (the doc_id), n (the size of its shingle set), the whole set, and the parity bitmap of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(t, width) for t in part.column(1).to_pylist()]
                columns = [pa.array(x, pa.list_(pa.int64())) for x in ([s.view(np.int64) for s in sets], [parities(s) for s in sets])]
                counts = pa.array(map(len, sets), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts, *columns], ["node", "n", "shingles", "bits"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), utf8("text")), run, "node long, n long, shingles array<long>, bits array<long>")


def tables(nodes: DataFrame) -> DataFrame:
    """(bucket, node) for each table entry that at least two nodes share.

    A table entry needs both of its keys to be shared, so keys that only one
    node has are dropped before the keys are paired.
    """
    keys = nodes.select("node", F.posexplode("keys").alias("i", "key"))
    shared = keys.groupBy("i", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    mine = keys.join(shared, ["i", "key"]).groupBy("node").agg(F.collect_set(F.struct("i", "key")).alias("k"))
    first = F.filter("k", lambda x: x["i"] < KEYS)
    second = F.filter("k", lambda x: x["i"] >= KEYS)
    paired = F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a["i"], a["key"], b["i"], b["key"]))))
    entries = stored(mine.select("node", F.explode(paired).alias("bucket")), "band-entries")
    full = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return entries.join(full, "bucket")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, other) whose full sets are at least ``percent`` similar."""
    sets = sets.select("node", "shingles")
    both = pairs.join(sets, "node").join(sets.select(F.col("node").alias("other"), F.col("shingles").alias("theirs")), "other")
    common = F.size(F.array_intersect("shingles", "theirs"))
    union = F.size("shingles") + F.size("theirs") - common
    return both.filter(100 * common >= percent * union).select("node", "other")


def may_link(percent: int) -> Column:
    """Whether sets of ``n`` and ``other_n`` shingles can be similar enough, judged by their parity bitmaps."""
    differ = reduce(add, (F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(WORDS)))
    return differ * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("other_n"))


def hub_pairs(entries: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, turn: int) -> DataFrame:
    """For each node whose tables hold other groups, one node of another group to compare with.

    Each table entry offers one node, the first in an order that changes with ``turn``;
    of those that can be similar enough, the one offered most often is likely the most similar.
    """
    now = entries.join(labels, "node")
    order = F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), F.col("node").alias("other"), F.col("label").alias("other_label"))
    hubs = now.groupBy("bucket").agg(F.min(order).alias("hub"), F.min("label").alias("a"), F.max("label").alias("z")).filter("a < z")
    sizes = sets.select("node", "n", "bits")
    return (
        now.join(hubs, "bucket")
        .filter(F.col("label") != F.col("hub.other_label"))
        .groupBy("node", "label", "hub.other", "hub.other_label")
        .agg(F.count("*").alias("offers"))
        .join(sizes, "node")
        .join(sizes.toDF("other", "other_n", "other_bits"), "other")
        .filter(may_link(percent))
        .groupBy("node", "label")
        .agg(F.max(F.struct("offers", "other", "other_label")).alias("best"))
        .select("node", "label", "best.other", "best.other_label")
    )


def rare_shingle_pairs(entries: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from different groups that share a table and one of the rarest shingles.

    Shingles are ranked from rare to common, rare meaning in few of the sets whose
    tables still hold several groups. Two sets of n and m shingles that are similar enough
    have percent * (n + m) / (100 + percent) in common, so that many must be left from the
    rank of the first common one on in either set (``left``). For the smaller of the two this is at
    least 2 * percent * n / (100 + percent), which few of its shingles satisfy, so the join takes
    only those on its side. Per shingle, the nodes of its largest group are paired with the
    others only. Pairs whose parity bitmaps prove that the sets differ in too many shingles are
    left out by the join itself.
    """
    now = entries.join(labels, "node")
    mixed = now.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("z")).filter("a < z").select("bucket")
    near = now.join(mixed, "bucket").select("node", "label").distinct().join(sets.select("node", "n", "shingles"), "node")
    each = stored(near.select("node", "label", "n", F.explode("shingles").alias("shingle")), "near-shingles")
    shared = each.groupBy("shingle").agg(F.count("*").alias("df")).filter("df > 1")
    common_first = Window.partitionBy("node").orderBy(F.desc("df"), F.desc("shingle"))
    ranked = each.join(shared, "shingle").withColumn("left", F.row_number().over(common_first)).drop("df")
    rare = ranked.filter(100 * F.col("left") >= percent * F.col("n"))
    rare = stored(rare.join(sets.select("node", "bits"), "node"), "rare-shingles")
    largest = rare.groupBy("shingle", "label").agg(F.count("*").alias("size")).groupBy("shingle")
    largest = largest.agg(F.max(F.struct("size", "label")).alias("most"), F.count("*").alias("groups")).filter("groups > 1")
    mine = rare.join(largest, "shingle").filter("label != most.label").select(*rare.columns)
    theirs = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "label", "left", "bits")))

    def leaves_enough(left: str, n: str) -> Column:
        return F.col(left) * (100 + percent) >= 2 * percent * F.col(n)

    smaller = mine.filter(leaves_enough("left", "n")).join(theirs, "shingle").filter("n <= other_n")
    larger = mine.join(theirs.filter(leaves_enough("other_left", "other_n")), "shingle").filter("n > other_n")
    return (
        smaller.unionByName(larger)
        .filter("label != other_label")
        .filter(F.least("left", "other_left") * (100 + percent) >= percent * (F.col("n") + F.col("other_n")))
        .filter(may_link(percent))
        .select(F.greatest("node", "other_node").alias("node"), F.least("node", "other_node").alias("other"))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b) that is not the smallest of its component.

    Alternates two steps until each node has one link, to its component's smallest node:
    nodes link first their larger, then their smaller neighbours to the smallest they know.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    while True:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.filter("up > 1 or up = 1 and down = 1").isEmpty():
            return edges.toDF("node", "component")
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stored(smaller.filter("a != b").distinct(), "edges")


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, label) after joining the groups that ``links`` (label, other_label) connect."""
    groups = components(links.toDF("a", "b")).toDF("label", "component")
    return stored(labels.join(groups, "label", "left").select("node", F.coalesce("component", "label").alias("label")), "labels")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``docs`` needs doc_id and text. Words are lower-cased (A-Z); the set holds
    the distinct shingles of ``width`` words, or the whole sequence when there
    are fewer. Documents link when 100 * intersection >= percent * union, and
    component_id is the smallest doc_id reachable over links, itself included.
    Texts without words have an empty set and link with nothing. Rows with the
    same doc_id count as one document. A row without doc_id is never linked: its
    component_id is null and it is kept. Other columns are ignored.
    """
    marks = stored(signatures(docs, width), "signatures")
    known = marks.filter("digest is not null and doc_id is not null")
    same = stored(known.groupBy("digest").agg(F.min("doc_id").alias("node")), "equal-sets")
    nodes = known.withColumnRenamed("doc_id", "node").join(same, ["digest", "node"], "left_semi")
    entries = stored(tables(nodes), "bands")
    labels = stored(entries.select("node").distinct().withColumn("label", F.col("node")), "labels")
    texts = docs.join(labels.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = stored(shingle_sets(texts, width), "shingle-sets")
    turn, productive = 0, True
    while productive:
        pairs = stored(hub_pairs(entries, labels, sets, percent, turn), "hub-pairs")
        links = stored(confirmed(pairs, sets, percent).join(pairs, ["node", "other"]), "links")
        labels = merged(labels, links.select("label", "other_label"))
        productive = 50 * links.count() > labels.count()
        turn += 1
    rest = confirmed(stored(rare_shingle_pairs(entries, labels, sets, percent), "rest-pairs"), sets, percent)
    rest = rest.join(labels, "node").join(labels.toDF("other", "other_label"), "other")
    groups = merged(labels, rest.select("label", "other_label")).toDF("node", "component")
    component = F.coalesce("component", "node", "doc_id")
    return (
        marks.join(same, "digest", "left")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    drop = near_duplicates(docs, width, percent).filter("not kept").select("doc_id")
    left = docs.join(drop, "doc_id", "left_anti")
    return left.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(left.filter("doc_id is null")).select(docs.columns)
