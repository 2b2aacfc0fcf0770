"""A Merkle manifest of a dataset: one digest for each row, each source and the whole.

Digests of consecutive rows are hashed together level by level, so a row can be checked
against the digest of the whole with the few digests beside its path, without reading
other rows.

A node's siblings lie at fixed distances in the order of its source. Window functions
fetch them for LEVELS levels at a time, within blocks of FANOUT ** LEVELS rows; the first
row of each run then hashes its parent, and the first row of a block goes on to the next
pass. However large a source is, no task holds more than single blocks of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.numbering import number_rows
from .corpus import stored

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT**LEVELS
ADDED = ("subroot", "root", "proof")


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the UTF-8 length and value of each column; null differs from empty text."""

    def part(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def beside_path(proof: Column) -> Column:
    """All digests of a proof as one text, level by level and left to right."""
    return F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), "")


def hash_block(nodes: DataFrame) -> DataFrame:
    """Hash LEVELS levels of each block: ``path`` has the digests beside a node's path, and the
    ``digest`` of a block's first node becomes that of the whole block."""
    nodes = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    order = Window.partitionBy("tree", "block").orderBy("place")
    kept = nodes.columns
    for level in range(LEVELS):
        step = FANOUT**level
        slot = F.expr(f"place div {step}") % FANOUT
        hashed = (F.col("place") % step == 0) & (F.col("size") > step)

        def node(distance: int, exists: Column) -> Column:
            value = F.lag("digest", -distance * step).over(order)
            return F.coalesce(F.when(exists, value), F.lit(""))

        left = F.concat(*(node(-d, slot >= d) for d in range(FANOUT - 1, 0, -1)))
        right = F.concat(*(node(d, (slot < FANOUT - d) & (F.col("place") + d * step < F.col("size"))) for d in range(1, FANOUT)))
        nodes = nodes.select("*", F.when(hashed, F.struct(left.alias("left"), right.alias("right"))).alias(f"beside{level}"))
        parent = F.sha2(F.concat("digest", f"beside{level}.right"), 256)
        nodes = nodes.withColumn("digest", F.when(hashed & (slot == 0), parent).otherwise(F.col("digest")))
    # A node's ancestor at each level is the nearest earlier row that took part in it.
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = [F.last(f"beside{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    return nodes.select(*kept, F.filter(F.array(*levels), lambda x: x.isNotNull()).alias("path"))


def climb(nodes: DataFrame, largest: int) -> DataFrame:
    """The ``root`` of each node's tree and the ``path`` to it; ``largest`` is the size of the largest tree."""
    kept = [c for c in nodes.columns if c not in ("size", "digest")]
    if largest <= 1:
        empty = F.expr("cast(array() as array<struct<left:string,right:string>>)")
        return nodes.select(*kept, F.col("digest").alias("root"), empty.alias("path"))
    hashed = hash_block(nodes)
    firsts = hashed.filter(F.col("place") % BLOCK == 0)
    blocks = firsts.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "digest")
    above = climb(stored(blocks, "merkle-blocks"), -(-largest // BLOCK))
    above = above.select("tree", F.col("place").alias("block"), "root", F.col("path").alias("above"))
    return hashed.join(above, ["tree", "block"]).select(*kept, "root", F.concat("path", "above").alias("path"))


def merkle_manifest(leaves: DataFrame, source: str = "source", order: str = "doc_id") -> DataFrame:
    """``leaves`` with the subroot of their source, the root of all, and a proof.

    ``leaves`` has a digest for each row in ``leaf`` (see :func:`row_digest`); select the
    columns to keep beforehand. Within a source, rows follow ``order``, then their digest, so
    repeated rows give the same roots in any input order. Null is a source like any other and
    comes first. A source of one row has that row's digest as its subroot. ``proof`` has, from
    the leaf up, the digests ``left`` and ``right`` of the path at each level, joined to text.
    Columns named like the added ones are replaced; an empty table gives an empty manifest.
    """
    leaves = leaves.drop(*ADDED)
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(source).alias("source"), F.col(order).alias("order"), F.col("leaf").alias("digest"))
    rows = stored(rows, "merkle-leaves")
    sources = number_rows(rows.groupBy("source").agg(F.count("*").alias("size")), [], ["source"], "tree")
    sources = stored(sources, "merkle-sources")
    count, largest = sources.agg(F.count("*"), F.max("size")).first()

    placed = number_rows(rows, ["source"], ["order", "digest"], "place").alias("r")
    same = F.col("r.source").eqNullSafe(F.col("s.source"))
    nodes = placed.join(sources.alias("s"), same).select("row", "tree", "size", "place", "digest")
    subroots = climb(nodes, largest or 0)

    firsts = subroots.filter("place = 0").select(F.lit(0).alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("place"), F.col("root").alias("digest"))
    top = climb(stored(firsts, "merkle-subroots"), count)
    top = top.select(F.col("place").alias("tree"), F.col("root").alias("all"), F.col("path").alias("above"))
    return subroots.join(top, "tree").select("row.*", F.col("root").alias("subroot"), F.col("all").alias("root"), F.concat("path", "above").alias("proof"))
