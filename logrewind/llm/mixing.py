"""Mix sources by temperature: each source's token share is raised to an exponent
below 1, which lifts small sources by repeating their documents.

The exponent is found by bisection. The weights are met by whole passes over a
source, then part of one more: its documents lie in blocks in random order, and the
part ends inside the block in which the token budget runs out. The largest source is
read once, so no document is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .corpus import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_TOKENS = 1_000_000


def shuffled_place(seed: int) -> Column:
    """A document's place in the random order of its source, from 0 to 2 ** 63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def mixing_exponent(sources: DataFrame, max_repeats: float, max_entropy: float) -> float:
    """The smallest exponent from 0 to 1 (the flattest mix) within both limits, by 40 bisections.

    ``max_entropy`` is a share of the entropy of equal weights, so 1.0 sets no limit.
    """
    tokens = F.col("tokens")

    def too_flat(x: Column) -> Column:
        powers = F.transform(tokens, lambda t: F.pow(t, x))
        total = F.aggregate(powers, F.lit(0.0), lambda a, p: a + p)
        entropy = F.aggregate(powers, F.lit(0.0), lambda a, p: a - p / total * F.log(p / total))
        repeats = F.pow(F.array_max(tokens) / F.array_min(tokens), 1 - x)
        return (repeats > max_repeats) | (entropy > max_entropy * F.log(F.size(tokens)) + 1e-9)

    def halve(s: Column, _: Column) -> Column:
        middle = (s["low"] + s["high"]) / 2
        flat = too_flat(middle)
        return F.struct(F.when(flat, middle).otherwise(s["low"]).alias("low"), F.when(flat, s["high"]).otherwise(middle).alias("high"))

    lists = sources.filter("tokens > 0").agg(F.collect_list(F.col("tokens").cast("double")).alias("tokens")).filter(F.size("tokens") > 0)
    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = lists.select(F.when(too_flat(F.lit(0.0)), F.aggregate(F.sequence(F.lit(1), F.lit(40)), start, halve)["high"]).otherwise(0.0)).first()
    return found[0] if found else 1.0


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, max_entropy: float = 1.0, seed: int = 7, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``docs`` with one row per document and pass: pass (from 1), block, block_place,
    repeats (passes over the source, a fraction) and weight (its share of the mix).

    Sorting by pass, block_place and doc_id gives the order to train in. ``docs`` needs
    doc_id, source and text; columns with the names of the added ones are replaced. Null is
    a source like any other; documents without words are part of each whole pass. The plan
    reaches documents as a table of one row per source, and a pass ends within one
    document of its budget.
    """
    docs = docs.drop("pass", "block", "block_place", "repeats", "weight")
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col("source").alias("name"), shuffled_place(seed).alias("place"), tokens.alias("tokens")), "document-tokens")
    sources = stored(sized.groupBy("name").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    exponent = mixing_exponent(sources, max_repeats, max_entropy)
    most, total = sources.agg(F.max("tokens"), F.sum(F.pow("tokens", F.lit(exponent)))).first()
    bits = max(0, min(40, ((most or 0) // block_tokens).bit_length()))
    has_tokens = F.col("tokens") > 0
    plan = sources.select(
        "name",
        F.when(has_tokens, F.pow(F.lit(float(most or 1)) / F.col("tokens"), 1 - exponent)).otherwise(1.0).alias("repeats"),
        F.when(has_tokens, F.pow("tokens", F.lit(exponent)) / (total or 1.0)).otherwise(0.0).alias("weight"),
        "tokens",
    ).withColumn("budget", F.floor((F.col("repeats") % 1) * F.col("tokens")))
    plan = stored(plan.drop("tokens"), "mixing-plan")

    block = F.shiftright("place", 63 - bits) if bits else F.lit(0).cast("long")
    sized = sized.withColumn("block", block)
    by_block = Window.partitionBy("name").orderBy("block")
    blocks = sized.groupBy("name", "block").agg(F.sum("tokens").alias("n")).withColumn("end", F.sum("n").over(by_block))
    last = blocks.alias("b").join(plan.alias("p"), F.expr("b.name <=> p.name and end - n <= budget and end > budget"))
    last = stored(last.select("b.name", "block", (F.col("budget") - F.col("end") + F.col("n")).alias("left")), "last-blocks")
    inside = sized.alias("s").join(last.alias("l"), F.expr("s.name <=> l.name and s.block = l.block"))
    inside = inside.select("s.name", "s.block", "place", "left", F.sum("tokens").over(Window.partitionBy("s.name", "s.block").orderBy("place")).alias("end"))
    cuts = inside.groupBy("name").agg(F.min(F.when(F.col("end") > F.col("left"), F.col("place"))).alias("cut"))
    plan = stored(plan.alias("p").join(cuts.alias("c"), F.expr("p.name <=> c.name"), "left").select("p.*", "cut"), "mixing-cuts")

    passes = F.floor("repeats").cast("int") + F.coalesce(F.col("place") < F.col("cut"), F.lit(False)).cast("int")
    # The input row stays whole in a struct, so its columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("row"), shuffled_place(seed).alias("place"))
    return (
        rows.join(plan, F.col("row.source").eqNullSafe(F.col("name")))
        .select("row", "repeats", "weight", block.alias("block"), F.explode(F.sequence(F.lit(1), passes)).alias("pass"))
        .select("row.*", "repeats", "weight", "block", "pass", F.xxhash64(F.lit(seed), "pass", "row.source", "block").alias("block_place"))
    )
