"""Merkle manifests against a plain computation of the whole tree."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from logrewind.llm import jobs, merkle


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root, and for each leaf the sibling digests from the bottom up."""
    level, places, beside = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, place in enumerate(places):
            run = level[place - place % 3 : place - place % 3 + 3]
            beside[i].append("".join(run[: place % 3] + run[place % 3 + 1 :]))
        level = [h("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
        places = [place // 3 for place in places]
    return level[0], beside


def digest(*values):
    return h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def expected(rows):
    """Rows start with an id and a source."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r[0], digest(*r)) for r in rows if r[1] == source) for source in sources]
    trees = [tree([leaf for _, leaf in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    return [
        (i, leaf, subroot, root, "".join(below[k] + over))
        for group, (subroot, below), over in zip(groups, trees, above, strict=True)
        for k, (i, leaf) in enumerate(group)
    ]


@pytest.mark.parametrize("sizes", [[2300, 1, 3, 4, 28, 729, 730], [5], [1]])
def test_equals_a_plain_tree(spark, sizes):
    names = [None, "", "é", "b", "a", "zz", "\U0001f600", "￿"]
    rows = [(1000 * k + i, names[k], None if i % 9 == 0 else f"text\n{i}") for k, n in enumerate(sizes) for i in range(n)]
    rows += rows[:1]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"row": F.lit(1), "tree": F.lit(2), "root": F.lit(3)})
    proved = merkle.merkle_manifest(docs.withColumn("leaf", merkle.row_digest("doc_id", "source", "text")))
    assert proved.columns == ["doc_id", "source", "text", "row", "tree", "leaf", "subroot", "root", "proof"]
    found = proved.select("doc_id", "leaf", "subroot", "root", merkle.beside_path(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected(rows))
    assert all(r.folded == r.root for r in found)


def test_finds_changed_rows(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "'s' as source", "concat('a\n', id) as text")
    after = F.when(F.col("doc_id") % 7 == 0, merkle.row_digest("doc_id", F.replace("text", F.lit("\n")))).otherwise(F.col("leaf"))
    proved = merkle.merkle_manifest(docs.withColumn("leaf", merkle.row_digest("doc_id", "text")).withColumn("after", after))
    changed = proved.filter(merkle.fold(F.col("after"), F.col("proof")) != F.col("root"))
    assert sorted(r.doc_id for r in changed.collect()) == list(range(0, 50, 7))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.merkle_manifest(docs).count() == 0


def test_job_finds_lost_line_ends(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "source", "lang", "n_chars", "text").collect()]
    found = jobs.sign_documents(spark, f"{data_root}/odd").collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == sorted((*x[:4], h(x[4])) for x in expected(rows))
    changed = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 2 == 0 and "\n" in (r[4] or "")}
    assert changed and {r.doc_id for r in found if not r.verified} == changed
    assert all(r.verified == (r.folded_root == r.root) for r in found)
