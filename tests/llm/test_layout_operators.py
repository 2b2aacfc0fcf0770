"""Archives, mixing and sharding on small tables."""

import gzip
import io
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F

from logrewind.llm import jobs, mixing, sharding, warc


def test_archive_round_trip(spark):
    pages = ["<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "<p>a</p>", "x" * 3_000_000, "<p>a</p>"]
    rows = [(10 - i, f"http://example.com/{i} \r\n", p) for i, p in enumerate(pages)]
    index = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(found) == len(pages)
    data = {i: (p or "").encode() for i, _, p in rows}
    for i, payload in data.items():
        first = min(j for j, p in data.items() if p == payload)
        wanted = (len(payload), b32encode(sha1(payload).digest()).decode(), "response" if i == first else "revisit", None if i == first else first)
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].record_type, found[i].refers_to) == wanted
        assert found[i].payload == (payload if i == first else None)
    one = index.first()
    place = one.path.removeprefix("file:")
    with open(place, "rb") as file:
        assert gzip.decompress(file.read()).count(b"WARC/1.1\r\nWARC-Type") >= 1  # the file as a whole is valid gzip


def test_truncated_archive_is_an_error():
    data = warc.record(1, None, b"abc", None)
    assert list(warc.records(iter([data[:50], data[50:] + data]), "x")) == [data, data]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.records(iter([data[:-9]]), "x"))


def test_gzip_stream_cut_between_records_is_an_error():
    data = warc.record(1, None, b"abc", None)
    engine = zlib.compressobj(6, zlib.DEFLATED, warc.GZIP)
    cut = engine.compress(data) + engine.flush(zlib.Z_SYNC_FLUSH)
    whole = cut + engine.compress(data) + engine.flush()
    assert b"".join(warc.inflated(io.BytesIO(whole + gzip.compress(data)))) == data * 3
    assert b"".join(warc.inflated(io.BytesIO(b""))) == b""
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.inflated(io.BytesIO(cut)))


def test_mix_meets_weights_and_keeps_all(make_docs):
    sources = ["big"] * 700 + ["small"] * 250 + [None] * 45 + ["silent"] * 5
    docs = make_docs(["w " * (1 + i % 9) if s != "silent" else None for i, s in enumerate(sources)], source=sources)
    rows = mixing.mix_sources(docs, max_repeats=3.0, block_tokens=200).collect()
    assert {r.doc_id for r in rows} == set(range(1000))
    size, total, repeats = Counter(), Counter(), {}
    for r in rows:
        total[r.source] += len((r.text or "").split())
        size[r.source] += len((r.text or "").split()) if r["pass"] == 1 else 0
        repeats[r.source] = r.repeats
    assert repeats["big"] == 1 and repeats["silent"] == 1 and repeats[None] == pytest.approx(3, abs=1e-6)
    for source in ("big", "small", None):
        assert abs(total[source] - repeats[source] * size[source]) <= 9
    assert max(Counter((r.doc_id, r["pass"]) for r in rows).values()) == 1
    assert mixing.mix_sources(docs.filter("doc_id < 0")).count() == 0


def test_mix_keeps_columns_with_any_names(make_docs):
    names = ["name", "cut", "budget", "place", "tokens", "end", "left", "row", "key"]
    docs = make_docs(["a b", "c"], source=["x", None]).withColumns({name: F.lit(f"my {name}") for name in names})
    mixed = mixing.mix_sources(docs.withColumn("weight", F.lit("old")))
    assert mixed.columns == [*docs.columns, "repeats", "weight", "block", "pass", "block_place"]
    assert all([r[name] for name in names] == [f"my {name}" for name in names] for r in mixed.collect())


@pytest.mark.parametrize(("wanted", "others", "taken"), [(10, 5 * 10**9 - 10, 5 * 10**8), (7, 9, 5), (3, 0, 2), (40, 60, 90)])
def test_draws_follow_the_exact_law_at_every_size(wanted, others, taken):
    rng = np.random.default_rng(5)
    found = Counter(sharding.drawn(rng, wanted, others, taken) for _ in range(20_000))
    chance = 1.0  # of the least number; each other follows from the one before
    least, most = max(0, taken - others), min(wanted, taken)
    chances = [chance]
    for n in range(least, most):
        chance *= (wanted - n) * (taken - n) / ((n + 1) * (others - taken + n + 1))
        chances.append(chance)
    for n, chance in enumerate(chances, least):
        assert found[n] / 20_000 == pytest.approx(chance / sum(chances), abs=0.015)
    assert sum(found[n] for n in range(least, most + 1)) == 20_000


@pytest.mark.parametrize("rows", [0, 5, 1003])
def test_shards_have_exact_sizes(spark, rows):
    docs = spark.range(rows).repartition(7).withColumns({"shard": F.lit("old"), "cell": F.lit(1)})
    found = sharding.shuffle_to_shards(docs, 10, rows_per_task=20).collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(10)]
    assert sorted(r.id for r in found) == list(range(rows))
    assert all(s == list(range(len(s))) for s in slots)
    assert [len(s) for s in slots] == [rows // 10 + (s < rows % 10) for s in range(10)]


def test_matrix_adds_up():
    counts, cells = np.array([5, 0, 17, 40, 8]), np.array([30, 25, 15])
    before = np.concatenate([[0], np.cumsum(counts)])
    matrix = np.array([sharding.rows_per_cell(p, before, cells, 1) for p in range(5)])
    assert (matrix.sum(axis=1) == counts).all() and (matrix.sum(axis=0) == cells).all() and (matrix >= 0).all()


def test_job_moves_whole_documents(spark, tmp_path, monkeypatch):
    texts = [None, "", "é", "a b", "a b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    moved, shuffle = [], sharding.shuffle_to_shards

    def watched(docs, shards):
        moved.append(docs.columns)
        return shuffle(docs, shards)

    monkeypatch.setattr(sharding, "shuffle_to_shards", watched)
    found = {r.doc_id: (r.size, r.text_crc32) for r in jobs.shard_documents(spark, str(tmp_path)).collect()}
    assert moved == [["doc_id", "text"]]
    assert found == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
