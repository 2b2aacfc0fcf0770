"""Jobs checked against a brute-force version or against another job that
must give the same rows: decoding object by object in plain Python, streams
against their batch counterparts, chunked against whole-range replay, and
sketches against exact answers."""

import math
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logrewind.formats.codecs import DecompressError, decompress
from logrewind.formats.javaser import UnpackError, unpack_pairs
from logrewind.operators import manifest as M
from logrewind.plans import archive_jobs as A
from logrewind.plans import replay_jobs as RJ
from logrewind.sources.archive import read_listing
from logrewind.streaming import jobs as SJ


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _b(v):
    return None if v is None else bytes(v)


def _cell(v):
    if v is None or (not isinstance(v, (str, bytes, bytearray, list, tuple)) and pd.isna(v)):
        return None
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _rows(df, cols):
    if not isinstance(df, pd.DataFrame):
        df = df.toPandas()
    return sorted((tuple(_cell(v) for v in r) for r in df[cols].itertuples(index=False)), key=repr)


@pytest.fixture(scope="module")
def decoded(spark, tables):
    """Every manifest object decoded in a plain Python loop: status, raw, pairs."""
    man = M.archive_manifest(read_listing(spark, tables), None, strict=False, extra=("content",)).toPandas()
    out = {}
    for r in man.itertuples(index=False):
        raw = pairs = None
        try:
            raw = decompress(r.codec, _b(r.content) or b"")
            pairs = unpack_pairs(raw)
            status = "ok"
        except DecompressError:
            status = "decompress"
        except UnpackError:
            status = "unpack"
        out[r.object_key] = dict(row=r, status=status, raw=raw, pairs=pairs)
    return out


def test_corrupt_objects(spark, tables, decoded):
    want = [(k, d["row"].topic, d["row"].codec, d["status"]) for k, d in decoded.items() if d["status"] != "ok"]
    got = A.corrupt_objects(spark, tables)
    assert _rows(got, ["object_key", "topic", "codec", "reason"]) == sorted(want, key=repr)


def test_decompress_jobs(spark, tables, decoded):
    def want(topic, codec=None):
        return sorted(
            ((k, len(d["raw"]), d["raw"]) for k, d in decoded.items()
             if d["row"].topic == topic and (codec is None or d["row"].codec == codec)),
            key=repr,
        )

    got = A.decompress_objects(spark, tables).toPandas()
    assert _rows(got, ["object_key", "raw_length", "raw"]) == want("edge-events")
    assert dict(zip(got.object_key, got.codec)) == {
        k: d["row"].codec for k, d in decoded.items() if d["row"].topic == "edge-events"
    }
    assert _rows(A.decompress_gzip(spark, tables), ["object_key", "raw_length", "raw"]) == want("win.notices", "gz")
    assert _rows(A.decompress_bzip2(spark, tables), ["object_key", "raw_length", "raw"]) == want("win.notices", "bz2")
    assert _rows(A.decompress_lzo(spark, tables), ["object_key", "raw_length", "raw"]) == want("edge-events", "lzo")


def _records(decoded, topic):
    for k, d in decoded.items():
        if d["row"].topic == topic:
            for pos, (key, value) in enumerate(d["pairs"]):
                yield d["row"], k, pos, key, value


def test_explode_and_to_messages(spark, tables, decoded):
    want = [(k, r.minute_id, r.partition_id, r.batch_offset, p, key, value)
            for r, k, p, key, value in _records(decoded, "edge-events")]
    got = A.explode_records(spark, tables)
    cols = ["object_key", "minute_id", "partition_id", "batch_offset", "pos", "key", "value"]
    assert _rows(got, cols) == sorted(want, key=repr)

    want = [(k, p, "win-replay", r.partition_id, key, value) for r, k, p, key, value in _records(decoded, "win.notices")]
    got = A.to_messages(spark, tables)
    assert _rows(got, ["object_key", "pos", "topic", "partition", "key", "value"]) == sorted(want, key=repr)


def test_duplicate_uploads(spark, tables, decoded):
    groups = defaultdict(list)
    for k, d in decoded.items():
        r = d["row"]
        groups[(r.topic, r.minute_id, r.partition_id, r.batch_offset)].append(d)
    want = []
    for g, ds in groups.items():
        if len(ds) < 2:
            continue
        same = None if any(d["status"] != "ok" for d in ds) else all(d["pairs"] == ds[0]["pairs"] for d in ds)
        want += [(d["row"].object_key, *g, len(ds), same) for d in ds]
    got = A.duplicate_uploads(spark, tables)
    cols = ["object_key", "topic", "minute_id", "partition_id", "batch_offset", "copies", "same_records"]
    assert _rows(got, cols) == sorted(want, key=repr)


def test_streams_match_their_batch_jobs(spark, tables):
    stream = SJ.replay_stream(spark, tables)
    batch = A.explode_records(spark, tables).select(
        F.lit("edge-replay").alias("topic"), F.col("partition_id").alias("partition"),
        "minute_id", "batch_offset", "object_key", "pos", "key", "value",
    )
    cols = ["topic", "partition", "minute_id", "batch_offset", "object_key", "pos", "key", "value"]
    assert _rows(stream, cols) == _rows(batch, cols)

    counts = SJ.stream_archive_counts(spark, tables)
    vol = A.archive_volume(spark, tables).where(F.col("minute_id").isNotNull() & F.col("partition_id").isNull())
    assert _rows(counts, ["topic", "minute_id", "objects", "records"]) == _rows(vol, ["topic", "minute_id", "objects", "records"])

    comp = SJ.stream_checkpoint_compaction(spark, tables)
    latest = RJ.latest_checkpoints(spark, tables)
    cols = ["checkpoint_key", "object_key", "version", "written_at"]
    assert _rows(comp, cols) == _rows(latest, cols)

    keyed = SJ.stream_keyed_publish(spark, tables)
    pub = RJ.publish_by_key(spark, tables)
    cols = ["msg_id", "topic", "partition", "key", "value"]
    assert _rows(keyed, cols) == _rows(pub, cols)


def test_chunked_replay_equals_whole_range_replay(spark, tables):
    chunked = RJ.replay_chunked(spark, tables).toPandas()
    whole = RJ.replay_range(spark, tables, start="202510312130", end="202511010329")
    cols = ["topic", "partition", "minute_id", "batch_offset", "object_key", "pos", "key", "value"]
    assert _rows(chunked, cols) == _rows(whole, cols)
    # A chunk is named by its first minute: the range start, then whole hours.
    assert (chunked.chunk_hour == chunked.minute_id.map(lambda m: max(m // 100 * 100, 202510312130))).all()


def test_replay_counts_publish_and_commit(spark, tables):
    msgs = RJ.replay_range(spark, tables).toPandas()
    pend = RJ.pending_objects(spark, tables).toPandas()
    n = msgs.groupby("object_key").size()
    pend["records"] = pend.object_key.map(n).fillna(0).astype("int64")
    want = []
    if len(pend):
        for keys in (["minute_id", "partition_id"], ["minute_id"]):
            g = pend.groupby(keys).records.sum().reset_index()
            for r in g.itertuples(index=False):
                want.append((r.minute_id, getattr(r, "partition_id", None), r.records))
    want.append((None, None, int(pend.records.sum())))
    got = RJ.replay_counts(spark, tables)
    assert _rows(got, ["minute_id", "partition_id", "messages"]) == sorted(want, key=repr)

    order = RJ.replay_order(spark, tables).toPandas()
    pub = RJ.publish(spark, tables).toPandas()
    seq = dict(zip(zip(order.object_key, order.pos), zip(order.partition, order.seq)))
    want = [("edge-replay", *seq[(k, p)], key, _b(v)) for k, p, key, v in zip(msgs.object_key, msgs.pos, msgs.key, msgs.value)]
    assert _rows(pub, ["topic", "partition", "seq", "key", "value"]) == sorted(want, key=repr)


def test_sketches_stay_within_their_bounds(spark, tables):
    recs = A.records(spark, tables).toPandas()
    recs["hour"] = recs.minute_id // 100 * 100
    got = A.approx_distinct_keys(spark, tables).toPandas()
    for r in got.itertuples(index=False):
        part = recs[(recs.topic == r.topic) & (recs.hour == r.hour)]
        exact = len(set(k for k in part.key if k is not None))
        assert r.records == len(part)
        assert abs(r.distinct_keys - exact) <= 0.05 * exact

    man = M.archive_manifest(read_listing(spark, tables), None, strict=False).toPandas()
    got = A.object_size_quantiles(spark, tables).toPandas()
    for r in got.itertuples(index=False):
        sizes = sorted(man[(man.topic == r.topic) & (man.codec == r.codec)].size_bytes)
        assert r.objects == len(sizes) and r.max_bytes == sizes[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(sizes))
            ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * len(sizes))
