"""Request evaluation and the request queue against a plain-Python simulation:
objects decoded one by one, requests walked one at a time, checkpoints kept in
a dict and committed per calendar-hour chunk."""

import datetime as dt
import os
import re

import archive_builder as B
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logrewind.formats.codecs import DecompressError, decompress
from logrewind.formats.javaser import UnpackError, unpack_pairs
from logrewind.plans import replay_jobs as RJ
from logrewind.plans import request_replay as RR
from logrewind.session import stored
from logrewind.sinks.store import LOG_SCHEMA

FOLDER = re.compile(r"^topics/([^/]+)/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]+)/(.+)$")
NAME = re.compile(r"^(.+?)\.(\d{4})\.(\d\d)\.(\d\d)\.(\d\d)\.(\d\d)\.(\d+)\.(\d+)\.(\d+)(?:\.(.+))?$", re.ASCII)


def _minute(text):
    if not re.fullmatch(r"[0-9]{12}", text or ""):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M")
    except ValueError:
        return None


def _position(key):
    """(minute_id, batch_offset, key) of a stored object key, or None."""
    f = FOLDER.match(key or "")
    n = NAME.match((key or "").rsplit("/", 1)[-1])
    if not f or not n:
        return None
    return (int("".join(f.groups()[1:6])), int(n.group(8)), key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, data_root):
    tables = os.path.join(data_root, request.param)
    listing = pd.read_parquet(os.path.join(tables, "archive_objects.parquet"))
    objects = []
    for key, content in zip(listing.object_key, listing.content):
        f = FOLDER.match(key)
        if key.endswith("/") or not f:
            continue
        name = key.rsplit("/", 1)[-1]
        n = NAME.match(name)
        minute = int("".join(f.groups()[1:6]))
        obj = dict(key=key, topic=f.group(1), minute=minute, partition=int(f.group(7)), bad=not n)
        if n:
            tail = n.group(10) or ""
            last = tail.rsplit(".", 1)[-1]
            codec = last if tail and last in ("gz", "bz2", "lzo") else "none"
            obj["offset"] = int(n.group(8))
            try:
                obj["records"] = len(unpack_pairs(decompress(codec, bytes(content or b""))))
            except (DecompressError, UnpackError):
                obj["records"] = None
        objects.append(obj)
    log = pd.read_parquet(os.path.join(tables, "replay_checkpoints.parquet"))
    latest = {}
    for k, v, ver in zip(log.checkpoint_key, log.object_key, log.version):
        if k not in latest or ver > latest[k][1]:
            latest[k] = (v, ver)
    requests = pd.read_parquet(os.path.join(tables, "replay_requests.parquet"))
    layout = pd.read_parquet(os.path.join(tables, "topic_layout.parquet"))
    parts = dict(zip(layout.topic, layout.partitions))
    return tables, objects, {k: v for k, (v, _) in latest.items()}, requests, parts


def _chunks(s, e):
    out = []
    while s <= e:
        end = min(s.replace(minute=59), e)
        out.append((int(s.strftime("%Y%m%d%H%M")), int(end.strftime("%Y%m%d%H%M"))))
        s = s.replace(minute=59) + dt.timedelta(minutes=1)
    return out


def _run(req, objects, checkpoints, parts, chunked, failures=None):
    """Replay one request against ``checkpoints`` (updated in place when
    ``chunked``); return (status, messages). A failed chunked run adds
    (hour, reason, object) to ``failures``."""
    s, e = _minute(req.range_start), _minute(req.range_end)
    if s is None or e is None:
        return "invalid", None
    if s > e:
        return "ok", 0
    prefix = req.key_prefix if req.key_prefix is not None else f"{req.source_topic}>{req.target_topic}_"
    stem = f"{prefix}{req.range_start}_{req.range_end}_"
    n = parts.get(req.target_topic)
    chunks = _chunks(s, e) if chunked else [(int(req.range_start), int(req.range_end))]
    sent = 0
    for lo, hi in chunks:
        objs = [o for o in objects if o["topic"] == req.source_topic and lo <= o["minute"] <= hi]
        pending, failed = [], any(o["bad"] for o in objs)
        for o in objs:
            if o["bad"]:
                continue
            ck = checkpoints.get(stem + str(o["partition"]))
            pos = _position(ck) if ck else None
            if ck and pos is None:
                continue
            if pos is None or (o["minute"], o["offset"], o["key"]) > pos:
                pending.append(o)
        reasons = [(0, "unparsable_name", o["key"]) for o in objs if o["bad"]]
        for o in pending:
            if o["records"] is None:
                reasons.append((1, "undecodable", o["key"]))
            elif o["records"] > 0 and (n is None or o["partition"] >= n):
                reasons.append((2, "missing_partition", o["key"]))
        if failed or reasons:
            if failures is not None and chunked:
                failures[req.request_id] = (lo // 100 * 100, *min(reasons)[1:])
            return "failed", (sent if chunked else None)
        sent += sum(o["records"] for o in pending)
        if chunked:
            last = {}
            for o in pending:
                p = (o["minute"], o["offset"], o["key"])
                if o["partition"] not in last or p > last[o["partition"]]:
                    last[o["partition"]] = p
            for part, p in last.items():
                checkpoints[stem + str(part)] = p[2]
    return "ok", sent


def test_request_counts(spark, world):
    tables, objects, checkpoints, requests, parts = world
    want = [(r.request_id, *_run(r, objects, dict(checkpoints), parts, chunked=False))
            for r in requests.itertuples(index=False)]
    got = RJ.replay_request_counts(spark, tables).toPandas()
    got_rows = sorted((int(a), b, None if pd.isna(c) else int(c)) for a, b, c in zip(got.request_id, got.status, got.messages))
    assert got_rows == sorted(want)


class History(dict):
    """Checkpoints that remember every value written to them, in order."""

    def __init__(self, start):
        super().__init__(start)
        self.writes = {}

    def __setitem__(self, key, value):
        super().__setitem__(key, value)
        self.writes.setdefault(key, []).append(value)


def test_request_queue(spark, world, tmp_path):
    tables, objects, checkpoints, requests, parts = world
    state = History(checkpoints)
    want, failures = [], {}
    for r in requests.sort_values(["submitted_at", "request_id"]).itertuples(index=False):
        want.append((r.request_id, *_run(r, objects, state, parts, chunked=True, failures=failures)))
    got = RJ.request_queue_replay(spark, tables, str(tmp_path)).toPandas()
    got_rows = sorted((int(a), b, None if pd.isna(c) else int(c)) for a, b, c in zip(got.request_id, got.status, got.messages))
    assert got_rows == sorted(want)
    committed = {}
    for row in spark.read.parquet(str(tmp_path / "checkpoints")).sort("version").collect():
        committed.setdefault(row.checkpoint_key, []).append(row.object_key)
    assert committed == state.writes
    got = RJ.request_queue_failures(spark, tables).collect()
    assert {r.request_id: (r.fail_hour, r.reason, r.object_key) for r in got} == failures


def test_merged_request_plan(spark, world):
    tables, objects, _, requests, parts = world
    asked = {}
    for r in requests.itertuples(index=False):
        s, e = _minute(r.range_start), _minute(r.range_end)
        if s and e and s <= e:
            asked.setdefault((r.source_topic, r.target_topic), []).append((s, e))
    minute = dt.timedelta(minutes=1)
    want = []
    for (source, target), ranges in asked.items():
        merged = []
        for s, e in sorted(ranges):
            if merged and s <= merged[-1][1] + minute:
                merged[-1][1] = max(merged[-1][1], e)
                merged[-1][2] += 1
            else:
                merged.append([s, e, 1])
        for s, e, n in merged:
            s, e = (f"{x:%Y%m%d%H%M}" for x in (s, e))
            fresh = type("Request", (), dict(source_topic=source, target_topic=target, range_start=s, range_end=e, key_prefix=""))
            want.append((source, target, int(s), int(e), n, _run(fresh, objects, {}, parts, chunked=False)[1]))
    got = RJ.merged_request_plan(spark, tables).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_repeated_requests_are_settled_in_few_rounds(spark, tmp_path):
    """Forty requests share a checkpoint id; only the first two send anything."""
    start = dt.datetime(2024, 2, 1, 9, 0)
    objects = [(B.object_key("t", minute, p, 1, 1), B.serialize([("k", b"v")])) for minute, p in ((202402010959, 0), (202402011000, 1))]
    rows = [(i, "t", ("narrow", "wide")[i % 2], "202402010959", "202402011000", "p_", "me", start + dt.timedelta(minutes=i)) for i in range(40)]
    rows.append((40, "t", "wide", "bad", "202402011000", None, "me", start))
    columns = "request_id bigint, source_topic string, target_topic string, range_start string, range_end string, key_prefix string, submitted_by string, submitted_at timestamp"
    requests = spark.createDataFrame(rows, columns)
    layout = spark.createDataFrame([("narrow", 1), ("wide", 2)], "topic string, partitions int")
    log = spark.createDataFrame([], LOG_SCHEMA)

    def run(asked, out):
        return sorted(tuple(r) for r in RR.run_queue(spark, asked, B.listing(spark, objects), log, layout, str(out)).collect())

    assert run(requests, tmp_path / "all") == [(0, "failed", 1), (1, "ok", 1), *((i, "ok", 0) for i in range(2, 40)), (40, "invalid", None)]
    assert [tuple(r) for r in RR.queue_failures(spark, str(tmp_path / "all")).collect()] == [(0, 202402011000, "missing_partition", objects[1][0])]
    assert len(list((tmp_path / "all" / "results").glob("round=*"))) == 3
    assert run(requests.where("request_id = 40"), tmp_path / "none") == [(40, "invalid", None)]
    assert RR.queue_failures(spark, str(tmp_path / "none")).count() == 0


def test_failure_names_an_object_after_the_checkpoint(spark, tmp_path):
    """Made-up batches of one minute, of which those at offsets 1 and 3 are corrupt; the replay got as far as offset 2."""
    good = B.serialize([("k", b"v")])
    objects = [(B.object_key("t", 202402010900, 0, offset, 1), good if offset == 2 else b"x") for offset in (1, 2, 3)]
    at = dt.datetime(2024, 2, 1, 9, 0)
    log = spark.createDataFrame([("p_202402010900_202402010900_0", objects[1][0], 1, at)], LOG_SCHEMA)
    columns = "request_id bigint, source_topic string, target_topic string, range_start string, range_end string, key_prefix string, submitted_by string, submitted_at timestamp"
    requests = spark.createDataFrame([(i, "t", "u", "202402010900", "202402010900", "p_", "me", at) for i in (1, 2)], columns)
    layout = spark.createDataFrame([("u", 1)], "topic string, partitions int")
    RR.run_queue(spark, requests, B.listing(spark, objects), log, layout, str(tmp_path))
    found = sorted(tuple(r) for r in RR.queue_failures(spark, str(tmp_path)).collect())
    assert found == [(i, 202402010900, "undecodable", objects[2][0]) for i in (1, 2)]


def test_repetitive_tables_are_not_broadcast(spark):
    """100,000 equal texts fill a few kilobytes of a file, but over 20 MB of memory."""
    rows = spark.range(100_000).select((F.col("id") % 100).alias("id"), F.lit("x" * 200).alias("text"))
    joined = [stored(rows, "repetitive", plain=True) for _ in range(2)]
    plan = joined[0].join(joined[1], "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert joined[0].groupBy("text").count().collect() == [("x" * 200, 100_000)]
