"""Reports over decoded records, against the same reports computed in pandas
from the decoded records and the manifest."""

import os
from collections import Counter

import pandas as pd
import pytest

from logrewind.operators import manifest as M
from logrewind.plans import archive_jobs as A
from logrewind.plans import replay_jobs as RJ
from logrewind.sources.archive import read_listing

TOPICS = ("edge-events", "win.notices")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def recs(spark, tables):
    df = A.records(spark, tables, TOPICS).toPandas()
    df["value"] = df["value"].map(lambda v: None if v is None else bytes(v))
    return df


@pytest.fixture(scope="module")
def man(spark, tables):
    return M.archive_manifest(read_listing(spark, tables), None, strict=False).toPandas()


def _cell(v):
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _rows(df, cols):
    return sorted((tuple(_cell(v) for v in r) for r in df[cols].itertuples(index=False)), key=repr)


def _per_object(recs, man):
    objs = man[man.topic.isin(TOPICS)]
    n = recs.groupby("object_key").size().rename("records")
    return objs.join(n, on="object_key").fillna({"records": 0}).astype({"records": "int64"})


def test_hot_keys(spark, tables, recs):
    # Counted with plain dicts: pandas' string grouping stops at an embedded
    # NUL, and some keys hold one.
    e = recs[(recs.topic == "edge-events") & recs.key.notna()]
    occ, parts = Counter(), {}
    for k, p in zip(e.key, e.partition_id):
        occ[k] += 1
        parts.setdefault(k, set()).add(p)
    top = sorted(occ, key=lambda k: (-occ[k], k))[:20]
    want = [(i + 1, k, occ[k], len(parts[k])) for i, k in enumerate(top)]
    got = A.hot_keys(spark, tables).toPandas()
    assert _rows(got, ["rank", "key", "occurrences", "partitions"]) == sorted(want, key=repr)


def test_user_activity(spark, tables, recs):
    e = recs[(recs.topic == "edge-events") & recs.key.notna()].copy()
    tok = e.key.str.rsplit("_", n=1).str[-1]
    ok = e.key.str.contains("_", regex=False) & tok.str.fullmatch(r"[0-9]+").fillna(False)
    e = e[ok.astype(bool)].copy()
    e["user_id"] = tok[ok.astype(bool)].map(int)
    e = e[e.user_id < 2**63]
    want = e.groupby("user_id").agg(records=("pos", "size"), first_minute=("minute_id", "min"),
                                    last_minute=("minute_id", "max")).reset_index()
    got = A.user_activity(spark, tables).toPandas()
    cols = ["user_id", "records", "first_minute", "last_minute"]
    assert _rows(got, cols) == _rows(want, cols)


def test_null_key_records(spark, tables, recs):
    r = recs.assign(
        nk=recs.key.isna(), ek=recs.key.eq(""), nv=recs.value.isna(),
        ev=recs.value.map(lambda v: v is not None and len(v) == 0),
    )
    want = r.groupby(["topic", "partition_id"]).agg(
        records=("pos", "size"), null_keys=("nk", "sum"), empty_keys=("ek", "sum"),
        null_values=("nv", "sum"), empty_values=("ev", "sum"),
    ).reset_index()
    got = A.null_key_records(spark, tables).toPandas()
    cols = ["topic", "partition_id", "records", "null_keys", "empty_keys", "null_values", "empty_values"]
    assert _rows(got, cols) == _rows(want, cols)


def test_batch_sizes(spark, tables, recs, man):
    obj = _per_object(recs, man)
    counts = obj.groupby(["topic", "records"]).size().rename("objects").reset_index()
    want = []
    for topic, g in counts.groupby("topic"):
        g = g.sort_values("records")
        total = g.objects.sum()
        for r, o, c in zip(g.records, g.objects, g.objects.cumsum()):
            want.append((topic, r, o, round(c / total, 9)))
    got = A.batch_sizes(spark, tables).toPandas()
    got["cumulative_share"] = got.cumulative_share.round(9)
    assert _rows(got, ["topic", "records", "objects", "cumulative_share"]) == sorted(want, key=repr)


def test_archive_volume_and_by_hour(spark, tables, recs, man):
    obj = _per_object(recs, man)
    want = []
    for keys in (["topic", "minute_id", "partition_id"], ["topic", "minute_id"], ["topic"], []):
        g = obj.groupby(keys) if keys else obj.assign(_all=0).groupby("_all")
        agg = g.agg(objects=("object_key", "size"), records=("records", "sum"), bytes=("size_bytes", "sum")).reset_index()
        for c in ["topic", "minute_id", "partition_id"]:
            if c not in keys:
                agg[c] = None
        want += _rows(agg, ["topic", "minute_id", "partition_id", "objects", "records", "bytes"])
    got = A.archive_volume(spark, tables).toPandas()
    assert _rows(got, ["topic", "minute_id", "partition_id", "objects", "records", "bytes"]) == sorted(want, key=repr)

    obj["hour"] = obj.minute_id // 100 * 100
    hw = obj.groupby(["topic", "hour"]).agg(objects=("object_key", "size"), records=("records", "sum"),
                                            partitions=("partition_id", "nunique")).reset_index()
    gh = A.archive_volume_by_hour(spark, tables).toPandas()
    cols = ["topic", "hour", "objects", "records", "partitions"]
    assert _rows(gh, cols) == _rows(hw, cols)


def test_partition_skew_and_declared_counts(spark, tables, recs, man):
    obj = _per_object(recs, man)
    e = obj[obj.topic == "edge-events"].groupby("partition_id").records.sum()
    got = A.partition_skew(spark, tables).toPandas().set_index("partition_id")
    assert dict(got.records) == dict(e)
    for p, n in e.items():
        assert got.share[p] == pytest.approx(n / e.sum())
        assert got.ratio[p] == pytest.approx(n / e.mean())

    bad = obj[obj.declared_count != obj.records]
    want = [(k, t, d, r, d - r) for k, t, d, r in zip(bad.object_key, bad.topic, bad.declared_count, bad.records)]
    got = A.declared_count_mismatch(spark, tables).toPandas()
    assert _rows(got, ["object_key", "topic", "declared_count", "records", "difference"]) == _rows(
        pd.DataFrame(want, columns=["object_key", "topic", "declared_count", "records", "difference"]),
        ["object_key", "topic", "declared_count", "records", "difference"])


@pytest.fixture(scope="module")
def replayed(spark, tables):
    df = RJ.replay_range(spark, tables).toPandas()
    df["value"] = df["value"].map(lambda v: None if v is None else bytes(v))
    return df


def test_replay_range_sends_the_records_of_pending_objects(spark, tables, recs, replayed):
    pending = set(RJ.pending_objects(spark, tables).toPandas().object_key)
    want = recs[recs.object_key.isin(pending)].rename(columns={"partition_id": "partition"})
    cols = ["partition", "minute_id", "batch_offset", "object_key", "pos", "key", "value"]
    assert _rows(replayed, cols) == _rows(want, cols)
    assert set(replayed.topic) <= {"edge-replay"}


def test_replay_order_bytes_and_dedup(spark, tables, replayed):
    r = replayed.sort_values(["partition", "minute_id", "batch_offset", "object_key", "pos"]).copy()
    r["seq"] = r.groupby("partition").cumcount()
    got = RJ.replay_order(spark, tables).toPandas()
    assert _rows(got, ["partition", "seq", "object_key", "pos", "key"]) == _rows(r, ["partition", "seq", "object_key", "pos", "key"])

    r["vlen"] = r.value.map(lambda v: 0 if v is None else len(v))
    r["vmax"] = r.value.map(lambda v: None if v is None else len(v))
    r["klen"] = r.key.map(lambda k: 0 if k is None else len(k.encode("utf-8", "surrogatepass")))
    want = r.groupby("partition").agg(messages=("pos", "size"), value_bytes=("vlen", "sum"),
                                      key_bytes=("klen", "sum"), largest_value=("vmax", "max")).reset_index()
    got = RJ.replay_bytes(spark, tables).toPandas()
    cols = ["partition", "messages", "value_bytes", "key_bytes", "largest_value"]
    assert _rows(got, cols) == _rows(want.astype({"largest_value": "float"}).assign(
        largest_value=lambda d: d.largest_value.map(lambda v: None if pd.isna(v) else int(v))), cols)

    seen, want = {}, []
    for row in r.itertuples(index=False):
        ident = (row.partition, row.key, row.value)
        if ident in seen:
            want[seen[ident]][5] += 1
        else:
            seen[ident] = len(want)
            want.append([row.partition, row.object_key, row.pos, row.key, row.value, 1])
    got = RJ.replay_dedup(spark, tables).toPandas()
    got["value"] = got["value"].map(lambda v: None if v is None else bytes(v))
    cols = ["partition", "object_key", "pos", "key", "value", "copies"]
    assert _rows(got, cols) == _rows(pd.DataFrame(want, columns=cols), cols)
