"""Scheduled and rerouted replays and the lag of a range, against plain Python over the same objects."""

import datetime as dt
from collections import defaultdict

import pytest

from logrewind.operators import decode as D
from logrewind.operators import manifest as M
from logrewind.plans import replay_jobs as P
from logrewind.sources.archive import read_listing, read_table

START, END = 202510312130, 202511010329


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(spark, data_root, request):
    """Objects as (partition, place, uploaded, records, size), places sorting in send order, and checkpoints by key."""
    tables = f"{data_root}/{request.param}"
    man = M.archive_manifest(read_listing(spark, tables), "edge-events", extra=("content", "modified_at"))
    summary = {r.object_key: r.records for r in D.summarize_objects(man).collect()}
    objects = [
        (r.partition_id, (r.minute_id, r.batch_offset, r.object_key), r.modified_at, summary[r.object_key], r.size_bytes)
        for r in man.drop("content").collect()
    ]
    latest = {}
    for r in sorted(read_table(spark, tables, "replay_checkpoints").collect(), key=lambda r: r.version):
        latest[r.checkpoint_key] = r.object_key
    return tables, objects, latest


def saved(objects, latest, start):
    """The saved place of each partition, also if its object is gone."""
    found = {}
    for p in {o[0] for o in objects}:
        key = latest.get(f"edge-events>edge-replay_{start}_{END}_{p}")
        if key:
            parts = key.split("/")
            found[p] = (int("".join(parts[3:8])), int(parts[-1].split(".")[8 - 1]), key)
    return found


def test_scheduled_runs(spark, world):
    tables, objects, latest = world
    at, places, want, seen = dt.datetime(2025, 11, 1), saved(objects, latest, START), [], set()
    while not want or len(seen) < len(objects):
        new = [o for o in objects if o[2] < at and o[1] not in seen]
        sent = [o for o in new if o[0] not in places or o[1] > places[o[0]]]
        want.append((at, len(sent), sum(o[3] for o in sent), len(new) - len(sent)))
        seen |= {o[1] for o in new}
        for p, place, *_ in sent:
            places[p] = max(place, places.get(p, place))
        at += dt.timedelta(hours=6)
    found = [tuple(r) for r in P.replay_scheduled(spark, tables).orderBy("run_at").collect()]
    assert found == want and len(want) > 2
    assert sum(r[1] + r[3] for r in found) == len(objects)


def test_lag(spark, world):
    tables, objects, latest = world
    start = 202510312200
    places = saved(objects, latest, start)
    inside = [o for o in objects if start <= o[1][0] <= END]
    end = dt.datetime(2025, 11, 1, 3, 29)
    want = []
    for p in {o[0] for o in inside}:
        minute = places[p][0] if p in places else None
        left = [o for o in inside if o[0] == p and (p not in places or o[1] > places[p])]
        lag = 330 if minute is None else min(330, max(0, (end - dt.datetime.strptime(str(minute), "%Y%m%d%H%M")).seconds // 60))
        want.append((p, minute, lag, len({o[1][0] for o in left}), len(left), sum(o[4] for o in left)))
    assert sorted(map(tuple, P.replay_lag_by_partition(spark, tables).collect())) == sorted(want)


def test_lag_after_checkpoints(spark, world, tmp_path):
    """Made-up checkpoints: inside the range, past its end, empty, and naming no object."""
    tables, objects, _ = world
    start = 202510312200
    keys = {p: sorted(o[1] for o in objects if o[0] == p)[-1 if p == 2 else len(objects) // 60][2] for p in (1, 2, 7)}
    log = {f"edge-events>edge-replay_{start}_{END}_{p}": key for p, key in {**keys, 3: "", 4: "topics/none"}.items()}
    read_listing(spark, tables).write.parquet(f"{tmp_path}/archive_objects.parquet")
    rows = [(k, v, 1, dt.datetime(2025, 11, 2)) for k, v in log.items()]
    spark.createDataFrame(rows, "checkpoint_key string, object_key string, version long, written_at timestamp").write.parquet(f"{tmp_path}/replay_checkpoints.parquet")
    test_lag(spark, (str(tmp_path), objects, {k: v for k, v in log.items() if v.count("/") > 5}))


def route(key, n):
    tokens = (key or "").rstrip("_").split("_")
    last = tokens[-1] if len(tokens) > 1 else ""
    sign, number = (last[:1], last[1:]) if last[:1] in ("+", "-") else ("", last)
    value = int(sign + number) if number.isascii() and number.isdigit() else 0
    return value % n if -(2**31) <= value < 2**31 else 0


def test_rerouted_messages(spark, world):
    tables, *_ = world
    man = M.archive_manifest(read_listing(spark, tables), "edge-events", extra=("content",))
    records = D.explode_records(man, ("object_key", "minute_id", "partition_id", "batch_offset")).collect()
    n = read_table(spark, tables, "topic_layout").where("topic = 'edge-replay-small'").first().partitions
    numbers, want = defaultdict(int), []
    for r in sorted(records, key=lambda r: (r.minute_id, str(r.partition_id), r.batch_offset, r.object_key, r.pos)):
        target = route(r.key, n)
        want.append((r.object_key, r.pos, "edge-replay-small", target, numbers[target], r.partition_id, r.key, r.value))
        numbers[target] += 1
    found = P.replay_rerouted(spark, tables).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
