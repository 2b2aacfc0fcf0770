"""Reports on archived events and on user segments against plain Python.

The extra records and messages are made up for the tests.
"""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logrewind.operators import decode as D
from logrewind.operators import events as E
from logrewind.operators import manifest as M
from logrewind.plans import event_jobs as P
from logrewind.sources.archive import read_listing

ODD = [
    ("k", b'{"e":"clk","ts":1000,"u":1,"pl":"b"}'), ("k", b'{"e":"clk","ts":1000,"u":1,"pl":"b"}'), (None, b'{"e":"clk","ts":1000,"u":1,"pl":"b"}'),
    ("k", b'{"e":"clk","ts":1000,"u":1,"pl":"a"}'), ("x", b'{"e":"cnv","ts":1000,"u":1,"pl":"c"}'), ("x", b'{"e":"cnv","ts":999,"u":1,"pl":"c"}'),
    ("x", b' {"pl":"\\u00e9 ","u":1,"ts":-1,"e":"imp","geo":5,"bid":7,"seg":[]}\n'), ("x", b'{"e":"imp","ts":-62135596800001,"u":1,"pl":"p"}'),
    ("x", b'{"e":"imp","ts":253402300799999,"u":-5,"pl":"","geo":null,"bid":"1","seg":[1,null],"dev":"d"}'),
    *[("bad", v) for v in (None, b"", b"[]", b'"e"', b"{}", b"\xff", b'{"e":"imp","ts":1,"u":2,"pl":"p"} x', b'{"e":"imp","ts":1,"u":2,"pl":"p"},{}',
                           b'{"e":1,"ts":1,"u":2,"pl":"p"}', b'{"e":"imp","ts":"1","u":2,"pl":"p"}', b'{"e":"imp","ts":1,"u":2.5,"pl":"p"}', b'{"e":"imp","ts":1,"u":true,"pl":"p"}',
                           b'{"e":"imp","ts":1,"u":9223372036854775808,"pl":"p"}', b'{"e":"imp","ts":1,"u":2,"pl":null}', b'{"e":"imp","ts":1,"u":2}')],
]


def event(value):
    """The fields of an event, or None."""
    try:
        fields = json.loads((value or b"").decode())
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    e, ts, u, pl = (fields.get(x) for x in ("e", "ts", "u", "pl"))
    whole = all(type(x) is int and -(2**63) <= x < 2**63 for x in (ts, u))
    return fields if whole and isinstance(e, str) and isinstance(pl, str) and -62135596800000 <= ts < 253402300800000 else None


def moment(ts):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)


@pytest.fixture(scope="module", params=["sf0.01", "odd", None])
def records(spark, data_root, request):
    if request.param is None:
        return None, [(f"o{i % 3}", i, *pair) for i, pair in enumerate(ODD)]
    listing = read_listing(spark, f"{data_root}/{request.param}")
    rows = D.explode_records(M.archive_manifest(listing, "edge-events", extra=("content",))).collect()
    return f"{data_root}/{request.param}", [tuple(r) for r in rows]


def run(spark, records, job):
    tables, rows = records
    if tables:
        return getattr(P, job)(spark, tables).collect()
    return getattr(E, job)(spark.createDataFrame(rows, "object_key string, pos int, key string, value binary")).collect()


def test_placement_report(spark, records):
    want = defaultdict(lambda: [0, 0, 0, set()])
    for _, value in {r[2:] for r in records[1]}:
        if fields := event(value):
            row = want[int(f"{moment(fields['ts']):%Y%m%d%H00}".rjust(12, "0")), fields["pl"]]
            row[0] += 1
            row[1] += fields["e"] == "imp"
            row[2] += fields["e"] == "clk"
            row[3].add(fields["u"])
    assert want
    found = run(spark, records, "placement_report")
    assert sorted(map(tuple, found)) == sorted((*k, *v[:3], len(v[3])) for k, v in want.items())


def test_conversion_credit(spark, records):
    events = [x for x in (event(value) for _, value in {r[2:] for r in records[1]}) if x]
    clicks = defaultdict(list)
    want = defaultdict(lambda: [0, 0, []])
    want[None]
    for x in events:
        if x["e"] == "clk":
            clicks[x["u"]].append((-x["ts"], x["pl"]))
            want[x["pl"]][0] += 1
    for x in events:
        if x["e"] == "cnv":
            before = [c for c in clicks[x["u"]] if -c[0] <= x["ts"]]
            ts, placement = min(before) if before else (None, None)
            want[placement][1] += 1
            if before:
                want[placement][2].append(x["ts"] + ts)
    found = {r.placement: (r.clicks, r.conversions, r.mean_delay_ms) for r in run(spark, records, "conversion_credit")}
    assert found.keys() == want.keys()
    for placement, (n, credited, delays) in want.items():
        assert found[placement] == (n, credited, pytest.approx(sum(delays) / len(delays)) if delays else None)


def test_typed_fields(spark):
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(ODD)], "i int, key string, value binary")
    found = {r.i: r for r in E.typed_records(rows).collect()}
    assert [i for i in found if found[i].is_event] == [i for i, (_, value) in enumerate(ODD) if event(value)]
    assert (found[6].placement, found[6].geo, found[6].bid, found[6].segments) == ("é ", None, 7.0, [])
    assert (found[8].geo, found[8].device, found[8].bid, found[8].segments) == (None, "d", None, None)
    assert len({r.event_id for r in found.values()}) == len(set(ODD))


def test_event_table_loads_once(spark, data_root, tmp_path):
    listing = read_listing(spark, f"{data_root}/odd")
    rows = [tuple(r) for r in D.explode_records(M.archive_manifest(listing, "edge-events", extra=("content",))).collect()]
    first = {}
    for place in sorted(rows):
        if event(place[3]):
            first.setdefault(place[2:], place)
    want = []
    for key, pos, name, value in first.values():
        x = event(value)
        want.append((key, pos, name, x["e"], moment(x["ts"]), x["u"], x["pl"], x["geo"], x["dev"], float(x["bid"]), x["seg"]))
    for _ in range(2):
        found = P.event_table_load(spark, f"{data_root}/odd", out_dir=str(tmp_path))
        rows_found = found.withColumn("event_time", F.col("event_time").cast("timestamp_ntz")).collect()
        assert sorted(map(tuple, rows_found)) == sorted(want)
        quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
        assert sorted(map(tuple, quarantined)) == sorted(r[:2] for r in rows if not event(r[3]))


def segments(messages):
    held = defaultdict(set)
    for topic, _, _, _, value in sorted(messages, key=lambda m: m[1:4]):
        try:
            x = json.loads((value or b"").decode())
        except ValueError:
            continue
        if isinstance(x, dict) and type(x.get("u")) is int and type(x.get("seg")) is int and x.get("op") in ("add", "del", "set"):
            mine = held[topic, x["u"]]
            if x["op"] == "set":
                mine.clear()
            (mine.discard if x["op"] == "del" else mine.add)(x["seg"])
    return sorted((*user, s) for user, mine in held.items() for s in mine)


def test_user_segments(spark, data_root):
    columns = ["target_topic", "batch_id", "batch_pos", "msg_id", "value"]
    for folder in ("sf0.01", "odd"):
        messages = spark.read.parquet(f"{data_root}/{folder}/keyed_messages.parquet").select(columns).collect()
        want = segments(map(tuple, messages))
        assert want and sorted(map(tuple, P.user_segments(spark, f"{data_root}/{folder}").collect())) == want
    steps = ["add 1", "add 2", "del 1", "set 3", "del 4", "add 2", "set 2", "add 5", "del 5", "put 9"]
    made = [("t", i // 4, i % 4, 99 - i, f'{{"u":{u},"op":"{s[:3]}","seg":{s[4:]}}}'.encode()) for i, s in enumerate(steps) for u in (1, 2) if u == 1 or i < 4]
    found = E.user_segments(spark.createDataFrame(made, "target_topic string, batch_id long, batch_pos int, msg_id long, value binary"))
    assert sorted(map(tuple, found.collect())) == segments(made) == [("t", 1, 2), ("t", 2, 3)]


def test_values_are_parsed_once(spark):
    """Also where rows are filtered by what was read from them."""
    records = spark.createDataFrame(ODD, "key string, value binary")
    messages = spark.createDataFrame([], "target_topic string, batch_id bigint, batch_pos int, msg_id bigint, value binary")
    for report, parses in ((E.placement_report(records), 1), (E.user_segments(messages), 2)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == parses
