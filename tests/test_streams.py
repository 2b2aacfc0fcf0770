"""Streams restarted on their own progress add nothing twice and still count
objects that land after later minutes."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logrewind.operators.replay import MESSAGE_COLUMNS
from logrewind.plans import archive_jobs as A
from logrewind.streaming import streams as S


def _land_in_arrival_order(tables, landing, parts=4):
    """Write the archive listing as ``parts`` files in upload order; the first
    ``parts - 1`` land now, the last is returned to land later."""
    t = pq.read_table(os.path.join(tables, "archive_objects.parquet")).sort_by("modified_at")
    step = -(-t.num_rows // parts)
    os.makedirs(landing)
    files = []
    for i in range(parts):
        files.append((os.path.join(landing, f"arrival-{i:02d}.parquet"), t.slice(i * step, step)))
    for path, chunk in files[:-1]:
        pq.write_table(chunk, path)
    return files[-1]


def _rows(df, cols):
    return sorted((tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in df.select(*cols).collect()), key=repr)


def test_restarted_replay_stream_sends_each_record_once(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    late_path, late = _land_in_arrival_order(sf001, landing)
    S.replay_stream(S.table_stream(spark, landing, S.LISTING_SCHEMA, max_files=1), "edge-events", "edge-replay", out).awaitTermination()
    first = spark.read.parquet(f"{out}/messages").count()
    pq.write_table(late, late_path)
    S.replay_stream(S.table_stream(spark, landing, S.LISTING_SCHEMA, max_files=1), "edge-events", "edge-replay", out).awaitTermination()
    got = spark.read.parquet(f"{out}/messages").select(*MESSAGE_COLUMNS)
    want = A.explode_records(spark, sf001).select(
        F.lit("edge-replay").alias("topic"), F.col("partition_id").alias("partition"),
        "minute_id", "batch_offset", "object_key", "pos", "key", "value",
    )
    assert 0 < first < got.count()
    assert _rows(got, MESSAGE_COLUMNS) == _rows(want, MESSAGE_COLUMNS)


def test_restarted_counts_include_late_objects_once(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    late_path, late = _land_in_arrival_order(sf001, landing)
    topics = ("edge-events", "win.notices")
    S.archive_counts_stream(S.table_stream(spark, landing, S.LISTING_SCHEMA, max_files=1), topics, out).awaitTermination()
    before = {(r.topic, r.minute_id): r.objects for r in S.archive_counts(spark, out).collect()}
    pq.write_table(late, late_path)
    S.archive_counts_stream(S.table_stream(spark, landing, S.LISTING_SCHEMA, max_files=1), topics, out).awaitTermination()
    got = S.archive_counts(spark, out)
    want = A.archive_volume(spark, sf001).where(F.col("minute_id").isNotNull() & F.col("partition_id").isNull())
    cols = ["topic", "minute_id", "objects", "records"]
    assert _rows(got, cols) == _rows(want, cols)
    # Some minutes already counted before the restart grew from objects that landed late.
    after = {(r.topic, r.minute_id): r.objects for r in got.collect()}
    assert any(after[k] > v for k, v in before.items())


def test_compaction_writes_changes_and_merges_them_now_and_then(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    # (key, version) per increment: late, repeated and lower versions among them.
    increments = [[("a", 1), ("b", 5)], [("a", 3), ("a", 2)], [("b", 4), ("c", 6)], [("a", 3)], [("c", 7), ("d", 1)]]
    newest = {}
    for i, rows in enumerate(increments):
        table = pa.table({
            "checkpoint_key": [k for k, _ in rows],
            "object_key": [f"{k}{v}" for k, v in rows],
            "version": pa.array([v for _, v in rows], pa.int64()),
            "written_at": pa.array([v * 10**6 for _, v in rows], pa.timestamp("us", "UTC")),
        })
        pq.write_table(table, landing / f"{i}.parquet")
        log = S.table_stream(spark, str(landing), S.CHECKPOINT_LOG_SCHEMA)
        S.checkpoint_compaction_stream(log, out, merge_every=2).awaitTermination()
        for key, version in rows:
            newest[key] = max(version, newest.get(key, 0))
        found = {(r.checkpoint_key, r.object_key, r.version) for r in S.compacted_checkpoints(spark, out).collect()}
        assert found == {(k, f"{k}{v}", v) for k, v in newest.items()}
    assert spark.read.parquet(f"{out}/changes").where("batch = 4").count() == 2
    assert {r.batch for r in spark.read.parquet(f"{out}/snapshots").select("batch").distinct().collect()} == {1, 3}
