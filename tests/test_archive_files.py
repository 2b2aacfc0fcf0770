"""Archives as files: complete listings, replay to a topic, compaction and erasure.

Records are made up for the tests or come from the archive tables.
"""

import pytest
from pyspark.sql import functions as F

import archive_builder as B
from logrewind.formats.codecs import compress, decompress
from logrewind.formats.javaser import pack_pairs, unpack_pairs
from logrewind.operators import decode as D
from logrewind.operators import manifest as M
from logrewind.operators import replay as R
from logrewind.plans import replay_jobs, rewrite_jobs
from logrewind.sinks.archive_files import write_objects
from logrewind.sinks.store import TopicLog
from logrewind.sources.archive import read_listing, scan_files

PAIRS = [("k_1", b"v"), (None, b""), ("\0é\U0001f600", None), ("k" * 70_000, b"\xff" * 300), ("k_1", b"v"), ("", b"{}")]
RANGE = {"source": "clicks", "target": "again", "start": "202402010000", "end": "202402010105", "prefix": "c_"}


def test_written_batches_read_back():
    for pairs in ([], PAIRS[:1], PAIRS):
        assert unpack_pairs(pack_pairs(pairs)) == pairs
    assert pack_pairs(PAIRS[:2]) == B.serialize(PAIRS[:2])
    for size in (0, 1, 3, 4, 238, 239, 273, 274, 600_000):
        for codec in ("gz", "bz2", "lzo", "none"):
            assert decompress(codec, compress(codec, b"x" * size)) == b"x" * size


def archive(spark, root):
    """Three minutes over two hours: out-of-order offsets, a hidden name, a hidden folder and a subfolder."""
    objects = [(B.object_key("clicks", minute, p, offset, 1, "gz"), offset) for minute, p, offset in
               ((202402010000, 0, 9), (202402010000, 0, 10), (202402010001, 0, 3), (202402010105, 0, 11), (202402010105, 1, 0))]
    keys = [key for key, _ in objects]
    keys[1] = keys[1].replace("/clicks.", "/_clicks.")
    keys[2] = keys[2].replace("/0/clicks.", "/0/.retry/clicks.")
    keys[3] = keys[3].replace("/0/clicks.", "/0/retry/clicks.")
    rows = [(key, compress("gz", pack_pairs([(f"k_{i}", bytes([i])), (None, None)]))) for i, key in enumerate(keys)]
    write_objects(B.listing(spark, rows), str(root))
    return keys


def test_no_file_is_left_out(spark, tmp_path):
    keys = archive(spark, tmp_path)
    empty = tmp_path / B.object_key("clicks", 202402010001, 1, 0, 0, "gz")
    empty.parent.mkdir(parents=True)
    empty.touch()
    every = sorted([*keys, str(empty.relative_to(tmp_path))])
    for times in ({}, {"start": "202402010000", "end": "202402010105"}, {"period": "minutely"}):
        assert sorted(r.object_key for r in scan_files(spark, str(tmp_path), "clicks", **times).collect()) == every
    first = scan_files(spark, f"file:{tmp_path}", "clicks", start="202402010000", end="202402010000")
    assert sorted(r.object_key for r in first.collect()) == sorted(keys[:2])
    assert scan_files(spark, str(tmp_path), "clicks", start="202502010000", end="202502010000").count() == 0


def test_replay_of_files_to_a_topic(spark, tmp_path):
    archive(spark, tmp_path / "archive")
    topics = TopicLog(str(tmp_path / "topics"))
    runs = [replay_jobs.replay_files(spark, str(tmp_path / "archive"), str(tmp_path / "out"), topics, **RANGE).total for _ in range(2)]
    assert runs == [10, 0]
    read = topics.read(spark, "again").orderBy("partition", "offset").collect()
    sent = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 4)]
    expected = [x for p, i in sent for x in ((p, f"k_{i}".encode(), bytes([i])), (p, None, None))]
    assert [(r.partition, r.key, r.value) for r in read] == expected
    assert [r.offset for r in read] == [*range(8), 0, 1]
    assert topics.read(spark, "other").count() == 0
    # A second topic, and more messages in the first, which continue its offsets.
    replay_jobs.replay_files(spark, str(tmp_path / "archive"), str(tmp_path / "new"), topics, **RANGE)
    assert [r.offset for r in topics.read(spark, "again").filter("partition = 1").orderBy("offset").collect()] == [0, 1, 2, 3]


def test_an_empty_file_stops_the_replay_by_name(spark, tmp_path):
    archive(spark, tmp_path / "archive")
    empty = tmp_path / "archive" / B.object_key("clicks", 202402010105, 3, 0, 0, "gz")
    empty.parent.mkdir(parents=True)
    empty.touch()
    topics = TopicLog(str(tmp_path / "topics"))
    with pytest.raises(Exception, match=empty.name):
        replay_jobs.replay_files(spark, str(tmp_path / "archive"), str(tmp_path / "out"), topics, **RANGE)
    assert topics.read(spark, "again").count() == 6  # the hour before


def ordered_messages(records):
    rows = R.with_seq(records.withColumn("partition", F.col("partition_id"))).select("partition", "seq", "key", "value").collect()
    return sorted(((r.partition, r.seq, r.key, r.value) for r in rows), key=lambda r: r[:2])


def decoded(listing, topic):
    keep = ("object_key", "minute_id", "partition_id", "batch_offset")
    return D.explode_records(M.archive_manifest(listing, topic, extra=("content",)), keep)


def test_compacted_archive_replays_the_same(spark, sf001, tmp_path):
    old = decoded(read_listing(spark, sf001), "edge-events")
    read = rewrite_jobs.compact_archive(spark, sf001, root=str(tmp_path))
    listing = scan_files(spark, str(tmp_path), "edge-events")
    assert ordered_messages(old) == ordered_messages(decoded(listing, "edge-events"))
    manifest = M.archive_manifest(listing, "edge-events")
    assert manifest.groupBy("minute_id", "partition_id").count().filter("count > 1").count() == 0
    assert M.misfiled_objects(manifest).count() == 0
    counts = {r.object_key: r["count"] for r in read.groupBy("object_key").count().collect()}
    assert {r.object_key: r.declared_count for r in manifest.collect() if r.declared_count} == counts


def test_erased_user_is_gone_and_nothing_else(spark, sf001, tmp_path):
    listing = read_listing(spark, sf001)
    removed = rewrite_jobs.write_without_user(listing, "edge-events", 424242, str(tmp_path))

    def mine(r):
        return (r.key or "").endswith("_424242") or b'"u":424242,' in (r.value or b"")

    old = {(r.object_key, r.pos): r for r in decoded(listing, "edge-events").collect()}
    new = scan_files(spark, str(tmp_path), "edge-events")
    kept = [(r.object_key, r.key, r.value) for _, r in sorted(old.items()) if not mine(r)]
    rows = sorted(decoded(new, "edge-events").collect(), key=lambda r: (r.object_key, r.pos))
    assert [(r.object_key, r.key, r.value) for r in rows] == kept
    assert removed == len(old) - len(kept) > 0
    touched = {key for (key, _), r in old.items() if mine(r)}
    before = {r.object_key: bytes(r.content) for r in M.archive_manifest(listing, "edge-events", extra=("content",)).collect()}
    after = {r.object_key: bytes(r.content) for r in new.collect()}
    assert before.keys() == after.keys()
    assert {key for key in before if before[key] != after[key]} == touched


def test_user_of_a_record():
    from logrewind.operators.rewrite import belongs_to_user

    check = belongs_to_user(12)
    assert all(check(*r) for r in [("a_12", None), ("_0012", b""), ("x", b'{"u":12}'), (None, b' {"\\u0075": 12.0}')])
    assert not any(check(*r) for r in [("12", None), ("a_12_", b"12"), ("a_+12", b'{"u":"12"}'), ("a_1", b'[{"u":12}]'), ("a_١٢", b'{"u":true}'), (None, b'{"u":12')])
