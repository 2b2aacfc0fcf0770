"""One small archive, made up for these tests, with every expected row written out."""

import datetime as dt

import pytest
from archive_builder import encode, listing, object_key, serialize

from logrewind.plans import archive_jobs as A
from logrewind.plans import replay_jobs as J

RANGE = {"source": "t", "target": "out", "start": "202511010005", "end": "202511010006", "prefix": "t>out_"}
STEM = "t>out_202511010005_202511010006_"


def at(minute, partition, offset):
    return object_key("t", 202511010000 + minute, partition, offset, 1, "gz")


BODY = encode("gz", serialize([("k", b"v")]))
# Offset 10 comes after offset 9, though its name sorts before it.
KEYS = [at(5, 0, 9), at(5, 0, 10), at(6, 0, 11), at(5, 1, 1), at(6, 1, 2), at(6, 2, 1), at(7, 0, 12)]
MARKER = "topics/t/minutely/2025/11/01/00/05/0/"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-hand"))
    listing(spark, [(k, BODY) for k in KEYS] + [(MARKER, b"")]).selectExpr("*", "'' AS etag").write.parquet(f"{folder}/archive_objects.parquet")
    log = [
        (f"{STEM}0", at(5, 0, 10), 2),
        (f"{STEM}0", at(5, 0, 9), 1),
        (f"{STEM}1", at(6, 1, 2), 3),
        (f"{STEM}01", at(5, 1, 1), 9),  # not how a replay spells partition 1
        ("t>out_202511010005_202511010007_2", at(6, 2, 1), 4),  # another range
    ]
    rows = [(*row, dt.datetime(2025, 11, 2)) for row in log]
    spark.createDataFrame(rows, "checkpoint_key string, object_key string, version long, written_at timestamp").write.parquet(f"{folder}/replay_checkpoints.parquet")
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_objects_are_read_whole(spark, tables):
    found = A.read_objects(spark, tables, topic="t", start=RANGE["start"], end=RANGE["end"])
    assert rows(found, "object_key", "length", "content") == sorted((k, len(BODY), BODY) for k in KEYS[:6])


def test_folder_markers_are_dropped(spark, tables):
    assert rows(A.drop_folder_markers(spark, tables), "object_key") == sorted((k,) for k in KEYS)


def test_saved_positions_of_one_range(spark, tables):
    found = J.read_checkpoints(spark, tables, prefix="t>out_", start=RANGE["start"], end=RANGE["end"])
    assert rows(found, "partition_id", "object_key", "minute_id", "batch_offset", "version") == [
        (0, at(5, 0, 10), 202511010005, 10, 2),
        (1, at(6, 1, 2), 202511010006, 2, 3),
    ]


def test_what_a_rerun_sends(spark, tables):
    assert rows(J.resume_status(spark, tables, **RANGE), "partition_id", "minute_id", "status") == [
        (0, 202511010005, "partial"),
        (0, 202511010006, "all"),
        (1, 202511010005, "skip"),
        (1, 202511010006, "partial"),
        (2, 202511010006, "all"),
    ]


def test_commits_of_a_resumed_replay(spark, tables):
    # Partition 1 has nothing left to send, so nothing is committed for it.
    assert rows(J.commit_checkpoints(spark, tables, **RANGE), "checkpoint_key", "partition_id", "object_key") == [
        (f"{STEM}0", 0, at(6, 0, 11)),
        (f"{STEM}2", 2, at(6, 2, 1)),
    ]
