"""Range selection over any period folder and length, and checks that must not be optimised away."""

import pytest
from pyspark.sql import functions as F

from logrewind.functions import checkpoint_keys, minutes, routing
from logrewind.operators import checkpoints as C
from logrewind.operators import manifest as M
from logrewind.operators import replay as R


def listing(spark, keys):
    return spark.createDataFrame([(k, 1, b"x") for k in keys], "object_key string, size_bytes long, content binary")


def key(period, partition, offset, minute="2025/11/01/00/05"):
    stamp = minute.replace("/", ".")
    return f"topics/t/{period}/{minute}/{partition}/t.{stamp}.{partition}.{offset}.1.gz"


def test_range_finds_objects_in_any_period_folder(spark):
    keys = [key("hourly", 0, 1), key("minutely", 0, 2), key("minutely", 0, 3, "2036/01/01/00/00")]
    ten_years = R.ReplayRange("t", "out", "202511010000", "203510312359")
    found = R.range_objects(listing(spark, keys), ten_years, extra=())
    assert {r.object_key for r in found.collect()} == set(keys[:2])
    named = R.ReplayRange("t", "out", "202511010005", "202511010005", period="minutely")
    assert [r.object_key for r in R.range_objects(listing(spark, keys), named, extra=()).collect()] == [keys[1]]


def test_many_saved_positions(spark):
    partitions = 5000
    keys = [key("minutely", p, o) for p in (0, 4999, 7000) for o in (9, 10, 11)]
    saved = spark.range(partitions).select(
        F.col("id").cast("int").alias("partition_id"),
        F.lit(202511010005).alias("minute_id"),
        F.lit(10).cast("long").alias("batch_offset"),
        F.concat(F.lit("topics/t/minutely/2025/11/01/00/05/"), "id", F.lit("/t.2025.11.01.00.05."), "id", F.lit(".10.1.gz")).alias("object_key"),
    )
    left = C.pending_objects(M.archive_manifest(listing(spark, keys), "t"), saved)
    assert sorted((r.partition_id, r.batch_offset) for r in left.collect()) == [(0, 11), (4999, 11), (7000, 9), (7000, 10), (7000, 11)]


def test_unparsable_name_fails_even_when_its_key_is_unused(spark):
    bad = listing(spark, [key("minutely", 0, 1), "topics/t/minutely/2025/11/01/00/05/0/junk"])
    with pytest.raises(Exception, match="unparsable archive object name"):
        M.discover_partitions(M.archive_manifest(bad, "t")).collect()
    assert M.archive_manifest(bad, "t", minutes=(202511010006, 202511010010)).count() == 0


def test_a_final_newline_is_not_ignored(spark):
    row = spark.range(1).select(
        minutes.minute_ts(F.lit("202511010005\n")).alias("minute"),
        routing.route_by_key(F.lit("a_5\n"), 7).alias("route"),
        routing.route_by_key(F.lit("a_5_\n"), 7).alias("trimmed"),
        checkpoint_keys.parse_checkpoint_key(F.lit("ro_202511010005_202511010006_3\n"))["valid"].alias("end"),
        checkpoint_keys.parse_checkpoint_key(F.lit("r\no_202511010005_202511010006_3"))["prefix"].alias("prefix"),
    ).first()
    assert tuple(row) == (None, 0, 0, False, "r\no_")
