"""Column expressions: ranges, object names, routing keys and checkpoint ids."""

import pytest
from pyspark.sql import functions as F

from logrewind.functions import checkpoint_keys as ck
from logrewind.functions import names
from logrewind.functions.minutes import minute_ts, minutes_between, parse_minute_text
from logrewind.functions.routing import route_by_key, unroutable_reason


@pytest.mark.parametrize(
    "start,end,minutes",
    [
        ("202406151010", "202406151116", 67),
        ("202401312359", "202401312359", 1),
        ("202402282359", "202403010000", 1442),
        ("202312312359", "202401010000", 2),
        ("202402010009", "202401312350", 0),
    ],
)
def test_range_minutes(spark, start, end, minutes):
    row = spark.range(1).select(
        minutes_between(minute_ts(F.lit(start)), minute_ts(F.lit(end))).alias("m")
    ).first()
    assert row.m == minutes


@pytest.mark.parametrize("bad", ["202406151060", "abc", " 202401010000", "20240101000", "202402300000", "20240101000.0"])
def test_invalid_bounds(spark, bad):
    with pytest.raises(ValueError):
        parse_minute_text(bad)
    assert spark.range(1).select(minute_ts(F.lit(bad)).alias("t")).first().t is None


def test_range_is_independent_of_session_time_zone(spark):
    from logrewind.functions.minutes import each_minute, ts_minute_id

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = each_minute(spark.range(1), minute_ts(F.lit("202403100158")), minute_ts(F.lit("202403100202")), "t")
        rows = df.select(ts_minute_id(F.col("t")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.m for r in rows] == [202403100158, 202403100159, 202403100200, 202403100201, 202403100202]


def test_minutes_of_long_reversed_and_open_ranges(spark):
    from logrewind.functions.minutes import each_minute, ts_minute_id

    ranges = [("196912312358", "197001010001"), ("000101010000", "000301010000"), ("202401020000", "202401010000"), ("202401010000", None), ("202402282359", "202403010000")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(ranges)], "start int, row string, day string")
    minutes = each_minute(df, minute_ts(F.col("row")), minute_ts(F.col("day"))).groupBy("start").agg(
        F.count("*").alias("n"), F.min(ts_minute_id(F.col("minute_ts"))).alias("first"), F.max(ts_minute_id(F.col("minute_ts"))).alias("last")
    )
    assert sorted(map(tuple, minutes.collect())) == [
        (0, 4, 196912312358, 197001010001), (1, 730 * 1440 + 1, 101010000, 301010000), (4, 1442, 202402282359, 202403010000)
    ]


@pytest.mark.parametrize(
    "name,topic,codec",
    [
        ("events.2024.06.15.10.11.0.512.3", "events", "none"),
        ("events.2024.06.15.10.11.0.512.3.bz2", "events", "bz2"),
        ("events.2024.06.15.10.11.0.512.3.ser.gz", "events", "gz"),
        ("events.2024.06.15.10.11.0.512.3.GZ", "events", "none"),
        ("a.b.2024.06.15.10.11.0.512.3.lzo", "a.b", "lzo"),
    ],
)
def test_object_names(spark, name, topic, codec):
    key = f"topics/{topic}/minutely/2024/06/15/10/11/0/{name}"
    cols = names.manifest_columns(F.lit(key))
    row = spark.range(1).select(*[c.alias(n) for n, c in cols.items()]).first()
    assert (row.topic, row.minute_id, row.partition_id, row.batch_offset, row.declared_count, row.codec) == (
        topic, 202406151011, 0, 512, 3, codec,
    )


ROUTES = [
    ("user_1", 1), ("a_7", 3), ("_7", 3), ("a__7", 3), ("a_+7", 3), ("a_007", 3), ("a_2147483647", 3),
    ("a_7_", 3), ("a_7__", 3), ("7", 0), ("7_", 0), ("___", 0), ("", 0), ("a_b", 0), ("a_ 7", 0),
    ("a_7.0", 0), ("a_2147483648", 0), ("a_-7", 1), (None, 0), ("a_٧", 0),
]


def test_route_by_key(spark):
    df = spark.createDataFrame([(k,) for k, _ in ROUTES], "key string")
    got = [r.p for r in df.select(route_by_key(F.col("key"), 4).alias("p")).collect()]
    assert got == [p for _, p in ROUTES]


def test_route_negative_modulo_seven(spark):
    df = spark.createDataFrame([("x_-7",), ("x_-1",)], "key string")
    assert [r.p for r in df.select(route_by_key(F.col("key"), 7).alias("p")).collect()] == [0, 6]


def test_unroutable_reasons(spark):
    df = spark.createDataFrame([(None,), ("",), ("7_",), ("a_b",), ("a_2147483648",), ("a_7",)], "key string")
    got = [r.r for r in df.select(unroutable_reason(F.col("key")).alias("r")).collect()]
    assert got == ["null_key", "no_suffix", "no_suffix", "bad_number", "bad_number", None]


def test_checkpoint_key_parse(spark):
    keys = ["ro_202510312350_202511010009_7", " RO_202510312350_202511010009_7", "202510312350_202511010009_7",
            "ro_202510312360_202511010009_7", "ro_202510312350_202511010009_99999999999"]
    df = spark.createDataFrame([(k,) for k in keys], "checkpoint_key string")
    parts = ck.parse_checkpoint_key(F.col("checkpoint_key"))
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert [r.valid for r in rows] == [True, True, False, False, False]
    assert rows[1].prefix == " RO_" and rows[0].partition_id == 7 and rows[0].range_end == 202511010009
