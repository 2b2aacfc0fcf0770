"""Jobs on the events inside archived messages: reports, and a typed table for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode as D
from ..operators import events as E
from ..operators import manifest as M
from ..session import run_dir, stored
from ..sources.archive import read_listing, read_optional, read_table

EVENT_COLUMNS = ("object_key", "pos", "key", "event_type", "event_time", "user_id", "placement", "geo", "device", "bid", "segments")
EVENTS_SCHEMA = (
    "object_key string, pos int, key string, event_type string, event_time timestamp, user_id bigint, placement string, "
    "geo string, device string, bid double, segments array<bigint>, event_id string"
)


def _records(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return D.explode_records(M.archive_manifest(read_listing(spark, tables_dir), topic, extra=("content",)))


def placement_report(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """Hourly events, impressions, clicks and users per ad placement, each event counted once."""
    return E.placement_report(_records(spark, tables_dir, topic))


def conversion_credit(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """Clicks per ad placement, and the conversions of users who clicked it last."""
    return E.conversion_credit(_records(spark, tables_dir, topic))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segments each user holds now, from the whole log of keyed messages."""
    return E.user_segments(read_table(spark, tables_dir, "keyed_messages"))


def load_events(listing: DataFrame, topic: str, out_dir: str) -> None:
    """Add a topic's archived events to the table ``out_dir``/events, and the place of every record
    that is none to ``out_dir``/quarantine.

    Events and places already there are left out, so loading an archive again changes nothing. An event
    keeps the place of the first of its records by object key and position.
    """
    spark = listing.sparkSession
    typed = E.typed_records(D.explode_records(M.archive_manifest(listing, topic, extra=("content",))))
    typed = stored(typed.withColumn("event_time", F.timestamp_millis(F.when(F.col("is_event"), F.col("ts")))).drop("value", "ts"), "typed-records")
    first = F.min_by(F.struct(*EVENT_COLUMNS), F.struct("object_key", "pos")).alias("first")
    events = typed.where("is_event").groupBy("event_id").agg(first).select("first.*", "event_id")
    events = events.join(read_optional(spark, f"{out_dir}/events", EVENTS_SCHEMA).select("event_id"), "event_id", "left_anti")
    events.select(*EVENT_COLUMNS, "event_id").write.mode("append").parquet(f"{out_dir}/events")
    place = "object_key string, pos int"
    others = typed.where("not is_event").select("object_key", "pos")
    others = others.join(read_optional(spark, f"{out_dir}/quarantine", place), ["object_key", "pos"], "left_anti")
    others.write.mode("append").parquet(f"{out_dir}/quarantine")


def event_table_load(spark: SparkSession, tables_dir: str, topic: str = "edge-events", out_dir: str | None = None) -> DataFrame:
    """Load a topic's events into a typed table (see :func:`load_events`), by default a new one, and return it."""
    out_dir = out_dir or run_dir(spark, "event-table")
    load_events(read_listing(spark, tables_dir), topic, out_dir)
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{out_dir}/events").select(*EVENT_COLUMNS)
