"""Typed events read from record values, and reports on them.

An event is a record whose value is the UTF-8 text of one JSON object with the texts ``e``
(type) and ``pl`` (placement) and the whole numbers ``ts`` (milliseconds since 1970 began, UTC, in the
years 1 to 9999) and ``u`` (user), both of 64 bits at most. An object that repeats a field is none.
Records with equal key and value are one event, however often it was archived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.minutes import minute_of_day, ts_minute_id
from ..session import stored
from .numbering import before_each_row

HOUR_MS = 3_600_000
TEXT, WHOLE, NUMBER = "^STRING$", "^BIGINT$", r"^(BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
# Name in the table, name in the JSON object, type, and what the JSON value must be.
FIELDS = [
    ("event_type", "e", "string", TEXT),
    ("ts", "ts", "bigint", WHOLE),
    ("user_id", "u", "bigint", WHOLE),
    ("placement", "pl", "string", TEXT),
    ("geo", "geo", "string", TEXT),
    ("device", "dev", "string", TEXT),
    ("bid", "bid", "double", NUMBER),
    ("segments", "seg", "array<bigint>", r"^ARRAY<(BIGINT|VOID)>$"),
]
REQUIRED = FIELDS[:4]


def with_json_fields(rows: DataFrame, value: str, fields: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """``rows`` with typed fields of the one JSON object that the UTF-8 bytes ``value`` hold.

    ``fields`` are given as in :data:`FIELDS`. A field is null if its JSON type does not match or an
    array holds a null; all are null for any other value. Within brackets, text after the object is an error; a parser of the bare text would stop before it.
    """

    def parsed(text: Column) -> Column:
        return F.when(text.startswith("{") & text.endswith("}"), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))

    def alone(found: Column) -> Column:
        return F.when(F.try_variant_get(found, "$[1]", "variant").isNull(), found)

    def typed(found: Column) -> Column:
        def field(path: str, kind: str, pattern: str) -> Column:
            fits, got = F.schema_of_variant(F.try_variant_get(found, path, "variant")).rlike(pattern), F.try_variant_get(found, path, kind)
            return F.when(fits & ~F.exists(got, lambda x: x.isNull()) if kind.startswith("array") else fits, got)

        return F.struct(*[field(f"$[0].{path}", kind, pattern).alias(name) for name, path, kind, pattern in fields])

    # As generated columns, since a filter on computed ones would parse the text again for each use.
    one = F.array(F.trim(F.try_validate_utf8(F.col(value).cast("string")), F.lit(" \t\r\n")))
    return rows.select("*", F.inline(F.transform(F.transform(F.transform(one, parsed), alone), typed)))


def typed_records(records: DataFrame, fields: Sequence[tuple[str, str, str, str]] = FIELDS) -> DataFrame:
    """Records with the columns of ``fields``, ``is_event``, and ``event_id``, a digest of key and value."""

    def part(data: Column) -> Column:
        return F.coalesce(F.sha2(data, 256), F.lit("-"))

    in_calendar = F.col("ts").between(-62_135_596_800_000, 253_402_300_799_999)
    is_event = in_calendar & F.col("event_type").isNotNull() & F.col("user_id").isNotNull() & F.col("placement").isNotNull()
    return with_json_fields(records, "value", fields).withColumns({
        "is_event": F.coalesce(is_event, F.lit(False)),
        "event_id": F.sha2(F.concat(part(F.col("key").cast("binary")), part(F.col("value"))), 256),
    })


def distinct_events(records: DataFrame, *types: str) -> DataFrame:
    """The required fields of each event, or of those of some types, repeats removed."""
    events = typed_records(records, REQUIRED).where("is_event")
    wanted = events.where(F.col("event_type").isin(*types)) if types else events
    return wanted.select("event_id", *[name for name, *_ in REQUIRED]).dropDuplicates(["event_id"])


def hour_of(ts: Column) -> Column:
    """The UTC calendar hour of milliseconds since 1970, as ``yyyyMMddHH00``."""
    hour = F.floor(ts / HOUR_MS)
    return ts_minute_id(minute_of_day(F.floor(hour / 24), F.pmod(hour, F.lit(24)) * 60))


def placement_report(records: DataFrame) -> DataFrame:
    """Events, impressions, clicks and distinct users per UTC hour and placement."""
    events = distinct_events(records)
    return events.groupBy(hour_of(F.col("ts")).alias("hour"), "placement").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "imp").alias("impressions"),
        F.count_if(F.col("event_type") == "clk").alias("clicks"),
        F.count_distinct("user_id").alias("users"),
    )


def conversion_credit(records: DataFrame) -> DataFrame:
    """Clicks per placement, and the conversions credited to it with their mean delay.

    A conversion (``cnv``) counts for the placement of its user's latest click (``clk``) at or before it; of
    clicks at the same time, the least placement gets it. The row without a placement has the
    conversions without a click. A running maximum finds the clicks, so a user with very many
    events is spread over tasks.
    """
    # Clicks and conversions are read in several branches; the records are read once.
    events = stored(distinct_events(records, "clk", "cnv"), "clicks-and-conversions")
    clicks, conversions = (events.where(F.col("event_type") == kind) for kind in ("clk", "cnv"))
    last = clicks.groupBy("user_id", "ts").agg(F.struct("ts", F.min("placement").alias("placement")).alias("click"))
    steps = last.select("user_id", "ts", F.lit("").alias("event_id"), "click").unionByName(
        conversions.select("user_id", "ts", "event_id", F.lit(None).cast("struct<ts:bigint,placement:string>").alias("click"))
    )
    # Clicks have no event_id, so they sort before conversions of the same time.
    found = before_each_row(steps, ["user_id"], ["ts", "event_id"], clicked=("max", F.col("click"))).where(F.col("click").isNull())
    credit = found.select(F.col("clicked.placement").alias("placement"), F.lit(0).alias("clicks"), F.lit(1).alias("conversions"), (F.col("ts") - F.col("clicked.ts")).alias("delay"))
    none = F.lit(None).cast("bigint").alias("delay")
    counted = clicks.select("placement", F.lit(1).alias("clicks"), F.lit(0).alias("conversions"), none)
    always = records.sparkSession.range(1).select(F.lit(None).cast("string").alias("placement"), F.lit(0).alias("clicks"), F.lit(0).alias("conversions"), none)
    return counted.unionByName(credit).unionByName(always).groupBy("placement").agg(
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"), F.avg("delay").alias("mean_delay_ms")
    )


def user_segments(messages: DataFrame) -> DataFrame:
    """The segments each user holds after all keyed messages, per target topic.

    A message's JSON value adds (``add``) or takes away (``del``) segment ``seg`` of user ``u``, or leaves the user
    with it alone (``set``). Messages apply by batch, position and id. What counts is the last message on a
    segment, unless the user's last ``set`` came later; both are plain maxima.
    """
    changes = messages.select(F.col("target_topic").alias("topic"), F.struct("batch_id", "batch_pos", "msg_id").alias("at"), "value")
    fields = [("user_id", "u", "bigint", WHOLE), ("segment", "seg", "bigint", WHOLE), ("op", "op", "string", TEXT)]
    steps = with_json_fields(changes, "value", fields).drop("value")
    steps = steps.where(F.col("user_id").isNotNull() & F.col("segment").isNotNull() & F.col("op").isin("add", "del", "set"))
    last = steps.groupBy("topic", "user_id", "segment").agg(F.max(F.struct("at", "op")).alias("last"))
    resets = steps.where(F.col("op") == "set").groupBy("topic", "user_id").agg(F.max("at").alias("reset"))
    held = (F.col("last.op") != "del") & (F.col("reset").isNull() | (F.col("last.at") >= F.col("reset")))
    return last.join(resets, ["topic", "user_id"], "left").where(held).select("topic", "user_id", "segment")
