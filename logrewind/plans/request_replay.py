"""Evaluating many replay requests at once, as set-based Spark jobs.

Each request is (source, target, typed range, prefix). Its replay reads and
writes only the checkpoint keys of its stem ``<prefix><start>_<end>_``, so
requests with different stems never affect each other. Every object is decoded
once, however many ranges include it.

* :func:`request_counts` evaluates each request alone against the stored
  checkpoints.
* :func:`merged_request_plan` replaces all requests by the fewest replays.
* :func:`run_queue` runs requests in submission order, each seeing what the
  earlier ones committed. Only a run that sends objects changes what later ones
  of its stem find, so a round settles all requests up to the next such run. A replay
  sends again only after others moved it past a failure, so there are few rounds
  however often a request is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import names
from ..functions.minutes import hour_id, minute_id_ts, minute_index
from ..operators import checkpoints as C
from ..operators import decode as D
from ..operators import manifest as M
from ..operators import requests as Q
from ..operators.numbering import before_each_row
from ..session import run_dir, stored
from ..sinks.store import CheckpointStore


def _positions(log: DataFrame) -> DataFrame:
    """Latest value of every checkpoint key as a position."""
    latest = C.latest_checkpoints(log).where(F.col("object_key").isNotNull() & (F.col("object_key") != ""))
    v = F.col("object_key")
    return latest.select(
        "checkpoint_key",
        F.col("object_key").alias("ck_object_key"),
        F.when(names.name_matches(v), names.folder_minute_id(v)).alias("ck_minute_id"),
        F.when(names.name_matches(v), names.batch_offset(v)).alias("ck_batch_offset"),
    )


def _requested_objects(spark: SparkSession, requests: DataFrame, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the archive holds for valid requests, decoded once however many ask for it.

    The first table has one row per object under a partition folder: its place, records, and
    whether it is ``undecodable`` or has a ``bad_name``. The second says which merged range of each
    source and target an archive minute belongs to. Only the bodies of requested minutes are read.
    """
    names_only = M.classify(listing.select("object_key")).where(F.col("stray_reason").isNull() | (F.col("stray_reason") == "bad_name"))
    ranges = stored(Q.merged_ranges(requests), "merged-ranges")
    held = stored(Q.minutes_in_ranges(names_only.select("topic", "minute_id").distinct(), ranges), "requested-minutes")
    wanted = stored(held.select(F.col("source_topic").alias("topic"), "minute_id").distinct(), "wanted-minutes")
    place = ("object_key", "topic", "minute_id", "partition_id", "batch_offset")
    readable = M.archive_manifest(listing, None, strict=False, extra=("content",)).join(wanted, ["topic", "minute_id"], "left_semi")
    found = D.summarize_objects(readable, keep=place).select(
        *place, F.coalesce("records", F.lit(0)).alias("records"), (F.col("status") != "ok").alias("undecodable"), F.lit(False).alias("bad_name")
    )
    bad = names_only.where(F.col("stray_reason") == "bad_name").join(wanted, ["topic", "minute_id"], "left_semi")
    bad = bad.select(*place, F.lit(0).cast("bigint").alias("records"), F.lit(False).alias("undecodable"), F.lit(True).alias("bad_name"))
    return stored(found.unionByName(bad), "requested-objects", plain=True), ranges.join(held, [*Q.TOPICS, "first"], "left")


def _target_partitions(layout: DataFrame) -> DataFrame:
    """One row per topic."""
    return F.broadcast(layout.select(F.col("topic").alias("target_topic"), F.col("partitions").alias("target_partitions")))


def _lacks_partition() -> Column:
    return (F.col("records") > 0) & (F.col("partition_id") >= F.coalesce("target_partitions", F.lit(0)))


def merged_request_plan(spark: SparkSession, requests: DataFrame, listing: DataFrame, layout: DataFrame) -> DataFrame:
    """The fewest replays that send every requested minute once, and the messages each would send
    without stored checkpoints: 0 if the archive holds none, null if the replay would fail."""
    objects, minutes = _requested_objects(spark, requests, listing)
    objects = objects.withColumnRenamed("topic", "source_topic")
    key = [*Q.TOPICS, "first", "range_start", "range_end", "requests"]
    rows = minutes.join(objects, ["source_topic", "minute_id"], "left").join(_target_partitions(layout), "target_topic", "left")
    fails = F.col("bad_name") | F.col("undecodable") | _lacks_partition()
    plan = rows.groupBy(*key).agg(F.coalesce(F.bool_or(fails), F.lit(False)).alias("fails"), F.coalesce(F.sum("records"), F.lit(0)).alias("messages"))
    return plan.select(*Q.TOPICS, "range_start", "range_end", "requests", F.when(~F.col("fails"), F.col("messages")).alias("messages"))


def request_counts(
    spark: SparkSession, requests: DataFrame, listing: DataFrame, log: DataFrame, layout: DataFrame
) -> DataFrame:
    """Status (``ok``, ``failed``, ``invalid``) and the messages each request's
    replay would send against the stored checkpoints (null unless ok).

    A request and source partition meet running totals over the partition's objects at three places:
    where the range begins and ends, and at the checkpoint. What lies between follows by
    subtraction, so the work grows with requests and objects, not with their product.
    """
    v = Q.validated(requests)
    valid = v.where(F.col("valid") & (F.col("start_ts") <= F.col("end_ts")))
    objects, _ = _requested_objects(spark, requests, listing)
    partitions = objects.select(F.col("topic").alias("source_topic"), "partition_id").distinct()
    asked = valid.join(partitions, "source_topic").withColumn("checkpoint_key", F.concat(F.col("stem"), F.col("partition_id").cast("string")))
    asked = asked.join(_positions(log), "checkpoint_key", "left")

    # Sorted by minute, then side: before the minute's objects (0), among them (1) or after them (2).
    order = ["minute_id", "side", "batch_offset", "object_key", "lookup", "request_id"]

    def place(lookup: str, minute: str, side: int, offset: Column, key: Column) -> Column:
        return F.struct(
            F.col(minute).alias("minute_id"), F.lit(side).alias("side"), offset.cast("bigint").alias("batch_offset"),
            key.cast("string").alias("object_key"), F.lit(lookup).alias("lookup"),
        )

    none = F.lit(None)
    lookups = F.array(
        place("begin", "start_minute", 0, none, none), place("end", "end_minute", 2, none, none),
        place("sent", "ck_minute_id", 1, F.col("ck_batch_offset"), F.col("ck_object_key")),
    )
    counted = {"records": F.col("records"), "undecodable": F.col("undecodable").cast("int"), "filled": (F.col("records") > 0).cast("int"), "bad": F.col("bad_name").cast("int")}
    looked_up = asked.select("request_id", F.col("source_topic").alias("topic"), "partition_id", F.explode(lookups).alias("at"))
    looked_up = looked_up.select("request_id", "topic", "partition_id", "at.*", *[F.lit(0).alias(f"_{c}") for c in counted])
    looked_up = looked_up.where(F.col("minute_id").isNotNull())
    events = objects.select(
        none.cast("bigint").alias("request_id"), "topic", "partition_id", "minute_id", F.lit(1).alias("side"), "batch_offset", "object_key",
        none.cast("string").alias("lookup"), *[column.alias(f"_{c}") for c, column in counted.items()],
    )
    totals = before_each_row(looked_up.unionByName(events), ["topic", "partition_id"], order, **{c: ("sum", F.col(f"_{c}")) for c in counted})

    def at(lookup: str, column: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("lookup") == lookup, F.col(column))), F.lit(0))

    def pending(column: str) -> Column:
        return F.greatest(at("end", column) - F.greatest(at("begin", column), at("sent", column)), F.lit(0)).alias(column)

    per = totals.where(F.col("lookup").isNotNull()).groupBy("request_id", "partition_id").agg(
        pending("records"), pending("undecodable"), pending("filled"), (at("end", "bad") - at("begin", "bad")).alias("bad")
    )
    per = per.join(valid.select("request_id", "target_topic"), "request_id").join(_target_partitions(layout), "target_topic", "left")
    fails = (F.col("bad") > 0) | (F.col("undecodable") > 0) | ((F.col("filled") > 0) & _lacks_partition())
    per = per.groupBy("request_id").agg(F.bool_or(fails).alias("_failed"), F.sum("records").alias("_msgs"))
    status = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.coalesce("_failed", F.lit(False)), F.lit("failed"))
        .otherwise(F.lit("ok"))
    )
    return v.select("request_id", "valid").join(per, "request_id", "left").select(
        "request_id",
        status.alias("status"),
        F.when(status == "ok", F.coalesce(F.col("_msgs"), F.lit(0))).cast("bigint").alias("messages"),
    )


# What tells one replay from another: requests that agree in it differ only in when they run.
REPLAY = ["stem", "source_topic", "target_topic"]
PLACE = ["source_topic", "partition_id"]
COUNTS = ("objects", "records", "undecodable", "filled", "bad")
# Why a chunk fails its request, in this order of precedence.
REASONS = ("unparsable_name", "undecodable", "missing_partition")


def _totals_at(objects: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with the :data:`COUNTS` of all objects before each, and ``last``, the last of them.

    A place is a source topic, partition, minute_id and side: before the minute's objects (0), right
    after one of them (1, with its batch_offset and object_key) or after all of them (2).
    """
    order = ["minute_id", "side", "batch_offset", "object_key"]
    good = ~F.col("bad_name")
    counted = {
        "objects": good.cast("int"), "records": F.col("records"), "undecodable": F.col("undecodable").cast("int"),
        "filled": (F.col("records") > 0).cast("int"), "bad": F.col("bad_name").cast("int"),
        "last": F.when(good, F.struct("minute_id", "batch_offset", "object_key")),
    }
    held = objects.select(*PLACE, "minute_id", F.lit(1).alias("side"), "batch_offset", "object_key", F.lit(False).alias("asked"), *[c.alias(f"_{n}") for n, c in counted.items()])
    asked = places.select(*PLACE, *order, F.lit(True).alias("asked")).distinct()
    totals = {n: ("max" if n == "last" else "sum", F.col(f"_{n}")) for n in counted}
    # An object sorts before a place right after it.
    found = before_each_row(held.unionByName(asked, allowMissingColumns=True), PLACE, [*order, "asked"], **totals)
    return found.where("asked").select(*PLACE, *order, *counted)


def _chunks(replays: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per replay, source partition and calendar hour with objects: the chunk's first and last
    minute, the totals before it (``from_``) and up to its end (``to_``), and its last object."""
    hour = F.floor(minute_index(minute_id_ts(F.col("minute_id"))) / 60)
    hours = objects.select(*PLACE, hour.alias("at"), hour_id(F.col("minute_id")).alias("hour")).distinct()
    span = hours.groupBy("source_topic").agg(F.min("at").alias("oldest"), F.max("at").alias("newest"))
    first, last = (F.floor(minute_index(F.col(c)) / 60) for c in ("start_ts", "end_ts"))
    ranges = replays.join(span, "source_topic").withColumns({"first": F.greatest(first, "oldest"), "last": F.least(last, "newest")})
    ranges = ranges.where("first <= last").withColumn("at", F.explode(F.sequence("first", "last")))
    chunks = ranges.join(hours, ["source_topic", "at"]).select(
        *REPLAY, "partition_id", "hour", F.greatest("start_minute", "hour").alias("begin"), F.least("end_minute", F.col("hour") + 59).alias("end")
    )
    chunks = stored(chunks, "queue-chunks", plain=True)
    none = [F.lit(None).cast("bigint").alias("batch_offset"), F.lit(None).cast("string").alias("object_key")]
    bounds = [chunks.select(*PLACE, F.col(c).alias("minute_id"), F.lit(side).alias("side"), *none) for c, side in (("begin", 0), ("end", 2))]
    totals = stored(_totals_at(objects, bounds[0].unionByName(bounds[1])), "queue-totals", plain=True)
    before = totals.where("side = 0").select(*PLACE, F.col("minute_id").alias("begin"), *[F.col(c).alias(f"from_{c}") for c in COUNTS])
    after = totals.where("side = 2").select(*PLACE, F.col("minute_id").alias("end"), *[F.col(c).alias(f"to_{c}") for c in COUNTS], "last")
    return stored(chunks.join(before, [*PLACE, "begin"]).join(after, [*PLACE, "end"]), "queue-chunk-totals", plain=True)


def _pending_chunks(chunks: DataFrame, objects: DataFrame, log: DataFrame, layout: DataFrame) -> DataFrame:
    """What each chunk would send after the logged checkpoints, and the ``fault`` (a place in
    :data:`REASONS`) that would stop it."""
    key = F.concat(F.col("stem"), F.col("partition_id").cast("string"))
    asked = chunks.select("stem", *PLACE, key.alias("checkpoint_key")).distinct()
    at = {"minute_id": "ck_minute_id", "batch_offset": "ck_batch_offset", "object_key": "ck_object_key"}
    reached = stored(asked.join(_positions(log), "checkpoint_key").where(F.col("ck_minute_id").isNotNull()), "queue-positions", plain=True)
    places = reached.select(*PLACE, *[F.col(c).alias(n) for n, c in at.items()], F.lit(1).alias("side"))
    sent = _totals_at(objects, places).select(*PLACE, *[F.col(n).alias(c) for n, c in at.items()], *[F.col(c).alias(f"sent_{c}") for c in COUNTS])
    reached = reached.join(sent, [*PLACE, *at.values()]).drop("checkpoint_key")

    def pending(count: str) -> Column:
        start = F.greatest(f"from_{count}", F.coalesce(f"sent_{count}", F.lit(0)))
        return F.greatest(F.col(f"to_{count}") - start, F.lit(0)).alias(count)

    rows = chunks.join(reached, ["stem", *PLACE], "left").join(_target_partitions(layout), "target_topic", "left")
    rows = rows.select(
        *REPLAY, "partition_id", "hour", "begin", "end", "last", "target_partitions", *at.values(),
        *[pending(c) for c in COUNTS if c != "bad"], (F.col("to_bad") - F.col("from_bad")).alias("bad"),
    )
    lacks = (F.col("filled") > 0) & (F.col("partition_id") >= F.coalesce("target_partitions", F.lit(0)))
    fault = F.when(F.col("bad") > 0, 0).when(F.col("undecodable") > 0, 1).when(lacks, 2)
    return rows.withColumn("fault", fault)


def _failing_objects(failing: DataFrame, objects: DataFrame) -> DataFrame:
    """The least key of an object behind the fault of each replay's failing chunks.

    Whole minutes are looked up by their least key; only in the minute of a checkpoint are objects compared."""
    faults = F.array_compact(F.array(F.when(F.col("bad_name"), 0), F.when(F.col("undecodable"), 1), F.when(F.col("records") > 0, 2)))
    faulty = objects.select(*PLACE, "minute_id", hour_id(F.col("minute_id")).alias("hour"), "batch_offset", "object_key", F.explode(faults).alias("fault"))
    minutes = faulty.groupBy(*PLACE, "hour", "minute_id", "fault").agg(F.min("object_key").alias("object_key"))
    inside = F.col("minute_id").between(F.col("begin"), F.col("end"))
    after = F.col("ck_minute_id").isNull() | (F.col("minute_id") > F.col("ck_minute_id")) | (F.col("fault") == 0)
    whole = failing.join(minutes, [*PLACE, "hour", "fault"]).where(inside & after)
    cut = failing.where("fault > 0").withColumn("minute_id", F.col("ck_minute_id")).join(faulty, [*PLACE, "hour", "minute_id", "fault"])
    cut = cut.where(inside & (F.struct("batch_offset", "object_key") > F.struct("ck_batch_offset", "ck_object_key")))
    return whole.select(*REPLAY, "object_key").unionByName(cut.select(*REPLAY, "object_key")).groupBy(*REPLAY).agg(F.min("object_key").alias("object_key"))


def run_queue(
    spark: SparkSession, requests: DataFrame, listing: DataFrame, log: DataFrame, layout: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Run requests one at a time by (submitted_at, request_id), committing per
    calendar-hour chunk; a failed run keeps the commits of chunks before the
    failing one. Returns status and messages sent per request.

    The checkpoint log gets the commit of every chunk, as if chunks ran one by one; the
    commits of a round are written together."""
    out_dir = out_dir or run_dir(spark, "request-queue")
    v = Q.validated(requests)
    objects = _requested_objects(spark, requests, listing)[0].withColumnRenamed("topic", "source_topic")
    valid = v.where("valid").select("request_id", *REPLAY, "start_ts", "end_ts", "start_minute", "end_minute", F.struct("submitted_at", "request_id").alias("turn"))
    waiting = stored(valid, "queue-requests", plain=True)
    chunks = _chunks(waiting.drop("request_id", "turn").distinct(), objects)
    store = CheckpointStore(spark, f"{out_dir}/checkpoints", log)
    more, r = True, 0
    while more:
        r += 1
        now = stored(_pending_chunks(chunks.join(waiting.select("stem").distinct(), "stem", "left_semi"), objects, store.log(), layout), "queue-pending", plain=True)
        # The earliest failing hour, and its fault of highest precedence.
        fault = F.min(F.when(F.col("fault").isNotNull(), F.struct("hour", "fault"))).alias("failed")
        failed = now.groupBy(*REPLAY).agg(fault)
        sent = now.join(failed, REPLAY).where((F.col("objects") > 0) & (F.col("failed").isNull() | (F.col("hour") < F.col("failed.hour"))))
        outcome = failed.join(sent.groupBy(*REPLAY).agg(F.sum("records").alias("messages")), REPLAY, "left")
        # A run that sends nothing leaves the checkpoints alone, so each stem's requests are settled
        # up to the first that sends objects; the later ones wait for its commits.
        queue = stored(waiting.join(outcome, REPLAY, "left"), "queue-outcomes", plain=True)
        sends = queue.where(F.col("messages").isNotNull()).groupBy("stem").agg(F.min_by(F.struct("turn", *REPLAY[1:]), "turn").alias("next"))
        queue = stored(queue.join(sends, "stem", "left"), "queue-turns", plain=True)
        settled = queue.where(F.col("next").isNull() | (F.col("turn") <= F.col("next.turn")))
        settled.select(
            "request_id",
            F.when(F.col("failed").isNotNull(), F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
            F.when(F.col("turn") == F.col("next.turn"), F.col("messages")).otherwise(F.lit(0)).cast("bigint").alias("messages"),
        ).write.mode("overwrite").parquet(f"{out_dir}/results/round={r}")
        stopped = settled.where(F.col("failed").isNotNull())
        failing = stopped.select(*REPLAY, "failed.*").distinct().join(now, [*REPLAY, "hour", "fault"])
        reason = F.element_at(F.array(*map(F.lit, REASONS)), F.col("failed.fault") + 1)
        stopped.join(_failing_objects(failing, objects), REPLAY).select(
            "request_id", F.col("failed.hour").alias("fail_hour"), reason.alias("reason"), "object_key"
        ).write.mode("overwrite").parquet(f"{out_dir}/failures/round={r}")
        runs = queue.where(F.col("turn") == F.col("next.turn")).select(*REPLAY)
        steps = Window.partitionBy("stem", "partition_id").orderBy("hour")
        commit = sent.join(runs, REPLAY, "left_semi").select(
            F.concat(F.col("stem"), F.col("partition_id").cast("string")).alias("checkpoint_key"),
            F.col("last.object_key").alias("object_key"), F.row_number().over(steps).alias("step"),
        )
        more = store.append(commit) > 0
        waiting = queue.where(F.col("turn") > F.col("next.turn")).select(*waiting.columns)
        more = more and not waiting.isEmpty()
    invalid = v.where(~F.col("valid")).select(
        "request_id", F.lit("invalid").alias("status"), F.lit(None).cast("bigint").alias("messages")
    )
    return spark.read.parquet(f"{out_dir}/results").drop("round").unionByName(invalid)


def queue_failures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Failed requests of a queue run into ``out_dir``: the hour each stopped
    in, why, and an object of that hour that caused it."""
    try:
        return spark.read.parquet(f"{out_dir}/failures").drop("round")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], "request_id bigint, fail_hour bigint, reason string, object_key string")
        raise
