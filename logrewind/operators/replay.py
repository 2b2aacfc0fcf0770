"""Replay operators: from a listing to ordered outgoing messages.

A replay of one topic over an inclusive minute range sends the records of
every object strictly after its partition's checkpoint, to the target topic
on the object's source partition, in the order (minute_id, numeric
batch_offset, object_key, pos) within each partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import names
from ..functions.minutes import minute_id_ts, minute_index, minute_ts, minutes_between, parse_minute_text
from . import checkpoints as C
from . import decode as D
from . import manifest as M

ORDER_COLUMNS = ("minute_id", "batch_offset", "object_key", "pos")
MESSAGE_COLUMNS = (
    "topic", "partition", "minute_id", "batch_offset", "object_key", "pos", "key", "value",
)


@dataclass(frozen=True)
class ReplayRange:
    """One replay: source and target topics, inclusive minute bounds, checkpoint prefix."""

    source: str
    target: str
    start: str
    end: str
    prefix: str | None = None
    period: str | None = None

    def __post_init__(self):
        # Both bounds are validated before any Spark work.
        parse_minute_text(self.start)
        parse_minute_text(self.end)

    @property
    def key_prefix(self) -> str:
        return self.prefix if self.prefix is not None else f"{self.source}>{self.target}_"

    @property
    def reversed(self) -> bool:
        return parse_minute_text(self.start) > parse_minute_text(self.end)


def range_listing(listing: DataFrame, rng: ReplayRange, within=None) -> DataFrame:
    """Listing rows that the range (or ``within``, a sub-range of it) can hold.

    The bounds are plain comparisons of the key, which reach the Parquet scan: one
    lower and one upper bound when the range names its period folder, else the
    topic's prefix. Objects in any period folder belong to the archive.
    """
    if rng.reversed:
        return listing.where(F.lit(False))
    topic = f"topics/{rng.source}/"
    if rng.period is None:
        return listing.where(F.col("object_key").startswith(topic))
    lo, hi = (f"{topic}{rng.period}/{parse_minute_text(x):%Y/%m/%d/%H/%M}/" for x in within or (rng.start, rng.end))
    return listing.where((F.col("object_key") >= lo) & (F.col("object_key") < f"{hi[:-1]}0"))


def range_objects(listing: DataFrame, rng: ReplayRange, extra=("content",), within=None) -> DataFrame:
    """Manifest objects of the source whose folder minute lies in the range
    (or in ``within``).

    Unparsable names in the range fail the query, naming the path.
    """
    lo, hi = within or (rng.start, rng.end)
    return M.archive_manifest(range_listing(listing, rng, within), rng.source, extra=extra, minutes=(int(lo), int(hi)))


def saved_positions(log: DataFrame, rng: ReplayRange) -> DataFrame:
    return C.read_checkpoints(log, rng.key_prefix, rng.start, rng.end)


def pending(
    listing: DataFrame, log: DataFrame | None, rng: ReplayRange, extra=("content",), within=None, saved=None
) -> DataFrame:
    """Objects of the range (or of its sub-range ``within``) still to be sent.

    ``saved`` may give the range's saved positions already read; otherwise
    they are read from ``log``.
    """
    if saved is None:
        saved = saved_positions(log, rng)
    return C.pending_objects(range_objects(listing, rng, extra, within), saved)


def in_send_order(objects: DataFrame, whole_partitions: bool = False) -> DataFrame:
    """Objects placed so that decoding them gives messages in send order.

    Compressed objects are moved and sorted, never their records. Each task gets
    single minutes of a partition, or ``whole_partitions`` for a target that needs one
    writer for each.
    """
    tasks = int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["partition_id"] if whole_partitions else ["partition_id", "minute_id"]
    return objects.repartition(tasks, *place).sortWithinPartitions("partition_id", "minute_id", "batch_offset", "object_key")


def to_messages(records: DataFrame, target: str) -> DataFrame:
    """Outgoing messages: the target topic, the record's source partition, key
    and value unchanged (nulls kept)."""
    return records.select(
        F.lit(target).alias("topic"),
        F.col("partition_id").alias("partition"),
        *[c for c in records.columns if c not in ("partition_id",)],
    )


def messages(pending_objects: DataFrame, target: str) -> DataFrame:
    """Decode pending objects into ordered-message rows (order columns included)."""
    recs = D.explode_records(
        pending_objects, keep=("object_key", "minute_id", "partition_id", "batch_offset")
    )
    return to_messages(recs, target).select(*MESSAGE_COLUMNS)


def with_seq(msgs: DataFrame, group: tuple[str, ...] = ("partition",)) -> DataFrame:
    """Number each group's messages from 0 in replay order.

    A plain ``row_number`` over the partition would put a hot partition in one
    task. Instead: prefix sums over minute totals (few rows per partition),
    then over objects within one minute, then ``pos`` within the object.
    """
    per_obj = msgs.groupBy(*group, "minute_id", "batch_offset", "object_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_min = per_obj.groupBy(*group, "minute_id").agg(F.sum("_n").alias("_mn"))
    w_min = Window.partitionBy(*group).orderBy("minute_id").rowsBetween(Window.unboundedPreceding, -1)
    per_min = per_min.select(
        *group, "minute_id", F.coalesce(F.sum("_mn").over(w_min), F.lit(0)).alias("_mbase")
    )
    w_obj = (
        Window.partitionBy(*group, "minute_id")
        .orderBy("batch_offset", "object_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_obj = per_obj.select(
        *group, "minute_id", "object_key",
        F.coalesce(F.sum("_n").over(w_obj), F.lit(0)).alias("_obase"),
    )
    bases = per_obj.join(per_min, [*group, "minute_id"]).select(
        *group, "object_key", (F.col("_mbase") + F.col("_obase")).alias("_base")
    )
    return msgs.join(bases, [*group, "object_key"]).withColumn(
        "seq", (F.col("_base") + F.col("pos")).cast("bigint")
    ).drop("_base")


def replay_counts(pending_summary: DataFrame) -> DataFrame:
    """Messages per (minute, partition), per minute and in total.

    ``pending_summary`` has one row per pending object with its ``records``.
    Empty batches count 0; with nothing pending the result is one total row of 0.
    """
    base = pending_summary.select("minute_id", "partition_id", F.col("records").cast("bigint"))
    total = base.sparkSession.createDataFrame([(None, None, 0)], "minute_id bigint, partition_id int, records bigint")
    rolled = base.rollup("minute_id", "partition_id").agg(
        F.sum("records").alias("messages"), F.grouping_id().alias("_g")
    )
    # rollup returns no rows on empty input; a zero total row is unioned in and
    # summed away when the rollup has its own.
    zero = total.select("minute_id", "partition_id", F.col("records").alias("messages"), F.lit(3).alias("_g"))
    return (
        rolled.unionByName(zero)
        .groupBy("minute_id", "partition_id", "_g")
        .agg(F.sum("messages").cast("bigint").alias("messages"))
        .drop("_g")
    )


def replay_lag(objects: DataFrame, saved: DataFrame, rng: ReplayRange) -> DataFrame:
    """Per source partition of the range: its checkpoint's minute, and what is left to send after it.

    ``lag_minutes`` counts the calendar minutes of the range after the checkpoint, all without one,
    whether or not they hold objects; the other columns count objects still to send. A
    checkpoint that names no archive object counts as none.
    """
    place = saved.where(names.in_partition_folder(F.col("object_key")) & names.name_matches(F.col("object_key")))
    rows = objects.join(F.broadcast(C.positions(place)), "partition_id", "left")
    first, last = (minute_ts(F.lit(x)) for x in (rng.start, rng.end))
    every = minutes_between(first, last)
    after = minute_index(last) - minute_index(minute_id_ts(F.col("checkpoint_minute")))
    pending = C.after_position()
    return rows.groupBy("partition_id").agg(
        F.first("ck_minute_id").alias("checkpoint_minute"),
        F.count_distinct(F.when(pending, F.col("minute_id"))).alias("pending_minutes"),
        F.count_if(pending).alias("pending_objects"),
        F.coalesce(F.sum(F.when(pending, F.col("size_bytes"))), F.lit(0)).alias("pending_bytes"),
    ).select(
        "partition_id", "checkpoint_minute",
        F.coalesce(F.greatest(F.least(after, every), F.lit(0)), every).cast("bigint").alias("lag_minutes"),
        "pending_minutes", "pending_objects", "pending_bytes",
    )


def replay_bytes(msgs: DataFrame) -> DataFrame:
    """Payload and key bytes sent per target partition."""
    vlen = F.coalesce(F.length("value"), F.lit(0))
    return msgs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(vlen).cast("bigint").alias("value_bytes"),
        F.sum(F.coalesce(F.octet_length("key"), F.lit(0))).cast("bigint").alias("key_bytes"),
        F.max(F.length("value")).cast("bigint").alias("largest_value"),
    )


def replay_dedup(msgs: DataFrame) -> DataFrame:
    """Keep the first occurrence in send order of each (partition, key, value).

    Grouping treats nulls as equal; ``min_by`` and ``count`` combine map-side,
    so a message repeated very often is reduced before the shuffle.
    """
    order = F.struct("minute_id", "batch_offset", "object_key", "pos")
    return msgs.groupBy("partition", "key", "value").agg(
        F.min_by(F.struct("object_key", "pos"), order).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "partition",
        F.col("_first.object_key").alias("object_key"),
        F.col("_first.pos").alias("pos"),
        "key",
        "value",
        "copies",
    )
