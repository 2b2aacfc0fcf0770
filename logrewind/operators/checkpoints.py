"""Checkpoint operators: the upsert log of replay progress, reduced and compared.

The checkpoint store is an append-only log of upserts
(``checkpoint_key, object_key, version, written_at``). Its current value per
key is the row with the highest version; appending a newer version and
reducing on read acts as an upsert. Keys are compared exactly.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import checkpoint_keys as ck
from ..functions import names
from ..functions.minutes import DAY, each_day, minute_id_ts, minute_index
from .numbering import before_each_row

LOG_COLUMNS = ("checkpoint_key", "object_key", "version", "written_at")


def latest_checkpoints(log: DataFrame) -> DataFrame:
    """Current value of every key: the row of its highest version.

    ``writes`` counts distinct versions, so a write logged twice counts once.
    Aggregated with ``max_by``, which combines map-side: a key written very
    often never gathers its rows in one place.
    """
    latest = F.max_by(F.struct("object_key", "written_at"), "version")
    return (
        log.groupBy("checkpoint_key")
        .agg(
            latest.alias("_latest"),
            F.max("version").alias("version"),
            F.count_distinct("version").alias("writes"),
        )
        .select(
            "checkpoint_key",
            F.col("_latest.object_key").alias("object_key"),
            "version",
            F.col("_latest.written_at").alias("written_at"),
            "writes",
        )
    )


def position_columns(value_key: str = "object_key") -> dict:
    """Position (minute_id, batch_offset) read from a stored object key."""
    k = F.col(value_key)
    usable = k.isNotNull() & (k != "") & names.name_matches(k)
    return {
        "minute_id": F.when(usable, names.folder_minute_id(k)),
        "batch_offset": F.when(usable, names.batch_offset(k)),
    }


def read_checkpoints(log: DataFrame, prefix: str, start: str, end: str) -> DataFrame:
    """Saved position of each partition for exactly one range and prefix.

    Keys must equal ``<prefix><start>_<end>_<p>`` exactly. minute_id and
    batch_offset are null when the value is null, empty or unparsable.
    """
    stem = f"{prefix}{start}_{end}_"
    part_text = F.substring(F.col("checkpoint_key"), len(stem) + 1, 1 << 30)
    return (
        latest_checkpoints(log.where(F.col("checkpoint_key").startswith(stem)))
        .where(part_text.rlike(r"^[0-9]+\z") & part_text.try_cast("int").isNotNull())
        .withColumn("partition_id", part_text.try_cast("int"))
        # '07' and '7' are different keys; only the canonical spelling is this range's.
        .where(F.col("partition_id").cast("string") == part_text)
        .select(
            "partition_id",
            "object_key",
            *[c.alias(n) for n, c in position_columns().items()],
            "version",
        )
    )


def positions(saved: DataFrame) -> DataFrame:
    """Usable resume positions: partitions whose value names an object.

    A null or empty value means no checkpoint. A value that names a missing
    object still gives a position.
    """
    v = F.col("object_key")
    return saved.where(v.isNotNull() & (v != "")).select(
        "partition_id",
        F.col("minute_id").alias("ck_minute_id"),
        F.col("batch_offset").alias("ck_batch_offset"),
        F.col("object_key").alias("ck_object_key"),
    )


def after_position() -> F.Column:
    """Object strictly after its partition's checkpoint, or no checkpoint at all.

    Compared as (minute_id, batch_offset, object_key) with numeric offset.
    """
    ck_pos = F.struct(
        F.col("ck_minute_id").alias("m"), F.col("ck_batch_offset").alias("o"), F.col("ck_object_key").alias("k")
    )
    obj_pos = F.struct(
        F.col("minute_id").alias("m"), F.col("batch_offset").alias("o"), F.col("object_key").alias("k")
    )
    return F.col("ck_object_key").isNull() | (obj_pos > ck_pos)


def pending_objects(manifest: DataFrame, saved: DataFrame) -> DataFrame:
    """Objects strictly after their partition's saved position.

    ``saved`` has at most one row per source partition. The positions become one
    literal map in the filter: a filter on key-derived columns lets a
    ``binaryFile`` scan skip already-sent objects unopened, which a join cannot.
    """
    rows = positions(saved).collect()
    if not rows:
        return manifest
    text = json.dumps({r.partition_id: {"m": r.ck_minute_id, "o": r.ck_batch_offset, "k": r.ck_object_key} for r in rows})
    known = F.from_json(F.lit(text), "map<string,struct<m:bigint,o:bigint,k:string>>")
    ck = F.try_element_at(known, F.col("partition_id").cast("string"))
    obj_pos = F.struct(
        F.col("minute_id").alias("m"), F.col("batch_offset").alias("o"), F.col("object_key").alias("k")
    )
    return manifest.where(ck.isNull() | (obj_pos > ck))


def resume_status(manifest: DataFrame, saved: DataFrame, prefix: str, start: str, end: str) -> DataFrame:
    """Per (minute, partition) present in the range: ``all``, ``partial`` or ``skip``."""
    present = manifest.select("minute_id", "partition_id").distinct()
    pos = F.broadcast(positions(saved))
    ck_min = F.col("ck_minute_id")
    status = (
        F.when(F.col("ck_object_key").isNull(), F.lit("all"))
        .when(ck_min.isNull() | (ck_min < F.col("minute_id")), F.lit("all"))
        .when(ck_min > F.col("minute_id"), F.lit("skip"))
        .otherwise(F.lit("partial"))
    )
    key = F.when(
        F.col("ck_object_key").isNotNull(),
        F.concat(F.lit(f"{prefix}{start}_{end}_"), F.col("partition_id").cast("string")),
    )
    return present.join(pos, "partition_id", "left").select(
        "minute_id",
        "partition_id",
        status.alias("status"),
        key.alias("checkpoint_key"),
        F.col("ck_object_key").alias("object_key"),
    )


def commit_rows(pending: DataFrame, prefix: str, start: str, end: str) -> DataFrame:
    """Checkpoint rows one replay writes: per partition sent, its last object."""
    last = F.max(F.struct("minute_id", "batch_offset", "object_key"))
    return pending.groupBy("partition_id").agg(last.alias("_last")).select(
        F.concat(F.lit(f"{prefix}{start}_{end}_"), F.col("partition_id").cast("string")).alias(
            "checkpoint_key"
        ),
        "partition_id",
        F.col("_last.object_key").alias("object_key"),
    )


def merge_checkpoints(latest: DataFrame, commit: DataFrame) -> DataFrame:
    """Stored checkpoints after upserting a commit: committed keys take the new
    value, every other key keeps its row."""
    c = commit.select("checkpoint_key", F.col("object_key").alias("_new"))
    return latest.select("checkpoint_key", "object_key").join(c, "checkpoint_key", "full").select(
        "checkpoint_key",
        F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("object_key")).alias("object_key"),
        F.col("_new").isNotNull().alias("changed"),
    )


def checkpoint_history(log: DataFrame) -> DataFrame:
    """Audit of each key's upsert log: rows, distinct writes, repeats, first and
    last write, and writes of a null or empty value."""
    empty_version = F.when(F.col("object_key").isNull() | (F.col("object_key") == ""), F.col("version"))
    return log.groupBy("checkpoint_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("version").alias("writes"),
        (F.count(F.lit(1)) - F.count_distinct("version")).alias("repeated_rows"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.count_distinct(empty_version).alias("null_values"),
    )


def checkpoint_key_check(log: DataFrame) -> DataFrame:
    """Which distinct keys parse as a range checkpoint id, and their parts."""
    keys = log.select("checkpoint_key").distinct()
    parts = ck.parse_checkpoint_key(F.col("checkpoint_key"))
    return keys.select("checkpoint_key", *[c.alias(n) for n, c in parts.items()])


def parsed_latest(log: DataFrame) -> DataFrame:
    """Latest checkpoints whose key parses (prefix may be empty) and whose value
    names an archive object: range, partition, value topic and position."""
    parts = ck.parse_checkpoint_key(F.col("checkpoint_key"), allow_empty_prefix=True)
    v = F.col("object_key")
    value_ok = v.isNotNull() & names.in_partition_folder(v) & names.name_matches(v)
    return (
        latest_checkpoints(log)
        .select(
            "checkpoint_key",
            "object_key",
            "written_at",
            parts["valid"].alias("_valid"),
            parts["range_start"].alias("range_start"),
            parts["range_end"].alias("range_end"),
            parts["partition_id"].alias("partition_id"),
            names.folder_topic(v).alias("topic"),
            names.folder_minute_id(v).alias("ck_minute_id"),
            names.batch_offset(v).alias("ck_batch_offset"),
            value_ok.alias("_value_ok"),
        )
        .where(F.col("_valid") & F.col("_value_ok"))
        .drop("_valid", "_value_ok")
        .withColumn("ck_object_key", F.col("object_key"))
    )


def dangling_checkpoints(latest: DataFrame, listing: DataFrame) -> DataFrame:
    """Latest checkpoints whose non-empty value equals no key in the listing."""
    v = F.col("object_key")
    keys = listing.select("object_key")
    return (
        latest.where(v.isNotNull() & (v != ""))
        .join(keys, "object_key", "left_anti")
        .select("checkpoint_key", "object_key", "version")
    )


def skipped_late_objects(checkpoints: DataFrame, manifest: DataFrame) -> DataFrame:
    """Objects at or before a checkpoint's position that landed after it was
    written: a batch replay of that range never sends them.

    Checkpoints meet objects by topic, partition and calendar day, for the days from the start of the
    range, or the archive's first object, to the checkpoint's own minute.
    """
    first_day = manifest.agg(F.min("minute_id")).first()[0]
    upto = F.least("range_end", "ck_minute_id")
    bounds = [minute_id_ts(x) for x in (F.greatest("range_start", F.lit(first_day or 0)), upto)]
    cks = each_day(checkpoints.withColumnRenamed("object_key", "value"), *bounds)
    objs = manifest.select(
        F.col("object_key").alias("key"), "object_key", "topic", "partition_id", "minute_id", "batch_offset", "modified_at",
        F.floor(minute_index(minute_id_ts(F.col("minute_id"))) / DAY).alias("day"),
    )
    return _late(objs.join(cks, ["topic", "partition_id", "day"]))


def _late(pairs: DataFrame) -> DataFrame:
    return pairs.where(
        F.col("minute_id").between(F.col("range_start"), F.col("range_end"))
        & ~after_position()
        & (F.col("modified_at") > F.col("written_at"))
    ).select("checkpoint_key", F.col("key").alias("object_key"), "modified_at", "written_at")


def replay_progress(checkpoints: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per parsed checkpoint: objects of its topic, partition and range already
    sent (at or before the position) and remaining (strictly after).

    Both follow from three ranks among the partition's objects: where the range begins and
    ends, and at the position. Checkpoints and objects are sorted together for these, never paired.
    """
    none = F.lit(None)

    # By minute, then side: before the minute's objects (0), among them (1) or after them (2).
    def place(lookup: str, minute: str, side: int, offset: Column, key: Column) -> Column:
        return F.struct(
            F.lit(lookup).alias("lookup"), F.col(minute).alias("minute_id"), F.lit(side).alias("side"),
            offset.cast("bigint").alias("batch_offset"), key.cast("string").alias("object_key"),
        )

    places = F.array(
        place("begin", "range_start", 0, none, none), place("end", "range_end", 2, none, none),
        place("sent", "ck_minute_id", 1, F.col("ck_batch_offset"), F.col("ck_object_key")),
    )
    cks = checkpoints.select("checkpoint_key", "topic", "range_start", "range_end", "partition_id", F.explode(places).alias("at"))
    cks = cks.select("checkpoint_key", "topic", "range_start", "range_end", "partition_id", "at.*")
    # An object sorts before a lookup of the same place, since its lookup is null.
    rows = cks.unionByName(manifest.select("topic", "partition_id", "minute_id", F.lit(1).alias("side"), "batch_offset", "object_key"), allowMissingColumns=True)
    order = ["minute_id", "side", "batch_offset", "object_key", "lookup", "checkpoint_key"]
    ranked = before_each_row(rows, ["topic", "partition_id"], order, objects=("sum", F.col("lookup").isNull().cast("int")))

    def rank(lookup: str) -> Column:
        return F.max(F.when(F.col("lookup") == lookup, F.col("objects")))

    begin, end = rank("begin"), F.greatest(rank("begin"), rank("end"))
    sent = F.least(F.greatest(rank("sent"), begin), end)
    return ranked.where(F.col("lookup").isNotNull()).groupBy("checkpoint_key", "topic", "range_start", "range_end", "partition_id").agg(
        (sent - begin).cast("bigint").alias("done"), (end - sent).cast("bigint").alias("remaining")
    )
