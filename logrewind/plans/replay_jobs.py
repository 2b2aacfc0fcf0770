"""Replay, checkpoint, request and keyed-message jobs over the service's tables.

Each job takes a session and the folder holding the service's Parquet tables,
plus parameters whose defaults name the deployment's topics and ranges.
Jobs that publish write to a Parquet sink and an append-only checkpoint log
under the session's work folder (``spark.checkpoint.dir``) and return what
they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checkpoints as C
from ..operators import decode as D
from ..operators import keyed as K
from ..operators import manifest as M
from ..operators import replay as R
from ..operators import requests as Q
from ..session import run_dir, work_dir
from ..sinks.store import CheckpointStore, TableSink
from ..sources.archive import read_listing, read_table, scan_files
from . import request_replay as RR
from .replay_job import ReplayResult, replay_into_tables, run_replay, run_rerouted, run_scheduled

EDGE_RANGE = dict(
    source="edge-events", target="edge-replay", start="202510312350", end="202511010009",
    prefix="edge-events>edge-replay_",
)


def _inputs(spark: SparkSession, tables_dir: str):
    return read_listing(spark, tables_dir), read_table(spark, tables_dir, "replay_checkpoints")


def _range(source, target, start, end, prefix) -> R.ReplayRange:
    return R.ReplayRange(source, target, str(start), str(end), prefix)


# -- replay ------------------------------------------------------------------


def replay_range(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Run a resumable replay of one range (chunked by hour, write then commit)
    and return the messages it wrote, with their order columns."""
    rng = _range(**{**EDGE_RANGE, **params})
    listing, log = _inputs(spark, tables_dir)
    _, msgs, _ = replay_into_tables(spark, listing, log, rng, run_dir(spark, "replay"))
    return msgs.select(*R.MESSAGE_COLUMNS)


def resume_replay(
    spark: SparkSession, tables_dir: str, out_dir: str, sink=None, archive_root: str | None = None, **params
) -> ReplayResult:
    """Replay one range, continuing from the progress kept in ``out_dir``; returns the message count per chunk.

    A second run of a finished range sends nothing. Messages go to ``sink``, by default
    Parquet files in ``out_dir``. Objects come from the files under ``archive_root`` if
    it is given, else from the listing table.
    """
    listing, log = _inputs(spark, tables_dir)
    if archive_root is not None:
        return replay_files(spark, archive_root, out_dir, sink, log, **params)
    store = CheckpointStore(spark, f"{out_dir}/checkpoints", log)
    return run_replay(spark, listing, store, sink or TableSink(f"{out_dir}/messages"), _range(**{**EDGE_RANGE, **params}))


def replay_files(
    spark: SparkSession, archive_root: str, out_dir: str, sink=None, log: DataFrame | None = None, **params
) -> ReplayResult:
    """Replay one range from the archive files under ``archive_root``, with no other input.

    Like :func:`resume_replay`, on top of the checkpoints in ``log`` if given. An empty or
    undecodable file fails the run, naming its path, before anything of its hour is committed.
    """
    rng = _range(**{**EDGE_RANGE, **params})
    listing = scan_files(spark, archive_root, rng.source, start=rng.start, end=rng.end)
    store = CheckpointStore(spark, f"{out_dir}/checkpoints", log)
    return run_replay(spark, listing, store, sink or TableSink(f"{out_dir}/messages"), rng)


def replay_chunked(
    spark: SparkSession, tables_dir: str, start: str = "202510312130", end: str = "202511010329", **params
) -> DataFrame:
    """The whole-archive replay in calendar-hour chunks; rows carry their chunk."""
    rng = _range(**{**EDGE_RANGE, "start": start, "end": end, **params})
    listing, log = _inputs(spark, tables_dir)
    _, msgs, _ = replay_into_tables(spark, listing, log, rng, run_dir(spark, "replay"))
    return msgs.select(F.col("chunk").cast("bigint").alias("chunk_hour"), *R.MESSAGE_COLUMNS)


def replay_scheduled(
    spark: SparkSession, tables_dir: str, start: str = "202510312130", end: str = "202511010329",
    first: dt.datetime = dt.datetime(2025, 11, 1, tzinfo=dt.UTC), every: dt.timedelta = dt.timedelta(hours=6), **params,
) -> DataFrame:
    """Repeat a replay while the archive still fills: per run, what it sent and what no run will ever send."""
    rng = _range(**{**EDGE_RANGE, "start": start, "end": end, **params})
    listing, log = _inputs(spark, tables_dir)
    out = run_dir(spark, "scheduled-replay")
    runs = run_scheduled(listing, CheckpointStore(spark, f"{out}/checkpoints", log), TableSink(f"{out}/messages"), rng, first, every)
    return spark.createDataFrame(runs, "run_at timestamp, objects bigint, messages bigint, skipped_objects bigint")


def replay_lag_by_partition(
    spark: SparkSession, tables_dir: str, start: str = "202510312200", end: str = "202511010329", **params
) -> DataFrame:
    """How far each source partition of a range is behind its end, to size a catch-up run."""
    rng = _range(**{**EDGE_RANGE, "start": start, "end": end, **params})
    listing, log = _inputs(spark, tables_dir)
    return R.replay_lag(R.range_objects(listing, rng, extra=()), R.saved_positions(log, rng), rng)


def replay_rerouted(
    spark: SparkSession, tables_dir: str, target: str = "edge-replay-small", start: str = "202510312130", end: str = "202511010329", **params
) -> DataFrame:
    """Replay a range afresh to a target with another partition count, by key; returns what was written."""
    rng = _range(**{**EDGE_RANGE, "target": target, "start": start, "end": end, "prefix": None, **params})
    layout = read_table(spark, tables_dir, "topic_layout").where(F.col("topic") == rng.target).first()
    if layout is None:
        raise ValueError(f"no topic {rng.target!r} in the layout")
    out = run_dir(spark, "rerouted-replay")
    store = CheckpointStore(spark, f"{out}/checkpoints")
    return run_rerouted(read_listing(spark, tables_dir), store, rng, layout.partitions, f"{out}/messages")


def planned_messages(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The messages a replay would send now, without writing (a dry run)."""
    rng = _range(**{**EDGE_RANGE, **params})
    listing, log = _inputs(spark, tables_dir)
    return R.messages(R.pending(listing, log, rng), rng.target)


def replay_order(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Send order of a replay: ``seq`` per partition from 0.

    Numbering reads the records three times (per-minute and per-object counts,
    then the records themselves), so the decoded order columns are written once
    to the checkpoint folder and every branch reads that copy instead of
    decoding the objects again.
    """
    work_dir(spark)
    msgs = planned_messages(spark, tables_dir, **params).select(
        "partition", "minute_id", "batch_offset", "object_key", "pos", "key"
    ).checkpoint(eager=True)
    return R.with_seq(msgs).select("partition", "seq", "object_key", "pos", "key")


def publish(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Publish a replay to the table sink and return the written rows with
    their per-partition send sequence."""
    written = replay_range(spark, tables_dir, **params)
    return R.with_seq(written).select("topic", "partition", "seq", "key", "value")


def replay_bytes(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Messages, payload and key bytes a replay would send per target partition."""
    return R.replay_bytes(planned_messages(spark, tables_dir, **params))


def replay_dedup(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """A replay's messages with repeats removed, keeping each first occurrence in send order."""
    return R.replay_dedup(planned_messages(spark, tables_dir, **params))


def replay_counts(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Messages a replay would send per minute and partition, per minute and in total (0 when none)."""
    rng = _range(**{**EDGE_RANGE, **params})
    listing, log = _inputs(spark, tables_dir)
    pend = R.pending(listing, log, rng)
    summ = D.summarize_objects(pend, keep=("object_key", "minute_id", "partition_id"))
    return R.replay_counts(D.decodable(summ))


def pending_objects(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Objects of the range still to be sent: strictly after each partition's checkpoint."""
    rng = _range(**{**EDGE_RANGE, **params})
    listing, log = _inputs(spark, tables_dir)
    return R.pending(listing, log, rng, extra=()).select(
        "object_key", "minute_id", "partition_id", "batch_offset", "codec"
    )


def resume_status(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """For each minute and partition of the range, whether a rerun sends all, part or none of it."""
    rng = _range(**{**EDGE_RANGE, **params})
    listing, log = _inputs(spark, tables_dir)
    objs = R.range_objects(listing, rng, extra=())
    return C.resume_status(objs, R.saved_positions(log, rng), rng.key_prefix, rng.start, rng.end)


def commit_checkpoints(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Run the replay and return the checkpoint rows it appended after writing."""
    rng = _range(**{**EDGE_RANGE, **params})
    listing, log = _inputs(spark, tables_dir)
    _, _, store = replay_into_tables(spark, listing, log, rng, run_dir(spark, "replay"))
    latest = C.latest_checkpoints(store.own_log())
    stem = f"{rng.key_prefix}{rng.start}_{rng.end}_"
    return latest.select(
        "checkpoint_key",
        F.substring(F.col("checkpoint_key"), len(stem) + 1, 1 << 30).cast("int").alias("partition_id"),
        "object_key",
    )


def merge_checkpoints(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Stored checkpoints after a replay's commit, written as a new table."""
    rng = _range(**{**EDGE_RANGE, **params})
    listing, log = _inputs(spark, tables_dir)
    commit = C.commit_rows(R.pending(listing, log, rng, extra=()), rng.key_prefix, rng.start, rng.end)
    merged = C.merge_checkpoints(C.latest_checkpoints(log), commit)
    out = run_dir(spark, "merged-checkpoints")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# -- checkpoints ---------------------------------------------------------------


def latest_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every checkpoint key: the row of its highest version."""
    return C.latest_checkpoints(read_table(spark, tables_dir, "replay_checkpoints"))


def read_checkpoints(
    spark: SparkSession, tables_dir: str, prefix: str = "ro_",
    start: str = "202510312350", end: str = "202511010009",
) -> DataFrame:
    """Saved position of each partition for exactly one range and prefix."""
    return C.read_checkpoints(read_table(spark, tables_dir, "replay_checkpoints"), prefix, start, end)


def checkpoint_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checkpoint key: log rows, distinct writes, repeats, first and last write."""
    return C.checkpoint_history(read_table(spark, tables_dir, "replay_checkpoints"))


def checkpoint_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which checkpoint keys parse as a range checkpoint id, and their parts."""
    return C.checkpoint_key_check(read_table(spark, tables_dir, "replay_checkpoints"))


def dangling_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoints whose current value names no object in the archive."""
    listing, log = _inputs(spark, tables_dir)
    return C.dangling_checkpoints(C.latest_checkpoints(log), listing)


def skipped_late_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects a batch replay skips because they landed behind a checkpoint already written."""
    listing, log = _inputs(spark, tables_dir)
    man = M.archive_manifest(listing, None, strict=False, extra=("modified_at",))
    return C.skipped_late_objects(C.parsed_latest(log), man)


def replay_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checkpointed range and partition, objects already sent and still to send."""
    listing, log = _inputs(spark, tables_dir)
    man = M.archive_manifest(listing, None, strict=False)
    return C.replay_progress(C.parsed_latest(log), man)


# -- requests --------------------------------------------------------------------


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "replay_requests")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's bounds checked as calendar minutes, with its length in minutes."""
    return Q.validate_requests(_requests(spark, tables_dir))


def minute_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar minute of each valid request's range with its archive folder prefix."""
    return Q.request_minutes(Q.validated(_requests(spark, tables_dir))).select("request_id", "minute_id", "prefix")


def request_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of each valid request's range in which its source topic has no object."""
    man = M.archive_manifest(read_listing(spark, tables_dir), None, strict=False)
    return Q.request_gaps(_requests(spark, tables_dir), man)


def target_partition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source partitions in each request's range that its target topic lacks."""
    man = M.archive_manifest(read_listing(spark, tables_dir), None, strict=False)
    return Q.target_partition_check(_requests(spark, tables_dir), man, read_table(spark, tables_dir, "topic_layout"))


def request_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose different range overlaps another of the same topics, so both resend the shared minutes."""
    return Q.request_overlap(_requests(spark, tables_dir))


def repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests submitted again within minutes under a new id, with the first of each chain."""
    return Q.repeated_requests(_requests(spark, tables_dir))


def checkpoint_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose checkpoint ids coincide with those of other topics' requests."""
    return Q.checkpoint_key_collisions(_requests(spark, tables_dir))


def replay_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and message count of every request, each evaluated alone against the stored checkpoints."""
    listing, log = _inputs(spark, tables_dir)
    return RR.request_counts(
        spark, _requests(spark, tables_dir), listing, log, read_table(spark, tables_dir, "topic_layout")
    )


def merged_request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest replays that send every requested minute once, with the messages of each."""
    listing, layout = read_listing(spark, tables_dir), read_table(spark, tables_dir, "topic_layout")
    return RR.merged_request_plan(spark, _requests(spark, tables_dir), listing, layout)


def request_queue_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All requests run in submission order, each seeing the commits of the earlier ones.
    The commits land in ``checkpoints`` under ``out_dir`` (default: a new work folder)."""
    listing, log = _inputs(spark, tables_dir)
    return RR.run_queue(
        spark, _requests(spark, tables_dir), listing, log, read_table(spark, tables_dir, "topic_layout"), out_dir
    )


def request_queue_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the request queue and reports each failed request: the calendar
    hour its run stopped in, why (unparsable name, undecodable object, or a
    partition missing on the target), and an object of that hour that caused
    it, so operators know what to fix before resubmitting."""
    listing, log = _inputs(spark, tables_dir)
    out = run_dir(spark, "request-queue")
    RR.run_queue(
        spark, _requests(spark, tables_dir), listing, log, read_table(spark, tables_dir, "topic_layout"), out
    )
    return RR.queue_failures(spark, out)


# -- keyed messages -------------------------------------------------------------


def _keyed(spark, tables_dir):
    return read_table(spark, tables_dir, "keyed_messages"), read_table(spark, tables_dir, "topic_layout")


def route_by_key(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """Partition of each keyed message from its key's last ``_`` token, over ``n`` partitions."""
    return K.route(read_table(spark, tables_dir, "keyed_messages"), n)


def unroutable_keys(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """Messages whose key has no usable numeric suffix, quarantined in a side table."""
    bad = K.unroutable_keys(read_table(spark, tables_dir, "keyed_messages"))
    if not quarantine:
        return bad
    out = run_dir(spark, "unroutable-keys")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def publish_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish keyed messages on their routed partitions to the table sink,
    in send order, and return what was written."""
    keyed, layout = _keyed(spark, tables_dir)
    rows = K.publish_by_key(keyed, layout)
    out = run_dir(spark, "keyed-publish")
    # Files are sorted by (topic, partition, seq); seq carries the send order,
    # so a heavy partition needs no single writer here.
    rows.sortWithinPartitions("topic", "partition", "seq").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def keyed_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages that repeat the previous message of their producer batch."""
    return K.keyed_retry_duplicates(read_table(spark, tables_dir, "keyed_messages"))


def keyed_publish_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routed partition: messages, first and last sent, and messages created out of order."""
    return K.keyed_publish_order(*_keyed(spark, tables_dir))


def keyed_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routed partition: messages, null keys and the heaviest key with its count."""
    return K.keyed_batch_counts(*_keyed(spark, tables_dir))
