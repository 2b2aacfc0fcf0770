"""The replay job: resumable, chunked, write-then-commit, at least once.

For each calendar-hour chunk of the range, in time order:

1. read the checkpoint store (including commits of earlier chunks),
2. plan the chunk's pending objects, put them in send order and decode them,
3. write them to the sink (a failed write fails the run and commits nothing),
4. append the chunk's checkpoints: per partition sent, the last object.

A crash between 3 and 4 repeats at most one chunk on rerun; nothing is lost.
Checkpoint ids use the whole range, so a rerun of the same range resumes and
repeating a finished range sends nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.minutes import parse_minute_text
from ..functions.routing import route_by_key
from ..operators import checkpoints as C
from ..operators import decode as D
from ..operators import replay as R
from ..operators.numbering import before_each_row
from ..session import stored
from ..sinks.store import LOG_SCHEMA, CheckpointStore, TableSink


@dataclass
class ChunkResult:
    chunk_id: str
    messages: int
    committed: int


@dataclass
class ReplayResult:
    run_id: str
    chunks: list[ChunkResult] = field(default_factory=list)

    @property
    def total(self) -> int:
        return sum(c.messages for c in self.chunks)


def hour_chunks(start: str, end: str) -> list[tuple[str, str]]:
    """Cut an inclusive minute range at calendar hour boundaries."""
    s = parse_minute_text(start)
    e = parse_minute_text(end)
    out = []
    while s <= e:
        hour_end = s.replace(minute=59)
        ce = min(hour_end, e)
        out.append((f"{s:%Y%m%d%H%M}", f"{ce:%Y%m%d%H%M}"))
        s = hour_end + dt.timedelta(minutes=1)
    return out


def run_replay(
    spark: SparkSession,
    listing: DataFrame,
    store: CheckpointStore,
    sink,
    rng: R.ReplayRange,
    run_id: str | None = None,
    chunks: list[tuple[str, str]] | None = None,
) -> ReplayResult:
    """Replay ``rng`` from ``listing`` into ``sink``, committing to ``store``.

    The sink gets messages in send order within each task: single minutes of a
    partition, or whole partitions if it has ``whole_partitions`` set. ``chunks`` are
    the inclusive minute ranges written and committed in turn, by default calendar hours.

    The range's checkpoints are read once; a run owns its checkpoint id, so
    afterwards it applies its own commits (at most one row per source
    partition per chunk) to that copy instead of reading the store again.
    """
    result = ReplayResult(run_id or uuid.uuid4().hex[:12])
    if rng.reversed:
        return result
    known = _range_checkpoints(store.log(), rng)
    for lo, hi in chunks or hour_chunks(rng.start, rng.end):
        saved = R.saved_positions(spark.createDataFrame(list(known.values()), LOG_SCHEMA), rng)
        objs = R.pending(listing, None, rng, extra=("content",), within=(lo, hi), saved=saved)
        # The same plan without bodies: Catalyst prunes content from its scan.
        names_only = objs.drop("content")
        ordered = R.in_send_order(objs, getattr(sink, "whole_partitions", False))
        sent = sink.write(R.messages(ordered, rng.target), result.run_id, lo)
        commit = C.commit_rows(names_only, rng.key_prefix, rng.start, rng.end).select("checkpoint_key", "object_key")
        rows = commit.collect()
        committed = store.append(spark.createDataFrame(rows, commit.schema))
        for r in rows:
            version = known[r.checkpoint_key][2] + 1 if r.checkpoint_key in known else 1
            known[r.checkpoint_key] = (r.checkpoint_key, r.object_key, version, None)
        result.chunks.append(ChunkResult(lo, int(sent), committed))
    return result


def _range_checkpoints(log: DataFrame, rng: R.ReplayRange) -> dict:
    """Latest log row of each key of this range's checkpoint id, by key
    (at most a few per source partition)."""
    stem = f"{rng.key_prefix}{rng.start}_{rng.end}_"
    latest = C.latest_checkpoints(log.where(F.col("checkpoint_key").startswith(stem)))
    return {
        r.checkpoint_key: (r.checkpoint_key, r.object_key, r.version, r.written_at)
        for r in latest.select("checkpoint_key", "object_key", "version", "written_at").collect()
    }


def replay_into_tables(
    spark: SparkSession,
    listing: DataFrame,
    base_log: DataFrame | None,
    rng: R.ReplayRange,
    out_dir: str,
) -> tuple[ReplayResult, DataFrame, CheckpointStore]:
    """Run a replay with a Parquet sink and store under ``out_dir``; return the
    result, the written messages (with ``chunk`` = chunk's first minute) and the store."""
    store = CheckpointStore(spark, f"{out_dir}/checkpoints", base_log)
    sink = TableSink(f"{out_dir}/messages")
    result = run_replay(spark, listing, store, sink, rng)
    if not result.chunks:
        empty = spark.createDataFrame(
            [],
            "topic string, partition int, minute_id bigint, batch_offset bigint, "
            "object_key string, pos int, key string, value binary, chunk bigint",
        )
        return result, empty, store
    return result, sink.read(spark, result.run_id), store


def run_scheduled(
    listing: DataFrame, store: CheckpointStore, sink, rng: R.ReplayRange, first: dt.datetime, every: dt.timedelta
) -> list[tuple[dt.datetime, int, int, int]]:
    """Repeat a replay at ``first`` and ``every`` so often until a run has seen all objects of the range.

    A run sees the objects uploaded before it starts and resumes after the last one. Returns for each
    run its start, the objects and messages it sent, and the objects that no run ever
    sends: they came after an earlier run, but lie at or before their partition's checkpoint.
    """
    spark = listing.sparkSession
    names = R.range_objects(listing, rng, extra=("modified_at",))
    newest = names.agg(F.max("modified_at").cast("double")).first()[0]
    runs, before = [], None
    at = first
    while True:
        start = F.lit(at.timestamp()).cast("timestamp")
        seen = F.col("modified_at") < start
        new = seen if before is None else seen & (F.col("modified_at") >= before)
        saved = R.saved_positions(store.log(), rng)
        objects = C.pending_objects(names.where(seen), saved).count()
        result = run_replay(spark, listing.where(seen), store, sink, rng, chunks=[(rng.start, rng.end)])
        runs.append((at, objects, result.total, names.where(new).count() - objects))
        if newest is None or newest < at.timestamp():
            return runs
        before, at = start, at + every


def run_rerouted(listing: DataFrame, store: CheckpointStore, rng: R.ReplayRange, partitions: int, path: str) -> DataFrame:
    """Replay a range to a target with other ``partitions``, each message on the one its key routes to.

    Messages are numbered per target partition in ``seq``: by minute, source partition as text, offset, object
    key and place. They are written under ``path`` in that order, then the checkpoints of the source
    partitions are committed. Records are counted per object and target partition first, so
    a partition that gets most of them is numbered and written by many tasks.
    """
    spark = listing.sparkSession
    objects = C.pending_objects(R.range_objects(listing, rng), R.saved_positions(store.log(), rng))
    keep = ("object_key", "minute_id", "partition_id", "batch_offset")
    records = stored(D.explode_records(objects, keep).withColumn("partition", route_by_key(F.col("key"), partitions)), "rerouted-records")
    counts = records.groupBy("partition", *keep).agg(F.count(F.lit(1)).alias("records"))
    counts = counts.withColumn("source", F.col("partition_id").cast("string"))
    starts = before_each_row(counts, ["partition"], ["minute_id", "source", "batch_offset", "object_key"], start=("sum", F.col("records")))
    inside = F.row_number().over(Window.partitionBy("object_key", "partition").orderBy("pos")) - 1
    numbered = records.withColumn("_inside", inside).join(starts.select("partition", "object_key", "start"), ["partition", "object_key"])
    messages = numbered.select(
        "object_key", "pos", F.lit(rng.target).alias("topic"), "partition", (F.col("start") + F.col("_inside")).cast("bigint").alias("seq"),
        F.col("partition_id").alias("source_partition"), "key", "value",
    )
    messages.repartitionByRange("partition", "seq").sortWithinPartitions("partition", "seq").write.parquet(path)
    store.append(C.commit_rows(objects.drop("content"), rng.key_prefix, rng.start, rng.end))
    return spark.read.schema(messages.schema).parquet(path)
