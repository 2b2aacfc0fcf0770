"""Structured Streaming jobs: replay, counts, keyed publish and checkpoint compaction.

Each stream reads new rows (or new archive files) with a declared schema and
handles every micro-batch with ``foreachBatch``. Outputs are written to
``<out>/<table>/batch=<id>`` with overwrite, so a batch replayed after a crash
replaces its own earlier attempt: together with the stream's checkpoint of
files seen, a restart never adds rows of a committed increment twice.

State stays in tables, not in the state store: counts are per-batch partial
sums (summed on read), and the checkpoint table is a snapshot with the changes
since, merged now and then. Late objects are never dropped;
they add to their own minute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import checkpoints as C
from ..operators import decode as D
from ..operators import keyed as K
from ..operators import manifest as M
from ..operators import replay as R
from ..sources.archive import read_optional

LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp, etag string, content binary"
KEYED_SCHEMA = (
    "msg_id bigint, target_topic string, batch_id bigint, batch_pos int, key string, "
    "value binary, created_at timestamp"
)
CHECKPOINT_LOG_SCHEMA = "checkpoint_key string, object_key string, version bigint, written_at timestamp"


def table_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def archive_file_stream(
    spark: SparkSession, root: str, topic: str, period: str = "minutely", max_files: int | None = None
) -> DataFrame:
    """New archive files of a topic as a listing stream (``binaryFile`` source)."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.load(f"{root.rstrip('/')}/topics/{topic}/{period}")
    key = F.regexp_extract(F.col("path"), f"^.*/(topics/[^/]+/{period}/[0-9]{{4}}/.*)$", 1)
    return df.select(
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def _start(
    stream: DataFrame, out: str, handler: Callable[[DataFrame, int], None], available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{out}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_path(out: str, table: str, batch_id: int) -> str:
    return f"{out}/{table}/batch={batch_id}"


def replay_stream(listing: DataFrame, source: str, target: str, out: str, **kw) -> StreamingQuery:
    """Publish each increment's records of ``source`` to ``target`` on their
    source partitions, ordered within the increment; fails on an undecodable object."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        man = M.archive_manifest(batch, source, strict=True, extra=("content",))
        msgs = R.messages(man, target)
        (
            msgs.repartition("partition", "minute_id")
            .sortWithinPartitions("partition", "minute_id", "batch_offset", "object_key", "pos")
            .write.mode("overwrite")
            .parquet(_batch_path(out, "messages", batch_id))
        )

    return _start(listing, out, handle, **kw)


def archive_counts_stream(listing: DataFrame, topics: tuple[str, ...], out: str, **kw) -> StreamingQuery:
    """Per-batch objects and records per (topic, minute); see :func:`archive_counts`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        man = M.archive_manifest(batch, None, strict=False, extra=("content",)).where(F.col("topic").isin(*topics))
        summ = D.decodable(D.summarize_objects(man, keep=("object_key", "topic", "minute_id")))
        part = summ.groupBy("topic", "minute_id").agg(
            F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")
        )
        part.write.mode("overwrite").parquet(_batch_path(out, "counts", batch_id))

    return _start(listing, out, handle, **kw)


def archive_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: the per-batch partial sums, added up."""
    return spark.read.parquet(f"{out}/counts").groupBy("topic", "minute_id").agg(
        F.sum("objects").cast("bigint").alias("objects"), F.sum("records").cast("bigint").alias("records")
    )


def keyed_publish_stream(keyed: DataFrame, layout: DataFrame, out: str, **kw) -> StreamingQuery:
    """Route each increment's keyed messages and write them in send order."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = K.routed(batch, layout)
        (
            msgs.select("msg_id", "topic", "partition", "key", "value", "batch_id", "batch_pos")
            .repartitionByRange("topic", "partition", "batch_id", "batch_pos")
            .sortWithinPartitions("topic", "partition", "batch_id", "batch_pos")
            .write.mode("overwrite")
            .parquet(_batch_path(out, "messages", batch_id))
        )

    return _start(keyed, out, handle, **kw)


def checkpoint_compaction_stream(log: DataFrame, out: str, merge_every: int = 20, **kw) -> StreamingQuery:
    """Upsert each increment of the checkpoint log into a keyed table.

    An increment writes only its own highest version per key. Every ``merge_every``
    increments, these changes and the last snapshot are merged into a new snapshot, so
    neither a write nor a read grows with the number of increments. A lower or repeated
    version changes nothing.
    """
    spark = log.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        _latest_rows(batch).write.mode("overwrite").parquet(_batch_path(out, "changes", batch_id))
        if (batch_id + 1) % merge_every == 0:
            merged = compacted_checkpoints(spark, out, before=batch_id)
            merged.write.mode("overwrite").parquet(_batch_path(out, "snapshots", batch_id))

    return _start(log, out, handle, **kw)


def _latest_rows(log: DataFrame) -> DataFrame:
    return C.latest_checkpoints(log).select("checkpoint_key", "object_key", "version", "written_at")


def compacted_checkpoints(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Each key's latest value: the newest snapshot (older than increment ``before``) and the changes since."""
    schema = CHECKPOINT_LOG_SCHEMA + ", batch bigint"
    snapshots = read_optional(spark, f"{out}/snapshots", schema)
    if before is not None:
        snapshots = snapshots.where(F.col("batch") < before)
    top = snapshots.agg(F.max("batch")).first()[0]
    changes = read_optional(spark, f"{out}/changes", schema)
    if top is not None:
        changes = snapshots.where(F.col("batch") == top).unionByName(changes.where(F.col("batch") > top))
    return _latest_rows(changes)
