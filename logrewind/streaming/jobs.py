"""Streaming jobs over the service's tables, run until the input is consumed.

Each job reads its table as a stream (new Parquet files as they land), runs
with ``availableNow`` so the test and batch back-fill paths finish on their
own, and returns the table the stream maintains. In production the same
stream functions run with a processing-time trigger on a landing folder or,
for archives, on the archive itself (:func:`streams.archive_file_stream`).

``out_dir`` holds a stream's output and progress. A job called again with the same
folder continues where it stopped; without one, each call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.replay import MESSAGE_COLUMNS
from ..session import run_dir
from ..sources.archive import read_table
from . import streams as S


def _path(tables_dir: str, name: str) -> str:
    # A glob, so the stream treats the table as files under its folder whether
    # it is a single Parquet file or a folder of part files.
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def replay_stream(
    spark: SparkSession, tables_dir: str, source: str = "edge-events", target: str = "edge-replay",
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the archive listing and publish each increment's records on their source partitions."""
    out = out_dir or run_dir(spark, "replay-stream")
    listing = S.table_stream(spark, _path(tables_dir, "archive_objects"), S.LISTING_SCHEMA)
    S.replay_stream(listing, source, target, out).awaitTermination()
    return spark.read.parquet(f"{out}/messages").select(*MESSAGE_COLUMNS)


def stream_archive_counts(
    spark: SparkSession, tables_dir: str, topics=("edge-events", "win.notices"), out_dir: str | None = None
) -> DataFrame:
    """Stream the archive listing and keep objects and records per topic and minute, late objects included."""
    out = out_dir or run_dir(spark, "archive-counts-stream")
    listing = S.table_stream(spark, _path(tables_dir, "archive_objects"), S.LISTING_SCHEMA)
    S.archive_counts_stream(listing, tuple(topics), out).awaitTermination()
    return S.archive_counts(spark, out)


def stream_keyed_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream keyed messages and publish each increment to the partitions their keys route to."""
    out = out_dir or run_dir(spark, "keyed-publish-stream")
    keyed = S.table_stream(spark, _path(tables_dir, "keyed_messages"), S.KEYED_SCHEMA)
    layout = read_table(spark, tables_dir, "topic_layout")
    S.keyed_publish_stream(keyed, layout, out).awaitTermination()
    return spark.read.parquet(f"{out}/messages").select("msg_id", "topic", "partition", "key", "value")


def stream_checkpoint_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the checkpoint log into a table holding each key's latest value."""
    out = out_dir or run_dir(spark, "checkpoint-compaction-stream")
    log = S.table_stream(spark, _path(tables_dir, "replay_checkpoints"), S.CHECKPOINT_LOG_SCHEMA)
    S.checkpoint_compaction_stream(log, out).awaitTermination()
    return S.compacted_checkpoints(spark, out).select(
        "checkpoint_key", "object_key", "version", F.col("written_at")
    )
