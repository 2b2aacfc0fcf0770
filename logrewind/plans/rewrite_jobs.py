"""Jobs that write a topic's archive anew: compacted, or without a user's messages.

Both leave the old archive as it is and write the new one as files under a new root,
which :func:`logrewind.sources.archive.scan_files` and every replay read like the old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode as D
from ..operators import manifest as M
from ..operators import rewrite as W
from ..session import run_dir
from ..sinks.archive_files import write_objects
from ..sources.archive import read_listing, scan_files


def archived_records(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All records of the archive files under ``root``: object_key, pos, key, value."""
    return D.explode_records(M.archive_manifest(scan_files(spark, root, topic), topic, extra=("content",)))


def compact_archive(spark: SparkSession, tables_dir: str, topic: str = "edge-events", root: str | None = None) -> DataFrame:
    """Rewrite a topic's many small objects as one for each minute and partition, under ``root``
    (default: a new folder); returns the records read back from there.

    A fresh replay of the new archive sends the same messages in the same order.
    """
    root = root or run_dir(spark, "compacted-archive")
    objects = M.archive_manifest(read_listing(spark, tables_dir), topic, extra=("content",))
    write_objects(W.merge_objects(objects, topic), root)
    return archived_records(spark, root, topic)


def write_without_user(listing: DataFrame, topic: str, user_id: int, root: str) -> int:
    """Write a topic's archive under ``root`` without a user's records; returns how many these were.

    Objects keep their keys, so stored checkpoints keep their meaning.
    """
    spark = listing.sparkSession
    rewritten = W.remove_records(M.archive_manifest(listing, topic, extra=("content",)), W.belongs_to_user(user_id))
    staged = run_dir(spark, "rewritten-objects")
    rewritten.write.parquet(staged)
    rewritten = spark.read.parquet(staged)
    write_objects(rewritten, root)
    return rewritten.agg(F.coalesce(F.sum("removed"), F.lit(0))).first()[0]


def erase_user(
    spark: SparkSession, tables_dir: str, topic: str = "edge-events", user_id: int = 424242, root: str | None = None
) -> DataFrame:
    """Erase a user from a topic's whole archive, written anew under ``root`` (default: a new
    folder); returns the records read back from there."""
    root = root or run_dir(spark, "erased-archive")
    write_without_user(read_listing(spark, tables_dir), topic, user_id, root)
    return archived_records(spark, root, topic)
