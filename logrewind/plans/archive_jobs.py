"""Archive jobs over the service's tables: manifests, decoding and reports.

Each job takes a session and the folder holding the service's Parquet tables
(``archive_objects``, ``replay_checkpoints``, ...), plus its parameters, and
returns a lazy DataFrame. Defaults name the deployment's topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive_stats as S
from ..operators import decode as D
from ..operators import manifest as M
from ..session import run_dir, work_dir
from ..sources.archive import read_listing

REPORT_TOPICS = ("edge-events", "win.notices")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing(spark, tables_dir)


def archive_manifest(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """Typed objects of one topic from keys alone; fails on an unparsable name."""
    return M.archive_manifest(_listing(spark, tables_dir), topic, strict=True)


def drop_folder_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows that are not folder markers (keys ending in ``/``), before anything parses names."""
    return M.drop_folder_markers(_listing(spark, tables_dir)).select("object_key", "size_bytes", "modified_at")


def stray_objects(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """Keys that are not readable objects, with their reason, written to a
    quarantine table apart from the manifest and returned from it."""
    stray = M.stray_objects(_listing(spark, tables_dir))
    if not quarantine:
        return stray
    out = run_dir(spark, "stray-objects")
    stray.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def misfiled_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose file name disagrees with their folder on minute or partition; replay follows the folder."""
    return M.misfiled_objects(M.archive_manifest(_listing(spark, tables_dir), None, strict=False))


def discover_partitions(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """Source partitions present in each minute of a topic, with their object counts."""
    return M.discover_partitions(M.archive_manifest(_listing(spark, tables_dir), topic))


def scan_archive(
    spark: SparkSession, tables_dir: str, topic: str = "win.notices",
    start: str = "202510312200", end: str = "202511010329",
) -> DataFrame:
    """Objects of a topic whose folder minute lies in [start, end], with content."""
    man = M.archive_manifest(_listing(spark, tables_dir), topic, extra=("content",), minutes=(int(start), int(end)))
    return man.select(
        "object_key", "minute_id", "partition_id", "batch_offset", "codec", "content"
    )


def read_objects(
    spark: SparkSession, tables_dir: str, topic: str = "edge-events",
    start: str = "202510312350", end: str = "202511010009",
) -> DataFrame:
    """Complete bytes of each object in the range, failing if a length differs
    from the listed size."""
    man = M.archive_manifest(_listing(spark, tables_dir), topic, extra=("content",), minutes=(int(start), int(end)))
    length = F.coalesce(F.length("content"), F.lit(0)).cast("bigint")
    checked = F.when(length == F.col("size_bytes"), length).otherwise(
        F.raise_error(F.concat(F.lit("object size differs from listing: "), F.col("object_key")))
    )
    return man.select(
        "object_key", checked.alias("length"), F.coalesce("content", F.lit(b"")).alias("content")
    )


def decompress_objects(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """Every object of a topic decompressed by its last suffix (gzip, bzip2, LZO1X blocks, else as stored)."""
    man = M.archive_manifest(_listing(spark, tables_dir), topic, extra=("content",))
    return D.decompress_objects(man, keep=("object_key", "codec")).select(
        "object_key", "codec", "raw_length", "raw"
    )


def _decompress_codec(spark, tables_dir, topic, codec) -> DataFrame:
    man = M.archive_manifest(_listing(spark, tables_dir), topic, extra=("content",))
    return D.decompress_objects(man.where(F.col("codec") == codec), keep=("object_key",)).select(
        "object_key", "raw_length", "raw"
    )


def decompress_gzip(spark: SparkSession, tables_dir: str, topic: str = "win.notices") -> DataFrame:
    """The gzip objects of a topic, decompressed; a bad stream fails naming its path."""
    return _decompress_codec(spark, tables_dir, topic, "gz")


def decompress_bzip2(spark: SparkSession, tables_dir: str, topic: str = "win.notices") -> DataFrame:
    """The bzip2 objects of a topic, decompressed; a bad stream fails naming its path."""
    return _decompress_codec(spark, tables_dir, topic, "bz2")


def decompress_lzo(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """The LZO1X block-stream objects of a topic, decompressed block by block."""
    return _decompress_codec(spark, tables_dir, topic, "lzo")


def records(spark: SparkSession, tables_dir: str, topics=REPORT_TOPICS) -> DataFrame:
    """Every record of the given topics (object_key, topic, minute, partition,
    offset, pos, key, value)."""
    man = M.archive_manifest(_listing(spark, tables_dir), None, strict=False, extra=("content",))
    man = man.where(F.col("topic").isin(*topics))
    return D.explode_records(
        man, keep=("object_key", "topic", "minute_id", "partition_id", "batch_offset")
    )


def explode_records(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """One row per (key, value) pair of each batch of a topic, ``pos`` in array order."""
    man = M.archive_manifest(_listing(spark, tables_dir), topic, extra=("content",))
    return D.explode_records(man, keep=("object_key", "minute_id", "partition_id", "batch_offset")).select(
        "object_key", "minute_id", "partition_id", "batch_offset", "pos", "key", "value"
    )


def to_messages(
    spark: SparkSession, tables_dir: str, source: str = "win.notices", target: str = "win-replay"
) -> DataFrame:
    """A topic's records as outgoing messages for a target topic, on their source partition."""
    man = M.archive_manifest(_listing(spark, tables_dir), source, extra=("content",))
    recs = D.explode_records(man, keep=("object_key", "partition_id"))
    return recs.select(
        "object_key", "pos", F.lit(target).alias("topic"), F.col("partition_id").alias("partition"), "key", "value"
    )


def summary(spark: SparkSession, tables_dir: str, topics=None, keep=()) -> DataFrame:
    """Per-object decode summary for the given topics (all when None)."""
    man = M.archive_manifest(_listing(spark, tables_dir), None, strict=False, extra=("content", *keep))
    if topics:
        man = man.where(F.col("topic").isin(*topics))
    return S.object_summary(man, keep=keep)


def corrupt_objects(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """Undecodable objects with their reason, quarantined in their own table."""
    bad = S.corrupt_objects(summary(spark, tables_dir))
    if not quarantine:
        return bad
    out = run_dir(spark, "corrupt-objects")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def declared_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose name's record count differs from the records they hold."""
    return S.declared_count_mismatch(D.decodable(summary(spark, tables_dir, REPORT_TOPICS)))


def batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many batches hold each number of records, per topic, with the cumulative share."""
    return S.batch_sizes(D.decodable(summary(spark, tables_dir, REPORT_TOPICS)))


def archive_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, records and bytes per topic, minute and partition, with minute, topic and grand subtotals."""
    return S.archive_volume(D.decodable(summary(spark, tables_dir, REPORT_TOPICS))).select(
        "topic", "minute_id", "partition_id", "objects", "records", "bytes"
    )


def archive_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, records and partitions per topic and calendar hour."""
    return S.archive_volume_by_hour(D.decodable(summary(spark, tables_dir, REPORT_TOPICS)))


def partition_skew(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """Records per partition of a topic, with their share and ratio to the mean partition."""
    return S.partition_skew(D.decodable(summary(spark, tables_dir, (topic,))))


def codec_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, stored bytes and empty objects per topic and codec."""
    return S.codec_mix(M.archive_manifest(_listing(spark, tables_dir), None, strict=False))


def object_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored object size per topic and codec."""
    return S.object_size_quantiles(M.archive_manifest(_listing(spark, tables_dir), None, strict=False))


def upload_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late objects land after their minute ends, per topic and hour."""
    man = M.archive_manifest(_listing(spark, tables_dir), None, strict=False, extra=("modified_at",))
    return S.upload_lag(man)


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects sharing a batch identity, and whether their records are equal.

    The per-object summary (one small row per object, no content) feeds both
    the group counts and the rows returned, so it is decoded once and written
    to the checkpoint folder rather than decoded for each branch.
    """
    work_dir(spark)
    summ = summary(spark, tables_dir).select(
        "object_key", "topic", "minute_id", "partition_id", "batch_offset", "status", "records_digest"
    ).checkpoint(eager=True)
    return S.duplicate_uploads(summ)


def archive_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes between a topic's first and last object minute that hold no object of it."""
    return S.archive_gaps(M.archive_manifest(_listing(spark, tables_dir), None, strict=False))


def null_key_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with null or empty keys and values, per topic and partition."""
    return S.null_key_records(records(spark, tables_dir))


def hot_keys(spark: SparkSession, tables_dir: str, topic: str = "edge-events", top: int = 20) -> DataFrame:
    """The most frequent record keys of a topic, with the partitions they occur in."""
    return S.hot_keys(records(spark, tables_dir, (topic,)), top)


def user_activity(spark: SparkSession, tables_dir: str, topic: str = "edge-events") -> DataFrame:
    """Records per user id (the key's numeric last token) with first and last minute."""
    return S.user_activity(records(spark, tables_dir, (topic,)))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and an estimate of distinct keys per topic and hour."""
    return S.approx_distinct_keys(records(spark, tables_dir))
