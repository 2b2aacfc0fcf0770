"""Manifest operators: typed object tables and listing validation, from keys alone.

None of these reads ``content``; Catalyst prunes it from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import names

MANIFEST_COLUMNS = (
    "object_key",
    "topic",
    "minute_id",
    "partition_id",
    "batch_offset",
    "declared_count",
    "codec",
    "size_bytes",
)


def drop_folder_markers(listing: DataFrame) -> DataFrame:
    """Remove entries whose key ends in ``/`` (folder markers), whatever their size."""
    return listing.where(~names.is_marker(F.col("object_key")))


def classify(listing: DataFrame) -> DataFrame:
    """Add the manifest columns and ``stray_reason`` to every listing row.

    ``stray_reason`` is ``marker``, ``outside`` (not below a numeric partition
    folder) or ``bad_name`` (unparsable object name), first that applies, and
    null for manifest objects.
    """
    key = F.col("object_key")
    reason = (
        F.when(names.is_marker(key), F.lit("marker"))
        .when(~names.in_partition_folder(key), F.lit("outside"))
        .when(~names.name_matches(key), F.lit("bad_name"))
    )
    cols = names.manifest_columns(key)
    return listing.select(
        "*", *[c.alias(n) for n, c in cols.items()], reason.alias("stray_reason")
    )


def archive_manifest(
    listing: DataFrame,
    topic: str | None = None,
    strict: bool = True,
    extra: tuple[str, ...] = (),
    minutes: tuple[int, int] | None = None,
) -> DataFrame:
    """Typed table of archived objects: topic, minute, partition, offset, count, codec.

    Folder markers and keys outside partition folders are ignored. With
    ``strict`` an unparsable name under a partition folder fails the query,
    naming its path; otherwise such names are left out. ``minutes`` keeps the
    objects whose folder minute lies in an inclusive range, and only names in it
    are checked. ``extra`` keeps more listing columns, such as ``content`` or
    ``modified_at``.
    """
    df = classify(listing).where(
        F.col("stray_reason").isNull() | (F.col("stray_reason") == "bad_name")
    )
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if minutes is not None:
        df = df.where(F.col("minute_id").between(*map(F.lit, minutes)))
    if strict:
        # In a filter, not a column: the check must run whichever columns are used later.
        message = F.concat(F.lit("unparsable archive object name: "), F.col("object_key"))
        df = df.where(F.when(F.col("stray_reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    else:
        df = df.where(F.col("stray_reason").isNull())
    return df.select(*MANIFEST_COLUMNS, *extra)


def stray_objects(listing: DataFrame) -> DataFrame:
    """Every listing key that is not a readable object in a partition folder."""
    return (
        classify(listing)
        .where(F.col("stray_reason").isNotNull())
        .select("object_key", F.col("stray_reason").alias("reason"), "size_bytes")
    )


def misfiled_objects(manifest: DataFrame) -> DataFrame:
    """Objects whose name disagrees with their folder on minute or partition.

    The folder wins for replay; this report shows both.
    """
    key = F.col("object_key")
    df = manifest.select(
        "object_key",
        "topic",
        "minute_id",
        names.name_minute_id(key).alias("name_minute"),
        "partition_id",
        names.name_partition_id(key).alias("name_partition"),
    )
    return df.where(
        ~F.col("name_minute").eqNullSafe(F.col("minute_id"))
        | ~F.col("name_partition").eqNullSafe(F.col("partition_id"))
    )


def discover_partitions(manifest: DataFrame) -> DataFrame:
    """The source partitions present in each minute, with their object counts."""
    return manifest.groupBy("minute_id", "partition_id").agg(F.count(F.lit(1)).alias("objects"))
