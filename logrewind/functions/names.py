"""Parsing archive object keys into typed manifest columns, from names alone.

Layout under the archive root::

    topics/<topic>/<period>/<yyyy>/<MM>/<dd>/<HH>/<mm>/<partition>/[sub/]<name>

with ``<name>`` = ``<topic>.<yyyy>.<MM>.<dd>.<HH>.<mm>.<partition>.<offset>.<count>[.<suffix>]``.
The folder decides minute and partition; the name supplies offset, declared
count and codec. All expressions are JVM-side, so a filter on them can skip
files of a ``binaryFile`` scan unread.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of an object at least one segment below a numeric partition folder.
FOLDER_PATTERN = (
    r"^topics/([^/]+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]+)/(.+)$"
)
# Object file name: topic, five time fields, partition, offset, count, optional suffix.
NAME_PATTERN = r"^(.+?)\.(\d{4})\.(\d\d)\.(\d\d)\.(\d\d)\.(\d\d)\.(\d+)\.(\d+)\.(\d+)(?:\.(.+))?$"

# Codecs chosen by the text after the last dot of the name, case-sensitively.
COMPRESSED_SUFFIXES = ("gz", "bz2", "lzo")


def _folder(key: Column, group: int) -> Column:
    return F.regexp_extract(key, FOLDER_PATTERN, group)


def _name(key: Column, group: int) -> Column:
    return F.regexp_extract(F.substring_index(key, "/", -1), NAME_PATTERN, group)


def is_marker(key: Column) -> Column:
    return key.endswith("/")


def in_partition_folder(key: Column) -> Column:
    """True when the key lies at least one segment below a partition folder."""
    return (
        ~is_marker(key)
        & key.rlike(FOLDER_PATTERN)
        & _folder(key, 8).try_cast("int").isNotNull()
    )


def name_matches(key: Column) -> Column:
    return F.substring_index(key, "/", -1).rlike(NAME_PATTERN) & _name(key, 8).try_cast(
        "bigint"
    ).isNotNull()


def folder_topic(key: Column) -> Column:
    return _folder(key, 1)


def folder_minute_id(key: Column) -> Column:
    return F.concat(*[_folder(key, g) for g in range(3, 8)]).try_cast("bigint")


def folder_partition_id(key: Column) -> Column:
    return _folder(key, 8).try_cast("int")


def name_minute_id(key: Column) -> Column:
    return F.concat(*[_name(key, g) for g in range(2, 7)]).try_cast("bigint")


def name_partition_id(key: Column) -> Column:
    return _name(key, 7).try_cast("int")


def batch_offset(key: Column) -> Column:
    return _name(key, 8).try_cast("bigint")


def declared_count(key: Column) -> Column:
    return _name(key, 9).try_cast("int")


def codec(key: Column) -> Column:
    """``gz``, ``bz2`` or ``lzo`` by the last suffix (case-sensitive), else ``none``."""
    tail = _name(key, 10)
    last = F.substring_index(tail, ".", -1)
    return F.when((tail != "") & last.isin(*COMPRESSED_SUFFIXES), last).otherwise(F.lit("none"))


def manifest_columns(key: Column) -> dict[str, Column]:
    """All typed manifest columns of an object key, by name."""
    return {
        "topic": folder_topic(key),
        "minute_id": folder_minute_id(key),
        "partition_id": folder_partition_id(key),
        "batch_offset": batch_offset(key),
        "declared_count": declared_count(key),
        "codec": codec(key),
    }
