"""Checkpoint ids: ``<prefix><start>_<end>_<partition>``.

One id per replay range and source partition; its stored value is the key of
the last object sent. Matching is exact: case and spaces belong to the prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .minutes import minute_ts

KEY_PATTERN = r"(?s)^(.*)([0-9]{12})_([0-9]{12})_([0-9]+)\z"

DEFAULT_PREFIX_SEPARATOR = ">"


def default_prefix(source_topic: Column | str, target_topic: Column | str) -> Column:
    """``<source>><target>_``: naming both topics keeps jobs that share a range
    from overwriting each other's progress."""
    src = F.lit(source_topic) if isinstance(source_topic, str) else source_topic
    tgt = F.lit(target_topic) if isinstance(target_topic, str) else target_topic
    return F.concat(src, F.lit(DEFAULT_PREFIX_SEPARATOR), tgt, F.lit("_"))


def stem(prefix: Column, start: Column, end: Column) -> Column:
    """``<prefix><start>_<end>_``: the id without its partition number."""
    return F.concat(prefix, start.cast("string"), F.lit("_"), end.cast("string"), F.lit("_"))


def checkpoint_key(prefix: Column, start: Column, end: Column, partition_id: Column) -> Column:
    return F.concat(stem(prefix, start, end), partition_id.cast("string"))


def parse_checkpoint_key(key: Column, allow_empty_prefix: bool = False) -> dict[str, Column]:
    """Parts of a checkpoint id; all null unless it parses with real minutes and
    a 32-bit partition number."""
    def g(i: int) -> Column:
        return F.regexp_extract(key, KEY_PATTERN, i)

    start_ts = minute_ts(g(2))
    end_ts = minute_ts(g(3))
    part = g(4).try_cast("int")
    ok = (
        key.rlike(KEY_PATTERN)
        & start_ts.isNotNull()
        & end_ts.isNotNull()
        & part.isNotNull()
    )
    if not allow_empty_prefix:
        ok = ok & (F.length(g(1)) > 0)
    return {
        "valid": F.coalesce(ok, F.lit(False)),
        "prefix": F.when(ok, g(1)),
        "range_start": F.when(ok, g(2).cast("bigint")),
        "range_end": F.when(ok, g(3).cast("bigint")),
        "partition_id": F.when(ok, part),
    }
