"""Rewriting archived objects: merging small ones, and removing records.

Objects are decoded, changed and encoded again inside tasks; none of their records
is shuffled. An undecodable object fails the query, naming its key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from ..formats.codecs import compress
from ..formats.javaser import pack_pairs
from ..shipping import ship_package
from .decode import read_batch
from .replay import in_send_order


def merge_objects(objects: DataFrame, topic: str) -> DataFrame:
    """One gzip object (object_key, content) for each minute and partition of a topic's ``objects``.

    It holds all their records in send order, repeats included, and is named after its
    folder, its first offset and its number of records. Each minute of a partition is
    merged in one task, since its records end up in one object anyway.
    """
    ship_package(objects.sparkSession)
    columns = ["minute_id", "partition_id", "batch_offset", "object_key", "codec", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns), strict=True))
        for (minute, partition), group in groupby(rows, key=lambda row: row[:2]):
            pairs, first = [], None
            for _, _, offset, key, codec, content in group:
                first = offset if first is None else first
                pairs += read_batch(key, codec, content)
            m = f"{minute:012d}"
            times = m[:4], m[4:6], m[6:8], m[8:10], m[10:]
            name = ".".join((topic, *times, str(partition), str(first), str(len(pairs)), "gz"))
            key = "/".join(("topics", topic, "minutely", *times, str(partition), name))
            content = compress("gz", pack_pairs(pairs))
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([content], pa.binary())], ["object_key", "content"])

    return in_send_order(objects.select(*columns)).mapInArrow(run, "object_key string, content binary")


def remove_records(objects: DataFrame, unwanted: Callable[[str | None, bytes | None], bool]) -> DataFrame:
    """Each object (object_key, content) without its unwanted records, and how many were ``removed``.

    Objects without such records keep their bytes. Others keep their codec and the order of
    what is left; one left with nothing becomes an empty batch.
    """
    ship_package(objects.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, codec, content in zip(*(batch[c] for c in ("object_key", "codec", "content")), strict=True):
                key, codec, content = key.as_py(), codec.as_py(), content.as_py()
                pairs = read_batch(key, codec, content)
                kept = [pair for pair in pairs if not unwanted(*pair)]
                if len(kept) < len(pairs):
                    content = compress(codec, pack_pairs(kept))
                columns = pa.array([key]), pa.array([content], pa.binary()), pa.array([len(pairs) - len(kept)], pa.int64())
                yield pa.RecordBatch.from_arrays(list(columns), ["object_key", "content", "removed"])

    return objects.select("object_key", "codec", "content").mapInArrow(run, "object_key string, content binary, removed bigint")


def belongs_to_user(user_id: int) -> Callable[[str | None, bytes | None], bool]:
    """Whether a record is a user's: by the digits after its key's last ``_``, or by the number ``u`` of its JSON value."""
    digits = str(user_id)

    def check(key: str | None, value: bytes | None) -> bool:
        _, found, last = (key or "").rpartition("_")
        if found and last.isascii() and last.isdigit() and (last.lstrip("0") or "0") == digits:
            return True
        if not value or not value.lstrip().startswith(b"{"):
            return False
        try:
            fields = json.loads(value.decode("utf-8"))
        except ValueError:
            return False
        user = fields.get("u")
        return isinstance(user, int | float) and not isinstance(user, bool) and user == user_id

    return check
