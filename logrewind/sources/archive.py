"""Archive listings: one row per stored object, from a table or from files.

Every operator works on a *listing* DataFrame with the columns
``object_key`` (path under the archive root), ``size_bytes``, ``modified_at``
and ``content``. Catalyst prunes ``content`` from plans that only need names,
so a manifest never reads object bodies.

Two sources produce it:

* :func:`read_listing` — a Parquet table of the listing (e.g. an inventory
  export of the object store, with bodies).
* :func:`scan_files` — the archive itself on any Hadoop filesystem, read with
  the ``binaryFile`` source. Key-derived columns come from
  ``_metadata.file_path``, so filters on minute, partition or offset skip
  files without opening them.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.minutes import parse_minute_text
from ..session import run_dir
from ..shipping import ship_package
from ..storage import open_folder, read_file

LISTING_COLUMNS = ("object_key", "size_bytes", "modified_at", "content")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the service's Parquet tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that a job adds to; empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_listing(spark: SparkSession, tables_dir: str, name: str = "archive_objects") -> DataFrame:
    return read_table(spark, tables_dir, name).select(*LISTING_COLUMNS)


def _minute_globs(start: str, end: str) -> list[str]:
    """Folder globs covering [start, end]: whole days, whole hours, edge minutes."""
    s = parse_minute_text(start)
    e = parse_minute_text(end)
    out: list[str] = []
    t = s
    one_min = _dt.timedelta(minutes=1)
    while t <= e:
        if t.hour == 0 and t.minute == 0 and t + _dt.timedelta(days=1) - one_min <= e:
            out.append(t.strftime("%Y/%m/%d"))
            t += _dt.timedelta(days=1)
        elif t.minute == 0 and t + _dt.timedelta(hours=1) - one_min <= e:
            out.append(t.strftime("%Y/%m/%d/%H"))
            t += _dt.timedelta(hours=1)
        else:
            out.append(t.strftime("%Y/%m/%d/%H/%M"))
            t += one_min
    return out


LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp, content binary"

# Files share a task of a scan up to this number, or fewer if the largest could exceed these bytes together.
FILES_PER_TASK = 256
BYTES_PER_TASK = 32 << 20


def scan_files(
    spark: SparkSession,
    root: str,
    topic: str,
    period: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Listing of a topic's archive files under ``root``, in all its period folders or in ``period``.

    With ``start`` and ``end`` only the folders of that inclusive minute range
    are listed, through one brace glob; a range without folders gives an empty
    listing. No file is left out for its size or name: what Spark's file sources
    pass over (see :func:`passed_over_files`) is listed beside the rest.

    Spark counts each file as several MB when it cuts a scan into tasks, so an archive of
    small objects would be read by a task for every few of them. They share tasks here.
    """
    if topic.startswith(("_", ".")) or "/" in topic:
        raise ValueError(f"unsupported topic name {topic!r}")
    folder = f"{root.rstrip('/')}/topics/{topic}"
    globs = [""]
    if start is not None and end is not None:
        if parse_minute_text(start) > parse_minute_text(end):
            return _empty_listing(spark)
        globs = _minute_globs(start, end)
        path = f"{folder}/{period or '*'}/{{{','.join(globs)}}}"
    else:
        path = f"{folder}/{period}" if period else folder
    others, tasks = passed_over_files(spark, root, topic, period, globs)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        df = reader.load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) and start is not None:
            return others if others is not None else _empty_listing(spark)
        raise
    tail = re.escape(f"topics/{topic}/") + (re.escape(period) if period else "[^/]+")
    key = F.regexp_extract(F.col("_metadata.file_path"), f"^.*/({tail}/[0-9]{{4}}/.*)$", 1)
    listed = df.select(
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    ).coalesce(tasks)
    return listed if others is None else listed.unionByName(others)


def passed_over_files(
    spark: SparkSession, root: str, topic: str, period: str | None, folders: list[str]
) -> tuple[DataFrame | None, int]:
    """The files that Spark's own file sources never return: empty ones, and those whose
    name, or that of a folder above them, starts with ``_`` or ``.``.

    An archived batch among them must not be lost without notice. Tasks list the folders
    and keep what they find in a table; None if there is nothing. Hadoop's own checksum
    files (``.name.crc``) are no objects.

    Also returns how many tasks should scan the folders, by the number of all files and the largest.
    """
    ship_package(spark)
    system, base = open_folder(root)
    above = f"{base}/topics/{topic}"
    periods = [period] if period else [
        x.base_name for x in system.get_file_info(fs.FileSelector(above, allow_not_found=True)) if not x.is_file
    ]
    places = [(f"topics/{topic}/{p}/{folder}".rstrip("/"),) for p in periods for folder in folders]
    cores = spark.sparkContext.defaultParallelism
    if not places:
        return None, cores

    def hidden(name: str) -> bool:
        return name.startswith(".") or (name.startswith("_") and "=" not in name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(root)
        for place in (x for batch in batches for x in batch["folder"].to_pylist()):
            files = largest = 0
            for file in system.get_file_info(fs.FileSelector(f"{base}/{place}", allow_not_found=True, recursive=True)):
                key = file.path[len(base) + 1 :]
                checksum = file.base_name.startswith(".") and file.base_name.endswith(".crc")
                if not file.is_file or checksum:
                    continue
                if not file.size or any(map(hidden, key.removeprefix(place).split("/"))):
                    content = read_file(system, file.path) if file.size else b""
                    yield row(key, len(content), file.mtime, content, 1)
                else:
                    files, largest = files + 1, max(largest, file.size)
            # One row without a key counts all other files of the folder and has the largest size.
            yield row(None, largest, None, None, files)

    def row(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

    schema = pa.schema([
        ("object_key", pa.string()), ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us", "UTC")), ("content", pa.binary()), ("files", pa.int64()),
    ])
    found = run_dir(spark, "passed-over-files")
    columns = f"{LISTING_SCHEMA}, files bigint"
    spark.createDataFrame(places, "folder string").repartition(min(len(places), cores)).mapInArrow(run, columns).write.parquet(found)
    listed = spark.read.schema(columns).parquet(found)
    others, files, largest = listed.agg(F.count("object_key"), F.sum("files"), F.max("size_bytes")).first()
    tasks = max(cores, files // max(1, min(FILES_PER_TASK, BYTES_PER_TASK // max(1, largest))))
    return listed.where(F.col("object_key").isNotNull()).select(*LISTING_COLUMNS) if others else None, tasks


def _empty_listing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LISTING_SCHEMA)
