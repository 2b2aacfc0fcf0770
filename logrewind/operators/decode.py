"""Decoding jobs: decompress archived batches and unpack them into records.

Objects are decoded where they are read, in Arrow batches on executors
(``mapInArrow``), so bytes cross into Python once and no record reaches the
driver. Input batches are bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``
and output batches by :data:`OUTPUT_ROWS` / :data:`OUTPUT_BYTES`, so a large
object streams out in pieces.

Every function takes a DataFrame with ``object_key``, ``codec`` and ``content``
and keeps the columns named in ``keep`` (any non-content columns) alongside
its output. With ``on_error="fail"`` an undecodable object fails the job with a
message naming its key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..formats.codecs import DecompressError, decompress
from ..formats.javaser import UnpackError, unpack_pairs
from ..shipping import ship_package

OUTPUT_ROWS = 8192
OUTPUT_BYTES = 32 << 20

RECORD_FIELDS = [
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
]
RAW_FIELDS = [
    T.StructField("raw_length", T.LongType(), False),
    T.StructField("raw", T.BinaryType(), False),
]
SUMMARY_FIELDS = [
    T.StructField("status", T.StringType(), False),
    T.StructField("error", T.StringType(), True),
    T.StructField("raw_length", T.LongType(), True),
    T.StructField("records", T.LongType(), True),
    T.StructField("records_digest", T.StringType(), True),
]


class ArchiveDecodeError(RuntimeError):
    """An archived object could not be decompressed or unpacked."""


def _fail(key: str, exc: Exception) -> ArchiveDecodeError:
    stage = "decompress" if isinstance(exc, DecompressError) else "unpack"
    return ArchiveDecodeError(f"cannot {stage} archive object {key}: {exc}")


def read_batch(key: str, codec: str, content: bytes | None) -> list[tuple[str | None, bytes | None]]:
    """The pairs of one object; an undecodable one is an error that names its key."""
    try:
        return unpack_pairs(decompress(codec, content or b""))
    except (DecompressError, UnpackError) as exc:
        raise _fail(key, exc) from None


def _schema(df: DataFrame, keep: Sequence[str], fields: list[T.StructField]) -> T.StructType:
    by_name = {f.name: f for f in df.schema.fields}
    return T.StructType([by_name[k] for k in keep] + fields)


def _prepare(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    ship_package(df.sparkSession)
    cols = list(dict.fromkeys([*keep, "object_key", "codec", "content"]))
    return df.select(*cols)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _out_batch(batch, keep, idx, extra, schema):
    take = pa.array(idx, type=pa.int64())
    arrays = [batch.column(k).take(take) for k in keep]
    return pa.RecordBatch.from_arrays(arrays + extra, schema=schema)


def decompress_objects(df: DataFrame, keep: Sequence[str] = ("object_key",)) -> DataFrame:
    """One row per object with ``raw_length`` and ``raw``, the decompressed bytes."""
    keep = list(keep)
    schema = _schema(df, keep, RAW_FIELDS)
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("object_key").to_pylist()
            codecs = batch.column("codec").to_pylist()
            contents = batch.column("content").to_pylist()
            idx, lens, raws, size = [], [], [], 0
            for i, (k, c, data) in enumerate(zip(keys, codecs, contents)):
                try:
                    raw = decompress(c, data or b"")
                except DecompressError as exc:
                    raise _fail(k, exc) from None
                idx.append(i)
                lens.append(len(raw))
                raws.append(raw)
                size += len(raw)
                if len(idx) >= OUTPUT_ROWS or size >= OUTPUT_BYTES:
                    extra = [pa.array(lens, pa.int64()), pa.array(raws, pa.binary())]
                    yield _out_batch(batch, keep, idx, extra, arrow_schema)
                    idx, lens, raws, size = [], [], [], 0
            if idx:
                extra = [pa.array(lens, pa.int64()), pa.array(raws, pa.binary())]
                yield _out_batch(batch, keep, idx, extra, arrow_schema)

    return _prepare(df, keep).mapInArrow(run, schema)


def explode_records(df: DataFrame, keep: Sequence[str] = ("object_key",)) -> DataFrame:
    """One row per ``(key, value)`` pair of each batch, ``pos`` from 0 in array order.

    Decompression and unpacking are fused into one pass. A pair that refers
    back to an earlier one is its own row; an empty batch gives no rows.
    """
    keep = list(keep)
    schema = _schema(df, keep, RECORD_FIELDS)
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("object_key").to_pylist()
            codecs = batch.column("codec").to_pylist()
            contents = batch.column("content").to_pylist()
            idx, pos, rkeys, rvals, size = [], [], [], [], 0
            for i, (k, c, data) in enumerate(zip(keys, codecs, contents)):
                for p, (rk, rv) in enumerate(read_batch(k, c, data)):
                    idx.append(i)
                    pos.append(p)
                    rkeys.append(rk)
                    rvals.append(rv)
                    size += (len(rk) if rk else 0) + (len(rv) if rv else 0)
                    if len(idx) >= OUTPUT_ROWS or size >= OUTPUT_BYTES:
                        extra = [
                            pa.array(pos, pa.int32()),
                            pa.array(rkeys, pa.string()),
                            pa.array(rvals, pa.binary()),
                        ]
                        yield _out_batch(batch, keep, idx, extra, arrow_schema)
                        idx, pos, rkeys, rvals, size = [], [], [], [], 0
            if idx:
                extra = [
                    pa.array(pos, pa.int32()),
                    pa.array(rkeys, pa.string()),
                    pa.array(rvals, pa.binary()),
                ]
                yield _out_batch(batch, keep, idx, extra, arrow_schema)

    return _prepare(df, keep).mapInArrow(run, schema)


def _digest(pairs) -> str:
    h = hashlib.sha256()
    for k, v in pairs:
        if k is None:
            h.update(b"\x00")
        else:
            kb = k.encode("utf-8", "surrogatepass")
            h.update(b"\x01" + len(kb).to_bytes(8, "big") + kb)
        if v is None:
            h.update(b"\x00")
        else:
            h.update(b"\x01" + len(v).to_bytes(8, "big") + v)
    return h.hexdigest()


def summarize_objects(df: DataFrame, keep: Sequence[str] = ("object_key",)) -> DataFrame:
    """One row per object: whether it decodes, and its record count and digest.

    ``status`` is ``ok``, ``decompress`` or ``unpack``; ``records`` counts its
    pairs (back-references included) and ``records_digest`` identifies the
    exact record list, so equal digests mean equal batches. Nothing fails.
    """
    keep = list(keep)
    schema = _schema(df, keep, SUMMARY_FIELDS)
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("object_key").to_pylist()
            codecs = batch.column("codec").to_pylist()
            contents = batch.column("content").to_pylist()
            status, error, lens, counts, digests = [], [], [], [], []
            for c, data in zip(codecs, contents):
                raw = None
                try:
                    raw = decompress(c, data or b"")
                    pairs = unpack_pairs(raw)
                except (DecompressError, UnpackError) as exc:
                    status.append("decompress" if raw is None else "unpack")
                    error.append(str(exc))
                    lens.append(None if raw is None else len(raw))
                    counts.append(None)
                    digests.append(None)
                    continue
                status.append("ok")
                error.append(None)
                lens.append(len(raw))
                counts.append(len(pairs))
                digests.append(_digest(pairs))
            extra = [
                pa.array(status, pa.string()),
                pa.array(error, pa.string()),
                pa.array(lens, pa.int64()),
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.string()),
            ]
            yield _out_batch(batch, keep, list(range(len(keys))), extra, arrow_schema)

    return _prepare(df, keep).mapInArrow(run, schema)


def decodable(summary: DataFrame) -> DataFrame:
    """``summary`` unchanged, but an object that could not be decoded fails the query, naming its path."""
    message = F.concat(F.lit("cannot decode archive object "), F.col("object_key"))
    return summary.where(F.when(F.col("status") == "ok", F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
