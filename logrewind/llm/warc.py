"""WARC archives: write pages, make whole-file gzip streams seekable, read records back.

An archive compressed as one gzip stream can only be read from its start. The
normaliser inflates it once, writes each record as a gzip member of its own, and
keeps the place of every record in an index beside the file, so that later reads start anywhere.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..storage import open_folder
from .corpus import map_batches, stored

GZIP = 31  # zlib's window setting for gzip framing
CHUNK = 1 << 20
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of the page ``refers_to``, which has the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC fields by lower-case name, the HTTP headers, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def inflated(source) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members, in pieces."""
    engine, inside = zlib.decompressobj(GZIP), False
    while chunk := source.read(CHUNK):
        while chunk:
            inside = True
            yield engine.decompress(chunk, 4 * CHUNK)
            chunk = engine.unconsumed_tail
            if engine.eof:
                chunk, engine, inside = engine.unused_data, zlib.decompressobj(GZIP), False
    if inside:
        yield engine.flush()
        if not engine.eof:
            raise ValueError("the file ends inside a gzip stream")


def records(pieces: Iterator[bytes], name: str) -> Iterator[bytes]:
    """Cut a WARC stream into its records; a stream that ends inside one is an error."""
    held = bytearray()
    need = 0
    for piece in pieces:
        held += piece
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"(?im)^content-length:\s*(\d+)", held[:end])
                if not held.startswith(b"WARC/") or not length:
                    raise ValueError(f"not a WARC record in {name}")
                need = end + 4 + int(length[1]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError(f"{name} ends inside a record")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, refers_to), one gzip stream per task; returns the paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        out = None
        engine = zlib.compressobj(6, zlib.DEFLATED, GZIP)
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                system, place = open_folder(path)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(place, compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out.write(engine.compress(record(*row)))
        if out is not None:
            out.write(engine.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return stored(map_batches(pages, run, "path string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in ``archives`` (path) record by record; returns the offset index.

    The index has path, offset, length, record_id and record_type. The same lines lie as JSON
    in a file beside each archive, named like it with ``.idx`` added.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system, place = open_folder(path)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                from_system, from_place = open_folder(source)
                offset, rows = 0, []
                with (
                    from_system.open_input_stream(from_place, compression=None) as stream,
                    system.open_output_stream(place, compression=None) as out,
                    system.open_output_stream(f"{place}.idx", compression=None) as index,
                ):
                    for data in records(inflated(stream), source):
                        fields = parse_record(data)[0]
                        member = zlib.compress(data, 6, GZIP)
                        out.write(member)
                        rows.append({"path": path, "offset": offset, "length": len(member), "record_id": fields["warc-record-id"], "record_type": fields["warc-type"]})
                        index.write(json.dumps(rows[-1]).encode() + b"\n")
                        offset += len(member)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string())])
    each = archives.repartition(max(1, archives.count()), "path")
    return stored(map_batches(each, run, "path string, offset long, length long, record_id string, record_type string"), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read each record of an index at its place: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload.

    payload is null for a revisit; its size and digest are those of the page it refers to.
    """

    def number(field: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", field or "")
        return int(found[1]) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for path, mine in groupby(places, key=lambda x: x[0]):
                system, place = open_folder(path)
                rows = []
                with system.open_input_file(place) as file:
                    for _, offset, length in mine:
                        file.seek(offset)
                        fields, http, payload = parse_record(zlib.decompress(file.read(length), GZIP))
                        revisit = fields["warc-type"] == "revisit"
                        size = int(re.search(rb"(?i)content-length: (\d+)", http)[1]) if revisit else len(payload)
                        digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
                        rows.append((number(fields["warc-record-id"]), size, digest, fields["warc-type"], number(fields.get("warc-refers-to")), fields.get("warc-target-uri"), None if revisit else payload))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    return map_batches(index.select("path", "offset", "length"), run, schema)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives, normalise them, and return the offset index.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads of
    ``min_revisit_bytes`` or more, the one with the smallest page_id is a response and the others
    revisit it. Rows without a page_id are responses. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    marked = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    known = marked.filter((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    first = stored(first, "repeated-payloads")
    revisits = (F.col("first") != F.col("page_id")) & (F.octet_length("payload") >= min_revisit_bytes)
    rows = marked.join(first, "digest", "left").select("page_id", "url", "payload", F.when(revisits, F.col("first")).alias("refers_to"))
    folder = run_dir(pages.sparkSession, "warc")
    return normalise_archives(write_archives(rows, f"{folder}/streams"), f"{folder}/records")
