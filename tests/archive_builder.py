"""Small in-test archives: batches serialized in the Java wire format the
library reads, compressed by name suffix. Rows are made up for the tests."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import struct


def _utf(s: str) -> bytes:
    b = s.replace("\x00", "\ud800").encode("utf-8", "surrogatepass").replace(b"\xed\xa0\x80", b"\xc0\x80")
    return b


def serialize(pairs) -> bytes:
    """``Array[(String, Array[Byte])]`` as ObjectOutputStream writes it (BMP keys)."""
    out = bytearray(bytes.fromhex(
        "aced00057572000f5b4c7363616c612e5475706c65323b2ecc00dfd14fd7c0020000787000000000"))
    out[-4:] = struct.pack(">i", len(pairs))
    h = 2
    first = True
    bytes_desc = None
    for key, value in pairs:
        if first:
            out += bytes.fromhex(
                "7372000c7363616c612e5475706c653201fbddcd22e7347a0200024c00025f317400124c6a617661"
                "2f6c616e672f4f626a6563743b4c00025f3271007e00037870")
            h = 5
            first = False
        else:
            out += bytes.fromhex("7371007e0002")
            h += 1
        if key is None:
            out += b"\x70"
        else:
            kb = _utf(key)
            out += (b"\x74" + struct.pack(">H", len(kb))) if len(kb) <= 0xFFFF else (b"\x7c" + struct.pack(">Q", len(kb)))
            out += kb
            h += 1
        if value is None:
            out += b"\x70"
        else:
            if bytes_desc is None:
                out += bytes.fromhex("757200025b42acf317f8060854e00200007870")
                bytes_desc = 0x7E0000 + h
                h += 1
            else:
                out += b"\x75\x71" + struct.pack(">I", bytes_desc)
            out += struct.pack(">i", len(value)) + value
            h += 1
    return bytes(out)


def lzo_literal_blocks(data: bytes) -> bytes:
    """One framed LZO1X block holding the data as literals (for short data)."""
    assert 0 < len(data) <= 238
    comp = bytes((len(data) + 17,)) + data + b"\x11\x00\x00"
    return struct.pack(">II", len(data), len(comp)) + comp


def encode(codec: str, raw: bytes) -> bytes:
    if codec == "gz":
        return gzip.compress(raw)
    if codec == "bz2":
        return bz2.compress(raw)
    if codec == "lzo":
        return lzo_literal_blocks(raw)
    return raw


def object_key(topic, minute_id: int, partition: int, offset: int, count: int, suffix: str = "") -> str:
    m = str(minute_id)
    folder = f"topics/{topic}/minutely/{m[:4]}/{m[4:6]}/{m[6:8]}/{m[8:10]}/{m[10:12]}/{partition}"
    name = f"{topic}.{m[:4]}.{m[4:6]}.{m[6:8]}.{m[8:10]}.{m[10:12]}.{partition}.{offset}.{count}"
    return f"{folder}/{name}{'.' + suffix if suffix else ''}"


def listing(spark, objects):
    """A listing DataFrame from (object_key, content) pairs."""
    ts = dt.datetime(2024, 2, 1, 0, 0, 0)
    rows = [(k, len(c), ts, c) for k, c in objects]
    return spark.createDataFrame(rows, "object_key string, size_bytes bigint, modified_at timestamp, content binary")
