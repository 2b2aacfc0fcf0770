"""Archived batches: a Java-serialized ``scala.Tuple2[]`` of pairs, read and written.

Each archived batch body is the Java Object Serialization form of an array of
``scala.Tuple2(String key, byte[] value)``. Only that shape is accepted: the
array, ``scala.Tuple2`` objects, strings (short and long, modified UTF-8),
byte arrays, nulls and back-references to any of them. Any other class, block
data or a stream that ends early is rejected, so stored bytes never drive
arbitrary object construction.
"""

from __future__ import annotations

import struct

STREAM_MAGIC = b"\xac\xed\x00\x05"
BASE_HANDLE = 0x7E0000

TC_NULL = 0x70
TC_REFERENCE = 0x71
TC_CLASSDESC = 0x72
TC_OBJECT = 0x73
TC_STRING = 0x74
TC_ARRAY = 0x75
TC_ENDBLOCKDATA = 0x78
TC_LONGSTRING = 0x7C

PAIR_ARRAY_CLASS = "[Lscala.Tuple2;"
PAIR_CLASS = "scala.Tuple2"
BYTES_CLASS = "[B"


class UnpackError(ValueError):
    """Raised when bytes are not a complete serialized array of pairs."""


_U16 = struct.Struct(">H").unpack_from
_I32 = struct.Struct(">i").unpack_from
_I64 = struct.Struct(">q").unpack_from


def decode_modified_utf8(raw: bytes) -> str:
    """Decode Java's modified UTF-8 (NUL as C0 80, supplementary characters as
    two encoded surrogates) into exact Unicode text."""
    if raw.isascii():
        return raw.decode("ascii")
    try:
        text = raw.replace(b"\xc0\x80", b"\x00").decode("utf-8", "surrogatepass")
    except UnicodeDecodeError as exc:
        raise UnpackError(f"invalid modified UTF-8 string: {exc}") from None
    # Surrogates (U+D800..U+DFFF) are encoded with the lead byte ED; without it
    # there is nothing to pair.
    if b"\xed" in raw and any("\ud800" <= ch <= "\udfff" for ch in text):
        try:
            text = text.encode("utf-16-le", "surrogatepass").decode("utf-16-le")
        except UnicodeDecodeError as exc:
            raise UnpackError(f"unpaired surrogate in string: {exc}") from None
    return text


class _ClassDesc:
    __slots__ = ("name", "fields", "parent", "key_first")

    def __init__(self, name, fields, parent):
        self.name = name
        self.fields = fields
        self.parent = parent
        self.key_first = None


class _Reader:
    __slots__ = ("buf", "pos", "handles", "pair_desc", "bytes_desc")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0
        self.handles: list = []
        # Handles of the Tuple2 and byte[] class descriptors, once read.
        self.pair_desc = -1
        self.bytes_desc = -1

    def take(self, n: int) -> bytes:
        end = self.pos + n
        if end > len(self.buf):
            raise UnpackError("stream ends early")
        chunk = self.buf[self.pos:end]
        self.pos = end
        return chunk

    def byte(self) -> int:
        if self.pos >= len(self.buf):
            raise UnpackError("stream ends early")
        b = self.buf[self.pos]
        self.pos += 1
        return b

    def _advance(self, n: int) -> int:
        at = self.pos
        if at + n > len(self.buf):
            raise UnpackError("stream ends early")
        self.pos = at + n
        return at

    def u16(self) -> int:
        return _U16(self.buf, self._advance(2))[0]

    def i32(self) -> int:
        return _I32(self.buf, self._advance(4))[0]

    def i64(self) -> int:
        return _I64(self.buf, self._advance(8))[0]

    def utf(self) -> str:
        return decode_modified_utf8(self.take(self.u16()))

    def new_handle(self, obj) -> int:
        self.handles.append(obj)
        return len(self.handles) - 1

    def lookup(self):
        idx = self.i32() - BASE_HANDLE
        if idx < 0 or idx >= len(self.handles):
            raise UnpackError("back-reference to an unknown handle")
        return self.handles[idx]

    def class_desc(self) -> _ClassDesc | None:
        tc = self.byte()
        if tc == TC_NULL:
            return None
        if tc == TC_REFERENCE:
            desc = self.lookup()
            if not isinstance(desc, _ClassDesc):
                raise UnpackError("class descriptor reference to a non-class")
            return desc
        if tc != TC_CLASSDESC:
            raise UnpackError(f"unexpected type code 0x{tc:02x} for a class descriptor")
        name = self.utf()
        if name not in (PAIR_ARRAY_CLASS, PAIR_CLASS, BYTES_CLASS):
            raise UnpackError(f"unexpected class {name!r}")
        self.take(8)  # serialVersionUID differs between Scala versions; not checked
        desc = _ClassDesc(name, [], None)
        handle = self.new_handle(desc)
        if name == PAIR_CLASS:
            self.pair_desc = handle
        elif name == BYTES_CLASS:
            self.bytes_desc = handle
        flags = self.byte()
        if flags & 0x01 or flags & 0x04 or not flags & 0x02:
            raise UnpackError(f"unsupported serialization flags 0x{flags:02x} for {name}")
        for _ in range(self.u16()):
            code = chr(self.byte())
            field = self.utf()
            if code not in "L[":
                raise UnpackError(f"unexpected primitive field {field!r} in {name}")
            self.type_string()
            desc.fields.append(field)
        if self.byte() != TC_ENDBLOCKDATA:
            raise UnpackError(f"class annotations are not supported ({name})")
        desc.parent = self.class_desc()
        if desc.parent is not None:
            raise UnpackError(f"unexpected superclass for {name}")
        if name == PAIR_CLASS:
            if sorted(desc.fields) != ["_1", "_2"]:
                raise UnpackError(f"unexpected fields {desc.fields!r} in scala.Tuple2")
            desc.key_first = desc.fields[0] == "_1"
        return desc

    def type_string(self) -> str:
        tc = self.byte()
        if tc == TC_STRING:
            s = self.utf()
            self.new_handle(s)
            return s
        if tc == TC_REFERENCE:
            s = self.lookup()
            if not isinstance(s, str):
                raise UnpackError("field type reference to a non-string")
            return s
        raise UnpackError(f"unexpected type code 0x{tc:02x} for a field type")

    def key(self):
        tc = self.byte()
        if tc == TC_NULL:
            return None
        if tc == TC_STRING:
            s = self.utf()
        elif tc == TC_LONGSTRING:
            length = self.i64()
            if length < 0:
                raise UnpackError("negative string length")
            s = decode_modified_utf8(self.take(length))
        elif tc == TC_REFERENCE:
            s = self.lookup()
            if not isinstance(s, str):
                raise UnpackError("key refers to something that is not a string")
            return s
        else:
            raise UnpackError(f"unexpected type code 0x{tc:02x} for a key")
        self.new_handle(s)
        return s

    def value(self):
        tc = self.byte()
        if tc == TC_NULL:
            return None
        if tc == TC_REFERENCE:
            v = self.lookup()
            if not isinstance(v, bytes):
                raise UnpackError("value refers to something that is not a byte array")
            return v
        if tc != TC_ARRAY:
            raise UnpackError(f"unexpected type code 0x{tc:02x} for a value")
        desc = self.class_desc()
        if desc is None or desc.name != BYTES_CLASS:
            raise UnpackError("value array is not a byte array")
        slot = self.new_handle(None)
        size = self.i32()
        if size < 0:
            raise UnpackError("negative array length")
        v = bytes(self.take(size))
        self.handles[slot] = v
        return v

    def common_pair(self):
        """Read the usual shape of a pair after the first: a new Tuple2 of an
        already described class, a short string or null, and a new byte array
        of an already described class or null. Returns None, with nothing
        consumed, for any other shape; :meth:`pair` then reads it."""
        buf, q, end = self.buf, self.pos, len(self.buf)
        if self.pair_desc < 0 or q + 7 > end or buf[q] != TC_OBJECT or buf[q + 1] != TC_REFERENCE:
            return None
        if _I32(buf, q + 2)[0] - BASE_HANDLE != self.pair_desc or not self.handles[self.pair_desc].key_first:
            return None
        q += 6
        tc = buf[q]
        if tc == TC_STRING:
            if q + 3 > end:
                return None
            stop = q + 3 + _U16(buf, q + 1)[0]
            if stop > end:
                return None
            key = decode_modified_utf8(buf[q + 3:stop])
            new_key = True
            q = stop
        elif tc == TC_NULL:
            key, new_key = None, False
            q += 1
        else:
            return None
        if q >= end:
            return None
        tc = buf[q]
        if tc == TC_ARRAY:
            if self.bytes_desc < 0 or q + 10 > end or buf[q + 1] != TC_REFERENCE:
                return None
            if _I32(buf, q + 2)[0] - BASE_HANDLE != self.bytes_desc:
                return None
            size = _I32(buf, q + 6)[0]
            stop = q + 10 + size
            if size < 0 or stop > end:
                return None
            value = bytes(buf[q + 10:stop])
            new_value = True
            q = stop
        elif tc == TC_NULL:
            value, new_value = None, False
            q += 1
        else:
            return None
        # Handles in the order the general reader assigns them: pair, key, value.
        p = (key, value)
        self.handles.append(p)
        if new_key:
            self.handles.append(key)
        if new_value:
            self.handles.append(value)
        self.pos = q
        return p

    def pair(self):
        tc = self.byte()
        if tc == TC_REFERENCE:
            p = self.lookup()
            if not isinstance(p, tuple):
                raise UnpackError("element refers to something that is not a pair")
            return p
        if tc == TC_NULL:
            raise UnpackError("null element in the batch")
        if tc != TC_OBJECT:
            raise UnpackError(f"unexpected type code 0x{tc:02x} for an element")
        desc = self.class_desc()
        if desc is None or desc.name != PAIR_CLASS:
            raise UnpackError("element is not a scala.Tuple2")
        slot = self.new_handle(None)
        # Fields are read in the order the class descriptor lists them.
        if desc.key_first:
            k = self.key()
            v = self.value()
        else:
            v = self.value()
            k = self.key()
        p = (k, v)
        self.handles[slot] = p
        return p


def unpack_pairs(data: bytes) -> list[tuple[str | None, bytes | None]]:
    """Return the (key, value) pairs of one serialized batch, in array order.

    A pair that refers back to an earlier pair is returned again as its own
    element. Raises :class:`UnpackError` for anything else.
    """
    if len(data) < 4 or data[:4] != STREAM_MAGIC:
        raise UnpackError("missing Java serialization header")
    r = _Reader(data)
    r.pos = 4
    if r.byte() != TC_ARRAY:
        raise UnpackError("batch is not an array")
    desc = r.class_desc()
    if desc is None or desc.name != PAIR_ARRAY_CLASS:
        raise UnpackError("batch is not an array of scala.Tuple2")
    r.new_handle(None)
    size = r.i32()
    if size < 0:
        raise UnpackError("negative array length")
    # Like ObjectInputStream.readObject, bytes after the array are not read.
    out = []
    for _ in range(size):
        p = r.common_pair()
        out.append(p if p is not None else r.pair())
    return out


# serialVersionUID of each class, as Scala 2.13 on JDK 17 writes it. Readers of other versions compare them.
CLASS_UIDS = {PAIR_ARRAY_CLASS: 0x2ECC00DFD14FD7C0, PAIR_CLASS: 0x01FBDDCD22E7347A, BYTES_CLASS: 0xACF317F8060854E0}


def encode_modified_utf8(text: str) -> bytes:
    """The inverse of :func:`decode_modified_utf8`."""
    if text.isascii() and "\0" not in text:
        return text.encode("ascii")
    units = memoryview(text.encode("utf-16-le")).cast("H")
    return "".join(map(chr, units)).encode("utf-8", "surrogatepass").replace(b"\0", b"\xc0\x80")


class _Writer:
    """Numbers everything a later element may refer back to, as readers do."""

    def __init__(self):
        self.out = bytearray(STREAM_MAGIC)
        self.handles = 0
        self.classes: dict[str, bytes] = {}

    def count(self) -> bytes:
        """A back-reference to what is written next."""
        self.handles += 1
        return struct.pack(">BI", TC_REFERENCE, BASE_HANDLE + self.handles - 1)

    def class_desc(self, name: str, fields: tuple[str, ...] = ()) -> None:
        """Describe a class the first time, then refer back to it."""
        if name in self.classes:
            self.out += self.classes[name]
            return
        self.out += struct.pack(f">BH{len(name)}sQBH", TC_CLASSDESC, len(name), name.encode(), CLASS_UIDS[name], 2, len(fields))
        self.classes[name] = self.count()
        kind = b""
        for field in fields:
            self.out += struct.pack(f">cH{len(field)}s", b"L", len(field), field.encode())
            self.out += kind or b"\x74\x00\x12Ljava/lang/Object;"
            kind = kind or self.count()
        self.out += bytes((TC_ENDBLOCKDATA, TC_NULL))

    def array(self, name: str, size: int) -> None:
        self.out.append(TC_ARRAY)
        self.class_desc(name)
        self.count()
        self.out += struct.pack(">i", size)

    def pair(self, key: str | None, value: bytes | None) -> None:
        self.out.append(TC_OBJECT)
        self.class_desc(PAIR_CLASS, ("_1", "_2"))
        self.count()
        if key is None:
            self.out.append(TC_NULL)
        else:
            text = encode_modified_utf8(key)
            short = len(text) <= 0xFFFF
            self.out += struct.pack(">BH" if short else ">BQ", TC_STRING if short else TC_LONGSTRING, len(text)) + text
            self.count()
        if value is None:
            self.out.append(TC_NULL)
        else:
            self.array(BYTES_CLASS, len(value))
            self.out += value


def pack_pairs(pairs: list[tuple[str | None, bytes | None]]) -> bytes:
    """Serialize one batch, so that :func:`unpack_pairs` and Java readers return these pairs."""
    writer = _Writer()
    writer.array(PAIR_ARRAY_CLASS, len(pairs))
    for key, value in pairs:
        writer.pair(key, value)
    return bytes(writer.out)
