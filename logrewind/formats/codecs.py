"""Whole-object compression of archived batches, chosen by the name's suffix.

Codec names are ``gz``, ``bz2``, ``lzo`` and ``none``. An empty gzip or bzip2
stream is an error (there is no stream header to read); an empty LZO object is
a stream of zero blocks and an empty uncompressed object is empty.
"""

from __future__ import annotations

import bz2
import gzip
import zlib

from .lzo1x import LzoError, decompress_blocks, store_blocks

CODECS = ("none", "gz", "bz2", "lzo")


class DecompressError(ValueError):
    """Raised when a compressed object is empty, truncated or invalid."""


def decompress(codec: str, data: bytes) -> bytes:
    if codec == "none":
        return data
    try:
        if codec == "gz":
            if not data:
                raise DecompressError("empty gzip stream")
            return gzip.decompress(data)
        if codec == "bz2":
            if not data:
                raise DecompressError("empty bzip2 stream")
            return bz2.decompress(data)
        if codec == "lzo":
            return decompress_blocks(data)
    except DecompressError:
        raise
    except (OSError, EOFError, ValueError, zlib.error, LzoError) as exc:
        raise DecompressError(f"{codec} stream is invalid: {exc}") from None
    raise DecompressError(f"unknown codec {codec!r}")


def compress(codec: str, raw: bytes) -> bytes:
    """The inverse of :func:`decompress`. LZO objects hold their bytes as literals, without getting smaller."""
    if codec == "gz":
        return gzip.compress(raw, mtime=0)
    if codec == "bz2":
        return bz2.compress(raw)
    if codec == "lzo":
        return store_blocks(raw)
    if codec == "none":
        return raw
    raise ValueError(f"unknown codec {codec!r}")
