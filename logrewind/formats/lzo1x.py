"""LZO1X blocks and the framing used by archived ``.lzo`` batches.

An archived ``.lzo`` object is a sequence of blocks with no file header. Each
block is a 4-byte big-endian uncompressed length, a 4-byte big-endian
compressed length and that many bytes of LZO1X data. The decoder below follows
the published LZO1X stream format (literal runs and the M1-M4 match codes,
ending with the M4 end-of-stream marker). It runs inside Spark tasks on one
object at a time.
"""

from __future__ import annotations

import struct


class LzoError(ValueError):
    """Raised for a truncated, malformed or wrongly sized LZO1X stream."""


def _copy_match(out: bytearray, distance: int, length: int) -> None:
    start = len(out) - distance
    if start < 0:
        raise LzoError("match refers before the start of the output")
    if distance >= length:
        out += out[start:start + length]
        return
    # Overlapping copy: the match repeats the last `distance` bytes.
    pattern = bytes(out[start:])
    reps, rest = divmod(length, distance)
    out += pattern * reps + pattern[:rest]


def decompress_block(src: bytes, expected: int | None = None) -> bytes:
    """Decompress one raw LZO1X stream.

    ``expected`` is the stated uncompressed size; the result must match it.
    """
    n = len(src)
    out = bytearray()
    ip = 0

    def need(k: int) -> None:
        if ip + k > n:
            raise LzoError("input ends inside an instruction")

    def run_length(t: int, base: int) -> int:
        nonlocal ip
        if t:
            return t
        while True:
            need(1)
            if src[ip] != 0:
                break
            t += 255
            ip += 1
        t += base + src[ip]
        ip += 1
        return t

    need(1)
    state = "instruction"
    t = 0
    if src[0] > 17:
        t = src[0] - 17
        ip = 1
        need(t)
        out += src[ip:ip + t]
        ip += t
        state = "after_literals" if t >= 4 else "match_next_read"

    while True:
        if state == "instruction":
            need(1)
            t = src[ip]
            ip += 1
            if t >= 16:
                state = "match"
                continue
            t = run_length(t, 15) + 3
            need(t)
            out += src[ip:ip + t]
            ip += t
            state = "after_literals"
            continue

        if state == "after_literals":
            need(1)
            t = src[ip]
            ip += 1
            if t >= 16:
                state = "match"
                continue
            need(1)
            distance = 1 + 0x0800 + (t >> 2) + (src[ip] << 2)
            ip += 1
            _copy_match(out, distance, 3)
            state = "match_done"
            continue

        if state == "match":
            if t >= 64:
                need(1)
                distance = 1 + ((t >> 2) & 7) + (src[ip] << 3)
                ip += 1
                _copy_match(out, distance, (t >> 5) + 1)
            elif t >= 32:
                t = run_length(t & 31, 31)
                need(2)
                distance = 1 + (src[ip] >> 2) + (src[ip + 1] << 6)
                ip += 2
                _copy_match(out, distance, t + 2)
            elif t >= 16:
                high = (t & 8) << 11
                t = run_length(t & 7, 7)
                need(2)
                distance = high + (src[ip] >> 2) + (src[ip + 1] << 6)
                ip += 2
                if distance == 0:
                    break
                _copy_match(out, distance + 0x4000, t + 2)
            else:
                need(1)
                distance = 1 + (t >> 2) + (src[ip] << 2)
                ip += 1
                _copy_match(out, distance, 2)
            state = "match_done"
            continue

        if state == "match_done":
            t = src[ip - 2] & 3
            if t == 0:
                state = "instruction"
                continue
            need(t)
            out += src[ip:ip + t]
            ip += t
            state = "match_next_read"
            continue

        if state == "match_next_read":
            need(1)
            t = src[ip]
            ip += 1
            state = "match"
            continue

    if ip != n:
        raise LzoError("bytes left after the end-of-stream marker")
    if expected is not None and len(out) != expected:
        raise LzoError(f"block decompressed to {len(out)} bytes, stated {expected}")
    return bytes(out)


_HEADER = struct.Struct(">II")


def decompress_blocks(data: bytes) -> bytes:
    """Decompress a headerless sequence of framed LZO1X blocks."""
    parts = []
    pos = 0
    end = len(data)
    while pos < end:
        if pos + 8 > end:
            raise LzoError("truncated block header")
        raw_len, comp_len = _HEADER.unpack_from(data, pos)
        pos += 8
        if pos + comp_len > end:
            raise LzoError("truncated block body")
        parts.append(decompress_block(data[pos:pos + comp_len], raw_len))
        pos += comp_len
    return b"".join(parts)


BLOCK_BYTES = 1 << 18
END = b"\x11\x00\x00"


def store_block(data: bytes) -> bytes:
    """A raw LZO1X stream that holds its data as one run of literals."""
    n = len(data)
    if not n:
        return END
    if n <= 238:
        return bytes([n + 17]) + data + END
    full, rest = divmod(n - 19, 255)
    return bytes(full + 1) + bytes([rest + 1]) + data + END


def store_blocks(data: bytes) -> bytes:
    """Frame data as blocks that any LZO1X reader takes, without compressing it."""
    parts = []
    for at in range(0, len(data), BLOCK_BYTES):
        piece = data[at : at + BLOCK_BYTES]
        block = store_block(piece)
        parts += [_HEADER.pack(len(piece), len(block)), block]
    return b"".join(parts)
