"""Decoders against bytes from independent encoders (JDK ObjectOutputStream,
an LZO1X block from another implementation), plus broken inputs."""

import bz2
import gzip

import pytest

from logrewind.formats.codecs import DecompressError, decompress
from logrewind.formats.javaser import UnpackError, unpack_pairs
from logrewind.formats.lzo1x import LzoError, decompress_block, decompress_blocks

EMPTY = bytes.fromhex("aced00057572000f5b4c7363616c612e5475706c65323b2ecc00dfd14fd7c0020000787000000000")
TWO = bytes.fromhex(
    "aced00057572000f5b4c7363616c612e5475706c65323b2ecc00dfd14fd7c00200007870000000027372000c7363616c"
    "612e5475706c653201fbddcd22e7347a0200024c00025f317400124c6a6176612f6c616e672f4f626a6563743b4c0002"
    "5f3271007e00037870740003615f31757200025b42acf317f8060854e002000078700000000201027371007e00027400"
    "03625f327571007e000600000001ff"
)
REFS = bytes.fromhex(
    "aced00057572000f5b4c7363616c612e5475706c65323b2ecc00dfd14fd7c00200007870000000057372000c7363616c"
    "612e5475706c653201fbddcd22e7347a0200024c00025f317400124c6a6176612f6c616e672f4f626a6563743b4c0002"
    "5f3271007e000378707400016b757200025b42acf317f8060854e0020000787000000001077371007e000271007e0005"
    "71007e000771007e00047371007e0002707571007e0006000000007371007e0002740008c080eda0bdedb88070"
)
LZO_ABCD = bytes.fromhex("156162636420160c00026461626364110000")


def test_empty_batch():
    assert unpack_pairs(EMPTY) == []


def test_two_pairs():
    assert unpack_pairs(TWO) == [("a_1", b"\x01\x02"), ("b_2", b"\xff")]


def test_back_references_nulls_and_modified_utf8():
    assert unpack_pairs(REFS) == [
        ("k", b"\x07"), ("k", b"\x07"), ("k", b"\x07"), (None, b""), ("\x00\U0001F600", None),
    ]


def test_long_key_over_64k():
    key = "k" * 70000
    short = bytes.fromhex("740003615f31")
    long_ = b"\x7c" + len(key).to_bytes(8, "big") + key.encode()
    data = TWO.replace(short, long_)
    assert unpack_pairs(data)[0] == (key, b"\x01\x02")


@pytest.mark.parametrize("cut", [5, 20, 60, len(TWO) - 1])
def test_truncated_stream_fails(cut):
    with pytest.raises(UnpackError):
        unpack_pairs(TWO[:cut])


def test_unexpected_class_fails():
    with pytest.raises(UnpackError):
        unpack_pairs(TWO.replace(b"scala.Tuple2;", b"scala.Tuple3;"))


def test_lzo_block_from_other_encoder():
    assert decompress_block(LZO_ABCD, 64) == b"abcd" * 16
    framed = (64).to_bytes(4, "big") + len(LZO_ABCD).to_bytes(4, "big") + LZO_ABCD
    assert decompress_blocks(framed * 3) == b"abcd" * 48
    assert decompress("lzo", b"") == b""


def test_lzo_wrong_length_and_truncation_fail():
    framed = (63).to_bytes(4, "big") + len(LZO_ABCD).to_bytes(4, "big") + LZO_ABCD
    with pytest.raises(LzoError):
        decompress_blocks(framed)
    good = (64).to_bytes(4, "big") + len(LZO_ABCD).to_bytes(4, "big") + LZO_ABCD
    with pytest.raises(LzoError):
        decompress_blocks(good[:-3])
    with pytest.raises(DecompressError):
        decompress("lzo", good[:-3])


def test_codecs_round_trip_and_failures():
    assert decompress("gz", gzip.compress(TWO)) == TWO
    assert decompress("bz2", bz2.compress(TWO)) == TWO
    assert decompress("none", b"") == b""
    for codec, bad in [("gz", b""), ("bz2", b""), ("gz", gzip.compress(TWO)[:-9]), ("bz2", bz2.compress(TWO)[:20])]:
        with pytest.raises(DecompressError):
            decompress(codec, bad)
