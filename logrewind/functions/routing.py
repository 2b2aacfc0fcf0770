"""Key-suffix routing: a message goes to the partition named by its key's last
``_`` token.

Rule: split the key on ``_`` and drop trailing empty tokens. With two or more
tokens left and a last token of an optional sign and ASCII digits that fits a
signed 32-bit integer, the partition is that value modulo ``n``, taken
non-negative. Anything else (null or empty key, fewer tokens, spaces,
decimals, overflow, other scripts' digits) goes to partition 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trimmed(key: Column) -> Column:
    return F.regexp_replace(key, r"_+\z", "")


def key_suffix(key: Column) -> Column:
    """The last token after dropping trailing empty ones; null under two tokens."""
    t = _trimmed(key)
    return F.when(F.instr(t, "_") > 0, F.substring_index(t, "_", -1))


def suffix_number(key: Column) -> Column:
    """The suffix as a 32-bit integer, or null when it is not one."""
    s = key_suffix(key)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))


def route_by_key(key: Column, n: Column | int) -> Column:
    """Partition number of a key over ``n`` partitions (0 when not routable)."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.pmod(F.coalesce(suffix_number(key), F.lit(0)), n_col).cast("int")


def unroutable_reason(key: Column) -> Column:
    """``null_key``, ``no_suffix`` or ``bad_number`` (first that applies); null
    for keys that route by their suffix."""
    return (
        F.when(key.isNull(), F.lit("null_key"))
        .when(key_suffix(key).isNull(), F.lit("no_suffix"))
        .when(suffix_number(key).isNull(), F.lit("bad_number"))
    )
