"""Secrets in text: known shapes, and strings whose characters look random.

Everything is built from column expressions. Places are code points from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{12,})"
HEX = r"([0-9a-f]{32,})"
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"

WINDOW = 20
# Least entropy in bits of a window, by the characters that the whole string uses. The most
# that 20 characters can have is 4.3; random ones have about 3.3, 3.7, 4.0, 3.9 and 4.1 here.
ENTROPY = [
    (r"^[0-9a-f]+$|^[0-9A-F]+$", 3.0),
    (r"^[^0-9A-Z]+$|^[^0-9a-z]+$", 3.3),
    (r"^[^0-9]+$", 3.6),
    (r"^[0-9a-z]+$|^[0-9A-Z]+$", 3.6),
    (r".", 3.8),
]
# Strings that look random but are no secrets: those without a letter (numbers, rules), UUIDs, dates
# with a time, and marked examples.
ALLOWED = [
    r"^[^A-Za-z]*$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-]",
    r"(?i)example|sample|dummy|placeholder|xxxx",
]
# What words, paths and slugs do not have: a long number, or one that touches a letter.
NO_WORDS = r"[0-9]{5}|[0-9][A-Za-z]|[A-Za-z][0-9]"
# Each letter with those that hardly ever follow it in English, German, French and Spanish words.
STRANGE = """
    aq bghkmnpqtvwxz cbgjnqvwx djqxz fjkmpqvwxy gcdjpqvxyz hdjqx iwy jbcdfghijlmnpqrstvwxyz kbcdfgjkmpqrvwxyz lgkqx
    mcjnqvxz njqx oqyz pbgjkmnqvwxz qabcdefghijklmnopqrstvwxyz rjqx sjx tjqx uqwyz vbcdfghjklmnpqrtuvwxyz
    wbcdfgjklmpqtvwxyz xbdfghjklnqrsuvwyz ydfgjkquvwxyz zbcdfghjkmnopqrsvxyz
""".split()
# A capital after a small letter begins a new word.
STRANGE_PAIR = "|".join(f"(?=[{x[0]}{x[0].upper()}][{x[1:]}]|{x[0].upper()}[{x[1:].upper()}])" for x in STRANGE)
LETTERS_A_PAIR = 16  # words have at most one strange pair in so many characters


def spans_of(text: Column, kind: str, pattern: str, keep) -> Column:
    """(start, end, kind) of the matches of ``pattern`` that satisfy ``keep``, which gets group 1.

    The text is cut at its matches: the lengths of the pieces and of the matches give the places.
    """
    empty = F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)")
    pieces = F.transform(F.split(text, pattern), lambda x: F.length(x))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    rows = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("gap"), F.transform(found, lambda x: F.length(x)).alias("size"), F.transform(groups, keep).alias("keep"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["size"]
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["keep"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    named = F.transform(rows, lambda x: F.struct(x["gap"].alias("gap"), x["size"].alias("size"), x["keep"].alias("keep")))
    spans = F.aggregate(named, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def most_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits, of WINDOW consecutive characters of an ASCII string.

    With n of a character, its part of the entropy follows from n * log2(n). Moving the window
    by one takes a character out and puts one in; ``counts`` is carried along, a text with one
    character for each ASCII code whose own code tells how many of it the window has.
    """

    def part(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def step(state: Column, move: Column) -> Column:
        place = F.ascii(move["char"])
        before = F.ascii(F.substr(state["counts"], place, F.lit(1))) - ord("0")
        after = before + move["change"]
        now = state["sum"] + part(after) - part(before)
        return F.struct(
            F.overlay(state["counts"], F.char(after + ord("0")), place, F.lit(1)).alias("counts"),
            now.alias("sum"),
            F.when(move["full"], F.least(state["least"], now)).otherwise(state["least"]).alias("least"),
        )

    chars = F.split(string, "")
    left_behind = F.concat(F.array_repeat(F.lit(""), WINDOW), chars)
    pairs = F.zip_with(chars, left_behind, lambda new, old: F.struct(new.alias("new"), old.alias("old")))

    def moves(x: Column, i: Column) -> Column:
        out = F.struct(x["old"].alias("char"), F.lit(-1).alias("change"), F.lit(False).alias("full"))
        return F.array(out, F.struct(x["new"].alias("char"), F.lit(1).alias("change"), (i >= WINDOW - 1).alias("full")))

    both = F.filter(F.flatten(F.transform(F.filter(pairs, lambda x: x["new"] != ""), moves)), lambda x: x["char"] != "")
    begin = F.struct(F.lit("0" * 127).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    return F.log2(F.lit(float(WINDOW))) - F.aggregate(both, begin, step)["least"] / WINDOW


def splits_into_words(string: Column) -> Column:
    """Whether a candidate is made of letters and short numbers, with letters that follow each other as in words."""
    return ~string.rlike(NO_WORDS) & (F.regexp_count(string, F.lit(STRANGE_PAIR)) * LETTERS_A_PAIR <= F.length(string))


def looks_random(string: Column) -> Column:
    """Whether a candidate has a window above the entropy of its character class and is not allowed."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    allowed = allowed | splits_into_words(string)
    (first, least), *more = ENTROPY
    limit = F.when(string.rlike(first), least)
    for pattern, least in more:
        limit = limit.when(string.rlike(pattern), least)
    return F.when(allowed, False).otherwise(most_entropy(string) >= limit)


def joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined by start, then in the order of kinds."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def in_order(spans: Column) -> Column:
    rank = {"assign": 0, "access": 1, "hex": 2, "entropy": 3}
    ranks = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    keyed = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), ranks[x["kind"]].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))
    return F.array_sort(keyed)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, and spans as an ordered array of (start, rank, end, kind).

    Kinds: ``assign`` (a value of 8 or more characters given to a password, secret, token or
    API key), ``access`` (an access key id), ``hex`` (32 or more hex digits) and ``entropy``
    (a string that looks random). Spans of different kinds may overlap. A null text counts
    as empty and has no spans. Columns other than doc_id and text are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    def always(_: Column) -> Column:
        return F.lit(True)

    found = F.concat(
        spans_of(text, "assign", ASSIGN, lambda x: F.length(x) >= 8),
        spans_of(text, "access", ACCESS, always),
        spans_of(text, "hex", HEX, always),
        spans_of(text, "entropy", CANDIDATE, looks_random),
    )
    return docs.select("doc_id", in_order(found).alias("spans"))
