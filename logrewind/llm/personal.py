"""Personal data in text: e-mail and IP addresses, card and phone numbers, also in disguise.

Plain identifiers are found in the text as it is. Disguises are then rewritten: look-alike
letters, hidden characters, spelled digits, "(at)" and "dot". What only shows in the rewritten text is
traced back to its place in the original. Places are code points from 0, ends exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .corpus import map_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

# An address begins where its run of characters does, or right after another address.
ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
RUN_START = r"(?<![A-Za-z0-9._%+-])"
EMAIL, NEXT_EMAIL = re.compile(RUN_START + ADDRESS), re.compile(ADDRESS)
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(x) for x in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(2 * x - 9 * (x > 4) for x in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    found = EMAIL.search(text) if "@" in text else None
    while found:
        yield found.span()
        found = NEXT_EMAIL.match(text, found.end()) or EMAIL.search(text, found.end())


def ips(text: str) -> Iterator[Span]:
    for found in IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in found[0].split("."))):
            yield found.span()


def cards(text: str) -> Iterator[Span]:
    for found in CARD.finditer(text):
        number = digits(found[0])
        if len(number) <= 19 and passes_luhn(number):
            yield found.span()


def phones(text: str) -> Iterator[Span]:
    for found in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(digits(found[0])) <= 15:
            yield found.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (emails, ips, cards, phones)))

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеіјорсухѕԁһАВЕЅІЈКМНОРСТХУαικνορυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeijopcyxsdhABESIJKMHOPCTXYaiKvopuxABEZHIKMNOPTYX", strict=True))
DIGITS = """
    zero one two three four five six seven eight nine
    null eins zwei drei vier fünf sechs sieben acht neun
    zéro un deux trois quatre cinq six sept huit neuf
    cero uno dos tres cuatro cinco seis siete ocho nueve
""".split()
DIGIT = {form: str(i % 10) for i, word in enumerate(DIGITS) for form in (word, word.capitalize(), word.upper())}
WORD = rf"\b(?:{'|'.join(DIGIT)})\b"
HIDDEN = r"[\u00ad\u200b-\u200d\u2060\ufeff]"  # soft hyphens and characters without width
AT = r"[(\[{<]\s?(?i:at|@)\s?[)\]}>]"
DOT = r"[(\[{<]\s?(?i:dot|punkt|point|punto|\.)\s?[)\]}>]"
# A bare "at" counts only before a host name with a bare "dot".
DISGUISES = re.compile(
    rf"(?P<hidden>{HIDDEN})|(?P<at>\s?{AT}\s?|(?<=\w)\s(?i:at)\s(?=[\w-]+\s(?i:dot)\s\w))|(?P<dot>\s?{DOT}\s?|(?<=\w)\s(?i:dot)\s(?=\w))"
    rf"|(?P<plus>\b(?i:plus)\s(?={WORD}))|(?P<digit>{WORD})(?:[\s-](?={WORD}))?"
)


class Plain(dict):
    """For ``str.translate``: the ASCII character that another one looks like, if any."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
        self[code] = plain if len(plain) == 1 and plain.isascii() and plain != " " else char
        return self[code]


PLAIN = Plain()


class Rewritten:
    """A text without its disguises, and where each part of it comes from."""

    def __init__(self, text: str):
        text = text if text.isascii() else text.translate(PLAIN)
        parts, self.at, self.pieces, place, done = [], [], [], 0, 0
        for found in DISGUISES.finditer(text):
            kind = found.lastgroup
            new = DIGIT[found["digit"]] if kind == "digit" else {"at": "@", "dot": ".", "plus": "+", "hidden": ""}[kind]
            # A digit's trailing space goes, but its place ends with the word.
            end = found.end("digit") if kind == "digit" else found.end()
            for piece, start, stop, copied in ((text[done : found.start()], done, found.start(), True), (new, found.start(), end, False)):
                if piece:
                    parts.append(piece)
                    self.at.append(place)
                    self.pieces.append((start, stop, copied))
                    place += len(piece)
            done = found.end()
        parts.append(text[done:])
        self.at.append(place)
        self.pieces.append((done, len(text), True))
        self.text = "".join(parts)

    def source(self, span: Span) -> Span:
        """Where a span of the rewritten text lies in the original."""

        def char(place: int) -> Span:
            k = bisect_right(self.at, place) - 1
            start, stop, copied = self.pieces[k]
            return (start + place - self.at[k],) * 2 if copied else (start, stop - 1)

        return char(span[0])[0], char(span[1] - 1)[1] + 1


def personal_data(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all identifiers, by kind as in KINDS, then by start."""
    plain = {kind: list(find(text)) for kind, find in FINDERS.items()}
    hidden: dict[str, list[Span]] = {}
    rewritten = Rewritten(text)
    if rewritten.text != text:
        for kind, find in FINDERS.items():
            starts = [start for start, _ in plain[kind]]
            for start, end in map(rewritten.source, find(rewritten.text)):
                before = bisect_right(starts, end - 1) - 1  # the last plain one that begins before this one ends
                if before < 0 or plain[kind][before][1] <= start:
                    hidden.setdefault(kind, []).append((start, end))
    return [
        (kind, *span, disguised)
        for kind in KINDS
        for span, disguised in sorted([(s, False) for s in plain[kind]] + [(s, True) for s in hidden.get(kind, ())])
    ]


def find_personal(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, and ``spans`` as an array of (kind, start, end, disguised).

    Spans are ordered by kind (email, ip, card, phone), then by start; those of different kinds
    may overlap. A disguised one never overlaps a plain one of its kind. A null or empty text has
    no spans. Columns other than doc_id and text are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    names = ("kind", "start", "end", "disguised")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, x)) for x in personal_data(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, spans)], ["doc_id", "spans"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(texts, find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,disguised:boolean>>")


def joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
