"""Licence texts found by the digest of their canonical form.

Case, punctuation, white space, copyright statements, holders' names and equivalent spellings do
not count, so a licence is recognised by one hash join on the digest of the entire text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import map_batches, utf8
from .decontaminate import terms_of

# A copyright statement: the word or sign with a year, a placeholder or a name after it. Licence
# wording such as "copyright notice" may also begin a line, wherever the text happens to be wrapped.
COPYRIGHT = re.compile(
    rb"""^[^\n0-9A-Za-z]*(?:
        (?i:copyright)[\s:,]*(?:(?i:\(c\)|\xc2\xa9|&copy;)|[0-9]{4}\b|[<\[{])
        | (?:Copyright(?=[ \t:]+(?:the[ ])?[A-Z])|COPYRIGHT(?=[ \t:]+[A-Z][a-z]))[ \t:]+(?!(?i:notice|holder|owner|licen[cs]e|law|act|and|or|in|is|of|treaty|statement|permission|protection|interest|right)s?\b)
        | (?i:\(c\)|\xc2\xa9)[^\n]*\b(?:19|20)[0-9]{2}\b
        | (?i:all[ ]rights[ ]reserved)\b
    )[^\n]*(?:\s+(?i:(?:(?:all\s+)?rights\s+)?reserved)\b)?""",
    re.M | re.X,
)

NO_WORDS = re.compile(rb"(?:[^\n0-9A-Za-z]*\n)*")  # lines without any

# Places where a licence names its holder, in canonical form, each with the wording that stands for all.
HOLDERS = [
    (b"neither the name", re.compile(rb"\bneither the names? of .{1,200}? nor the names of (?:its|their|any|other) "), b"neither the name of the holder nor the names of its "),
    (b"software is provided by ", re.compile(rb"\bsoftware is provided by .{1,200}? as is "), b"software is provided by the holder as is "),
    (b"in no event shall ", re.compile(rb"\bin no event shall .{1,200}? be liable "), b"in no event shall the holder be liable "),
    (b" disclaims all warranties", re.compile(rb"\bas is and .{1,100}? disclaims all warranties"), b"as is and the holder disclaims all warranties"),
]

# Spellings that count as equal, each with the one that stands for both.
SPELLINGS = {
    b"acknowledgement": b"acknowledgment",
    b"analogue": b"analog",
    b"analyse": b"analyze",
    b"artefact": b"artifact",
    b"authorisation": b"authorization",
    b"authorised": b"authorized",
    b"calibre": b"caliber",
    b"cancelled": b"canceled",
    b"catalogue": b"catalog",
    b"centre": b"center",
    b"emphasised": b"emphasized",
    b"favour": b"favor",
    b"favourite": b"favorite",
    b"fulfil": b"fulfill",
    b"fulfilment": b"fulfillment",
    b"https": b"http",
    b"initialise": b"initialize",
    b"judgement": b"judgment",
    b"labelling": b"labeling",
    b"labour": b"labor",
    b"licence": b"license",
    b"licenced": b"licensed",
    b"maximise": b"maximize",
    b"modelled": b"modeled",
    b"modelling": b"modeling",
    b"offence": b"offense",
    b"optimise": b"optimize",
    b"organisation": b"organization",
    b"organise": b"organize",
    b"practise": b"practice",
    b"programme": b"program",
    b"realise": b"realize",
    b"recognise": b"recognize",
    b"signalling": b"signaling",
    b"utilisation": b"utilization",
    b"whilst": b"while",
    b"wilful": b"willful",
}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_NOTICE = 'Licensed under the Apache License, Version 2.0 (the "License");'
APACHE_HEADER = f"""{APACHE_NOTICE} you may not use this file except in compliance with the License.
You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

# Headings under which a licence text may stand.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "New BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
    "BSL-1.0": ["Boost Software License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code"],
    "CC-BY-SA-4.0": ["Creative Commons"],
}
NUMBER = re.compile(r"^[ \t]*\(?[0-9][.)][ \t]", re.M)  # before a list item; others have bullets

# Short licence texts, and the notices by which documents name a licence. The texts in the folder
# licence_texts come on top: the name of a file is the licence's, up to "_" or ".txt".
KNOWN = [
    ("MIT", MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", f"{ISC_GRANT}\n{ISC_DISCLAIMER}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", f"{APACHE_NOTICE} you may not use this file except in compliance with the License."),
    ("Apache-2.0", APACHE_HEADER),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]


# A line that names no licence and grants nothing is not worth a digest.
NAMES_A_LICENCE = re.compile(rb"licen[cs]e|permission|released under", re.I)


def digest(text: bytes) -> str | None:
    """SHA-256 of the canonical form; None when the text has no words."""
    words = terms_of(text)
    form = b" ".join(map(SPELLINGS.get, words, words))
    for sign, place, wording in HOLDERS:
        if sign in form:
            form = place.sub(wording, form)
    return sha256(form).hexdigest() if form else None


def digests(text: bytes) -> list[str | None]:
    """Digest of the text without copyright statements and, if it has any, without those it begins with.

    Some licences hold statements of their own. Where these end is told by line breaks alone, so
    the text that keeps them is what stays the same however it is wrapped.
    """
    bare = COPYRIGHT.sub(b"", text)
    if bare == text:
        return [digest(text)]
    start = NO_WORDS.match(text).end()
    while found := COPYRIGHT.match(text, start):
        start = NO_WORDS.match(text, found.end()).end()
    return [digest(bare), digest(text[start:])]


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of all licence texts, with and without headings and list numbers, and of all notices."""
    folder = files(__package__) / "licence_texts"
    full = [(x.name.removesuffix(".txt").split("_")[0], x.read_text("utf-8")) for x in folder.iterdir() if x.name.endswith(".txt")]
    found = []
    for name, text in [*KNOWN, *full]:
        for form in dict.fromkeys([text, NUMBER.sub("", text)]):
            found += [(name, form), *((name, f"{title}\n\n{form}") for title in TITLES.get(name, []))]
    ids = (folder / "spdx_ids").read_text("utf-8").split()
    return [*((name, f"SPDX-License-Identifier: {name}") for name in ids), *found]


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, licence) of each known text."""
    found = {x: name for name, text in texts or known_texts() for x in digests(text.encode()) if x}
    return spark.createDataFrame(list(found.items()), "digest string, licence string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest, licence and notices.

    digest is that of the entire text without copyright statements, and licence the known licence
    with this digest, or with that of the text less the statements it begins with, else null.
    notices lists, sorted and once each, the licences whose text or notice is a line of the document. Null and
    empty texts have a null digest and no notices. ``licences`` has one row per digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, lines = [], []
            for text in batch.column(1).to_pylist():
                whole.append(digests(text))
                each = {line for line in text.split(b"\n") if NAMES_A_LICENCE.search(line)}
                lines.append(sorted({x for line in each if (x := digests(line)[0])}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in whole], pa.string()), *(pa.array(x, pa.list_(pa.string())) for x in (whole, lines))],
                ["doc_id", "digest", "texts", "lines"],
            )

    rows = map_batches(docs.select(F.col("doc_id").cast("long"), utf8("text")), run, "doc_id long, digest string, texts array<string>, lines array<string>")
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    def marked(column: str, whole: bool) -> Column:
        return F.transform(column, lambda x: F.struct(F.lit(whole).alias("whole"), x.alias("unit")))

    units = rows.select("row", "doc_id", "digest", F.explode(F.concat(marked("texts", True), marked("lines", False))).alias("u"))
    named = units.join(licences.toDF("unit_digest", "licence"), F.col("u.unit") == F.col("unit_digest"), "left")
    return (
        named.groupBy("row", "doc_id", "digest")
        .agg(
            F.max(F.when(F.col("u.whole"), F.col("licence"))).alias("licence"),
            F.array_sort(F.collect_set(F.when(~F.col("u.whole") | F.col("licence").isNotNull(), F.col("licence")))).alias("notices"),
        )
        .drop("row")
    )
