"""Language model, languages, quality, secrets, licences and decontamination on small tables."""

import hashlib
import random
import re
import textwrap
import time
from collections import Counter
from itertools import product
from math import log10
from pathlib import Path
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from logrewind.llm import class_lm, decontaminate, language, licences, quality, secrets

ODD = [None, "", " \t\n", "a", "Été 中文 " * 3, "word " * 30_000]


@pytest.mark.parametrize("common_share", [class_lm.COMMON_SHARE, 0.02])
def test_class_model_against_a_plain_count(make_docs, prose, monkeypatch, common_share):
    """With a higher share for common words, most are joined to the table of words instead."""
    monkeypatch.setattr(class_lm, "COMMON_SHARE", common_share)
    monkeypatch.setattr(class_lm, "UNIT_SHARE", max(0.005, common_share))
    texts = [prose(i, 60, "xy"[i % 2]) for i in range(200)] + ODD
    docs = make_docs(texts)
    model = class_lm.fit_class_model(docs.filter("doc_id % 5 != 1"), n_classes=8)
    rows = {r.doc_id: r for r in class_lm.score_texts(docs, model).collect()}
    assert len(rows) == len(texts)
    tokens = [[*(t or "").lower().encode().split(), class_lm.END] for t in texts]
    train = Counter(w for i, ws in enumerate(tokens) if i % 5 != 1 for w in ws)
    n, v = sum(train.values()), len(train)

    placed = {bytes(r.word): r["class"] for r in model.words.collect()}
    own = {w for w, k in train.items() if w == class_lm.END or k >= class_lm.UNIT_SHARE * n}
    assert {w for w, c in placed.items() if c is not None} == {w for w, k in train.items() if k >= class_lm.MIN_COUNT} - own

    def class_of(word):
        if placed.get(word) is not None:
            return placed[word]
        return model.classes[model.vocabulary.common[word] if word in own else class_lm.ending(word)]

    mass = np.full(8, 0.5)
    for word, k in train.items():
        mass[class_of(word)] += k + 0.5
    assert np.log10(mass) == pytest.approx(model.emission_base)
    assert (10**model.transitions).sum(axis=1) == pytest.approx(1)
    for i, words in enumerate(tokens):
        base = sum(log10((train[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in train for w in words), n)
        assert rows[i].base_score == pytest.approx(base)
        path = [class_of(w) for w in [class_lm.END, *words]]
        score = sum(model.transitions[a, b] + log10((train[w] + 0.5) / mass[b]) for a, b, w in zip(path, path[1:], words, strict=False))
        assert rows[i].score == pytest.approx(score)
    held = [rows[i] for i in range(1, 200, 5)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_class_model_without_texts(make_docs):
    docs = make_docs(["a b", None])
    model = class_lm.fit_class_model(docs.filter("false"), n_classes=4)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in class_lm.score_texts(docs, model).sort("doc_id").collect()] == [(3, 0, 0), (1, 0, 0)]
    assert class_lm.score_texts(docs.filter("false"), model).count() == 0


def test_a_dominant_word_joins_the_class_of_like_words():
    big, like, other, context = range(4)
    text = np.array([context, big] * 1000 + [context, like] * 10 + [context] + [other] * 5)
    classes = np.array([1, 2, 1, 3])
    after, before = np.zeros((2, 4, 4))
    np.add.at(after, (text[:-1], classes[text[1:]]), 1)
    np.add.at(before, (text[1:], classes[text[:-1]]), 1)
    pairs = class_lm.class_pairs(classes, after)
    assert class_lm.best_classes(classes[[big]], after[[big]], before[[big]], pairs).tolist() == [2]


def test_neighbour_counts_add_up_over_tasks(spark):
    """Counts of many tasks, more than one packed row holds, equal those of a plain loop."""
    rng = np.random.default_rng(5)
    end, width = class_lm.ENDINGS, 5
    units = np.arange(end + 300, dtype=np.int32)
    classes = rng.integers(1, width, len(units))
    classes[end] = 0
    texts = [[end, *rng.integers(0, len(units), 40).tolist(), end] for _ in range(60)]
    after, before = np.zeros((2, len(units), width))
    for text in texts:
        for one, two in zip(text, text[1:], strict=False):
            after[one, classes[two]] += 1
            before[two, classes[one]] += 1
    rows = [(bytearray(np.array(t, np.int32).tobytes()),) for t in texts]
    sequences = spark.createDataFrame(rows, "numbers binary").repartition(7)
    found = class_lm.neighbour_counts(sequences, units, classes, width)
    assert np.array_equal(found[0], after) and np.array_equal(found[1], before)
    nothing = class_lm.neighbour_counts(sequences.filter("false"), units, classes, width)
    assert not np.any(nothing)


def test_languages_of_unseen_and_mixed_texts(make_docs, prose):
    texts = [prose(i, 40, ("ka", "mo")[i % 2]) for i in range(60)] + [f"{prose(99, 30, 'ka')} {prose(98, 20, 'mo')}", *ODD, "12 34"]
    docs = make_docs(texts, lang=[("kk", "mm")[i % 2] if i < 40 else None for i in range(len(texts))])
    found = {r.doc_id: r for r in language.detect_languages(docs, language.learn_languages(docs)).collect()}
    assert [found[i].lang_pred for i in range(40, 60)] == ["kk", "mm"] * 10
    assert [(s.lang, s.words) for s in found[60].spans] == [("kk", 30), ("mm", 20)]
    assert [found[i].lang_pred for i in (61, 62, 63, 67)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    untaught = language.learn_languages(docs.filter("lang = 'none'"))
    assert {r.lang_pred for r in language.detect_languages(docs, untaught).collect()} == {"und"}


def test_quality_counts_and_held_out_verdicts(make_docs, prose):
    texts = [prose(i, 80) if i % 3 else " | ".join(prose(i, 80).upper().split()) for i in range(240)]
    texts += [*ODD, "a b c\na b c\n\na b c #$"]
    docs = make_docs(texts)
    labels = docs.filter("doc_id < 160").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    found = {r.doc_id: r for r in quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert [found[i].kept for i in range(160, 240)] == [i % 3 != 0 for i in range(160, 240)]
    last = found[len(texts) - 1]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (10, 11, 2, 1, 9)
    assert found[240].base_failed and found[245].base_failed and not found[245].kept
    assert quality.fit_quality(docs, labels.filter("quality = 1")) is None


def test_quality_features_weigh_words_pairs_and_characters():
    text = b"aa aa \xff aa aa"
    numbers, weights = quality.features(text, text.split())
    assert numbers.dtype == np.int32 and len(set(numbers.tolist())) == len(numbers)
    # By hand: aa, \xff; then (aa, aa), (aa, \xff), (\xff, aa). Below are the runs of four bytes.
    windows = Counter(text[i : i + quality.CHARS] for i in range(len(text) - quality.CHARS + 1)).values()
    of_chars = numbers >= 1 << quality.BITS
    for found, counts in ((weights[~of_chars], [4, 1, 2, 1, 1]), (weights[of_chars], windows)):
        expected = np.log1p(sorted(counts))
        assert np.allclose(sorted(found), expected / np.linalg.norm(expected))
    assert [len(x) for x in quality.features(b"", [])] == [0, 0]


def test_secret_places(make_docs):
    # Made-up credentials, for the test only.
    texts = [
        "é token: secret: abcdefgh1 PASSWORD='hunter2hunter2'",
        f"AKIA{'B2' * 8} and {'0123456789abcdef' * 2}",
        "q8Zr2Lw9Xc4Vb7Nm1Kj5 but 123e4567-e89b-12d3-a456-426614174000 and internationalisationally",
        "token=short",
        *ODD,
    ]
    kinds = [("assign", secrets.ASSIGN, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    for row in secrets.find_secrets(make_docs(texts)).collect():
        text = texts[row.doc_id] or ""
        wanted = sorted((m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(kinds) for m in re.finditer(p, text) if len(m[g]) >= n)
        assert [(s.start, s.rank, s.end) for s in row.spans if s.kind != "entropy"] == wanted
        if row.doc_id == 2:
            assert [text[s.start : s.end] for s in row.spans] == ["q8Zr2Lw9Xc4Vb7Nm1Kj5"]


def test_random_letters_are_told_from_words(spark):
    # Made-up keys, for the test only.
    rng = random.Random(4)
    keys = ["".join(rng.choices(letters, k=n)) for letters in (ascii_lowercase, ascii_uppercase, ascii_letters) for n in (24, 32, 40) for _ in range(50)]
    words = ["Donaudampfschifffahrtsgesellschaft", "anticonstitutionnellement", "getElementsByClassNameAndId", "docs/guides/getting-started", "MAXIMUM_CONNECTION_TIMEOUT", "-" * 30]
    rows = spark.createDataFrame([(s,) for s in [*keys, *words]], "s string").select(secrets.looks_random(F.col("s"))).collect()
    found = [r[0] for r in rows]
    assert sum(found[: len(keys)]) > 0.95 * len(keys)
    assert not any(found[len(keys) :])


def test_a_very_long_candidate_takes_time_in_proportion(make_docs):
    letters = (ascii_letters + "0123456789").replace("x", "").replace("X", "")
    times = []
    for size in (100, 10_000, 1_000_000):
        rng = random.Random(size)
        docs = make_docs(["data " + "".join(rng.choices(letters, k=size))])
        begin = time.monotonic()
        assert len(secrets.find_secrets(docs).first().spans) == 1
        times.append(time.monotonic() - begin)
    assert times[2] < 100 * times[1]


def test_entropy_by_increments_equals_entropy_by_counting(spark):
    strings = ["a" * 25, "q8Zr2Lw9Xc4Vb7Nm1Kj5", hashlib.sha256(b"x").hexdigest(), "abababababababababababab12345678"]
    found = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.most_entropy(F.col("s"))).collect()
    for text, entropy in found:
        windows = [text[i : i + 20] for i in range(len(text) - 19)]
        assert entropy == pytest.approx(max(-sum(n / 20 * log10(n / 20) / log10(2) for n in Counter(w).values()) for w in windows))


def test_licence_texts_in_other_spelling(spark, make_docs):
    mit = licences.MIT_GRANT
    texts = [f"Copyright (c) 2020 Someone\n\n{mit.upper()}", mit.replace(",", " ;"), "prose\nreleased under the MIT licence!\nmore", mit[:-20], *ODD]
    found = {r.doc_id: r for r in licences.scan_licences(make_docs(texts), licences.known_licences(spark)).collect()}
    assert [found[i].licence for i in range(len(texts))] == ["MIT", "MIT"] + [None] * (len(texts) - 2)
    assert found[2].notices == ["MIT"] and found[3].notices == [] and found[4].digest is None


def test_full_texts_of_common_licences_are_known(spark, make_docs):
    folder = Path(licences.__file__).with_name("licence_texts")
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    texts = [(folder / f"{name}.txt").read_text("utf-8") for name in names]
    texts[2] = f"Copyright 2020, Someone\n\n{texts[2].replace('the University', 'Someone').replace('THE REGENTS', 'SOMEONE')}"
    rows = licences.scan_licences(make_docs([*texts, "code\n# SPDX-License-Identifier: EPL-2.0\ncode"]), licences.known_licences(spark)).collect()
    found = {r.doc_id: r for r in rows}
    assert [found[i].licence for i in range(len(names))] == names
    assert found[len(names)].notices == ["EPL-2.0"]


def wrapped(text, width):
    return "\n\n".join(textwrap.fill(x, width, break_long_words=False) for x in re.split(r"\n\s*\n", text))


@pytest.mark.parametrize("holder", ["Copyright (c) 2020 Someone", "Copyright 2019-2021, The Someone Authors. All rights reserved.", "Copyright Someone Else"])
def test_licence_digests_do_not_depend_on_line_breaks(holder):
    texts = {len(text): (name, text) for name, text in licences.known_texts() if "SPDX" not in text}
    for name, text in texts.values():
        known = set(licences.digests(text.encode()))
        for width in (60, 72, 79, 100, 10**6):
            for form in (wrapped(text, width), f"{holder}\n\n{wrapped(text, width)}"):
                assert known.intersection(licences.digests(form.encode())), (name, width)


def test_benchmark_passages(spark, make_docs, prose):
    items = [f"{prose(i, 20 + i % 30, 'q')}. {prose(i + 500, 6, 'z')}." for i in range(60)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    clean = [prose(i + 1000, 300) for i in range(30)]
    leaks = [f"{prose(i, 100 + 7 * i)} {items[i]} {prose(i, 90)}" for i in range(30)]
    question_only = [items[5].split(". ")[0]]
    found = decontaminate.contaminated(make_docs([*clean, *leaks, *question_only, *ODD]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(30 + i, i) for i in range(30)]


def test_an_item_is_found_alike_beside_much_longer_ones(spark, make_docs, prose):
    item = f"{prose(1, 30, 'q')}. {prose(2, 6, 'z')}."
    gaps = [word for i, part in enumerate(item.split()) for word in [part, *prose(i, 75).split()]]
    docs = make_docs([" ".join(gaps), f"{prose(3, 500)} {item} {prose(4, 500)}"])
    for others in ([], [(2, prose(5, 5000, "y"))]):
        benchmark = spark.createDataFrame([(1, item), *others], "item_id long, text string")
        assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()] == [(1, 1)]
        blocks = decontaminate.contaminated(docs, benchmark, items_per_index=1)
        assert [(r.doc_id, r.item_id) for r in blocks.collect()] == [(1, 1)]
    assert decontaminate.contaminated(docs, benchmark.filter("item_id > 5")).count() == 0


def test_quality_sample_is_bounded_with_repeated_rows(spark, make_docs, prose):
    docs = make_docs([prose(i, 60, "ab"[i % 2]) for i in range(40)]).withColumns({"good": F.lit("x"), "quality": F.lit(7)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] * 3, "doc_id long, quality int").withColumn("text", F.lit("z"))
    many = docs.crossJoin(spark.range(50).drop("id"))
    assert quality.labelled_sample(many, labels, 20).count() == 20
    assert quality.fit_quality(many, labels, 30) is not None


def test_block_max_wand_equals_scoring_every_item(prose):
    indexes = decontaminate.build_indexes([(i, prose(i, 12 + i % 9)) for i in range(100)])
    assert [index.longest for index in indexes] == [16, 32]
    for seed, index in product(range(30), indexes):
        terms = np.unique([index.terms[w.encode()] for w in prose(seed, 40).split() if w.encode() in index.terms])
        scores = Counter()
        for t in terms.tolist():
            scores.update(dict(zip(*index.postings[t], strict=True)))
        assert dict(index.search(terms, 0.4)) == pytest.approx({i: s for i, s in scores.items() if s >= 0.4})
