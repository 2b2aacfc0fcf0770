"""Near-duplicate groups against all pairs compared by brute force."""

import random

import numpy as np

from logrewind.llm.corpus import lower_word_hashes, lower_words
from logrewind.llm.near_dups import keep_one_of_each, near_duplicates, parities


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_equals_brute_force(make_docs, prose):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one two", "One  TWO", "one two three", "x " * 3000]
    for seed in range(12):  # groups of copies with more and more words changed, around the threshold
        base = prose(seed, 120).split()
        for copy in range(9):
            words = [f"new{rng.random()}" if rng.random() < 0.006 * copy else w for w in base]
            texts.append(" ".join(words))
    shared = prose(77, 400).split()
    for i in range(40):  # much text in common, and yet no links
        texts.append(" ".join([*shared, *prose(100 + i, 90, "own").split()]))
    texts += [texts[20]] * 40
    found = near_duplicates(make_docs(texts), 4).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_force(texts, 4, 80)


def test_keeps_one_row_of_each_group_and_rows_without_id(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(2, text), (1, text), (1, text), (None, text), (3, None)], "doc_id long, text string")
    assert sorted(map(str, (r.doc_id for r in keep_one_of_each(docs).collect()))) == ["1", "3", "None"]


def test_empty_table(make_docs):
    assert near_duplicates(make_docs(["a"]).filter("doc_id < 0")).count() == 0


def test_bitmaps_never_differ_in_more_bits_than_the_sets_in_shingles():
    rng = np.random.default_rng(5)
    for size in (1, 30, 700, 5000):
        a = np.unique(rng.integers(0, 2**63, size, np.uint64))
        b = np.union1d(a[: size // 2], rng.integers(0, 2**63, size // 3, np.uint64))
        bits = sum(int(x).bit_count() for x in (parities(a) ^ parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_word_hashes_match_words_across_blocks():
    text = b"x" * 300_000 + b" \x0bAb\x00 cd\r\nab\x00 \xc3\x89 " * 60_000
    words, hashes = lower_words(text), lower_word_hashes(text).tolist()
    assert len(words) == len(hashes)
    assert len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
