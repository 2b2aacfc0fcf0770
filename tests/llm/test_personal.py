"""Personal data in plain and disguised forms. All names, numbers and addresses are made up for the tests."""

import hashlib
import re
import time

from logrewind.llm import jobs, personal

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_patterns(text):
    """All matches of the plain patterns, those that fail a check dropped afterwards."""

    def luhn(number):
        digits = [int(x) for x in reversed(number)]
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    def number(m):
        return re.sub(r"[^0-9]", "", m[0])

    checks = [
        (EMAIL, lambda m: True),
        (IP, lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (CARD, lambda m: 16 <= len(number(m)) <= 19 and luhn(number(m))),
        (PHONE, lambda m: 8 <= len(number(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (pattern, good) in zip(personal.KINDS, checks) for m in re.finditer(pattern, text) if good(m)]


def test_plain_forms_equal_their_patterns(prose):
    import random

    rng = random.Random(4)
    pieces = ["a@b.c", "x_y@d-e.f.gh", "@", ".", "1.2.3.4", "256.1.1.1", "4785380592391139", "4111 1111-1111 1111", "+1 (743) 555-3824", "+", "12", " ", "-", "é", "%", "_", "999", "0", "+4", "\n", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        assert [x[:3] for x in personal.personal_data(text) if not x[3]] == plain_patterns(text), text


def test_disguised_forms_map_back_to_the_original():
    for kind, hidden in [
        ("email", "jo.doe (at) example [dot] com"),
        ("email", "jo.doe at example dot co dot uk"),
        ("email", "jo.dое@exаmple.com"),
        ("email", "jo\u200b.doe@exam\u00adple.com"),
        ("ip", "１９２.168.0.1"),
        ("ip", "one zero dot one dot two dot three"),
        ("phone", "plus one seven four three five five five three eight two four"),
        ("card", "four " + "one " * 14 + "one"),
        ("card", "vier " + "eins " * 14 + "eins"),
        ("phone", "+1 743 five 55 3824"),
        ("email", "jo.doe\ufe6bexample.com"),
        ("ip", "192.168.\u2070.1"),
    ]:
        text = f"Übung, see {hidden}, or later at noon."
        start = text.index(hidden)
        spans = [x for x in personal.personal_data(text) if x[3]]
        assert len(spans) == 1 and spans[0][0] == kind, (hidden, spans)
        assert spans[0][2] == start + len(hidden)
        # A look-alike letter inside a plain address leaves a shorter plain match, which stays.
        assert spans[0][1] == start, (hidden, spans)


def test_leaves_ordinary_text_alone():
    for text in ("We met at noon. The dot matrix printer is at home.", "one two three, un deux trois, one six", "see me at example.com", "Привет, мир", "It began at nine on the dot or later"):
        assert personal.personal_data(text) == []


def test_time_grows_with_the_length_of_a_text():
    begin = time.monotonic()
    for piece in ("a", "1", "1.", "1 ", "+1 ", "@", "a@", "a.", "one ", " dot ", "а", "(at"):
        personal.personal_data(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begin < 60


def test_odd_rows(make_docs):
    found = personal.find_personal(make_docs([None, "", " \n", "a@b.cd", "\U0001f600 a@b.cd"])).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[], [], [], [("email", 0, 6, False)], [("email", 2, 8, False)]]
    assert personal.find_personal(make_docs(["a"]).filter("doc_id < 0")).count() == 0


def test_job_counts_and_digests_plain_forms(spark, data_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    found = jobs.find_personal(spark, f"{data_root}/odd").collect()
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        spans = plain_patterns(texts[r.doc_id])
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans == joined
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in personal.KINDS]
