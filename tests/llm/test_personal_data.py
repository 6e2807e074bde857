"""Personal data against the plain forms, and identifiers that only their surroundings give away.

All identifiers here are made up for the test.
"""

import re
import time

from refinery.llm.personal_data import FORMS, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, "a@b.c_d@e.f.g, x@y z@z.z.@q.r é🙂 me@home.example"),
    (4, "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.004 1.2.3.99999999999999"),
    (5, "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 1"),
    (6, "+1 (017) 555-7713 +12 +1 23456 (((( +1 +2 3456789012345678"),
    (7, "1" * 30_000 + " " + "a." * 30_000 + "@"),
    (8, "a@" + "b." * 20_000 + "c 1" + " 1" * 30_000),
    (8, "x@y.zz"),
    (None, "+49 30 1234567"),
]


def passes(kind, value):
    digits = [int(d) for d in value if d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [
        (k, m.start(), m.end(), m.group())
        for k, kind in enumerate(FORMS)
        for m in re.finditer(PLAIN[kind], text or "")
        if passes(kind, m.group())
    ]


def check_known(found, rows):
    found = [(r.doc_id, [(s.kind, s.start, s.end, s.value) for s in r.known]) for r in found.collect()]
    assert sorted(found, key=str) == sorted(((i, plain_spans(t)) for i, t in rows), key=str)


def test_known_forms_in_odd_texts(made_documents):
    check_known(personal_data(made_documents(ODD_TEXTS, extra=True)), ODD_TEXTS)
    assert personal_data(made_documents([])).count() == 0


def test_known_forms_in_the_corpus(documents):
    check_known(personal_data(documents), documents.select("doc_id", "text").collect())


def test_surroundings_reveal_identifiers_of_unknown_form(made_documents):
    rows = [(i, f"they wrote that phone: +1 555 010 {1000 + i} works") for i in range(20)]
    rows += [(100, "his phone: 555 0199 22 rang"), (101, "it sold 555 0199 22 times"), (102, "phone: none")]
    found = {r.doc_id: r for r in personal_data(made_documents(rows)).collect()}
    assert [(s.kind, s.value) for s in found[100].spans] == [(3, "555 0199 22")]
    assert found[101].spans == found[102].spans == []
    assert all(r.spans == r.known for i, r in found.items() if i < 100)


def test_labels_written_against_their_values(made_documents):
    rows = [(i, f'see <a href="tel:+1 555 010 {1000 + i}">us</a>, Fax:+1 555 020 {1000 + i}') for i in range(20)]
    rows += [(100, "Tel:555 0199 22"), (101, "tel: 555 0199 23"), (102, "hotel:555 0199 24"), (103, "Fax:555 0199 25")]
    rows += [(i, "fax:none fax: none") for i in range(200, 240)]
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data(made_documents(rows)).collect()}
    assert found[100] == [(3, "555 0199 22")] and found[101] == [(3, "555 0199 23")]
    assert found[102] == found[103] == []


def test_surroundings_reveal_addresses_of_unknown_form(made_documents):
    rows = [(i, f"mail: user{i}@site.example or phone: +1 555 010 {1000 + i}") for i in range(20)]
    odd = ["anna (at) example.org", "anna.b [at] example [dot] org", "anna at mail dot example dot org"]
    rows += [(100 + i, f"mail: {address}, thanks") for i, address in enumerate(odd)]
    rows += [(200, "we looked at example.org"), (201, "phone: anna (at) example.org")]
    rows += [(202, "a at " * 20_000 + "b" + " dot b" * 20_000)]
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data(made_documents(rows)).collect()}
    assert [found[100 + i] for i in range(3)] == [[(0, address)] for address in odd]
    assert found[200] == found[201] == found[202] == []


def test_a_long_text_full_of_identifiers_ends_soon(made_documents):
    # Made up for the test: a megabyte of addresses and numbers, known ones and others by turns.
    parts = [f"mail a{i}@b.example tel 0{i:07d}" for i in range(30_000)]
    text = " ".join(parts)
    began = time.monotonic()
    row = personal_data(made_documents([(1, text), (2, "x")])).orderBy("doc_id").first()
    assert time.monotonic() - began < 60
    assert len(row.known) == 30_000
    assert all(text[s.start : s.end] == s.value for s in row.known)
