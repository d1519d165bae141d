"""Personal data against the plain patterns. All addresses, numbers and accounts are made up for the tests."""

import random
import re

from voyagelake.llm.personal_data import anchors, find_personal_data, passes_luhn, personal_data, personal_data_report

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and passes_luhn(digits.encode()),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_kinds_equal_the_plain_patterns():
    draw, machine = random.Random(5), anchors()
    pieces = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "25", "4111111111111111", "1.2.3.4", "x.y@z.de", "+49 30 1234567", "漢", "\n", "_", "300.1", "5500 0000 0000 0004"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        assert [s for s in personal_data(machine, text) if s[0] in PLAIN] == _plain(text), text


def test_cues_find_further_kinds_outside_base_spans():
    text = "Pay to IBAN: DE89 3704 0044 0532 0130 00. Account no. 12-345678, passport C01X00T478; 221 Baker Street; ftp://kim:s3cret@host ann@b.example.com"
    found = {kind: text[start:end] for kind, start, end in personal_data(anchors(), text) if kind != "card"}
    assert found == {
        "iban": "DE89 3704 0044 0532 0130 00", "account": "C01X00T478", "street": "221 Baker Street",
        "login": "kim:s3cret", "email": "ann@b.example.com",
    }
    kinds = [kind for kind, _, _ in personal_data(anchors(), "The account named a street, an avenue and iban, a word. Account: none")]
    assert kinds == []


def test_texts_with_many_anchors_take_time_in_proportion():
    machine = anchors()
    for piece in ("@", "a@", "1.2 ", "+1 ", "3.14 a", "1-", "account: 12 "):
        assert len(personal_data(machine, piece * 200_000)) == 0


def test_report_on_odd_rows(spark, odd):
    report = personal_data_report(odd).collect()
    assert len(report) == odd.count() and {r.spans for r in report} == {""}
    assert personal_data_report(odd.limit(0)).count() == 0
    found = find_personal_data(odd.selectExpr("doc_id", "'é mail x@y.org' as text")).first().personal_data
    assert [tuple(s) for s in found] == [("email", 7, 14)]
