"""Fixed forms against their patterns, and identifiers learned from contexts. All personal data here is made up for the test."""

import random
import re

from markbook.llm.personal_data import base_spans, find_personal_data, mask_personal_data


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain_spans(text):
    found = [(0, m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(part) <= 255 for part in m[0].split("."))]
    cards = ((m, re.sub("[ -]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text))
    found += [(2, m) for m, digits in cards if 16 <= len(digits) <= 19 and _luhn(digits)]
    found += [(3, m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_forms_equal_their_patterns():
    draw = random.Random(3)
    parts = ["@", "a.b", "@x.y", ".", "1", "23", "255", "256", "1.2.3.4", " ", "-", "+", "+1 (2", "4111111111111111", "(", ")", "é", "_", "%", "0", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 16)))
        assert base_spans(text) == _plain_spans(text), text


def test_contexts_reveal_other_identifiers(spark, no_documents):
    contacts = [f"user{i}@mail.example" if i % 8 else f"ID-{i * 3571:06d}" for i in range(80)]
    rows = [(i, f"we agreed that customer contact {contact} is right, out of the {i * 1000 + 7777} cases", "x") for i, contact in enumerate(contacts)]
    docs = spark.createDataFrame([*rows, (None, None, "x"), (99, "", "x")], "doc_id long, text string, _learned string")
    found = {row.doc_id: ([tuple(s) for s in row.base], [tuple(s) for s in row.spans]) for row in find_personal_data(docs).collect()}
    assert len(found) == 82
    assert found[8] == ([], [(0, 32, 41)])
    assert found[9] == ([(0, 32, 50)], [(0, 32, 50)])
    assert found[None] == found[99] == ([], [])
    masked = mask_personal_data(docs.drop("_learned")).collect()
    assert {row.text for row in masked if row.text and row.doc_id < 10} == {f"we agreed that customer contact [EMAIL] is right, out of the {i * 1000 + 7777} cases" for i in range(10)}
    assert find_personal_data(no_documents).count() == mask_personal_data(no_documents).count() == 0


def test_contexts_reveal_details_of_other_shapes(spark):
    draw = random.Random(5)
    rows = []
    for i in range(60):
        last = "".join(draw.choice("abcdefgh") for _ in range(5))
        phone = f"+1 212 555 {1000 + i}" if i % 10 else f"(212) 555-{1000 + i}"
        email = f"user{i}@mail.example" if i % 10 else f"jane.{last}[at]mail.example"
        rows.append((i, f"his phone number {phone}, and {last}\nPhone: {phone}\nMail: {email}\nand {last}.or[not] (212) 555-{i + 1000}"))
    masked = mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row, (_, text) in zip(sorted(masked), rows, strict=True):
        last = re.search(r"and (\w+)", text)[1]
        kept = text.rsplit("\n", 1)[1]
        assert row.text == f"his phone number [PHONE], and {last}\nPhone: [PHONE]\nMail: [EMAIL]\n{kept}"
