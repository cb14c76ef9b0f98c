"""Personal data against regular expressions; all names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from bibrank.llm.personal_data import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["a.b@c.d", "@x.y_", "1.2.3.4", "256.1.1.1", "+1 (2", "4845168114407329", " ", "-", "9", "é😀", "..", "+", "007.1.1.1", ")", "555-7209 "]


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict(text: str) -> list[tuple[int, int, str]]:
    found = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for match in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", match.group())
            if (kind == "email" or kind == "ip" and all(int(part) < 256 for part in match.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_strict_forms_equal_regular_expressions(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [None, "", "a" * 3000, "1" * 3000, "x@" + "a." * 3000 + "b", "+1 " * 3000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    got = personal_data(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, kind string")).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        assert [(s.start, s.end, s.kind) for s in row.spans if not s.learned] == strict(texts[row.doc_id] or "")


@pytest.fixture(scope="module")
def letters(spark):
    lead = ["call me at", "ring us on", "my phone is"]
    rows = [(i, f"w{i} hello {lead[i % 3]} +1 (487) 555-{1000 + i} please") for i in range(30)]
    rows += [(100 + i, f"x{i} {lead[i % 3]} 555 {2000 + i} please") for i in range(9)]
    rows += [(200 + i, f"order number {123450000 + i} shipped") for i in range(9)]
    return spark.createDataFrame([*rows, (300, "my phone is red and order number 5551234 shipped"), (100, rows[30][1])], "doc_id long, text string")


def test_surroundings_reveal_unseen_numbers(letters):
    learned = {(r.doc_id, r.spans[0].kind) for r in personal_data(letters).collect() if r.spans and r.spans[0].learned}
    assert learned == {(100 + i, "phone") for i in range(9)}


def test_nothing_is_learned_without_seeds(letters):
    assert all(not r.spans for r in personal_data(letters.where("doc_id >= 100")).collect())
    assert personal_data(letters.limit(0)).isEmpty()
