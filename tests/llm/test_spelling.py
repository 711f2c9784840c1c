"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from profitlane.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(texts, min_chars, min_count, ratio):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(w) >= min_chars)
    n = {w: k for w, k in n.items() if k >= min_count}
    form, beside = {}, {}
    for w in n:
        others = sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x))
        beside[w], form[w] = len(others), others[0] if others and n[others[0]] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], beside[w], n.get(form[w])))
    return rows


@pytest.mark.parametrize(("letters", "size"), [("ab", (1, 7)), ("aé÷", (2, 5)), ("abc", (3, 4))])
def test_variants_equal_all_pairs(spark, letters, size):
    draw = random.Random(len(letters))
    words = ["".join(draw.choices(letters, k=draw.randint(*size))) for _ in range(150)]
    texts = [None, "", "12 $ -", "É " * 9] + [" ".join(draw.choice((w, w.upper(), w + "1")) for _ in range(int(draw.paretovariate(0.5)) % 400 + 1)) for w in words]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    for limits in ((1, 1, 2), (2, 3, 5)):
        got = [tuple(r) for r in spelling.spelling_variants(docs, *limits).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(texts, *limits)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_a_chain_of_forms_leads_to_its_end(spark):
    texts = [" ".join([word] * n) for word, n in (("abcdefg", 1), ("abcdefh", 6), ("abcdeih", 36), ("abcjeih", 216), ("kbcjeih", 1300))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["root"] for r in spelling.spelling_variants(docs, min_count=1).collect()} == {"kbcjeih"}
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, ratio=1)
