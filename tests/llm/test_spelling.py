"""Spelling variants against a plain comparison of all words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from tickweave.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """All words one inserted, deleted or replaced letter away."""
    places = range(len(word) + 1)
    return ({word[:k] + word[k + 1:] for k in places[:-1]}
            | {word[:k] + new + word[k:] for k in places for new in letters}
            | {word[:k] + new + word[k + 1:] for k in places[:-1] for new in letters}) - {word}


def plain_variants(texts: list[str | None]) -> set[tuple]:
    counts = Counter(run for text in texts for run in re.findall(
        "[a-zÀ-ÿ]+", "".join(x.lower() if x < "\x80" else x for x in text or "")) if len(run) >= 5)
    counts = {word: n for word, n in counts.items() if n >= 3}
    letters = "".join(sorted(set("".join(counts))))
    near = {word: [other for other in edits(word, letters) if other in counts] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def test_variants_equal_a_plain_comparison(spark):
    draw = random.Random(5)
    stems = ["".join(draw.choices("aabcéÉß", k=draw.choice((4, 5, 6, 7, 11)))) for _ in range(60)]
    words = [draw.choice([stem, *draw.sample(sorted(edits(stem, "abcéß")), 3)])
             for stem in draw.choices(stems, weights=[1 / k for k in range(1, 61)], k=6_000)]
    texts = [" ".join(words[k:k + 30]).upper() if k % 60 else "-".join(words[k:k + 30])
             for k in range(0, len(words), 30)]
    texts += [None, "", "ÉÀ×÷ÿ " * 3, "a" * 9_000 + " ", *["a" * 8_999 + "b"] * 7, *["a" * 9_000] * 2]
    frame = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)],
                                  "doc_id long, text string, word string")
    expected = plain_variants([text for text in texts if len(text or "") < 8_000])
    expected |= {("a" * 9_000, "a" * 8_999 + "b", "a" * 8_999 + "b", 3, 1, 7),
                 ("a" * 8_999 + "b", None, "a" * 8_999 + "b", 7, 1, None)}
    rows = [tuple(row) for row in spelling.group_variants(frame).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    counted = spark.createDataFrame([row[:1] + row[3:4] for row in rows], "word string, n long")
    pairs = [tuple(row) for row in spelling.near_words(counted, part_words=7).collect()]
    assert len(pairs) == len(set(pairs)) == sum(row[4] for row in rows)
    assert spelling.group_variants(frame.limit(0)).count() == 0
