"""Importance resampling against a plain version. All texts here are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tickweave.llm import importance


def features(text: str | None, longest_run: int) -> list[str]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
                       re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return [" ".join(words[k:k + n]) for n in range(1, longest_run + 1)
            for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest_run", [1, 2])
def test_draws_equal_a_plain_version(spark, longest_run):
    random = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in random.zipf(1.3, size) % 5_000)
             for size in random.integers(0, 60, 400)]
    texts += [None, "", "?! ", "same words again " * 9, "same words again " * 9, "ÄÖ É_x 日本 A" * 7,
              "long " * 90_000]
    target = [" ".join(f"W{k}," for k in random.zipf(1.6, 40) % 5_000) for _ in range(30)] + [None]

    def totals(rows):
        return Counter(zlib.crc32(x.encode()) % 10_000 for text in rows for x in features(text, longest_run))

    source, wanted = totals(texts), totals(target)
    everything, aimed = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    expected = {}
    for k, text in enumerate(texts):
        found = features(text, longest_run)
        weight = sum(math.floor(1000 * math.log(
            (wanted[b] + 1) * everything / ((source[b] + 1) * aimed)))
            for b in (zlib.crc32(x.encode()) % 10_000 for x in found))
        noise = (int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[k] = [len(found), weight,
                       weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    able = [k for k, text in enumerate(texts) if len(features(text, 1)) >= 20]
    best = sorted(able, key=lambda k: (-expected[k][2], k))[:len(able) // 10]
    for rank, k in enumerate(best, start=1):
        expected[k][3] = rank

    documents = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)],
                                      "doc_id long, text string, score string")
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance.resample(documents, benchmark, longest_run=longest_run).collect()
    assert {row[0]: list(row[1:]) for row in found} == expected and len(found) == len(texts)


def test_odd_tables(spark):
    rows = [(None, "no id " * 30), *[(1, "twice " * 25)] * 2, *[(k, "a b " * 15) for k in range(2, 19)]]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance.resample(documents, documents.limit(0)).collect()
    assert len(found) == 20 and sum(row["rank"] is not None for row in found) == 1
    assert [row.score for row in found if row.doc_id is None] == [None]
    assert importance.resample(documents.limit(0), documents).count() == 0
