"""Collocations of small invented texts, against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from transit_lakehouse.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, words string"


def _texts() -> list[tuple]:
    rng = np.random.default_rng(5)
    words = "New york City the of in\x01 in bank river École ée a's x".split(" ")
    rows = []
    for i in range(300):
        text = "".join(w + rng.choice([" ", "  ", "\t", ", ", ".", "\n", " "]) for w in rng.choice(words, 40))
        rows.append((i, text.replace("New york", "New york City hall"), ["en", "de", None][i % 3]))
    rows += [(900, None, "en"), (901, "", None), (902, " .,; ", "fr"), (903, "the of " * 5000, "en"), (904, "a a a a a a", "de")]
    return [(*row, "other", 7, "column") for row in rows + rows[:20]]


def _expected(rows: list[tuple], most: int, least: int, reported: int, percent: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter())
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, most + 1):
                count.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, count in counts.items():
        n = sum(v for k, v in count.items() if len(k) == 1)
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        absorbed = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * a >= percent * count[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, _, l, r = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                     for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:reported], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


@pytest.mark.parametrize("most, least, reported, percent", [(5, 4, 2000, 100), (4, 10, 7, 60), (2, 3, 50, 100)])
def test_equals_a_plain_count(spark, monkeypatch, most, least, reported, percent):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 4000)
    rows = _texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = collocations.collocations(docs, most, least, reported, percent)
    expected = _expected(rows, most, least, reported, percent)
    assert len(expected) > 20 or reported == 7
    assert sorted(map(tuple, found.collect())) == expected


def test_counts_beyond_64_bits_stay_exact(spark, monkeypatch):
    """Made-up counts so large that their products need more than 64 bits."""
    big = 3 * 10 ** 12 + 7
    counts = spark.createDataFrame([("en", "", 10 ** 13 + 1), ("en", "a", big + 5), ("en", "b", big + 11), ("en", "a b", big)],
                                   "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts)
    found = collocations.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert found.score == 1000 * big * (10 ** 13 + 1) // ((big + 5) * (big + 11))


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
