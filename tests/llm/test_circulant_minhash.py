"""Near-duplicate groups of invented texts, against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from transit_lakehouse.llm import circulant_minhash as near

SCHEMA = "doc_id long, text string, n long, digest string, id int"


def _edited(words: list[str], edits: int, rng: np.random.Generator) -> str:
    words = list(words)
    for at in rng.choice(len(words), edits, replace=False):
        words[at] = f"new{rng.integers(10 ** 6)}"
    return " ".join(words)


def _rows() -> list[tuple]:
    rng = np.random.default_rng(7)
    rows: list = [None, "", " \n ", "a", "A", "a b c", "A  b\tc", "a b c d", "É a b c d", "é a b c d", "a b " * 400]
    for size in (12, 40, 150):
        words = [f"w{rng.integers(500)}" for _ in range(size)]
        # from nearly equal to about as alike as the limit, in one large group
        rows += [_edited(words, edits, rng) for edits in [0, 0, 1, 1, *range(1, 1 + size // 15)] * 6]
    words = [f"v{i}" for i in range(100)]
    rows += [" ".join(words[i:i + 80]) for i in range(0, 20, 4)]  # a chain: neighbours are linked, ends aren't
    return [(i, text, 1, "x", 2) for i, text in enumerate(rows)]


def _set(text: str | None) -> frozenset:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))) if words else frozenset()


def _expected(rows: list[tuple]) -> list[tuple]:
    sets = {row[0]: _set(row[1]) for row in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return sorted((i, len(s), group[i], group[i] == i) for i, s in sets.items())


def test_equals_all_pairs(spark):
    rows = _rows()
    expected = _expected(rows)
    assert 15 < sum(row[3] for row in expected) < 120
    found = near.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(tuple, found.collect())) == expected


def test_repeated_and_missing_ids(spark):
    text, other = "one two three four five six", "another text of six words here"
    rows = [(5, text), (5, text), (5, other), (3, other), (None, text), (None, "seen only once without an id"), (9, None)]
    found = near.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(5, 3, 5, True), (5, 3, 5, True), (5, 3, 3, False), (3, 3, 3, True), (None, 3, 5, False),
         (None, 3, None, False), (9, 0, 9, True)], key=str)


def test_signatures_estimate_likeness():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2 ** 63, 40_000).astype(np.uint64)
    a, b = near.signatures([np.unique(pool[:36_000]), np.unique(pool[4_000:])])
    assert abs((a == b).mean() - 0.8) < 0.1


def test_no_texts_and_looser_limits(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near.near_duplicate_groups(empty).collect() == []
    with pytest.raises(ValueError):
        near.near_duplicate_groups(empty, percent=70)
