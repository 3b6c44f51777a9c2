"""Texts that share a ``doc_id`` are told apart, and repeats of a document stay apart."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from transit_lakehouse.llm import exact_dedup, language_id, mixing, packing, private_data, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}{c}" for a in ("mor", "tel", "sun", "gar", "wip") for b in "aeiou" for c in ("n", "lk", "rd", "st")]


def _text(seed: int, n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def test_exact_copies_go_and_other_texts_of_their_id_stay(spark):
    docs = _documents(spark, [(1, "copy"), (5, "copy"), (5, "own text"), (5, "own text"), (None, "copy"), (None, None),
                              (None, "")])
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in left.collect()) == Counter([(1, "copy"), (5, "own text"), (None, "")])


def test_near_copies_go_and_other_texts_of_their_id_stay(spark):
    docs = _documents(spark, [(1, _text(1)), (5, _text(1).upper()), (5, _text(2)), (7, _text(2).title()), (9, _text(3))])
    left = {(r.doc_id, r.text) for r in simhash.one_of_each_group(docs).collect()}
    assert left == {(1, _text(1)), (5, _text(2)), (9, _text(3))}


def test_language_stage_judges_each_text_of_an_id(spark):
    odd = "".join(chr(0x1200 + i % 300) for i in range(0, 6000, 7))  # made-up string in a script that is not taught
    docs = _documents(spark, [*[(i, _text(i)) for i in range(40)], (3, "5 7 9")])
    docs = docs.unionByName(docs.limit(1).select(F.lit(7).cast("long").alias("doc_id"), F.lit(odd).alias("text"),
                                                 F.lit(None).cast("string").alias("lang"), "source", "n_chars"))
    left = Counter((r.doc_id, r.text) for r in language_id.in_known_language(docs).collect())
    assert left == Counter((i, _text(i)) for i in range(40))


def test_mix_takes_the_text_that_was_counted(spark):
    rows = [(i // 2, _text(i, 50)) for i in range(40)]
    mixed = mixing.mixed_documents(_documents(spark, rows), share=1.0).collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == Counter(rows)


def test_no_sequence_holds_a_document_and_its_repeat(spark, tmp_path):
    rows = [(i, _text(i, 30)) for i in range(60)]
    docs = _documents(spark, rows * 2 + [(i, _text(i, 9)) for i in range(5)])
    pieces = packing.pack(docs, f"{tmp_path}/packed", window=512).collect()
    assert len(packing.passes([None, None, 1, 1, 1, 2])) == 3
    assert sum(r.start == 0 for r in pieces) == 125
    held = Counter((r.sequence_id, r.doc_id) for r in pieces)
    assert max(held.values()) == 1


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    rows = [(i, _text(i, 60)) for i in range(50)]
    docs = _documents(spark, [*rows, (50, _text(0, 60)), (51, _text(1, 60).upper()), (7, _text(99, 60)), (52, "12 34"),
                              (53, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} == set(range(50))
    held = Counter((r.sequence_id, r.doc_id) for r in result)
    assert max(held.values()) == 1


def test_a_value_counts_only_where_its_context_is_trusted(spark, tmp_path):
    # invented numbers
    rows = [(i, f"please call me at +1 (555) 01{i:02d}-{i:02d}77 today") for i in range(20)]
    rows += [(20, "please call me at 2019 today"), (21, "built in 2019"), (22, "please call me at 555.0199 today"),
             (23, "order 555.0199 was sent")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in private_data.private_spans(frame, f"{tmp_path}/scan").collect()}
    assert [found[i] for i in (20, 21, 22, 23)] == [0, 0, 1, 0]


def test_very_long_runs_are_scanned_in_one_pass():
    # made-up strings that repeat what a pattern could begin with
    for text in ("7" * 1_000_000, "1.2.3" * 200_000, "9" + "!" * 1_000_000, "(" * 500_000 + "12345", "+1" * 500_000,
                 "a@" * 300_000):
        base = private_data.base_spans(text)
        for start, end in private_data.other_identifiers(text, base):
            private_data.patterns(text, start, end)
    text = "at 1.2.3.4.5.6.7.8 or 12345.1.2.3 and 10.0.0.256"
    assert [text[a:b] for k, a, b in private_data.base_spans(text) if k == 1] == ["1.2.3.4", "5.6.7.8"]
