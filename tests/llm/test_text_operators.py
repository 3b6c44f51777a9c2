"""Operators on small invented documents, against plain Python."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transit_lakehouse.llm import (exact_dedup, language_id, mixing, packing, private_data, simhash, syncmers,
                                   token_files, tokens, toxicity, web_records)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, value string, taken long"
WORDS = "the river runs past old mills and quiet fields where grey herons wait for small fish at dawn".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Invented rows with odd texts, copies, a missing source and columns whose names the operators use inside.
TEXTS = [None, "", " \t ", "a", "A.", "123 456", _text(1, 60), _text(1, 60), _text(1, 60).replace(" ", "\n ", 3),
         _text(2, 3000), _text(3, 5), "x" * 5000, "日本語 の 文章。", "  two  spaces\r\n\r\nhere ", _text(4, 200),
         _text(4, 199) + " fish"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], len(t or ""), "s", "v", 9)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs, empty):
    expected = {}
    for i, text in enumerate(TEXTS):
        expected.setdefault(_normal(text), []).append(i)
    rows = exact_dedup.duplicate_groups(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        group = expected[_normal(TEXTS[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (group[0], len(group), r.doc_id == group[0])
        assert r.text_sha256 == hashlib.sha256(_normal(TEXTS[r.doc_id]).encode()).hexdigest()
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(g[0] for g in expected.values())
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_equal_digests_of_different_texts_stay_apart(docs):
    short = exact_dedup.duplicate_groups(docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))
    full = exact_dedup.duplicate_groups(docs)
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    assert sorted(short.select(columns).collect()) == sorted(full.select(columns).collect())


def test_exact_copies_equal_sql(spark, sf001):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    expected = sorted(con.execute(exact_dedup.DUPLICATE_GROUPS_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.run_duplicate_groups(spark, sf001).collect())) == expected


def test_targets_share_what_full_sources_leave(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 400), (None, 50)]
    got = {r.source: r.target for r in
           mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    weights, caps = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), {s: 2 * n for s, n in sizes}
    open_, left, expected = dict(weights), 1.5 * 1550, {}
    while open_:  # hand out by weight until no source is above its cap
        full = [s for s in open_ if left * open_[s] / sum(open_.values()) > caps[s]]
        if not full:
            expected |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
            break
        for s in full:
            expected[s] = caps[s]
            del open_[s]
        left = 1.5 * 1550 - sum(expected.values())
    assert got == pytest.approx(expected)


def test_mixture_takes_each_budget(docs, empty):
    rows = mixing.mixture(docs).collect()
    source = {i: ["a", "b", None][i % 3] for i in range(len(TEXTS))}
    taken = {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        taken.setdefault(source[r.doc_id], [0, r.target])[0] += r.taken
    assert all(abs(words - target) <= 1 for words, target in taken.values())
    assert sorted(rows) == sorted(mixing.mixture(docs.repartition(5)).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixing.mixture(empty).count() == 0


def _plain_simhash(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_bits():
    for text in TEXTS:
        assert simhash.fingerprint(text) == _plain_simhash(text)


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_similar_pairs_equal_all_pairs(spark, max_bits):
    draw = np.random.default_rng(5)
    values = {0, -1, 1}
    for base in draw.integers(-2**63, 2**63 - 1, 12).tolist():
        for _ in range(8):
            flips = sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False))
            value = (base % 2**64) ^ flips
            values.add(value - 2**64 if value >= 2**63 else value)
    expected = {(a, b) for a in values for b in values
                if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}
    prints = spark.createDataFrame([(v,) for v in values], "bits long")
    assert {tuple(sorted(p)) for p in simhash.similar_pairs(prints, max_bits).collect()} == expected


def test_near_duplicates_are_linked(docs, empty):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: _plain_simhash(t) for i, t in enumerate(TEXTS)}
    for i, r in got.items():
        reached, todo = {i}, [i]
        while todo:
            at = todo.pop()
            new = {j for j in prints if (prints[at] ^ prints[j]).bit_count() <= 3} - reached
            reached |= new
            todo += new
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", min(reached))
    assert simhash.near_duplicates(empty).count() == 0


def test_language_of_unseen_texts(spark, docs, empty):
    other = "le moulin est vieux et la rivière passe sous le pont avec des poissons gris dans une eau calme".split()
    draw = np.random.default_rng(2)
    rows = [(i, " ".join(draw.choice(words, 40)), lang) for i in range(60)
            for words, lang in [((WORDS, "en"), (other, "fr"))[i % 2]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn(frame.where("doc_id < 40"))
    assert all(r.lang_pred == ("en", "fr")[r.doc_id % 2]
               for r in language_id.identify(frame.where("doc_id >= 40"), filters).collect())
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, filters).collect()}
    assert sorted(i for i, lang in odd.items() if lang == "und") == [0, 1, 2, 5]
    assert language_id.in_known_language(empty).count() == 0
    kept = {r.doc_id for r in language_id.in_known_language(docs).collect()}
    assert not kept & {0, 1, 2, 5} and {3, 4, 6, 9, 14} <= kept


def test_only_document_of_a_language_stays(spark):
    greek = ("Το παλιό μονοπάτι ανεβαίνει στο βουνό δίπλα από ένα μικρό ποτάμι, όπου οι κάτοικοι του χωριού "
             "μαζεύουν κάθε άνοιξη αρωματικά βότανα και φρέσκα χόρτα")
    noise = "".join(np.random.default_rng(4).choice(list("bcdfghjkqvwxz "), 200))  # made-up text without a language
    rows = [(i, _text(i, 60), "en") for i in range(60)] + [(60, greek, "el"), (61, noise, None), (62, noise[::-1], "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.in_known_language(frame).collect()} == set(range(61))


@pytest.fixture(scope="module")
def reference_ids():
    tokenizer = Tokenizer.from_str(tokens.tokenizer_json())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_encoder_equals_the_tokenizer():
    spec = tokens.tokenizer_json()
    encoder, tokenizer = tokens.Encoder(spec), Tokenizer.from_str(spec)
    for text in [*filter(None, TEXTS), "a  b \n c", "it's ½ a²b_c", " <|endoftext|> x", "\x1c á"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids


def test_texts_encoded_together_look_up_each_word_once():
    spec = tokens.tokenizer_json()
    encoder, tokenizer = tokens.Encoder(spec), Tokenizer.from_str(spec)
    texts = [*TEXTS, None, "", " ", "a  b \n c", "a\nb c.\nD\n\ne", "x \u2003y", "z\u00a0 q", " <|endoftext|> x", "\x1c \x1cá"]
    rows = encoder.encode_all(pa.array(texts), 1, "<u2")
    assert [np.frombuffer(row.as_py(), "<u2").tolist() for row in rows] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]

    looked_up = []
    encoder.words = type("Counted", (tokens.Words,), {
        "__getitem__": lambda self, word: looked_up.append(word) or tokens.Words.__getitem__(self, word)})(encoder._word)
    encoder.encode_all(pa.array(["one heron and one heron", "and one heron"] * 50), 1, "<u2")
    assert sorted(looked_up) == ["and", "heron", "one"]


def test_token_files_round_trip(spark, docs, reference_ids, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/files")
    rows = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    at = 0
    for r, ids in zip(rows, reference_ids):
        assert (r.start, r.n_tokens) == (at, len(ids) + 1)
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids, 2]
        at += r.n_tokens


def test_numbers_of_every_width():
    for n in (0, 1, 5, 1000):
        numbers = (2.0 ** np.random.default_rng(n).uniform(0, 32, n)).astype(np.uint32)
        assert (token_files.unpack_numbers(*token_files.pack_numbers(numbers), n) == numbers).all()


def test_packing_keeps_every_id_once(docs, empty, reference_ids, tmp_path):
    rows = packing.pack(docs, f"{tmp_path}/packed", window=256).collect()
    for i, ids in enumerate(reference_ids):
        pieces = sorted((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_id == i)
        assert [x for _, _, part in pieces for x in part] == [*ids, 1]
        assert [p[0] for p in pieces] == np.cumsum([0, *[p[1] for p in pieces[:-1]]]).tolist()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(empty, f"{tmp_path}/none").count() == 0


def test_seed_is_followed_by_documents_like_it():
    draw = np.random.default_rng(0)
    topics = [draw.integers(1000 * k, 1000 * k + 300, 40).astype("<u2") for k in (1, 2) for _ in range(6)]
    mixed = [topics[i] for i in draw.permutation(12)]
    shard = packing.Shard(mixed, np.ones(3000), 40)
    order = list(shard.in_order(0, 240))
    assert sorted(order) == list(range(12))
    assert len({int(mixed[i][0]) // 1000 for i in order[:6]}) == 1


def test_all_terms_of_a_seed_count():
    seed, close, far = np.arange(400), np.arange(30, 400), np.arange(30)
    idf = np.where(np.arange(400) < 30, 2.0, 1.0)  # the rarest terms are shared with the less similar document
    shard = packing.Shard([x.astype("<u2") for x in (seed, far, close)], idf, 400)
    assert next(shard.neighbours(shard.take_next())) == 2


def test_related_documents_meet_from_anywhere(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_IDS", 4_000)
    # invented texts on eight topics, each spread over all partitions
    draw = np.random.default_rng(3)
    topics = [[f"{WORDS[k]}{WORDS[j]}" for j in range(12)] for k in range(8)]
    rows = [(i, " ".join(draw.choice(topics[i % 8], 40))) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    sequences = {}
    for r in packing.pack(frame, f"{tmp_path}/packed", window=512).collect():
        sequences.setdefault(r.sequence_id, []).append(r.doc_id % 8)
    alike = sum(max(map(found.count, found)) for found in sequences.values())
    assert alike > 0.8 * sum(map(len, sequences.values())) and len({s >> 32 for s in sequences}) > 4


def test_copies_are_dealt_to_all_shards():
    sketches = packing.Sketches(np.ones(50)).of(np.arange(1000), [np.arange(20)] * 1000)
    sizes = np.bincount(packing.Cuts(sketches[:400], np.full(400, 20), 5).shard_of(sketches))
    assert len(sizes) == 5 and sizes.max() < 1.5 * sizes.mean()


def test_context_finds_unusual_identifiers(spark, empty, tmp_path):
    # invented numbers: known phone formats after "call me at", then one that only the context shows
    rows = [(i, f"{WORDS[i % 9]} please call me at +1 (555) 01{i:02d}-{i:02d}77 today") for i in range(20)]
    rows += [(20, "please call me at 555.0199 today"), (21, "order 555.0188 was sent"), (22, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in private_data.private_spans(frame, f"{tmp_path}/scan").collect()}
    assert found[20] == [(3, 18, 26)] and found[21] == found[22] == []
    assert all(len(found[i]) == 1 for i in range(20))
    assert private_data.private_spans(empty, f"{tmp_path}/none").count() == 0


def test_other_forms_are_found_whole():
    # invented numbers and addresses
    for text, whole in [("call 030 1234 5678 today", "030 1234 5678"), ("call (017) 555-7713, please", "(017) 555-7713"),
                        ("(555.0199)", "555.0199"), ("call 555.0199 17 times", "555.0199"),
                        ("to anna@intranet.", "anna@intranet"),
                        ("to anna at example dot com today", "anna at example dot com")]:
        assert [text[a:b] for a, b in private_data.other_identifiers(text, [])] == [whole]


def test_unknown_identifiers_do_not_count_against_their_context(spark, tmp_path):
    # invented numbers and addresses: known ones after fixed words, and many in other forms after the same words
    rows = [(i, f"please call me at +1 (555) 01{i:02d}-{i:02d}77 today") for i in range(20)]
    rows += [(i, f"please write to user{i}@example.com today") for i in range(20, 40)]
    other = [*[f"030 1234 56{i}" for i in range(10, 20)], "(017) 555-7713"]
    mail = ["anna@intranet", "anna at example dot com"]
    rows += [(100 + i, f"please call me at {x} today") for i, x in enumerate(other)]
    rows += [(200 + i, f"please write to {x} today") for i, x in enumerate(mail)] + [(300, "we met at noon in 2019")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in private_data.private_spans(frame, f"{tmp_path}/scan").collect()}
    assert [found[100 + i] for i in range(len(other))] == [[(3, x)] for x in other]
    assert [found[200 + i] for i in range(len(mail))] == [[(0, x)] for x in mail] and found[300] == []


def test_email_search_equals_the_pattern():
    # made-up strings around the edges of the pattern
    for text in ["a@b.c_d@e.f", "@a.b x@y", "x@y.z@w.v", "é@a.b", "..a@b.c.", "a@b@c.d", "q@w-e.r--t,a+b%c@d.e"]:
        assert [*private_data._emails(text)] == [m.span() for m in private_data.EMAIL.finditer(text)]


def test_toxic_words_are_learned():
    draw = np.random.default_rng(1)
    toxic = np.array([i % 2 for i in range(400)], np.float32)
    texts = [" ".join([*draw.choice(WORDS, 30), *(["blorgish"] if t else [])]) for t in toxic]  # an invented insult
    model, words = toxicity.fit(texts, toxic), toxicity.Words(toxicity._word_code)

    def score(text):
        return model.score(toxicity.word_codes(text, words))

    assert score("a blorgish heron waits at dawn") >= 0.7 > score("a grey heron waits at dawn")
    assert 0 <= score(None) < 0.7
    assert score("a heron/blorgish waits at dawn") >= 0.7


def test_anchors_are_free_of_context(spark):
    passage = _text(9, 60)
    rows = [(passage, f"other words come first here {passage}", _text(10, 0)), (passage, passage, "")]
    frame = spark.createDataFrame(rows, "a string, b string, c string")
    a, b, c = (syncmers.anchors(F.col(x)) for x in "abc")
    moved, same = frame.select(syncmers.likeness(a, b).alias("ab"), syncmers.likeness(a, c).alias("ac"),
                               syncmers.likeness(c, c).alias("cc"), syncmers.fingerprint(a).alias("fa"),
                               syncmers.fingerprint(b).alias("fb")).collect()
    assert moved.ab > 0.85 and moved.ac == 0 and moved.cc == 1
    assert same.ab == 1 and same.fa == same.fb


def test_every_text_with_words_has_an_anchor(spark):
    rows = [(" ".join(np.random.default_rng(100 * n + i).permutation(WORDS)[:n]),) for n in (5, 6, 7) for i in range(40)]
    found = [r.f for r in spark.createDataFrame(rows, "t string")
             .select(syncmers.fingerprint(syncmers.anchors(F.col("t"))).alias("f")).collect()]
    assert all(found) and len(set(found)) == len(set(rows))


def test_inserted_and_moved_passages_keep_the_rest_alike(spark):
    words = [f"w{i}" for i in np.random.default_rng(6).integers(0, 5000, 2000)]
    new = [f"n{i}" for i in range(40)]
    phrase = "the same five words again".split()
    rows = [(words, words[:1000] + new + words[1000:]), (words, words[1200:] + words[:1200]),
            ([*phrase, *new] * 10, [w for i in range(10) for w in [*phrase, *words[40 * i:40 * i + 40]]])]
    frame = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in rows], "a string, b string")
    inserted, moved, phrases = [r.x for r in frame.select(
        syncmers.likeness(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b"))).alias("x")).collect()]
    assert inserted > 0.95 and moved > 0.95 and phrases < 0.2


def test_web_records_round_trip(spark, tmp_path):
    page = ("<html><head><title>T &amp; t</title><script>if (a<b) x()</script></head>"
            "<body><p>One<b>two</b></p><!-- <p>no --><div>3 < 4</div>")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n{page}é".encode("latin-1")
    source = spark.createDataFrame([("urn:x:1", "https://example.org/", "2026-01-01T00:00:00Z", None, block),
                                    ("urn:x:2", None, "2026-01-01T00:00:00Z", "sha1:X", None)],
                                   "record_id string, target_uri string, date string, payload_digest string, block binary")
    web_records.write_records(web_records.derived_records(source), f"{tmp_path}/warc")
    got = {(r.refers_to, r.warc_type): r for r in web_records.read_records(spark, f"{tmp_path}/warc").collect()}
    text, about = got["urn:x:1", "conversion"], got["urn:x:1", "metadata"]
    assert text.content == "T & t\nOnetwo\n3 < 4\né" and text.concurrent_to == about.record_id
    assert "source-http: Content-Type: text/html; charset=latin-1" in about.content
    assert got["urn:x:2", "conversion"].content == "" and got["urn:x:2", "conversion"].payload_digest == "sha1:X"
    for r in got.values():
        assert r.content_length == len(r.content.encode())
        assert r.block_digest == web_records.digest(r.content.encode())


def test_visible_text_takes_little_longer_than_its_words():
    page = "<p>Übung macht den Meister, so heißt es.</p>" + "Größe und Maß ändern sich oft. " * 20_000

    def seconds(work):
        times = []
        for _ in range(5):
            start = time.process_time()
            work(page)
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(web_records.visible_text) < 8 * seconds(lambda text: " ".join(text.split()))


def test_visible_text_of_odd_pages():
    assert web_records.visible_text("a<SCRIPT>x</ſcript>y</Script >b") == "ab"
    assert web_records.visible_text("İ<Style>p{}</STYLE>\u00a0 c\t\x85d\r\n \n<P> e <br/>f") == "İ c d\ne\nf"
