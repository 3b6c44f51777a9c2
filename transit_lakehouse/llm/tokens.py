"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

Byte-level BPE never merges across words, so texts are cut at spaces and each
word is encoded once per task. Many texts are cut at a time, and each different
word among theirs is looked up once. The ids are those of encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
#: words kept per task with their ids; beyond that the table starts anew
MOST_WORDS = 600_000
#: bytes of text that are cut into words at a time
TEXT_BYTES = 8 << 20
MARKS = frozenset(".,;:!?")
SPACE_RUN = re.compile(r" \s")
#: the same for Arrow, whose ``\s`` has fewer characters
ARROW_SPACE_RUN = r" [\s\x0B\x1C-\x1F\x{85}\pZ]"
BEFORE_WORD = re.compile(r" (?=\S)")
# Characters up to Cyrillic on which Python's classes and the tokenizer's agree,
# and the byte-level split of text into pieces, written with Python's classes.
PLAIN = re.compile(r"[\t\n\r\x20-\x7E\xA0-\xB1\xB4-\xB8\xBA\xBB\xBF-\u02FF\u0370-\u0482\u048A-\u052F]*")
BEYOND = "\u0530"
PIECES = re.compile(r"'(?:[sdmt]|ll|ve|re)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> dict[int, str]:
    """How a byte-level vocabulary writes each character before ``BEYOND``: a printable one for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    by_byte = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return {c: "".join([by_byte[b] for b in chr(c).encode()]) for c in range(ord(BEYOND))}


class Words(dict):
    """Ids by word, found on first use."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.find(word)
        return ids


class Encoder:
    """Encodes texts to little-endian 32-bit ids, without special tokens."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        parts = json.loads(spec)
        before = parts["pre_tokenizer"] or {}
        self.by_word = (parts["normalizer"] is None and before.get("type") == "ByteLevel"
                        and before.get("use_regex", True) and not before.get("add_prefix_space")
                        and parts["model"]["type"] == "BPE")
        # a special token with a space inside could span two words
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.characters = _byte_characters()
        self.space = self.characters[ord(" ")]
        self.words = Words(self._word)
        self.pieces = Words(self._piece)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _known(self, written: str) -> bytes:
        """Ids of a piece that is written as in the vocabulary."""
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        return self._known(piece.translate(self.characters))

    def _plain(self, text: str) -> bytes:
        if PLAIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        return self.whole(text)

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        # the usual cases, in which the split is plain: letters, and letters with a mark behind them
        if word.isalpha():
            if word.isascii():
                return self._known(self.space + word)
            if max(word) < BEYOND:
                return self._piece(" " + word)
        elif word[-1:] in MARKS and word[:-1].isalpha() and max(word) < BEYOND:
            return self.words[word[:-1]] + self.pieces[word[-1]]
        elif "\n" in word:
            # a single line end between two words is a piece of its own
            before, _, after = word.partition("\n")
            if before and after and not before[-1].isspace() and not after[0].isspace():
                plain = after.isalpha() and max(after) < BEYOND
                return self.words[before] + self.pieces["\n"] + (self.pieces[after] if plain else self._plain(after))
        return self._plain(" " + word)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(s in text for s in self.special):
            return self.whole(text)
        # a space before another space or a line end belongs to that run
        first, *rest = (BEFORE_WORD.split(text) if SPACE_RUN.search(text) else text.split(" "))
        self._forget()
        return self._plain(first) + b"".join(map(self.words.__getitem__, rest))

    def _forget(self) -> None:
        if len(self.words) > MOST_WORDS:
            self.words.clear()
            self.pieces.clear()

    def encode_all(self, texts: pa.Array, end_id: int, kind: str) -> pa.Array:
        """Ids of every text with ``end_id`` behind them, as binary values that hold numbers of type ``kind``."""
        texts = texts.fill_null("")
        # texts that can't be cut at every space are encoded one by one
        apart = np.full(len(texts), not self.by_word)
        if self.by_word:
            for found in (pc.match_substring_regex(texts, ARROW_SPACE_RUN),
                          *[pc.match_substring(texts, special) for special in self.special]):
                apart |= found.to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(pa.array(apart), "", texts), " ")
        borders = cut.offsets.to_numpy()
        words = cut.flatten().dictionary_encode()
        places = words.indices.to_numpy().copy()
        self._forget()
        # one string that is cut again becomes Python strings much faster than an array of many
        row = pa.LargeListArray.from_arrays(pa.array([0, len(words.dictionary)], pa.int64()), words.dictionary)
        different = pc.binary_join(row, " ")[0].as_py().split(" ")
        ids = list(map(self.words.__getitem__, different))
        # no space stands before the first word of a text
        firsts = [self._plain(different[place]) for place in places[borders[:-1]].tolist()]
        for i in np.flatnonzero(apart).tolist():
            firsts[i] = self.encode(texts[i].as_py())
        places[borders[:-1]] = len(ids) + np.arange(len(texts))
        joined = pa.array(ids + firsts, pa.large_binary()).take(pa.array(places))
        _, starts, data = joined.buffers()
        ends = np.frombuffer(starts, np.int64)[borders[1:]] // 4
        values = np.frombuffer(data, "<u4", count=int(ends[-1])).astype(kind)
        values = np.insert(values, ends, end_id)
        offsets = np.zeros(len(texts) + 1, np.int32)
        offsets[1:] = (ends + np.arange(1, len(texts) + 1)) * values.itemsize
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def with_ids(docs: DataFrame, end_id: int, spec: str) -> DataFrame:
    """``doc_id, ids``: the ids of every text with ``end_id`` behind them.

    ``ids`` holds unsigned 16-bit numbers if the vocabulary allows it, else
    32-bit ones; :func:`id_type` tells which. A NULL text has only the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    kind = id_type(spec)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            reached = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
            borders = [0, *(np.flatnonzero(np.diff(reached // TEXT_BYTES)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(borders, borders[1:]):
                if start < stop:
                    part = batch.slice(start, stop - start)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), encoder.encode_all(part.column(1), end_id, kind)], ["doc_id", "ids"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        of_batches, f"doc_id {doc_type}, ids binary")


def id_type(spec: str) -> str:
    return "<u2" if vocabulary_size(spec) <= 1 << 16 else "<u4"


def vocabulary_size(spec: str) -> int:
    """One more than the largest id."""
    return max(Tokenizer.from_str(spec).get_vocab(with_added_tokens=True).values()) + 1
