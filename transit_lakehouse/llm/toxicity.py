"""A convolutional text classifier for toxic documents, trained in numpy.

Words are hashed to embeddings, filters of several widths slide over them, and
the highest response of each filter anywhere in the text decides. A text's
score is shifted by a threshold that is calibrated for its language, which is
told from the function words in it.

All labelled texts teach. They are spread over tasks; in each pass every task
learns from its own texts, beginning with the same model, and the changes are
averaged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, labels
from .tokens import MARKS, MOST_WORDS, Words

BUCKETS = 1 << 16
PREFIX = 4
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 12
EPOCHS = 8
BATCH = 32
RATE = 0.02
#: labelled documents, about, that a task learns from in each pass
TASK_ROWS = 16_000
#: pieces in which a model's changes are added up
PIECES = 64
#: a score from here on counts as toxic
THRESHOLD = 0.7
#: words scored at a time
BLOCK = 8_192
LETTERS = re.compile(r"[^\W\d_]+")
#: empty places behind the last word
BEHIND = np.full(max(WIDTHS), -1, "<i8").tobytes()
#: frequent words that tell a language from the others; place 0 is any other language
FUNCTION_WORDS = (
    (),
    ("the", "and", "of", "to", "is", "that", "with", "for", "are", "this"),
    ("der", "die", "und", "das", "ist", "nicht", "ein", "von", "mit", "den"),
    ("les", "des", "et", "est", "une", "dans", "pour", "le", "du", "au"),
    ("el", "los", "las", "del", "por", "con", "para", "y", "su", "lo"),
)
LANGUAGE_OF = {word: place for place, words in enumerate(FUNCTION_WORDS) for word in words}


def _word_code(text: str) -> bytes:
    """For each word in a string without spaces: its bucket, that of its first letters, and the language it tells.

    These are one 64-bit number per word. A string without letters is a word.
    """
    lower = text.lower()
    # the usual cases need no search: letters, and letters with a mark behind them
    if lower.isalpha():
        found = [lower]
    elif lower[-1:] in MARKS and lower[:-1].isalpha():
        found = [lower[:-1]]
    else:
        found = LETTERS.findall(lower) or [text]
    codes = b""
    for plain in found:
        whole = zlib.crc32(plain.encode()) % BUCKETS
        prefix = zlib.crc32(f"{plain[:PREFIX]}-".encode()) % BUCKETS
        codes += (whole | prefix << 16 | LANGUAGE_OF.get(plain, 0) << 32).to_bytes(8, "little")
    return codes


def word_codes(text: str | None, words: Words) -> np.ndarray:
    """A code for each word of the text, and empty places behind the last so that every filter fits."""
    if len(words) > MOST_WORDS:
        words.clear()
    return np.frombuffer(b"".join([*map(words.__getitem__, (text or "").split()), BEHIND]), "<i8")


def language(codes: np.ndarray) -> int:
    """The language whose function words are most frequent, as a place in ``FUNCTION_WORDS``."""
    counts = np.bincount(codes[codes >= 0] >> 32, minlength=len(FUNCTION_WORDS))
    counts[0] = 0
    return int(counts.argmax())


def _rows(codes: np.ndarray) -> np.ndarray:
    """The two rows of the embedding table for each word; the last row, which is zero, for empty places."""
    pair = np.stack([codes & 0xFFFF, codes >> 16 & 0xFFFF])
    return np.where(codes >= 0, pair, BUCKETS)


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: np.ndarray

    @classmethod
    def initial(cls, seed: int) -> ToxicityModel:
        draw = np.random.default_rng(seed)
        embedding = draw.normal(0, 0.01, (BUCKETS + 1, SIZE)).astype(np.float32)
        embedding[-1] = 0
        filters = [draw.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        hidden = len(WIDTHS) * FILTERS
        return cls(embedding, filters, np.zeros(hidden, np.float32), draw.normal(0, 0.3, hidden).astype(np.float32),
                   0.0, np.zeros(len(FUNCTION_WORDS)))

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of every filter, and the word at which it begins."""
        best, places = np.full(len(self.bias), -np.inf, np.float32), np.zeros(len(self.bias), np.int64)
        last = max(WIDTHS) - 1
        parts = np.concatenate([part for f in self.filters for part in f], axis=1).T
        for start in range(0, len(codes) - last, BLOCK):
            rows = _rows(codes[start:start + BLOCK + last])
            # one row for each part of a filter, so that the search for the highest runs along memory
            products = parts @ (self.embedding[rows[0]] + self.embedding[rows[1]]).T
            n = products.shape[1] - last
            found, first = np.empty((len(self.bias), n), np.float32), 0
            for k, width in enumerate(WIDTHS):
                of_width = found[k * FILTERS:(k + 1) * FILTERS]
                of_width[:] = products[first:first + FILTERS, :n]
                for j in range(1, width):
                    of_width += products[first + j * FILTERS:first + (j + 1) * FILTERS, j:j + n]
                first += width * FILTERS
            at = found.argmax(axis=1)
            top = found[np.arange(len(at)), at]
            places = np.where(top > best, at + start, places)
            best = np.maximum(best, top)
        return best + self.bias, places

    def raw(self, codes: np.ndarray) -> float:
        return float(np.maximum(self.responses(codes)[0], 0) @ self.output + self.offset)

    def score(self, codes: np.ndarray) -> float:
        """0 to 1; ``THRESHOLD`` at the threshold of the text's language."""
        above = self.raw(codes) - self.thresholds[language(codes)] + np.log(THRESHOLD / (1 - THRESHOLD))
        return float(1 / (1 + np.exp(-np.clip(above, -30, 30))))

    def calibrate(self, languages: np.ndarray, raw: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> None:
        """Sets the thresholds from ``texts`` texts of each language, raw score and class."""
        overall = _threshold(raw, toxic, texts, 0.0)
        for k in range(len(FUNCTION_WORDS)):
            of_it = languages == k
            self.thresholds[k] = _threshold(raw[of_it], toxic[of_it], texts[of_it], overall)


class _Steps:
    """Gradient steps that shrink where gradients were large before (Adagrad)."""

    def __init__(self, values: np.ndarray):
        self.values, self.seen = values, np.full_like(values, 1e-6)

    def step(self, gradient: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        self.seen[at] += gradient ** 2
        self.values[at] -= RATE * gradient / np.sqrt(self.seen[at])


class _Learner:
    """A model in training, with the sizes of its next steps."""

    def __init__(self, seed: int):
        self.model = ToxicityModel.initial(seed)
        model = self.model
        self.parts = [_Steps(x) for x in (model.embedding, *model.filters, model.bias, model.output)]

    def numbers(self) -> np.ndarray:
        """All that changes in training, in one row."""
        return np.concatenate([*(x.ravel() for part in self.parts for x in (part.values, part.seen)),
                               np.array([self.model.offset], np.float32)])

    def take(self, numbers: np.ndarray) -> None:
        at = 0
        for x in (x for part in self.parts for x in (part.values, part.seen)):
            x[...] = numbers[at:at + x.size].reshape(x.shape)
            at += x.size
        self.model.offset = float(numbers[at])

    def go_through(self, codes: list[np.ndarray], toxic: np.ndarray, draw: np.random.Generator) -> None:
        """One pass over the texts, in random order."""
        for batch in np.array_split(draw.permutation(len(codes)), max(1, len(codes) // BATCH)):
            if len(batch):
                _learn(self.model, self.parts, [codes[i] for i in batch], toxic[batch])


def fit(texts: list[str | None], toxic: np.ndarray, seed: int = 11) -> ToxicityModel:
    """Trains on four fifths of the texts and calibrates the thresholds on the rest, in this process."""
    learner, draw, words = _Learner(seed), np.random.default_rng(seed), Words(_word_code)
    codes = [word_codes(text, words) for text in texts]
    order = draw.permutation(len(codes))
    training, rest = order[len(order) // 5:], order[:len(order) // 5]
    for _ in range(EPOCHS):
        learner.go_through([codes[i] for i in training], toxic[training], draw)
    raw = np.array([learner.model.raw(codes[i]) for i in rest])
    languages = np.array([language(codes[i]) for i in rest], int)
    learner.model.calibrate(languages, raw, toxic[rest], np.ones(len(rest), int))
    return learner.model


def _learn(model: ToxicityModel, parts: list[_Steps], batch: list[np.ndarray], toxic: np.ndarray) -> None:
    embedding, *filters, bias, output = parts
    found = [model.responses(codes) for codes in batch]
    hidden = np.maximum(np.stack([f[0] for f in found]), 0)
    error = (1 / (1 + np.exp(-np.clip(hidden @ model.output + model.offset, -30, 30))) - toxic) / len(batch)
    back = error[:, None] * model.output * (hidden > 0)
    touched, gradients = [], []
    for k, width in enumerate(WIDTHS):
        part = slice(k * FILTERS, (k + 1) * FILTERS)
        change = np.empty_like(model.filters[k])
        for j in range(width):
            # the words under each filter at its best place: text x filter
            rows = np.stack([_rows(codes[places[part] + j]) for codes, (_, places) in zip(batch, found)])
            words = model.embedding[rows[:, 0]] + model.embedding[rows[:, 1]]
            change[j] = np.einsum("df,dfe->ef", back[:, part], words)
            to_word = back[:, part, None] * model.filters[k][j].T
            for side in (0, 1):
                touched.append(rows[:, side].ravel())
                gradients.append(to_word.reshape(-1, SIZE))
        filters[k].step(change)
    rows, place = np.unique(np.concatenate(touched), return_inverse=True)
    summed = np.zeros((len(rows), SIZE), np.float32)
    np.add.at(summed, place, np.concatenate(gradients))
    embedding.step(summed, rows)
    model.embedding[-1] = 0
    bias.step(back.sum(axis=0))
    output.step(error @ hidden)
    model.offset -= RATE * float(error.sum())


def _threshold(raw: np.ndarray, toxic: np.ndarray, texts: np.ndarray, usual: float) -> float:
    """The middle of the cuts with the best F1 score; ``usual`` if there is too little to tell."""
    if min(texts[toxic == 1].sum(), texts[toxic == 0].sum()) < 10:
        return usual
    values, place = np.unique(-raw, return_inverse=True)
    hits = np.cumsum(np.bincount(place, texts * (toxic == 1)))
    f1 = 2 * hits / (np.cumsum(np.bincount(place, texts)) + hits[-1])
    best = int(f1.argmax())
    below = values[best + 1] if best + 1 < len(values) else values[best] + 1
    return float(-(values[best] + below) / 2)


def _examples(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, toxic, language, codes`` of the labelled texts, with four bytes for each word."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(_word_code)
        for batch in batches:
            codes = [word_codes(text.as_py(), words) for text in batch.column(2)]
            languages = pa.array([language(c) for c in codes], pa.int32())
            packed = pa.array([c[c >= 0].astype("<u4").tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), languages, packed],
                                             ["doc_id", "toxic", "language", "codes"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "toxic", "text")
    return labelled.mapInArrow(of_batches, f"doc_id {id_type}, toxic int, language int, codes binary")


def _by_learner(examples: DataFrame, learners: int) -> DataFrame:
    """The examples dealt to ``learners`` tasks by their id.

    Each task with examples sends a whole model in every pass. So their number follows the examples alone, and any
    further partitions stay empty.
    """
    return examples.repartitionById(learners, F.pmod(F.hash("doc_id"), F.lit(learners)))


def _unpacked(codes: pa.Array) -> list[np.ndarray]:
    behind = np.full(max(WIDTHS), -1, np.int64)
    return [np.concatenate([np.frombuffer(c.as_buffer(), "<u4").astype(np.int64), behind]) for c in codes]


def _averaged_changes(examples: DataFrame, numbers: np.ndarray, seed: int) -> np.ndarray:
    """How one pass over its own examples changes a task's model, on average over the tasks."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, draw, learned = _Learner(seed), np.random.default_rng(seed), False
        learner.take(numbers)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy().astype(np.float32)
            learner.go_through(_unpacked(batch.column("codes")), toxic, draw)
            learned = learned or batch.num_rows > 0
        for place, change in enumerate(np.array_split(learner.numbers() - numbers, PIECES) if learned else ()):
            yield pa.RecordBatch.from_pydict({"place": pa.array([place], pa.int32()), "change": [change.tobytes()]})

    # in double precision the order of the tasks doesn't show in the sum
    sums = dict(examples.mapInArrow(of_batches, "place int, change binary").rdd
                .map(lambda row: (row.place, (1, np.frombuffer(row.change, np.float32))))
                .reduceByKey(lambda a, b: (a[0] + b[0], np.add(a[1], b[1], dtype=np.float64))).collect())
    if not sums:
        return np.zeros_like(numbers)
    return np.concatenate([total / tasks for _, (tasks, total) in sorted(sums.items())])


def _raw_scores(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Number of ``texts`` by language, class and raw score in thousandths."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [round(1000 * min(max(model.raw(codes), -30), 30)) for codes in _unpacked(batch.column("codes"))]
            found = [batch.column("language"), batch.column("toxic"), pa.array(raw, pa.int32())]
            yield pa.RecordBatch.from_arrays(found, ["language", "toxic", "raw"])

    return (examples.mapInArrow(of_batches, "language int, toxic int, raw int")
            .groupBy("language", "toxic", "raw").agg(F.count(F.lit(1)).alias("texts")))


def learn(docs: DataFrame, judged: DataFrame, seed: int = 11) -> ToxicityModel:
    """A model from all texts in ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``judged``.

    Four fifths of them, told by a hash of their id, train the model and the
    rest calibrate its thresholds. Rows without a label or id teach nothing.
    """
    known = (judged.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"]))
    order = F.xxhash64("doc_id")
    examples = (_by_learner(_examples(docs, known), -(-known.count() // TASK_ROWS) or 1)
                .sortWithinPartitions(order, "doc_id", "codes").persist())
    calibrates = F.pmod(order, F.lit(5)) == 0
    learner = _Learner(seed)
    for turn in range(EPOCHS):
        numbers = learner.numbers()
        learner.take(numbers + _averaged_changes(examples.where(~calibrates), numbers, seed + turn))
    counts = _raw_scores(examples.where(calibrates), learner.model).toPandas()
    examples.unpersist()
    learner.model.calibrate(counts["language"].to_numpy(), counts["raw"].to_numpy() / 1000, counts["toxic"].to_numpy(),
                            counts["texts"].to_numpy())
    return learner.model


def rate(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row, from its text alone; NULL is scored as an empty text."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(_word_code)
        for batch in batches:
            scores = [model.score(word_codes(text.as_py(), words)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {id_type}, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels teach nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents from a model that has seen the labels of two thirds of them."""
    docs = documents(spark, folder)
    model = learn(docs, labels(spark, folder).where(~held_out(F.col("doc_id"))))
    return rate(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
