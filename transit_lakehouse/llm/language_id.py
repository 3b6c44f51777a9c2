"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of the filter table holds one bit per language, so one lookup tells
all languages that use an n-gram. A text is in the language that most of its
n-grams belong to, after the matches expected by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tables import documents

UNKNOWN = "und"
GRAM = 4
HASHES = 3
#: documents per language from which n-grams are learned, in expectation
TRAIN_ROWS = 5_000
#: n-grams kept per language, the most frequent first
GRAMS_PER_LANGUAGE = 60_000
#: languages share an n-gram if each uses it at least this often, against the one that uses it most
SHARED = 0.4
#: a language has little text if n-grams of several texts make up less than this share of it
LITTLE = 0.5
MIX = np.uint64(0x9E3779B97F4A7C15)


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text with every run of other characters as one space."""
    spaced = "".join([c if c.isalpha() else " " for c in set(text)])
    table = {ord(c): " " for c in set(text) - set(spaced)}
    words = text.translate(table).lower().split()
    return np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32) if words else np.empty(0, np.uint32)


def grams(points: np.ndarray, n: int = GRAM) -> np.ndarray:
    """Hashes of all runs of ``n`` code points; of the whole text if it is shorter."""
    if not len(points):
        return np.empty(0, np.uint64)
    wide = points.astype(np.uint64)
    count = max(1, len(wide) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(min(n, len(wide))):
        out = (out ^ wide[i:i + count]) * MIX
        out ^= out >> np.uint64(29)
    return out


@dataclass
class LanguageFilters:
    """``table[slot]`` has bit ``i % 8`` of byte ``i // 8`` set if language ``i`` has an n-gram there.

    ``coverage[i]`` is the share of a text in language ``i`` that other texts in it explain.
    """

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray
    coverage: np.ndarray

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray],
              coverage: list[float]) -> LanguageFilters:
        """``members[i]``: hashes of the n-grams of language ``i``."""
        bits = max(10, int(np.ceil(np.log2(max([1, *map(len, members)]) * 12))))
        table = np.zeros((1 << bits, (len(languages) + 7) // 8), np.uint8)
        for i, found in enumerate(members):
            for slots in cls.slots(found, bits):
                table[slots, i // 8] |= np.uint8(1 << i % 8)
        filled = np.unpackbits(table, axis=1, bitorder="little").mean(axis=0)[:len(languages)]
        return cls(languages, table, filled ** HASHES, np.array(coverage))

    @staticmethod
    def slots(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
        width = np.uint64((1 << bits) - 1)
        return [((hashes * np.uint64(2 * k + 1)) >> np.uint64(63 - bits - 5 * k)) & width for k in range(HASHES)]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it explains."""
        found = grams(letters(text or ""))
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        first, *others = self.slots(found, len(self.table).bit_length() - 1)
        shares = []
        for plane in self.table.T:
            mask = plane[first]
            for slots in others:
                mask = mask & plane[slots]
            shares.append(np.bincount(mask, minlength=256) @ BYTE_BITS)
        share = np.concatenate(shares)[:len(self.languages)] / len(found)
        share = np.clip((share - self.chance) / (1 - self.chance), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def gram_counts(rows: DataFrame) -> DataFrame:
    """``lang, gram, n, texts``: how often each language has each n-gram, and in how many texts."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(grams(letters(text)))
            for lang, found in by_language.items():
                values, n = np.unique(np.concatenate(found), return_counts=True)
                texts = np.unique(np.concatenate([np.unique(f) for f in found]), return_counts=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(n),
                     pa.array(texts)], ["lang", "gram", "n", "texts"])

    counted = rows.select("text", "lang").mapInArrow(of_batches, "lang string, gram long, n long, texts long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def learn(rows: DataFrame, train_rows: int = TRAIN_ROWS,
          grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Filters for every value of ``lang`` in ``rows``.

    Rows without text or ``lang`` teach nothing. About ``train_rows`` documents
    are read per language, chosen by a hash of their text, and at most
    ``grams_per_language`` n-grams of each are kept, which bounds the filters. N-grams that occur once
    are kept only for languages with little text, which have few others.
    """
    usable = rows.select(F.col("text"), F.col("lang").cast("string").alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build([], [], [])
    share = F.lit(1.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, train_rows / n)).otherwise(share)
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    whole = Window.partitionBy("lang")
    counts = gram_counts(chosen).select(
        "*", (F.col("n") / F.sum("n").over(whole)).alias("share"),
        (F.sum(F.when(F.col("texts") > 1, F.col("n")).otherwise(0)).over(whole) / F.sum("n").over(whole))
        .alias("repeated"))
    most = Window.partitionBy("gram")
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = (counts.where((F.col("n") > 1) | (F.col("repeated") < LITTLE))
            .withColumn("most", F.max(F.when(F.col("n") > 1, F.col("share"))).over(most))
            .where(F.col("share") >= SHARED * F.coalesce("most", F.lit(0.0)))
            .withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= grams_per_language)
            .select("lang", "gram", F.when(F.col("texts") > 1, F.col("share")).otherwise(0.0).alias("share")).toPandas())
    languages = sorted(sizes)
    members = [kept.loc[kept["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64) for lang in languages]
    coverage = kept.groupby("lang")["share"].sum().reindex(languages, fill_value=0.0)
    return LanguageFilters.build(languages, members, coverage.tolist())


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its text alone.

    A text that is NULL or has no letter is ``und`` with score 0. Other columns
    are ignored.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [filters.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {id_type}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which teach nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = documents(spark, folder)
    filters = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, filters).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                          "lang_pred", "score")


def in_known_language(docs: DataFrame, least_score: float = 0.2, least_length: int = 50) -> DataFrame:
    """``docs`` without texts that are in no language that ``docs`` itself teaches.

    Those are texts without letters, NULL included, and texts of at least
    ``least_length`` characters that no language explains well: the best one
    explains at most ``least_score`` of what it explains of texts that it was
    not learned from. Shorter ones say too little to reject them. If no row has
    a ``lang``, only texts without letters go. Texts that share a ``doc_id`` are
    judged one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    readable = docs.where(F.col("text").rlike(r"\p{L}"))
    filters = learn(docs)
    if not filters.languages:
        return readable
    least = F.create_map(*[F.lit(x) for lang, share in zip(filters.languages, filters.coverage.tolist())
                           for x in (lang, least_score * share)])
    key = F.xxhash64("text")
    rows = docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text")
    doubtful = (identify(rows, filters)
                .where(F.col("score") <= F.coalesce(F.try_element_at(least, F.col("lang_pred")), F.lit(0.0)))
                .select(F.col("doc_id.doc_id").alias("doubtful_id"), F.col("doc_id.key").alias("doubtful_key"))
                .distinct().checkpoint())
    rejected = (F.col("doc_id").eqNullSafe(F.col("doubtful_id")) & (key == F.col("doubtful_key"))
                & (F.length("text") >= least_length))
    return readable.join(doubtful, rejected, "left_anti")
