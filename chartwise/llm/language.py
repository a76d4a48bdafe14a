"""Language identification with character language models.

One interpolated Kneser-Ney model of four letters is learned per language.
A model is a sorted array of packed letter sequences, so the distinct sequences of
many texts are scored with one binary search each.  The language with the lowest
cross-entropy per letter wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.llm import words
from chartwise.llm.scratch import written

ORDER = 4
LETTER_BITS = np.uint64(16)
UNKNOWN = "und"
#: Distinct sequences that a task holds before it hands on its counts.
HELD = 2_000_000


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A code of 16 bits per character: that of its small letter, 0 for all that are no letters."""
    codes = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        if chr(point).isalpha():
            codes[point] = (ord(chr(point).lower()[0]) & 0xFFFF) or 1
    return codes


def letter_sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each letter, itself with the three before it packed into 64 bits, and its text.

    Anything between two letters counts as one blank; a text starts after blanks.
    """
    points, bounds = words.code_points(data, offsets)
    codes = letter_codes()[points]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    keep = codes != 0
    keep[1:] |= (codes[:-1] != 0) & (text[1:] == text[:-1])
    codes, text = codes[keep], text[keep]
    blank = ORDER - 1
    padded = np.zeros(len(codes) + blank * len(offsets), np.uint64)
    place = np.arange(len(codes)) + blank * (text + 1)
    padded[place] = codes
    packed = np.zeros(len(codes), np.uint64)
    for back in range(blank, -1, -1):
        packed = (packed << LETTER_BITS) | padded[place - back]
    return packed, text


def sequence_counts(documents: DataFrame) -> DataFrame:
    """How often each packed sequence occurs per ``lang``, over all texts."""

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, weights=np.concatenate([n for _, n in parts])).astype(np.int64)

    def rows(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            keys, counts = summed(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(keys), np.int64))), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "letters", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0
        for batch in batches:
            langs, codes = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
            for run, data, offsets in words.text_runs(batch.column("text")):
                packed, text = letter_sequences(data, offsets)
                spoken = codes[run][text]
                for k in np.unique(spoken):
                    found = np.unique(packed[spoken == k], return_counts=True)
                    held.setdefault(str(langs[k]), []).append(found)
                    size += len(found[0])
                if size > HELD:
                    held = {lang: [summed(parts)] for lang, parts in held.items()}
                    size = sum(len(parts[0][0]) for parts in held.values())
                    if size > HELD // 2:
                        yield from rows(held)
                        held, size = {}, 0
        yield from rows(held)

    found = documents.where("lang is not null and text is not null").select("lang", "text").mapInArrow(count, "lang string, letters long, n long")
    return found.groupBy("lang", "letters").agg(F.sum("n").alias("n"))


@dataclass
class LetterModel:
    """The model of one language.

    ``tables[k]`` holds the sorted sequences of k letters and their log
    probabilities; ``backoffs[k]`` the sorted contexts of these and the log weight
    they leave to the shorter sequence.
    """

    unseen: float
    tables: dict[int, tuple[np.ndarray, np.ndarray]]
    backoffs: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, seen: dict[int, tuple[np.ndarray, np.ndarray]], unseen: float) -> LetterModel:
        """A model from the kept sequences of each order and their discounted shares of their contexts.

        What these shares leave of a context goes to the shorter sequences, so the
        probabilities after each context add up to 1 whichever sequences are kept.
        """
        model = cls(unseen, {}, {})
        for order in sorted(seen):
            keys, share = seen[order]
            contexts, place = np.unique(keys >> LETTER_BITS, return_inverse=True)
            left = np.log(1 - np.bincount(place, weights=share))
            shorter = model.log_probabilities(keys & np.uint64((1 << (16 * (order - 1))) - 1), order - 1)
            model.backoffs[order] = contexts, left.astype(np.float32)
            model.tables[order] = keys, np.log(share + np.exp(left[place] + shorter)).astype(np.float32)
        return model

    def log_probabilities(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of the last letter after the ones before it."""
        if order == 0:
            return np.full(len(packed), self.unseen, np.float32)
        mask = np.uint64((1 << (16 * (order - 1))) - 1)
        if order not in self.tables:
            return self.log_probabilities(packed & mask, order - 1)
        keys, values = self.tables[order]
        at = np.minimum(np.searchsorted(keys, packed), len(keys) - 1)
        out = values[at]
        missing = np.flatnonzero(keys[at] != packed)
        if len(missing):
            out[missing] = self.left_over(packed[missing] >> LETTER_BITS, order) + self.log_probabilities(packed[missing] & mask, order - 1)
        return out

    def left_over(self, contexts: np.ndarray, order: int) -> np.ndarray:
        keys, values = self.backoffs[order]
        at = np.minimum(np.searchsorted(keys, contexts), len(keys) - 1)
        return np.where(keys[at] == contexts, values[at], np.float32(0))


@dataclass
class LanguageModels:
    """The model of each language, and mean (``usual``) and deviation (``spread``) of the surprise per letter in its texts."""

    languages: list[str]
    models: list[LetterModel]
    usual: np.ndarray
    spread: np.ndarray


def all_orders(counts: DataFrame) -> DataFrame:
    """Add the shorter sequences, counted by how many longer ones end in them, and the ``order`` of each."""
    found = counts.select(F.lit(ORDER).alias("order"), "lang", "letters", "n")
    longer = counts
    for order in range(ORDER - 1, 0, -1):
        ending = F.col("letters").bitwiseAND(F.lit((1 << (16 * order)) - 1))
        longer = longer.groupBy("lang", ending.alias("letters")).agg(F.count("*").alias("n"))
        found = found.union(longer.select(F.lit(order), "lang", "letters", "n"))
    return found


def discounted_shares(sequences: DataFrame, most: int) -> DataFrame:
    """The share of each sequence in its context (``seen``), for about the ``most`` frequent ones per language and order.

    The discount of each order is n1 / (n1 + 2 n2).  It and the contexts' totals
    come from all sequences.  Equally frequent sequences are kept or left out
    together; single letters are all kept.
    """
    frequencies = sequences.groupBy("order", "lang", "n").agg(F.count("*").alias("_kinds"))
    down = Window.partitionBy("order", "lang").orderBy(F.desc("n"))
    kept = (F.col("order") == 1) | (F.col("_rank") <= most)
    once, twice = (F.coalesce(F.sum(F.when(F.col("n") == k, F.col("_kinds"))), F.lit(0)) for k in (1, 2))
    rules = frequencies.withColumn("_rank", F.sum("_kinds").over(down)).groupBy("order", "lang").agg(
        F.min(F.when(kept, F.col("n"))).alias("_least"), F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("_discount")
    )
    placed = sequences.withColumn("_context", F.shiftrightunsigned("letters", 16))
    totals = placed.groupBy("order", "lang", "_context").agg(F.sum("n").alias("_total"))
    frequent = placed.join(F.broadcast(rules), ["order", "lang"]).where("n >= _least")
    share = (F.col("n") - F.col("_discount")) / F.col("_total")
    return frequent.join(totals, ["order", "lang", "_context"]).select("order", "lang", "letters", share.alias("seen"))


def surprise(counts: DataFrame, languages: list[str], models: list[LetterModel]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of the surprise per letter, over all counted sequences of each language."""
    broadcast = counts.sparkSession.sparkContext.broadcast(dict(zip(languages, models)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            of, packed, n = np.asarray(langs.indices), np.asarray(batch.column("letters")).view(np.uint64), np.asarray(batch.column("n"))
            found = []
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = of == k
                nats = -broadcast.value[lang].log_probabilities(packed[own]).astype(float)
                found.append({"lang": lang, "n": float(n[own].sum()), "nats": float(n[own] @ nats), "squares": float(n[own] @ nats**2)})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("lang", pa.string()), ("n", pa.float64()), ("nats", pa.float64()), ("squares", pa.float64())]))

    sums = counts.select("lang", "letters", "n").mapInArrow(measure, "lang string, n double, nats double, squares double")
    means = {r[0]: r[1:] for r in sums.groupBy("lang").agg(F.sum("nats") / F.sum("n"), F.sum("squares") / F.sum("n")).collect()}
    usual, squares = np.array([means[lang] for lang in languages]).reshape(-1, 2).T
    return usual, np.sqrt(np.maximum(squares - usual**2, 0))


def learn_languages(documents: DataFrame, most_sequences: int = 200_000, most_in_all: int = 10_000_000) -> LanguageModels:
    """Learn one interpolated Kneser-Ney model per ``lang`` from all texts that have one.

    All sequences are counted, and all figures of the models come from these
    counts.  What every task loads is bounded: a model stores the probabilities
    of its ``most_sequences`` most frequent sequences of each length, or of fewer
    if those of all languages and lengths would be more than ``most_in_all``.  The
    others get theirs from shorter sequences.
    """
    counts = written(sequence_counts(documents), "language-counts")
    languages = sorted(row[0] for row in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModels([], [], np.zeros(0), np.zeros(0))
    sequences = written(all_orders(counts), "language-sequences")
    most = min(most_sequences, most_in_all // (len(languages) * (ORDER - 1)))
    table = discounted_shares(sequences, most).toArrow().to_pandas(strings_to_categorical=True)
    unseen = -float(np.log(table.loc[table["order"] == 1, "letters"].nunique() + 1))
    seen: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = {lang: {} for lang in languages}
    for (lang, order), rows in table.groupby(["lang", "order"], observed=True):
        keys = rows["letters"].to_numpy(np.int64).view(np.uint64)
        by_key = np.argsort(keys)
        seen[lang][order] = keys[by_key], rows["seen"].to_numpy()[by_key]
    models = [LetterModel.of(seen[lang], unseen) for lang in languages]
    return LanguageModels(languages, models, *surprise(counts, languages, models))


def identify_languages(documents: DataFrame, models: LanguageModels, margin: float = 1.0, deviations: float = 4.0) -> DataFrame:
    """Predict the language of each text with ``models``.

    Adds to ``documents`` the columns ``lang_pred`` (``und`` for null texts, texts
    without letters, or if no language was learned), ``score`` (0 to 1: the
    weight of the winner among all languages, judged by at most 20 letters) and
    ``rejected``, in place of columns of these names.  A text is rejected if it is
    ``und`` or its cross-entropy lies above what the winning language usually has
    by more than ``margin`` nats and ``deviations`` standard errors at its length.
    Equal languages are settled by name.  Rows are judged one by one, so repeated
    rows get equal results.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = broadcast.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for run, data, offsets in words.text_runs(batch.column("text"), most_bytes=1 << 19):
                packed, text = letter_sequences(data, offsets)
                n_texts = len(offsets) - 1
                letters = np.bincount(text, minlength=n_texts)
                best, score, rejected = np.full(n_texts, -1), np.zeros(n_texts), np.ones(n_texts, bool)
                some = np.flatnonzero(letters)
                if len(some) and known.languages:
                    first = np.searchsorted(text, some)
                    distinct, place = np.unique(packed, return_inverse=True)
                    sums = [np.add.reduceat(model.log_probabilities(distinct)[place], first, dtype=np.float64) for model in known.models]
                    entropy = -np.stack(sums, axis=1) / letters[some, None]
                    best[some] = winner = entropy.argmin(axis=1)
                    lowest = entropy.min(axis=1)
                    weight = np.exp((lowest[:, None] - entropy) * np.minimum(letters[some], 20)[:, None])
                    score[some] = 1 / weight.sum(axis=1)
                    rejected[some] = lowest > known.usual[winner] + margin + deviations * known.spread[winner] / np.sqrt(letters[some])
                found = [pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)]
                kept = batch.slice(run.start, run.stop - run.start)
                yield pa.RecordBatch.from_arrays([*kept.columns, *found], [*kept.schema.names, "lang_pred", "score", "rejected"])

    rows = documents.drop("lang_pred", "score", "rejected")
    schema = T.StructType([*rows.schema.fields]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the ids that the models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
