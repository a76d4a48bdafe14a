"""Quality rules: does a text have the make-up of its language?

Two histograms describe a text: its kinds of characters, and its common words
(articles, prepositions and the like) against all others.  Both are compared
with the average of each language by the Jensen-Shannon distance.  Lists, tables
and keyword heaps lack common words; shouting, code and markup have other
characters.  Short texts are not judged by a histogram that they can't fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm import words
from chartwise.llm.scratch import written

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it was for on with as at by this are be an a or from have not you "
    "der die das und ist von zu den mit sich des auf für nicht ein eine als auch dem es im "
    "le la les et un une du que qui dans pour pas sur plus par ce il elle est avec "
    "el los las y en una por con no su para se del lo al más de"
).split()

SYMBOLS = "#*$%&|<>"
OTHER, BLANK, BREAK, DIGIT, UPPER, VOWEL, CONSONANT, WIDE, STOP, SYMBOL = range(10)
KINDS = 10
BYTE_KINDS = np.full(256, OTHER, np.uint8)
for kind, members in (
    (BLANK, " \t"), (BREAK, "\n\r"), (DIGIT, "0123456789"), (UPPER, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (VOWEL, "aeiou"),
    (CONSONANT, "bcdfghjklmnpqrstvwxyz"), (STOP, ".,;:!?'\"()-"), (SYMBOL, SYMBOLS),
):
    BYTE_KINDS[[ord(c) for c in members]] = kind
BYTE_KINDS[0xC0:] = WIDE
CONTINUED = (np.arange(256) & 0xC0) == 0x80
LINE_BREAK = np.arange(256) == 0x0A


#: By about this, divided by the root of its words, a good text's common words differ by chance.
CHANCE = 1.4


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between the offsets of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    starts, ends, text = words.word_bounds(data, offsets, LINE_BREAK)
    filled = np.concatenate([[0], np.cumsum(~words.WHITE_SPACE[data])])
    worded = filled[ends] > filled[starts]
    n_texts = len(offsets) - 1
    own = words.word_hashes(data, starts, ends)[worded] ^ words.mixed(text[worded].astype(np.uint64))
    first = np.unique(own, return_index=True)[1]
    return np.bincount(text[worded], minlength=n_texts) - np.bincount(text[worded][first], minlength=n_texts)


def repeated_words(hashes: np.ndarray, text: np.ndarray, n_texts: int, window: int = 3) -> np.ndarray:
    """Words that lie in a window of words found twice or more in their text."""
    windows, first = words.window_hashes(hashes, text, window)
    _, at, n = np.unique(windows ^ words.mixed(text[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    inside = np.zeros(len(hashes), bool)
    for k in range(window):
        inside[first[n[at] > 1] + k] = True
    return np.bincount(text[inside], minlength=n_texts)


def measured(documents: DataFrame) -> DataFrame:
    """Counts per document: the base rules' numbers and the two histograms."""
    common = np.unique(words.word_hashes(*_listed(COMMON_WORDS), words.LOWER_CODES))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.text_runs(batch.column("text")):
                n_texts = len(offsets) - 1
                starts, ends, text = words.word_bounds(data, offsets)
                kinds = BYTE_KINDS[data]
                character = ~CONTINUED[data]
                owner = np.repeat(np.arange(n_texts), np.diff(offsets))
                characters = np.bincount(owner[character] * KINDS + kinds[character], minlength=n_texts * KINDS)
                bare_starts, bare_ends, bare_text = words.word_bounds(data, offsets, words.PUNCTUATION)
                bare = words.word_hashes(data, bare_starts, bare_ends, words.LOWER_CODES)
                place = np.minimum(np.searchsorted(common, bare), len(common) - 1)
                place[common[place] != bare] = len(common)
                width = len(common) + 1
                listed = np.bincount(bare_text * width + place, minlength=n_texts * width)
                numbers = [
                    np.bincount(text, minlength=n_texts), per_text(character & ~words.WHITE_SPACE[data], offsets), per_text(kinds == SYMBOL, offsets),
                    repeated_lines(data, offsets), repeated_words(words.word_hashes(data, starts, ends), text, n_texts),
                ]
                histograms = [pa.ListArray.from_arrays(pa.array(np.arange(n_texts + 1, dtype=np.int32) * size), pa.array(x.astype(np.int32))) for x, size in ((characters, KINDS), (listed, width))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], batch.column("lang")[rows], *[pa.array(x.astype(np.int64)) for x in numbers], *histograms],
                    ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common"],
                )

    columns = documents.select("doc_id", "text", F.col("lang").cast("string"))
    doc_id = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(
        measure,
        f"doc_id {doc_id}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, characters array<int>, common array<int>",
    )


def _listed(listed: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(" ".join(listed).encode(), np.uint8)
    return data, *words.word_bounds(data, np.array([0, len(data)]))[:2]


def references(measures: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The average histograms of the texts of each language that pass the base rules."""
    good = measures.where("lang is not null and not base_failed")
    means = []
    for name, size in (("characters", KINDS), ("common", len(set(COMMON_WORDS)) + 1)):
        total = F.aggregate(name, F.lit(0), lambda a, b: a + b)
        means += [F.avg(F.get(name, F.lit(k)) / total).alias(f"{name}_{k}") for k in range(size)]
    # About a hundred numbers per language.
    rows = good.groupBy("lang").agg(*means).collect()
    table = np.array([[x or 0.0 for x in row[1:]] for row in rows]).reshape(len(rows), len(means))
    return table[:, :KINDS], table[:, KINDS:]


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distances (0 to 1) of each row of ``counts`` from each row of ``reference``."""
    p = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))[:, None, :]
    q = reference[None, :, :]
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.maximum(apart.sum(axis=2) / 2, 0))


def judge_quality(
    documents: DataFrame, least_words: int = 50, most_repeated: int = 50,
    character_distance: float = 0.3, least_characters: int = 200, word_distance: float = 0.22, least_common: int = 50,
) -> DataFrame:
    """Keep the texts that are made up like a language.

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` % of them in repeated
    runs of three), ``kept``, and the distances ``character_distance`` and
    ``word_distance`` from the nearest language.  A distance counts against a text with at
    least ``least_characters`` characters or ``least_common`` words; that of the
    common words may be larger by what chance does in a text of that length.

    Null and empty texts have no words and fail.  Where no language has a text
    that passes the base rules, these decide alone.  Repeated rows get equal
    results.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measures = written(measured(documents).withColumn("base_failed", failed), "quality-measures")
    characters, common = references(measures)

    def nearest(histogram: pa.Array, reference: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.asarray(histogram.flatten()).reshape(len(histogram), reference.shape[1])
        return counts.sum(axis=1), jensen_shannon(counts, reference).min(axis=1, initial=1.0) if len(reference) else np.zeros(len(counts))

    # Each text is compared with all languages, so many of these mean fewer texts at a time.
    at_once = max(5000 // max(len(characters), 5), 1)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                n_characters, of_characters = nearest(batch.column("characters"), characters)
                n_common, of_words = nearest(batch.column("common"), common)
                odd = (of_characters > character_distance) & (n_characters >= least_characters)
                odd |= (of_words > word_distance + CHANCE / np.sqrt(np.maximum(n_common, 1))) & (n_common >= least_common)
                kept = ~odd & ~np.asarray(batch.column("base_failed").to_numpy(zero_copy_only=False), bool)
                names = [x for x in batch.schema.names if x not in ("lang", "characters", "common")]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(x) for x in names], pa.array(kept), pa.array(of_characters), pa.array(of_words)],
                    [*names, "kept", "character_distance", "word_distance"],
                )

    plain = measures.drop("lang", "characters", "common").schema
    kinds = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in plain)
    return measures.mapInArrow(decide, f"{kinds}, kept boolean, character_distance double, word_distance double")
