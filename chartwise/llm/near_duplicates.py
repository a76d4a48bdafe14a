"""Groups of nearly equal documents by SuperMinHash signatures.

1. Each text becomes a set of hashed word shingles and a signature of
   ``REGISTERS`` minima.  SuperMinHash gives every shingle a permutation of the
   registers and the ranks 0, 1, 2, ... along it, so a register sees few large
   values and the scan stops as soon as all registers are filled: long texts
   need two or three ranks instead of all.
2. Texts with equal sets become one class, which its smallest id stands for.
3. Classes that agree on all ``ROWS`` registers of one of the ``BANDS`` bands
   share a bucket.  A pair of similarity 0.8 shares none with a probability
   below 3 in a million.
4. Links are confirmed on the full sets.  First every class of a bucket is
   compared with the bucket's smallest id, then with those classes of the bucket
   that are still in another group.  A large group of copies costs about one
   comparison per copy, and no link between groups is lost.
5. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.llm import words
from chartwise.llm.components import smallest_reachable
from chartwise.llm.scratch import written

REGISTERS = 256
ROWS = 6
BANDS = REGISTERS // ROWS
RANK_SHIFT = np.uint64(48)
EMPTY = np.uint64(2**64 - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each set starts.

    A text with fewer than ``size`` words has one shingle of all its words; a
    text without words has none.
    """
    starts, ends, text = words.word_bounds(data, offsets)
    hashes = words.word_hashes(data, starts, ends, words.LOWER_CODES)
    n_texts = len(offsets) - 1
    n_words = np.bincount(text, minlength=n_texts)
    shingles, first = words.window_hashes(hashes, text, size)
    of_text = text[first]
    for short in range(1, size):
        few = n_words[text] == short
        if few.any():
            whole, at = words.window_hashes(hashes[few], text[few], short)
            shingles = np.concatenate([shingles, whole ^ np.uint64(short)])
            of_text = np.concatenate([of_text, text[few][at]])
    order = np.argsort(of_text, kind="stable")
    shingles, of_text = shingles[order], of_text[order]
    bounds = np.searchsorted(of_text, np.arange(n_texts + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (of_text[1:] != of_text[:-1])
    return shingles[new], np.searchsorted(of_text[new], np.arange(n_texts + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each set, one row of ``REGISTERS`` values.

    In step ``rank`` each shingle offers the value rank + random fraction to
    one register: the next one of its own permutation (a random start and an odd
    stride).  Later steps only offer larger values, so a set is finished once
    all its registers are filled.
    """
    n_sets = len(bounds) - 1
    out = np.full(n_sets * REGISTERS, EMPTY)
    of_set = np.repeat(np.arange(n_sets), np.diff(bounds))
    scrambled = words.mixed(shingles ^ words.MULTIPLIER)
    mask = np.uint64(REGISTERS - 1)
    register, stride = scrambled & mask, ((scrambled >> np.uint64(8)) & mask) | np.uint64(1)
    for rank in range(REGISTERS):
        if not len(of_set):
            break
        fraction = words.mixed(scrambled + np.uint64(rank)) >> np.uint64(16)
        np.minimum.at(out, of_set * REGISTERS + register.astype(np.int64), (np.uint64(rank) << RANK_SHIFT) | fraction)
        register = (register + stride) & mask
        sets = np.flatnonzero(np.bincount(of_set, minlength=n_sets))
        open_sets = np.zeros(n_sets, bool)
        open_sets[sets] = (out.reshape(n_sets, REGISTERS)[sets] == EMPTY).any(axis=1)
        if not open_sets[sets].all():
            keep = open_sets[of_set]
            of_set, scrambled, register, stride = of_set[keep], scrambled[keep], register[keep], stride[keep]
    return out.reshape(n_sets, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature."""
    rows = signature[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(rows), 1), np.uint64)
    for k in range(ROWS):
        total = (total + rows[:, :, k]) * words.MULTIPLIER
    return words.mixed(total)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def summaries(documents: DataFrame, size: int) -> DataFrame:
    """Per document: its set's size, a 128-bit key of the set and its band keys."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.text_runs(batch.column("text")):
                shingles, bounds = shingle_sets(data, offsets, size)
                filled = np.flatnonzero(np.diff(bounds))
                keys = np.zeros((2, len(bounds) - 1), np.uint64)
                bands = np.zeros((0, BANDS), np.uint64)
                if len(filled):
                    for k in range(2):
                        keys[k, filled] = np.add.reduceat(words.mixed(shingles + np.uint64(k + 1)), bounds[:-1][filled])
                    bands = band_keys(signatures(shingles, np.append(bounds[:-1][filled], len(shingles))))
                ends = np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)]) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows], pa.array(np.diff(bounds)),
                        pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), _lists(bands.reshape(-1), ends),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(summarise, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(documents: DataFrame, size: int) -> DataFrame:
    """Per document: all its distinct shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.text_runs(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], _lists(*shingle_sets(data, offsets, size))], ["doc_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def similar(left: str, right: str, percent: int) -> Column:
    """The two sets share at least ``percent`` % of their union."""
    both = F.size(F.array_intersect(left, right))
    return 100 * both >= percent * (F.size(left) + F.size(right) - both)


def links_to_centre(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The classes of each bucket that are similar to its smallest id."""
    centres = buckets.groupBy("band").agg(F.min("class_id").alias("a"))
    pairs = buckets.join(centres, "band").where("class_id > a").select("a", F.col("class_id").alias("b")).distinct()
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("_a", "_b", percent)).select("a", "b")


def links_across_groups(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The similar classes of each bucket that ``groups`` has not joined yet.

    Only links leave the join.  A pair that shares several buckets is compared in
    the first of them.
    """
    placed = buckets.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("group", F.coalesce("smallest", "class_id"))
    sizes = placed.groupBy("band").agg(F.min("group").alias("_low"), F.max("group").alias("_high"), F.count("*").alias("_size"))
    apart = written(placed.join(sizes.where("_low < _high and _size > 2"), "band", "left_semi").select("band", "class_id", "group"), "near-duplicate-open")
    bands = apart.groupBy("class_id").agg(F.collect_list("band").alias("bands"))
    left = apart.join(bands.join(sets.withColumnRenamed("doc_id", "class_id"), "class_id"), "class_id")
    right = left.select(*[F.col(c).alias(f"_{c}") for c in left.columns])
    n, other = F.size("shingles"), F.size("_shingles")
    linked = (
        (F.col("class_id") < F.col("_class_id")) & (F.col("group") != F.col("_group"))
        & (100 * F.least(n, other) >= percent * F.greatest(n, other))
        & (F.array_min(F.array_intersect("bands", "_bands")) == F.col("band"))
        & similar("shingles", "_shingles", percent)
    )
    return left.join(right, (F.col("band") == F.col("_band")) & linked).select(F.col("class_id").alias("a"), F.col("_class_id").alias("b"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` %.

    Similarity is that of the sets of distinct ``shingle_words``-word shingles,
    A-Z taken as a-z.  Returns one row per row of ``documents``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that can be reached by
    links, itself included) and ``kept`` (it is that smallest id).

    Null and empty texts have no shingles and link with nothing.  Rows that
    share an id count as one document when links are followed.  A row without
    an id belongs to no group: its ``component_id`` is null and it is kept.
    """
    summary = written(summaries(documents, shingle_words), "near-duplicate-sets")
    named = summary.where("doc_id is not null and n_shingles > 0")
    # Written first: a join that shares the shuffle of the grouping would gather all copies of a text in one task.
    classes = written(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "near-duplicate-representatives")
    members = written(named.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).select("doc_id", "class_id").distinct(), "near-duplicate-classes")
    keys = (
        named.withColumnRenamed("doc_id", "class_id").join(classes, ["class_id", "set_a", "set_b"])
        .select("class_id", F.explode("bands").alias("band"))
    )
    shared = keys.groupBy("band").agg(F.min("class_id").alias("_first"), F.max("class_id").alias("_last")).where("_first < _last").select("band")
    buckets = written(keys.join(shared, "band"), "near-duplicate-buckets")
    compared = buckets.select("class_id").distinct()
    sets = written(full_sets(documents.join(compared, documents["doc_id"] == compared["class_id"], "left_semi"), shingle_words), "near-duplicate-shingles")

    links = written(links_to_centre(buckets, sets, percent), "near-duplicate-links")
    more = written(links_across_groups(buckets, smallest_reachable(links), sets, percent), "near-duplicate-links")
    groups = smallest_reachable(links.union(more))
    of_document = (
        members.join(groups, F.col("class_id") == F.col("node"), "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("smallest", "class_id")).alias("_reached"))
    )
    return summary.select("doc_id", "n_shingles").join(of_document, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("_reached", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("_reached", "doc_id"), F.lit(True)).alias("kept"),
    )
