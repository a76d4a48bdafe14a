"""Passages that several documents share, removed from all but the first.

Texts are cut into units: lines, and within lines sentences, since passages are
also copied into the middle of lines.  Units are normalised (case and white
space) and hashed, and the hashes are grouped over all documents.  The document
with the smallest id keeps a unit.  A passage may begin and end inside a
sentence, so a run of repeated units is followed word by word into the text
around it as far as any earlier text goes on alike.  What repeats is removed if it
has some length; common short sentences stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.llm import words
from chartwise.llm.scratch import written

SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
#: Tells what stands before a unit from what stands after it.
BEFORE = np.uint64(0x5851F42D4C957F2D)
#: Units with a larger share of all units than one in this many are common: there are fewer than this many.
COMMON = 10_000


class Units(NamedTuple):
    """Words of a run of texts (``starts``, ``ends``, ``hashes``, ``text``) and the ``first`` word and end (``stop``) of each unit."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Units:
        starts, ends, text = words.word_bounds(data, offsets)
        breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
        after = np.append(starts[1:], len(data))
        last = SENTENCE_ENDS[data[ends - 1]] | (breaks[after] > breaks[ends]) | (np.append(text[1:], -1) != text)
        stop = np.flatnonzero(last) + 1
        first = np.concatenate([[0], stop[:-1]])[: len(stop)]
        return cls(starts, ends, words.word_hashes(data, starts, ends, words.LOWER_CODES), text, first, stop)

    def digests(self) -> np.ndarray:
        return words.run_hashes(self.hashes, self.first, self.stop)

    def text_bounds(self, n_texts: int) -> np.ndarray:
        """The first word of each text, and the end of the last."""
        return np.searchsorted(self.text, np.arange(n_texts + 1))


def in_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return keys ^ words.mixed(text.astype(np.uint64))


def text_units(documents: DataFrame) -> DataFrame:
    """The units of each text: ``unit`` (numbered from 0), ``digest``, ``n_words`` and ``again`` (the text has it before)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.text_runs(batch.column("text")):
                units = Units.of(data, offsets)
                digest, of_text = units.digests(), units.text[units.first]
                again = np.ones(len(digest), bool)
                again[np.unique(in_text(digest, of_text), return_index=True)[1]] = False
                columns = {
                    "doc_id": batch.column("doc_id")[rows].take(pa.array(of_text)),
                    "unit": pa.array((np.arange(len(digest)) - np.searchsorted(of_text, of_text)).astype(np.int32)),
                    "digest": pa.array(digest.view(np.int64)),
                    "n_words": pa.array((units.stop - units.first).astype(np.int32)),
                    "again": pa.array(again),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return documents.mapInArrow(cut, "doc_id long, unit int, digest long, n_words int, again boolean")


def with_keepers(rows: DataFrame, asked: str = "true") -> DataFrame:
    """The rows whose ``digest`` occurs again, with the smallest id that has it (``keeper``) and whether it is ``common``.

    Digests of which no row is ``asked`` for are left out.
    """
    digests = rows.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("_n"), F.bool_or(F.expr(asked)).alias("_asked"))
    keepers = written(digests.where("_n > 1 and _asked").drop("_asked"), "passage-keepers")
    # Rows of a common digest stay where they are instead of meeting in one task.
    found = keepers.select("digest", "keeper", (F.col("_n") > rows.count() / COMMON).alias("common"))
    return spread_join(rows, found.where("common"), found.where("not common"))


def spread_join(rows: DataFrame, common: DataFrame, rare: DataFrame) -> DataFrame:
    """Join ``rows`` by ``digest`` with two tables, of which the first has few but common digests."""
    rest = rows.join(F.broadcast(common), "digest", "left_anti")
    return rows.join(F.broadcast(common), "digest").unionByName(rest.join(rare, "digest"))


def repeated_runs(shared: DataFrame, least_words: int) -> DataFrame:
    """Runs of units that stand elsewhere before, with at least ``least_words`` words.

    Returns ``doc_id``, the first and last unit (``unit``, ``last_unit``) with their
    digests (``head``, ``tail``), and ``first_doc_id``, the smallest id that keeps a
    unit of the run.
    """
    columns = ["digest", "n_words", "keeper"]
    repeats = shared.where("again or doc_id > keeper").groupBy("doc_id", "unit").agg(*[F.min(c).alias(c) for c in columns])
    run = F.col("unit") - F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    runs = repeats.withColumn("_run", run).groupBy("doc_id", "_run").agg(
        F.min_by("digest", "unit").alias("head"), F.max_by("digest", "unit").alias("tail"),
        F.min("unit").alias("unit"), F.max("unit").alias("last_unit"), F.sum("n_words").alias("_words"), F.min("keeper").alias("first_doc_id"),
    )
    return runs.where(F.col("_words") >= least_words).drop("_run", "_words")


def extended(documents: DataFrame, sides: DataFrame) -> DataFrame:
    """Units together with some of the words on one side of them.

    A ``side`` is twice the number of the unit, plus 1 for the words after it; a
    text tries ``low`` + ``step``, ``low`` + 2 ``step``, ... words, ``tries`` numbers in
    all.  ``asked`` tells whether a run of the text ends there.  Returns these columns
    with ``doc_id``, ``copy`` (a hash of the text, as texts may share an id), ``k`` (the
    number of steps), ``digest`` and ``again`` (the text has it before).  With steps
    of several words there is also a row for ``k`` = 0, without a digest.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.text_runs(batch.column("text")):
                units, listed = Units.of(data, offsets), batch.column("sides")[rows]
                bounds = units.text_bounds(len(listed))
                first_unit = np.searchsorted(units.first, bounds)
                side, low, step, tries, asked = (field.to_numpy(zero_copy_only=False) for field in listed.flatten().flatten())
                text = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
                # Texts of one id may ask differently; the last of equal places is the one that asks.
                place = np.stack([text, side, low])
                there = np.append((place[:, 1:] != place[:, :-1]).any(axis=0), True)[: len(side)] & (first_unit[text] + side // 2 < first_unit[text + 1])
                side, low, step, tries, asked, text = (x[there] for x in (side, low, step, tries, asked, text))
                unit, after = first_unit[text] + side // 2, side % 2 == 1
                room = np.where(after, bounds[text + 1] - units.stop[unit], units.first[unit] - bounds[text])
                row = np.repeat(np.arange(len(side)), tries + 1)
                k = np.arange(len(row)) - np.repeat(np.cumsum(tries + 1) - tries - 1, tries + 1)
                length = low[row] + k * step[row]
                fits = (length <= room[row]) & ((k > 0) | (step[row] > 1))
                row, k, length = row[fits], k[fits], length[fits]
                starts = units.first[unit[row]] - np.where(after[row], 0, length)
                digest = words.run_hashes(units.hashes, starts, units.stop[unit[row]] + np.where(after[row], length, 0))
                digest ^= np.where(after[row], np.uint64(0), BEFORE)
                again = np.ones(len(digest), bool)
                again[np.unique(in_text(digest, text[row]), return_index=True)[1]] = False
                columns = {
                    "doc_id": batch.column("doc_id")[rows].take(pa.array(text[row])),
                    "copy": pa.array(words.run_hashes(units.hashes, bounds[:-1], bounds[1:]).view(np.int64)[text[row]]),
                    **{name: pa.array(x[row]) for name, x in (("side", side), ("low", low), ("step", step), ("tries", tries), ("asked", asked))},
                    "k": pa.array(k.astype(np.int32)), "digest": pa.array(digest.view(np.int64), mask=k == 0), "again": pa.array(again),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    listed = sides.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("side", "low", "step", "tries", "asked"))).alias("sides"))
    texts = documents.join(listed, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "sides")
    return texts.mapInArrow(extend, "doc_id long, copy long, side int, low int, step int, tries int, asked boolean, k int, digest long, again boolean")


def next_sides(followed: DataFrame) -> DataFrame:
    """Where to look next, given the last shared step (``shared``) of each side.

    Sides that are still shared at their last step go on in larger steps.  Others lie
    between two steps and are followed there in smaller ones.  So is the first
    text of every larger agreement, since shorter ones may end at it.
    """
    further = followed.where("tries != 3 and shared = tries").selectExpr(
        "doc_id", "side", "low + shared * step AS low", "IF(tries = 1, step, 4 * step) AS step", "4 AS tries", "asked AND earlier = shared AS asked"
    )
    between = followed.where("step > 1").withColumn("at", F.explode(F.sequence(F.lit(0), "shared"))).where("(at = shared AND at < 4) OR array_contains(first, at + 1)")
    return further.union(between.selectExpr("doc_id", "side", "low + at * step", "step div 4", "3", "asked AND earlier = at")).withColumn("step", F.col("step").cast("int"))


def reaches(documents: DataFrame, shared: DataFrame, runs: DataFrame) -> DataFrame:
    """How many words around the ends of ``runs`` stand before in the same place of any text.

    Every text that has the unit at an end is followed as long as it agrees with a
    text whose run ends there: copies that go on alike among themselves are left
    alone.  Lengths are tried in growing steps and then narrowed down, so a long
    agreement costs a few rows instead of one per word.  Returns ``doc_id``,
    ``copy``, ``side`` and ``reach``.
    """
    own = [runs.select("doc_id", (2 * F.col(unit) + after).alias("side"), F.col(digest).alias("digest"), F.lit(after).alias("_after")) for unit, digest, after in (("unit", "head", 0), ("last_unit", "tail", 1))]
    ends = written(own[0].union(own[1]), "passage-ends")
    wanted = ends.select("digest", "_after").distinct()
    common = F.broadcast(shared.where("common").select("digest").distinct())
    places = spread_join(shared.select("doc_id", "unit", "digest"), wanted.join(common, "digest", "left_semi"), wanted.join(common, "digest", "left_anti"))
    held = places.select("doc_id", (2 * F.col("unit") + F.col("_after")).alias("side"), F.lit(False).alias("asked"))
    sides = held.union(ends.select("doc_id", "side", F.lit(True))).selectExpr("doc_id", "side", "0 AS low", "1 AS step", "1 AS tries", "asked")
    key, found = ["doc_id", "copy", "side", "low", "step", "tries", "asked"], None
    n_texts = documents.count()
    while True:
        tried = written(extended(documents, sides), "passage-extended")
        alike = with_keepers(tried.where("k > 0"), "asked").select(*key, "k", F.expr("again OR doc_id > keeper").alias("_earlier"))
        both = alike.union(tried.where("k = 0").select(*key, "k", F.lit(True)))
        followed = written(
            both.groupBy(*key).agg(
                F.max("k").alias("shared"), F.coalesce(F.max(F.when(F.col("_earlier"), F.col("k"))), F.lit(0)).alias("earlier"), F.collect_set(F.when(~F.col("_earlier"), F.col("k"))).alias("first")
            ),
            "passage-reaches",
        )
        repeated = followed.where("asked AND earlier > 0").select("doc_id", "copy", "side", (F.col("low") + F.col("earlier") * F.col("step")).alias("reach"))
        found = repeated if found is None else found.union(repeated)
        sides = next_sides(followed)
        followed_texts = sides.select("doc_id").distinct()
        n_followed = followed_texts.count()
        if n_followed == 0:
            return found
        if 2 * n_followed < n_texts:
            # Further rounds shuffle only the texts that they still need.
            documents, n_texts = written(documents.join(followed_texts, "doc_id", "left_semi"), "passage-texts"), n_followed


def passages(units: Units, digests: np.ndarray, bounds: np.ndarray, runs: list[dict], reach: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """First word, end and keeper of the passage around each run of units that the text between ``bounds`` has."""
    low, high = np.searchsorted(units.first, bounds)
    for run in runs:
        head, tail = low + run["unit"], low + run["last_unit"]
        if tail < high and (digests[head], digests[tail]) == (run["head"], run["tail"]):
            yield units.first[head] - reach.get(2 * run["unit"], 0), units.stop[tail] + reach.get(2 * run["last_unit"] + 1, 0), run["first_doc_id"]


def without_repeats(documents: DataFrame, least_words: int = 25, least_run: int = 8) -> DataFrame:
    """The documents that lose a repeated passage, without it.

    A passage has at least ``least_words`` words, ``least_run`` of them in whole
    lines or sentences that follow each other.  Returns ``doc_id``, ``text`` (what
    is left) and ``removed``: the ``start`` and ``end`` of each removed passage in
    the original text (characters, end exclusive), its ``n_words`` and
    ``first_doc_id``, the smallest id of a document that keeps a part of it (the
    document itself if it repeats its own).  Other documents stay as they are and
    give no row, as do null and empty texts and rows without an id.  Rows that
    share an id count as one document that keeps its passages in each of them.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    shared = written(with_keepers(written(text_units(texts), "passage-units")), "passage-shared")
    runs = written(repeated_runs(shared, least_run), "passage-runs")
    around = reaches(texts, shared, runs).groupBy("doc_id").agg(F.collect_list(F.struct("copy", "side", "reach")).alias("reaches"))
    listed = runs.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("unit", "last_unit", "head", "tail", "first_doc_id"))).alias("runs"))
    of_document = listed.join(around, "doc_id", "left").withColumnRenamed("doc_id", "_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int64()), ("first_doc_id", pa.int64())]))
        for batch in batches:
            for rows, data, offsets in words.text_runs(batch.column("text")):
                units, ids, left, spans = Units.of(data, offsets), [], [], []
                digests, bounds = units.digests().view(np.int64), units.text_bounds(len(offsets) - 1)
                copies = words.run_hashes(units.hashes, bounds[:-1], bounds[1:]).view(np.int64)
                for k, (doc_id, found, around) in enumerate(zip(*[batch.column(c)[rows].to_pylist() for c in ("doc_id", "runs", "reaches")])):
                    reach: dict[int, int] = {}
                    for x in around or ():
                        if x["copy"] == copies[k]:
                            reach[x["side"]] = max(x["reach"], reach.get(x["side"], 0))
                    content = data[offsets[k] : offsets[k + 1]]
                    characters = np.concatenate([[0], np.cumsum((content & 0xC0) != 0x80)])
                    kept, removed, done, cut_to = [], [], 0, 0
                    for first, stop, keeper in passages(units, digests, bounds[k : k + 2], found, reach):
                        if stop - first >= least_words and stop > cut_to:
                            first, cut_to = max(first, cut_to), stop
                            start, end = units.starts[first] - offsets[k], units.ends[stop - 1] - offsets[k]
                            kept.append(content[done:start])
                            removed.append({"start": int(characters[start]), "end": int(characters[end]), "n_words": int(stop - first), "first_doc_id": keeper})
                            done = end
                    if removed:
                        ids.append(doc_id)
                        left.append(np.concatenate([*kept, content[done:]]).tobytes().decode())
                        spans.append(removed)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(left, pa.string()), pa.array(spans, kind)], ["doc_id", "text", "removed"])

    changed = texts.join(of_document, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "runs", "reaches")
    return changed.mapInArrow(cut, "doc_id long, text string, removed array<struct<start: int, end: int, n_words: long, first_doc_id: long>>")
