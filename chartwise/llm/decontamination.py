"""Training documents that hold items of a benchmark.

The benchmark items form a BM25 index; the passages of the training documents
are the queries.  An item is retrieved if a passage reaches most of the score
that the item itself would reach.  Without its rarest words an item can't get there,
so only these lead to candidates (the pivot of WAND).  Items lie in small blocks with
a stored maximum per word, and most candidates are dropped on the sum of their
block's maxima.  What is retrieved is confirmed by the word runs that the passage
shares with the item's question and with its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm import words
from chartwise.llm.scratch import written

#: Items that a task holds at once: about 100 MB of words.
ITEMS_PER_INDEX = 100_000
ITEMS_PER_BLOCK = 4
RUN = 5
K1, B = 1.2, 0.75


def text_words(texts: list[str | None]) -> list[np.ndarray]:
    """Hashes of the words of each text: letters and digits, A-Z as a-z."""
    found = []
    for _, data, offsets in words.text_runs(pa.array(texts, pa.string())):
        starts, ends, text = words.word_bounds(data, offsets, words.PUNCTUATION)
        found += np.split(words.word_hashes(data, starts, ends, words.LOWER_CODES), np.searchsorted(text, np.arange(1, len(offsets) - 1)))
    return found


def word_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    return words.window_hashes(hashes, np.zeros(len(hashes), np.int8), size)[0]


class Rarity(NamedTuple):
    """The words of all items (``terms``, sorted), their BM25 weights, and the mean number of words of an item."""

    terms: np.ndarray
    weights: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, items: DataFrame) -> Rarity:
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = text_words(batch.column("text").to_pylist())
                lists = [np.unique(x).view(np.int64) for x in found]
                yield pa.RecordBatch.from_arrays([pa.array([len(x) for x in found], pa.int64()), pa.array(lists, pa.list_(pa.int64()))], ["length", "terms"])

        # A line break keeps the last word of the question apart from the answer.
        counted = written(items.select(F.concat_ws("\n", "question", "answer").alias("text")).mapInArrow(split, "length long, terms array<long>").where("length > 0"), "item-words")
        n_items, mean_length = counted.agg(F.count("*"), F.avg("length")).first()
        found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        terms, found_in = found["term"].to_numpy().view(np.uint64), found["count"].to_numpy()
        order = np.argsort(terms)
        return cls(terms[order], np.log(1 + (n_items - found_in[order] + 0.5) / (found_in[order] + 0.5)), mean_length or 1.0)


def entries(lists: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the given lists, which lie one after another between ``bounds``, and the place of each entry's list."""
    n = bounds[lists + 1] - bounds[lists]
    owner = np.repeat(np.arange(len(lists)), n)
    return np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(bounds[lists], n), owner


class ItemIndex:
    """An inverted index of up to ``ITEMS_PER_INDEX`` items with block maxima.

    Word weights are BM25 weights divided by the item's sum of them, so an item
    that is contained in a passage scores 1.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], rarity: Rarity, least_score: float):
        questions, answers = text_words([q for _, q, _ in items]), text_words([a for _, _, a in items])
        parts = [(q, a) if len(a) else (q[: len(q) // 2], q[len(q) // 2 :]) for q, a in zip(questions, answers)]
        filled = [k for k, (q, a) in enumerate(parts) if len(q) + len(a)]
        self.least_score = least_score
        self.ids = [items[k][0] for k in filled]
        self.parts = [[(size := min(RUN, len(p)), np.unique(word_runs(p, size))) for p in parts[k] if len(p)] for k in filled]
        texts = [np.concatenate(parts[k]) for k in filled]
        self.longest = max(map(len, texts), default=1)
        item = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        self.terms, place = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_inverse=True)
        (item, term), n = np.unique(np.stack([item, place]), axis=1, return_counts=True)
        length = np.bincount(np.repeat(item, n), minlength=len(texts))[item]
        weight = rarity.weights[np.searchsorted(rarity.terms, self.terms)][term] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / rarity.mean_length))
        weight /= np.bincount(item, weight, minlength=len(texts))[item]
        self.item_terms, self.item_weights, self.item_bounds = term, weight, np.searchsorted(item, np.arange(len(texts) + 1))

        blocks = np.arange(-(-len(texts) // ITEMS_PER_BLOCK) + 1)
        order = np.lexsort([-weight, term, item // ITEMS_PER_BLOCK])
        pair = np.stack([item // ITEMS_PER_BLOCK, term])[:, order]
        first = np.diff(pair, axis=1, prepend=-1).any(axis=0)
        self.block_terms, self.block_maxima, self.block_bounds = pair[1, first], weight[order][first], np.searchsorted(pair[0, first], blocks)

        # The rarest words of each item, without which it can't reach the least score.
        order = np.lexsort([-weight, item])
        heavier = np.cumsum(weight[order]) - weight[order] - item[order]
        rare = order[heavier <= 1 - least_score + 1e-6]
        leads = np.unique(np.stack([term[rare], item[rare] // ITEMS_PER_BLOCK]), axis=1)
        self.lead_blocks, self.lead_bounds = leads[1], np.searchsorted(leads[0], np.arange(len(self.terms) + 1))

    def matches(self, hashes: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        """Text, item, score and overlaps of each passage and item that reach the least score.

        Texts are cut into segments as long as the longest item or longer; a
        passage is two neighbouring segments, so each item lies whole in one.
        """
        if not len(hashes) or not len(self.terms):
            return
        step = max(self.longest, 128)
        first_of_text = np.searchsorted(text, text)
        inside = (np.arange(len(text)) - first_of_text) // step
        starts = np.flatnonzero(np.diff(inside, prepend=-1) | np.diff(text, prepend=-1))
        segment = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(text)))
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        pairs = np.unique((segment[known] << 32) | at[known])
        if not len(pairs):
            return
        joined = np.append(text[starts][1:] == text[starts][:-1], False)

        def scores(passages: np.ndarray, lists: np.ndarray, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
            """The weights of those words of each list that its passage has, added up."""
            entry, owner = entries(lists, bounds)

            def held(segments: np.ndarray) -> np.ndarray:
                keys = (segments << 32) | terms[entry]
                return pairs[np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)] == keys

            of = passages[owner]
            return np.bincount(owner, weights[entry] * (held(of) | (joined[of] & held(of + 1))), minlength=len(lists))

        entry, owner = entries(pairs & 0xFFFFFFFF, self.lead_bounds)
        led = pairs[owner] >> 32
        # A segment belongs to its own passage and to that of the segment before it.
        before = (led > 0) & joined[led - 1]
        blocks = np.concatenate([self.lead_blocks[entry], self.lead_blocks[entry][before]])
        found = np.unique((np.concatenate([led, led[before] - 1]) << 32) | blocks)
        passages, blocks = found >> 32, found & 0xFFFFFFFF
        high = scores(passages, blocks, self.block_bounds, self.block_terms, self.block_maxima) >= self.least_score
        passages = np.repeat(passages[high], ITEMS_PER_BLOCK)
        items = (blocks[high][:, None] * ITEMS_PER_BLOCK + np.arange(ITEMS_PER_BLOCK)).ravel()
        passages, items = passages[items < len(self.ids)], items[items < len(self.ids)]
        reached = scores(passages, items, self.item_bounds, self.item_terms, self.item_weights)
        ends = np.append(starts, len(text))
        for k in np.flatnonzero(reached >= self.least_score):
            passage = passages[k]
            yield int(text[starts[passage]]), int(items[k]), float(reached[k]), *self.overlaps(items[k], hashes[starts[passage] : ends[passage + 1 + joined[passage]]])

    def overlaps(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """The share of the item's word runs in the passage: of all, and of the part with fewer."""
        found = [np.isin(runs, word_runs(passage, size)) for size, runs in self.parts[item]]
        return float(np.concatenate(found).mean()), min(float(x.mean()) for x in found)


def leaked_items(documents: DataFrame, items: DataFrame, least_score: float = 0.8, least_overlap: float = 0.8, least_part: float = 0.5) -> DataFrame:
    """The documents that contain benchmark items.

    ``items`` has ``item_id``, ``question`` and ``answer``; an item without an
    answer is cut in halves that stand for the two.  Words are runs of letters
    and digits, A-Z taken as a-z.  Returns ``doc_id``, ``item_id``, ``score`` (1
    if the passage has all words of the item) and ``overlap`` (the share of the
    item's five-word runs found in the passage), one row per document and item
    of which at least ``least_overlap`` of all runs, and ``least_part`` of both
    the question's and the answer's, are found.

    Word weights come from all items together.  One index holds ``ITEMS_PER_INDEX``
    items; a larger benchmark makes several, each queried by all documents.  Null and
    empty texts and items match nothing; repeated rows give one row.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, score double, overlap double"
    texts = documents.where("text is not null").select("doc_id", "text")

    def query(index) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = batch.column("doc_id"), []
                for rows, data, offsets in words.text_runs(batch.column("text")):
                    starts, ends, text = words.word_bounds(data, offsets, words.PUNCTUATION)
                    hashes = words.word_hashes(data, starts, ends, words.LOWER_CODES)
                    for row, item, score, overlap, part in index.value.matches(hashes, text):
                        if overlap >= least_overlap and part >= least_part:
                            found.append((ids[rows.start + row].as_py(), index.value.ids[item], score, overlap))
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "score", "overlap"), x)) for x in found], schema=arrow)

        arrow = pa.schema([("doc_id", batch_type(kind)), ("item_id", batch_type(item_kind)), ("score", pa.float64()), ("overlap", pa.float64())])
        return texts.mapInArrow(search, schema)

    rarity = Rarity.of(items)
    send = documents.sparkSession.sparkContext.broadcast
    rows = items.select("item_id", "question", "answer").orderBy("item_id").toLocalIterator()
    found = [query(send(ItemIndex([tuple(x) for x in turn], rarity, least_score))) for turn in batched(rows, ITEMS_PER_INDEX)]
    if not found:
        return documents.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max("overlap").alias("overlap"))


def batch_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
