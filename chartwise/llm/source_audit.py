"""How the words of each source differ from those of its language and of other sources.

A table of 256 bytes turns A-Z into a-z and everything that belongs to no word
into spaces, so one ``bytes.translate`` and one ``split`` give the words of a
text.  Tasks add their counts up before they send them on; later steps handle only
the words that a source really has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.llm.scratch import written

#: Letters and everything outside ASCII; all other bytes separate words.
WORD_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))

#: Characters of a text that are split at once, and counts that a task holds before it sends them on.
PIECE, MOST_HELD = 1 << 20, 500_000

COUNTS = "lang string, source string, term binary, count long, docs long"


def words_of(text: bytes) -> Counter:
    """How often each word occurs in a text, which is split piece by piece."""
    clean = text.translate(WORD_BYTES)
    found: Counter = Counter()
    start = 0
    while start < len(clean):
        stop = clean.find(b" ", start + PIECE)
        stop = len(clean) if stop < 0 else stop
        found.update(clean[start:stop].split())
        start = stop
    return found


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per language and source, and documents that have it.

    The null word stands for the group itself and has no occurrences.
    """
    often: Counter = Counter()
    docs: Counter = Counter()

    def held() -> pa.RecordBatch:
        langs, sources, terms = zip(*docs) if docs else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary())]
        counts = [pa.array([often[key] for key in docs], pa.int64()), pa.array(docs.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns + counts, ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text")):
            docs[lang, source, None] += 1
            for term, n in words_of(text.as_py()).items():
                often[lang, source, term] += n
                docs[lang, source, term] += 1
            if len(docs) > MOST_HELD:
                yield held()
                often.clear()
                docs.clear()
    yield held()


def common_words(documents: DataFrame, least_documents: int) -> DataFrame:
    """Words that at least ``least_documents`` documents of a language have.

    One row per language, source and word of the source with ``count``, and
    ``lang_count`` in the whole language; every source also has a row with a null word.
    """
    texts = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counted = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_words, COUNTS)
    groups = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    of_word = Window.partitionBy("lang", "term")
    known = groups.withColumns({"lang_count": F.sum("count").over(of_word), "lang_docs": F.sum("docs").over(of_word)})
    return known.where(F.col("term").isNull() | (F.col("lang_docs") >= least_documents)).select(
        "lang", "source", F.col("term").cast("string").alias("term"), "count", "lang_count"
    )


def share(count: str, total: str) -> Column:
    """The share of a word in billionths, as if every word occurred five times more; null if there are no words."""
    return F.expr(f"1 + (1000000000BD * CAST({count} + 5 AS DECIMAL(19, 0))) div nullif({total} + 5 * words, 0)")


def overused_words(shares: DataFrame, most: int) -> DataFrame:
    """The words of each source that its language has less often, the ``most`` with the largest difference."""
    found = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """For every two sources of a language the differences of all word shares, added up.

    All words that a source doesn't have hold the same share in it, ``absent``.  So
    the sum starts as if neither source had any word, is corrected for the words
    of each source by itself (words with equal shares together), and then for words that both have.
    """
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    pairs = groups.join(other, "lang").where("source != other")
    neither = pairs.select("lang", "source", "other", F.expr("coalesce(words * abs(absent - other_absent), 0)").alias("value"))

    alike = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    own = alike.join(pairs, ["lang", "source"]).withColumn("value", F.expr("n * (abs(share - other_absent) - abs(absent - other_absent))"))
    alone = own.select("lang", "source", "other", "value").union(own.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))

    words = shares.select("lang", "term", "source", "share", "absent")
    others = words.withColumnsRenamed({"source": "other", "share": "other_share", "absent": "other_absent"})
    correction = "abs(share - other_share) - abs(share - other_absent) - abs(absent - other_share) + abs(absent - other_absent)"
    shared = words.join(others, ["lang", "term"]).where("source < other").groupBy("lang", "source", "other").agg(F.sum(F.expr(correction)).alias("value"))
    both = shared.union(shared.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))

    sums = neither.union(alone).union(both).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    return sums.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", F.row_number().over(order).alias("rank"))


def audit_sources(documents: DataFrame, least_documents: int = 30, most_words: int = 50) -> DataFrame:
    """Compare the word shares of every source with its language and with the language's other sources.

    ``documents`` has ``text``, ``lang`` and ``source``; other columns are ignored.
    Only words in at least ``least_documents`` documents of the language count.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` (in billionths) and
    ``rank``, from the largest value.  Part ``pair``: ``item`` is another source and
    ``value`` the summed difference of all words.  Part ``term``: ``item`` is a word that
    the source has more often than its language, ``most_words`` at most.

    Null languages, sources and texts are empty strings.  Repeated rows count each.
    A source without words has distances, but no words; without rows there are none.
    Texts of any length are read whole.
    """
    counts = written(common_words(documents, least_documents), "word-counts")
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("words"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(langs, "lang")
    groups = totals.withColumn("absent", share("0", "total"))
    shares = counts.where("term is not null").join(groups, ["lang", "source"])
    shares = shares.withColumns({"share": share("count", "total"), "lang_share": share("lang_count", "lang_total")})
    return source_distances(shares, groups).union(overused_words(shares, most_words))
