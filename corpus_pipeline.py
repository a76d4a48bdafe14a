"""From raw documents to the shards of a training corpus.

Each stage takes the documents that the stage before it kept and returns those
that it keeps itself, with the same columns.  The last one adds each document's
place in the corpus.  All stages accept null and empty texts, repeated rows and
tables without rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.decontamination import leaked_items
from chartwise.llm.language import identify_languages, learn_languages
from chartwise.llm.mixing import mix_sources
from chartwise.llm.near_duplicates import near_duplicate_groups
from chartwise.llm.queries import benchmark_items, table
from chartwise.llm.scratch import written
from chartwise.llm.sharding import balanced_shards


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in none of the languages that the labelled documents teach, null ones among them."""
    return identify_languages(docs, learn_languages(docs)).where("not rejected").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by a number of their own: different texts that share an id
    or have none all stay, and of equal texts one stays.  Texts without words stay.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    order = F.struct(F.col("doc.doc_id").isNull().alias("none"), "doc.doc_id", F.xxhash64("doc").alias("hash"), "row")
    named = groups.join(rows.select(F.col("row").alias("doc_id"), order.alias("order")), "doc_id")
    first = named.groupBy("component_id").agg(F.min("order").alias("order")).select("order.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def row_key(docs: DataFrame) -> Column:
    """The id of a row together with a hash of all its columns, which tells apart rows that share an id or have none."""
    return F.struct(docs["doc_id"].alias("id"), F.xxhash64(*[docs[c] for c in docs.columns]).alias("all"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark.

    A document is known by its text, so others that share its id stay.
    """
    key = F.sha2(F.col("text").cast("binary"), 256)
    leaks = written(leaked_items(docs.select(key.alias("doc_id"), "text"), benchmark_items(spark, sf_dir)), "benchmark-leaks")
    found = leaks.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(found, key == found["_leaked"], "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target weights.

    Rows that are equal in all columns are repeated equally often.
    """
    copies = mix_sources(docs.select(row_key(docs).alias("doc_id"), "text", "source"))
    copies = copies.groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, row_key(docs) == copies["_mixed"])
    # The list of copies is spread without a column of its own, which could clash with one of the documents.
    return taken.select(F.explode(F.array_repeat(F.struct(*[docs[c] for c in docs.columns]), copies["_copies"])).alias("row")).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` and ``slot`` of each document, copies of a text together."""
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    places = balanced_shards(docs.select(row_key(docs).alias("doc_id"), "text")).select("doc_id", "shard", "slot")
    # The mix repeats rows: each different one is joined once, with all its places.
    rows = docs.select(row_key(docs).alias("doc_id"), F.struct(*[docs[c] for c in columns]).alias("doc")).dropDuplicates(["doc_id"])
    return places.join(rows, "doc_id").select("doc.*", "shard", "slot")


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each stored before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
