"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import chat_format, language, licenses, mixing, quality, secret_scan, sharding, source_audit, vector_clusters
from chartwise.llm.decontamination import leaked_items
from chartwise.llm.near_duplicates import near_duplicate_groups
from chartwise.llm.repeated_passages import without_repeats


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed to target weights."""
    mix = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by models learned from three quarters of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    models = language.learn_languages(documents.where(~language.held_out()))
    found = language.identify_languages(documents.select("doc_id", "text"), models)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark's items; the table has no separate answers."""
    return table(spark, data_dir, "benchmark").select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return leaked_items(table(spark, data_dir, "documents"), benchmark_items(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of equally many documents, equal texts together."""
    shards = sharding.balanced_shards(table(spark, data_dir, "documents"), shards=40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of(*kinds)).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and whether it is made up like a language."""
    return quality.judge_quality(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, without these passages."""
    return without_repeats(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings."""
    found = vector_clusters.cluster_vectors(table(spark, data_dir, "embeddings"))
    centroid = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source differ from its language and from other sources."""
    return source_audit.audit_sources(table(spark, data_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the text trained on."""
    chats = chat_format.format_chats(turns)
    read = chats.withColumns({"turns": chat_format.read_turns(F.col("formatted")), "loss": chat_format.trained_text(F.col("pieces"))})
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
