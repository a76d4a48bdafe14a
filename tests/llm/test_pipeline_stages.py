"""Each stage of the corpus pipeline on odd rows: shared and missing ids, repeated rows, clashing columns, no rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from chartwise.llm import sharding
from tests.llm.made_up import documents, odd_texts

KEEPING = {"near duplicates", "benchmark decontamination", "sharding"}


def pairs(rows) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_accepts_odd_rows(spark, sf0001, name, stage):
    texts = odd_texts(3, n=20)
    for rows in (texts, []):
        docs = documents(spark, rows)
        kept = stage(spark, docs, sf0001)
        placed = [*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"]
        assert kept.columns == (placed if name == "sharding" else docs.columns)
        found = kept.collect()
        assert set(pairs(found)) <= set(texts)
        if name in KEEPING and rows:
            assert {(902, " \n\t"), (None, "no id here")} <= set(pairs(found))


def test_texts_under_one_id_both_stay(spark, sf0001):
    long = " ".join(f"word{k}" for k in range(60))
    other = " ".join(f"thing{k}" for k in range(60))
    texts = [(1, long), (1, other), (1, long), (2, long + " more"), (None, other), (None, "no id"), (None, "none either")]
    kept = corpus_pipeline.one_of_each_group(spark, documents(spark, texts), sf0001).collect()
    assert pairs(kept) == Counter([(1, long), (1, other), (None, "no id"), (None, "none either")])


def test_a_leak_does_not_take_others_of_its_id_along(spark, sf0001):
    item = next(r["text"] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").collect() if len((r["text"] or "").split()) > 9)
    kept = corpus_pipeline.without_benchmark(spark, documents(spark, [(1, item), (1, "a clean text")]), sf0001).collect()
    assert pairs(kept) == Counter([(1, "a clean text")])


def test_sharding_keeps_rows_that_differ_in_one_column(spark, sf0001):
    docs = spark.createDataFrame([(1, "same", source) for source in "abca"], "doc_id long, text string, source string")
    rows = corpus_pipeline.sharded(spark, docs, sf0001).collect()
    assert sorted(r["source"] for r in rows) == ["a", "a", "b", "c"]


def test_grants_leave_sizes_as_they_are():
    wishes = {(0, 1): 5, (1, 2): 4, (2, 0): 3, (1, 0): 1, (2, 3): 2}
    room = [0, 0, 0, 1]
    granted = sharding.granted_moves(wishes, room)
    change = Counter()
    for (source, target), n in granted.items():
        assert 0 < n <= wishes[source, target]
        change[source] -= n
        change[target] += n
    assert all(change[shard] <= room[shard] for shard in range(4)) and sum(granted.values()) >= 11
    assert sharding.granted_moves({(0, 1): 3}, [2, 0]) == {}


def test_large_group_fills_whole_shards(spark):
    texts = [(k, "a third of all rows" if k % 3 == 0 else f"text {k % 1000}") for k in range(1500)]
    places = defaultdict(Counter)
    for r in sharding.balanced_shards(documents(spark, texts), shards=10).collect():
        places[r["text_crc32"]][r["shard"]] += 1
    parted = sum(len(p) > 1 for p in places.values())
    # Ten shards dealt by a hash would part nine of ten groups.
    assert parted <= len(places) / 5 and len(max(places.values(), key=lambda p: p.total())) <= 7
