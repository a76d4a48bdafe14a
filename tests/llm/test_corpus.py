"""Operators on whole corpora: mixing, shards, passages, benchmark leaks, lists and the pipeline."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartwise.llm import decontamination, language, licenses, mixing, near_duplicates, quality, repeated_passages, secret_scan, sharding
from chartwise.llm.decontamination import leaked_items
from chartwise.llm.url_lists import check_captures
from tests.llm.made_up import documents, odd_texts, text


def test_mix_meets_the_targets(spark):
    texts = odd_texts(5)
    docs = documents(spark, texts)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect())) and len(rows) == len(texts)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    weights = dict(zip(["a", "b", None], (1, 2, 3)))
    expected, left = {}, sum(sizes.values())
    while len(expected) < 3:
        rest = {s: w for s, w in weights.items() if s not in expected}
        full = {s: 3 * sizes[s] for s, w in rest.items() if left * w / sum(rest.values()) > 3 * sizes[s]}
        expected |= full or {s: left * w / sum(rest.values()) for s, w in rest.items()}
        left -= sum(full.values())
    for source in weights:
        assert target[source] == pytest.approx(expected[source]) and abs(taken[source] - target[source]) <= 0.5


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(9)
    texts = [(k, text(rng, 8)) for k in range(150)]
    texts += [(200 + k, texts[k % 10][1]) for k in range(40)] + [(300 + k, "one large group") for k in range(90)] + [(None, None), (None, None), (1, "")]
    rows = sharding.balanced_shards(documents(spark, texts), shards=7).collect()
    slots, together = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        together[r["text_crc32"]].add(r["shard"])
    assert len(rows) == len(texts) and set(slots) == set(range(7))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(len(together[zlib.crc32(texts[k][1].encode())]) == 1 for k in range(10)) >= 8
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((i, len((t or "").encode()) + 16) for i, t in texts)


def test_shards_without_single_documents_keep_copies_together(spark):
    docs = documents(spark, [(k, f"text {k % 400}") for k in range(800)])
    together = defaultdict(set)
    for r in sharding.balanced_shards(docs, shards=8).collect():
        together[r["text_crc32"]].add(r["shard"])
    assert len(together) == 400 and all(len(x) == 1 for x in together.values())


def test_repeated_passages_leave_the_first_and_fit_back(spark):
    rng = random.Random(7)
    passage = text(rng, 60) + "."
    own = lambda k, n: " ".join(f"word{k}x{j}" for j in range(n))
    texts = {k: f"{own(k, 30)}.\n{passage if k % 2 else own(k, 60)}\n{own(k, 20)} é 東京 {k}." for k in range(1, 20)}
    rows = {r["doc_id"]: r for r in repeated_passages.without_repeats(documents(spark, [*texts.items(), (50, None), (51, "")])).collect()}
    assert set(rows) == set(range(3, 20, 2))
    for i, row in rows.items():
        (cut,) = row["removed"]
        assert texts[i][cut["start"] : cut["end"]] == passage and cut["first_doc_id"] == 1
        assert row["text"][: cut["start"]] + passage + row["text"][cut["start"] :] == texts[i]


def test_passages_inside_sentences_are_removed_whole(spark):
    rng = random.Random(6)
    own = lambda k, n: " ".join(f"word{k}x{j}" for j in range(n))
    passage = " ".join(f"p{j}" + "." * (j in (17, 30)) for j in range(55))
    texts = {k: f"{own(k, 40)} {passage} {own(-k, 40)}." for k in range(1, 9)}
    texts |= {20: f"{own(20, 60)}. {' '.join(passage.split()[18:31])} {own(-20, 60)}.", 21: text(rng, 200)}
    # Made-up clash: another text under an id that has the passage.
    rows = repeated_passages.without_repeats(documents(spark, [*texts.items(), (5, "short.")])).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(2, 9))
    for row in rows:
        (cut,) = row["removed"]
        assert texts[row["doc_id"]][cut["start"] : cut["end"]] == passage and cut["n_words"] == 55


def test_passages_are_followed_in_every_earlier_text_to_their_ends(spark):
    own = lambda k, n: " ".join(f"word{k}x{j}" for j in range(n))
    sentence = own("s", 12) + "."
    short, long = (f"{own(x, n)} end. {sentence} {own(x + 'b', n)}" for x, n in (("p", 20), ("q", 150)))
    twice = f"{own('t', 20)}. {own('u', 12)}. {own('v', 20)}"
    # Made-up texts: the sentence alone stands in the first one.
    texts = {5: f"{own(5, 30)}. {sentence} {own(6, 30)}."}
    texts |= {k: f"{own(k, 40)} {short if k < 300 else long} {own(-k, 40)}." for k in (100, 200, 300, 400)}
    texts[500] = f"{own(500, 40)} {twice} {own(501, 40)} {twice} {own(502, 40)}."
    rows = {r["doc_id"]: r for r in repeated_passages.without_repeats(documents(spark, list(texts.items()))).collect()}
    assert set(rows) == {200, 400, 500}
    for i, passage in ((200, short), (400, long), (500, twice)):
        (cut,) = rows[i]["removed"]
        assert texts[i][cut["start"] : cut["end"]] == passage


def test_leaks_are_found_inside_long_texts(spark):
    rng = random.Random(8)
    items = [(k, " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(25)), None if k % 2 else f"answer {k} is w{k} x{k} y{k}") for k in range(30)]
    whole = lambda k: f"{items[k][1]} {items[k][2] or ''}"
    texts = [(k, f"{text(rng, 700)} {whole(k).upper()} {text(rng, 700)}") for k in range(20)] + [(100, items[2][1]), (101, " ".join(whole(3).split()[::-1])), (102, None), (103, ""), (5, whole(5))]
    found = leaked_items(documents(spark, texts), spark.createDataFrame([*items, (99, None, None)], "item_id long, question string, answer string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k, k) for k in range(20)]


def test_leaks_without_an_id_are_dropped(spark, sf0001):
    item = next(r["text"] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").collect() if len((r["text"] or "").split()) > 9)
    docs = documents(spark, [(None, f"some words {item} more words"), (None, "a clean text"), (None, None), (1, item), (2, "another clean text")])
    kept = corpus_pipeline.without_benchmark(spark, docs, sf0001).collect()
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept))) == sorted(map(str, [(None, "a clean text"), (None, None), (2, "another clean text")]))


def test_captures_meet_the_lists_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("spam", "Bad.example", "add", day(5)), ("spam", "bad.example", "remove", day(10)), ("spam", "bad.example", "add", day(20)), ("ads", "example", "add", day(8)), ("spam", None, "add", day(1))]
    captures = [("http://a.bad.example/x", day(4)), ("http://a.bad.example/x", day(5)), ("https://u@BAD.example:80", day(12)), ("http://bad.example./", day(21)), ("http://notbad.example", day(6)), (None, day(6)), ("http://bad.example", None), ("http://a.bad.example/x", day(5))]
    df = spark.createDataFrame([(u, t, "x") for u, t in captures], "url string, fetched_at timestamp, lists string")
    found = check_captures(df, spark.createDataFrame(entries, "list string, domain string, action string, changed_at timestamp"))
    expected = [[], ["spam"], ["ads"], ["ads", "spam"], [], [], [], ["spam"]]
    assert sorted((str(r["url"]), str(r["fetched_at"]), r["lists"]) for r in found.collect()) == sorted((str(u), str(t), x) for (u, t), x in zip(captures, expected))


def test_tables_without_rows(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, question string, answer string")
    for result in (
        mixing.mix_sources(none), sharding.balanced_shards(none), near_duplicates.near_duplicate_groups(none), repeated_passages.without_repeats(none), licenses.find_licenses(none),
        secret_scan.find_secrets(none), quality.judge_quality(none), language.identify_languages(none, language.learn_languages(none)), leaked_items(none, items),
    ):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.columns == [*docs.columns, "shard", "slot"]
    assert 0.4 * docs.count() <= rows.select("doc_id").distinct().count() <= docs.count()
    assert rows.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0


def plain_repeats(texts, least_words=25, least_run=8):
    """Words of each text in runs of repeated sentences, and around them as far as an earlier place goes on alike."""
    found, places = {}, defaultdict(list)

    def agreement(sentence, words, at, step):
        longest = 0
        for other, there in places[sentence]:
            n = 0
            while 0 <= at + n * step < len(words) and 0 <= there[step] + n * step < len(other) and words[at + n * step] == other[there[step] + n * step]:
                n += 1
            longest = max(longest, n)
        return longest

    for i, content in sorted(texts.items()):
        words = content.lower().split()
        cuts = sorted({0, len(words), *[k + 1 for k, word in enumerate(words) if word[-1] in ".!?"]})
        found[i], run = set(), []
        for a, b in [*zip(cuts, cuts[1:]), (len(words), len(words))]:
            sentence = tuple(words[a:b])
            if sentence and places[sentence]:
                run.append((a, b, agreement(sentence, words, a - 1, -1), agreement(sentence, words, b, 1)))
            elif run:
                start, stop = run[0][0], run[-1][1]
                low, high = start - run[0][2], stop + run[-1][3]
                if stop - start >= least_run and high - low >= least_words:
                    found[i].update(range(low, high))
                run = []
            if sentence:
                places[sentence].append((words, {-1: a - 1, 1: b}))
    return found


def test_passages_equal_a_comparison_of_all_texts(spark):
    # Made-up texts: pieces of a few passages, cut anywhere, between words of their own.
    rng = random.Random(12)
    passages = [[f"p{k}w{j}" + "." * (rng.random() < 0.12) for j in range(rng.choice([40, 90, 260]))] for k in range(5)]
    texts = {}
    for k in range(1, 60):
        found = [f"own{k}x{j}" for j in range(rng.randint(3, 20))]
        for n in range(rng.randint(1, 3)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage) - 20)
            found += passage[start : start + rng.randint(15, 200)] + [f"own{k}y{n}x{j}" for j in range(rng.randint(2, 20))]
        texts[k] = " ".join(found)
    rows = {r["doc_id"]: r["removed"] for r in repeated_passages.without_repeats(documents(spark, list(texts.items()))).collect()}
    n_found = 0
    for k, expected in plain_repeats(texts).items():
        starts = [0]
        for word in texts[k].split():
            starts.append(starts[-1] + len(word) + 1)
        got = {at for cut in rows.get(k, []) for at in range(starts.index(cut["start"]), starts.index(cut["end"] + 1))}
        assert got == expected, k
        n_found += len(got)
    assert n_found > 2000


def plain_leaks(texts, items, least=0.8):
    """BM25 scores of all texts, short enough to be one passage, and all items."""
    split = lambda content: re.findall(r"[a-z0-9]+", (content or "").lower())
    questions = {k: (split(question), split(answer)) for k, question, answer in items}
    whole = {k: q + a for k, (q, a) in questions.items() if q + a}
    often = Counter(word for words in whole.values() for word in set(words))
    mean = sum(map(len, whole.values())) / len(whole)
    runs = lambda words: {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    found = set()
    for k, words in whole.items():
        rarity = lambda word: math.log(1 + (len(whole) - often[word] + 0.5) / (often[word] + 0.5))
        weights = {word: rarity(word) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean)) for word, n in Counter(words).items()}
        question, answer = questions[k] if questions[k][1] else (words[: len(words) // 2], words[len(words) // 2 :])
        for i, content in texts:
            passage = split(content)
            score = sum(weight for word, weight in weights.items() if word in passage) / sum(weights.values())
            shares = [[run in runs(passage) for run in runs(part)] for part in (question, answer)]
            if score >= least and sum(map(sum, shares)) >= least * sum(map(len, shares)) and all(sum(x) >= len(x) / 2 for x in shares):
                found.add((i, k))
    return found


def test_leaks_equal_the_scores_of_all_pairs_in_any_order(spark, monkeypatch):
    # Made-up items over few words, and texts that hold them with some words changed.
    rng = random.Random(21)
    say = lambda n: [f"{rng.choice('abcde')}{int(40 * rng.random() ** 2)}" for _ in range(n)]
    items = [(k, " ".join(say(rng.randint(20, 40))), " ".join(say(12)) if k % 2 else None) for k in range(150)]
    texts = []
    for k in range(150):
        words = f"{items[k][1]} {items[k][2] or ''}".split()
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(7)] = say(rng.randrange(4))
        texts.append((k, " ".join(say(20) + words + say(20))))
    expected = plain_leaks(texts, items)
    assert 50 < len(expected) < 150
    docs, schema = documents(spark, texts), "item_id long, question string, answer string"
    pairs = lambda listed: {(r["doc_id"], r["item_id"]) for r in leaked_items(docs, spark.createDataFrame(listed, schema)).collect()}
    assert pairs(items) == expected
    # Several indexes share their weights.
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 40)
    assert {(i, -k) for i, k in pairs([(-k, question, answer) for k, question, answer in items])} == expected


def test_quality_of_many_languages_and_its_columns(spark):
    # Made-up languages: each is written with its own share of capitals and digits.
    rng = random.Random(13)
    docs = spark.createDataFrame([(k, " ".join(rng.choice(["WORD", "12345", "of", "stone", "é東"]) + str(rng.randrange(99)) for _ in range(80)), f"x{k % 260}") for k in range(520)], "doc_id long, text string, lang string")
    found = quality.judge_quality(docs)
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert len(quality.references(quality.measured(docs).withColumn("base_failed", F.lit(False)))[0]) == 260
    assert found.count() == 520


def test_mixing_stage_meets_targets_without_ids(spark, sf0001):
    # Made-up rows: none has an id, and columns are named like those that the stage uses itself.
    rng = random.Random(5)
    rows = [(None if k % 2 else 7, text(rng, rng.randint(1, 30)), "ab"[k % 3 == 0], "k", k, "c") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _mixed string, _copies int, row string")
    kept = corpus_pipeline.mixed(spark, docs, sf0001)
    assert kept.columns == docs.columns
    taken, sizes = Counter(), Counter()
    for row in kept.collect():
        assert tuple(row) == rows[row["_copies"]]
        taken[row["source"]] += len(row["text"].split())
    for row in rows:
        sizes[row[2]] += len(row[1].split())
    total = sum(sizes.values())
    assert abs(taken["a"] - total / 3) <= 30 and abs(taken["b"] - 2 * total / 3) <= 30
