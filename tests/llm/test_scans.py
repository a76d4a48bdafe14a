"""Operators that judge texts one by one, against plain Python readings."""

from __future__ import annotations

import random
import re
from collections import Counter

from chartwise.llm.language import identify_languages, learn_languages
from chartwise.llm.licenses import PHRASES, find_licenses
from chartwise.llm.quality import judge_quality
from chartwise.llm.secret_scan import BASE_RULES, find_secrets
from tests.llm.made_up import documents, odd_texts, text


def test_secrets_equal_regular_expressions(spark):
    rng = random.Random(4)
    # Made-up credentials in random surroundings.
    parts = ["password", "PassWd", "secret", "token", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABCD1234EFGH5678", "0f" * 9, "é", "東京", "short", "abc/def+12=", "\n", "."]
    texts = [(k, "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))) for k in range(300)] + [(900, None), (901, "")]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(documents(spark, texts), BASE_RULES).collect()}
    n_found = 0
    for i, content in texts:
        spans = []
        for order, rule in enumerate(BASE_RULES):
            spans += [(m.start(), order, rule.kind, m.end()) for m in re.finditer(rule.pattern, content or "") if len(m["value"]) >= rule.least]
        assert got[i] == [(kind, start, end) for start, _, kind, end in sorted(spans)], content
        n_found += len(spans)
    assert n_found > 100


def test_licenses_count_phrases_and_find_changed_notices(spark):
    rng = random.Random(3)
    parts = ["under the MIT license", "Apache License, Version 2", "cc-by-nc", "under the", "license", "cc by", "word", "2", "é"]
    texts = [(k, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))) for k in range(150)]
    texts += [texts[0], (900, None), (901, "")]
    for row in find_licenses(documents(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (dict(texts)[row["doc_id"]] or "").lower())
        places = [(k, label) for label, phrase in PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected = len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == expected
    changed = "Permission is hereby granted, free of all charge, to any person obtaining a copy of this software and associated documentation files"
    row = find_licenses(documents(spark, [(1, f"intro {changed} end")])).first()
    assert row["labels"] == "mit" and row["base_labels"] == "" and 0.8 <= row["score"] < 1


def test_quality_counts(spark):
    texts = odd_texts(1) + [(950, "same line here\n \nsame line here\nsame line here \n# $5 <b>|&%*"), (951, "a b c a b c")]
    for row in judge_quality(documents(spark, texts)).collect():
        content = dict(texts)[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", content)
        lines = [x for x in content.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", content)), len(lines) - len(set(lines)), len(repeated)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    # Two made-up languages with syllables of their own.
    speak = lambda syllables: " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(40))
    kinds = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["shu", "ro", "égi", "wan"]}
    learned = documents(spark, [(k, speak(kinds["aa"])) for k in range(30)], "aa").union(documents(spark, [(k, speak(kinds["bb"])) for k in range(30)], "bb"))
    models = learn_languages(learned.union(documents(spark, [(1, None)], "aa")))
    new = [(1, speak(kinds["aa"])), (2, speak(kinds["bb"])), (3, None), (4, "123 !"), (5, "QXZW jjqqxz vvw " * 40)]
    rows = {r["doc_id"]: r for r in identify_languages(documents(spark, new, None), models).collect()}
    assert [rows[k]["lang_pred"] for k in range(1, 5)] == ["aa", "bb", "und", "und"]
    assert [rows[k]["rejected"] for k in range(1, 6)] == [False, False, True, True, True]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    untaught = identify_languages(documents(spark, new), learn_languages(documents(spark, [(1, text(rng, 9))], None)))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_languages_of_many_letters_keep_their_texts(spark):
    rng = random.Random(3)
    # Made-up text: random characters, so nearly every sequence is rare.
    wide = [(k, "".join(chr(0x4E00 + int(3000 * rng.random() ** 3)) for _ in range(400))) for k in range(60)]
    docs = documents(spark, wide, "zh").union(documents(spark, [(100 + k, text(rng, 80)) for k in range(20)]))
    rows = identify_languages(docs, learn_languages(docs, most_sequences=300)).collect()
    assert all(r["lang_pred"] == r["lang"] and not r["rejected"] for r in rows)


def test_every_language_is_learned(spark):
    # Made-up languages: each has five letters of its own.
    own = lambda k: " ".join(chr(0x4E00 + 5 * k + j % 5) * 2 for j in range(20))
    docs = spark.createDataFrame([(k, own(k), f"x{k}") for k in range(260)], "doc_id long, text string, lang string")
    rows = identify_languages(docs, learn_languages(docs)).collect()
    assert len(rows) == 260 and all(r["lang_pred"] == r["lang"] and not r["rejected"] for r in rows)
