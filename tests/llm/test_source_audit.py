"""Word shares of sources against plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from chartwise.llm import source_audit
from chartwise.llm.source_audit import audit_sources

SCHEMA = "text string, lang string, source string, term string, count string, words string, share string"


def documents(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "t", "c", "w", "s") for row in rows], SCHEMA)


def plain(rows, least, most):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = []
    for lang in docs:
        kept = [word for word, n in docs[lang].items() if n >= least]
        whole = sum((counts[key] for key in counts if key[0] == lang), Counter())

        def shares(count):
            total = sum(count[word] for word in kept)
            return {word: 1 + 1_000_000_000 * (count[word] + 5) // (total + 5 * len(kept)) for word in kept}

        groups = {source: shares(count) for (of, source), count in counts.items() if of == lang}
        general = shares(whole)
        for source, p in groups.items():
            pairs = [(other, sum(abs(p[w] - q[w]) for w in kept)) for other, q in groups.items() if other != source]
            terms = [(w, p[w] - general[w]) for w in kept if counts[lang, source][w] and p[w] > general[w]]
            for part, values, last in (("pair", pairs, None), ("term", terms, most)):
                values.sort(key=lambda item: (-item[1], item[0].encode()))
                found += [(lang, source, part, *value, rank) for rank, value in enumerate(values[:last], 1)]
    return sorted(found)


def made_up_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = "the River runs past OLD mill, Über 東京 café K ſ a1b x_y".split() + ["\x00", "|", "\n", "ÀB"]
    one = lambda: " ".join(words[min(int(rng.expovariate(0.3)), len(words) - 1)] for _ in range(rng.randint(0, 40)))
    rows = [(one(), rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "ç", "", None])) for _ in range(400)]
    odd = [(None, "en", "empty"), ("", "en", "empty"), ("alone", "xx", "only"), ("alone", "yy", "one"), ("other", "yy", "two")]
    return rows + rows[:20] + odd + [("long " * 50_000 + "tail", "en", "a")]


def test_shares_equal_plain_counts(spark):
    rows = made_up_rows(1)
    found = audit_sources(documents(spark, rows).repartition(5), least_documents=12, most_words=6)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 12, 6)


def test_counts_sent_early_and_texts_cut_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "PIECE", 7)
    text = "One two,three  four " * 5 + "fünf"
    assert source_audit.words_of(text.encode()) == Counter(word.encode() for word in re.findall(r"\w+", text.lower()))


def test_no_documents(spark):
    assert audit_sources(documents(spark, [])).count() == 0


def test_query_reads_the_documents(spark, sf0001):
    from chartwise.llm.queries import source_divergence

    table = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, source_divergence(spark, sf0001).collect())) == plain([tuple(row) for row in table], 30, 50)
