"""Made-up documents for the text operators: random words, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size long, kept string, shard string, slot string, score string, lists string"
WORDS = "the river runs Past old Mill and nobody knows why it was built there Über 東京 café stone water light".split()


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", str(rng.randrange(99)), ",", "."]) for _ in range(n))


def documents(spark, texts: list[tuple[int | None, str | None]], lang: str | None = "en"):
    """Rows with extra columns whose names operators use themselves."""
    rows = [(i, t, lang, ["a", "b", None][k % 3], 1, "x", "y", "z", "s", "l") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int, n: int = 40) -> list[tuple[int | None, str | None]]:
    """Random texts and near copies, with null, empty, one-word, very long and repeated ones, and a null id."""
    rng = random.Random(seed)
    found: list[tuple[int | None, str | None]] = [(k, text(rng, rng.randint(1, 120))) for k in range(1, n)]
    for k in range(n, n + n // 2):
        words = rng.choice(found)[1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        found.append((k, " ".join(words)))
    found += [(900, None), (901, ""), (902, " \n\t"), (903, "word"), (904, "word"), (None, "no id here"), (905, text(rng, 30_000)), found[3], found[3]]
    rng.shuffle(found)
    return found
