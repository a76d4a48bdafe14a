"""Near-duplicate groups and connected components against brute force."""

from __future__ import annotations

import random
import re

import pytest

from chartwise.llm.components import smallest_reachable
from chartwise.llm.near_duplicates import near_duplicate_groups
from tests.llm.made_up import documents, odd_texts


def shingles(text: str | None, size: int) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1))


def groups(nodes, links) -> dict[int, int]:
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, size):
    texts = odd_texts(size)
    sets = {i: shingles(t, size) for i, t in texts if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(sets, links)
    assert len(set(expected.values())) < len(sets) - 5
    got = near_duplicate_groups(documents(spark, texts), size).collect()
    assert len(got) == len(texts)
    for row in got:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            found = row["n_shingles"], row["component_id"], row["kept"]
            assert found == (len(sets[row["doc_id"]]), expected[row["doc_id"]], expected[row["doc_id"]] == row["doc_id"])


def test_components_of_chains_and_random_graphs(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(100, 200)] + [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(40)]
    expected = {n: low for n, low in groups({n for x in links for n in x}, links).items() if n != low}
    got = {r["node"]: r["smallest"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == expected
