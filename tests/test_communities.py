"""Communities of artists: no merge and hardly a move raises their modularity."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

from chartwise import jobs, schemas
from chartwise.operators.communities import modularity_communities
from chartwise.operators.influence import shared_weights


def check(found, links):
    """The promised quality, computed from all pairs; returns the modularity."""
    songs, weights, near = defaultdict(set), Counter(), defaultdict(Counter)
    for song, artist in links:
        songs[song].add(artist)
    for artists in songs.values():
        weights.update(permutations(artists, 2))
    home = {node: community for node, community, _ in found}
    assert sorted(home) == sorted({artist for _, artist in links}) and len(found) == len(home)
    sizes = Counter(home.values())
    assert all(size == sizes[community] and home[community] == community <= node for node, community, size in found)
    total = sum(weights.values()) / 2
    strength, inside, between = Counter(), Counter(), Counter()
    for (a, b), weight in weights.items():
        strength[a] += weight
        near[a][home[b]] += weight
        (inside if home[a] == home[b] else between)[home[a], home[b]] += weight
    sums = Counter()
    for node, community in home.items():
        sums[community] += strength[node]
    assert all(w / total - sums[a] * sums[b] / (2 * total**2) <= 1.1e-9 for (a, b), w in between.items())

    def gain(node, community):
        k, own = strength[node], home[node]
        return (near[node][community] - near[node][own]) / total - k * (sums[community] - sums[own] + k) / (2 * total**2)

    restless = sum(any(gain(node, community) > 1e-9 for community in near[node] if community != home[node]) for node in home)
    assert restless <= 0.01 * len(home)
    return sum(inside.values()) / 2 / total - sum((x / (2 * total)) ** 2 for x in sums.values())


def communities(spark, links):
    table = spark.createDataFrame(links, schemas.SONG_ARTISTS)
    return [tuple(row) for row in modularity_communities(table.select("artist_id"), shared_weights(table)).collect()]


def test_circles_with_few_links_between_them(spark):
    # Ten circles of eight, a chain between them, a hub with many partners of its own, and artists alone.
    rng = random.Random(3)
    links = [(song, 8 * circle + member) for circle in range(10) for song in range(40 * circle, 40 * circle + 40) for member in rng.sample(range(8), 3)]
    links += [(1000 + k, artist) for k in range(9) for artist in (8 * k, 8 * k + 8)]
    links += [(2000 + k, artist) for k in range(60) for artist in (500, 600 + k)] + [(3000 + k, 900 + k) for k in range(5)] + links[:7]
    found = communities(spark, links)
    assert check(found, links) > 0.8
    home = {node: community for node, community, _ in found}
    assert all(len({home[8 * circle + member] for member in range(8)}) == 1 for circle in range(10))
    assert len({home[600 + k] for k in range(60)}) == 1 and all(home[900 + k] == 900 + k for k in range(5))


def test_no_links_at_all(spark):
    assert communities(spark, [(1, 1), (2, 2)]) in ([(1, 1, 1), (2, 2, 1)], [(2, 2, 1), (1, 1, 1)])
    assert communities(spark, []) == []


def test_communities_of_the_tables(spark, sf001):
    known = {row[0] for row in spark.read.parquet(f"{sf001}/artists.parquet").select("artist_id").collect()}
    links = [tuple(row) for row in spark.read.parquet(f"{sf001}/chart_artist_mapping.parquet").select("song_id", "artist_id").collect() if row[1] in known]
    found = jobs.artist_communities(spark, sf001)
    assert found.columns == ["artist_id", "community_id", "community_size"]
    assert check([tuple(row) for row in found.collect()], links) > 0.5
