"""Joins between chart facts and their dimensions.

Joins are left to the planner, which broadcasts small sides by their measured
size.  A broadcast is hinted only where the caller asks for one, behind a check
of the dimension's rows and bytes.  Facts are reduced by aggregation before they
meet the song-to-artist bridge, so hot songs do not fan out row by row; where
every row has to meet it, hot songs are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.sources.sinks import materialize

# Largest dimension broadcast on request: far below what one executor holds.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 100_000_000

STRATEGIES = ("auto", "broadcast", "sort_merge", "shuffle_hash")


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and, written as JSON, ``max_bytes`` bytes."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, n_bytes = dim.agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and (n_bytes or 0) <= max_bytes


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if it is proven small, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def join_with_strategy(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join ``fact`` with ``dim`` using a chosen physical strategy.

    ``auto`` leaves the choice to the planner; ``broadcast`` broadcasts ``dim``
    when it passes the size check (and falls back to the planner otherwise);
    ``sort_merge`` and ``shuffle_hash`` hint those joins.  The strategy changes
    speed, never rows.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")
    if strategy == "broadcast":
        dim = checked_broadcast(dim, max_broadcast_rows)
    elif strategy == "sort_merge":
        dim = dim.hint("merge")
    elif strategy == "shuffle_hash":
        dim = dim.hint("shuffle_hash")
    return fact.join(dim, on, how)


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Attach dimension attributes by key."""
    return fact.join(dim, on, how)


def restrict_to(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Keep fact rows whose ``key`` occurs in ``dim`` (a semi-join; no fan-out)."""
    kept = fact.join(dim.select(key), key, "left_semi")
    return kept.select(*fact.columns)


def exclude(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Keep fact rows whose ``key`` does not occur in ``dim`` (an anti-join)."""
    kept = fact.join(dim.select(key), key, "left_anti")
    return kept.select(*fact.columns)


def existing_artist_links(song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Bridge rows whose artist exists, repeats kept."""
    return song_artists.join(artists.select("artist_id"), "artist_id", "left_semi")


def match_keys(fact: DataFrame, keys: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Semi- or anti-join (``how``) on the columns ``on``, in which NULL equals NULL."""
    listed = keys.select(*[F.col(k).alias(f"_{k}") for k in on])
    return fact.join(listed, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in on]), how)


def hot_keys(fact: DataFrame, key: str, shares: int = 10_000) -> DataFrame:
    """Keys with more than one of ``shares`` equal shares of the fact's rows, and how many they fill.

    There are at most ``shares`` such keys.  The fact is read once: counts per
    key (aggregated partially on every task) are checkpointed, and the row
    total is summed from them.
    """
    counts = materialize(fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    filled = F.ceil(F.col("_n") * shares / F.lit(max(total, 1))).cast("int")
    return counts.select(key, filled.alias("_parts")).where("_parts > 1")


def salted_join(fact: DataFrame, dim: DataFrame, key: str, shares: int = 10_000, seed: int = 17) -> DataFrame:
    """Inner equi-join that cuts hot keys of ``fact`` into parts of one share of its rows.

    Rows of a key with several shares get a seeded random part; the matching
    ``dim`` rows are copied once per part.  Other keys have one part and are not
    copied.  Rows and matches are exactly those of the plain join.
    """
    hot = F.broadcast(hot_keys(fact, key, shares))
    parts = F.coalesce("_parts", F.lit(1))
    salted_fact = fact.join(hot, key, "left").withColumn("_salt", F.floor(F.rand(seed) * parts).cast("int")).drop("_parts")
    salted_dim = dim.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return salted_fact.join(salted_dim, [key, "_salt"], "inner").drop("_salt")


def fan_out_to_artists(df: DataFrame, song_artists: DataFrame, distinct_links: bool = False) -> DataFrame:
    """One row per input row and bridge row with the same ``song_id``.

    With ``distinct_links`` each (song, artist) pair counts once, so repeated
    bridge rows do not double the measure.
    """
    links = song_artists.select("song_id", "artist_id")
    if distinct_links:
        links = links.distinct()
    return df.join(links, "song_id", "inner")
