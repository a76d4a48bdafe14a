"""Balanced shards that keep linked documents together.

Balanced label propagation: a document's label is its shard.  All shards start
equally full, with linked documents scattered over them.  In each round every
document asks to move to a shard where more of its neighbours are.  Shards
exchange equally many documents, along circles of two or more shards, and a
document without links makes room for one with links, so sizes never change.
The rounds end when no wish can be met.  Documents without links fill the
shards up.

Documents of one link are alike, so the rounds work on counts per link and
shard.  A link with a third of all documents is a few rows there.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.llm import prefix_sums
from chartwise.llm.scratch import written


def numbered(df: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``_key``."""
    counted = df.withColumn("_one", F.lit(1))
    totals = prefix_sums.range_totals(counted, group, "_key", "_one")
    return prefix_sums.with_sum_before(counted, totals, group, "_key", "_one", ["doc_id"], name).drop("_one")


def loads(cells: DataFrame, shards: int) -> list[int]:
    """Linked documents in each shard: one number per shard."""
    found = dict(cells.groupBy("shard").agg(F.sum("n")).collect())
    return [found.get(shard, 0) for shard in range(shards)]


def long_array(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def scattered(links: DataFrame, shards: int) -> DataFrame:
    """Deal the documents of all links (``_link`` with ``_size`` documents) to the shards in turn.

    Links come in the order of a hash.  Returns the documents ``n`` per ``_link``
    and ``shard``.
    """
    keyed = links.withColumns({"_all": F.lit(0), "_key": prefix_sums.random_key("_link", seed=2)})
    totals = prefix_sums.range_totals(keyed, "_all", "_key", "_size")
    placed = prefix_sums.with_sum_before(keyed, totals, "_all", "_key", "_size", ["_link"], "_start")
    turns = placed.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.least(F.col("_size"), F.lit(shards)).cast("int") - 1)))
    n = F.floor((F.col("_size") - F.col("_turn") - 1) / shards) + 1
    return turns.select("_link", ((F.col("_start") + F.col("_turn")) % shards).cast("int").alias("shard"), n.cast("long").alias("n"))


def granted_moves(wishes: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of the wished moves between each two shards leave all sizes as they are.

    ``wishes`` counts documents by (from, to) and ``room`` the documents without
    links, which may go anywhere, by shard.
    """
    left, room = {pair: n for pair, n in wishes.items() if n}, list(room)
    onward: dict[int, list[int]] = {}
    for source, target in sorted(left):
        onward.setdefault(source, []).append(target)
    for start in sorted(onward):
        path = [start]
        while path:
            here = path[-1]
            if not onward.get(here):
                # No circle leads through this shard.
                path.pop()
                if path:
                    onward[path[-1]].remove(here)
                continue
            target = onward[here][-1]
            if target not in path:
                path.append(target)
                continue
            circle = [*path[path.index(target):], target]
            steps = list(zip(circle, circle[1:]))
            moved = min(left[step] for step in steps)
            for step in steps:
                left[step] -= moved
                if not left[step]:
                    onward[step[0]].remove(step[1])
            del path[path.index(target) + 1:]
    # What is left has no circles, so a document without links passes each shard once at most.
    moving = True
    while moving:
        moving = False
        for (source, target), n in left.items():
            moved = min(n, room[target])
            if moved:
                left[source, target] -= moved
                room[target] -= moved
                room[source] += moved
                moving = True
    return {pair: n - left.get(pair, 0) for pair, n in wishes.items() if n > left.get(pair, 0)}


def propagate(cells: DataFrame, quotas: list[int]) -> DataFrame:
    """Move linked documents towards their neighbours until no move is granted.

    ``cells`` counts the documents ``n`` per ``_link`` and ``shard``.  The homes of a
    link are its fullest shards, as many as its size needs, and documents
    elsewhere ask to move to one of them.  Every move leads to a shard with at least
    as many neighbours, so the rounds come to an end.  Every second round only
    looks at shards that have room.  The driver sees one number per pair of shards.
    """
    shards, idle, turn = len(quotas), 0, 0
    while idle < 2:
        room = [quota - load for quota, load in zip(quotas, loads(cells, shards))]
        of_link = cells.groupBy("_link").agg(
            F.sort_array(F.collect_list(F.struct("n", F.xxhash64("_link", "shard", F.lit(turn // 2)).alias("h"), "shard")), asc=False).alias("_cells")
        ).where(F.size("_cells") > 1)
        # Shards that the link fills alone need nobody; what it has elsewhere fills the homes.
        unfilled = F.filter("_cells", lambda c: c["n"] < F.get(long_array(quotas), c["shard"]))
        able = F.filter(unfilled, lambda c: F.get(long_array(room), c["shard"]) > 0) if turn % 2 else unfilled
        size = F.aggregate(able, F.lit(0).cast("long"), lambda total, c: total + c["n"])
        homes = F.slice(able, 1, F.ceil(size / max(quotas[-1], 1)).cast("int"))
        pairs = of_link.withColumn("_homes", homes).where(F.size("_homes") > 0).select("_link", "_homes", F.explode("_cells").alias("_cell"))
        choice = F.pmod(F.xxhash64("_link", "_cell.shard", F.lit(turn)), F.size("_homes")).cast("int")
        asking = pairs.where(F.col("_cell") < F.element_at("_homes", -1)).select(
            "_link", "_cell.shard", "_cell.n", F.get("_homes", choice)["shard"].alias("_wish")
        )
        asking = written(asking.withColumns({"_pair": F.col("shard") * shards + F.col("_wish"), "_key": prefix_sums.random_key("_link", "shard", seed=1)}), "shard-wishes")
        wishes = {divmod(pair, shards): n for pair, n in asking.groupBy("_pair").agg(F.sum("n")).collect()}
        grants = granted_moves(wishes, room)
        turn += 1
        if not grants:
            idle += 1
            continue
        idle = 0
        totals = prefix_sums.range_totals(asking, "_pair", "_key", "n")
        queued = prefix_sums.with_sum_before(asking, totals, "_pair", "_key", "n", ["_link", "shard"], "_before")
        allowed = F.get(long_array([grants.get(divmod(pair, shards), 0) for pair in range(shards * shards)]), F.col("_pair"))
        moved = F.least(F.greatest(allowed - F.col("_before"), F.lit(0)), F.col("n"))
        moves = queued.select("_link", "shard", "_wish", moved.alias("n")).where("n > 0")
        steps = moves.select("_link", F.explode(F.array(F.struct("shard", (-F.col("n")).alias("n")), F.struct(F.col("_wish").alias("shard"), "n"))).alias("_step"))
        changes = cells.union(steps.select("_link", "_step.shard", "_step.n"))
        cells = written(changes.groupBy("_link", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "shard-cells")
    return cells


def balanced_shards(documents: DataFrame, shards: int = 40, seed: int = 9, link: str = "text") -> DataFrame:
    """Deal documents to ``shards`` shards with linked documents together.

    Returns one row per row of ``documents``: ``doc_id``, ``size`` (UTF-8 bytes
    of the text plus 16), ``text_crc32``, ``shard`` and ``slot``, which numbers
    the rows of a shard from 0 without gaps.  The row counts of two shards
    differ by one at most.

    Documents with equal values of the column ``link`` are linked: equal texts, or
    for instance the groups of near duplicates.  A group larger than a shard fills
    whole shards.  If hardly any document is without links, some groups may stay
    parted.  A null text counts as no bytes, a null link links with nothing;
    repeated rows are separate, linked documents; no rows give no rows.  Texts may
    have any length.  The same input gives the same shards.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = written(
        documents.select(
            "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.when(F.col(link).isNotNull(), F.xxhash64(link)).alias("_link"), prefix_sums.random_key("doc_id", "text", seed=seed).alias("_key"),
        ),
        "shard-rows",
    )
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    shared = written(rows.where("_link is not null").groupBy("_link").agg(F.count("*").alias("_size")).where("_size > 1"), "shard-sizes")
    marked = written(rows.join(shared, "_link", "left"), "shard-links")
    cells = propagate(written(scattered(shared, shards), "shard-cells"), quotas)

    # Each link's shards travel with the totals of its key ranges, so its documents are not gathered.
    within = Window.partitionBy("_link").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = cells.withColumn("end", F.sum("n").over(within)).groupBy("_link").agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("_ends"))
    linked = marked.where("_size > 1").withColumn("_one", F.lit(1))
    totals = prefix_sums.range_totals(linked, "_link", "_key", "_one").join(ends, "_link")
    places = prefix_sums.with_sum_before(linked, totals, "_link", "_key", "_one", ["doc_id"], "_place")
    together = places.withColumn("shard", F.get(F.filter("_ends", lambda x: x["end"] > F.col("_place")), F.lit(0))["shard"])

    free_ends = list(accumulate(quota - load for quota, load in zip(quotas, loads(cells, shards))))
    alone = numbered(marked.where("_size is null").withColumn("_all", F.lit(0)), "_all", "_place")
    filling = alone.withColumn("shard", F.size(F.filter(long_array(free_ends), lambda end: end <= F.col("_place"))))
    columns = ["doc_id", "size", "text_crc32", "_key", "shard"]
    placed = written(together.select(columns).union(filling.select(columns)), "shard-labels")
    return numbered(placed, "shard", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
