"""One-to-one assignment of the rows of two tables, best in total.

Rows that are alike (same group) are interchangeable, so the choice is made between groups with
a number of places each, and members are paired off afterwards by their place in the group. A
group may hold any share of all rows: only its size takes part in the choice.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provmaster.operators.graph import connected_components, saved

SALTS = 64


def best_shares(gains: dict[tuple[str, str], float], left: dict[str, int],
                right: dict[str, int]) -> dict[tuple[str, str], int]:
    """How many members each pair of groups should share for the greatest total gain.

    `gains` holds what one shared member of a pair is worth, `left` and `right` how many members
    each group has. Left groups come in one after the other, each along the paths that gain most,
    which may move earlier members to other partners or leave them out. What a member is worth
    and what a place costs are kept up to date, so a search only visits groups that compete for
    the same places and ends at the nearest free one, however many groups are linked.
    """
    partners, shares = {}, {}
    for a, b in gains:
        partners.setdefault(a, []).append(b)
    holders, free, price, worth = {b: set() for b in right}, dict(right), dict.fromkeys(right, 0.0), {}
    for a, coming in left.items():
        worth[a] = max((gains[a, b] - price[b] for b in partners.get(a, ())), default=0.0)
        while coming and worth[a] > 0:
            far_a, far_b, from_a, from_b = {a: 0.0}, {}, {}, {}
            # The loss of the best end so far: a free place, or a member that is left out.
            loss, place, left_out = worth[a], None, a
            reached, queue = [a], []
            while True:
                for x in reached:
                    if far_a[x] + worth[x] < loss:
                        loss, left_out = far_a[x] + worth[x], x
                    for b in partners[x]:
                        far = far_a[x] + max(0.0, worth[x] + price[b] - gains[x, b])
                        if far < min(loss, far_b.get(b, loss)):
                            far_b[b], from_a[b] = far, x
                            heappush(queue, (far, b))
                if not queue or queue[0][0] >= loss:
                    break
                far, b = heappop(queue)
                if free[b]:
                    loss, place = far, b
                    break
                reached = [x for x in holders[b] if x not in far_a]
                far_a.update(dict.fromkeys(reached, far))
                from_b.update(dict.fromkeys(reached, b))
            for far, value, sign in ((far_a, worth, -1), (far_b, price, 1)):
                for group, way in far.items():
                    value[group] += sign * max(0.0, loss - way)
            if place is None and left_out == a:
                break
            b = from_b[left_out] if place is None else place
            added, dropped = [], [(left_out, b)] if place is None else []
            while True:
                x = from_a[b]
                added.append((x, b))
                if x == a:
                    break
                b = from_b[x]
                dropped.append((x, b))
            n = min(coming, *(shares[pair] for pair in dropped), *([free[place]] if place is not None else []))
            coming -= n
            if place is not None:
                free[place] -= n
            for pair in added:
                shares[pair] = shares.get(pair, 0) + n
                holders[pair[1]].add(pair[0])
            for pair in dropped:
                shares[pair] -= n
                if not shares[pair]:
                    del shares[pair]
                    holders[pair[1]].discard(pair[0])
    return shares


def _places(rows: pd.DataFrame) -> pd.DataFrame:
    """The shares of one connected set of groups, with the first place each takes in both groups."""
    left, right = dict(zip(rows["a"], rows["a_size"])), dict(zip(rows["b"], rows["b_size"]))
    gains = dict(zip(zip(rows["a"], rows["b"]), rows["gain"]))
    out, next_a, next_b = [], dict.fromkeys(left, 0), dict.fromkeys(right, 0)
    for (a, b), n in best_shares(gains, left, right).items():
        out.append((a, b, gains[a, b], next_a[a], next_b[b], n))
        next_a[a] += n
        next_b[b] += n
    return pd.DataFrame(out, columns=["a", "b", "gain", "a_from", "b_from", "n"])


def numbered(members: DataFrame, group: str, member: str, salts: int = SALTS) -> DataFrame:
    """`members` with `place`, each row's number from 0 in its group; many tasks number a large group."""
    parts = members.withColumn("_part", F.pmod(F.xxhash64(member), F.lit(salts)))
    in_order = Window.partitionBy(group).orderBy("_part")
    before = (parts.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_part", (F.sum("_n").over(in_order) - F.col("_n")).alias("_before")))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(member))
    return (parts.withColumn("_own", own - 1).join(before, [group, "_part"])
            .withColumn("place", F.col("_before") + F.col("_own")).drop("_part", "_own", "_before"))


def one_to_one(pairs: DataFrame, members_a: DataFrame, members_b: DataFrame) -> DataFrame:
    """Pair members of two tables one to one so that their gains sum to the most possible.

    `pairs` holds the groups that may be paired, each once: a, b and gain (above 0). The members'
    tables have a member's group and its own id: a, a_id and b, b_id. Returns a_id, b_id and gain,
    with no id twice; members stay out where the best total leaves them out.

    Groups linked by pairs, directly or in chains, are decided together in one task, which holds
    a row per pair of groups and none per member. A number of partitions keeps Spark from joining
    them by size: the work is in the deciding.
    """
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs, _ = saved(pairs, "assignment")
    node = lambda side: F.concat(F.lit(f"{side}:"), F.col(side))
    linked = connected_components(pairs.select(node("a").alias("src"), node("b").alias("dst")))
    size = lambda members, side: members.groupBy(side).agg(F.count(F.lit(1)).alias(f"{side}_size"))
    shares, _ = saved(
        pairs.join(linked.select("component", F.col("node").alias("_node")), node("a") == F.col("_node"))
        .join(size(members_a, "a"), "a").join(size(members_b, "b"), "b")
        .select("component", "a", "b", "gain", "a_size", "b_size")
        .repartition(tasks, "component").groupBy("component").applyInPandas(
            _places, "a string, b string, gain double, a_from long, b_from long, n long"), "assignment")
    slots = shares.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))).select(
        "a", "b", "gain", (F.col("a_from") + F.col("_i")).alias("a_place"),
        (F.col("b_from") + F.col("_i")).alias("b_place"))
    placed = lambda members, side: numbered(
        members.join(shares.select(side).distinct(), side, "left_semi"), side, f"{side}_id"
    ).withColumnRenamed("place", f"{side}_place")
    return (slots.join(placed(members_a, "a"), ["a", "a_place"])
            .join(placed(members_b, "b"), ["b", "b_place"]).select("a_id", "b_id", "gain"))
