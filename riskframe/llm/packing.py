"""Pack pieces of text into as few training sequences as possible: a grouping genetic algorithm.

Pieces are dealt at random to blocks of bounded size and best-fitted there. Full bins (sequences)
of one or two pieces stay. All other pieces are dealt anew, and their plans evolve: two plans
cross by taking over whole full bins of one, dropping the bins of the other that hold the same
pieces, and best-fitting the pieces that this displaces. Every block evolves on several islands,
each a task of its own; after an epoch an island's best plans migrate to the next island. A block
whose first plan meets the lower bound (its total length over the capacity) does not evolve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import written

FIRST_BLOCK = 16_384
EVOLVED_BLOCK = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4

Plan = list[list[int]]


def best_fit(items: list[int], lengths: list[int], capacity: int, bins: Plan) -> Plan:
    """Put items, in the order given, each into the fullest bin that still has room for it."""
    by_room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set while some bin has room r
    for i, members in enumerate(bins):
        room = capacity - sum(lengths[m] for m in members)
        by_room.setdefault(room, []).append(i)
        open_rooms |= 1 << room
    for item in items:
        length = lengths[item]
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        by_room.setdefault(room - length, []).append(chosen)
        open_rooms |= 1 << (room - length)
    return bins


def fitness(plan: Plan, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, bins that are either full or nearly empty."""
    return -len(plan), sum((sum(lengths[i] for i in members) / capacity) ** 2 for members in plan)


def fill_up(bins: Plan, loose: list[int], lengths: list[int], capacity: int) -> list[int]:
    """Swap a piece, or two, of a bin for a longer loose one that fills the bin to the last place.

    Returns what is loose afterwards: as many pieces or more, but shorter ones, which fit gaps better.
    """
    by_length: dict[int, list[int]] = {}
    for i in loose:
        by_length.setdefault(lengths[i], []).append(i)
    for members in bins:
        room = capacity - sum(lengths[i] for i in members)
        if not room:
            continue
        parts = [(i,) for i in members] + [(i, j) for i in members[:6] for j in members[:6] if i < j]
        for part in parts:
            size = sum(lengths[i] for i in part)
            if by_length.get(size + room):
                members.append(by_length[size + room].pop())
                for i in part:
                    members.remove(i)
                    by_length.setdefault(lengths[i], []).append(i)
                break
    return [i for same in by_length.values() for i in same]


def cross(receiver: Plan, donor: Plan, lengths: list[int], capacity: int, chance: np.random.Generator) -> Plan:
    """Give `receiver` a run of the donor's full bins, and refit the pieces that this displaces."""
    filled = [members for members in donor if sum(lengths[i] for i in members) == capacity]
    first, last = sorted(chance.integers(0, len(filled) + 1, 2).tolist())
    taken = filled[first:last]
    placed = {i for members in taken for i in members}
    kept, loose = [], []
    for members in receiver:
        if placed.isdisjoint(members):
            kept.append(list(members))
        else:
            loose += [i for i in members if i not in placed]
    # The worst bins, and a few others, give up their pieces as well.
    kept.sort(key=lambda members: -sum(lengths[i] for i in members))
    for members in kept[-2 - len(kept) // 50 :]:
        loose += members
    del kept[-2 - len(kept) // 50 :]
    for b in sorted(set(chance.integers(0, len(kept), len(kept) // 20).tolist()), reverse=True) if kept else []:
        loose += kept.pop(b)
    loose = fill_up(kept, loose, lengths, capacity)
    loose.sort(key=lambda i: -lengths[i])
    return best_fit(loose, lengths, capacity, [list(members) for members in taken] + kept)


def evolve(plans: list[Plan], lengths: list[int], capacity: int, seed: list[int]) -> list[Plan]:
    """Improve a population for one epoch; the best plan comes first."""
    chance = np.random.default_rng(seed)
    size = np.array(lengths)
    while len(plans) < POPULATION:
        order = np.argsort(-size * chance.uniform(0.9, 1.1, len(size)), kind="stable").tolist()
        plans.append(best_fit(order, lengths, capacity, []))
    bound = -(-int(size.sum()) // capacity)

    def rank(plan: Plan) -> tuple[int, float]:
        return fitness(plan, lengths, capacity)

    plans.sort(key=rank, reverse=True)
    for _ in range(GENERATIONS):
        if len(plans[0]) <= bound:
            break
        a, b = chance.choice(len(plans), 2, replace=False)
        plans += [cross(plans[a], plans[b], lengths, capacity, chance), cross(plans[b], plans[a], lengths, capacity, chance)]
        plans = sorted(plans, key=rank, reverse=True)[:POPULATION]
    return plans


def _to_numbers(plan: Plan, count: int) -> list[int]:
    numbers = [0] * count
    for number, members in enumerate(plan):
        for i in members:
            numbers[i] = number
    return numbers


def _to_plan(numbers: np.ndarray) -> Plan:
    plan: Plan = [[] for _ in range(int(max(numbers, default=-1)) + 1)]
    for i, number in enumerate(numbers):
        plan[number].append(i)
    return plan


def _pack_blocks(items: DataFrame, capacity: int, block_items: int, evolving: bool) -> DataFrame:
    """Plan all items; returns item, length, sequence_id, offset, and whether the sequence is settled."""
    blocks = max(1, -(-items.count() // block_items))
    dealt = (
        items.groupBy(F.pmod(F.xxhash64(F.lit(evolving), "item"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "item")), asc=False).alias("items"))
        .select("block", F.col("items.item").alias("item"), F.col("items.length").alias("length"))
    )

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            plans = [best_fit(list(range(len(x))), x.tolist(), capacity, []) for x in frame["length"]]
            frame["plans"] = [[_to_numbers(p, len(x))] for p, x in zip(plans, frame["length"], strict=True)]
            frame["spare"] = [len(p) - -(-int(x.sum()) // capacity) for p, x in zip(plans, frame["length"], strict=True)]
            yield frame

    def live(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                lengths = row.length.tolist()
                plans = evolve([_to_plan(p) for p in row.plans], lengths, capacity, [row.block, row.island, len(row.plans)])
                yield pd.DataFrame({"block": [row.block], "island": [row.island], "plans": [[_to_numbers(p, len(lengths)) for p in plans[:2]]]})

    planned = written(dealt.mapInPandas(start, "block long, item array<long>, length array<int>, plans array<array<int>>, spare int"), "packing-plans")
    hard = planned.filter("spare > 0").drop("spare")
    if evolving and not hard.isEmpty():
        islands = hard.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        for _ in range(EPOCHS):
            # One island a task: the blocks are few and each is much work.
            evolved = written(
                islands.repartition("block", "island").mapInPandas(live, "block long, island int, plans array<array<int>>"), "packing-islands"
            )
            guests = evolved.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("plans").alias("guests"))
            islands = (
                hard.drop("plans").join(evolved, "block").join(guests, ["block", "island"])
                .select("block", "item", "length", F.concat("plans", "guests").alias("plans"), "island")
            )
        best = evolved.groupBy("block").agg(F.min_by(F.slice("plans", 1, 1), F.array_max(F.col("plans")[0])).alias("best"))
        planned = planned.join(best, "block", "left").withColumn("plans", F.coalesce("best", "plans"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                number, length = np.asarray(row.plans[0]), np.asarray(row.length, np.int64)
                order = np.argsort(number, kind="stable")
                filled = np.bincount(number, length).astype(np.int64)
                before = np.cumsum(length[order]) - length[order]
                offset = np.empty(len(length), np.int64)
                offset[order] = before - (np.cumsum(filled) - filled)[number[order]]
                yield pd.DataFrame({
                    "item": row.item, "length": length, "sequence_id": (row.block * 2 + evolving) * 4 * FIRST_BLOCK + number,
                    "offset": offset, "settled": (filled[number] == capacity) & (np.bincount(number)[number] <= 2),
                })

    return planned.select("block", "item", "length", "plans").mapInPandas(
        place, "item long, length long, sequence_id long, offset long, settled boolean"
    )


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Append sequence_id and offset to each piece, with `length` from 1 to `capacity`.

    Pieces of a sequence follow one another without gaps from offset 0. Repeated rows are packed
    each for itself; columns already named sequence_id or offset are replaced. An empty table
    stays empty.
    """
    kept = F.struct(*pieces.drop("sequence_id", "offset").columns).alias("row")
    numbered = written(pieces.select(kept, "length", F.monotonically_increasing_id().alias("item")), "packing-pieces")
    small = numbered.filter(F.col("length") < capacity).select("item", "length")
    first = written(_pack_blocks(small, capacity, FIRST_BLOCK, evolving=False), "packing-first")
    second = _pack_blocks(first.filter(~F.col("settled")).select("item", "length"), capacity, EVOLVED_BLOCK, evolving=True)
    placed = first.filter("settled").unionByName(second).select("item", "sequence_id", "offset")
    full = numbered.filter(F.col("length") >= capacity).select("row.*", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.unionByName(numbered.filter(F.col("length") < capacity).join(placed, "item").select("row.*", "sequence_id", "offset"))
