"""Repair of broken conversations by the cheapest edits, with Four-Russians block tables.

A conversation is well formed if it is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Blank and repeated turns have to go; other turns are kept,
given another speaker or removed, and empty turns fill gaps, each at a price.

What the turns from some place on cost depends only on what the turns before ended with, so
it is a vector of four costs. Less its smallest cost, such a vector takes very few values, and
so do turns once reduced to a symbol. `BlockTables` therefore holds, for every vector and every
block of four symbols, the vector before the block and what was added. Conversations are
priced from the last block to the first by lookup. To name the edits, blocks are expanded turn
by turn, and at each turn the first of the cheapest edits in alphabetical order is taken.

Turns are put in order by a range partitioning, so a conversation holding a third of all turns
is sorted by many tasks. Only its symbols, one byte a turn, then meet in one task; texts don't.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.llm.corpus import written

KEEP, RENAME, REMOVE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, RENAME: 2, REMOVE: 3, INSERT: 2}
CUT_SHORT = 1                                  # added for a turn that stays without an end
SPEAKERS = "sua"                               # initials; any other speaker has no place
FAULTS = ("none", "truncated", "blank", "duplicate")
BLOCK = 4                                      # symbols looked up at a time
TURNS_IN_A_TASK = 20_000
SEGMENT_BITS = 12                              # turns grouped while their order is kept
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"},
        "user": {"a": "assistant"}, "assistant": {"u": "user"}}
STATES = list(NEXT)
COMPLETE = ("start", "assistant")
ADDED = {"user": "u", "assistant": "a"}        # turns that may be inserted or renamed to

# A turn's symbol: its speaker (none of the known ones: 3) and its fault.
SYMBOLS = [(speaker, fault) for speaker in (*SPEAKERS, "") for fault in FAULTS]


def _moves(state: str, symbol: tuple[str, str]):
    """Edits a turn allows after `state`: the edit, its price and the state it leads to."""
    speaker, fault = symbol
    yield REMOVE, PRICES[REMOVE], state
    if fault in ("blank", "duplicate"):
        return
    extra = CUT_SHORT if fault == "truncated" else 0
    if speaker in NEXT[state]:
        yield KEEP, PRICES[KEEP] + extra, NEXT[state][speaker]
    for after in NEXT[state].values():
        if after in ADDED:
            yield RENAME, PRICES[RENAME] + extra, after


def _insertions(state: str):
    for after in NEXT[state].values():
        if after in ADDED:
            yield INSERT, PRICES[INSERT], after


def _with_insertions(costs: dict[str, int]) -> tuple[int, ...]:
    """Costs from each state on when turns may be inserted first."""
    costs = dict(costs)
    for _ in STATES:
        for state in STATES:
            costs[state] = min([costs[state], *(price + costs[after] for _, price, after in _insertions(state))])
    return tuple(costs[state] for state in STATES)


class BlockTables:
    """Normalised cost vectors, and how each changes over every symbol and block of symbols."""

    def __init__(self):
        far = 10 ** 6
        end = _with_insertions({s: 0 if s in COMPLETE else far for s in STATES})
        self.vectors, before = [end], []
        for vector in self.vectors:  # grows while new vectors turn up
            own = dict(zip(STATES, vector))
            row = []
            for symbol in SYMBOLS:
                costs = _with_insertions({s: min(price + own[after] for _, price, after in _moves(s, symbol))
                                          for s in STATES})
                low = min(costs)
                costs = tuple(c - low for c in costs)
                if costs not in self.vectors:
                    self.vectors.append(costs)
                row.append((self.vectors.index(costs), low))
            before.append(row)
        one, one_added = np.moveaxis(np.array(before), 2, 0)
        block, added = one, one_added
        for _ in range(BLOCK - 1):
            # One more symbol in front of blocks already known.
            added = (added[:, None] + one_added[block].transpose(0, 2, 1)).reshape(len(before), -1)
            block = one[block].transpose(0, 2, 1).reshape(len(before), -1)
        self.one, self.one_added, self.block, self.added = (
            table.tolist() for table in (one, one_added, block, added))
        self.steps = {(v, x, s): self._step(v, x, s) for v, x, s in
                      product(range(len(before)), range(len(SYMBOLS)), STATES)}

    def _step(self, after: int, symbol: int, state: str) -> list[tuple[str, str]]:
        """Edits up to and with one turn, first in alphabetical order, each with the state after it."""
        left = dict(zip(STATES, self.vectors[after]))
        low = self.one_added[after][symbol]
        here = dict(zip(STATES, (c + low for c in self.vectors[self.one[after][symbol]])))
        edits = []
        while True:
            choices = [(edit, to) for edit, price, to in _moves(state, SYMBOLS[symbol])
                       if price + left[to] == here[state]]
            choices += [(edit, to) for edit, price, to in _insertions(state) if price + here[to] == here[state]]
            edit, state = min(choices)
            edits.append((edit, state))
            if edit != INSERT:
                return edits

    def cheapest(self, symbols: str) -> tuple[int, list[list[tuple[str, str]]]]:
        """The least total price, and for each turn the edits up to and with it.

        `symbols` has a hexadecimal digit for each turn. One more entry stands at the end for
        what is inserted after the last turn. Every edit comes with the state it leads to.
        """
        blocks = [symbols[i:i + BLOCK] for i in range(0, len(symbols), BLOCK)]
        vector, total, ends = 0, 0, []
        for block in reversed(blocks):
            ends.append(vector)
            if len(block) == BLOCK:
                number = int(block, 16)
                total += self.added[vector][number]
                vector = self.block[vector][number]
            else:
                for symbol in reversed(block):
                    total += self.one_added[vector][int(symbol, 16)]
                    vector = self.one[vector][int(symbol, 16)]
        total += self.vectors[vector][0]
        state, trace = STATES[0], []
        for block, vector in zip(blocks, reversed(ends)):
            own = [(int(block[-1], 16), vector)]
            for symbol in block[-2::-1]:
                own.append((int(symbol, 16), self.one[own[-1][1]][own[-1][0]]))
            for symbol, after in reversed(own):
                trace.append(self.steps[after, symbol, state])
                state = trace[-1][-1][1]
        last = []
        while state not in COMPLETE:
            last += [(edit, state := after) for edit, _, after in _insertions(state)]
        return total, [*trace, last]


@cache
def tables() -> BlockTables:
    """The tables, made once in every Python worker."""
    return BlockTables()


WHITE_SPACE = " \t\n\x0b\f\r"


def _in_order(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns in their conversations' order, with `place` rising along it.

    Turns of one number are ordered by speaker and text.
    """
    spoken = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(" "))
    rows = turns.select(F.col(f"`{conv_col}`").cast("long").alias("conv_id"),
                        F.col(f"`{turn_col}`").cast("long").alias("turn"),
                        spoken(role_col).alias("role"), spoken(text_col).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    return written(rows.where("conv_id is not null").repartitionByRange(*order)
                   .sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "turn-repair")


def _symbols(ordered: DataFrame) -> DataFrame:
    """One row per conversation: its turns' symbols as hexadecimal digits, in bounded segments."""
    content = F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    spoken = F.rtrim("text", F.lit(WHITE_SPACE))
    marked = ordered.select(
        "conv_id", "place", content.alias("content"), (spoken == "").alias("blank"),
        (~F.right(spoken, F.lit(1)).isin(*".!?")).alias("truncated"),
        F.coalesce(*[F.when(F.left("role", F.lit(1)) == initial, i) for i, initial in enumerate(SPEAKERS)],
                   F.lit(len(SPEAKERS))).alias("speaker"))
    first = (marked.groupBy("conv_id", "content").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    fault = (F.when(F.col("blank"), FAULTS.index("blank"))
             .when(F.col("place") > F.col("first"), FAULTS.index("duplicate"))
             .when(F.col("truncated"), FAULTS.index("truncated")).otherwise(0))
    digit = F.lower(F.hex(F.col("speaker") * len(FAULTS) + fault))
    segments = (marked.join(first, ["conv_id", "content"], "left")
                .select("conv_id", "place", digit.alias("symbol"))
                .groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment"))
                .agg(F.sort_array(F.collect_list(F.struct("place", "symbol"))).alias("own"))
                .select("conv_id", F.expr("own[0].place").alias("first"),
                        F.array_join("own.symbol", "").alias("symbols")))
    return segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "symbols"))).alias("segments"))


_STEP = pa.struct([("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_EDITED = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("steps", pa.list_(_STEP)),
                     *((name, pa.int64()) for name in _COUNTS)])


def _edited(conv_id: int, segments: list[dict]):
    """A conversation's cheapest edits, a row for each segment; the first one has the counts."""
    symbols = "".join(part["symbols"] for part in segments)
    turns = [SYMBOLS[int(symbol, 16)] for symbol in symbols]
    found = Counter(fault for _, fault in turns)
    counts = {name: found[name] for name in FAULTS[1:]}
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns))
    counts["cost"], trace = tables().cheapest(symbols)
    at = 0
    for nth, part in enumerate(segments):
        upto = at + len(part["symbols"])
        steps = [(part["first"] + i if edit != INSERT else None, edit, None if edit == KEEP else role)
                 for i, edits in enumerate(trace[at:upto]) for edit, role in edits]
        if upto == len(symbols):
            steps += [(None, edit, role) for edit, role in trace[-1]]
        yield {"conv_id": conv_id, "segment": nth,
               "steps": [dict(zip(_STEP.names, step)) for step in steps], **counts}
        counts, at = dict.fromkeys(_COUNTS, 0), upto


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations and repair them at the least price.

    Turns are taken by number, null numbers first, ties by speaker and text; a null speaker or
    text counts as one space. A turn is blank (only white space), else a duplicate (same speaker
    and text as an earlier turn of its conversation), else truncated (its last character is none
    of . ! ?), else sound. Speakers are told by their first letter.

    Returns two tables. The report has one row per conversation: conv_id; gaps (missing turn
    numbers between the smallest and the largest); blank, duplicate, truncated and illegal
    (neighbours that may not follow each other), as found; cost, the total price; and audit, the
    edits' letters in order, alphabetically first among equally cheap ones. The turns are the
    repaired conversations: conv_id, segment and nth (their order), role and text. Turns without
    a conversation id are left out.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(_edited(**row)), _EDITED)

    ordered = _in_order(turns, conv_col, turn_col, role_col, text_col)
    counts = "".join(f", {name} long" for name in _COUNTS)
    # Symbols are so small that Spark would give them all to one task.
    symbols = _symbols(ordered).repartition(1 + ordered.count() // TURNS_IN_A_TASK)
    edited = written(symbols.mapInArrow(
        edit, f"conv_id long, segment long, steps array<struct<place: long, edit: string, role: string>>{counts}"),
        "turn-repair")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    letters = F.struct("segment", F.array_join("steps.edit", "").alias("letters"))
    report = (edited.groupBy("conv_id")
              .agg(*[F.sum(name).alias(name) for name in _COUNTS],
                   F.array_join(F.sort_array(F.collect_list(letters))["letters"], "").alias("audit"))
              .join(ordered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps")), "conv_id")
              .select("conv_id", "gaps", *_COUNTS, "audit"))
    steps = (edited.select("conv_id", "segment", F.posexplode("steps").alias("nth", "step"))
             .select("conv_id", "segment", "nth", "step.*").where(F.col("edit") != REMOVE))
    own = ordered.select("place", F.col("role").alias("own_role"), "text")
    repaired = steps.join(own, "place", "left").select(
        "conv_id", "segment", "nth", F.coalesce("role", "own_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired
