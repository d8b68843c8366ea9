"""Repairing the structure of conversations: the cheapest edits that make roles alternate and leave no broken turn.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn. All
turns of a conversation pass through one task in order, twice, and only a few numbers are kept between them, however
long the conversation. From its end to its start, each turn gets four letters, the best edit for each way in which the
turns before it may end. From start to end, the letters are followed. Between the two passes Spark sorts the turns, and
spills them with their letters if they don't fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r "
#: Edits: a turn is deleted, kept or given another role, or an empty turn is inserted before it.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added for a truncated turn that stays.
TRUNCATED = 5

#: What stands at the end of the turns so far: nothing, a system turn, a user's or an assistant's. For each, the role that
#: has to follow and what then stands at the end.
FOLLOWING = ("user", "user", "assistant", "user")
AFTER = (2, 2, 3, 2)
#: Costs of ending there: a user's turn needs an answer.
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

TURNS = "conv_id {id}, place long, turn long, edit string, cost long, fault string, given_role string, role string, text string"
REPORT = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, sha256 string"


def best_edits(kind: str, later: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Costs from a turn on, less their smallest, and the first edit of the cheapest way, for each end of the turns before.

    `kind` is the first letter of the turn's role and that of its fault; `later` holds the costs from the next turn on. Of
    equally cheap edits the first in the alphabet is taken, so that the edits of the whole conversation are, too.
    """
    role, fault = kind
    ways = []
    for end in range(4):
        ways.append({DELETE: COSTS[DELETE] + later[end]})
        if fault not in "bd":
            extra = TRUNCATED * (fault == "t")
            ways[end][REROLE] = COSTS[REROLE] + extra + later[AFTER[end]]
            if role == FOLLOWING[end][0]:
                ways[end][KEEP] = extra + later[AFTER[end]]
            elif role == "s" and end == 0:
                ways[end][KEEP] = extra + later[1]
    costs = [min(way.values()) for way in ways]
    for _ in range(2):  # two inserted turns lead from any end to any other that they can reach
        costs = [min(cost, COSTS[INSERT] + costs[AFTER[end]]) for end, cost in enumerate(costs)]
    for end, way in enumerate(ways):
        way[INSERT] = COSTS[INSERT] + costs[AFTER[end]]
    edits = "".join(min(edit for edit, cost in way.items() if cost == costs[end]) for end, way in enumerate(ways))
    return tuple(cost - min(costs) for cost in costs), edits


def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the edits to turns that come last turn first."""
    known, before, later = {}, object(), AT_END
    for batch in batches:
        edits = []
        for conversation, kind in zip(batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist()):
            if conversation != before:
                before, later = conversation, AT_END
            if (kind, later) not in known:
                known[kind, later] = best_edits(kind, later)
            later, best = known[kind, later]
            edits.append(best)
        yield batch.append_column("edits", pa.array(edits, pa.string()))


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Makes the planned edits on turns that come in order."""
    end, place, before = 0, 0, None
    names = ("conv_id", "place", "source", "edit", "cost", "role")

    def add(rows: list, conversation, edit: str, source: int | None = None, cost: int = 0, role: str | None = None) -> None:
        nonlocal end, place
        place += 1
        if edit in (INSERT, REROLE):
            role, end = FOLLOWING[end], AFTER[end]
        elif edit == KEEP:
            end = 1 if role.startswith("s") else AFTER[end]
        rows.append((conversation, place, source, edit, COSTS[edit] + cost, role))

    def finish(rows: list) -> None:
        nonlocal end, place
        while end in (1, 2):
            add(rows, before[0], INSERT)
        end = place = 0

    def made(rows: list, batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(names, zip(*rows)))
        source = pa.array(columns["source"], pa.int64())
        taken = {name: batch.column(name).take(source) for name in ("turn", "fault", "given_role", "text")}
        arrays = [
            pa.array(columns["conv_id"], batch.schema.field("conv_id").type), pa.array(columns["place"], pa.int64()), taken["turn"], pa.array(columns["edit"]),
            pa.array(columns["cost"], pa.int64()), taken["fault"], taken["given_role"], pa.array(columns["role"], pa.string()), taken["text"].fill_null(""),
        ]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", "place", "turn", "edit", "cost", "fault", "given_role", "role", "text"])

    batch = None
    for batch in batches:
        rows: list = []
        turns = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "fault", "given_role")))
        for at, (conversation, edits, fault, role) in enumerate(turns):
            if before is not None and before[0] != conversation:
                finish(rows)
            before = (conversation,)
            while edits[end] == INSERT:
                add(rows, conversation, INSERT)
            edit = edits[end]
            add(rows, conversation, edit, at, TRUNCATED * (fault == "truncated" and edit != DELETE), role)
        if rows:
            yield made(rows, batch)
    rows = []
    if before is not None:
        finish(rows)
    if rows:
        yield made(rows, batch)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that the repair makes of it, and the turns that it inserts.

    `turns` has conv_id, turn, role and text. Turns are taken in the order of `turn`, nulls first, then of role and text.
    A turn is blank, else a duplicate of an earlier turn of the conversation (same role and text), else truncated if its
    last character other than white space is none of .!? or it has no fault. Blank turns and duplicates are deleted. Roles
    count by their first letter. Deleting a turn costs 2, another role 1, an inserted empty turn 5, and a truncated turn
    that stays 5; of equally cheap repairs the one whose edits come first in the alphabet is made.

    Returns conv_id, place (from 1), turn, edit (D, I, K or R), cost, fault, given_role, role and text; deleted turns keep
    their role. A null text is blank; a null role is none of the three. Rows without conv_id form one conversation. An
    empty table gives an empty table.
    """
    given = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("given_role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = given.repartition("conv_id")
    # the window needs no other shuffle: equal turns of a conversation are in the same partition
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "given_role", "text").orderBy("turn")))
    solid = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(solid == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    role = F.left("given_role", F.lit(1))
    kind = F.concat(F.when(role.isin("s", "u", "a"), role).otherwise("-"), F.coalesce(F.left(fault, F.lit(1)), F.lit("-")))
    rows = rows.withColumn("fault", fault).withColumn("kind", kind)
    order = ("turn", "given_role", "text", "copy")
    last_first = rows.sortWithinPartitions("conv_id", *[F.desc(c) for c in order])
    kind_of_id = turns.schema["conv_id"].dataType.simpleString()
    planned = last_first.mapInArrow(plan, f"conv_id {kind_of_id}, turn long, given_role string, text string, copy int, fault string, kind string, edits string")
    return planned.sortWithinPartitions("conv_id", *order).mapInArrow(follow, TURNS.format(id=kind_of_id))


def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up turns that come conversation by conversation and in order."""
    names = [column.split()[0] for column in REPORT.split(", ")]
    before, sums, edits, first, last, seen, role, text = None, {}, bytearray(), None, None, 0, None, None

    def summed() -> list:
        gaps = 0 if first is None else last - first + 1 - seen
        return [before[0], gaps, *(sums[c] for c in names[2:7]), edits.decode(), text.hexdigest()]

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if before is None or before[0] != row["conv_id"]:
                if before is not None:
                    done.append(summed())
                before, sums, edits = (row["conv_id"],), dict.fromkeys(names, 0), bytearray()
                first = last = role = None
                seen, text, kept = 0, hashlib.sha256(), False
            edits += row["edit"].encode()
            sums["cost"] += row["cost"]
            if row["edit"] != INSERT:
                if row["fault"]:
                    sums[row["fault"]] += 1
                sums["illegal"] += role is not None and role + row["given_role"][:1] not in ("su", "ua", "au")
                role = row["given_role"][:1]
                if row["turn"] is not None and row["turn"] != last:
                    first, last, seen = row["turn"] if first is None else first, row["turn"], seen + 1
            if row["edit"] != DELETE:
                text.update(f"{chr(10) * kept}{row['role']}:{row['text']}".encode())
                kept = True
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, batch.schema.field("conv_id").type) for i, c in enumerate(zip(*done))], names)
    if before is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) if i else pa.array([c], batch.schema.field("conv_id").type) for i, c in enumerate(summed())], names)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, the edits of its repair, and a digest of the repaired text.

    Takes the same table as `repaired_turns` and returns conv_id, gaps (missing numbers between its first and last turn),
    blank, duplicate and truncated (turns by fault), illegal (neighbours whose roles can't follow each other), cost, edits
    (a letter each) and sha256, over the lines "role:text" of the repaired conversation.
    """
    return repaired_turns(turns).mapInArrow(report, REPORT.format(id=turns.schema["conv_id"].dataType.simpleString()))
