"""Repair conversations so that user and assistant take turns.

A conversation may open with a system row; after it, pairs of user and
assistant rows must follow. The cheapest edits that bring this about are a path
through a graph: its nodes are the gaps between rows together with the role
written last, its arcs the edits. Costs are summed up from the end, then the
arcs on cheapest paths are ranked by their next 1, 2, 4, ... edits, and of
equally cheap paths the first in the alphabet is followed.

Edits are Delete (cost 4), Insert an empty row (3), Keep (0) and Rerole to user
or assistant (3). Blank rows and repeated ones must go. A row that ends without
``.``, ``!`` or ``?`` costs 3 more unless it is deleted.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.texts import blocks, map_arrow

SPACES = " \t\n\x0b\x0c\r"
EDITS = "DIKR"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: What is written so far: nothing, a system row only, a user row last, an assistant row last.
#: For each, what an inserted or reroled row leads to, and what a kept row leads to by its role's first letter.
ADDED = (2, 2, 3, 2)
KEPT = ({1: 1, 2: 2}, {2: 2}, {3: 3}, {2: 2})
ROLES = ("", "system", "user", "assistant")
#: Behind the last row: the inserts that complete the last pair, and their costs.
CLOSING = ("", "II", "I", "")
CLOSING_COSTS = tuple(INSERT * len(x) for x in CLOSING)
#: A row's kind: 0-3 for another first letter, s, u, a; 4 more if truncated; 8 for a row that must go.
CUT, GONE = 4, 8
ROWS_AT_ONCE = 4096
NEVER = 1 << 60


def costs_to_end(kinds: bytes, behind: tuple[int, ...]) -> list[tuple[int, ...]]:
    """For the gap before each row and the one behind the last, the least cost from there on, by what is written so far."""
    out = [behind]
    for kind in reversed(kinds):
        on = out[-1]
        extra = TRUNCATED if kind & CUT else 0
        best = []
        for s in range(4):
            cost = DELETE + on[s]
            if not kind & GONE:
                to = KEPT[s].get(kind & 3)
                cost = min(cost, REROLE + extra + on[ADDED[s]], NEVER if to is None else extra + on[to])
            best.append(cost)
        user, assistant = min(best[2], INSERT + best[3]), min(best[3], INSERT + best[2])
        out.append((min(best[0], INSERT + user), min(best[1], INSERT + user), user, assistant))
    return out[::-1]


def least_path(kinds: bytes, behind: tuple[int, ...], start: int) -> tuple[str, int]:
    """The first in the alphabet of the cheapest edits of some rows, and what is written last after them."""
    costs = costs_to_end(kinds, behind)
    # Arc (gap, written, edit) has number 16 * gap + 4 * written + edit; behind the rows, arcs lead to themselves.
    end = 16 * len(kinds)
    target = np.full(end + 16, -1, np.int64)
    for at, kind in enumerate(kinds):
        here, on = costs[at], costs[at + 1]
        extra = TRUNCATED if kind & CUT else 0
        for s in range(4):
            arc, added = 16 * at + 4 * s, ADDED[s]
            if here[s] == DELETE + on[s]:
                target[arc] = 16 * (at + 1) + 4 * s
            if here[s] == INSERT + here[added]:
                target[arc + 1] = 16 * at + 4 * added
            if not kind & GONE:
                to = KEPT[s].get(kind & 3)
                if to is not None and here[s] == extra + on[to]:
                    target[arc + 2] = 16 * (at + 1) + 4 * to
                if here[s] == REROLE + extra + on[added]:
                    target[arc + 3] = 16 * (at + 1) + 4 * added
    target[end::4] = np.arange(end, end + 16, 4)
    # Ranks by one edit; arcs that are on no cheapest path come last.
    rank = np.where(target >= 0, np.arange(end + 16) % 4 + 1, 9)
    rank[end:] = np.where(target[end:] >= 0, 0, 9)
    # Each arc goes on with the first arc, by edit, of the node it leads to. No two arcs of a node share an edit.
    least = np.arange(0, end + 16, 4) + rank.reshape(-1, 4).argmin(axis=1)
    jump = np.where(target >= 0, least[target // 4], np.arange(end + 16))
    starts = np.flatnonzero(target[4 * start:4 * start + 4] >= 0) + 4 * start
    jumps = [jump]
    while (jump[starts] < end).any():
        _, rank = np.unique(rank * np.int64(end + 17) + rank[jump], return_inverse=True)
        jump = jump[jump]
        jumps.append(jump)
    path = starts[[rank[starts].argmin()]]
    for jump in jumps:
        path = np.concatenate([path, jump[path]])
    return "".join(EDITS[arc % 4] for arc in path[path < end].tolist()), int(path[-1] - end) // 4


@lru_cache(maxsize=1 << 16)
def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, given its rows' kinds.

    Long conversations are worked through in pieces: first the costs from the
    end, of which one set for each piece is kept, then the paths from the start.
    """
    behind = [CLOSING_COSTS]
    cuts = range(0, len(kinds), ROWS_AT_ONCE)
    for at in reversed(cuts):
        behind.append(costs_to_end(kinds[at:at + ROWS_AT_ONCE], behind[-1])[0])
    edits, written = [], 0
    for at, costs in zip(cuts, reversed(behind[:-1])):
        path, written = least_path(kinds[at:at + ROWS_AT_ONCE], costs, written)
        edits.append(path)
    return behind[-1][0], "".join(edits) + CLOSING[written]


def marked_rows(rows: DataFrame) -> DataFrame:
    """The rows with nulls as one space, and the checksum that orders rows of one turn and role."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))


def audit_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``rows`` has conv_id, turn (a number), role and text; other columns don't
    matter. Rows go by turn, nulls first, and those of one turn by role and a
    checksum of the text. A null role or text counts as one space. Returns for each conv_id:

    - gaps: turns missing between the first and the last one,
    - blank, duplicate, truncated: rows by their first fault (no visible character, role and text
      seen earlier, no full stop, exclamation or question mark at the end),
    - illegal: neighbours that are not system-user, user-assistant or assistant-user by first letter,
    - cost and audit: the cheapest edits by first letter, first in the alphabet among equals.

    Only one byte of each row is held at a time, as much as the audit itself takes.
    """
    slim = marked_rows(rows)
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    slim = slim.select("conv_id", "turn", "role", "digest", (last == "").alias("blank"), F.when(F.col("role") == "", 0).otherwise(initial).alias("initial"),
                       (~last.isin("", ".", "!", "?")).alias("truncated")).repartition("conv_id")
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    slim = slim.withColumn("copy", ~F.col("blank") & (copies > 1)).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")
    fault = F.when(F.col("blank"), 1).when(F.col("copy"), 2).when(F.col("truncated"), 3).otherwise(0)
    slim = slim.select("conv_id", "turn", F.col("initial").cast("byte").alias("initial"), fault.cast("byte").alias("fault"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([rows.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in counts], T.StructField("audit", T.StringType())])
    arrow = to_arrow_schema(schema)

    def summary(conv, turns, kinds, faults):
        first, last, n_turns = turns
        n_fault = [faults.count(k) for k in (1, 2, 3)]
        roles = bytes(k & 3 for k in kinds)
        legal = sum(roles.count(pair) for pair in (b"\1\2", b"\2\3", b"\3\2"))
        gaps = last - first + 1 - n_turns if n_turns else 0
        return conv, gaps, *n_fault, max(len(roles) - 1, 0) - legal, *cheapest_edits(bytes(kinds))

    def run(batches):
        state = None
        for batch in batches:
            done = []
            for conv, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != state[0]:
                    if state:
                        done.append(summary(*state))
                    state = [conv, (turn, turn, 0), bytearray(), bytearray()]
                first, last, n_turns = state[1]
                if turn is not None and (last is None or turn != last or not n_turns):
                    state[1] = (turn if first is None else first, turn, n_turns + 1)
                state[2].append(initial + (GONE if fault in (1, 2) else CUT if fault == 3 else 0))
                state[3].append(fault)
            yield table(done)
        yield table([summary(*state)] if state else [])

    def table(found):
        columns = zip(*found) if found else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return map_arrow(slim, run, schema)


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits of their audits.

    Returns conv_id, position (from 1), role, text and edit (``K`` kept, ``R``
    role changed, ``I`` inserted, without text). Rows of a conversation come one
    after the other, in one partition. ``audits`` is what
    :func:`audit_conversations` says of the same rows.
    """
    plans = audits.select("conv_id", F.lit(False).alias("is_row"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    both = plans.unionByName(marked_rows(rows).withColumn("is_row", F.lit(True))).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", "is_row", F.col("turn").asc_nulls_first(), "role", "digest").select("conv_id", "is_row", "role", "text")
    schema = T.StructType([rows.schema["conv_id"], T.StructField("position", T.LongType()), T.StructField("role", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("edit", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        audit, at, position, written = "", 0, 0, 0
        for batch in batches:
            for block in blocks([batch]):
                out = []
                for conv, is_row, role, text in zip(*(c.to_pylist() for c in block.columns)):
                    if not is_row:
                        audit, at, position, written = text, 0, 0, 0
                    edit = "D"
                    if is_row:
                        edit, at = audit[at], at + 1
                    if edit != "D":
                        written = KEPT[written][("s", "u", "a").index(role[0]) + 1] if edit == "K" else ADDED[written]
                        position += 1
                        out.append((conv, position, role if edit == "K" else ROLES[written], text, edit))
                    while audit[at:at + 1] == "I":
                        at, position, written = at + 1, position + 1, ADDED[written]
                        out.append((conv, position, ROLES[written], "", "I"))
                columns = zip(*out) if out else [[]] * len(arrow)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return map_arrow(both, run, schema)
