"""Repair the turn structure of conversations with the fewest edits, and say what was done to each turn.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Its rows, in order of ``turn``, are
kept (``K``), given the other role (``R``, cost 1) or deleted (``D``, cost 2),
and empty turns are inserted (``I``, cost 5).  Blank turns and repeats of an
earlier turn must go; a truncated turn that stays costs 5.

The cheapest edits come from dynamic programming over four states: nothing yet,
after a system, a user, an assistant turn.  Only a few vectors of remaining
costs exist, so a step is a table lookup.  The letters that leave a node all
differ, so the least letter among the optimal ones starts the least string.
These arcs are doubled: after each round a node knows the node 2, 4, 8, ...
letters on and how many letters remain from it, which ranks the nodes of the
chosen path.  All short conversations of a batch are ranked at once, a long
one in pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.llm.tables import stored

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Role initials, and the state after a turn of that role in each state (None: not allowed there).
INITIALS = "sua"
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: State after the only turn that can be inserted or given a new role in each state.
WANTED = (2, 2, 3, 2)
ROLES = ("user", "user", "assistant", "user")
#: A row's code is 4 * place of its role's initial (3: another role) + its first fault.
FINE, CUT_OFF, BLANK, REPEATED = range(4)
PIECE = 1 << 16

SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


class Costs:
    """Cells of the cost table, made when first met: remaining costs of the four states and each state's least optimal arc."""

    def __init__(self) -> None:
        self.vectors: list[tuple[int, ...]] = []
        self.cells: dict[tuple, int] = {}
        self.letters: list[list[int]] = []
        self.targets: list[list[int]] = []
        self.steps: list[dict[int, int]] = []
        self.end = self._cell([{"": (0, 0)}, {}, {}, {"": (0, 3)}])

    def before(self, cell: int, code: int) -> int:
        """The cell of a row with this code that is followed by ``cell``."""
        found = self.steps[cell].get(code)
        if found is None:
            found = self.steps[cell][code] = self._cell([self._arcs(self.vectors[cell], state, code) for state in range(4)])
        return found

    def _arcs(self, after: tuple[int, ...], state: int, code: int) -> dict[str, tuple[int, int]]:
        initial, fault = INITIALS[code // 4 :][:1], code % 4
        arcs = {"D": (DELETE + after[state], state)}
        if fault < BLANK:
            extra = TRUNCATED if fault == CUT_OFF else 0
            kept = AFTER[initial][state] if initial else None
            if kept is not None:
                arcs["K"] = extra + after[kept], kept
            arcs["R"] = REROLE + extra + after[WANTED[state]], WANTED[state]
        return arcs

    def _cell(self, arcs: list[dict[str, tuple[int, int]]]) -> int:
        costs = [min((c for c, _ in a.values()), default=99) for a in arcs]
        for _ in range(3):
            costs = [min(c, INSERT + costs[WANTED[s]]) for s, c in enumerate(costs)]
        least = []
        for state, options in enumerate(arcs):
            options = options | {"I": (INSERT + costs[WANTED[state]], WANTED[state])}
            least.append(min((letter, to) for letter, (cost, to) in options.items() if cost == costs[state]))
        vector = tuple(c - min(costs) for c in costs)
        key = vector, tuple(least)
        if key not in self.cells:
            self.cells[key] = len(self.vectors)
            self.vectors.append(vector)
            self.letters.append([ord(letter) if letter else 0 for letter, _ in least])
            self.targets.append([to for _, to in least])
            self.steps.append({})
        return self.cells[key]


def _paths(costs: Costs, cells: np.ndarray, starts: np.ndarray, more_follow: bool = False) -> tuple[np.ndarray, np.ndarray, int]:
    """Letters of the least paths from the nodes ``starts``, the path of each letter, and the node where the last path ends.

    ``cells`` has one cell for each row and one after the last row of each conversation.  With ``more_follow`` the
    conversation goes on behind the last cell, and its path stops there.
    """
    letters = np.array(costs.letters, np.uint8)[cells].reshape(-1)
    nodes = np.arange(len(letters))
    stops = letters == 0
    stops[-4:] |= more_follow
    following = np.minimum(nodes // 4 + (letters != ord("I")), len(cells) - 1)
    jumps = [np.where(stops, nodes, 4 * following + np.array(costs.targets, np.int64)[cells].reshape(-1))]
    left = (~stops).astype(np.int64)
    while not stops[jumps[-1][starts]].all():
        left = left + left[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    on_path = np.zeros(len(nodes), bool)
    on_path[starts] = True
    for jump in reversed(jumps):
        on_path[jump[np.flatnonzero(on_path)]] = True
    path = np.flatnonzero(on_path & ~stops)
    owner = np.searchsorted(starts // 4, path // 4, "right") - 1
    order = np.lexsort((-left[path], owner))
    return letters[path[order]], owner[order], int(jumps[-1][starts[-1]])


def least_edits(codes: np.ndarray, first: np.ndarray, costs: Costs) -> list[bytes]:
    """The cheapest edits of each conversation as letters, the least string among equals; ``first`` has the first row of each."""
    ends = np.append(first[1:], len(codes))
    cells = np.zeros(len(codes) + len(first), np.int32)
    values = codes.astype(np.uint8).tobytes()
    for i, (a, b) in enumerate(zip(first.tolist(), ends.tolist())):
        cells[b + i] = cell = costs.end
        for k in range(b - 1, a - 1, -1):
            cells[k + i] = cell = costs.before(cell, values[k])
    heads = first + np.arange(len(first))
    if (ends - first <= PIECE).all():
        letters, owner, _ = _paths(costs, cells, 4 * heads)
        return [part.tobytes() for part in np.split(letters, np.searchsorted(owner, np.arange(1, len(first))))]
    found = []
    for head, end in zip(heads.tolist(), (ends + np.arange(len(first))).tolist()):
        state, parts = 0, []
        for a in range(head, max(end, head + 1), PIECE):
            b = min(a + PIECE, end)
            letters, _, node = _paths(costs, cells[a : b + 1], np.array([state]), more_follow=b < end)
            parts.append(letters.tobytes())
            state = node % 4
        found.append(b"".join(parts))
    return found


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list, np.ndarray]]:
    """Tables of whole conversations from rows sorted by their first column, with the id and the first row of each."""
    held, ids, first, rows, previous = [], [], [], 0, object()
    for batch in batches:
        keys = batch.column(0).to_pylist()
        new = [i for i, key in enumerate(keys) if key != (keys[i - 1] if i else previous)]
        if new:
            cut = new[-1]
            held.append(batch.slice(0, cut))
            ids += [keys[i] for i in new[:-1]]
            first += [rows + i for i in new[:-1]]
            if ids:
                yield pa.Table.from_batches(held), ids, np.array(first)
            held, ids, first, rows = [], [keys[cut]], [0], -cut
            batch = batch.slice(cut)
        held.append(batch)
        rows += len(keys)
        previous = keys[-1] if keys else previous
    if ids:
        yield pa.Table.from_batches(held), ids, np.array(first)


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns used, with an order of turns that is the same in every pass; null roles and texts become one space."""
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    return rows.withColumn("head", F.substring("text", 1, 32)).withColumn("digest", F.unhex(digest))


def summarize_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` (null is one too): its faults and its cheapest edits.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    ``blank``, ``duplicate`` and ``truncated`` the rows by their first fault,
    ``illegal`` the neighbours that do not follow each other in a well-formed
    conversation.  ``cost`` and ``audit`` are those of the cheapest repair.
    Rows of one turn are ordered by role and text; null turns come first.  An
    empty table gives no rows.  Other columns are ignored.
    """
    visible = F.rtrim(F.col("text"), F.lit(WHITE))
    initial = F.coalesce(*[F.when(F.left("role", F.lit(1)) == r, i) for i, r in enumerate(INITIALS)], F.lit(3))
    judged = _turns(conversations).select(
        "conv_id", "turn", "role", "head", "digest", initial.alias("initial"),
        F.when(visible == "", BLANK).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(FINE).alias("fault"),
    )
    earliest = Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())
    coded = judged.withColumn("copy", F.row_number().over(earliest)).withColumn(
        "code", 4 * F.col("initial") + F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), REPEATED).otherwise(F.col("fault"))
    )
    ordered = coded.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "head", "digest", "copy"
    )
    schema = T.StructType().add("conv_id", conversations.schema["conv_id"].dataType)
    for name in SUMMARY:
        schema = schema.add(name, "string" if name == "audit" else "long")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = Costs()
        for table, ids, first in _whole(batches):
            codes = table.column("code").to_numpy().astype(np.int64)
            turns = table.column("turn")
            known = ~turns.is_null().to_numpy()
            turns = turns.fill_null(0).to_numpy()
            rows = len(codes)
            opening = np.zeros(rows, bool)
            opening[first] = True
            new_turn = known & (opening | (np.roll(turns, 1) != turns) | ~np.roll(known, 1))
            last = np.append(first[1:], rows) - 1
            nulls = np.add.reduceat((~known).astype(np.int64), first)
            lowest = turns[np.minimum(first + nulls, last)]
            gaps = np.where(known[last], turns[last] - lowest + 1 - np.add.reduceat(new_turn.astype(np.int64), first), 0)
            initials, faults = codes // 4, codes % 4
            pair = np.roll(initials, 1) * 4 + initials
            illegal = ~opening & ~np.isin(pair, [1, 6, 9])
            audits = least_edits(codes, first, costs)
            sums = lambda flags: pa.array(np.add.reduceat(flags.astype(np.int64), first))
            cost = []
            for audit, a, b in zip(audits, first.tolist(), (last + 1).tolist()):
                letters = np.frombuffer(audit, np.uint8)
                stays = letters[letters != ord("I")] != ord("D")
                extra = TRUNCATED * int((stays & (faults[a:b] == CUT_OFF)).sum())
                cost.append(REROLE * audit.count(b"R") + DELETE * audit.count(b"D") + INSERT * audit.count(b"I") + extra)
            columns = [
                pa.array(ids, table.schema.field(0).type), pa.array(gaps), sums(faults == BLANK), sums(faults == REPEATED),
                sums(faults == CUT_OFF), sums(illegal), pa.array(cost, pa.int64()), pa.array([a.decode() for a in audits]),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return ordered.select("conv_id", "turn", "code").mapInArrow(summarize, schema)


def repair_conversations(conversations: DataFrame, summaries: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``role`` and ``text``, in order within each partition.

    ``summaries`` comes from ``summarize_conversations`` over the same rows.  All
    turns of a conversation pass one task one after the other; none is held.
    """
    rows = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    audits = summaries.select("conv_id", "audit")
    ordered = rows.unionByName(audits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "head", "digest"
    )
    id_type = conversations.schema["conv_id"].dataType
    schema = T.StructType().add("conv_id", id_type).add("place", "long").add("role", "string").add("text", "string")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place, conv = "", 0, 0, 0, None
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                nonlocal at, state, place
                while audit[at : at + 1] == "I":
                    out.append((conv, place, ROLES[state], ""))
                    at, state, place = at + 1, WANTED[state], place + 1

            for key, role, text, edits in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")]):
                if edits is not None:
                    audit, at, state, place, conv = edits, 0, 0, 0, key
                    insert()
                    continue
                letter, at = audit[at], at + 1
                if letter != "D":
                    role = ROLES[state] if letter == "R" else role
                    out.append((conv, place, role, text))
                    state, place = AFTER[role[0]][state], place + 1
                insert()
            columns = list(zip(*out)) or [(), (), (), ()]
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(repair, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines; takes the direct result of ``repair_conversations``."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state = key, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([c for c, _ in done], batch.schema.field(0).type), pa.array([d for _, d in done], pa.string())], schema.names
            )
            kind = batch.schema.field(0).type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])], schema.names)

    return repaired.mapInArrow(digest, schema)


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The summary of every conversation with the digest of its repaired turns (``repaired_sha256``)."""
    summaries = stored(summarize_conversations(conversations), "conversation-edits")
    digests = conversation_digests(repair_conversations(conversations, summaries))
    nothing = hashlib.sha256(b"").hexdigest()
    joined = summaries.join(digests.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(*summaries.columns, F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
