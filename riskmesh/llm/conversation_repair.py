"""Repairs the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns may be kept, given another role or deleted, and empty ones inserted. A depth-first
branch-and-bound search over an explicit stack finds the cheapest edits: what the remaining turns cost
at least bounds each branch, the best solution so far cuts off all that can't beat it, and a table of the
best way to each node (turn, role before it) drops worse ways there, until nothing is left to try.

Long conversations are searched piece by piece, from each role that may stand before a piece to each
that may end it. What all surviving ways have in common is settled and leaves memory, so a task holds a
few pieces of a conversation, and eight bytes for each of its turns to tell repeats.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
PIECE_TURNS = 64
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# What a turn of a role leads to, by what stands before it: nothing, the system, a user or an assistant turn.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
WANTED = {"": "u", "s": "u", "a": "u", "u": "a"}
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
PART_TYPE = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("edits", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ("faults", pa.struct([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]))])
PART_SQL = ("conv_id long, part long, edits string, turns array<struct<role:string,text:string>>, "
            "faults struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long>")


def choices(turn: str, before: str) -> list[tuple[int, str, str]]:
    """(cost, edit, what stands before the next turn) of what can be done with a turn.

    A turn is the initial of its role and of its fault, if any: blank, duplicate or truncated.
    """
    role, fault = turn[0], turn[1:]
    ways = [(DELETE, "D", before)]
    if fault not in ("b", "d"):
        extra = TRUNCATED if fault == "t" else 0
        ways.append((REROLE + extra, "R", WANTED[before]))
        if (before, role) in NEXT:
            ways.append((extra, "K", NEXT[before, role]))
    return ways


@lru_cache(1 << 16)
def cheapest_edits(turns: tuple[str, ...], before: str, after: str) -> tuple[int, str] | None:
    """The least (cost, edits) that lead over all turns from one role to another; of equal costs the least text."""
    # Whatever stands before it, a turn costs at least this much.
    least = [min(cost for role in WANTED for cost, *_ in choices(turn, role)) for turn in turns]
    rest = np.append(np.cumsum(least[::-1])[::-1], 0).tolist() if turns else [0]
    best, reached, stack = None, {(0, before): (0, "")}, [(0, before, 0, "")]
    while stack:
        at, role, cost, edits = stack.pop()
        if best and (cost + rest[at], edits) > best or reached[at, role] < (cost, edits):
            continue
        if at == len(turns) and role == after and (best is None or (cost, edits) < best):
            best = cost, edits
        steps = [(cost + INSERT, edits + "I", at, WANTED[role])]
        if at < len(turns):
            steps += [(cost + c, edits + edit, at + 1, to) for c, edit, to in choices(turns[at], role)]
        # The last one on the stack is tried first: the cheapest one, of the least text.
        for c, e, i, to in sorted(steps, reverse=True):
            if (i, to) not in reached or (c, e) < reached[i, to]:
                reached[i, to] = c, e
                stack.append((i, to, c, e))
    return best


class Seen:
    """Remembers 64-bit hashes in eight bytes each."""

    def __init__(self):
        self.old, self.new = np.empty(0, np.uint64), set()

    def add(self, value: int) -> bool:
        """Whether ``value`` was there already."""
        at = int(np.searchsorted(self.old, np.uint64(value))) if len(self.old) else 0
        if value in self.new or at < len(self.old) and int(self.old[at]) == value:
            return True
        self.new.add(value)
        if len(self.new) > 1 << 16:
            self.old, self.new = np.union1d(self.old, np.fromiter(self.new, np.uint64, len(self.new))), set()
        return False


class Repair:
    """The repair of one conversation, whose turns come in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.part, self.seen = conv_id, 0, Seen()
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = self.last_role = None
        # Turns without settled edits, those of them without any yet, and the ways to edit the others.
        self.open, self.piece, self.ways, self.settled_role = [], [], {"": (0, "")}, ""

    def add(self, turn: int | None, role: str, text: str) -> dict | None:
        """Takes the next turn; returns a settled part if there is one."""
        out = self.advance(tuple(WANTED)) if len(self.piece) == PIECE_TURNS else None
        if turn is not None:
            self.counts["gaps"] += 0 if self.last_turn is None else max(0, turn - self.last_turn - 1)
            self.last_turn = turn
        if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role[:1]
        body = text.rstrip(SPACE)
        if not body:
            fault = "blank"
        elif self.seen.add(xxhash.xxh3_64_intdigest(f"{role}\0{text}".encode())):
            fault = "duplicate"
        else:
            fault = "" if body[-1] in SENTENCE_ENDS else "truncated"
        if fault:
            self.counts[fault] += 1
        self.open.append((role, text))
        self.piece.append((role[:1] or "?") + fault[:1])
        return out

    def advance(self, ends: tuple[str, ...]) -> dict | None:
        """Finds the cheapest way over the piece to each of ``ends``, and settles what all ways share."""
        piece, ways = tuple(self.piece), {}
        for after in ends:
            for before, (cost, edits) in self.ways.items():
                found = cheapest_edits(piece, before, after)
                if found and (after not in ways or (cost + found[0], edits + found[1]) < ways[after]):
                    ways[after] = cost + found[0], edits + found[1]
        self.piece = []
        shared = os.path.commonprefix([edits for _, edits in ways.values()])
        self.ways = {after: (cost, edits[len(shared):]) for after, (cost, edits) in ways.items()}
        return self.settled(shared) if shared else None

    def settled(self, edits: str, faults: dict | None = None) -> dict:
        """The next part: the turns that ``edits`` leave of the first open ones."""
        turns, at = [], 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.open[at]
            at += edit != "I"
            if edit != "D":
                role = role if edit == "K" else ROLES[WANTED[self.settled_role]]
                self.settled_role = role[0]
                turns.append({"role": role, "text": text})
        self.open = self.open[at:]
        self.part += 1
        return {"conv_id": self.conv_id, "part": self.part - 1, "edits": edits, "turns": turns, "faults": faults}

    def end(self) -> list[dict]:
        """The last parts; the very last one has the faults."""
        part = self.advance(SOUND_ENDS)
        cost, edits = min(self.ways.values())
        last = self.settled(edits, self.counts | {"cost": cost})
        return [part, last] if part else [last]


def repaired(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The conversations (conv_id, turn, role, text) with a sound structure, in parts that follow each other within a task.

    Turns are taken by turn, role and text, nulls first. The first of these faults counts: blank, duplicate
    (role and text came before), truncated (doesn't end a sentence). Blank and duplicate turns must go.
    Keeping a turn costs 0, another role 1, deleting 2, inserting 5, and leaving a truncated turn in 5.
    Returns conv_id, part (from 0), edits (K, R, D or I each), turns and, in the last part of a
    conversation, faults: the turn numbers missing, the faults of each kind, neighbours whose roles can't
    follow each other (illegal), and the cost of all edits.

    ``conv_ids`` (conv_id) may name further conversations, which have no turns left and come out empty. A
    null role or text counts as empty; repeated rows are duplicates; rows without conv_id are one
    conversation. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            parts = []
            for conv_id, turn, role, text, named in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "named")], strict=True):
                if now is None or now.conv_id != conv_id:
                    parts += now.end() if now else []
                    now = Repair(conv_id)
                if not named:
                    parts.append(now.add(turn, role, text))
            yield pa.RecordBatch.from_pylist([part for part in parts if part], PART_TYPE)
        if now:
            yield pa.RecordBatch.from_pylist(now.end(), PART_TYPE)

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
                                 F.coalesce(F.col("text"), F.lit("")).alias("text"), F.lit(False).alias("named"))
    if conv_ids is not None:
        turns = turns.union(conv_ids.select(F.col("conv_id").cast("long")).distinct().selectExpr("conv_id", "null", "''", "''", "true"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, PART_SQL)


def repair_report(parts: DataFrame) -> DataFrame:
    """One row for each conversation of ``parts``, in the order of ``repaired``.

    Returns conv_id, the faults, cost, audit (all edits) and repaired_sha256 (of the lines role:text).
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, digest, between = [], hashlib.sha256(), ""
        for batch in batches:
            rows = []
            for part in batch.to_pylist():
                edits.append(part["edits"])
                for turn in part["turns"]:
                    digest.update(f"{between}{turn['role']}:{turn['text']}".encode())
                    between = "\n"
                if part["faults"]:
                    rows.append([part["conv_id"], *[part["faults"][name] for name in names[1:7]], "".join(edits), digest.hexdigest()])
                    edits, digest, between = [], hashlib.sha256(), ""
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
    return parts.mapInArrow(run, ", ".join(f"{name} {'long' if t == pa.int64() else 'string'}" for name, t in zip(names, types, strict=True)))
