"""Conversations as training text: turns marked by a template, cut into windows of a token budget.

Running sums of the turns' tokens decide where a window ends, always between turns. The next window
repeats the system turn and a limited number of tokens of the latest turns as context. Only assistant
texts that no earlier window had bear loss. Texts can't forge the template's control strings: a
backslash goes inside each one that a text holds, and reading back takes it out.

A task reads its conversations turn by turn and holds one window at a time, however long they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.packing import token_ids

BEGIN, END = "<s>", "</s>"
_CONTROL = r"(/?s>|/?INST\]|</?SYS>>)"
_ESCAPE, _UNESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])(\\*)\\" + _CONTROL)
WINDOW_SCHEMA = "conv_id long, window long, n_repeated long, text string, loss array<struct<start:long,end:long>>"
WINDOW_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]


def escaped(text: str) -> str:
    """``text`` without control strings: ``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` gets one more."""
    return _ESCAPE.sub(r"\1\2\\\3", text)


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def _role_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


def window_row(conv_id: int | None, number: int, repeated: list[tuple], new: list[tuple]) -> tuple:
    """One window; turns are (role, text, tokens)."""
    parts, loss, at = [], [], 0
    for i, (role, text, _) in enumerate(repeated + new):
        head, body = BEGIN + _role_line(role) + "\n", escaped(text)
        if role == "assistant" and i >= len(repeated):
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return conv_id, number, len(repeated), "".join(parts), loss


def formatted(conversations: DataFrame, tokenizer_file: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of the conversations (conv_id, turn, role, text), in order within each task.

    Returns conv_id, window (from 0), n_repeated (turns at its start that earlier windows had), text and
    loss (spans of text that bear loss, in code points). A window has at most ``budget`` tokens of text,
    but a turn is never cut: one that doesn't fit in beside the system turn has a window alone with that.
    What a window repeats of other turns leaves room for its first new one.

    A null text or role counts as empty. Equal turn numbers, as in repeated rows, are ordered by role
    and text, and each is a turn; null turns come first; rows without conv_id are one conversation.
    """
    if not 0 <= history < budget:
        raise ValueError("repeated history must be shorter than a window")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, now, number, system = [], (), 0, None
        repeated, new = [], []
        for batch in batches:
            for conv_id, role, text, ids in zip(*[batch[c].to_pylist() for c in ("conv_id", "role", "text")], token_ids(batch["text"], tokenizer_file), strict=True):
                turn = (role, text, len(ids))
                if now != (conv_id,):
                    if new:
                        rows.append(window_row(now[0], number, repeated, new))
                    now, number, system, repeated, new = (conv_id,), 0, None, [], []
                elif new and sum(t[2] for t in repeated) + sum(t[2] for t in new) + turn[2] > budget:
                    rows.append(window_row(conv_id, number, repeated, new))
                    fixed = turn[2] + (system[2] if system else 0)
                    recent, left = [], min(history, budget - fixed)
                    for old in reversed([t for t in repeated + new if t is not system]):
                        left -= old[2]
                        if left < 0:
                            break
                        recent.insert(0, old)
                    number, repeated, new = number + 1, ([system] if system else []) + recent, []
                if role == "system":
                    system = turn
                new.append(turn)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), WINDOW_TYPES, strict=True)], ["conv_id", "window", "n_repeated", "text", "loss"])
                rows = []
        if new:
            rows = [window_row(now[0], number, repeated, new)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), WINDOW_TYPES, strict=True)], ["conv_id", "window", "n_repeated", "text", "loss"])

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, WINDOW_SCHEMA)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a window."""
    turns = [turn.split("\n", 1) for turn in text.removesuffix(END).removeprefix(BEGIN).split(END + BEGIN)]
    return [(_role_of(role), unescaped(body)) for role, body in turns]


def read_back(windows: DataFrame) -> DataFrame:
    """What windows, in the order of ``formatted``, say about each conversation.

    Returns conv_id, n_turns, turns_sha256 (of each role and text, both followed by a line feed),
    loss_chars and loss_sha256 (of the texts that bear loss, one after another) and formatted_chars.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def batch_of(rows: list[list]) -> pa.RecordBatch:
            rows = [[c.hexdigest() if i in (2, 4) else c for i, c in enumerate(row)] for row in rows]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for conv_id, number, repeated, text, loss in zip(*[batch[c].to_pylist() for c in ("conv_id", "window", "n_repeated", "text", "loss")], strict=True):
                if number == 0:
                    done += [now] if now else []
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in read_turns(text)[repeated:]:
                    now[1] += 1
                    now[2].update(f"{role}\n{body}\n".encode())
                for span in loss:
                    target = unescaped(text[span["start"]:span["end"]])
                    now[3] += len(target)
                    now[4].update(target.encode())
                now[5] += len(text)
            if done:
                yield batch_of(done)
                done = []
        if now:
            yield batch_of([now])
    return windows.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
