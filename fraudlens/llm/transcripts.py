"""Chat transcripts: recovers who says what from plain text and writes it in one form.

A hidden Markov model reads a transcript line by line. Its states are the roles, each as the
first line of a turn or a later one; what it sees of a line is its speaker marker and a few
features. Viterbi's algorithm finds the most likely roles of the whole transcript, so a marker
that doesn't tell the role, or none at all, is settled by the lines around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.words import text_bytes

ROLES = ("system", "user", "assistant")
STATES = [(role, first) for role in ROLES for first in (True, False)]
# What writers put before a turn, by the role it tells; the last kind doesn't tell any.
MARKERS = {
    "system": r"(?:system|context|instructions)\s*:|###\s*system\b:?",
    "user": r"(?:user|human|customer|question|q|prompt)\s*:|###\s*(?:human|user|instruction)\b:?",
    "assistant": r"(?:assistant|ai|bot|agent|answer|a)\s*:|###\s*(?:assistant|response)\b:?",
    "speaker": r"[-–—>]\s",
}
_MARKER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in MARKERS.items()), re.IGNORECASE)
KINDS = ("none", *MARKERS)
LENGTHS = (1, 40, 160, 400)  # characters at which a line falls into the next class
OBSERVATIONS = len(KINDS) * (len(LENGTHS) + 1) * 4
SMOOTHING = 0.5


def split_marker(line: str) -> tuple[str, str]:
    """The kind of a line's speaker marker ("none" without one), and the rest of the line."""
    found = _MARKER.match(line)
    return (found.lastgroup, line[found.end() :].lstrip()) if found else ("none", line)


def markers(lines: list[str]) -> list[tuple[str, str]]:
    """What ``split_marker`` finds in each line of a transcript.

    A dash counts as a marker only where no other one tells the roles; elsewhere it belongs to the text.
    """
    found = [split_marker(line) for line in lines]
    if any(kind not in ("none", "speaker") for kind, _ in found):
        return [("none", line) if kind == "speaker" else (kind, rest) for line, (kind, rest) in zip(lines, found, strict=True)]
    return found


def observe(lines: list[str]) -> np.ndarray:
    """A number for each line: marker, length class, question, and whether it opens a block."""
    seen = np.zeros(len(lines), np.int64)
    after_gap = True
    for i, (line, (kind, rest)) in enumerate(zip(lines, markers(lines), strict=True)):
        length = sum(len(rest) >= x for x in LENGTHS)
        seen[i] = ((KINDS.index(kind) * (len(LENGTHS) + 1) + length) * 2 + rest.rstrip().endswith("?")) * 2 + after_gap
        after_gap = not line.strip()
    return seen


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities of the first state, of each next state, and of what a state shows."""

    start: np.ndarray
    step: np.ndarray
    shows: np.ndarray

    def states(self, seen: np.ndarray) -> list[int]:
        """Viterbi: the most likely states of a transcript's lines."""
        if not len(seen):
            return []
        best = self.start + self.shows[:, seen[0]]
        came_from = np.zeros((len(seen), len(STATES)), np.int8)
        for i in range(1, len(seen)):
            ways = best[:, None] + self.step
            came_from[i] = ways.argmax(0)
            best = ways.max(0) + self.shows[:, seen[i]]
        path = [int(best.argmax())]
        for i in range(len(seen) - 1, 0, -1):
            path.append(int(came_from[i, path[-1]]))
        return path[::-1]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of each turn, without markers and the blank lines around it."""
        lines = text.split("\n")
        found: list[tuple[str, list[str]]] = []
        for line, (_, unmarked), state in zip(lines, markers(lines), self.states(observe(lines)), strict=True):
            role, first = STATES[state]
            if first or not found or found[-1][0] != role:
                found.append((role, [unmarked]))
            else:
                found[-1][1].append(line)
        turns = ((role, "\n".join(part).strip()) for role, part in found)
        return [(role, part) for role, part in turns if part]


def train(examples: DataFrame) -> RoleModel:
    """Learns from ``examples``: text (a transcript) and roles, one of ``STATES`` by number for each line,
    or null for a line whose role isn't known, which is left out.

    Every task counts over its own transcripts; the sums have one row per pair of states and
    per state and observation, however many transcripts there are. Rows whose roles don't
    match their lines are left out.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int, int]] = Counter()
        for batch in batches:
            for data, states in zip(text_bytes(batch.column("text")), batch.column("roles").to_pylist(), strict=True):
                seen = observe(data.decode().split("\n")).tolist()
                if states and len(states) == len(seen):
                    found = [("start", 0, states[0])]
                    found += [("step", a, b) for a, b in zip(states, states[1:], strict=False)]
                    found += [("shows", a, b) for a, b in zip(states, seen, strict=True)]
                    counts.update(x for x in found if None not in x)
        rows = [(*key, n) for key, n in counts.items()]
        columns = list(zip(*rows, strict=True)) if rows else [()] * 4
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["table", "a", "b", "n"])

    sums = examples.select("text", "roles").mapInArrow(tally, "table string, a int, b int, n long")
    n = len(STATES)
    tables = {"start": np.zeros((1, n)), "step": np.zeros((n, n)), "shows": np.zeros((n, OBSERVATIONS))}
    for row in sums.groupBy("table", "a", "b").agg(F.sum("n").alias("n")).collect():
        tables[row["table"]][row["a"], row["b"]] = row["n"]
    start, step, shows = (np.log((x + SMOOTHING) / (x + SMOOTHING).sum(1, keepdims=True)) for x in tables.values())
    return RoleModel(start[0], step, shows)


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn between its role's opening tag and a closing one.

    In a text, "<|" is written as "<||", so that none can pass for a tag.
    """
    return "".join(f"<|{role}|>\n{text.replace('<|', '<||')}\n<|end|>\n" for role, text in turns)


_TURN = re.compile(r"<\|(\w+)\|>\n(.*?)\n<\|end\|>\n", re.DOTALL)


def read_chat(chat: str) -> list[tuple[str, str]]:
    """The turns that ``render`` wrote."""
    return [(role, text.replace("<||", "<|")) for role, text in _TURN.findall(chat)]


def formatted(transcripts: DataFrame, model: RoleModel, key: str = "transcript_id") -> DataFrame:
    """``key``, roles (of the turns found) and chat (their canonical form) of each transcript.

    A null or blank text has no turns and an empty chat. Rows are independent of each other.
    """
    kind = transcripts.schema[key].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.turns(data.decode()) for data in text_bytes(batch.column("text"))]
            roles = pa.array([[role for role, _ in turns] for turns in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(key), roles, pa.array(map(render, found), pa.string())], [key, "roles", "chat"])

    return transcripts.select(key, "text").mapInArrow(parse, f"`{key}` {kind}, roles array<string>, chat string")
