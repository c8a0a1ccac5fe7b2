"""Chat transcripts in plain text, turned into turns with known roles.

Transcripts mark speakers in many ways, or forget to.  A hidden Markov model
reads a transcript line by line.  Its states say who speaks and whether the
line opens a turn; what it sees of a line is the kind of speaker marker, if
any, a blank line before it, its length and its last character.  The model is
counted from transcripts whose roles are known, and the Viterbi path gives the
likeliest roles of the whole transcript at once.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.llm.blocks import text_blocks

ROLES = ("system", "user", "assistant")
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))
START = -1
# Names that transcripts commonly give to each role.
ROLE_NAMES = {
    "system": "system instructions context prompt",
    "user": "user human you me customer client question q prompter guest student visitor",
    "assistant": "assistant ai bot gpt model answer a agent support helper tutor chatbot response",
}
_ROLE_OF = {name: role for role, names in ROLE_NAMES.items() for name in names.split()}
_MARKER = re.compile(r"\s*(?:#{1,6}\s*|[*_]{1,2}|[-=>]+\s*)?(?:<\|?(?:im_start\|>)?|\[)?(?P<name>[^\W_][\w .'-]{0,30}?)"
                     r"(?:\|?>|\]|[*_]{0,2}\s*(?:\([^)\n]{0,20}\))?\s*[:>|])[*_:]{0,2}(?:[ \t]+|$)")

# Escaping adds one backslash, whatever number is there, so it can be undone.
_OWN_MARKER, _ESCAPED = re.compile(r"<(\\*)\|"), r"<\\\1|"


def read_line(line: str) -> tuple[str, str]:
    """Kind of speaker marker at the start of a line, and the text after it.

    The kind is a role, ``name`` for a marker with an unknown name, or ``none``.
    """
    found = _MARKER.match(line)
    if not found:
        return "none", line
    role = _ROLE_OF.get(found["name"].strip().lower())
    if role:
        return role, line[found.end():]
    return ("name", line[found.end():]) if len(found["name"].split()) <= 2 else ("none", line)


class Line(NamedTuple):
    """A line with text: what the model sees of it, and what a turn needs of it."""

    kind: str
    features: str
    text: str
    without_marker: str
    blanks: int


def observe(transcript: str) -> list[Line]:
    """Every line with text, with the number of blank lines before it."""
    seen, blanks = [], 0
    for line in transcript.split("\n"):
        if not line.strip():
            blanks += 1
            continue
        kind, rest = read_line(line)
        size = min(4, len(rest).bit_length() // 2)
        end = rest.rstrip()[-1:]
        after_blank = int(blanks > 0 or not seen)
        seen.append(Line(kind, f"{kind} {after_blank} {size} {end if end in '?!:.' else '-'}", line, rest, blanks))
        blanks = 0
    return seen


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, int, str], int] = defaultdict(int)
    for block in text_blocks(batches, "transcript"):
        for text, spoken in zip(block.column("transcript").to_pylist(), block.column("line_roles").to_pylist()):
            before = START
            for (_, features, *_), said in zip(observe(text or ""), spoken or []):
                role, _, opens = said.partition("+")
                if role not in ROLES:
                    continue
                state = STATES.index((role, said.endswith("+")))
                kind, _, shape = features.partition(" ")
                counts["move", before, str(state)] += 1
                counts["marker", state, kind] += 1
                counts["shape", state, shape] += 1
                before = state
    rows = [(*key, n) for key, n in counts.items()]
    yield pa.RecordBatch.from_pydict({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(
        (("part", pa.string()), ("state", pa.int32()), ("value", pa.string()), ("n", pa.int64())))})


class RoleModel:
    """Smoothed log probabilities of moves between states and of what lines show."""

    def __init__(self, counts: dict[tuple[str, int, str], int]):
        self._counts = counts
        self._totals: dict[tuple[str, int], int] = defaultdict(int)
        for (part, state, _), n in counts.items():
            self._totals[part, state] += n

    def log(self, part: str, state: int, value: str, choices: int) -> float:
        n, total = self._counts.get((part, state, value), 0), self._totals.get((part, state), 0)
        return math.log((n + 0.1) / (total + 0.1 * choices))

    def line_roles(self, seen: list[Line]) -> list[tuple[str, bool]]:
        """Viterbi path: role of every line, and whether it opens a turn."""
        best, back = {START: 0.0}, []
        for _, features, *_ in seen:
            kind, _, shape = features.partition(" ")
            now, came = {}, {}
            for state in range(len(STATES)):
                shown = self.log("marker", state, kind, 5) + self.log("shape", state, shape, 50)
                came[state], score = max(((old, s + self.log("move", old, str(state), len(STATES)))
                                          for old, s in best.items()), key=lambda x: x[1])
                now[state] = score + shown
            best = now
            back.append(came)
        state, path = max(best, key=best.get), []
        for came in reversed(back):
            path.append(STATES[state])
            state = came[state]
        return path[::-1]


def learn_roles(labelled: DataFrame) -> RoleModel:
    """Count a model from ``transcript`` and ``line_roles``, one entry for each line with text.

    An entry is a role, with ``+`` after it on the line that opens a turn.
    The table of counts is bounded by the states and features, not by the data.
    """
    rows = labelled.select("transcript", "line_roles").mapInArrow(
        _count, "part string, state int, value string, n bigint").groupBy("part", "state", "value").agg(F.sum("n").alias("n"))
    return RoleModel({(r.part, r.state, r.value): r.n for r in rows.collect()})


def _speakers(seen: list[Line], path: list[tuple[str, bool]]) -> set[tuple[str, str]]:
    """Unknown names that speak: each opens several turns, all of one role."""
    roles = defaultdict(list)
    for line, (role, opens) in zip(seen, path):
        if opens and line.kind == "name":
            roles[line.text[:len(line.text) - len(line.without_marker)]].append(role)
    return {(name, own[0]) for name, own in roles.items() if len(own) > 1 and len(set(own)) == 1}


def parse_transcript(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """Turns as ``(role, text)``; a null or blank transcript has none.

    Only markers that name the speaker go, at the start of a turn: "Note:" or
    "Answer:" within a turn is text.  Blank lines within a turn stay.
    """
    seen = observe(text or "")
    path = model.line_roles(seen) if seen else []
    speakers = _speakers(seen, path)
    turns: list[tuple[str, list[str]]] = []
    for line, (role, opens) in zip(seen, path):
        starts = opens or not turns or turns[-1][0] != role
        marker = line.text[:len(line.text) - len(line.without_marker)]
        if starts:
            turns.append((role, []))
        names = starts and (line.kind == role or line.kind == "name" and (marker, role) in speakers)
        turns[-1][1].extend([*[""] * (0 if starts else line.blanks), line.without_marker if names else line.text])
    return [(role, "\n".join(lines).strip()) for role, lines in turns]


def render_turns(turns: list[tuple[str, str]]) -> str:
    """Canonical text of a chat: every turn between fixed markers.

    A text's own ``<|`` gets a backslash in between, so that it cannot end its turn.
    """
    return "".join(f"<|{role}|>\n{_OWN_MARKER.sub(_ESCAPED, text)}\n<|end|>\n" for role, text in turns)


def _format(model: RoleModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def format_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "transcript"):
            chats = [parse_transcript(text, model) for text in block.column("transcript").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                block.column("conv_id"),
                pa.array([[{"role": r, "text": t} for r, t in chat] for chat in chats], pa.list_(turn)),
                pa.array([render_turns(chat) for chat in chats], pa.string())], ["conv_id", "turns", "chat"])
    return format_


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Turns and canonical text of every transcript: ``conv_id``, ``turns`` and ``chat``.

    ``transcripts`` needs a bigint ``conv_id`` and ``transcript``; other
    columns are ignored.  A null or blank transcript has no turns and an empty
    chat.  Transcripts are independent, so no rows are shuffled.
    """
    turns = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
    schema = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("turns", turns),
                           T.StructField("chat", T.StringType())])
    return transcripts.select("conv_id", "transcript").mapInArrow(_format(model), schema)
