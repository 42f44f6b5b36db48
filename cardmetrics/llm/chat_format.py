"""Chat transcripts as plain text turned into turns with roles, in one canonical form.

A hidden Markov model reads a transcript line by line. Its states are a role and
whether the line opens a turn or continues it; it sees the speaker marker at the
start of a line, if any, and some features of the line. The most likely sequence
of states (Viterbi) gives the turns, also where markers are missing or unknown.
The model is counted from transcripts whose roles are known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.llm.documents import stored

ROLES = ("system", "user", "assistant")
#: A state is a role's number, plus the number of roles if the line continues a turn.
STATES = 2 * len(ROLES)
FIT_TRANSCRIPTS = 20_000
MAX_MARKERS = 500
#: A marker names a speaker if it opens at least this share of all turns; others are part of what is said.
SPEAKER_SHARE = 0.005

_MARKER = re.compile(r"\s*([#>*\[]{0,3}\s*\w[\w ]{0,20}?[\]*]{0,2}\s*:)\s*")


class ChatModel(NamedTuple):
    """Logarithms of chances: of first states, of steps between states, and per state of each thing seen. ``speakers`` are the markers that name one."""

    first: np.ndarray
    steps: np.ndarray
    seen: dict[tuple[str, str], np.ndarray]
    speakers: frozenset[str]


def split_marker(line: str) -> tuple[str, str]:
    """A line's speaker marker in lower case, or an empty one, and the rest of the line."""
    match = _MARKER.match(line)
    return (match[1].lower(), line[match.end():]) if match else ("", line)


def line_features(line: str) -> list[tuple[str, str]]:
    marker, rest = split_marker(line)
    return [("marker", marker), ("length", str(min(10, len(rest).bit_length()))), ("end", rest[-1:] if rest[-1:] in ".?!:," else "")]


def fit_model(examples: DataFrame, limit: int = FIT_TRANSCRIPTS) -> ChatModel:
    """Count a model from ``examples``: ``text`` and ``states``, the state of each line of it.

    At most about ``limit`` of them are read, drawn at random. Markers beyond the ``MAX_MARKERS``
    most frequent count as unknown.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, states in zip(*(batch.column(x).to_pylist() for x in ("text", "states"))):
                before = -1
                for line, state in zip((text or "").split("\n"), states or []):
                    found["step", str(before), state] += 1
                    found.update((kind, value, state) for kind, value in line_features(line))
                    before = state
            columns = list(zip(*((*key, n) for key, n in found.items()))) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                             ["kind", "value", "state", "uses"])

    chosen = examples.select("text", "states")
    share = limit / max(1, chosen.count())
    chosen = chosen.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counts = stored(chosen.mapInArrow(run, "kind string, value string, state long, uses long").groupBy("kind", "value")
              .agg(*(F.sum(F.when(F.col("state") == k, F.col("uses")).otherwise(0)).alias(f"s{k}") for k in range(STATES)), F.sum("uses").alias("uses")), "chat_format")
    marker = F.col("kind") == "marker"
    counts = counts.where(~marker).collect() + counts.where(marker).orderBy(F.desc("uses"), "value").limit(MAX_MARKERS).collect()
    table = {(x["kind"], x["value"]): np.array([x[f"s{k}"] for k in range(STATES)], float) for x in counts}
    total = sum((n for (kind, _), n in table.items() if kind == "length"), np.ones(STATES))
    first = table.get(("step", "-1"), np.zeros(STATES)) + 0.1
    steps = np.array([table.get(("step", str(k)), np.zeros(STATES)) + 0.1 for k in range(STATES)])
    return ChatModel(np.log(first / first.sum()), np.log(steps / steps.sum(axis=1, keepdims=True)),
                     {key: np.log((n + 0.1) / (total + 1)) for key, n in table.items() if key[0] != "step"},
                     frozenset(value for (kind, value), n in table.items() if kind == "marker" and value
                               and n[:len(ROLES)].sum() >= SPEAKER_SHARE * total[:len(ROLES)].sum()))


def likely_states(lines: list[str], model: ChatModel) -> list[int]:
    """The most likely state of every line. What the model has not seen says nothing."""
    best, back = None, []
    for line in lines:
        seen = sum((model.seen.get(x, 0.0) for x in line_features(line)), np.zeros(STATES))
        if best is None:
            best = model.first + seen
            continue
        ways = best[:, None] + model.steps
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + seen
    states = [int(best.argmax())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    return states[::-1]


def parse_turns(text: str, model: ChatModel) -> list[tuple[str, str]]:
    """Roles and texts of the turns, without the markers of known speakers."""
    turns: list[tuple[str, list[str]]] = []
    lines = text.split("\n")
    for line, state in zip(lines, likely_states(lines, model)):
        role = ROLES[state % len(ROLES)]
        if state < len(ROLES) or not turns or turns[-1][0] != role:
            marker, rest = split_marker(line)
            turns.append((role, [rest if marker in model.speakers else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(part)) for role, part in turns]


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: ChatModel) -> DataFrame:
    """``conv_id``, ``roles`` of the turns and ``formatted`` text for every row; a null or empty text has no turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse_turns(text, model) if text else [] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([[role for role, _ in turns] for turns in parsed], pa.list_(pa.string())),
                 pa.array([render(turns) for turns in parsed], pa.string())], ["conv_id", "roles", "formatted"])

    return (transcripts.select(F.col("conv_id").cast("long").alias("conv_id"), "text")
            .mapInArrow(run, "conv_id long, roles array<string>, formatted string"))
