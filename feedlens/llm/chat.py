"""Conversations as marked-up training text that can be read back without loss.

A turn is ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line break. Each rendered
turn is parsed again at once; if the parser does not return the very role and text that went in,
the turn is rendered anew with its marks escaped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_MARK = r"(?=\|*im_(?:start|end)\|>)"
_ESCAPABLE, _ESCAPED = re.compile(r"<\|" + _MARK), re.compile(r"<\|\|" + _MARK)
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + r"\n", re.S)


def escape(text: str) -> str:
    """One more bar in every mark: ``<|im_end|>`` becomes ``<||im_end|>``, and that ``<|||im_end|>``."""
    return _ESCAPABLE.sub("<||", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<|", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """(role, text, start, end) per turn, with the place of the still escaped text; None if it isn't well formed."""
    turns, at = [], 0
    while at < len(rendered):
        m = _TURN.match(rendered, at)
        if m is None or OPEN in m[1] or CLOSE in m[1] or OPEN in m[2] or CLOSE in m[2]:
            return None
        role = re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], unescape(m[1]))
        turns.append((role, unescape(m[2]), m.start(2), m.end(2)))
        at = m.end()
    return turns


def render(role: str, text: str) -> str:
    """The turn as text, escaped as far as needed to parse back to exactly ``role`` and ``text``."""
    spelled = role.replace("\\", "\\\\").replace("\n", "\\n")
    for shown, body in ((role, text), (role, escape(text)), (escape(spelled), escape(text))):
        out = f"{OPEN}{shown}\n{body}{CLOSE}\n"
        turns = parse(out)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return out
    raise ValueError(f"a turn of role {role!r} does not survive its own markup")


@F.arrow_udf(T.StringType())
def _render(role: pa.Array, text: pa.Array) -> pa.Array:
    return pa.array([render(r or "", t or "") for r, t in zip(role.to_pylist(), text.to_pylist())], pa.string())


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, rendered): the markup of every turn of ``turns`` (conv_id, turn, role, text).

    A conversation is its rendered turns in order. A null role or text is empty; repeated rows are kept.
    """
    return turns.select("conv_id", "turn", _render("role", "text").alias("rendered"))


def read_back(formatted: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Per conversation what a trainer reads from the markup: number of turns, digest of roles and texts,
    length and digest of the text to learn from (that of ``learned_role``), length of the markup.

    Turns are taken in order of ``turn`` (nulls first), equal ones by their markup. The sorted turns stream
    through the task one by one, so a conversation of any length needs little memory.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []

        def row() -> list:
            conv, n, turns, chars, loss, size = current
            return [conv, n, turns.hexdigest(), chars, loss.hexdigest(), size]

        def table(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if "sha256" in n else pa.int64()) for n, c in zip(names, zip(*rows))], names)

        for batch in batches:
            for conv, rendered in zip(batch["conv_id"].to_pylist(), batch["rendered"].to_pylist()):
                if current is None or current[0] != conv:
                    if current is not None:
                        out.append(row())
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in parse(rendered):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                    if role == learned_role:
                        current[3] += len(text)
                        current[4].update(text.encode())
                current[5] += len(rendered)
            if len(out) > 5000:
                yield table(out)
                out = []
        if current is not None:
            out.append(row())
            yield table(out)

    placed = formatted.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "rendered")
    return placed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered").mapInArrow(read, schema)
