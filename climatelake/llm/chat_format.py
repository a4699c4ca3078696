"""Format conversations with any chat template, and find what a model should learn to say.

A template is a function from (role, text) pairs to a string, and nothing is known about its
inside. It is called with ever longer beginnings of a conversation; what one output adds to
the one before is the newest turn. Where an output does not begin with the one before, the
template rewrites history, and the turn is marked so.

Each turn is rendered with all turns before it, as a template may use any of them. So the cost of a
conversation grows with the square of its turns, and its texts have to fit into a task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from climatelake.llm.frames import fields, map_arrow

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_PROBE = "\ue000"  # from the private use area
_ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_ESCAPED = {v[1]: k for k, v in _ESCAPES.items()}


def escape(text: str) -> str:
    """Write a text without the characters that the template's marks are made of."""
    return re.sub(r"[\\<>]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _ESCAPED[m[1]], text, flags=re.DOTALL)


def tagged_turns(turns: list[Turn]) -> str:
    """The default template: each turn between a mark with its role and an end mark."""
    return "".join(f"<{escape(role)}>\n{escape(text)}</turn>\n" for role, text in turns)


def parse_tagged(text: str) -> list[Turn]:
    """The turns that ``tagged_turns`` wrote."""
    found = re.findall(r"<([^<>]*)>\n([^<>]*)</turn>\n", text)
    return [(unescape(role), unescape(content)) for role, content in found]


class Renderer:
    """Renders a conversation turn by turn."""

    def __init__(self, template: Template):
        self.template = template
        self.turns: list[Turn] = []
        self.before = template([])

    def add(self, role: str, text: str) -> tuple[str, int | None, int | None, bool]:
        """What the turn adds, where its text begins and ends there, and whether history changed."""
        shown = self.template([*self.turns, (role, text)])
        rewritten = not shown.startswith(self.before)
        added = shown[0 if rewritten else len(self.before):]
        start = end = None
        if not rewritten:
            # The same turn with a text that stands out shows what surrounds the text.
            probe = self.template([*self.turns, (role, _PROBE)])[len(self.before):]
            lead, found, tail = probe.partition(_PROBE)
            if found and added.startswith(lead) and added.endswith(tail):
                start, end = len(lead), len(added) - len(tail)
        self.turns.append((role, text))
        self.before = shown
        return added, start, end, rewritten


def format_turns(conversations: DataFrame, template: Template = tagged_turns) -> DataFrame:
    """Every turn as the template writes it; in order, they make up the formatted conversation.

    Turns are ordered by ``turn``, ties by role and text; null roles and texts count as empty.
    Returns conv_id, role, ``formatted``, the turn's text there as code points ``text_start`` to
    ``text_end`` (null where the template hides it) and ``rewritten``. Rows of a conversation
    stay in order within a partition.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    schema = StructType(fields(rows, "conv_id") + [
        StructField("role", StringType()), StructField("formatted", StringType()),
        StructField("text_start", IntegerType()), StructField("text_end", IntegerType()),
        StructField("rewritten", BooleanType())])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer = object(), None
        for part in batches:
            out = []
            for conv, role, text in zip(*(part.column(n).to_pylist() for n in ("conv_id", "role", "text"))):
                if renderer is None or conv != current:
                    current, renderer = conv, Renderer(template)
                out.append((role or "", *renderer.add(role or "", text or "")))
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [part.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["conv_id", "role", "formatted", "text_start", "text_end", "rewritten"])

    return map_arrow(rows, step, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text.

    Returns the number of turns, a digest of their roles and texts, the length and digest of the
    assistant's texts (those to learn from), and the length of the formatted text.
    """
    turns = format_turns(conversations)
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for part in batches:
            done = []
            for row in part.to_pylist():
                if state is None or row["conv_id"] != state[0]:
                    if state:
                        done.append(state)
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                formatted = row["formatted"]
                for role, text in parse_tagged(formatted):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                if row["role"] == "assistant":
                    learned = unescape(formatted[row["text_start"]:row["text_end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(formatted)
            if done:
                yield _digest_rows(done, part.schema.field("conv_id").type)
        if state:
            yield _digest_rows([state], part.schema.field("conv_id").type)

    def _digest_rows(states: list, id_type: pa.DataType) -> pa.RecordBatch:
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in s] for s in states]
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return map_arrow(turns, step, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")
