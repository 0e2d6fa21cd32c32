"""Chat formatting: a finite-state machine over roles, and text segments with loss flags from a template.

Turns are streamed conversation by conversation in turn order, so a task holds one turn at a time
however long a conversation is. The template names the state that each role leads to; a turn that its
state doesn't allow is still formatted and is marked as out of order, with the machine going on from
the state that the role leads to. Control strings inside texts are escaped reversibly: a backslash is
put before the bar of every `<|`, and of every `<` that backslashes already part from its bar.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """before and after: text around each turn, with {role}; allowed: the roles that may follow each role, "" at the start."""

    before: str = "<|im_start|>{role}\n"
    after: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    allowed: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


CHAT = Template()
SEGMENTS = "conv_id long, turn long, place long, in_order boolean, segments array<struct<text: string, loss: boolean>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role fits on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def by_conversation(rows: DataFrame, *order: str | Column) -> DataFrame:
    """All rows of a conversation in one partition and in order. Spark sorts on disk where memory is short."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn of (conv_id, turn, role, text), with its place in the conversation and its segments.

    Null texts and roles count as empty. Turns with equal numbers go by role, then by text; turns without a number come last. Rows that
    repeat are turns of their own. Conversations without an id are one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, place = object(), "", 0
        for batch in batches:
            out = []
            for conv, turn, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if conv != current:
                    current, state, place = conv, "", 0
                name = escape_role(role)
                segments = [(template.before.replace("{role}", name), False), (escape(text), role in template.learned), (template.after, False)]
                out.append((conv, turn, place, role in template.allowed.get(state, ()), [{"text": t, "loss": loss} for t, loss in segments]))
                state, place = role, place + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), SEGMENT_TYPES, strict=True)], SEGMENT_NAMES) if out else pa.RecordBatch.from_pylist([], SEGMENT_SCHEMA)

    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), empty("role"), empty("text"))
    return by_conversation(rows, F.asc_nulls_last("turn"), "role", "text").mapInArrow(run, SEGMENTS)


SEGMENT_NAMES = ["conv_id", "turn", "place", "in_order", "segments"]
SEGMENT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))]
SEGMENT_SCHEMA = pa.schema(list(zip(SEGMENT_NAMES, SEGMENT_TYPES, strict=True)))
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


def read_turn(formatted: str, template: Template = CHAT) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    before, after = map(re.escape, template.before.split("{role}"))
    found = re.fullmatch(f"{before}([^\n]*?){after}(.*){re.escape(template.after)}", formatted, re.DOTALL)
    if not found:
        raise ValueError(f"not a turn of this template: {formatted[:80]!r}")
    return unescape_role(found[1]), unescape(found[2])


def digest_chats(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation, read back from formatted turns: digests of its turns and of the text that is learned.

    Digests are carried from turn to turn, so no conversation is held as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()], strict=True)))
        current, held = None, None

        def result() -> dict:
            n, turns, chars, loss, size, fine = held
            return dict(zip(names, (current, n, turns.hexdigest(), chars, loss.hexdigest(), size, fine), strict=True))

        for batch in batches:
            out = []
            for conv, in_order, segments in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if held is None or conv != current:
                    if held is not None:
                        out.append(result())
                    current, held = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                role, text = read_turn(whole, template)
                learned = unescape("".join(s["text"] for s in segments if s["loss"]))
                held[1].update(f"{role}\n{text}\n".encode())
                held[3].update(learned.encode())
                held[0], held[2], held[4], held[5] = held[0] + 1, held[2] + len(learned), held[4] + len(whole), held[5] and in_order
            yield pa.RecordBatch.from_pylist(out, schema)
        if held is not None:
            yield pa.RecordBatch.from_pylist([result()], schema)

    return by_conversation(formatted.select("conv_id", "place", "in_order", "segments"), "place").select("conv_id", "in_order", "segments").mapInArrow(run, DIGESTS)
