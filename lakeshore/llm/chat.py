"""Format conversations as training text with a loss mask.

A template declares how a turn begins and ends, which roles may follow which,
and whose text a model is trained on.  A finite-state machine walks through the
turns of each conversation in order, notes where the order breaks, and emits
text segments, each with its own loss flag.  Control strings inside a text are
escaped and can be restored, so no text can pass for a turn of its own.

Turns are sorted within tasks and handled one after another: a task holds one
batch of turns at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A declarative chat format.

    ``begin`` (with ``{role}``) and ``end`` enclose a turn's text.  ``follows``
    lists, for each role, the roles after which it may come; ``None`` is the
    start.  ``trained`` are the roles whose text counts for the loss.  Every
    control string starts with ``mark``, and ``mark`` never survives in a text.
    """

    begin: str = "<|im_start|>{role}\n"
    end: str = "<|im_end|>\n"
    mark: str = "<|"
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset] = field(
        default_factory=lambda: {
            "system": frozenset({None}),
            "user": frozenset({None, "system", "assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def escape(self, text: str) -> str:
        """Put a backslash inside every mark; marks that have some get one more."""
        first, rest = re.escape(self.mark[0]), re.escape(self.mark[1:])
        return re.sub(rf"{first}(\\*)(?={rest})", lambda m: f"{self.mark[0]}\\{m[1]}", text)

    def restore(self, text: str) -> str:
        """Undo :meth:`escape`."""
        first, rest = re.escape(self.mark[0]), re.escape(self.mark[1:])
        return re.sub(rf"{first}\\(\\*)(?={rest})", lambda m: f"{self.mark[0]}{m[1]}", text)

    def role_name(self, role: str | None) -> str:
        """A role as it stands in a turn's first line."""
        return self.escape((role or "").replace("%", "%25").replace("\n", "%0A"))

    def segments(self, role: str | None, text: str | None) -> list[tuple[str, bool]]:
        """The text segments of a turn and whether each counts for the loss."""
        return [
            (self.begin.replace("{role}", self.role_name(role)), False),
            (self.escape(text or ""), role in self.trained),
            (self.end, False),
        ]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of formatted turns."""
        before, after = map(re.escape, self.begin.split("{role}"))
        turns = re.compile(f"{before}(.*?){after}(.*?){re.escape(self.end)}", re.DOTALL)
        return [
            (self.restore(role).replace("%0A", "\n").replace("%25", "%"), self.restore(text))
            for role, text in turns.findall(formatted)
        ]


SEGMENTS = "conversation {id}, turn long, role string, in_order boolean, segments array<struct<text:string,loss:boolean>>"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Format every turn of every conversation.

    Returns one row per input row: ``conversation``, ``turn``, ``role``,
    ``in_order`` (the role may follow the one before it) and ``segments``, whose
    texts joined in turn order are the formatted conversation.  Rows of a
    conversation are next to each other and in order within a partition.

    NULL texts are empty.  NULL and unknown roles are formatted too but are never
    in order.  Repeated turn numbers are ordered by role and text; NULL turn
    numbers come first, and rows without an id form one conversation.  Other
    columns are not read.
    """
    named = turns.select(
        F.col(id_column).alias("conversation"),
        F.col(turn_column).cast("long").alias("turn"),
        F.col(role_column).alias("role"),
        F.col(text_column).alias("text"),
    )
    ordered = named.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None
        for part in parts:
            ids, roles = part.column("conversation").to_pylist(), part.column("role").to_pylist()
            in_order, segments = [], []
            for key, role, text in zip(ids, roles, part.column("text").to_pylist()):
                if key != current:
                    current, state = key, None
                in_order.append(state in template.follows.get(role, ()))
                state = role if role is not None else "none"
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("conversation"), part.column("turn"), part.column("role"), pa.array(in_order), pa.array(segments, kind)],
                ["conversation", "turn", "role", "in_order", "segments"],
            )

    return ordered.mapInArrow(run, SEGMENTS.format(id=named.schema["conversation"].dataType.simpleString()))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations again and describe what they hold.

    Takes the rows of :func:`format_conversations` as they are partitioned and
    ordered there.  Returns per conversation: ``n_turns``, ``turns_sha256`` (of
    role, line break, text, line break for each turn), ``loss_chars`` and
    ``loss_sha256`` of the restored text under the loss mask,
    ``formatted_chars`` and ``in_order`` (every turn is).
    """
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None
        kind = pa.null()

        def rows(found: list[tuple]) -> pa.RecordBatch:
            values = [[key, n, turns.hexdigest(), chars, loss.hexdigest(), total, good] for key, n, turns, chars, loss, total, good in found]
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*values), types)], names)

        for part in parts:
            kind, done = part.schema.field("conversation").type, []
            for key, good, segments in zip(
                part.column("conversation").to_pylist(), part.column("in_order").to_pylist(), part.column("segments").to_pylist()
            ):
                if key != current:
                    if state:
                        done.append(tuple(state))
                    current, state = key, [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in segments)
                for role, own in template.parse(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{own}\n".encode("utf-8", "surrogatepass"))
                masked = template.restore("".join(s["text"] for s in segments if s["loss"]))
                state[3] += len(masked)
                state[4].update(masked.encode("utf-8", "surrogatepass"))
                state[5] += len(text)
                state[6] &= good
            if done:
                yield rows(done)
        if state:
            yield rows([tuple(state)])

    id_type = formatted.schema["conversation"].dataType.simpleString()
    return formatted.mapInArrow(
        run,
        f"conversation {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )
