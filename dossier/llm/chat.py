r"""Chat transcripts as training text with a loss flag on every segment.

A declarative template says how a turn is written, which role may follow which
and whose words are trained on. A finite-state machine over the roles marks
the turns that break the order; they are formatted all the same, so that a
caller can filter them. Control strings inside a text get a backslash after
their first character and backslashes are doubled, which ``read_turns`` undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: opening, role, after_role, text, closing, newline."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>"
    #: Roles whose texts are trained on.
    trained: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each role; "" is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant",)})


def _escaped(text: Column, controls: tuple[str, ...]) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in controls:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Text segments of all conversations (conv_id, turn, role, text).

    Returns conv_id, place (a turn's place in its conversation, from 1), segment
    (0 to 2), text, loss and in_order. Concatenated by place and segment, the
    texts are the training text. Null roles and texts are empty; turns with the
    same number, repeated rows included, all stay, ordered by role and text.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    allowed = F.create_map(*[x for k, v in template.follows.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    turns = conversations.select(
        "conv_id", F.col("turn"), role.alias("role"), text.alias("text")
    ).withColumns({"place": F.row_number().over(by_turn), "previous": F.lag("role", 1, "").over(by_turn)})
    controls = (template.opening, template.closing)
    header = F.concat(F.lit(template.opening), _escaped(F.col("role"), (*controls, template.after_role)), F.lit(template.after_role))
    segments = F.array(
        F.struct(header.alias("text"), F.lit(False).alias("loss")),
        F.struct(_escaped(F.col("text"), controls).alias("text"), F.col("role").isin(*template.trained).alias("loss")),
        F.struct(F.lit(template.closing + "\n").alias("text"), F.lit(False).alias("loss")),
    )
    in_order = F.coalesce(F.array_contains(F.try_element_at(allowed, F.col("previous")), F.col("role")), F.lit(False))
    return turns.select("conv_id", "place", in_order.alias("in_order"), F.posexplode(segments).alias("segment", "part")).select(
        "conv_id", "place", "segment", "part.text", "part.loss", "in_order")


class _Reader:
    """Digests of one conversation, read from its formatted text as it comes."""

    def __init__(self, template: Template) -> None:
        self.template, self.pending = template, ""
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.out_of_order = 0

    def take(self, text: str, loss: bool) -> None:
        self.chars += len(text)
        if loss:
            own = unescaped(text)
            self.loss_chars += len(own)
            self.loss.update(own.encode())
        self.pending += text
        end = self.template.closing + "\n"
        while (at := self.pending.find(end)) >= 0:
            turn, self.pending = self.pending[len(self.template.opening) : at], self.pending[at + len(end) :]
            role, _, body = turn.partition(self.template.after_role)
            self.turns.update(f"{unescaped(role)}\n{unescaped(body)}\n".encode())
            self.n_turns += 1


def read_turns(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for
    each turn), loss_chars, loss_sha256 (the unescaped text under the loss
    flags), formatted_chars and n_out_of_order. Segments stream through in
    order: memory holds one turn at a time, however long a conversation is.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_out_of_order", pa.int64())])
        done: list[tuple] = []
        current, reader = None, None

        def close() -> None:
            if reader:
                done.append((current, reader.n_turns, reader.turns.hexdigest(), reader.loss_chars, reader.loss.hexdigest(),
                             reader.chars, reader.out_of_order))

        for batch in batches:
            columns = (batch[x].to_pylist() for x in ("conv_id", "segment", "text", "loss", "in_order"))
            for conv_id, segment, text, loss, in_order in zip(*columns, strict=True):
                if reader is None or conv_id != current:
                    close()
                    current, reader = conv_id, _Reader(template)
                reader.take(text, loss)
                reader.out_of_order += segment == 0 and not in_order
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], schema)
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], schema)

    ordered = segments.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "segment")
    return ordered.mapInArrow(digest, "conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING, "
                                      "formatted_chars LONG, n_out_of_order LONG")
