"""Rebuilds conversations from their event logs and renders them for training.

A log holds complete messages, streamed pieces, edits and regenerations. Each conversation's events are read in order
and folded message by message, so a task holds one message at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: message: a complete one. delta: more text for the current one. edit: replaces its text. regenerate: empties it.
EVENTS = ["message", "delta", "edit", "regenerate"]
#: Marks of the rendered form. Inside texts, every backslash is doubled and then <| is written <\|.
BEGIN, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: str) -> str:
    """A text in which no mark can occur; `unescaped` gives the text back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return "\\".join(part.replace("<\\|", "<|") for part in text.split("\\\\"))


def rendered(role: str, text: str) -> tuple[str, int, int]:
    """One turn in its final form, and the bounds of the text in it."""
    head = BEGIN + escaped(role) + MIDDLE
    body = escaped(text)
    return head + body + END, len(head), len(head) + len(body)


def read_back(turn: str) -> tuple[str, str]:
    """The role and text of a rendered turn."""
    role, text = turn.removeprefix(BEGIN).removesuffix(END).split(MIDDLE)
    return unescaped(role), unescaped(text)


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """(conversation, role, text) of every final message, from sorted events."""
    current: tuple | None = None
    parts: list[str] = []
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("conversation", "turn", "event", "role", "text")]
        for conversation, turn, event, role, text in zip(*columns, strict=True):
            if event == "message" or current is None or (conversation, turn) != current[:2]:
                if current:
                    yield current[0], current[2], "".join(parts)
                current, parts = (conversation, turn, role or ""), []
            if event != "delta":
                parts = []
            if event != "regenerate":
                parts.append(text or "")
    if current:
        yield current[0], current[2], "".join(parts)


def _in_order(events: DataFrame, conversation_col: str, turn_col: str, sequence_col: str | None, event_col: str | None,
              role_col: str, text_col: str) -> DataFrame:
    sequence = F.col(sequence_col) if sequence_col else F.lit(0)
    event = F.coalesce(F.col(event_col), F.lit("message")) if event_col else F.lit("message")
    chosen = events.select(F.col(conversation_col).cast("long").alias("conversation"), F.col(turn_col).alias("turn"),
                           sequence.alias("sequence"), event.alias("event"), F.col(role_col).alias("role"),
                           F.col(text_col).alias("text"))
    order = ["conversation", "turn", "sequence", "role", "text"]
    return chosen.repartition("conversation").sortWithinPartitions(*order)


def format_conversations(events: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         sequence_col: str | None = None, event_col: str | None = None, role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Returns (conversation, position, formatted, learn_from, learn_to) for every final message, in order of position.

    A conversation's training text is its rows' `formatted` joined. Characters learn_from to learn_to of a row are
    those to learn; both are null for other roles than the assistant. Events of one turn are folded by sequence; ties
    are ordered by role and text. Without an event column every row is a message of its own, repeated ones included.
    Null roles and texts count as empty, and rows with a null conversation form one conversation.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last, position = [], 0, (), 0
        for conversation, role, text in _messages(batches):
            position = position + 1 if last == (conversation,) else 0
            last = (conversation,)
            turn, start, end = rendered(role, text)
            learned = role == LEARNED_ROLE
            rows.append((conversation, position, turn, start if learned else None, end if learned else None))
            size += len(turn)
            if size > 4_000_000:
                yield _batch(rows)
                rows, size = [], 0
        yield _batch(rows)

    ordered = _in_order(events, conversation_col, turn_col, sequence_col, event_col, role_col, text_col)
    return ordered.mapInArrow(render, "conversation long, position long, formatted string, learn_from int, learn_to int")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conversation": pa.int64(), "position": pa.int64(), "formatted": pa.string(), "learn_from": pa.int32(),
             "learn_to": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())],
                                      list(kinds))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and returns one row of counts and digests for each.

    Takes the result of format_conversations as it is: a conversation's rows lie together and in order there.
    """
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, last = [], ()
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("conversation", "formatted", "learn_from", "learn_to")]
            for conversation, turn, start, end in zip(*columns, strict=True):
                if last != (conversation,):
                    done.append([conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                    last = (conversation,)
                own = done[-1]
                role, text = read_back(turn)
                own[1] += 1
                own[2].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    learned = unescaped(turn[start:end])
                    own[3] += len(learned)
                    own[4].update(learned.encode())
                own[5] += len(turn)
            if len(done) > 10_000:
                yield _digest_batch(done[:-1])
                done = done[-1:]
        yield _digest_batch(done)

    def _digest_batch(rows: list[list]) -> pa.RecordBatch:
        plain = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in r] for r in rows]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in plain], kind) for k, kind in enumerate(kinds)], names)

    return formatted.mapInArrow(digest, "conversation long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
