"""Chat transcripts as training examples: one per assistant reply, with everything before it as context.

Written out in full, a conversation's examples repeat its earlier turns once per reply. Here the
examples of a conversation share one rendered transcript instead: each example stores the part that
it adds, and its context is all that the conversation's earlier rows hold, ``context_chars`` long.
``whole_examples`` writes them out for the trainer, each with all its context.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
_CONTROL = re.compile(r"(\\*)(<\|turn\|>|<\|end\|>)")
_TURN = re.compile(r"<\|turn\|>(.*?)\n ?(.*?) (?<!\\)<\|end\|>\n", re.S)
EXAMPLE = "conv_id long, example long, context_chars long, text string, n_turns int, reply_start long, reply_end long"
#: Turns that may wait for a reply; longer stretches are written as context without a target.
MOST_WAITING = 256


def escape(text: str) -> str:
    """Put one more backslash before each control string, so that it reads as plain text."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"(\\*)\\(<\|turn\|>|<\|end\|>)", r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where its escaped text starts and ends."""
    head = f"{OPEN}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n "
    body = escape(text)
    return f"{head}{body} {CLOSE}\n", len(head), len(head) + len(body)


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a rendered transcript."""
    return [(unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)) for role, text in _TURN.findall(rendered)]


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: what it adds to the transcript, and the span of the reply to train on.

    Rows go by ``turn``, ties by role and text; null texts and roles are empty; repeated rows are
    repeated turns. Turns after the last reply give a row without a reply span. A conversation is read
    as a stream in turn order, so one of any length needs the memory of a few turns.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, number, before, parts, size = None, 0, 0, [], 0
        started = False
        for batch in batches:
            out = []
            for c, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                c = None if pd.isna(c) else int(c)
                if not started or c != conv:
                    if parts:
                        out.append((conv, number, before, "".join(parts), len(parts), None, None))
                    conv, number, before, parts, size, started = c, 0, 0, [], 0, True
                turn, start, end = render(role, text)
                parts.append(turn)
                reply = role == "assistant"
                if reply or len(parts) >= MOST_WAITING:
                    out.append((conv, number, before, "".join(parts), len(parts), size + start if reply else None, size + end if reply else None))
                    number, before, parts, size = number + 1, before + size + len(turn), [], 0
                else:
                    size += len(turn)
            yield _frame(out)
        if parts:
            yield _frame([(conv, number, before, "".join(parts), len(parts), None, None)])

    return ordered.select("conv_id", "role", "text").mapInPandas(run, EXAMPLE)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [x.split()[0] for x in EXAMPLE.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64", "reply_start": "Int64", "reply_end": "Int64"})


def whole_examples(examples: DataFrame) -> DataFrame:
    """Every example written out: ``text`` holds all earlier turns too, and the reply span counts from its start.

    Turns after a conversation's last reply give one more row, without a reply span. The rows of a conversation
    stand together in one task, in order.
    """
    turn = Window.partitionBy("conv_id").orderBy("example")
    earlier = F.array_join(F.collect_list("text").over(turn.rowsBetween(Window.unboundedPreceding, -1)), "")
    written = examples.select(
        "conv_id", "example", "context_chars", F.concat(earlier, "text").alias("text"),
        *((F.col("context_chars") + F.col(c)).alias(c) for c in ("reply_start", "reply_end")),
        F.lead("example").over(turn).isNull().alias("last"),
    )
    return written.where("reply_start is not null or last").drop("last")


def with_context(examples: DataFrame) -> DataFrame:
    """Examples as pairs: ``prompt`` holds all earlier turns and those up to the reply, ``reply`` the text to train on."""
    return whole_examples(examples).where("reply_start is not null").select(
        "conv_id", "example", F.expr("substring(text, 1, reply_start)").alias("prompt"),
        F.expr("substring(text, reply_start + 1, reply_end - reply_start)").alias("reply"),
    )


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def transcript_digests(examples: DataFrame) -> DataFrame:
    """Read whole examples back: per conversation the turns, the text under the loss masks and the length of all examples.

    The turns are those of the conversation's last example, which holds all of them.
    """
    names = [x.split()[0] for x in DIGEST.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, last, replies, sizes = None, None, None, None
        for batch in batches:
            out = []
            for c, text, start, end in zip(batch["conv_id"], batch["text"], batch["reply_start"], batch["reply_end"]):
                c = None if pd.isna(c) else int(c)
                if last is None or c != conv:
                    if last is not None:
                        out.append(_digest(conv, last, replies, sizes))
                    conv, replies, sizes = c, hashlib.sha256(), [0, 0]
                if not pd.isna(start):
                    reply = unescape(text[int(start) : int(end)])
                    replies.update(reply.encode("utf-8", "replace"))
                    sizes[0] += len(reply)
                sizes[1] += len(text)
                last = text
            yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})
        if last is not None:
            yield pd.DataFrame([_digest(conv, last, replies, sizes)], columns=names).astype({"conv_id": "Int64"})

    ordered = whole_examples(examples).sortWithinPartitions("conv_id", "example")
    return ordered.select("conv_id", "text", "reply_start", "reply_end").mapInPandas(run, DIGEST)


def _digest(conv: int | None, last: str, replies, sizes: list[int]) -> tuple:
    turns = read_turns(last)
    said = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode("utf-8", "replace"))
    return conv, len(turns), said.hexdigest(), sizes[0], replies.hexdigest(), sizes[1]
