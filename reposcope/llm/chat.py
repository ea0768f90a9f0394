"""Chat transcripts from event logs, rendered as training text with a loss mask.

A message arrives as events: streamed pieces of text (``delta``), replacements of
the text so far (``edit``) and new attempts (``regenerate``).  Events are
folded per message first, so a long conversation is only gathered as finished messages,
and then rendered in the order of their turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Control strings of the template.  Inside texts their first character is escaped.
TURN_START, ROLE_END, TURN_END = "<|turn|>", "<|text|>", "<|end|>"
ESCAPE = "\\"
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return text.replace(ESCAPE, ESCAPE * 2).replace("<|", f"<{ESCAPE}|")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    parts = text.split(ESCAPE * 2)
    return ESCAPE.join(part.replace(f"<{ESCAPE}|", "<|") for part in parts)


def fold_messages(events: DataFrame) -> DataFrame:
    """The final text of every message: conv_id, turn, role, text.

    ``events`` holds conv_id, turn, message (tells messages of one turn
    apart), seq, kind, role and text; other columns are ignored.  In the order
    of ``seq``, ``delta`` appends its text, ``edit`` replaces everything before
    it, ``regenerate`` drops everything before it and starts with its own text.
    Other kinds and null texts add nothing.  Events with equal seq are taken in
    the order of kind and text.  The role is the last one given, empty if none is.
    """
    message = Window.partitionBy("conv_id", "turn", "message")
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    reset = F.col("kind").isin("edit", "regenerate")
    # Events before the last reset cannot matter, so only it and later ones are gathered.
    known = events.select("conv_id", "turn", "message", "seq", "role", "kind", event.alias("event")).withColumn(
        "reset", F.max(F.when(reset, F.col("event"))).over(message))
    used = F.col("event").eqNullSafe(F.col("reset")) | (
        (F.col("kind") == "delta") & (F.col("reset").isNull() | (F.col("event") > F.col("reset"))))
    folded = known.groupBy("conv_id", "turn", "message").agg(
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).getField("role").alias("role"),
        F.array_sort(F.collect_list(F.when(used, F.col("event")))).alias("events"))
    return folded.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.col("events.text"), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans, the places of assistant texts in it.

    ``messages`` holds conv_id, turn, role and text; other columns are
    ignored.  Null roles and texts count as empty.  Messages with equal turn come in the
    order of role and text; a repeated message stays repeated.  Spans are
    half-open and count characters.
    """
    def written(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups:
            out = []
            for conv_id, turns in zip(rows["conv_id"], rows["turns"]):
                parts, spans, size = [], [], 0
                for turn in turns:
                    head, body = f"{TURN_START}{escape(turn['role'])}{ROLE_END}", escape(turn["text"])
                    parts += [head, body, TURN_END]
                    if turn["role"] == TRAINED_ROLE:
                        spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
                    size += len(head) + len(body) + len(TURN_END)
                out.append((conv_id, "".join(parts), spans))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "loss_spans"]).astype({"conv_id": "Int64"})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = messages.groupBy(F.col("conv_id").cast("long")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.toDF("conv_id", "turns").mapInPandas(
        written, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    turns = []
    for part in formatted.split(TURN_END)[:-1]:
        role, _, text = part.removeprefix(TURN_START).partition(ROLE_END)
        turns.append((unescape(role), unescape(text)))
    return turns


def digests(rendered: DataFrame) -> DataFrame:
    """Counts and checksums of rendered conversations, read back from their text and spans.

    turns_sha256 covers role, newline, text and newline of every turn;
    loss_chars and loss_sha256 cover all text inside the loss spans, unescaped.
    """
    def read(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256
        for rows in groups:
            out = []
            for conv_id, formatted, spans in zip(rows["conv_id"], rows["formatted"], rows["loss_spans"]):
                turns = parse(formatted)
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                trained = "".join(unescape(formatted[span["start"]:span["end"]]) for span in spans)
                out.append((conv_id, len(turns), sha256(told.encode()).hexdigest(), len(trained),
                            sha256(trained.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"]).astype({"conv_id": "Int64"})

    return rendered.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
