"""Chat transcripts rebuilt from an event log and rendered for training.

A chat service logs what happened, not what was said in the end: pieces of streamed
text, edits, and answers that were thrown away and generated anew. An event is a row

    conv_id, message (place in the conversation), seq (order within the message),
    kind, role, text

``delta`` adds text to the message, ``edit`` replaces all of it, ``regenerate`` starts it
again from nothing. The log is partitioned by conversation once; messages are folded
and conversations rendered within those partitions, by column functions alone.

A turn is rendered as ``<turn>role``, a line break, its text and ``</turn>``. Where a
text itself says ``<turn`` or ``</turn``, a backslash goes in after the ``<``, ahead of
any that are there, so such strings can be told from real marks and taken back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: what every message says after its last event.

    Null texts count as empty, a null ``kind`` as ``delta``; an unknown kind changes
    nothing. The role is that of the first event that has one, else empty. An event that
    the log repeats counts once. Different events that are equal in ``seq`` are applied in
    the order of their texts, so of two such edits the last replaces the first.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    event = F.struct(
        "seq",
        F.when(kind == "delta", F.coalesce("text", F.lit(""))).when(kind == "edit", F.coalesce("text", F.lit(""))).alias("text"),
        "role",
        kind.isin("edit", "regenerate").alias("restart"),
        kind.alias("kind"),
    )
    folded = (
        events.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(
            F.array_sort(F.collect_set(event)).alias("_events"),
        )
        .withColumn("_restart", F.array_max(F.transform("_events", lambda e, i: F.when(e.restart, i).otherwise(0))))
    )
    kept = F.slice("_events", F.col("_restart") + 1, F.size("_events"))
    role = F.get(F.filter("_events", lambda e: e.role.isNotNull()), F.lit(0)).role
    return folded.select(
        "conv_id",
        "message",
        F.coalesce(role, F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e.text), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, segments``: one row per conversation. Its segments (``text, loss``) joined
    in order are the training text; a model is trained on those with ``loss``, which hold
    the assistant's texts and nothing else. A conversation is one value, so it has to fit
    in a task's memory."""
    trained = F.col("role") == TRAINED_ROLE
    turn = F.struct(
        "message",
        F.concat(F.lit(OPEN), escape(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
        trained.alias("loss"),
    )

    def segments(t: Column) -> Column:
        return F.array(
            F.struct(t.head.alias("text"), F.lit(False).alias("loss")),
            F.struct(t.body.alias("text"), t.loss.alias("loss")),
            F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
        )

    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    return turns.select("conv_id", F.flatten(F.transform("_turns", segments)).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The training text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column) -> Column:
    """The turns of a training text, each as its role, a line break and its text."""
    parts = F.split(text, CLOSE)
    turns = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(turns, lambda t: unescape(F.substring(t, len(OPEN) + 1, 2**31 - 1)))


def trained_text(segments: str = "segments") -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered conversations of an event log: ``conv_id, segments``."""
    return render(fold_events(events))


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """What the rendered conversations say when read back, one row for each:

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn),
    loss_chars, loss_sha256 (text under the loss mask), formatted_chars.
    """
    read = rendered.select(
        "conv_id", formatted().alias("_text"), trained_text().alias("_loss")
    ).withColumn("_turns", read_turns(F.col("_text")))
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("_text").cast("long").alias("formatted_chars"),
    )
